"""Draw documents so that their words are distributed as in a target corpus.

Words and word pairs are hashed into buckets. A document's weight is the mean
log ratio of its buckets' frequency in the target to that in all documents.
Adding Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to the weights. The lowest score taken is found by
counting, so the documents are never sorted as a whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.order import numbered
from subscription_analytics.llm.shared import ASCII_LOWER, slices, utf8, with_text_results, written

BUCKETS = 10_000
#: Words of lower-cased UTF-8: ASCII digits and letters and every character beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Scores are whole numbers of thousandths.
SCALE = 1000
#: Thresholds counted in one job while looking for a cutoff.
THRESHOLDS = 64


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int, seed: int) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words: ``doc_id, n_features, weight, score, rank``.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``target`` only needs
    ``text``. Every document gets a row; ``rank`` counts from 1 by falling score,
    the smaller doc_id first among equals, and is null for those not drawn. Null
    and empty texts have no features and weigh 0. A null doc_id has no score and
    is never drawn. Rows that repeat a doc_id are drawn one by one. Other columns don't matter.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    weighted = with_text_results(docs, [T.StructField("n_words", T.LongType()), T.StructField("n_features", T.LongType()),
                                        T.StructField("weight", T.LongType())], lambda: lambda texts: _weights(texts, gains),
                                 keep=["doc_id"])
    scored = written(weighted.withColumn("doc_id", F.col("doc_id").cast("long"))
                     .withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "scores")
    long_enough = scored.where((F.col("n_words") >= min_words) & F.col("score").isNotNull())
    wanted = percent * long_enough.count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    lowest = -least_covering(long_enough, -F.col("score"), wanted)
    tied = long_enough.where(F.col("score") == lowest)
    last = least_covering(tied, F.col("doc_id"), wanted - long_enough.where(F.col("score") > lowest).count())
    drawn = F.coalesce((F.col("n_words") >= min_words) & (
        (F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("doc_id") <= last))), F.lit(False))
    ranked = numbered(scored.where(drawn).select(*result), F.col("score").desc(), F.col("doc_id"))
    # Copies of the last doc_id may go beyond the number wanted.
    rank = F.when(F.col("position") < wanted, F.col("position") + 1)
    return ranked.select(*result, rank.alias("rank")).union(
        scored.where(~drawn).select(*result, F.lit(None).cast("long")))


def features(text: bytes) -> tuple[list[bytes], Iterator[int]]:
    """A text's words and the checksums of its words and then of its word pairs, joined by a space."""
    words = WORD.findall(text.translate(ASCII_LOWER))
    single = list(map(crc32, words))
    # A checksum can be carried on, so no pair has to be put together.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return words, (*single, *pairs)


def _buckets(text: bytes) -> tuple[int, np.ndarray]:
    words, hashes = features(text)
    return len(words), np.array(hashes, np.uint32) % BUCKETS


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket. Each task sends on one count per bucket."""
    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text in utf8(batch, "text"):
                counts += np.bincount(_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counted = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Floored thousandths of the log ratio of target to source frequency, with one added to every count."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _weights(texts: list[bytes], gains: np.ndarray) -> list[pa.Array]:
    rows = []
    for text in texts:
        n_words, buckets = _buckets(text)
        rows.append((n_words, len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)))
    return [pa.array(column, pa.int64()) for column in zip(*rows)]


def gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in floored thousandths, fixed by seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def least_covering(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least number that ``value`` does not exceed in at least ``wanted`` rows.

    Each job counts the rows at thresholds spread over what is left of the range.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * k // THRESHOLDS for k in range(THRESHOLDS)})
        counts = rows.agg(*[F.count_if(value <= c).alias(f"c{k}") for k, c in enumerate(cuts)]).first()
        enough = next((k for k, n in enumerate(counts) if n >= wanted), len(cuts))
        low = low if enough == 0 else cuts[enough - 1] + 1
        high = high if enough == len(cuts) else cuts[enough]
    return low
