"""Near-duplicate documents by SimHash fingerprints.

Close fingerprints are found by the pigeonhole rule: cut 64 bits into two more
blocks than the bits that may differ, and any close pair agrees on two whole
blocks. Fingerprints are joined on each pair of blocks and checked by their
exact Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.components import connected_components
from subscription_analytics.llm.shared import ASCII_LOWER, with_text_results, written

SEED = 42
#: Above this many fingerprints in a bucket, common neighbours link them instead of pairs.
CROWDED = 64
_CHUNK = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased and words split at ASCII white space. Repeated shingles
    count each time; a text with fewer words is one shingle, one without words
    gives 0.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    span = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - span + 1], ends[span - 1:]
    counts = np.zeros((8, 256), np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())], "<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[k] += np.bincount(column, minlength=256)
    bits = (2 * (counts @ _BITS) > len(starts)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits.ravel(), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and each text's fingerprint as signed 64-bit ``simhash``."""
    def prepare():
        return lambda texts: [pa.array(
            np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

    return with_text_results(docs, [T.StructField("simhash", T.LongType())], prepare, keep=keep)


def close_pairs(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links between distinct fingerprints at ``max_distance`` bits or fewer.

    ``prints`` has one bigint column, ``simhash``, without repeats. Returns
    ``a, b``. Every close pair is linked directly or through close fingerprints
    between them, so the groups are exact. A bucket with over ``crowded``
    members is not paired up: each member is listed under the values half the
    distance away, and those who share a value are linked to its nearest
    member, which takes a fixed number of rows per fingerprint.
    """
    cuts = [round(64 * k / (max_distance + 2)) for k in range(max_distance + 3)]
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keyed = prints.select("simhash", F.posexplode(F.array(
        *[F.col("simhash").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("block", "key"))
    sizes = keyed.groupBy("block", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(keyed.join(sizes, ["block", "key"]), "buckets")

    few = shared.where(F.col("size") <= crowded)
    a, b = (few.select("block", "key", F.col("simhash").alias(side)) for side in "ab")
    pairs = (a.join(b, ["block", "key"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))

    half = (max_distance + 1) // 2
    flips = F.array(*[F.array(*[F.lit(_signed(sum(1 << bit for bit in bits)))
                                for n in range(half + 1)
                                for bits in combinations([x for x in range(64) if not m >> x & 1], n)])
                      for m in masks])
    around = (shared.where(F.col("size") > crowded)
              .select("simhash", F.explode(F.element_at(flips, F.col("block") + 1)).alias("flip"))
              .select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("value"),
                      F.bit_count("flip").alias("steps"))
              .distinct())
    nearest = around.groupBy("value").agg(F.min(F.struct("steps", "simhash")).alias("hub"))
    stars = (around.join(nearest, "value")
             .where((F.col("steps") + F.col("hub.steps") <= max_distance)
                    & (F.col("simhash") != F.col("hub.simhash")))
             .select(F.col("hub.simhash").alias("a"), F.col("simhash").alias("b")))
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits. Copies meet in
    one fingerprint first, so a text repeated in a third of all rows costs one
    node. Texts that are null or without words have fingerprint 0 and are
    linked like any other. A null doc_id never names a component: a group
    without any id has a null one. Rows that repeat a doc_id are each linked by
    their own text. Columns other than doc_id and text are not read.
    """
    rows = written(fingerprints(docs, shingle_words, ["doc_id"]), "fingerprints")
    prints = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(prints.select("simhash"), max_distance))
    rooted = (prints.join(roots, prints["simhash"] == roots["node"], "left")
              .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("simhash", "component_id")
    return (rows.join(named, "simhash")
            .select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest doc_id stays.

    A doc_id that stands on several rows stays with all of them if any is its
    group's first. Rows with a null doc_id cannot be named and stay.
    """
    extra = (near_duplicates(docs, shingle_words, max_distance)
             .groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
             .where("NOT first").select("doc_id"))
    return docs.join(extra, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
