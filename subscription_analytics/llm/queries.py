"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_analytics.llm import (
    byte_bpe,
    decontamination,
    language_model,
    line_dedup,
    quality,
    resampling,
    sharding,
    simhash,
    token_archive,
    toxicity,
    vector_dedup,
    whitening,
)
from subscription_analytics.llm.shared import fold, new_path, written

#: Ends each document in the token archive.
END_ID = 2
#: Scores from here on count as the positive class.
PREDICTED_FROM = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    cleaned = line_dedup.delete_repeated_passages(documents(spark, data_dir))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token archive, read it back and report each one's place and checksum."""
    path = new_path(spark, "tokens")
    token_archive.write_archive(documents(spark, data_dir), token_archive.tokenizer_json(), END_ID, path)
    return (token_archive.read_archive(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_contamination(documents(spark, data_dir).select("doc_id", "text"),
                                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids, and report checksums of both."""
    ranks = byte_bpe.rank_file()
    encoded = (byte_bpe.encode(documents(spark, data_dir).select("doc_id", "text"), ranks)
               .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids"))
    return byte_bpe.decode(encoded, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("ids", "decoded")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group within two differing bits."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, max_distance=2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links within its label at a cosine of 0.93 or more, and its group."""
    return vector_dedup.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels of three folds in four."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = toxicity.score(docs, toxicity.fit(docs, labels, ~held_out))
    return _judged(scored, held_out, F.col("toxic").alias("over_lang_threshold"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learnt from good and unlabelled text of four folds in five."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    return _judged(quality.score(docs, quality.fit(docs, labels, ~held_out)), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability by a unigram and by a neural model, learnt from six folds in seven."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_documents(documents(spark, data_dir), ~held_out)
    return scored.withColumn("held_out", held_out)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 shards along a curve through language, source and length, and report each one's place."""
    shards = sharding.write_shards(documents(spark, data_dir), new_path(spark, "shards"),
                                   ["lang", "source", "n_chars"], "doc_id", shards=24)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Each embedding's first whitened components, on a grid of 64ths, with the measures that verify them.

    The grid makes sums exact. Every distinct vector counts once in the fit, so copies don't bend the components.
    """
    grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = written(whitening.usable(spark.read.parquet(f"{data_dir}/embeddings.parquet")).select("vec_id", grid.alias("x")),
                      "grid-vectors")
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    model = whitening.fit(distinct, "x")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    covariance = whitening.moments(whitening.whiten(distinct, model, components, "x"), "whitened")[2]
    error = abs(covariance - np.eye(len(covariance))).max(initial=0)
    # Null where the exact square sum of a very large table is beyond 64 bits.
    apart = F.zip_with("x", F.lit([int(s) for s in model.sums]), lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    shares = F.lit([float(v / model.total_variance) for v in model.variances[:components]])
    return (whitening.whiten(vectors.withColumn("deviation", deviation), model, components, "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.element_at(shares, F.col("at") + 1).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents of 20 words or more, worded as the benchmark is."""
    return resampling.resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"),
                               percent=25, min_words=20, seed=7)


def _judged(scored: DataFrame, held_out: Column, *more: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"), *more)
