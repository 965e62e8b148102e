"""Clean a document table for language-model training, stage by stage.

``run`` applies the stages to the ``documents`` of a data folder. Each stage
works on everything its predecessor kept and is written before the next one
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_analytics.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from subscription_analytics.llm.shared import fold, written

#: Documents with a lower chance of being good are dropped.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit(docs, labels, fold(F.col("doc_id"), 5) != 0)
    return quality.score(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return _with_length(line_dedup.delete_repeated_passages(docs).select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of any benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return (decontamination.find_contamination(docs, benchmark)
            .where(F.size("spans") == 0).select(docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document left, and whether they decode to its text."""
    ranks = byte_bpe.rank_file()
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id", "n_tokens", "ids", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    exact = F.col("digest") == F.sha2("decoded", 256)
    return byte_bpe.decode(encoded, ranks).select("doc_id", "n_tokens", "ids", exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("simhash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with the text, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
