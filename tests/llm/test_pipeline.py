"""The corpus pipeline end to end."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_round_trips(spark, data_root):
    folder = f"{data_root}/sf0.001"
    result = corpus_pipeline.run(spark, folder)
    before = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.5 * before < result.count() < before
    assert result.agg(F.min("exact")).first()[0]


def test_every_stage_takes_odd_documents(spark, docs_of, data_root):
    docs = docs_of([(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "x " * 20_000)]) \
        .withColumn("score", F.lit(1)).withColumn("row", F.lit(2))
    # The two texts without words are copies of each other. Both rows of document 3 stay, as its id leads its group.
    kept = {"line dedup": 5, "simhash near-dedup": 4, "benchmark decontamination": 5, "byte-level BPE": 5}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0
        found = stage(spark, docs, f"{data_root}/sf0.001").count()
        assert found == kept.get(name, found) <= 5
