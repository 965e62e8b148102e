"""Streaming jobs run over a data folder as a feed, until the feed is drained.

Each returns the table its stream maintains, read back after the run.  The
checkpoint and tables live under ``storage.job_dir``, so running a job again
resumes from its progress record instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscription_analytics.operators.state import read_state
from subscription_analytics.sources.tables import SCHEMAS
from subscription_analytics.storage import job_dir
from subscription_analytics.streaming import aggregates
from subscription_analytics.streaming.subscriber_upsert import start_subscriber_upsert
from subscription_analytics.streaming.viewing_ingest import start_viewing_ingest


def subscriber_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subscriber table into the current-state table; return the table."""
    root = job_dir(spark, "subscriber_stream_upsert", data_dir)
    start_subscriber_upsert(spark, data_dir, f"{root}/state", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return read_state(spark, f"{root}/state")


def viewing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewing table into the curated viewing table exactly once; return it."""
    root = job_dir(spark, "viewing_stream_ingest", data_dir)
    curated, quarantined = start_viewing_ingest(spark, data_dir, f"{root}/curated", f"{root}/quarantine",
                                                f"{root}/checkpoint")
    curated.awaitTermination()
    quarantined.awaitTermination()
    schema = SCHEMAS["content_consumption"]
    return spark.read.schema(schema).parquet(f"{root}/curated").select(*schema.fieldNames())


def _run(spark: SparkSession, job: str, data_dir: str, start) -> DataFrame:
    root = job_dir(spark, job, data_dir)
    start(spark, data_dir, f"{root}/results", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/results")


def stream_signup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sign-up counts per platform, maintained over the subscriber stream."""
    return _run(spark, "stream_signup_counts", data_dir, aggregates.start_signup_counts)


def stream_device_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewing rows and minutes per platform and device, maintained over the viewing stream."""
    return _run(spark, "stream_device_minutes", data_dir, aggregates.start_device_minutes)


def stream_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers per platform, maintained over the viewing stream."""
    return _run(spark, "stream_distinct_viewers", data_dir, aggregates.start_distinct_viewers)


def stream_daily_view_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed load days' viewing volume per platform, appended from the viewing stream."""
    return _run(spark, "stream_daily_view_volume", data_dir, aggregates.start_daily_view_volume)
