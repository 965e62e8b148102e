"""File-stream readers for the tables that arrive as feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscription_analytics.sources.tables import FURTHER_SCHEMAS, SCHEMAS


def read_feed(spark: SparkSession, feed_dir: str, name: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``feed_dir``: every ``<name>*.parquet``, be it a file or a folder of part files.

    Files that arrive later are read when they come.  A file that is replaced
    in place is not read again, so a feed must add new files.
    """
    reader = spark.readStream.schema((SCHEMAS | FURTHER_SCHEMAS)[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{feed_dir.rstrip('/')}/{name}*.parquet")
