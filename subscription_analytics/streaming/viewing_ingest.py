"""Append the viewing feed into the curated viewing table exactly once.

Rows with a viewer key go to a Parquet file sink partitioned by platform, and
rows without one to a quarantine file sink.  A file sink records each
committed batch in its metadata log next to the checkpoint, so after a
restart a replayed batch is not written twice and readers see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from subscription_analytics.sources.loaders import KEY_COLUMNS, split_on_keys
from subscription_analytics.streaming.feeds import read_feed


def start_viewing_ingest(spark: SparkSession, feed_dir: str, curated: str, quarantine: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the curated and quarantine sinks; returns both streaming queries."""
    feed = read_feed(spark, feed_dir, "content_consumption", max_files_per_trigger)
    keyed, rest = split_on_keys(feed, KEY_COLUMNS["content_consumption"])
    queries = []
    for df, path, name, parts in ((keyed, curated, "curated", ["platform"]), (rest, quarantine, "quarantine", [])):
        writer = (df.writeStream.format("parquet").outputMode("append").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries[0], queries[1]
