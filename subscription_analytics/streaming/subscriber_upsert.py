"""Keep the subscriber current-state table up to date from the subscriber feed.

Each micro-batch sets rows without a platform or user id aside in a
quarantine folder named after the batch id, then merges the rest into the
current-state table (see ``operators.state``).  Both writes are idempotent
for a given batch, and the merge keeps the latest record whatever the order
of arrival, so a batch replayed after a restart from the checkpoint changes
nothing: no row is lost and none is applied twice in a way that shows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subscription_analytics.operators.state import upsert_current_state
from subscription_analytics.sources.loaders import KEY_COLUMNS, split_on_keys
from subscription_analytics.streaming.feeds import read_feed


def start_subscriber_upsert(spark: SparkSession, feed_dir: str, target: str, quarantine: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; with ``available_now`` it stops once the feed is drained."""

    # Batch ids start again with a new checkpoint, so they only name a batch together with it.
    feed_tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        keyed, rest = split_on_keys(batch, KEY_COLUMNS["subscribers"])
        rest.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        upsert_current_state(keyed, target, f"{feed_tag}x{batch_id}")
        batch.unpersist()

    writer = (read_feed(spark, feed_dir, "subscribers", max_files_per_trigger)
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
