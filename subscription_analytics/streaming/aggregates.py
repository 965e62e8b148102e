"""Running aggregates over the subscriber and viewing feeds.

The keyed aggregates keep their groups in Spark's state store (checkpointed
with the stream's progress) and, after every micro-batch, rewrite their small
results table with the complete current result -- an idempotent write, so a
batch replayed after a restart leaves the same table.  No row is dropped for
arriving late: these aggregates carry no watermark.  The daily volume is the
exception by design: it closes each load day once the watermark passes the
day's end plus a lateness allowance and appends it to a file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscription_analytics.functions import utc_date
from subscription_analytics.streaming.feeds import read_feed


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start_complete(aggregated: DataFrame, results: str, checkpoint: str,
                    available_now: bool) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("complete")
              .foreachBatch(_overwrite(results)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def signup_counts(feed: DataFrame) -> DataFrame:
    """Sign-up rows per platform and calendar month (rows with a user id and a date)."""
    return (feed.where(F.col("user_id").isNotNull() & F.col("subscription_date").isNotNull())
            .groupBy("platform", F.year("subscription_date").alias("year"),
                     F.month("subscription_date").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def device_minutes(feed: DataFrame) -> DataFrame:
    """Viewing rows and minutes per platform and device type."""
    return (feed.groupBy("platform", "device_type")
            .agg(F.count(F.lit(1)).alias("view_rows"), F.sum("total_watch_time_mins").alias("total_mins")))


def distinct_viewers(feed: DataFrame) -> DataFrame:
    """Exact distinct viewers per platform: the state keeps each (platform, user_id) once."""
    return (feed.where(F.col("user_id").isNotNull()).select("platform", "user_id")
            .dropDuplicates(["platform", "user_id"])
            .groupBy("platform").agg(F.count(F.lit(1)).alias("viewers")))


def daily_view_volume(feed: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Viewing rows and minutes per platform and UTC load day, closed after ``lateness``."""
    return (feed.withWatermark("loaded_at", lateness)
            .groupBy("platform", F.window("loaded_at", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("view_rows"), F.sum("total_watch_time_mins").alias("total_mins"))
            .select("platform", utc_date(F.col("day.start")).alias("load_day"), "view_rows", "total_mins"))


def start_signup_counts(spark: SparkSession, feed_dir: str, results: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-platform monthly sign-up counts at ``results`` current from the subscriber feed."""
    feed = read_feed(spark, feed_dir, "subscribers")
    return _start_complete(signup_counts(feed), results, checkpoint, available_now)


def start_device_minutes(spark: SparkSession, feed_dir: str, results: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep running viewing rows and minutes per platform and device at ``results``."""
    feed = read_feed(spark, feed_dir, "content_consumption")
    return _start_complete(device_minutes(feed), results, checkpoint, available_now)


def start_distinct_viewers(spark: SparkSession, feed_dir: str, results: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the exact distinct viewer count per platform at ``results``."""
    feed = read_feed(spark, feed_dir, "content_consumption")
    return _start_complete(distinct_viewers(feed), results, checkpoint, available_now)


def start_daily_view_volume(spark: SparkSession, feed_dir: str, results: str, checkpoint: str,
                            lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Append each closed load day's viewing volume to the Parquet table at ``results``."""
    feed = read_feed(spark, feed_dir, "content_consumption")
    writer = (daily_view_volume(feed, lateness).writeStream.outputMode("append").format("parquet")
              .option("path", results).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB) for the final result of each keyed aggregate once the
# whole feed has been read.
STREAM_SIGNUP_COUNTS_SQL = """
SELECT platform, CAST(year(subscription_date) AS INTEGER) AS year,
       CAST(month(subscription_date) AS INTEGER) AS month_number, CAST(count(*) AS BIGINT) AS new_users
FROM subscribers WHERE user_id IS NOT NULL AND subscription_date IS NOT NULL GROUP BY ALL
"""

STREAM_DEVICE_MINUTES_SQL = """
SELECT platform, device_type, CAST(count(*) AS BIGINT) AS view_rows,
       CAST(sum(total_watch_time_mins) AS BIGINT) AS total_mins
FROM content_consumption GROUP BY ALL
"""

STREAM_DISTINCT_VIEWERS_SQL = """
SELECT platform, CAST(count(DISTINCT user_id) AS BIGINT) AS viewers
FROM content_consumption WHERE user_id IS NOT NULL GROUP BY platform
"""
