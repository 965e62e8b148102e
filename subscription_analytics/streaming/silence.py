"""Alerts for viewers who have stopped watching, kept current while viewing streams in.

Each small batch adds its days to the stored viewing days and writes the alerts
anew as a version of their table. Both steps can be repeated without effect, so
a stop at any point loses and doubles nothing, and an alert that a late row
refutes is gone from the next version. Raw viewing is never read twice: a batch
reads one row per viewer and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subscription_analytics.operators import reach
from subscription_analytics.operators.state import newest_version, write_version
from subscription_analytics.streaming.feeds import read_feed

ALERTS_SCHEMA = "platform string, user_id string, last_view_date date, alert_date date, returned_on date"


def silences(summaries: DataFrame, days: int) -> DataFrame:
    """Each viewer's pauses of ``days`` days or more, as far as viewing is known, and when the viewer returned."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(30)), lambda k: F.getbit("days", k) == 1)
    seen = (summaries.groupBy("platform", "user_id", "month").agg(F.bit_or("days").alias("days"))
            .select("platform", "user_id", F.explode(F.transform(bits, lambda k: F.date_add("month", k))).alias("last_view_date")))
    latest = seen.agg(F.max("last_view_date")).first()[0]
    following = F.lead("last_view_date").over(Window.partitionBy("platform", "user_id").orderBy("last_view_date"))
    alert = F.date_add("last_view_date", days)
    return (seen.select("platform", "user_id", "last_view_date", alert.alias("alert_date"), following.alias("returned_on"))
            .where((F.col("alert_date") <= F.lit(latest).cast("date"))
                   & (F.col("returned_on").isNull() | (F.col("returned_on") > F.col("alert_date")))))


def start_silence_alerts(spark: SparkSession, feed_dir: str, target: str, checkpoint: str, days: int = 30,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the alerts over the ``title_views`` feed; with ``available_now`` they stop once it is drained."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        reach.add_days(batch, f"{target}/days")
        write_version(silences(reach.read_summaries(spark, f"{target}/days"), days), f"{target}/alerts", f"batch{batch_id}")

    writer = (read_feed(spark, feed_dir, "title_views", max_files_per_trigger)
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts as of the last batch; none before the first."""
    newest = newest_version(spark, f"{target}/alerts")
    return spark.read.schema(ALERTS_SCHEMA).parquet(newest) if newest else spark.createDataFrame([], ALERTS_SCHEMA)


# Reference SQL (DuckDB): the alerts once the whole table has been read.
SILENT_VIEWER_ALERTS_SQL = """
WITH seen AS (SELECT DISTINCT platform, user_id, view_date FROM title_views WHERE user_id IS NOT NULL AND view_date IS NOT NULL),
pauses AS (SELECT *, lead(view_date) OVER (PARTITION BY platform, user_id ORDER BY view_date) AS returned_on FROM seen)
SELECT platform, user_id, view_date AS last_view_date, view_date + 30 AS alert_date, returned_on FROM pauses
WHERE view_date + 30 <= (SELECT max(view_date) FROM seen) AND (returned_on IS NULL OR returned_on > view_date + 30)
"""
