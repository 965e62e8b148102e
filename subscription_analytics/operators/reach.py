"""How many different viewers any days reached, from stored summaries.

A summary row holds the days of one month on which a viewer watched, one bit
each. Bits combine by OR, so new days are simply added as further rows, and a
day that is added twice changes nothing. Distinct viewers of any set of days are
those with a bit in it, whatever segments they are counted by.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_analytics.operators.accounts import CLEAN_SUBSCRIBERS_SQL

SUMMARY_SCHEMA = "platform string, user_id string, month date, days int"


def summarise_days(views: DataFrame) -> DataFrame:
    """One row per viewer and month with a bit for each day of viewing: ``platform, user_id, month, days``."""
    bit = F.expr("shiftleft(1, dayofmonth(view_date) - 1)")
    return (views.where("platform IS NOT NULL AND user_id IS NOT NULL AND view_date IS NOT NULL")
            .groupBy("platform", "user_id", F.trunc("view_date", "month").alias("month")).agg(F.bit_or(bit).alias("days")))


def add_days(views: DataFrame, target: str) -> None:
    """Add the days in ``views`` to the summaries at ``target``, which later days may follow."""
    summarise_days(views).write.mode("append").parquet(target)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    """The summaries at ``target``; several rows of a viewer and month add up by OR."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(target)


def viewers_reached(summaries: DataFrame, accounts: DataFrame, days: Iterable[date], by: Iterable[str]) -> DataFrame:
    """Distinct viewers on any of ``days`` per value of the ``by`` columns of ``accounts`` (``platform`` included or not)."""
    wanted: dict[date, int] = {}
    for day in days:
        wanted[day.replace(day=1)] = wanted.get(day.replace(day=1), 0) | 1 << day.day - 1
    hit: Column = F.lit(False)
    for month, bits in wanted.items():
        hit = hit | ((F.col("month") == F.lit(month)) & (F.col("days").bitwiseAND(F.lit(bits)) != 0))
    viewers = summaries.where(hit).select("platform", "user_id").distinct()
    return viewers.join(accounts, ["platform", "user_id"], "left").groupBy(*by).agg(F.count("*").alias("viewers"))


def audience_reach(summaries: DataFrame, accounts: DataFrame, first_month: date, months: int) -> DataFrame:
    """Distinct viewers per segment for every run of whole months within ``months`` months from ``first_month``.

    Each viewer becomes one bit mask of months. Viewers are counted per segment and
    mask, and only these counts are spread over the periods they fall in.
    """
    start = first_month.year * 12 + first_month.month
    at = F.year("month") * 12 + F.month("month") - start
    masks = (summaries.withColumn("at", at).where((F.col("days") != 0) & F.col("at").between(0, months - 1))
             .groupBy("platform", "user_id").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("mask")))
    counts = (masks.join(accounts.select("platform", "user_id", "age_group", "city_tier"), ["platform", "user_id"], "left")
              .groupBy("platform", "age_group", "city_tier", "mask").agg(F.count("*").alias("n")))
    first_day = [date((start + k - 1) // 12, (start + k - 1) % 12 + 1, 1) for k in range(months)]
    periods = F.array(*[F.struct(F.lit(first_day[i]).alias("first_month"), F.lit(first_day[j]).alias("last_month"),
                                 F.lit((1 << j + 1) - (1 << i)).cast("long").alias("bits"))
                        for i in range(months) for j in range(i, months)])
    return (counts.select("*", F.explode(periods).alias("period"))
            .where(F.col("mask").bitwiseAND(F.col("period.bits")) != 0)
            .groupBy("platform", "age_group", "city_tier", F.col("period.first_month").alias("first_month"),
                     F.col("period.last_month").alias("last_month")).agg(F.sum("n").alias("viewers")))


# Reference SQL (DuckDB): distinct viewers counted from the raw viewing, period by period.
AUDIENCE_REACH_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
months AS (SELECT (DATE '2024-01-01' + to_months(k::int))::date AS m FROM range(11) r(k)),
periods AS (SELECT a.m AS first_month, b.m AS last_month FROM months a JOIN months b ON a.m <= b.m)
SELECT v.platform, age_group, city_tier, first_month, last_month, count(DISTINCT v.user_id) AS viewers
FROM title_views v JOIN periods ON date_trunc('month', v.view_date) BETWEEN first_month AND last_month
LEFT JOIN clean c ON c.platform = v.platform AND c.user_id = v.user_id
WHERE v.user_id IS NOT NULL GROUP BY ALL
"""
