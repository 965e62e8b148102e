"""The rhythm of viewing: days in a row on which viewers watch, and days that break a platform's weekly pattern."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.operators.state import KEY


def viewing_streaks(title_views: DataFrame, today: date) -> DataFrame:
    """Each viewer's longest run of consecutive viewing days up to ``today``, and the run that ``today`` belongs to.

    Returns ``platform, user_id, viewing_days, longest_streak, longest_from,
    current_streak``. The earliest of equally long runs counts as the longest;
    ``current_streak`` is 0 for viewers who have not watched today. Rows without
    a viewer or a day are left out.
    """
    days = (title_views.where(F.col("platform").isNotNull() & F.col("user_id").isNotNull() & (F.col("view_date") <= F.lit(today)))
            .select(*KEY, "view_date").distinct())
    # Days in a row keep the same distance from their place among the viewer's days.
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy("view_date"))
    runs = (days.withColumn("run", F.date_sub("view_date", place)).groupBy(*KEY, "run")
            .agg(F.count("*").alias("days"), F.min("view_date").alias("first"), F.max("view_date").alias("last")))
    longest = F.max_by("first", F.struct("days", -F.unix_date("first")))
    return runs.groupBy(*KEY).agg(
        F.sum("days").alias("viewing_days"), F.max("days").alias("longest_streak"), longest.alias("longest_from"),
        F.sum(F.when(F.col("last") == F.lit(today), F.col("days")).otherwise(0)).alias("current_streak"))


def unusual_viewing_days(title_views: DataFrame, times: int = 5) -> DataFrame:
    """Minutes watched on each platform and day, against the median of that weekday.

    Returns ``platform, view_date, watch_mins, usual_mins, unusual``. A day is
    unusual when it is further from its weekday's median than ``times`` the
    median distance of the platform's days. Medians hardly move with the outliers
    themselves. Days without viewing, between a platform's first and last, count
    as 0 minutes, so an outage shows.
    """
    watched = (title_views.where("platform IS NOT NULL AND view_date IS NOT NULL").groupBy("platform", "view_date")
               .agg(F.coalesce(F.sum("watch_mins"), F.lit(0)).alias("watch_mins")))
    # From here on there is one row per platform and day.
    calendar = watched.groupBy("platform").agg(F.explode(F.sequence(F.min("view_date"), F.max("view_date"))).alias("view_date"))
    days = calendar.join(watched, ["platform", "view_date"], "left").fillna(0, ["watch_mins"])
    usual = F.median("watch_mins").over(Window.partitionBy("platform", F.weekday("view_date")))
    days = days.withColumn("usual_mins", usual).withColumn("off", F.abs(F.col("watch_mins") - F.col("usual_mins")))
    spread = F.median("off").over(Window.partitionBy("platform"))
    return days.withColumn("unusual", F.col("off") > times * spread).drop("off")


# Reference SQL (DuckDB).
VIEWING_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT platform, user_id, view_date FROM title_views
  WHERE platform IS NOT NULL AND user_id IS NOT NULL AND view_date <= DATE '2024-11-30'),
begun AS (
  SELECT *, view_date - coalesce(lag(view_date) OVER viewer, view_date - 2) > 1 AS begins
  FROM days WINDOW viewer AS (PARTITION BY platform, user_id ORDER BY view_date)),
runs AS (
  SELECT platform, user_id, count(*) AS days, min(view_date) AS first, max(view_date) AS last
  FROM (SELECT *, sum(begins::int) OVER (PARTITION BY platform, user_id ORDER BY view_date) AS run FROM begun)
  GROUP BY platform, user_id, run)
SELECT platform, user_id, CAST(sum(days) AS BIGINT) AS viewing_days, max(days) AS longest_streak,
       arg_min(first, (-days, first)) AS longest_from,
       CAST(coalesce(sum(days) FILTER (last = DATE '2024-11-30'), 0) AS BIGINT) AS current_streak
FROM runs GROUP BY platform, user_id
"""

UNUSUAL_VIEWING_DAYS_SQL = """
WITH span AS (
  SELECT platform, CAST(unnest(generate_series(min(view_date), max(view_date), INTERVAL 1 DAY)) AS DATE) AS view_date
  FROM title_views WHERE view_date IS NOT NULL GROUP BY platform),
days AS (
  SELECT s.platform, s.view_date, CAST(coalesce(sum(watch_mins), 0) AS BIGINT) AS watch_mins
  FROM span s LEFT JOIN title_views v ON v.platform = s.platform AND v.view_date = s.view_date GROUP BY ALL),
usual AS (
  SELECT platform, isodow(view_date) AS weekday, median(watch_mins) AS usual_mins FROM days GROUP BY ALL),
off AS (
  SELECT d.*, usual_mins, abs(watch_mins - usual_mins) AS off
  FROM days d JOIN usual u ON u.platform = d.platform AND u.weekday = isodow(view_date)),
spread AS (SELECT platform, median(off) AS spread FROM off GROUP BY platform)
SELECT platform, view_date, watch_mins, usual_mins, off > 5 * spread AS unusual FROM off JOIN spread USING (platform)
"""
