"""Analyses of viewing by title and day.

Title tracking is opt-in, so these describe the viewers who take part.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import pct, ratio
from subscription_analytics.functions.sqltext import pct_sql, ratio_sql
from subscription_analytics.operators.state import KEY, SUBSCRIBER_CURRENT_STATE_SQL, latest_records

_GROUP = ("platform", "language", "content_type")


def content_demand(title_views: DataFrame, contents: DataFrame) -> DataFrame:
    """What is watched against what is listed, per platform, language and content type.

    A title listed in several groups counts fully in each.  Views of titles
    that are not listed are left out.
    """
    listed = contents.select(*_GROUP, "content_id").distinct()
    views = title_views.where("content_id IS NOT NULL")
    minutes = (views.groupBy("platform", "content_id")
               .agg(F.coalesce(F.sum("watch_mins"), F.lit(0)).alias("mins"), F.lit(1).alias("seen")))
    titles = (listed.join(minutes, ["platform", "content_id"], "left")
              .groupBy(*_GROUP).agg(F.count("content_id").alias("listed"), F.count("seen").alias("watched"),
                                    F.lit(0).cast("long").alias("viewers"),
                                    F.coalesce(F.sum("mins"), F.lit(0)).alias("mins")))
    # Each viewer and title meet the listings once, however often the title was watched.
    viewers = (views.where("user_id IS NOT NULL").select(*KEY, "content_id").distinct()
               .join(listed, ["platform", "content_id"]).select(*_GROUP, "user_id").distinct()
               .groupBy(*_GROUP).agg(F.lit(0).cast("long").alias("listed"), F.lit(0).cast("long").alias("watched"),
                                     F.count("*").alias("viewers"), F.lit(0).cast("long").alias("mins")))
    platform = Window.partitionBy("platform")
    return (titles.union(viewers).groupBy(*_GROUP)
            .agg(F.sum("listed").alias("listed_titles"), F.sum("watched").alias("watched_titles"),
                 F.sum("viewers").alias("viewers"), F.sum("mins").alias("watch_mins"))
            .withColumn("title_share_pct", pct("listed_titles", F.sum("listed_titles").over(platform)))
            .withColumn("watch_share_pct", pct("watch_mins", F.sum("watch_mins").over(platform))))


def daily_active_viewers(title_views: DataFrame, first_day: str = "2024-01-01", last_day: str = "2024-11-30",
                         trailing_days: int = 30) -> DataFrame:
    """Viewers of each day and of the days up to it, with their ratio and the day's minutes.

    A viewer counts from a day of viewing until the next one or until the
    trailing period is over.  Running sums of these beginnings and ends give
    each day's viewers, so nothing is repeated for every day of the period.
    """
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    days = (title_views.where(F.col("view_date").between(first - timedelta(trailing_days - 1), last))
            .groupBy(*KEY, "view_date").agg(F.sum("watch_mins").alias("mins")))
    following = F.lead("view_date").over(Window.partitionBy(*KEY).orderBy("view_date"))
    known = F.col("user_id").isNotNull().cast("long")
    none = F.lit(0).cast("long")
    until = F.date_add("view_date", trailing_days)
    events = (days.withColumn("until", F.least(until, following))
              .select("platform", F.inline(F.array(
                  F.struct(F.col("view_date").alias("day"), known.alias("seen"), known.alias("change"),
                           F.coalesce("mins", none).alias("mins")),
                  F.struct(F.col("until").alias("day"), none.alias("seen"), (-known).alias("change"),
                           none.alias("mins")))))
              # What happens before the period is in force on its first day.
              .withColumn("before", F.col("day") < F.lit(first))
              .groupBy("platform", F.greatest("day", F.lit(first)).alias("view_date"))
              .agg(F.sum(F.when(~F.col("before"), F.col("seen"))).alias("seen"), F.sum("change").alias("change"),
                   F.sum(F.when(~F.col("before"), F.col("mins"))).alias("mins")))
    grid = (title_views.select("platform").distinct()
            .select("platform", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("view_date")))
    up_to = Window.partitionBy("platform").orderBy("view_date").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(events, ["platform", "view_date"], "left")
            .select("platform", "view_date", F.coalesce("seen", none).alias("daily_viewers"),
                    F.coalesce(F.sum("change").over(up_to), none).alias("monthly_viewers"),
                    F.coalesce("mins", none).alias("watch_mins"))
            .select("platform", "view_date", "daily_viewers", "monthly_viewers",
                    pct("daily_viewers", "monthly_viewers").alias("stickiness_pct"), "watch_mins"))


def viewing_before_inactivity(subscribers: DataFrame, title_views: DataFrame, first_day: str = "2024-04-01",
                              last_day: str = "2024-11-30", weeks: int = 12) -> DataFrame:
    """Viewing in each of the last weeks before subscribers became inactive, per platform.

    Counts those who left in the period, had signed up before the weeks looked
    at, and take part in title tracking.
    """
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    left = (latest_records(subscribers)
            .where(F.col("last_active_date").between(first, last)
                   & (F.datediff("last_active_date", "subscription_date") >= 7 * weeks))
            .select(*KEY, "last_active_date"))
    days = (title_views.where("user_id IS NOT NULL").groupBy(*KEY, "view_date")
            .agg(F.coalesce(F.sum("watch_mins"), F.lit(0)).alias("mins")))
    week = F.ceil(F.datediff("last_active_date", "view_date") / 7)
    leavers = (left.join(days, [*KEY]).withColumn("week", week).groupBy(*KEY)
               .agg(*[F.sum(F.when(F.col("week") == w, F.col("mins"))).alias(f"mins_{w}") for w in range(1, weeks + 1)]))
    return (leavers.groupBy("platform")
            .agg(F.count("*").alias("leavers"), F.array(*[
                F.struct(F.lit(w).alias("weeks_before"), F.count(f"mins_{w}").alias("viewing_leavers"),
                         F.coalesce(F.sum(f"mins_{w}"), F.lit(0)).alias("mins")) for w in range(1, weeks + 1)]).alias("weeks"))
            .select("platform", "leavers", F.inline("weeks"))
            .select("platform", "weeks_before", "leavers", "viewing_leavers", ratio("mins", "leavers").alias("avg_mins")))


def hold_back_latest(title_views: DataFrame) -> DataFrame:
    """Titles of each viewer, ``held_back`` marking the one begun last, for viewers with two or more.

    Returns ``platform, user_id, content_id, titles, held_back``; ``titles`` is
    how many the viewer has.  The greatest content_id decides between titles
    begun on one day.
    """
    begun = (title_views.where("user_id IS NOT NULL AND content_id IS NOT NULL AND view_date IS NOT NULL")
             .groupBy(*KEY, "content_id").agg(F.min("view_date").alias("begun")))
    last = begun.groupBy(*KEY).agg(F.max(F.struct("begun", "content_id")).alias("last"), F.count("*").alias("titles"))
    return (begun.join(last, [*KEY])
            .select(*KEY, "content_id", "titles",
                    ((F.col("titles") > 1) & (F.col("content_id") == F.col("last.content_id"))).alias("held_back")))


def recommend_titles(seen: DataFrame, contents: DataFrame, count: int = 10, copies: int = 64) -> DataFrame:
    """The ``count`` best unseen titles for every viewer of two titles or more.

    ``seen`` holds what viewers are known to have watched, as rows of
    ``hold_back_latest``; its ``titles`` counts a held-back title too.
    Viewers share a taste when most of their titles have the same language and
    content type.  A viewer gets the titles that most viewers of that taste
    watch, then those that most viewers of the platform do, then others it
    lists.  Of any ranking, the first ``count`` plus as many as the viewer has
    seen are enough to find ``count`` unseen ones, so each viewer looks up only
    those places.  ``copies`` is over how many join keys the viewers who look up
    one place are spread.
    """
    genres = (contents.where("content_id IS NOT NULL")
              .select("platform", "content_id", F.struct("language", "content_type").alias("taste")).distinct())
    by_taste = seen.join(genres, ["platform", "content_id"], "left").groupBy(*KEY, "taste").agg(F.count("*").alias("n"))
    tastes = by_taste.groupBy(*KEY).agg(F.max_by(
        "taste", F.struct(F.col("taste").isNotNull(), "n", "taste")).alias("taste"))
    viewers = (seen.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("titles").alias("titles"))
               .join(tastes, [*KEY]).select(*KEY, F.to_json("taste").alias("taste"), "n", "titles"))
    watched = seen.join(viewers.select(*KEY, "taste"), [*KEY]).where("taste IS NOT NULL")
    popular = watched.groupBy("platform", "taste", "content_id").agg(F.count("*").alias("viewers"))
    anywhere = (seen.select("platform", "content_id", F.lit(1).alias("viewer"))
                .union(genres.select("platform", "content_id", F.lit(0)).distinct())
                .groupBy("platform", "content_id").agg(F.sum("viewer").alias("viewers"))
                .select("platform", F.lit("").alias("taste"), "content_id", "viewers"))
    place = F.row_number().over(Window.partitionBy("platform", "taste").orderBy(F.desc("viewers"), "content_id"))
    # No viewer looks further down than this, so tasks keep only their own first places before the shuffle.
    deepest = (seen.groupBy(*KEY).count().agg(F.max("count")).first()[0] or 0) + count
    ranking = (popular.union(anywhere).select("platform", "taste", place.alias("place"), "content_id")
               .where(F.col("place") <= deepest))
    wanted = viewers.where("titles > 1").select(*KEY, F.explode(F.array_compact(F.array("taste", F.lit("")))).alias("taste"), "n").select(
        *KEY, "taste", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + count)).alias("place"))
    # Every viewer wants the first places, so each place is joined in several copies that share its viewers.
    ranking = ranking.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    wanted = wanted.withColumn("copy", F.pmod(F.xxhash64("user_id"), F.lit(copies)).cast("int"))
    choices = (wanted.join(ranking, ["platform", "taste", "place", "copy"])
               .groupBy(*KEY, "content_id").agg(F.min(F.struct((F.col("taste") == "").alias("general"), "place")).alias("order"))
               .join(seen.select(*KEY, "content_id"), [*KEY, "content_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy("order"))
    return (choices.withColumn("recommendation_rank", rank).where(F.col("recommendation_rank") <= count)
            .select(*KEY, "recommendation_rank", "content_id"))


# Reference SQL (DuckDB) stating each result independently of the Spark code.

CONTENT_DEMAND_SQL = f"""
WITH listed AS (SELECT DISTINCT platform, language, content_type, content_id FROM contents),
matched AS (
  SELECT l.platform, l.language, l.content_type, count(DISTINCT l.content_id) AS listed_titles,
         count(DISTINCT CASE WHEN v.platform IS NOT NULL THEN l.content_id END) AS watched_titles,
         count(DISTINCT v.user_id) AS viewers, CAST(coalesce(sum(v.watch_mins), 0) AS BIGINT) AS watch_mins
  FROM listed l LEFT JOIN title_views v ON v.platform = l.platform AND v.content_id = l.content_id GROUP BY ALL)
SELECT *, {pct_sql("listed_titles", "sum(listed_titles) OVER (PARTITION BY platform)")} AS title_share_pct,
       {pct_sql("watch_mins", "sum(watch_mins) OVER (PARTITION BY platform)")} AS watch_share_pct
FROM matched
"""

DAILY_ACTIVE_VIEWERS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-11-30', INTERVAL 1 DAY)) AS DATE) AS d),
counts AS (
  SELECT p.platform, d AS view_date, count(DISTINCT CASE WHEN v.view_date = d THEN v.user_id END) AS daily_viewers,
         count(DISTINCT v.user_id) AS monthly_viewers,
         CAST(coalesce(sum(CASE WHEN v.view_date = d THEN v.watch_mins END), 0) AS BIGINT) AS watch_mins
  FROM (SELECT DISTINCT platform FROM title_views) p CROSS JOIN days
  LEFT JOIN title_views v ON v.platform = p.platform AND v.view_date BETWEEN d - 29 AND d GROUP BY ALL)
SELECT platform, view_date, daily_viewers, monthly_viewers,
       {pct_sql("daily_viewers", "monthly_viewers")} AS stickiness_pct, watch_mins
FROM counts
"""

VIEWING_BEFORE_INACTIVITY_SQL = f"""
WITH latest AS ({SUBSCRIBER_CURRENT_STATE_SQL}),
leavers AS (
  SELECT platform, user_id, last_active_date FROM latest l
  WHERE last_active_date BETWEEN DATE '2024-04-01' AND DATE '2024-11-30' AND last_active_date - subscription_date >= 84
    AND EXISTS (SELECT 1 FROM title_views v WHERE v.platform = l.platform AND v.user_id = l.user_id)),
weeks AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS w),
viewing AS (
  SELECT l.platform, w, count(DISTINCT l.user_id) AS leavers,
         count(DISTINCT CASE WHEN v.view_date IS NOT NULL THEN l.user_id END) AS viewing_leavers,
         coalesce(sum(v.watch_mins), 0) AS mins
  FROM leavers l CROSS JOIN weeks LEFT JOIN title_views v ON v.platform = l.platform AND v.user_id = l.user_id
    AND v.view_date BETWEEN l.last_active_date - 7 * w AND l.last_active_date - 7 * w + 6
  GROUP BY ALL)
SELECT platform, w AS weeks_before, leavers, viewing_leavers, {ratio_sql("mins", "leavers")} AS avg_mins FROM viewing
"""
