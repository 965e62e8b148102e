"""Per-viewer analyses over ``content_consumption``.

A viewer is a (platform, user_id) with a non-null id in the viewing table,
whether or not it is a known subscriber.  Its total is the sum of its
non-null minutes (negative values added as they are, 0 when all are null).
Per-viewer totals are aggregated first -- partial aggregation keeps a hot
shared account to one row per task before the shuffle -- and every later
step works on one row per viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import pct
from subscription_analytics.functions.sqltext import pct_sql
from subscription_analytics.operators.ranking import value_positions


def viewer_totals(views: DataFrame) -> DataFrame:
    """One row per viewer: ``view_rows``, ``total_mins`` (0 when all minutes are null)."""
    return (views.where(F.col("user_id").isNotNull())
            .groupBy("platform", "user_id")
            .agg(F.count(F.lit(1)).alias("view_rows"),
                 F.coalesce(F.sum("total_watch_time_mins"), F.lit(0)).alias("total_mins")))


def user_watch_totals(views: DataFrame) -> DataFrame:
    """Per-viewer summary: viewing rows, total minutes and distinct device types used."""
    return (views.where(F.col("user_id").isNotNull())
            .groupBy("platform", "user_id")
            .agg(F.count(F.lit(1)).alias("view_rows"),
                 F.coalesce(F.sum("total_watch_time_mins"), F.lit(0)).alias("total_mins"),
                 F.count_distinct("device_type").alias("devices")))


def top_watchers(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` viewers with most minutes per platform, ties by user id.

    ``row_number() <= k`` lets Spark keep only each task's local top ``k``
    before the shuffle, so at most ``k`` rows per task and platform move.
    """
    ranked = viewer_totals(views).withColumn(
        "watcher_rank",
        F.row_number().over(Window.partitionBy("platform").orderBy(F.desc("total_mins"), F.asc("user_id"))))
    return (ranked.where(F.col("watcher_rank") <= k)
            .select("platform", F.col("watcher_rank").cast("int").alias("watcher_rank"),
                    "user_id", F.col("total_mins").cast("long").alias("total_mins"))
            .orderBy("platform", "watcher_rank"))


def primary_devices(views: DataFrame) -> DataFrame:
    """One row per viewer with a known device: ``primary_device``, ``device_mins``, ``all_mins``.

    The primary device has most minutes, ties to the smallest device name.
    Both steps aggregate, so a hot account is one row per task before each
    shuffle.
    """
    per_device = (views.where(F.col("user_id").isNotNull() & F.col("device_type").isNotNull())
                  .groupBy("platform", "user_id", "device_type")
                  .agg(F.coalesce(F.sum("total_watch_time_mins"), F.lit(0)).alias("mins")))
    # The smallest (-mins, device) is the largest minutes, then the smallest name.
    best = F.min(F.struct((-F.col("mins")).alias("neg"), F.col("device_type").alias("device")))
    return (per_device.groupBy("platform", "user_id")
            .agg(best.alias("_best"), F.sum("mins").alias("all_mins"))
            .select("platform", "user_id", F.col("_best.device").alias("primary_device"),
                    (-F.col("_best.neg")).alias("device_mins"), "all_mins"))


def primary_device(views: DataFrame) -> DataFrame:
    """Each viewer's device with most minutes (ties to the smallest device name) and its share."""
    return (primary_devices(views)
            .select("platform", "user_id", "primary_device", "device_mins",
                    pct(F.col("device_mins"), F.col("all_mins")).alias("share_pct")))


def multi_device_users(views: DataFrame) -> DataFrame:
    """Viewers using two or more distinct device types (exact text), per platform."""
    per_viewer = (views.where(F.col("user_id").isNotNull())
                  .groupBy("platform", "user_id")
                  .agg(F.count_distinct("device_type").alias("_devices")))
    counted = per_viewer.groupBy("platform").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count(F.when(F.col("_devices") >= 2, 1)).alias("multi_device_viewers"))
    return (counted.withColumn("multi_device_pct", pct(F.col("multi_device_viewers"), F.col("viewers")))
            .orderBy("platform"))


def heavy_user_share(views: DataFrame, top_fraction_pct: int = 1) -> DataFrame:
    """Share of each platform's minutes watched by its top ``top_fraction_pct`` percent of viewers.

    The top group is ``ceil(n * pct / 100)`` viewers by total.  Its minutes
    follow from how many viewers have each total; of a total that straddles the
    cut, as many count as are needed.
    """
    totals = value_positions(viewer_totals(views), "platform", "total_mins")
    cut = F.ceil(F.col("size") * top_fraction_pct / F.lit(100)).cast("long")
    above = F.col("size") - F.col("before") - F.col("n")
    taken = F.greatest(F.least(cut - above, F.col("n")), F.lit(0))
    return (totals.groupBy("platform")
            .agg(F.max("size").alias("viewers"), F.max(cut).alias("top_viewers"),
                 F.sum(taken * F.col("total_mins")).alias("top_mins"),
                 F.sum(F.col("n") * F.col("total_mins")).alias("all_mins"))
            .withColumn("top_share_pct", pct(F.col("top_mins"), F.col("all_mins")))
            .orderBy("platform"))


def watch_time_deciles(views: DataFrame, bands: int = 10) -> DataFrame:
    """Split each platform's viewers into equal-count bands by total minutes (band 1 lowest).

    Of n viewers, the one at position r by total is in band ``ceil(bands * r / n)``.
    Viewers with the same total are spread over bands by arithmetic.
    """
    totals = value_positions(viewer_totals(views), "platform", "total_mins")

    def last_position(band):
        return F.floor(F.col("size") * band / bands)

    def band_of(position):
        return F.ceil(position * bands / F.col("size")).cast("int")

    split = totals.withColumn("decile", F.explode(F.sequence(
        band_of(F.col("before") + 1), band_of(F.col("before") + F.col("n")))))
    members = (F.least(F.col("before") + F.col("n"), last_position(F.col("decile")))
               - F.greatest(F.col("before"), last_position(F.col("decile") - 1)))
    return (split.withColumn("viewers", members).where("viewers > 0")
            .groupBy("platform", "decile")
            .agg(F.sum(F.col("viewers") * F.col("total_mins")).alias("total_mins"), F.sum("viewers").alias("viewers"),
                 F.min("total_mins").alias("min_mins"), F.max("total_mins").alias("max_mins"))
            .select("platform", "decile", "viewers", "min_mins", "max_mins", "total_mins")
            .orderBy("platform", "decile"))


def approx_viewer_minutes_quantiles(views: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-viewer total minutes, per platform.

    ``percentile_approx`` merges fixed-size sketches, so no platform's values
    are gathered in one place; rank error is about ``1 / accuracy``.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    sketched = (viewer_totals(views).groupBy("platform")
                .agg(F.percentile_approx("total_mins", list(quantiles), accuracy).alias("_values")))
    return (sketched.select("platform", F.posexplode("_values").alias("_i", "value"))
            .select("platform", qs[F.col("_i")].alias("q"), F.col("value").cast("long").alias("value"))
            .orderBy("platform", "q"))


# Reference SQL (DuckDB) stating each analysis's result independently of the Spark code.

_VIEWER_TOTALS = """
SELECT platform, user_id, count(*) AS view_rows, coalesce(sum(total_watch_time_mins), 0) AS total_mins,
       count(DISTINCT device_type) AS devices
FROM content_consumption WHERE user_id IS NOT NULL GROUP BY ALL
"""

USER_WATCH_TOTALS_SQL = f"""
SELECT platform, user_id, CAST(view_rows AS BIGINT) AS view_rows, CAST(total_mins AS BIGINT) AS total_mins,
       CAST(devices AS BIGINT) AS devices
FROM ({_VIEWER_TOTALS})
"""

TOP_WATCHERS_SQL = f"""
WITH r AS (
  SELECT platform, user_id, total_mins,
         row_number() OVER (PARTITION BY platform ORDER BY total_mins DESC, user_id ASC) AS rn
  FROM ({_VIEWER_TOTALS}))
SELECT platform, CAST(rn AS INTEGER) AS watcher_rank, user_id, CAST(total_mins AS BIGINT) AS total_mins
FROM r WHERE rn <= 10
"""

PRIMARY_DEVICE_SQL = f"""
WITH d AS (
  SELECT platform, user_id, device_type, coalesce(sum(total_watch_time_mins), 0) AS mins
  FROM content_consumption WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY platform, user_id ORDER BY mins DESC, device_type ASC) AS rn,
         sum(mins) OVER (PARTITION BY platform, user_id) AS all_mins
  FROM d)
SELECT platform, user_id, device_type AS primary_device, CAST(mins AS BIGINT) AS device_mins,
       {pct_sql("mins", "all_mins")} AS share_pct
FROM r WHERE rn = 1
"""

MULTI_DEVICE_USERS_SQL = f"""
WITH v AS ({_VIEWER_TOTALS})
SELECT platform, CAST(count(*) AS BIGINT) AS viewers,
       CAST(count_if(devices >= 2) AS BIGINT) AS multi_device_viewers,
       {pct_sql("count_if(devices >= 2)", "count(*)")} AS multi_device_pct
FROM v GROUP BY platform
"""

HEAVY_USER_SHARE_SQL = f"""
WITH v AS ({_VIEWER_TOTALS}),
r AS (
  SELECT platform, total_mins,
         row_number() OVER (PARTITION BY platform ORDER BY total_mins DESC, user_id ASC) AS rn,
         count(*) OVER (PARTITION BY platform) AS n
  FROM v),
a AS (
  SELECT platform, max(n) AS viewers, CAST(ceil(max(n) / 100.0) AS BIGINT) AS top_viewers,
         sum(CASE WHEN rn <= ceil(n / 100.0) THEN total_mins ELSE 0 END) AS top_mins, sum(total_mins) AS all_mins
  FROM r GROUP BY platform)
SELECT platform, CAST(viewers AS BIGINT) AS viewers, top_viewers, CAST(top_mins AS BIGINT) AS top_mins,
       CAST(all_mins AS BIGINT) AS all_mins, {pct_sql("top_mins", "all_mins")} AS top_share_pct
FROM a
"""

WATCH_TIME_DECILES_SQL = f"""
WITH v AS ({_VIEWER_TOTALS}),
r AS (
  SELECT platform, total_mins,
         row_number() OVER (PARTITION BY platform ORDER BY total_mins ASC, user_id ASC) AS pos,
         count(*) OVER (PARTITION BY platform) AS n
  FROM v),
b AS (
  SELECT platform, CAST((pos * 10 + n - 1) // n AS INTEGER) AS decile, count(*) AS viewers,
         min(total_mins) AS min_mins, max(total_mins) AS max_mins, sum(total_mins) AS total_mins
  FROM r GROUP BY ALL)
SELECT platform, decile, CAST(viewers AS BIGINT) AS viewers, CAST(min_mins AS BIGINT) AS min_mins,
       CAST(max_mins AS BIGINT) AS max_mins, CAST(total_mins AS BIGINT) AS total_mins
FROM b
"""
