"""Activity and viewing analyses.

A subscriber row is *active* when its last-active date is null.  Viewing rows
are matched to subscribers on (platform, user_id) exactly; a null id never
matches.

Scale notes: the viewing table is the largest input and one shared account
can hold a large share of its rows.  Every join to subscribers therefore
first sums viewing per user (and device where needed); Spark's map-side
partial aggregation collapses a hot account before the shuffle, and the join
then sees one row per user.  Subscribers are likewise reduced to one row per
user and group with a multiplicity, which reproduces the row-pair semantics
of joining the raw tables (a repeated subscriber row repeats that user's
minutes) without multiplying rows.  Distinct-user counts run after the
reduction, when each user appears once per group, so a plain count suffices
and no ``Expand`` is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import activity_status, completed_months, hours, pct, ratio
from subscription_analytics.functions.sqltext import months_sql, pct_sql, ratio_sql
from subscription_analytics.operators.ranking import value_positions
from subscription_analytics.operators.viewers import primary_devices


def _viewing_per_user(views: DataFrame, *extra: str) -> DataFrame:
    """Minutes per (platform, user_id[, extra]) over rows with a user id; null when all are null."""
    return (views.where(F.col("user_id").isNotNull())
            .groupBy("platform", "user_id", *extra)
            .agg(F.sum("total_watch_time_mins").alias("mins"),
                 F.count(F.lit(1)).alias("view_rows")))


def _subscriber_multiplicity(subscribers: DataFrame, *keys: str) -> DataFrame:
    """Subscriber rows per (platform, user_id, keys): how often each viewing row joins."""
    return (subscribers.groupBy("platform", "user_id", *keys)
            .agg(F.count(F.lit(1)).alias("sub_rows")))


def activity_rates(subscribers: DataFrame) -> DataFrame:
    """Percent of subscriber rows active and inactive per platform, plan and age group."""
    keys = ["platform", "subscription_plan", "age_group"]
    counted = subscribers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("last_active_date").isNull()).alias("_active"))
    return (counted.select(*keys,
                           pct(F.col("_active"), F.col("_rows")).alias("active_rate_pct"),
                           pct(F.col("_rows") - F.col("_active"), F.col("_rows")).alias("inactive_rate_pct"))
            .orderBy("platform", F.desc("inactive_rate_pct"), "subscription_plan", "age_group"))


def _matched_viewing(subscribers: DataFrame, views: DataFrame, sub_keys: list[str],
                     view_keys: list[str]) -> DataFrame:
    """Per-user viewing joined to per-user subscriber groups, minutes scaled by row pairs."""
    per_user = _viewing_per_user(views, *view_keys)
    subs = _subscriber_multiplicity(subscribers.where(F.col("user_id").isNotNull()), *sub_keys)
    return (per_user.join(subs, ["platform", "user_id"], "inner")
            .withColumn("mins", F.col("mins") * F.col("sub_rows")))


def watch_time(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Hours watched per viewing subscriber, by platform, city tier and device.

    Only viewing rows that match a subscriber count; non-viewers are not in
    the denominator.  Null when a group has no minutes.
    """
    matched = _matched_viewing(subscribers, views, ["city_tier"], ["device_type"])
    return (matched.groupBy("platform", "city_tier", "device_type")
            .agg(F.sum("mins").alias("_mins"), F.count("user_id").alias("_users"))
            .select("platform", "city_tier", "device_type",
                    hours(F.col("_mins"), F.col("_users")).alias("avg_watch_time_hours"))
            .orderBy(F.desc_nulls_last("avg_watch_time_hours"), "platform", "city_tier", "device_type"))


def device_watch_totals(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Total hours and distinct viewers per device on each platform (matched viewing only)."""
    matched = _matched_viewing(subscribers, views, [], ["device_type"])
    return (matched.groupBy("platform", "device_type")
            .agg(F.count("user_id").alias("viewers"), F.sum("mins").alias("_mins"))
            .select("platform", "device_type", "viewers",
                    ratio(F.col("_mins"), F.lit(60)).alias("total_watch_hours"))
            .orderBy("platform", "device_type"))


def watch_time_by_plan(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Hours watched per viewing subscriber by platform and sign-up plan."""
    matched = _matched_viewing(subscribers, views, ["subscription_plan"], [])
    return (matched.groupBy("platform", "subscription_plan")
            .agg(F.count("user_id").alias("viewers"), F.sum("mins").alias("_mins"))
            .select("platform", "subscription_plan", "viewers",
                    hours(F.col("_mins"), F.col("viewers")).alias("avg_watch_time_hours"))
            .orderBy("platform", "subscription_plan"))


def _subscribers_with_viewing(subscribers: DataFrame, views: DataFrame, keys: list[str]) -> DataFrame:
    """Every subscriber group row left-joined to its user's total minutes (null for non-viewers)."""
    per_user = _viewing_per_user(views).select("platform", "user_id", "mins")
    subs = _subscriber_multiplicity(
        subscribers.withColumn("user_status", activity_status()), *keys)
    return (subs.join(per_user, ["platform", "user_id"], "left")
            .withColumn("mins", F.col("mins") * F.col("sub_rows")))


def inactivity_watch_time(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Inactivity rate and hours per subscriber, non-viewers included, by status, plan and age.

    As status is a grouping key, the rate is always 0 or 100; see
    ``inactivity_by_plan`` and ``inactivity_by_age`` for the useful rates.
    """
    keys = ["user_status", "subscription_plan", "age_group"]
    joined = _subscribers_with_viewing(subscribers, views, keys)
    return (joined.groupBy("platform", *keys)
            .agg(F.count("user_id").alias("_users"),
                 F.count(F.when(F.col("user_status") == "Inactive", F.col("user_id"))).alias("_inactive"),
                 F.sum("mins").alias("_mins"))
            .select("platform", *keys,
                    pct(F.col("_inactive"), F.col("_users")).alias("inactivity_rate_pct"),
                    hours(F.col("_mins"), F.col("_users")).alias("avg_watch_time_hours"))
            .orderBy("platform", F.desc_nulls_last("inactivity_rate_pct"), *keys))


def engagement_gap(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """How many times more an active subscriber watches than an inactive one, per platform."""
    joined = _subscribers_with_viewing(subscribers, views, ["user_status"])
    active = F.col("user_status") == "Active"
    per_platform = joined.groupBy("platform").agg(
        F.coalesce(F.sum(F.when(active, F.col("mins"))), F.lit(0)).alias("a_mins"),
        F.coalesce(F.sum(F.when(~active, F.col("mins"))), F.lit(0)).alias("i_mins"),
        F.count(F.when(active, F.col("user_id"))).alias("a_users"),
        F.count(F.when(~active, F.col("user_id"))).alias("i_users"))
    a_m, i_m = F.col("a_mins").cast("decimal(38,0)"), F.col("i_mins").cast("decimal(38,0)")
    return (per_platform.select(
        "platform",
        hours(F.col("a_mins"), F.col("a_users")).alias("active_hours"),
        hours(F.col("i_mins"), F.col("i_users")).alias("inactive_hours"),
        ratio(a_m * F.col("i_users"), i_m * F.col("a_users")).alias("watch_ratio"))
        .orderBy("platform"))


def inactivity_by(subscribers: DataFrame, key: str) -> DataFrame:
    """Share of each group's distinct users with an inactive row, per platform and ``key``.

    Users are reduced to one row per group with an inactive flag first, so the
    two distinct counts become plain counts.
    """
    per_user = (subscribers.groupBy("platform", key, "user_id")
                .agg(F.max(F.col("last_active_date").isNotNull().cast("int")).alias("_inactive")))
    return (per_user.groupBy("platform", key)
            .agg(F.count("user_id").alias("users"),
                 F.count(F.when(F.col("_inactive") == 1, F.col("user_id"))).alias("inactive_users"))
            .select("platform", key, "users", "inactive_users",
                    pct(F.col("inactive_users"), F.col("users")).alias("inactivity_rate_pct"))
            .orderBy("platform", key))


def inactivity_by_plan(subscribers: DataFrame) -> DataFrame:
    """Share of each sign-up plan's users who are inactive, per platform."""
    return inactivity_by(subscribers, "subscription_plan")


def inactivity_by_age(subscribers: DataFrame) -> DataFrame:
    """Share of each age group's users who are inactive, per platform."""
    return inactivity_by(subscribers, "age_group")


def inactivity_by_city_tier(subscribers: DataFrame) -> DataFrame:
    """Share of each city tier's users who are inactive, per platform: where re-engagement pays most."""
    return inactivity_by(subscribers, "city_tier")


def inactivity_by_primary_device(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Share of subscribers inactive, per platform and the device they watch most on.

    Shows whether users who mainly watch on one kind of device stay longer.
    Only subscribers with viewing on a known device count; a user is
    inactive when any of its rows has a last-active date.  Both sides are
    one row per user before the join, so a user with many rows cannot skew
    it.
    """
    status = (subscribers.where(F.col("user_id").isNotNull())
              .groupBy("platform", "user_id")
              .agg(F.max(F.col("last_active_date").isNotNull().cast("int")).alias("_inactive")))
    joined = primary_devices(views).select("platform", "user_id", "primary_device").join(
        status, ["platform", "user_id"], "inner")
    return (joined.groupBy("platform", "primary_device")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("_inactive").alias("inactive_users"))
            .select("platform", "primary_device", "users", "inactive_users",
                    pct(F.col("inactive_users"), F.col("users")).alias("inactivity_rate_pct"))
            .orderBy("platform", "primary_device"))


def device_share_by_age(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Each device's share of an age group's matched minutes, per platform.

    Shows which devices each age group watches on, to weigh app investment.
    Minutes follow the row-pair semantics of the other viewing joins; the
    share divides by the group's total over all devices (null device
    included) and is null when that total is 0.
    """
    matched = _matched_viewing(subscribers, views, ["age_group"], ["device_type"])
    grouped = (matched.groupBy("platform", "age_group", "device_type")
               .agg(F.count("user_id").alias("viewers"), F.sum("mins").alias("_mins")))
    # One row per (platform, age group, device): the window sees a handful of rows.
    group_total = F.sum("_mins").over(Window.partitionBy("platform", "age_group"))
    return (grouped.select("platform", "age_group", "device_type", "viewers",
                           ratio(F.col("_mins"), F.lit(60)).alias("watch_hours"),
                           pct(F.col("_mins"), group_total).alias("share_pct"))
            .orderBy("platform", "age_group", "device_type"))


def reactivation_candidates(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Inactive subscribers who watched more than their platform's median viewer, as win-back targets.

    A user is inactive when any of its rows has a last-active date; its
    minutes are the sum of its viewing rows (0 when all are null).  The
    median is exact, over the platform's subscribers that have viewing: the
    two middle positions are found from how many users have each total.
    Comparing twice a user's minutes with the sum of the middle values keeps
    the test exact in integers.
    """
    per_user = (views.where(F.col("user_id").isNotNull())
                .groupBy("platform", "user_id")
                .agg(F.coalesce(F.sum("total_watch_time_mins"), F.lit(0)).alias("total_watch_mins")))
    subs = (subscribers.where(F.col("user_id").isNotNull())
            .groupBy("platform", "user_id")
            .agg(F.max(F.col("last_active_date").isNotNull()).alias("_inactive"),
                 F.max("last_active_date").alias("last_active_date")))
    viewers = per_user.join(subs, ["platform", "user_id"], "inner")
    totals = value_positions(viewers, "platform", "total_watch_mins")

    def value_at(position):
        here = (F.col("before") < position) & (position <= F.col("before") + F.col("n"))
        return F.sum(F.when(here, F.col("total_watch_mins")))

    lower, upper = F.floor((F.col("size") + 1) / 2), F.floor((F.col("size") + 2) / 2)
    # One row per platform: broadcasting it keeps a platform's users spread over many tasks.
    medians = totals.groupBy("platform").agg((value_at(lower) + value_at(upper)).alias("_median_x2"))
    return (viewers.where(F.col("_inactive"))
            .join(F.broadcast(medians), "platform")
            .where(F.col("total_watch_mins") * 2 > F.col("_median_x2"))
            .select("platform", "user_id", F.col("total_watch_mins").cast("long").alias("total_watch_mins"),
                    (F.col("_median_x2") / F.lit(2)).cast("double").alias("platform_median_mins"),
                    "last_active_date"))


def watch_time_by_tenure(subscribers: DataFrame, views: DataFrame, as_of: str = "2024-11-30",
                         band_months: int = 3) -> DataFrame:
    """Hours watched per subscriber by tenure band, non-viewers included, per platform.

    Shows whether long-standing or new subscribers watch more.  Tenure is the
    completed months from sign-up to the earlier of the last-active date and
    ``as_of``; rows signed up after ``as_of`` or without a date are left out.
    ``tenure_from_months`` is the band's first month (0, 3, 6, ... for
    three-month bands).  Minutes follow the row-pair semantics of the other
    subscriber-viewing joins.
    """
    day = F.lit(as_of).cast("date")
    stop = F.least(F.coalesce(F.col("last_active_date"), day), day)
    months = completed_months(F.col("subscription_date"), stop)
    banded = (subscribers.where(F.col("subscription_date") <= day)
              .withColumn("tenure_from_months",
                          (F.floor(months / band_months) * band_months).cast("int")))
    subs = _subscriber_multiplicity(banded, "tenure_from_months")
    per_user = _viewing_per_user(views).select("platform", "user_id", "mins", "view_rows")
    joined = (subs.join(per_user, ["platform", "user_id"], "left")
              .withColumn("mins", F.col("mins") * F.col("sub_rows")))
    # A viewer is a user with viewing rows, even when all their minutes are null.
    counted = joined.groupBy("platform", "tenure_from_months").agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("view_rows").isNotNull(), F.col("user_id"))).alias("viewers"),
        F.sum("mins").alias("_mins"))
    return (counted.select("platform", "tenure_from_months", "users", "viewers",
                           hours(F.col("_mins"), F.col("users")).alias("avg_watch_time_hours"))
            .orderBy("platform", "tenure_from_months"))


def non_viewers(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Subscribers with no viewing row on their platform, as re-engagement targets."""
    viewers = views.where(F.col("user_id").isNotNull()).select("platform", "user_id").distinct()
    subs = (subscribers.where(F.col("user_id").isNotNull())
            .groupBy("platform", "user_id")
            .agg(F.count(F.lit(1)).alias("subscriber_rows"),
                 F.max(F.col("last_active_date").isNotNull()).alias("any_inactive")))
    return (subs.join(viewers, ["platform", "user_id"], "left_anti"))


def orphan_viewing(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Viewing whose user is unknown to the platform's subscriber table."""
    known = subscribers.where(F.col("user_id").isNotNull()).select("platform", "user_id")
    per_user = _viewing_per_user(views)
    orphans = per_user.join(known, ["platform", "user_id"], "left_anti")
    return (orphans.groupBy("platform")
            .agg(F.sum("view_rows").alias("orphan_rows"),
                 F.count(F.lit(1)).alias("orphan_users"),
                 F.sum("mins").alias("orphan_mins"))
            .orderBy("platform"))


# Reference SQL (DuckDB) stating each analysis's result independently of the Spark code:
# it joins the raw rows, where the Spark code reduces before joining.

ACTIVITY_RATES_SQL = f"""
SELECT platform, subscription_plan, age_group,
       {pct_sql("count_if(last_active_date IS NULL)", "count(*)")} AS active_rate_pct,
       {pct_sql("count_if(last_active_date IS NOT NULL)", "count(*)")} AS inactive_rate_pct
FROM subscribers GROUP BY ALL
"""

WATCH_TIME_SQL = f"""
SELECT c.platform, s.city_tier, c.device_type,
       {ratio_sql("sum(c.total_watch_time_mins)", "count(DISTINCT c.user_id) * 60")} AS avg_watch_time_hours
FROM content_consumption c JOIN subscribers s ON c.platform = s.platform AND c.user_id = s.user_id
GROUP BY ALL
"""

DEVICE_WATCH_TOTALS_SQL = f"""
SELECT c.platform, c.device_type, CAST(count(DISTINCT c.user_id) AS BIGINT) AS viewers,
       {ratio_sql("sum(c.total_watch_time_mins)", "60")} AS total_watch_hours
FROM content_consumption c JOIN subscribers s ON c.platform = s.platform AND c.user_id = s.user_id
GROUP BY ALL
"""

WATCH_TIME_BY_PLAN_SQL = f"""
SELECT c.platform, s.subscription_plan, CAST(count(DISTINCT c.user_id) AS BIGINT) AS viewers,
       {ratio_sql("sum(c.total_watch_time_mins)", "count(DISTINCT c.user_id) * 60")} AS avg_watch_time_hours
FROM content_consumption c JOIN subscribers s ON c.platform = s.platform AND c.user_id = s.user_id
GROUP BY ALL
"""

_STATUS = "CASE WHEN s.last_active_date IS NULL THEN 'Active' ELSE 'Inactive' END"

INACTIVITY_WATCH_TIME_SQL = f"""
SELECT s.platform, {_STATUS} AS user_status, s.subscription_plan, s.age_group,
       {pct_sql(f"count(DISTINCT CASE WHEN {_STATUS} = 'Inactive' THEN s.user_id END)",
                "count(DISTINCT s.user_id)")} AS inactivity_rate_pct,
       {ratio_sql("sum(c.total_watch_time_mins)", "count(DISTINCT s.user_id) * 60")} AS avg_watch_time_hours
FROM subscribers s LEFT JOIN content_consumption c ON s.platform = c.platform AND s.user_id = c.user_id
GROUP BY ALL
"""

ENGAGEMENT_GAP_SQL = f"""
WITH j AS (
  SELECT s.platform, s.last_active_date IS NULL AS active, s.user_id, c.total_watch_time_mins AS mins
  FROM subscribers s LEFT JOIN content_consumption c ON s.platform = c.platform AND s.user_id = c.user_id),
a AS (
  SELECT platform,
         coalesce(sum(CASE WHEN active THEN mins END), 0) AS am,
         coalesce(sum(CASE WHEN NOT active THEN mins END), 0) AS im,
         count(DISTINCT CASE WHEN active THEN user_id END) AS au,
         count(DISTINCT CASE WHEN NOT active THEN user_id END) AS iu
  FROM j GROUP BY platform)
SELECT platform, {ratio_sql("am", "au * 60")} AS active_hours, {ratio_sql("im", "iu * 60")} AS inactive_hours,
       {ratio_sql("am * iu", "im * au")} AS watch_ratio
FROM a
"""


def _inactivity_by_sql(key: str) -> str:
    return f"""
SELECT platform, {key}, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN last_active_date IS NOT NULL THEN user_id END) AS BIGINT) AS inactive_users,
       {pct_sql("count(DISTINCT CASE WHEN last_active_date IS NOT NULL THEN user_id END)",
                "count(DISTINCT user_id)")} AS inactivity_rate_pct
FROM subscribers GROUP BY ALL
"""


INACTIVITY_BY_PLAN_SQL = _inactivity_by_sql("subscription_plan")
INACTIVITY_BY_AGE_SQL = _inactivity_by_sql("age_group")
INACTIVITY_BY_CITY_TIER_SQL = _inactivity_by_sql("city_tier")

DEVICE_SHARE_BY_AGE_SQL = f"""
WITH g AS (
  SELECT c.platform, s.age_group, c.device_type, count(DISTINCT c.user_id) AS viewers,
         sum(c.total_watch_time_mins) AS mins
  FROM content_consumption c JOIN subscribers s ON c.platform = s.platform AND c.user_id = s.user_id
  GROUP BY ALL)
SELECT platform, age_group, device_type, CAST(viewers AS BIGINT) AS viewers,
       {ratio_sql("mins", "60")} AS watch_hours,
       {pct_sql("mins", "sum(mins) OVER (PARTITION BY platform, age_group)")} AS share_pct
FROM g
"""

REACTIVATION_CANDIDATES_SQL = """
WITH v AS (
  SELECT platform, user_id, CAST(coalesce(sum(total_watch_time_mins), 0) AS BIGINT) AS mins
  FROM content_consumption WHERE user_id IS NOT NULL GROUP BY ALL),
s AS (
  SELECT platform, user_id, bool_or(last_active_date IS NOT NULL) AS inactive,
         max(last_active_date) AS last_active_date
  FROM subscribers WHERE user_id IS NOT NULL GROUP BY ALL),
j AS (SELECT v.platform, v.user_id, v.mins, s.inactive, s.last_active_date
      FROM v JOIN s ON v.platform = s.platform AND v.user_id = s.user_id),
m AS (SELECT platform, median(mins) AS med FROM j GROUP BY platform)
SELECT j.platform, j.user_id, CAST(j.mins AS BIGINT) AS total_watch_mins,
       CAST(m.med AS DOUBLE) AS platform_median_mins, j.last_active_date
FROM j JOIN m ON j.platform = m.platform
WHERE j.inactive AND j.mins > m.med
"""

NON_VIEWERS_SQL = """
SELECT s.platform, s.user_id, CAST(count(*) AS BIGINT) AS subscriber_rows,
       bool_or(s.last_active_date IS NOT NULL) AS any_inactive
FROM subscribers s
WHERE s.user_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM content_consumption c WHERE c.platform = s.platform AND c.user_id = s.user_id)
GROUP BY ALL
"""

ORPHAN_VIEWING_SQL = """
SELECT c.platform, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.user_id) AS BIGINT) AS orphan_users,
       CAST(sum(c.total_watch_time_mins) AS BIGINT) AS orphan_mins
FROM content_consumption c
WHERE c.user_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM subscribers s WHERE s.platform = c.platform AND s.user_id = c.user_id)
GROUP BY ALL
"""

_TENURE_STOP = "least(coalesce(last_active_date, DATE '2024-11-30'), DATE '2024-11-30')"

WATCH_TIME_BY_TENURE_SQL = f"""
WITH s AS (
  SELECT platform, user_id,
         CAST(floor(({months_sql("subscription_date", _TENURE_STOP)}) / 3) * 3 AS INTEGER) AS tenure_from_months
  FROM subscribers WHERE subscription_date <= DATE '2024-11-30')
SELECT s.platform, s.tenure_from_months, CAST(count(DISTINCT s.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT c.user_id) AS BIGINT) AS viewers,
       {ratio_sql("sum(c.total_watch_time_mins)", "count(DISTINCT s.user_id) * 60")} AS avg_watch_time_hours
FROM s LEFT JOIN content_consumption c ON s.platform = c.platform AND s.user_id = c.user_id
GROUP BY ALL
"""

INACTIVITY_BY_PRIMARY_DEVICE_SQL = f"""
WITH d AS (
  SELECT platform, user_id, device_type, coalesce(sum(total_watch_time_mins), 0) AS mins
  FROM content_consumption WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL),
p AS (
  SELECT platform, user_id, device_type AS primary_device FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, user_id ORDER BY mins DESC, device_type ASC) AS rn
    FROM d) WHERE rn = 1),
s AS (
  SELECT platform, user_id, max(CASE WHEN last_active_date IS NOT NULL THEN 1 ELSE 0 END) AS inactive
  FROM subscribers WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT p.platform, p.primary_device, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(s.inactive) AS BIGINT) AS inactive_users,
       {pct_sql("sum(s.inactive)", "count(*)")} AS inactivity_rate_pct
FROM p JOIN s ON p.platform = s.platform AND p.user_id = s.user_id
GROUP BY ALL
"""
