"""Plan changes: upgrades, downgrades and where users move.

A subscriber row records its sign-up plan and, when the user changed plan,
the new plan.  Direction comes from the catalogue levels of the two plans on
the row's platform; a plan missing from the catalogue is unranked.
Catalogue lookups are broadcast joins against the validated catalogue, so
the subscriber table is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import hours, pct, ratio
from subscription_analytics.functions.sqltext import pct_sql, ratio_sql
from subscription_analytics.operators.engagement import inactivity_by
from subscription_analytics.operators.markov import STATIONARY_SCHEMA, long_run_share
from subscription_analytics.operators.viewers import viewer_totals
from subscription_analytics.plans.catalogue import PlanCatalogue, classify_plan_changes

# Separator in a path label such as "Free → Basic": space, U+2192 RIGHTWARDS ARROW, space.
PATH_SEPARATOR = " → "


def _changers(subscribers: DataFrame) -> DataFrame:
    return (subscribers.where(F.col("new_subscription_plan").isNotNull())
            .select("platform", "user_id", "subscription_plan", "new_subscription_plan",
                    "plan_change_date"))


def downgrade_trends(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Among users with a new plan and a ranked old plan, how many moved to a lower level.

    The denominator keeps users whose new plan is unchanged or unranked.
    Users are reduced to one row with a downgrade flag before counting, so
    both distinct counts come out of one shuffle.
    """
    ranked = catalogue.with_level(_changers(subscribers), "subscription_plan", "old_level", how="inner")
    ranked = catalogue.with_level(ranked, "new_subscription_plan", "new_level", how="left")
    per_user = (ranked.groupBy("platform", "user_id")
                .agg(F.max((F.col("new_level") < F.col("old_level")).cast("int")).alias("_down")))
    counted = per_user.groupBy("platform").agg(
        F.count(F.when(F.col("_down") == 1, F.col("user_id"))).alias("total_downgrade_count"),
        F.count("user_id").alias("total_users"))
    return (counted.select("platform", "total_downgrade_count", "total_users",
                           pct(F.col("total_downgrade_count"), F.col("total_users")).alias("downgrade_pct"))
            .orderBy(F.desc_nulls_last("downgrade_pct"), "platform"))


def downgrade_by_segment(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Downgrade rate per platform, age group and city tier, to aim retention offers.

    The base is that of ``downgrade_trends``: users with a new plan and a
    ranked old plan.  A user whose rows name two segments counts in each.
    Users are reduced to one row per segment with a downgrade flag first, so
    a user with many rows reaches the counting shuffle as one row.
    """
    keys = ["platform", "age_group", "city_tier"]
    changers = subscribers.where(F.col("new_subscription_plan").isNotNull()).select(
        *keys, "user_id", "subscription_plan", "new_subscription_plan")
    ranked = catalogue.with_level(changers, "subscription_plan", "old_level", how="inner")
    ranked = catalogue.with_level(ranked, "new_subscription_plan", "new_level", how="left")
    per_user = (ranked.groupBy(*keys, "user_id")
                .agg(F.max((F.col("new_level") < F.col("old_level")).cast("int")).alias("_down")))
    counted = per_user.groupBy(*keys).agg(
        F.count("user_id").alias("changers"),
        F.count(F.when(F.col("_down") == 1, F.col("user_id"))).alias("downgraders"))
    return (counted.where(F.col("changers") > 0)
            .select(*keys, "changers", "downgraders",
                    pct(F.col("downgraders"), F.col("changers")).alias("downgrade_pct"))
            .orderBy("platform", F.desc("downgrade_pct"), F.asc_nulls_first("age_group"),
                     F.asc_nulls_first("city_tier")))


def _paths(subscribers: DataFrame, catalogue: PlanCatalogue, upward: bool,
           path_col: str, count_col: str, share_col: str) -> DataFrame:
    ranked = catalogue.with_level(_changers(subscribers), "subscription_plan", "old_level", how="inner")
    ranked = catalogue.with_level(ranked, "new_subscription_plan", "new_level", how="inner")
    moved = ranked.where(F.col("new_level") > F.col("old_level") if upward
                         else F.col("new_level") < F.col("old_level"))
    label = F.concat(F.col("subscription_plan"), F.lit(PATH_SEPARATOR), F.col("new_subscription_plan"))
    counted = (moved.groupBy("platform", label.alias(path_col))
               .agg(F.count_distinct("user_id").alias(count_col)))
    platform_total = F.sum(count_col).over(Window.partitionBy("platform"))
    return (counted.select("platform", path_col, count_col,
                           pct(F.col(count_col), platform_total).alias(share_col))
            .orderBy("platform", F.desc(count_col), path_col))


def upgrade_patterns(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Distinct users per upgrade path and each path's share of the platform's upgrades.

    The share divides by the sum of path counts, so a user on two paths
    counts in both.
    """
    return _paths(subscribers, catalogue, True, "upgrade_path", "upgrade_count",
                  "pct_of_platform_upgrades")


def downgrade_paths(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Distinct users per downgrade path and each path's share of the platform's downgrades."""
    return _paths(subscribers, catalogue, False, "downgrade_path", "downgrade_count",
                  "pct_of_platform_downgrades")


def plan_change_classification(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Every subscriber row with both plan levels and its kind of change."""
    return (classify_plan_changes(
        subscribers.select("platform", "user_id", "subscription_plan", "new_subscription_plan"), catalogue)
        .select("platform", "user_id", "subscription_plan", "new_subscription_plan",
                "old_level", "new_level", "change_kind"))


def plan_transition_matrix(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Distinct users for each observed (from plan, to plan) pair with its direction and share.

    One scan computes both the pair counts and each platform's distinct
    changers, using grouping sets.
    """
    classified = (classify_plan_changes(_changers(subscribers), catalogue)
                  .select("platform", "user_id", F.col("subscription_plan").alias("from_plan"),
                          F.col("new_subscription_plan").alias("to_plan"),
                          F.col("change_kind").alias("direction")))
    keys = ["platform", "from_plan", "to_plan", "direction"]
    sets = (classified.groupingSets([keys, ["platform"]], *keys)
            .agg(F.count_distinct("user_id").alias("users"), F.grouping("from_plan").alias("_total")))
    changers = F.max(F.when(F.col("_total") == 1, F.col("users"))).over(Window.partitionBy("platform"))
    return (sets.withColumn("_changers", changers).where(F.col("_total") == 0)
            .select("platform", "from_plan", "to_plan", "direction", "users",
                    pct(F.col("users"), F.col("_changers")).alias("share_pct"))
            .orderBy("platform", "from_plan", "to_plan"))


def monthly_plan_changes(subscribers: DataFrame, catalogue: PlanCatalogue, year: int = 2024) -> DataFrame:
    """Distinct changers, upgraders and downgraders per month of the plan change in ``year``."""
    in_year = _changers(subscribers).where(
        (F.col("plan_change_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("plan_change_date") < F.lit(f"{year + 1}-01-01").cast("date")))
    classified = classify_plan_changes(in_year, catalogue)
    per_user = (classified.groupBy("platform", F.month("plan_change_date").alias("month_number"), "user_id")
                .agg(F.max((F.col("change_kind") == "upgrade").cast("int")).alias("_up"),
                     F.max((F.col("change_kind") == "downgrade").cast("int")).alias("_down")))
    counted = per_user.groupBy("platform", "month_number").agg(
        F.count("user_id").alias("changers"),
        F.count(F.when(F.col("_up") == 1, F.col("user_id"))).alias("upgrades"),
        F.count(F.when(F.col("_down") == 1, F.col("user_id"))).alias("downgrades"))
    return (counted.withColumn("net_upgrades", F.col("upgrades") - F.col("downgrades"))
            .orderBy("platform", "month_number"))


def paid_conversion_by_signup_month(subscribers: DataFrame, catalogue: PlanCatalogue,
                                    year: int = 2024) -> DataFrame:
    """Share of each sign-up month's users with a row that upgraded to a higher-ranked plan."""
    in_year = subscribers.where(
        (F.col("subscription_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("subscription_date") < F.lit(f"{year + 1}-01-01").cast("date")))
    classified = classify_plan_changes(
        in_year.select("platform", "user_id", "subscription_plan", "new_subscription_plan",
                       "subscription_date"), catalogue)
    per_user = (classified.groupBy("platform", F.month("subscription_date").alias("month_number"), "user_id")
                .agg(F.max((F.col("change_kind") == "upgrade").cast("int")).alias("_up")))
    counted = per_user.groupBy("platform", "month_number").agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("_up") == 1, F.col("user_id"))).alias("upgraded_users"))
    return (counted.withColumn("conversion_pct", pct(F.col("upgraded_users"), F.col("users")))
            .orderBy("platform", "month_number"))


def upgrade_revenue_uplift(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Change in monthly list price from plan changes, split into gains and losses, per platform.

    Every subscriber row with a new plan contributes ``new price - old price``
    (unlisted plans are priced 0, so moving to ``Legacy`` loses the old price).
    ``price_loss`` is negative or 0.
    """
    rows = _changers(subscribers).select("platform", "subscription_plan", "new_subscription_plan")
    rows = catalogue.with_price(rows, "subscription_plan", "old_price")
    rows = catalogue.with_price(rows, "new_subscription_plan", "new_price")
    delta = F.col("new_price") - F.col("old_price")
    return (rows.groupBy("platform")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum(F.greatest(delta, F.lit(0))).cast("long").alias("price_gain"),
                 F.sum(F.least(delta, F.lit(0))).cast("long").alias("price_loss"),
                 F.sum(delta).cast("long").alias("net_change"))
            .orderBy("platform"))


def plan_stationary_share(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Long-run share of users on each catalogue plan if observed plan changes kept repeating.

    Transition counts between catalogue plans are aggregated in Spark (a
    change to an unlisted plan, or none, counts as staying); only the tiny
    per-platform count matrix, bounded by the catalogue size, is handed to
    pandas to take the limit.
    """
    rows = catalogue.with_level(
        subscribers.where(F.col("user_id").isNotNull())
        .select("platform", "subscription_plan", "new_subscription_plan"),
        "subscription_plan", "old_level", how="inner")
    rows = catalogue.with_level(rows, "new_subscription_plan", "new_level", how="left")
    to_plan = F.when(F.col("new_level").isNotNull(), F.col("new_subscription_plan")).otherwise(
        F.col("subscription_plan"))
    counts = (rows.groupBy("platform", F.col("subscription_plan").alias("from_plan"), to_plan.alias("to_plan"))
              .agg(F.count(F.lit(1)).alias("n")))
    listed = catalogue.table.select("platform", F.col("plan").alias("from_plan"),
                                    F.col("plan").alias("to_plan"), F.lit(0).cast("long").alias("n"))
    return (counts.unionByName(listed).groupBy("platform")
            .applyInPandas(long_run_share, STATIONARY_SCHEMA)
            .orderBy("platform", "plan"))


def watch_time_by_change_direction(subscribers: DataFrame, views: DataFrame,
                                   catalogue: PlanCatalogue) -> DataFrame:
    """Hours watched per subscriber among upgraders, downgraders, same-plan movers and non-changers.

    Tells whether users who move up the plan ladder watch more.  Directions
    are those of ``classify_plan_changes``; a user whose rows disagree counts
    in each direction it shows, with its total minutes.  Non-viewers count
    with 0 minutes; ``viewers`` are the users with any viewing row.  Both
    sides are one row per user before the join, so a user with many viewing
    rows is summed map-side and cannot skew it.
    """
    directions = (classify_plan_changes(
        subscribers.where(F.col("user_id").isNotNull())
        .select("platform", "user_id", "subscription_plan", "new_subscription_plan"), catalogue)
        .select("platform", "user_id", F.col("change_kind").alias("direction"))
        .distinct())
    watched = viewer_totals(views).select("platform", "user_id", "total_mins", F.lit(1).alias("_viewer"))
    joined = directions.join(watched, ["platform", "user_id"], "left")
    return (joined.groupBy("platform", "direction")
            .agg(F.count(F.lit(1)).alias("users"), F.count("_viewer").alias("viewers"),
                 F.coalesce(F.sum("total_mins"), F.lit(0)).alias("_mins"))
            .select("platform", "direction", "users", "viewers",
                    hours(F.col("_mins"), F.col("users")).alias("hours_per_user"))
            .orderBy("platform", "direction"))


def inactivity_by_change_direction(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Share of users inactive among those who upgraded, downgraded, kept or never changed plan.

    Tells whether moving users up the plan ladder goes with keeping them.
    Directions are those of ``classify_plan_changes`` (``none`` for no
    change); a user whose rows disagree counts in each direction it shows.
    """
    classified = (classify_plan_changes(
        subscribers.select("platform", "user_id", "subscription_plan", "new_subscription_plan",
                           "last_active_date"), catalogue)
        .withColumnRenamed("change_kind", "direction"))
    return inactivity_by(classified, "direction")


def plan_change_lag(subscribers: DataFrame, catalogue: PlanCatalogue, quick_days: int = 30) -> DataFrame:
    """Days from sign-up to a user's first plan change, per platform and direction of the change.

    Times upgrade offers: how soon after joining users move up (or down).
    Only rows with both dates and a change on or after the sign-up count.  A
    user's first change in a direction is its smallest lag among those rows,
    so a user whose rows disagree counts once in each direction it shows.
    The median is exact; its aggregation buffer holds one count per distinct
    lag, bounded by the span of calendar days, not by the number of users.
    """
    days = F.datediff("plan_change_date", "subscription_date")
    dated = (subscribers.where(F.col("user_id").isNotNull() & F.col("new_subscription_plan").isNotNull()
                               & F.col("subscription_date").isNotNull()
                               & (F.col("plan_change_date") >= F.col("subscription_date")))
             .select("platform", "user_id", "subscription_plan", "new_subscription_plan", days.alias("_days")))
    first = (classify_plan_changes(dated, catalogue)
             .groupBy("platform", F.col("change_kind").alias("direction"), "user_id")
             .agg(F.min("_days").alias("days")))
    counted = first.groupBy("platform", "direction").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("days").alias("min_days"),
        F.median("days").cast("double").alias("median_days"),
        F.sum("days").alias("_sum"),
        F.count_if(F.col("days") <= quick_days).alias("_quick"))
    return (counted.select("platform", "direction", "users", "min_days", "median_days",
                           ratio(F.col("_sum"), F.col("users")).alias("avg_days"),
                           pct(F.col("_quick"), F.col("users")).alias(f"within_{quick_days}_days_pct"))
            .orderBy("platform", "direction"))


# Reference SQL (DuckDB) stating each analysis's result independently of the Spark code.

_LEVELS = """
SELECT s.*, o.level AS old_level, n.level AS new_level,
       CASE WHEN s.new_subscription_plan IS NULL THEN 'none'
            WHEN o.level IS NULL OR n.level IS NULL THEN 'unranked'
            WHEN n.level > o.level THEN 'upgrade'
            WHEN n.level < o.level THEN 'downgrade'
            ELSE 'same' END AS change_kind
FROM subscribers s
LEFT JOIN plan_catalogue o ON s.platform = o.platform AND s.subscription_plan = o.plan
LEFT JOIN plan_catalogue n ON s.platform = n.platform AND s.new_subscription_plan = n.plan
"""

DOWNGRADE_TRENDS_SQL = f"""
WITH k AS (SELECT * FROM ({_LEVELS}) WHERE new_subscription_plan IS NOT NULL AND old_level IS NOT NULL)
SELECT platform,
       CAST(count(DISTINCT CASE WHEN new_level < old_level THEN user_id END) AS BIGINT) AS total_downgrade_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
       {pct_sql("count(DISTINCT CASE WHEN new_level < old_level THEN user_id END)",
                "count(DISTINCT user_id)")} AS downgrade_pct
FROM k GROUP BY platform
"""

DOWNGRADE_BY_SEGMENT_SQL = f"""
WITH k AS (SELECT * FROM ({_LEVELS}) WHERE new_subscription_plan IS NOT NULL AND old_level IS NOT NULL
           AND user_id IS NOT NULL)
SELECT platform, age_group, city_tier, CAST(count(DISTINCT user_id) AS BIGINT) AS changers,
       CAST(count(DISTINCT CASE WHEN new_level < old_level THEN user_id END) AS BIGINT) AS downgraders,
       {pct_sql("count(DISTINCT CASE WHEN new_level < old_level THEN user_id END)",
                "count(DISTINCT user_id)")} AS downgrade_pct
FROM k GROUP BY ALL
"""


def _paths_sql(cmp: str, path: str, count: str, share: str) -> str:
    return f"""
WITH k AS (
  SELECT platform, subscription_plan || ' → ' || new_subscription_plan AS {path}, user_id
  FROM ({_LEVELS}) WHERE new_level {cmp} old_level),
g AS (SELECT platform, {path}, count(DISTINCT user_id) AS n FROM k GROUP BY ALL)
SELECT platform, {path}, CAST(n AS BIGINT) AS {count},
       {pct_sql("n", "sum(n) OVER (PARTITION BY platform)")} AS {share}
FROM g
"""


UPGRADE_PATTERNS_SQL = _paths_sql(">", "upgrade_path", "upgrade_count", "pct_of_platform_upgrades")
DOWNGRADE_PATHS_SQL = _paths_sql("<", "downgrade_path", "downgrade_count", "pct_of_platform_downgrades")

PLAN_CHANGE_CLASSIFICATION_SQL = f"""
SELECT platform, user_id, subscription_plan, new_subscription_plan, CAST(old_level AS INTEGER) AS old_level,
       CAST(new_level AS INTEGER) AS new_level, change_kind
FROM ({_LEVELS})
"""

PLAN_TRANSITION_MATRIX_SQL = f"""
WITH k AS (SELECT * FROM ({_LEVELS}) WHERE new_subscription_plan IS NOT NULL),
t AS (SELECT platform, count(DISTINCT user_id) AS changers FROM k GROUP BY platform),
g AS (
  SELECT platform, subscription_plan AS from_plan, new_subscription_plan AS to_plan, change_kind AS direction,
         count(DISTINCT user_id) AS users
  FROM k GROUP BY ALL)
SELECT g.platform, from_plan, to_plan, direction, CAST(users AS BIGINT) AS users,
       {pct_sql("users", "changers")} AS share_pct
FROM g JOIN t USING (platform)
"""

MONTHLY_PLAN_CHANGES_SQL = """
WITH k AS (
  SELECT * FROM (""" + _LEVELS + """)
  WHERE new_subscription_plan IS NOT NULL AND year(plan_change_date) = 2024),
g AS (
  SELECT platform, CAST(month(plan_change_date) AS INTEGER) AS month_number,
         count(DISTINCT user_id) AS changers,
         count(DISTINCT CASE WHEN change_kind = 'upgrade' THEN user_id END) AS upgrades,
         count(DISTINCT CASE WHEN change_kind = 'downgrade' THEN user_id END) AS downgrades
  FROM k GROUP BY ALL)
SELECT platform, month_number, CAST(changers AS BIGINT) AS changers, CAST(upgrades AS BIGINT) AS upgrades,
       CAST(downgrades AS BIGINT) AS downgrades, CAST(upgrades - downgrades AS BIGINT) AS net_upgrades
FROM g
"""

PAID_CONVERSION_BY_SIGNUP_MONTH_SQL = f"""
WITH k AS (SELECT * FROM ({_LEVELS}) WHERE year(subscription_date) = 2024),
g AS (
  SELECT platform, CAST(month(subscription_date) AS INTEGER) AS month_number, count(DISTINCT user_id) AS users,
         count(DISTINCT CASE WHEN change_kind = 'upgrade' THEN user_id END) AS upgraded
  FROM k GROUP BY ALL)
SELECT platform, month_number, CAST(users AS BIGINT) AS users, CAST(upgraded AS BIGINT) AS upgraded_users,
       {pct_sql("upgraded", "users")} AS conversion_pct
FROM g
"""

UPGRADE_REVENUE_UPLIFT_SQL = """
WITH k AS (
  SELECT s.platform, s.user_id, coalesce(n.price, 0) - coalesce(o.price, 0) AS delta
  FROM subscribers s
  LEFT JOIN plan_catalogue o ON s.platform = o.platform AND s.subscription_plan = o.plan
  LEFT JOIN plan_catalogue n ON s.platform = n.platform AND s.new_subscription_plan = n.plan
  WHERE s.new_subscription_plan IS NOT NULL)
SELECT platform, CAST(count(*) AS BIGINT) AS changes,
       CAST(coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0) AS BIGINT) AS price_gain,
       CAST(coalesce(sum(CASE WHEN delta < 0 THEN delta END), 0) AS BIGINT) AS price_loss,
       CAST(sum(delta) AS BIGINT) AS net_change
FROM k GROUP BY platform
"""

PLAN_CHANGE_LAG_SQL = f"""
WITH k AS (
  SELECT platform, change_kind AS direction, user_id,
         min(date_diff('day', subscription_date, plan_change_date)) AS days
  FROM ({_LEVELS})
  WHERE user_id IS NOT NULL AND new_subscription_plan IS NOT NULL AND subscription_date IS NOT NULL
    AND plan_change_date >= subscription_date
  GROUP BY ALL)
SELECT platform, direction, CAST(count(*) AS BIGINT) AS users, CAST(min(days) AS INTEGER) AS min_days,
       CAST(median(days) AS DOUBLE) AS median_days,
       {ratio_sql("sum(days)", "count(*)")} AS avg_days,
       {pct_sql("count_if(days <= 30)", "count(*)")} AS within_30_days_pct
FROM k GROUP BY ALL
"""

INACTIVITY_BY_CHANGE_DIRECTION_SQL = f"""
SELECT platform, change_kind AS direction, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN last_active_date IS NOT NULL THEN user_id END) AS BIGINT) AS inactive_users,
       {pct_sql("count(DISTINCT CASE WHEN last_active_date IS NOT NULL THEN user_id END)",
                "count(DISTINCT user_id)")} AS inactivity_rate_pct
FROM ({_LEVELS}) GROUP BY ALL
"""

WATCH_TIME_BY_CHANGE_DIRECTION_SQL = f"""
WITH c AS (SELECT DISTINCT platform, user_id, change_kind AS direction FROM ({_LEVELS}) WHERE user_id IS NOT NULL),
v AS (SELECT platform, user_id, sum(total_watch_time_mins) AS mins
      FROM content_consumption WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT c.platform, c.direction, CAST(count(*) AS BIGINT) AS users, CAST(count(v.user_id) AS BIGINT) AS viewers,
       {ratio_sql("coalesce(sum(v.mins), 0)", "count(*) * 60")} AS hours_per_user
FROM c LEFT JOIN v ON c.platform = v.platform AND c.user_id = v.user_id
GROUP BY ALL
"""
