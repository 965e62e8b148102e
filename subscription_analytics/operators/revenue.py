"""Monetisation and revenue.

Revenue here is list-price revenue: each subscriber row is priced once at
the catalogue price of its sign-up plan (0 when the plan is not listed), as
the platform exports record one plan at sign-up.  ``tenure_revenue`` and
``monthly_recurring_revenue`` bill months instead.  Prices are looked up with
a broadcast join against the validated, size-checked catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import completed_months, pct, ratio
from subscription_analytics.functions.sqltext import months_sql, pct_sql, ratio_sql
from subscription_analytics.operators.calendar import (
    month_end,
    month_index,
    parse_month,
)
from subscription_analytics.plans.catalogue import DEFAULT_PAID_PLANS, PlanCatalogue


def _paid(plans: Sequence[str]):
    return F.col("subscription_plan").isin(list(plans))


def paid_user_distribution(subscribers: DataFrame,
                           paid_plans: Sequence[str] = DEFAULT_PAID_PLANS,
                           premium_plan: str = "Premium") -> DataFrame:
    """Percent of distinct users on any paid plan, and on ``premium_plan``, by tier and age.

    Users are first reduced to one row per group with paid and premium flags,
    so the three distinct counts become plain counts of one shuffle.
    """
    keys = ["platform", "city_tier", "age_group"]
    per_user = (subscribers.groupBy(*keys, "user_id")
                .agg(F.max(_paid(paid_plans).cast("int")).alias("_paid"),
                     F.max((F.col("subscription_plan") == premium_plan).cast("int")).alias("_premium")))
    counted = (per_user.groupBy(*keys)
               .agg(F.count("user_id").alias("_users"),
                    F.count(F.when(F.col("_paid") == 1, F.col("user_id"))).alias("_paid_users"),
                    F.count(F.when(F.col("_premium") == 1, F.col("user_id"))).alias("_premium_users")))
    return (counted.select(*keys,
                           pct(F.col("_paid_users"), F.col("_users")).alias("paid_user_pct"),
                           pct(F.col("_premium_users"), F.col("_users")).alias("premium_user_pct"))
            .orderBy("platform", "city_tier", F.desc_nulls_last("paid_user_pct"), "age_group"))


def monetization_summary(subscribers: DataFrame,
                         paid_plans: Sequence[str] = DEFAULT_PAID_PLANS,
                         free_plan: str = "Free") -> DataFrame:
    """Paid and free share of each platform's whole user base."""
    per_user = (subscribers.groupBy("platform", "user_id")
                .agg(F.max(_paid(paid_plans).cast("int")).alias("_paid"),
                     F.max((F.col("subscription_plan") == free_plan).cast("int")).alias("_free")))
    counted = per_user.groupBy("platform").agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("_paid") == 1, F.col("user_id"))).alias("_paid_users"),
        F.count(F.when(F.col("_free") == 1, F.col("user_id"))).alias("_free_users"))
    return (counted.select("platform", "users",
                           pct(F.col("_paid_users"), F.col("users")).alias("paid_user_pct"),
                           pct(F.col("_free_users"), F.col("users")).alias("free_user_pct"))
            .orderBy("platform"))


def free_to_paid_by_city_tier(subscribers: DataFrame,
                              paid_plans: Sequence[str] = DEFAULT_PAID_PLANS,
                              free_plan: str = "Free") -> DataFrame:
    """Share of users who signed up on the free plan and moved to a paid plan, per platform and tier.

    Points upsell offers at the tiers where free users convert least.  A user
    converted when one of its free sign-up rows names a paid new plan; plan
    names are compared exactly.  Users are reduced to one row per tier with a
    flag first, so both distinct counts come out of one shuffle.
    """
    keys = ["platform", "city_tier"]
    per_user = (subscribers.where(F.col("subscription_plan") == free_plan)
                .groupBy(*keys, "user_id")
                .agg(F.max(F.col("new_subscription_plan").isin(list(paid_plans)).cast("int")).alias("_converted")))
    counted = per_user.groupBy(*keys).agg(
        F.count("user_id").alias("free_users"),
        F.count(F.when(F.col("_converted") == 1, F.col("user_id"))).alias("converted_users"))
    return (counted.select(*keys, "free_users", "converted_users",
                           pct(F.col("converted_users"), F.col("free_users")).alias("conversion_pct"))
            .orderBy("platform", "city_tier"))


def priced(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Subscriber rows with the list ``price`` of their sign-up plan (0 when unlisted)."""
    return catalogue.with_price(subscribers, "subscription_plan", "price")


def total_revenue(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """One list price per subscriber row, summed per platform over all dates."""
    return (priced(subscribers.select("platform", "subscription_plan"), catalogue)
            .groupBy("platform").agg(F.sum("price").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), "platform"))


def monthly_revenue(subscribers: DataFrame, catalogue: PlanCatalogue, year: int = 2024) -> DataFrame:
    """List-price revenue by sign-up month for one calendar year.

    The year is a date range on the column itself, so it reaches the Parquet
    scan as a pushed filter.
    """
    in_year = subscribers.where(
        (F.col("subscription_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("subscription_date") < F.lit(f"{year + 1}-01-01").cast("date")))
    return (priced(in_year.select("platform", "subscription_plan", "subscription_date"), catalogue)
            .groupBy("platform", F.month("subscription_date").alias("month_number"),
                     F.date_format("subscription_date", "MMMM").alias("month_name"))
            .agg(F.sum("price").alias("monthly_revenue"))
            .orderBy("platform", "month_number"))


def revenue_per_user(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """List-price revenue divided by distinct users, per platform."""
    return (priced(subscribers.select("platform", "user_id", "subscription_plan"), catalogue)
            .groupBy("platform")
            .agg(F.sum("price").alias("total_revenue"), F.count_distinct("user_id").alias("total_users"))
            .select("platform", "total_revenue", "total_users",
                    ratio(F.col("total_revenue"), F.col("total_users")).alias("revenue_per_user"))
            .orderBy("platform"))


def revenue_by_segment(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """List-price revenue and distinct users per platform, city tier and age group."""
    keys = ["platform", "city_tier", "age_group"]
    grouped = (priced(subscribers.select(*keys, "user_id", "subscription_plan"), catalogue)
               .groupBy(*keys)
               .agg(F.sum("price").alias("revenue"), F.count_distinct("user_id").alias("users")))
    platform_revenue = F.sum("revenue").over(Window.partitionBy("platform"))
    return (grouped.select(*keys, "revenue", "users",
                           pct(F.col("revenue"), platform_revenue).alias("revenue_share_pct"))
            .orderBy(*keys))


def revenue_at_risk(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Revenue of inactive subscriber rows per plan, and its share of the platform's revenue."""
    inactive = F.col("last_active_date").isNotNull()
    grouped = (priced(subscribers.select("platform", "user_id", "subscription_plan", "last_active_date"),
                      catalogue)
               .groupBy("platform", "subscription_plan")
               .agg(F.count_distinct(F.when(inactive, F.col("user_id"))).alias("inactive_users"),
                    F.coalesce(F.sum(F.when(inactive, F.col("price"))), F.lit(0)).alias("revenue_at_risk"),
                    F.sum("price").alias("_revenue")))
    platform_revenue = F.sum("_revenue").over(Window.partitionBy("platform"))
    return (grouped.select("platform", "subscription_plan", "inactive_users",
                           F.col("revenue_at_risk").cast("long").alias("revenue_at_risk"),
                           pct(F.col("revenue_at_risk"), platform_revenue).alias("risk_share_pct"))
            .orderBy("platform", "subscription_plan"))


def plan_revenue_rank(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Rank each platform's sign-up plans by revenue; ties share a rank, with no gaps."""
    grouped = (priced(subscribers.select("platform", "subscription_plan"), catalogue)
               .groupBy("platform", "subscription_plan").agg(F.sum("price").alias("revenue")))
    rank = F.dense_rank().over(Window.partitionBy("platform").orderBy(F.desc("revenue")))
    return (grouped.select("platform", "subscription_plan", "revenue", rank.cast("int").alias("revenue_rank"))
            .orderBy("platform", "revenue_rank", "subscription_plan"))


def sampled_revenue_estimate(subscribers: DataFrame, catalogue: PlanCatalogue,
                             fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Estimate each platform's list-price revenue from a Bernoulli sample of rows.

    Each row is kept independently with probability ``fraction``; the sum of
    kept prices is scaled by ``1 / fraction``.  A platform of which no row is
    drawn has 0.
    """
    drawn = subscribers.select("platform", "subscription_plan", (F.rand(seed) < fraction).alias("_drawn"))
    return (priced(drawn, catalogue).groupBy("platform")
            .agg(F.count_if("_drawn").alias("sampled_rows"),
                 (F.sum(F.when(F.col("_drawn"), F.col("price")).otherwise(0)) / F.lit(fraction)).cast("double")
                 .alias("estimated_revenue"))
            .orderBy("platform"))


def tenure_revenue(subscribers: DataFrame, catalogue: PlanCatalogue, start: str = "2024-01-01",
                   end: str = "2024-11-30") -> DataFrame:
    """Completed months on each plan times its price, over ``[start, end]``, across one plan change.

    A row stops at the earlier of its last-active date and ``end``.  The
    sign-up plan runs from the later of sign-up and ``start`` to the plan
    change (when the new plan and its date are both set) or the stop; the new
    plan runs from the later of the change and ``start`` to the stop.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = subscribers.select("platform", "subscription_plan", "new_subscription_plan",
                              "subscription_date", "plan_change_date", "last_active_date")
    rows = catalogue.with_price(rows, "subscription_plan", "old_price")
    rows = catalogue.with_price(rows, "new_subscription_plan", "new_price")
    stop = F.least(F.coalesce(F.col("last_active_date"), e), e)
    changed = F.col("new_subscription_plan").isNotNull() & F.col("plan_change_date").isNotNull()
    old_end = F.when(changed, F.least(F.col("plan_change_date"), stop)).otherwise(stop)
    old_months = F.coalesce(completed_months(F.greatest(F.col("subscription_date"), s), old_end), F.lit(0))
    new_months = F.when(changed, F.coalesce(
        completed_months(F.greatest(F.col("plan_change_date"), s), stop), F.lit(0))).otherwise(0)
    billed = F.when(F.col("subscription_date").isNull(), F.lit(0)).otherwise(
        old_months * F.col("old_price") + new_months * F.col("new_price"))
    return (rows.groupBy("platform").agg(F.sum(billed.cast("long")).alias("tenure_revenue"))
            .orderBy("platform"))


def monthly_recurring_revenue(subscribers: DataFrame, catalogue: PlanCatalogue,
                              first_month: str = "2024-01", last_month: str = "2024-11") -> DataFrame:
    """Active rows and list-price MRR at each month end of the period.

    Instead of pairing every row with every month, each row emits at most
    three change events (starts counting, changes plan, stops counting) at
    month indexes; a running sum over the aggregated per-month deltas gives
    the level at each month end.  Rows contribute O(1) events whatever the
    period length.
    """
    first, last = parse_month(first_month), parse_month(last_month)
    rows = subscribers.select("platform", "subscription_plan", "new_subscription_plan",
                              "subscription_date", "plan_change_date", "last_active_date")
    rows = catalogue.with_price(rows, "subscription_plan", "old_price")
    rows = catalogue.with_price(rows, "new_subscription_plan", "new_price")
    # Row counts from the month end on or after sign-up until the month end before inactivity.
    lo = F.greatest(month_index(F.col("subscription_date")), F.lit(first))
    hi = F.least(F.coalesce(month_index(F.col("last_active_date")) - 1, F.lit(last)), F.lit(last))
    changed = F.col("new_subscription_plan").isNotNull() & F.col("plan_change_date").isNotNull()
    switch = F.greatest(month_index(F.col("plan_change_date")), lo)
    events = F.array(
        F.struct(lo.alias("m"), F.lit(1).alias("d_rows"), F.col("old_price").alias("d_mrr")),
        F.struct((hi + 1).alias("m"), F.lit(-1).alias("d_rows"), (-F.col("new_or_old")).alias("d_mrr")),
        F.struct(switch.alias("m"), F.lit(0).alias("d_rows"),
                 (F.col("new_price") - F.col("old_price")).alias("d_mrr")))
    counted = (rows.where(F.col("subscription_date").isNotNull())
               .withColumn("_changes", changed & (switch <= hi))
               .withColumn("new_or_old", F.when(F.col("_changes"), F.col("new_price")).otherwise(F.col("old_price")))
               .where(lo <= hi)
               .select("platform", "_changes", F.posexplode(events).alias("_i", "ev"))
               .where((F.col("_i") < 2) | F.col("_changes"))
               .select("platform", "ev.*")
               .where(F.col("m") <= last)
               .groupBy("platform", "m")
               .agg(F.sum("d_rows").alias("d_rows"), F.sum("d_mrr").alias("d_mrr")))
    platforms = subscribers.select("platform").distinct()
    grid = platforms.select("platform", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m"))
    w = Window.partitionBy("platform").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(counted, ["platform", "m"], "left")
            .select("platform", month_end(F.col("m")).alias("month_end"),
                    F.coalesce(F.sum("d_rows").over(w), F.lit(0)).cast("long").alias("active_rows"),
                    F.coalesce(F.sum("d_mrr").over(w), F.lit(0)).cast("long").alias("mrr"))
            .orderBy("platform", "month_end"))


def merger_kpi_summary(subscribers: DataFrame, views: DataFrame, catalogue: PlanCatalogue,
                       paid_plans: Sequence[str] = DEFAULT_PAID_PLANS,
                       combined_label: str = "combined") -> DataFrame:
    """Users, paid users, revenue and watch hours per platform and for all platforms combined.

    Watch minutes count each viewing row once when its user is a subscriber,
    however many subscriber rows the user has.
    """
    # One pass over subscribers: per user a paid flag and the user's row prices
    # (null ids kept as one group so their rows are still priced).
    per_user = (priced(subscribers.select("platform", "user_id", "subscription_plan"), catalogue)
                .groupBy("platform", "user_id")
                .agg(F.max(_paid(paid_plans).cast("int")).alias("_paid"), F.sum("price").alias("_revenue")))
    per_viewer = (views.where(F.col("user_id").isNotNull())
                  .groupBy("platform", "user_id").agg(F.sum("total_watch_time_mins").alias("mins")))
    # Both sides hold one row per (platform, user_id), so a left join attaches
    # each subscriber's minutes once; viewers unknown to subscribers drop out.
    per_platform = (per_user.join(per_viewer, ["platform", "user_id"], "left")
                    .groupBy("platform")
                    .agg(F.count("user_id").alias("users"),
                         F.count(F.when(F.col("_paid") == 1, F.col("user_id"))).alias("paid_users"),
                         F.sum("_revenue").alias("revenue"), F.sum("mins").alias("mins")))
    # Each platform's totals count once under its own name and once under the
    # combined label, so the plan is computed once and summed over a few rows.
    both = (per_platform.withColumn("platform", F.explode(F.array("platform", F.lit(combined_label))))
            .groupBy("platform")
            .agg(F.sum("users").alias("users"), F.sum("paid_users").alias("paid_users"),
                 F.sum("revenue").alias("revenue"), F.sum("mins").alias("mins")))
    return (both.select("platform", F.col("users").cast("long").alias("users"),
                        F.col("paid_users").cast("long").alias("paid_users"),
                        F.col("revenue").cast("long").alias("revenue"),
                        ratio(F.col("mins"), F.lit(60)).alias("watch_hours"),
                        pct(F.col("paid_users"), F.col("users")).alias("paid_pct"))
            .orderBy(F.col("platform") == combined_label, "platform"))


# Reference SQL (DuckDB) stating each analysis's result independently of the Spark code.

_PAID = "subscription_plan IN ('Basic', 'Premium', 'VIP')"
_PRICED = """
SELECT s.*, coalesce(p.price, 0) AS price
FROM subscribers s LEFT JOIN plan_catalogue p ON s.platform = p.platform AND s.subscription_plan = p.plan
"""

PAID_USER_DISTRIBUTION_SQL = f"""
SELECT platform, city_tier, age_group,
       {pct_sql(f"count(DISTINCT CASE WHEN {_PAID} THEN user_id END)", "count(DISTINCT user_id)")} AS paid_user_pct,
       {pct_sql("count(DISTINCT CASE WHEN subscription_plan = 'Premium' THEN user_id END)",
                "count(DISTINCT user_id)")} AS premium_user_pct
FROM subscribers GROUP BY ALL
"""

MONETIZATION_SUMMARY_SQL = f"""
SELECT platform, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       {pct_sql(f"count(DISTINCT CASE WHEN {_PAID} THEN user_id END)", "count(DISTINCT user_id)")} AS paid_user_pct,
       {pct_sql("count(DISTINCT CASE WHEN subscription_plan = 'Free' THEN user_id END)",
                "count(DISTINCT user_id)")} AS free_user_pct
FROM subscribers GROUP BY ALL
"""

TOTAL_REVENUE_SQL = f"""
SELECT platform, CAST(sum(price) AS BIGINT) AS total_revenue FROM ({_PRICED}) GROUP BY platform
"""

MONTHLY_REVENUE_SQL = f"""
SELECT platform, CAST(month(subscription_date) AS INTEGER) AS month_number, monthname(subscription_date) AS month_name,
       CAST(sum(price) AS BIGINT) AS monthly_revenue
FROM ({_PRICED}) WHERE year(subscription_date) = 2024 GROUP BY ALL
"""

REVENUE_PER_USER_SQL = f"""
SELECT platform, CAST(sum(price) AS BIGINT) AS total_revenue, CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
       {ratio_sql("sum(price)", "count(DISTINCT user_id)")} AS revenue_per_user
FROM ({_PRICED}) GROUP BY platform
"""

REVENUE_BY_SEGMENT_SQL = f"""
WITH g AS (
  SELECT platform, city_tier, age_group, sum(price) AS revenue, count(DISTINCT user_id) AS users
  FROM ({_PRICED}) GROUP BY ALL)
SELECT platform, city_tier, age_group, CAST(revenue AS BIGINT) AS revenue, CAST(users AS BIGINT) AS users,
       {pct_sql("revenue", "sum(revenue) OVER (PARTITION BY platform)")} AS revenue_share_pct
FROM g
"""

REVENUE_AT_RISK_SQL = f"""
WITH g AS (
  SELECT platform, subscription_plan,
         count(DISTINCT CASE WHEN last_active_date IS NOT NULL THEN user_id END) AS inactive_users,
         coalesce(sum(CASE WHEN last_active_date IS NOT NULL THEN price END), 0) AS at_risk,
         sum(price) AS revenue
  FROM ({_PRICED}) GROUP BY ALL)
SELECT platform, subscription_plan, CAST(inactive_users AS BIGINT) AS inactive_users,
       CAST(at_risk AS BIGINT) AS revenue_at_risk,
       {pct_sql("at_risk", "sum(revenue) OVER (PARTITION BY platform)")} AS risk_share_pct
FROM g
"""

PLAN_REVENUE_RANK_SQL = f"""
WITH g AS (SELECT platform, subscription_plan, sum(price) AS revenue FROM ({_PRICED}) GROUP BY ALL)
SELECT platform, subscription_plan, CAST(revenue AS BIGINT) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY platform ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM g
"""

_TWO_PRICES = """
SELECT s.*, coalesce(o.price, 0) AS old_price, coalesce(n.price, 0) AS new_price
FROM subscribers s
LEFT JOIN plan_catalogue o ON s.platform = o.platform AND s.subscription_plan = o.plan
LEFT JOIN plan_catalogue n ON s.platform = n.platform AND s.new_subscription_plan = n.plan
"""

TENURE_REVENUE_SQL = f"""
WITH r AS (
  SELECT *,
         CASE WHEN last_active_date IS NULL OR last_active_date > DATE '2024-11-30'
              THEN DATE '2024-11-30' ELSE last_active_date END AS stop,
         new_subscription_plan IS NOT NULL AND plan_change_date IS NOT NULL AS changed,
         CASE WHEN subscription_date > DATE '2024-01-01' THEN subscription_date ELSE DATE '2024-01-01' END AS old_start,
         CASE WHEN plan_change_date > DATE '2024-01-01' THEN plan_change_date ELSE DATE '2024-01-01' END AS new_start
  FROM ({_TWO_PRICES})),
e AS (
  SELECT *, CASE WHEN changed AND plan_change_date < stop THEN plan_change_date ELSE stop END AS old_end FROM r)
SELECT platform, CAST(sum(CASE WHEN subscription_date IS NULL THEN 0 ELSE
         {months_sql("old_start", "old_end")} * old_price
         + CASE WHEN changed THEN {months_sql("new_start", "stop")} * new_price ELSE 0 END END) AS BIGINT)
       AS tenure_revenue
FROM e GROUP BY platform
"""

MONTHLY_RECURRING_REVENUE_SQL = """
WITH ends AS (SELECT last_day(make_date(2024, i, 1)) AS month_end FROM range(1, 12) t(i)),
p AS (SELECT DISTINCT platform FROM subscribers),
r AS (""" + _TWO_PRICES + """)
SELECT p.platform, CAST(ends.month_end AS DATE) AS month_end, CAST(count(r.platform) AS BIGINT) AS active_rows,
       CAST(coalesce(sum(CASE WHEN r.new_subscription_plan IS NOT NULL AND r.plan_change_date IS NOT NULL
                                   AND r.plan_change_date <= ends.month_end
                              THEN r.new_price ELSE r.old_price END), 0) AS BIGINT) AS mrr
FROM p CROSS JOIN ends
LEFT JOIN r ON r.platform = p.platform AND r.subscription_date <= ends.month_end
  AND (r.last_active_date IS NULL OR r.last_active_date > ends.month_end)
GROUP BY ALL
"""

MERGER_KPI_SUMMARY_SQL = f"""
WITH u AS (
  SELECT platform, count(DISTINCT user_id) AS users,
         count(DISTINCT CASE WHEN {_PAID} THEN user_id END) AS paid_users
  FROM subscribers GROUP BY platform),
rv AS (SELECT platform, sum(price) AS revenue FROM ({_PRICED}) GROUP BY platform),
m AS (
  SELECT c.platform, sum(c.total_watch_time_mins) AS mins FROM content_consumption c
  WHERE EXISTS (SELECT 1 FROM subscribers s WHERE s.platform = c.platform AND s.user_id = c.user_id)
  GROUP BY c.platform),
pp AS (
  SELECT rv.platform, coalesce(u.users, 0) AS users, coalesce(u.paid_users, 0) AS paid_users, rv.revenue, m.mins
  FROM rv LEFT JOIN u USING (platform) LEFT JOIN m USING (platform)),
allp AS (
  SELECT platform, users, paid_users, revenue, mins FROM pp
  UNION ALL
  SELECT 'combined', sum(users), sum(paid_users), sum(revenue), sum(mins) FROM pp)
SELECT platform, CAST(users AS BIGINT) AS users, CAST(paid_users AS BIGINT) AS paid_users,
       CAST(revenue AS BIGINT) AS revenue, {ratio_sql("mins", "60")} AS watch_hours,
       {pct_sql("paid_users", "users")} AS paid_pct
FROM allp
"""

FREE_TO_PAID_BY_CITY_TIER_SQL = f"""
SELECT platform, city_tier, CAST(count(DISTINCT user_id) AS BIGINT) AS free_users,
       CAST(count(DISTINCT CASE WHEN new_subscription_plan IN ('Basic', 'Premium', 'VIP') THEN user_id END) AS BIGINT)
         AS converted_users,
       {pct_sql("count(DISTINCT CASE WHEN new_subscription_plan IN ('Basic', 'Premium', 'VIP') THEN user_id END)",
                "count(DISTINCT user_id)")} AS conversion_pct
FROM subscribers WHERE subscription_plan = 'Free' GROUP BY ALL
"""
