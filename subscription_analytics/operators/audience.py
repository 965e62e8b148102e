"""Audience size, growth and make-up.

Distinct users are counted per platform: the same id on two platforms is two
users.  Null ids are never counted.  Row-based measures (sign-ups) count
repeated rows each time, as the raw exports carry them.

Scale notes: every measure aggregates first (map-side partial aggregation
collapses repeated and hot keys before the shuffle) and windows only run over
the aggregated monthly or per-group rows, which are bounded by the calendar,
never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import month_name, pct, ratio
from subscription_analytics.functions.sqltext import pct_sql, ratio_sql
from subscription_analytics.operators.calendar import (
    MASK_MONTHS,
    month_bit_counts,
    month_end,
    month_index,
    month_range,
    parse_month,
    span_mask,
)


def total_users(subscribers: DataFrame) -> DataFrame:
    """Distinct non-null users per platform, largest platform first."""
    return (subscribers.groupBy("platform")
            .agg(F.count_distinct("user_id").alias("total_users"))
            .orderBy(F.desc("total_users"), "platform"))


def approx_total_users(subscribers: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct users per platform from mergeable HyperLogLog++ sketches.

    Cheaper than an exact count (no shuffle of user ids) and unchanged by
    repeated rows; ``relative_error`` is the sketch's target standard error.
    """
    return (subscribers.groupBy("platform")
            .agg(F.approx_count_distinct("user_id", relative_error).alias("approx_users"))
            .orderBy("platform"))


def monthly_user_growth(subscribers: DataFrame) -> DataFrame:
    """Sign-up rows per month of year, with percent change from the previous month that has any.

    The same month of different years is merged, months without sign-ups are
    skipped rather than filled, and a null sign-up date forms its own group
    (ordered first).
    """
    monthly = (subscribers
               .groupBy("platform",
                        F.month("subscription_date").alias("month_number"),
                        month_name("subscription_date").alias("month_name"))
               .agg(F.count("user_id").alias("new_users")))
    w = Window.partitionBy("platform").orderBy(F.col("month_number").asc_nulls_first())
    return (monthly
            .withColumn("prev_month_users", F.lag("new_users").over(w))
            .withColumn("growth_pct", pct(F.col("new_users") - F.col("prev_month_users"),
                                          F.col("prev_month_users")))
            .select("platform", "month_number", "month_name", "new_users",
                    "prev_month_users", "growth_pct")
            .orderBy("platform", F.col("month_number").asc_nulls_first()))


def user_demographics(subscribers: DataFrame) -> DataFrame:
    """Distinct users per platform, age group, city tier and sign-up plan."""
    keys = ["platform", "age_group", "city_tier", "subscription_plan"]
    return (subscribers.groupBy(*keys)
            .agg(F.count_distinct("user_id").alias("total_users"))
            .orderBy("platform", F.desc("total_users"), *keys[1:]))


def _share_of_platform(subscribers: DataFrame, key: str, users_col: str = "users") -> DataFrame:
    """Distinct users per (platform, key) and their share of the platform's distinct users.

    Rows are reduced to one per platform, key and user before two grouping sets
    yield the group counts and the platform totals; ``grouping`` tells a real
    null key from a total.
    """
    rolled = (subscribers.select("platform", key, "user_id").distinct()
              .groupingSets([["platform", key], ["platform"]], "platform", key)
              .agg(F.count_distinct("user_id").alias(users_col), F.grouping(key).alias("_total")))
    platform_users = F.max(F.when(F.col("_total") == 1, F.col(users_col))).over(
        Window.partitionBy("platform"))
    return (rolled.withColumn("_platform_users", platform_users)
            .where(F.col("_total") == 0)
            .select("platform", key, users_col,
                    pct(F.col(users_col), F.col("_platform_users")).alias("share_pct")))


def age_group_share(subscribers: DataFrame) -> DataFrame:
    """Distinct users per age group and their share of the platform's users."""
    return _share_of_platform(subscribers, "age_group").orderBy("platform", "age_group")


def city_tier_share(subscribers: DataFrame) -> DataFrame:
    """Distinct users per city tier and their share of the platform's users."""
    return _share_of_platform(subscribers, "city_tier").orderBy("platform", "city_tier")


def plan_mix(subscribers: DataFrame) -> DataFrame:
    """Distinct users per sign-up plan and their share of the platform's users.

    A user with rows on two plans counts in both, so shares may sum above 100.
    """
    return _share_of_platform(subscribers, "subscription_plan").orderBy("platform", "subscription_plan")


def signups_by_year_month(subscribers: DataFrame) -> DataFrame:
    """Sign-up rows per calendar month, every month from a platform's first to last sign-up.

    Unlike ``monthly_user_growth`` years are kept apart and empty months are
    filled with 0, so the change is always against the preceding calendar month.
    """
    dated = subscribers.where(F.col("subscription_date").isNotNull())
    monthly = (dated.groupBy("platform", month_index(F.col("subscription_date")).alias("m"))
               .agg(F.count("user_id").alias("new_users")))
    spans = monthly.groupBy("platform").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = spans.select("platform", F.explode(month_range(F.col("lo"), F.col("hi"))).alias("m"))
    w = Window.partitionBy("platform").orderBy("m")
    filled = (grid.join(monthly, ["platform", "m"], "left")
              .withColumn("new_users", F.coalesce("new_users", F.lit(0).cast("long"))))
    return (filled
            .withColumn("prev_month_users", F.lag("new_users").over(w))
            .select("platform",
                    F.floor(F.col("m") / 12).cast("int").alias("year"),
                    (F.col("m") % 12 + 1).cast("int").alias("month_number"),
                    "new_users", "prev_month_users",
                    pct(F.col("new_users") - F.col("prev_month_users"),
                        F.col("prev_month_users")).alias("growth_pct"))
            .orderBy("platform", "year", "month_number"))


def rolling_signups_3m(subscribers: DataFrame, year: int = 2024) -> DataFrame:
    """Sign-ups in each month of ``year`` and in that month plus the two before it.

    January and February reach back into the previous year.  All twelve
    months are reported for every platform with sign-ups.
    """
    keyed = subscribers.where(F.col("user_id").isNotNull() & F.col("subscription_date").isNotNull())
    first, last = year * 12 - 2, year * 12 + 11
    lo_day, hi_day = f"{year - 1}-11-01", f"{year + 1}-01-01"
    window_rows = keyed.where((F.col("subscription_date") >= F.lit(lo_day).cast("date"))
                              & (F.col("subscription_date") < F.lit(hi_day).cast("date")))
    monthly = (window_rows.groupBy("platform", month_index(F.col("subscription_date")).alias("m"))
               .agg(F.count(F.lit(1)).alias("new_users")))
    platforms = keyed.select("platform").distinct()
    grid = platforms.select("platform", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m"))
    w = Window.partitionBy("platform").orderBy("m").rowsBetween(-2, 0)
    filled = (grid.join(monthly, ["platform", "m"], "left")
              .withColumn("new_users", F.coalesce("new_users", F.lit(0).cast("long")))
              .withColumn("rolling_3m", F.sum("new_users").over(w)))
    return (filled.where(F.col("m") >= year * 12)
            .select("platform", (F.col("m") % 12 + 1).cast("int").alias("month_number"),
                    "new_users", F.col("rolling_3m").cast("long").alias("rolling_3m"))
            .orderBy("platform", "month_number"))


def _period_grid(subscribers: DataFrame, first: int, last: int) -> DataFrame:
    """(platform, m) for every platform in ``subscribers`` and month index in [first, last]."""
    return (subscribers.select("platform").distinct()
            .select("platform", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m")))


def cumulative_user_base(subscribers: DataFrame, first_month: str = "2024-01",
                         last_month: str = "2024-11") -> DataFrame:
    """Distinct users signed up by each month end of the period, per platform.

    Each user counts from its earliest sign-up row, so the counts never fall.
    """
    first, last = parse_month(first_month), parse_month(last_month)
    earliest = (subscribers.where(F.col("user_id").isNotNull() & F.col("subscription_date").isNotNull())
                .groupBy("platform", "user_id")
                .agg(F.min("subscription_date").alias("first_signup")))
    starts = (earliest
              .select("platform", F.greatest(month_index(F.col("first_signup")), F.lit(first)).alias("m"))
              .where(F.col("m") <= last)
              .groupBy("platform", "m").agg(F.count(F.lit(1)).alias("joined")))
    w = Window.partitionBy("platform").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return (_period_grid(subscribers, first, last)
            .join(starts, ["platform", "m"], "left")
            .select("platform", month_end(F.col("m")).alias("month_end"),
                    F.coalesce(F.sum("joined").over(w), F.lit(0)).cast("long").alias("users_to_date"))
            .orderBy("platform", "month_end"))


def _active_month_span(first: int, last: int):
    """(lo, hi) month indexes of the period's month ends at which a row is active.

    A row is active at month end e when it signed up by e and its last-active
    date is null or after e: from the sign-up month to the month before the
    last-active month.
    """
    lo = F.greatest(month_index(F.col("subscription_date")), F.lit(first))
    hi = F.least(F.coalesce(month_index(F.col("last_active_date")) - 1, F.lit(last)), F.lit(last))
    return lo, hi


def monthly_active_base(subscribers: DataFrame, first_month: str = "2024-01",
                        last_month: str = "2024-11") -> DataFrame:
    """Distinct users active at each month end, next to those signed up by then.

    Each user is reduced to one row holding the months in which any of its
    rows is active (a bitmask), and every month's count comes out of one
    aggregate over those rows, so the shuffle carries one row per user rather
    than one per user and month.  A long period takes one mask for every
    ``MASK_MONTHS`` months.
    """
    first, last = parse_month(first_month), parse_month(last_month)
    keyed = (subscribers.where(F.col("user_id").isNotNull() & F.col("subscription_date").isNotNull())
             .select("platform", "user_id", "subscription_date", "last_active_date"))
    lo, hi = _active_month_span(first, last)
    masks = {f"_months{k}": (start, min(start + MASK_MONTHS - 1, last))
             for k, start in enumerate(range(first, last + 1, MASK_MONTHS))}
    per_user = keyed.groupBy("platform", "user_id").agg(*[
        F.bit_or(span_mask(F.greatest(lo, F.lit(a)), F.least(hi, F.lit(b)), a)).alias(name)
        for name, (a, b) in masks.items()])
    counts = F.concat(*[month_bit_counts(F.col(name), b - a + 1) for name, (a, b) in masks.items()])
    active = (per_user.groupBy("platform").agg(counts.alias("_counts"))
              .select("platform", F.posexplode("_counts").alias("_month", "active_users"))
              .select("platform", (F.col("_month") + F.lit(first)).alias("m"), "active_users"))
    signed = cumulative_user_base(subscribers, first_month, last_month)
    grid = signed.select("platform", "month_end", F.col("users_to_date").alias("signed_up_users"),
                         month_index(F.col("month_end")).alias("m"))
    return (grid.join(active, ["platform", "m"], "left")
            .select("platform", "month_end",
                    F.coalesce("active_users", F.lit(0).cast("long")).alias("active_users"),
                    "signed_up_users",
                    pct(F.coalesce("active_users", F.lit(0)), F.col("signed_up_users")).alias("active_pct"))
            .orderBy("platform", "month_end"))


def cohort_retention(subscribers: DataFrame, year: int = 2024, last_month: int = 11) -> DataFrame:
    """Share of each sign-up month's users still active k months later, up to ``last_month``.

    Each (cohort, user) is reduced to one row with a bitmask of the months of
    ``year`` in which one of its rows is active; one aggregate per cohort then
    yields its size and every month's retained count, so nothing is exploded
    per user and month.
    """
    first, last = year * 12, year * 12 + last_month - 1
    lo_day = f"{year}-01-01"
    cohort_rows = (subscribers
                   .where(F.col("user_id").isNotNull()
                          & (F.col("subscription_date") >= F.lit(lo_day).cast("date"))
                          & (month_index(F.col("subscription_date")) <= last))
                   .select("platform", "user_id", "subscription_date", "last_active_date",
                           F.month("subscription_date").alias("cohort_month")))
    lo = month_index(F.col("subscription_date"))
    hi = F.least(F.coalesce(month_index(F.col("last_active_date")) - 1, F.lit(last)), F.lit(last))
    per_user = (cohort_rows.groupBy("platform", "cohort_month", "user_id")
                .agg(F.bit_or(span_mask(lo, hi, first)).alias("_months")))
    counted = per_user.groupBy("platform", "cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        month_bit_counts(F.col("_months"), last_month).alias("_counts"))
    # Bit k is month k + 1 of the year; a cohort's months start at its own month.
    months = (counted.select("platform", "cohort_month", "cohort_users",
                             F.posexplode("_counts").alias("_bit", "retained_users"))
              .where(F.col("_bit") >= F.col("cohort_month") - 1))
    return (months
            .select("platform", F.col("cohort_month").cast("int").alias("cohort_month"),
                    (F.col("_bit") - F.col("cohort_month") + 1).cast("int").alias("months_since"),
                    "cohort_users", F.col("retained_users").cast("long").alias("retained_users"),
                    pct(F.col("retained_users"), F.col("cohort_users")).alias("retention_pct"))
            .orderBy("platform", "cohort_month", "months_since"))


def monthly_inactivations(subscribers: DataFrame, year: int = 2024) -> DataFrame:
    """Distinct users whose last-active date falls in each month of ``year``, by sign-up plan."""
    in_year = subscribers.where(
        (F.col("last_active_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("last_active_date") < F.lit(f"{year + 1}-01-01").cast("date")))
    return (in_year.groupBy("platform", "subscription_plan",
                            F.month("last_active_date").alias("month_number"))
            .agg(F.count_distinct("user_id").alias("inactivated_users"))
            .orderBy("platform", "subscription_plan", "month_number"))


def tenure_to_inactivity(subscribers: DataFrame) -> DataFrame:
    """Days from sign-up to inactivity per platform and plan, over rows that became inactive."""
    days = F.datediff("last_active_date", "subscription_date")
    valid = (subscribers.where(F.col("subscription_date").isNotNull()
                               & F.col("last_active_date").isNotNull()
                               & (F.col("last_active_date") >= F.col("subscription_date")))
             .select("platform", "subscription_plan", days.alias("days")))
    return (valid.groupBy("platform", "subscription_plan")
            .agg(F.count(F.lit(1)).alias("inactive_rows"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days"),
                 F.sum("days").alias("_sum"))
            .select("platform", "subscription_plan", "inactive_rows", "min_days", "max_days",
                    ratio(F.col("_sum"), F.col("inactive_rows")).alias("avg_days"))
            .orderBy("platform", "subscription_plan"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# each analysis's result independently of the Spark code above.

TOTAL_USERS_SQL = """
SELECT platform, CAST(count(DISTINCT user_id) AS BIGINT) AS total_users
FROM subscribers GROUP BY platform
"""

MONTHLY_USER_GROWTH_SQL = f"""
WITH m AS (
  SELECT platform, CAST(month(subscription_date) AS INTEGER) AS month_number,
         monthname(subscription_date) AS month_name, CAST(count(user_id) AS BIGINT) AS new_users
  FROM subscribers GROUP BY ALL),
l AS (
  SELECT *, lag(new_users) OVER (PARTITION BY platform ORDER BY month_number NULLS FIRST) AS prev_month_users
  FROM m)
SELECT platform, month_number, month_name, new_users, prev_month_users,
       {pct_sql("new_users - prev_month_users", "prev_month_users")} AS growth_pct
FROM l
"""

USER_DEMOGRAPHICS_SQL = """
SELECT platform, age_group, city_tier, subscription_plan, CAST(count(DISTINCT user_id) AS BIGINT) AS total_users
FROM subscribers GROUP BY ALL
"""


def _share_sql(key: str) -> str:
    return f"""
WITH g AS (SELECT platform, {key}, count(DISTINCT user_id) AS users FROM subscribers GROUP BY ALL),
t AS (SELECT platform, count(DISTINCT user_id) AS total FROM subscribers GROUP BY ALL)
SELECT g.platform, g.{key}, CAST(g.users AS BIGINT) AS users, {pct_sql("g.users", "t.total")} AS share_pct
FROM g JOIN t USING (platform)
"""


AGE_GROUP_SHARE_SQL = _share_sql("age_group")
CITY_TIER_SHARE_SQL = _share_sql("city_tier")
PLAN_MIX_SQL = _share_sql("subscription_plan")

SIGNUPS_BY_YEAR_MONTH_SQL = f"""
WITH d AS (
  SELECT platform, year(subscription_date) * 12 + month(subscription_date) - 1 AS m, user_id
  FROM subscribers WHERE subscription_date IS NOT NULL),
span AS (SELECT platform, min(m) AS lo, max(m) AS hi FROM d GROUP BY platform),
grid AS (SELECT platform, unnest(range(lo, hi + 1)) AS m FROM span),
c AS (SELECT platform, m, count(user_id) AS n FROM d GROUP BY ALL),
f AS (SELECT g.platform, g.m, coalesce(c.n, 0) AS new_users FROM grid g LEFT JOIN c USING (platform, m)),
l AS (SELECT *, lag(new_users) OVER (PARTITION BY platform ORDER BY m) AS prev FROM f)
SELECT platform, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month_number,
       CAST(new_users AS BIGINT) AS new_users, CAST(prev AS BIGINT) AS prev_month_users,
       {pct_sql("new_users - prev", "prev")} AS growth_pct
FROM l
"""

ROLLING_SIGNUPS_3M_SQL = """
WITH k AS (
  SELECT platform, year(subscription_date) * 12 + month(subscription_date) - 1 AS m
  FROM subscribers WHERE user_id IS NOT NULL AND subscription_date IS NOT NULL),
p AS (SELECT DISTINCT platform FROM k),
g AS (SELECT platform, unnest(range(1, 13)) AS month_number FROM p)
SELECT g.platform, CAST(g.month_number AS INTEGER) AS month_number,
       CAST(count(CASE WHEN k.m = 2024 * 12 + g.month_number - 1 THEN 1 END) AS BIGINT) AS new_users,
       CAST(count(k.m) AS BIGINT) AS rolling_3m
FROM g LEFT JOIN k ON k.platform = g.platform
  AND k.m BETWEEN 2024 * 12 + g.month_number - 3 AND 2024 * 12 + g.month_number - 1
GROUP BY ALL
"""

_MONTH_ENDS_2024 = "SELECT last_day(make_date(2024, i, 1)) AS month_end FROM range(1, 12) t(i)"

CUMULATIVE_USER_BASE_SQL = f"""
WITH ends AS ({_MONTH_ENDS_2024}),
p AS (SELECT DISTINCT platform FROM subscribers)
SELECT p.platform, CAST(ends.month_end AS DATE) AS month_end,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS users_to_date
FROM p CROSS JOIN ends
LEFT JOIN subscribers s ON s.platform = p.platform AND s.subscription_date <= ends.month_end
GROUP BY ALL
"""

MONTHLY_ACTIVE_BASE_SQL = f"""
WITH ends AS ({_MONTH_ENDS_2024}),
p AS (SELECT DISTINCT platform FROM subscribers),
c AS (
  SELECT p.platform, ends.month_end,
         count(DISTINCT CASE WHEN s.last_active_date IS NULL OR s.last_active_date > ends.month_end
                             THEN s.user_id END) AS active_users,
         count(DISTINCT s.user_id) AS signed_up_users
  FROM p CROSS JOIN ends
  LEFT JOIN subscribers s ON s.platform = p.platform AND s.subscription_date <= ends.month_end
  GROUP BY ALL)
SELECT platform, CAST(month_end AS DATE) AS month_end, CAST(active_users AS BIGINT) AS active_users,
       CAST(signed_up_users AS BIGINT) AS signed_up_users, {pct_sql("active_users", "signed_up_users")} AS active_pct
FROM c
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (
  SELECT platform, user_id, subscription_date, last_active_date, month(subscription_date) AS cm
  FROM subscribers WHERE year(subscription_date) = 2024 AND month(subscription_date) <= 11),
cu AS (SELECT platform, cm, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY ALL
       HAVING count(DISTINCT user_id) > 0),
g AS (SELECT platform, cm, cohort_users, unnest(range(0, 12 - cm)) AS k FROM cu),
r AS (
  SELECT g.platform, g.cm, g.k, g.cohort_users,
         count(DISTINCT CASE WHEN c.subscription_date <= last_day(make_date(2024, g.cm + g.k, 1))
                              AND (c.last_active_date IS NULL
                                   OR c.last_active_date > last_day(make_date(2024, g.cm + g.k, 1)))
                             THEN c.user_id END) AS retained
  FROM g JOIN c ON c.platform = g.platform AND c.cm = g.cm GROUP BY ALL)
SELECT platform, CAST(cm AS INTEGER) AS cohort_month, CAST(k AS INTEGER) AS months_since,
       CAST(cohort_users AS BIGINT) AS cohort_users, CAST(retained AS BIGINT) AS retained_users,
       {pct_sql("retained", "cohort_users")} AS retention_pct
FROM r
"""

MONTHLY_INACTIVATIONS_SQL = """
SELECT platform, subscription_plan, CAST(month(last_active_date) AS INTEGER) AS month_number,
       CAST(count(DISTINCT user_id) AS BIGINT) AS inactivated_users
FROM subscribers WHERE year(last_active_date) = 2024 GROUP BY ALL
"""

TENURE_TO_INACTIVITY_SQL = f"""
WITH d AS (
  SELECT platform, subscription_plan, CAST(last_active_date - subscription_date AS BIGINT) AS days
  FROM subscribers
  WHERE subscription_date IS NOT NULL AND last_active_date IS NOT NULL
    AND last_active_date >= subscription_date)
SELECT platform, subscription_plan, CAST(count(*) AS BIGINT) AS inactive_rows,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       {ratio_sql("sum(days)", "count(*)")} AS avg_days
FROM d GROUP BY ALL
"""
