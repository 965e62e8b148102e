"""Accounts over their lifetime: one clean record each, how long they stay, what they bring in, and what an upgrade does."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.operators.state import SUBSCRIBER_CURRENT_STATE_SQL, latest_records
from subscription_analytics.plans.catalogue import PlanCatalogue

PLAN_LABELS = ("Free", "Basic", "Premium", "VIP", "Legacy")
CITY_TIER_LABELS = ("Tier 1", "Tier 2", "Tier 3")
AGE_GROUP_LABELS = ("18-24", "25-34", "35-44", "45+")
PAID_PLANS = ("Basic", "Premium", "VIP")
#: Earlier dates stand for an unknown one.
FIRST_REAL_DATE = date(1971, 1, 1)


def standard_label(column: str, labels: tuple[str, ...]) -> Column:
    """The label that equals the value but for ASCII case and white space, else the value itself."""
    def bare(value: Column) -> Column:
        lower = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return F.regexp_replace(lower, r"[ \t\n\x0B\f\r]", "")

    return F.coalesce(*[F.when(bare(F.col(column)) == bare(F.lit(label)), F.lit(label)) for label in labels], F.col(column))


def clean_subscribers(subscribers: DataFrame) -> DataFrame:
    """One record per account: the latest, with standard labels and without impossible dates.

    ``active`` tells whether the record has no ``last_active_date``. It is kept
    apart, as that date may be dropped: placeholders go, and so do a plan change
    and an end before the sign-up.
    """
    def real(column: str) -> Column:
        return F.when(F.col(column) >= F.lit(FIRST_REAL_DATE), F.col(column))

    def not_before_signup(column: str) -> Column:
        return F.when(~F.coalesce(F.col(column) < F.col("subscription_date"), F.lit(False)), F.col(column))

    dates = ("plan_change_date", "last_active_date")
    return (latest_records(subscribers)
            .withColumn("active", F.col("last_active_date").isNull())
            .withColumns({c: real(c) for c in ("subscription_date", *dates)})
            .withColumns({c: not_before_signup(c) for c in dates})
            .select("platform", "user_id", standard_label("age_group", AGE_GROUP_LABELS).alias("age_group"),
                    standard_label("city_tier", CITY_TIER_LABELS).alias("city_tier"), "subscription_date",
                    standard_label("subscription_plan", PLAN_LABELS).alias("subscription_plan"),
                    standard_label("new_subscription_plan", PLAN_LABELS).alias("new_subscription_plan"),
                    "plan_change_date", "last_active_date", "active"))


def plan_survival(accounts: DataFrame, end: date) -> DataFrame:
    """Kaplan-Meier estimate of how long clean accounts stay, per platform and sign-up plan.

    Accounts still there at ``end`` count as at risk for the days they have been
    seen and never as leavers. One row per number of days at which someone left.
    Accounts are first counted per day, so the windows run over days, not accounts.
    """
    last_day = F.lit(end)
    left = F.coalesce(F.col("last_active_date") <= last_day, F.lit(False))
    seen = (accounts.where((F.col("subscription_date") <= last_day) & (F.col("active") | F.col("last_active_date").isNotNull()))
            .select("platform", "subscription_plan", left.cast("long").alias("left"),
                    F.datediff(F.when(left, F.col("last_active_date")).otherwise(last_day), "subscription_date").alias("days"))
            .groupBy("platform", "subscription_plan", "days")
            .agg(F.count("*").alias("ending"), F.sum("left").alias("leavers")))
    plan = Window.partitionBy("platform", "subscription_plan")
    this_and_longer = plan.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    this_and_shorter = plan.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (seen.withColumn("at_risk", F.sum("ending").over(this_and_longer)).where("leavers > 0")
            .select("platform", "subscription_plan", "days", "at_risk", "leavers",
                    F.product(1 - F.col("leavers") / F.col("at_risk")).over(this_and_shorter).alias("survival")))


def upgrade_effect(accounts: DataFrame, catalogue: PlanCatalogue, last_signup: date,
                   upgrade_days: int = 90, outcome_days: int = 180) -> DataFrame:
    """Share lost by ``outcome_days`` among early upgraders and among similar accounts that kept their plan.

    Accounts must have lasted beyond ``upgrade_days``, so that those lost earlier
    don't count against keeping the plan. Similar ones share platform, plan, age
    group and city tier; each group's kept accounts are weighted by its upgraders,
    which balances the two sides on these traits.
    """
    def by_day(column: str, days: int) -> Column:
        return F.coalesce(F.datediff(column, "subscription_date") <= days, F.lit(False))

    ranked = catalogue.with_level(accounts.where(F.col("subscription_date") <= F.lit(last_signup)),
                                  "subscription_plan", "old_level", how="inner")
    ranked = (catalogue.with_level(ranked, "new_subscription_plan", "new_level")
              .where(F.col("active") | (F.datediff("last_active_date", "subscription_date") > upgrade_days)))
    upgraded = by_day("plan_change_date", upgrade_days) & F.coalesce(F.col("new_level") > F.col("old_level"), F.lit(False))
    kept = F.col("new_subscription_plan").isNull() | F.coalesce(
        F.datediff("plan_change_date", "subscription_date") > upgrade_days, F.lit(False))
    lost = by_day("last_active_date", outcome_days)
    groups = ranked.groupBy("platform", "subscription_plan", "age_group", "city_tier").agg(
        F.count_if(upgraded).alias("upgraded"), F.count_if(upgraded & lost).alias("upgraded_lost"),
        F.count_if(kept).alias("kept"), F.count_if(kept & lost).alias("kept_lost"))
    matched = F.when(F.col("kept") > 0, F.col("upgraded")).otherwise(0)
    totals = groups.groupBy("platform").agg(
        F.sum(matched).alias("upgraded"),
        F.sum(F.when(F.col("kept") > 0, F.col("upgraded_lost"))).alias("lost"),
        F.sum(F.when(F.col("kept") > 0, F.col("upgraded") * F.col("kept_lost") / F.col("kept"))).alias("similar_lost"),
        F.sum(F.when(F.col("kept") == 0, F.col("upgraded")).otherwise(0)).alias("unmatched"))
    own, similar = (100 * F.col(c) / F.col("upgraded") for c in ("lost", "similar_lost"))
    return totals.where("upgraded > 0").select(
        "platform", "upgraded", F.round(own, 6).alias("upgraded_lost_pct"), F.round(similar, 6).alias("similar_lost_pct"),
        F.round(own - similar, 6).alias("effect_pct"), "unmatched")


def subscriber_value(accounts: DataFrame, charges: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """What an account is charged in each calendar month after its sign-up month, per platform and sign-up plan.

    Only accounts that signed up from ``first_month`` on count, and each only for
    months up to ``last_month``, so young accounts don't pull later months down.
    """
    def month_number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    signup = month_number(F.col("subscription_date"))
    last = last_month.year * 12 + last_month.month
    cohort = (accounts.where(signup.between(first_month.year * 12 + first_month.month, last))
              .select("platform", "user_id", "subscription_plan", signup.alias("signup")))
    observed = (cohort.groupBy("platform", "subscription_plan", "signup").agg(F.count("*").alias("n"))
                .select("platform", "subscription_plan", "n", F.lit(0).cast("long").alias("amount"),
                        F.explode(F.sequence(F.lit(0), last - F.col("signup"))).alias("months_since")))
    month = month_number(F.col("charge_date"))
    charged = charges.where(F.expr("user_id IS NOT NULL AND amount IS NOT NULL")
                            & month.between(first_month.year * 12 + first_month.month, last))
    # Dealt out by charge first: to drop copies within a file split, a task would have to sort all of it.
    billed = (charged.repartition("charge_id").dropDuplicates(["charge_id"])
              .groupBy("platform", "user_id", month.alias("month")).agg(F.sum("amount").alias("amount"))
              .join(cohort, ["platform", "user_id"]).where(F.col("month") >= F.col("signup"))
              .select("platform", "subscription_plan", F.lit(0).cast("long").alias("n"), "amount",
                      (F.col("month") - F.col("signup")).alias("months_since")))
    months = (observed.unionByName(billed).groupBy("platform", "subscription_plan", "months_since")
              .agg(F.sum("n").alias("accounts"), F.sum("amount").alias("billed"))
              .withColumn("avg_billed", F.col("billed") / F.col("accounts")))
    so_far = Window.partitionBy("platform", "subscription_plan").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("platform", "subscription_plan", "months_since", "accounts", "billed", "avg_billed",
                         F.sum("avg_billed").over(so_far).alias("avg_to_date"))


def platform_gap(accounts: DataFrame, viewing: DataFrame, platform_a: str, platform_b: str) -> DataFrame:
    """Split the platforms' gap in paid share, inactivity and viewing into audience mix and the platform itself.

    A Kitagawa decomposition over groups of equal age group and city tier: one
    part is what the different shares of the groups explain, the other what
    differs within them.
    """
    minutes = (viewing.where("user_id IS NOT NULL").groupBy("platform", "user_id")
               .agg(F.sum("total_watch_time_mins").alias("minutes")))
    measures = {"paid_pct": F.when(F.col("subscription_plan").isin(*PAID_PLANS), 100.0).otherwise(0.0),
                "inactive_pct": F.when(F.col("active"), 0.0).otherwise(100.0),
                "watch_hours": F.coalesce(F.col("minutes"), F.lit(0)) / 60}
    groups = (accounts.where(F.col("platform").isin(platform_a, platform_b)).join(minutes, ["platform", "user_id"], "left")
              .groupBy("age_group", "city_tier").agg(*[
                  agg for side, name in (("a", platform_a), ("b", platform_b))
                  for here in [F.col("platform") == name]
                  for agg in [F.count_if(here).alias(f"n_{side}"),
                              *[F.sum(F.when(here, value)).alias(f"{m}_{side}") for m, value in measures.items()]]]))
    both = Window.partitionBy(F.lit(1))  # One row per group of the audience.
    long = (groups.withColumns({f"w_{s}": F.col(f"n_{s}") / F.sum(f"n_{s}").over(both) for s in "ab"})
            .select("w_a", "w_b", F.explode(F.array(*[
                F.struct(F.lit(m).alias("measure"), *[
                    F.when(F.col(f"n_{s}") > 0, F.col(f"{m}_{s}") / F.col(f"n_{s}")).alias(f"m_{s}") for s in "ab"])
                for m in measures])).alias("group"))
            .select("w_a", "w_b", "group.measure", F.coalesce("group.m_a", "group.m_b").alias("m_a"),
                    F.coalesce("group.m_b", "group.m_a").alias("m_b")))
    value_a, value_b = F.sum(F.col("w_a") * F.col("m_a")), F.sum(F.col("w_b") * F.col("m_b"))
    mix = F.sum((F.col("w_b") - F.col("w_a")) * (F.col("m_a") + F.col("m_b")) / 2)
    own = F.sum((F.col("m_b") - F.col("m_a")) * (F.col("w_a") + F.col("w_b")) / 2)
    return long.groupBy("measure").agg(F.round(value_a, 6).alias("value_a"), F.round(value_b, 6).alias("value_b"),
                                       F.round(value_b - value_a, 6).alias("gap"), F.round(mix, 6).alias("audience_part"),
                                       F.round(own, 6).alias("platform_part"))


def _label_sql(column: str, labels: tuple[str, ...]) -> str:
    bare = f"regexp_replace(translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \\t\\n\\x0B\\f\\r]', '', 'g')"
    cases = " ".join(f"WHEN '{label.lower().replace(' ', '')}' THEN '{label}'" for label in labels)
    return f"CASE {bare} {cases} ELSE {column} END AS {column}"


# Reference SQL (DuckDB), one statement per analysis.
CLEAN_SUBSCRIBERS_SQL = f"""
WITH latest AS ({SUBSCRIBER_CURRENT_STATE_SQL}),
dated AS (SELECT * REPLACE (
    CASE WHEN subscription_date >= DATE '1971-01-01' THEN subscription_date END AS subscription_date,
    CASE WHEN plan_change_date >= DATE '1971-01-01' THEN plan_change_date END AS plan_change_date,
    CASE WHEN last_active_date >= DATE '1971-01-01' THEN last_active_date END AS last_active_date),
    last_active_date IS NULL AS active FROM latest)
SELECT platform, user_id, {_label_sql("age_group", AGE_GROUP_LABELS)}, {_label_sql("city_tier", CITY_TIER_LABELS)},
       subscription_date, {_label_sql("subscription_plan", PLAN_LABELS)}, {_label_sql("new_subscription_plan", PLAN_LABELS)},
       CASE WHEN plan_change_date < subscription_date THEN NULL ELSE plan_change_date END AS plan_change_date,
       CASE WHEN last_active_date < subscription_date THEN NULL ELSE last_active_date END AS last_active_date, active
FROM dated
"""

PLAN_SURVIVAL_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
seen AS (
  SELECT platform, subscription_plan, coalesce(last_active_date <= DATE '2024-11-30', false) AS has_left,
         CASE WHEN last_active_date <= DATE '2024-11-30' THEN last_active_date ELSE DATE '2024-11-30' END - subscription_date AS days
  FROM clean WHERE subscription_date <= DATE '2024-11-30' AND (active OR last_active_date IS NOT NULL)),
steps AS (
  SELECT platform, subscription_plan, days, count(*) FILTER (WHERE has_left) AS leavers,
         sum(count(*)) OVER (PARTITION BY platform, subscription_plan ORDER BY days DESC) AS at_risk
  FROM seen GROUP BY platform, subscription_plan, days)
SELECT platform, subscription_plan, days, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY platform, subscription_plan ORDER BY days) AS survival
FROM steps WHERE leavers > 0
"""

UPGRADE_EFFECT_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
plans AS (SELECT DISTINCT platform, plan, level FROM plan_catalogue),
ranked AS (
  SELECT c.*, o.level AS old_level, n.level AS new_level, plan_change_date - subscription_date AS changed,
         coalesce(last_active_date - subscription_date <= 180, false) AS lost
  FROM clean c JOIN plans o ON o.platform = c.platform AND o.plan = c.subscription_plan
  LEFT JOIN plans n ON n.platform = c.platform AND n.plan = c.new_subscription_plan
  WHERE subscription_date <= DATE '2024-06-03' AND (active OR last_active_date - subscription_date > 90)),
upgraded AS (SELECT * FROM ranked WHERE changed <= 90 AND new_level > old_level),
kept AS (
  SELECT platform, subscription_plan, age_group, city_tier, avg(lost::int) AS lost_share FROM ranked
  WHERE new_subscription_plan IS NULL OR changed > 90 GROUP BY ALL)
SELECT u.platform, count(k.platform) AS upgraded,
       round(100 * avg(u.lost::int) FILTER (WHERE k.platform IS NOT NULL), 6) AS upgraded_lost_pct,
       round(100 * avg(k.lost_share), 6) AS similar_lost_pct,
       round(100 * (avg(u.lost::int) FILTER (WHERE k.platform IS NOT NULL) - avg(k.lost_share)), 6) AS effect_pct,
       count(*) - count(k.platform) AS unmatched
FROM upgraded u LEFT JOIN kept k ON k.platform = u.platform AND k.subscription_plan = u.subscription_plan
  AND k.age_group IS NOT DISTINCT FROM u.age_group AND k.city_tier IS NOT DISTINCT FROM u.city_tier
GROUP BY u.platform HAVING count(k.platform) > 0
"""

SUBSCRIBER_VALUE_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
cohort AS (SELECT *, date_trunc('month', subscription_date) AS signup FROM clean
           WHERE subscription_date BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'),
paid AS (SELECT DISTINCT charge_id, platform, user_id, date_trunc('month', charge_date) AS paid_in, amount FROM charges),
months AS (
  SELECT a.platform, a.subscription_plan, k::int AS months_since, count(DISTINCT a.user_id) AS accounts,
         coalesce(sum(p.amount), 0)::bigint AS billed
  FROM cohort a CROSS JOIN range(11) r(k)
  LEFT JOIN paid p ON p.platform = a.platform AND p.user_id = a.user_id AND p.paid_in = a.signup + to_months(k::int)
  WHERE a.signup + to_months(k::int) <= DATE '2024-11-01' GROUP BY ALL)
SELECT *, billed / accounts AS avg_billed,
       sum(billed / accounts) OVER (PARTITION BY platform, subscription_plan ORDER BY months_since) AS avg_to_date
FROM months
"""

PLATFORM_GAP_SQL = f"""
WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}),
watched AS (SELECT platform, user_id, sum(total_watch_time_mins) AS mins FROM content_consumption GROUP BY ALL),
measured AS (
  SELECT c.platform, age_group, city_tier, unnest(['paid_pct', 'inactive_pct', 'watch_hours']) AS measure,
         unnest([CASE WHEN subscription_plan IN ('Basic', 'Premium', 'VIP') THEN 100.0::double ELSE 0 END,
                 CASE WHEN active THEN 0.0::double ELSE 100 END, coalesce(mins, 0) / 60]) AS value
  FROM clean c LEFT JOIN watched w ON w.platform = c.platform AND w.user_id = c.user_id),
grouped AS (
  SELECT platform, measure, age_group, city_tier, avg(value) AS m,
         count(*) / sum(count(*)) OVER (PARTITION BY platform, measure) AS w
  FROM measured GROUP BY platform, measure, age_group, city_tier),
sides AS (
  SELECT coalesce(a.measure, b.measure) AS measure, coalesce(a.w, 0) AS w_a, coalesce(b.w, 0) AS w_b,
         coalesce(a.m, b.m) AS m_a, coalesce(b.m, a.m) AS m_b
  FROM (FROM grouped WHERE platform = 'platform_a') a FULL JOIN (FROM grouped WHERE platform = 'platform_b') b
    ON a.measure = b.measure AND a.age_group IS NOT DISTINCT FROM b.age_group AND a.city_tier IS NOT DISTINCT FROM b.city_tier)
SELECT measure, round(sum(w_a * m_a), 6) AS value_a, round(sum(w_b * m_b), 6) AS value_b,
       round(sum(w_b * m_b) - sum(w_a * m_a), 6) AS gap,
       round(sum((w_b - w_a) * (m_a + m_b) / 2), 6) AS audience_part,
       round(sum((m_b - m_a) * (w_a + w_b) / 2), 6) AS platform_part
FROM sides GROUP BY measure
"""
