"""Data-quality checks: rule violations, column profiles and load lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.functions import utc_date
from subscription_analytics.functions.pieces import in_pieces
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import SCHEMAS


def _rules(catalogue_level: str) -> list[tuple[str, F.Column]]:
    """Record rules as (name, violated) pairs; a comparison with a null date is no violation."""
    return [
        ("null_user_id", F.col("user_id").isNull()),
        ("null_subscription_date", F.col("subscription_date").isNull()),
        ("unknown_plan", F.col(catalogue_level).isNull()),
        ("change_before_signup", F.coalesce(F.col("plan_change_date") < F.col("subscription_date"), F.lit(False))),
        ("inactive_before_signup",
         F.coalesce(F.col("last_active_date") < F.col("subscription_date"), F.lit(False))),
        ("change_without_plan",
         F.col("plan_change_date").isNotNull() & F.col("new_subscription_plan").isNull()),
    ]


def subscriber_violations(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """One row per (subscriber row, broken rule): the row's columns plus ``rule``.

    A row breaking several rules appears once per rule, ready for a quarantine table.
    """
    cols = subscribers.columns
    leveled = catalogue.with_level(subscribers, "subscription_plan", "_level")
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in _rules("_level")])
    return (leveled.select(*cols, F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule")))


def count_violations(violations: DataFrame) -> DataFrame:
    """Violating rows and distinct users per platform and broken rule."""
    return (violations.groupBy("platform", "rule")
            .agg(F.count(F.lit(1)).alias("violations"), F.count_distinct("user_id").alias("users"))
            .orderBy("platform", "rule"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows for every column of one table.

    Each column is counted by value on its own, so Parquet reads and Spark
    shuffles one column at a time and common values collapse before the
    shuffle. Only the count of distinct rows compares whole rows, in pieces of
    bounded size.
    """
    def by_value(column: str) -> DataFrame:
        counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        return counts.agg(F.lit(column).alias("column_name"), F.sum("n").alias("row_count"),
                          F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                          F.count("value").alias("distinct_values"), F.lit(0).alias("distinct_rows"))

    whole = in_pieces(df, *df.columns).distinct().agg(F.lit(None).cast("string").alias("column_name"), *[
        F.lit(0).alias(c) for c in ("row_count", "nulls", "distinct_values")], F.count("*").alias("distinct_rows"))
    # One row per column and one for the table, whose count goes to all of them.
    distinct_rows = F.sum("distinct_rows").over(Window.partitionBy())
    return (reduce(DataFrame.union, [*map(by_value, df.columns), whole]).na.fill(0)
            .select("*", distinct_rows.alias("all_distinct")).where("column_name IS NOT NULL")
            .select(F.lit(name).alias("table_name"), "column_name", "row_count", "nulls", "distinct_values",
                    (F.col("row_count") - F.col("all_distinct")).alias("repeated_rows")))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, stacked."""
    return (reduce(DataFrame.union, [profile_table(name, df) for name, df in tables.items()])
            .orderBy("table_name", "column_name"))


def load_lag_report(subscribers: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How many days after sign-up subscriber records were loaded, per platform and load month."""
    load_day = utc_date(F.col("loaded_at"))
    dated = subscribers.where(F.col("subscription_date").isNotNull()).select(
        "platform", F.trunc(load_day, "month").alias("load_month"),
        F.datediff(load_day, F.col("subscription_date")).alias("lag_days"))
    return (dated.groupBy("platform", "load_month")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"))
            .orderBy("platform", "load_month"))


# Reference SQL (DuckDB) stating each report's result independently of the Spark code.

SUBSCRIBER_VALIDATION_SQL = """
WITH v AS (
  SELECT s.platform, 'null_user_id' AS rule, s.user_id FROM subscribers s WHERE s.user_id IS NULL
  UNION ALL
  SELECT s.platform, 'null_subscription_date', s.user_id FROM subscribers s WHERE s.subscription_date IS NULL
  UNION ALL
  SELECT s.platform, 'unknown_plan', s.user_id FROM subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM plan_catalogue p WHERE p.platform = s.platform AND p.plan = s.subscription_plan)
  UNION ALL
  SELECT s.platform, 'change_before_signup', s.user_id FROM subscribers s
  WHERE s.plan_change_date < s.subscription_date
  UNION ALL
  SELECT s.platform, 'inactive_before_signup', s.user_id FROM subscribers s
  WHERE s.last_active_date < s.subscription_date
  UNION ALL
  SELECT s.platform, 'change_without_plan', s.user_id FROM subscribers s
  WHERE s.plan_change_date IS NOT NULL AND s.new_subscription_plan IS NULL)
SELECT platform, rule, CAST(count(*) AS BIGINT) AS violations, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM v GROUP BY ALL
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count("{column}") AS BIGINT) AS nulls,
       CAST(count(DISTINCT "{column}") AS BIGINT) AS distinct_values,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows
FROM {table}"""
    for table, schema in SCHEMAS.items() for column in schema.fieldNames())

LOAD_LAG_REPORT_SQL = """
WITH d AS (
  SELECT platform, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, subscription_date
  FROM subscribers WHERE subscription_date IS NOT NULL)
SELECT platform, CAST(date_trunc('month', load_day) AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(load_day - subscription_date > 30) AS BIGINT) AS late_rows,
       CAST(max(load_day - subscription_date) AS INTEGER) AS max_lag_days
FROM d GROUP BY ALL
"""
