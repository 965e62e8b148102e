"""Billed amounts against list prices, per account and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_analytics.functions.pieces import in_pieces
from subscription_analytics.operators.calendar import month_index, month_range, month_start, parse_month
from subscription_analytics.operators.state import KEY, SUBSCRIBER_CURRENT_STATE_SQL, latest_records
from subscription_analytics.plans.catalogue import PlanCatalogue

#: Without one of these a charge belongs to no account and month, or has no amount.
CHARGE_COLUMNS = ("user_id", "charge_date", "amount")


def account_months(subscribers: DataFrame, charges: DataFrame, catalogue: PlanCatalogue,
                   first_month: str = "2024-01", last_month: str = "2024-11") -> DataFrame:
    """What each account's plan cost in a month, what it was billed, and the ``finding``.

    The list price is that of the plan in force at the month end, by the
    account's latest record, and 0 before sign-up, once inactive, or for an
    account without a record.  Charges with the same charge_id are copies and
    count once; incomplete ones are left out.  Months where both amounts are 0
    are no rows.
    """
    first, last = parse_month(first_month), parse_month(last_month)
    known = subscribers.where("platform IS NOT NULL AND user_id IS NOT NULL")
    priced = catalogue.with_price(latest_records(in_pieces(known, *KEY)), "subscription_plan", "old_price")
    priced = catalogue.with_price(priced, "new_subscription_plan", "new_price")
    begin = F.greatest(month_index(F.col("subscription_date")), F.lit(first))
    end = F.least(F.coalesce(month_index(F.col("last_active_date")) - 1, F.lit(last)), F.lit(last))
    changed = F.col("new_subscription_plan").isNotNull() & (month_index(F.col("plan_change_date")) <= F.col("month"))
    due = (priced.where("subscription_date IS NOT NULL AND (old_price <> 0 OR new_price <> 0)")
           .select("*", F.explode(month_range(begin, end)).alias("month"))
           .select(*KEY, "month", F.when(changed, F.col("new_price")).otherwise(F.col("old_price")).alias("list"),
                   F.lit(0).cast("long").alias("billed")))
    month = month_index(F.col("charge_date"))
    billed = (in_pieces(charges.where(_complete() & month.between(first, last)), "charge_id")
              .groupBy("charge_id").agg(F.max(F.struct(*KEY, month.alias("month"), "amount")).alias("c"))
              .select("c.platform", "c.user_id", "c.month", F.lit(0).cast("long").alias("list"), "c.amount"))
    finding = (F.when(F.col("billed") == F.col("list"), "matched").when(F.col("list") == 0, "not_due")
               .when(F.col("billed") == 0, "unbilled").when(F.col("billed") > F.col("list"), "over").otherwise("under"))
    return (due.union(billed).groupBy(*KEY, "month").agg(F.sum("list").alias("list"), F.sum("billed").alias("billed"))
            .where("list <> 0 OR billed <> 0")
            .select(*KEY, month_start(F.col("month")).alias("month_start"), "list", "billed", finding.alias("finding")))


def incomplete_charges(charges: DataFrame) -> DataFrame:
    """Charges that cannot be counted for an account and month."""
    return charges.where(~_complete())


def count_findings(months: DataFrame) -> DataFrame:
    """Accounts and amounts per platform, month and finding of ``account_months``."""
    return (months.groupBy("platform", "month_start", "finding")
            .agg(F.count("*").alias("accounts"), F.sum("list").alias("list_amount"),
                 F.sum("billed").alias("billed_amount"))
            .withColumn("gap", F.col("billed_amount") - F.col("list_amount")))


def _complete() -> Column:
    a, b, c = (F.col(name).isNotNull() for name in CHARGE_COLUMNS)
    return a & b & c


# Reference SQL (DuckDB) stating the result independently of the Spark code.
BILLING_RECONCILIATION_SQL = f"""
WITH latest AS ({SUBSCRIBER_CURRENT_STATE_SQL}),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-11-01', INTERVAL 1 MONTH)) AS DATE) AS m),
due AS (
  SELECT l.platform, l.user_id, m, coalesce(c.price, 0) AS list
  FROM months CROSS JOIN latest l LEFT JOIN plan_catalogue c ON c.platform = l.platform AND c.plan =
    CASE WHEN l.new_subscription_plan IS NOT NULL AND l.plan_change_date <= last_day(m)
         THEN l.new_subscription_plan ELSE l.subscription_plan END
  WHERE l.subscription_date <= last_day(m) AND (l.last_active_date IS NULL OR l.last_active_date > last_day(m))),
billed AS (
  SELECT platform, user_id, CAST(date_trunc('month', charge_date) AS DATE) AS m, sum(amount) AS billed
  FROM (SELECT DISTINCT * FROM charges)
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND charge_date BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'
  GROUP BY ALL),
both_sides AS (
  SELECT platform, m AS month_start, coalesce(list, 0) AS list, coalesce(billed, 0) AS billed
  FROM due FULL JOIN billed USING (platform, user_id, m))
SELECT platform, month_start,
       CASE WHEN billed = list THEN 'matched' WHEN list = 0 THEN 'not_due' WHEN billed = 0 THEN 'unbilled'
            WHEN billed > list THEN 'over' ELSE 'under' END AS finding,
       count(*) AS accounts, CAST(sum(list) AS BIGINT) AS list_amount, CAST(sum(billed) AS BIGINT) AS billed_amount,
       CAST(sum(billed) - sum(list) AS BIGINT) AS gap
FROM both_sides WHERE list <> 0 OR billed <> 0 GROUP BY ALL
"""
