"""Plan catalogue: validation, level and price lookups, plan-change classification.

The catalogue has one row per (platform, plan) with its rank (``level``,
higher is better) and monthly list price.  A repeated key would multiply every
joined row's revenue, so the catalogue is validated before use.  Validation
also measures its size: lookups are broadcast only while the catalogue is
within ``MAX_BROADCAST_ROWS`` rows, otherwise Spark plans an ordinary join.

Plan names are compared exactly: ``premium`` is not ``Premium``, and a plan
missing from the catalogue (``Legacy``, a variant spelling, null) has no level
and a price of 0.  Which plans count as *paid* is a separate list, because a
plan can be paid without being ranked or priced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plans counted as paid on every platform, whether or not the catalogue lists them.
DEFAULT_PAID_PLANS: tuple[str, ...] = ("Basic", "Premium", "VIP")

# Largest catalogue that lookups broadcast to every task.
MAX_BROADCAST_ROWS = 100_000

_KEY = ("platform", "plan")
_COLUMNS = ("platform", "plan", "level", "price")


class PlanCatalogueError(ValueError):
    """The catalogue has an incomplete row or a (platform, plan) key with two values."""


class PlanCatalogue:
    """A validated plan catalogue with its measured size."""

    def __init__(self, table: DataFrame, rows: int):
        self.table = table
        self.rows = rows

    @classmethod
    def validated(cls, catalogue: DataFrame) -> PlanCatalogue:
        """Check ``catalogue`` and collapse exact repeated rows.

        Raises ``PlanCatalogueError`` when a column is null or a (platform,
        plan) key carries two different levels or prices.  Runs one small
        aggregation job.
        """
        rows = catalogue.select(*_COLUMNS).distinct()
        incomplete = F.when(
            F.col("platform").isNull() | F.col("plan").isNull()
            | F.col("level").isNull() | F.col("price").isNull(), 1).otherwise(0)
        per_key = rows.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"),
                                          F.max(incomplete).alias("incomplete"))
        stats = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).alias("conflicts"),
            F.coalesce(F.sum("incomplete"), F.lit(0)).alias("incomplete"),
        ).first()
        if stats["incomplete"]:
            raise PlanCatalogueError(f"{stats['incomplete']} plan catalogue key(s) have a null column")
        if stats["conflicts"]:
            raise PlanCatalogueError(
                f"{stats['conflicts']} (platform, plan) key(s) appear with different level or price")
        return cls(rows, int(stats["rows"]))

    def _lookup(self, plan_col: str, level_col: str | None, price_col: str | None) -> DataFrame:
        cols = [F.col("platform"), F.col("plan").alias(plan_col)]
        if level_col:
            cols.append(F.col("level").alias(level_col))
        if price_col:
            cols.append(F.col("price").alias(price_col))
        table = self.table.select(*cols)
        return F.broadcast(table) if self.rows <= MAX_BROADCAST_ROWS else table

    def with_level(self, df: DataFrame, plan_col: str, level_col: str, how: str = "left") -> DataFrame:
        """Attach the level of ``(platform, plan_col)``; ``how='inner'`` drops unranked plans."""
        return df.join(self._lookup(plan_col, level_col, None), on=["platform", plan_col], how=how)

    def with_price(self, df: DataFrame, plan_col: str = "subscription_plan",
                   price_col: str = "price") -> DataFrame:
        """Attach the list price of ``(platform, plan_col)``, 0 when the plan is not listed."""
        tmp = f"__{price_col}"
        joined = df.join(self._lookup(plan_col, None, tmp), on=["platform", plan_col], how="left")
        return joined.withColumn(price_col, F.coalesce(F.col(tmp), F.lit(0).cast("long"))).drop(tmp)


def change_kind(old_level: Column, new_level: Column, new_plan: Column) -> Column:
    """``none``, ``unranked``, ``upgrade``, ``downgrade`` or ``same`` for one plan change."""
    return (F.when(new_plan.isNull(), F.lit("none"))
            .when(old_level.isNull() | new_level.isNull(), F.lit("unranked"))
            .when(new_level > old_level, F.lit("upgrade"))
            .when(new_level < old_level, F.lit("downgrade"))
            .otherwise(F.lit("same")))


def classify_plan_changes(subscribers: DataFrame, catalogue: PlanCatalogue) -> DataFrame:
    """Attach ``old_level``, ``new_level`` and ``change_kind`` to every subscriber row."""
    leveled = catalogue.with_level(subscribers, "subscription_plan", "old_level")
    leveled = catalogue.with_level(leveled, "new_subscription_plan", "new_level")
    return leveled.withColumn(
        "change_kind",
        change_kind(F.col("old_level"), F.col("new_level"), F.col("new_subscription_plan")))
