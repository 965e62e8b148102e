"""Exact positions within a group from counts per distinct value.

Ranking needs how many rows come before a value, not the rows in order.  Rows
are first reduced to one per (group, value) with a count.  Values are then cut
into ranges of ``RANGE`` whole numbers: running counts are taken inside each
range and shifted by the totals of the ranges before it, so no task ever sorts
a whole group and no intermediate table has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1024


def value_positions(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """One row per group and value: ``n`` rows have it, ``before`` have less, ``size`` are in the group.

    Values are whole numbers and never null; a null group is a group.
    """
    counts = (df.groupBy(group_col, F.col(value_col).cast("long").alias(value_col))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_range", F.floor(F.col(value_col) / RANGE)))
    up_to = Window.partitionBy(group_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (counts.groupBy(group_col, "_range").agg(F.sum("n").alias("_n"))
              .select(F.col(group_col).alias("_group"), F.col("_range").alias("_at"),
                      (F.sum("_n").over(up_to) - F.col("_n")).alias("_earlier"),
                      F.sum("_n").over(Window.partitionBy(group_col)).alias("size")))
    inside = Window.partitionBy(group_col, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("_upto", F.sum("n").over(inside))
            .join(ranges, F.col(group_col).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
            .select(group_col, value_col, "n", (F.col("_earlier") + F.col("_upto") - F.col("n")).alias("before"), "size"))
