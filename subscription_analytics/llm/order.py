"""Exact places in a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_analytics.llm.shared import written

#: ``monotonically_increasing_id`` keeps the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add each row's place, from 0, in the given order; a column called ``name`` is replaced.

    Ranges of the order are sorted side by side and shifted by the sizes of the
    ranges before them. The order should tell rows apart: equal ones share a task,
    and which of them comes first is arbitrary.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c != name]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select(*kept, F.monotonically_increasing_id().alias("__place")), "sorted")
    starts = range_starts(placed.select("__place"))
    return (placed.withColumn("__range", F.shiftright("__place", PARTITION_BIT))
            .join(F.broadcast(starts), "__range")
            .select(*kept, (F.col("__place") - F.col("__shift")).alias(name)))


def range_starts(placed: DataFrame, *group: str) -> DataFrame:
    """What to take from each ``__place`` to number the rows of a group from 0: ``*group, __range, __shift``.

    One row per group and range, so at most the number of shuffle partitions and groups together.
    """
    ranges = (placed.groupBy(*group, F.shiftright("__place", PARTITION_BIT).alias("__range"))
              .agg(F.min("__place").alias("__first"), F.count("*").alias("__rows")))
    up_to = Window.partitionBy(*group).orderBy("__range")
    return ranges.select(*group, "__range",
                         (F.col("__first") + F.col("__rows") - F.sum("__rows").over(up_to)).alias("__shift"))
