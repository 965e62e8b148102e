"""Training shards whose files can be skipped by any of several columns.

Each column is cut into ranges of equal row counts. A row's ranges are a cell of
a grid, and a Hilbert curve visits the cells so that neighbours on it are
neighbours in every column. Rows are sorted along the curve and cut into runs of
equal length. Each file then spans little of each column, and a filter on any of
them skips most files by their Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscription_analytics.llm.order import PARTITION_BIT, numbered, range_starts

#: Each column is cut into two to this power ranges.
BITS = 5


def write_shards(rows: DataFrame, path: str, dimensions: Sequence[str], key: str, shards: int,
                 bits: int = BITS) -> DataFrame:
    """Write ``rows`` to ``path`` in folders ``shard=0`` and so on, and read them back with ``shard`` and ``slot``.

    ``dimensions`` are columns of any sortable type; nulls are a value before all
    others. Shards differ by one row at most, and ``slot`` numbers a shard's rows
    from 0 along the curve. Rows in one cell go by ``key``, a null key first.
    Nothing else depends on ``key``, so it may repeat. Texts are only carried, so
    null, empty and very long ones are all the same. An empty table gives an empty
    result. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if len(dimensions) * bits > 62:
        raise ValueError("the grid has more cells than a 64-bit index can number")
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    # The row number only tells copies of a row apart; any numbering will do.
    rows = rows.select(*[F.col(f"`{c}`") for c in columns], F.monotonically_increasing_id().alias("__row"))
    cells = [_range_of(F.col(f"`{d}`"), even_cuts(rows.select(F.col(f"`{d}`").alias("value"), "__row"), 2 ** bits))
             for d in dimensions]
    rows = rows.withColumn("__curve", _curve_index(bits)(*cells))
    order = F.struct("__curve", F.col(f"`{key}`").alias("key"), "__row")
    cuts = even_cuts(rows.select(order.alias("value"), "__row"), shards)
    placed = (rows.withColumn("shard", _range_of(order, cuts))
              .repartitionByRange("shard", "__curve", f"`{key}`", "__row")
              .sortWithinPartitions("shard", "__curve", f"`{key}`", "__row")
              .drop("__curve", "__row").withColumn("__place", F.monotonically_increasing_id()))
    placed.write.partitionBy("shard").parquet(path)
    return _read(rows.sparkSession.read.schema(placed.schema).parquet(path), columns)


def _read(stored: DataFrame, columns: list[str]) -> DataFrame:
    starts = range_starts(stored.select("shard", "__place"), "shard").withColumnRenamed("shard", "__shard")
    here = (F.col("shard") == F.col("__shard")) & (F.shiftright("__place", PARTITION_BIT) == F.col("__range"))
    return stored.join(F.broadcast(starts), here).select(
        *[F.col(f"`{c}`") for c in columns], "shard", (F.col("__place") - F.col("__shift")).alias("slot"))


def even_cuts(rows: DataFrame, pieces: int) -> list:
    """Values that begin the second and every later one of ``pieces`` equal runs of the sorted ``value`` column.

    ``__row`` tells equal values apart, so that a frequent one doesn't fill a task.
    """
    placed = numbered(rows, F.col("value"), F.col("__row"))
    total = placed.count()
    begins = sorted({total * k // pieces for k in range(1, pieces)}) if total else []
    found = {r["position"]: r["value"] for r in placed.where(F.col("position").isin(begins)).collect()}
    return [found[total * k // pieces] for k in range(1, pieces)] if total else []


def _range_of(value: Column, cuts: list) -> Column:
    """How many cuts are at or before ``value``; nulls come first."""
    return reduce(add, [F.lit(1) if c is None else F.coalesce(value >= _literal(c), F.lit(False)).cast("int")
                        for c in cuts], F.lit(0)).cast("int")


def _literal(value) -> Column:
    if isinstance(value, T.Row):
        return F.struct(*[F.lit(v).alias(n) for n, v in value.asDict().items()])
    return F.lit(value)


def _curve_index(bits: int):
    @F.pandas_udf("long")
    def index(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([c.to_numpy() for c in cells], bits))
    return index


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells given by one coordinate array per axis, by Skilling's bit operations."""
    x = [np.array(c, np.int64) for c in cells]
    # From the coarsest square to the finest, undo how the curve turns inside it.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for coordinate in x:
            index = index << 1 | (coordinate ^ flips) >> bit & 1
    return index
