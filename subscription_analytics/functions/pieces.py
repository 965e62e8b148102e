"""Tables dealt out so that the memory of a task does not grow with them."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: About as many rows as one task groups or sorts.
PIECE_ROWS = 100_000


def in_pieces(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, with equal ``keys`` in one task and about ``PIECE_ROWS`` rows in each.

    Grouping by these keys then needs no further shuffle, and no task first
    gathers all groups of a large file split. Meant for keys that few rows share.
    """
    return df.repartition(piece_count(df), *keys)


def piece_count(df: DataFrame) -> int:
    """How many pieces of about ``PIECE_ROWS`` rows ``df`` makes."""
    return max(1, -(-df.count() // PIECE_ROWS))
