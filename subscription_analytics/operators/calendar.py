"""Month arithmetic on whole-month indexes (``year * 12 + month - 1``).

Monthly series are built per platform by exploding a bounded sequence of
month indexes -- the months of a report period -- instead of joining to a
calendar table, so no cross product is formed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date_col: Column) -> Column:
    """Month index of a date: ``year * 12 + month - 1``."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index_col: Column) -> Column:
    """First day of the month with this index."""
    return F.make_date(F.floor(index_col / 12).cast("int"), (index_col % 12 + 1).cast("int"), F.lit(1))


def month_end(index_col: Column) -> Column:
    """Last day of the month with this index."""
    return F.last_day(month_start(index_col))


def parse_month(value: str | date) -> int:
    """Month index of ``'YYYY-MM'``, ``'YYYY-MM-DD'`` or a date."""
    if isinstance(value, date):
        return value.year * 12 + value.month - 1
    year, month = str(value).split("-")[:2]
    return int(year) * 12 + int(month) - 1


def month_range(lo: Column, hi: Column) -> Column:
    """Array of month indexes ``lo..hi``; empty when ``lo > hi`` or either is null."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


# Longest period a month bitmask can hold: bits 0..61 of a signed long, so the
# mask (2^(hi+1) - 2^lo) never overflows.
MASK_MONTHS = 62


def span_mask(lo: Column, hi: Column, first: int) -> Column:
    """Long with bit ``m - first`` set for each month index m in ``lo..hi``; 0 for an empty span.

    ``lo`` and ``hi`` must lie within ``first .. first + MASK_MONTHS - 1``.
    OR-ing the masks of a user's rows gives the set of months in which any of
    its rows is active, so one row per user replaces one row per user-month.
    """
    one = F.lit(1).cast("long")
    top = F.call_function("shiftleft", one, (hi - F.lit(first) + 1).cast("int"))
    bottom = F.call_function("shiftleft", one, (lo - F.lit(first)).cast("int"))
    return F.when(lo <= hi, top - bottom).otherwise(F.lit(0).cast("long"))


def month_bit_counts(mask: Column, months: int) -> Column:
    """Aggregate: an array whose k-th entry counts the rows with bit k of ``mask`` set."""
    return F.array(*[F.sum(F.shiftright(mask, k).bitwiseAND(F.lit(1))) for k in range(months)])
