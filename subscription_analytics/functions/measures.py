"""Exact measures and small column helpers.

Percentages and averages in the reports are computed exactly from integer
counts and sums, then rounded once, half away from zero, to two places.
Dividing doubles (or averaging decimals, which keeps only a few places) can
land on the wrong side of a tie: 23/160 is exactly 14.375 and must report
14.38.  ``ratio`` therefore works in 38-digit decimals with integer division
and a remainder, so every step is exact, and only the final value is turned
into a double.  A zero or null divisor gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_EXACT = "decimal(38,0)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2,
          multiplier: int = 1) -> Column:
    """``multiplier * numerator / denominator``, exact, rounded half away from zero.

    Both inputs must be whole numbers (counts, sums of minutes or prices).
    Returns a double with ``places`` decimals, or null when the denominator is
    zero or null.
    """
    n = _col(numerator).cast(_EXACT)
    d = _col(denominator).cast(_EXACT)
    scale = 10 ** places
    divisor = F.when(d != 0, F.abs(d) * F.lit(2))
    # floor((2*|n|*m*scale + |d|) / (2*|d|)) is |n|*m*scale/|d| rounded half up.
    top = F.abs(n) * F.lit(2 * multiplier * scale) + F.abs(d)
    whole = (top - top % divisor) / divisor
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return (signed / F.lit(scale)).cast("double")


def pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Percentage ``100 * n / d`` to two places, exact; null when ``d`` is 0 or null."""
    return ratio(numerator, denominator, places=2, multiplier=100)


def hours(minutes: ColumnOrName, users: ColumnOrName) -> Column:
    """Minutes per user expressed in hours, to two places: ``minutes / (users * 60)``."""
    return ratio(minutes, _col(users).cast("long") * F.lit(60))


def month_name(date_col: ColumnOrName) -> Column:
    """Full English month name, e.g. ``January``; null for a null date."""
    return F.date_format(_col(date_col), "MMMM")


def activity_status(last_active_col: ColumnOrName = "last_active_date") -> Column:
    """``Active`` when the last-active date is null, else ``Inactive``."""
    return F.when(_col(last_active_col).isNull(), F.lit("Active")).otherwise(F.lit("Inactive"))


def completed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole calendar months from ``start`` to ``end``, never below zero.

    ``12 * years + months``, less one when the end day-of-month is before the
    start day-of-month, so 31 January to 29 February is 0 months.
    """
    s, e = _col(start), _col(end)
    months = ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
              - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0))
    return F.greatest(months, F.lit(0))


def utc_date(ts_col: ColumnOrName) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
