"""SQL text for the exact measures, for reference queries written in DuckDB's dialect.

The reference SQL kept beside each analysis states its result independently
of Spark.  These helpers spell ``ratio`` and ``pct`` with 128-bit integer
arithmetic so the reference rounds exactly as the Spark code does.
"""

from __future__ import annotations


def ratio_sql(numerator: str, denominator: str, places: int = 2, multiplier: int = 1) -> str:
    """``multiplier * n / d`` rounded half away from zero; NULL when ``d`` is 0 or NULL."""
    scale = 10 ** places
    n = f"CAST(({numerator}) AS HUGEINT)"
    d = f"CAST(({denominator}) AS HUGEINT)"
    return (f"(CAST(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((abs({n}) * {2 * multiplier * scale} + abs({d})) // (2 * abs({d}))) END AS DOUBLE) / {scale})")


def pct_sql(numerator: str, denominator: str) -> str:
    """Percentage ``100 * n / d`` to two places."""
    return ratio_sql(numerator, denominator, multiplier=100)


def months_sql(start: str, end: str) -> str:
    """Completed calendar months from ``start`` to ``end``, at least 0."""
    return (f"greatest(0, 12 * (year({end}) - year({start})) + month({end}) - month({start}) "
            f"- CASE WHEN day({end}) < day({start}) THEN 1 ELSE 0 END)")
