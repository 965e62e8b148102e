"""Catalogue analyses over ``contents``.

Titles are keyed by (platform, content_id); a title offered in several
languages is listed once per language and counts once in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def content_library(contents: DataFrame) -> DataFrame:
    """Distinct titles per platform, language and content type."""
    keys = ["platform", "language", "content_type"]
    return (contents.groupBy(*keys)
            .agg(F.count_distinct("content_id").alias("total_content"))
            .orderBy("platform", F.desc("total_content"), "language", "content_type"))


def content_library_pivot(contents: DataFrame,
                          platforms: tuple[str, str] = ("platform_a", "platform_b")) -> DataFrame:
    """Side-by-side distinct title counts of two platforms per language and content type.

    The platform list is fixed up front, so the pivot needs no extra pass to
    discover its values.
    """
    a, b = platforms
    pivoted = (contents.where(F.col("platform").isin(a, b))
               .groupBy("language", "content_type")
               .pivot("platform", [a, b])
               .agg(F.count_distinct("content_id")))
    a_col = F.coalesce(F.col(a), F.lit(0).cast("long"))
    b_col = F.coalesce(F.col(b), F.lit(0).cast("long"))
    return (pivoted.select("language", "content_type",
                           a_col.alias(f"{a}_titles"), b_col.alias(f"{b}_titles"),
                           (a_col + b_col).alias("combined_titles"))
            .orderBy("language", "content_type"))


def catalogue_conflicts(contents: DataFrame) -> DataFrame:
    """Titles listed with two or more languages or content types on one platform."""
    return (contents.where(F.col("content_id").isNotNull())
            .groupBy("platform", "content_id")
            .agg(F.count_distinct("language").alias("languages"),
                 F.count_distinct("content_type").alias("content_types"),
                 F.count(F.lit(1)).alias("listings"))
            .where((F.col("languages") >= 2) | (F.col("content_types") >= 2)))


# Reference SQL (DuckDB) stating each analysis's result independently of the Spark code.

CONTENT_LIBRARY_SQL = """
SELECT platform, language, content_type, CAST(count(DISTINCT content_id) AS BIGINT) AS total_content
FROM contents GROUP BY ALL
"""

CONTENT_LIBRARY_PIVOT_SQL = """
SELECT language, content_type,
       CAST(count(DISTINCT CASE WHEN platform = 'platform_a' THEN content_id END) AS BIGINT) AS platform_a_titles,
       CAST(count(DISTINCT CASE WHEN platform = 'platform_b' THEN content_id END) AS BIGINT) AS platform_b_titles,
       CAST(count(DISTINCT CASE WHEN platform = 'platform_a' THEN content_id END)
            + count(DISTINCT CASE WHEN platform = 'platform_b' THEN content_id END) AS BIGINT) AS combined_titles
FROM contents WHERE platform IN ('platform_a', 'platform_b') GROUP BY ALL
"""

CATALOGUE_CONFLICTS_SQL = """
SELECT platform, content_id, CAST(count(DISTINCT language) AS BIGINT) AS languages,
       CAST(count(DISTINCT content_type) AS BIGINT) AS content_types, CAST(count(*) AS BIGINT) AS listings
FROM contents WHERE content_id IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT language) >= 2 OR count(DISTINCT content_type) >= 2
"""
