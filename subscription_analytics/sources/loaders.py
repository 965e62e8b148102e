"""Landing jobs: raw exports to typed, curated tables plus quarantines.

Each loader reads a raw table with its declared schema, keeps every row whose
key columns are present exactly as it arrived (no trimming, case change,
deduplication or date repair) and sets the others aside in a quarantine with
the same columns, so curated plus quarantined rows equal the input as a
multiset.  Curated tables are written partitioned by ``platform`` in
overwrite mode: rerunning a load replaces its output rather than appending a
second copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import SCHEMAS, read_table

# Columns that must be present for a row of each table to be kept.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "subscribers": ("user_id", "platform"),
    "content_consumption": ("user_id", "platform"),
    "contents": ("content_id", "platform"),
}


@dataclass(frozen=True)
class LandedTable:
    """Where a load wrote its curated rows and its quarantine."""

    curated: str
    quarantine: str


def split_on_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key column set, all other rows)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present), df.where(~present)


def land(df: DataFrame, keys: Sequence[str], target: str) -> LandedTable:
    """Write ``df``'s keyed rows to ``target/curated`` and the rest to ``target/quarantine``."""
    curated, quarantined = split_on_keys(df, keys)
    out = LandedTable(f"{target}/curated", f"{target}/quarantine")
    curated.write.mode("overwrite").partitionBy("platform").parquet(out.curated)
    quarantined.write.mode("overwrite").parquet(out.quarantine)
    return out


def read_curated(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A curated table read back with its declared schema and column order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_table(spark: SparkSession, data_dir: str, name: str, target: str) -> DataFrame:
    """Land raw table ``name`` from ``data_dir`` under ``target``; return the curated rows."""
    landed = land(read_table(spark, data_dir, name), KEY_COLUMNS[name], target)
    return read_curated(spark, name, landed.curated)


def load_all_rows(spark: SparkSession, data_dir: str, name: str, target: str) -> DataFrame:
    """Land raw table ``name`` under ``target``; return every landed row, quarantined ones included."""
    landed = land(read_table(spark, data_dir, name), KEY_COLUMNS[name], target)
    rest = spark.read.schema(SCHEMAS[name]).parquet(landed.quarantine)
    return read_curated(spark, name, landed.curated).unionByName(rest)


def load_plan_catalogue(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Validate the plan catalogue and publish it as a small lookup table at ``target``.

    Fails, writing nothing, when a key is incomplete or has two values.
    """
    catalogue = PlanCatalogue.validated(read_table(spark, data_dir, "plan_catalogue"))
    catalogue.table.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.schema(SCHEMAS["plan_catalogue"]).parquet(target)


# Reference SQL (DuckDB) for the curated tables: every keyed row, unchanged.
LOAD_SUBSCRIBERS_SQL = "SELECT * FROM subscribers WHERE user_id IS NOT NULL AND platform IS NOT NULL"
LOAD_CONTENT_CONSUMPTION_SQL = (
    "SELECT * FROM content_consumption WHERE user_id IS NOT NULL AND platform IS NOT NULL")
LOAD_CONTENTS_SQL = "SELECT * FROM contents WHERE content_id IS NOT NULL AND platform IS NOT NULL"
LOAD_PLAN_CATALOGUE_SQL = "SELECT DISTINCT platform, plan, level, price FROM plan_catalogue"
