"""Declared schemas and readers for the raw platform tables.

Both platforms arrive stacked in one file per table with a ``platform`` tag.
Reading with the declared schema (never inferring) makes a file whose types
do not fit fail the job instead of silently turning values into nulls, and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBSCRIBERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("subscription_date", T.DateType()),
    T.StructField("subscription_plan", T.StringType()),
    T.StructField("new_subscription_plan", T.StringType()),
    T.StructField("plan_change_date", T.DateType()),
    T.StructField("last_active_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CONTENT_CONSUMPTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("total_watch_time_mins", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CONTENTS_SCHEMA = T.StructType([
    T.StructField("content_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("content_type", T.StringType()),
])

PLAN_CATALOGUE_SCHEMA = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("price", T.LongType()),
])

TITLE_VIEWS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("content_id", T.StringType()),
    T.StructField("view_date", T.DateType()),
    T.StructField("watch_mins", T.LongType()),
])

CHARGES_SCHEMA = T.StructType([
    T.StructField("charge_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("charge_date", T.DateType()),
    T.StructField("amount", T.LongType()),
])

PERSON_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "subscribers": SUBSCRIBERS_SCHEMA,
    "content_consumption": CONTENT_CONSUMPTION_SCHEMA,
    "contents": CONTENTS_SCHEMA,
    "plan_catalogue": PLAN_CATALOGUE_SCHEMA,
}

#: Tables that only some analyses need: viewing by title, billing, and which accounts are one person's.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "title_views": TITLE_VIEWS_SCHEMA,
    "charges": CHARGES_SCHEMA,
    "person_accounts": PERSON_ACCOUNTS_SCHEMA,
}

#: Tables that each platform keeps in a database of its own.
PLATFORM_TABLES = ("subscribers", "content_consumption", "contents")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables with its declared schema."""
    return spark.read.schema((SCHEMAS | FURTHER_SCHEMAS)[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class PlatformTables:
    """The four input tables of both platforms, as lazy DataFrames."""

    subscribers: DataFrame
    content_consumption: DataFrame
    contents: DataFrame
    plan_catalogue: DataFrame


def read_tables(spark: SparkSession, data_dir: str) -> PlatformTables:
    """Lazily open all four tables under ``data_dir``; nothing is read until an action."""
    return PlatformTables(*(read_table(spark, data_dir, n) for n in SCHEMAS))


def stack_platforms(per_platform: dict[str, DataFrame]) -> DataFrame:
    """Tag each platform's own export with its label and stack them, keeping duplicates.

    For sources kept in one database or folder per platform, this is the
    tagged ``UNION ALL`` that yields the stacked layout every analysis reads.
    """
    tagged = [df.withColumn("platform", F.lit(label)) for label, df in per_platform.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def read_platform_databases(spark: SparkSession, databases: dict[str, str]) -> dict[str, DataFrame]:
    """Each of ``PLATFORM_TABLES``, stacked from one folder per platform and tagged with its label.

    ``databases`` maps a platform's label to the folder with its tables, which
    have the declared columns except ``platform``. Equal user or title ids on
    two platforms stay separate rows.
    """
    def own(name: str, folder: str) -> DataFrame:
        columns = [f for f in SCHEMAS[name] if f.name != "platform"]
        return spark.read.schema(T.StructType(columns)).parquet(table_path(folder, name))

    return {name: stack_platforms({label: own(name, folder) for label, folder in databases.items()})
            .select(*SCHEMAS[name].fieldNames()) for name in PLATFORM_TABLES}
