"""One key for every account and title in the merged service.

The platforms' own ids collide, so an id means something only within its
platform.  The new key is a hash of kind, platform and old id: it needs no
counter, comes out the same in every run, and tables take it without a join.  Two
ids can share a hash, though rarely.  One of them keeps it, and the others are hashed
again with a number added until all keys differ.  Keys once given are stored and
never change, whatever ids are added later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The column that holds the old id of each kind.
ID_COLUMNS = {"account": "user_id", "title": "content_id"}
ID = ("kind", "platform", "old_id")
KEY_SCHEMA = "kind string, platform string, old_id string, new_id long, attempt int"
#: A signed 64-bit key that is never negative.
KEY_BITS = 63


def hashed_key(kind: Column, platform: Column, old_id: Column, attempt: Column, bits: int = KEY_BITS) -> Column:
    """The key that an id gets if no other id has it; ``attempt`` counts from 0."""
    return F.shiftrightunsigned(F.xxhash64(kind, platform, old_id, attempt), 64 - bits)


def ids_in_use(tables: dict[str, DataFrame]) -> DataFrame:
    """Every account and title found in the tables, with the rows that hold it: ``kind, platform, old_id, table_rows``."""
    found = [table.where(F.col("platform").isNotNull() & F.col(column).isNotNull())
             .groupBy(F.lit(kind).alias("kind"), "platform", F.col(column).alias("old_id")).agg(F.count("*").alias("table_rows"))
             for table in tables.values() for kind, column in ID_COLUMNS.items() if column in table.columns]
    return reduce(DataFrame.union, found).groupBy(*ID).agg(F.sum("table_rows").alias("table_rows"))


def assign_keys(ids: DataFrame, given: DataFrame, attempt: int = 0, bits: int = KEY_BITS) -> DataFrame:
    """Keys for those of the ``ids`` whose hash is free; none of them may have a key yet.

    Of several ids with one hash the first by kind, platform and old id gets the key,
    unless it is among those ``given`` before. Call again for the rest with the next ``attempt``.
    """
    tried = ids.select(*ID, hashed_key(*[F.col(c) for c in ID], F.lit(attempt), bits).alias("new_id"))
    return (tried.groupBy("new_id").agg(F.min(F.struct(*ID)).alias("first"))
            .join(given.select("new_id"), "new_id", "left_anti")
            .select("first.*", "new_id", F.lit(attempt).alias("attempt")))


def extend_keys(ids: DataFrame, path: str, bits: int = KEY_BITS) -> DataFrame:
    """Give a key to each of the ``ids`` that has none in the table of keys at ``path``; return that table.

    A run that stops halfway leaves valid keys, and the next one goes on from them. Only one may run at a time.
    """
    spark = ids.sparkSession
    spark.createDataFrame([], KEY_SCHEMA).write.mode("ignore").parquet(path)
    attempt = 0
    while True:
        given = spark.read.schema(KEY_SCHEMA).parquet(path)
        missing = ids.join(given, [*ID], "left_anti")
        if missing.isEmpty():
            return given
        assign_keys(missing, given, attempt, bits).write.mode("append").parquet(path)
        attempt += 1


def with_new_ids(table: DataFrame, rehashed: DataFrame, bits: int = KEY_BITS) -> DataFrame:
    """``table`` with new keys in place of ``user_id`` and ``content_id``; all else, nulls and repeated rows included, stays.

    ``rehashed`` holds the few stored keys with an ``attempt`` above 0, or is empty.
    """
    columns = table.columns
    for kind, column in ID_COLUMNS.items():
        if column in columns:
            other = rehashed.where(F.col("kind") == kind).select("platform", F.col("old_id").alias(column), F.col("new_id").alias("_other"))
            plain = hashed_key(F.lit(kind), F.col("platform"), F.col(column), F.lit(0), bits)
            table = (table.join(other, ["platform", column], "left")
                     .withColumn(column, F.when(F.col("platform").isNotNull() & F.col(column).isNotNull(),
                                                F.coalesce("_other", plain))).drop("_other"))
    return table.select(*columns)
