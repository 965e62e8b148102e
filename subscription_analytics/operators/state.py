"""Current state of each subscriber: the latest record per (platform, user_id).

The latest record has the greatest ``loaded_at``; among records loaded at the
same instant, the greatest by the remaining columns in table order wins (a
null is lowest).  The choice is an aggregate (``max`` of a struct), so it is
associative and commutative: merging batches in any split or order gives the
same table, an older record never overwrites a newer one, and Spark can
partially aggregate before shuffling.

The current-state table is cut into pieces by a hash of the key, and kept as a
folder of versions.  A merge writes only the pieces that its records fall in to a
new version; every other piece stays where it was last written.  A merge that touches
all pieces cuts the table anew to suit its size.  Readers take a version once its
writer has marked it complete, so a merge that stops halfway leaves the table as
it was.  What a merge replaces is only deleted by the merge
after it, so that running readers can finish.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_analytics.sources.tables import SUBSCRIBERS_SCHEMA

KEY = ("platform", "user_id")
STATE_COLUMNS = tuple(f.name for f in SUBSCRIBERS_SCHEMA.fields)

#: About as many records as a piece of the table holds.
PIECE_RECORDS = 5_000_000

# Versions that this process wrote; it deletes no others.
_written: set[str] = set()


def latest_records(subscribers: DataFrame) -> DataFrame:
    """One row per (platform, user_id) with non-null key: its latest record, values unchanged."""
    rest = [c for c in STATE_COLUMNS if c not in KEY and c != "loaded_at"]
    ordering = F.struct(F.col("loaded_at"), *[F.col(c) for c in rest])
    return (subscribers.where(F.col("platform").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(*KEY).agg(F.max(ordering).alias("_latest"))
            .select("user_id", "platform", *[F.col(f"_latest.{c}").alias(c) for c in ["loaded_at", *rest]])
            .select(*STATE_COLUMNS))


def _open(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _open(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def _delete(spark: SparkSession, path: str) -> None:
    fs, folder = _open(spark, path)
    fs.delete(folder, True)


def _versions(spark: SparkSession, target: str) -> list[tuple[int, str, bool]]:
    """Number, folder and completeness of each version at ``target``, the oldest first."""
    paths = {int(name.split("-")[1]): f"{target}/{name}" for name in _names(spark, target) if name.startswith("version-")}
    return [(n, path, "_SUCCESS" in _names(spark, path)) for n, path in sorted(paths.items())]


def newest_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete version of the table at ``target``, if there is one."""
    return max((path for _, path, done in _versions(spark, target) if done), default=None)


def _next_version(spark: SparkSession, target: str, label: str) -> str:
    versions = _versions(spark, target)
    return f"{target}/version-{versions[-1][0] + 1 if versions else 0:09d}-{label}"


def write_version(table: DataFrame, target: str, label: str) -> None:
    """Write the whole of ``table`` as the next version at ``target``; ``label`` (letters and digits) ends its folder's name.

    Versions that earlier processes wrote are left in place.
    """
    spark = table.sparkSession
    complete = [path for _, path, done in _versions(spark, target) if done]
    path = _next_version(spark, target, label)
    table.write.parquet(path)
    _written.add(path)
    for old in _written.intersection(complete[:-1]):
        _delete(spark, old)
        _written.discard(old)


def _pieces(spark: SparkSession, target: str) -> dict[str, str]:
    """Where each piece of the table at ``target`` was last written, by the name of its folder."""
    found: dict[str, str] = {}
    for path in [path for _, path, done in _versions(spark, target) if done]:
        names = _names(spark, path)
        written = {name: f"{path}/{name}" for name in names if name.startswith("piece=")}
        if any(name.startswith("part-") for name in names):  # written whole, before tables were cut into pieces
            written = {"piece=0-of-1": path}
        cut_anew = {_number(name) for name in written} != {_number(name) for name in found}
        found = written if written and cut_anew else found | written
    return found


def _number(piece: str) -> int:
    """Into how many pieces the table was cut when ``piece`` was written."""
    return int(piece.rsplit("-", 1)[1])


def _piece(pieces: int) -> Column:
    return F.format_string(f"%d-of-{pieces}", F.pmod(F.xxhash64(*KEY), F.lit(pieces)))


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SUBSCRIBERS_SCHEMA)
    return spark.read.schema(SUBSCRIBERS_SCHEMA).parquet(*folders)


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table at ``target`` as of its newest complete version."""
    if not newest_version(spark, target):
        raise FileNotFoundError(f"no complete version of the current state at {target}")
    return _read(spark, list(_pieces(spark, target).values()))


def upsert_current_state(updates: DataFrame, target: str, batch: str = "",
                         keep: Callable[[DataFrame], DataFrame] = latest_records, piece_records: int = PIECE_RECORDS) -> None:
    """Merge subscriber records into the current-state table at ``target``.

    Rows without a platform or user id are ignored.  ``batch`` (letters and
    digits) names the updates; a batch that the newest version already holds is
    not merged again.  ``keep`` picks the records that stay in the table.
    A merge that writes the whole table cuts it into pieces of about ``piece_records``.
    """
    spark = updates.sparkSession
    newest = newest_version(spark, target)
    if batch and newest and newest.endswith(f"-{batch}"):
        return
    before = _pieces(spark, target)
    merged = updates.select(*STATE_COLUMNS).where(F.col("platform").isNotNull() & F.col("user_id").isNotNull())
    touched = set()
    if before:
        number = _number(next(iter(before)))
        touched = {f"piece={r[0]}" for r in merged.select(_piece(number)).distinct().collect()}
        merged = merged.unionByName(_read(spark, [before[name] for name in sorted(touched & before.keys())]))
    if touched >= before.keys():
        number = 1 + merged.count() // piece_records
    path = _next_version(spark, target, batch or "merge")
    table = keep(merged).withColumn("piece", _piece(number))
    if number > 1:
        table = table.hint("rebalance", F.col("piece"))
    table.write.partitionBy("piece").parquet(path)
    _written.add(path)
    _delete_replaced(spark, target, {*before.values(), *_pieces(spark, target).values()})


def _delete_replaced(spark: SparkSession, target: str, in_use: set[str]) -> None:
    """Delete the pieces that this process wrote and neither this merge nor the one before it left in use."""
    complete = [path for _, path, done in _versions(spark, target) if done]
    for version in _written.intersection(complete[:-2]):
        written = [f"{version}/{name}" for name in _names(spark, version) if name.startswith("piece=")]
        if in_use.isdisjoint(written):
            _delete(spark, version)
            _written.discard(version)
        else:
            for piece in set(written) - in_use:
                _delete(spark, piece)


# Reference SQL (DuckDB): the latest record of each (platform, user_id), ties
# broken by the remaining columns in table order, a null lowest.
SUBSCRIBER_CURRENT_STATE_SQL = """
SELECT user_id, platform, age_group, city_tier, subscription_date, subscription_plan, new_subscription_plan,
       plan_change_date, last_active_date, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY platform, user_id
    ORDER BY loaded_at DESC NULLS LAST, age_group DESC NULLS LAST, city_tier DESC NULLS LAST,
             subscription_date DESC NULLS LAST, subscription_plan DESC NULLS LAST,
             new_subscription_plan DESC NULLS LAST, plan_change_date DESC NULLS LAST,
             last_active_date DESC NULLS LAST) AS rn
  FROM subscribers WHERE platform IS NOT NULL AND user_id IS NOT NULL)
WHERE rn = 1
"""
