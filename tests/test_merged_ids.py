"""One key for every account and title, and all tables rewritten with it."""

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from subscription_analytics.jobs import merged_company
from subscription_analytics.operators import merged_ids
from subscription_analytics.sources.tables import read_table
from subscription_analytics.storage import job_dir

TABLES = ("subscribers", "content_consumption", "contents", "title_views", "charges", "person_accounts")


def keys_of(result):
    return {tuple(r)[:3]: r["new_id"] for r in result.collect()}


def test_keys_stay_when_a_platform_is_added(spark, data_root, work_dir):
    folder = tempfile.mkdtemp(prefix="ids-", dir=work_dir)
    for name in TABLES:
        shutil.copy(f"{data_root}/odd/{name}.parquet", folder)
    first = keys_of(merged_company.merged_ids(spark, folder))
    assert len(set(first.values())) == len(first)
    # The same ids on a made-up third platform are accounts of their own.
    subscribers = read_table(spark, folder, "subscribers")
    more = subscribers.where("platform = 'platform_a'").withColumn("platform", F.lit("platform_c"))
    more.unionByName(subscribers).write.parquet(f"{folder}/grown")
    os.replace(f"{folder}/subscribers.parquet", f"{folder}/before")
    os.replace(f"{folder}/grown", f"{folder}/subscribers.parquet")
    second = keys_of(merged_company.merged_ids(spark, folder))
    assert first.items() < second.items()
    assert len(set(second.values())) == len(second)


def test_tables_keep_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    result = merged_company.merged_ids(spark, folder)
    assert result.dtypes == [("kind", "string"), ("platform", "string"), ("old_id", "string"), ("new_id", "bigint"),
                             ("table_rows", "bigint")]
    keys, held = keys_of(result), Counter()
    newest = max(glob.glob(f"{job_dir(spark, 'merged_ids', folder)}/run-*"), key=os.path.getmtime)
    for name in TABLES:
        old = read_table(spark, folder, name)
        expected = Counter()
        for row in old.collect():
            row = row.asDict()
            for kind, column in merged_ids.ID_COLUMNS.items():
                if row.get(column) is not None:
                    held[kind, row["platform"], row[column]] += 1
                    row[column] = keys[kind, row["platform"], row[column]]
            expected[tuple(row.values())] += 1
        assert Counter(tuple(r) for r in spark.read.parquet(f"{newest}/{name}.parquet").select(*old.columns).collect()) == expected
    assert {tuple(r)[:3]: r["table_rows"] for r in result.collect()} == held


def test_ids_with_one_hash_get_different_keys(spark, work_dir):
    # With keys of 9 bits most of 300 ids meet another one.
    path = f"{tempfile.mkdtemp(prefix='keys-', dir=work_dir)}/keys"
    ids = spark.range(300).select(F.lit("account").alias("kind"), F.lit("platform_a").alias("platform"),
                                  F.col("id").cast("string").alias("old_id"))
    first = {r["old_id"]: r["new_id"] for r in merged_ids.extend_keys(ids.where("old_id >= '2'"), path, bits=9).collect()}
    keys = merged_ids.extend_keys(ids, path, bits=9)
    second = {r["old_id"]: r["new_id"] for r in keys.collect()}
    assert first.items() < second.items()
    assert len(second) == len(set(second.values())) == 300
    assert keys.where("attempt > 0").count() > 50
    table = ids.select(F.col("old_id").alias("user_id"), "platform")
    moved = merged_ids.with_new_ids(table, keys.where("attempt > 0"), bits=9)
    assert sorted(r["user_id"] for r in moved.collect()) == sorted(second.values())
