"""Landing, current state and streaming jobs: multiset round trips, idempotence and restarts."""

import os
import random
import shutil
import tempfile
import threading
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subscription_analytics.jobs import landing, reports, streams
from subscription_analytics.operators.state import latest_records, read_state, upsert_current_state
from subscription_analytics.plans.catalogue import PlanCatalogue, PlanCatalogueError
from subscription_analytics.sources import loaders
from subscription_analytics.sources.tables import PLAN_CATALOGUE_SCHEMA, read_table, stack_platforms
from subscription_analytics.streaming import aggregates
from subscription_analytics.streaming.subscriber_upsert import start_subscriber_upsert
from subscription_analytics.streaming.viewing_ingest import start_viewing_ingest


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def scratch(work_dir):
    return tempfile.mkdtemp(prefix="case-", dir=work_dir)


def split_into_files(data_root, name, folder, parts, shuffle_seed=None):
    """Write table ``name`` of the odd data as ``parts`` files, optionally in shuffled row order."""
    table = pq.read_table(f"{data_root}/odd/{name}.parquet")
    order = list(range(table.num_rows))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(order)
    table = table.take(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_load_round_trip_and_rerun(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    raw = read_table(spark, data_dir, "subscribers")
    first = bag(loaders.load_table(spark, data_dir, "subscribers", scratch))
    again = bag(loaders.load_table(spark, data_dir, "subscribers", scratch))
    assert first == again
    quarantined = bag(spark.read.parquet(f"{scratch}/quarantine").select(*raw.columns))
    assert first + quarantined == bag(raw)
    assert all(k[0] is None or k[1] is None for k in quarantined)
    assert sorted(n for n in os.listdir(f"{scratch}/curated") if n.startswith("platform=")) == [
        "platform=platform_a", "platform=platform_b"]


def test_plan_catalogue_validation(spark):
    ok = [("a", "Free", 1, 0), ("a", "Free", 1, 0), ("a", "Basic", 2, 69)]
    cat = PlanCatalogue.validated(spark.createDataFrame(ok, PLAN_CATALOGUE_SCHEMA))
    assert cat.rows == 2
    clash = ok + [("a", "Basic", 2, 70)]
    with pytest.raises(PlanCatalogueError):
        PlanCatalogue.validated(spark.createDataFrame(clash, PLAN_CATALOGUE_SCHEMA))
    with pytest.raises(PlanCatalogueError):
        PlanCatalogue.validated(spark.createDataFrame(ok + [("a", "VIP", None, 10)], PLAN_CATALOGUE_SCHEMA))


def test_current_state_any_split_any_order(spark, data_root, scratch):
    subs = read_table(spark, f"{data_root}/odd", "subscribers")
    expected = bag(latest_records(subs))
    parts = subs.randomSplit([1.0, 1.0, 1.0], seed=3)
    for name, order in (("forward", parts), ("backward", parts[::-1])):
        target = f"{scratch}/{name}"
        for part in order:
            upsert_current_state(part, target)
        assert bag(read_state(spark, target)) == expected
    # Applying everything again changes nothing.
    upsert_current_state(subs, f"{scratch}/forward")
    assert bag(read_state(spark, f"{scratch}/forward")) == expected


def test_subscriber_stream_survives_restart(spark, data_root, scratch):
    feed, staging = f"{scratch}/feed", f"{scratch}/staging"
    for p in (feed, staging):
        os.makedirs(p)
    files = split_into_files(data_root, "subscribers", staging, 6, shuffle_seed=5)
    out = f"{scratch}/out"
    # First run sees two files, a second run (from the same checkpoint) sees all six.
    for f in files[:2]:
        shutil.copy(f, feed)
    start_subscriber_upsert(spark, feed, f"{out}/state", f"{out}/quarantine", f"{out}/checkpoint",
                            max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, feed)
    start_subscriber_upsert(spark, feed, f"{out}/state", f"{out}/quarantine", f"{out}/checkpoint",
                            max_files_per_trigger=2).awaitTermination()
    subs = read_table(spark, f"{data_root}/odd", "subscribers")
    assert bag(read_state(spark, f"{out}/state")) == bag(latest_records(subs))
    nulls = subs.where(F.col("user_id").isNull() | F.col("platform").isNull()).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == nulls


def test_stream_aggregates_survive_restart(spark, data_root, scratch):
    feed, staging = f"{scratch}/feed", f"{scratch}/staging"
    for p in (feed, staging):
        os.makedirs(p)
    files = split_into_files(data_root, "content_consumption", staging, 4, shuffle_seed=9)
    out = f"{scratch}/out"
    for batch in (files[:1], files[1:]):
        for f in batch:
            shutil.copy(f, feed)
        aggregates.start_distinct_viewers(spark, feed, f"{out}/viewers", f"{out}/cp_viewers").awaitTermination()
        aggregates.start_device_minutes(spark, feed, f"{out}/devices", f"{out}/cp_devices").awaitTermination()
        curated, quarantined = start_viewing_ingest(spark, feed, f"{out}/curated", f"{out}/quarantine",
                                                    f"{out}/cp_ingest")
        curated.awaitTermination()
        quarantined.awaitTermination()
    views = read_table(spark, f"{data_root}/odd", "content_consumption")
    assert bag(spark.read.parquet(f"{out}/viewers")) == bag(aggregates.distinct_viewers(views))
    assert bag(spark.read.parquet(f"{out}/devices")) == bag(aggregates.device_minutes(views))
    curated_rows = spark.read.parquet(f"{out}/curated").select(*views.columns)
    quarantined_rows = spark.read.parquet(f"{out}/quarantine").select(*views.columns)
    assert bag(curated_rows) + bag(quarantined_rows) == bag(views)


def test_half_written_version_is_passed_over(spark, data_root, scratch):
    subs = read_table(spark, f"{data_root}/odd", "subscribers")
    early, late = subs.randomSplit([1.0, 1.0], seed=3)
    target = f"{scratch}/state"
    upsert_current_state(early, target, batch="one")
    # What a writer leaves that stops before its commit: part files without the mark of completion.
    latest_records(late).limit(5).write.parquet(f"{target}/version-000000001-two")
    os.remove(f"{target}/version-000000001-two/_SUCCESS")
    assert bag(read_state(spark, target)) == bag(latest_records(early))
    for _ in range(2):
        upsert_current_state(late, target, batch="two")
    assert bag(read_state(spark, target)) == bag(latest_records(subs))
    assert sorted(os.listdir(target)) == ["version-000000000-one", "version-000000001-two", "version-000000002-two"]


def test_merge_writes_only_the_pieces_it_changes(spark, data_root, scratch):
    subs = read_table(spark, f"{data_root}/odd", "subscribers").where("user_id IS NOT NULL AND platform IS NOT NULL")
    target = f"{scratch}/state"
    upsert_current_state(subs, target, piece_records=3000)
    newer = subs.limit(2).withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp")).persist()
    for _ in range(4):
        upsert_current_state(newer, target)
        version = max(os.listdir(target))
        assert 1 <= len([n for n in os.listdir(f"{target}/{version}") if n.startswith("piece=")]) <= 2
    assert bag(read_state(spark, target)) == bag(latest_records(subs.unionByName(newer)))
    # The first version, with the pieces left as they were, and the last two.
    assert len(os.listdir(target)) == 3
    upsert_current_state(subs.limit(0), target, batch="empty")
    assert bag(read_state(spark, target)) == bag(latest_records(subs.unionByName(newer)))
    # A merge into every piece cuts the table anew, here into one.
    upsert_current_state(subs, target)
    assert [n for n in os.listdir(f"{target}/{max(os.listdir(target))}") if n.startswith("piece=")] == ["piece=0-of-1"]
    assert bag(read_state(spark, target)) == bag(latest_records(subs.unionByName(newer)))


def test_state_written_whole_is_merged_into(spark, data_root, scratch):
    early, late = read_table(spark, f"{data_root}/odd", "subscribers").randomSplit([1.0, 1.0], seed=3)
    latest_records(early).write.parquet(f"{scratch}/state/version-000000000-old")
    assert bag(read_state(spark, f"{scratch}/state")) == bag(latest_records(early))
    upsert_current_state(late, f"{scratch}/state")
    assert bag(read_state(spark, f"{scratch}/state")) == bag(latest_records(early.unionByName(late)))


def test_empty_current_state(spark, data_root, scratch):
    subs = read_table(spark, f"{data_root}/odd", "subscribers")
    upsert_current_state(subs.limit(0), f"{scratch}/state")
    assert read_state(spark, f"{scratch}/state").count() == 0
    upsert_current_state(subs, f"{scratch}/state")
    assert bag(read_state(spark, f"{scratch}/state")) == bag(latest_records(subs))


@pytest.mark.parametrize("job, name", [
    (streams.subscriber_stream_upsert, "subscribers"), (streams.viewing_stream_ingest, "content_consumption"),
    (streams.stream_signup_counts, "subscribers"), (streams.stream_device_minutes, "content_consumption"),
    (streams.stream_distinct_viewers, "content_consumption"),
    (streams.stream_daily_view_volume, "content_consumption")])
def test_streams_read_folder_tables_and_files_that_arrive_later(spark, data_root, scratch, job, name):
    table = pq.read_table(f"{data_root}/odd/{name}.parquet").sort_by("loaded_at")
    half = table.num_rows // 2
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    os.makedirs(whole)
    os.makedirs(f"{parts}/{name}.parquet")
    pq.write_table(table, f"{whole}/{name}.parquet")
    pq.write_table(table.slice(0, half), f"{parts}/{name}.parquet/part-0.parquet")
    first = bag(job(spark, parts))
    pq.write_table(table.slice(half), f"{parts}/{name}.parquet/part-1.parquet")
    second = bag(job(spark, parts))
    assert first and second != first
    if job is not streams.stream_daily_view_volume:
        assert second == bag(job(spark, whole))


def test_daily_view_volume_counts_utc_days(spark):
    views = spark.sql("SELECT 'platform_a' AS platform, 5L AS total_watch_time_mins, "
                      "timestamp_micros(unix_micros(timestamp'2024-03-01 01:00:00Z')) AS loaded_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [str(r.load_day) for r in aggregates.daily_view_volume(views).collect()] == ["2024-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2)

    def rows(k):
        both.wait(60)
        return spark.range(k).count()

    assert landing.side_by_side(spark, rows, (3, 1)) == [3, 1]


def test_merger_report_equals_the_single_analyses(spark, data_root):
    data_dir = f"{data_root}/odd"
    written = landing.merger_report(spark, data_dir).collect()
    assert [r.analysis for r in written] == list(landing.REPORT_ANALYSES)
    for r in written:
        assert bag(spark.read.parquet(r.path)) == bag(getattr(reports, r.analysis)(spark, data_dir)), r.analysis


def test_stacked_platforms_keep_every_row_and_its_label(spark):
    one = spark.createDataFrame([("U1",), ("U1",)], "user_id string")
    two = spark.createDataFrame([("U1",), (None,)], "user_id string")
    assert bag(stack_platforms({"a": one, "b": two})) == {("U1", "a"): 2, ("U1", "b"): 1, (None, "b"): 1}
