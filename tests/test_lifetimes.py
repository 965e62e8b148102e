"""Hand-worked cases and laws of the account, reach, history, bundle and silence analyses. All rows are made up."""

import random
import re
import shutil
from datetime import date, datetime, timedelta

import pytest

from subscription_analytics.functions import pieces
from subscription_analytics.jobs import lifetimes
from subscription_analytics.operators import accounts, bundles, history, reach
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import (
    CHARGES_SCHEMA,
    CONTENTS_SCHEMA,
    PLAN_CATALOGUE_SCHEMA,
    SUBSCRIBERS_SCHEMA,
    TITLE_VIEWS_SCHEMA,
)
from subscription_analytics.streaming import silence

A = "platform_a"
DAY = date(2024, 1, 1)


def _record(user, loaded=1, signup=DAY, plan="Basic", new=None, changed=None, left=None, age="18-24", tier="Tier 1"):
    return user, A, age, tier, signup, plan, new, changed, left, datetime(2024, 1, 1) + timedelta(days=loaded - 1)


@pytest.fixture(scope="module")
def subscribers(spark):
    return lambda rows: spark.createDataFrame(rows, SUBSCRIBERS_SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [(A, "Free", 1, 0), (A, "Basic", 2, 69), (A, "Premium", 3, 129)]
    return PlanCatalogue.validated(spark.createDataFrame(rows, PLAN_CATALOGUE_SCHEMA))


def _days(n):
    return DAY + timedelta(days=n)


def _shuffled(df):
    """Run ``df`` and return the columns and the rows of each of its shuffles."""
    df.collect()
    found, nodes = {}, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            columns = tuple(re.sub(r"#.*", "", c) for c in node.output().mkString("|").split("|"))
            found[node.id()] = columns, node.metrics().apply("shuffleRecordsWritten").value()
        inner = "executedPlan" if node.nodeName() == "AdaptiveSparkPlan" else "plan" if "QueryStage" in node.nodeName() else None
        children = node.children()
        nodes += [getattr(node, inner)()] if inner else [children.apply(k) for k in range(children.size())]
    return list(found.values())


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_clean_records(subscribers):
    rows = [_record("U1", plan=" pre\tMIUM", age="45 +", tier="tier1"), _record("U1", plan=" pre\tMIUM", age="45 +", tier="tier1"),
            _record("U2", signup=date(1970, 1, 1), changed=_days(3), left=date(1970, 1, 1), plan="Prémium"),
            _record("U3", changed=_days(-1), left=_days(-1))]
    got = {r["user_id"]: r for r in accounts.clean_subscribers(subscribers(rows)).collect()}
    assert len(got) == 3
    assert (got["U1"]["subscription_plan"], got["U1"]["age_group"], got["U1"]["city_tier"], got["U1"]["active"]) == \
        ("Premium", "45+", "Tier 1", True)
    assert (got["U2"]["subscription_date"], got["U2"]["plan_change_date"], got["U2"]["active"]) == (None, _days(3), False)
    assert got["U2"]["subscription_plan"] == "Prémium"
    assert (got["U3"]["plan_change_date"], got["U3"]["last_active_date"], got["U3"]["active"]) == (None, None, False)


def test_survival_counts_active_accounts_only_while_seen(subscribers):
    # Left after 10, 20 and 20 days; one is active and seen for 15 days, one for 30.
    rows = [_record("U1", left=_days(10)), _record("U2", left=_days(20)), _record("U3", left=_days(20)),
            _record("U4", signup=_days(15)), _record("U5"), _record("U6", signup=_days(31)), _record("U7", left=_days(-5))]
    got = accounts.plan_survival(accounts.clean_subscribers(subscribers(rows)), _days(30)).orderBy("days").collect()
    assert [(r["days"], r["at_risk"], r["leavers"]) for r in got] == [(10, 5, 1), (20, 3, 2)]
    assert [r["survival"] for r in got] == pytest.approx([0.8, 0.8 / 3])


def test_upgrade_effect_finds_the_known_one_where_raw_shares_mislead(subscribers, catalogue):
    # Upgrading halves the loss in both age groups, but those who upgrade are mostly of the group that is lost more.
    rows = []
    for age, upgraded, kept, lost_of_ten in (("18-24", 80, 20, 8), ("45+", 20, 80, 2)):
        for n, new, share in ((upgraded, "Premium", lost_of_ten // 2), (kept, None, lost_of_ten)):
            rows += [_record(f"{age}{new}{k}", age=age, new=new, changed=_days(30) if new else None,
                             left=_days(150) if k % 10 < share else None) for k in range(n)]
    rows += [_record("alone", age="35-44", new="Premium", changed=_days(1)), _record("early", new="Premium", changed=_days(1), left=_days(80))]
    clean = accounts.clean_subscribers(subscribers(rows))
    got = accounts.upgrade_effect(clean, catalogue, DAY).collect()
    assert [tuple(r) for r in got] == [(A, 100, 34.0, 68.0, -34.0, 1)]


def test_value_counts_observed_months_only(spark, subscribers):
    clean = accounts.clean_subscribers(subscribers([_record("U1"), _record("U2", signup=date(2024, 2, 5)), _record("U3")]))
    charges = [(1, A, "U1", DAY, 100), (1, A, "U1", DAY, 100), (2, A, "U1", date(2024, 2, 1), 50), (3, A, "U2", date(2024, 2, 6), 20),
               (4, A, "U1", date(2024, 2, 9), -10), (5, A, "U9", DAY, 7), (6, A, "U2", date(2024, 3, 1), 5), (7, A, None, DAY, 1)]
    got = accounts.subscriber_value(clean, spark.createDataFrame(charges, CHARGES_SCHEMA), DAY, date(2024, 2, 1))
    assert [tuple(r)[2:] for r in got.orderBy("months_since").collect()] == [(0, 3, 120, 40.0, 40.0), (1, 2, 40, 20.0, 60.0)]


def test_value_drops_copies_of_charges_only_once_they_are_dealt_out(spark, subscribers):
    clean = accounts.clean_subscribers(subscribers([_record("U1"), _record(None), _record("U2", plan=None)]))
    charges = [(1, A, "U1", DAY, 100), (2, A, "U1", DAY, None), (3, A, "U1", None, 9), (4, None, "U1", DAY, 9), (5, A, "U2", DAY, 3),
               (6, A, "U1", date(2023, 12, 31), 9), (7, A, "U1", date(2024, 3, 1), 9)] * 2
    got = accounts.subscriber_value(clean, spark.createDataFrame(charges, CHARGES_SCHEMA), DAY, date(2024, 2, 1))
    assert {tuple(r)[1:5] for r in got.collect()} == {("Basic", 0, 1, 100), ("Basic", 1, 1, 0), (None, 0, 1, 3), (None, 1, 1, 0)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    dealt_by_charge = re.search(r"Exchange hashpartitioning\(charge_id.*\n(.*)", plan)
    assert "Aggregate" not in dealt_by_charge[1] and "Sort" not in dealt_by_charge[1]


def test_history_is_the_same_for_batches_in_any_order(subscribers, tmp_path):
    rows = [_record("U1", 1), _record("U1", 5), _record("U1", 3, plan="Free"), _record("U1", 3, plan="Basic", age=None),
            _record("U1", 9, left=_days(8)), _record("U2", 2), _record("U2", 2), _record(None, 2), _record("U1", 11, left=_days(8))]
    want = None
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        target = f"{tmp_path}/history{seed}"
        for part in (rows[:3], rows[3:4], rows[4:]):
            got = lifetimes.extend_history(subscribers(part), target)
        found = sorted(map(tuple, got.collect()), key=str)
        want = want or found
        assert found == want
    spans = [(r[1], r[5], r[-2].day, r[-1] and r[-1].day) for r in want]
    assert sorted(spans) == [("U1", "Basic", 1, 3), ("U1", "Basic", 5, 9), ("U1", "Basic", 9, None), ("U1", "Free", 3, 5), ("U2", "Basic", 2, None)]


def test_charges_meet_the_record_of_their_day(spark, subscribers, catalogue):
    records = subscribers([_record("U1", 5), _record("U1", 5, plan="Free"), _record("U1", 20, new="Premium", changed=_days(10)),
                           _record("U2", 1, left=_days(9))])
    charges = spark.createDataFrame([
        (1, A, "U1", _days(3), 1), (2, A, "U1", _days(4), 1), (2, A, "U1", _days(4), 1), (3, A, "U1", _days(19), 1),
        (4, A, "U1", _days(12), None), (5, A, "U2", _days(9), 1), (6, A, "U9", _days(9), 1), (7, A, None, _days(9), 1),
        (8, A, "U2", None, 1)], CHARGES_SCHEMA)
    got = history.charges_as_known(charges, history.account_versions(records), catalogue).orderBy("charge_id").collect()
    assert [(r["charge_id"], r["due_then"], r["due_now"]) for r in got] == [
        (1, None, 69), (2, 0, 69), (3, 129, 129), (4, 0, 129), (5, 0, 0), (6, None, None), (7, None, None), (8, None, None)]


def test_charges_read_the_records_once(spark, subscribers, catalogue, no_broadcast):
    # U1 has two versions that begin on one day; one record was loaded at no known time, and one belongs to nobody.
    later = (*_record("U1", 6, plan="Premium")[:-1], datetime(2024, 1, 6, 9))
    records = [_record("U1", 6, plan="Free"), later, (*_record("U2")[:-1], None), _record("U3", 3), (*_record("U3", plan="Premium")[:-1], None),
               _record(None, 1)]
    charges = [(1, A, "U1", _days(4), 1), (2, A, "U1", _days(5), 1), (3, A, "U2", _days(5), 1), (4, A, "U3", _days(1), 1),
               (5, A, "U3", _days(2), 1), (6, A, "U3", None, 1), (7, A, None, DAY, 1), (8, None, "U1", DAY, 1), (9, A, "U2", None, 1)]
    got = history.charges_as_known(spark.createDataFrame(charges * 2, CHARGES_SCHEMA), history.account_versions(subscribers(records * 2)),
                                   catalogue)
    moved = [columns for columns, _ in _shuffled(got) if "loaded_at" in columns]
    assert {r["charge_id"]: (r["due_then"], r["due_now"]) for r in got.collect()} == {
        1: (None, 129), 2: (129, 129), 3: (None, 69), 4: (None, 69), 5: (69, 69), **dict.fromkeys((6, 7, 8, 9), (None, None))}
    assert got.count() == 9 and len(moved) == 1


@pytest.fixture(scope="module")
def views(spark):
    rng = random.Random(1)
    rows = [(f"U{int(rng.random() ** 2 * 40)}", A, f"C{rng.randrange(6)}", _days(int(rng.random() ** 0.5 * 200)), 5) for _ in range(300)]
    rows += [("U41", A, "C1", _days(10), 1)] * 3 + [(None, A, "C1", _days(300), 1), ("U1", A, None, None, 1)]
    return rows, lambda part: spark.createDataFrame(part, TITLE_VIEWS_SCHEMA)


def test_reach_of_any_days_in_any_batches(spark, views, subscribers, tmp_path):
    rows, table = views
    for part in (rows[200:], rows[:200], rows[50:90]):
        reach.add_days(table(part), f"{tmp_path}/days")
    summaries = reach.read_summaries(spark, f"{tmp_path}/days")
    clean = accounts.clean_subscribers(subscribers([_record(f"U{k}", age="45+" if k % 2 else None) for k in range(30)]))
    for days in ([_days(0)], [_days(k) for k in range(0, 200, 7)], [_days(k) for k in (30, 31, 59, 60, 199)], []):
        got = {r["platform"]: r["viewers"] for r in reach.viewers_reached(summaries, clean, days, ["platform"]).collect()}
        assert got.get(A, 0) == len({u for u, _, _, day, _ in rows if u and day in days})
    whole = reach.audience_reach(summaries, clean, DAY, 11).where("first_month = '2024-01-01' AND last_month = '2024-11-01'")
    assert sum(r["viewers"] for r in whole.collect()) == len({r[0] for r in rows if r[0]})


def test_bundles_equal_brute_force(spark, views):
    rows, table = views
    contents = spark.createDataFrame([(f"C{k}", A, "Hindi", "Movie") for k in (0, 1, 2, 3, 3, 5)], CONTENTS_SCHEMA)
    seen = {}
    for user, _, title, _, _ in rows:
        if user and title in {"C0", "C1", "C2", "C3", "C5"}:
            seen.setdefault(user, set()).add(title)
    want = {}
    for bundle in [(a, b) for a in "01235" for b in "01235" if a < b] + [(a, b, c) for a in "01235" for b in "01235" for c in "01235" if a < b < c]:
        titles = {f"C{t}" for t in bundle}
        n = sum(titles <= s for s in seen.values())
        if n >= 8:
            chance = len(seen)
            for t in titles:
                chance *= sum(t in s for s in seen.values()) / len(seen)
            want[" + ".join(sorted(titles))] = (len(titles), n, pytest.approx(n / chance))
    got = bundles.title_bundles(table(rows), contents, 8).collect()
    assert len(want) > 5 and {r["bundle"]: (r["titles"], r["viewers"], r["lift"]) for r in got} == want


def test_bundles_deal_viewers_out_by_the_size_of_the_viewing(spark, views, monkeypatch):
    rows, table = views
    contents = spark.createDataFrame([(f"C{k}", A, "Hindi", "Movie") for k in range(6)], CONTENTS_SCHEMA)
    whole = {tuple(r) for r in bundles.title_bundles(table(rows), contents, 8).collect()}
    monkeypatch.setattr(pieces, "PIECE_ROWS", 10)
    dealt = bundles.title_bundles(table(rows), contents, 8)
    assert {tuple(r) for r in dealt.collect()} == whole
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [platform" in plan and f", {-(-len(rows) // 10)}" in plan


def test_bundles_move_viewers_pairs_only_of_titles_in_two_frequent_pairs(spark, no_broadcast):
    # Ten viewers share C0 to C2. Of ten others, each has C3 and C4, and one of C5 to C9 that two viewers watch.
    rows = [(f"U{k}", A, f"C{t}", DAY, 1) for k in range(10) for t in (0, 1, 2)]
    rows += [(f"V{k}", A, f"C{t}", DAY, 1) for k in range(10) for t in (3, 4, 5 + k // 2)]
    rows += [("U1", A, "C1", _days(1), 1), (None, A, "C1", DAY, 1), ("U1", A, None, DAY, 1), ("U1", None, "C1", DAY, 1)]
    contents = spark.createDataFrame([(f"C{t}", A, "Hindi", "Movie") for t in range(10)] + [(None, A, None, None)], CONTENTS_SCHEMA)
    got = bundles.title_bundles(spark.createDataFrame(rows, TITLE_VIEWS_SCHEMA), contents, 2)
    want = {f"C{a} + C{b}": 10 for a, b in ((0, 1), (0, 2), (1, 2), (3, 4))} | {"C0 + C1 + C2": 10}
    want |= {f"C{a} + C{t}": 2 for a in (3, 4) for t in range(5, 10)} | {f"C3 + C4 + C{t}": 2 for t in range(5, 10)}
    assert {r["bundle"]: r["viewers"] for r in got.collect()} == want
    got = bundles.title_bundles(spark.createDataFrame(rows, TITLE_VIEWS_SCHEMA), contents, 10)
    assert {r["bundle"]: (r["viewers"], r["lift"]) for r in got.collect()} == {
        b: (10, pytest.approx(4.0 if b.count("C") == 3 else 2.0)) for b in ("C0 + C1", "C0 + C2", "C1 + C2", "C0 + C1 + C2", "C3 + C4")}
    assert {n for columns, n in _shuffled(got) if {"user_id", "t1", "t2"} <= {*columns}} == {30}


def test_silence_alerts_survive_restarts_and_late_rows(spark, views, tmp_path):
    rows, table = views
    rows = sorted(rows, key=lambda r: str(r[3]))
    parts = [rows[:90], rows[150:], rows[90:150], rows[:20]]
    feed = tmp_path / "feed"
    feed.mkdir()
    for k, part in enumerate(parts):
        table(part).coalesce(1).write.parquet(f"{tmp_path}/part{k}")
        source = next((tmp_path / f"part{k}").glob("*.parquet"))
        shutil.copy(source, feed / f"title_views{k}.parquet")
        silence.start_silence_alerts(spark, str(feed), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        known = [r for p in parts[:k + 1] for r in p if r[0] and r[3]]
        latest, want = max(r[3] for r in known), set()
        for user in {r[0] for r in known}:
            days = sorted({r[3] for r in known if r[0] == user})
            for day, following in zip(days, [*days[1:], None]):
                alert = day + timedelta(days=30)
                if alert <= latest and (following is None or following > alert):
                    want.add((A, user, day, alert, following))
        got = [tuple(r) for r in silence.read_alerts(spark, f"{tmp_path}/out").collect()]
        assert len(got) == len(want) and set(got) == want


def test_platform_gap_parts_sum_to_the_gap(spark, data_root):
    for row in lifetimes.platform_gap(spark, f"{data_root}/sf0.001").collect():
        assert row["audience_part"] + row["platform_part"] == pytest.approx(row["gap"], abs=3e-6)
