"""Customers across platforms, billing and viewing by title, against results worked out by hand.

All rows are made up for the tests.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from subscription_analytics.functions import pieces
from subscription_analytics.jobs import merged_company
from subscription_analytics.operators import billing, customers, titles
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import PLATFORM_TABLES, read_table
from tests import fixtures as fx

A, B = fx.A, fx.B

LINKS = [
    (1, A, "U1"), (1, A, "U1"), (1, B, "U2"),  # one person with an account on each platform
    (2, A, "U3"), (2, A, "U4"),                # two accounts on one platform
    (3, B, "U1"), (4, B, "U1"),                # one account, two people
    (5, A, "U99"), (6, A, None),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    return PlanCatalogue.validated(fx.catalogue_table(spark))


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(LINKS, "person_id long, platform string, user_id string")


@pytest.fixture(scope="module")
def accounts(spark, links, catalogue):
    return customers.customer_accounts(fx.subscribers(spark), links, catalogue)


def views(spark, rows):
    return spark.createDataFrame([(u, p, c, fx.d(day), m) for p, u, c, day, m in rows],
                                 "user_id string, platform string, content_id string, view_date date, watch_mins long")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_customers_join_the_accounts_of_a_person(accounts):
    got = {r["customer_key"]: tuple(r)[1:] for r in customers.merged_customers(accounts).collect()}
    # platform_a U1 is on Basic (69), platform_b U2 on VIP (159).
    assert got[f"{A}/U1"] == (1, 2, 2, date(2024, 1, 5), 2, 228)
    assert got[f"{A}/U3"] == (2, 2, 1, date(2024, 1, 20), 2, 138)
    # An account that two people claim stays by itself.
    assert got[f"{B}/U1"] == (None, 1, 1, date(2024, 1, 10), 1, 359)
    assert sum(r[1] for r in got.values()) == 11


def test_links_are_set_aside_with_a_reason(spark, links):
    assert rows(customers.links_set_aside(links, fx.subscribers(spark))) == sorted([
        (3, B, "U1", "several_people"), (4, B, "U1", "several_people"), (5, A, "U99", "unknown_account"),
        (6, A, None, "no_user_id")], key=str)


def test_audience_overlap_counts_people(accounts):
    # 9 customers: 5 with accounts on platform_a alone, 3 on platform_b alone, 1 on both.
    got = {r[0]: tuple(r)[1:] for r in customers.audience_overlap(accounts).collect()}
    assert got[f"{A} + {B}"] == (1, 11.11, 1, 228)
    assert (got[A][0], got[B][0]) == (5, 3)


def test_one_price_list_charges_each_person_once(accounts, catalogue):
    # Active plans: {Basic, VIP}, {Basic, Basic}, Legacy, Free on platform_a; Premium, Premium on platform_b.
    # platform_a's list: 69 + 69 + 0 + 0 + 129 + 129. platform_b's: 159 + 0 + 0 + 0 + 359 + 359.
    current = 69 + 159 + 138 + 359 + 359
    assert rows(customers.merged_price_list(accounts, catalogue)) == [
        (A, 4, 396, current, 396 - current), (B, 3, 877, current, 877 - current)]


def test_shared_ids_keep_their_note(spark):
    profile = customers.overlap_profile(fx.subscribers(spark))
    got = {(r["plan_a"], r["plan_b"]): tuple(r)[2:] for r in profile.collect()}
    assert got[("Free", "Premium")] == (1, 25.0, 0, 0, 1, 0)
    assert got[("Free", "Free")] == (1, 25.0, 0, 1, 0, 0)
    assert "two different people" in profile.schema["shared_ids"].metadata["comment"]


def test_billing_sorts_charges_and_records_in_pieces(spark, catalogue, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_ROWS", 10)
    subscribers = fx.subscribers(spark, [(A, f"U{k}", None, None, "2024-01-05", "Basic", None, None, None) for k in range(50)])
    charges = spark.createDataFrame([(k, A, f"U{k % 50}", date(2024, 1, 5), 69) for k in range(50)] * 2,
                                    "charge_id long, platform string, user_id string, charge_date date, amount long")
    months = billing.account_months(subscribers, charges, catalogue, "2024-01", "2024-01")
    assert [r["finding"] for r in months.collect()] == ["matched"] * 50
    plan = months._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2


def test_billing_findings(spark, catalogue):
    subscribers = fx.subscribers(spark, [
        (A, "U1", None, None, "2024-01-05", "Basic", None, None, None),
        (A, "U2", None, None, "2023-05-05", "Basic", "Premium", "2024-02-29", "2024-03-10")])
    charges = spark.createDataFrame([
        (1, A, "U1", date(2024, 1, 5), 69), (1, A, "U1", date(2024, 1, 5), 69), (2, A, "U1", date(2024, 2, 5), 100),
        (3, A, "U2", date(2024, 1, 5), 69), (4, A, "U2", date(2024, 2, 5), 69), (5, A, "U2", date(2024, 3, 5), 129),
        (6, A, "U9", date(2024, 3, 1), 50), (7, A, "U9", date(2024, 3, 2), -50), (8, A, None, date(2024, 3, 2), 5),
    ], "charge_id long, platform string, user_id string, charge_date date, amount long")
    months = billing.account_months(subscribers, charges, catalogue, "2024-01", "2024-03")
    jan, feb, mar = (date(2024, m, 1) for m in (1, 2, 3))
    assert rows(billing.count_findings(months)) == [
        (A, jan, "matched", 2, 138, 138, 0), (A, feb, "over", 1, 69, 100, 31), (A, feb, "under", 1, 129, 69, -60),
        (A, mar, "not_due", 1, 0, 129, 129), (A, mar, "unbilled", 1, 69, 0, -69)]
    assert [r["charge_id"] for r in billing.incomplete_charges(charges).collect()] == [8]


def test_trailing_viewers_end_after_their_last_day(spark):
    seen = views(spark, [
        (A, "U1", "C1", "2024-01-01", 10), (A, "U1", "C1", "2024-01-01", 10), (A, "U1", "C2", "2024-01-03", 5),
        (A, "U2", "C1", "2023-12-31", 7), (A, None, "C1", "2024-01-02", 4), (B, "U1", "C1", None, 9)])
    got = rows(titles.daily_active_viewers(seen, "2024-01-01", "2024-01-06", trailing_days=3))
    assert [r[2:] for r in got if r[0] == A] == [
        (1, 2, 50.0, 20), (0, 2, 0.0, 4), (1, 1, 100.0, 5), (0, 1, 0.0, 0), (0, 1, 0.0, 0), (0, 0, None, 0)]
    assert [r[2:] for r in got if r[0] == B] == [(0, 0, None, 0)] * 6


def test_weeks_before_leaving(spark):
    subscribers = fx.subscribers(spark, [
        (A, "U1", None, None, "2024-01-01", "Free", None, None, "2024-06-30"),
        (A, "U2", None, None, "2024-01-01", "Free", None, None, "2024-06-30"),
        (A, "U3", None, None, "2024-06-15", "Free", None, None, "2024-06-30")])
    seen = views(spark, [
        (A, "U1", "C1", "2024-06-30", 1000), (A, "U1", "C1", "2024-06-29", 10), (A, "U1", "C1", "2024-06-23", 11),
        (A, "U1", "C1", "2024-06-22", None), (A, "U2", "C1", None, 8), (A, "U3", "C1", "2024-06-29", 8)])
    got = rows(titles.viewing_before_inactivity(subscribers, seen, weeks=3))
    assert got == [(A, 1, 2, 1, 10.5), (A, 2, 2, 1, 0.0), (A, 3, 2, 0, 0.0)]


def test_content_demand(spark):
    seen = views(spark, [(A, "U1", "C2", "2024-01-01", 30), (A, "U1", "C2", "2024-01-02", 10), (A, None, "C1", None, 20),
                         (A, "U2", "C9", "2024-01-01", 500)])
    got = rows(titles.content_demand(seen, fx.contents(spark).where(F.col("platform") == A)))
    assert got == [(A, "Hindi", "Movie", 2, 2, 1, 60, 66.67, 60.0), (A, "Tamil", "Movie", 1, 1, 1, 40, 33.33, 40.0)]


def test_recommendations_beat_popularity(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    viewing = titles.hold_back_latest(read_table(spark, data_dir, "title_views")).toPandas()
    own = viewing[~viewing.held_back].groupby(["platform", "user_id"]).content_id.agg(set).to_dict()
    chosen = (merged_company.title_recommendations(spark, data_dir).toPandas()
              .groupby(["platform", "user_id"]).content_id.agg(list).to_dict())
    popular = (viewing[~viewing.held_back].groupby(["platform", "content_id"]).size().reset_index(name="n")
               .sort_values(["n", "content_id"], ascending=[False, True]).groupby("platform").content_id.agg(list))
    held = viewing[viewing.held_back]
    assert set(chosen) == set(zip(held.platform, held.user_id))
    hits = baseline = 0
    for viewer, title in zip(zip(held.platform, held.user_id), held.content_id):
        assert len(set(chosen[viewer])) == 10 and not own[viewer] & set(chosen[viewer])
        hits += title in chosen[viewer]
        baseline += title in [c for c in popular[viewer[0]] if c not in own[viewer]][:10]
    assert hits >= 1.25 * baseline > 0


def test_recommendations_fill_up_from_the_platform(spark):
    seen = titles.hold_back_latest(views(spark, [
        (A, "U1", "C1", "2024-01-01", 1), (A, "U1", "C7", "2024-01-02", 1), (A, "U2", "C8", "2024-01-02", 1)]))
    got = titles.recommend_titles(seen.where("NOT held_back"), fx.contents(spark)).orderBy("recommendation_rank")
    # C2 is listed, C8 is only watched; U2 has one title and gets none.
    assert [tuple(r) for r in got.collect()] == [(A, "U1", 1, "C8"), (A, "U1", 2, "C2")]


def test_databases_of_each_platform_are_stacked_whole(spark, data_root, work_dir):
    tables = {name: read_table(spark, f"{data_root}/odd", name) for name in PLATFORM_TABLES}
    databases = {label: f"{work_dir}/databases/{label}" for label in (A, B)}
    for label, folder in databases.items():
        for name, table in tables.items():
            table.where(F.col("platform") == label).drop("platform").write.parquet(f"{folder}/{name}.parquet")
    stacked = merged_company.stack_platform_databases(spark, databases, f"{work_dir}/stacked")
    for name, table in tables.items():
        assert stacked[name].columns == table.columns
        assert stacked[name].exceptAll(table).isEmpty() and table.exceptAll(stacked[name]).isEmpty()
