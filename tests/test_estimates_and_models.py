"""Jobs without an exact answer, checked against brute force, bounds or held-out accuracy."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subscription_analytics.jobs import reports
from subscription_analytics.operators import audience, models, revenue, transitions, viewers
from subscription_analytics.operators.ranking import value_positions
from subscription_analytics.operators.state import latest_records
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import read_table
from tests import fixtures


def _table(data_root, name, dataset="odd"):
    return pq.read_table(f"{data_root}/{dataset}/{name}.parquet").to_pandas()


def test_approx_total_users_within_five_percent(spark, data_root):
    subs = _table(data_root, "subscribers")
    exact = subs.dropna(subset=["user_id"]).groupby("platform")["user_id"].nunique().to_dict()
    got = {r.platform: r.approx_users for r in reports.approx_total_users(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, data_root):
    views = _table(data_root, "content_consumption").dropna(subset=["user_id"])
    totals = views.groupby(["platform", "user_id"])["total_watch_time_mins"].sum(min_count=0).fillna(0)
    got = reports.approx_viewer_minutes_quantiles(spark, f"{data_root}/odd").collect()
    assert len(got) == 6
    for r in got:
        values = np.sort(totals.loc[r.platform].to_numpy())
        n = len(values)
        lo, hi = np.searchsorted(values, r.value, "left"), np.searchsorted(values, r.value, "right")
        # Some rank of this value lies within (q +- 0.01) * n.
        assert hi >= (r.q - 0.01) * n and lo <= (r.q + 0.01) * n


def test_sampled_revenue_within_five_sigma(spark, data_root):
    subs = _table(data_root, "subscribers")
    prices = {(p, k): v for p, k, v in _table(data_root, "plan_catalogue")[["platform", "plan", "price"]].itertuples(
        index=False)}
    subs["price"] = [prices.get((p, k), 0) for p, k in zip(subs["platform"], subs["subscription_plan"], strict=True)]
    for r in reports.sampled_revenue_estimate(spark, f"{data_root}/odd").collect():
        col = subs.loc[subs["platform"] == r.platform, "price"]
        bound = 5 * math.sqrt(99 * float((col ** 2).sum()))
        assert abs(r.estimated_revenue - float(col.sum())) <= bound


def test_plan_stationary_share_matches_power_iteration(spark, data_root):
    subs = _table(data_root, "subscribers").dropna(subset=["user_id"])
    cat = _table(data_root, "plan_catalogue")
    got = {(r.platform, r.plan): r.share for r in reports.plan_stationary_share(spark, f"{data_root}/odd").collect()}
    for platform, plans in cat.groupby("platform")["plan"]:
        plans = sorted(plans)
        idx = {p: i for i, p in enumerate(plans)}
        rows = subs[(subs["platform"] == platform) & subs["subscription_plan"].isin(plans)]
        counts = np.zeros((len(plans), len(plans)))
        for old, new in zip(rows["subscription_plan"], rows["new_subscription_plan"], strict=True):
            counts[idx[old], idx[new] if new in idx else idx[old]] += 1
        out = counts.sum(axis=1)
        m = np.eye(len(plans))
        m[out > 0] = counts[out > 0] / out[out > 0, None]
        s, acc, steps = out / out.sum(), np.zeros(len(plans)), 20000
        for _ in range(steps):
            acc += s
            s = s @ m
        mean = acc / steps
        for p in plans:
            assert got[(platform, p)] == pytest.approx(mean[idx[p]], abs=1e-3)
        assert sum(got[(platform, p)] for p in plans) == pytest.approx(1.0, abs=1e-9)


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_model_held_out_auc(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = reports.churn_model(spark, data_dir)
    assert scored.columns == ["platform", "user_id", "churn_score", "in_training"]
    labels = latest_records(read_table(spark, data_dir, "subscribers")).select(
        "platform", "user_id", F.col("last_active_date").isNotNull().cast("int").alias("label"))
    pdf = scored.join(labels, ["platform", "user_id"]).toPandas()
    assert len(pdf) == scored.count() == labels.count()
    assert pdf["churn_score"].between(0, 1).all()
    held = pdf[~pdf["in_training"]]
    assert 0.1 < len(held) / len(pdf) < 0.3
    assert _auc(held["churn_score"].to_numpy(), held["label"].to_numpy()) >= 0.65


def test_user_segments_cover_every_viewer(spark, data_root):
    data_dir = f"{data_root}/odd"
    seg = reports.user_segments(spark, data_dir)
    views = _table(data_root, "content_consumption").dropna(subset=["user_id"])
    assert seg.count() == views.groupby(["platform", "user_id"]).ngroups
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_signup_forecast_shape(spark, data_root):
    rows = reports.signup_forecast(spark, f"{data_root}/odd").collect()
    assert len(rows) == 6
    assert all(r.forecast_users >= 0 for r in rows)
    assert sorted({r.months_ahead for r in rows}) == [1, 2, 3]


def test_positions_match_brute_force(spark):
    # Made-up values with heavy ties, negative ones, a null group and one group much larger than the rest.
    data = [("g1", i % 7 * 900 - 1000) for i in range(400)] + [("g2", 5), ("g2", 5), (None, 1)]
    found = value_positions(spark.createDataFrame(data, "g string, v int"), "g", "v").collect()
    for r in found:
        group = [v for g, v in data if g == r.g]
        assert (r.n, r.before, r.size) == (group.count(r.v), sum(v < r.v for v in group), len(group))
    assert len(found) == len(set(data))


def test_deciles_of_a_count_that_ten_does_not_divide(spark):
    # 13 made-up viewers: position r is in ceil(10 r / 13). Viewers 5 to 8 share a total.
    totals = [1, 2, 3, 4, 50, 50, 50, 50, 60, 70, 80, 90, 100]
    rows = fixtures.viewing(spark, [("platform_a", f"U{k:02d}", "TV", t) for k, t in enumerate(totals)])
    found = [tuple(r) for r in viewers.watch_time_deciles(rows).collect()]
    expected = {}
    for r, t in enumerate(totals, 1):
        expected.setdefault(-(-10 * r // 13), []).append(t)
    assert found == [("platform_a", d, len(v), min(v), max(v), sum(v)) for d, v in sorted(expected.items())]


def test_sampled_revenue_keeps_a_platform_without_sampled_rows(spark):
    catalogue = PlanCatalogue.validated(fixtures.catalogue_table(spark))
    rows = revenue.sampled_revenue_estimate(fixtures.subscribers(spark), catalogue, fraction=1e-12).collect()
    assert [tuple(r) for r in rows] == [("platform_a", 0, 0.0), ("platform_b", 0, 0.0)]


def test_churn_training_side_does_not_depend_on_the_columns_read(spark, data_root):
    scored = reports.churn_model(spark, f"{data_root}/sf0.001")
    keys = ["platform", "user_id", "in_training"]
    assert {tuple(r) for r in scored.select(*keys).collect()} == {(r.platform, r.user_id, r.in_training)
                                                                  for r in scored.collect()}


def test_forecast_follows_a_known_trend_and_skips_the_placeholder(spark):
    # Made-up sign-ups: 2, 4, ... 40 users in 20 months, so the next months bring 42, 44 and 46.
    rows = [("platform_a", f"U{m}-{k}", None, None, f"{2023 + m // 12}-{m % 12 + 1:02d}-15", "Free", None, None, None)
            for m in range(20) for k in range(2 * m + 2)]
    rows.append(("platform_a", "U0", None, None, "1970-01-01", "Free", None, None, None))
    found = models.signup_forecast(fixtures.subscribers(spark, rows)).collect()
    assert [(r.year, r.month_number, r.forecast_users) for r in found] == [
        (2024, 9, 42.0), (2024, 10, 44.0), (2024, 11, 46.0)]


def test_active_base_over_more_months_than_one_mask_holds(spark):
    rows = [("platform_a", "U1", None, None, "2015-03-10", "Free", None, None, "2023-07-02"),
            ("platform_a", "U2", None, None, "2024-01-31", "Free", None, None, None)]
    found = {str(r.month_end): r.active_users for r in audience.monthly_active_base(
        fixtures.subscribers(spark, rows), "2015-01", "2024-11").collect()}
    assert len(found) == 119
    assert [found[day] for day in ("2015-02-28", "2015-03-31", "2020-12-31", "2023-06-30", "2023-07-31",
                                   "2024-01-31", "2024-11-30")] == [0, 1, 1, 1, 0, 1, 1]


def test_price_losses_are_negative(spark):
    catalogue = PlanCatalogue.validated(fixtures.catalogue_table(spark))
    found = [tuple(r) for r in transitions.upgrade_revenue_uplift(fixtures.subscribers(spark), catalogue).collect()]
    # platform_a: +69, +129, +69, 69-129, 0-69 and VIP, unlisted, to Free. platform_b: 359-159, 159-359, 0.
    assert found == [("platform_a", 6, 267, -129, 138), ("platform_b", 3, 200, -200, 0)]

def test_top_watchers_and_heavy_share_on_tiny_input(spark):
    from datetime import datetime
    t = datetime(2024, 1, 1)
    rows = [("U1", "p", "TV", 10, t), ("U2", "p", "TV", 30, t), ("U3", "p", "TV", None, t), ("U2", "p", "TV", -5, t),
            ("U4", "p", "TV", 30, t), (None, "p", "TV", 99, t)]
    views = spark.createDataFrame(rows, "user_id string, platform string, device_type string, "
                                        "total_watch_time_mins long, loaded_at timestamp")
    top = [tuple(r) for r in viewers.top_watchers(views, k=2).collect()]
    assert top == [("p", 1, "U4", 30), ("p", 2, "U2", 25)]
    heavy = viewers.heavy_user_share(views).collect()[0]
    assert tuple(heavy) == ("p", 4, 1, 30, 65, 46.15)
