"""Every core analysis on the hand-built fixture, against results worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from subscription_analytics.functions import pieces
from subscription_analytics.operators import audience, content, engagement, quality, revenue, transitions
from subscription_analytics.plans.catalogue import PlanCatalogue
from tests import fixtures as fx

A, B = fx.A, fx.B


@pytest.fixture(scope="module")
def subs(spark):
    return fx.subscribers(spark)


@pytest.fixture(scope="module")
def views(spark):
    return fx.viewing(spark)


@pytest.fixture(scope="module")
def catalogue(spark):
    return PlanCatalogue.validated(fx.catalogue_table(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_total_users(subs):
    assert rows(audience.total_users(subs)) == [(A, 7), (B, 4)]


def test_monthly_user_growth(subs):
    assert rows(audience.monthly_user_growth(subs)) == [
        (A, 1, "January", 3, None, None), (A, 2, "February", 1, 3, -66.67), (A, 4, "April", 3, 1, 200.0),
        (A, 12, "December", 1, 3, -66.67), (B, 1, "January", 1, None, None), (B, 2, "February", 3, 1, 200.0)]


def test_content_library(spark):
    got = rows(content.content_library(fx.contents(spark)))
    assert sorted(got, key=str) == sorted([(A, "Hindi", "Movie", 2), (A, "Tamil", "Movie", 1),
                                           (B, None, "Series", 1), (B, "English", "Sports", 2)], key=str)
    assert got[0] == (A, "Hindi", "Movie", 2)


def test_user_demographics(subs):
    got = rows(audience.user_demographics(subs))
    assert sorted(got, key=str) == sorted([
        (A, "18-24", "Tier 1", "Free", 3), (A, "18-24", "Tier 1", "Premium", 1), (A, "25-34", "Tier 2", "Basic", 2),
        (A, "25-34", "Tier 2", "VIP", 1), (B, "25-34", "Tier 1", "Free", 1), (B, "25-34", "Tier 1", "Premium", 1),
        (B, "25-34", "Tier 1", "VIP", 1), (B, "45+", None, "Premium", 1)], key=str)


def test_activity_rates(subs):
    got = rows(engagement.activity_rates(subs))
    assert sorted(got, key=str) == sorted([
        (A, "Basic", "25-34", 33.33, 66.67), (A, "Free", "18-24", 66.67, 33.33), (A, "Premium", "18-24", 100.0, 0.0),
        (A, "VIP", "25-34", 100.0, 0.0), (B, "Free", "25-34", 0.0, 100.0), (B, "Premium", "25-34", 100.0, 0.0),
        (B, "Premium", "45+", 100.0, 0.0), (B, "VIP", "25-34", 100.0, 0.0)], key=str)
    assert got[0][0] == A and got[0][4] == 66.67


def test_watch_time(subs, views):
    got = rows(engagement.watch_time(subs, views))
    assert got == [(B, "Tier 1", "TV", 40.0), (B, "Tier 1", "Mobile", 25.42), (A, "Tier 1", "Mobile", 8.33),
                   (A, "Tier 1", "TV", 1.0), (A, "Tier 2", "Laptop", 0.75)]


def test_inactivity_watch_time(subs, views):
    got = rows(engagement.inactivity_watch_time(subs, views))
    assert sorted(got, key=str) == sorted([
        (A, "Active", "Basic", "25-34", 0.0, 0.75), (A, "Active", "Free", "18-24", 0.0, 8.5),
        (A, "Active", "Premium", "18-24", 0.0, None), (A, "Active", "VIP", "25-34", 0.0, None),
        (A, "Inactive", "Basic", "25-34", 100.0, None), (A, "Inactive", "Free", "18-24", 100.0, 1.67),
        (B, "Active", "Premium", "25-34", 0.0, 40.0), (B, "Active", "Premium", "45+", 0.0, None),
        (B, "Active", "VIP", "25-34", 0.0, 50.0), (B, "Inactive", "Free", "25-34", 100.0, 0.83)], key=str)


def test_downgrade_trends(subs, catalogue):
    assert rows(transitions.downgrade_trends(subs, catalogue)) == [(B, 1, 3, 33.33), (A, 1, 5, 20.0)]


def test_upgrade_patterns(subs, catalogue):
    assert rows(transitions.upgrade_patterns(subs, catalogue)) == [
        (A, "Free → Basic", 2, 66.67), (A, "Free → Premium", 1, 33.33), (B, "Premium → VIP", 1, 100.0)]


def test_paid_user_distribution(subs):
    assert rows(revenue.paid_user_distribution(subs)) == [
        (A, "Tier 1", "18-24", 25.0, 25.0), (A, "Tier 2", "25-34", 100.0, 0.0),
        (B, None, "45+", 100.0, 100.0), (B, "Tier 1", "25-34", 66.67, 33.33)]


def test_total_revenue(subs, catalogue):
    assert rows(revenue.total_revenue(subs, catalogue)) == [(B, 877), (A, 336)]


def test_monthly_revenue(subs, catalogue):
    assert rows(revenue.monthly_revenue(subs, catalogue)) == [
        (A, 1, "January", 0), (A, 2, "February", 129), (A, 4, "April", 138),
        (B, 1, "January", 159), (B, 2, "February", 359)]


def test_tenure_revenue(subs, catalogue):
    assert rows(revenue.tenure_revenue(subs, catalogue)) == [(A, 2766), (B, 8611)]


def test_revenue_per_user(subs, catalogue):
    assert rows(revenue.revenue_per_user(subs, catalogue)) == [(A, 336, 7, 48.0), (B, 877, 4, 219.25)]


def test_monetization_summary(subs):
    # a: 7 users, paid U4 U5 U6 U7, free U1 U2 U3; b: 4 users, paid U1 U2 U4, free U3.
    assert rows(revenue.monetization_summary(subs)) == [(A, 7, 57.14, 42.86), (B, 4, 75.0, 25.0)]


def test_engagement_gap(subs, views):
    # a: active minutes 1020 + 45 over 5 users, inactive 100 over 2 (U2, U5); b: 5400 over 3, 50 over 1.
    assert rows(engagement.engagement_gap(subs, views)) == [
        (A, 3.55, 0.83, 4.26), (B, 30.0, 0.83, 36.0)]


def test_cumulative_and_active_base(subs):
    base = {(r.platform, r.month_end): r for r in audience.monthly_active_base(subs, "2024-01", "2024-03").collect()}
    assert base[(A, date(2024, 1, 31))][2:] == (4, 4, 100.0)
    assert base[(A, date(2024, 2, 29))][2:] == (5, 5, 100.0)
    assert base[(B, date(2024, 2, 29))][2:] == (4, 4, 100.0)


def test_plan_change_kinds(subs, catalogue):
    kinds = {(r.platform, r.user_id): r.change_kind
             for r in transitions.plan_change_classification(subs, catalogue).collect()}
    assert kinds[(A, "U1")] == "upgrade" and kinds[(A, "U4")] == "downgrade"
    assert kinds[(A, "U5")] == "none" and kinds[(A, "U6")] == "unranked" and kinds[(A, "U7")] == "unranked"
    assert kinds[(B, "U1")] == "downgrade" and kinds[(B, "U3")] == "same"


def test_duplicating_rows(spark, subs, catalogue):
    doubled = subs.unionByName(subs)
    assert rows(audience.total_users(doubled)) == rows(audience.total_users(subs))
    assert rows(transitions.downgrade_trends(doubled, catalogue)) == rows(transitions.downgrade_trends(subs, catalogue))
    assert [(p, 2 * r) for p, r in rows(revenue.total_revenue(subs, catalogue))] == rows(
        revenue.total_revenue(doubled, catalogue))
    single = rows(audience.monthly_user_growth(subs))
    double = rows(audience.monthly_user_growth(doubled))
    assert [r[3] * 2 for r in single] == [r[3] for r in double]


def test_partitioning_does_not_change_results(subs, views, catalogue):
    spread = subs.repartition(5)
    assert rows(engagement.watch_time(spread, views.repartition(3))) == rows(engagement.watch_time(subs, views))
    assert rows(transitions.upgrade_patterns(spread, catalogue)) == rows(transitions.upgrade_patterns(subs, catalogue))


def test_adding_a_platform_leaves_others(spark, subs, catalogue):
    extra = fx.subscribers(spark, [("platform_c", "U1", "18-24", "Tier 1", "2024-01-01", "Free", None, None, None)])
    got = rows(audience.total_users(subs.unionByName(extra)))
    assert (A, 7) in got and (B, 4) in got and ("platform_c", 1) in got


def test_inactivity_by_city_tier(subs):
    # A null tier is its own group and sorts first.
    assert rows(engagement.inactivity_by_city_tier(subs)) == [
        (A, "Tier 1", 4, 1, 25.0), (A, "Tier 2", 3, 1, 33.33), (B, None, 1, 0, 0.0), (B, "Tier 1", 3, 1, 33.33)]


def test_device_share_by_age(subs, views):
    # a 18-24: Mobile 900 + 100, TV 120 + null; b 25-34: Mobile 3000 + 50, TV 2400.
    assert rows(engagement.device_share_by_age(subs, views)) == [
        (A, "18-24", "Mobile", 2, 16.67, 89.29), (A, "18-24", "TV", 2, 2.0, 10.71),
        (A, "25-34", "Laptop", 1, 0.75, 100.0), (B, "25-34", "Mobile", 2, 50.83, 55.96),
        (B, "25-34", "TV", 1, 40.0, 44.04)]


def test_reactivation_candidates(subs, views):
    # a viewers 0 (all-null minutes), 45, 100, 1020: median 72.5, inactive U2 watched 100.
    # b viewers 50, 2400, 3000: median 2400, inactive U3 watched 50.  U9 is not a subscriber.
    assert rows(engagement.reactivation_candidates(subs, views)) == [(A, "U2", 100, 72.5, date(2024, 6, 30))]


def test_plan_change_lag(subs, catalogue):
    assert rows(transitions.plan_change_lag(subs, catalogue)) == [
        (A, "downgrade", 1, 90, 90.0, 90.0, 0.0), (A, "unranked", 2, 61, 91.5, 91.5, 0.0),
        (A, "upgrade", 3, 29, 60.0, 124.67, 33.33), (B, "downgrade", 1, 182, 182.0, 182.0, 0.0),
        (B, "same", 1, 29, 29.0, 29.0, 100.0), (B, "upgrade", 1, 182, 182.0, 182.0, 0.0)]


def test_plan_change_lag_odd_rows(spark, catalogue):
    odd = fx.subscribers(spark, [
        (A, "U1", "18-24", "Tier 1", "2024-01-01", "Free", "Basic", "2024-01-11", None),
        (A, "U1", "18-24", "Tier 1", "2024-01-01", "Free", "Basic", "2024-02-01", None),  # later change, same user
        (A, "U2", "18-24", "Tier 1", "2024-03-01", "Free", "Basic", "2024-02-01", None),  # change before sign-up
        (A, "U3", "18-24", "Tier 1", None, "Free", "Basic", "2024-02-01", None),  # no sign-up date
        (A, "U4", "18-24", "Tier 1", "2024-01-01", "Free", "Basic", None, None),  # no change date
        (A, None, "18-24", "Tier 1", "2024-01-01", "Free", "Basic", "2024-01-05", None),  # no user
    ])
    assert rows(transitions.plan_change_lag(odd, catalogue)) == [(A, "upgrade", 1, 10, 10.0, 10.0, 100.0)]


def test_inactivity_by_change_direction(subs, catalogue):
    # a: U2 upgraded then went inactive, U5 (two rows) never changed; b: U3 moved Free to Free.
    assert rows(transitions.inactivity_by_change_direction(subs, catalogue)) == [
        (A, "downgrade", 1, 0, 0.0), (A, "none", 1, 1, 100.0), (A, "unranked", 2, 0, 0.0),
        (A, "upgrade", 3, 1, 33.33), (B, "downgrade", 1, 0, 0.0), (B, "none", 1, 0, 0.0),
        (B, "same", 1, 1, 100.0), (B, "upgrade", 1, 0, 0.0)]


def test_active_base_same_for_mask_and_long_periods(spark, subs):
    # Made-up long-tenure users so that the top bits of a 62-month mask are used.
    extra = fx.subscribers(spark, [
        (A, "U8", "18-24", "Tier 1", "2019-03-10", "Free", None, None, None),
        (A, "U9", "25-34", "Tier 2", "2019-01-01", "Basic", None, None, "2024-01-15"),
        (A, "U9", "25-34", "Tier 2", "2019-01-01", "Basic", None, None, "2020-06-01"),
    ])
    both = subs.unionByName(extra)

    def by_month(first, last):
        return {(r.platform, r.month_end): tuple(r)
                for r in audience.monthly_active_base(both, first, last).collect()}

    masked = by_month("2019-11", "2024-12")   # 62 months: the bitmask path
    exploded = by_month("2019-10", "2024-12")  # 63 months: one row per user and month
    assert len(masked) == 2 * 62 and len(exploded) == 2 * 63
    assert {k: v for k, v in exploded.items() if k in masked} == masked
    # U8 and U9 are active at the first month end; b has signed up nobody yet.
    assert masked[(A, date(2019, 11, 30))] == (A, date(2019, 11, 30), 2, 2, 100.0)
    assert masked[(B, date(2019, 11, 30))] == (B, date(2019, 11, 30), 0, 0, None)
    # U9's second row is inactive from June 2020, but its first stays active until January 2024.
    assert masked[(A, date(2020, 6, 30))][2] == 2
    assert masked[(A, date(2023, 12, 31))][2] == 3  # U6, U8, U9
    assert masked[(A, date(2024, 1, 31))][2] == 5  # U1, U2, U3, U6, U8


def test_free_to_paid_by_city_tier(spark, subs):
    # a: U1, U2, U3 signed up Free in Tier 1 and all moved to paid plans; b: U3 moved Free to Free.
    assert rows(revenue.free_to_paid_by_city_tier(subs)) == [(A, "Tier 1", 3, 3, 100.0), (B, "Tier 1", 1, 0, 0.0)]
    odd = fx.subscribers(spark, [
        (A, "U1", "18-24", "Tier 2", "2024-01-01", "Free", "VIP", "2024-02-01", None),
        (A, "U1", "18-24", "Tier 2", "2024-01-01", "Free", None, None, None),  # same user, no change
        (A, "U2", "18-24", "Tier 2", "2024-01-01", "free", "Basic", "2024-02-01", None),  # other spelling
        (A, "U3", "18-24", "Tier 2", "2024-01-01", "Free", "Legacy", "2024-02-01", None),  # not a paid plan
    ])
    assert rows(revenue.free_to_paid_by_city_tier(odd)) == [(A, "Tier 2", 2, 1, 50.0)]


def test_watch_time_by_tenure(subs, views):
    # Tenure to 2024-11-30 or inactivity: a U2 4 and U5 5 months (band 3), U7 7 (band 6),
    # U1 10, U3 10, U4 9, U6 11 (band 9; U4's only viewing row has null minutes but is a viewer);
    # b U3 2 (band 0), U1 10 and U2 9 (band 9), U4 21 (band 21).
    assert rows(engagement.watch_time_by_tenure(subs, views)) == [
        (A, 3, 2, 1, 0.83), (A, 6, 1, 0, None), (A, 9, 4, 3, 4.44),
        (B, 0, 1, 1, 0.83), (B, 9, 2, 2, 45.0), (B, 21, 1, 0, None)]


def test_downgrade_by_segment(subs, catalogue):
    # a: U4 downgraded among four 18-24 Tier 1 changers; U6's Legacy is unranked, U7's VIP is not in a's catalogue.
    assert rows(transitions.downgrade_by_segment(subs, catalogue)) == [
        (A, "18-24", "Tier 1", 4, 1, 25.0), (A, "25-34", "Tier 2", 1, 0, 0.0), (B, "25-34", "Tier 1", 3, 1, 33.33)]


def test_downgrade_by_segment_odd_rows(spark, catalogue):
    odd = fx.subscribers(spark, [
        (A, "U1", "18-24", "Tier 1", "2024-01-01", "Premium", "Basic", "2024-02-01", None),
        (A, "U1", "18-24", "Tier 1", "2024-01-01", "Premium", "Basic", "2024-02-01", None),  # repeated row
        (A, "U1", None, "Tier 1", "2024-01-01", "Premium", "Free", "2024-03-01", None),  # second segment
        (A, None, "18-24", "Tier 1", "2024-01-01", "Premium", "Basic", "2024-02-01", None),  # no user
        (A, None, "45+", "Tier 3", "2024-01-01", "Premium", "Basic", "2024-02-01", None),  # only unknown users
        (A, "U2", "18-24", "Tier 1", "2024-01-01", "Free", "Basic", "2024-02-01", None),
    ])
    assert rows(transitions.downgrade_by_segment(odd, catalogue)) == [
        (A, None, "Tier 1", 1, 1, 100.0), (A, "18-24", "Tier 1", 2, 1, 50.0)]


def test_inactivity_by_primary_device(subs, views):
    # a: U1 mostly on Mobile, U2 (inactive) Mobile, U4 TV with unknown minutes, U6 Laptop; U9 is no subscriber.
    assert rows(engagement.inactivity_by_primary_device(subs, views)) == [
        (A, "Laptop", 1, 0, 0.0), (A, "Mobile", 2, 1, 50.0), (A, "TV", 1, 0, 0.0),
        (B, "Mobile", 2, 1, 50.0), (B, "TV", 1, 0, 0.0)]


def test_inactivity_by_primary_device_odd_rows(spark):
    odd_subs = fx.subscribers(spark, [
        (A, "U1", "18-24", "Tier 1", "2024-01-01", "Free", None, None, None),
        (A, "U1", "18-24", "Tier 1", "2024-01-01", "Free", None, None, "2024-05-01"),  # one row inactive
        (A, "U2", "18-24", "Tier 1", "2024-01-01", "Free", None, None, None),
        (A, None, "18-24", "Tier 1", "2024-01-01", "Free", None, None, "2024-05-01"),  # no user
    ])
    odd_views = fx.viewing(spark, [
        (A, "U1", "TV", 60), (A, "U1", "Mobile", 60),  # tie: the smaller device name wins
        (A, "U1", None, 500),  # unknown device is not a candidate
        (A, None, "TV", 100),  # no user
        (A, "U2", "TV", None),
    ])
    assert rows(engagement.inactivity_by_primary_device(odd_subs, odd_views)) == [
        (A, "Mobile", 1, 1, 100.0), (A, "TV", 1, 0, 0.0)]


def test_watch_time_by_change_direction(subs, views, catalogue):
    # a: upgraders U1-U3 (U3 never watched), downgrader U4 with unknown minutes, U5's two unchanged rows,
    # U6 (Legacy) and U7 (VIP, not in a's catalogue) unranked; b: one user per direction.
    assert rows(transitions.watch_time_by_change_direction(subs, views, catalogue)) == [
        (A, "downgrade", 1, 1, 0.0), (A, "none", 1, 0, 0.0), (A, "unranked", 2, 1, 0.38),
        (A, "upgrade", 3, 2, 6.22), (B, "downgrade", 1, 1, 50.0), (B, "none", 1, 0, 0.0),
        (B, "same", 1, 1, 0.83), (B, "upgrade", 1, 1, 40.0)]


def test_cohort_retention(subs):
    got = rows(audience.cohort_retention(subs))
    # Cohorts from January, February and April on platform_a, January and February on platform_b.
    assert len(got) == 11 + 10 + 8 + 11 + 10
    # A user whose last active day is the month end no longer counts there.
    assert {(A, 1, 4, 3, 3, 100.0), (A, 1, 5, 3, 2, 66.67), (B, 2, 2, 2, 2, 100.0), (B, 2, 3, 2, 1, 50.0)} <= set(got)


def test_monthly_recurring_revenue(subs, catalogue):
    got = rows(revenue.monthly_recurring_revenue(subs, catalogue))
    assert len(got) == 22
    # A plan change on the month end is in force there; Legacy and VIP have no price on platform_a.
    assert {(A, date(2024, 1, 31), 4, 69), (A, date(2024, 2, 29), 5, 129 + 129 + 69),
            (A, date(2024, 6, 30), 7, 4 * 69), (B, date(2024, 1, 31), 2, 159 + 359)} <= set(got)


def test_merger_kpi_summary(subs, views, catalogue):
    assert sorted(rows(revenue.merger_kpi_summary(subs, views, catalogue))) == [
        ("combined", 11, 7, 1213, 110.25, 63.64), (A, 7, 4, 336, 19.42, 57.14), (B, 4, 3, 877, 90.83, 75.0)]


def test_plan_transition_matrix(subs, catalogue):
    assert sorted(rows(transitions.plan_transition_matrix(subs, catalogue))) == [
        (A, "Basic", "Legacy", "unranked", 1, 16.67), (A, "Free", "Basic", "upgrade", 2, 33.33),
        (A, "Free", "Premium", "upgrade", 1, 16.67), (A, "Premium", "Basic", "downgrade", 1, 16.67),
        (A, "VIP", "Free", "unranked", 1, 16.67), (B, "Free", "Free", "same", 1, 33.33),
        (B, "Premium", "VIP", "upgrade", 1, 33.33), (B, "VIP", "Premium", "downgrade", 1, 33.33)]


def test_signups_by_year_month(subs):
    got = rows(audience.signups_by_year_month(subs))
    assert [r for r in got if r[0] == A] == [
        (A, 2023, 12, 1, None, None), (A, 2024, 1, 3, 1, 200.0), (A, 2024, 2, 1, 3, -66.67),
        (A, 2024, 3, 0, 1, -100.0), (A, 2024, 4, 3, 0, None)]
    assert len([r for r in got if r[0] == B]) == 13


def test_rolling_signups_reach_into_the_year_before(subs):
    got = [r[1:] for r in rows(audience.rolling_signups_3m(subs)) if r[0] == A]
    assert got == [(1, 3, 4), (2, 1, 5), (3, 0, 4), (4, 3, 4), (5, 0, 3), (6, 0, 3), *[(m, 0, 0) for m in range(7, 13)]]


def test_revenue_at_risk(subs, catalogue):
    assert sorted(rows(revenue.revenue_at_risk(subs, catalogue))) == [
        (A, "Basic", 1, 138, 41.07), (A, "Free", 1, 0, 0.0), (A, "Premium", 0, 0, 0.0), (A, "VIP", 0, 0, 0.0),
        (B, "Free", 1, 0, 0.0), (B, "Premium", 0, 0, 0.0), (B, "VIP", 0, 0, 0.0)]


def test_record_rules(spark, catalogue):
    late = (A, "U2", None, None, "2024-05-01", "Basic", "Free", "2024-04-01", "2024-03-01")
    broken = fx.subscribers(spark, [(A, None, None, None, "2024-01-05", "Free", None, None, None),
                                    (A, "U1", None, None, None, "free", None, "2024-01-01", None), late, late])
    assert rows(quality.count_violations(quality.subscriber_violations(broken, catalogue))) == [
        (A, "change_before_signup", 2, 1), (A, "change_without_plan", 1, 1), (A, "inactive_before_signup", 2, 1),
        (A, "null_subscription_date", 1, 1), (A, "null_user_id", 1, 0), (A, "unknown_plan", 1, 1)]


def test_table_profile_compares_rows_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_ROWS", 100)
    table = spark.range(4000).select((F.col("id") % 2000).alias("a"), F.lit("x").alias("b")).coalesce(1)
    profile = quality.profile_table("t", table)
    assert sorted(tuple(r) for r in profile.collect()) == [("t", "a", 4000, 0, 2000, 2000), ("t", "b", 4000, 0, 1, 2000)]
    # Forty pieces, and none of them first gathered whole rows of the single split.
    assert "REPARTITION_BY_NUM" in profile._jdf.queryExecution().toString()
    assert pieces.in_pieces(table, "a", "b").rdd.getNumPartitions() == 40


def test_table_profile(spark):
    assert rows(quality.table_profile({"contents": fx.contents(spark)})) == [
        ("contents", "content_id", 7, 0, 3, 1), ("contents", "content_type", 7, 0, 3, 1),
        ("contents", "language", 7, 1, 3, 1), ("contents", "platform", 7, 0, 2, 1)]
    empty = rows(quality.table_profile({"contents": fx.contents(spark).limit(0)}))
    assert [r[2:] for r in empty] == [(0, 0, 0, 0)] * 4
