"""Each job against the reference SQL kept beside its code, run by DuckDB on the same tables.

Results are compared as multisets of rows (order is covered by the golden
tests), doubles to six places, and the column names must match.
"""

import math
from collections import Counter

import duckdb
import pytest

from subscription_analytics.jobs import landing, lifetimes, merged_company, reports, streams
from subscription_analytics.operators import (
    accounts,
    audience,
    billing,
    bundles,
    content,
    customers,
    engagement,
    history,
    quality,
    reach,
    revenue,
    rhythm,
    state,
    titles,
    transitions,
    viewers,
)
from subscription_analytics.sources import loaders
from subscription_analytics.sources.tables import FURTHER_SCHEMAS, SCHEMAS
from subscription_analytics.streaming import aggregates, silence

CASES = [
    (reports.total_users, audience.TOTAL_USERS_SQL),
    (reports.monthly_user_growth, audience.MONTHLY_USER_GROWTH_SQL),
    (reports.content_library, content.CONTENT_LIBRARY_SQL),
    (reports.user_demographics, audience.USER_DEMOGRAPHICS_SQL),
    (reports.activity_rates, engagement.ACTIVITY_RATES_SQL),
    (reports.watch_time, engagement.WATCH_TIME_SQL),
    (reports.inactivity_watch_time, engagement.INACTIVITY_WATCH_TIME_SQL),
    (reports.downgrade_trends, transitions.DOWNGRADE_TRENDS_SQL),
    (reports.upgrade_patterns, transitions.UPGRADE_PATTERNS_SQL),
    (reports.paid_user_distribution, revenue.PAID_USER_DISTRIBUTION_SQL),
    (reports.total_revenue, revenue.TOTAL_REVENUE_SQL),
    (reports.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (reports.tenure_revenue, revenue.TENURE_REVENUE_SQL),
    (reports.revenue_per_user, revenue.REVENUE_PER_USER_SQL),
    (reports.inactivity_by_plan, engagement.INACTIVITY_BY_PLAN_SQL),
    (reports.inactivity_by_age, engagement.INACTIVITY_BY_AGE_SQL),
    (reports.inactivity_by_city_tier, engagement.INACTIVITY_BY_CITY_TIER_SQL),
    (reports.device_share_by_age, engagement.DEVICE_SHARE_BY_AGE_SQL),
    (reports.reactivation_candidates, engagement.REACTIVATION_CANDIDATES_SQL),
    (reports.plan_change_lag, transitions.PLAN_CHANGE_LAG_SQL),
    (reports.inactivity_by_change_direction, transitions.INACTIVITY_BY_CHANGE_DIRECTION_SQL),
    (reports.watch_time_by_change_direction, transitions.WATCH_TIME_BY_CHANGE_DIRECTION_SQL),
    (reports.downgrade_by_segment, transitions.DOWNGRADE_BY_SEGMENT_SQL),
    (reports.free_to_paid_by_city_tier, revenue.FREE_TO_PAID_BY_CITY_TIER_SQL),
    (reports.watch_time_by_tenure, engagement.WATCH_TIME_BY_TENURE_SQL),
    (reports.engagement_gap, engagement.ENGAGEMENT_GAP_SQL),
    (reports.monetization_summary, revenue.MONETIZATION_SUMMARY_SQL),
    (reports.device_watch_totals, engagement.DEVICE_WATCH_TOTALS_SQL),
    (reports.signups_by_year_month, audience.SIGNUPS_BY_YEAR_MONTH_SQL),
    (reports.rolling_signups_3m, audience.ROLLING_SIGNUPS_3M_SQL),
    (reports.cumulative_user_base, audience.CUMULATIVE_USER_BASE_SQL),
    (reports.monthly_active_base, audience.MONTHLY_ACTIVE_BASE_SQL),
    (reports.monthly_inactivations, audience.MONTHLY_INACTIVATIONS_SQL),
    (reports.cohort_retention, audience.COHORT_RETENTION_SQL),
    (reports.tenure_to_inactivity, audience.TENURE_TO_INACTIVITY_SQL),
    (reports.age_group_share, audience.AGE_GROUP_SHARE_SQL),
    (reports.city_tier_share, audience.CITY_TIER_SHARE_SQL),
    (reports.plan_mix, audience.PLAN_MIX_SQL),
    (reports.load_lag_report, quality.LOAD_LAG_REPORT_SQL),
    (reports.table_profile, quality.TABLE_PROFILE_SQL),
    (reports.plan_change_classification, transitions.PLAN_CHANGE_CLASSIFICATION_SQL),
    (reports.plan_transition_matrix, transitions.PLAN_TRANSITION_MATRIX_SQL),
    (reports.downgrade_paths, transitions.DOWNGRADE_PATHS_SQL),
    (reports.monthly_plan_changes, transitions.MONTHLY_PLAN_CHANGES_SQL),
    (reports.upgrade_revenue_uplift, transitions.UPGRADE_REVENUE_UPLIFT_SQL),
    (reports.paid_conversion_by_signup_month, transitions.PAID_CONVERSION_BY_SIGNUP_MONTH_SQL),
    (reports.monthly_recurring_revenue, revenue.MONTHLY_RECURRING_REVENUE_SQL),
    (reports.revenue_at_risk, revenue.REVENUE_AT_RISK_SQL),
    (reports.plan_revenue_rank, revenue.PLAN_REVENUE_RANK_SQL),
    (reports.revenue_by_segment, revenue.REVENUE_BY_SEGMENT_SQL),
    (reports.merger_kpi_summary, revenue.MERGER_KPI_SUMMARY_SQL),
    (reports.user_watch_totals, viewers.USER_WATCH_TOTALS_SQL),
    (reports.top_watchers, viewers.TOP_WATCHERS_SQL),
    (reports.primary_device, viewers.PRIMARY_DEVICE_SQL),
    (reports.inactivity_by_primary_device, engagement.INACTIVITY_BY_PRIMARY_DEVICE_SQL),
    (reports.multi_device_users, viewers.MULTI_DEVICE_USERS_SQL),
    (reports.watch_time_by_plan, engagement.WATCH_TIME_BY_PLAN_SQL),
    (reports.watch_time_deciles, viewers.WATCH_TIME_DECILES_SQL),
    (reports.heavy_user_share, viewers.HEAVY_USER_SHARE_SQL),
    (reports.non_viewers, engagement.NON_VIEWERS_SQL),
    (reports.orphan_viewing, engagement.ORPHAN_VIEWING_SQL),
    (reports.catalogue_conflicts, content.CATALOGUE_CONFLICTS_SQL),
    (reports.content_library_pivot, content.CONTENT_LIBRARY_PIVOT_SQL),
    (reports.content_demand, titles.CONTENT_DEMAND_SQL),
    (reports.daily_active_viewers, titles.DAILY_ACTIVE_VIEWERS_SQL),
    (reports.viewing_before_inactivity, titles.VIEWING_BEFORE_INACTIVITY_SQL),
    (reports.viewing_streaks, rhythm.VIEWING_STREAKS_SQL),
    (reports.unusual_viewing_days, rhythm.UNUSUAL_VIEWING_DAYS_SQL),
    (reports.overlap_profile, customers.OVERLAP_PROFILE_SQL),
    (reports.audience_overlap, customers.AUDIENCE_OVERLAP_SQL),
    (reports.merged_price_list, customers.MERGED_PRICE_LIST_SQL),
    (merged_company.merged_customers, customers.MERGED_CUSTOMERS_SQL),
    (merged_company.billing_reconciliation, billing.BILLING_RECONCILIATION_SQL),
    (landing.load_subscribers, loaders.LOAD_SUBSCRIBERS_SQL),
    (landing.load_content_consumption, loaders.LOAD_CONTENT_CONSUMPTION_SQL),
    (landing.load_contents, loaders.LOAD_CONTENTS_SQL),
    (landing.load_plan_catalogue, loaders.LOAD_PLAN_CATALOGUE_SQL),
    (landing.subscriber_validation, quality.SUBSCRIBER_VALIDATION_SQL),
    (landing.subscriber_current_state, state.SUBSCRIBER_CURRENT_STATE_SQL),
    (streams.subscriber_stream_upsert, state.SUBSCRIBER_CURRENT_STATE_SQL),
    (streams.viewing_stream_ingest, loaders.LOAD_CONTENT_CONSUMPTION_SQL),
    (streams.stream_signup_counts, aggregates.STREAM_SIGNUP_COUNTS_SQL),
    (streams.stream_device_minutes, aggregates.STREAM_DEVICE_MINUTES_SQL),
    (streams.stream_distinct_viewers, aggregates.STREAM_DISTINCT_VIEWERS_SQL),
    (lifetimes.clean_subscribers, accounts.CLEAN_SUBSCRIBERS_SQL),
    (lifetimes.plan_survival, accounts.PLAN_SURVIVAL_SQL),
    (lifetimes.upgrade_effect, accounts.UPGRADE_EFFECT_SQL),
    (lifetimes.subscriber_value, accounts.SUBSCRIBER_VALUE_SQL),
    (lifetimes.platform_gap, accounts.PLATFORM_GAP_SQL),
    (lifetimes.audience_reach, reach.AUDIENCE_REACH_SQL),
    (lifetimes.subscriber_history, history.SUBSCRIBER_HISTORY_SQL),
    (lifetimes.charges_as_known, history.CHARGES_AS_KNOWN_SQL),
    (lifetimes.title_bundles, bundles.TITLE_BUNDLES_SQL),
    (lifetimes.silent_viewer_alerts, silence.SILENT_VIEWER_ALERTS_SQL),
]

# The twelve original comparisons also run on the smallest regular tables.
CORE = {"total_users", "monthly_user_growth", "content_library", "user_demographics", "activity_rates",
        "watch_time", "inactivity_watch_time", "downgrade_trends", "upgrade_patterns",
        "paid_user_distribution", "total_revenue", "monthly_revenue"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SCHEMAS | FURTHER_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _params():
    out = []
    for job, sql in CASES:
        out.append(pytest.param("odd", job, sql, id=f"odd-{job.__name__}"))
        if job.__name__ in CORE:
            out.append(pytest.param("sf0.001", job, sql, id=f"sf0.001-{job.__name__}"))
    return out


@pytest.mark.parametrize("dataset,job,sql", _params())
def test_matches_reference_sql(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    df = job(spark, data_dir)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    res = _duck(data_dir).execute(sql)
    assert df.columns == [c[0] for c in res.description]
    want = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    assert got == want
