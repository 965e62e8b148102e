"""Report jobs over the raw tables of a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subscription_analytics.operators import (
    audience,
    content,
    customers,
    engagement,
    models,
    quality,
    revenue,
    rhythm,
    titles,
    transitions,
    viewers,
)
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import read_table, read_tables

#: Streaks are current if they last until then.
LAST_VIEWING_DAY = date(2024, 11, 30)


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_consumption")


def _catalogue(spark: SparkSession, data_dir: str) -> PlanCatalogue:
    return PlanCatalogue.validated(read_table(spark, data_dir, "plan_catalogue"))


# Audience
def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.total_users(_subs(spark, data_dir))


def monthly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.monthly_user_growth(_subs(spark, data_dir))


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_demographics(_subs(spark, data_dir))


def signups_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.signups_by_year_month(_subs(spark, data_dir))


def rolling_signups_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.rolling_signups_3m(_subs(spark, data_dir))


def cumulative_user_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.cumulative_user_base(_subs(spark, data_dir))


def monthly_active_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.monthly_active_base(_subs(spark, data_dir))


def monthly_inactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.monthly_inactivations(_subs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.cohort_retention(_subs(spark, data_dir))


def tenure_to_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.tenure_to_inactivity(_subs(spark, data_dir))


def age_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.age_group_share(_subs(spark, data_dir))


def city_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.city_tier_share(_subs(spark, data_dir))


def plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.plan_mix(_subs(spark, data_dir))


def signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.signup_forecast(_subs(spark, data_dir))


# Catalogue
def content_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.content_library(read_table(spark, data_dir, "contents"))


def content_library_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.content_library_pivot(read_table(spark, data_dir, "contents"))


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.catalogue_conflicts(read_table(spark, data_dir, "contents"))


# Activity and viewing
def activity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activity_rates(_subs(spark, data_dir))


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.watch_time(_subs(spark, data_dir), _views(spark, data_dir))


def inactivity_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.inactivity_watch_time(_subs(spark, data_dir), _views(spark, data_dir))


def engagement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.engagement_gap(_subs(spark, data_dir), _views(spark, data_dir))


def device_watch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.device_watch_totals(_subs(spark, data_dir), _views(spark, data_dir))


def watch_time_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.watch_time_by_plan(_subs(spark, data_dir), _views(spark, data_dir))


def inactivity_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.inactivity_by_plan(_subs(spark, data_dir))


def inactivity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.inactivity_by_age(_subs(spark, data_dir))


def inactivity_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.inactivity_by_city_tier(_subs(spark, data_dir))


def device_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.device_share_by_age(_subs(spark, data_dir), _views(spark, data_dir))


def watch_time_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.watch_time_by_tenure(_subs(spark, data_dir), _views(spark, data_dir))


def reactivation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.reactivation_candidates(_subs(spark, data_dir), _views(spark, data_dir))


def non_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.non_viewers(_subs(spark, data_dir), _views(spark, data_dir))


def orphan_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.orphan_viewing(_subs(spark, data_dir), _views(spark, data_dir))


def user_watch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.user_watch_totals(_views(spark, data_dir))


def top_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.top_watchers(_views(spark, data_dir))


def primary_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.primary_device(_views(spark, data_dir))


def inactivity_by_primary_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.inactivity_by_primary_device(_subs(spark, data_dir), _views(spark, data_dir))


def multi_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.multi_device_users(_views(spark, data_dir))


def heavy_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.heavy_user_share(_views(spark, data_dir))


def watch_time_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.watch_time_deciles(_views(spark, data_dir))


def approx_viewer_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewers.approx_viewer_minutes_quantiles(_views(spark, data_dir))


def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.approx_total_users(_subs(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.user_segments(_subs(spark, data_dir), _views(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_model(_subs(spark, data_dir), _views(spark, data_dir))


# Plan changes
def downgrade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.downgrade_trends(_subs(spark, data_dir), _catalogue(spark, data_dir))


def downgrade_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.downgrade_by_segment(_subs(spark, data_dir), _catalogue(spark, data_dir))


def upgrade_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.upgrade_patterns(_subs(spark, data_dir), _catalogue(spark, data_dir))


def downgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.downgrade_paths(_subs(spark, data_dir), _catalogue(spark, data_dir))


def plan_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.plan_change_classification(_subs(spark, data_dir), _catalogue(spark, data_dir))


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.plan_transition_matrix(_subs(spark, data_dir), _catalogue(spark, data_dir))


def monthly_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.monthly_plan_changes(_subs(spark, data_dir), _catalogue(spark, data_dir))


def paid_conversion_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.paid_conversion_by_signup_month(_subs(spark, data_dir), _catalogue(spark, data_dir))


def plan_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.plan_change_lag(_subs(spark, data_dir), _catalogue(spark, data_dir))


def inactivity_by_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.inactivity_by_change_direction(_subs(spark, data_dir), _catalogue(spark, data_dir))


def watch_time_by_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.watch_time_by_change_direction(_subs(spark, data_dir), _views(spark, data_dir),
                                                      _catalogue(spark, data_dir))


def upgrade_revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.upgrade_revenue_uplift(_subs(spark, data_dir), _catalogue(spark, data_dir))


def plan_stationary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions.plan_stationary_share(_subs(spark, data_dir), _catalogue(spark, data_dir))


# Monetisation and revenue
def paid_user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.paid_user_distribution(_subs(spark, data_dir))


def monetization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monetization_summary(_subs(spark, data_dir))


def free_to_paid_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.free_to_paid_by_city_tier(_subs(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.total_revenue(_subs(spark, data_dir), _catalogue(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(_subs(spark, data_dir), _catalogue(spark, data_dir))


def tenure_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.tenure_revenue(_subs(spark, data_dir), _catalogue(spark, data_dir))


def revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_per_user(_subs(spark, data_dir), _catalogue(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_segment(_subs(spark, data_dir), _catalogue(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_at_risk(_subs(spark, data_dir), _catalogue(spark, data_dir))


def plan_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.plan_revenue_rank(_subs(spark, data_dir), _catalogue(spark, data_dir))


def monthly_recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_recurring_revenue(_subs(spark, data_dir), _catalogue(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.sampled_revenue_estimate(_subs(spark, data_dir), _catalogue(spark, data_dir))


def merger_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.merger_kpi_summary(_subs(spark, data_dir), _views(spark, data_dir),
                                      _catalogue(spark, data_dir))


# Data quality
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return quality.table_profile({"subscribers": t.subscribers,
                                  "content_consumption": t.content_consumption,
                                  "contents": t.contents, "plan_catalogue": t.plan_catalogue})


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_lag_report(_subs(spark, data_dir))


# Viewing by title
def _title_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_views")


def content_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.content_demand(_title_views(spark, data_dir), read_table(spark, data_dir, "contents"))


def daily_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.daily_active_viewers(_title_views(spark, data_dir))


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rhythm.viewing_streaks(_title_views(spark, data_dir), LAST_VIEWING_DAY)


def unusual_viewing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rhythm.unusual_viewing_days(_title_views(spark, data_dir))


def viewing_before_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.viewing_before_inactivity(_subs(spark, data_dir), _title_views(spark, data_dir))


# Customers across platforms
def overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.overlap_profile(_subs(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.audience_overlap(customers.customer_accounts(
        _subs(spark, data_dir), read_table(spark, data_dir, "person_accounts"), _catalogue(spark, data_dir)))


def merged_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue = _catalogue(spark, data_dir)
    return customers.merged_price_list(customers.customer_accounts(
        _subs(spark, data_dir), read_table(spark, data_dir, "person_accounts"), catalogue), catalogue)
