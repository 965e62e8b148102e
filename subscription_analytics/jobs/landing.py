"""Jobs that write tables: landing, validation, current state and the merger report.

Outputs go under ``storage.job_dir(spark, <job>, data_dir)``; rerunning a job
on the same input replaces its earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subscription_analytics.operators import (
    audience,
    content,
    engagement,
    quality,
    revenue,
    transitions,
)
from subscription_analytics.operators.state import read_state, upsert_current_state
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources import loaders
from subscription_analytics.sources.tables import read_table
from subscription_analytics.storage import job_dir


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw subscribers as a curated table; rows without user id or platform are quarantined."""
    return loaders.load_table(spark, data_dir, "subscribers", job_dir(spark, "load_subscribers", data_dir))


def load_content_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw viewing as a curated table; rows without user id or platform are quarantined."""
    return loaders.load_table(spark, data_dir, "content_consumption",
                              job_dir(spark, "load_content_consumption", data_dir))


def load_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw catalogue as a curated table; rows without title key or platform are quarantined."""
    return loaders.load_table(spark, data_dir, "contents", job_dir(spark, "load_contents", data_dir))


def load_plan_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the plan catalogue lookup table."""
    return loaders.load_plan_catalogue(spark, data_dir, job_dir(spark, "load_plan_catalogue", data_dir))


def subscriber_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows breaking record rules to a quarantine table; return counts per platform and rule."""
    subs = read_table(spark, data_dir, "subscribers")
    catalogue = PlanCatalogue.validated(read_table(spark, data_dir, "plan_catalogue"))
    target = job_dir(spark, "subscriber_validation", data_dir)
    (quality.subscriber_violations(subs, catalogue).write.mode("overwrite")
     .partitionBy("rule").parquet(f"{target}/quarantine"))
    return quality.count_violations(spark.read.parquet(f"{target}/quarantine"))


def subscriber_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all subscriber records into the current-state table and return it."""
    target = f"{job_dir(spark, 'subscriber_current_state', data_dir)}/state"
    upsert_current_state(read_table(spark, data_dir, "subscribers"), target)
    return read_state(spark, target)


# The twelve platform comparisons of the merger report, by output table name.
REPORT_ANALYSES = (
    "total_users", "monthly_user_growth", "content_library", "user_demographics", "activity_rates",
    "watch_time", "inactivity_watch_time", "downgrade_trends", "upgrade_patterns",
    "paid_user_distribution", "total_revenue", "monthly_revenue",
)


def side_by_side(spark: SparkSession, run: Callable, items: Iterable, jobs: int = 4) -> list:
    """``run`` for each item, several at a time, so that one job's last tasks leave no executor idle."""
    with ThreadPoolExecutor(jobs) as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), items))


def merger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four tables, run the twelve comparisons on all landed rows, write each result.

    Rows that the landing sets aside for want of a key still count in revenue
    and activity rates, so the comparisons read them too.

    Returns one row per written output table: its name, location and rows.
    """
    root = job_dir(spark, "merger_report", data_dir)
    subs, views, titles = side_by_side(
        spark, lambda name: loaders.load_all_rows(spark, data_dir, name, f"{root}/landed/{name}"),
        ("subscribers", "content_consumption", "contents"))
    catalogue = PlanCatalogue.validated(
        loaders.load_plan_catalogue(spark, data_dir, f"{root}/landed/plan_catalogue"))
    results = {
        "total_users": audience.total_users(subs),
        "monthly_user_growth": audience.monthly_user_growth(subs),
        "content_library": content.content_library(titles),
        "user_demographics": audience.user_demographics(subs),
        "activity_rates": engagement.activity_rates(subs),
        "watch_time": engagement.watch_time(subs, views),
        "inactivity_watch_time": engagement.inactivity_watch_time(subs, views),
        "downgrade_trends": transitions.downgrade_trends(subs, catalogue),
        "upgrade_patterns": transitions.upgrade_patterns(subs, catalogue),
        "paid_user_distribution": revenue.paid_user_distribution(subs),
        "total_revenue": revenue.total_revenue(subs, catalogue),
        "monthly_revenue": revenue.monthly_revenue(subs, catalogue),
    }

    def write(name: str) -> tuple[str, str, int]:
        path = f"{root}/{name}"
        results[name].write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    schema = T.StructType([T.StructField("analysis", T.StringType()), T.StructField("path", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(side_by_side(spark, write, REPORT_ANALYSES), schema)
