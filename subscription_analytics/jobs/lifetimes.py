"""Jobs on accounts over their lifetime: clean records, versions, survival, value, reach and bundles.

Tables that a job writes lie in a folder of their own for each run, under
``storage.job_dir(spark, <job>, data_dir)``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subscription_analytics.operators import accounts, bundles, history, reach
from subscription_analytics.operators.state import read_state, upsert_current_state
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import read_table
from subscription_analytics.storage import job_dir, new_run_dir
from subscription_analytics.streaming.silence import read_alerts, start_silence_alerts

FIRST_MONTH, LAST_MONTH, PERIOD_END = date(2024, 1, 1), date(2024, 11, 1), date(2024, 11, 30)
#: Sign-ups until then have been seen for 180 days at the end of the period.
LAST_OBSERVED_SIGNUP = date(2024, 6, 3)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.clean_subscribers(read_table(spark, data_dir, "subscribers"))


def _catalogue(spark: SparkSession, data_dir: str) -> PlanCatalogue:
    return PlanCatalogue.validated(read_table(spark, data_dir, "plan_catalogue"))


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one clean record per account and return the table."""
    table = _clean(spark, data_dir)
    target = new_run_dir(spark, "clean_subscribers", data_dir)
    table.write.parquet(target)
    return spark.read.schema(table.schema).parquet(target)


def plan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long accounts stay on each sign-up plan, those still active counted for the time seen."""
    return accounts.plan_survival(_clean(spark, data_dir), PERIOD_END)


def upgrade_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether accounts that upgrade within 90 days are lost less by day 180 than similar ones that don't."""
    return accounts.upgrade_effect(_clean(spark, data_dir), _catalogue(spark, data_dir), LAST_OBSERVED_SIGNUP)


def subscriber_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accounts of each plan are charged month by month after sign-up."""
    return accounts.subscriber_value(_clean(spark, data_dir), read_table(spark, data_dir, "charges"), FIRST_MONTH, LAST_MONTH)


def platform_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the two platforms' differences comes from their audiences."""
    return accounts.platform_gap(_clean(spark, data_dir), read_table(spark, data_dir, "content_consumption"),
                                 "platform_a", "platform_b")


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the viewing days of every viewer and count the viewers of each segment over every run of months."""
    target = new_run_dir(spark, "audience_reach", data_dir)
    reach.add_days(read_table(spark, data_dir, "title_views"), target)
    return reach.audience_reach(reach.read_summaries(spark, target), _clean(spark, data_dir), FIRST_MONTH, 11)


def extend_history(updates: DataFrame, target: str) -> DataFrame:
    """Add subscriber records, old or new, to the history at ``target`` and return all versions."""
    upsert_current_state(updates, target, keep=history.one_per_load)
    return history.account_versions(read_state(updates.sparkSession, target))


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every account's records and return its versions with the time each held."""
    return extend_history(read_table(spark, data_dir, "subscribers"), new_run_dir(spark, "subscriber_history", data_dir))


def charges_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charge with what was due by the record known on its day and by today's."""
    return history.charges_as_known(read_table(spark, data_dir, "charges"), history.account_versions(
        read_table(spark, data_dir, "subscribers")), _catalogue(spark, data_dir))


def title_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and triples of titles with ten common viewers or more."""
    return bundles.title_bundles(read_table(spark, data_dir, "title_views"), read_table(spark, data_dir, "contents"), 10)


def silent_viewer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewing by title and return the alerts for viewers silent for 30 days."""
    root = job_dir(spark, "silent_viewer_alerts", data_dir)
    start_silence_alerts(spark, data_dir, f"{root}/viewing", f"{root}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{root}/viewing")
