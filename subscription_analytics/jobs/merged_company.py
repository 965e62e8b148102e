"""Jobs that build the merged company's own tables from those of its platforms.

Each run writes to a new folder under ``storage.job_dir(spark, <job>, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscription_analytics.operators import billing, customers, titles
from subscription_analytics.operators import merged_ids as ids
from subscription_analytics.plans.catalogue import PlanCatalogue
from subscription_analytics.sources.tables import FURTHER_SCHEMAS, SCHEMAS, read_platform_databases, read_table
from subscription_analytics.storage import job_dir, new_run_dir


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table and the links set aside; return the customers."""
    target = new_run_dir(spark, "merged_customers", data_dir)
    subscribers, links = (read_table(spark, data_dir, name) for name in ("subscribers", "person_accounts"))
    catalogue = PlanCatalogue.validated(read_table(spark, data_dir, "plan_catalogue"))
    customers.links_set_aside(links, subscribers).write.parquet(f"{target}/links_set_aside")
    table = customers.merged_customers(customers.customer_accounts(subscribers, links, catalogue))
    return _saved(table, f"{target}/customers")


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incomplete charges and the billed months of every account; return the findings' totals.

    ``account_months`` is partitioned by finding: all its partitions but
    ``matched`` are the months to look into.
    """
    target = new_run_dir(spark, "billing_reconciliation", data_dir)
    charges = read_table(spark, data_dir, "charges")
    billing.incomplete_charges(charges).write.parquet(f"{target}/incomplete_charges")
    months = billing.account_months(read_table(spark, data_dir, "subscribers"), charges,
                                    PlanCatalogue.validated(read_table(spark, data_dir, "plan_catalogue")))
    months.write.partitionBy("finding").parquet(f"{target}/account_months")
    return billing.count_findings(spark.read.schema(months.schema).parquet(f"{target}/account_months"))


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen titles for every viewer of two titles or more.

    The title each viewer began last is held back, to measure how often it is
    among the ten.
    """
    target = new_run_dir(spark, "title_recommendations", data_dir)
    seen = _saved(titles.hold_back_latest(read_table(spark, data_dir, "title_views")), f"{target}/seen")
    return titles.recommend_titles(seen.where("NOT held_back"), read_table(spark, data_dir, "contents"))


def merged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables with the merged service's keys; return every account and title with its key.

    Keys are kept for later runs on the same folder, which add keys for new ids only.
    """
    target = new_run_dir(spark, "merged_ids", data_dir)
    tables = {name: read_table(spark, data_dir, name) for name in (SCHEMAS | FURTHER_SCHEMAS) if name != "plan_catalogue"}
    found = _saved(ids.ids_in_use(tables), f"{target}/ids_in_use")
    keys = ids.extend_keys(found, f"{job_dir(spark, 'merged_ids', data_dir)}/keys")
    # Written by itself so that Spark sees how small it is and broadcasts it.
    rehashed = _saved(keys.where("attempt > 0"), f"{target}/rehashed")
    for name, table in tables.items():
        ids.with_new_ids(table, rehashed).write.parquet(f"{target}/{name}.parquet")
    return _saved(found.join(keys, [*ids.ID]).select(*ids.ID, "new_id", "table_rows"), f"{target}/ids")


def stack_platform_databases(spark: SparkSession, databases: dict[str, str], target: str) -> dict[str, DataFrame]:
    """Stack the tables of the platforms' databases, write each to ``target`` and return them by name."""
    return {name: _saved(table, f"{target}/{name}.parquet").select(*SCHEMAS[name].fieldNames())
            for name, table in read_platform_databases(spark, databases).items()}


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
