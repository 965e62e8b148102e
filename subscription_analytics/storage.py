"""Where the jobs in this library write their tables.

Written tables (curated copies, quarantines, current state, stream progress)
go under one shared root so that every executor can read them back:

1. the session setting ``spark.subscription_analytics.work_dir`` when given, else
2. ``<spark.checkpoint.dir>/subscription_analytics`` -- the shared folder the
   cluster names for checkpoints, else
3. ``<spark.sql.warehouse.dir>/subscription_analytics``.

Each job's folder is derived from the input it reads, so rerunning a job on
the same input replaces its previous output instead of adding to it. Jobs that
use ``new_run_dir`` keep the output of each run.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.subscription_analytics.work_dir"


def work_root(spark: SparkSession) -> str:
    """Shared root folder for the tables this library writes."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return f"{checkpoint.rstrip('/')}/subscription_analytics"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/subscription_analytics"


def dataset_tag(data_dir: str) -> str:
    """Short stable folder name for an input folder: its last segment plus a hash."""
    clean = data_dir.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    return f"{last}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of ``job`` run on the input under ``data_dir``."""
    return f"{work_root(spark)}/{job}/{dataset_tag(data_dir)}"


def new_run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder of its own for one run of ``job``, so that earlier results stay as they are."""
    return f"{job_dir(spark, job, data_dir)}/run-{uuid.uuid4().hex}"
