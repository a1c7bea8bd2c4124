"""The daily layered job: bronze, then silver and gold only when completeness holds.

Layout under the root path (every table is a versioned Parquet table)::

    {root}/bronze-layer/raw-data/    JSON lines by dataset and day
    {root}/bronze-layer/log-data/    load log
    {root}/silver-layer/             keyed table
    {root}/gold-layer/               summary
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.operators.dedup import latest_per_key
from layerflow.plans import bronze
from layerflow.plans.datasets import with_landed
from layerflow.plans.gold import publish_summary
from layerflow.plans.silver import curate_into_table
from layerflow.schemas import GOLD_SCHEMA
from layerflow.session import new_work_dir
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_store import PLACE, as_writes, read_files, write_files
from layerflow.sources.tables import VersionedTable


def latest_runs(list_pages: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per dataset, its latest listed bronze run (by start time, then run_id)."""
    listed = list_pages.select("run_id", "endpoint", "context").distinct()
    ranked = listed.join(job_runs.select("run_id", "started_at"), "run_id", "left")
    return latest_per_key(ranked, ["endpoint", "context"], ["started_at", "run_id"]).select("run_id")


def run_bronze(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Land objects, store each dataset's latest log, and enforce completeness on those runs.

    Returns the partitions written, as read back from the raw zone.
    """
    pages, fetches, runs = (read_input(spark, source_dir, n) for n in ("list_pages", "detail_fetches", "job_runs"))
    raw = read_input(spark, source_dir, "raw_lines")
    touched = bronze.landed_objects(fetches, runs).select(*PLACE).distinct()
    write_files(with_landed(raw, fetches, runs).join(touched, PLACE, "left_semi"), f"{root}/bronze-layer/raw-data")
    latest = latest_runs(pages, runs)
    pages_latest = pages.join(latest, "run_id", "left_semi")
    log = bronze.load_log(pages_latest, fetches, runs)
    log_table = VersionedTable(spark, f"{root}/bronze-layer/log-data")
    if log_table.exists():
        log_table.write(log, schema_mode="replace")
    else:
        log_table.create(log)
    bronze.enforce_completeness(bronze.completeness(pages_latest, log_table.read()))
    return as_writes(read_files(spark, f"{root}/bronze-layer/raw-data"))


def run_recorded(spark: SparkSession, source_dir: str, root: str, retention_hours: float = 168) -> VersionedTable:
    """Bronze, silver, gold in order over recorded traffic; a failed stage stops the chain.

    ``fetch_job.run_daily`` does the same with requests of its own.  Returns the gold table.
    """
    fresh = run_bronze(spark, source_dir, root)
    raw = read_input(spark, source_dir, "raw_lines").unionByName(fresh)
    silver = VersionedTable(spark, f"{root}/silver-layer")
    if not silver.exists():
        silver.create(read_input(spark, source_dir, "directory_state"))
    curate_into_table(spark, raw, silver, retention_hours)
    gold = VersionedTable(spark, f"{root}/gold-layer")
    publish_summary(silver.read(), gold, retention_hours)
    return gold


def daily_layered_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job in a fresh root folder; the gold summary, or no rows when bronze fails."""
    root = new_work_dir(spark, "daily")
    try:
        gold = run_recorded(spark, source_dir, root)
    except bronze.CompletenessError:
        return spark.createDataFrame([], GOLD_SCHEMA)
    return gold.read().select(*GOLD_SCHEMA.fieldNames())
