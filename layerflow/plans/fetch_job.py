"""The daily job on a live service: request, land, log, and build the tables from what was landed.

Layout under the root path::

    {root}/raw-data/        record files as JSON Lines by dataset and day, and their index
    {root}/landing/         whether each fetched object is in the raw zone, per run
    {root}/log-data/        load logs, one folder per dataset
    {root}/silver-layer/    keyed table
    {root}/gold-layer/      summary
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.clock import partition_parts
from layerflow.plans.bronze import LOADED, NOT_LOADED, CompletenessError
from layerflow.plans.gold import publish_summary
from layerflow.plans.raw_reports import landing_status
from layerflow.plans.silver import curate_into_table
from layerflow.session import new_work_dir
from layerflow.sources import rest
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_store import as_writes, read_files
from layerflow.sources.tables import VersionedTable

DATASET = rest.DATASET
LOG_SCHEMA = "id string, page long, requests long, load_status string, endpoint string, context string"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored load logs of all datasets."""
    return (spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log-data")
                 .select(*DATASET, "id", "page", "requests", "load_status"))


def fetch_and_land(datasets: DataFrame, root: str, cores: int = 8, pages: DataFrame | None = None,
                   details: DataFrame | None = None, started_at: datetime | None = None, **client) -> None:
    """List the datasets, fetch every listed id, land the objects and store each dataset's load log.

    ``cores`` bounds the requests in flight.  ``pages`` and ``details`` are recorded answers to replay instead
    of sending requests.  Raises, after everything is stored, when a listing is incomplete or an id not loaded.
    """
    spark = datasets.sparkSession
    if cores < 1:
        raise ValueError("cores must be a positive integer")
    listing = rest.fetch_pages(datasets, replay=pages, concurrency=cores, **client)
    listed = rest.listing_elements(listing).filter(F.col("reason").isNull())
    answers = rest.fetch_details(listed, replay=details, concurrency=cores, **client)

    day = partition_parts(F.lit(started_at or datetime.now(timezone.utc)))
    sent = (answers.withColumn("id", rest.loaded_body_id(F.col("status_code"), F.col("body"))).filter(F.col("id").isNotNull())
                   .select(*DATASET, F.xxhash64(*DATASET).alias("run_id"), "id", "page", "requested_at",
                           F.xxhash64("requested_id").alias("fetch_id"), F.col("body").alias("value"), *day))
    landing_status(sent, f"{root}/raw-data").write.mode("append").parquet(f"{root}/landing")

    loaded = sent.select(*DATASET, "id").distinct().withColumn("_loaded", F.lit(True))
    log = (answers.select(*DATASET, F.col("requested_id").alias("id"), "page", "requests").join(loaded, [*DATASET, "id"], "left")
                  .withColumn("load_status", F.when(F.col("_loaded"), LOADED).otherwise(NOT_LOADED)).drop("_loaded"))
    (log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DATASET)
        .parquet(f"{root}/log-data"))

    incomplete = rest.listing_status(listing).filter(~F.col("complete")).count()
    missing = log.filter(F.col("load_status") != LOADED).count()
    if incomplete or missing:
        raise CompletenessError(f"{incomplete} listings are incomplete and {missing} ids are not loaded")


def run_daily(datasets: DataFrame, root: str, cores: int = 8, retention_hours: float = 168, **bronze) -> DataFrame:
    """Bronze, silver and gold for live datasets; a failed stage stops the chain.  Returns the summary."""
    spark = datasets.sparkSession
    fetch_and_land(datasets, root, cores, **bronze)
    silver, gold = VersionedTable(spark, f"{root}/silver-layer"), VersionedTable(spark, f"{root}/gold-layer")
    curate_into_table(spark, as_writes(read_files(spark, f"{root}/raw-data")), silver, retention_hours)
    publish_summary(silver.read(), gold, retention_hours)
    return gold.read()


def replayed_load_log(spark: SparkSession, source_dir: str, cores: int = 8) -> DataFrame:
    """Fetch all datasets from a service that replays recorded traffic; the load logs as stored."""
    pages, details = read_input(spark, source_dir, "list_pages"), read_input(spark, source_dir, "detail_fetches")
    root = new_work_dir(spark, "fetch-job")
    try:
        fetch_and_land(pages.select(*DATASET).distinct(), root, cores,
                       pages=rest.recorded_answers(pages, "page", ["requested_at", "request_id"]),
                       details=rest.recorded_answers(details, "requested_id", ["requested_at", "fetch_id"]))
    except CompletenessError:
        pass  # the log says which ids are missing
    return read_log(spark, root)
