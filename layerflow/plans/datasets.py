"""Work done for each dataset, that is, for each endpoint and resource name: its own records and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.functions.clock import partition_parts
from layerflow.functions.json_text import array_objects, object_string_id, parse_object, read_records
from layerflow.operators.dedup import latest_per_key
from layerflow.plans.bronze import landed_objects, latest_complete_runs
from layerflow.plans.gold import DIMS
from layerflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from layerflow.session import new_work_dir, stored_rows
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_store import PLACE, read_files, write_files
from layerflow.sources.raw_zone import RECORD_ORDER, effective_files, file_id
from layerflow.sources.rest import listed_pages, loaded_body_id

DATASET = ["endpoint", "context"]


# --------------------------------------------------------------------------- records of the day


def listed_objects(list_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """``endpoint, context, run_id, id, value``: each id that the runs listed, with the object listed first."""
    pages = listed_pages(list_pages.join(runs, "run_id", "left_semi"))
    objects = (pages.select(*DATASET, "run_id", "page", F.posexplode(array_objects("body")).alias("position", "value"))
                    .withColumn("id", object_string_id("value")).filter(F.col("id").isNotNull()))
    first = F.min(F.struct("page", "position", "value"))["value"]
    return objects.groupBy(*DATASET, "run_id", "id").agg(first.alias("value"))


def complete_objects(list_pages: DataFrame, detail_fetches: DataFrame, job_runs: DataFrame) -> DataFrame:
    """``endpoint, context, run_id, id, value, origin``: the whole object of every id that a dataset lists now.

    It comes from the run's own detail answers or, where none holds the id, from the listing itself.
    """
    listed = listed_objects(list_pages, latest_complete_runs(list_pages, job_runs))
    answers = (detail_fetches.select("run_id", loaded_body_id(F.col("status_code"), F.col("body")).alias("id"),
                                     "requested_at", "fetch_id", F.col("body").alias("_answer"))
                             .filter(F.col("id").isNotNull()))
    answers = latest_per_key(answers, ["run_id", "id"], ["requested_at", "fetch_id"]).select("run_id", "id", "_answer")
    return (listed.join(answers, ["run_id", "id"], "left")
                  .select(*DATASET, "run_id", "id", F.coalesce("_answer", "value").alias("value"),
                          F.when(F.col("_answer").isNull(), "listing").otherwise("detail").alias("origin")))


def filled_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record for every id that a dataset lists; objects taken from the listing are landed in the raw zone."""
    pages, fetches, runs = (read_input(spark, source_dir, t) for t in ("list_pages", "detail_fetches", "job_runs"))
    objects = complete_objects(pages, fetches, runs).checkpoint()
    days = runs.select("run_id", *partition_parts("started_at"), F.col("started_at").alias("landed_at"))
    # without a known start, a run has no partition to land in
    write_files(objects.filter(F.col("origin") == "listing").withColumnRenamed("id", "file_id").join(days, "run_id"),
                new_work_dir(spark, "gap-fill"))
    return (read_records(objects, "value", RECORD_SCHEMA, [*DATASET, "origin"])
            .select(*DATASET, *RECORD_COLUMNS, "origin"))


# --------------------------------------------------------------------------- tables


def with_landed(raw_lines: DataFrame, detail_fetches: DataFrame, job_runs: DataFrame) -> DataFrame:
    """The raw zone's files after the runs' objects were landed: an object replaces any file at its place.

    The objects are worked out once, for their rows and for the files that they replace.
    """
    landed = (landed_objects(detail_fetches, job_runs, keep=["requested_at"])
              .withColumnRenamed("id", "file_id").withColumnRenamed("requested_at", "landed_at"))
    landed = stored_rows(landed, new_work_dir(landed.sparkSession, "landed"))
    stored = effective_files(raw_lines).select(*PLACE, file_id().alias("file_id"), "landed_at", "value")
    return landed.unionByName(stored.join(landed, [*PLACE, "file_id"], "left_anti"))


def latest_by_dataset(files: DataFrame) -> DataFrame:
    """The latest file of each id that a dataset holds, and ``n_files`` that hold it; null stands for files without an id.

    Only the id is parsed, and files of one id are merged before they are shuffled.
    """
    ident = parse_object("value", StructType([RECORD_SCHEMA["id"]]))["id"]
    return (files.select(*DATASET, ident.alias("id"), F.struct(*RECORD_ORDER).alias("_file")).groupBy(*DATASET, "id")
                 .agg(F.max("_file")["value"].alias("value"), F.count("*").alias("n_files")))


def build_dataset_tables(spark: SparkSession, raw_root: str, root: str) -> int:
    """Build all datasets' tables from the raw zone at ``raw_root``; returns how many files have no id.

    Dataset E, C has its keyed table at ``{root}/silver/endpoint=E/context=C`` and its summary at
    ``{root}/gold/endpoint=E/context=C``.
    """
    latest_by_dataset(read_files(spark, raw_root)).write.parquet(f"{root}/latest")
    latest = spark.read.parquet(f"{root}/latest")
    keyed = read_records(latest.filter(F.col("id").isNotNull()), "value", RECORD_SCHEMA, DATASET)
    keyed.write.partitionBy(*DATASET).parquet(f"{root}/silver")
    (spark.read.schema(f"{RECORD_SCHEMA.toDDL()}, endpoint string, context string").parquet(f"{root}/silver")
          .groupBy(*DATASET, *DIMS).agg(F.count_distinct("id").alias("quantity_of_breweries"))
          .write.partitionBy(*DATASET).parquet(f"{root}/gold"))
    return latest.filter(F.col("id").isNull()).agg(F.coalesce(F.sum("n_files"), F.lit(0))).first()[0]


def dataset_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the current runs' objects, build each dataset's tables from what was landed, and return the summaries."""
    raw, fetches, runs = (read_input(spark, source_dir, t) for t in ("raw_lines", "detail_fetches", "job_runs"))
    root = new_work_dir(spark, "datasets")
    with_landed(raw, fetches, runs).write.parquet(f"{root}/files")
    write_files(spark.read.parquet(f"{root}/files"), f"{root}/raw-data")
    set_aside = build_dataset_tables(spark, f"{root}/raw-data", root)
    spark.createDataFrame([(set_aside,)], "files_without_id long").write.parquet(f"{root}/set-aside")
    schema = "brewery_type string, city string, state_province string, quantity_of_breweries long, endpoint string, context string"
    return spark.read.schema(schema).parquet(f"{root}/gold").select(*DATASET, *DIMS, "quantity_of_breweries")
