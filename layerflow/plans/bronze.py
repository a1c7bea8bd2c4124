"""Bronze: from the REST directory to the raw zone, the load log and the completeness gate.

Per run, the listing gives the manifest (one row per listed element), detail
answers give fetch results, and a left join of the two gives each listed id's
load status.  The log keeps one row per run and distinct listed id on its
lowest page, loaded objects are landed in the raw zone under the run's local
date, and the run fails when any listed id is not loaded.

Every function taking ``(spark, source_dir)`` reads the recorded traffic tables
of that folder (``list_pages``, ``detail_fetches``, ``job_runs``) and returns a
DataFrame; the DataFrame-level functions beside them hold the logic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.clock import partition_parts, run_timestamp
from layerflow.functions.json_text import object_string_id
from layerflow.operators.dedup import latest_per_key
from layerflow.session import new_work_dir
from layerflow.sources import rest
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_store import one_line
from layerflow.sources.raw_zone import effective_files, file_id
from layerflow.sources.tables import VersionedTable

LOADED = "Loaded"
NOT_LOADED = "Not Loaded"


class CompletenessError(RuntimeError):
    """A bronze run listed ids that were not loaded, or its listing was incomplete."""


def _inputs(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, source_dir, n) for n in names]


# --------------------------------------------------------------------------- DataFrame logic


def run_clock(job_runs: DataFrame, offset_hours: float = 3) -> DataFrame:
    """run_id with its search_datetime (start clock minus the offset, whole seconds)."""
    return job_runs.select("run_id", run_timestamp("started_at", offset_hours).alias("search_datetime"))


def manifest(list_pages: DataFrame, job_runs: DataFrame) -> DataFrame:
    """One row per usable listed element of complete listings, status 'Not Loaded'."""
    elements = rest.listing_elements(list_pages).filter(F.col("reason").isNull())
    return (elements.join(run_clock(job_runs), "run_id", "left")
                    .select("run_id", "endpoint", "context", "page", "position", "search_datetime", "id",
                            F.lit(NOT_LOADED).alias("load_status")))


def rejected_elements(list_pages: DataFrame) -> DataFrame:
    """Listed elements set aside for lack of a usable id, with run, page, position and reason."""
    return rest.listing_elements(list_pages).filter(F.col("reason").isNotNull())


def fetch_results(detail_fetches: DataFrame) -> DataFrame:
    """Per detail request with a non-empty requested id: the id its answer loads, and the status."""
    result_id = rest.loaded_body_id(F.col("status_code"), F.col("body"))
    return (detail_fetches.filter(F.col("requested_id").isNotNull() & (F.col("requested_id") != ""))
            .select("fetch_id", "run_id", "requested_id", "page", result_id.alias("result_id"))
            .withColumn("load_status",
                        F.when(F.col("result_id").isNotNull(), F.lit(LOADED)).otherwise(F.lit(NOT_LOADED))))


def loaded_ids(detail_fetches: DataFrame) -> DataFrame:
    """Distinct (run_id, id) that some answer of the run loaded, whichever id was requested."""
    return (detail_fetches.select("run_id", rest.loaded_body_id(F.col("status_code"), F.col("body")).alias("id"))
                          .filter(F.col("id").isNotNull()).distinct())


def reconcile(manifest_df: DataFrame, results: DataFrame) -> DataFrame:
    """Left join of the manifest to loaded fetch results on run and id; the fetched status wins.

    Like the plain join it models, an id listed k times and loaded k times gives k*k rows.
    """
    loaded = (results.filter(F.col("load_status") == LOADED)
                     .select("run_id", F.col("result_id").alias("id"), F.col("load_status").alias("_fetched")))
    return (manifest_df.join(loaded, ["run_id", "id"], "left")
            .select("run_id", "endpoint", "context", "page", "search_datetime", "id",
                    F.coalesce(F.col("_fetched"), F.col("load_status")).alias("load_status")))


def load_log(list_pages: DataFrame, detail_fetches: DataFrame, job_runs: DataFrame) -> DataFrame:
    """One row per run and distinct listed id: lowest page, search time, Loaded or Not Loaded."""
    listed = (manifest(list_pages, job_runs)
              .groupBy("run_id", "id")
              .agg(F.min("page").alias("page"), F.first("endpoint").alias("endpoint"),
                   F.first("context").alias("context"), F.first("search_datetime").alias("search_datetime")))
    loaded = loaded_ids(detail_fetches).withColumn("_loaded", F.lit(True))
    return (listed.join(loaded, ["run_id", "id"], "left")
            .select("run_id", "endpoint", "context", "id", "page", "search_datetime",
                    F.when(F.col("_loaded"), F.lit(LOADED)).otherwise(F.lit(NOT_LOADED)).alias("load_status")))


def completeness(list_pages: DataFrame, log: DataFrame) -> DataFrame:
    """Per listed run: complete_listing, listed ids, ids not loaded (null counts), passed."""
    status = rest.listing_status(list_pages).select("run_id", F.col("complete").alias("complete_listing"))
    counts = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(~F.coalesce(F.col("load_status") == LOADED, F.lit(False))).alias("not_loaded"))
    out = status.join(counts, "run_id", "left")
    listed = F.when(F.col("complete_listing"), F.coalesce(F.col("listed"), F.lit(0))).otherwise(F.lit(0))
    not_loaded = F.when(F.col("complete_listing"), F.coalesce(F.col("not_loaded"), F.lit(0))).otherwise(F.lit(0))
    return out.select("run_id", "complete_listing", listed.cast("long").alias("listed"),
                      not_loaded.cast("long").alias("not_loaded"),
                      (F.col("complete_listing") & (not_loaded == 0)).alias("passed"))


def enforce_completeness(report: DataFrame) -> None:
    """Raise naming the runs that did not pass (the report is small: one row per run)."""
    failed = report.filter(~F.col("passed")).select("run_id", "complete_listing", "not_loaded").collect()
    if failed:
        detail = ", ".join(f"run {r.run_id}: " + ("listing incomplete" if not r.complete_listing
                                                  else f"{r.not_loaded} ids not loaded") for r in failed)
        raise CompletenessError(f"bronze completeness check failed for {detail}")


def landed_objects(detail_fetches: DataFrame, job_runs: DataFrame, offset_hours: float = 3,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Objects to land: latest usable answer per dataset, local run date and body id.

    Columns of the answer named by ``keep`` come along.
    """
    body_id = rest.loaded_body_id(F.col("status_code"), F.col("body"))
    answers = (detail_fetches.select("run_id", "endpoint", "context", "requested_at", "fetch_id",
                                     body_id.alias("id"), "body")
                             .filter(F.col("id").isNotNull())
                             .join(job_runs.select("run_id", *partition_parts("started_at", offset_hours)),
                                   "run_id"))
    latest = latest_per_key(answers.drop("run_id"), ["endpoint", "context", "year", "month", "day", "id"],
                            ["requested_at", "fetch_id"])
    # A JSON text may span lines only through white space between tokens; one line per object.
    return latest.select("endpoint", "context", "year", "month", "day", "id", *keep, one_line("body").alias("value"))


def raw_partition_contents(raw_lines: DataFrame) -> DataFrame:
    """The raw zone's files as they stand, keyed like landed objects (file id from the path)."""
    return effective_files(raw_lines).select("endpoint", "context", "year", "month", "day",
                                             file_id().alias("id"), "value")


def merge_landed(existing: DataFrame, landed: DataFrame) -> DataFrame:
    """Contents of the partitions written: new objects plus existing ids not rewritten there."""
    keys = ["endpoint", "context", "year", "month", "day"]
    touched = landed.select(*keys).distinct()
    kept = (existing.join(touched, keys, "left_semi")
                    .join(landed.select(*keys, "id"), keys + ["id"], "left_anti"))
    return landed.unionByName(kept)


def latest_complete_runs(list_pages: DataFrame, job_runs: DataFrame) -> DataFrame:
    """``endpoint, context, run_id``: each dataset's latest run with a complete listing.

    Runs are ordered by start time, unknown ones first, then by run_id.
    """
    complete = rest.listing_status(list_pages).filter("complete").select("run_id", "endpoint", "context")
    started = complete.join(job_runs.select("run_id", "started_at"), "run_id", "left")
    return latest_per_key(started, ["endpoint", "context"], ["started_at", "run_id"]).select("endpoint", "context", "run_id")


# --------------------------------------------------------------------------- reports over a folder


def decode_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every list response decoded: outcome, element count, element ids."""
    (pages,) = _inputs(spark, source_dir, "list_pages")
    return rest.decode_list_responses(pages)


def paginated_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages 1..E-1 of each complete listing with the answering request and element count."""
    (pages,) = _inputs(spark, source_dir, "list_pages")
    return rest.listed_pages(pages).select("run_id", "endpoint", "context", "page", "request_id",
                                           F.col("n_elements").cast("int").alias("n_elements"))


def incomplete_listings(list_pages: DataFrame) -> DataFrame:
    """Runs whose listing is incomplete, with the first failed page (null when it never ended)."""
    return rest.listing_status(list_pages).filter(~F.col("complete")).select("run_id", "end_page", "first_gap")


def raise_for_incomplete(list_pages: DataFrame) -> None:
    """Raise for each run whose listing is incomplete, naming the first failed page."""
    bad = incomplete_listings(list_pages).collect()
    if bad:
        detail = ", ".join(f"run {r.run_id} at page {r.first_gap}" if r.end_page is not None
                           else f"run {r.run_id} never reached an empty page" for r in bad)
        raise CompletenessError(f"incomplete listing: {detail}")


def listing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of every complete listing."""
    pages, runs = _inputs(spark, source_dir, "list_pages", "job_runs")
    return manifest(pages, runs)


def validated_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every detail fetch with the first reason it is rejected, or 'ok', and the body's id."""
    (fetches,) = _inputs(spark, source_dir, "detail_fetches")
    body = F.col("body")
    return fetches.select("fetch_id", "run_id",
                          rest.detail_reason(F.col("requested_id"), F.col("status_code"), body).alias("reason"),
                          object_string_id(body).alias("body_id"))


def fetch_results_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch results of every sent detail request: the id each answer loads and its status."""
    (fetches,) = _inputs(spark, source_dir, "detail_fetches")
    return fetch_results(fetches)


def reconciled_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest rows left-joined to loaded fetch results."""
    pages, fetches, runs = _inputs(spark, source_dir, "list_pages", "detail_fetches", "job_runs")
    return reconcile(manifest(pages, runs), fetch_results(fetches))


def bronze_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load log of every complete bronze run."""
    pages, fetches, runs = _inputs(spark, source_dir, "list_pages", "detail_fetches", "job_runs")
    return load_log(pages, fetches, runs)


def completeness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed run: whether it passes the completeness check."""
    pages, fetches, runs = _inputs(spark, source_dir, "list_pages", "detail_fetches", "job_runs")
    return completeness(pages, load_log(pages, fetches, runs))


def pending_restart_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each stopped bronze run with a complete listing, the listed ids still to fetch."""
    pages, fetches, runs = _inputs(spark, source_dir, "list_pages", "detail_fetches", "job_runs")
    stopped = runs.filter((F.col("task") == "bronze") & F.col("ended_at").isNull()).select("run_id")
    log = load_log(pages.join(stopped, "run_id", "left_semi"), fetches, runs)
    return (log.filter(F.col("load_status") != LOADED)
               .select("run_id", "endpoint", "context", "id", "page"))


def merge_into_stored_log(log: DataFrame, job_runs: DataFrame, stored: VersionedTable) -> None:
    """Merge runs' log rows into the stored log, which keeps one row per (endpoint, context, id).

    The row of the latest run (start time, then run_id) stays, so runs may be merged in any order and more than
    once.  Start times are stored with the rows: a merge needs only the runs that it brings.
    """
    started = job_runs.groupBy("run_id").agg(F.max("started_at").alias("started_at"))
    rows = log.join(started, "run_id", "left")
    if stored.exists():
        rows = stored.read().unionByName(rows)
    stored.write(latest_per_key(rows, ["endpoint", "context", "id"], ["started_at", "run_id"]))


def cumulative_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and listed id, the log row of the latest run that listed it, as the stored log holds it."""
    pages, fetches, runs = _inputs(spark, source_dir, "list_pages", "detail_fetches", "job_runs")
    stored = VersionedTable(spark, new_work_dir(spark, "load-log"))
    merge_into_stored_log(load_log(pages, fetches, runs), runs, stored)
    return stored.read().select("endpoint", "context", "id", "run_id", "page", "search_datetime", "load_status")


def load_status_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and page of the load log: listed, loaded and not loaded ids."""
    pages, fetches, runs = _inputs(spark, source_dir, "list_pages", "detail_fetches", "job_runs")
    loaded = F.coalesce(F.col("load_status") == LOADED, F.lit(False))
    return (load_log(pages, fetches, runs).groupBy("run_id", "page")
            .agg(F.count(F.lit(1)).alias("listed"), F.count_if(loaded).alias("loaded"),
                 F.count_if(~loaded).alias("not_loaded")))


def listing_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: requests, failures, retried pages, end page, pages past the end, first gap."""
    (pages,) = _inputs(spark, source_dir, "list_pages")
    status = rest.listing_status(pages)
    per_page = pages.groupBy("run_id", "page").agg(F.count(F.lit(1)).alias("n"))
    retried = per_page.groupBy("run_id").agg(F.count_if(F.col("n") > 1).alias("retried_pages"))
    requests = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").isNull() | (F.col("status_code") != 200)).alias("non_ok"))
    after = (per_page.join(status.select("run_id", "end_page"), "run_id")
             .groupBy("run_id").agg(F.count_if(F.col("page") > F.col("end_page")).alias("pages_after_end")))
    return (status.join(requests, "run_id").join(retried, "run_id").join(after, "run_id")
            .select("run_id", "requests", "non_ok", "retried_pages", "end_page",
                    F.when(F.col("end_page").isNull(), F.lit(0)).otherwise(F.col("pages_after_end"))
                     .cast("long").alias("pages_after_end"),
                    "first_gap", "complete"))


def repeated_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids a run's listing returned more than once, with their first and last page."""
    pages, runs = _inputs(spark, source_dir, "list_pages", "job_runs")
    return (manifest(pages, runs).groupBy("run_id", "id")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.min("page").alias("first_page"),
                 F.max("page").alias("last_page"))
            .filter(F.col("n_listings") > 1))


def unseen_listed_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed ids that the stored keyed table does not hold yet."""
    pages, runs, state = _inputs(spark, source_dir, "list_pages", "job_runs", "directory_state")
    stored = state.select("id").filter(F.col("id").isNotNull())
    return (manifest(pages, runs).join(stored, "id", "left_anti")
            .groupBy("endpoint", "context", "id")
            .agg(F.min("page").alias("first_page"), F.count_distinct("run_id").alias("n_runs")))


def run_search_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's search time (the start clock minus three hours, whole seconds)."""
    (runs,) = _inputs(spark, source_dir, "job_runs")
    return run_clock(runs)


def run_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's raw partition values and path."""
    from layerflow.functions.clock import partition_path
    (runs,) = _inputs(spark, source_dir, "job_runs")
    return (runs.select("run_id", *partition_parts("started_at"))
                .withColumn("partition_path", partition_path("year", "month", "day")))


# Reference SQL (DuckDB) for each run's search time.
RUN_TIMESTAMP_SQL = """
SELECT run_id, date_trunc('second', timezone('UTC', started_at) - INTERVAL 3 HOUR) AS search_datetime FROM job_runs
"""

# Reference SQL (DuckDB) for each run's raw partition.
PARTITION_COLUMNS_SQL = """
SELECT run_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       format('year={}/month={}/day={}', year(t), month(t), day(t)) AS partition_path
FROM (SELECT run_id, timezone('UTC', started_at) - INTERVAL 3 HOUR AS t FROM job_runs) r
"""

# Reference SQL (DuckDB) for the pages of each complete listing.
PAGINATED_SCAN_SQL = """
WITH ans AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page
                                               ORDER BY requested_at DESC, request_id DESC) AS rn
                 FROM list_pages WHERE status_code = 200) t WHERE rn = 1),
a AS (SELECT run_id, endpoint, context, page, request_id,
             coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) AS is_arr,
             CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END
               AS n
      FROM ans),
e AS (SELECT run_id, min(page) AS end_page FROM a WHERE is_arr AND n = 0 GROUP BY run_id),
ok AS (SELECT e.run_id, e.end_page,
              count(DISTINCT a.page) FILTER (WHERE a.is_arr AND a.page >= 1 AND a.page < e.end_page) AS good
       FROM e LEFT JOIN a ON a.run_id = e.run_id GROUP BY e.run_id, e.end_page)
SELECT a.run_id, a.endpoint, a.context, a.page, a.request_id, CAST(a.n AS INTEGER) AS n_elements
FROM a JOIN ok ON a.run_id = ok.run_id AND ok.good = ok.end_page - 1
WHERE a.page >= 1 AND a.page < ok.end_page
"""
