"""Reports over the job's run history: schedule violations, retries, durations, restart points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.clock import local_date
from layerflow.functions.text import digits_as_int, sanitize_string
from layerflow.sources.inputs import read_input

HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS
TASK_ORDER = ["bronze", "silver", "gold"]


def _runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "job_runs")


def overlapping_pairs(runs: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Pairs of runs of one dataset whose [start, end) intervals share an instant.

    Each run is matched only against runs that start inside its own interval:
    the earlier run is spread over the time buckets it covers (an open run up
    to the dataset's latest start) and joined on (dataset, bucket) with the
    later run's start bucket.  No pair outside an overlap is ever formed.
    """
    keys = ["endpoint", "context"]
    r = runs.select(*keys, "run_id", F.unix_micros("started_at").alias("s"),
                    F.unix_micros("ended_at").alias("e"), "started_at")
    horizon = r.groupBy(*keys).agg(F.max("s").alias("_last"))
    spans = (r.join(horizon, keys)
              .withColumn("_to", F.coalesce(F.col("e") - 1, F.col("_last")))
              .filter(F.col("_to") >= F.col("s"))
              .withColumn("bucket", F.explode(F.sequence(F.floor(F.col("s") / bucket_micros),
                                                         F.floor(F.col("_to") / bucket_micros)))))
    a = spans.select(*keys, "bucket", F.col("run_id").alias("a_id"), F.col("s").alias("a_s"),
                     F.col("e").alias("a_e"))
    b = r.select(*keys, F.floor(F.col("s") / bucket_micros).alias("bucket"), F.col("run_id").alias("b_id"),
                 F.col("s").alias("b_s"), F.col("e").alias("b_e"), F.col("started_at").alias("b_start"))
    later = (F.col("b_s") > F.col("a_s")) | ((F.col("b_s") == F.col("a_s")) & (F.col("b_id") > F.col("a_id")))
    inside = F.col("a_e").isNull() | (F.col("b_s") < F.col("a_e"))
    b_nonempty = F.col("b_e").isNull() | (F.col("b_e") > F.col("b_s"))
    return (a.join(b, keys + ["bucket"])
             .filter(later & inside & b_nonempty & (F.col("a_id") != F.col("b_id")))
             .select(F.least("a_id", "b_id").alias("run_a"), F.greatest("a_id", "b_id").alias("run_b"),
                     *keys, F.col("b_start").alias("overlap_start"),
                     (F.col("a_e").isNull() | F.col("b_e").isNull()).alias("open_ended")))


def overlapping_runs_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task runs of one dataset that ran at the same time."""
    return overlapping_pairs(_runs(spark, source_dir))


def failed_retries(runs: DataFrame) -> DataFrame:
    """Each failed first attempt with its retry (earliest attempt 2 within 24 hours) and the wait.

    Retries are found by an equi-join on dataset, task and day bucket: a retry
    window of 24 hours spans at most two buckets of the failed run.
    """
    keys = ["endpoint", "context", "task"]
    failed = (runs.filter((F.col("attempt") == 1) & (F.col("result") == "FAILED"))
                  .select(*keys, "run_id", F.unix_micros("started_at").alias("f_s"),
                          F.unix_micros("ended_at").alias("f_e")))
    fb = failed.withColumn("bucket", F.explode(F.array(F.floor(F.col("f_s") / DAY_MICROS),
                                                       F.floor(F.col("f_s") / DAY_MICROS) + 1)))
    retries = (runs.filter(F.col("attempt") == 2)
                   .select(*keys, F.col("run_id").alias("retry_run_id"), F.unix_micros("started_at").alias("r_s"))
                   .withColumn("bucket", F.floor(F.col("r_s") / DAY_MICROS)))
    cand = (fb.join(retries, keys + ["bucket"])
              .filter((F.col("r_s") > F.col("f_s")) & (F.col("r_s") <= F.col("f_s") + DAY_MICROS))
              .select("run_id", F.struct(F.col("r_s"), F.col("retry_run_id")).alias("_r")))
    first = cand.groupBy("run_id").agg(F.min("_r").alias("_r"))
    gap = F.floor((F.col("_r.r_s") - F.col("f_e")) / 1_000_000).cast("long")
    return (failed.join(first, "run_id", "left")
            .select("run_id", "task", F.col("_r.retry_run_id").alias("retry_run_id"), gap.alias("gap_seconds"))
            .withColumn("spaced", F.col("gap_seconds") >= 60))


def failed_run_retries_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed first attempts with their retry and whether it waited at least 60 seconds."""
    return failed_retries(_runs(spark, source_dir))


def run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task and result of finished runs: count, mean and longest duration in seconds."""
    runs = _runs(spark, source_dir).filter(F.col("ended_at").isNotNull() & F.col("result").isNotNull())
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (runs.groupBy("task", "result")
                .agg(F.count(F.lit(1)).alias("n_runs"), F.avg(seconds).alias("avg_seconds"),
                     F.max(seconds).alias("max_seconds")))


def restart_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset: latest local day, last fully successful day, the stage to resume, open runs."""
    keys = ["endpoint", "context"]
    runs = _runs(spark, source_dir).withColumn("local_day", local_date("started_at"))
    ok = F.coalesce(F.col("result") == "SUCCESS", F.lit(False))
    per_day = runs.groupBy(*keys, "local_day").agg(
        *[F.bool_or(ok & (F.col("task") == t)).alias(f"ok_{t}") for t in TASK_ORDER])
    full = F.col("ok_bronze") & F.col("ok_silver") & F.col("ok_gold")
    summary = runs.groupBy(*keys).agg(F.max("local_day").alias("latest_day"),
                                      F.count_if(F.col("ended_at").isNull()).alias("open_runs"))
    complete = per_day.filter(full).groupBy(*keys).agg(F.max("local_day").alias("last_complete_day"))
    latest = (per_day.join(summary, keys).filter(F.col("local_day") == F.col("latest_day"))
              .select(*keys, *[f"ok_{t}" for t in TASK_ORDER]))
    resume = F.lit(None).cast("string")
    for t in reversed(TASK_ORDER):
        resume = F.when(~F.col(f"ok_{t}"), F.lit(t)).otherwise(resume)
    return (summary.join(complete, keys, "left").join(latest, keys, "left")
            .select(*keys, "latest_day", "last_complete_day", resume.alias("resume_task"),
                    F.col("open_runs").cast("long")))


def clean_run_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run parameters cleaned as typed by people, and the fetch concurrency as an integer."""
    runs = _runs(spark, source_dir)
    cores = sanitize_string("cores")
    return runs.select("run_id", sanitize_string("root_path").alias("root_path_clean"),
                       cores.alias("cores_clean"), digits_as_int(cores).alias("cores_value"))


# Reference SQL (DuckDB) for run durations per task and result.
RUN_DURATION_SQL = """
SELECT task, result, count(*) AS n_runs,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM job_runs WHERE ended_at IS NOT NULL AND result IS NOT NULL
GROUP BY task, result
"""

# Reference SQL (DuckDB) for overlapping runs of one dataset (a plain self join; fine for a check).
OVERLAPPING_RUNS_SQL = """
SELECT a.run_id AS run_a, b.run_id AS run_b, a.endpoint, a.context,
       greatest(a.started_at, b.started_at) AS overlap_start,
       (a.ended_at IS NULL OR b.ended_at IS NULL) AS open_ended
FROM job_runs a JOIN job_runs b
  ON a.endpoint = b.endpoint AND a.context = b.context AND a.run_id < b.run_id
WHERE (a.ended_at IS NULL OR b.started_at < a.ended_at)
  AND (b.ended_at IS NULL OR a.started_at < b.ended_at)
  AND (a.ended_at IS NULL OR a.ended_at > a.started_at)
  AND (b.ended_at IS NULL OR b.ended_at > b.started_at)
"""

# Reference SQL (DuckDB) for failed first attempts and their retries.
FAILED_RETRIES_SQL = """
WITH f AS (SELECT * FROM job_runs WHERE attempt = 1 AND result = 'FAILED'),
     c AS (SELECT f.run_id, r.run_id AS retry_run_id, r.started_at AS r_start,
                  row_number() OVER (PARTITION BY f.run_id ORDER BY r.started_at, r.run_id) AS rn
           FROM f JOIN job_runs r
             ON r.endpoint = f.endpoint AND r.context = f.context AND r.task = f.task AND r.attempt = 2
            AND r.started_at > f.started_at AND r.started_at <= f.started_at + INTERVAL 24 HOUR)
SELECT f.run_id, f.task, c.retry_run_id,
       CAST(floor((epoch_us(c.r_start) - epoch_us(f.ended_at)) / 1e6) AS BIGINT) AS gap_seconds,
       CAST(floor((epoch_us(c.r_start) - epoch_us(f.ended_at)) / 1e6) AS BIGINT) >= 60 AS spaced
FROM f LEFT JOIN c ON c.run_id = f.run_id AND c.rn = 1
"""

# Reference SQL (DuckDB) for each dataset's restart point.
RESTART_POINT_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', started_at) - INTERVAL 3 HOUR AS DATE) AS d FROM job_runs),
     day AS (SELECT endpoint, context, d,
                    bool_or(task = 'bronze' AND result = 'SUCCESS') AS b,
                    bool_or(task = 'silver' AND result = 'SUCCESS') AS s,
                    bool_or(task = 'gold' AND result = 'SUCCESS') AS g
             FROM r GROUP BY endpoint, context, d),
     ds AS (SELECT endpoint, context, max(d) AS latest_day, count(*) FILTER (WHERE ended_at IS NULL) AS open_runs
            FROM r GROUP BY endpoint, context)
SELECT ds.endpoint, ds.context, ds.latest_day,
       (SELECT max(d) FROM day x WHERE x.endpoint = ds.endpoint AND x.context = ds.context
          AND x.b AND x.s AND x.g) AS last_complete_day,
       CASE WHEN NOT day.b THEN 'bronze' WHEN NOT day.s THEN 'silver' WHEN NOT day.g THEN 'gold' END AS resume_task,
       ds.open_runs
FROM ds JOIN day ON day.endpoint = ds.endpoint AND day.context = ds.context AND day.d = ds.latest_day
"""


def _with_latest(rows: DataFrame, at: str, earlier: DataFrame, found: str) -> DataFrame:
    """Add ``found``: of the dataset's ``earlier`` rows (``at, run_id, found``), the last one not after ``rows.at``."""
    dataset = ["endpoint", "context"]
    asked = rows.select(*dataset, F.col(at).alias("at"), F.lit(1).alias("asks"), F.lit(None).cast("long").alias("run"),
                        F.struct(*rows.columns).alias("row"))
    known = earlier.select(*dataset, "at", F.lit(0).alias("asks"), F.col("run_id").alias("run"), found)
    order = Window.partitionBy(*dataset).orderBy("at", "asks", "run").rowsBetween(Window.unboundedPreceding, 0)
    return (asked.unionByName(known, allowMissingColumns=True)
                 .withColumn(found, F.last(found, ignorenulls=True).over(order))
                 .filter("asks = 1").select("row.*", found))


def summary_age(job_runs: DataFrame) -> DataFrame:
    """Per dataset and local date, the gold run that last refreshed the summary and the day its data is from.

    A gold run builds on the silver run that ended last before it started, and that one on a bronze run.
    """
    dataset = ["endpoint", "context"]
    done = job_runs.filter((F.col("result") == "SUCCESS") & F.col("ended_at").isNotNull())

    def runs(task):
        return done.filter(F.col("task") == task).select(*dataset, "run_id", "started_at", F.col("ended_at").alias("at"))

    bronze = runs("bronze").withColumn("data_date", local_date("started_at"))
    # wrapped, so that a silver run without a bronze run is found as such, and not passed over
    silver = _with_latest(runs("silver"), "started_at", bronze, "data_date").withColumn("source", F.struct("data_date"))
    gold = (_with_latest(runs("gold"), "started_at", silver, "source").filter(F.col("source.data_date").isNotNull())
            .select(*dataset, F.col("at").alias("ended"), "run_id", F.struct("run_id", "source.data_date").alias("refresh")))
    gold = gold.groupBy(*dataset, local_date("ended").alias("at")).agg(F.max(F.struct("ended", "run_id", "refresh")).alias("last"))
    gold = gold.select(*dataset, "at", "last.run_id", "last.refresh")
    first, last = F.min(local_date("started_at")), F.max(local_date("started_at"))
    days = job_runs.groupBy(*dataset).agg(F.explode(F.sequence(first, last)).alias("snapshot_date"))
    return _with_latest(days, "snapshot_date", gold, "refresh").select(
        *dataset, "snapshot_date", F.col("refresh.run_id").alias("gold_run"), F.col("refresh.data_date").alias("data_date"),
        F.datediff("snapshot_date", "refresh.data_date").alias("age_days"))


def gold_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How old the data behind each dataset's gold summary was at the end of every day."""
    return summary_age(read_input(spark, source_dir, "job_runs"))
