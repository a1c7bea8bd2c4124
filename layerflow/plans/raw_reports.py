"""Reports over the raw zone: volume, late landings, malformed files, field inventory, type conflicts.

Also the raw-zone writers: landing fetched objects by local run date, and
compacting the one-file-per-record layout into JSON Lines per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.clock import local_date, partition_parts, utc_date
from layerflow.functions.json_text import is_json_object, string_member, variant_of, variant_type
from layerflow.operators.dedup import latest_per_key
from layerflow.plans.bronze import LOADED, NOT_LOADED, landed_objects, merge_landed, raw_partition_contents
from layerflow.schemas import INT_RECORD_COLUMNS, RECORD_COLUMNS
from layerflow.session import new_work_dir
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_store import PLACE, merge_files, one_line, read_files, write_files, write_lines
from layerflow.sources.raw_zone import effective_files, file_id
from layerflow.sources.rest import loaded_body_id

PARTITION = ["year", "month", "day"]


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "raw_lines")


def current_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw file: its latest write, all columns unchanged."""
    return effective_files(_raw(spark, source_dir))


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and partition: writes, files, malformed files and distinct record ids."""
    raw = _raw(spark, source_dir)
    keys = ["endpoint", "context", *PARTITION]
    writes = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("writes"),
                                    F.count_distinct("file_path").alias("files"))
    files = effective_files(raw).withColumn("_obj", is_json_object("value"))
    ident = F.when(F.col("_obj"), string_member(variant_of(F.col("value")), "id"))
    content = files.groupBy(*keys).agg(F.count_if(~F.col("_obj")).alias("malformed_files"),
                                       F.count_distinct(ident).alias("distinct_ids"))
    # a partition whose files were all written again under another one has writes but no content of its own
    return (writes.join(content, keys, "left").na.fill(0, ["malformed_files", "distinct_ids"])
                  .select(*keys, "writes", "files", "malformed_files", "distinct_ids"))


def late_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and partition date: writes whose UTC or local date differs from the partition's."""
    raw = _raw(spark, source_dir).withColumn("partition_date", F.make_date(*PARTITION))
    late_days = F.datediff(local_date("landed_at"), F.col("partition_date"))
    return (raw.groupBy("endpoint", "context", "partition_date")
               .agg(F.count(F.lit(1)).alias("writes"),
                    F.count_if(utc_date("landed_at") != F.col("partition_date")).alias("utc_differs"),
                    F.count_if(late_days > 0).alias("late"),
                    F.greatest(F.max(late_days), F.lit(0)).cast("int").alias("max_late_days")))


def unusable_files(raw_lines: DataFrame) -> DataFrame:
    """Files whose current content is not a usable record, with the reason."""
    files = effective_files(raw_lines)
    ident = string_member(variant_of(F.col("value")), "id")
    reason = (F.when(~is_json_object("value"), F.lit("malformed"))
               .when(ident.isNull() | (ident == ""), F.lit("no_id")))
    return (files.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                 .select("file_path", "endpoint", *PARTITION, "landed_at", "reason",
                         F.char_length("value").alias("value_chars")))


def malformed_quarantine(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw files that are unparsable or lack an id, set aside as a table at ``out_path`` (by default a new one)."""
    out_path = out_path or f"{new_work_dir(spark, 'quarantine')}/files"
    unusable_files(_raw(spark, source_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def _object_members(files: DataFrame) -> DataFrame:
    """``file_path``, the partition, ``field, json_type, text`` of each top-level member; a file has each name once.

    The text is read before its members become rows, so once for a file and not once for each of them.
    """
    members = F.try_variant_get(variant_of(F.col("value")), "$", "map<string,variant>")
    read = files.filter(is_json_object("value")).select("file_path", *PARTITION, members.alias("_members"),
                                                        F.from_json("value", "map<string,string>").alias("_texts"))
    rows = read.select("file_path", *PARTITION, "_texts", F.explode("_members").alias("field", "_v"))
    typed = rows.select("file_path", *PARTITION, "field", variant_type(F.col("_v")).alias("_kind"),
                        F.col("_texts")[F.col("field")].alias("text"))
    json_type = (F.when(F.col("_kind").isin("integer", "number"),
                        F.when(F.col("text").rlike("\\A-?[0-9]+\\z"), F.lit("integer")).otherwise(F.lit("number")))
                  .otherwise(F.col("_kind")))
    return typed.select("file_path", *PARTITION, "field", json_type.alias("json_type"), "text")


def field_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partition and top-level member name: files carrying it and how its values are typed."""
    kind = F.col("json_type")
    return (_object_members(effective_files(_raw(spark, source_dir))).groupBy(*PARTITION, "field")
            .agg(F.count("file_path").alias("n_files"),
                 F.count_if(kind == "null").alias("n_null"),
                 F.count_if(kind == "string").alias("n_text"),
                 F.count_if(kind.isin("integer", "number")).alias("n_number"))
            .withColumn("in_schema", F.col("field").isin(*RECORD_COLUMNS)))


def type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored column and JSON type found: files, and whether reading keeps, converts or loses it.

    A type is lost if any of its values is, as with integers beyond the column's range.
    """
    members = _object_members(effective_files(_raw(spark, source_dir))).filter(F.col("field").isin(*RECORD_COLUMNS))
    kind, int_col = F.col("json_type"), F.col("field").isin(*INT_RECORD_COLUMNS)
    fits_int = (kind == "integer") & F.col("text").try_cast("int").isNotNull()
    outcome = (F.when(F.col("_lost"), F.lit("lost"))
                .when(int_col | kind.isin("null", "string"), F.lit("kept")).otherwise(F.lit("converted")))
    return (members.groupBy("field", "json_type")
                   .agg(F.count("file_path").alias("n_files"),
                        F.bool_or(int_col & (kind != "null") & ~fits_int).alias("_lost"))
                   .select("field", "json_type", "n_files", outcome.alias("outcome")))


# --------------------------------------------------------------------------- writers


def land_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the current runs' usable answers in the raw zone by local run date.

    Per written partition, new objects replace the same id and other ids
    already there are kept; other partitions are untouched.  The rows written
    are returned after the write is checked against a read-back count.
    """
    fetches = read_input(spark, source_dir, "detail_fetches")
    runs = read_input(spark, source_dir, "job_runs")
    merged = merge_landed(raw_partition_contents(_raw(spark, source_dir)), landed_objects(fetches, runs))
    merged = merged.withColumn("value", one_line("value")).checkpoint()
    root = new_work_dir(spark, "raw-zone")
    write_lines(merged, root)
    written, expected = spark.read.text(root).count(), merged.count()
    if written != expected:
        raise RuntimeError(f"raw zone write holds {written} lines, expected {expected}")
    return merged.select("endpoint", "context", *PARTITION, "id", "value")


def landing_status(sent: DataFrame, root: str) -> DataFrame:
    """Land the objects that runs sent, read them back, and say of each whether it is there.

    ``sent`` has ``endpoint, context, run_id, id, page, requested_at, fetch_id, value`` and the partition, which
    is null where it is unknown.  Of several objects for one file, the last one counts, whichever run sent it.
    """
    place = ["endpoint", "context", *PARTITION, "id"]
    last = latest_per_key(sent.filter(F.col("day").isNotNull()).select(*place, "requested_at", "fetch_id", "run_id", "value"),
                          place, ["requested_at", "fetch_id"]).checkpoint()
    merge_files(last.withColumnRenamed("id", "file_id").withColumnRenamed("requested_at", "landed_at"), root)
    back = read_files(sent.sparkSession, root).select(*PARTITION, "endpoint", "context", F.col("file_id").alias("id"),
                                                      F.col("value").alias("_read"))
    there = (last.join(back, place).filter(F.col("_read") == F.col("value"))
                 .select(*place, F.col("run_id").alias("current_run")))
    return (sent.groupBy("run_id", *place).agg(F.min("page").alias("page"), F.count("*").alias("sent"))
                .join(there, place, "left")
                .select("endpoint", "context", "run_id", "id", "page", "sent",
                        F.when(F.col("current_run").isNotNull(), LOADED).otherwise(NOT_LOADED).alias("load_status"),
                        "current_run"))


def landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every object that the current runs fetched, as Loaded or Not Loaded by what the raw zone holds."""
    fetches = read_input(spark, source_dir, "detail_fetches")
    runs = read_input(spark, source_dir, "job_runs").select("run_id", *partition_parts("started_at"))
    sent = (fetches.withColumn("id", loaded_body_id(F.col("status_code"), F.col("body"))).filter(F.col("id").isNotNull())
                   .withColumnRenamed("body", "value").join(runs, "run_id", "left"))
    return landing_status(sent, new_work_dir(spark, "landing"))


def compact_raw_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite each day's record files as few JSON Lines files and read them back, every text unchanged."""
    files = effective_files(_raw(spark, source_dir)).select(*PLACE, file_id().alias("file_id"), "landed_at", "value")
    root = new_work_dir(spark, "raw-compact")
    write_files(files, root)
    return read_files(spark, root).select(*PLACE, "file_id", "value")


# Reference SQL (DuckDB) for each raw file's latest write.
CURRENT_FILES_SQL = """
SELECT file_path, endpoint, context, year, month, day, landed_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, value DESC) AS rn
  FROM raw_lines) t WHERE rn = 1
"""

# Reference SQL (DuckDB) for writes landing off their partition date.
LATE_LANDINGS_SQL = """
SELECT endpoint, context, make_date(year, month, day) AS partition_date, count(*) AS writes,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) <> make_date(year, month, day)) AS utc_differs,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) - INTERVAL 3 HOUR AS DATE) > make_date(year, month, day))
         AS late,
       CAST(greatest(max(date_diff('day', make_date(year, month, day),
                                   CAST(timezone('UTC', landed_at) - INTERVAL 3 HOUR AS DATE))), 0) AS INTEGER)
         AS max_late_days
FROM raw_lines GROUP BY endpoint, context, make_date(year, month, day)
"""
