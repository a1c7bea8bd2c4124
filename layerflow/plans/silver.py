"""Silver: from the raw zone to the keyed table.

The raw zone is read as its files stand (each file's latest write), parsed
under the stored 16-column schema, rows with a null key are set aside, and the
latest record of each id (by partition date, then write time) is upserted into
the keyed table on ``id``.  Writes produce new table versions, which are then
compacted and swept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.functions.json_text import encode_record, parse_object, read_records
from layerflow.functions.text import sanitize_string
from layerflow.operators.dedup import latest_per_key
from layerflow.operators.merge import null_safe_match_counts, upsert_all_columns, upsert_by_key
from layerflow.plans.bronze import latest_complete_runs, manifest
from layerflow.schemas import INT_RECORD_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA, STRING_RECORD_COLUMNS, TEXT_RECORD_SCHEMA
from layerflow.sources import rest
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_zone import effective_files, latest_raw_records, latest_records, null_key_count, scan_raw
from layerflow.sources.tables import VersionedTable
from layerflow.session import new_work_dir

SCAN_COLUMNS = ["file_path", *RECORD_COLUMNS, "year", "month", "day"]


def _state(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "directory_state")


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "raw_lines")


def latest_partition_date(raw_lines: DataFrame):
    """The latest partition date of the raw zone (an aggregate over the partition columns only)."""
    return raw_lines.agg(F.max(F.make_date("year", "month", "day"))).first()[0]


# --------------------------------------------------------------------------- reads


def raw_scan(spark: SparkSession, source_dir: str, from_date=None, to_date=None) -> DataFrame:
    """The raw zone read with the fixed schema: one parsed row per file, partition columns added."""
    return scan_raw(_raw(spark, source_dir), from_date, to_date).select(*SCAN_COLUMNS)


def rebuild_from_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table recreated from the whole raw history: latest record per id."""
    return latest_raw_records(_raw(spark, source_dir))


def set_aside_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw files were set aside because their parsed id is null."""
    return null_key_count(scan_raw(_raw(spark, source_dir)))


# --------------------------------------------------------------------------- upserts


def curate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table after upserting the latest raw record of every id."""
    source = latest_raw_records(_raw(spark, source_dir))
    return upsert_by_key(_state(spark, source_dir), source, ["id"])


def curate_report(spark: SparkSession, source_dir: str, audit_path: str | None = None) -> DataFrame:
    """One row on a curating run: rows updated, changed, inserted and kept, and raw files set aside.

    The row is appended to the audit table at ``audit_path`` (by default a new one in the shared folder).
    """
    state, raw = _state(spark, source_dir), _raw(spark, source_dir)
    source = latest_raw_records(raw)
    new = source.select(F.col("id"), F.struct(*RECORD_COLUMNS).alias("_new"))
    differs = ~F.struct(*RECORD_COLUMNS).eqNullSafe(F.col("_new"))
    counts = [
        state.join(new, "id").agg(F.count("*").alias("updated"), F.count_if(differs).alias("changed")),
        source.join(state, "id", "left_anti").agg(F.count("*").alias("inserted")),
        state.join(source, "id", "left_anti").agg(F.count("*").alias("kept")),
        null_key_count(scan_raw(raw)).withColumnRenamed("null_key_rows", "set_aside"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    report = together.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                            for c in ("updated", "changed", "inserted", "kept", "set_aside")]).checkpoint()
    report.write.mode("append").parquet(audit_path or f"{new_work_dir(spark, 'silver-audit')}/runs")
    return report


def incremental_curate(spark: SparkSession, source_dir: str, from_date=None) -> DataFrame:
    """Curate from recent partitions only (default: the latest partition date)."""
    raw = _raw(spark, source_dir)
    from_date = from_date if from_date is not None else latest_partition_date(raw)
    source = latest_raw_records(raw, from_date=from_date)
    return upsert_by_key(_state(spark, source_dir), source, ["id"])


def verified_answers(detail_fetches: DataFrame) -> DataFrame:
    """Detail answers that are usable and name the requested id: latest per id, parsed."""
    ok = detail_fetches.filter(
        rest.detail_reason(F.col("requested_id"), F.col("status_code"), F.col("body")) == "ok")
    latest = latest_per_key(ok.select("requested_id", "requested_at", "fetch_id", "body"),
                            ["requested_id"], ["requested_at", "fetch_id"])
    return read_records(latest, "body", RECORD_SCHEMA, [])


def upsert_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table after upserting the current day's verified detail answers."""
    source = verified_answers(read_input(spark, source_dir, "detail_fetches"))
    return upsert_by_key(_state(spark, source_dir), source, ["id"])


def merge_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows plus latest raw records that have no identical stored row."""
    return upsert_all_columns(_state(spark, source_dir), rebuild_from_history(spark, source_dir))


def null_safe_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per id on both sides (null is a value): raw files, stored rows and matched pairs."""
    source = scan_raw(_raw(spark, source_dir)).select("id")
    return null_safe_match_counts(_state(spark, source_dir).select("id"), source, "id")


# --------------------------------------------------------------------------- shaping


def conform_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table fitted by name to the all-text schema (country and state as text)."""
    return _state(spark, source_dir).to(TEXT_RECORD_SCHEMA)


def sanitize_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank out white-space-only and 'None' text in every string column."""
    state = _state(spark, source_dir)
    return state.select(*[sanitize_string(c).alias(c) if c in STRING_RECORD_COLUMNS else F.col(c)
                          for c in state.columns])


def encode_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored record as one line of JSON with every column, nulls kept."""
    return _state(spark, source_dir).select("id", encode_record(RECORD_COLUMNS).alias("record_json"))


def raw_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows that differ from the latest raw record of their id, with the differing columns."""
    state = _state(spark, source_dir).filter(F.col("id").isNotNull())
    latest = rebuild_from_history(spark, source_dir)
    raw_cols = latest.select(*[F.col(c).alias(f"_r_{c}") for c in RECORD_COLUMNS])
    joined = state.join(raw_cols, state["id"] == raw_cols["_r_id"])
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_r_{c}")), F.lit(c))
                                   for c in RECORD_COLUMNS]), lambda x: x.isNotNull())
    return joined.select("id", differing.alias("differing")).filter(F.size("differing") > 0)


# --------------------------------------------------------------------------- table writes


def _seeded_table(spark: SparkSession, purpose: str, rows: DataFrame) -> VersionedTable:
    table = VersionedTable(spark, new_work_dir(spark, purpose))
    table.create(rows)
    return table


def overwrite_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every stored row as a new version of a table with the stored schema; read it back."""
    state = _state(spark, source_dir)
    table = _seeded_table(spark, "overwrite", state.limit(0))
    table.write(state, schema_mode="keep")
    return table.read()


def overwrite_state_replacing_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the keyed table with text-typed rows, replacing its schema; read it back."""
    table = _seeded_table(spark, "replace-schema", _state(spark, source_dir))
    table.write(conform_to_text(spark, source_dir), schema_mode="replace")
    return table.read()


def refill_text(state: DataFrame, records: DataFrame) -> DataFrame:
    """The keyed table with text country and state, taken from each id's record or else from the stored integer."""
    names = records.filter(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"_{c}") for c in INT_RECORD_COLUMNS])
    columns = [F.coalesce(f"_{c}", F.col(c).cast("string")).alias(c) if c in INT_RECORD_COLUMNS else F.col(c)
               for c in state.columns]
    return state.join(names, "id", "left").select(*columns)


def migrate_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the stored keyed table to text country and state, refilled from the raw history.

    The integer columns could not hold the names that the raw files carry.  The new schema comes with a new
    version; until that is complete, readers get the old one.
    """
    state = _state(spark, source_dir)
    table = _seeded_table(spark, "text-migration", state)
    records = latest_raw_records(_raw(spark, source_dir), schema=TEXT_RECORD_SCHEMA)
    table.write(refill_text(table.read(), records), schema_mode="replace")
    return table.read()


def unlisted_ids(raw_lines: DataFrame, list_pages: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Ids with raw files of which every dataset has a complete current listing without them."""
    dataset = ["endpoint", "context"]
    current = latest_complete_runs(list_pages, job_runs)
    listed = (manifest(list_pages.join(current, "run_id", "left_semi"), job_runs)
              .select(*dataset, "id").distinct().withColumn("_listed", F.lit(True)))
    ident = parse_object("value", StructType([RECORD_SCHEMA["id"]]))["id"]
    belongs = effective_files(raw_lines).select(*dataset, ident.alias("id")).filter(F.col("id").isNotNull()).distinct()
    stays = F.col("_known").isNull() | F.col("_listed").isNotNull()
    return (belongs.join(current.select(*dataset, F.lit(True).alias("_known")), dataset, "left")
                   .join(listed, [*dataset, "id"], "left")
                   .groupBy("id").agg(F.bool_or(stays).alias("_stays")).filter(~F.col("_stays")).select("id"))


def retire_unlisted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table without the records that their datasets no longer list; those go to an archive table."""
    state = _state(spark, source_dir)
    gone = unlisted_ids(_raw(spark, source_dir), read_input(spark, source_dir, "list_pages"),
                        read_input(spark, source_dir, "job_runs")).checkpoint()
    table = _seeded_table(spark, "retire", state)
    VersionedTable(spark, f"{table.path}-archive").create(state.join(gone, "id", "left_semi"))
    table.write(state.join(gone, "id", "left_anti"), schema_mode="keep")
    return table.read()


def one_row_per_id(state: DataFrame) -> DataFrame:
    """Of the rows of each id, the one with most values, whole; of several, the greatest by its columns in order."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in state.columns)
    rest = [c for c in state.columns if c != "id"]
    return (latest_per_key(state.filter(F.col("id").isNotNull()).withColumn("_filled", filled), ["id"], ["_filled", *rest])
            .select(*state.columns))


def repair_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table with one row per id again; all other rows go to a table of their own."""
    state = _state(spark, source_dir)
    table = _seeded_table(spark, "key-repair", state)
    kept = one_row_per_id(state).checkpoint()
    VersionedTable(spark, f"{table.path}-removed").create(state.exceptAll(kept))
    table.write(kept, schema_mode="keep")
    return table.read()


def compact_state(spark: SparkSession, source_dir: str, target_file_bytes: int | None = None) -> DataFrame:
    """Store the keyed table, compact its files into a new version, and read the rows back."""
    table = _seeded_table(spark, "compact", _state(spark, source_dir))
    if target_file_bytes:
        table.compact(target_file_bytes)
    else:
        table.compact()
    return table.read()


def bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run without a table: every parsed raw file becomes a row of the new table."""
    table = VersionedTable(spark, new_work_dir(spark, "bootstrap"))
    if table.exists():
        raise FileExistsError(f"a table already exists at {table.path}")
    source = scan_raw(_raw(spark, source_dir)).select(*RECORD_COLUMNS)
    table.create(source)
    return table.read()


def curate_into_table(spark: SparkSession, raw_lines: DataFrame, table: VersionedTable,
                      retention_hours: float = 168) -> dict:
    """The silver job on a stored table: upsert, write a new version, compact, sweep.

    Without a stored table the keyed source becomes the table.  Returns a small
    report with the number of raw files set aside for a null key.
    """
    parsed = scan_raw(raw_lines)
    set_aside = parsed.filter(F.col("id").isNull()).count()
    source = latest_records(parsed).select(*RECORD_COLUMNS)
    if table.exists():
        result = upsert_by_key(table.read(), source, ["id"])
        version = table.write(result, schema_mode="keep")
    else:
        version = table.create(source.to(RECORD_SCHEMA))
    compacted = table.compact()
    removed = table.sweep(retention_hours)
    return {"version": compacted or version, "null_key_rows": set_aside, "removed_versions": removed}
