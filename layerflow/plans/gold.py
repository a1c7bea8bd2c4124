"""Gold: grouped distinct counts of breweries over the keyed table, and their history.

The summary groups by brewery_type, city and state_province, with null as an
ordinary group value and no trimming or case folding, and counts distinct
non-null ids.  It is recomputed in full and overwritten, adding new columns to
the stored schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.functions.clock import local_date
from layerflow.functions.json_text import read_records
from layerflow.operators.aggregate import (group_approx_distinct, group_count_distinct,
                                           rollup_count_distinct, top_n_per_group)
from layerflow.operators.dedup import latest_per_key
from layerflow.schemas import GOLD_SCHEMA, RECORD_SCHEMA
from layerflow.session import new_work_dir, stored_rows
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_zone import scan_raw
from layerflow.sources.tables import VersionedTable

DIMS = ["brewery_type", "city", "state_province"]
KEYED_DIMS = StructType([RECORD_SCHEMA[c] for c in ("id", *DIMS)])

# Reference SQL (DuckDB) for the gold summary over the stored keyed table.
GOLD_SUMMARY_SQL = """
SELECT brewery_type, city, state_province, count(DISTINCT id) AS quantity_of_breweries
FROM directory_state
GROUP BY brewery_type, city, state_province
"""

# Reference SQL (DuckDB) for the state/type rollup of distinct breweries.
TYPE_STATE_ROLLUP_SQL = """
SELECT CASE grouping(state_province, brewery_type) WHEN 0 THEN 'type' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state_province, brewery_type, count(DISTINCT id) AS breweries
FROM directory_state
GROUP BY ROLLUP (state_province, brewery_type)
"""

# Reference SQL (DuckDB) for the ten cities with most breweries per state or province.
TOP_CITIES_SQL = """
SELECT state_province, rank, city, breweries FROM (
  SELECT state_province, city, breweries,
         row_number() OVER (PARTITION BY state_province ORDER BY breweries DESC, city ASC NULLS LAST) AS rank
  FROM (SELECT state_province, city, count(DISTINCT id) AS breweries FROM directory_state
        GROUP BY state_province, city) c
  WHERE breweries > 0) r
WHERE rank <= 10
"""


def _state(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "directory_state")


def summary(state: DataFrame) -> DataFrame:
    """Distinct non-null ids per type, city and state or province."""
    return group_count_distinct(state.select(*DIMS, "id"), DIMS, "id", "quantity_of_breweries")


def summarize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold summary over the stored keyed table."""
    return summary(_state(spark, source_dir))


def summarize_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold summary with sketch-based distinct counts, for very large inputs."""
    return group_approx_distinct(_state(spark, source_dir).select(*DIMS, "id"), DIMS, "id", "quantity_estimate")


def type_state_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct breweries per state and type, per state, and overall."""
    rolled = rollup_count_distinct(_state(spark, source_dir).select("state_province", "brewery_type", "id"),
                                   ["state_province", "brewery_type"], "id", "breweries",
                                   ["type", "state", "all"])
    return rolled.select("level", "state_province", "brewery_type", "breweries")


def top_cities(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n cities with most breweries in each state or province."""
    counts = (group_count_distinct(_state(spark, source_dir).select("state_province", "city", "id"),
                                   ["state_province", "city"], "id", "breweries")
              .filter(F.col("breweries") > 0))
    ranked = top_n_per_group(counts, ["state_province"],
                             [F.col("breweries").desc(), F.col("city").asc_nulls_last()], n)
    return ranked.select("state_province", F.col("rank").cast("int").alias("rank"), "city", "breweries")


def overwrite_summary_merging_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a stored four-column summary with rows carrying n_rows; the schema gains it."""
    state = _state(spark, source_dir)
    table = VersionedTable(spark, new_work_dir(spark, "gold-merge-schema"))
    table.create(spark.createDataFrame([], GOLD_SCHEMA))
    rows = (state.groupBy(*DIMS)
                 .agg(F.count_distinct("id").cast("long").alias("quantity_of_breweries"),
                      F.count(F.lit(1)).alias("n_rows")))
    table.write(rows, schema_mode="merge")
    return table.read()


def publish_summary(state: DataFrame, table: VersionedTable, retention_hours: float = 168) -> int:
    """The gold job on stored tables: overwrite (merging schema), compact, sweep."""
    version = table.write(summary(state), schema_mode="merge") if table.exists() else table.create(summary(state))
    compacted = table.compact()
    table.sweep(retention_hours)
    return compacted or version


# --------------------------------------------------------------------------- history


def daily_snapshots(raw_lines: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Per id and partition date, the record the raw zone held that day.

    Files are taken as they stand (latest write), null ids dropped, and per id
    and date the latest write (landed_at, then value) wins.  Only the columns of
    ``schema`` are parsed and shuffled.
    """
    parsed = scan_raw(raw_lines, schema=schema).filter(F.col("id").isNotNull())
    per_day = latest_per_key(parsed.select(*schema.fieldNames(), "year", "month", "day", "landed_at", "value"),
                             ["id", "year", "month", "day"], ["landed_at", "value"])
    return per_day.select(*schema.fieldNames(), F.make_date("year", "month", "day").alias("snapshot_date"))


def partition_dates(raw_lines: DataFrame) -> DataFrame:
    """The distinct partition dates of the raw zone."""
    return raw_lines.select(F.make_date("year", "month", "day").alias("snapshot_date")).distinct()


def day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in distinct breweries per group between the two latest partition dates."""
    raw = read_input(spark, source_dir, "raw_lines")
    last_two = (partition_dates(raw).orderBy(F.col("snapshot_date").desc()).limit(2)
                .agg(F.max("snapshot_date").alias("d"), F.min("snapshot_date").alias("p")).first())
    d, p = last_two["d"], last_two["p"]
    if p == d:
        p = None
    on_dates = F.make_date("year", "month", "day").isin(*[x for x in (d, p) if x is not None])
    # only files written on these dates can hold their records; the rest of the history is not parsed
    files = raw.filter(on_dates).select("file_path").distinct()
    snaps = daily_snapshots(raw.join(files, "file_path", "left_semi")).filter(
        F.col("snapshot_date").isin(*[x for x in (d, p) if x is not None]))
    prev = F.count_distinct(F.when(F.col("snapshot_date") == F.lit(p), F.col("id"))) if p else F.lit(0)
    latest = F.count_distinct(F.when(F.col("snapshot_date") == F.lit(d), F.col("id")))
    return (snaps.groupBy(*DIMS).agg(prev.cast("long").alias("count_prev"), latest.cast("long").alias("count_latest"))
                 .withColumn("delta", F.col("count_latest") - F.col("count_prev")))


def history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold summary as of every raw partition date, replaying raw history into the keyed table.

    Rather than materializing the table once per date, each id contributes to a
    group over an interval of dates: a stored row until its id first appears in
    the raw zone, a raw record until the id's next snapshot.  Interval starts and
    ends become +1/-1 events per group and date, a running sum per group gives
    the counts, and each step is spread over the dates it covers.
    """
    raw = read_input(spark, source_dir, "raw_lines")
    state = _state(spark, source_dir)
    return backfill_summaries(state, raw)


def backfill_summaries(state: DataFrame, raw: DataFrame) -> DataFrame:
    dates = partition_dates(raw)
    bounds = dates.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")).first()
    if bounds["lo"] is None:
        return dates.select("snapshot_date", *[F.lit(None).cast("string").alias(c) for c in DIMS],
                            F.lit(0).cast("long").alias("quantity_of_breweries")).limit(0)
    first_date, last_date = F.lit(bounds["lo"]), F.lit(bounds["hi"])

    # Each id's records from the last date back, then its stored rows: a record holds until the date of the one
    # before it here, and stored rows hold until the id's first date.
    snaps = daily_snapshots(raw, KEYED_DIMS).withColumn("_stored", F.lit(False))
    stored = (state.select(*DIMS, "id").distinct()
                   .withColumns({"snapshot_date": F.lit(None).cast("date"), "_stored": F.lit(True)}))
    back = Window.partitionBy("id").orderBy(F.col("snapshot_date").desc_nulls_last(), "_stored")
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (snaps.unionByName(stored)
             .select(*DIMS, "_stored", F.when(F.col("_stored"), first_date).otherwise(F.col("snapshot_date")).alias("_from"),
                     F.when(F.col("_stored"), F.min("snapshot_date").over(so_far)).otherwise(F.lag("snapshot_date").over(back)).alias("_to"),
                     F.when(F.col("id").isNotNull(), 1).otherwise(0).alias("_ids"))
             .filter(~F.col("_stored") | F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))
    enters = F.struct(F.col("_from").alias("d"), F.col("_ids").alias("di"), F.lit(1).alias("dr"))
    leaves = F.struct(F.col("_to").alias("d"), (-F.col("_ids")).alias("di"), F.lit(-1).alias("dr"))
    events = (spans.select(*DIMS, F.inline(F.when(F.col("_to").isNull(), F.array(enters)).otherwise(F.array(enters, leaves))))
                   .groupBy(*DIMS, "d").agg(F.sum("di").alias("di"), F.sum("dr").alias("dr")))
    g = Window.partitionBy(*DIMS).orderBy("d")
    steps = (events.select(*DIMS, "d", F.sum("di").over(g).alias("ids"), F.sum("dr").over(g).alias("rows"),
                           F.lead("d").over(g).alias("_next"))
             .filter(F.col("rows") > 0)
             .withColumn("snapshot_date",
                         F.explode(F.sequence(F.col("d"), F.coalesce(F.date_sub(F.col("_next"), 1), last_date)))))
    return (steps.join(dates, "snapshot_date")
                 .select("snapshot_date", *DIMS, F.col("ids").cast("long").alias("quantity_of_breweries")))


def _spans_of_ids(writes: DataFrame, days: list) -> DataFrame:
    """``id, *DIMS, snapshot_date``: the record of each id on every one of the dates ``days`` on which it has one.

    ``writes`` say from which date on, and until which (excluded; null: for good) they hold.  Of those that
    hold on a date, the one with the latest partition date, write time and text counts.
    """
    order = ["_day", "landed_at", "value"]
    # a write matters only until a greater one comes to stay
    greater = (Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in order])
                     .rowsBetween(Window.unboundedPreceding, -1))
    replaced = F.min(F.when(F.col("_to").isNull(), F.col("_from"))).over(greater)
    dates = F.filter(F.lit(days), lambda d: (d >= F.col("_from")) & F.coalesce(d < F.col("_until"), F.lit(True)))
    held = (writes.withColumn("_until", F.least("_to", replaced))
                  .filter(F.col("_until").isNull() | (F.col("_until") > F.col("_from")))
                  .select("id", *DIMS, *order, F.explode(dates).alias("snapshot_date")))
    return latest_per_key(held, ["id", "snapshot_date"], order).select("id", *DIMS, "snapshot_date")


def restated_summaries(state: DataFrame, raw: DataFrame) -> DataFrame:
    """Past summary figures that differ from those that could be computed on their own date.

    Only ids in files that were written after their partition's date can differ, so only these are followed
    through both histories; what they change is then set against the restated summary.  Files are looked up by
    hashes of their paths: one that is followed because of an equal hash has the same records in both histories.
    """
    work = new_work_dir(raw.sparkSession, "restatement")
    days = sorted(r[0] for r in partition_dates(raw).collect())  # one row per day of history
    day, landed = F.make_date("year", "month", "day"), local_date("landed_at")
    named = raw.filter(F.col("file_path").isNotNull()).withColumn("_file", F.xxhash64("file_path"))
    only_id = StructType([RECORD_SCHEMA["id"]])
    late_files = stored_rows(named.filter(landed > day).select("_file").distinct(), f"{work}/late")
    late = read_records(named.join(late_files, "_file", "left_semi"), "value", only_id, [])
    # null ids are dropped afterwards: Spark would test for them before the join, and so parse all files
    ids = stored_rows(late.distinct(), f"{work}/ids").filter(F.col("id").isNotNull())
    if ids.isEmpty():
        return backfill_summaries(state, raw).select("snapshot_date", *DIMS, F.lit(0).cast("long").alias("published"),
                                                     F.lit(0).cast("long").alias("restated"),
                                                     F.lit(0).cast("long").alias("delta")).limit(0)
    # all writes of all files that ever held one of these ids, each until the next write of its file
    holders = read_records(named, "value", only_id, ["_file"]).join(ids, "id", "left_semi")
    files = stored_rows(holders.select("_file").distinct(), f"{work}/files")
    later = Window.partitionBy("_file", "file_path").orderBy("landed_at", "value")
    writes = (read_records(named.join(files, "_file", "left_semi"), "value", KEYED_DIMS,
                           ["_file", "file_path", "landed_at", "value", day.alias("_day"), F.greatest(day, landed).alias("_from")])
              .withColumns({"_to": F.lead("_from").over(later), "_last": F.lead(F.lit(False), 1, True).over(later)})
              .drop("_file", "file_path").filter(F.col("id").isNotNull()).join(ids, "id", "left_semi").checkpoint())
    restated = writes.filter("_last").withColumn("_from", F.col("_day")).withColumn("_to", F.lit(None).cast("date"))

    stored = (state.select("id", *DIMS).distinct().join(ids, "id", "left_semi")
                   .select("id", *DIMS, F.explode(F.lit(days)).alias("snapshot_date"), F.lit(True).alias("_stored")))

    def members(history: DataFrame, sign: int) -> DataFrame:
        """Each id's record on each date or, where it has none, its stored rows."""
        rows = _spans_of_ids(history, days).withColumn("_stored", F.lit(False)).unionByName(stored)
        without_record = F.min("_stored").over(Window.partitionBy("id", "snapshot_date"))
        return (rows.withColumn("_without", without_record).filter(F.col("_stored") == F.col("_without"))
                    .select("snapshot_date", *DIMS, F.lit(sign).alias("_n")))

    changes = (members(restated, 1).unionByName(members(writes, -1))
               .groupBy("snapshot_date", *DIMS).agg(F.sum("_n").alias("delta")).filter(F.col("delta") != 0))
    now = backfill_summaries(state, raw).select(F.col("snapshot_date").alias("_d"), *[F.col(c).alias(f"_{c}") for c in DIMS],
                                                "quantity_of_breweries")
    same = F.col("snapshot_date") == F.col("_d")
    for c in DIMS:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    figure = F.coalesce("quantity_of_breweries", F.lit(0))
    return changes.join(now, same, "left").select("snapshot_date", *DIMS, (figure - F.col("delta")).alias("published"),
                                                  figure.alias("restated"), "delta")


def restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past gold figures that late raw writes have changed since they were published."""
    return restated_summaries(_state(spark, source_dir), read_input(spark, source_dir, "raw_lines"))


def backfill_gold_history(spark: SparkSession, source_dir: str, out_path: str) -> list:
    """Write one gold snapshot per partition date under ``out_path``, resuming after a stop.

    Dates already written (a snapshot_date folder with data) are skipped; each
    run writes only the missing dates with dynamic partition overwrite.
    """
    result = history_backfill(spark, source_dir)
    done = []
    try:
        done = [r[0] for r in spark.read.parquet(out_path).select("snapshot_date").distinct().collect()]
    except Exception as err:  # a missing folder means nothing is written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    todo = result.filter(~F.col("snapshot_date").isin(*done)) if done else result
    (todo.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(out_path))
    return done


def stored_history(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """The summary of every past day, as written by ``backfill_gold_history`` and read back."""
    out_path = out_path or f"{new_work_dir(spark, 'gold-history')}/snapshots"
    backfill_gold_history(spark, source_dir, out_path)
    schema = f"{GOLD_SCHEMA.toDDL()}, snapshot_date date"
    return spark.read.schema(schema).parquet(out_path).select("snapshot_date", *GOLD_SCHEMA.fieldNames())
