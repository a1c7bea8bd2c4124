"""Record history from the raw zone: versions, daily changes, field churn, last sighting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.json_text import read_records
from layerflow.operators.dedup import latest_per_key
from layerflow.plans.bronze import manifest
from layerflow.plans.gold import daily_snapshots, partition_dates
from layerflow.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from layerflow.session import new_work_dir
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_zone import effective_files, scan_raw

VALUE_COLUMNS = [c for c in RECORD_COLUMNS if c != "id"]


def _same(cols: list[str], left: str, right: str):
    return reduce(lambda a, b: a & b, [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols])


def versions(raw_lines: DataFrame) -> DataFrame:
    """Runs of snapshot dates on which an id held the same 16 values, numbered per id.

    Windows are per id and hold one row per snapshot date of that id, so their
    size is bounded by the number of dates, not by the number of writes.
    """
    snaps = daily_snapshots(raw_lines)
    w = Window.partitionBy("id").orderBy("snapshot_date")
    prev = snaps.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in VALUE_COLUMNS],
                        F.lag("snapshot_date").over(w).alias("_p_date"))
    changed = F.col("_p_date").isNull() | ~_same(VALUE_COLUMNS, "", "_p_")
    numbered = prev.withColumn("version_no", F.sum(F.when(changed, 1).otherwise(0)).over(w).cast("int"))
    per_version = (numbered.groupBy("id", "version_no")
                   .agg(F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).cast("int").alias("days_seen"),
                        *[F.first(c, ignorenulls=False).alias(c) for c in VALUE_COLUMNS]))
    v = Window.partitionBy("id").orderBy("version_no")
    return per_version.select("id", "version_no", "valid_from", F.lead("valid_from").over(v).alias("valid_to"),
                              "days_seen", *VALUE_COLUMNS)


def record_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slowly changing history of every record in the raw zone."""
    return versions(read_input(spark, source_dir, "raw_lines"))


def changes_by_day(raw_lines: DataFrame) -> DataFrame:
    """``snapshot_date, id, change``: what is new, changed or removed since the previous partition date.

    One window pass per id over its snapshots: each is compared with the one before, and one that the next
    partition date no longer has is removed on that date.
    """
    by_date = Window.orderBy("snapshot_date")  # one row per day
    dates = partition_dates(raw_lines).select("snapshot_date", F.lag("snapshot_date").over(by_date).alias("date_before"),
                                              F.lead("snapshot_date").over(by_date).alias("date_after"))
    w = Window.partitionBy("id").orderBy("snapshot_date")
    values = F.struct(*VALUE_COLUMNS)
    steps = (daily_snapshots(raw_lines).join(F.broadcast(dates), "snapshot_date")
             .select("id", "snapshot_date", "date_before", "date_after",
                     F.lag("snapshot_date").over(w).eqNullSafe(F.col("date_before")).alias("held_before"),
                     F.lead("snapshot_date").over(w).eqNullSafe(F.col("date_after")).alias("held_after"),
                     values.eqNullSafe(F.lag(values).over(w)).alias("same")))
    here = F.when(~F.col("held_before"), "new").when(F.col("date_before").isNotNull() & ~F.col("same"), "changed")
    gone = F.when(~F.col("held_after"), "removed")
    events = F.array(F.struct(F.col("snapshot_date"), F.col("id"), here.alias("change")),
                     F.struct(F.col("date_after").alias("snapshot_date"), F.col("id"), gone.alias("change")))
    return steps.select(F.inline(events)).filter(F.col("change").isNotNull())


def daily_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partition date, ids that are new, changed or removed since the previous date."""
    return changes_by_day(read_input(spark, source_dir, "raw_lines"))


def field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record field: changes across consecutive versions and the ids that had them.

    Changes are summed per id, where the versions already lie together, and then in total.
    """
    w = Window.partitionBy("id").orderBy("version_no")
    differs = [F.count_if(F.col(f"_d_{c}")).alias(c) for c in VALUE_COLUMNS]
    per_id = (record_versions(spark, source_dir)
              .select("id", "version_no", *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(f"_d_{c}") for c in VALUE_COLUMNS])
              .filter(F.col("version_no") > 1).groupBy("id").agg(*differs))
    totals = per_id.agg(*[F.struct(F.coalesce(F.sum(c), F.lit(0)).alias("n_changes"), F.count_if(F.col(c) > 0).alias("n_ids"))
                          .alias(c) for c in VALUE_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c)["n_changes"].alias("n_changes"),
                              F.col(c)["n_ids"].alias("n_ids")) for c in VALUE_COLUMNS])
    return totals.select(F.inline(rows))


def last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored id: the last partition date holding it, and whether today's listings list it."""
    state = read_input(spark, source_dir, "directory_state")
    raw = read_input(spark, source_dir, "raw_lines")
    pages = read_input(spark, source_dir, "list_pages")
    runs = read_input(spark, source_dir, "job_runs")
    ids = state.select("id").filter(F.col("id").isNotNull()).distinct()
    seen = (scan_raw(raw).filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(F.make_date("year", "month", "day")).alias("last_seen_date")))
    listed = manifest(pages, runs).select("id").distinct().withColumn("listed_today", F.lit(True))
    return (ids.join(seen, "id", "left").join(listed, "id", "left")
               .select("id", "last_seen_date", F.coalesce("listed_today", F.lit(False)).alias("listed_today")))


def missing_records(raw_lines: DataFrame) -> DataFrame:
    """Records of days on which a dataset does not hold an id that it holds before and after: as they last stood.

    ``certain`` says whether the next record is the same.  A dataset's dates are numbered, so that a gap shows
    as a jump between an id's neighbouring dates and only what is missing is ever written out.
    """
    dataset, day = ["endpoint", "context"], F.make_date("year", "month", "day")
    dates = raw_lines.select(*dataset, day.alias("date")).distinct()
    dates = dates.withColumn("n", F.row_number().over(Window.partitionBy(*dataset).orderBy("date"))).checkpoint()
    own = [*dataset, day.alias("date"), "landed_at", "value"]
    parsed = read_records(effective_files(raw_lines), "value", RECORD_SCHEMA, own).filter(F.col("id").isNotNull())
    record = F.struct(*RECORD_COLUMNS).alias("record")
    held = latest_per_key(parsed.select(*dataset, "id", "date", "landed_at", "value", record), [*dataset, "id", "date"],
                          ["landed_at", "value"]).join(dates, [*dataset, "date"])
    later = Window.partitionBy(*dataset, "id").orderBy("n")
    gaps = (held.withColumn("next", F.lead("n").over(later)).withColumn("next_record", F.lead("record").over(later))
                .filter(F.col("next") > F.col("n") + 1)
                .select(*dataset, "id", F.col("date").alias("source_date"), "value",
                        F.col("record").eqNullSafe(F.col("next_record")).alias("certain"),
                        F.explode(F.sequence(F.col("n") + 1, F.col("next") - 1)).alias("n")))
    return (gaps.join(dates.withColumnRenamed("date", "missing_date"), [*dataset, "n"])
                .select(*dataset, "id", "missing_date", "source_date", "value", "certain"))


def repair_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records that the raw history lacks, stored by day apart from the fetched ones."""
    folder = f"{new_work_dir(spark, 'history-repair')}/supplied"
    missing_records(read_input(spark, source_dir, "raw_lines")).write.partitionBy("missing_date").parquet(folder)
    schema = ("endpoint string, context string, id string, source_date date, value string, certain boolean, missing_date date")
    return spark.read.schema(schema).parquet(folder).select("endpoint", "context", "id", "missing_date", "source_date",
                                                            "value", "certain")
