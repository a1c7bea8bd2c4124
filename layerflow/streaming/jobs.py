"""Streaming versions of the raw dedup, fetch monitoring, load log, silver upsert and gold summary.

Each job reads its input with ``readStream`` from a folder of Parquet files
(new files are new data) and keeps its progress in a checkpoint under the
shared folder, so a stopped job resumes where it left off.

State that a built-in stateful operator cannot express (a latest-per-key
table fed by two levels of "latest": per file, then per record id) is kept in
a log that micro-batches append to, and in keyed tables of which they rewrite
only the buckets they touch, see ``streaming.state``.  A batch replayed after a failure rewrites the same
version from the same input, and the result never counts a batch twice.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.json_text import parse_object, read_records
from layerflow.operators.dedup import latest_per_key
from layerflow.operators.merge import upsert_by_key
from layerflow.plans.bronze import LOADED, NOT_LOADED, manifest
from layerflow.plans.gold import DIMS
from layerflow.schemas import DETAIL_FETCHES_SCHEMA, RAW_LINES_SCHEMA, RECORD_SCHEMA
from layerflow.session import new_work_dir
from layerflow.sources import rest
from layerflow.sources.inputs import read_input
from layerflow.sources.raw_zone import RECORD_ORDER, WRITE_ORDER
from layerflow.streaming.state import RAW_WRITE_FILES, BatchLog, BucketedTable


# --------------------------------------------------------------------------- helpers


def stage_as_files(df: DataFrame, order_col: str, n_files: int, path: str) -> str:
    """Write rows as ``n_files`` Parquet files split by ranges of ``order_col`` (a replayable feed)."""
    df.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col).write.parquet(path, compression="zstd")
    return path


def stage_feed(df: DataFrame, order_col: str, n_batches: int, path: str) -> tuple[str, int]:
    """A feed for ``n_batches`` micro-batches, written by as many tasks as a shuffle has; and its files per batch."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_batch = max(1, -(-tasks // n_batches))
    return stage_as_files(df, order_col, n_batches * per_batch, path), per_batch


def land_in_steps(df: DataFrame, order_col: str, n_steps: int, path: str) -> Iterator[int]:
    """Append the rows to the feed at ``path`` in steps by ranges of the time ``order_col``; yields after each step.

    Each step filters the input, so rows go to the feed without a shuffle.  Rows without a time come first.
    """
    time, shares = F.col(order_col), [k / n_steps for k in range(1, n_steps)]
    found = df.agg(F.percentile_approx(F.unix_micros(time), shares, 10_000)).first()[0] if shares else None
    cuts = sorted(set(found or []))
    for step, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        rows = df if low is None else df.filter(time >= F.timestamp_micros(F.lit(low)))
        if high is not None:
            rows = rows.filter((time < F.timestamp_micros(F.lit(high))) | time.isNull())
        rows.write.mode("append").options(**RAW_WRITE_FILES).parquet(path)
        yield step


def _run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: As ``files_per_batch``: everything that has landed is one micro-batch.
ALL_FILES = 2**31 - 1


class BatchVersionedState:
    """A table stored as one Parquet folder per micro-batch id; the newest earlier batch is the input."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _batches(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("b") and name[1:].isdigit() and self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
        return sorted(out)

    def before(self, batch_id: int) -> DataFrame:
        earlier = [b for b in self._batches() if b < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/b{earlier[-1]:012d}")

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/b{batch_id:012d}")

    def latest(self) -> DataFrame:
        batches = self._batches()
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/b{batches[-1]:012d}")


#: A write with the id it holds; ``batch`` says which micro-batch brought it or, in the latest records, made it the latest.
WRITE_SCHEMA = T.StructType([RECORD_SCHEMA["id"], *(RAW_LINES_SCHEMA[c] for c in ("file_path", *RECORD_ORDER)),
                             T.StructField("batch", T.LongType())])
#: The log also has each write's time as a number: Parquet keeps its range in every file, which it does not for timestamps,
#: so that reading late writes skips the files of older batches.
LOG_SCHEMA = T.StructType([*WRITE_SCHEMA, T.StructField("time", T.LongType())])
_NEVER = -2**62


def _write_time() -> F.Column:
    """``landed_at`` in microseconds; writes without a time come before all others."""
    return F.coalesce(F.unix_micros("landed_at"), F.lit(_NEVER))


class RawRecordState:
    """All raw writes, and each id's latest record among the files as they stand.

    A text is stored once, when it arrives, and moves once, to the other writes of its id.  The greatest write of an
    id is its latest record unless its file was written again later; which of them were is found from hashes of
    paths and texts.  Only for their ids is the latest record looked for among all files, by paths and texts
    themselves, so hashes that agree by chance change nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.writes = BatchLog(spark, f"{root}/files", LOG_SCHEMA)
        self.latest = BucketedTable(spark, f"{root}/latest", WRITE_SCHEMA, ["id"])
        self.lost = BatchLog(spark, f"{root}/lost", T.StructType([RECORD_SCHEMA["id"]]))
        self.searched = BatchLog(spark, f"{root}/searched", T.StructType([T.StructField("file", T.LongType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Fold a batch of raw writes in; returns the records that became their id's latest, and the ids left without one.

        A file may come to hold another id, or none; the id that it held before then gets an earlier record, if there is one.
        """
        columns, number = WRITE_SCHEMA.fieldNames(), F.lit(batch_id).cast("long")
        ident = parse_object("value", T.StructType([RECORD_SCHEMA["id"]]))["id"]
        times = Observation()
        self.writes.write(batch_id, batch.withColumns({"id": ident, "batch": number, "time": _write_time()})
                                         .observe(times, F.min("time").alias("oldest")))
        new = self.writes.read(batch_id, batch_id).filter(F.col("id").isNotNull()).select(*columns)
        best = latest_per_key(self.latest.read(batch_id).unionByName(new), ["id"], RECORD_ORDER).checkpoint()
        self.lost.write(batch_id, self._written_again(best, batch_id, times.get["oldest"]))
        lost = self.lost.read(batch_id, batch_id)
        touched = self.latest.touched_by(best.filter(F.col("batch") == number).select("id").unionByName(lost))
        after = best.filter(self.latest.bucket().isin(touched))
        if not lost.isEmpty():
            found = self._search(lost, batch_id).withColumn("batch", number)
            after = after.join(lost, "id", "left_anti").unionByName(found.select(*columns))
        self.latest.write(batch_id, after, touched)
        latest = self.latest.read(batch_id + 1, touched)
        kept = latest.select("id").join(lost, "id", "left_semi")
        return _parsed(latest.filter(F.col("batch") == number)), lost.join(kept, "id", "left_anti").checkpoint()

    def _written_again(self, best: DataFrame, batch_id: int, oldest: int | None) -> DataFrame:
        """The ids whose greatest write may not be what its file holds now; ``oldest`` is the first write time in the batch."""
        file, text, time = F.xxhash64("file_path"), F.xxhash64("value"), _write_time()
        writes = self.writes.read(0, batch_id)
        if oldest is not None and oldest != _NEVER:  # writes from before the batch neither replace its own nor each other anew
            writes = writes.filter((F.col("time") >= oldest) | F.col("time").isNull())  # null: logged before the column was there
        writes = writes.select(file.alias("file"), time.alias("time"), text.alias("text"))
        mine = best.select("id", file.alias("_file"), time.alias("_time"), text.alias("_text"))
        later = (F.col("time") > F.col("_time")) | ((F.col("time") == F.col("_time")) & (F.col("text") != F.col("_text")))
        return mine.join(writes, (F.col("file") == F.col("_file")) & later, "left_semi").select("id")

    def _search(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """The latest record of each of the ids among all files as they stand."""
        writes, file = self.writes.read(0, batch_id).select(*WRITE_SCHEMA.fieldNames()), F.xxhash64("file_path")
        self.searched.write(batch_id, writes.join(ids, "id", "left_semi").select(file.alias("file")).distinct())
        near = writes.withColumn("file", file).join(self.searched.read(batch_id, batch_id), "file", "left_semi").drop("file")
        return latest_per_key(latest_per_key(near, ["file_path"], WRITE_ORDER).join(ids, "id", "left_semi"), ["id"], RECORD_ORDER)

    def records(self) -> DataFrame:
        return _parsed(self.latest.read())


def _parsed(files: DataFrame) -> DataFrame:
    return read_records(files, "value", RECORD_SCHEMA, [])


# --------------------------------------------------------------------------- jobs


def raw_dedup_stream(spark: SparkSession, feed: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the latest record per id while raw writes stream in; returns the final state."""
    state = RawRecordState(spark, f"{work}/state")
    stream = spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    _run_to_end(stream.writeStream.foreachBatch(lambda df, k: state.apply(df, k)), f"{work}/checkpoint")
    return state.records()


def stream_raw_dedup(spark: SparkSession, source_dir: str, n_batches: int = 4) -> DataFrame:
    """Replay raw_lines as a stream of ``n_batches`` micro-batches in landed_at order and dedup it."""
    work = new_work_dir(spark, "stream-raw-dedup")
    feed = f"{work}/feed"
    for _ in land_in_steps(read_input(spark, source_dir, "raw_lines"), "landed_at", n_batches, feed):
        records = raw_dedup_stream(spark, feed, work, ALL_FILES)
    return records


def status_class(status) -> F.Column:
    """'2xx'..'5xx' from the status code, 'none' when null, 'other' otherwise."""
    return (F.when(status.isNull(), F.lit("none"))
             .when((status >= 200) & (status < 300), F.lit("2xx"))
             .when((status >= 300) & (status < 400), F.lit("3xx"))
             .when((status >= 400) & (status < 500), F.lit("4xx"))
             .when((status >= 500) & (status < 600), F.lit("5xx"))
             .otherwise(F.lit("other")))


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("status_class", T.StringType()), T.StructField("fetches", T.LongType())])


def fetch_window_stream(spark: SparkSession, feed: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Ten-minute tumbling counts per status class; the running counts live in the state store.

    Each batch emits the windows it changed (update mode) with their full
    counts, which replace the stored rows: replaying a batch writes the same
    values again.
    """
    table = BatchVersionedState(spark, f"{work}/windows", WINDOW_SCHEMA)
    stream = spark.readStream.schema(DETAIL_FETCHES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    counts = (stream.groupBy(F.window("requested_at", "10 minutes").alias("w"),
                             status_class(F.col("status_code")).alias("status_class"))
                    .agg(F.count(F.lit(1)).alias("fetches"))
                    .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "status_class", "fetches"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = table.before(batch_id)
        keys = ["window_start", "status_class"]
        table.write(batch_id, old.join(batch.select(*keys), keys, "left_anti").unionByName(batch))

    _run_to_end(counts.writeStream.outputMode("update").foreachBatch(merge), f"{work}/checkpoint")
    return table.latest()


def stream_fetch_status_windows(spark: SparkSession, source_dir: str, n_batches: int = 4) -> DataFrame:
    """Replay detail_fetches as a stream and count fetches per ten-minute window and status class."""
    work = new_work_dir(spark, "stream-fetch-windows")
    feed, per_batch = stage_feed(read_input(spark, source_dir, "detail_fetches"), "requested_at", n_batches, f"{work}/feed")
    return fetch_window_stream(spark, feed, work, per_batch)


def load_log_stream(spark: SparkSession, listing: DataFrame, feed: str, work: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Load log kept while detail answers stream in: once loaded, an id stays loaded.

    Loaded (run, id) pairs are deduplicated in the state store and appended to
    a Parquet sink, whose commit log makes each pair land exactly once; the log
    is the listing joined to the pairs seen so far.
    """
    stream = spark.readStream.schema(DETAIL_FETCHES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    pairs = (stream.select("run_id", rest.loaded_body_id(F.col("status_code"), F.col("body")).alias("id"))
                   .filter(F.col("id").isNotNull()).dropDuplicates(["run_id", "id"]))
    sink = f"{work}/loaded"
    _run_to_end(pairs.writeStream.format("parquet").option("path", sink), f"{work}/checkpoint")
    loaded = spark.read.schema("run_id long, id string").parquet(sink).distinct().withColumn("_loaded", F.lit(True))
    listed = (listing.groupBy("run_id", "id")
                     .agg(F.min("page").alias("page"), F.first("endpoint").alias("endpoint"),
                          F.first("context").alias("context"), F.first("search_datetime").alias("search_datetime")))
    return (listed.join(loaded, ["run_id", "id"], "left")
                  .select("run_id", "endpoint", "context", "id", "page", "search_datetime",
                          F.when(F.col("_loaded"), F.lit(LOADED)).otherwise(F.lit(NOT_LOADED)).alias("load_status")))


def stream_load_log(spark: SparkSession, source_dir: str, n_batches: int = 4) -> DataFrame:
    """Replay detail_fetches as a stream against the current manifests; return the final log."""
    work = new_work_dir(spark, "stream-load-log")
    listing = manifest(read_input(spark, source_dir, "list_pages"), read_input(spark, source_dir, "job_runs"))
    feed, per_batch = stage_feed(read_input(spark, source_dir, "detail_fetches"), "requested_at", n_batches, f"{work}/feed")
    return load_log_stream(spark, listing, feed, work, per_batch)


class KeyedTableState:
    """The keyed table: version 0 is the table at the start, version ``k + 1`` what batch ``k`` made of it."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.table = BucketedTable(spark, f"{root}/table", initial.schema, ["id"])
        if not self.table.batches():
            self.table.write(0, initial, list(range(self.table.n_buckets)))

    def apply(self, records: DataFrame, gone: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Upsert the records; returns the rows of the buckets that this touches, before and after.

        The ids in ``gone``, whose last raw record is gone, get back the rows they had at the start.
        """
        touched = self.table.touched_by(records.select("id").unionByName(gone))
        before = self.table.read(batch_id + 1, touched)
        restored = self.table.read(1, touched).join(gone, "id", "left_semi")
        self.table.write(batch_id + 1, upsert_by_key(before.join(gone, "id", "left_anti"), records, ["id"])
                         .unionByName(restored), touched)
        return before, self.table.read(batch_id + 2, touched)


class SummaryState:
    """Distinct ids per group, kept by counting how many rows each group has of each id."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        dims = [initial.schema[c] for c in DIMS]
        rows, ids = T.StructField("n_rows", T.LongType()), T.StructField("n_ids", T.LongType())
        self.members = BucketedTable(spark, f"{root}/members", T.StructType([*dims, initial.schema["id"], rows]), DIMS)
        self.groups = BucketedTable(spark, f"{root}/groups", T.StructType([*dims, ids, rows]), DIMS)
        if not self.groups.batches():
            self._change(initial.select(*DIMS, "id", F.lit(1).alias("n")), 0)

    def apply(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        """Take rows out of their groups and put those that replace them into theirs; rows in both change nothing."""
        self._change(before.select(*DIMS, "id", F.lit(-1).alias("n"))
                           .unionByName(after.select(*DIMS, "id", F.lit(1).alias("n"))), batch_id + 1)

    def _change(self, rows: DataFrame, version: int) -> None:
        changes = (rows.groupBy(*DIMS, "id").agg(F.sum("n").alias("change")).filter(F.col("change") != 0)).checkpoint()
        touched = self.groups.touched_by(changes)
        members = (self.members.read(version, touched).withColumn("change", F.lit(0).cast("long"))
                       .unionByName(changes.withColumn("n_rows", F.lit(0).cast("long")))
                       .groupBy(*DIMS, "id").agg(F.sum("n_rows").alias("old"), F.sum("change").alias("change"))
                       .withColumn("n_rows", F.col("old") + F.col("change")).checkpoint())
        self.members.write(version, members.filter(F.col("n_rows") > 0), touched)
        entered = (F.col("n_rows") > 0).cast("long") - (F.col("old") > 0).cast("long")
        moved = (members.filter(F.col("change") != 0).groupBy(*DIMS)
                        .agg(F.sum(F.when(F.col("id").isNotNull(), entered).otherwise(0)).alias("n_ids"),
                             F.sum("change").alias("n_rows")))
        groups = (self.groups.read(version, touched).unionByName(moved).groupBy(*DIMS)
                      .agg(F.sum("n_ids").alias("n_ids"), F.sum("n_rows").alias("n_rows")).filter(F.col("n_rows") > 0))
        self.groups.write(version, groups, touched)

    def summary(self) -> DataFrame:
        return self.groups.read().select(*DIMS, F.col("n_ids").alias("quantity_of_breweries"))


def silver_upsert_stream(spark: SparkSession, initial: DataFrame, feed: str, work: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Upsert raw writes into the keyed table per micro-batch; returns the final table.

    A record is only ever replaced by one that is later by partition date, write time and text.
    """
    raw, table = RawRecordState(spark, f"{work}/state"), KeyedTableState(spark, work, initial)
    stream = spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    _run_to_end(stream.writeStream.foreachBatch(lambda batch, k: table.apply(*raw.apply(batch, k), k)), f"{work}/checkpoint")
    return table.table.read()


def gold_refresh_stream(spark: SparkSession, initial: DataFrame, feed: str, work: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Keep the gold summary while raw writes are upserted into the keyed table; returns the final summary.

    A batch changes only the groups that its records leave or enter.
    """
    raw, table = RawRecordState(spark, f"{work}/state"), KeyedTableState(spark, work, initial)
    summary = SummaryState(spark, f"{work}/summary", initial)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        summary.apply(*table.apply(*raw.apply(batch, batch_id), batch_id), batch_id)

    stream = spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed)
    _run_to_end(stream.writeStream.foreachBatch(refresh), f"{work}/checkpoint")
    return summary.summary()


def stream_silver_upsert(spark: SparkSession, source_dir: str, n_batches: int = 4) -> DataFrame:
    """Replay raw_lines as a stream of micro-batches upserted into directory_state."""
    work = new_work_dir(spark, "stream-silver")
    feed, initial = f"{work}/feed", read_input(spark, source_dir, "directory_state")
    for _ in land_in_steps(read_input(spark, source_dir, "raw_lines"), "landed_at", n_batches, feed):
        table = silver_upsert_stream(spark, initial, feed, work, ALL_FILES)
    return table


def stream_gold_refresh(spark: SparkSession, source_dir: str, n_batches: int = 4) -> DataFrame:
    """Replay raw_lines as a stream through the keyed table into the gold summary."""
    work = new_work_dir(spark, "stream-gold")
    feed, initial = f"{work}/feed", read_input(spark, source_dir, "directory_state")
    for _ in land_in_steps(read_input(spark, source_dir, "raw_lines"), "landed_at", n_batches, feed):
        summary = gold_refresh_stream(spark, initial, feed, work, ALL_FILES)
    return summary
