"""Streaming jobs end in the same state as their batch counterparts."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerflow.plans import bronze, gold, silver
from layerflow.schemas import RAW_LINES_SCHEMA, RECORD_SCHEMA
from layerflow.sources.inputs import read_input
from layerflow.streaming import jobs

from conftest import rows_of

T0 = datetime(2026, 9, 3, tzinfo=timezone.utc)


def test_stream_raw_dedup_equals_batch_rebuild(spark, odd):
    assert rows_of(jobs.stream_raw_dedup(spark, odd, n_batches=5)) == rows_of(silver.rebuild_from_history(spark, odd))


def test_stream_silver_upsert_equals_batch_curate(spark, sf):
    assert rows_of(jobs.stream_silver_upsert(spark, sf, n_batches=4)) == rows_of(silver.curate(spark, sf))


def test_stream_load_log_equals_batch_log(spark, sf):
    assert rows_of(jobs.stream_load_log(spark, sf, n_batches=4)) == rows_of(bronze.bronze_load_log(spark, sf))


def test_stream_windows_equal_batch_counts(spark, sf):
    f = read_input(spark, sf, "detail_fetches")
    batch = (f.groupBy(F.window("requested_at", "10 minutes").alias("w"),
                       jobs.status_class(F.col("status_code")).alias("status_class"))
              .agg(F.count(F.lit(1)).alias("fetches"))
              .select(F.col("w.start"), F.col("w.end"), "status_class", "fetches"))
    assert rows_of(jobs.stream_fetch_status_windows(spark, sf, n_batches=3)) == rows_of(batch)


class Stopped(Exception):
    """Raised in the middle of a batch, as if the job had been stopped there."""


def test_gold_refresh_equals_batch_summary_in_any_batches(spark, odd):
    want = rows_of(gold.summary(silver.curate(spark, odd)))
    assert rows_of(jobs.stream_gold_refresh(spark, odd, n_batches=1)) == want
    assert rows_of(jobs.stream_gold_refresh(spark, odd, n_batches=3)) == want


def test_a_stopped_refresh_resumes_without_counting_twice(spark, odd, tmp_path, monkeypatch):
    state = read_input(spark, odd, "directory_state")
    feed = jobs.stage_as_files(read_input(spark, odd, "raw_lines"), "landed_at", 3, str(tmp_path / "feed"))
    work = str(tmp_path / "work")
    change = jobs.SummaryState._change

    def stop_in_second_batch(self, rows, version):
        change(self, rows, version)
        if version == 2:  # the batch's tables are written, but Spark does not know yet
            raise Stopped

    monkeypatch.setattr(jobs.SummaryState, "_change", stop_in_second_batch)
    with pytest.raises(Exception, match="Stopped"):
        jobs.gold_refresh_stream(spark, state, feed, work)
    monkeypatch.undo()
    want = rows_of(gold.summary(silver.curate(spark, odd)))
    assert rows_of(jobs.gold_refresh_stream(spark, state, feed, work)) == want
    assert rows_of(jobs.gold_refresh_stream(spark, state, feed, work)) == want  # nothing new: nothing changes


def record(ident, kind, **more):
    return json.dumps({"id": ident, "brewery_type": kind, **more}) if ident else "{"


def test_records_move_between_groups(spark, tmp_path):
    """Each write is a batch of its own; expected summaries are written out by hand."""
    def write(n, name, day, value):
        place = f"bronze-layer/e/raw-data/c/year=2026/month=9/day={day}/{name}.json"
        return place, "e", "c", 2026, 9, day, T0 + timedelta(hours=n), value
    steps = [(write(0, "a", 2, record("a", "micro")), {"micro": 1, "bar": 1, "old": 1}),
             (write(1, "a", 1, record("a", "large")), {"micro": 1, "bar": 1, "old": 1}),  # late, for an older day
             (write(2, "b", 2, record("b", "micro")), {"micro": 2}),  # both stored rows of b are replaced
             (write(3, "a", 2, record(None, None)), {"micro": 1, "large": 1}),  # back to the older day's file
             (write(4, "b", 2, record("c", "micro")), {"micro": 1, "large": 1, "bar": 1, "old": 1}),  # b as it was stored
             (write(5, "a", 1, record("c", "large")), {"micro": 1, "bar": 1, "old": 1, "none": 0})]
    stored = [("b", "bar"), ("b", "old"), (None, "none")]
    state = spark.createDataFrame([(i, None, t, *[None] * 13) for i, t in stored], RECORD_SCHEMA)
    for n, (row, want) in enumerate(steps):
        spark.createDataFrame([row], RAW_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        got = jobs.gold_refresh_stream(spark, state, str(tmp_path / "feed"), str(tmp_path / "work"))
        assert {r.brewery_type: r.quantity_of_breweries for r in got.collect()} == {"none": 0, **want}, n


def raw_write(n, name, day, value, hour=None):
    return f"e/day={day}/{name}.json", "e", "c", 2026, 9, day, T0 + timedelta(hours=n if hour is None else hour), value


def test_only_records_that_became_the_latest_travel_on(spark, tmp_path):
    """Late writes for older days change no record; of two texts written to a file at once, the greater one stands."""
    state = jobs.RawRecordState(spark, str(tmp_path))
    steps = [([raw_write(0, "a", 2, record("a", "micro")), raw_write(0, "b", 2, record("b", "micro"))], {"a": "micro", "b": "micro"}, set()),
             ([raw_write(1, "a", 1, record("a", "large")), raw_write(1, "b", 3, record("b", "large"))], {"b": "large"}, set()),
             ([raw_write(2, "b", 3, record("x", "bar"), hour=1)], {"x": "bar", "b": "micro"}, set()),
             ([raw_write(3, "a", 2, "{"), raw_write(3, "a", 1, "{")], {}, {"a"})]
    for n, (rows, want, gone) in enumerate(steps):
        records, without = state.apply(spark.createDataFrame(rows, RAW_LINES_SCHEMA), n)
        assert {r.id: r.brewery_type for r in records.collect()} == want, n
        assert {r.id for r in without.collect()} == gone, n


def test_older_batches_are_skipped_when_rewritten_files_are_looked_for(spark, tmp_path):
    """Only writes from the batch's first write time on matter; their times lie in the log so that Parquet can leave out the rest."""
    state = jobs.RawRecordState(spark, str(tmp_path))
    for n in (0, 1):
        state.apply(spark.createDataFrame([raw_write(n, str(n), 1, record(str(n), "micro"))], RAW_LINES_SCHEMA), n)
    plan = state._written_again(state.latest.read(), 1, 5)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time,5)" in plan
    for file in (tmp_path / "files").rglob("*.parquet"):
        groups = pq.ParquetFile(file).metadata
        assert all(groups.row_group(k).column(groups.num_columns - 1).statistics.has_min_max for k in range(groups.num_row_groups))


def test_empty_batches_and_writes_without_a_time(spark, tmp_path):
    """The first batch is logged as it was before the log had the times as numbers."""
    state = jobs.RawRecordState(spark, str(tmp_path))
    log = jobs.BatchLog(spark, f"{tmp_path}/files", jobs.WRITE_SCHEMA)
    timeless = (*raw_write(0, "c", 2, record("c", "bar"))[:6], None, record("c", "bar"))
    steps = [([raw_write(5, "a", 2, record("a", "micro"))], {"a": "micro"}, set()), ([], {}, set()),
             ([raw_write(3, "a", 2, record("b", "large"))], {}, {"b"}),  # arrives late: the file holds a since
             ([timeless], {"c": "bar"}, set())]
    for n, (rows, want, gone) in enumerate(steps):
        records, without = state.apply(spark.createDataFrame(rows, RAW_LINES_SCHEMA), n)
        assert ({r.id: r.brewery_type for r in records.collect()}, {r.id for r in without.collect()}) == (want, gone), n
        if n == 0:
            log.write(0, spark.createDataFrame(log.read(0, 0).collect(), jobs.WRITE_SCHEMA))


def test_writes_land_in_steps_by_time_without_a_shuffle(spark, tmp_path, monkeypatch):
    rows = [raw_write(n % 10, str(n), 1, "{}") for n in range(40)]
    df, seen = spark.createDataFrame(rows, RAW_LINES_SCHEMA), []
    for name in ("repartition", "repartitionByRange", "sort", "orderBy"):
        monkeypatch.delattr(type(df), name)
    for _ in jobs.land_in_steps(df, "landed_at", 3, str(tmp_path / "feed")):
        landed = {r.file_path: r.landed_at for r in spark.read.parquet(str(tmp_path / "feed")).collect()}
        new = [landed[p] for p in landed.keys() - {p for step in seen for p in step[0]}]
        assert not seen or min(new) > seen[-1][1]
        seen.append((set(landed), max(new)))
    assert len(seen) == 3 and len(landed) == 40


def test_a_text_that_is_written_daily_is_stored_once(spark, tmp_path):
    """2,700 texts of 512 random characters, each written on one day or on six; a tenth of the writes hold one placeholder."""
    def stored(n_days):
        n, root = F.when(F.col("id") % 10 == 0, 0).otherwise(F.col("id") % 3000), f"{tmp_path}/{n_days}"
        text = F.concat(*[F.sha2(F.concat_ws("-", n, F.lit(k)), 256) for k in range(8)])
        writes = spark.range(3000 * n_days, numPartitions=1).select(
            F.lit("e/a.json").alias("file_path"), F.lit("e").alias("endpoint"), F.lit("c").alias("context"), F.lit(2026).alias("year"),
            F.lit(9).alias("month"), F.lit(1).alias("day"), F.lit(T0).alias("landed_at"), text.alias("value"))
        list(jobs.land_in_steps(writes, "landed_at", 1, f"{root}/feed"))
        jobs.BatchLog(spark, f"{root}/log", RAW_LINES_SCHEMA).write(0, writes)
        return [sum(f.stat().st_size for f in (tmp_path / str(n_days) / part).rglob("*.parquet")) for part in ("feed", "log")]
    assert all(six < 1.5 * one for one, six in zip(stored(1), stored(6)))


def test_stream_resumes_without_double_counting(spark, sf, tmp_path):
    feed = jobs.stage_as_files(read_input(spark, sf, "detail_fetches"), "requested_at", 4, str(tmp_path / "feed"))
    work = str(tmp_path / "work")
    first = rows_of(jobs.fetch_window_stream(spark, feed, work))
    again = rows_of(jobs.fetch_window_stream(spark, feed, work))  # restart on the same checkpoint
    assert first == again


@pytest.mark.parametrize("stream", [
    jobs.raw_dedup_stream, lambda spark, *a: jobs.silver_upsert_stream(spark, spark.createDataFrame([], RECORD_SCHEMA), *a),
    lambda spark, *a: jobs.gold_refresh_stream(spark, spark.createDataFrame([], RECORD_SCHEMA), *a)])
def test_a_batch_stores_only_its_own_files(spark, tmp_path, stream):
    """Texts that earlier batches stored are not written again."""
    for day in (1, 2):
        rows = [(f"e/day={day}/{n}.json", "e", "c", 2026, 9, day, T0 + timedelta(days=day), record(str(n), "bar")) for n in range(40)]
        spark.createDataFrame(rows, RAW_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    assert stream(spark, str(tmp_path / "feed"), str(tmp_path / "work")).count() in (1, 40)
    assert spark.read.parquet(str(tmp_path / "work/state/files/b000000000001")).count() == 40
