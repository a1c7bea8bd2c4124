"""What late writes change in past summaries, against summaries computed date by date."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from layerflow.plans.gold import backfill_summaries, history_backfill, restated_summaries, stored_history
from layerflow.schemas import RAW_LINES_SCHEMA, RECORD_SCHEMA


def summary_as_of(state, writes, day):
    """Distinct ids per type from each file's latest write and each id's latest file."""
    files = {}
    for path, partition, landed, value in writes:
        if partition <= day:
            files[path] = max(files.get(path, (datetime.min, "", partition)), (landed, value, partition))
    latest = {}
    for landed, value, partition in files.values():
        try:
            record = json.loads(value)
        except ValueError:
            continue
        if record.get("id") is not None:
            latest[record["id"]] = max(latest.get(record["id"], (date.min, datetime.min, "")), (partition, landed, value))
    rows = {(i, t) for i, t in state if i not in latest} | {(i, json.loads(v[2]).get("brewery_type")) for i, v in latest.items()}
    return {t: len({i for i, u in rows if u == t and i is not None}) for _, t in rows}


def check(spark, state, writes):
    rows = [(path, "e", "c", p.year, p.month, p.day, landed.replace(tzinfo=timezone.utc), value) for path, p, landed, value in writes]
    table = spark.createDataFrame([(i, None, t, *[None] * 13) for i, t in state], RECORD_SCHEMA)
    got = restated_summaries(table, spark.createDataFrame(rows, RAW_LINES_SCHEMA)).collect()
    want = []
    for day in sorted({p for _, p, _, _ in writes}):
        known = [w for w in writes if (w[2] - timedelta(hours=3)).date() <= day]
        before, now = summary_as_of(state, known, day), summary_as_of(state, writes, day)
        want += [(day, t, before.get(t, 0), now.get(t, 0)) for t in before.keys() | now.keys() if before.get(t, 0) != now.get(t, 0)]
    key = lambda r: (r[0], r[1] or "")
    assert sorted(((r.snapshot_date, r.brewery_type, r.published, r.restated) for r in got), key=key) == sorted(want, key=key)
    assert all(r.delta == r.restated - r.published != 0 for r in got)
    return want


def test_a_late_write_changes_the_dates_until_the_next_record(spark):
    days = [date(2026, 9, d) for d in (1, 2, 3, 4)]
    on_time = [(f"p{d}", d, datetime(d.year, d.month, d.day, 12), '{"id":"a","brewery_type":"micro"}') for d in (days[0], days[3])]
    late = [("p2", days[1], datetime(2026, 9, 4, 2), '{"id":"a","brewery_type":"large"}')]  # still the 3rd on the run clock
    other = [("q3", days[2], datetime(2026, 9, 3, 12), '{"id":"b","brewery_type":"bar"}')]
    assert sorted(check(spark, [], on_time + late + other)) == [(days[1], "large", 0, 1), (days[1], "micro", 1, 0)]
    assert check(spark, [("a", "micro")], on_time) == []


def test_random_histories(spark):
    rnd = random.Random(7)
    found = 0
    for _ in range(4):
        writes = []
        for _ in range(60):
            day = rnd.randrange(1, 8)
            landed = datetime(2026, 9, day, 12) + timedelta(days=rnd.choice([0, 0, 0, 1, 2, 5]), minutes=rnd.randrange(900))
            ident, kind = rnd.choice("abcd"), rnd.choice(["micro", "large", None])
            value = rnd.choice([json.dumps({"id": ident, "brewery_type": kind})] * 5 + ['{"id":', '{"name":"x"}'])
            writes.append((f"{rnd.choice('abcd')}{day}", date(2026, 9, day), landed, value))
        found += len(check(spark, [("a", "micro"), ("a", "large"), ("a", "large"), ("e", "bar"), (None, "bar")], writes))
    assert found > 10


def test_repeated_writes_and_ids_count_once(spark):
    days = [date(2026, 9, d) for d in (1, 2, 3)]
    writes = [("p1", days[0], datetime(2026, 9, 1, 12), '{"id":"a","brewery_type":"micro"}'),
              ("p1", days[0], datetime(2026, 9, 3, 12), '{"id":"b"}'),  # the file comes to hold another id
              ("q2", days[1], datetime(2026, 9, 2, 12), '{"id":"a"}'), ("r3", days[2], datetime(2026, 9, 4, 12), '{"id":null}'),
              ("s3", days[2], datetime(2026, 9, 5, 12), "{")]
    stored = [("a", "bar"), ("a", "bar"), ("a", "old"), (None, "none")]
    once = check(spark, stored, writes)
    assert once and check(spark, stored, writes * 2) == once
    assert check(spark, stored, writes[3:] * 2) == []  # late files without an id change nothing


def test_the_history_is_read_once_for_its_records_and_once_for_its_dates(spark, odd):
    state, raw = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("directory_state", "raw_lines"))
    plan = backfill_summaries(state, raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [file_path") == 2


def test_a_stopped_backfill_goes_on_where_it_was(spark, odd, tmp_path):
    want = sorted(map(str, history_backfill(spark, odd).collect()))
    out = tmp_path / "snapshots"
    assert sorted(map(str, stored_history(spark, odd, str(out)).collect())) == want
    written = {p: p.stat().st_mtime_ns for p in out.rglob("*.parquet")}
    one = min(p.parent for p in written)
    one.rename(tmp_path / "lost")  # as if the job had stopped before this date
    assert sorted(map(str, stored_history(spark, odd, str(out)).collect())) == want
    again = {p for p in out.rglob("*.parquet") if written.get(p) != p.stat().st_mtime_ns}
    assert {p.parent for p in again} == {one}
