"""Jobs that mend stored records, on small folders whose results are written out by hand."""

import json
from datetime import date, timedelta

from small_tables import T0, raw, stored, write

from layerflow.plans import gold, history, operations, quality, silver


def value(ident, **more):
    return json.dumps({"id": ident, **more})


def test_one_row_per_id(spark, tmp_path):
    rows = [stored("a", name="x"), stored("a", name="x", city=""), stored("b", name="x"), stored("b", name="y"), stored("b", name="x"),
            stored("c", city="z", country=10), stored("c", city="z", country=9), stored(None, name="n"), stored("A")]
    folder = write(spark, tmp_path, directory_state=rows)
    kept = silver.repair_keys(spark, folder)
    assert sorted((r.id, r.name, r.city, r.country) for r in kept.collect()) == [
        ("A", None, None, None), ("a", "x", "", None), ("b", "y", None, None), ("c", None, "z", 10)]
    assert sorted(map(str, silver.one_row_per_id(kept).collect())) == sorted(map(str, kept.collect()))


def test_missing_days_are_supplied_from_the_day_before(spark, tmp_path):
    files = [raw("x", 1, "a", value("a", name="1")), raw("x", 4, "a", value("a", name="1", extra=1)), raw("x", 6, "a", value("a", name="2")),
             *[raw("x", day, "b", value("b")) for day in (2, 3, 5)], raw("y", 3, "a", value("a")), raw("x", 7, "a", "{")]
    folder = write(spark, tmp_path, raw_lines=files)
    days = [date(2026, 9, d) for d in range(8)[1:]]
    assert sorted((r.context, r.id, r.missing_date, r.source_date, r.value, r.certain)
                  for r in history.repair_history(spark, folder).collect()) == [
        ("x", "a", days[1], days[0], files[0][-1], True), ("x", "a", days[2], days[0], files[0][-1], True),
        ("x", "a", days[4], days[3], files[1][-1], False), ("x", "b", days[3], days[2], files[4][-1], True)]


def test_positions(spark, tmp_path):
    def place(ident, lat, lon, city="C"):
        return raw("x", 1, ident, value(ident, latitude=lat, longitude=lon, city=city, state_province="S"))
    files = [place("a", "40", "-80"), place("b", "41", "-81"), place("c", "-80.5", "40.5", " C "), place("d", None, None),
             place("e", "-120", "50", "D"), place("f", "x", "1", "E"), place("g", "10", "20", ""), place("h", "42", "-80")]
    folder = write(spark, tmp_path, raw_lines=files)
    got = {r.id: (r.latitude, r.longitude, r.origin) for r in quality.coordinate_repair(spark, folder).collect()}
    # the centre is the median of a, b, c as given, and h
    assert got == {"a": (40.0, -80.0, "given"), "b": (41.0, -81.0, "given"), "c": (40.5, -80.5, "exchanged"),
                   "d": (40.5, -80.0, "city"), "e": (50.0, -120.0, "exchanged"), "f": (None, None, "none"),
                   "g": (10.0, 20.0, "given"), "h": (42.0, -80.0, "given")}


def test_duplicates_become_one_record(spark, tmp_path):
    files = [raw("x", 2, "b", value("b", name="One", postal_code="12345", phone="5550001111", city="new")),
             raw("x", 1, "a", value("a", name="one!", postal_code="12345-6", city="old", brewery_type="bar")),
             raw("x", 1, "c", value("c", phone="(555) 000-1111")), raw("x", 1, "d", value("d", name="Other", city=" "))]
    folder = write(spark, tmp_path, raw_lines=files)
    master = quality.master_directory(spark, folder)
    assert sorted((r.id, r.merged_ids, r.name, r.city, r.brewery_type) for r in master.collect()) == [
        ("a", ["a", "b", "c"], "One", "new", None), ("d", ["d"], "Other", " ", None)]
    assert sum(r.quantity_of_breweries for r in gold.summary(master).collect()) == 2


def test_summary_age_follows_the_chain_of_runs(spark, tmp_path):
    def run(ident, task, start, end, result="SUCCESS"):
        at = [None if h is None else T0.replace(day=1, hour=3) + timedelta(hours=h) for h in (start, end)]
        return ident, "e", "x", task, 1, at[0], at[1], result, None, None
    # hours after the first local midnight
    runs = [run(1, "gold", 0, 1), run(2, "bronze", 1, 2), run(3, "silver", 2, 3), run(4, "gold", 3, 4), run(5, "bronze", 25, 30),
            run(6, "silver", 26, 29), run(7, "gold", 29, 49), run(8, "silver", 50, 51, "FAILED"), run(9, "silver", 52, 53),
            run(10, "gold", 53, 54, None), run(11, "gold", 100, None)]
    got = operations.gold_freshness(spark, write(spark, tmp_path, job_runs=runs)).orderBy("snapshot_date").collect()
    days = [date(2026, 9, d) for d in range(1, 6)]
    assert [(r.snapshot_date, r.gold_run, r.data_date, r.age_days) for r in got] == [
        (days[0], 4, days[0], 0), (days[1], 4, days[0], 1), (days[2], 7, days[0], 2), (days[3], 7, days[0], 3), (days[4], 7, days[0], 4)]
