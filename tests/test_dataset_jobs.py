"""Jobs that look at each dataset on its own, on small folders whose results are written out by hand."""

from small_tables import T0, body, fetch, listing, raw, run, stored, write

from layerflow.plans import datasets, silver


def test_records_go_when_no_dataset_lists_them(spark, tmp_path):
    listed = [*listing(1, "x", body({"id": "a"}, {"id": "old"}), body()), *listing(2, "x", body({"id": "a"}), body()),
              *listing(3, "x", body({"id": "a"}, {"id": "half"}), "error"),  # incomplete: the run before it counts
              *listing(4, "y", body({"id": "both"}), body()), *listing(5, "z", "error")]
    files = [raw("x", 29, n, f'{{"id":"{n}"}}') for n in ("a", "old", "both", "half", "unknown")]
    files += [raw("y", 29, n, f'{{"id":"{n}"}}') for n in ("both", "old")] + [raw("z", 29, "unknown", '{"id":"unknown"}')]
    files += [raw("x", 28, "moved", '{"id":"moved"}'), raw("x", 28, "moved", '{"id":"other"}', T0)]
    names = ["a", "old", "old", "both", "half", "unknown", "never fetched", "moved", None, None]
    folder = write(spark, tmp_path, list_pages=listed, raw_lines=files, directory_state=[stored(n) for n in names],
                   job_runs=[run(1, "x", 1), run(2, "x", 2), run(3, "x", 3), run(4, "y")])
    left = [r.id for r in silver.retire_unlisted(spark, folder).collect()]
    assert sorted(left, key=str) == sorted(["a", "both", "unknown", "never fetched", "moved", None, None], key=str)


def test_text_columns_are_refilled_from_the_raw_history(spark, tmp_path):
    files = [raw("x", 28, "a", '{"id":"a","country":"Old","state":"s"}'),
             raw("x", 29, "a", '{"id":"a","country":{"code": 1.50},"state":null,"name":"other"}'),
             raw("x", 29, "b", '{"id":"b","country":""}')]
    state = [stored("a", name="kept", country=1, state=2), stored("a", country=3), stored("b", state=4), stored("c", country=5), stored(None)]
    folder = write(spark, tmp_path, raw_lines=files, directory_state=state)
    result = silver.migrate_to_text(spark, folder)
    assert result.schema["country"].dataType.simpleString() == result.schema["state"].dataType.simpleString() == "string"
    assert result.count() == 5
    assert {(r.id, r.name, r.country, r.state) for r in result.collect()} == {
        (None, None, None, None), ("a", "kept", '{"code": 1.50}', "2"), ("a", None, '{"code": 1.50}', None),
        ("b", None, "", "4"), ("c", None, "5", None)}


def test_gaps_are_filled_from_the_listing(spark, tmp_path):
    pages = listing(1, "x", '[{"id":"a","phone":1.50}, {"id":"b","phone": 2.0, "tags":[{"id":"z"}]}, 7, {"id":""}]',
                    '[{"id":"b","phone":3}, {"id":"c"}]', "[]")
    fetches = [fetch(1, 1, "x", "a", '{"id":"a","phone":"first"}'), fetch(2, 1, "x", "q", '{"id":"a","phone":"last"}'),
               fetch(3, 1, "x", "b", '{"id":"b"}', 404), fetch(4, 2, "x", "c", '{"id":"c","phone":"other run"}')]
    folder = write(spark, tmp_path, list_pages=pages, detail_fetches=fetches, job_runs=[run(1, "x")])
    assert sorted((r.id, r.phone, r.origin) for r in datasets.filled_records(spark, folder).fillna("none", ["phone"]).collect()) == [
        ("a", "last", "detail"), ("b", "2.0", "listing"), ("c", "none", "listing")]


def test_each_dataset_has_its_own_summary(spark, tmp_path):
    def value(ident, kind):
        return f'{{"id":"{ident}","brewery_type":"{kind}"}}'
    files = [raw("x", 29, "a", value("a", "micro")), raw("y", 29, "a", value("a", "micro")), raw("x", 29, "n", "{"),
             raw("x", 30, "b", value("b", "bar"), T0.replace(hour=23)), raw("x", 28, "c", value("a", "large"))]
    fetches = [fetch(1, 1, "x", "b", value("b", "micro")), fetch(2, 1, "x", "d", value("d", "micro"), 500),
               fetch(3, 9, "x", "e", value("e", "micro"))]  # b replaces the day's file although that is newer; run 9 is unknown
    folder = write(spark, tmp_path, raw_lines=files, detail_fetches=fetches, job_runs=[run(1, "x")])
    assert sorted((r.context, r.brewery_type, r.quantity_of_breweries) for r in datasets.dataset_summaries(spark, folder).collect()) == [
        ("x", "micro", 2), ("y", "micro", 1)]


def test_landed_files_are_worked_out_once(spark, tmp_path, monkeypatch):
    """Lines and index are written from the stored files, not each from the raw zone's whole history."""
    store, inputs = datasets.write_files, []
    monkeypatch.setattr(datasets, "write_files", lambda files, root: inputs.extend(files.inputFiles()) or store(files, root))
    lines = [raw("x", 29, "a", '{"id":"a"}'), raw("x", 30, "a", '{"id":"a","city":"C"}'), raw("x", 30, "n", "{"), raw("x", 30, "m", "{}")]
    folder = write(spark, tmp_path, raw_lines=lines, detail_fetches=[], job_runs=[run(1, "x")])
    assert [(r.city, r.quantity_of_breweries) for r in datasets.dataset_summaries(spark, folder).collect()] == [("C", 1)]
    assert inputs and not any("raw_lines" in f for f in inputs)
    files = datasets.with_landed(*(datasets.read_input(spark, folder, t) for t in ("raw_lines", "detail_fetches", "job_runs")))
    assert not any("detail_fetches" in f for f in files.inputFiles())  # landed objects are worked out once too
    datasets.write_files(files, f"{folder}/zone")
    assert datasets.build_dataset_tables(spark, f"{folder}/zone", f"{folder}/built") == 2  # files without an id
