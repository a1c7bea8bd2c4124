import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from layerflow.plans import bronze
from layerflow.schemas import DETAIL_FETCHES_SCHEMA, JOB_RUNS_SCHEMA, LIST_PAGES_SCHEMA
from layerflow.sources import rest

T0 = datetime(2026, 9, 30, 4, 0, tzinfo=timezone.utc)


def pages_df(spark, pages, run_id=1):
    rows = []
    for i, (page, status, body) in enumerate(pages):
        rows.append((100 + i, run_id, "api.example", "breweries", page, 200, T0 + timedelta(seconds=i), status,
                     body if isinstance(body, str) or body is None else json.dumps(body)))
    return spark.createDataFrame(rows, LIST_PAGES_SCHEMA)


def runs_df(spark, run_ids=(1,)):
    return spark.createDataFrame([(r, "api.example", "breweries", "bronze", 1, T0, None, None, None, None)
                                  for r in run_ids], JOB_RUNS_SCHEMA)


def fetches_df(spark, answers, run_id=1):
    rows = [(500 + i, run_id, "api.example", "breweries", rid, 1, T0 + timedelta(minutes=1, seconds=i), status, 10,
             body if isinstance(body, str) or body is None else json.dumps(body))
            for i, (rid, status, body) in enumerate(answers)]
    return spark.createDataFrame(rows, DETAIL_FETCHES_SCHEMA)


def obj(i):
    return {"id": i}


def test_short_page_does_not_end_listing(spark):
    pages = pages_df(spark, [(1, 200, [obj("a"), obj("b")]), (2, 200, [obj("c")]), (3, 200, [obj("d")]),
                             (4, 200, []), (5, 200, [obj("e")])])
    ids = [r.id for r in bronze.manifest(pages, runs_df(spark)).orderBy("page", "position").collect()]
    assert ids == ["a", "b", "c", "d"]


def test_failed_page_makes_listing_incomplete(spark):
    pages = pages_df(spark, [(1, 200, [obj("a")]), (2, 500, "oops"), (2, 429, "slow"), (3, 200, [])])
    status = rest.listing_status(pages).first()
    assert status.end_page == 3 and status.first_gap == 2 and not status.complete
    assert bronze.manifest(pages, runs_df(spark)).count() == 0
    with pytest.raises(bronze.CompletenessError, match="page 2"):
        bronze.raise_for_incomplete(pages)


def test_one_odd_element_does_not_hide_its_page(spark):
    body = '[{"id":"a"},{"id":"b","id":"c"},{"id":"d"}]'
    df = spark.createDataFrame([(body,)], "body string")
    elements = df.select(F.explode(rest.array_elements(F.col("body"))).alias("e")).select(F.to_json("e")).collect()
    assert [r[0] for r in elements] == ['{"id":"a"}', None, '{"id":"d"}']


def test_retry_answer_counts(spark):
    pages = pages_df(spark, [(1, 429, "slow"), (1, 200, [obj("a")]), (2, 200, [])])
    assert rest.listing_status(pages).first().complete


def test_empty_first_page_gives_empty_manifest_with_schema(spark):
    m = bronze.manifest(pages_df(spark, [(1, 200, [])]), runs_df(spark))
    assert m.count() == 0
    assert m.columns == ["run_id", "endpoint", "context", "page", "position", "search_datetime", "id", "load_status"]


def test_rejected_elements_have_reasons(spark):
    pages = pages_df(spark, [(1, 200, [obj("a"), obj(""), {"x": 1}, [1], obj(5)]), (2, 200, [])])
    got = sorted((r.position, r.reason) for r in bronze.rejected_elements(pages).collect())
    assert got == [(1, "empty_id"), (2, "missing_id"), (3, "not_an_object"), (4, "missing_id")]


def test_decode_status_and_shapes(spark):
    pages = pages_df(spark, [(1, 201, [obj("a")]), (2, 200, {"id": "a"}), (3, 200, ' [{"id":"a"}, 3, {"id": ""}] '),
                             (4, None, None), (5, 200, "[{")])
    got = {r.request_id: (r.outcome, r.n_elements, r.element_ids)
           for r in rest.decode_list_responses(pages).collect()}
    assert got == {100: ("not_ok", 0, []), 101: ("invalid", 0, []), 102: ("array", 3, ["a", None, ""]),
                   103: ("not_ok", 0, []), 104: ("invalid", 0, [])}


def test_load_log_reconcile_and_gate(spark):
    pages = pages_df(spark, [(1, 200, [obj("a"), obj("b")]), (2, 200, [obj("a")]), (3, 200, [])])
    fetches = fetches_df(spark, [("a", 200, obj("a")), ("b", 404, {"message": "no"}), ("a", 200, obj("z"))])
    log = {r.id: (r.page, r.load_status) for r in bronze.load_log(pages, fetches, runs_df(spark)).collect()}
    assert log == {"a": (1, "Loaded"), "b": (1, "Not Loaded")}
    recon = bronze.reconcile(bronze.manifest(pages, runs_df(spark)), bronze.fetch_results(fetches))
    assert recon.filter("id = 'a'").count() == 2  # listed twice, loaded once
    report = bronze.completeness(pages, bronze.load_log(pages, fetches, runs_df(spark))).first()
    assert (report.listed, report.not_loaded, report.passed) == (2, 1, False)
    with pytest.raises(bronze.CompletenessError, match="run 1"):
        bronze.enforce_completeness(bronze.completeness(pages, bronze.load_log(pages, fetches, runs_df(spark))))


def test_gate_counts_null_status_as_not_loaded(spark):
    log = spark.createDataFrame([(1, "a", "Loaded"), (1, "b", "Not Loaded"), (1, "c", None)],
                                "run_id long, id string, load_status string")
    pages = pages_df(spark, [(1, 200, [obj("a")]), (2, 200, [])])
    assert bronze.completeness(pages, log).first().not_loaded == 2


def test_detail_reasons(spark):
    fetches = fetches_df(spark, [("", None, None), ("a", None, None), ("a", 404, obj("a")), ("a", 200, "[]"),
                                 ("a", 200, "{}"), ("a", 200, obj("z")), ("a", 200, obj("a")), ("a", 200, '{"id": "a"')])
    got = [r[0] for r in fetches.orderBy("fetch_id").select(
        rest.detail_reason(fetches.requested_id, fetches.status_code, fetches.body)).collect()]
    assert got == ["empty_id", "no_answer", "http_status", "not_an_object", "missing_id", "id_mismatch", "ok",
                   "not_an_object"]
