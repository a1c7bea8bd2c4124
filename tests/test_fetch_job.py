"""The job that sends its own requests, against recorded answers and a stand-in for the service."""

import json
import sys

import pytest
from pyspark import cloudpickle

from layerflow.plans.bronze import CompletenessError
from layerflow.plans.fetch_job import fetch_and_land, read_log, run_daily
from layerflow.sources import rest

ANSWERS = "endpoint string, context string, {} , n int, status_code int, body string"
PLACE = ("api.example", "breweries")


def pages(spark, *rows):
    recorded = [(*PLACE, page, n, status, body if body is None or isinstance(body, str) else json.dumps(body))
                for n, (page, status, body) in enumerate(rows)]
    return rest.recorded_answers(spark.createDataFrame(recorded, ANSWERS.format("page long")), "page", ["n"])


def details(spark, *rows):
    recorded = [(*PLACE, ident, n, status, body if body is None or isinstance(body, str) else json.dumps(body))
                for n, (ident, status, body) in enumerate(rows)]
    return rest.recorded_answers(spark.createDataFrame(recorded, ANSWERS.format("requested_id string")), "requested_id", ["n"])


def datasets(spark):
    return spark.createDataFrame([PLACE], "endpoint string, context string")


def ids(*names):
    return [{"id": i} for i in names]


def log(spark, root):
    return sorted((r.id, r.page, r.requests, r.load_status) for r in read_log(spark, root).collect())


def test_a_failed_page_leaves_no_log(spark, tmp_path):
    listing = pages(spark, (1, 200, ids("a")), (2, 404, None), (3, 200, []))
    with pytest.raises(CompletenessError, match="1 listings"):
        fetch_and_land(datasets(spark), str(tmp_path), pages=listing, details=details(spark, ("a", 200, {"id": "a"})))
    assert log(spark, str(tmp_path)) == []


class FakeService:
    """An in-process stand-in for the REST service (made up for the test): pages of two ids, then []."""

    def __init__(self, names):
        self.names = names

    def __call__(self, url, params, headers, timeout):
        if params:
            page = params["page"]
            return 200, json.dumps(ids(*self.names[2 * page - 2:2 * page]))
        ident = url.rsplit("/", 1)[1]
        return 200, json.dumps({"id": ident, "brewery_type": "micro", "city": "X" if ident < "d" else "Y"})


def test_the_tables_are_built_from_what_was_landed(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    root = str(tmp_path)
    gold = run_daily(datasets(spark), root, cores=2, transport=FakeService("abcde"))
    assert sorted((r.city, r.quantity_of_breweries) for r in gold.collect()) == [("X", 3), ("Y", 2)]
    gold = run_daily(datasets(spark), root, cores=2, transport=FakeService("bcf"))  # a later run on the same day
    assert sorted((r.city, r.quantity_of_breweries) for r in gold.collect()) == [("X", 3), ("Y", 3)]
    assert len(log(spark, root)) == 3
    with pytest.raises(ValueError):
        fetch_and_land(datasets(spark), root, cores=0)
