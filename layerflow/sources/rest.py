"""The paginated REST directory as a Spark source.

Listing: ``GET https://{endpoint}/{context}?per_page=200&page=N`` for N = 1, 2, ...
A page's answer is its latest response with status exactly 200; the listing
ends before the first page whose answer is an empty JSON array, and every
earlier page must answer with an array.  A short page does not end it, and a
throttled or failed page is never mistaken for the end.

Details: ``GET https://{endpoint}/{context}/{id}``; an answer is usable when it
has status 200 and its body is one JSON object whose ``id`` is a non-empty
string.

Requests recorded in tables (replayed traffic) and requests made live go
through the same DataFrame logic.  Live requests run inside Spark tasks via
``mapInPandas``: page numbers are fetched in bounded waves, and detail ids are
spread over a fixed number of partitions, which caps the concurrency against
the service.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.json_text import is_json_array, is_json_object, object_string_id, variant_of
from layerflow.operators.dedup import latest_per_key
from layerflow.session import shared_dir

# Fetch functions run in Python workers; ship this module's code with them so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 200

# --------------------------------------------------------------------------- decoding


def response_outcome(status: Column, body: Column) -> Column:
    """'not_ok' unless status is exactly 200; then 'array' for one JSON array, else 'invalid'."""
    return (F.when(status.isNull() | (status != 200), F.lit("not_ok"))
             .when(is_json_array(body), F.lit("array"))
             .otherwise(F.lit("invalid")))


def _element_id(e: Column) -> Column:
    ident = F.try_variant_get(e, "$.id", "variant")
    return F.when(F.schema_of_variant(ident) == "STRING", F.variant_get(ident, "$", "string"))


def array_elements(body: Column) -> Column:
    """The elements of a JSON array body as VARIANT values (null when not an array).

    A VARIANT cannot hold an object that repeats a member.  An array with such an element is split into
    texts first, so that only this element becomes null and not the whole page.
    """
    one_by_one = F.transform(F.from_json(body, "array<string>"), variant_of)
    return F.when(is_json_array(body), F.coalesce(F.try_variant_get(variant_of(body), "$", "array<variant>"), one_by_one))


def decode_list_responses(list_pages: DataFrame) -> DataFrame:
    """One row per list response: outcome, element count and each element's string id.

    ``element_ids`` holds, in array order, each element's ``id`` member when it
    is a JSON string ('' included), else null; it is empty unless the outcome is
    'array'.
    """
    outcome = response_outcome(F.col("status_code"), F.col("body"))
    is_array = outcome == "array"
    ids = F.transform(array_elements(F.col("body")), _element_id)
    return list_pages.select(
        "request_id", "status_code", outcome.alias("outcome"),
        F.when(is_array, F.json_array_length("body")).otherwise(F.lit(0)).cast("int").alias("n_elements"),
        F.when(is_array, F.coalesce(ids, F.array().cast("array<string>")))
         .otherwise(F.array().cast("array<string>")).alias("element_ids"),
    )


# --------------------------------------------------------------------------- listing


def page_answers(list_pages: DataFrame) -> DataFrame:
    """Per run and page, the answer: the latest (requested_at, request_id) row with status 200."""
    ok = list_pages.filter(F.col("status_code") == 200).select(
        "run_id", "page", "requested_at", "request_id", "endpoint", "context", "body")
    ans = latest_per_key(ok, ["run_id", "page"], ["requested_at", "request_id"])
    return ans.select("run_id", "endpoint", "context", "page", "request_id", "body",
                      is_json_array("body").alias("is_array"),
                      F.json_array_length("body").alias("n_elements"))


def listing_status(list_pages: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Per run_id in the listing: endpoint, context, end_page, first_gap and complete.

    end_page is the smallest page whose answer is an empty array; first_gap the
    smallest page below it without an array answer (found with an anti join of
    each answered page's successor, so no per-run sort is needed).
    """
    answers = answers if answers is not None else page_answers(list_pages)
    runs = list_pages.groupBy("run_id").agg(F.min("endpoint").alias("endpoint"),
                                            F.min("context").alias("context"))
    ends = (answers.filter(F.col("is_array") & (F.col("n_elements") == 0))
                   .groupBy("run_id").agg(F.min("page").alias("end_page")))
    ok_pages = answers.filter(F.col("is_array")).select("run_id", "page")
    candidates = (ok_pages.select("run_id", (F.col("page") + 1).alias("page"))
                  .unionByName(runs.select("run_id", F.lit(1).cast("long").alias("page")))
                  .join(ok_pages, ["run_id", "page"], "left_anti"))
    gaps = (candidates.join(ends, "run_id")
                      .filter(F.col("page") < F.col("end_page"))
                      .groupBy("run_id").agg(F.min("page").alias("first_gap")))
    return (runs.join(ends, "run_id", "left").join(gaps, "run_id", "left")
                .withColumn("complete", F.col("end_page").isNotNull() & F.col("first_gap").isNull()))


def listed_pages(list_pages: DataFrame) -> DataFrame:
    """Answers of complete runs for pages 1..E-1 (the pages a listing consists of)."""
    answers = page_answers(list_pages)
    status = listing_status(list_pages, answers).filter("complete").select("run_id", "end_page")
    return (answers.join(status, "run_id")
                   .filter((F.col("page") >= 1) & (F.col("page") < F.col("end_page")))
                   .drop("end_page"))


def listing_elements(list_pages: DataFrame) -> DataFrame:
    """Every element of every listed page with its position and, when usable, its id.

    ``reason`` is null for a usable element (an object with a non-empty string
    id), else 'not_an_object', 'missing_id' or 'empty_id'.
    """
    pages = listed_pages(list_pages)
    exploded = pages.select("run_id", "endpoint", "context", "page",
                            F.posexplode(array_elements(F.col("body"))).alias("position", "element"))
    ident = _element_id(F.col("element"))
    is_object = F.try_variant_get(F.col("element"), "$", "map<string,variant>").isNotNull()
    reason = (F.when(~is_object, F.lit("not_an_object"))
               .when(ident.isNull(), F.lit("missing_id"))
               .when(ident == "", F.lit("empty_id")))
    return exploded.select("run_id", "endpoint", "context", "page",
                           F.col("position").cast("int").alias("position"),
                           ident.alias("id"), reason.alias("reason"))


# --------------------------------------------------------------------------- details


def detail_reason(requested_id: Column, status: Column, body: Column) -> Column:
    """Why a detail answer is rejected, the first that applies, or 'ok'."""
    body_id = object_string_id(body)
    return (F.when(requested_id.isNull() | (requested_id == ""), F.lit("empty_id"))
             .when(status.isNull(), F.lit("no_answer"))
             .when(status != 200, F.lit("http_status"))
             .when(~is_json_object(body), F.lit("not_an_object"))
             .when(body_id.isNull(), F.lit("missing_id"))
             .when(body_id != requested_id, F.lit("id_mismatch"))
             .otherwise(F.lit("ok")))


def loaded_body_id(status: Column, body: Column) -> Column:
    """The id an answer loads: the body's non-empty string id when status is exactly 200."""
    return F.when(status == 200, object_string_id(body))


# --------------------------------------------------------------------------- live client

Transport = Callable[[str, dict, dict, float], tuple]


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple:
    """GET over HTTPS with the standard library; returns (status, body text or None)."""
    query = urllib.parse.urlencode(params or {})
    request = urllib.request.Request(f"{url}?{query}" if query else url, headers=headers or {}, method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def replay_transport(answers: list) -> Transport:
    """A transport that gives the k-th request the k-th (status, body); the last one repeats."""
    sent = []

    def transport(url, params, headers, timeout):
        sent.append(url)
        return answers[min(len(sent), len(answers)) - 1]
    return transport


def _call_with_retries(transport: Transport, url: str, params: dict, timeout: float, attempts: int,
                       backoff: float) -> tuple:
    """Status, body and number of requests.  Throttling and server errors are retried; so is silence, on the network."""
    for attempt in range(1, attempts + 1):
        status, body = transport(url, params, {}, timeout)
        again = status == 429 or 500 <= status <= 599 if status is not None else transport is http_transport
        if not again or attempt == attempts:
            return status, body, attempt
        time.sleep(backoff * attempt)


DATASET = ["endpoint", "context"]
ANSWERS = "array<struct<status_code: int, body: string>>"
RESPONSE_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()), T.StructField("context", T.StringType()), T.StructField("page", T.LongType()),
    T.StructField("requested_id", T.StringType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType()), T.StructField("requests", T.LongType())])


def recorded_answers(recorded: DataFrame, key: str, order: list[str], most: int = 5) -> DataFrame:
    """The first answers recorded for each page or id of a dataset, over all runs, to be replayed in this order."""
    turn = F.row_number().over(Window.partitionBy(*DATASET, key).orderBy(*order))
    rows = recorded.select(*DATASET, key, turn.alias("turn"), "status_code", "body").filter(F.col("turn") <= most)
    answers = F.array_sort(F.collect_list(F.struct("turn", "status_code", "body")))
    return (rows.groupBy(*DATASET, key).agg(answers.alias("answers"))
                .select(*DATASET, key, F.transform("answers", lambda a: F.struct(a["status_code"], a["body"]))
                        .cast(ANSWERS).alias("answers")))


def _send(requests: DataFrame, transport: Transport, replay: DataFrame | None, unknown: tuple, concurrency: int,
          timeout: float, attempts: int, backoff: float) -> DataFrame:
    """Send one request per row, and retries; at most ``concurrency`` at a time.

    With ``replay``, its answers are given instead, and ``unknown`` where it has none.  The answers are written
    to the shared folder at once: each request is sent once, and an answer survives its executor.
    """
    key = "page" if "requested_id" not in requests.columns else "requested_id"
    if replay is None:
        requests = requests.withColumn("answers", F.lit(None).cast(ANSWERS))
    else:
        requests = requests.join(replay, [*DATASET, key], "left").withColumn("answers", F.coalesce(
            "answers", F.array(F.struct(F.lit(unknown[0]), F.lit(unknown[1]))).cast(ANSWERS)))
    if key == "page":
        requests = requests.withColumn("requested_id", F.lit(None).cast("string"))

    def fetch(batches: Iterator) -> Iterator:
        import pandas as pd
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                call = transport if r.answers is None else replay_transport(
                    [(None if a["status_code"] is None else int(a["status_code"]), a["body"]) for a in r.answers])
                url, params = f"https://{r.endpoint}/{r.context}", {"per_page": PAGE_SIZE, "page": int(r.page)}
                if key == "requested_id":
                    url, params = f"{url}/{urllib.parse.quote(r.requested_id, safe='')}", {}
                status, body, sent = _call_with_retries(call, url, params, timeout, attempts, backoff if r.answers is None else 0)
                rows.append((r.endpoint, r.context, r.page, r.requested_id, pd.Timestamp.now(tz="UTC"), status, body, sent))
            out = pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
            yield out.astype({"status_code": "Int32"})

    shared_dir(requests.sparkSession)
    return (requests.select(*DATASET, "page", "requested_id", "answers").repartition(concurrency)
                    .mapInPandas(fetch, RESPONSE_SCHEMA).checkpoint(eager=True))


def fetch_pages(datasets: DataFrame, transport: Transport = http_transport, replay: DataFrame | None = None,
                concurrency: int = 8, timeout: float = 30.0, attempts: int = 5, backoff: float = 1.0) -> DataFrame:
    """List datasets (``endpoint, context``) page by page, until a page is empty or fails for good.

    Pages are requested in waves, each twice as long as the one before; whether a dataset goes on is decided
    in Spark.  Returns the answers as rows shaped like the recorded listing, with a ``run_id`` per dataset.
    """
    going_on, waves, first, size = datasets.select(*DATASET).distinct(), [], 1, concurrency
    while not going_on.isEmpty():
        pages = F.explode(F.sequence(*[F.lit(p).cast("long") for p in (first, first + size - 1)]))
        wave = _send(going_on.withColumn("page", pages), transport, replay, (200, "[]"), concurrency, timeout, attempts, backoff)
        waves.append(wave)
        more = (F.col("status_code") == 200) & is_json_array("body") & (F.json_array_length("body") > 0)
        ended = wave.filter(~F.coalesce(more, F.lit(False))).select(*DATASET).distinct()
        going_on = going_on.join(ended, DATASET, "left_anti").checkpoint()
        first, size = first + size, 2 * size
    answers = reduce(DataFrame.unionByName, waves) if waves else datasets.sparkSession.createDataFrame([], RESPONSE_SCHEMA)
    return answers.select(F.xxhash64(*DATASET, "page").alias("request_id"), F.xxhash64(*DATASET).alias("run_id"), *DATASET,
                          "page", F.lit(PAGE_SIZE).alias("per_page"), "requested_at", "status_code", "body")


def fetch_details(ids: DataFrame, transport: Transport = http_transport, replay: DataFrame | None = None,
                  concurrency: int = 8, timeout: float = 30.0, attempts: int = 5, backoff: float = 1.0) -> DataFrame:
    """Fetch each distinct id of a dataset (``endpoint, context, id, page``) once, retries apart.

    Returns rows shaped like the recorded detail fetches, with the id's lowest page and the number of requests.
    """
    wanted = (ids.filter(F.col("id") != "").groupBy(*DATASET, F.col("id").alias("requested_id"))
                 .agg(F.min("page").alias("page")))
    return _send(wanted, transport, replay, (404, None), concurrency, timeout, attempts, backoff)
