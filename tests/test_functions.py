from datetime import datetime, timezone

from pyspark.sql import functions as F

from layerflow.functions.clock import partition_parts, partition_path, run_timestamp
from layerflow.functions.geo import coordinate_status, haversine_km, parse_decimal
from layerflow.functions.json_text import encode_record, is_json_array, is_json_object, object_string_id, parse_object
from layerflow.functions.text import digits_as_int, normalize_name, sanitize_string, website_host


def test_sanitize_string_rules(spark):
    values = [None, "", "\t", "None", " None", "none", " a ", "  ", "​"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(sanitize_string("v")).collect()]
    # U+200B is not white space in the 29-character set, so it is kept.
    assert got == [None, "", "", "", " None", "none", " a ", "", "​"]


def test_run_timestamp_and_partition(spark):
    ts = datetime(2026, 10, 1, 1, 30, 0, 900000, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(run_timestamp("t").alias("s"), *partition_parts("t")).first()
    assert row["s"] == datetime(2026, 9, 30, 22, 30, 0)
    assert (row["year"], row["month"], row["day"]) == (2026, 9, 30)
    assert df.select(partition_path(F.lit(2026), F.lit(9), F.lit(30))).first()[0] == "year=2026/month=9/day=30"


def test_run_timestamp_ignores_session_zone(spark):
    ts = datetime(2024, 3, 1, 1, 30, 0, 900000, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = df.select(run_timestamp("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2024, 2, 29, 22, 30, 0)


def test_json_shapes(spark):
    rows = ['{"id":"a"}', ' {"id":"a"} ', '{"id":"a"} xx', '{"id": "d", brok', "[1]", "[]", "{}", '{"id": 5}',
            '{"id": ""}', None]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = df.select(is_json_object("v"), is_json_array("v"), object_string_id("v")).collect()
    assert [tuple(r) for r in got] == [
        (True, False, "a"), (True, False, "a"), (False, False, None), (False, False, None),
        (False, True, None), (False, True, None), (True, False, None), (True, False, None),
        (True, False, None), (False, False, None)]


def test_only_one_whole_value_counts_as_json(spark):
    rows = ['{"id":"a"} {"id":"b"}', '{"id":"a"}}', "[1] [2]", "[1]]", "{'id':'a'}", "['a']", '{"a":1}],[{"b":1}']
    good = ['{"id":"it\'s \\" fine"}', '["it\'s"]']
    df = spark.createDataFrame([(r,) for r in rows + good], "v string")
    assert [tuple(r) for r in df.select(is_json_object("v"), is_json_array("v")).collect()] == (
        [(False, False)] * len(rows) + [(True, False), (False, True)])


def test_numbers_in_text_columns_keep_their_text(spark):
    row = '{"longitude": -81.50, "latitude":1e5, "name":"a, \\"city\\": 1.0,", "country": 12}'
    schema = "longitude string, latitude string, name string, country int"
    df = spark.createDataFrame([(row,)], "v string")
    parsed = df.select(parse_object("v", spark.createDataFrame([], schema).schema).alias("p")).first().p
    assert tuple(parsed) == ("-81.50", "1e5", 'a, "city": 1.0,', 12)


def test_encode_record_keeps_nulls_and_text(spark):
    df = spark.createDataFrame([("São", None, 'q"\\\n')], "a string, b string, c string")
    line = df.select(encode_record(["a", "b", "c"])).first()[0]
    assert line == '{"a":"São","b":null,"c":"q\\"\\\\\\n"}'


def test_coordinates(spark):
    rows = [("-81.5", "40.1"), (None, "1"), (" ", "1"), ("1e5", "1"), ("200", "1"), ("+1.0", " -2 "), ("5.", "1")]
    df = spark.createDataFrame(rows, "lon string, lat string")
    got = [tuple(r) for r in df.select(parse_decimal("lon"), parse_decimal("lat"),
                                       coordinate_status("lon", "lat")).collect()]
    assert got == [(-81.5, 40.1, "ok"), (None, 1.0, "missing"), (None, 1.0, "missing"),
                   (None, 1.0, "unparsable"), (200.0, 1.0, "out_of_range"), (1.0, -2.0, "ok"),
                   (None, 1.0, "unparsable")]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert abs(d - 111.195) < 0.01


def test_text_helpers(spark):
    df = spark.createDataFrame([(" HTTPS://WWW.Foo.example:8080/x", "  Zan  Cor\tven ", " 08 "),
                                ("ftp://x", None, "8a"), ("http://www.", "a", "")], "u string, c string, n string")
    got = [tuple(r) for r in df.select(website_host("u"), normalize_name("c"), digits_as_int("n")).collect()]
    assert got == [("foo.example", "zan cor ven", 8), (None, None, None), (None, "a", None)]
