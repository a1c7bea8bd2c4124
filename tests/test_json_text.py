"""Values that JSON text holds are read exactly as they are written there."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerflow.functions.json_text import array_objects, object_members, parse_object
from layerflow.schemas import TEXT_RECORD_SCHEMA

values = st.recursive(st.none() | st.booleans() | st.integers(-99, 99) | st.text('a"\\{}[],: é\n', max_size=6),
                      lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text("ab{,", max_size=2), inner, max_size=3))


def test_numbers_and_nested_values_keep_their_text(spark):
    texts = ['{"name":{"phone": 5},"phone":1.50}', '{"name":[1.50, 2], "country":"x"}', '{"city":{"a":\n\t"q\\"}\\u00e9"}}',
             '{"tags":[{"city":1.0}], "city": 1.0e2 , "state":null}', '{"name": true, "country": 7}', '{"name":"{\\"a\\": 1.50}"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, v string")
    got = [{k: v for k, v in r[0].asDict().items() if v is not None}
           for r in rows.orderBy("n").select(parse_object("v", TEXT_RECORD_SCHEMA)).collect()]
    assert got == [{"name": '{"phone": 5}', "phone": "1.50"}, {"name": "[1.50, 2]", "country": "x"},
                   {"city": '{"a":\n\t"q\\"}\\u00e9"}'}, {"city": "1.0e2"}, {"name": "true", "country": "7"},
                   {"name": '{"a": 1.50}'}]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(st.text('a"{,:', max_size=3), values, max_size=4), min_size=1, max_size=8))
def test_objects_are_taken_apart_without_loss(spark, objects):
    texts = [json.dumps(o, ensure_ascii=i % 2 == 0, indent=None if i % 3 else 1) for i, o in enumerate(objects)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, v string").orderBy("n")
    for o, (members,) in zip(objects, rows.select(object_members("v")).collect()):
        assert [(json.loads(m.name), json.loads(m.value)) for m in members] == list(o.items())
    mixed = [x for t in texts for x in ("5", t, '"],{"', "[{}]")]
    whole = spark.range(1).select(array_objects(F.lit("[" + " , ".join(mixed) + "]"))).first()[0]
    assert whole == [x for t in texts for x in (None, t, None, None)]
