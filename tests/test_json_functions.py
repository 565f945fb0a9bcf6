import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordsmith.functions import json as J
from plain_json import prune_tree, unnest_tree


def test_reference_object_omits_nulls(spark):
    df = spark.createDataFrame([("1", None), (None, None)], "a string, b string")
    out = [r.ref for r in J.with_reference(df, "ref", ["a", "b"]).collect()]
    assert out == ['{"a":"1"}', "{}"]


def test_reference_object_renames_and_drops_sources(spark):
    df = spark.createDataFrame([("x", 2024, 7)], "code string, year int, other int")
    out = J.with_reference(df, "r", {"code": "calendarCode", "year": "schoolYear"})
    assert out.columns == ["other", "r"]
    assert json.loads(out.first().r) == {"calendarCode": "x", "schoolYear": 2024}


def test_map_json_keeps_null_values(spark):
    df = spark.createDataFrame([("1", None)], "a string, b string")
    out = df.select(J.map_json({"a": "a", "b": "b"}).alias("m")).first().m
    assert json.loads(out) == {"a": "1", "b": None}


def test_wrap_child_shapes(spark):
    df = spark.createDataFrame([("I", "c1", "g"), ("I", "c2", None)], "op string, code string, grade string")
    rows = df.select(
        J.wrap_child_expr(["grade"], "array").alias("a"),
        J.wrap_child_expr(["grade"], "text").alias("t"),
        J.wrap_child_expr(["grade"], "array_text").alias("at"),
    ).collect()
    assert rows[0].a == ['{"grade":"g"}'] and rows[0].t == '{"grade":"g"}' and json.loads(rows[0].at) == [{"grade": "g"}]
    assert rows[1].a == ["{}"] and rows[1].t == "{}" and json.loads(rows[1].at) == [{}]


def test_payload_keeps_types_and_skips_excluded(spark):
    df = spark.createDataFrame([(1, "I", 5, True, None, "w")], "id bigint, op string, n int, b boolean, s string, web string")
    out = J.to_payload(df, ["id", "op"], exclude=["web"]).first()
    assert (out.id, out.op) == (1, "I")
    assert json.loads(out.payload) == {"n": 5, "b": True}


def test_decode_json_rules(spark):
    schema = J.text_schema(["id", "a", "b"])
    # made-up messages for the test, including cut-off and non-object values
    values = ['{"id": 7, "a": 1.5, "b": true, "x": 1}', '{"b": "t", "id": "007"}', '{"id": 1, "a": ', "[1, 2]",
              "123", "", None, '{"id": null}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = [tuple(r) for r in J.json_to_columns(df, "v", schema).collect()]
    assert rows == [("7", "1.5", "true"), ("007", None, "t"), (None, None, None), (None, None, None),
                    (None, None, None), (None, None, None), (None, None, None), (None, None, None)]


def test_unnest_and_prune_text_examples():
    text = {"r": '{"a":1}', "l": ['{"b":2}'], "z": "123"}
    assert unnest_tree(text) == {"r": {"a": 1}, "l": [{"b": 2}], "z": "123"}
    assert unnest_tree({"n": '{"a": NaN}', "t": "[1, 2", "s": ' ["x"] '}) == {"n": '{"a": NaN}', "t": "[1, 2", "s": ["x"]}
    assert prune_tree({"a": {"b": [None, {}]}, "c": "", "d": 0, "e": False}) == {"c": "", "d": 0, "e": False}


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=3),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text("abc", max_size=2), inner, max_size=3),
    max_leaves=12,
)


@settings(max_examples=200, deadline=None)
@given(json_values)
def test_prune_is_idempotent_and_leaves_no_empties(value):
    once = prune_tree(value)
    assert prune_tree(once) == once

    def no_empty(v, root=False):
        if isinstance(v, dict):
            return (root or v != {}) and all(x is not None and no_empty(x) for x in v.values())
        if isinstance(v, list):
            return v != [] and all(x is not None and no_empty(x) for x in v)
        return True

    if isinstance(once, dict):
        assert no_empty(once, root=True)


@settings(max_examples=200, deadline=None)
@given(json_values)
def test_unnest_is_idempotent_and_undoes_encoding(value):
    assert unnest_tree(unnest_tree(value)) == unnest_tree(value)
    if isinstance(value, (dict, list)):
        assert unnest_tree({"k": json.dumps(value)}) == {"k": unnest_tree(value)}


def test_text_udfs_on_spark(spark):
    from recordsmith.functions.json_text import prune_json_text, repair_json_text, unnest_json_text

    payload = json.dumps({"r": '{"a": null, "b": []}', "z": "123", "n": None})
    df = spark.createDataFrame([(payload,), (None,)], "p string")
    row = df.select(unnest_json_text(F.col("p")).alias("u"), prune_json_text(F.col("p")).alias("p2"),
                    repair_json_text(F.col("p")).alias("r")).collect()
    assert json.loads(row[0].u) == {"r": {"a": None, "b": []}, "z": "123", "n": None}
    assert json.loads(row[0].p2) == {"r": '{"a": null, "b": []}', "z": "123"}
    assert json.loads(row[0].r) == {"z": "123"}
    assert row[1].u is None


ROW_SCHEMA = ("a string, n bigint, b boolean, s struct<x: string, y: array<int>>, "
              "l array<struct<p: string, q: map<string, int>>>")

leaf_text = st.one_of(st.none(), st.sampled_from(["", "v", "0"]))
small_int = st.one_of(st.none(), st.integers(-1, 1))
typed_rows = st.tuples(
    leaf_text,
    small_int,
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.fixed_dictionaries({"x": leaf_text, "y": st.one_of(st.none(), st.lists(small_int, max_size=2))})),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.fixed_dictionaries({
        "p": leaf_text,
        "q": st.one_of(st.none(), st.dictionaries(st.sampled_from(["k", "m"]), small_int, max_size=2)),
    })), max_size=3)),
)
