"""One malformed value affects only its own row. All inputs are made up for the tests."""

import json

from pages import polls_df, scenario
from recordsmith.functions import releases as R
from plain_json import prune_tree, unnest_tree
from recordsmith.operators.html import host_of, resolve
from recordsmith.operators.profile import fanout
from recordsmith.plans import releases as P
from recordsmith.sources.csv import read_csv, write_csv
from recordsmith.sources.tables import read_table_dir


def test_text_that_is_nearly_json_stays_text():
    deep, half = "[" * 100_000, '["\\ud800"]'
    assert unnest_tree({"a": deep, "b": half, "c": "[1]"}) == {"a": deep, "b": half, "c": [1]}
    assert prune_tree({"a": [None, {}]}) == {} and prune_tree([[]]) == [] and prune_tree({"a": ["", 0, False]}) == {"a": ["", 0, False]}


def test_malformed_links_have_no_target():
    assert resolve("https://a.example.test/", "http://[x/") is None
    assert host_of("http://[x/") is None


def test_schedule_needs_a_real_second_and_no_line_break(spark):
    df = spark.createDataFrame([("2024/07/01 16:30:60",), ("2024/07/01 16:30:00\n",), ("2024/07/01 16:30:59",)], "t string")
    assert [r[0] is None for r in df.select(R.parse_schedule("t")).collect()] == [True, True, False]


def test_pages_that_are_no_polls_send_nothing(spark):
    pages = polls_df(spark, scenario())
    early = pages.where("page_id = 12").selectExpr("page_id - 100 AS page_id", "url", "fetched_ts - interval 10 minutes AS fetched_ts", "status", "html")
    failed = early.selectExpr("page_id", "url", "fetched_ts", "503 AS status", "html")
    elsewhere = early.selectExpr("page_id - 1 AS page_id", "'https://other.example.test/' AS url", "fetched_ts", "200 AS status", "html")
    read = lambda df: {r.page_id: json.loads(r.message) for r in P.indicator_messages(spark, df)[0].collect()}
    assert read(pages.union(failed.select(pages.columns)).union(elsewhere.select(pages.columns))) == read(pages)


def test_fan_out_is_counted_without_the_joined_rows(spark):
    many = spark.range(400).selectExpr("'k' AS a", "1 AS b")
    nulls = spark.createDataFrame([("k", None), ("k", None)], "a string, b int")
    got = {(r.a, r.b): (r.rows, r.x, r.y, r.z) for r in fanout({"x": many.union(nulls), "y": many.union(nulls), "z": many}, ["a", "b"]).collect()}
    assert got == {("k", 1): (64_000_000, 400, 400, 400), ("k", None): (4, 2, 2, 0)}


def test_line_breaks_in_quoted_values_and_tables_in_folders(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", "1"), ("c", "2")], "city string, id string")
    write_csv(df, str(tmp_path / "x"))
    assert sorted(read_csv(spark, str(tmp_path / "x")).collect()) == sorted(df.collect())
    df.write.parquet(str(tmp_path / "school_a.parquet"))
    assert list(read_table_dir(spark, str(tmp_path), prefix="school")) == ["school_a"]
