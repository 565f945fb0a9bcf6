"""Full outer joins in which one key holds half of the rows."""

import collections

import pytest
from pyspark.sql import functions as F

from recordsmith.operators.joins import hot_keys, join_all
from recordsmith.plans.school import staged_payload


@pytest.fixture(scope="module")
def tables(spark):
    a = spark.range(2000).selectExpr("if(id % 2 = 0, 7, id) AS k", "if(id % 50 = 3, NULL, 'I') AS op", "id AS a", "array(string(id)) AS list")
    b = spark.range(40).selectExpr("if(id < 3, 7, id * 11) AS k", "if(id = 5, NULL, 'I') AS op", "id AS b")
    c = spark.range(900).selectExpr("if(id % 3 = 0, 8, if(id = 1, 7, id)) AS k", "'I' AS op", "id AS c")
    return [a, b, c]


def rows(df):
    return collections.Counter(map(str, df.collect()))


def test_rows_are_those_of_the_plain_join(tables):
    for chosen in (tables, tables[::-1], tables[:2], [tables[1], tables[0]]):
        plain = join_all(chosen, ["k", "op"], "outer", large=1 << 60)
        dealt = join_all(chosen, ["k", "op"], "outer", rows_per_task=50, large=0)
        assert dealt.columns == plain.columns and rows(dealt) == rows(plain)


def test_a_hot_key_uses_many_tasks(spark, tables):
    hot = {(r.k, r.op): r for r in hot_keys(tables, ["k", "op"], 50).collect()}
    assert set(hot) == {(7, "I"), (8, "I")} and hot[7, "I"]._hot == 0 and hot[7, "I"]._tasks == 21  # 1,001 rows
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = lambda df: df.where("k = 7").select(F.spark_partition_id()).distinct().count()
        assert tasks(join_all(tables, ["k", "op"], "outer", large=1 << 60)) == 1
        assert tasks(join_all(tables, ["k", "op"], "outer", rows_per_task=50, large=0)) >= 6
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_hot_key_and_stored_schools(spark, tables, sf001, monkeypatch):
    assert rows(join_all(tables, ["k", "op"], "outer", large=0)) == rows(join_all(tables, ["k", "op"], "outer", large=1 << 60))
    schools, addresses = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("schools", "school_addresses"))
    plain = rows(staged_payload(schools, {"school_addresses": addresses}))
    monkeypatch.setattr("recordsmith.plans.school.join_all", lambda dfs, keys, how: join_all(dfs, keys, how, rows_per_task=1, large=0))
    assert rows(staged_payload(schools, {"school_addresses": addresses})) == plain
