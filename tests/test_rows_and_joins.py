import random

from pyspark.sql import functions as F

from recordsmith.operators.joins import JoinStep, join_all, join_chain
from recordsmith.operators.rows import (ascending_nulls_first, collect_children, first_n, first_per_key,
                                        with_row_ids)


def test_row_ids_are_dense_and_follow_the_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"]), rnd.random()) for _ in range(300)]
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "a int, b string, c double").repartition(5)
    out = with_row_ids(df, ascending_nulls_first(df.columns)).collect()
    assert sorted(r.id for r in out) == list(range(len(rows)))
    key = lambda t: tuple((v is not None, v) for v in t)  # nulls first
    by_id = [tuple(r)[1:] for r in sorted(out, key=lambda r: r.id)]
    assert [key(t) for t in by_id] == sorted(key(t) for t in rows)


def test_first_n_matches_row_ids(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    order = ascending_nulls_first(df.columns)
    top = {r.id: tuple(r)[1:] for r in first_n(df, 10, order).collect()}
    full = {r.id: tuple(r)[1:] for r in with_row_ids(df, order).where("id < 10").collect()}
    assert top == full
    assert first_n(df, 100, order).count() == 50


def test_first_per_key_with_a_hot_key(spark):
    # one key holds a third of the rows
    rows = [("hot", i, f"v{i}") for i in range(300)] + [(f"k{i % 200}", i, f"w{i}") for i in range(600)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, pos int, v string").repartition(6)
    got = {r.k: (r.pos, r.v) for r in first_per_key(df, ["k"], ["pos"]).collect()}
    want = {}
    for k, pos, v in rows:
        if k not in want or pos < want[k][0]:
            want[k] = (pos, v)
    assert got == want


def test_collect_children_sorted_with_nulls_first_and_repeats(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, None, "y"), (1, "a", "z"), (1, "a", "z"), (2, "c", None)],
                               "k int, f string, g string")
    out = {r.k: [tuple(s) for s in r.items] for r in collect_children(df, ["k"], "items", ["f", "g"]).collect()}
    assert out == {1: [(None, "y"), ("a", "z"), ("a", "z"), ("b", "x")], 2: [("c", None)]}


def test_outer_join_keeps_null_keys_apart_and_merges_keys(spark):
    a = spark.createDataFrame([(None, "a1"), ("k", "a2")], "k string, a string")
    b = spark.createDataFrame([(None, "b1"), ("k", "b2"), ("o", "b3")], "k string, b string")
    key = lambda t: tuple((v is not None, v or "") for v in t)
    out = sorted(((r.k, r.a, r.b) for r in join_all([a, b], ["k"], "outer").collect()), key=key)
    assert out == sorted([(None, "a1", None), (None, None, "b1"), ("k", "a2", "b2"), ("o", None, "b3")], key=key)


def test_inner_join_skips_absent_inputs(spark):
    a = spark.createDataFrame([("k", 1), ("k", 2)], "k string, a int")
    b = spark.createDataFrame([("k", 3), ("z", 4)], "k string, b int")
    assert join_all([a, None, b], ["k"], "inner").count() == 2


def test_join_chain_joins_the_third_table_to_the_second(spark):
    links = spark.createDataFrame([("s1", "c1"), ("s2", "c9")], "student string, code string").alias("l")
    cals = spark.createDataFrame([("c1", "10")], "code string, school string").alias("c")
    schools = spark.createDataFrame([(10, "Ten"), (11, "Eleven")], "id bigint, name string").alias("s")
    out = join_chain(links, [JoinStep(cals, F.col("l.code") == F.col("c.code")),
                             JoinStep(schools, F.col("c.school") == F.col("s.id").cast("string"))])
    got = sorted((r.student, r.name) for r in out.select("l.student", "s.name").collect())
    assert got == [("s1", "Ten"), ("s2", None)]


def test_row_ids_spread_a_large_group_of_identical_rows(spark):
    # a third of the rows are copies of one row
    rows = [(1, "same")] * 600 + [(i, f"v{i}") for i in range(1200)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the range partitions visible
    try:
        out = with_row_ids(df, ascending_nulls_first(df.columns))
        assert sorted(r.id for r in out.collect()) == list(range(1800))
        per_partition = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(per_partition) < 600
