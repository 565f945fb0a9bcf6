import pytest

from recordsmith.functions import cleaning as C

NBSP = "\u00a0"


def test_blank_to_null_trims_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), ("\t",), (NBSP + "x",), (None,), ("",)], "v string")
    out = [r.v for r in C.blank_to_null(df, ["v"]).collect()]
    assert out == ["a", None, "\t", NBSP + "x", None, None]


def test_blank_to_null_is_idempotent_and_keeps_other_columns(spark):
    df = spark.createDataFrame([(" a ", " b "), ("  ", None)], "v string, w string")
    once = C.blank_to_null(df, ["v"])
    twice = C.blank_to_null(once, ["v"])
    assert once.collect() == twice.collect()
    assert [r.w for r in once.collect()] == [" b ", None]


def test_trim_columns_keeps_types_and_order(spark):
    df = spark.createDataFrame([(" a ", 1, "\tb "), ("", 2, None)], "s string, n int, t string")
    out = C.trim_columns(df)
    assert out.dtypes == df.dtypes
    assert [tuple(r) for r in out.collect()] == [("a", 1, "\tb"), ("", 2, None)]


def test_require_counts_na_and_blank_ids_as_present(spark):
    df = spark.createDataFrame(
        [("A", "NA", "2024", "d"), ("  ", "1", "2024", "d"), ("B", None, "2024", "d"), ("C", " ", "2024", " ")],
        "code string, school string, year string, descr string",
    )
    out = C.require(df, non_null=["school", "year"], non_blank=["code", "descr"])
    assert [r.code for r in out.collect()] == ["A"]


def test_null_to_empty_respects_exclusions(spark):
    df = spark.createDataFrame([(None, None, "NA", 3)], "k string, a string, b string, n int")
    out = C.null_to_empty(df, exclude=["k"]).collect()[0]
    assert (out.k, out.a, out.b, out.n) == (None, "", "NA", 3)


def test_project_except_ignores_unknown_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert C.project_except(df, ["b", "zz"]).columns == ["a", "c"]


def test_enforce_not_null_declares_and_checks(spark):
    ok = spark.createDataFrame([(1, "x"), (2, "")], "id bigint, name string")
    out = C.enforce_not_null(ok, ["id", "name"])
    assert [f.nullable for f in out.schema.fields] == [False, False]
    assert out.collect() == ok.collect()
    bad = spark.createDataFrame([(1, None)], "id bigint, name string")
    with pytest.raises(Exception, match="name"):
        C.enforce_not_null(bad, ["name"]).collect()
    for use in (lambda df: df.count(), lambda df: df.limit(1).collect(), lambda df: df.select("id").collect()):
        with pytest.raises(ValueError, match="name"):
            use(C.enforce_not_null(bad, ["name"]))


def test_clean_text_turns_exact_na_and_blank_into_null(spark):
    df = spark.createDataFrame([("NA",), (" NA ",), ("  ",), (" x ",)], "v string")
    assert [r.v for r in C.clean_text(df).collect()] == [None, "NA", None, "x"]


def test_na_to_null_only_exact(spark):
    df = spark.createDataFrame([("NA", 1), ("na", 2), (" NA", 3)], "v string, n int")
    assert [r.v for r in C.na_to_null(df).orderBy("n").collect()] == [None, "na", " NA"]
