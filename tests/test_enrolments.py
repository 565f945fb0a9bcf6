"""Enrolment overlaps and rosters, column dropping and tag filter on small made-up rows."""

import datetime as dt
import json

from recordsmith.operators.profile import drop_null_columns
from recordsmith.operators.rows import children_in_parts

LINK = "studentUniqueId string, Operation string, schoolRef_schoolId bigint, entryDate string, entryGradeLevelDescriptor string, exitWithdrawDate string"


def links(spark, *rows):
    return spark.createDataFrame([(s, "I", school, start, None, end) for s, school, start, end in rows], LINK)


def test_parts_of_no_rows(spark):
    assert children_in_parts(links(spark, ("a", 1, None, None)).where("false"), ["Operation"], "all", ["studentUniqueId"], 5).count() == 0


def test_columns_with_nulls_are_dropped(spark):
    df = spark.createDataFrame([(1, None, "", float("nan"), None), (None, None, "x", 1.0, "y")], "k int, a string, b string, c double, d string")
    kept, names = drop_null_columns(df, 0, ["k"])
    assert names == kept.columns == ["k", "b", "c"] and kept.count() == 2
    assert drop_null_columns(df, 1, [])[1] == ["k", "b", "c", "d"]
