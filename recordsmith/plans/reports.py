"""Review reports over the entity extracts, run before documents are built:
text dirt per column, orphan child rows, and literal-join fan-out per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators.joins import join_all
from recordsmith.operators.profile import fanout, orphan_counts, profile_cells, text_profile_rows
from recordsmith.plans.school import SCHOOL_STAGED_PAYLOAD_SQL
from recordsmith.session import load

ENTITY_TABLES = [
    "calendars", "calendar_grades", "schools", "school_addresses", "students", "student_other_names",
    "student_visas", "ssa_links", "ssa_grad_plans",
]
# (child table, base table, key) for each parent-child pair of the extracts.
CHILD_LINKS = [
    ("school_addresses", "schools", ["schoolId", "Operation"]),
    ("calendar_grades", "calendars", ["calendarCode", "Operation"]),
    ("student_other_names", "students", ["studentUniqueId", "Operation"]),
    ("student_visas", "students", ["studentUniqueId", "Operation"]),
    ("ssa_grad_plans", "ssa_links", ["studentUniqueId", "Operation", "schoolRef_schoolId"]),
]
STUDENT_KEYS = ["studentUniqueId", "Operation"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def entity_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rows, nulls, na_text, blanks, padded for every column of every table.

    All tables feed one aggregate, which counts map-side before its single shuffle.
    """
    return profile_cells(_union([text_profile_rows(df, name) for name, df in tables.items()]))


def orphan_children_report(tables: dict[str, DataFrame]) -> DataFrame:
    """child_table, base_table, child_rows, orphan_rows, orphan_keys for each parent-child pair."""
    return _union([orphan_counts(tables[c], tables[b], keys, c, b) for c, b, keys in CHILD_LINKS])


def student_outer_join(students: DataFrame, other_names: DataFrame, visas: DataFrame) -> DataFrame:
    """studentUniqueId, Operation, birthCity, otherNameTypeDescriptor, visaDescriptor: full outer join, keys merged."""
    return join_all(
        [students.select(*STUDENT_KEYS, "birthCity"),
         other_names.select(*STUDENT_KEYS, "otherNameTypeDescriptor"),
         visas.select(*STUDENT_KEYS, "visaDescriptor")],
        STUDENT_KEYS, "outer",
    )


def student_inner_join(students: DataFrame, other_names: DataFrame, visas: DataFrame) -> DataFrame:
    """The same three tables inner-joined; an absent input in the list is skipped."""
    return join_all(
        [students.select(*STUDENT_KEYS, "birthCity"), None,
         other_names.select(*STUDENT_KEYS, "otherNameTypeDescriptor"),
         visas.select(*STUDENT_KEYS, "visaDescriptor")],
        STUDENT_KEYS, "inner",
    )


def payload_fanout_report(students: DataFrame, other_names: DataFrame, visas: DataFrame) -> DataFrame:
    """Rows per key of the student outer join next to each table's rows for that key, without joining."""
    return fanout({"base_rows": students, "other_name_rows": other_names, "visa_rows": visas}, STUDENT_KEYS)


def payload_row_count(tables: dict[str, DataFrame], base: str, keys: list[str]) -> DataFrame:
    """payload_rows, base_rows and distinct_keys (a null key part counts as a value) of the tables' outer join, as one row.

    The payload's size follows from the rows per key, so no payload is built.
    """
    return fanout(tables, keys).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("payload_rows"),
        F.coalesce(F.sum(base), F.lit(0)).alias("base_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )


# ------------------------------------------------------------------ jobs over a folder of tables

def _tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: load(spark, folder, n) for n in names}


def entity_null_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null, NA, blank and padded counts for every column of the nine entity extracts."""
    return entity_null_report(_tables(spark, folder, ENTITY_TABLES))


def orphan_children_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows without a base row, per child table."""
    return orphan_children_report(_tables(spark, folder, ENTITY_TABLES))


def payload_fanout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per student key of the outer join next to each table's rows for that key."""
    t = _tables(spark, folder, ["students", "student_other_names", "student_visas"])
    return payload_fanout_report(t["students"], t["student_other_names"], t["student_visas"])


def join_all_outer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students, other names and visas full-outer-joined on (studentUniqueId, Operation)."""
    t = _tables(spark, folder, ["students", "student_other_names", "student_visas"])
    return student_outer_join(t["students"], t["student_other_names"], t["student_visas"])


def join_all_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students, other names and visas inner-joined, an absent input skipped."""
    t = _tables(spark, folder, ["students", "student_other_names", "student_visas"])
    return student_inner_join(t["students"], t["student_other_names"], t["student_visas"])


def payload_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, base row count and distinct keys of the literal school payloads."""
    return payload_row_count(_tables(spark, folder, ["schools", "school_addresses"]), "schools", ["schoolId", "Operation"])


# ------------------------------------------------------------------ reference SQL (DuckDB dialect)

JOIN_ALL_OUTER_SQL = """
SELECT coalesce(s.studentUniqueId, o.studentUniqueId, v.studentUniqueId) AS studentUniqueId,
       coalesce(s.Operation, o.Operation, v.Operation) AS Operation,
       s.birthCity, o.otherNameTypeDescriptor, v.visaDescriptor
FROM students s
FULL JOIN student_other_names o ON s.studentUniqueId = o.studentUniqueId AND s.Operation = o.Operation
FULL JOIN student_visas v
  ON coalesce(s.studentUniqueId, o.studentUniqueId) = v.studentUniqueId
 AND coalesce(s.Operation, o.Operation) = v.Operation
"""

JOIN_ALL_INNER_SQL = """
SELECT s.studentUniqueId, s.Operation, s.birthCity, o.otherNameTypeDescriptor, v.visaDescriptor
FROM students s
JOIN student_other_names o ON s.studentUniqueId = o.studentUniqueId AND s.Operation = o.Operation
JOIN student_visas v ON s.studentUniqueId = v.studentUniqueId AND s.Operation = v.Operation
"""

ORPHAN_CHILDREN_REPORT_SQL = """
SELECT 'school_addresses' AS child_table, 'schools' AS base_table, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM schools b WHERE b.schoolId = c.schoolId AND b.Operation = c.Operation)) AS orphan_rows,
       count(DISTINCT (c.schoolId, c.Operation)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM schools b WHERE b.schoolId = c.schoolId AND b.Operation = c.Operation)) AS orphan_keys
FROM school_addresses c
UNION ALL
SELECT 'calendar_grades', 'calendars', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM calendars b WHERE b.calendarCode = c.calendarCode AND b.Operation = c.Operation)),
       count(DISTINCT (c.calendarCode, c.Operation)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM calendars b WHERE b.calendarCode = c.calendarCode AND b.Operation = c.Operation))
FROM calendar_grades c
UNION ALL
SELECT 'student_other_names', 'students', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM students b WHERE b.studentUniqueId = c.studentUniqueId AND b.Operation = c.Operation)),
       count(DISTINCT (c.studentUniqueId, c.Operation)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM students b WHERE b.studentUniqueId = c.studentUniqueId AND b.Operation = c.Operation))
FROM student_other_names c
UNION ALL
SELECT 'student_visas', 'students', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM students b WHERE b.studentUniqueId = c.studentUniqueId AND b.Operation = c.Operation)),
       count(DISTINCT (c.studentUniqueId, c.Operation)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM students b WHERE b.studentUniqueId = c.studentUniqueId AND b.Operation = c.Operation))
FROM student_visas c
UNION ALL
SELECT 'ssa_grad_plans', 'ssa_links', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ssa_links b WHERE b.studentUniqueId = c.studentUniqueId AND b.Operation = c.Operation AND b.schoolRef_schoolId = c.schoolRef_schoolId)),
       count(DISTINCT (c.studentUniqueId, c.Operation, c.schoolRef_schoolId)) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ssa_links b WHERE b.studentUniqueId = c.studentUniqueId AND b.Operation = c.Operation AND b.schoolRef_schoolId = c.schoolRef_schoolId))
FROM ssa_grad_plans c
"""

PAYLOAD_FANOUT_REPORT_SQL = """
WITH j AS (""" + JOIN_ALL_OUTER_SQL + """),
     r AS (SELECT studentUniqueId, Operation, count(*) AS rows FROM j GROUP BY ALL),
     b AS (SELECT studentUniqueId, Operation, count(*) AS n FROM students GROUP BY ALL),
     o AS (SELECT studentUniqueId, Operation, count(*) AS n FROM student_other_names GROUP BY ALL),
     v AS (SELECT studentUniqueId, Operation, count(*) AS n FROM student_visas GROUP BY ALL)
SELECT r.studentUniqueId, r.Operation, r.rows, coalesce(b.n, 0) AS base_rows,
       coalesce(o.n, 0) AS other_name_rows, coalesce(v.n, 0) AS visa_rows
FROM r
LEFT JOIN b ON r.studentUniqueId IS NOT DISTINCT FROM b.studentUniqueId AND r.Operation IS NOT DISTINCT FROM b.Operation
LEFT JOIN o ON r.studentUniqueId IS NOT DISTINCT FROM o.studentUniqueId AND r.Operation IS NOT DISTINCT FROM o.Operation
LEFT JOIN v ON r.studentUniqueId IS NOT DISTINCT FROM v.studentUniqueId AND r.Operation IS NOT DISTINCT FROM v.Operation
"""


# Business key of each entity extract.
ENTITY_KEYS = {
    "calendars": ["calendarCode", "Operation"],
    "calendar_grades": ["calendarCode", "Operation"],
    "schools": ["schoolId", "Operation"],
    "school_addresses": ["schoolId", "Operation"],
    "students": ["studentUniqueId", "Operation"],
    "student_other_names": ["studentUniqueId", "Operation"],
    "student_visas": ["studentUniqueId", "Operation"],
    "ssa_links": ["studentUniqueId", "Operation", "schoolRef_schoolId"],
    "ssa_grad_plans": ["studentUniqueId", "Operation", "schoolRef_schoolId"],
}


def duplicate_counts(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """rows, distinct_rows, repeated_rows, keys and keys_with_variants (keys holding more than one
    distinct row) of one table; nulls count as values. Two aggregations, each partial map-side."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("keys_with_variants"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "keys", "keys_with_variants")


def entity_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows and multi-version keys of every entity extract."""
    return _union([duplicate_counts(df, ENTITY_KEYS[name], name) for name, df in tables.items()])


def entity_duplicate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and multi-version keys of the nine entity extracts."""
    return entity_duplicate_report(_tables(spark, folder, ENTITY_TABLES))


ENTITY_DUPLICATE_REPORT_SQL = "\n UNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name})) AS keys,
       (SELECT count(*) FROM (SELECT {', '.join(keys)} FROM (SELECT DISTINCT * FROM {name})
                              GROUP BY ALL HAVING count(*) > 1)) AS keys_with_variants
FROM {name}"""
    for name, keys in ENTITY_KEYS.items()
)


PAYLOAD_ROW_COUNT_SQL = (
    "WITH p AS (" + SCHOOL_STAGED_PAYLOAD_SQL + ")\n"
    "SELECT count(*) AS payload_rows, (SELECT count(*) FROM schools) AS base_rows,\n"
    "       (SELECT count(*) FROM (SELECT DISTINCT schoolId, Operation FROM p)) AS distinct_keys\nFROM p"
)
