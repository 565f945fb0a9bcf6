"""Single-operator jobs over one or two extract tables: cleaning, profiling,
JSON packing and joins, each reading its tables from a folder.

These are the building blocks of the entity jobs, runnable on their own to
inspect one step on real extracts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import cleaning as C
from recordsmith.functions import json as J
from recordsmith.functions.json_text import prune_json_text, repair_json_text, unnest_json_text
from recordsmith.operators.joins import JoinStep, join_chain
from recordsmith.operators.profile import drop_null_columns, null_profile
from recordsmith.operators.rows import collect_children
from recordsmith.plans import calendar, school, ssa
from recordsmith.plans.student import complete_child
from recordsmith.session import load, scratch_path
from recordsmith.sources.csv import read_csv, write_csv
from recordsmith.sources.sql import run_sql

log = logging.getLogger(__name__)

# One SQL cleaning stage over the registered calendars view.
SQL_CLEAN_STAGE = calendar.CLEAN_CALENDARS_SQL


def blank_to_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendars with Operation, calendarCode and calendarTypeDescriptor trimmed of spaces and blanks made null."""
    return C.blank_to_null(load(spark, folder, "calendars"), calendar.CLEANED_TEXT_COLUMNS)


def trim_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Other-name rows with every text column trimmed of U+0020."""
    return C.trim_columns(load(spark, folder, "student_other_names"))


def require_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with school and year set and a non-blank code and descriptor, unchanged."""
    return C.require(load(spark, folder, "calendars"), non_null=["schoolId", "schoolYear"],
                     non_blank=["calendarCode", "calendarTypeDescriptor"])


def null_to_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students with nulls replaced by empty text outside Operation and studentUniqueId."""
    return C.null_to_empty(load(spark, folder, "students"), exclude=["Operation", "studentUniqueId"])


def project_except_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schools without Operation and webSite (an unknown name in the list is ignored)."""
    return C.project_except(load(spark, folder, "schools"), ["Operation", "webSite", "schoolIdX"])


def drop_null_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """School addresses without the columns that hold any null (keys kept); logs the kept names."""
    kept, names = drop_null_columns(load(spark, folder, "school_addresses"), 0, keep=["Operation", "schoolId"])
    log.info("columns kept: %s", ", ".join(names))
    return kept


def enforce_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schools with schoolId and nameOfInstitution declared non-null; a null there fails the job."""
    return C.enforce_not_null(load(spark, folder, "schools"), ["schoolId", "nameOfInstitution"])


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every students column, with the row count, in one pass."""
    return null_profile(load(spark, folder, "students"))


def sql_over_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register calendars as a view, run the cleaning stage, register its result for the next stage."""
    return run_sql(spark, SQL_CLEAN_STAGE, result_view="cleaned_calendars", calendars=load(spark, folder, "calendars"))


def map_to_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendars with school and school-year references as JSON objects that keep null values."""
    df = load(spark, folder, "calendars")
    df = J.with_json_map(df, "schoolReference", {"schoolId": "schoolId"})
    return J.with_json_map(df, "schoolYearTypeReference", {"schoolYear": "schoolYear"})


def primary_key_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendars with their (Operation, calendarCode) key as one JSON object."""
    return J.with_key_json(load(spark, folder, "calendars"), ["Operation", "calendarCode"])


def reference_object_job(spark: SparkSession, folder: str) -> DataFrame:
    """SSA links with the calendar columns packed into calendarReference (nulls omitted)."""
    return J.with_reference(
        load(spark, folder, "ssa_links"), "calendarReference",
        {"calendarCode": "calendarCode", "calendarReference_schoolYear": "schoolYear",
         "calendarReference_schoolId": "schoolId"},
    )


def wrap_child_row_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each grade row packed three ways: array of JSON text, JSON text, JSON text of an array."""
    grades = load(spark, folder, "calendar_grades")
    cols = J.non_key_columns(grades, ["Operation", "calendarCode"])
    return grades.select(
        "Operation", "calendarCode",
        J.wrap_child_expr(cols, "array").alias("as_array"),
        J.wrap_child_expr(cols, "text").alias("as_text"),
        J.wrap_child_expr(cols, "array_text").alias("as_array_text"),
    )


def wrap_complete_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Other names packed from their complete columns after NA-to-null and trimming; no rows if none are complete."""
    names = C.trim_columns(C.na_to_null(load(spark, folder, "student_other_names")))
    packed = complete_child(names, "otherNames", keep_columns=False)
    if packed is None:
        return names.select("Operation", "studentUniqueId", F.array().cast("array<string>").alias("otherNames")).limit(0)
    return packed.select("Operation", "studentUniqueId", "otherNames")


def payload_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """School keys plus a JSON payload of the other columns, website and short name excluded."""
    return J.to_payload(load(spark, folder, "schools"), ["schoolId", "Operation"],
                        exclude=["webSite", "shortNameOfInstitution"])


def collect_children_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per school key with all its addresses as a sorted array of structs."""
    return collect_children(load(spark, folder, "school_addresses"), ["schoolId", "Operation"], "addresses",
                            ["addressTypeDescriptor", "streetNumberName", "city", "postalCode"])


def join_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schools inner-joined to their addresses on (schoolId, Operation)."""
    return load(spark, folder, "schools").join(load(spark, folder, "school_addresses"), on=["schoolId", "Operation"])


def join_left_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendars left-joined to their grade rows on (Operation, calendarCode)."""
    return load(spark, folder, "calendars").join(load(spark, folder, "calendar_grades"),
                                                 on=["Operation", "calendarCode"], how="left")


def join_chain_job(spark: SparkSession, folder: str) -> DataFrame:
    """ssa_links -> calendars on calendar code -> schools on the calendar's school id text."""
    links = load(spark, folder, "ssa_links").alias("l")
    cals = load(spark, folder, "calendars").alias("c")
    schools = load(spark, folder, "schools").alias("s")
    out = join_chain(links, [
        JoinStep(cals, F.col("l.calendarCode") == F.col("c.calendarCode")),
        JoinStep(schools, F.col("c.schoolId") == F.col("s.schoolId").cast("string")),
    ])
    return out.select("l.studentUniqueId", "l.schoolRef_schoolId", F.col("c.calendarCode"),
                      "c.calendarTypeDescriptor", "s.nameOfInstitution")


def csv_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write keyed calendar payloads as header CSV, overwriting the folder, and read them back as text."""
    path = scratch_path(spark, "calendar-keyed-csv")
    write_csv(calendar.keyed_payload_job(spark, folder), path)
    return read_csv(spark, path)


def payload_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Literal school payloads with embedded JSON text unnested and empty values pruned."""
    staged = school.staged_payload_job(spark, folder)
    return staged.select("schoolId", "Operation", repair_json_text(F.col("payload")).alias("payload"))


def unnest_encoded_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Literal SSA payloads with embedded JSON text turned into real nesting."""
    payloads = ssa.literal_payload(load(spark, folder, "ssa_links"), load(spark, folder, "ssa_grad_plans"))
    return payloads.select("studentUniqueId", "Operation", unnest_json_text(F.col("payload")).alias("payload"))


def prune_empty_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unnested SSA payloads with null members, {} and [] removed bottom-up."""
    unnested = unnest_encoded_json_job(spark, folder)
    return unnested.select("studentUniqueId", "Operation", prune_json_text(F.col("payload")).alias("payload"))


# ------------------------------------------------------------------ reference SQL (DuckDB dialect)
# Each statement states the result of the job of the same name over views named
# after the tables; the test suite compares the Spark jobs with them.

BLANK_TO_NULL_SQL = """
SELECT NULLIF(trim(Operation, ' '), '') AS Operation,
       NULLIF(trim(calendarCode, ' '), '') AS calendarCode,
       schoolId, schoolYear,
       NULLIF(trim(calendarTypeDescriptor, ' '), '') AS calendarTypeDescriptor
FROM calendars
"""

TRIM_COLUMNS_SQL = """
SELECT trim(Operation, ' ') AS Operation, trim(studentUniqueId, ' ') AS studentUniqueId,
       trim(otherNameTypeDescriptor, ' ') AS otherNameTypeDescriptor, trim(firstName, ' ') AS firstName,
       trim(generationCodeSuffix, ' ') AS generationCodeSuffix, trim(lastSurname, ' ') AS lastSurname,
       trim(middleName, ' ') AS middleName, trim(personalTitlePrefix, ' ') AS personalTitlePrefix
FROM student_other_names
"""

REQUIRE_FIELDS_SQL = """
SELECT * FROM calendars
WHERE schoolId IS NOT NULL AND schoolYear IS NOT NULL
  AND length(trim(calendarCode, ' ')) > 0 AND length(trim(calendarTypeDescriptor, ' ')) > 0
"""

NULL_TO_EMPTY_SQL = """
SELECT Operation, studentUniqueId,
       COLUMNS(* EXCLUDE (Operation, studentUniqueId))
FROM (SELECT Operation, studentUniqueId,
             coalesce(COLUMNS(* EXCLUDE (Operation, studentUniqueId)), '')
      FROM students)
"""

PROJECT_EXCEPT_SQL = "SELECT * EXCLUDE (Operation, webSite) FROM schools"

NULL_PROFILE_SQL = """
WITH c AS (SELECT count(*) - count(COLUMNS(*)) FROM students),
     n AS (SELECT count(*) AS rows FROM students)
SELECT u.name AS column_name, u.value AS null_count, n.rows
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME name VALUE value) u, n
"""

JOIN_INNER_SQL = """
SELECT s.schoolId, s.Operation, s.* EXCLUDE (schoolId, Operation), a.* EXCLUDE (schoolId, Operation)
FROM schools s JOIN school_addresses a ON s.schoolId = a.schoolId AND s.Operation = a.Operation
"""

JOIN_LEFT_SQL = """
SELECT c.*, g.gradeLevelDescriptor
FROM calendars c LEFT JOIN calendar_grades g ON c.Operation = g.Operation AND c.calendarCode = g.calendarCode
"""

JOIN_CHAIN_SQL = """
SELECT l.studentUniqueId, l.schoolRef_schoolId, c.calendarCode, c.calendarTypeDescriptor, s.nameOfInstitution
FROM ssa_links l
LEFT JOIN calendars c ON l.calendarCode = c.calendarCode
LEFT JOIN schools s ON c.schoolId = CAST(s.schoolId AS VARCHAR)
"""

MAP_TO_JSON_SQL = """
SELECT *, json_object('schoolId', schoolId) AS schoolReference,
       json_object('schoolYear', schoolYear) AS schoolYearTypeReference
FROM calendars
"""

PRIMARY_KEY_JSON_SQL = """
SELECT *, json_merge_patch('{}', json_object('Operation', Operation, 'calendarCode', calendarCode)) AS PrimaryKey
FROM calendars
"""

REFERENCE_OBJECT_SQL = """
SELECT * EXCLUDE (calendarCode, calendarReference_schoolYear, calendarReference_schoolId),
       json_merge_patch('{}', json_object('calendarCode', calendarCode,
                                          'schoolYear', calendarReference_schoolYear,
                                          'schoolId', calendarReference_schoolId)) AS calendarReference
FROM ssa_links
"""

PAYLOAD_JSON_SQL = """
SELECT schoolId, Operation,
       json_merge_patch('{}', to_json(COLUMNS_STRUCT)) AS payload
FROM (SELECT schoolId, Operation,
             struct_pack(nameOfInstitution, localEducationAgencyId, administrativeFundingControlDescriptor,
                         schoolYearTypeReference_schoolYear, charterStatusDescriptor, operationalStatusDescriptor,
                         schoolTypeDescriptor, tx_NumberOfBullyingIncidents,
                         tx_NumberOfCyberbullyingIncidentsc) AS COLUMNS_STRUCT
      FROM schools)
"""

WRAP_CHILD_ROW_SQL = """
SELECT Operation, calendarCode,
       [json_merge_patch('{}', json_object('gradeLevelDescriptor', gradeLevelDescriptor))] AS as_array,
       json_merge_patch('{}', json_object('gradeLevelDescriptor', gradeLevelDescriptor)) AS as_text,
       json_array(json_merge_patch('{}', json_object('gradeLevelDescriptor', gradeLevelDescriptor))) AS as_array_text
FROM calendar_grades
"""

COLLECT_CHILDREN_SQL = """
SELECT schoolId, Operation,
       list({'addressTypeDescriptor': addressTypeDescriptor, 'streetNumberName': streetNumberName,
             'city': city, 'postalCode': postalCode}
            ORDER BY addressTypeDescriptor NULLS FIRST, streetNumberName NULLS FIRST,
                     city NULLS FIRST, postalCode NULLS FIRST) AS addresses
FROM school_addresses GROUP BY schoolId, Operation
"""

SQL_OVER_VIEWS_SQL = """
SELECT NULLIF(trim(Operation, ' '), '') AS operation, NULLIF(trim(calendarCode, ' '), '') AS calendarCode,
       schoolId, schoolYear, NULLIF(trim(calendarTypeDescriptor, ' '), '') AS calendarTypeDescriptor
FROM calendars
WHERE NULLIF(trim(calendarCode, ' '), '') IS NOT NULL AND NULLIF(trim(calendarTypeDescriptor, ' '), '') IS NOT NULL
  AND schoolId IS NOT NULL AND schoolYear IS NOT NULL
"""
