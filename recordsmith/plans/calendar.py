"""Calendar entity: calendars with their grade levels as JSON payloads.

Three renderings of the same entity:

* ``cleaned_payload``  -- SQL job: clean and filter calendars, left-join raw grade
  rows, one literal ``PAYLOAD`` per calendar-and-grade row, written as CSV;
* ``keyed_payload``    -- raw calendars inner-joined to raw grades on the change
  code and calendar code, with a JSON primary key;
* ``nested_documents`` -- one nested document per cleaned calendar holding the
  array of its distinct cleaned grades (grades are aggregated per code before
  the join, so the join never multiplies rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions.cleaning import blank_to_null, require
from recordsmith.functions.json import map_json
from recordsmith.operators.entity import Child, EntitySpec, Reference
from recordsmith.operators.entity import nested_documents as entity_documents
from recordsmith.session import load, scratch_path
from recordsmith.sources.csv import read_csv, write_csv
from recordsmith.sources.sql import run_sql

CLEANED_TEXT_COLUMNS = ["Operation", "calendarCode", "calendarTypeDescriptor"]

# Stage 1: trim the text keys and descriptor, blank to null, and keep complete calendars.
CLEAN_CALENDARS_SQL = """
WITH trimmed AS (
  SELECT schoolId, schoolYear, trim(BOTH ' ' FROM Operation) AS op, trim(BOTH ' ' FROM calendarCode) AS code,
         trim(BOTH ' ' FROM calendarTypeDescriptor) AS kind
  FROM calendars
)
SELECT nullif(op, '') AS operation, code AS calendarCode, schoolId, schoolYear, kind AS calendarTypeDescriptor
FROM trimmed
WHERE code <> '' AND kind <> '' AND isnotnull(schoolId) AND isnotnull(schoolYear)
"""

# Stage 2: attach raw grade rows by calendar code and build the literal payload;
# nested references are JSON text inside the JSON, and nulls stay as JSON null.
CALENDAR_PAYLOAD_SQL = """
SELECT to_json(map(
  'calendarCode', c.calendarCode,
  'schoolReference', to_json(map('schoolId', c.schoolId)),
  'schoolYearTypeReference', to_json(map('schoolYear', c.schoolYear)),
  'calendarTypeDescriptor', c.calendarTypeDescriptor,
  'gradeLevels', g.gradeLevelDescriptor)) AS PAYLOAD
FROM cleaned_calendars c
LEFT JOIN calendar_grades g ON c.calendarCode = g.calendarCode
"""


def clean_calendars_sql(spark: SparkSession, calendars: DataFrame, view: str = "cleaned_calendars") -> DataFrame:
    """Run the SQL cleaning stage and register its result as ``view`` for the next stage."""
    return run_sql(spark, CLEAN_CALENDARS_SQL, result_view=view, calendars=calendars)


def cleaned_payload(spark: SparkSession, calendars: DataFrame, grades: DataFrame) -> DataFrame:
    """``PAYLOAD`` per cleaned calendar and matching raw grade row (left join; Operation ignored)."""
    clean_calendars_sql(spark, calendars, "cleaned_calendars")
    return run_sql(spark, CALENDAR_PAYLOAD_SQL, calendar_grades=grades)


def keyed_payload(calendars: DataFrame, grades: DataFrame) -> DataFrame:
    """``PrimaryKey, PAYLOAD`` per raw calendar and grade row sharing (Operation, calendarCode)."""
    joined = calendars.join(grades, on=["Operation", "calendarCode"], how="inner")
    return joined.select(
        map_json({"schoolId": "schoolId", "calendarCode": "calendarCode"}).alias("PrimaryKey"),
        map_json(
            {
                "calendarCode": F.col("calendarCode"),
                "schoolReference": map_json({"schoolId": "schoolId"}),
                "schoolYearTypeReference": map_json({"schoolYear": "schoolYear"}),
                "calendarTypeDescriptor": F.col("calendarTypeDescriptor"),
                "gradeLevels": F.col("gradeLevelDescriptor"),
            }
        ).alias("PAYLOAD"),
    )


# The nested calendar document: code, two references and the array of grade levels.
CALENDAR_DOCUMENT = EntitySpec(
    keys=["Operation", "calendarCode"],
    join_keys=["calendarCode"],
    omit=["Operation"],
    references=[Reference("schoolReference", {"schoolId": "schoolId"}),
                Reference("schoolYearTypeReference", {"schoolYear": "schoolYear"})],
    children=[Child("calendar_grades", "gradeLevels", {"gradeLevelDescriptor": "gradeLevelDescriptor"})],
)


def cleaned_calendars(calendars: DataFrame) -> DataFrame:
    """Calendars with trimmed keys and descriptor, complete ones only."""
    cleaned = blank_to_null(calendars, CLEANED_TEXT_COLUMNS)
    return require(cleaned, non_null=["calendarCode", "calendarTypeDescriptor", "schoolId", "schoolYear"])


def cleaned_grades(grades: DataFrame) -> DataFrame:
    """Grade rows trimmed, blanks null, with a code and a grade."""
    cleaned = blank_to_null(grades, ["Operation", "calendarCode", "gradeLevelDescriptor"])
    return require(cleaned, non_null=["calendarCode", "gradeLevelDescriptor"])


def nested_documents(calendars: DataFrame, grades: DataFrame) -> DataFrame:
    """``Operation, calendarCode, document`` per distinct cleaned calendar, grade levels as a real array."""
    return entity_documents(CALENDAR_DOCUMENT, cleaned_calendars(calendars), {"calendar_grades": cleaned_grades(grades)})


# ------------------------------------------------------------------ jobs over a folder of tables

def cleaned_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned calendar payloads, written as header CSV and returned as read back from it."""
    out = scratch_path(spark, "calendar-payload")
    write_csv(cleaned_payload(spark, load(spark, folder, "calendars"), load(spark, folder, "calendar_grades")), out)
    return read_csv(spark, out)


def keyed_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw calendars joined to raw grades as JSON key and payload."""
    return keyed_payload(load(spark, folder, "calendars"), load(spark, folder, "calendar_grades"))


def nested_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested documents built from the tables in ``folder``."""
    return nested_documents(load(spark, folder, "calendars"), load(spark, folder, "calendar_grades"))


# ------------------------------------------------------------------ reference SQL (DuckDB dialect)

CALENDAR_CLEANED_PAYLOAD_SQL = """
WITH c AS (
  SELECT NULLIF(trim(calendarCode, ' '), '') AS calendarCode, schoolId, schoolYear,
         NULLIF(trim(calendarTypeDescriptor, ' '), '') AS calendarTypeDescriptor
  FROM calendars
  WHERE NULLIF(trim(calendarCode, ' '), '') IS NOT NULL AND NULLIF(trim(calendarTypeDescriptor, ' '), '') IS NOT NULL
    AND schoolId IS NOT NULL AND schoolYear IS NOT NULL)
SELECT json_object('calendarCode', c.calendarCode,
                   'schoolReference', json_object('schoolId', c.schoolId)::VARCHAR,
                   'schoolYearTypeReference', json_object('schoolYear', c.schoolYear)::VARCHAR,
                   'calendarTypeDescriptor', c.calendarTypeDescriptor,
                   'gradeLevels', g.gradeLevelDescriptor) AS PAYLOAD
FROM c LEFT JOIN calendar_grades g ON c.calendarCode = g.calendarCode
"""

CALENDAR_KEYED_PAYLOAD_SQL = """
SELECT json_object('schoolId', c.schoolId, 'calendarCode', c.calendarCode) AS PrimaryKey,
       json_object('calendarCode', c.calendarCode,
                   'schoolReference', json_object('schoolId', c.schoolId)::VARCHAR,
                   'schoolYearTypeReference', json_object('schoolYear', c.schoolYear)::VARCHAR,
                   'calendarTypeDescriptor', c.calendarTypeDescriptor,
                   'gradeLevels', g.gradeLevelDescriptor) AS PAYLOAD
FROM calendars c JOIN calendar_grades g ON c.Operation = g.Operation AND c.calendarCode = g.calendarCode
"""
