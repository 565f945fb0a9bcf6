"""Student entity: students with other names, visas and documents as JSON payloads.

* ``core_payload``     -- extracts read as text with exact ``NA`` as null; person
  reference on the base; a child is packed from its complete columns (no null
  anywhere in that child table) or left out; inner join; literal payload;
* ``full_payload``     -- the same after trimming every text column, with the
  children other names and visas;
* ``nested_documents`` -- one document per distinct cleaned student with real
  arrays of distinct children, students without children kept;
* ``csv_ingest``       -- declared-schema CSV ingest that validates the required
  columns and sets failing rows aside in a quarantine table.

Deciding which child columns are complete needs the table's null counts before
the plan can be built: one aggregate pass per child table, returning one row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.functions.cleaning import clean_text, na_to_null, trim_columns
from recordsmith.functions.json import non_key_columns, with_reference, wrap_child_expr
from recordsmith.operators.joins import join_all
from recordsmith.operators.profile import columns_within
from recordsmith.operators.entity import Child, Collections, EntitySpec, Reference
from recordsmith.operators.entity import nested_documents as entity_documents
from recordsmith.session import cut_lineage, load, scratch_path
from recordsmith.sources.csv import field_count, read_csv, read_csv_records

KEYS = ["studentUniqueId", "Operation"]
PERSON_REFERENCE = ["personId", "sourceSystemDescriptor"]

# Declared extract layouts: every field is text. Fields marked required in the
# extract definitions are listed in REQUIRED.
STUDENT_FIELDS = [
    "Operation", "studentUniqueId", "personId", "sourceSystemDescriptor", "birthCity",
    "birthCountryDescriptor", "birthDate", "birthInternationalProvince", "birthSexDescriptor",
    "birthStateAbbreviationDescriptor", "citizenshipStatusDescriptor", "dateEnteredUS", "firstName",
    "generationCodeSuffix", "lastSurname", "maidenName", "middleName", "multipleBirthStatus",
    "personalTitlePrefix", "tx_adultPreviousAttendanceIndicator", "tx_localStudentID", "tx_studentID",
]
OTHER_NAME_FIELDS = [
    "Operation", "studentUniqueId", "otherNameTypeDescriptor", "firstName", "generationCodeSuffix",
    "lastSurname", "middleName", "personalTitlePrefix",
]
VISA_FIELDS = ["Operation", "studentUniqueId", "visaDescriptor"]
REQUIRED = {
    "students": ["Operation", "studentUniqueId", "birthCity"],
    "student_other_names": ["Operation", "studentUniqueId"],
    "student_visas": ["Operation", "studentUniqueId"],
}
SCHEMAS = {
    "students": T.StructType([T.StructField(n, T.StringType(), n not in REQUIRED["students"]) for n in STUDENT_FIELDS]),
    "student_other_names": T.StructType([T.StructField(n, T.StringType()) for n in OTHER_NAME_FIELDS]),
    "student_visas": T.StructType([T.StructField(n, T.StringType()) for n in VISA_FIELDS]),
}

# Columns left out of the literal payload: the change code and the child name
# and visa columns, which would otherwise collide with the base's own names.
PAYLOAD_EXCLUDE = [
    "Operation", "visaDescriptor", "firstName", "generationCodeSuffix", "lastSurname",
    "personalTitlePrefix", "middleName", "otherNameTypeDescriptor",
]


def student_base(students: DataFrame) -> DataFrame:
    """Students with ``personReference`` as JSON text; its source columns dropped."""
    return with_reference(students, "personReference", PERSON_REFERENCE)


def complete_child(child: DataFrame, name: str, keep_columns: bool) -> DataFrame | None:
    """Keys plus ``name`` packed from the child's complete columns, or ``None`` if none are complete."""
    complete = [c for c in columns_within(child.select(non_key_columns(child, KEYS)), 0)]
    if not complete:
        return None
    packed = wrap_child_expr(complete, "array").alias(name)
    return child.select("*", packed) if keep_columns else child.select(*KEYS, packed)


def literal_payload(base: DataFrame, children: list[DataFrame | None]) -> DataFrame:
    """Base and children inner-joined on the key, with the literal payload."""
    joined = join_all([student_base(base), *children], KEYS, "inner")
    skip = set(PAYLOAD_EXCLUDE)
    kept = [c for c in joined.columns if c not in skip]
    return joined.select("studentUniqueId", "Operation", F.to_json(F.struct(*[F.col(c) for c in kept])).alias("payload"))


def core_payload(students: DataFrame, visas: DataFrame, other_names: DataFrame) -> DataFrame:
    """Base, visas and personal documents (shaped like other names), inner-joined, as literal payloads."""
    return literal_payload(
        students,
        [complete_child(visas, "visas", keep_columns=True),
         complete_child(other_names, "personalIdentificationDocuments", keep_columns=True)],
    )


def full_payload(students: DataFrame, other_names: DataFrame, visas: DataFrame) -> DataFrame:
    """Trimmed base with other names and visas packed from their complete columns, inner-joined."""
    def prep(df: DataFrame) -> DataFrame:
        return trim_columns(na_to_null(df))

    return literal_payload(
        prep(students),
        [complete_child(prep(other_names), "otherNames", keep_columns=False),
         complete_child(prep(visas), "visas", keep_columns=False)],
    )


# The nested student document: base columns, the person reference and both child arrays.
STUDENT_DOCUMENT = EntitySpec(
    keys=KEYS,
    references=[Reference("personReference", {c: c for c in PERSON_REFERENCE})],
    children=[Child("student_other_names", "otherNames"), Child("student_visas", "visas")],
)


# The same with the three kinds of rows that student_children holds.
STUDENT_FULL_DOCUMENT = replace(STUDENT_DOCUMENT, children=[
    *STUDENT_DOCUMENT.children,
    Collections("student_children", "collection", ["identificationDocuments", "crisisEvents", "studentCensusBlockGroups"])])


def nested_documents(students: DataFrame, other_names: DataFrame, visas: DataFrame) -> DataFrame:
    """``studentUniqueId, Operation, document`` per distinct cleaned student row; students without children kept."""
    return entity_documents(STUDENT_DOCUMENT, clean_text(students),
                            {"student_other_names": clean_text(other_names), "student_visas": clean_text(visas)})


def read_extracts(spark: SparkSession, folder: str, names=("students", "student_other_names", "student_visas"),
                  null_value: str = "NA", empty_as_null: bool = False) -> dict[str, DataFrame]:
    """Read ``NAME.csv`` extracts with their declared schemas, bound by header name.

    Exact ``NA`` cells and empty unquoted cells read as null; quoted empty text
    stays empty unless ``empty_as_null``.
    """
    out = {}
    for name in names:
        df = read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema=SCHEMAS[name], null_value=null_value)
        if empty_as_null:
            df = df.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])
        out[name] = df
    return out


def split_required(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column set, and the rest tagged with the table and the null columns."""
    required = REQUIRED[table]
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    clean = df.where(ok)
    bad = df.where(~ok).select(
        F.lit(table).alias("table_name"), missing.alias("null_columns"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_json"),
    )
    return clean, bad


def csv_ingest(spark: SparkSession, extracts: Mapping[str, DataFrame], out_folder: str) -> dict[str, str]:
    """Validate each extract, write clean tables and one quarantine table under ``out_folder``.

    Returns the paths written, keyed by table name (and ``quarantine``).
    """
    paths: dict[str, str] = {}
    quarantined = []
    for name, df in extracts.items():
        clean, bad = split_required(df, name)
        path = f"{out_folder}/{name}"
        clean.write.mode("overwrite").parquet(path)
        paths[name] = path
        quarantined.append(bad)
    qpath = f"{out_folder}/quarantine"
    union = quarantined[0]
    for bad in quarantined[1:]:
        union = union.unionByName(bad)
    union.write.mode("overwrite").parquet(qpath)
    paths["quarantine"] = qpath
    return paths


def set_malformed_aside(spark: SparkSession, csv_folder: str, out_folder: str,
                        names=("students", "student_other_names", "student_visas")) -> dict[str, str]:
    """Read ``NAME.csv`` extracts by their declared columns; write a clean table for each and the malformed records as raw text.

    Returns the paths written, keyed by table name and ``quarantine``, whose columns are
    ``extract``, ``fields`` (the record's number of fields) and ``record``. Nothing is loaded
    cut short or filled up with nulls. Every file is parsed once.
    """
    paths = {name: f"{out_folder}/{name}" for name in (*names, "quarantine")}
    for name in names:
        rows = cut_lineage(read_csv_records(spark, f"{csv_folder.rstrip('/')}/{name}.csv", SCHEMAS[name], null_value="NA", malformed="record"))
        rows.where("record IS NULL").drop("record").write.mode("overwrite").parquet(paths[name])
        aside = rows.where("record IS NOT NULL").select(F.lit(name).alias("extract"), field_count(F.col("record")).alias("fields"), "record")
        aside.write.mode("overwrite" if name == names[0] else "append").parquet(paths["quarantine"])
    return paths


# ------------------------------------------------------------------ jobs over a folder of extracts

def malformed_from_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Ingest the three extracts; return the records that were set aside."""
    return spark.read.parquet(set_malformed_aside(spark, csv_folder, scratch_path(spark, "student-records"))["quarantine"])


def core_payload_from_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Core student payloads from the CSV extracts in a folder."""
    t = read_extracts(spark, csv_folder)
    return core_payload(t["students"], t["student_visas"], t["student_other_names"])


def full_payload_from_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Trimmed student payloads from the CSV extracts in a folder."""
    t = read_extracts(spark, csv_folder)
    return full_payload(t["students"], t["student_other_names"], t["student_visas"])


def csv_ingest_from_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Ingest the three extracts; return the clean students table as written."""
    paths = csv_ingest(spark, read_extracts(spark, csv_folder, empty_as_null=True), scratch_path(spark, "student-ingest"))
    return spark.read.parquet(paths["students"])


def nested_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested documents built from the tables in ``folder``."""
    return nested_documents(load(spark, folder, "students"), load(spark, folder, "student_other_names"),
                            load(spark, folder, "student_visas"))


def full_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """One document per student with all five of its child collections; students without children are kept."""
    tables = {name: clean_text(load(spark, folder, name)) for name in ("student_other_names", "student_visas", "student_children")}
    return entity_documents(STUDENT_FULL_DOCUMENT, clean_text(load(spark, folder, "students")), tables)
