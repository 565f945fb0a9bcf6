"""School entity: schools with their addresses as JSON payloads.

* ``staged_payload``     -- references built on the base, each child row packed
  first (keys plus one packed column), then a full outer join: one literal row
  per combination of rows, orphans kept;
* ``directory_payload``  -- the same over every school table found in a folder,
  with child columns kept;
* ``nested_documents``   -- one document per distinct school row with all its
  distinct addresses in one array (addresses aggregated per key before the
  join), pruned of empty values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions.json import non_key_columns, object_json, to_payload, with_reference, wrap_child_expr
from recordsmith.operators.joins import join_all
from recordsmith.operators.entity import Child, Collections, EntitySpec, Reference
from recordsmith.operators.entity import nested_documents as entity_documents
from recordsmith.session import load

KEYS = ["schoolId", "Operation"]
AGENCY_REFERENCE = {"localEducationAgencyId": "localEducationAgencyId"}
SCHOOL_YEAR_REFERENCE = {"schoolYearTypeReference_schoolYear": "schoolYear"}
# Collection name for each child table of a school.
CHILD_COLLECTIONS = {"school_addresses": "addresses"}
# Children of the directory payload and how each of their rows is packed (see wrap_child_expr).
DIRECTORY_SHAPES = {
    "addresses": "array", "gradeLevels": "array", "internationalAddresses": "array", "identificationCodes": "text",
    "indicators": "array_text", "institutionTelephones": "text", "schoolCategories": "text", "educationOrganizationCategories": "array",
}


def school_base(schools: DataFrame) -> DataFrame:
    """Schools with their two references as JSON text; the source columns are dropped."""
    out = with_reference(schools, "localEducationAgencyReference", AGENCY_REFERENCE)
    return with_reference(out, "schoolYearTypeReference", SCHOOL_YEAR_REFERENCE)


def packed_child(child: DataFrame, name: str, shape: str = "array") -> DataFrame:
    """Keys plus ``name``: the row's non-key columns packed as ``shape``, by default an array with their JSON text."""
    return child.select(*KEYS, wrap_child_expr(non_key_columns(child, KEYS), shape).alias(name))


def staged_payload(schools: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """``schoolId, Operation, payload``: one row per combination of base and child rows."""
    packed = [packed_child(df, CHILD_COLLECTIONS.get(name, name)) for name, df in children.items()]
    joined = join_all([school_base(schools), *packed], KEYS, "outer")
    return to_payload(joined, KEYS)


def directory_payload(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``schoolId, primaryKey, payload`` from a folder's school tables, full-outer-joined.

    ``schools`` is the base and gains ``localEducationAgencyReference``. Addresses have a table of
    their own; ``school_children`` holds the other children, told apart by ``collection``.
    """
    base = tables["schools"].withColumn("localEducationAgencyReference", object_json(AGENCY_REFERENCE))
    others = tables["school_children"]
    rows = {name: others.where(F.col("collection") == name).drop("collection") for name in DIRECTORY_SHAPES}
    rows["addresses"] = tables["school_addresses"]
    joined = join_all([base, *[packed_child(rows[name], name, shape) for name, shape in DIRECTORY_SHAPES.items()]], KEYS, "outer")
    return joined.select(
        "schoolId",
        F.to_json(F.struct(*[F.col(k) for k in KEYS])).alias("primaryKey"),
        F.to_json(F.struct(*[F.col(c) for c in non_key_columns(joined, KEYS)])).alias("payload"),
    )


# The nested school document: school columns, two references and every address.
SCHOOL_DOCUMENT = EntitySpec(
    keys=KEYS,
    references=[Reference("localEducationAgencyReference", AGENCY_REFERENCE),
                Reference("schoolYearTypeReference", SCHOOL_YEAR_REFERENCE)],
    children=[Child("school_addresses", "addresses")],
    orphans=True,
)


# The same with the seven kinds of rows that school_children holds.
SCHOOL_FULL_DOCUMENT = replace(SCHOOL_DOCUMENT, children=[
    *SCHOOL_DOCUMENT.children, Collections("school_children", "collection", [n for n in DIRECTORY_SHAPES if n != "addresses"])])


def nested_documents(schools: DataFrame, addresses: DataFrame) -> DataFrame:
    """``schoolId, Operation, document`` for every key in either table (orphans included)."""
    return entity_documents(SCHOOL_DOCUMENT, schools, {"school_addresses": addresses})


# ------------------------------------------------------------------ jobs over a folder of tables

def staged_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Literal school payloads: one row per combination of school and address rows."""
    return staged_payload(load(spark, folder, "schools"), {"school_addresses": load(spark, folder, "school_addresses")})


def directory_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schools joined with the rows of both child tables of ``folder``."""
    return directory_payload({name: load(spark, folder, name) for name in ("schools", "school_addresses", "school_children")})


def nested_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested documents built from the tables in ``folder``."""
    return nested_documents(load(spark, folder, "schools"), load(spark, folder, "school_addresses"))


def full_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """One document per school with all eight of its child collections; child rows without a school are kept."""
    tables = {name: load(spark, folder, name) for name in ("school_addresses", "school_children")}
    return entity_documents(SCHOOL_FULL_DOCUMENT, load(spark, folder, "schools"), tables)


# ------------------------------------------------------------------ reference SQL (DuckDB dialect)
# json_merge_patch('{}', ...) drops null members, as Spark's to_json does for struct fields.

SCHOOL_STAGED_PAYLOAD_SQL = """
WITH b AS (
  SELECT * EXCLUDE (localEducationAgencyId, schoolYearTypeReference_schoolYear),
         json_merge_patch('{}', json_object('localEducationAgencyId', localEducationAgencyId))::VARCHAR
           AS localEducationAgencyReference,
         json_merge_patch('{}', json_object('schoolYear', schoolYearTypeReference_schoolYear))::VARCHAR
           AS schoolYearTypeReference
  FROM schools),
a AS (
  SELECT schoolId, Operation,
         [json_merge_patch('{}', json_object(
            'addressTypeDescriptor', addressTypeDescriptor, 'streetNumberName', streetNumberName, 'city', city,
            'stateAbbreviationDescriptor', stateAbbreviationDescriptor, 'postalCode', postalCode,
            'nameOfCounty', nameOfCounty))::VARCHAR] AS addresses
  FROM school_addresses)
SELECT coalesce(b.schoolId, a.schoolId) AS schoolId, coalesce(b.Operation, a.Operation) AS Operation,
       json_merge_patch('{}', json_object(
         'nameOfInstitution', b.nameOfInstitution, 'shortNameOfInstitution', b.shortNameOfInstitution,
         'administrativeFundingControlDescriptor', b.administrativeFundingControlDescriptor,
         'charterStatusDescriptor', b.charterStatusDescriptor,
         'operationalStatusDescriptor', b.operationalStatusDescriptor, 'schoolTypeDescriptor', b.schoolTypeDescriptor,
         'webSite', b.webSite, 'tx_NumberOfBullyingIncidents', b.tx_NumberOfBullyingIncidents,
         'tx_NumberOfCyberbullyingIncidentsc', b.tx_NumberOfCyberbullyingIncidentsc,
         'localEducationAgencyReference', b.localEducationAgencyReference,
         'schoolYearTypeReference', b.schoolYearTypeReference, 'addresses', a.addresses)) AS payload
FROM b FULL JOIN a ON b.schoolId = a.schoolId AND b.Operation = a.Operation
"""

SCHOOL_DIRECTORY_PAYLOAD_SQL = """
WITH b AS (
  SELECT *, json_merge_patch('{}', json_object('localEducationAgencyId', localEducationAgencyId))::VARCHAR
              AS localEducationAgencyReference
  FROM schools),
a AS (
  SELECT schoolId, Operation,
         [json_merge_patch('{}', json_object(
            'addressTypeDescriptor', addressTypeDescriptor, 'streetNumberName', streetNumberName, 'city', city,
            'stateAbbreviationDescriptor', stateAbbreviationDescriptor, 'postalCode', postalCode,
            'nameOfCounty', nameOfCounty))::VARCHAR] AS addresses
  FROM school_addresses),
c AS (
  SELECT schoolId, Operation, collection,
         json_merge_patch('{}', json_object(
            'gradeLevelDescriptor', gradeLevelDescriptor,
            'internationalAddressTypeDescriptor', internationalAddressTypeDescriptor, 'addressLine1', addressLine1,
            'addressLine2', addressLine2, 'countryDescriptor', countryDescriptor,
            'educationOrganizationIdentificationSystemDescriptor', educationOrganizationIdentificationSystemDescriptor,
            'identificationCode', identificationCode, 'indicatorDescriptor', indicatorDescriptor,
            'indicatorGroupDescriptor', indicatorGroupDescriptor, 'indicatorLevelDescriptor', indicatorLevelDescriptor,
            'designatedBy', designatedBy, 'indicatorValue', indicatorValue,
            'institutionTelephoneNumberTypeDescriptor', institutionTelephoneNumberTypeDescriptor,
            'telephoneNumber', telephoneNumber, 'schoolCategoryDescriptor', schoolCategoryDescriptor,
            'educationOrganizationCategoryDescriptor', educationOrganizationCategoryDescriptor))::VARCHAR AS packed
  FROM school_children),
c1 AS (SELECT schoolId, Operation, [packed] AS gradeLevels FROM c WHERE collection = 'gradeLevels'),
c2 AS (SELECT schoolId, Operation, [packed] AS internationalAddresses FROM c WHERE collection = 'internationalAddresses'),
c3 AS (SELECT schoolId, Operation, packed AS identificationCodes FROM c WHERE collection = 'identificationCodes'),
c4 AS (SELECT schoolId, Operation, '[' || packed || ']' AS indicators FROM c WHERE collection = 'indicators'),
c5 AS (SELECT schoolId, Operation, packed AS institutionTelephones FROM c WHERE collection = 'institutionTelephones'),
c6 AS (SELECT schoolId, Operation, packed AS schoolCategories FROM c WHERE collection = 'schoolCategories'),
c7 AS (SELECT schoolId, Operation, [packed] AS educationOrganizationCategories FROM c WHERE collection = 'educationOrganizationCategories')
SELECT schoolId,
       json_merge_patch('{}', json_object('schoolId', schoolId, 'Operation', Operation)) AS primaryKey,
       json_merge_patch('{}', json_object(
         'nameOfInstitution', nameOfInstitution, 'shortNameOfInstitution', shortNameOfInstitution,
         'localEducationAgencyId', localEducationAgencyId,
         'administrativeFundingControlDescriptor', administrativeFundingControlDescriptor,
         'schoolYearTypeReference_schoolYear', schoolYearTypeReference_schoolYear,
         'charterStatusDescriptor', charterStatusDescriptor,
         'operationalStatusDescriptor', operationalStatusDescriptor, 'schoolTypeDescriptor', schoolTypeDescriptor,
         'webSite', webSite, 'tx_NumberOfBullyingIncidents', tx_NumberOfBullyingIncidents,
         'tx_NumberOfCyberbullyingIncidentsc', tx_NumberOfCyberbullyingIncidentsc,
         'localEducationAgencyReference', localEducationAgencyReference, 'addresses', addresses,
         'gradeLevels', gradeLevels, 'internationalAddresses', internationalAddresses,
         'identificationCodes', identificationCodes, 'indicators', indicators,
         'institutionTelephones', institutionTelephones, 'schoolCategories', schoolCategories,
         'educationOrganizationCategories', educationOrganizationCategories)) AS payload
FROM b FULL JOIN a USING (schoolId, Operation)
FULL JOIN c1 USING (schoolId, Operation)
FULL JOIN c2 USING (schoolId, Operation)
FULL JOIN c3 USING (schoolId, Operation)
FULL JOIN c4 USING (schoolId, Operation)
FULL JOIN c5 USING (schoolId, Operation)
FULL JOIN c6 USING (schoolId, Operation)
FULL JOIN c7 USING (schoolId, Operation)
"""
