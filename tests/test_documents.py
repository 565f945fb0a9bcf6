import json

from recordsmith.plans import calendar, school, student

SCHOOL = ("Operation string, schoolId bigint, nameOfInstitution string, shortNameOfInstitution string, "
          "localEducationAgencyId bigint, administrativeFundingControlDescriptor string, "
          "schoolYearTypeReference_schoolYear string, charterStatusDescriptor string, operationalStatusDescriptor string, "
          "schoolTypeDescriptor string, webSite string, tx_NumberOfBullyingIncidents boolean, "
          "tx_NumberOfCyberbullyingIncidentsc int")
ADDRESS = ("Operation string, schoolId bigint, addressTypeDescriptor string, streetNumberName string, city string, "
           "stateAbbreviationDescriptor string, postalCode string, nameOfCounty string")


def schools_and_addresses(spark):
    schools = spark.createDataFrame(
        [("I", 1, "One", None, 7, None, "2024", None, None, None, None, False, 0),
         ("I", 2, "Two", "", None, None, None, None, None, None, None, None, None)], SCHOOL)
    addresses = spark.createDataFrame(
        [("I", 1, "Physical", "1 Main", "Town", None, "00001", None),
         ("I", 1, "Mailing", "PO 2", "Town", None, None, None),
         ("I", 1, "Mailing", "PO 2", "Town", None, None, None),
         ("I", 9, "Physical", "9 Side", None, None, None, None)], ADDRESS)
    return schools, addresses


def test_literal_school_rows_multiply_and_orphans_stay(spark):
    schools, addresses = schools_and_addresses(spark)
    out = school.staged_payload(schools, {"school_addresses": addresses}).collect()
    per_key = {}
    for r in out:
        per_key.setdefault(r.schoolId, []).append(json.loads(r.payload))
    assert len(per_key[1]) == 3 and len(per_key[2]) == 1 and len(per_key[9]) == 1
    one = per_key[1][0]
    assert json.loads(one["localEducationAgencyReference"]) == {"localEducationAgencyId": 7}
    assert json.loads(one["schoolYearTypeReference"]) == {"schoolYear": "2024"}
    assert "localEducationAgencyId" not in one
    assert json.loads(per_key[2][0]["localEducationAgencyReference"]) == {}
    assert json.loads(per_key[9][0]["addresses"][0]) == {"addressTypeDescriptor": "Physical", "streetNumberName": "9 Side"}


def test_nested_school_has_one_row_per_key_with_distinct_addresses(spark):
    schools, addresses = schools_and_addresses(spark)
    docs = {r.schoolId: json.loads(r.document) for r in school.nested_documents(schools, addresses).collect()}
    assert set(docs) == {1, 2, 9}
    assert sorted(a["addressTypeDescriptor"] for a in docs[1]["addresses"]) == ["Mailing", "Physical"]
    assert docs[1]["localEducationAgencyReference"] == {"localEducationAgencyId": 7}
    assert docs[1]["tx_NumberOfBullyingIncidents"] is False and docs[1]["tx_NumberOfCyberbullyingIncidentsc"] == 0
    assert docs[2] == {"nameOfInstitution": "Two", "shortNameOfInstitution": ""}
    assert docs[9] == {"addresses": [{"addressTypeDescriptor": "Physical", "streetNumberName": "9 Side"}]}


def test_nested_calendar_keeps_calendars_without_grades(spark):
    cals = spark.createDataFrame([("I", " C1 ", "10", "2024", " T "), ("I", "C2", "11", "2024", "T"),
                                  ("I", "C2", "11", "2024", "T"), ("I", "  ", "12", "2024", "T")],
                                 "Operation string, calendarCode string, schoolId string, schoolYear string, "
                                 "calendarTypeDescriptor string")
    grades = spark.createDataFrame([("U", "C1", "G1"), ("I", "C1 ", "G1"), ("I", "C1", " G2"), ("I", None, "G3"),
                                    ("I", "C1", "  ")], "Operation string, calendarCode string, gradeLevelDescriptor string")
    docs = {r.calendarCode: json.loads(r.document) for r in calendar.nested_documents(cals, grades).collect()}
    assert set(docs) == {"C1", "C2"}
    assert sorted(g["gradeLevelDescriptor"] for g in docs["C1"]["gradeLevels"]) == ["G1", "G2"]
    assert docs["C2"] == {"calendarCode": "C2", "schoolReference": {"schoolId": "11"},
                          "schoolYearTypeReference": {"schoolYear": "2024"}, "calendarTypeDescriptor": "T"}


def test_student_documents_keep_students_without_children(spark):
    base_cols = ", ".join(f"{c} string" for c in student.STUDENT_FIELDS)
    base = spark.createDataFrame([tuple(["I", "1", "P1", "NA", "City"] + ["NA"] * 17),
                                  tuple(["I", "2", None, None, " Town "] + [None] * 17)], base_cols)
    names = spark.createDataFrame([("I", "1", "Alias", "Al", "NA", "X", "NA", "NA"), ("I", "7", "Alias", "Z", None, None, None, None)],
                                  ", ".join(f"{c} string" for c in student.OTHER_NAME_FIELDS))
    visas = spark.createDataFrame([("I", "1", " F1 "), ("I", "1", "F1")], "Operation string, studentUniqueId string, visaDescriptor string")
    docs = {r.studentUniqueId: json.loads(r.document) for r in student.nested_documents(base, names, visas).collect()}
    assert set(docs) == {"1", "2"}
    assert docs["1"]["personReference"] == {"personId": "P1"}
    assert docs["1"]["otherNames"] == [{"otherNameTypeDescriptor": "Alias", "firstName": "Al", "lastSurname": "X"}]
    assert docs["1"]["visas"] == [{"visaDescriptor": "F1"}]
    assert docs["2"] == {"birthCity": "Town"}


def test_complete_child_columns_decide_the_literal_payload(spark):
    base_cols = ", ".join(f"{c} string" for c in student.STUDENT_FIELDS)
    base = spark.createDataFrame([tuple(["I", "1", "P1", None, "City"] + [None] * 17)], base_cols)
    names = spark.createDataFrame([("I", "1", "Alias", "Al", None, "X", None, None)],
                                  ", ".join(f"{c} string" for c in student.OTHER_NAME_FIELDS))
    visas = spark.createDataFrame([("I", "1", None)], "Operation string, studentUniqueId string, visaDescriptor string")
    (row,) = student.full_payload(base, names, visas).collect()
    payload = json.loads(row.payload)
    assert json.loads(payload["otherNames"][0]) == {"otherNameTypeDescriptor": "Alias", "firstName": "Al", "lastSurname": "X"}
    assert "visas" not in payload and "firstName" not in payload
    assert json.loads(payload["personReference"]) == {"personId": "P1"}
