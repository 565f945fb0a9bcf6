"""Nested documents on the stored tables, checked against plain Python built from
the same rows (arrays compared without order)."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from plain_json import prune_tree
from recordsmith.plans import calendar, school, student


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def canon(value):
    """Canonical text of a document; arrays are compared as sorted lists."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{canon(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(sorted(canon(v) for v in value)) + "]"
    return json.dumps(value)


def trim(v):
    return v.strip(" ") if isinstance(v, str) else v


def blank(v):
    v = trim(v)
    return None if v == "" else v


def clean(v):
    if v == "NA":
        return None
    return blank(v)


def folder_for(data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return folder


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_calendar_documents(spark, data_dir, scale):
    folder = folder_for(data_dir, scale)
    grades = {}
    for g in rows(folder, "calendar_grades"):
        code, level = blank(g["calendarCode"]), blank(g["gradeLevelDescriptor"])
        if code is not None and level is not None:
            grades.setdefault(code, set()).add(level)
    want = Counter()
    seen = set()
    for c in rows(folder, "calendars"):
        op, code, descr = blank(c["Operation"]), blank(c["calendarCode"]), blank(c["calendarTypeDescriptor"])
        if code is None or descr is None or c["schoolId"] is None or c["schoolYear"] is None:
            continue
        key = (op, code, c["schoolId"], c["schoolYear"], descr)
        if key in seen:
            continue
        seen.add(key)
        doc = {"calendarCode": code, "schoolReference": {"schoolId": c["schoolId"]},
               "schoolYearTypeReference": {"schoolYear": c["schoolYear"]}, "calendarTypeDescriptor": descr,
               "gradeLevels": [{"gradeLevelDescriptor": g} for g in grades.get(code, ())]}
        want[(op, code, canon(prune_tree(doc)))] += 1
    got = Counter((r.Operation, r.calendarCode, canon(json.loads(r.document)))
                  for r in calendar.nested_documents_job(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_school_documents(spark, data_dir, scale):
    folder = folder_for(data_dir, scale)
    addresses = {}
    for a in rows(folder, "school_addresses"):
        body = tuple((k, v) for k, v in a.items() if k not in ("schoolId", "Operation"))
        addresses.setdefault((a["schoolId"], a["Operation"]), set()).add(body)
    bases = {}
    for s in rows(folder, "schools"):
        bases.setdefault((s["schoolId"], s["Operation"]), set()).add(tuple(s.items()))
    want = Counter()
    for key in set(bases) | set(addresses):
        for base in bases.get(key, {()}):
            b = dict(base)
            doc = {k: v for k, v in b.items() if k not in ("schoolId", "Operation", "localEducationAgencyId",
                                                           "schoolYearTypeReference_schoolYear")}
            doc["localEducationAgencyReference"] = {"localEducationAgencyId": b.get("localEducationAgencyId")}
            doc["schoolYearTypeReference"] = {"schoolYear": b.get("schoolYearTypeReference_schoolYear")}
            doc["addresses"] = [dict(x) for x in addresses.get(key, ())]
            want[(key, canon(prune_tree(doc)))] += 1
    got = Counter(((r.schoolId, r.Operation), canon(json.loads(r.document)))
                  for r in school.nested_documents_job(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_student_documents(spark, data_dir, scale):
    folder = folder_for(data_dir, scale)
    keys = ("studentUniqueId", "Operation")

    def cleaned(r):
        return {k: clean(v) for k, v in r.items()}

    children = {}
    for name, table in (("otherNames", "student_other_names"), ("visas", "student_visas")):
        for r in map(cleaned, rows(folder, table)):
            body = tuple((k, v) for k, v in r.items() if k not in keys)
            children.setdefault((name, r["studentUniqueId"], r["Operation"]), set()).add(body)
    want = Counter()
    for base in {tuple(cleaned(r).items()) for r in rows(folder, "students")}:
        b = dict(base)
        doc = {k: v for k, v in b.items() if k not in keys + ("personId", "sourceSystemDescriptor")}
        doc["personReference"] = {"personId": b["personId"], "sourceSystemDescriptor": b["sourceSystemDescriptor"]}
        for name in ("otherNames", "visas"):
            doc[name] = [dict(x) for x in children.get((name, b["studentUniqueId"], b["Operation"]), ())]
        want[(b["studentUniqueId"], b["Operation"], canon(prune_tree(doc)))] += 1
    got = Counter((r.studentUniqueId, r.Operation, canon(json.loads(r.document)))
                  for r in student.nested_documents_job(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_student_full_payload(spark, data_dir, scale):
    from recordsmith.session import load

    folder = folder_for(data_dir, scale)
    keys = ("studentUniqueId", "Operation")

    def prep(r):
        return {k: trim(None if v == "NA" else v) for k, v in r.items()}

    base = [prep(r) for r in rows(folder, "students")]
    packed = {}
    for name, table in (("otherNames", "student_other_names"), ("visas", "student_visas")):
        child = [prep(r) for r in rows(folder, table)]
        cols = [c for c in (child[0] if child else {}) if c not in keys and all(r[c] is not None for r in child)]
        if cols:
            packed[name] = [((r["studentUniqueId"], r["Operation"]),
                             [json.dumps({c: r[c] for c in cols}, separators=(",", ":"))]) for r in child]
    excluded = {"Operation", "visaDescriptor", "firstName", "generationCodeSuffix", "lastSurname",
                "personalTitlePrefix", "middleName", "otherNameTypeDescriptor"}
    want = Counter()
    for b in base:
        key = (b["studentUniqueId"], b["Operation"])
        doc = {k: v for k, v in b.items() if k not in excluded and k not in ("personId", "sourceSystemDescriptor")}
        doc["personReference"] = json.dumps({k: b[k] for k in ("personId", "sourceSystemDescriptor") if b[k] is not None})
        combos = [doc]
        for name, items in packed.items():
            combos = [dict(d, **{name: arr}) for d in combos for k2, arr in items if k2 == key]
        for d in combos:
            want[(key, canon(prune_tree({k: (json.loads(v) if k == "personReference" else v) for k, v in d.items()})))] += 1
    tables = {n: load(spark, folder, n) for n in ("students", "student_other_names", "student_visas")}
    got = Counter()
    for r in student.full_payload(tables["students"], tables["student_other_names"], tables["student_visas"]).collect():
        doc = json.loads(r.payload)
        doc["personReference"] = json.loads(doc["personReference"])
        got[((r.studentUniqueId, r.Operation), canon(prune_tree(doc)))] += 1
    assert got == want
