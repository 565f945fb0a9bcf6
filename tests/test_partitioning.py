"""Results do not depend on how the input is partitioned."""

from collections import Counter

from comparing import norm
from recordsmith.operators.profile import null_profile
from recordsmith.operators.rows import collect_children, first_per_key
from recordsmith.plans import reports, school
from recordsmith.session import load


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_jobs_agree_across_partitionings(spark, sf001):
    addresses = load(spark, sf001, "school_addresses")
    schools = load(spark, sf001, "schools")
    students = load(spark, sf001, "students")
    for parts in (1, 3, 11):
        a, s, st = addresses.repartition(parts), schools.repartition(parts), students.repartition(parts)
        assert rows(collect_children(a, ["schoolId", "Operation"], "x", ["city", "postalCode"])) == rows(
            collect_children(addresses, ["schoolId", "Operation"], "x", ["city", "postalCode"]))
        assert rows(school.nested_documents(s, a)) == rows(school.nested_documents(schools, addresses))
        assert rows(null_profile(st)) == rows(null_profile(students))
        order = [c for c in students.columns if c != "Operation"]  # a total order, so the winner is unique
        assert rows(first_per_key(st, ["Operation"], order)) == rows(first_per_key(students, ["Operation"], order))
        assert rows(reports.duplicate_counts(st, ["studentUniqueId", "Operation"], "students")) == rows(
            reports.duplicate_counts(students, ["studentUniqueId", "Operation"], "students"))
