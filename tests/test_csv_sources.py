import os
import uuid

import pytest
from pyspark.sql import types as T

from recordsmith.plans import student
from recordsmith.session import shared_root
from recordsmith.sources.csv import csv_directory_summary, read_csv, read_csv_dir, write_csv


def folder(spark):
    path = f"{shared_root(spark)}/csv-{uuid.uuid4().hex}"
    os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def write_text(path, text):
    with open(path.replace("file:", ""), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_declared_schema_reads_na_and_empty_as_null_but_not_padded_na(spark):
    root = folder(spark)
    # made-up rows for the test
    write_text(f"{root}/student_visas.csv",
               'Operation,studentUniqueId,visaDescriptor\n"I","1","NA"\n"I","2",""\n"I","3"," NA "\n"I","4",\n')
    df = student.read_extracts(spark, root, names=("student_visas",), empty_as_null=True)["student_visas"]
    assert [r.visaDescriptor for r in df.orderBy("studentUniqueId").collect()] == [None, None, " NA ", None]
    kept = student.read_extracts(spark, root, names=("student_visas",))["student_visas"]
    assert [r.visaDescriptor for r in kept.orderBy("studentUniqueId").collect()] == [None, "", " NA ", None]


def test_header_that_differs_from_the_schema_fails(spark):
    root = folder(spark)
    # a made-up extract whose header names a wrong column
    write_text(f"{root}/student_visas.csv", "Operation,studentId,visaDescriptor\nI,1,F1\n")
    with pytest.raises(Exception):
        student.read_extracts(spark, root, names=("student_visas",))["student_visas"].collect()


def test_inferred_types_lose_leading_zeros(spark):
    root = folder(spark)
    write_text(f"{root}/t.csv", "a,b,c,d\n007,x,true,1.5\n8,,false,2\n")
    df = read_csv(spark, f"{root}/t.csv", infer=True)
    assert dict(df.dtypes) == {"a": "int", "b": "string", "c": "boolean", "d": "double"}
    assert [tuple(r) for r in df.collect()] == [(7, "x", True, 1.5), (8, None, False, 2.0)]


def test_directory_scan_is_top_level_csv_files_only(spark):
    root = folder(spark)
    write_text(f"{root}/b.csv", "x,y\n1,2\n1,2\n")
    write_text(f"{root}/a.csv", "k\nv\n")
    write_text(f"{root}/notes.txt", "not a table\n")
    os.makedirs(f"{root}/sub".replace("file:", ""))
    write_text(f"{root}/sub/c.csv", "z\n1\n")
    assert list(read_csv_dir(spark, root)) == ["a", "b"]
    got = sorted((r.name, tuple(r.columns), r.n_rows) for r in csv_directory_summary(spark, root).collect())
    assert got == [("a", ("k",), 1), ("b", ("x", "y"), 2)]


def test_csv_sink_overwrites_and_round_trips_json(spark):
    path = f"{folder(spark)}/out"
    rows = [('{"a":"x, \\"y\\""}', "k1"), ('{"b":null}', "k2")]
    write_csv(spark.createDataFrame(rows + rows, "PAYLOAD string, K string"), path)
    write_csv(spark.createDataFrame(rows, "PAYLOAD string, K string"), path)
    back = sorted(tuple(r) for r in read_csv(spark, path).collect())
    assert back == sorted(rows)


def test_records_with_a_wrong_number_of_fields_are_set_aside_as_written(spark):
    root = folder(spark)
    # made-up rows, some of them broken on purpose
    good = ['"I","1","a, ""b""\nc\\"', '"I","2",', ',,', '"I","3","\r\nx"']
    bad = ['"I","4"', '"I","5","a,b","x"', '"I","6\n"",","y",', '"I"']
    write_text(f"{root}/student_visas.csv", "\n".join(["Operation,studentUniqueId,visaDescriptor", *[r for pair in zip(good, bad) for r in pair]]) + "\n")
    paths = student.set_malformed_aside(spark, root, f"{root}/out", names=("student_visas",))
    aside = {(r.extract, r.fields, r.record) for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert aside == {("student_visas", n, r) for n, r in zip((2, 4, 4, 1), bad)}
    clean = {tuple(r) for r in spark.read.parquet(paths["student_visas"]).collect()}
    assert clean == {("I", "1", 'a, "b"\nc\\'), ("I", "2", None), (None, None, None), ("I", "3", "\r\nx")}


@pytest.mark.parametrize("breaks", [False, True])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_is_read_by_many_tasks_with_the_same_rows(spark, breaks, end):
    root = folder(spark)
    # made-up rows, with quotes, commas and, in one case, line breaks that run over the ends of splits
    note = lambda n: f'say ""{n}"", {"x" * (n % 50)}' + (("\nand\n\n,more\r\n" * (n % 7)) if breaks else "")
    write_text(f"{root}/t.csv", end.join(["id,note,last", *[f'{n},"{note(n)}",{"NA" if n % 3 else ""}' for n in range(3000)]]) + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for options in ({}, {"infer": True}, {"null_value": "NA"}, {"schema": T.StructType().add("id", "integer").add("note", "string").add("last", "string")}):
            plain = read_csv(spark, f"{root}/t.csv", **options)
            split = read_csv(spark, f"{root}/t.csv", split_above=1000, **options)
            assert plain.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
            assert split.dtypes == plain.dtypes
            assert sorted(map(repr, split.collect())) == sorted(map(repr, plain.collect()))
        with pytest.raises(Exception):
            read_csv(spark, f"{root}/t.csv", schema=T.StructType().add("id", "integer").add("text", "string").add("last", "string"), split_above=1000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_file_with_quotes_in_unquoted_values_keeps_its_rows(spark):
    root = folder(spark)
    write_text(f"{root}/t.csv", "size,note\n" + '5" pipe,a\n6,"b\nc"\n' * 200)  # made-up rows
    rows = [tuple(r) for r in read_csv(spark, f"{root}/t.csv", split_above=1000).collect()]
    assert sorted(rows) == sorted([('5" pipe', "a"), ("6", "b\nc")] * 200)
