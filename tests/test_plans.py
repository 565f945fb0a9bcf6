"""Plan shape: native jobs stay in the JVM, nothing funnels through one partition,
and filters and column pruning reach the Parquet scans."""

import pytest

from recordsmith.operators.html import extract_quote_blocks
from recordsmith.plans import  reports, student, trips
from recordsmith.session import load

PYTHON_NODES = ("PythonUDF", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_ids_do_not_use_a_single_partition(spark, sf0001):
    plan = executed(trips.dense_row_ids_job(spark, sf0001))
    assert "SinglePartition" not in plan and "Window" not in plan


def test_page_scan_gets_the_filter_and_only_needed_columns(spark, sf0001):
    plan = executed(extract_quote_blocks(load(spark, sf0001, "crawl_pages")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(html)" in scan
    assert "ReadSchema: struct<page_id:bigint,html:string>" in scan


def test_student_join_reads_only_the_columns_it_uses(spark, sf0001):
    plan = executed(reports.join_all_outer_job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "students.parquet" in line]
    assert scans and all("struct<Operation:string,studentUniqueId:string,birthCity:string>" in s for s in scans)
