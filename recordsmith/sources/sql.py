"""Staged SQL over named views, for jobs written as SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, result_view: str | None = None, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as views, run ``sql`` and, if asked, register its result as ``result_view``.

    The SQL goes through the same analyser and optimiser as DataFrame code, so
    filters still reach the scans and columns are still pruned.
    """
    register(tables)
    out = spark.sql(sql)
    if result_view:
        out.createOrReplaceTempView(result_view)
    return out
