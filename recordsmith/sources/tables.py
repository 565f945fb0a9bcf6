"""Parquet tables: plain scans and folders of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsmith.sources.files import file_stem, list_dirs, list_files


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema (filters and projections are pushed to the scan)."""
    return spark.read.parquet(path)


def read_table_dir(spark: SparkSession, folder: str, prefix: str = "", suffix: str = ".parquet") -> dict[str, DataFrame]:
    """Each file or table folder in ``folder`` whose name starts with ``prefix`` as its own table, names sorted."""
    files = [p for p in list_files(spark, folder, suffix) if p.rsplit("/", 1)[-1].startswith(prefix)]
    folders = [f"{folder.rstrip('/')}/{name}" for name in list_dirs(spark, folder, prefix) if name.endswith(suffix)]
    return {file_stem(p): spark.read.parquet(p) for p in sorted(files + folders, key=file_stem)}
