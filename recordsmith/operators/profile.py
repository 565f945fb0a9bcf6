"""Whole-table profiles: null counts, text dirt, orphans and join fan-out.

Every profile is one aggregation pass with partial (map-side) aggregation, so a
table of any size is reduced to one small row before it leaves the executors.
Only that single summary row is brought to the driver, where it is needed to
choose columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITESPACE = " \t\r\n\u00a0"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_counts_row(df: DataFrame) -> DataFrame:
    """One row with the null count of every column (empty text and NaN are not null)."""
    return df.selectExpr(*[f"count_if({_sql_name(c)} IS NULL) AS {_sql_name(c)}" for c in df.columns])


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, null_count and rows (the table's row count), one row per column.

    One aggregate pass; the wide result is unpivoted with ``inline``.
    """
    counts = [f"count_if({_sql_name(c)} IS NULL) AS __n{i}" for i, c in enumerate(df.columns)]
    entries = ", ".join(f"named_struct('column_name', {_sql_text(c)}, 'null_count', __n{i})"
                        for i, c in enumerate(df.columns))
    return df.selectExpr("count(1) AS __rows", *counts).selectExpr(f"inline(array({entries}))", "__rows AS rows")


def columns_within(df: DataFrame, max_nulls: int = 0, keep: Iterable[str] = ()) -> list[str]:
    """Names of the columns with at most ``max_nulls`` nulls, plus ``keep``, in table order."""
    counts = null_counts_row(df).first().asDict()
    kept = set(keep)
    return [c for c in df.columns if c in kept or counts[c] <= max_nulls]


def drop_null_columns(df: DataFrame, max_nulls: int = 0, keep: Iterable[str] = ()) -> tuple[DataFrame, list[str]]:
    """Drop columns holding more than ``max_nulls`` nulls; return the table and the surviving names."""
    names = columns_within(df, max_nulls, keep)
    return df.select(*names), names


def text_profile_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row per (input row, column): table_name, column_name, the value as text and
    whether the column is text. Feeding several tables' rows into one aggregate
    profiles them all with a single shuffle of pre-aggregated counts.

    The unpivot is one SQL expression, however wide the table.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = ", ".join(
        f"named_struct('column_name', {_sql_text(c)}, 'value', CAST({_sql_name(c)} AS STRING), "
        f"'is_text', {'true' if isinstance(types[c], T.StringType) else 'false'})"
        for c in df.columns
    )
    return df.selectExpr(f"{_sql_text(table_name)} AS table_name", f"inline(array({cells}))")


def profile_cells(cells: DataFrame) -> DataFrame:
    """Null, ``NA``, blank and padded counts per (table_name, column_name) of profile rows.

    ``blanks`` counts empty or all-U+0020 values; ``padded`` counts values that
    change when leading and trailing whitespace (tab and U+00A0 included) is
    removed. Non-text columns count only nulls.
    """
    v, text = F.col("value"), F.col("is_text")
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(text & (v == F.lit("NA")), 1)).alias("na_text"),
        F.count(F.when(text & (F.btrim(v, F.lit(" ")) == F.lit("")), 1)).alias("blanks"),
        F.count(F.when(text & (F.btrim(v, F.lit(WHITESPACE)) != v), 1)).alias("padded"),
    )


def text_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null, ``NA``, blank and padded counts of every column of one table."""
    return profile_cells(text_profile_rows(df, table_name))


def orphan_counts(child: DataFrame, base: DataFrame, keys: Sequence[str], child_name: str, base_name: str) -> DataFrame:
    """child_rows, orphan_rows (key matches no base row) and orphan_keys (distinct, null a value).

    The child side is pre-aggregated per key and the base side reduced to its
    distinct keys, so the join carries one row per key; a null key part never
    matches a base key.
    """
    base_keys = base.select(*keys).dropDuplicates().withColumn("__matched", F.lit(True))
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    marked = per_key.join(base_keys, on=list(keys), how="left")
    orphan = F.col("__matched").isNull()
    return marked.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
    ).select(
        F.lit(child_name).alias("child_table"), F.lit(base_name).alias("base_table"),
        "child_rows", "orphan_rows", "orphan_keys",
    )


def fanout(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Keys, ``rows`` of the tables' full outer join on ``keys``, and each table's own row count per key.

    The join's size follows from the counts: their product, each taken as at least one.
    Keys with a null part never match, so there every row stays on its own. All counts come
    from one aggregate that reduces each table before its shuffle.
    """
    tagged = [df.select(*keys, F.lit(name).alias("__table")) for name, df in tables.items()]
    counts = reduce(lambda a, b: a.unionByName(b), tagged).groupBy(*keys).agg(*[F.count_if(F.col("__table") == name).alias(name) for name in tables])
    product = reduce(lambda a, b: a * b, [F.greatest(F.col(name), F.lit(1)) for name in tables])
    alone = reduce(lambda a, b: a + b, [F.col(name) for name in tables])
    matches = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return counts.select(*keys, F.when(matches, product).otherwise(alone).alias("rows"), *tables)
