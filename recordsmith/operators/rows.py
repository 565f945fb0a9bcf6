"""Row identity and order: dense ids, first-n rows, children arrays, first-per-key.

None of these funnels the table through one partition. Dense ids use a
materialised range sort plus per-partition offsets; first-per-key uses an
aggregate with map-side partial aggregation, so a hot key is reduced on every
executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ascending_nulls_first(cols: Sequence[str]) -> list[Column]:
    """Ascending sort keys with nulls first."""
    return [F.col(c).asc_nulls_first() for c in cols]


def with_row_ids(df: DataFrame, order_by: Sequence[Column], id_col: str = "id") -> DataFrame:
    """Prefix ``id_col``: gap-free ids ``0..n-1`` in the order ``order_by``.

    The range-partitioned sort is checkpointed first, because its partition
    boundaries come from sampling and must not change between the counting pass
    and the numbering pass. The input's row id is the last sort key, so a large
    group of identical rows is spread over several ranges instead of one task.
    Per-partition row counts (one row per partition, however large the table)
    give each partition its starting offset, which is broadcast and added to the
    row's position inside its partition.
    """
    spark = df.sparkSession
    # Rows equal in every sort column are interchangeable; the scan's row id breaks
    # their ties so that range boundaries can split even a huge group of copies.
    tie = F.monotonically_increasing_id().alias("__tie")
    ordered = cut_lineage(df.select("*", tie).orderBy(*order_by, F.col("__tie")))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << _POSITION_BITS)
    tagged = ordered.select(pid.alias("__pid"), position.alias("__pos"), *[F.col(c) for c in ordered.columns])
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["__pid"]):
        offsets.append((row["__pid"], running))
        running += row["__n"]
    offset_schema = T.StructType([T.StructField("__pid", T.IntegerType()), T.StructField("__offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, offset_schema)
    numbered = tagged.join(F.broadcast(offset_df), on="__pid", how="inner")
    return numbered.select((F.col("__offset") + F.col("__pos")).alias(id_col), *[F.col(c) for c in df.columns])


def first_n(df: DataFrame, n: int, order_by: Sequence[Column], id_col: str | None = "id") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, optionally numbered ``0..n-1``.

    ``orderBy().limit()`` plans as a top-k per partition followed by one merge of
    at most ``n`` rows per partition, so the full table is never sorted; the
    numbering window then runs over those ``n`` rows only.
    """
    top = df.orderBy(*order_by).limit(n)
    if id_col is None:
        return top
    numbered = top.withColumn(id_col, F.row_number().over(Window.orderBy(*order_by)) - 1)
    return numbered.select(F.col(id_col).cast("long").alias(id_col), *[F.col(c) for c in df.columns])


def collect_children(df: DataFrame, keys: Sequence[str], name: str, fields: Sequence[str]) -> DataFrame:
    """One row per key with ``name``: every child row's ``fields`` as a struct, sorted ascending.

    Repeated child rows are kept. Structs sort field by field, nulls first, text
    by code point (UTF-8 byte order).
    """
    items = F.struct(*[F.col(f) for f in fields])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(items)).alias(name))


def collect_distinct_children(df: DataFrame, keys: Sequence[str], name: str, fields: Sequence[str]) -> DataFrame:
    """Like ``collect_children`` but each distinct child row once (partial aggregation dedups map-side)."""
    items = F.struct(*[F.col(f) for f in fields])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(items)).alias(name))


def children_in_parts(df: DataFrame, keys: Sequence[str], name: str, fields: Sequence[str], size: int) -> DataFrame:
    """``keys``, ``part`` (from 1), ``parts`` and ``name``: every key's children in several bounded rows.

    A part holds ``size`` children, the last one what is left; joined in order they give the whole
    array. Children are sorted by the first of ``fields``, nulls first. A sort over all tasks numbers
    them, so a key with millions of children is never in one task or row. Null is a key like any other.
    """
    numbered = with_row_ids(df.select(*keys, *fields), ascending_nulls_first([*keys, fields[0]]), "__id")
    firsts = numbered.groupBy(*keys).agg(F.min("__id").alias("__first"), F.count("*").alias("__n"))
    same = reduce(and_, [F.col(f"c.`{k}`").eqNullSafe(F.col(f"f.`{k}`")) for k in keys])
    part = F.floor((F.col("__id") - F.col("__first")) / size).cast("int") + 1
    parts = F.ceil(F.col("__n") / size).cast("int")
    dealt = numbered.alias("c").join(firsts.alias("f"), same).select("c.*", part.alias("part"), parts.alias("parts"))
    child = F.struct("__id", F.struct(*fields).alias("child"))
    return dealt.groupBy(*keys, "part", "parts").agg(F.sort_array(F.collect_list(child)).getField("child").alias(name))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each key, the whole row that is first by ``order_by`` (ascending).

    Expressed as ``min_by`` over a struct, which aggregates partially on each
    executor, so a key holding a large share of the rows costs no more than any
    other in the shuffle. ``order_by`` should be a total order for a
    deterministic winner.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others])
