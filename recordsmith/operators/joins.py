"""Multi-table joins on a shared composite key.

All joins are equi-joins left to Catalyst's strategy selection (sort-merge for
large sides, broadcast only when statistics prove a side small). A null key part
never matches. Full outer joins merge the key columns, so orphan rows keep
their keys.

Spark does not split a hot key in a full outer join. ``join_all`` therefore looks for such
keys in large tables first and deals their rows to many tasks (``salted_outer_join``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.session import cut_lineage

#: Rows of one key that one task may join, and the size in bytes from which tables are searched for keys with more.
ROWS_PER_TASK, LARGE = 1_000_000, 1 << 30

#: Tasks that rows without a complete key are dealt to; they match nothing.
KEYLESS_SPREAD = 64


def _size(df: DataFrame) -> int:
    """Spark's estimate of a table's size in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def hot_keys(dfs: Sequence[DataFrame], keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows in one table: that table's number ``_hot`` and the number of ``_tasks`` for them.

    There is at most one such key per ``rows_per_task`` rows, so the result is small beside the tables.
    """
    named = [df.select(*keys, F.lit(i).alias("_hot")) for i, df in enumerate(dfs)]
    counted = reduce(DataFrame.unionByName, named).dropna(subset=list(keys)).groupBy(*keys, "_hot").agg(F.count("*").alias("rows"))
    largest = counted.where(F.col("rows") > rows_per_task).groupBy(*keys).agg(F.max(F.struct("rows", "_hot")).alias("largest"))
    return largest.select(*keys, "largest._hot", F.ceil(F.col("largest.rows") / rows_per_task).cast("int").alias("_tasks"))


def salted_outer_join(dfs: Sequence[DataFrame], keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """The full outer join of all tables, with the rows of ``hot`` keys dealt to many tasks.

    Of a hot key, the rows of its largest table are dealt out by their hash and those of the
    other tables go to each of the tasks. A task that got none of the dealt rows would show the
    others without their partners; such rows are dropped again.
    """
    complete = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))

    def dealt(number: int, df: DataFrame) -> DataFrame:
        text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
        place = lambda tasks: F.array(F.pmod(F.xxhash64(text), tasks).cast("int"))
        tasks = (F.when(~complete, place(F.lit(KEYLESS_SPREAD))).when(F.col("_hot") == number, place(F.col("_tasks")))
                 .when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.col("_tasks") - 1)).otherwise(F.array(F.lit(0))))
        return (df.join(F.broadcast(hot), list(keys), "left").withColumn("_task", F.explode(tasks)).drop("_tasks")
                .withColumn("_hot", F.coalesce("_hot", F.lit(-1))).withColumn(f"_in_{number}", F.lit(True)))

    joined = reduce(lambda a, b: a.join(b, [*keys, "_hot", "_task"], "full"), [dealt(i, df) for i, df in enumerate(dfs)])
    has_dealt_row = reduce(or_, ((F.col("_hot") == i) & F.col(f"_in_{i}").isNotNull() for i in range(len(dfs))))
    return joined.where((F.col("_hot") == -1) | has_dealt_row).drop("_hot", "_task", *[f"_in_{i}" for i in range(len(dfs))])


def join_all(dfs: Sequence[DataFrame | None], keys: Sequence[str], how: str = "inner", rows_per_task: int = ROWS_PER_TASK,
             large: int = LARGE) -> DataFrame:
    """Fold ``join(keys, how)`` over the present inputs; ``None`` inputs are skipped.

    With ``how="outer"`` keys are merged (``coalesce``) and rows without a partner
    survive with nulls; with ``"inner"`` only keys present everywhere remain;
    with ``"left"`` the first table's rows all survive. In an outer join of tables of ``large``
    bytes or more, keys with over ``rows_per_task`` rows in a table are joined by many tasks;
    the rows are the same.
    """
    present = [df for df in dfs if df is not None]
    if not present:
        raise ValueError("join_all needs at least one input")
    spark_how = {"outer": "full", "full": "full"}.get(how, how)
    if spark_how == "full" and len(present) > 1 and max(map(_size, present)) >= large:
        hot = cut_lineage(hot_keys(present, keys, rows_per_task))
        if not hot.isEmpty():
            return salted_outer_join(present, keys, hot)
    return reduce(lambda a, b: a.join(b, on=list(keys), how=spark_how), present)


@dataclass(frozen=True)
class JoinStep:
    """One step of a join chain: the table, its condition against what came before, and the join type."""

    table: DataFrame
    condition: Column
    how: str = "left"


def join_chain(base: DataFrame, steps: Sequence[JoinStep]) -> DataFrame:
    """Join ``steps`` in order; each condition may refer to any earlier table."""
    out = base
    for step in steps:
        out = out.join(step.table, on=step.condition, how=step.how)
    return out
