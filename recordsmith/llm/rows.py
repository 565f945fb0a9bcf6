"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.session import load, ship_package

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, once this package can be imported by the session's Python workers."""
    ship_package(df.sparkSession)
    return df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return python_ready(load(spark, folder, "documents"))


def text_or_empty(text_col: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text_col), F.lit(""))


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (a null id falls in fold 0)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(df: DataFrame, labels: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``_id``, ``label`` and ``text`` of the documents that ``labels`` (``_id``, ``label``; a bounded sample) names.

    One row for each id, with the smallest text where an id is repeated. The sample is
    broadcast, so the documents stay where they are.
    """
    texts = df.select(F.col(f"`{id_col}`").alias("_id"), text_or_empty(text_col).alias("text"))
    return texts.join(F.broadcast(labels), "_id").groupBy("_id").agg(F.max("label").alias("label"), F.min("text").alias("text"))


def packed(df: DataFrame, but: tuple[str, ...] = ()) -> Column:
    """All columns of ``df`` except ``but`` as one struct, so that names added beside it cannot clash."""
    kept = [F.col(f"`{name}`") for name in df.columns if name not in but]
    filler = "_" * (1 + max(map(len, df.columns), default=0))  # longer than any name; a struct needs a field
    return F.struct(F.lit(True).alias(filler), *kept)


def unpacked(columns: list[str], struct: str, instead: dict[str, str] | None = None) -> list[Column]:
    """The columns that ``packed`` put away, in their order; ``instead`` names those kept outside of the struct."""
    instead = instead or {}
    return [F.col(instead[c]).alias(c) if c in instead else F.col(f"{struct}.`{c}`").alias(c) for c in columns]
