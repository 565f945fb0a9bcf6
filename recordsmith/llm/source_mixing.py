"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the source's target
over its size. The expected copies are summed along a fixed order of the source's
documents, one random offset is added, and a document is emitted once for each whole
number that its part of the sum crosses. A source's documents are ordered by size, so
that the words taken follow the target closely.

The running sum is built in two levels: totals of small buckets (size class and salt
within a source), then positions inside a bucket. No task needs all rows of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsmith.llm.rows import WORD, packed, text_or_empty, unpacked
from recordsmith.session import cut_lineage, load

#: Buckets that documents of one source and size class are dealt to.
SALTS = 32

BUCKET = ["source_key", "size_class", "salt"]


def word_count(text: Column) -> Column:
    """Number of words in a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source, one row per source (``source_key``, ``source_size``).

    ``share`` times all words is dealt out by weight (``weights`` repeat along the sources in
    code point order, null last). A target stops at ``most`` times its source's size, and what
    is over goes to the others by weight until none is above. Sources that stop are those with
    the smallest room per weight, so running sums in that order give the final level at once.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("room", "source_key")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everyone))
            .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source_key", "source_size", "target"))


def planned_copies(df: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7,
                   text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
                   without: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``df`` (as the struct ``row``, ``without`` some columns) with ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    Null sources form one source, null texts have no words. Ties in size and id are broken by
    the text's hash; equal rows are interchangeable. Runs with equal rows and seed agree.
    """
    text = text_or_empty(text_col)
    sized = (df.select(packed(df, without).alias("row"), word_count(text).alias("size"), F.col(id_col).alias("id"), F.xxhash64(text).alias("tie"),
                       F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"))
             .withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1.0)).cast("int"))
             .withColumn("salt", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(SALTS)).cast("int")))
    buckets = cut_lineage(sized.groupBy(BUCKET).agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(buckets.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source_key").orderBy("size_class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(*BUCKET, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).join(targets, "source_key")
    place = F.col("start") + F.row_number().over(Window.partitionBy(BUCKET).orderBy("size", "id", "tie"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    return (sized.join(starts, BUCKET)
            .withColumn("place", place)
            .withColumn("copies", F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset))
            .select("row", "size", "source_size", "target", "copies"))


def mix_sources(df: DataFrame, **plan) -> DataFrame:
    """The mixed table: each row of ``df`` as often as the plan takes it, with the columns of ``df``."""
    mixed = planned_copies(df, **plan).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(unpacked(df.columns, "row"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document: source weights 3, 1, 2 repeating, 150 % of all words, no source over twice its size."""
    docs = load(spark, folder, "documents")
    plan = planned_copies(docs.select("doc_id", "source", "text"), without=("text",))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
