"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.session import cut_lineage


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``, both long) can reach.

    Returns ``node`` and ``root`` for every node but the roots themselves. Each round hangs
    the larger neighbours of a node, then its smaller ones, below its smallest neighbour;
    the pairs end as stars. Minima are pre-aggregated and joined, so a node with very many
    neighbours is never gathered in one task.
    """
    pairs = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        pairs = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        below = pairs.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = cut_lineage(low.select("a", F.col("low").alias("b")).unionByName(below).distinct())
        before, now = now, _state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
