"""Exact top-k search by inner product over an impact-ordered index.

The components of every dimension are quantised into levels, and the vectors of a level
form one posting segment. For a query, the segments of all dimensions are processed by
descending impact (query weight times level) and add to one running score per vector.
What the open segments and the quantisation can still add is known at any time, so the
vectors that may be among the best are known too; the search stops once they are few and
scores those exactly. Results equal a full scan.

Vectors and queries are dealt out to blocks, and each pair of blocks is one small task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsmith.llm.rows import python_ready
from recordsmith.session import cut_lineage, load

#: Levels of a dimension.
LEVELS = 32

#: Vectors of an index block and queries that search it in one task.
INDEX_BLOCK, QUERY_BLOCK = 32_768, 256

#: Share of a block's vectors that may be scored exactly; the search goes on while more could be among the best.
RESCORED = 0.02

#: Posting segments between two looks at what is still possible.
STRIDE = 128


class ImpactIndex:
    """Posting segments of a block of integer vectors; ``vectors`` has one row per vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0).astype(float), vectors.max(axis=0).astype(float)
        self.step = (high - low) / LEVELS
        level = np.minimum((vectors - low) / np.where(self.step > 0, self.step, 1), LEVELS - 1).astype(np.int16)
        self.order = np.argsort(level, axis=0, kind="stable").astype(np.int32).T.copy()
        self.cuts = np.stack([np.searchsorted(np.sort(level[:, d]), np.arange(LEVELS + 1)) for d in range(vectors.shape[1])])

    def _segments(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dimension, level and impact of each segment that adds to a score, highest impact first.

        Impacts count from the worst level of each dimension, for negative weights from the top.
        """
        weight = np.abs(query) * self.step
        height = np.arange(LEVELS)
        impact = weight[:, None] * np.where(query[:, None] > 0, height, LEVELS - 1 - height)
        dims, levels = np.nonzero(impact > 0)
        order = np.argsort(-impact[dims, levels], kind="stable")
        return dims[order], levels[order], impact[dims, levels][order]

    def search(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors (all, if fewer) but those with id ``own``; ties go to smaller ids."""
        others = self.ids != own if own is not None else np.ones(len(self.ids), bool)
        dims, levels, impacts = self._segments(query)
        weight = np.abs(query) * self.step
        score = np.where(others, 0.0, -np.inf)
        possible = np.flatnonzero(others)
        if possible.size > k:
            open_levels = np.full(len(query), LEVELS)
            for at in range(0, len(dims), STRIDE):
                d, v = dims[at:at + STRIDE], levels[at:at + STRIDE]
                starts, ends = self.cuts[d, v], self.cuts[d, v + 1]
                rows = np.concatenate([self.order[i, a:b] for i, a, b in zip(d, starts, ends)])
                score += np.bincount(rows, np.repeat(impacts[at:at + STRIDE], ends - starts), len(score))
                np.subtract.at(open_levels, d, 1)
                missing = float((weight * np.maximum(open_levels, 1)).sum())
                bar = np.partition(score, -k)[-k]
                possible = np.flatnonzero((score + missing * (1 + 1e-9) >= bar) & others)
                if possible.size <= max(k, RESCORED * len(score)):
                    break
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][best], exact[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; short ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.concatenate([np.arange(s) for s in sizes] or [[]]).astype(int)] = lists.flatten().to_numpy()
    return out


def _search_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [], [], []
        if vectors.num_rows and queries.num_rows:
            width = max(int(np.diff(t["values"].combine_chunks().offsets.to_numpy()).max()) for t in (vectors, queries))
            index = ImpactIndex(vectors["id"].to_numpy(), _matrix(vectors["values"], width))
            for query, values in zip(queries["id"].to_pylist(), _matrix(queries["values"], width)):
                ids, scores = index.search(values, k, query)
                for column, part in zip(found, (np.full(len(ids), query), ids, scores)):
                    column.append(part)
        columns = [pa.array(np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64)) for c in found]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    return search


def quantised(vector: Column) -> Column:
    """floor(256 x) of each component; null for a vector that is null or holds a null, NaN or infinite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries`` (both ``id`` long, ``values`` array<long>).

    Returns ``query_id``, ``rank``, ``vec_id``, ``score``. A vector with the query's own id is no match;
    ties go to the smaller id. Missing components of shorter vectors count as zero. Ids should be distinct.
    """
    python_ready(vectors)
    n, m = vectors.count(), queries.count()
    blocks, query_blocks = max(1, -(-n // INDEX_BLOCK)), max(1, -(-m // QUERY_BLOCK))
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    dealt = lambda size: F.pmod(F.xxhash64("id"), F.lit(size)).cast("int")
    left = vectors.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))
    pair = ["block", "query_block"]
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches for every 50th embedding among all others."""
    table = load(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("values"))
    vectors = cut_lineage(table.where("id is not null and values is not null"))
    return top_matches(vectors, vectors.where("id % 50 = 0"), 5)
