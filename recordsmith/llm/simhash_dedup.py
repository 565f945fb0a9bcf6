"""Near-duplicate removal on SimHash fingerprints with covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority over the hashes of a text's word shingles.
Two texts are linked if their fingerprints differ in at most ``radius`` bits.

Every bit position gets a code of ``radius + 1`` bits, and table ``v`` looks at the
positions whose code has an odd overlap with ``v``. For any ``radius`` positions there is
a ``v`` that overlaps evenly with all their codes, so some table ignores every bit in
which a linked pair differs: the pair surely shares a bucket of that table.

Only distinct fingerprints enter the tables. Inside a bucket they are linked to one
member of their cluster instead of in pairs. A crowded bucket is dealt out again by a
second set of masks over the bits that its table ignores, which leaves room for some
2**16 different fingerprints in a bucket at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordsmith.llm.components import connected_components
from recordsmith.llm.rows import documents, packed, python_ready, text_or_empty, unpacked
from recordsmith.session import cut_lineage

BITS = 64
HASH_SEED = 42

#: Distinct fingerprints of one bucket that are compared in one go.
CROWD = 1 << 16

#: Shingle hashes whose bits are counted in one go.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: lower-cased A-Z, shingles of ``shingle_words`` words, 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long (its 64 bits as they are)."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


def covering_masks(radius: int, positions: list[int]) -> np.ndarray:
    """Bit masks over ``positions`` such that any ``radius`` positions are all left out by one of them."""
    tables = (1 << (radius + 1)) - 1
    codes = [i % tables + 1 for i in range(len(positions))]
    return np.array([sum(1 << p for p, code in zip(positions, codes) if (code & v).bit_count() & 1) for v in range(1, tables + 1)], np.uint64)


def clusters(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``radius`` bits: each member with its cluster's first."""
    members, firsts, left = [], [], prints
    while left.size:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and left.size:
            near = np.bitwise_count(left ^ queue.pop()) <= radius
            if near.any():
                found = left[near]
                members.append(found)
                firsts.append(np.full(found.size, first))
                queue.extend(found)
                left = left[~near]
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *members]), np.concatenate([none, *firsts])


def _link_buckets(radius: int, crowd: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each bucket of rows sorted by bucket; a bucket over ``crowd`` comes back as rows of smaller buckets."""

    def rows(mask, key, a, b=None):
        columns = [None if x is None else x.view(np.int64) for x in (mask, key, a, b)]
        n = len(a)
        return pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()) if x is None else pa.array(x) for x in columns], ["mask", "key", "a", "b"])

    def refined(mask, prints):
        free = [p for p in range(BITS) if not int(mask) >> p & 1]
        for sub in covering_masks(radius, free):
            both = np.full(prints.size, mask | sub)
            yield rows(both, prints & both, prints)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.uint64)
        crowded = None  # the bucket that is being dealt out again

        def runs(block):
            edges = np.flatnonzero((block[:2, 1:] != block[:2, :-1]).any(axis=0)) + 1
            return np.concatenate([[0], edges, [block.shape[1]]])

        def settle(block, cuts):
            sizes = np.diff(cuts)
            found = [clusters(block[2, cuts[i]:cuts[i + 1]], radius) for i in np.flatnonzero(sizes > 1)]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield rows(None, None, a, b)

        for batch in batches:
            block = np.stack([batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3)])
            held = np.concatenate([held, block], axis=1)
            if not held.size:
                continue
            if crowded is not None:
                same = (held[:2] == crowded[:, None]).all(axis=0)
                yield from refined(crowded[0], held[2, same])
                held = held[:, ~same]
                if not held.size:
                    continue
                crowded = None
            cuts = runs(held)
            yield from settle(held[:, :cuts[-2]], cuts[:-1])
            held = held[:, cuts[-2]:]
            if crowd and held.shape[1] > crowd:
                crowded = held[:2, 0].copy()
                yield from refined(crowded[0], held[2])
                held = held[:, :0]
        if held.size:
            yield from settle(held, runs(held))

    return link


def near_links(prints: DataFrame, radius: int, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all those within ``radius`` bits; ``prints`` holds distinct ``a``."""
    schema = "mask long, key long, a long, b long"
    masks = F.array(*[F.lit(int(m)) for m in covering_masks(radius, list(range(BITS))).view(np.int64)])
    tables = prints.select("a", F.explode(masks).alias("mask")).select("mask", F.col("mask").bitwiseAND(F.col("a")).alias("key"), "a")
    by_bucket = lambda df: df.repartition("mask", "key").sortWithinPartitions("mask", "key")
    first = cut_lineage(by_bucket(tables).mapInArrow(_link_buckets(radius, crowd), schema))
    second = by_bucket(first.where("b is null").select("mask", "key", "a")).mapInArrow(_link_buckets(radius, None), schema)
    return first.where("b is not null").unionByName(second).select("a", "b")


def label_near_copies(df: DataFrame, shingle_words: int, radius: int, text_col: str = "text", id_col: str = "doc_id",
                      crowd: int = CROWD) -> DataFrame:
    """``id_col``, ``print`` (the fingerprint), ``tie`` (a hash of the text), ``root`` and ``component_id`` of each document.

    ``root`` is the fingerprint that names the document's group. ``component_id`` is the smallest id that links reach from the document, itself included;
    null ids count only where a component has no other. Null texts count as empty, and texts
    without words share fingerprint 0. Repeated rows get equal results.
    """
    text = text_or_empty(text_col)
    prints = cut_lineage(python_ready(df).select(F.col(id_col).alias("id"), simhash(text, shingle_words).alias("print"), F.xxhash64(text).alias("tie")))
    firsts = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("first")))
    roots = connected_components(near_links(firsts.select(F.col("print").alias("a")), radius, crowd))
    rooted = firsts.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("print", "root", "component_id"), "print").select(
        F.col("id").alias(id_col), "print", "tie", "root", "component_id")


def drop_near_copies(df: DataFrame, shingle_words: int, radius: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``df`` with one document of each group of linked texts, that with the smallest id; all its columns stay.

    Repeated rows and rows that share the smallest id of a group count as one; unrelated texts
    under one id belong to different groups, which each keep theirs. Rows with a null id cannot
    be told apart and all stay.
    """
    labels = label_near_copies(df, shingle_words, radius, text_col, id_col)
    chosen = labels.where(F.col(id_col) == F.col("component_id")).groupBy("root", F.col("component_id").alias("id")).agg(F.min("tie").alias("tie"))
    rows = df.select(packed(df).alias("row"), F.col(f"`{id_col}`").alias("id"), F.xxhash64(text_or_empty(text_col)).alias("tie"))
    named = rows.where("id IS NOT NULL").join(chosen, ["id", "tie"], "left_semi").dropDuplicates(["id", "tie"])
    return named.unionByName(rows.where("id IS NULL")).select(unpacked(df.columns, "row"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of 4 words, fingerprints within 4 bits."""
    labels = label_near_copies(documents(spark, folder), shingle_words=4, radius=4)
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return labels.select("doc_id", digits.alias("fingerprint"), "component_id")
