"""Log probabilities of texts under a hierarchical Pitman-Yor language model.

Every context, the ending of the previous word, is a restaurant whose customers are the
words that follow it; all contexts share one parent, which spreads over the whole
vocabulary. Who sits at which table is sampled by Gibbs sweeps that empty each dish's
tables and seat its customers again. The predictive probabilities of several sweeps are
averaged.

Documents are read once and cut into shards of tokens. The vocabulary is dealt at random to
shares, as many as the texts' size asks for; a share holds its words with every context they
occur in. A restaurant's tables are spread over all shares, so Spark adds them up between
sweeps. A share keeps no seating: each pass repeats the sweeps before it from the same seed
and the totals found then, which also lets a lost task start again. At last every share
answers each shard with the probabilities it asked for. Nothing that grows with the
vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordsmith.llm.rows import documents, fold_of, python_ready, text_or_empty
from recordsmith.session import scratch_path

#: Bits of a token's key that name its context, the rest are the word's hash; context 0 is the start of a text.
CONTEXT_BITS = 10
CONTEXTS = 1 << CONTEXT_BITS

#: Bytes of the previous word's ending.
ENDING = 3

#: Key of the end of a text, which no word can equal.
END = xxh64_intdigest(b"\n") >> CONTEXT_BITS << CONTEXT_BITS

#: Tokens of a shard.
SHARD = 1_000_000

#: Bytes of text for which the vocabulary gets one more share.
SHARE_BYTES = 16 << 20

SWEEPS, BURN_IN, STRENGTH = 6, 2, 1.0


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys (word hash and context) of all tokens, one end per text included, and the number of tokens per text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = words.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(full)])
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    sizes = np.diff(before[offsets]) + 1
    coded = flat.filter(pa.array(full)).dictionary_encode()
    spellings = coded.dictionary.cast(pa.binary() if flat.type == pa.string() else pa.large_binary()).to_pylist()
    hashes = np.fromiter((xxh64_intdigest(w) for w in spellings), np.uint64, len(spellings)) >> np.uint64(CONTEXT_BITS) << np.uint64(CONTEXT_BITS)
    endings = np.fromiter((xxh64_intdigest(w[-ENDING:]) % (CONTEXTS - 1) + 1 for w in spellings), np.uint64, len(spellings))
    ends = np.cumsum(sizes) - 1
    is_word = np.ones(int(sizes.sum()), bool)
    is_word[ends] = False
    keys, context = np.full(len(is_word), END, np.uint64), np.zeros(len(is_word) + 1, np.uint64)
    codes = coded.indices.to_numpy()
    keys[is_word] = hashes[codes]
    context[1:][is_word] = endings[codes]
    return keys | context[:-1], sizes


def _planes(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers as one run of bytes per byte place, which compress far better than the numbers one by one."""
    kind = np.dtype(kind)
    return np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T).tobytes()


def _numbers(planes: bytes, kind: str = "<u4") -> np.ndarray:
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _shards(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut documents (``id``, ``held_out``, ``text``) into shards: their tokens in bucket -1, their keys and training counts per bucket."""
    schema = pa.schema([("shard", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("tokens", pa.binary()),
                        ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                        ("customers", pa.list_(pa.int64()))])

    def shard(number: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, held, keys, sizes = (np.concatenate(x) if i else sum(x, []) for i, x in enumerate(zip(*parts)))
        distinct, at = np.unique(keys, return_inverse=True)
        learnt = np.repeat(~held, sizes)
        counts = np.bincount(at[learnt], minlength=len(distinct))
        by_use = np.argsort(-np.bincount(at), kind="stable")  # frequent keys get small numbers
        rank = np.empty(len(by_use), np.int64)
        rank[by_use] = np.arange(len(by_use))
        customers = np.bincount((keys[learnt] & np.uint64(CONTEXTS - 1)).astype(np.int64), minlength=CONTEXTS)
        rows = [(number, -1, None, _planes(by_use), _planes(rank[at]), ids, held.tolist(), sizes.tolist(), customers.tolist())]
        bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
        rows += [(number, int(bucket[a]), distinct[a:b].tobytes(), _planes(counts[a:b]), None, None, None, None, None) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, parts, size = count(TaskContext.get().partitionId() << 32), [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                keys, sizes = token_keys(part.column("text"))
                parts.append((part.column("id").to_pylist(), part.column("held_out").to_numpy(zero_copy_only=False), keys, sizes))
                size += len(keys)
                if size >= SHARD:
                    yield from shard(next(numbers), parts)
                    parts, size = [], 0
        if parts:
            yield from shard(next(numbers), parts)

    return cut


def seat(customers: np.ndarray, opening: np.ndarray, chance: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each dish take.

    Customers come in one after another; one opens a new table with a weight of ``opening`` (which
    grows by ``discount * chance`` per table) against those who sit already less ``discount`` per
    table. Late customers of large dishes come in groups, within which the odds stay the same.
    """
    tables_of_all = np.minimum(customers, 1).astype(float)
    several = np.flatnonzero(customers > 1)
    order = several[np.argsort(-customers[several], kind="stable")]
    waiting, opening, chance = customers[order].astype(np.int64), opening[order], chance[order]
    tables, seated, group = np.minimum(waiting, 1).astype(float), 1, 1
    while n := int(np.searchsorted(-waiting, -seated, side="left")):
        coming = np.minimum(waiting[:n] - seated, group)
        fresh = opening[:n] + discount * chance[:n] * tables[:n]
        tables[:n] += rng.binomial(coming, fresh / (fresh + seated + (coming - 1) / 2 - discount * tables[:n]))
        seated += group
        group = max(1, seated // 8)
    tables_of_all[order] = tables
    return tables_of_all


def _discount(ones: float, twos: float) -> float:
    """The usual estimate from how many counts are one and two."""
    return min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)


class Share:
    """One share of the vocabulary: distinct sorted ``keys`` with their training ``counts``.

    ``customers`` are all training tokens per context.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, customers: np.ndarray, seed: int):
        names = keys >> np.uint64(CONTEXT_BITS)
        self.word = np.cumsum(np.diff(names, prepend=names[:1]) != 0)
        self.words = int(self.word[-1]) + 1
        self.context = (keys & np.uint64(CONTEXTS - 1)).astype(np.int64)
        self.counts, self.customers, self.seed = counts, customers, seed
        self.uses = np.bincount(self.word, counts, self.words)

    def _guests(self, tables: np.ndarray) -> np.ndarray:
        """Customers of the parent: each table of a context sends one."""
        return np.bincount(self.word, tables, self.words)

    def sweep(self, totals: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Seat all customers once for each of ``totals``, the sums over all shares before each sweep.

        Returns this share's part of the next totals (tables per context, tables of the parent, words
        seen in training, contexts' and parent's dishes with one and with two customers) and the
        probability of each key, averaged over the seatings after ``BURN_IN`` whose totals are known.
        """
        rng = np.random.default_rng(self.seed)
        tables = np.minimum(self.counts, 1).astype(float)
        guests = self._guests(tables)
        parent_tables = np.minimum(guests, 1)
        chance = np.zeros(len(tables))
        for number, total in enumerate(totals):
            per_context, (all_parent, known) = total[:CONTEXTS], total[CONTEXTS:CONTEXTS + 2]
            below, above = _discount(*totals[0][-4:-2]), _discount(*totals[0][-2:])
            new_word = 1 / (known + 1)
            parent = (guests - above * parent_tables + (STRENGTH + above * all_parent) * new_word) / (STRENGTH + per_context.sum())
            likely = parent[self.word]
            back_off = (STRENGTH + below * per_context)[self.context] * likely
            if number > BURN_IN:
                chance += (self.counts - below * tables + back_off) / (STRENGTH + self.customers[self.context])
            if number < SWEEPS:
                # a dish's own tables leave the totals before its customers come in again
                tables = seat(self.counts, back_off - below * tables * likely, likely, below, rng)
                guests = self._guests(tables)
                opening = (STRENGTH + above * (all_parent - parent_tables)) * new_word
                parent_tables = seat(guests, opening, np.full(self.words, new_word), above, rng)
        told = [np.bincount(self.context, tables, CONTEXTS), [parent_tables.sum(), (self.uses > 0).sum()],
                [(x == n).sum() for x in (self.counts, guests) for n in (1, 2)]]
        return np.concatenate(told), chance / max(len(totals) - 1 - BURN_IN, 1)


def _merge(asked: pa.Table) -> pa.Table:
    """One row for a share: its distinct keys, their counts, and which of them each shard asked for."""
    keys = [np.frombuffer(k, np.uint64) for k in asked["keys"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_numbers(c) for c in asked["counts"].to_pylist()]), len(distinct))
    places = [_planes(np.diff(x, prepend=0)) for x in np.split(at, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({"bucket": asked["bucket"][:1], "keys": pa.array([distinct.tobytes()], pa.binary()), "counts": pa.array([_planes(counts, "<u8")], pa.binary()),
                     "shards": pa.array([asked["shard"].to_pylist()], pa.list_(pa.int64())), "places": pa.array([places], pa.list_(pa.binary()))})


def _shares(batches: Iterator[pa.RecordBatch], customers: np.ndarray) -> Iterator[tuple[dict, Share]]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            yield row, Share(np.frombuffer(row["keys"], np.uint64), _numbers(row["counts"], "<u8").astype(np.int64), customers, row["bucket"])


def _totals(shares: DataFrame, customers: np.ndarray) -> list[np.ndarray]:
    """Totals over all shares before the first sweep and after each; a few numbers per context."""
    totals: list[np.ndarray] = []

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = sum((share.sweep(totals)[0] for _, share in _shares(batches, customers)), np.zeros(CONTEXTS + 6))
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(mine)), pa.int32()), "n": mine})

    for _ in range(SWEEPS + 1):
        total = np.zeros(CONTEXTS + 6)
        for place, n in shares.select("bucket", "keys", "counts").mapInArrow(told, "place int, n double").groupBy("place").agg(F.sum("n")).collect():
            total[place] = n
        totals = [*totals, total]
    return totals


def _answers(customers: np.ndarray, totals: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answer each shard in the order of its keys."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, share in _shares(batches, customers):
            chance, uses = np.log10(share.sweep(totals)[1]), share.uses[share.word]
            places = [np.cumsum(_numbers(x).astype(np.int64)) for x in row["places"]]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(row["shards"], pa.int64()), "bucket": pa.array([row["bucket"]] * len(places), pa.int32()),
                "chance": pa.array([_planes(chance[x], "<f4") for x in places], pa.binary()), "uses": pa.array([_planes(uses[x], "<u8") for x in places], pa.binary())})

    return answer


def _score(tokens: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over each document of one shard."""
    order = np.argsort(answers["bucket"].to_numpy())
    joined = lambda name, kind: np.concatenate([_numbers(x, kind) for x in answers[name].take(pa.array(order)).to_pylist()]).astype(float)
    chance, uses = joined("chance", "<f4"), joined("uses", "<u8")
    row = tokens.to_pylist()[0]
    at = _numbers(row["counts"])[_numbers(row["tokens"])]
    sizes = np.array(row["sizes"], np.int64)
    starts = np.cumsum(sizes) - sizes
    sums = lambda values: np.add.reduceat(values[at], starts)
    return pa.table({"id": pa.array(row["ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": sizes,
                     "n_known": sums((uses > 0).astype(np.int64)), "base": sums(np.log10(uses + 0.1)), "score": sums(chance)})


def score_texts(df: DataFrame, folds: int = 10, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Score every text of ``df`` by a model learnt from those outside of fold 0.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and ``score``, both
    log10 probabilities of the whole text. Null texts are empty, repeated rows count each time.
    """
    spark = df.sparkSession
    docs = python_ready(df).select(F.col(id_col).cast("long").alias("id"), (fold_of(id_col, folds) == 0).alias("held_out"), text_or_empty(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // SHARE_BYTES + 1
    schema = ("shard long, bucket int, keys binary, counts binary, tokens binary, ids array<long>, held_out array<boolean>, "
              "sizes array<long>, customers array<long>")
    path = scratch_path(spark, "token-shards")
    docs.mapInArrow(_shards(buckets), schema).write.option("compression", "zstd").parquet(path)
    shards = spark.read.schema(schema).parquet(path)
    tokens = shards.where("bucket = -1")
    customers = np.zeros(CONTEXTS)
    for context, n in tokens.select(F.posexplode("customers")).groupBy("pos").agg(F.sum("col")).collect():
        customers[context] = n
    share_schema = "bucket int, keys binary, counts binary, shards array<long>, places array<binary>"
    path = scratch_path(spark, "word-shares")
    (shards.where("bucket >= 0").select("shard", "bucket", "keys", "counts").groupBy("bucket").applyInArrow(_merge, share_schema)
     .write.option("compression", "zstd").parquet(path))
    shares = spark.read.schema(share_schema).parquet(path)
    totals = _totals(shares, customers)
    answers = shares.mapInArrow(_answers(customers, totals), "shard long, bucket int, chance binary, uses binary")
    train_tokens, vocabulary = int(customers.sum()), int(totals[0][CONTEXTS + 1])
    scored = (tokens.select("shard", "counts", "tokens", "ids", "held_out", "sizes").groupBy("shard")
              .cogroup(answers.groupBy("shard"))
              .applyInArrow(_score, "id long, held_out boolean, n_tokens long, n_known long, base double, score double"))
    norm = float(np.log10(train_tokens + 0.1 * (vocabulary + 1)))
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), "score")


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from nine tenths of them."""
    return score_texts(documents(spark, folder))
