"""Packing documents into training sequences by hierarchical best fit.

Each partition tokenises its documents and packs the pieces best-fit. Sequences that are
full or nearly so are done; underfull ones go on as items to the next round, where fewer
tasks pack them again, until one task has seen what is left or nothing fits any more.
Only short descriptions of pieces move between rounds, never tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordsmith.llm.rows import documents, python_ready, text_or_empty
from recordsmith.session import cut_lineage

TOKENS = 2048

#: Bytes of a token id.
WIDTH = 4

#: Free tokens up to which a sequence counts as full.
SLACK = 4

#: Pieces that a task packs together at most.
BATCH = 200_000

#: Tasks of one round whose leftovers meet in one task of the next.
FAN_IN = 8

#: Words whose ids a worker remembers at least, if they are in use.
REMEMBERED = 500_000

#: Bytes of the longest word that is remembered; longer ones hardly come again.
LONGEST = 64

#: New words that are tokenised as one text.
JOINED = 100

#: Texts that are tokenised together.
TEXTS = 1_000

#: Texts that the tokenizer gets in one call; what it returns takes many times the memory of the ids.
AT_ONCE = 50

PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                             ("ids_crc32", pa.int64()), ("offset", pa.int64())]))
SCHEMA = ("sequence_id long, used int, full boolean, "
          "pieces array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>")

#: A single space between two words: no token reaches across its left side.
GAP = re.compile(r"(?<=\S) (?=\S)")

#: White space before and after a space, where a cut at every space could part a token.
WIDE = r"[\s\v\p{Z}\x1c-\x1f\x{85}] (?:[\s\v\p{Z}\x1c-\x1f\x{85}]|$)"


def _sizes(ids: list[bytes]) -> np.ndarray:
    """Number of tokens in each item."""
    return np.fromiter(map(len, ids), np.int32, len(ids)) // WIDTH


class WordEncoder:
    """Token ids of texts, looked up word by word.

    A byte-level vocabulary joins a word with the one space before it, so a text can be cut
    there and each distinct word needs to be tokenised once. Words and ids are kept in flat
    arrays, as a Python object for each would take several times the memory. Words that have
    not been used for long are forgotten.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.opening = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)  # ids of tokens that start with a space
        self.opening[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words = pa.array([], pa.string())
        self.sizes = np.empty(0, np.int32)  # tokens of each word
        self.ids = np.empty(0, "<u4")  # of all words, one after the other
        self.used = np.empty(0, np.int64)  # the turn that needed the word last
        self.turn = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = []
        for i in range(0, len(texts), AT_ONCE):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + AT_ONCE], add_special_tokens=False)]
            ends = [0, *accumulate(map(len, ids))]
            flat = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
            found += [flat[a * WIDTH:b * WIDTH] for a, b in pairwise(ends)]
        return found

    def _new_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a space: many words as one text, parted where a token starts with a space."""
        found: dict[str, bytes] = {}
        joined = [word for word in words if word and word == word.strip() and " " not in word]
        parts = [joined[i:i + JOINED] for i in range(0, len(joined), JOINED)]
        for part, ids in zip(parts, self._ids([" " + " ".join(part) for part in parts])):
            starts = np.flatnonzero(self.opening[np.frombuffer(ids, "<u4")]).tolist()
            if len(starts) == len(part):  # else a special token took the space before it
                found.update(zip(part, (ids[a * WIDTH:b * WIDTH] for a, b in pairwise([*starts, len(ids) // WIDTH]))))
        apart = [word for word in words if word not in found]
        found.update(zip(apart, self._ids([" " + word for word in apart])))
        return [found[word] for word in words]

    def _forget(self) -> None:
        """Keep the words that were used last, once there are twice as many as must be remembered."""
        if len(self.words) > 2 * REMEMBERED:
            kept = np.zeros(len(self.words), bool)
            kept[np.argsort(-self.used, kind="stable")[:REMEMBERED]] = True
            self.ids = self.ids[np.repeat(kept, self.sizes)]
            self.words, self.sizes, self.used = self.words.filter(pa.array(kept)), self.sizes[kept], self.used[kept]

    def _remember(self, words: pa.Array, ids: list[bytes]) -> None:
        short = pc.less_equal(pc.binary_length(words), LONGEST)
        ids = [i for i, s in zip(ids, short.to_pylist()) if s]
        self.words = pa.concat_arrays([self.words, words.filter(short)])
        self.sizes = np.concatenate([self.sizes, _sizes(ids)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        self.used = np.concatenate([self.used, np.full(len(ids), self.turn)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        if not len(texts):
            return []
        words = pc.split_pattern(texts, " ")
        wide = pc.match_substring_regex(texts, WIDE)
        if pc.any(wide).as_py():
            cut = [GAP.split(t.as_py()) if w else None for t, w in zip(texts, wide.to_pylist())]
            words = pc.if_else(wide, pa.array(cut, words.type), words)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        first = offsets[:-1]
        starting = self._ids([coded.dictionary[i].as_py() for i in codes[first].tolist()])
        self._forget()
        self.turn += 1
        distinct = coded.dictionary.cast(self.words.type)
        found = pc.index_in(distinct, value_set=self.words)
        unknown = distinct.filter(found.is_null())
        following = self._new_words(unknown.to_pylist())
        place = found.fill_null(-1).to_numpy().astype(np.int64)  # in the pool: known words, new ones, first words
        self.used[place[place >= 0]] = self.turn
        place[place < 0] = len(self.words) + np.arange(len(unknown))
        codes = place[codes]
        codes[first] = len(self.words) + len(unknown) + np.arange(len(first))  # a text's first word has no space before it
        pool = np.concatenate([self.ids, np.frombuffer(b"".join(following + starting), "<u4")])
        size = np.concatenate([self.sizes, _sizes(following + starting)])
        self._remember(unknown, following)
        start = np.cumsum(size, dtype=np.int64) - size
        taken = size[codes]
        ends = np.cumsum(taken, dtype=np.int64)
        kind = np.int32 if max(ends[-1], len(pool)) < 1 << 31 else np.int64
        at = np.repeat((start[codes] - ends + taken).astype(kind), taken)
        at += np.arange(ends[-1], dtype=kind)
        ids = pool[at]
        return np.split(ids, ends[offsets[1:-1] - 1])


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: largest first, each into the bin with the least room that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: some bin has room r
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fits := open_rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(at)
            open_rooms |= 1 << (room - size)
    return bins


class _Packer:
    """Packs items (lists of pieces) and returns sequences as Arrow rows with ids of their own."""

    def __init__(self, level: int, capacity: int) -> None:
        self.capacity, self.next_id = capacity, (level << 56) + (TaskContext.get().partitionId() << 32)

    def pack(self, sizes: list[int], items: list[list[tuple]]) -> pa.RecordBatch:
        used, full, pieces, ends = [], [], [], [0]
        for members in best_fit(sizes, self.capacity):
            at = 0
            for i in members:
                for *piece, _ in items[i]:
                    pieces.append((*piece, at))
                    at += piece[3]
            used.append(at)
            full.append(self.capacity - at <= SLACK)
            ends.append(len(pieces))
        ids = range(self.next_id, self.next_id + len(used))
        self.next_id += len(used)
        fields = list(PIECES.value_type)
        columns = [pa.array(c, f.type) for c, f in zip(zip(*pieces) if pieces else [()] * len(fields), fields)]
        rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(used, pa.int32()), pa.array(full, pa.bool_()), rows],
                                          ["sequence_id", "used", "full", "pieces"])


def _cut(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[tuple]:
    """Pieces of one document's ids; of a document over ``capacity`` all but the first are full."""
    total = len(ids) // WIDTH
    count = -(-total // capacity)
    start = 0
    for piece in range(count):
        end = total - (count - 1 - piece) * capacity
        yield doc_id, piece, start, end - start, zlib.crc32(memoryview(ids)[start * WIDTH:end * WIDTH]), 0
        start = end


def _pack_texts(tokenizer: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    ending = end_id.to_bytes(WIDTH, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, waiting = shared_encoder(tokenizer), _Packer(0, capacity), []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    waiting.extend(_cut(doc_id, ids.tobytes() + ending, capacity))
                pa.default_memory_pool().release_unused()
            if len(waiting) > BATCH:
                yield packer.pack([p[3] for p in waiting], [[p] for p in waiting])
                waiting = []
        yield packer.pack([p[3] for p in waiting], [[p] for p in waiting])

    return pack


_ENCODERS: dict[str, WordEncoder] = {}


def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _pack_again(level: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sizes, items = _Packer(level, capacity), [], []
        for batch in batches:
            sizes += batch.column(0).to_pylist()
            items += [[tuple(p.values()) for p in held] for held in batch.column(1).to_pylist()]
            if len(items) > BATCH:
                yield packer.pack(sizes, items)
                sizes, items = [], []
        yield packer.pack(sizes, items)

    return pack


def pack_documents(df: DataFrame, tokenizer: str, capacity: int = TOKENS, end_id: int = 0, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    A document's ids are those of the ``tokenizer`` file, then ``end_id``. Only documents over
    ``capacity`` tokens are cut. Columns: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``. Null texts are empty;
    repeated rows and rows without id are packed like any other.
    """
    source = python_ready(df).select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    packed = cut_lineage(source.mapInArrow(_pack_texts(tokenizer, end_id, capacity), SCHEMA))
    tasks, level, done = packed.rdd.getNumPartitions(), 0, [packed.where("full")]
    rest, left = packed.where("not full"), packed.where("not full").count()
    while left > 1:
        fewer, level = max(-(-tasks // FAN_IN), -(-left // BATCH)), level + 1
        packed = cut_lineage(rest.select("used", "pieces").repartition(fewer).mapInArrow(_pack_again(level, capacity), SCHEMA))
        done.append(packed.where("full"))
        rest, before = packed.where("not full"), left
        left = rest.count()
        # leftovers of different tasks may still fit together as long as fewer tasks follow
        if fewer == 1 or (packed.count() == before and fewer >= tasks):
            break
        tasks = fewer
    for sequences in done:
        rest = rest.unionByName(sequences)
    return rest.select("sequence_id", F.explode("pieces").alias("p")).select(
        F.col("p.doc_id").alias(id_col), "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file())
