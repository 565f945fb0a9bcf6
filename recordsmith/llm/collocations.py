"""Phrases whose words stand together far more often than chance has it.

Phrases are counted in a HAT-trie: hash containers under a shallow trie of word ids. A
container that gets crowded bursts into one container per next word. When a task's trie is
full, its largest subtrees leave as sorted runs, which Spark shuffles by the phrases' first
words and adds up there, so the phrases below one word are dealt to many tasks.

A phrase is no more frequent than any part of it. Words are counted first, then pairs of
words that are frequent enough, then all longer phrases made of such pairs. What is known to
be frequent goes to the tasks as a bitmap of fixed size; a wrong bit in it only lets through a
phrase that the exact counts drop again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from recordsmith.llm.rows import documents, python_ready, text_or_empty
from recordsmith.session import cut_lineage

#: Phrases in a container before it bursts, in a task's trie before subtrees leave it, and words with an id.
BURST, FULL, WORDS = 1 << 14, 1 << 20, 1 << 20

#: Bits of the map of frequent phrases.
KNOWN_BITS = 1 << 26

#: How far the second word's hash is shifted to tell the order of a pair.
PAIR_SHIFT = 26

#: Bytes of a word's id.
ID = 4

#: Bytes of text, and phrases, that are counted in one go, and rows of runs that leave a task in one go.
TEXT_BYTES, BLOCK, ROWS = 1 << 22, 1 << 18, 1 << 12

#: Prefix partitions of the phrases of a language, and those that the phrases below one first word are dealt to.
PREFIXES, SPREAD = 1 << 14, 4

#: Lower-cases A-Z and turns every mark that ends a piece into a full stop, which no word can hold.
_MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)

#: Part of a run: the phrases of one prefix partition, split by full stops, and their counts.
RUNS_DDL = "lang string, prefix long, phrases string, counts array<long>"


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop between pieces."""
    return text.translate(_MARKS).replace(b".", b" . ").split()


class Branch(dict):
    """A container that has burst: containers by the next word's id."""


class PhraseTrie:
    """Counts of phrases. A container's keys are the ids of the words below it, ``ID`` bytes each."""

    def __init__(self, burst: int = BURST) -> None:
        self.root: Branch | Counter = Counter()
        self.burst, self.size = burst, 0

    def add(self, phrases: np.ndarray) -> None:
        """Count phrases of one length, a row of word ids each."""
        self.root = self._add(self.root, phrases)

    def _add(self, node: Branch | Counter, phrases: np.ndarray) -> Branch | Counter:
        if type(node) is not Branch:
            return self._count(node, _keys(phrases))
        if not phrases.shape[1]:  # phrases that end here stand under 0, which is no word's id
            node[0] = self._count(node.get(0, Counter()), _keys(phrases))
            return node
        phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
        firsts, rest = phrases[:, 0], phrases[:, 1:]
        starts = np.flatnonzero(np.diff(firsts, prepend=-1))
        keys = _keys(rest)
        for word, start, end in zip(firsts[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            below = node.get(word)
            if type(below) is Branch:
                self._add(below, rest[start:end])
            else:
                node[word] = self._count(Counter() if below is None else below, keys[start:end])
        return node

    def _count(self, node: Counter, keys: list[bytes]) -> Branch | Counter:
        size = len(node)
        node.update(keys)
        self.size += len(node) - size
        if len(node) <= self.burst or all(len(key) <= ID for key in node):
            return node
        branch = Branch()
        for key, count in node.items():
            branch.setdefault(int.from_bytes(key[:ID]), Counter())[key[ID:]] = count
        return branch

    def take(self, share: float = 1.0) -> Iterator[tuple[bytes, int]]:
        """Take out the largest subtrees, together at least ``share`` of all phrases."""
        if type(self.root) is not Branch:
            yield from self.root.items()
            self.root, self.size = Counter(), 0
            return
        keep = self.size * (1 - share)
        for weight, word in sorted(((_weight(node), word) for word, node in self.root.items()), reverse=True):
            if self.size <= keep:
                return
            self.size -= weight
            yield from _phrases(self.root.pop(word), _id(word))


def _keys(phrases: np.ndarray) -> list[bytes]:
    size = phrases.shape[1] * ID
    return phrases.astype(">u4").view(f"V{size}").ravel().tolist() if size else [b""] * len(phrases)


def _id(word: int) -> bytes:
    return word.to_bytes(ID) if word else b""


def _weight(node: Branch | Counter) -> int:
    return sum(map(_weight, node.values())) if type(node) is Branch else len(node)


def _phrases(node: Branch | Counter, before: bytes) -> Iterator[tuple[bytes, int]]:
    if type(node) is Branch:
        for word, below in node.items():
            yield from _phrases(below, before + _id(word))
    else:
        yield from ((before + key, count) for key, count in node.items())


class Words(dict):
    """Ids of the words of one language; 0 for words that are in no frequent phrase, and for the end of a piece."""

    def __init__(self, lang: bytes, known: np.ndarray) -> None:
        self.lang, self.known, self.names, self.hashes = lang, known, [b""], [0]
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        code = xxh64_intdigest(self.lang + b" " + word, 42)
        at = code % KNOWN_BITS
        new = self[word] = len(self.names) if self.known[at >> 3] >> (at & 7) & 1 else 0
        if new:
            self.names.append(word)
            self.hashes.append(code)
        return new


class PhraseCounter:
    """Counts the phrases of one language in one task."""

    def __init__(self, lang: bytes, known: np.ndarray, shortest: int, longest: int) -> None:
        self.lang, self.known, self.shortest, self.longest = lang, known, shortest, longest
        self.words, self.trie = Words(lang, known), PhraseTrie()

    def blocks(self, text: bytes) -> Iterator[np.ndarray]:
        """All phrases of a text that can be frequent, some at a time."""
        words = words_of(text)
        ids = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        joined = (ids[:-1] > 0) & (ids[1:] > 0)
        if self.shortest > 2:  # pairs of words are known by now
            codes = np.array(self.words.hashes, np.uint64)[ids]
            at = _pair_place(codes[:-1], codes[1:])
            joined &= (self.known[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        starts = joined
        for size in range(2, self.longest + 1):
            starts = starts[:-1] & joined[size - 2:] if size > 2 else starts
            places = np.flatnonzero(starts) if size >= self.shortest else starts[:0]
            for i in range(0, places.size, BLOCK):
                yield ids[places[i:i + BLOCK, None] + np.arange(size)]

    def runs(self, share: float) -> Iterator[pa.RecordBatch]:
        """Subtrees that leave the trie as sorted runs."""
        by_size: dict[int, tuple[list[bytes], list[int]]] = {}
        for phrase, count in self.trie.take(share):
            phrases, counts = by_size.setdefault(len(phrase) // ID, ([], []))
            phrases.append(phrase)
            counts.append(count)
        names, codes = pa.array(self.words.names, pa.binary()), np.array(self.words.hashes, np.uint64)
        rank = np.empty(len(names), np.int64)
        rank[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        for size, (phrases, counts) in by_size.items():
            ids = np.frombuffer(b"".join(phrases), ">u4").reshape(-1, size).astype(np.int64)
            prefixes = _prefix(codes[ids[:, 0]], codes[ids[:, 1]])
            order = np.lexsort([*rank[ids].T[::-1], prefixes])
            texts = pc.binary_join_element_wise(*(names.take(pa.array(column)) for column in ids[order].T), b" ")
            yield from _runs(self.lang, prefixes[order], texts, np.array(counts, np.int64)[order])


def _prefix(first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    """The prefix partition of phrases, from the hashes of their first two words; those below one first word go to ``SPREAD`` partitions."""
    shift = np.uint64(40)
    return ((first >> shift) % np.uint64(PREFIXES // SPREAD) * np.uint64(SPREAD) + (np.uint64(second) >> shift) % np.uint64(SPREAD)).astype(np.int64)


def _runs(lang: bytes, prefixes: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases sorted by prefix partition, one row for each partition."""
    starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
    for i in range(0, starts.size, ROWS):
        cuts = np.append(starts[i:i + ROWS], starts[i + ROWS] if i + ROWS < starts.size else len(prefixes))
        offsets, begin, end = pa.array(cuts - cuts[0], pa.int32()), int(cuts[0]), int(cuts[-1])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, phrases[begin:end]), b".").cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(texts), pa.binary()).cast(pa.string()), pa.array(prefixes[cuts[:-1]]), texts,
             pa.ListArray.from_arrays(offsets, pa.array(counts[begin:end]))], ["lang", "prefix", "phrases", "counts"])


def _pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where the bitmap of frequent phrases has a pair of words, from their hashes."""
    return ((first ^ second >> np.uint64(PAIR_SHIFT)) % np.uint64(KNOWN_BITS)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Texts of one language, joined as pieces of a longer text."""
    held: dict[bytes, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*(batch.column(name).cast(pa.binary()).to_pylist() for name in ("lang", "text"))):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > TEXT_BYTES:
                yield from ((name, b".".join(texts)) for name, texts in held.items())
                held, size = {}, 0
    yield from ((name, b".".join(texts)) for name, texts in held.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, and of all words as those of the empty phrase."""
    counts: dict[bytes, Counter] = {}

    def out():
        for lang, found in counts.items():
            found.pop(b".", None)
            found[b""] = found.total()
            words = sorted(found)
            prefixes = _prefix(np.array([xxh64_intdigest(word) for word in words], np.uint64))
            order = np.argsort(prefixes, kind="stable")
            yield from _runs(lang, prefixes[order], pa.array(words, pa.binary()).take(pa.array(order)), np.array([found[w] for w in words])[order])
        counts.clear()

    for lang, text in _texts(batches):
        counts.setdefault(lang, Counter()).update(words_of(text))
        if sum(map(len, counts.values())) > WORDS:
            yield from out()
    yield from out()


def _count_phrases(known: Broadcast, shortest: int, longest: int, full: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[bytes, PhraseCounter] = {}
        for lang, text in _texts(batches):
            if lang not in counters:
                counters[lang] = PhraseCounter(lang, known.value, shortest, longest)
            for block in counters[lang].blocks(text):
                counters[lang].trie.add(block)
                if sum(c.trie.size for c in counters.values()) > full:
                    yield from max(counters.values(), key=lambda c: c.trie.size).runs(0.5)
            if sum(len(c.words) for c in counters.values()) > WORDS:
                for counter in counters.values():
                    yield from counter.runs(1.0)
                counters.clear()
        for counter in counters.values():
            yield from counter.runs(1.0)

    return count


def _merged(runs: DataFrame, at_least: int) -> DataFrame:
    """Runs added up by prefix partition; phrases that are frequent, and the number of all words."""
    one = F.explode(F.arrays_zip(F.split("phrases", "\\.").alias("phrase"), F.col("counts").alias("count")))
    phrases = runs.repartition("lang", "prefix").select("lang", "prefix", one.alias("one"))
    totals = phrases.select("lang", "prefix", "one.*").groupBy("lang", "prefix", "phrase").agg(F.sum("count").alias("count"))
    return cut_lineage(totals.where((F.col("count") >= at_least) | (F.col("phrase") == "")).select("lang", "phrase", "count"))


def _known(phrases: DataFrame) -> np.ndarray:
    """The bitmap of frequent words and pairs. At most ``KNOWN_BITS`` / 64 rows reach Spark's driver, however many phrases there are."""
    words = F.split("phrase", " ")
    code = lambda i: F.xxhash64(F.concat_ws(" ", "lang", F.get(words, F.lit(i))))
    place = F.when(F.size(words) > 1, code(0).bitwiseXOR(F.shiftrightunsigned(code(1), PAIR_SHIFT))).otherwise(code(0))
    marks = phrases.select(F.pmod(place, F.lit(KNOWN_BITS)).alias("at")).selectExpr("at DIV 64 AS place", "shiftleft(1L, int(at % 64)) AS mark")
    rows = marks.groupBy("place").agg(F.bit_or("mark").alias("marks")).toArrow()
    bits = np.zeros(KNOWN_BITS // 64, "<i8")
    bits[rows.column("place").to_numpy()] = rows.column("marks").to_numpy()
    return bits.view(np.uint8)


def phrase_counts(df: DataFrame, longest: int = 5, at_least: int = 100, text_col: str = "text", lang_col: str = "lang", full: int = FULL) -> DataFrame:
    """All phrases of up to ``longest`` words with ``at_least`` occurrences: ``lang``, ``phrase``, ``count``.

    Words are runs of anything but spaces and tabs, A-Z lower-cased; phrases do not reach over
    marks (. , ; : ! ?) and line breaks. Overlapping occurrences all count. The empty phrase of
    each language has its number of words. Null texts count as empty, a null language as
    ``und``. Repeated rows count as often as they stand there.
    """
    spark = df.sparkSession
    texts = python_ready(df).select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), text_or_empty(text_col).alias("text"))
    found = _merged(texts.mapInArrow(_count_words, RUNS_DDL), at_least)
    for shortest, most in ((2, min(2, longest)), (3, longest)):
        if most >= shortest:
            known = spark.sparkContext.broadcast(_known(found))
            found = found.unionByName(_merged(texts.mapInArrow(_count_phrases(known, shortest, most, full), RUNS_DDL), at_least).where("phrase <> ''"))
    return found


def cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 times how much more frequent a phrase is than its two parts would meet by chance, rounded down; exact beyond 64 bits."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", exact(a) * F.lit(1000).cast("decimal(4,0)") * exact(n), exact(left) * exact(right))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: ``a``, ``l``, ``r``, ``n`` (counts of phrase, parts, all words), ``score``.

    Of cuts with the same score the first one counts.
    """
    words = F.split("phrase", " ")
    cuts = (counts.where("instr(phrase, ' ') > 0").withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", F.col("count").alias("a"), "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
              .withColumn("score", cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return weakest.select("lang", "phrase", *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")])


def without_fragments(phrases: DataFrame, counts: DataFrame, percent: int = 100) -> DataFrame:
    """``phrases`` but those that stand inside a longer one in ``percent`` of their occurrences."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    longer = counts.withColumn("words", F.split("phrase", " ")).where(size > 2).select("lang", F.explode(inner).alias("phrase"), "count")
    most = longer.groupBy("lang", "phrase").agg(F.max("count").alias("_within"))
    return phrases.join(most, ["lang", "phrase"], "left").where(F.expr(f"_within IS NULL OR 100 * _within < {percent} * a")).drop("_within")


def collocations(df: DataFrame, first: int = 2000, longest: int = 5, at_least: int = 100, **columns) -> DataFrame:
    """The ``first`` collocations of each language: by score, then count, then phrase in byte order."""
    counts = phrase_counts(df, longest, at_least, **columns)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_fragments(score_phrases(counts), counts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return collocations(documents(spark, folder))
