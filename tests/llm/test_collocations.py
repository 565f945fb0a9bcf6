"""Collocations against counts of every phrase. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from recordsmith.llm import collocations


def plain_counts(rows):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"][()] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, at_least, first=2000):
    result = []
    for lang, f in plain_counts(rows).items():
        n, found = f[()], []
        for phrase, a in f.items():
            if a < at_least or len(phrase) < 2:
                continue
            inside = lambda q: any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))
            if any(len(q) > len(phrase) and b >= a and inside(q) for q, b in f.items() if b >= at_least):
                continue
            score, k = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:first], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "É", "😀", "new", "york", "city", "a", " x", "\x1cy", "…"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randrange(80))), rng.choice(["en", "de", None, "und"]))
             for _ in range(150)]
    return texts + [(None, "en"), ("", None), (" . ", "fr"), ("new york city hall " * 3000, "en"), ("ho " * 500, "en")] + [("In New York city we trust", "en")] * 60


def test_collocations_equal_plain_counting(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, count int").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(df, first=40, at_least=20).collect())
    assert got == plain_collocations(rows, 20, 40) and len(got) > 20
    small = sorted(tuple(r) for r in collocations.collocations(df, first=40, at_least=20, full=50).collect())
    assert small == got


def test_subtrees_leave_a_full_trie_and_nothing_is_lost():
    rng, trie, counts, left = np.random.default_rng(1), collocations.PhraseTrie(burst=3), collections.Counter(), collections.Counter()
    for _ in range(50):
        phrases = rng.integers(1, 5, (40, rng.integers(2, 6)))
        trie.add(phrases)
        counts.update(p.astype(">u4").tobytes() for p in phrases)
        if trie.size > 100:
            for phrase, count in trie.take(0.5):
                left[phrase] += count
            assert trie.size <= 70
    for phrase, count in trie.take():
        left[phrase] += count
    assert left == counts and trie.size == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = [(3 * 10**12 + 7, 9 * 10**15 + 1, 3 * 10**12 + 11, 10**13 + 3), (100, 9 * 10**17, 100, 100), (2, 3, 2, 2)]
    df = spark.createDataFrame(big, "a long, n long, l long, r long")
    got = df.select("*", collocations.cut_score(df.a, df.n, df.l, df.r).alias("score")).collect()
    assert [r.score for r in got] == [1000 * r.a * r.n // (r.l * r.r) for r in got]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
