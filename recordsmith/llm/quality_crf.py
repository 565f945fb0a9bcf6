"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The evidence of a line is what it looks like and what
its neighbours look like; a further weight joins the labels of adjacent lines. The
forward-backward algorithm gives each line's probability to be good given the whole text,
and their mean, weighted by line length, is the document's quality. A logistic curve fitted
on the same documents turns it into the probability that the document counts as good.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm.rows import documents, fold_of, labelled_sample, python_ready, text_or_empty
from recordsmith.session import load

#: Labelled documents that the field is fitted on at most, those with the smallest hashed ids, and the most characters of one of them.
SAMPLE_ROWS, SAMPLE_CHARS = 6_000, 50_000

#: Lines of a document that are fitted as one chain.
CHAIN = 32

#: Documents that are scored together.
GROUP = 512

LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
UPPER = np.zeros(256, np.uint8)
UPPER[range(65, 91)] = 1
DIGITS = np.zeros(256, np.uint8)
DIGITS[range(48, 58)] = 1
STOPS = np.zeros(256, np.uint8)
STOPS[[ord(c) for c in ".,;:'\"-?()"]] = 1
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[[i for i in range(33, 127) if not (LETTERS[i] or DIGITS[i] or STOPS[i])]] = 1
CLASSES = (LETTERS, UPPER, DIGITS, STOPS, SYMBOLS)

#: Features of one line, without its neighbours.
WIDTH = 14


def line_features(line: bytes) -> list[float]:
    """What a line looks like: its length and words, kinds of characters, and how much it repeats itself."""
    words = line.split()
    count = len(words)
    if not count:
        return [1.0] + [0.0] * (WIDTH - 1)
    data = np.frombuffer(line, np.uint8)
    letters, upper, digits, stops, symbols = (int(kind[data].sum()) for kind in CLASSES)
    size, seen = len(line), Counter(words)
    top = seen.most_common(1)[0][1]
    return [1.0, 1.0, min(np.log1p(count), 6.0) / 3, min(size / count, 30.0) / 10, upper / max(letters, 1), float(upper > 0.5 * letters), digits / size,
            stops / size * 5, min(symbols / size * 10, 2.0), float(symbols * 4 > count), 1 - len(seen) / count, (top - 1) / count, float(top > 4 and top * 4 > count),
            float(count < 4)]


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line beside those of the lines before and after it, and the lines' lengths."""
    lines = text.replace(b"\r", b"\n").split(b"\n")
    own = np.array([line_features(line) for line in lines], np.float32)
    edge = np.zeros((1, WIDTH), np.float32)
    near = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return near, np.array([len(line) for line in lines], np.float64)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=1, keepdims=True)


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of lines and summed probabilities of adjacent label pairs.

    ``evidence`` holds the log weights (bad, good) of the lines of all chains one after the
    other, ``lengths`` the chains' lengths, ``joint`` the log weights of adjacent labels. Chains
    advance together, longest first.
    """
    weight = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    move = np.exp(joint)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]) if len(sizes) else 0)]  # chains longer than t
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    for t, n in enumerate(active):
        at = starts[:n] + t
        ahead[at] = _normal(weight[at] * (ahead[at - 1] @ move)) if t else _normal(weight[at])
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        later = weight[at] * behind[at]
        both = ahead[at - 1][:, :, None] * move * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[at - 1] = _normal(later @ move.T)
    return _normal(ahead * behind), pairs


@dataclass
class LineField:
    """Weights of line features for the label good and of adjacent labels (bad, good); slope and shift of the final curve."""

    weights: np.ndarray
    joint: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each text to be good."""
        slope, shift = self.curve
        return 1 / (1 + np.exp(-slope * log_odds(self.good_share(texts)) - shift))

    def good_share(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each text's lines to be good, weighted by their length."""
        features, lengths = zip(*map(text_features, texts))
        good = np.vstack(features) @ self.weights
        counts = np.array([len(x) for x in lengths])
        chance, _ = forward_backward(np.stack([np.zeros_like(good), good], axis=1).astype(np.float64), counts, self.joint)
        size = np.concatenate(lengths) + 1
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(chance[:, 1] * size, starts) / np.add.reduceat(size, starts)


def log_odds(share: np.ndarray) -> np.ndarray:
    """Log odds of shares, those of 0 and 1 kept finite."""
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit_curve(odds: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, by Newton steps with a small ridge."""
    x = np.stack([odds, np.ones_like(odds)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-x @ found))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.eye(2)
        found = found - np.linalg.solve(bend, x.T @ (chance - labels) + found - [1.0, 0.0])
    return float(found[0]), float(found[1])


def fit_field(texts: list[bytes], labels: list[int], steps: int = 250, rate: float = 0.05, decay: float = 1e-4) -> LineField:
    """Fit with every line labelled as its document, by full gradient steps (Adam) on the chains' log-likelihood."""
    params = [np.zeros(3 * WIDTH), np.zeros((2, 2))]
    if not texts:
        return LineField(*params)
    features, lengths = zip(*map(text_features, texts))
    counts = np.array([min(CHAIN, len(x) - i) for x in lengths for i in range(0, len(x), CHAIN)])
    x = np.vstack(features).astype(np.float64)
    y = np.repeat(np.asarray(labels, int), [len(n) for n in lengths])
    share = np.repeat([1 / len(n) for n in lengths], [len(n) for n in lengths])  # every document counts the same
    chain = np.repeat(np.arange(len(counts)), counts)
    inner = chain[1:] == chain[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][inner], y[1:][inner]), 1)
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        good = x @ params[0]
        chance, pairs = forward_backward(np.stack([np.zeros_like(good), good], axis=1), counts, params[1])
        slopes = [x.T @ ((chance[:, 1] - y) * share) / len(texts) + decay * params[0], (pairs - seen) / len(y) + 0.01 * params[1]]
        for p, g, m, s in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    field = LineField(*params)
    field.curve = fit_curve(log_odds(field.good_share(texts)), np.asarray(labels, float))
    return field


def train(df: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality",
          folds: int = 5, sample_rows: int = SAMPLE_ROWS) -> LineField:
    """Learn from at most ``sample_rows`` labelled documents outside of fold 0.

    Null labels are left out; of several labels of one document the smallest counts. Without
    labelled rows every text scores one half.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (fold_of(id_col, folds) != 0))
    sample = (known.groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    told = labelled_sample(df, sample, text_col, id_col).where(F.length("text") <= SAMPLE_CHARS).withColumn("text", F.col("text").cast("binary"))
    rows = sorted(told.toLocalIterator(), key=lambda r: (r["_id"], bytes(r["text"])))
    return fit_field([bytes(r["text"]) for r in rows], [r["label"] for r in rows])


def quality(text: Column, field: LineField) -> Column:
    """Quality from 0 to 1 of a text column."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        bodies = texts.cast(pa.binary())
        parts = [field.scores(bodies[i:i + GROUP].to_pylist()) for i in range(0, len(bodies), GROUP)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return scores(text)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = documents(spark, folder)
    field = train(docs, load(spark, folder, "labels"))
    return (python_ready(docs).select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), quality(text_or_empty("text"), field).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
