"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its hashed terms. The machine adds a weight per term and, for every
pair of terms, the product of their factor vectors, so that words which are harmless on
their own can count together. It is fitted on a bounded sample of labelled documents;
scoring reads every whole text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordsmith.llm.rows import documents, fold_of, labelled_sample, python_ready, text_or_empty
from recordsmith.session import cut_lineage, load

#: A-Z to lower case, ASCII punctuation to spaces.
FOLD = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(), (string.ascii_lowercase + " " * len(string.punctuation)).encode())

#: Bytes of the word beginnings that count as terms too, so that an inflected insult is known by its stem.
STEMS = (4, 5, 6)

#: Texts whose terms are held at once.
TEXTS = 100

#: Labelled documents that the machine is fitted on at most, those with the smallest hashed ids.
SAMPLE_ROWS = 20_000

#: Terms that enter the machine: those whose presence tells most about the label.
TERMS = 512

#: Documents of the sample in which such a term must occur.
LEAST_DOCUMENTS = 5


def hashed_terms(text: bytes) -> list[int]:
    """The distinct words of a text and their beginnings as signed 64-bit hashes."""
    words = set(text.translate(FOLD).split())
    terms = words.union(*({w[:n] + b"*" for w in words if len(w) >= n} for n in STEMS))
    return [h - (1 << 64) if (h := xxh64_intdigest(term)) >> 63 else h for term in terms]


def term_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``label`` and the hashed ``terms`` of each row's ``text``.

    The terms take many times the memory of their text, so they leave in small batches.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            terms = [hashed_terms(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(terms, pa.list_(pa.int64()))], ["label", "terms"])


@dataclass
class FactorizationMachine:
    """Bias, a weight per term and a factor vector per term; ``terms`` maps a hashed term to its row, ``learnt`` counts the texts it was fitted on."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    learnt: int

    def logit(self, rows: list[int]) -> float:
        """Log odds of a text that holds the terms in ``rows``."""
        held = self.factors[rows]
        pairs = (held.sum(axis=0) ** 2 - (held ** 2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[rows].sum() + pairs)

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        rows = sorted(self.terms[h] for h in hashed_terms(text) if h in self.terms)
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows), -500, 500))))


def fit_machine(terms: list[int], rows: list[list[int]], labels: list[int], factors: int = 4, steps: int = 300,
                rate: float = 0.05, decay: float = 2e-4, seed: int = 5) -> FactorizationMachine:
    """Fit by full gradient steps (Adam) on the logistic loss; ``rows`` holds each text's hashed terms."""
    index = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(rows), len(terms)), np.float32)
    for i, held in enumerate(rows):
        x[i, [index[t] for t in held]] = 1
    y = np.asarray(labels, np.float32)
    rng = np.random.default_rng(seed)
    params = [np.zeros(1, np.float32), np.zeros(len(terms), np.float32), rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1 if len(rows) else 1):
        bias, weights, v = params
        sums = x @ v
        z = bias + x @ weights + ((sums ** 2).sum(axis=1) - x @ (v ** 2).sum(axis=1)) / 2
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        slopes = [error.sum(keepdims=True), x.T @ error + decay * weights, x.T @ (error[:, None] * sums) - v * (x.T @ error)[:, None] + decay * v]
        for p, g, m, s in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(index, float(params[0][0]), params[1].astype(np.float64), params[2].astype(np.float64), len(rows))


def train(df: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic",
          folds: int = 5, sample_rows: int = SAMPLE_ROWS, n_terms: int = TERMS) -> FactorizationMachine:
    """Learn from labelled documents outside of fold 0, at most ``sample_rows`` of them.

    Null labels are left out; of several labels of one document the largest counts. Without
    labelled rows every text scores one half.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (fold_of(id_col, folds) != 0))
    sample = (known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    texts = labelled_sample(python_ready(df), sample, text_col, id_col).select("label", "text")
    told = cut_lineage(texts.mapInArrow(term_hashes, "label int, terms array<long>"))
    n, bad = told.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = bad / n if n else 0.5
    gain = (F.col("bad") - F.col("n") * share) ** 2 / (F.col("n") * (1 - F.col("n") / (n + 1.0)))
    best = (told.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
            .where(F.col("n") >= LEAST_DOCUMENTS).orderBy(gain.desc(), "term").limit(n_terms))
    terms = [r.term for r in best.select("term").collect()]
    chosen = F.array(*[F.lit(t) for t in terms]).cast("array<long>")
    rows = told.select("label", F.array_intersect("terms", chosen).alias("held")).collect()
    return fit_machine(terms, [r.held for r in rows], [r.label for r in rows])


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score from 0 to 1 of a text column."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts.cast(pa.binary())], pa.float64())

    return scores(text)


def drop_toxic(df: DataFrame, model: FactorizationMachine, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that score below ``threshold``, or all if the model has learnt from no text; null texts count as empty."""
    if not model.learnt:
        return df
    return python_ready(df).where(toxicity(text_or_empty(text_col), model) < threshold)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = documents(spark, folder)
    model = train(docs, load(spark, folder, "labels"))
    return (docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), toxicity(text_or_empty("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
