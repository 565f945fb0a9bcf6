"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder). Its result is stored as Parquet and
read again as the next stage's documents, so a lost executor never costs more than the
stage at work. Stages handle null columns, empty and long texts, repeated rows, empty
tables and extra columns as the operators they call describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsmith.llm import exact_dedup, packing, simhash_dedup, source_mixing, toxicity
from recordsmith.session import load, scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learnt from the folder's labels."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, load(spark, folder, "labels")), threshold=0.5)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints within 4 bits over shingles of 4 words."""
    return simhash_dedup.drop_near_copies(docs, shingle_words=4, radius=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their target weights."""
    return source_mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
