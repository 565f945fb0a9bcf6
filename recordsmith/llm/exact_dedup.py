"""Exact duplicate removal by sorting documents on their content.

Sampled splitters range-partition the normalised texts, Spark's external sort puts
equal texts side by side, and each text is compared in full with its neighbour. The
document's id is the last sort key, so a text that fills a third of the table spreads
over many partitions; runs of equal texts that cross a partition border are joined
afterwards from one row per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from recordsmith.llm.rows import documents, packed, python_ready, text_or_empty, unpacked
from recordsmith.session import scratch_path

#: Bytes of the text that lead the sort; the digest decides between texts that agree in them.
HEAD_BYTES = 24


def sort_key(text: Column) -> Column:
    """First bytes and SHA-256 of a text column after lower-casing A-Z, as the struct ``head``, ``digest``."""

    @F.arrow_udf("head binary, digest string")
    def keys(texts: pa.Array) -> pa.Array:
        heads, digests = [], []
        for t in texts.cast(pa.binary()):  # one text at a time, as a batch may hold many long ones
            body = t.as_py().lower()
            heads.append(body[:HEAD_BYTES])
            digests.append(hashlib.sha256(body).hexdigest())
        return pa.StructArray.from_arrays([pa.array(heads, pa.binary()), pa.array(digests, pa.string())], ["head", "digest"])

    return keys(text)


def _mark_runs(keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the runs of equal texts in one sorted partition and mark the first row of each."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run = TaskContext.get().partitionId(), -1
        last_digest, last_body, held = None, b"", None

        def out(batch, runs, firsts, body_at_start, body_at_end):
            n = batch.num_rows
            columns = {"row": batch.column("row"), "digest": batch.column("digest")}
            if keep_text:
                columns["body"] = batch.column("body")
            columns |= {
                "part": pa.array([part] * n, pa.int32()),
                "run": pa.array(runs, pa.int64()),
                "first": pa.array(firsts, pa.bool_()),
                "start_text": pa.array([body_at_start] + [None] * (n - 1), pa.binary()),
                "end_text": pa.array([None] * (n - 1) + [body_at_end], pa.binary()),
            }
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            if not batch.num_rows:
                continue
            if held:
                yield out(*held, None)
            bodies, runs, firsts = batch.column("body").cast(pa.binary()), [], []
            for i, digest in enumerate(batch.column("digest").to_pylist()):
                same = digest == last_digest
                if same:
                    same = bodies[i].as_py().lower() == (bodies[i - 1].as_py().lower() if i else last_body)
                run += not same
                runs.append(run)
                firsts.append(not same)
                last_digest = digest
            last_body = bodies[-1].as_py().lower()
            held = (batch, runs, firsts, bodies[0].as_py().lower() if held is None else None)
        if held:
            yield out(*held, last_body)

    return mark


def _continued(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """For each partition whose first run goes on from the partition before it: the run that it belongs to.

    Works on one row per partition. The texts at the borders are compared on an
    executor; only numbers and flags come to the driver.
    """
    ends = runs.where("start_text is not null or end_text is not null").groupBy("part").agg(
        F.max("start_text").alias("start_text"), F.max("end_text").alias("end_text"), F.max("run").alias("last_run"))
    goes_on = F.col("start_text") == F.lag("end_text").over(Window.orderBy("part"))
    borders = ends.select("part", "last_run", F.coalesce(goes_on, F.lit(False)).alias("goes_on")).orderBy("part").collect()
    found, origin = [], (0, 0)
    for part, last_run, on in borders:
        if on:
            found.append((part, 0, *origin))
        if last_run or not on:
            origin = (part, last_run)
    return spark.createDataFrame(found, "part int, run long, home_part int, home_run long")


def content_runs(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest",
                 keep_text: bool = True) -> DataFrame:
    """Sort ``df`` by content and name the run of equal texts of every row.

    Returns ``row`` (the other columns as a struct), ``body`` (the text, if ``keep_text``),
    ``digest``, ``part`` and ``run`` (together the copies that one sorted partition holds),
    ``home_part`` and ``home_run`` (together the whole group of equal texts) and
    ``kept`` (true for one row of each group: that with the smallest or largest id, null ids
    last). Null texts equal the empty text. Repeated rows count as copies of each other.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    spark = df.sparkSession
    by_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    keyed = (python_ready(df)
             .select(packed(df, (text_col,)).alias("row"), text_or_empty(text_col).alias("body"), F.col(id_col).alias("id"))
             .withColumn("key", sort_key(F.col("body")))
             .select("row", "body", "id", "key.head", "key.digest"))
    order = [F.col("head"), F.col("digest"), by_id]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "body", "digest")
    fields = [f for f in ranged.schema.fields if keep_text or f.name != "body"]
    schema = StructType(sorted(fields, key=lambda f: ["row", "digest", "body"].index(f.name)))
    for name, kind in (("part", "integer"), ("run", "long"), ("first", "boolean"), ("start_text", "binary"), ("end_text", "binary")):
        schema = schema.add(name, kind)
    path = scratch_path(spark, "content-runs")
    ranged.mapInArrow(_mark_runs(keep_text), schema).write.parquet(path)
    runs = spark.read.parquet(path)
    return (runs.join(F.broadcast(_continued(spark, runs)), ["part", "run"], "left")
            .withColumn("kept", F.col("first") & F.col("home_run").isNull())
            .withColumn("home_run", F.coalesce("home_run", "run"))
            .withColumn("home_part", F.coalesce("home_part", "part"))
            .drop("first", "start_text", "end_text"))


def label_copies(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per document with the id of the copy that stays, the group's size, ``kept`` and the text's SHA-256.

    Totals of a group are looked up by sorted partition, so a group that fills many partitions stays spread out.
    """
    runs = content_runs(df.select(id_col, text_col), text_col, id_col, keep, keep_text=False)
    doc = F.col(f"row.`{id_col}`")
    best = F.min if keep == "smallest" else F.max
    parts = runs.groupBy("part", "run", "home_part", "home_run").agg(best(doc).alias("best"), F.count("*").alias("n"))
    group = Window.partitionBy("home_part", "home_run")  # one row per partition that holds copies
    totals = parts.select("part", "run", best("best").over(group).alias("keep_id"), F.sum("n").over(group).alias("group_size"))
    return runs.join(totals, ["part", "run"]).select(
        doc.alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_copies(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """``df`` with one row of each group of equal texts; all its columns stay (a null text comes back empty)."""
    runs = content_runs(df, text_col, id_col, keep)
    return runs.where("kept").select(unpacked(df.columns, "row", {text_col: "body"}))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents; of equal texts the row with the largest id stays."""
    return label_copies(documents(spark, folder), keep="largest")
