"""Release feed over a stream of calendar polls.

``send_new_releases`` keeps the keys already sent in the stream's own keyed state, which a
batch reads only for the keys it holds: batches stay as fast as the first however many there
were, and a restart or a replayed batch finds the state of the last checkpoint. The state
grows by the number of distinct keys sent; for very many, run the session with Spark's
RocksDB state store.

``SnapshotBatches`` writes a message per poll. It removes keys sent by earlier batches, and
writes its output and its new ledger keys to partitions named by its batch id, so a replayed
batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordsmith.operators.ledger import new_only
from recordsmith.plans import releases as P
from recordsmith.session import scratch_path, table_path
from recordsmith.sources.files import exists, stream_location
from recordsmith.sources.topics import Topics

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)
SENT_COLUMNS = ["schedule_text", "event_key", "page_id", "row_pos", "actual", "prev_actual_diff", "forc_actual_diff"]
SENT_SCHEMA = "schedule_text string, event_key string, page_id long, row_pos int, actual double, prev_actual_diff double, forc_actual_diff double"


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Calendar pages as an unbounded DataFrame (a single file is watched through its folder)."""
    location, options = stream_location(spark, path)
    reader = spark.readStream.schema(PAGE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def _earlier_ledger(spark: SparkSession, ledger_root: str, batch_id: int) -> DataFrame | None:
    if not exists(spark, ledger_root):
        return None
    ledger = spark.read.parquet(ledger_root)
    return ledger.where(F.col("batch_id") < F.lit(batch_id)).select(*P.KEY)


def _fresh_sends(spark: SparkSession, pages: DataFrame, ledger_root: str, batch_id: int) -> DataFrame:
    sends = P.first_sends(P.poll_winners(P.candidates(P.release_table(P.poll_pages(pages)))))
    earlier = _earlier_ledger(spark, ledger_root, batch_id)
    return sends if earlier is None else new_only(sends, earlier, P.KEY)


def _write_partition(df: DataFrame, root: str, batch_id: int) -> str:
    path = f"{root}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def _first_send(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first of a key's rows by poll and position, if no earlier batch had the key."""
    if not state.exists:
        rows = pd.concat(frames).sort_values(["fetched_ts", "page_id", "row_pos"], kind="stable")
        state.update((True,))
        yield rows.head(1)[SENT_COLUMNS]


def send_new_releases(pages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Emit each release key of the polls available now once, from the first poll that has it, to the table ``out``."""
    rows = P.candidates(P.release_table(P.poll_pages(pages))).select(*SENT_COLUMNS, "fetched_ts")
    sends = rows.groupBy(*P.KEY).applyInPandasWithState(_first_send, SENT_SCHEMA, "sent boolean", "append", GroupStateTimeout.NoTimeout)
    query = sends.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
    query.awaitTermination()
    return query


class SnapshotBatches:
    """``foreachBatch`` handler: one snapshot message per poll of the batch, new releases only.

    The messages also go to ``topics``, if given, keyed by page. A replayed batch publishes
    the same messages under the same keys again, as any topic may deliver a message twice.
    """

    def __init__(self, out_root: str, ledger_root: str, topics: Topics | None = None):
        self.topics = topics
        self.out_root = out_root
        self.ledger_root = ledger_root

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        fresh = _fresh_sends(spark, pages, self.ledger_root, batch_id).persist()
        snaps = P.with_snapshots(P.polls(pages), fresh)
        messages = snaps.select("page_id", "fetched_ts",
                                P.message_text(F.col("fetched_ts"), F.col("snapshot")).alias("message"))
        written = spark.read.parquet(_write_partition(messages, self.out_root, batch_id))
        _write_partition(fresh.select(*P.KEY, F.col("fetched_ts").alias("first_sent_ts")), self.ledger_root, batch_id)
        if self.topics:
            self.topics.publish(written.select(F.col("page_id").cast("string").cast("binary").alias("key"),
                                               F.col("message").cast("binary").alias("value")), P.SNAPSHOT_TOPIC)
        fresh.unpersist()


def run(spark: SparkSession, pages_path: str, handler, checkpoint: str, max_files_per_trigger: int | None = None):
    """Run the handler over every poll available now; returns the finished query."""
    query = (page_stream(spark, pages_path, max_files_per_trigger).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def stream_new_releases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored pages; return every release key emitted, once."""
    root = scratch_path(spark, "release-stream")
    send_new_releases(page_stream(spark, table_path(folder, "crawl_pages")), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(SENT_SCHEMA).parquet(f"{root}/out")


def stream_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored pages; return the published snapshot per poll."""
    root = scratch_path(spark, "snapshot-stream")
    run(spark, table_path(folder, "crawl_pages"), SnapshotBatches(f"{root}/out", f"{root}/ledger", Topics(path=f"{root}/topic")),
        f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select("page_id", "fetched_ts", "message")

