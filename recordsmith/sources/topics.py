"""Message topics: publishing rows as keyed JSON messages and reading them back.

The transport is a setting. ``format="kafka"`` uses Spark's Kafka source and sink
(the connector jar must be on the classpath; ``options`` carries
``kafka.bootstrap.servers`` and the like). Any file format (``parquet`` by
default) stores the topic as a table of message rows with the columns a Kafka
source returns (key, value, topic, partition, offset, timestamp,
timestampType), so the same jobs run, and are tested, without a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.sources.files import exists, stream_location

_POSITION_BITS = 33

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def json_value(cols: list[str]) -> Column:
    """UTF-8 JSON object of ``cols``, null fields kept as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")


def json_key(col: str) -> Column:
    """UTF-8 JSON text of one column, e.g. ``42`` for an id."""
    return F.regexp_extract(F.to_json(F.array(F.col(col))), r"^\[(.*)\]$", 1).cast("binary")


def to_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """``key, value`` binary rows: one JSON message per row, keyed by the JSON text of ``key_col``."""
    key = json_key(key_col) if key_col is not None else F.lit(None).cast("binary")
    return df.select(key.alias("key"), json_value(df.columns).alias("value"))


@dataclass
class Topics:
    """Where topics live and how to reach them."""

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _table(self, topic: str) -> str:
        if self.path is None:
            raise ValueError("a file transport needs a path")
        return self.path

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Bounded read of every partition of ``topic``, earliest to latest offset."""
        if self.format == "kafka":
            return (spark.read.format("kafka").options(**self.options).option("subscribe", topic)
                    .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
        if not exists(spark, self._table(topic)):  # nothing was ever published
            return spark.createDataFrame([], MESSAGE_SCHEMA)
        rows = spark.read.format(self.format).schema(MESSAGE_SCHEMA).load(self._table(topic))
        return rows.where(F.col("topic") == F.lit(topic))

    def read_stream(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None,
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
        """Unbounded read of ``topic`` from the earliest offset.

        ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger`` (file
        transport) bound the size of one micro-batch.
        """
        if self.format == "kafka":
            reader = (spark.readStream.format("kafka").options(**self.options).option("subscribe", topic)
                      .option("startingOffsets", "earliest"))
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
            return reader.load()
        location, options = stream_location(spark, self._table(topic))
        reader = spark.readStream.format(self.format).schema(MESSAGE_SCHEMA).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(location).where(F.col("topic") == F.lit(topic))

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Write ``key, value`` rows to ``topic``; returns when the write has completed."""
        if self.format == "kafka":
            messages.select("key", "value").write.format("kafka").options(**self.options).option(
                "topic", topic).save()
            return
        pid = F.spark_partition_id()
        position = F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << _POSITION_BITS)
        rows = messages.select(
            "key", "value", F.lit(topic).alias("topic"), pid.alias("partition"), position.alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        rows.write.mode("append").format(self.format).save(self._table(topic))

