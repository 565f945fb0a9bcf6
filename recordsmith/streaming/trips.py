"""Continuous consumption of the trip topic into a decoded table.

The file sink records committed files in its metadata log and the checkpoint
records consumed offsets, so a stop at any point followed by a restart from the
same checkpoint leaves every message in the sink exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsmith.plans.trips import TRIP_TOPIC, classify, decode_trip_messages, dedup_messages, typed_trips
from recordsmith.session import scratch_path, table_path
from recordsmith.sources.topics import Topics


def decoded_stream(spark: SparkSession, topics: Topics, topic: str = TRIP_TOPIC,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """partition, offset and the 21 message fields as text, as an unbounded DataFrame."""
    return decode_trip_messages(topics.read_stream(spark, topic, max_files_per_trigger), keep=["partition", "offset"])


def consume(spark: SparkSession, topics: Topics, sink_path: str, checkpoint_path: str, topic: str = TRIP_TOPIC,
            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending decoded messages to a Parquet sink; with ``available_now`` it stops when caught up."""
    writer = (decoded_stream(spark, topics, topic, max_files_per_trigger).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_json_consume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the stored trip topic from the earliest offset to the end; return the sink's content."""
    root = scratch_path(spark, "trip-stream")
    query = consume(spark, Topics(path=table_path(folder, "trip_topic")), f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/sink")


def consume_fares(spark: SparkSession, topics: Topics, sink_path: str, checkpoint_path: str, topic: str = TRIP_TOPIC,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each delivery's pick-up zone, pick-up hour and fare to a Parquet sink; stops when caught up."""
    delivery = ["key", "timestamp", "partition", "offset", "reason"]
    marked = classify(topics.read_stream(spark, topic, max_files_per_trigger))
    trips = typed_trips(decode_trip_messages(marked, keep=delivery), keep=delivery)
    hour = F.concat(F.substring(F.col("lpep_pickup_datetime").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return (trips.select(*delivery, "PULocationID", hour.alias("hour_start"), "fare_amount").writeStream.format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(availableNow=True).start())


def zone_hour_totals(deliveries: DataFrame) -> DataFrame:
    """Trips and fares per pick-up zone and hour over all deliveries so far.

    A redelivery may come at any time, so deliveries are kept in the sink, not in a
    stream's state, and the earliest of each key is chosen when the totals are read.
    """
    once = dedup_messages(deliveries, carried=["reason", "PULocationID", "hour_start", "fare_amount"])
    return once.where(F.col("reason").isNull()).groupBy("PULocationID", "hour_start").agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fare_total"))


def stream_trips_by_zone_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the stored trip topic to its end; return trips and fares per pick-up zone and hour."""
    root = scratch_path(spark, "trip-fares")
    consume_fares(spark, Topics(path=table_path(folder, "trip_topic")), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return zone_hour_totals(spark.read.parquet(f"{root}/sink"))
