"""Trips and their message topic: numbering, publishing, reading back, decoding,
redelivery removal, typing and quarantine.

The topic transport is a ``Topics`` setting; jobs here publish to and read from
a Parquet folder of message rows unless given another transport.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions.json import decode_json, object_or_null, text_schema
from recordsmith.functions.text import format_timestamps
from recordsmith.operators.rows import ascending_nulls_first, first_n, first_per_key, with_row_ids
from recordsmith.session import cut_lineage, load, scratch_path, table_path
from recordsmith.sources.topics import Topics, to_messages

TRIP_TOPIC = "trips.green.v1"
TIME_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
# Fields of one trip message, in message order.
MESSAGE_FIELDS = [
    "id", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge",
]
MESSAGE_SCHEMA = text_schema(MESSAGE_FIELDS)
BIGINT_FIELDS = ["id", "VendorID", "PULocationID", "DOLocationID"]
_WALL_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INTEGER_RE = r"^\s*[+-]?\d+\s*$"
_NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def trip_order(trips: DataFrame) -> list[Column]:
    """The total order used for numbering: every column in table order, ascending, nulls first."""
    return ascending_nulls_first(trips.columns)


def dense_row_ids(trips: DataFrame) -> DataFrame:
    """Trips numbered 0..n-1 in the order of all their columns."""
    return with_row_ids(trips, trip_order(trips))


def first_trips(trips: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` trips in that order, numbered."""
    return first_n(trips, n, trip_order(trips))


def publishable(numbered: DataFrame) -> DataFrame:
    """Numbered trips with their times as ``yyyy-MM-dd HH:mm:ss`` text."""
    return format_timestamps(numbered, TIME_COLUMNS)


def decode_trip_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the 21 message fields as text (a row of nulls for undecodable values)."""
    text = F.col("value").cast("string")
    return messages.select(*keep, decode_json(text, MESSAGE_SCHEMA).alias("_t")).select(*keep, "_t.*")


def roundtrip(spark: SparkSession, trips: DataFrame, topics: Topics, topic: str, n: int = 1000) -> DataFrame:
    """Publish the first ``n`` numbered trips and decode what the topic returns."""
    topics.publish(to_messages(publishable(first_trips(trips, n)), "id"), topic)
    return decode_trip_messages(topics.read(spark, topic), keep=[])


def dedup_messages(messages: DataFrame, carried: Sequence[str] = ("value",)) -> DataFrame:
    """One message per non-null key, the earliest by (timestamp, partition, offset); null-key messages all kept.

    Returns those columns, the key and the ``carried`` ones.
    """
    cols = ["key", *carried, "partition", "offset", "timestamp"]
    keyed = messages.where(F.col("key").isNotNull()).select(*cols)
    best = first_per_key(keyed, ["key"], ["timestamp", "partition", "offset"])
    return best.select(*cols).unionByName(messages.where(F.col("key").isNull()).select(*cols))


def quarantine_reason(value: Column) -> Column:
    """``null_value``, ``bad_json`` or ``missing_id`` for an undecodable message; null otherwise."""
    text = value.cast("string")
    fault = lambda trip: F.when(trip.isNull(), "bad_json").when(trip["id"].isNull(), "missing_id")
    return F.when(text.isNull() | (text == F.lit("")), F.lit("null_value")).otherwise(
        F.get(F.transform(F.array(object_or_null(text, text_schema(["id"]))), fault), F.lit(0)))


def classify(messages: DataFrame) -> DataFrame:
    """Messages with a quarantine ``reason`` (null when the message decodes)."""
    return messages.withColumn("reason", quarantine_reason(F.col("value")))


def typed_trips(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then text fields to types: ids and zones bigint, times wall-clock timestamps, the rest double."""
    out = [F.col(k) for k in keep]
    for name in MESSAGE_FIELDS:
        c = F.btrim(F.col(name))
        if name in BIGINT_FIELDS:
            out.append(F.when(c.rlike(_INTEGER_RE), c.try_cast("bigint")).alias(name))
        elif name in TIME_COLUMNS:
            out.append(F.when(c.rlike(_WALL_TIME_RE), c.try_cast("timestamp_ntz")).alias(name))
        elif name == "store_and_fwd_flag":
            out.append(F.col(name))
        else:
            out.append(F.when(c.rlike(_NUMBER_RE), c.try_cast("double")).alias(name))
    return decoded.select(*out)


def ingest(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed trips, quarantine): redeliveries dropped, undecodable messages set aside with their raw value."""
    marked = cut_lineage(classify(dedup_messages(messages)))  # both outputs read it
    quarantine = marked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "key", "value")
    good = marked.where(F.col("reason").isNull())
    return typed_trips(decode_trip_messages(good, keep=[])), quarantine


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Per day of drop-off: messages and the smallest, median, 99th percentile and largest lag in seconds.

    The lag runs from the drop-off, read as UTC, to the message's timestamp. Redeliveries count
    again; messages without a valid drop-off time do not. All lags are numbered in one
    distributed sort, where a day's percentiles stand at known places however many it has.
    """
    dropoff = decode_json(F.col("value").cast("string"), text_schema(["lpep_dropoff_datetime"]))["lpep_dropoff_datetime"]
    timed = messages.select("timestamp", dropoff.alias("dropoff")).where(F.col("dropoff").rlike(_WALL_TIME_RE))
    instant = F.concat("dropoff", F.lit("Z")).try_cast("timestamp")
    lags = timed.where(instant.isNotNull()).select(
        F.substring("dropoff", 1, 10).cast("date").alias("day"),
        ((F.unix_micros("timestamp") - F.unix_micros(instant)) / 1e6).alias("lag"))
    placed = cut_lineage(with_row_ids(lags, ascending_nulls_first(["day", "lag"])))
    days = placed.groupBy("day").agg(F.min("id").alias("first"), F.count("*").alias("messages"),
                                     F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"))
    found = {}
    for percent in (50, 99):
        place = F.expr(f"first + (messages * {percent} + 99) div 100 - 1")
        wanted = days.select(place.alias("id"))
        found[percent] = placed.join(wanted, on="id").select("day", F.col("lag").alias(f"p{percent}_lag"))
    return days.join(found[50], on="day").join(found[99], on="day").select(
        "day", "messages", "min_lag", "p50_lag", "p99_lag", "max_lag")


# ------------------------------------------------------------------ jobs over a folder of tables

def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "trips")


def _topic(folder: str) -> Topics:
    return Topics(path=table_path(folder, "trip_topic"))


def parquet_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trip table as stored."""
    return _trips(spark, folder)


def format_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with pick-up and drop-off as yyyy-MM-dd HH:mm:ss text."""
    return format_timestamps(_trips(spark, folder), TIME_COLUMNS)


def dense_row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its dense id."""
    return dense_row_ids(_trips(spark, folder))


def first_n_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1,000 trips with their ids."""
    return first_trips(_trips(spark, folder))


def topic_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every numbered trip to a fresh topic folder; return the messages as written."""
    topics = Topics(path=scratch_path(spark, "trip-topic"))
    topics.publish(to_messages(publishable(dense_row_ids(_trips(spark, folder))), "id"), TRIP_TOPIC)
    return topics.read(spark, TRIP_TOPIC).select("key", "value")


def roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1,000 trips published to a fresh topic and decoded back as text."""
    return roundtrip(spark, _trips(spark, folder), Topics(path=scratch_path(spark, "trip-roundtrip")), TRIP_TOPIC)


def topic_batch_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the trip topic with its value as text."""
    messages = _topic(folder).read(spark, TRIP_TOPIC)
    return messages.select("partition", "offset", F.col("value").cast("string").alias("json"))


def json_to_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip message decoded into 21 text columns."""
    return decode_trip_messages(_topic(folder).read(spark, TRIP_TOPIC), keep=[])


def trip_topic_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest delivery of each keyed message, and every null-key message."""
    kept = dedup_messages(_topic(folder).read(spark, TRIP_TOPIC))
    return kept.select(
        F.col("key").cast("string").alias("key_text"), "partition", "offset", "timestamp",
        F.col("value").cast("string").alias("json"),
    )


def trip_topic_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined messages (with raw values) to a side table; return partition, offset, reason."""
    marked = classify(_topic(folder).read(spark, TRIP_TOPIC)).where(F.col("reason").isNotNull())
    path = scratch_path(spark, "trip-quarantine")
    marked.select("partition", "offset", "reason", "key", "value").write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason")


def trip_topic_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed trips and the quarantine table; return the typed trips as stored."""
    trips, quarantine = ingest(_topic(folder).read(spark, TRIP_TOPIC))
    root = scratch_path(spark, "trip-ingest")
    quarantine.write.parquet(f"{root}/quarantine")
    trips.write.parquet(f"{root}/trips")
    return spark.read.parquet(f"{root}/trips")


def trip_topic_delivery_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """How late trip messages arrive, per day of drop-off."""
    return delivery_lag(_topic(folder).read(spark, TRIP_TOPIC))


# ------------------------------------------------------------------ reference SQL (DuckDB dialect)

PARQUET_SCAN_SQL = "SELECT * FROM trips"

FORMAT_TIMESTAMPS_SQL = """
SELECT * REPLACE (strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
                  strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime)
FROM trips
"""

DENSE_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY
         VendorID NULLS FIRST, lpep_pickup_datetime NULLS FIRST, lpep_dropoff_datetime NULLS FIRST,
         store_and_fwd_flag NULLS FIRST, RatecodeID NULLS FIRST, PULocationID NULLS FIRST,
         DOLocationID NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
         fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
         tolls_amount NULLS FIRST, ehail_fee NULLS FIRST, improvement_surcharge NULLS FIRST,
         total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
         congestion_surcharge NULLS FIRST) - 1 AS id, *
FROM trips
"""

FIRST_N_ROWS_SQL = "SELECT * FROM (" + DENSE_ROW_IDS_SQL + ") WHERE id < 1000"

TOPIC_BATCH_SCAN_SQL = """
SELECT "partition", "offset", decode(value) AS json FROM trip_topic WHERE topic = 'trips.green.v1'
"""

TRIP_TOPIC_DELIVERY_LAG_SQL = """
WITH m AS (
  SELECT "timestamp" AS arrived,
         CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.lpep_dropoff_datetime') END AS dropoff
  FROM trip_topic WHERE topic = 'trips.green.v1'),
l AS (
  SELECT try_strptime(dropoff, '%Y-%m-%d %H:%M:%S') AS t, (epoch_us(arrived) - epoch_us(t)) / 1e6 AS lag
  FROM m WHERE regexp_full_match(dropoff, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}'))
SELECT t::DATE AS day, count(*) AS messages, min(lag) AS min_lag, quantile_disc(lag, 0.5) AS p50_lag,
       quantile_disc(lag, 0.99) AS p99_lag, max(lag) AS max_lag
FROM l WHERE t IS NOT NULL GROUP BY 1
"""

TRIP_TOPIC_DEDUP_SQL = """
SELECT decode(key) AS key_text, "partition", "offset", "timestamp", decode(value) AS json
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS rn
      FROM trip_topic WHERE topic = 'trips.green.v1' AND key IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT decode(key), "partition", "offset", "timestamp", decode(value)
FROM trip_topic WHERE topic = 'trips.green.v1' AND key IS NULL
"""
