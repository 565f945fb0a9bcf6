import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from recordsmith.plans import trips as TR
from recordsmith.session import shared_root
from recordsmith.sources.topics import MESSAGE_SCHEMA, Topics, to_messages
from recordsmith.streaming.trips import consume

TRIP_COLUMNS = ("VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
                "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
                "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
                "total_amount double, payment_type double, trip_type double, congestion_surcharge double")


def trips_df(spark):
    t = dt.datetime(2024, 1, 1, 1, 2, 3)
    rows = [
        (2, t, t + dt.timedelta(minutes=9), "N", 1.0, 166, 40, 1.0, 1.75, 12.5, 0.5, 0.5, 0.0, 0.0, None, 1.0, 14.5, 1.0, 1.0, 2.75),
        (1, t, t - dt.timedelta(minutes=1), None, None, 166, 41, None, 0.0, -3.0, 0.0, 0.5, 0.0, 0.0, None, 1.0, -2.0, None, None, None),
    ]
    rows.append(rows[0])  # an exact repeat
    return spark.createDataFrame(rows, TRIP_COLUMNS)


def test_publish_then_decode_undoes_encoding(spark):
    trips = trips_df(spark)
    topics = Topics(path=f"{shared_root(spark)}/topic-{uuid.uuid4().hex}")
    decoded = TR.roundtrip(spark, trips, topics, "t.v1", n=1000)
    rows = sorted(decoded.collect(), key=lambda r: int(r.id))
    assert [r.id for r in rows] == ["0", "1", "2"]
    assert rows[0].lpep_pickup_datetime == "2024-01-01 01:02:03"
    assert rows[0].ehail_fee is None and rows[0].store_and_fwd_flag is None
    assert float(rows[2].fare_amount) == 12.5 and rows[2].PULocationID == "166"
    raw = topics.read(spark, "t.v1").collect()
    assert sorted(bytes(r.key).decode() for r in raw) == ["0", "1", "2"]
    value = json.loads(bytes(raw[0].value).decode())
    assert len(value) == 21 and "ehail_fee" in value and value["ehail_fee"] is None


def messages_df(spark, values, keys=None):
    ts = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    keys = keys or [str(i).encode() for i in range(len(values))]
    rows = [(k, None if v is None else v.encode(), "trips.green.v1", 0, i, ts + dt.timedelta(seconds=i), 0)
            for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_quarantine_reasons(spark):
    # made-up messages: good, text numbers, unknown field, empty, null, cut off, not JSON, missing id
    values = ['{"id": 1, "VendorID": 2}', '{"id": "2", "fare_amount": "3.5", "zz": 1}', "", None,
              '{"id": 3, "VendorID"', 'not json: {"id": 4}', '{"VendorID": 5}', '{"id": null}', "[1]"]
    got = [r.reason for r in TR.classify(messages_df(spark, values)).orderBy("offset").collect()]
    assert got == [None, None, "null_value", "null_value", "bad_json", "bad_json", "missing_id", "missing_id",
                   "bad_json"]


def test_dedup_keeps_earliest_per_key_and_all_null_keys(spark):
    values = ['{"id": 1}', '{"id": 1}', '{"id": 2}', '{"id": 9}', '{"id": 9}']
    keys = [b"1", b"1", b"2", None, None]
    kept = TR.dedup_messages(messages_df(spark, values, keys)).collect()
    assert sorted(r.offset for r in kept) == [0, 2, 3, 4]


def test_ingest_types_fields(spark):
    values = ['{"id": "12", "VendorID": 2, "lpep_pickup_datetime": "2024-01-01 01:02:03", "fare_amount": "3.5",'
              ' "PULocationID": 166, "trip_distance": "x"}', "oops"]
    typed, quarantine = TR.ingest(messages_df(spark, values))
    (row,) = typed.collect()
    assert (row.id, row.VendorID, row.PULocationID, row.fare_amount, row.trip_distance) == (12, 2, 166, 3.5, None)
    assert row.lpep_pickup_datetime == dt.datetime(2024, 1, 1, 1, 2, 3)
    assert [r.reason for r in quarantine.collect()] == ["bad_json"]


def test_stream_consume_resumes_without_loss_or_repeats(spark):
    root = f"{shared_root(spark)}/consume-{uuid.uuid4().hex}"
    topic_dir = f"{root}/topic"
    first = messages_df(spark, ['{"id": 1}', '{"id": 2}'])
    second = messages_df(spark, ['{"id": 3}', "bad"]).withColumn("offset", F.col("offset") + 2)
    first.write.parquet(topic_dir, mode="append")
    topics = Topics(path=topic_dir)
    consume(spark, topics, f"{root}/sink", f"{root}/ckpt", topic="trips.green.v1", max_files_per_trigger=1).awaitTermination()
    second.write.parquet(topic_dir, mode="append")
    consume(spark, topics, f"{root}/sink", f"{root}/ckpt", topic="trips.green.v1", max_files_per_trigger=1).awaitTermination()
    consume(spark, topics, f"{root}/sink", f"{root}/ckpt", topic="trips.green.v1").awaitTermination()
    out = sorted((r.offset, r.id) for r in spark.read.parquet(f"{root}/sink").collect())
    assert out == [(0, "1"), (1, "2"), (2, "3"), (3, None)]


def test_to_messages_without_key(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    (m,) = to_messages(df).collect()
    assert m.key is None and json.loads(bytes(m.value).decode()) == {"a": 1, "b": None}
