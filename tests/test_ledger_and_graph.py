import datetime as dt
import uuid

from pyspark.sql import types as T

from recordsmith.operators.ledger import LedgerStore, merge_ledger, new_only
from recordsmith.session import shared_root

SCHEMA = T.StructType([T.StructField("s", T.StringType()), T.StructField("e", T.StringType()),
                       T.StructField("first_sent_ts", T.TimestampType())])


def ts(h):
    return dt.datetime(2024, 7, 1, h, tzinfo=dt.timezone.utc)


def test_new_only_keeps_null_keys_and_drops_known(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), (None, "x", 3)], "s string, e string, n int")
    ledger = spark.createDataFrame([("a", "x")], "s string, e string")
    assert sorted(r.n for r in new_only(rows, ledger, ["s", "e"]).collect()) == [2, 3]


def test_merge_is_idempotent_and_old_entries_win(spark):
    ledger = spark.createDataFrame([("a", "x", ts(1))], SCHEMA)
    rows = spark.createDataFrame([("a", "x", ts(5)), ("b", "x", ts(3)), ("b", "x", ts(2)), (None, "x", ts(4))],
                                 "s string, e string, fetched_ts timestamp")
    once = merge_ledger(ledger, rows, ["s", "e"], "fetched_ts")
    twice = merge_ledger(once, rows, ["s", "e"], "fetched_ts")
    as_set = lambda df: sorted((r.s or "", r.e, r.first_sent_ts) for r in df.collect())
    assert as_set(once) == as_set(twice)
    got = {(r.s, r.e): r.first_sent_ts.hour for r in once.collect()}
    assert got == {("a", "x"): 1, ("b", "x"): 2, (None, "x"): 4}
    assert merge_ledger(None, rows, ["s", "e"], "fetched_ts").count() == 3


def test_ledger_store_versions(spark):
    store = LedgerStore(spark, f"{shared_root(spark)}/ledger-test-{uuid.uuid4().hex}", SCHEMA)
    assert store.read() is None
    store.replace(spark.createDataFrame([("a", "x", ts(1))], SCHEMA))
    store.replace(spark.createDataFrame([("a", "x", ts(1)), ("b", "y", ts(2))], SCHEMA))
    assert store.read().count() == 2


def test_ledger_readers_pass_over_an_unfinished_version(spark):
    store = LedgerStore(spark, f"{shared_root(spark)}/ledger-test-{uuid.uuid4().hex}", SCHEMA)
    one, two = (spark.createDataFrame([("a", "x", ts(1)), ("b", "y", ts(2))][:n], SCHEMA) for n in (1, 2))
    store.replace(one)
    # a writer that was lost before its last step
    two.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.root}/v0000000002")
    assert store.read().count() == 1
    assert store.replace(two).endswith("v0000000003") and store.read().count() == 2


def pages_df(spark, rows):
    fetched = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, url, fetched, status, html) for i, (url, status, html) in enumerate(rows)]
    return spark.createDataFrame(data, "page_id bigint, url string, fetched_ts timestamp, status int, html string")


def link(href):
    return f"<html><ul><li class='next'><a href='{href}'>Next</a></li></ul></html>"
