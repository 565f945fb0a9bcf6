"""Economic releases from stored calendar pages: clean table, filters, dedup,
ledger and per-poll snapshot messages.

The page parse (``operators.html``) is the only Python step; everything after it
is column expressions, aggregates with partial aggregation and equi-joins:

* candidates: allowed country / importance / name, released at or before the
  poll time, with an actual value;
* within a poll the first row by ``row_pos`` wins per key;
* across polls a key is sent by the first poll, by ``(fetched_ts, page_id)``,
  that has it as a candidate (``min_by`` per key, so a hot key is reduced
  map-side);
* per poll, the latest schedule wins per event key, and every poll yields one
  message, with or without new releases.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from recordsmith.functions import releases as R
from recordsmith.operators.html import extract_release_rows
from recordsmith.operators import releases as ops
from recordsmith.operators.ledger import LedgerStore, merge_ledger, new_only
from recordsmith.operators.outbox import Outbox
from recordsmith.operators.rows import first_per_key
from recordsmith.session import cut_lineage, load, scratch_path
from recordsmith.sources.topics import Topics

KEY = ["schedule_text", "event_key"]
CALENDAR_HOST = "calendar.example.test"
SNAPSHOT_TOPIC = "indicators.snapshots"
MEASURE_NAMES = {"actual": "Actual", "prev_actual_diff": "Prev_actual_diff", "forc_actual_diff": "Forc_actual_diff"}
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("schedule_text", T.StringType()),
        T.StructField("event_key", T.StringType()),
        T.StructField("first_sent_ts", T.TimestampType()),
    ]
)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)


def release_table(pages: DataFrame) -> DataFrame:
    """Every release row of the pages with parsed time, name, level, measures and differences.

    Carries ``importance`` as well, for the allow-list filter.
    """
    raw = extract_release_rows(pages)
    name = R.event_name("event_text")
    actual, previous, forecast = R.measure("actual_text"), R.measure("previous_text"), R.measure("forecast_text")
    return raw.select(
        "page_id", "row_pos", "fetched_ts", "schedule_text",
        R.parse_schedule("schedule_text").alias("schedule_ts"),
        "country", "importance",
        R.importance_level("importance").alias("level"),
        name.alias("event_name"),
        R.event_key(name).alias("event_key"),
        actual.alias("actual"), previous.alias("previous"), forecast.alias("forecast"),
        (previous - actual).alias("prev_actual_diff"),
        (forecast - actual).alias("forc_actual_diff"),
        R.is_pending("actual_text").alias("pending"),
    )


RELEASE_TABLE_COLUMNS = [
    "page_id", "row_pos", "fetched_ts", "schedule_text", "schedule_ts", "country", "level", "event_name",
    "event_key", "actual", "previous", "forecast", "prev_actual_diff", "forc_actual_diff", "pending",
]


def is_candidate(countries: Sequence[str] = R.DEFAULT_COUNTRIES, levels: Sequence[str] = R.DEFAULT_IMPORTANCE,
                 events: Sequence[str] = R.DEFAULT_EVENTS) -> Column:
    """Allowed, released at or before the poll, and carrying an actual value."""
    return (
        R.allowed("country", "importance", "event_name", countries, levels, events)
        & F.coalesce(F.col("schedule_ts") <= F.col("fetched_ts"), F.lit(False))
        & F.col("actual").isNotNull()
    )


def candidates(table: DataFrame, **allow) -> DataFrame:
    """Rows of a release table that a poll may send."""
    return table.where(is_candidate(**allow))


def poll_pages(pages: DataFrame, calendar_host: str = CALENDAR_HOST) -> DataFrame:
    """Calendar-site fetches with status 200: one poll each. No other page may send a release."""
    host = F.try_parse_url(F.col("url"), F.lit("HOST"))
    return pages.where((F.col("status") == 200) & (host == F.lit(calendar_host)))


def polls(pages: DataFrame, calendar_host: str = CALENDAR_HOST) -> DataFrame:
    """``page_id, fetched_ts`` of every poll."""
    return poll_pages(pages, calendar_host).select("page_id", "fetched_ts")


def poll_winners(cands: DataFrame) -> DataFrame:
    """Within each poll, the first row by ``row_pos`` per key."""
    return first_per_key(cands, ["page_id", *KEY], ["row_pos"])


def first_sends(winners: DataFrame) -> DataFrame:
    """Per key, the winner row of the earliest poll by ``(fetched_ts, page_id)``."""
    return first_per_key(winners, KEY, ["fetched_ts", "page_id"])


def measures_struct() -> Column:
    """The three published measures of a release under their message names."""
    return F.struct(*[F.col(src).alias(dst) for src, dst in MEASURE_NAMES.items()])


def snapshot_maps(rows: DataFrame) -> DataFrame:
    """``page_id, snapshot``: per poll, event key to measures; latest schedule, then lowest row_pos, wins."""
    ranked = rows.select(
        "page_id", "event_key", measures_struct().alias("m"),
        F.struct(F.col("schedule_ts"), (-F.col("row_pos")).alias("neg_pos")).alias("rank"),
    )
    best = ranked.groupBy("page_id", "event_key").agg(F.max_by("m", "rank").alias("m"))
    return best.groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("event_key", "m"))).alias("snapshot"))


def with_snapshots(poll_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Every poll with its snapshot map (empty when nothing qualifies)."""
    maps = snapshot_maps(rows)
    joined = poll_rows.join(maps, on="page_id", how="left")
    empty = F.create_map().cast(maps.schema["snapshot"].dataType)
    return joined.select("page_id", "fetched_ts", F.coalesce(F.col("snapshot"), empty).alias("snapshot"))


def message_text(ts: Column, snapshot: Column) -> Column:
    """``{"Timestamp": <New York wall time>, <event_key>: {Actual, Prev_actual_diff, Forc_actual_diff}, ...}``.

    The measures are serialised by ``to_json`` with nulls kept; the timestamp
    member is spliced in front of them.
    """
    stamp = F.concat(F.lit('{"Timestamp":"'), R.wall_text(ts), F.lit('"'))
    members = F.regexp_extract(F.to_json(snapshot, {"ignoreNullFields": "false"}), r"^\{(.*)\}$", 1)
    return F.when(F.size(snapshot) > 0, F.concat(stamp, F.lit(","), members, F.lit("}"))).otherwise(
        F.concat(stamp, F.lit("}")))


def snapshot_pivot(spark: SparkSession, pages: DataFrame, **allow) -> DataFrame:
    """``page_id, Timestamp, snapshot`` for every poll over all of its accepted releases."""
    table = release_table(poll_pages(pages))
    snaps = with_snapshots(polls(pages), candidates(table, **allow))
    return snaps.select("page_id", R.wall_text("fetched_ts").alias("Timestamp"), "snapshot")


def indicator_messages(spark: SparkSession, pages: DataFrame, sent: DataFrame | None = None, **allow) -> tuple[DataFrame, DataFrame]:
    """(messages, ledger): one message per poll with only never-sent releases, and the keys that they send.

    Keys in ``sent``, an earlier ledger, are not sent again.
    """
    unsent = candidates(release_table(poll_pages(pages)), **allow)
    if sent is not None:
        unsent = new_only(unsent, sent, KEY)
    sends = cut_lineage(first_sends(poll_winners(unsent)))
    snaps = with_snapshots(polls(pages), sends)
    messages = snaps.select("page_id", "fetched_ts", message_text(F.col("fetched_ts"), F.col("snapshot")).alias("message"))
    ledger = sends.select(*KEY, F.col("fetched_ts").alias("first_sent_ts"))
    return messages, ledger


def feed_outbox(spark: SparkSession, root: str, topics: Topics | None = None) -> Outbox:
    """The stored runs of the feed under ``root``, with the topic they are published to."""
    return Outbox(spark, f"{root}/feed", topics or Topics(path=f"{root}/topic"), SNAPSHOT_TOPIC, FEED_SCHEMA, LEDGER_SCHEMA, "page_id")


def publish_feed(spark: SparkSession, pages: DataFrame, root: str, topics: Topics | None = None, only_later: bool = False) -> DataFrame:
    """Publish one message per poll, holding what the ledger under ``root`` lacks, and extend that ledger.

    Returns the messages of this run. A run that is repeated, or that takes old polls again, sends
    no release twice. A run that broke off is finished first, wherever it did; with ``only_later``
    polls up to the last stored one are then left out, so that each poll has one message.
    """
    outbox = feed_outbox(spark, root, topics)
    outbox.recover()
    if only_later:
        last = outbox.messages().agg(F.max(F.struct("fetched_ts", "page_id")).alias("last")).first().last
        if last:
            pages = pages.where((F.col("fetched_ts") > last.fetched_ts) | ((F.col("fetched_ts") == last.fetched_ts) & (F.col("page_id") > last.page_id)))
    return outbox.publish(outbox.store(*indicator_messages(spark, pages, outbox.ledger())))


def sent_events(messages: DataFrame) -> DataFrame:
    """One row per event in the messages of a feed's topic: its poll, the poll's time, the event and its measures."""
    measures = "struct<" + ",".join(f"{name}:double" for name in MEASURE_NAMES.values()) + ">"
    text = F.col("value").cast("string")
    read = messages.select(F.regexp_extract(F.col("key").cast("string"), r"/(-?\d+)$", 1).cast("long").alias("page_id"),
                           F.get_json_object(text, "$.Timestamp").alias("poll_time"), F.explode(F.from_json(text, "map<string,string>")).alias("event_key", "text"))
    events = read.where("event_key <> 'Timestamp'").withColumn("m", F.from_json("text", measures))
    return events.select("page_id", "poll_time", "event_key", *[F.col(f"m.{dst}").alias(src) for src, dst in MEASURE_NAMES.items()])


def indicator_history(table: DataFrame) -> DataFrame:
    """Per indicator (country and event) and schedule time, the latest known values and the actual of the release before.

    The latest poll with an actual value counts, there with its first row; each series holds
    one row per release, so the window that looks one release back stays small.
    """
    known = table.where((F.col("schedule_ts") <= F.col("fetched_ts")) & F.col("actual").isNotNull()
                        & F.col("country").isNotNull() & F.col("event_name").isNotNull())
    series, values = ["country", "event_name"], ["actual", "previous", "forecast", "page_id", "row_pos"]
    latest = known.groupBy(*series, "schedule_ts").agg(
        F.max_by(F.struct(*values), F.struct("fetched_ts", "page_id", -F.col("row_pos"))).alias("v"))
    before = F.lag("v.actual").over(Window.partitionBy(*series).orderBy("schedule_ts"))
    return latest.select(*series, "schedule_ts", "v.actual", "v.previous", "v.forecast", before.alias("prior_actual"), "v.page_id", "v.row_pos")


def dedup_first(table: DataFrame) -> DataFrame:
    """One row per (schedule_text, event_key), the first by (fetched_ts, page_id, row_pos)."""
    rows = table.where(F.col("schedule_text").isNotNull() & F.col("event_key").isNotNull())
    best = first_per_key(rows.select(*KEY, "fetched_ts", "page_id", "row_pos", "actual"), KEY, ["fetched_ts", "page_id", "row_pos"])
    return best.select(*KEY, "page_id", "row_pos", "actual")


def split_at(table: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows with an actual value fetched before ``cutoff`` and on or after it."""
    released = table.where(F.col("actual").isNotNull())
    at = F.lit(cutoff).cast("timestamp")
    return released.where(F.col("fetched_ts") < at), released.where(F.col("fetched_ts") >= at)


# ------------------------------------------------------------------ jobs over a folder of tables

LEDGER_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "crawl_pages")


def extract_release_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw release rows of every stored calendar page."""
    return extract_release_rows(_pages(spark, folder))


def release_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned long table of every release row."""
    return release_table(_pages(spark, folder)).select(*RELEASE_TABLE_COLUMNS)


def parse_schedule_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Release schedule text with its instant (US Eastern wall time)."""
    raw = extract_release_rows(_pages(spark, folder))
    return ops.parse_schedule(raw).select("page_id", "row_pos", "schedule_text", "schedule_ts")


def normalize_event_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Release names normalised, with their underscore keys."""
    raw = extract_release_rows(_pages(spark, folder))
    return ops.normalize_event(raw).select("page_id", "row_pos", "event_name", "event_key")


def parse_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, previous and forecast as numbers, without unit scaling."""
    raw = extract_release_rows(_pages(spark, folder))
    return ops.parse_measures(raw).select("page_id", "row_pos", "actual", "previous", "forecast")


def release_differences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Previous minus actual and forecast minus actual per release."""
    measured = ops.with_differences(ops.parse_measures(extract_release_rows(_pages(spark, folder))))
    return measured.select("page_id", "row_pos", "actual", "prev_actual_diff", "forc_actual_diff")


def allowlist_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows on the country, importance and event allow lists."""
    named = ops.normalize_event(extract_release_rows(_pages(spark, folder)))
    return ops.filter_releases(named).select("page_id", "row_pos", "country", "importance", "event_name")


def released_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows scheduled at or before their poll time."""
    timed = ops.parse_schedule(extract_release_rows(_pages(spark, folder)))
    return ops.released_as_of(timed).select("page_id", "row_pos", "schedule_ts", "fetched_ts")


def drop_pending_job(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows whose actual value is published (pending ones dropped)."""
    return ops.drop_pending(extract_release_rows(_pages(spark, folder))).select("page_id", "row_pos", "actual_text")


def dedup_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first release row per (schedule_text, event_key)."""
    return dedup_first(release_table(_pages(spark, folder)))


def new_keys_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Released rows from July 2024 on whose key was not sent before then."""
    before, after = split_at(cut_lineage(release_table(_pages(spark, folder))), LEDGER_CUTOFF)
    return new_only(after, before, KEY).select("page_id", "row_pos", *KEY, "actual")


def ledger_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pre-cutoff ledger, merge the later rows into it, and replace it; return the stored result."""
    before, after = split_at(cut_lineage(release_table(_pages(spark, folder))), LEDGER_CUTOFF)
    store = LedgerStore(spark, scratch_path(spark, "release-ledger"), LEDGER_SCHEMA)
    store.replace(merge_ledger(store.read(), before, KEY, "fetched_ts"))
    fresh = new_only(after, store.read(), KEY)
    store.replace(merge_ledger(store.read(), fresh, KEY, "fetched_ts"))
    return store.read()


def snapshot_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """One snapshot per poll of all its accepted releases."""
    return snapshot_pivot(spark, _pages(spark, folder))


def indicator_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: write the sent-key ledger, publish one message per poll, return the published feed."""
    return publish_feed(spark, _pages(spark, folder), scratch_path(spark, "indicator-feed"))


def indicator_feed_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two backfills with one ledger: the polls before July 2024, then all polls; returns the second feed."""
    root, pages = scratch_path(spark, "indicator-feed"), _pages(spark, folder)
    publish_feed(spark, pages.where(F.col("fetched_ts") < F.lit(LEDGER_CUTOFF)), root)
    return publish_feed(spark, pages, root)


def indicator_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time series of every indicator from the stored polls."""
    return indicator_history(release_table(poll_pages(_pages(spark, folder))))


def revisions(table: DataFrame) -> DataFrame:
    """Later fetches whose actual value differs from the value first published for the key.

    The ledger suppresses these by design; this lists them for review. Each
    fetch counts with its first row per key, and is compared with the key's earliest
    fetch by ``(fetched_ts, page_id)``.
    """
    released = table.where(F.col("actual").isNotNull() & F.col("schedule_text").isNotNull()
                           & F.col("event_key").isNotNull())
    released = first_per_key(released.select(*KEY, "fetched_ts", "page_id", "row_pos", "actual"), ["page_id", *KEY], ["row_pos"])
    firsts = first_per_key(released, KEY, ["fetched_ts", "page_id"])
    firsts = firsts.select(*KEY, F.col("page_id").alias("first_page_id"), F.col("fetched_ts").alias("first_fetched_ts"),
                           F.col("actual").alias("first_actual"))
    later = released.join(firsts, on=KEY, how="inner").where(
        (F.struct("fetched_ts", "page_id") > F.struct("first_fetched_ts", "first_page_id")) & (F.col("actual") != F.col("first_actual")))
    return later.select(*KEY, "first_page_id", "first_fetched_ts", "first_actual", "page_id", "fetched_ts", "row_pos",
                        "actual", (F.col("actual") - F.col("first_actual")).alias("change"))


def release_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Later fetches whose actual value differs from the value first released."""
    return revisions(cut_lineage(release_table(_pages(spark, folder))))
