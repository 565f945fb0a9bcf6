import json
import os
import uuid

import pytest

from pages import calendar_page, polls_df, row, scenario, utc
from recordsmith.plans import releases as P
from recordsmith.session import shared_root
from recordsmith.sources.topics import Topics
from recordsmith.streaming import releases as S


def messages(spark, polls):
    msgs, _ = P.indicator_messages(spark, polls_df(spark, polls))
    return {r.page_id: json.loads(r.message) for r in msgs.collect()}


def test_a_release_is_sent_once_from_the_poll_that_first_has_it(spark):
    got = messages(spark, scenario())
    assert got[11] == {"Timestamp": "2024-07-01 08:45:00"}
    assert got[12] == {"Timestamp": "2024-07-01 09:00:00",
                       "Core_CPI": {"Actual": 0.3, "Prev_actual_diff": 0.2, "Forc_actual_diff": None}}
    assert got[13] == {"Timestamp": "2024-07-01 10:00:00"}
    assert got[14] == {"Timestamp": "2024-07-01 11:00:00"}


def test_future_releases_wait_and_equal_time_counts_as_released(spark):
    page = calendar_page(row(1, "2024/07/01 09:00:00", "Core CPI", "0.3%"),
                         row(2, "2024/07/01 09:00:01", "Retail Sales", "0.1%"))
    got = messages(spark, [(1, utc(1, 13, 0), page)])
    assert set(got[1]) == {"Timestamp", "Core_CPI"}


def test_snapshot_latest_schedule_then_lowest_position_wins(spark):
    page = calendar_page(row(1, "2024/07/01 08:00:00", "Core CPI", "0.1%"),
                         row(2, "2024/07/01 08:30:00", "Core CPI", "0.2%"),
                         row(3, "2024/07/01 08:30:00", "Core CPI (MoM)", "0.3%"))
    snap = P.snapshot_pivot(spark, polls_df(spark, [(1, utc(1, 13), page)])).first()
    assert snap.snapshot["Core_CPI"]["Actual"] == 0.2


def write_poll_files(spark, folder, polls):
    for pid, ts, html in polls:
        polls_df(spark, [(pid, ts, html)]).coalesce(1).write.mode("append").parquet(folder)


def run_stream(spark, source, root, handler_cls):
    handler = handler_cls(f"{root}/out", f"{root}/ledger")
    S.run(spark, source, handler, f"{root}/checkpoint", max_files_per_trigger=1)
    return handler


def test_stream_with_restart_matches_the_batch_feed(spark):
    polls = scenario() + [(15, utc(2, 13), calendar_page(row(4, "2024/07/02 08:30:00", "Retail Sales", "0.2%")))]
    root = f"{shared_root(spark)}/feed-stream-{uuid.uuid4().hex}"
    source = f"{root}/pages"
    write_poll_files(spark, source, polls[:2])
    run_stream(spark, source, root, S.SnapshotBatches)
    write_poll_files(spark, source, polls[2:])
    handler = run_stream(spark, source, root, S.SnapshotBatches)  # restart from the checkpoint
    streamed = {r.page_id: json.loads(r.message) for r in spark.read.parquet(handler.out_root).collect()}
    assert streamed == messages(spark, polls)
    # replaying the last batch publishes the same messages
    last = max(int(d.split("=")[1]) for d in os.listdir(handler.out_root.replace("file:", "")) if d.startswith("batch_id="))
    handler(spark.read.parquet(source).where(f"page_id = {polls[-1][0]}"), last)
    again = {r.page_id: json.loads(r.message) for r in spark.read.parquet(handler.out_root).collect()}
    assert again == streamed


def test_stream_new_releases_emits_each_key_once(spark):
    polls = scenario() + [(15, utc(2, 13), calendar_page(row(4, "2024/07/02 08:30:00", "Retail Sales", "0.2%")))]
    root = f"{shared_root(spark)}/new-stream-{uuid.uuid4().hex}"
    for part in (polls[:3], polls[3:]):  # the second start goes on from the checkpoint
        write_poll_files(spark, f"{root}/pages", part)
        S.send_new_releases(S.page_stream(spark, f"{root}/pages", max_files_per_trigger=1), f"{root}/out", f"{root}/checkpoint")
        rows = spark.read.parquet(f"{root}/out").collect()
    assert [(r.schedule_text, r.event_key, r.page_id, r.actual) for r in sorted(rows)] == [
        ("2024/07/01 08:30:00", "Core_CPI", 12, 0.3), ("2024/07/02 08:30:00", "Retail_Sales", 15, 0.2)]


class Broken(Exception):
    """Stands for a lost connection."""


class BreakingTopics(Topics):
    """A topic whose next sends break off: before, in the middle of or after their messages."""

    breaks = []

    def publish(self, messages, topic):
        how = self.breaks.pop(0) if self.breaks else None
        if how == "middle":
            super().publish(messages.where("crc32(key) % 2 = 0"), topic)
        elif how != "before":
            super().publish(messages, topic)
        if how:
            raise Broken(how)


@pytest.mark.parametrize("breaks", [["before"], ["middle", "middle", "after"], ["after", "before"]])
def test_a_feed_that_breaks_off_sends_every_message_once(spark, breaks):
    polls, root = polls_df(spark, scenario()), f"{shared_root(spark)}/broken-feed-{uuid.uuid4().hex}"
    topics = BreakingTopics(path=f"{root}/topic")
    topics.breaks = list(breaks)
    for _ in breaks:
        with pytest.raises(Broken):
            P.publish_feed(spark, polls.where("page_id <= 12"), root, topics, only_later=True)
    P.publish_feed(spark, polls, root, topics, only_later=True)
    sent = [json.loads(r.value) for r in topics.read(spark, P.SNAPSHOT_TOPIC).collect()]
    key = lambda m: m["Timestamp"]
    assert sorted(sent, key=key) == sorted(messages(spark, scenario()).values(), key=key)


def test_a_run_without_its_marker_does_not_count(spark):
    polls, root = polls_df(spark, scenario()), f"{shared_root(spark)}/cut-feed-{uuid.uuid4().hex}"
    outbox = P.feed_outbox(spark, root)
    run = outbox.store(*P.indicator_messages(spark, polls))
    os.remove(f"{root}/feed/stored/{run}/_SUCCESS".replace("file:", ""))
    P.publish_feed(spark, polls, root, only_later=True)
    events = P.sent_events(outbox.topics.read(spark, P.SNAPSHOT_TOPIC)).collect()
    assert [(r.page_id, r.poll_time, r.event_key, r.actual, r.forc_actual_diff) for r in events] == [(12, "2024-07-01 09:00:00", "Core_CPI", 0.3, None)]


def test_revisions_list_changed_values_after_the_first_release(spark):
    table = P.release_table(polls_df(spark, scenario()))
    got = [(r.event_key, r.first_page_id, r.first_actual, r.page_id, r.actual) for r in P.revisions(table).collect()]
    assert got == [("Core_CPI", 12, 0.3, 13, 0.4)]
