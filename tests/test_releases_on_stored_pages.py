"""Release jobs on the stored pages, checked against a plain Python walk over the
polls in order (a set of sent keys standing in for the ledger)."""

import datetime as dt
from collections import Counter
import json
import os
import re
from urllib.parse import urlsplit
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from recordsmith.functions import releases as R
from recordsmith.operators.html import release_rows
from recordsmith.plans import releases as P

NY = ZoneInfo("America/New_York")


def schedule(text):
    m = re.fullmatch(r"(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})", text or "")
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()), tzinfo=NY).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def name(text):
    if text is None:
        return None
    s = text.strip(" \r\n\t\u00a0")
    m = re.match(r"(?s)^(.*?).\([a-zA-Z]{3}\)", s)
    return m.group(1).strip(" ") if m else s


def measure(text):
    if text is None:
        return None
    s = text.strip("%MBK ").replace(",", "")
    return float(s) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", s) else None


def diff(a, b):
    return None if a is None or b is None else a - b


def load_rows(folder):
    pages = pq.read_table(os.path.join(folder, "crawl_pages.parquet")).to_pylist()
    rows = []
    for p in pages:
        if p["html"] is None or "eventRowId" not in p["html"]:
            continue
        fetched = p["fetched_ts"].astimezone(dt.timezone.utc)
        for r in release_rows(p["html"]):
            nm = name(r["event_text"])
            actual, previous, forecast = measure(r["actual_text"]), measure(r["previous_text"]), measure(r["forecast_text"])
            rows.append(dict(page_id=p["page_id"], fetched=fetched, row_pos=r["row_pos"], schedule_text=r["schedule_text"],
                             ts=schedule(r["schedule_text"]), country=r["country"], importance=r["importance"],
                             name=nm, key=None if nm is None else nm.replace(" ", "_"), actual=actual,
                             prev=diff(previous, actual), forc=diff(forecast, actual)))
    polls = sorted(((p["fetched_ts"].astimezone(dt.timezone.utc), p["page_id"]) for p in pages
                    if p["status"] == 200 and urlsplit(p["url"]).hostname == "calendar.example.test"))
    return rows, polls


def candidate(r, fetched):
    return (r["country"] in R.DEFAULT_COUNTRIES and r["importance"] in R.DEFAULT_IMPORTANCE
            and r["name"] in R.DEFAULT_EVENTS and r["ts"] is not None and r["ts"] <= fetched
            and r["actual"] is not None)


def best_per_event(rows):
    best = {}
    for r in rows:
        cur = best.get(r["key"])
        if cur is None or (r["ts"], -r["row_pos"]) > (cur["ts"], -cur["row_pos"]):
            best[r["key"]] = r
    return {k: {"Actual": r["actual"], "Prev_actual_diff": r["prev"], "Forc_actual_diff": r["forc"]} for k, r in best.items()}


def close(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1e-9
    return a == b


def folder_for(data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_and_snapshots_match_a_walk_over_the_polls(spark, data_dir, scale):
    folder = folder_for(data_dir, scale)
    rows, polls = load_rows(folder)
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page_id"], []).append(r)
    sent, want_feed, want_snap = set(), {}, {}
    for fetched, page_id in polls:
        cands = [r for r in by_page.get(page_id, []) if candidate(r, fetched)]
        winners = {}
        for r in sorted(cands, key=lambda r: r["row_pos"]):
            winners.setdefault((r["schedule_text"], r["key"]), r)
        new = [r for k, r in winners.items() if k not in sent]
        sent |= {k for k in winners}
        stamp = fetched.astimezone(NY).strftime("%Y-%m-%d %H:%M:%S")
        want_feed[page_id] = {"Timestamp": stamp, **best_per_event(new)}
        want_snap[page_id] = (stamp, best_per_event(cands))
    feed = {r.page_id: json.loads(r.message) for r in P.indicator_feed_job(spark, folder).collect()}
    assert feed.keys() == want_feed.keys()
    assert all(close(feed[k], want_feed[k]) for k in feed), [k for k in feed if not close(feed[k], want_feed[k])][:3]
    snaps = {r.page_id: (r.Timestamp, {k: v.asDict() for k, v in r.snapshot.items()})
             for r in P.snapshot_pivot_job(spark, folder).collect()}
    assert snaps.keys() == want_snap.keys()
    assert all(snaps[k][0] == want_snap[k][0] and close(snaps[k][1], want_snap[k][1]) for k in snaps)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_first_matches_a_sort(spark, data_dir, scale):
    folder = folder_for(data_dir, scale)
    rows, _ = load_rows(folder)
    want = {}
    for r in sorted(rows, key=lambda r: (r["fetched"], r["page_id"], r["row_pos"])):
        if r["schedule_text"] is not None and r["key"] is not None:
            want.setdefault((r["schedule_text"], r["key"]), (r["page_id"], r["row_pos"], r["actual"]))
    got = {(r.schedule_text, r.event_key): (r.page_id, r.row_pos, r.actual) for r in P.dedup_first_job(spark, folder).collect()}
    assert got == want


CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_keys_and_ledger_merge_match_a_split_at_the_cutoff(spark, data_dir, scale):
    folder = folder_for(data_dir, scale)
    rows, _ = load_rows(folder)
    released = [r for r in rows if r["actual"] is not None]
    ledger = {}
    for r in released:
        if r["fetched"] < CUTOFF:
            key = (r["schedule_text"], r["key"])
            ledger[key] = min(ledger.get(key, r["fetched"]), r["fetched"])
    fresh = [r for r in released if r["fetched"] >= CUTOFF
             and (None in (r["schedule_text"], r["key"]) or (r["schedule_text"], r["key"]) not in ledger)]
    got = Counter((r.page_id, r.row_pos) for r in P.new_keys_only_job(spark, folder).collect())
    assert got == Counter((r["page_id"], r["row_pos"]) for r in fresh)
    merged = dict(ledger)
    for r in fresh:
        key = (r["schedule_text"], r["key"])
        if key not in ledger:
            merged[key] = min(merged.get(key, r["fetched"]), r["fetched"])
    got_ledger = {(r.schedule_text, r.event_key): r.first_sent_ts.replace(tzinfo=dt.timezone.utc)
                  for r in P.ledger_merge_job(spark, folder).collect()}
    assert got_ledger == merged
