"""Message decoding on the stored topic, checked against Python's json module
(number hooks keep each token's text exactly as written)."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from recordsmith.plans import trips as TR


def expected_fields(value: bytes | None):
    nulls = tuple([None] * len(TR.MESSAGE_FIELDS))
    if value is None:
        return nulls
    try:
        doc = json.loads(value.decode("utf-8"), parse_int=str, parse_float=str, parse_constant=str)
    except (ValueError, UnicodeDecodeError):
        return nulls
    if not isinstance(doc, dict):
        return nulls
    out = []
    for name in TR.MESSAGE_FIELDS:
        v = doc.get(name)
        if v is None or isinstance(v, str):
            out.append(v)
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        else:
            out.append(json.dumps(v, separators=(",", ":")))
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_matches_python_json(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    table = pq.read_table(os.path.join(folder, "trip_topic.parquet"), columns=["value", "topic"]).to_pylist()
    want = Counter(expected_fields(r["value"]) for r in table if r["topic"] == TR.TRIP_TOPIC)
    got = Counter(tuple(r) for r in TR.json_to_columns_job(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python_json(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    rows = pq.read_table(os.path.join(folder, "trip_topic.parquet")).to_pylist()
    want = {}
    for r in rows:
        value = r["value"]
        if value is None or value == b"":
            want[(r["partition"], r["offset"])] = "null_value"
            continue
        try:
            doc = json.loads(value.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            doc = None
        if not isinstance(doc, dict):
            want[(r["partition"], r["offset"])] = "bad_json"
        elif doc.get("id") is None:
            want[(r["partition"], r["offset"])] = "missing_id"
    got = {(r.partition, r.offset): r.reason for r in TR.trip_topic_quarantine_job(spark, folder).collect()}
    assert got == want
