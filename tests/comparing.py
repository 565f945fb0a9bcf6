"""Helpers to compare job results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

TABLES = [
    "calendars", "calendar_grades", "schools", "school_addresses", "school_children", "students", "student_other_names",
    "student_visas", "ssa_links", "ssa_grad_plans", "trips", "trip_topic", "crawl_pages",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _json_or_text(value: str):
    text = value.strip()
    if text[:1] in ("{", "["):
        try:
            return norm(json.loads(text))
        except ValueError:
            return value
    return value


def norm(value):
    """A hashable canonical form: JSON text parsed, numbers rounded, times as naive UTC text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return float(value)
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, str):
        parsed = _json_or_text(value)
        return parsed
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat(sep=" "))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, dict):
        return ("obj", tuple(sorted((str(k), norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
