"""Table operators for scraped releases, built on the column expressions of
``functions.releases``: each takes a release table and returns one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.functions import releases as R


def parse_schedule(df: DataFrame, col: str = "schedule_text", out: str = "schedule_ts",
                   zone: str = R.SCHEDULE_ZONE) -> DataFrame:
    """Add ``out``: the instant of the ``yyyy/MM/dd HH:mm:ss`` wall time in ``zone``."""
    return df.withColumn(out, R.parse_schedule(col, zone))


def normalize_event(df: DataFrame, col: str = "event_text") -> DataFrame:
    """Add ``event_name`` (trimmed, cut before a three-letter marker) and ``event_key``."""
    name = R.event_name(col)
    return df.withColumn("event_name", name).withColumn("event_key", R.event_key("event_name"))


def parse_measures(df: DataFrame, cols: Sequence[str] = ("actual_text", "previous_text", "forecast_text")) -> DataFrame:
    """Add a double for each ``*_text`` measure column (``actual_text`` -> ``actual``), unscaled."""
    out = df
    for c in cols:
        out = out.withColumn(c.removesuffix("_text"), R.measure(c))
    return out


def with_differences(df: DataFrame) -> DataFrame:
    """Add previous minus actual and forecast minus actual (null when an operand is null)."""
    return df.withColumn("prev_actual_diff", F.col("previous") - F.col("actual")).withColumn(
        "forc_actual_diff", F.col("forecast") - F.col("actual"))


def filter_releases(df: DataFrame, countries: Sequence[str] = R.DEFAULT_COUNTRIES,
                    levels: Sequence[str] = R.DEFAULT_IMPORTANCE, events: Sequence[str] = R.DEFAULT_EVENTS) -> DataFrame:
    """Rows whose country, importance and event name are on the allow lists (exact; null never passes)."""
    return df.where(R.allowed("country", "importance", "event_name", countries, levels, events))


def released_as_of(df: DataFrame, as_of: str = "fetched_ts", schedule: str = "schedule_ts") -> DataFrame:
    """Rows scheduled at or before ``as_of``; rows without a schedule are dropped."""
    return df.where(F.col(schedule) <= F.col(as_of))


def drop_pending(df: DataFrame, actual_text: str = "actual_text") -> DataFrame:
    """Rows whose actual value is published; a lone no-break space means not yet."""
    return df.where(~R.is_pending(actual_text))
