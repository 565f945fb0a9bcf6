"""Column expressions for economic-calendar releases scraped as raw text.

Each function maps raw row text to a typed value with native expressions
(regular expressions, ``try_make_timestamp``, ``try_cast``), so bad values
become null instead of failing the page or the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEDULE_ZONE = "America/New_York"

# The default allow lists of the indicator feed: one country, every importance
# level, and the thirteen tracked event names.
DEFAULT_COUNTRIES = ["United States"]
DEFAULT_IMPORTANCE = ["bull1", "bull2", "bull3"]
DEFAULT_EVENTS = [
    "Crude Oil Inventories",
    "ISM Non-Manufacturing PMI",
    "ISM Non-Manufacturing Employment",
    "Services PMI",
    "ADP Nonfarm Employment Change",
    "Core CPI",
    "Fed Interest Rate Decision",
    "Building Permits",
    "Core Retail Sales",
    "Retail Sales",
    "JOLTs Job Openings",
    "Nonfarm Payrolls",
    "Unemployment Rate",
]

# Characters stripped from both ends of a measure before it is read: the units
# shown on the page (per cent, millions, billions, thousands) and spaces.
MEASURE_STRIP = "%MBK "
NO_BREAK_SPACE = "\u00a0"
NAME_STRIP = " \r\n\t\u00a0"
_SCHEDULE_RE = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
_MARKER_RE = r"(?s)^(.*?).\([a-zA-Z]{3}\)"
_NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_schedule(text: Column | str, zone: str = SCHEDULE_ZONE) -> Column:
    """Instant of ``yyyy/MM/dd HH:mm:ss`` wall time in ``zone``; null if unparseable.

    The fields are taken from the text and rebuilt with the zone's real rules,
    so the result does not depend on the session time zone.
    """
    t = _c(text)
    parts = [F.regexp_extract(t, _SCHEDULE_RE, i) for i in range(1, 7)]
    ok = t.rlike(_SCHEDULE_RE)
    y, mo, d, h, mi, s = [p.cast("int") for p in parts]
    return F.when(ok, F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit(zone)))


def event_name(text: Column | str) -> Column:
    """Trimmed release name cut before its first three-letter ``(Abc)`` marker."""
    trimmed = F.btrim(_c(text), F.lit(NAME_STRIP))
    cut = F.btrim(F.regexp_extract(trimmed, _MARKER_RE, 1), F.lit(" "))
    return F.when(trimmed.rlike(_MARKER_RE), cut).otherwise(trimmed)


def event_key(name: Column | str) -> Column:
    """The event name with spaces replaced by underscores."""
    return F.replace(_c(name), F.lit(" "), F.lit("_"))


def measure(text: Column | str) -> Column:
    """A displayed measure as a double, without unit scaling; null if not a number."""
    stripped = F.regexp_replace(F.btrim(_c(text), F.lit(MEASURE_STRIP)), ",", "")
    return F.when(stripped.rlike(_NUMBER_RE), stripped.try_cast("double"))


def is_pending(actual_text: Column | str) -> Column:
    """True when the actual value is a lone no-break space: not released yet."""
    return F.coalesce(F.btrim(_c(actual_text), F.lit(MEASURE_STRIP)) == F.lit(NO_BREAK_SPACE), F.lit(False))


def importance_level(importance: Column | str) -> Column:
    """The integer after ``bull`` in an importance label, or null."""
    return F.regexp_extract(_c(importance), r"^bull([0-9]+)$", 1).try_cast("int")


def allowed(country: Column | str, importance: Column | str, name: Column | str,
            countries: Sequence[str] = DEFAULT_COUNTRIES,
            levels: Sequence[str] = DEFAULT_IMPORTANCE,
            events: Sequence[str] = DEFAULT_EVENTS) -> Column:
    """Exact, case-sensitive allow-list test; a null never passes."""
    cond = _c(country).isin(list(countries)) & _c(importance).isin(list(levels)) & _c(name).isin(list(events))
    return F.coalesce(cond, F.lit(False))


def wall_text(ts: Column | str, zone: str = SCHEDULE_ZONE) -> Column:
    """An instant as wall-clock text (``yyyy-MM-dd HH:mm:ss``) in ``zone``, whatever the session zone.

    The instant is counted from the epoch in UTC and never read as a local time of the
    session, which has hours that occur twice or not at all.
    """
    seconds = F.make_dt_interval(secs=F.unix_seconds(_c(ts)).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")
