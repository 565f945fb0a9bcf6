"""Secrets in texts: known formats, and strings too random to be words.

Known formats are patterns. The rest are candidate strings, runs of one class of
characters (hex digits, base64), over which a window slides. The window's Shannon entropy
is kept up to date from the counts of its characters: one leaves, one enters. A string
whose most random window passes the class's limit is a secret, unless the allow-list
knows its kind: words, paths, numbers, sample values.

All of it is column expressions on one row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm.rows import text_or_empty
from recordsmith.session import load

#: Characters in a window.
WINDOW = 20

#: Entropy sums are whole numbers of 2**-20 bits, so that adding and taking away leaves no error.
UNIT = 1 << 20


@dataclass(frozen=True)
class Format:
    """Secrets of a known format: matches of ``pattern`` whose ``group`` has at least ``at_least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made of ``alphabet``; ``bits`` a character in some window make one a secret."""

    kind: str
    alphabet: str
    bits: float


FORMATS = (
    Format("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, at_least=6),
    Format("access", r"AKIA[A-Z0-9]{16,}"),
    Format("hex", r"[0-9a-f]{24,}"),
)

CLASSES = (
    CharacterClass("random_hex", "0123456789abcdefABCDEF", bits=3.2),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", bits=3.8),
)

#: Candidates in which one of these is found are no secrets: words and paths, numbers, UUIDs, sample values.
ALLOWED = (
    r"^[A-Za-z+/_=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|changeme|placeholder|x{6}",
)

_SPANS = "array<struct<start:bigint,place:int,end:bigint,kind:string,found:string>>"


def _none() -> Column:
    return F.array().cast(_SPANS)


def matches(text: Column, kind: str, place: int, pattern: str, group: int = 0, at_least: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their positions in code points.

    Positions are running sums over the texts between the matches and the matches themselves.
    """
    of_group = lambda number: F.regexp_extract_all(text, F.lit(pattern), F.lit(number))
    hits = F.zip_with(of_group(0), of_group(group), lambda hit, value: F.struct(hit.alias("hit"), F.char_length(value).alias("size")))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), hit["hit"].alias("hit"), hit["size"].alias("size")))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), part["hit"].alias("found"))
        spans = F.when(part["size"] >= at_least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), _none().alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(_none())


def _share(count: int) -> int:
    """What a character that stands ``count`` times in a window takes off its entropy, times the window's length."""
    return round(count * math.log2(count) * UNIT) if count else 0


def _counted(counts: Column, code: Column, by: int) -> Column:
    """``counts`` with that of ``code`` changed."""
    return F.concat(F.slice(counts, F.lit(1), code), F.array(F.get(counts, code) + by), F.slice(counts, code + 2, F.size(counts)))


def is_random(candidate: Column, alphabet: str, bits: float, window: int = WINDOW) -> Column:
    """Whether some window of ``candidate``, a text over ``alphabet``, has an entropy of ``bits`` or more a character."""
    steps = F.array(*[F.lit(_share(n + 1) - _share(n)).cast("long") for n in range(window)])
    codes = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    earlier = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.size(codes))
    moves = F.zip_with(codes, earlier, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    most = round(window * (math.log2(window) - bits) * UNIT)

    def slide(state: Column, move: Column) -> Column:
        new, old, counts = move["new"], move["old"], state["counts"]
        left = F.when(old >= 0, F.get(steps, F.get(counts, old) - 1)).otherwise(0)
        entered = F.get(steps, F.get(counts, new) - (new == old).cast("int"))
        total = state["sum"] - left + entered
        seen = F.least(state["seen"] + 1, F.lit(window))
        return F.struct(_counted(F.when(old >= 0, _counted(counts, old, -1)).otherwise(counts), new, 1).alias("counts"),
                        total.alias("sum"), seen.alias("seen"), (state["random"] | ((seen == window) & (total <= most))).alias("random"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0).cast("long").alias("sum"),
                     F.lit(0).alias("seen"), F.lit(False).alias("random"))
    return F.aggregate(moves, start, slide, lambda state: state["random"])


def random_strings(text: Column, of: CharacterClass, place: int, allowed: Sequence[str], window: int) -> Column:
    """Candidates of one class that are random and not on the allow-list."""

    def is_secret(span: Column) -> Column:
        known = reduce(or_, (span["found"].rlike(pattern) for pattern in allowed), F.lit(False))
        return F.when(known, False).otherwise(is_random(span["found"], of.alphabet, of.bits, window))

    return F.filter(matches(text, of.kind, place, f"[{of.alphabet}]{{{window},}}"), is_secret)


def find_secrets(df: DataFrame, text_col: str = "text", out_col: str = "secrets", formats: Sequence[Format] = FORMATS,
                 classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """``df`` with the secrets of each text in ``out_col``: an array of ``kind``, ``start``, ``end``, ``found``.

    Positions count code points, ends are exclusive. Spans stand in order of their start, at one
    start in the order of ``formats``, then ``classes``. Matches of a format are all reported,
    also where they overlap those of another; a random string is left out if it lies inside a
    span of an earlier kind. The allow-list holds for random strings only. Null and empty texts
    have an empty array. Every row stays, repeated ones too; a column named as ``out_col`` is
    replaced.
    """
    text = text_or_empty(text_col)
    spans = [matches(text, f.kind, place, f.pattern, f.group, f.at_least) for place, f in enumerate(formats)]
    spans += [random_strings(text, c, place, allowed, window) for place, c in enumerate(classes, len(formats))]
    every = F.col(f"`{out_col}`")

    def is_news(span: Column) -> Column:
        around = F.exists(every, lambda s: (s["place"] < span["place"]) & (s["start"] <= span["start"]) & (s["end"] >= span["end"]))
        return (span["place"] < len(formats)) | ~around

    shown = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"))
    return (df.withColumn(out_col, F.array_sort(F.concat(_none(), *spans)))
            .withColumn(out_col, F.transform(F.filter(every, is_news), shown)))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known format, a digest of those spans, and all spans."""
    found = find_secrets(load(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"].isin(*[f.kind for f in FORMATS]))
    return found.select("doc_id", *[count(f.kind) for f in FORMATS], F.sha2(written(known), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
