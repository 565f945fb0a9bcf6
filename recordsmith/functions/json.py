"""Packing columns into JSON: reference objects, key objects, child rows, payloads,
and decoding JSON text back into columns.

All of it is native ``to_json`` / ``from_json`` / ``struct`` / ``create_map``
work. ``to_json`` omits null struct fields (``{}`` when all are null) but keeps
null map values; both behaviours are used deliberately below.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fields = Mapping[str, str] | Sequence[str]


def _pairs(fields: Fields) -> list[tuple[str, str]]:
    """(source column, JSON name) pairs from a mapping or a list of names."""
    if isinstance(fields, Mapping):
        return list(fields.items())
    return [(f, f) for f in fields]


def object_struct(fields: Fields) -> Column:
    """A struct of ``fields`` renamed as given."""
    return F.struct(*[F.col(src).alias(name) for src, name in _pairs(fields)])


def object_json(fields: Fields) -> Column:
    """JSON text of an object of ``fields``; null fields are omitted."""
    return F.to_json(object_struct(fields))


def with_reference(df: DataFrame, name: str, fields: Fields, drop: bool = True) -> DataFrame:
    """Add ``name`` as the JSON text of a reference object; drop the sources if asked."""
    out = df.withColumn(name, object_json(fields))
    if drop:
        out = out.drop(*[src for src, _ in _pairs(fields) if src != name])
    return out


def map_json(pairs: Mapping[str, Column | str]) -> Column:
    """JSON object from key/value pairs with values as text; null values are kept."""
    args: list[Column] = []
    for key, value in pairs.items():
        col = F.col(value) if isinstance(value, str) else value
        args += [F.lit(key), col.cast("string")]
    return F.to_json(F.create_map(*args))


def with_json_map(df: DataFrame, name: str, pairs: Mapping[str, Column | str]) -> DataFrame:
    """Add ``name`` as a JSON object of key/value pairs that keeps nulls."""
    return df.withColumn(name, map_json(pairs))


def key_json(keys: Sequence[str]) -> Column:
    """The key columns as one JSON object, in the given order; nulls omitted."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def with_key_json(df: DataFrame, keys: Sequence[str], name: str = "PrimaryKey") -> DataFrame:
    """Add ``name`` as the JSON object of the key columns."""
    return df.withColumn(name, key_json(keys))


def non_key_columns(df: DataFrame, keys: Iterable[str]) -> list[str]:
    """Columns of ``df`` outside ``keys``, in order."""
    skip = set(keys)
    return [c for c in df.columns if c not in skip]


def wrap_child_expr(cols: Sequence[str], shape: str = "array") -> Column:
    """A child row packed in one of three shapes.

    ``array``      -- array holding one string, the row's JSON text
    ``text``       -- the row's JSON text
    ``array_text`` -- JSON text of an array holding the row's object
    """
    row = F.struct(*[F.col(c) for c in cols])
    if shape == "array":
        return F.array(F.to_json(row))
    if shape == "text":
        return F.to_json(row)
    if shape == "array_text":
        return F.to_json(F.array(row))
    raise ValueError(f"unknown shape {shape!r}")


def wrap_child(df: DataFrame, keys: Sequence[str], name: str, shape: str = "array",
               fields: Sequence[str] | None = None) -> DataFrame:
    """Keys plus ``name``: the row's non-key columns (or ``fields``) packed as ``shape``."""
    cols = list(fields) if fields is not None else non_key_columns(df, keys)
    return df.select(*[F.col(k) for k in keys], wrap_child_expr(cols, shape).alias(name))


def payload_expr(df: DataFrame, exclude: Iterable[str]) -> Column:
    """JSON object of every column outside ``exclude``; table types kept, nulls omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in non_key_columns(df, exclude)]))


def to_payload(df: DataFrame, keys: Sequence[str], exclude: Iterable[str] = (), name: str = "payload") -> DataFrame:
    """Key columns plus one JSON payload of the remaining, non-excluded columns."""
    return df.select(*[F.col(k) for k in keys], payload_expr(df, [*keys, *exclude]).alias(name))


def text_schema(names: Sequence[str]) -> T.StructType:
    """A struct schema of text fields."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# A bare number and what stands before it since the last one; text inside strings is passed over whole.
_BARE_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\[\s\S])*+")*+)'
                r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,\]}])")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_or_null(text: Column, schema: T.StructType) -> Column:
    """Struct of text fields parsed from ``text``; null unless the whole text is one JSON object.

    Numbers are quoted first, so that they keep their digits as written. The object is read
    as the first of two array elements: anything after it would spoil or displace the second.
    """
    end = schema.names[0]
    quoted = F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')
    both = F.from_json(F.concat(F.lit("["), quoted, F.lit(',{"%s":"end of text"}]' % end)), T.ArrayType(schema), _STRICT)
    first = lambda parsed: F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[end] == "end of text"), F.get(parsed, F.lit(0)))
    return F.when(text.rlike(r"^\s*\{"), F.get(F.transform(F.array(both), first), F.lit(0)))


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Struct parsed from JSON text by ``schema``, whose fields are text.

    Fields take the text of strings and the token of numbers and booleans exactly as
    written; missing fields are null and unknown ones dropped. Text that is null, empty,
    cut off or not a JSON object gives a struct of nulls.
    """
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.coalesce(object_or_null(text, schema), nulls)


def json_to_columns(df: DataFrame, text_col: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten JSON text into one column per schema field, keeping ``keep`` columns."""
    return df.select(*[F.col(k) for k in keep], decode_json(F.col(text_col), schema).alias("_j")).select(
        *keep, "_j.*"
    )
