"""Cleaning of raw text extracts: trimming, blank and ``NA`` handling, required fields.

Every function here is a projection or a filter built from native column
expressions, so Catalyst keeps it inside whole-stage codegen and pushes the
filters below joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " "


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(SPACE))


def blank_to_null_expr(c: Column | str) -> Column:
    """Trim spaces, then turn the empty result into null."""
    return F.nullif(trim_spaces(c), F.lit(""))


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order and the other columns."""
    return df.select([exprs[n].alias(n) if n in exprs else F.col(n) for n in df.columns])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _replace_sql(df: DataFrame, cols: Iterable[str], template: str) -> DataFrame:
    """Replace ``cols`` in place by ``template`` (SQL with ``{c}`` for the column), in one projection.

    Building the projection as SQL text keeps planning cost flat for wide tables.
    """
    wanted = set(cols)
    return df.selectExpr(*[
        f"{template.format(c=_quote(n))} AS {_quote(n)}" if n in wanted else _quote(n) for n in df.columns
    ])


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim the named columns of spaces and make empty results null."""
    return _replace_sql(df, cols, "nullif(btrim({c}, ' '), '')")


def trim_columns(df: DataFrame) -> DataFrame:
    """Trim U+0020 from both ends of every string column."""
    return _replace_sql(df, string_columns(df), "btrim({c}, ' ')")


def na_to_null(df: DataFrame, na_text: str = "NA") -> DataFrame:
    """Turn the exact text ``na_text`` into null in every string column."""
    literal = "'" + na_text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return _replace_sql(df, string_columns(df), "nullif({c}, " + literal.replace("{", "{{").replace("}", "}}") + ")")


def clean_text(df: DataFrame) -> DataFrame:
    """Exact ``NA`` and empty text become null, and text is trimmed of spaces.

    The order matters: ``NA`` is tested before trimming, so `` NA `` becomes
    ``NA`` and stays as a value.
    """
    return _replace_sql(df, string_columns(df), "nullif(btrim(nullif({c}, 'NA'), ' '), '')")


def require(df: DataFrame, non_null: Sequence[str] = (), non_blank: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``non_null`` columns are set and whose ``non_blank`` columns
    hold more than spaces."""
    cond = F.lit(True)
    for c in non_null:
        cond = cond & F.col(c).isNotNull()
    for c in non_blank:
        cond = cond & (F.length(trim_spaces(c)) > 0)
    return df.filter(cond)


def null_to_empty(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Replace null with empty text in the string columns outside ``exclude``."""
    skip = set(exclude)
    subset = [c for c in string_columns(df) if c not in skip]
    return df.fillna("", subset=subset) if subset else df


def project_except(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """All columns but ``names``, in order; names the table lacks are ignored."""
    return df.drop(*names)


def enforce_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``df`` with ``cols`` declared non-nullable; raises ``ValueError`` naming the columns that hold a null.

    One aggregate over the whole table checks the columns first, so no count, limit
    or selection of other columns gets past a null.
    """
    cols = list(cols)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    if found := [c for c in cols if nulls[c]]:
        raise ValueError(f"required columns hold nulls: {', '.join(found)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    filler = {c: F.lit("") if isinstance(types[c], T.StringType) else F.lit(0).cast(types[c]) for c in cols}
    return _replace(df, {c: F.coalesce(F.col(c), filler[c]) for c in cols})
