"""Repairing JSON text of any shape with column expressions.

* ``unnest_json_text`` turns text that holds a JSON object or array, inside a JSON string,
  into real nesting;
* ``prune_json_text`` removes nulls, ``{}`` and ``[]`` from the deepest level up.

Neither needs a schema. Escaped backslashes and quotes are first replaced by control
characters, which valid JSON cannot hold. From then on every quote starts or ends a string, so
a split at the quotes tells strings from structure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stand-ins for an escaped quote and an escaped backslash, and the mark after a member's name.
QUOTE, BACKSLASH, NAME = "\x01", "\x02", "\x03"

#: Stand-ins for brackets and commas inside strings.
STRUCTURE, HIDDEN = "[]{},", "\x04\x05\x06\x07\x08"

SPACES = " \t\n\r"

#: Signs that a text may have JSON text in strings, or empty values; where they are missing there is nothing to do.
ENCODED, EMPTY = r'"(?: |\\[tnr])*(?:[\[{]|\\u)', r"null|\{[,\s]*\}|\[[,\s]*\]"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Half of a surrogate pair written as an escape, which stands for no character.
_HALF_PAIR = r"(?i)\\ud[89ab][0-9a-f]{2}(?!\\ud[c-f])|(?<!\\ud[89ab][0-9a-f]{2})\\ud[c-f]"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _elements(text: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; false for null."""
    both = _with(_elements(F.concat(text, F.lit(',"end"'))), lambda e: (F.size(e) == 2) & (F.get(e, F.lit(1)) == "end"))
    return F.coalesce(both, F.lit(False)) & ~(text.contains("\\u") & text.rlike(_HALF_PAIR))


def _masked(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\\\"), F.lit(BACKSLASH)), F.lit('\\"'), F.lit(QUOTE))


def _unmasked(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(QUOTE), F.lit('\\"')), F.lit(BACKSLASH), F.lit("\\\\"))


def _in_quotes(part: Column) -> Column:
    return F.concat(F.lit('"'), part, F.lit('"'))


def _until_stable(text: Column, most: Column, sign: str, step) -> Column:
    """``step`` applied while ``sign`` is found and something changes, ``most`` times at the most."""
    start = F.struct(text.alias("now"), F.lit(None).cast("string").alias("before"))
    is_done = lambda state: (state["now"] == state["before"]) | ~state["now"].rlike(sign)
    again = lambda state, _: F.when(is_done(state), state).otherwise(F.struct(step(state["now"]).alias("now"), state["now"].alias("before")))
    return F.aggregate(F.sequence(F.lit(1), most), start, again, lambda state: state["now"])


def _unnested_once(text: Column) -> Column:
    """One level of JSON text inside strings turned into nesting."""
    named = F.regexp_replace(_masked(text), rf'"([{SPACES}]*:)', NAME + '"$1')

    def parsed(part: Column) -> Column:
        decoded = F.get(_elements(_in_quotes(_unmasked(part))), F.lit(0))
        body = F.when(part.contains("\\"), decoded).otherwise(F.translate(part, QUOTE + BACKSLASH, '"\\'))
        return _with(body, lambda value: F.when(value.rlike(rf"^[{SPACES}]*[\[{{]") & is_json(value), value))

    def rewritten(part: Column, at: Column) -> Column:
        can_be_json = part.rlike(r"^ *[\[{\\]") & ~part.endswith(NAME)
        return F.when(at % 2 == 0, part).when(can_be_json, F.coalesce(parsed(part), _in_quotes(part))).otherwise(_in_quotes(part))

    parts = F.transform(F.split(named, '"', -1), rewritten)
    return _unmasked(F.replace(F.array_join(parts, ""), F.lit(NAME), F.lit("")))


def unnest_json_text(text: Column) -> Column:
    """JSON text in which every string that holds a JSON object or array, at any depth, is replaced by that value.

    Strings that hold a number, a boolean or text that is not JSON stay strings, and names of
    members stay names. Text that is not JSON comes back as it is, null as null. Each level of
    text inside text at least doubles its escapes, so levels are no more than the logarithm of
    the length.
    """
    levels = F.ceil(F.log2(F.char_length(text) + 2.0)).cast("int") + 1
    return F.when(text.rlike(ENCODED) & is_json(text), _until_stable(text, levels, ENCODED, _unnested_once)).otherwise(text)


def prune_json_text(text: Column) -> Column:
    """JSON text without members and elements that are null, ``{}`` or ``[]``, also those that become so.

    Empty text, 0 and false stay, and so does the root, possibly as ``{}`` or ``[]``. Text that
    is not JSON comes back as it is, null as null.
    """
    plain = lambda part, at: F.when(at % 2 == 0, F.translate(part, SPACES, "")).otherwise(_in_quotes(F.translate(part, STRUCTURE, HIDDEN)))
    flat = F.array_join(F.transform(F.split(_masked(text), '"', -1), plain), "")
    listed = F.regexp_replace(flat, r"(?=[\]}])", ",")  # a comma after every member and element
    emptied = lambda now: F.regexp_replace(now, r'(?<=[\[{,])(?:"[^"]*+":)?(?:null|\{,?\}|\[,?\]),', "")
    levels = F.size(F.split(text, r"[\[{]", -1))
    pruned = F.regexp_replace(_with(listed, lambda now: _until_stable(now, levels, EMPTY, emptied)), r",(?=[\]}])", "")
    return F.when(text.rlike(EMPTY) & is_json(text), _unmasked(F.translate(pruned, HIDDEN, STRUCTURE))).otherwise(text)


def repair_json_text(text: Column) -> Column:
    """Embedded JSON text unnested, then empty values pruned."""
    return _with(unnest_json_text(text), prune_json_text)
