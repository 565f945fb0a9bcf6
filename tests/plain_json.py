"""The rules for repairing JSON as plain recursion over parsed values, to compare with."""

import json


def _kept(value):
    """What is left of a parsed value, None if nothing is."""
    match value:
        case dict():
            left = zip(value, map(_kept, value.values()))
            return {name: part for name, part in left if part is not None} or None
        case list():
            return [part for part in map(_kept, value) if part is not None] or None
    return value


def prune_tree(value):
    """Python form of the pruning rule for parsed JSON; a root that loses everything stays as an empty container."""
    left = _kept(value)
    return type(value)() if left is None and isinstance(value, (dict, list)) else left


def _strict_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def unnest_tree(value):
    """Replace strings holding a JSON object or array by the parsed value, repeatedly.

    Strings that parse to a number, boolean, null or string stay strings, and so
    does text that does not parse.
    """
    if isinstance(value, dict):
        return {k: unnest_tree(v) for k, v in value.items()}
    if isinstance(value, list):
        return [unnest_tree(v) for v in value]
    if isinstance(value, str):
        s = value.strip(" \t\n\r")
        if s[:1] in ("{", "["):
            try:
                parsed = json.loads(s, parse_constant=_strict_constant)
                if "\\u" in s:
                    _dump(parsed).encode()  # half of a surrogate pair is no text
            except (ValueError, RecursionError):
                return value
            if isinstance(parsed, (dict, list)):
                return unnest_tree(parsed)
    return value


def _dump(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
