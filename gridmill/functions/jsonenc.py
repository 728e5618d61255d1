"""Compact, key-sorted JSON text with Python's ``json.dumps`` byte layout.

Row hashes are SHA-256 over this text, so it must match byte for byte what
``json.dumps(obj, ensure_ascii=False, sort_keys=True, separators=(",", ":"))``
writes: non-ASCII unescaped, NULL as ``null``, booleans unquoted and control
characters escaped with lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters whose \\uXXXX escape contains a hex letter: Spark's JSON
# writer spells them in upper case, Python in lower case.
_HEX_LETTER_CONTROLS = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F")

# Characters that can't stand in a JSON string as they are.
NEEDS_ESCAPING = r'[\x00-\x1F"\\]'


def json_string(col: Column) -> Column:
    """JSON string literal of a text column (``null`` for NULL)."""
    as_array = F.to_json(F.array(col))
    body = F.substr(as_array, F.lit(2), F.length(as_array) - F.lit(2))
    fixed = body
    for code in _HEX_LETTER_CONTROLS:
        # An escape preceded by an even run of backslashes is a real escape.
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\u" + code, r"$1\\u" + code.lower())
    escaped = F.when(col.rlike(r"[\x0B\x0E-\x1F]"), fixed).otherwise(body)
    # Most text needs no escaping at all: quote it directly.
    return F.when(col.isNull(), F.lit("null")).when(
        ~col.rlike(NEEDS_ESCAPING), F.concat(F.lit('"'), col, F.lit('"'))
    ).otherwise(escaped)


def json_plain(col: Column) -> Column:
    """:func:`json_string` of text that never needs escaping, such as numbers, times and hashes."""
    return F.coalesce(F.concat(F.lit('"'), col, F.lit('"')), F.lit("null"))


def json_key(name: Column) -> Column:
    """``"name":``, the start of an entry."""
    return F.concat(F.lit('"'), name, F.lit('":'))


def json_entry(name: Column, json: Column) -> Column:
    """``"name":json``, one entry of an object.

    Names are plain column names (``[a-z0-9_]``), so they need no escaping, and
    entries sort as their names do: the closing quote comes before all of these characters.
    """
    return F.concat(json_key(name), json)


def json_object(entries: Column) -> Column:
    """Join an array of entries (already sorted by name) into an object."""
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
