"""Text expressions: Python-compatible stripping and header names."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmill.spec import PY_WHITESPACE


def py_strip(col: Column) -> Column:
    """Strip the whitespace Python's ``str.strip()`` removes (``trim`` keeps tabs and U+3000)."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Stripped text, or NULL when nothing is left."""
    return F.nullif(py_strip(col), F.lit(""))


def known_header_map(known: Mapping[str, str]) -> Column:
    pairs = []
    for key, value in known.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def snake_case(header: Column, known: Mapping[str, str]) -> Column:
    """Column name of a header cell.

    NULL counts as empty; whitespace is stripped; a known export name maps
    through ``known``; otherwise the text is lower-cased, every run of
    characters outside ``a-z0-9`` becomes ``_`` and ``_`` is trimmed from both
    ends. Nothing left gives ``unnamed``.
    """
    stripped = py_strip(F.coalesce(header, F.lit("")))
    generic = F.btrim(F.regexp_replace(F.lower(stripped), r"[^a-z0-9]+", "_"), F.lit("_"))
    return F.coalesce(
        F.try_element_at(known_header_map(known), stripped),
        F.nullif(generic, F.lit("")),
        F.lit("unnamed"),
    )
