"""Canonical text of typed sheet cells.

A cell is ``struct<type, value, raw>``: ``type`` is one of ``string``,
``int``, ``float``, ``bool``, ``datetime``, ``date``, ``time``, ``error`` or
``none``; ``value`` is the cell as text and ``raw`` the text stored behind an
error cell, if the file keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmill.functions.text import blank_to_null, py_strip

ERROR_TEXT = "#VALUE!"


def recovered_type(cell: Column) -> Column:
    """Type after error recovery: an error cell with stored raw text becomes a string."""
    return F.when((cell["type"] == "error") & cell["raw"].isNotNull(), F.lit("string")).otherwise(cell["type"])


def recovered_value(cell: Column) -> Column:
    """Value after error recovery: the raw text behind a recovered error cell."""
    return F.when((cell["type"] == "error") & cell["raw"].isNotNull(), cell["raw"]).otherwise(cell["value"])


def float_text(value: Column) -> Column:
    """Python's rendering of a float cell: integer digits when integral, else as written.

    ``value`` is Python's shortest float text (``16729635193057.0``, ``0.1``,
    ``1e-05``, ``1e+16``). Below 1e16 an integral float is written with a
    trailing ``.0`` and no exponent; from 1e16 Python writes an exponent, and
    the digits are recovered exactly up to 8.5e37; beyond that the text stays as it is.
    """
    dot_zero = value.endswith(".0") & ~value.contains("e")
    stripped = F.substr(value, F.lit(1), F.length(value) - F.lit(2))
    as_double = value.try_cast("double")
    # Two whole numbers below 2^63 hold any integral double up to 8.5e37 exactly.
    size, half = F.abs(as_double), F.lit(2.0**63)
    high = F.floor(size / half)
    digits = (high.try_cast("bigint").cast("decimal(19,0)") * F.lit(str(2**63)).cast("decimal(19,0)")
              + (size - high * half).try_cast("bigint").cast("decimal(19,0)")).try_cast("decimal(38,0)").cast("string")
    big_digits = F.when(as_double < 0, F.concat(F.lit("-"), digits)).otherwise(digits)
    # Python writes an exponent from 1e16 on, and every double of that size is a whole number.
    big_integral = F.abs(as_double) < F.lit(2.0**126)
    return (
        F.when(dot_zero, F.when(stripped == F.lit("-0"), F.lit("0")).otherwise(stripped))
        .when(value.contains("e+") & big_integral, F.coalesce(big_digits, value))
        .otherwise(value)
    )


def _canonical_of(t: Column, v: Column, error: Column) -> Column:
    # Branches ordered by how common the types are.
    return (
        F.when(t == "string", blank_to_null(v))
        .when(t == "float", float_text(v))
        .when(t == "none", F.lit(None).cast("string"))
        .when(t == "datetime", F.concat(F.substr(v, F.lit(1), F.lit(10)), F.lit(" "), F.substr(v, F.lit(12), F.lit(8))))
        .when(t == "bool", F.lower(v))
        .when(t.isin("int", "date"), v)
        .when(t == "time", F.lit(None).cast("string"))
        .when(t == "error", blank_to_null(error))
        .otherwise(blank_to_null(v))
    )


def canonical_text(cell: Column) -> Column:
    """The ``canonical`` text of :func:`canonical_cell` alone, without building a structure."""
    # An error cell counts as text with or without raw text behind it, so only that branch looks for it.
    v = cell["value"]
    return _canonical_of(cell["type"], v, F.coalesce(cell["raw"], v))


def canonical_cell(cell: Column) -> Column:
    """``struct<canonical string, is_bool boolean, unsupported boolean>`` of a cell.

    none -> NULL; string/error -> stripped, empty -> NULL; int -> digits;
    float -> :func:`float_text`; bool -> ``true``/``false`` (a JSON boolean);
    datetime -> ``YYYY-MM-DD HH:MM:SS`` (fraction dropped); date -> as is;
    time -> NULL and unsupported (its row cannot be encoded).
    """
    return F.struct(
        canonical_text(cell).alias("canonical"),
        (cell["type"] == "bool").alias("is_bool"),
        (cell["type"] == "time").alias("unsupported"),
    )


def nonblank_cell(cell: Column) -> Column:
    """True when a cell's canonical text is not NULL, or it is a time cell.

    The same test as ``canonical IS NOT NULL OR unsupported`` on
    :func:`canonical_cell`, without rendering the value, so a row filter can
    use it cheaply.
    """
    t = recovered_type(cell)
    v = recovered_value(cell)
    return (
        F.when(t == "none", F.lit(False))
        .when(t == "time", F.lit(True))
        .when(t.isin("int", "float", "date", "bool", "datetime"), v.isNotNull())
        .otherwise(F.coalesce(py_strip(v) != F.lit(""), F.lit(False)))
    )
