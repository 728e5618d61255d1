"""Business keys of staged rows and the per-unit key gate.

Each kind's key is a list of column names from ``tab_kinds.key_columns``.
Validation works on the key as payload text; matching in the merge works on
typed values (times parsed, row number as a number). A unit is one tab of one
file, keyed by (source_file_id, sheet_kind).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.feed import KindSpec
from gridmill.operators.manifest import UNIT_KEY
from gridmill.spec import DEFAULT_SPEC, FeedSpec

ROW_NUMBER = "source_row_number"


def _text_part(name: str, spec: FeedSpec) -> Column:
    if name == ROW_NUMBER:
        return F.col(ROW_NUMBER).cast("string")
    if name in spec.time_fields:
        return F.col(f"{name}_text")
    return F.col(name)


def _typed_part(name: str) -> Column:
    # Text fields are their own typed value; times are the parsed columns.
    return F.col(name)


def _by_kind(kinds: tuple[KindSpec, ...], value_of) -> Column:
    expr = None
    for k in kinds:
        branch = value_of(k)
        expr = F.when(F.col("sheet_kind") == F.lit(k.sheet_kind), branch) if expr is None else expr.when(
            F.col("sheet_kind") == F.lit(k.sheet_kind), branch
        )
    return expr


def key_slots(kinds: tuple[KindSpec, ...]) -> tuple[str, ...]:
    """Every column that is part of some kind's key, in first-seen order."""
    seen: list[str] = []
    for k in kinds:
        for c in k.key_columns:
            if c not in seen:
                seen.append(c)
    return tuple(seen)


def key_text(kinds: tuple[KindSpec, ...], spec: FeedSpec = DEFAULT_SPEC) -> Column:
    """The key as payload text, parts in key order (NULL parts kept)."""
    return _by_kind(kinds, lambda k: F.array(*[_text_part(c, spec) for c in k.key_columns]))


def typed_slot(kinds: tuple[KindSpec, ...], slot: str) -> Column:
    """Typed value of one key slot: NULL for kinds whose key lacks it."""
    return _by_kind(kinds, lambda k: _typed_part(slot) if slot in k.key_columns else F.lit(None))


def null_typed_part(kinds: tuple[KindSpec, ...]) -> Column:
    """True when a part of the row's own typed key is NULL (such a row never matches)."""
    return _by_kind(
        kinds, lambda k: F.greatest(*[F.col(c).isNull() for c in k.key_columns], F.lit(False))
    )


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def match_slots(kinds: tuple[KindSpec, ...], spec: FeedSpec = DEFAULT_SPEC) -> list[Column]:
    """``k_<slot>`` join columns: typed value for kinds using the slot, a constant otherwise.

    Unused slots compare equal through the constant, while a NULL in a used
    slot matches nothing under plain equality.
    """
    out = []
    for slot in key_slots(kinds):
        used = [k.sheet_kind for k in kinds if slot in k.key_columns]
        if slot == ROW_NUMBER:
            placeholder = F.lit(0).cast("bigint")
        elif slot in spec.time_fields:
            placeholder = F.lit(_EPOCH)
        else:
            placeholder = F.lit("")
        out.append(F.when(F.col("sheet_kind").isin(used), F.col(slot)).otherwise(placeholder).alias(f"k_{slot}"))
    return out


def business_key(staged: DataFrame, kinds: tuple[KindSpec, ...], spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Key text, typed update time (when in the key) and row number (when in the key) per staged row."""
    return staged.select(
        "source_file_id",
        "drive_modified_time",
        "sheet_kind",
        ROW_NUMBER,
        key_text(kinds, spec).alias("key_text"),
        typed_slot(kinds, "updated_at").cast("timestamp").alias("key_updated_at"),
        typed_slot(kinds, ROW_NUMBER).cast("bigint").alias("key_row_number"),
    )


def key_groups(staged: DataFrame, kinds: tuple[KindSpec, ...], spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Row count per (unit, key text): one map-side-combined aggregate feeds both checks."""
    return (
        staged.select(*UNIT_KEY, key_text(kinds, spec).alias("key_text"))
        .groupBy(*UNIT_KEY, "key_text")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _has_null_part(key: Column) -> Column:
    return F.exists(key, lambda p: p.isNull() | (p == F.lit("")))


def null_key_check(groups: DataFrame) -> DataFrame:
    """Groups whose key has a NULL or empty part (NULL parts group together)."""
    return groups.filter(_has_null_part(F.col("key_text"))).select(*UNIT_KEY, "key_text", "row_count")


def duplicate_key_check(groups: DataFrame) -> DataFrame:
    """Key texts seen more than once within a unit."""
    return groups.filter(F.col("row_count") > 1).select(*UNIT_KEY, "key_text", "row_count")


def key_issue_report(groups: DataFrame) -> DataFrame:
    """Null-key and duplicate-key findings stacked; a repeated NULL key appears under both."""
    nulls = null_key_check(groups).withColumn("issue_type", F.lit("null_key"))
    dups = duplicate_key_check(groups).withColumn("issue_type", F.lit("duplicate_key"))
    return nulls.unionByName(dups).select(*UNIT_KEY, "issue_type", "key_text", "row_count")


def order_issue_report(report: DataFrame) -> DataFrame:
    return report.orderBy("issue_type", F.col("row_count").desc(), "key_text", *UNIT_KEY)


def key_gate(groups: DataFrame) -> DataFrame:
    """Per unit with staged rows: issue rows (report rows, not data rows), pass flag and message."""
    per_unit = groups.groupBy(*UNIT_KEY).agg(
        (
            F.sum(_has_null_part(F.col("key_text")).cast("bigint"))
            + F.sum((F.col("row_count") > 1).cast("bigint"))
        ).alias("issue_rows")
    )
    return per_unit.select(
        *UNIT_KEY,
        "issue_rows",
        (F.col("issue_rows") == 0).alias("passed"),
        F.when(
            F.col("issue_rows") > 0,
            F.concat(F.lit("primary key validation failed: "), F.col("issue_rows").cast("string"), F.lit(" issue rows")),
        ).alias("error_message"),
    )


def rejected_unit_report(gate: DataFrame, groups: DataFrame, units: DataFrame) -> DataFrame:
    """Rejected units with counts of each issue type and their worst duplicate key."""
    rejected = gate.filter(~F.col("passed")).select(*UNIT_KEY)
    stats = (
        groups.join(rejected, list(UNIT_KEY), "left_semi")
        .groupBy(*UNIT_KEY)
        .agg(
            F.sum(_has_null_part(F.col("key_text")).cast("bigint")).alias("null_key_groups"),
            F.sum((F.col("row_count") > 1).cast("bigint")).alias("duplicate_key_groups"),
            # Largest count first, then the smallest key: negate the count in a min.
            F.min(F.when(F.col("row_count") > 1, F.struct((-F.col("row_count")).alias("neg"), F.col("key_text").alias("k")))).alias("worst"),
        )
    )
    return (
        stats.join(units.select(*UNIT_KEY, "source_yyyymm"), list(UNIT_KEY))
        .select(*UNIT_KEY, "source_yyyymm", "null_key_groups", "duplicate_key_groups", F.col("worst.k").alias("worst_key"))
    )


def unparseable_key_rows(staged: DataFrame, kinds: tuple[KindSpec, ...]) -> DataFrame:
    """Per unit: rows whose key update time has text but does not parse (they insert on every reload)."""
    timed = [k.sheet_kind for k in kinds if "updated_at" in k.key_columns]
    bad = (
        F.col("sheet_kind").isin(timed)
        & F.col("updated_at_text").isNotNull()
        & (F.col("updated_at_text") != F.lit(""))
        & F.col("updated_at").isNull()
    )
    return staged.filter(bad).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("row_count"))
