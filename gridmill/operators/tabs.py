"""Tabs of target workbooks: the catalog of tabs and the required-tab check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.functions.text import py_strip

TAB_COLUMNS = ("file_id", "modified_time", "title", "sheet_id", "sheet_index", "grid_rows", "grid_columns")


def distinct_tabs(sheet_tabs: DataFrame) -> DataFrame:
    """One row per (file_id, modified_time, title); repeated rows are copies."""
    return (
        sheet_tabs.groupBy("file_id", "modified_time", "title")
        .agg(F.max(F.struct("sheet_id", "sheet_index", "grid_rows", "grid_columns")).alias("t"))
        .select("file_id", "modified_time", "title", "t.*")
    )


def tab_catalog_scan(targets: DataFrame, sheet_tabs: DataFrame) -> DataFrame:
    """Tabs of each target file's newest version, titles as stored (spaces kept)."""
    newest = targets.select(
        F.col("source_file_id").alias("file_id"), F.col("drive_modified_time").alias("modified_time")
    )
    return distinct_tabs(sheet_tabs.join(newest, ["file_id", "modified_time"], "left_semi")).select(*TAB_COLUMNS)


def units(targets: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every target file at its newest version times every kind (kinds is a 4-row broadcast)."""
    return targets.crossJoin(kinds)


def resolve_required_tabs(targets: DataFrame, kinds: DataFrame, sheet_tabs: DataFrame) -> DataFrame:
    """Per target file and kind: is the exact required title a tab of the newest version?

    Titles match byte for byte ('注文 ' is not '注文'); other tabs are ignored.
    Returns the unit columns of ``targets`` plus sheet_kind, tab_title,
    kind_rank, found and sheet_id.
    """
    tabs = distinct_tabs(sheet_tabs).select(
        F.col("file_id").alias("source_file_id"),
        F.col("modified_time").alias("drive_modified_time"),
        F.col("title").alias("tab_title"),
        "sheet_id",
    )
    return (
        units(targets, kinds)
        .join(tabs, ["source_file_id", "drive_modified_time", "tab_title"], "left")
        .withColumn("found", F.col("sheet_id").isNotNull())
    )


def missing_tab_report(resolved: DataFrame, sheet_tabs: DataFrame, read_errors: DataFrame) -> DataFrame:
    """Required tabs absent from target workbooks, with a near-miss title if one exists.

    A near miss equals the required title after stripping whitespace but not
    before (the smallest by code point when several). ``unreadable`` marks
    versions whose workbook could not be inspected at all.
    """
    missing = resolved.filter(~F.col("found"))
    titles = distinct_tabs(sheet_tabs).select(
        F.col("file_id").alias("source_file_id"),
        F.col("modified_time").alias("drive_modified_time"),
        F.col("title").alias("near_title"),
    )
    near = (
        missing.select("source_file_id", "drive_modified_time", "sheet_kind", "tab_title")
        .join(titles, ["source_file_id", "drive_modified_time"])
        .filter((py_strip(F.col("near_title")) == F.col("tab_title")) & (F.col("near_title") != F.col("tab_title")))
        .groupBy("source_file_id", "sheet_kind")
        .agg(F.min("near_title").alias("near_miss_title"))
    )
    inspect = (
        read_errors.filter(F.col("stage") == "inspect")
        .select(F.col("file_id").alias("source_file_id"), F.col("modified_time").alias("drive_modified_time"))
        .distinct()
        .withColumn("unreadable", F.lit(True))
    )
    return (
        missing.join(near, ["source_file_id", "sheet_kind"], "left")
        .join(inspect, ["source_file_id", "drive_modified_time"], "left")
        .select(
            "source",
            "source_yyyymm",
            "source_file_id",
            "sheet_kind",
            F.coalesce("unreadable", F.lit(False)).alias("unreadable"),
            "near_miss_title",
        )
    )
