"""What re-saving a workbook changed, and which main rows its newest version no longer holds.

An order line of a tab is all its rows that carry the same order name and line
id (a missing value equals another missing one). Lines are compared by content
alone, so moving rows, reordering columns or saving without edits changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.operators.normalize import TAB_KEY, aligned_values, kept_rows, rows_of_tabs
from gridmill.spec import DEFAULT_SPEC, FeedSpec

LINE = ("order_name", "lineitem_id")
TAB = ("source_file_id", "sheet_kind")
# Digests are added modulo a power of two that leaves room for one more addition in 64 bits.
DIGEST_BITS = 62


def order_lines(rows: DataFrame, tabs: DataFrame, spec: FeedSpec = DEFAULT_SPEC, with_values: bool = False) -> DataFrame:
    """One row per kept row of the wanted tabs: file, version, kind, ``line`` and, if asked for, all its named values.

    ``line`` is a structure, which compares equal where both sides lack a value.
    """
    kept = kept_rows(rows, tabs, spec, with_all=with_values)
    line = F.struct(*[F.col(f"{name}_text").alias(name) for name in LINE])
    values = [aligned_values(F.col("all_fields"), F.col("cells")).alias("all_values")] if with_values else []
    return kept.select(F.col("file_id").alias("source_file_id"), "sheet_kind", F.col("modified_time").alias("drive_modified_time"),
                       line.alias("line"), *values)


def _cell_digest(name: Column, value: Column) -> Column:
    """A number for one named value; missing values count 0, like a missing column."""
    digest = F.xxhash64(name, value).bitwiseAND((1 << DIGEST_BITS) - 1)
    return F.when(value.isNotNull(), digest).otherwise(F.lit(0).cast("long"))


def _total(digest: Column) -> Column:
    """Sum of digests in a group, whatever their order and number."""
    return (F.sum(digest.cast("decimal(20,0)")) % F.lit(1 << DIGEST_BITS).cast("decimal(20,0)")).cast("long")


def tab_versions(rows: DataFrame) -> DataFrame:
    """Each version of each tab with the one before and the one after it."""
    in_time = Window.partitionBy("file_id", "tab_title").orderBy("modified_time")
    return rows.select(*TAB_KEY).distinct().select(
        *TAB_KEY, F.lag("modified_time").over(in_time).alias("previous_time"), F.lead("modified_time").over(in_time).alias("next_time"))


def version_changes(sheet_rows: DataFrame, kinds: DataFrame, write, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Order lines that were added, removed or edited between consecutive versions of a tab.

    ``kinds`` holds ``sheet_kind`` and ``tab_title``; ``write(df, name)`` stores
    a step and reads it back. For edited lines ``changed_columns`` names the columns
    whose values differ, taken over all rows of the line and in any order.

    Every line of a version first gets one digest. Only lines whose digests differ
    are then compared column by column, so re-saves without edits cost one pass.
    """
    titled = sheet_rows.join(kinds.select("tab_title"), "tab_title", "left_semi")
    versions = write(tab_versions(titled), "versions")
    # Only tabs with more than one version have anything to compare.
    tabs = versions.filter("previous_time is not null or next_time is not null").join(kinds.select("sheet_kind", "tab_title"), "tab_title")
    lineage = {c: F.lit(None).cast("string").alias(c) for c in ("source", "source_file_name", "source_yyyymm")}
    tabs = tabs.select(*TAB_KEY, "sheet_kind", *lineage.values())
    lines = write(order_lines(rows_of_tabs(sheet_rows, tabs), tabs, spec, with_values=True), "lines")

    mask = (1 << DIGEST_BITS) - 1
    row_digest = F.aggregate("all_values", F.lit(0).cast("long"), lambda total, v: (total + _cell_digest(v["name"], v["value"])).bitwiseAND(mask))
    digests = lines.groupBy(*TAB, "drive_modified_time", "line").agg(F.count(F.lit(1)).alias("rows"), _total(row_digest).alias("digest"))
    # A version is the later one of a comparison and the earlier one of the next.
    sides = versions.join(kinds.select("sheet_kind", "tab_title"), "tab_title").select(
        F.col("file_id").alias("source_file_id"), "sheet_kind", F.col("modified_time").alias("drive_modified_time"),
        F.explode(F.filter(F.array(
            F.struct(F.when(F.col("previous_time").isNotNull(), F.col("modified_time")).alias("later"), F.col("previous_time").alias("earlier"), F.lit(True).alias("new")),
            F.struct(F.col("next_time").alias("later"), F.col("modified_time").alias("earlier"), F.lit(False).alias("new")),
        ), lambda s: s["later"].isNotNull())).alias("side")).select(*TAB, "drive_modified_time", "side.*")
    comparison = (*TAB, "earlier", "later", "line")
    new, old = F.col("new"), ~F.col("new")
    compared = digests.join(sides, [*TAB, "drive_modified_time"]).groupBy(*comparison).agg(
        *[F.max(F.when(side, F.col(c))).alias(f"{c}_{name}") for c in ("rows", "digest") for name, side in (("new", new), ("old", old))])
    changed = write(compared.select(*comparison, "rows_new", "rows_old", F.when(F.col("rows_old").isNull(), "added")
                                    .when(F.col("rows_new").isNull(), "removed")
                                    .when((F.col("rows_new") != F.col("rows_old")) | (F.col("digest_new") != F.col("digest_old")), "edited")
                                    .alias("change")).filter("change is not null"), "changed")

    edited = changed.filter("change = 'edited'").select(*comparison, (F.col("rows_new") != F.col("rows_old")).alias("resized"))
    cells = lines.join(sides, [*TAB, "drive_modified_time"]).join(edited, list(comparison)).select(
        *comparison, "resized", "new", F.explode("all_values").alias("v"))
    digest = _cell_digest(F.col("v.name"), F.col("v.value"))
    columns = cells.groupBy(*comparison, "resized", F.col("v.name").alias("name")).agg(
        *[F.coalesce(_total(F.when(side, digest)), F.lit(0)).alias(name) for name, side in (("new", new), ("old", old))])
    names = columns.filter(F.col("resized") | (F.col("new") != F.col("old"))).groupBy(*comparison).agg(
        F.sort_array(F.collect_list("name")).alias("changed_columns"))
    return changed.join(names, list(comparison), "left").select(
        *TAB, F.col("earlier").alias("previous_time"), F.col("later").alias("drive_modified_time"), "line.*", "change", "changed_columns")


def vanished_rows(main: DataFrame, units: DataFrame, lines: DataFrame) -> DataFrame:
    """Main rows whose order line is gone from their workbook.

    ``units`` are the tabs (file and kind) that could be read at the workbook's
    newest version, those without rows included; ``lines`` their order lines.
    Rows without an order name or line id can't be judged and are left out.
    """
    judged = main.dropna(subset=list(LINE)).join(units.select(*TAB).distinct(), list(TAB), "left_semi")
    present = lines.select(*TAB, "line.*").dropna(subset=list(LINE)).distinct()
    return judged.join(present, [*TAB, *LINE], "left_anti").select(
        "source", "sheet_kind", "source_file_id", "source_yyyymm", "source_row_number", *LINE, "updated_at", "drive_modified_time")
