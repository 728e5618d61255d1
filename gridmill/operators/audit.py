"""Post-load audits and reports over the manifest and the main table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.operators.manifest import UNIT_KEY, decision
from gridmill.operators.targets import feed_sources


def manifest_status_summary(manifest: DataFrame) -> DataFrame:
    """Per source, kind and status: records, summed row counts (NULL as 0), latest load time."""
    return manifest.groupBy("source", "sheet_kind", "status").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum(F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("row_count"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def manifest_error_report(manifest: DataFrame) -> DataFrame:
    """Current records whose status is not exactly ``success``, ordered for a person to act on."""
    return (
        manifest.filter(F.coalesce(F.col("status") != F.lit("success"), F.lit(True)))
        .select("source", "sheet_kind", "source_yyyymm", "source_file_id", "source_file_name",
                "row_count", "status", "error_message", "last_ingested_at")
        .orderBy("source", "source_yyyymm", "sheet_kind", "source_file_name", "source_file_id")
    )


def main_rows_by_month(main: DataFrame) -> DataFrame:
    """Main rows per source, kind and file month (months compare as text)."""
    return main.groupBy("source", "sheet_kind", "source_yyyymm").agg(F.count(F.lit(1)).alias("row_count"))


def union_tagged_tables(manifest: DataFrame, feed_folders: DataFrame, kinds: DataFrame) -> DataFrame:
    """The per-source, per-kind manifest tables stacked, tagged with their source and kind.

    All of them live in one table partitioned by source and kind, so the
    union is one scan restricted to configured sources and known kinds.
    """
    sources = feed_sources(feed_folders).select("source").distinct()
    return (
        manifest.join(F.broadcast(sources), "source", "left_semi")
        .join(kinds.select("sheet_kind"), "sheet_kind", "left_semi")
        .select("source", "sheet_kind", "source_yyyymm", "source_file_id", "source_file_name",
                "row_count", "status", "error_message", "last_ingested_at")
    )


def route_by_source_kind(main: DataFrame, manifest: DataFrame, feed_folders: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every configured source x kind x role (main, manifest) with its table name and row count."""
    sources = feed_sources(feed_folders).select("source").distinct()
    grid = F.broadcast(
        sources.crossJoin(kinds.select("sheet_kind")).crossJoin(
            main.sparkSession.createDataFrame([("main",), ("manifest",)], "role string")
        )
    )
    counts = (
        main.groupBy("source", "sheet_kind").agg(F.count(F.lit(1)).alias("n")).withColumn("role", F.lit("main"))
        .unionByName(
            manifest.groupBy("source", "sheet_kind").agg(F.count(F.lit(1)).alias("n")).withColumn("role", F.lit("manifest"))
        )
    )
    name = F.concat(
        F.lit("monthly_"), F.col("sheet_kind"), F.lit("_"), F.col("source"),
        F.when(F.col("role") == "manifest", F.lit("_ingestion_manifest")).otherwise(F.lit("")),
    )
    return grid.join(counts, ["source", "sheet_kind", "role"], "left").select(
        "source", "sheet_kind", "role", name.alias("table_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def manifest_main_reconciliation(manifest: DataFrame, main: DataFrame) -> DataFrame:
    """Each successful record's row count beside the main rows carrying its file and kind."""
    counts = main.groupBy("source", "sheet_kind", "source_file_id").agg(F.count(F.lit(1)).alias("main_rows"))
    ok = manifest.filter(F.col("status") == "success")
    return ok.join(counts, ["source", "sheet_kind", "source_file_id"], "left").select(
        "source",
        "sheet_kind",
        "source_file_id",
        F.col("row_count").alias("manifest_rows"),
        F.coalesce(F.col("main_rows"), F.lit(0)).cast("bigint").alias("main_rows"),
        (F.coalesce(F.col("main_rows"), F.lit(0)) - F.col("row_count")).cast("bigint").alias("difference"),
    )


def error_retry_queue(manifest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Error records of files still targeted, with whether their tab exists now (else they stay in error)."""
    errors = manifest.filter(F.coalesce(F.col("status") != F.lit("success"), F.lit(True)))
    now = resolved.select(*UNIT_KEY, "found")
    return errors.join(now, list(UNIT_KEY)).select(
        "source", "sheet_kind", "source_file_id", "source_yyyymm", "error_message", "found"
    )


def late_month_edits(decided: DataFrame, current_yyyymm: str) -> DataFrame:
    """Past months whose workbooks changed after their last successful load."""
    rows = decided.filter(
        (F.col("decision") == "modified")
        & (F.col("m_status") == "success")
        & F.col("m_drive_modified_time").isNotNull()
        & (F.col("source_yyyymm") < F.lit(current_yyyymm))
    )
    lag = F.floor(
        (F.unix_micros("drive_modified_time") - F.unix_micros("m_drive_modified_time")) / F.lit(86_400_000_000)
    ).cast("bigint")
    return rows.select(
        "source", "source_yyyymm", "source_file_id", "sheet_kind",
        F.col("m_drive_modified_time").alias("loaded_time"), "drive_modified_time", lag.alias("lag_days"),
    )


def source_mixing_check(main: DataFrame, targets_all: DataFrame) -> DataFrame:
    """Main rows whose source differs from the source of the folder their file is in now.

    One row per (file, stored source, folder source) with the row count; an
    empty result means no workbook's rows belong to another shop's feed.
    """
    per_file = main.groupBy("source_file_id", "source").agg(F.count(F.lit(1)).alias("row_count"))
    folders = targets_all.select("source_file_id", F.col("source").alias("folder_source"))
    return (
        per_file.join(folders, "source_file_id")
        .filter(F.col("folder_source") != F.col("source"))
        .select("source_file_id", F.col("source").alias("row_source"), "folder_source", "row_count")
    )


def partition_report(written: DataFrame) -> DataFrame:
    """Row count per (source, sheet_kind, created_date) partition of a written main table."""
    return written.groupBy("source", "sheet_kind", "created_date").agg(F.count(F.lit(1)).alias("row_count"))


def month_coverage(resolved: DataFrame, manifest_history: DataFrame, feed_folders: DataFrame, kinds: DataFrame,
                   from_yyyymm: str, to_yyyymm: str) -> DataFrame:
    """Per source, calendar month and kind: how many workbooks there are and how far each is loaded.

    ``resolved`` has every target file and kind with ``found``. A workbook lacks
    the tab (missing), failed last time, waits for a load (pending) or is loaded;
    where several newest manifest records tie, the first of these that fits any
    counts. Months without a workbook are listed too; ``complete`` is false for them.
    """
    newest = Window.partitionBy(*UNIT_KEY).orderBy(F.col("updated_manifest_at").desc())
    current = manifest_history.withColumn("place", F.rank().over(newest)).filter("place = 1").select(
        *UNIT_KEY, F.lit(True).alias("known"), F.col("status").alias("stored_status"), F.col("drive_modified_time").alias("stored_time"))
    step = decision(F.col("drive_modified_time"), F.col("stored_status"), F.col("stored_time"), F.coalesce("known", F.lit(False)))
    states = ("missing", "failed", "pending", "loaded")
    state = (F.when(~F.col("found"), 0).when(F.col("known") & (F.coalesce("stored_status", F.lit("")) != "success"), 1)
             .when(step != "skip", 2).otherwise(3))
    files = (resolved.join(current, list(UNIT_KEY), "left")
             .groupBy("source", "source_yyyymm", *UNIT_KEY).agg(F.min(state).alias("state"))
             .groupBy("source", "source_yyyymm", "sheet_kind")
             .agg(F.count(F.lit(1)).alias("files"), *[F.count_if(F.col("state") == i).alias(name) for i, name in enumerate(states)]))
    first, last = (F.to_date(F.lit(month), "yyyyMM") for month in (from_yyyymm, to_yyyymm))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month")))
    # Sources, months and kinds are configuration: the grid doesn't grow with the data.
    grid = (feed_folders.filter("source is not null").select("source").distinct()
            .select("source", months.alias("month")).select("source", F.date_format("month", "yyyyMM").alias("source_yyyymm"))
            .crossJoin(kinds.select("sheet_kind")))
    counted = grid.join(files, ["source", "source_yyyymm", "sheet_kind"], "left").na.fill(0, ["files", *states])
    return counted.select("source", "source_yyyymm", "sheet_kind", "files", *states,
                          ((F.col("files") > 0) & (F.col("loaded") == F.col("files"))).alias("complete"))


PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def monthly_sales(main: DataFrame) -> DataFrame:
    """Per shop, order month and currency: the amount ordered, and how much of it was cancelled, expired or kept.

    An order line counts once, by its newest order row. Its amount is price
    times quantity, 0 where one of them is missing or no plain number
    (``unpriced_lines``). Cancelled and expired rows without an order row count nowhere.
    """
    line = ("source", "order_name", "lineitem_id")
    order = F.struct("source_yyyymm", "source_file_id", "source_row_number", "raw_payload", "created_at")
    lines = main.dropna(subset=list(line)).groupBy(*line).agg(
        F.max(F.when(F.col("sheet_kind") == "order", order)).alias("o"),
        *[F.coalesce(F.bool_or(F.col("sheet_kind") == kind), F.lit(False)).alias(name) for name, kind in (("cancelled", "cancel"), ("expired", "expired"))])

    def number(name: str) -> Column:
        text = F.get_json_object("o.raw_payload", f"$.{name}")
        return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))

    priced = lines.filter("o is not null").select(
        "source", F.date_format("o.created_at", "yyyyMM").alias("order_month"), F.get_json_object("o.raw_payload", "$.currency").alias("currency"),
        (number("lineitem_price") * number("lineitem_quantity")).alias("amount"), "cancelled", "expired")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0.0))
    return priced.groupBy("source", "order_month", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("amount").isNull()).alias("unpriced_lines"),
        total(F.lit(True)).alias("ordered_amount"), total(F.col("cancelled")).alias("cancelled_amount"),
        total(F.col("expired")).alias("expired_amount"), total(~F.col("cancelled") & ~F.col("expired")).alias("kept_amount"))
