"""The load manifest: last outcome per (file, kind), change detection and outcome writes.

The manifest is keyed by (source_file_id, sheet_kind). Its history may hold
several writes per key; the newest ``updated_manifest_at`` is the current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.feed import MANIFEST_SCHEMA

MANIFEST_COLUMNS = (
    "source",
    "sheet_kind",
    "source_file_id",
    "source_file_name",
    "source_yyyymm",
    "drive_modified_time",
    "last_ingested_at",
    "row_count",
    "status",
    "error_message",
    "md5_checksum",
    "sha1_checksum",
    "sha256_checksum",
    "sheet_title",
    "sheet_id",
    "created_manifest_at",
    "updated_manifest_at",
)

UNIT_KEY = ("source_file_id", "sheet_kind")


def latest_manifest_record(history: DataFrame) -> DataFrame:
    """Newest record per (source_file_id, sheet_kind); exact repeats are one.

    A map-side-combined max over a struct led by ``updated_manifest_at``;
    rows tied on it are resolved by the remaining fields, deterministically.
    """
    rest = [c for c in MANIFEST_COLUMNS if c not in UNIT_KEY and c != "updated_manifest_at"]
    return (
        history.groupBy(*UNIT_KEY)
        .agg(F.max(F.struct("updated_manifest_at", *rest)).alias("m"))
        .select(*UNIT_KEY, "m.*")
        .select(*MANIFEST_COLUMNS)
    )


def manifest_lookup(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Current record of each candidate file for each kind (no candidates, no rows)."""
    candidates = targets.select("source_file_id")
    return latest_manifest_record(history.join(candidates, "source_file_id", "left_semi"))


def decision(file_time: Column, status: Column, stored_time: Column, has_record: Column) -> Column:
    """initial without a record; modified if not a success, timeless or older than the file; else skip."""
    return (
        F.when(~has_record, F.lit("initial"))
        .when(F.coalesce(status != F.lit("success"), F.lit(True)), F.lit("modified"))
        .when(stored_time.isNull(), F.lit("modified"))
        .when(file_time > stored_time, F.lit("modified"))
        .otherwise(F.lit("skip"))
    )


def change_detection(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``decision`` and the current manifest record (prefixed ``m_``) to each unit."""
    current = lookup.select(
        "source_file_id",
        "sheet_kind",
        F.lit(True).alias("m_exists"),
        F.col("drive_modified_time").alias("m_drive_modified_time"),
        F.col("status").alias("m_status"),
        F.col("last_ingested_at").alias("m_last_ingested_at"),
        F.col("row_count").alias("m_row_count"),
        F.col("error_message").alias("m_error_message"),
        F.col("created_manifest_at").alias("m_created_manifest_at"),
    )
    joined = units.join(current, list(UNIT_KEY), "left")
    return joined.withColumn(
        "decision",
        decision(
            F.col("drive_modified_time"),
            F.col("m_status"),
            F.col("m_drive_modified_time"),
            F.coalesce(F.col("m_exists"), F.lit(False)),
        ),
    )


def outcome_records(outcomes: DataFrame, run_ts: Column) -> DataFrame:
    """Manifest rows written by a run.

    ``outcomes`` has one row per recorded unit with the unit lineage, the
    current record (``m_`` columns, NULL when absent), ``status``
    (``success`` or ``error``), ``staged_rows`` and ``error_message``.
    Success sets the count and load time and clears the error; an error keeps
    the last good count and load time. ``created_manifest_at`` is kept when a
    record exists. Checksums, sheet title and id are left NULL.
    """
    success = F.col("status") == F.lit("success")
    return outcomes.select(
        "source",
        "sheet_kind",
        "source_file_id",
        "source_file_name",
        "source_yyyymm",
        "drive_modified_time",
        F.when(success, run_ts).otherwise(F.col("m_last_ingested_at")).alias("last_ingested_at"),
        F.when(success, F.col("staged_rows")).otherwise(F.col("m_row_count")).cast("bigint").alias("row_count"),
        "status",
        F.when(success, F.lit(None).cast("string")).otherwise(F.col("error_message")).alias("error_message"),
        F.lit(None).cast("string").alias("md5_checksum"),
        F.lit(None).cast("string").alias("sha1_checksum"),
        F.lit(None).cast("string").alias("sha256_checksum"),
        F.lit(None).cast("string").alias("sheet_title"),
        F.lit(None).cast("bigint").alias("sheet_id"),
        F.coalesce(F.col("m_created_manifest_at"), run_ts).alias("created_manifest_at"),
        run_ts.alias("updated_manifest_at"),
    )


def apply_manifest_writes(current: DataFrame, written: DataFrame) -> DataFrame:
    """The manifest after a run: written records replace current ones by key."""
    untouched = current.join(written.select(*UNIT_KEY), list(UNIT_KEY), "left_anti")
    return untouched.unionByName(written.select(*MANIFEST_COLUMNS))
