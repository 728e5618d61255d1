"""Target workbooks: which catalog files a feed loads, and for which month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.sources.catalog import file_catalog_scan, newest_observations
from gridmill.spec import DEFAULT_SPEC, FeedSpec

TARGET_COLUMNS = (
    "source",
    "source_file_id",
    "source_file_name",
    "source_yyyymm",
    "drive_modified_time",
    "web_url",
    "md5_checksum",
    "sha256_checksum",
)


def feed_sources(feed_folders: DataFrame) -> DataFrame:
    """Configured feed folders (those with a source). A fixed-size table, so broadcast."""
    return F.broadcast(feed_folders.filter(F.col("source").isNotNull()).select("folder_id", "source"))


def _select(catalog: DataFrame, feed_folders: DataFrame, spec: FeedSpec) -> DataFrame:
    return (
        catalog.join(feed_sources(feed_folders), "folder_id")
        .filter(F.col("mime_type") == F.lit(spec.spreadsheet_mime))
        .filter(F.col("name").rlike(spec.name_pattern))
        .withColumn("source_yyyymm", F.regexp_extract("name", spec.name_pattern, 1))
    )


def select_target_files(drive_files: DataFrame, feed_folders: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Current files that are native spreadsheets named exactly like a monthly export, in a feed folder.

    The name must match the whole pattern (case-sensitive, no trailing newline
    or extension); the month is taken as written and not validated, so
    ``202613`` and full-width digits pass. Two files may share a name.
    """
    selected = _select(file_catalog_scan(drive_files), feed_folders, spec)
    return selected.select(
        "source",
        F.col("file_id").alias("source_file_id"),
        F.col("name").alias("source_file_name"),
        "source_yyyymm",
        F.col("modified_time").alias("drive_modified_time"),
        "web_url",
        "md5_checksum",
        "sha256_checksum",
    )


def source_month_filter(targets: DataFrame, source: str | None = None,
                        from_yyyymm: str | None = None, to_yyyymm: str | None = None) -> DataFrame:
    """Keep one source (exact) and an inclusive month range, compared as text by code point."""
    out = targets
    if source is not None:
        out = out.filter(F.col("source") == F.lit(source))
    if from_yyyymm is not None:
        out = out.filter(F.col("source_yyyymm") >= F.lit(from_yyyymm))
    if to_yyyymm is not None:
        out = out.filter(F.col("source_yyyymm") <= F.lit(to_yyyymm))
    return out


def latest_file_versions(drive_files: DataFrame, feed_folders: DataFrame, as_of=None,
                         spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Newest listed version of every target file among observations listed up to ``as_of``.

    A late listing of an older version never replaces a newer one. The count
    of observations seen (repeats included) is kept.
    """
    newest = newest_observations(drive_files, as_of).filter(~F.col("trashed"))
    return _select(newest, feed_folders, spec).select(
        F.col("file_id").alias("source_file_id"),
        "source",
        F.col("name").alias("source_file_name"),
        "source_yyyymm",
        F.col("modified_time").alias("drive_modified_time"),
        "observations",
    )


def target_versions(drive_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Every listed version of every target file, with the file's current lineage.

    One row per (source_file_id, drive_modified_time); lineage (source, name,
    month) is that of the file's current observation.
    """
    versions = drive_files.select(
        F.col("file_id").alias("source_file_id"), F.col("modified_time").alias("drive_modified_time")
    ).distinct()
    lineage = targets.select("source_file_id", "source", "source_file_name", "source_yyyymm")
    return versions.join(lineage, "source_file_id")
