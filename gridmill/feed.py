"""The input tables of a feed and the run parameters shared by the jobs.

A feed folder holds one Parquet table per name in ``TABLES``: the folder
listings (``drive_files``), the tabs of each workbook version (``sheet_tabs``),
the decoded cells (``sheet_rows``), read failures (``read_errors``), the state
left by earlier loads (``manifest_history``, ``main_rows``) and two small
configuration tables (``feed_folders``, ``tab_kinds``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridmill.runtime import pin_utc, tune_session
from gridmill.spec import DEFAULT_SPEC, FeedSpec

TABLES = (
    "feed_folders",
    "tab_kinds",
    "drive_files",
    "sheet_tabs",
    "sheet_rows",
    "read_errors",
    "manifest_history",
    "main_rows",
)

MAIN_SCHEMA = (
    "raw_payload string, source string, sheet_kind string, source_file_id string, source_file_name string, "
    "source_yyyymm string, source_row_number bigint, drive_modified_time timestamp, row_hash string, "
    "ingested_at timestamp, updated_ingestion_at timestamp, order_name string, lineitem_id string, "
    "lineitem_sku string, created_at timestamp, updated_at timestamp, cancelled_at timestamp, shipping_lines_ids string"
)
MANIFEST_SCHEMA = (
    "source string, sheet_kind string, source_file_id string, source_file_name string, "
    "source_yyyymm string, drive_modified_time timestamp, last_ingested_at timestamp, "
    "row_count bigint, status string, error_message string, md5_checksum string, "
    "sha1_checksum string, sha256_checksum string, sheet_title string, sheet_id bigint, "
    "created_manifest_at timestamp, updated_manifest_at timestamp"
)
STATE_SCHEMAS = {"main_rows": MAIN_SCHEMA, "manifest_history": MANIFEST_SCHEMA}


@dataclass(frozen=True)
class KindSpec:
    sheet_kind: str
    tab_title: str
    key_columns: tuple[str, ...]


@dataclass
class Feed:
    """Lazily read input tables of one feed folder."""

    spark: SparkSession
    folder: str
    spec: FeedSpec = field(default_factory=lambda: DEFAULT_SPEC)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def state(self, name: str) -> DataFrame:
        """A table that earlier loads left, or an empty one before the first load."""
        try:
            return self.table(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], STATE_SCHEMAS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in STATE_SCHEMAS:
            return self.state(name)
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def kinds(self) -> tuple[KindSpec, ...]:
        """The tab kinds with their titles and business keys.

        ``tab_kinds`` is a fixed configuration table (one row per kind), so it
        is read once on the driver to build key expressions.
        """
        rows = self.table("tab_kinds").select("sheet_kind", "tab_title", "key_columns").collect()
        order = {k: i for i, k in enumerate(self.spec.kind_order)}
        kinds = [KindSpec(r.sheet_kind, r.tab_title, tuple(r.key_columns)) for r in rows]
        return tuple(sorted(kinds, key=lambda k: (order.get(k.sheet_kind, len(order)), k.sheet_kind)))

    def kinds_df(self) -> DataFrame:
        """``tab_kinds`` as a broadcastable frame of (sheet_kind, tab_title, kind_rank)."""
        order = {k: i for i, k in enumerate(self.spec.kind_order)}
        rows = [(k.sheet_kind, k.tab_title, order.get(k.sheet_kind, len(order))) for k in self.kinds]
        return F.broadcast(
            self.spark.createDataFrame(rows, "sheet_kind string, tab_title string, kind_rank int")
        )


def open_feed(spark: SparkSession, folder: str, spec: FeedSpec = DEFAULT_SPEC) -> Feed:
    """Open a feed folder, pinning the session to UTC and adaptive execution."""
    pin_utc(spark)
    tune_session(spark)
    return Feed(spark, folder, spec)


@dataclass(frozen=True)
class RunOptions:
    """Parameters of one load run.

    ``run_ts`` is the load time stamped on rows and manifest records; ``mode``
    is ``delta`` or ``full``; ``source`` and the month bounds restrict the
    target files before any workbook is read (months compare as text).
    """

    run_ts: object
    mode: str = "delta"
    source: str | None = None
    from_yyyymm: str | None = None
    to_yyyymm: str | None = None
