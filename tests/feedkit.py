"""Small feed folders written as Parquet, for end-to-end tests of the load job."""

import datetime as dt
import os
import tempfile

from tests.helpers import CELLS

UTC = dt.timezone.utc
SHEET_MIME = "application/vnd.google-apps.spreadsheet"
FOLDER = "folder-pta"

SCHEMAS = {
    "feed_folders": "folder_id string, source string, description string",
    "tab_kinds": "sheet_kind string, tab_title string, key_columns array<string>",
    "drive_files": (
        "file_id string, folder_id string, name string, mime_type string, modified_time timestamp, trashed boolean, "
        "size_bytes bigint, md5_checksum string, sha256_checksum string, web_url string, listed_at timestamp"
    ),
    "sheet_tabs": (
        "file_id string, modified_time timestamp, title string, sheet_id bigint, sheet_index bigint, "
        "grid_rows bigint, grid_columns bigint"
    ),
    "sheet_rows": f"file_id string, modified_time timestamp, tab_title string, row_number bigint, cells {CELLS}",
    "read_errors": "file_id string, modified_time timestamp, stage string, tab_title string, message string",
    "manifest_history": (
        "source string, sheet_kind string, source_file_id string, source_file_name string, source_yyyymm string, "
        "drive_modified_time timestamp, last_ingested_at timestamp, row_count bigint, status string, "
        "error_message string, md5_checksum string, sha1_checksum string, sha256_checksum string, "
        "sheet_title string, sheet_id bigint, created_manifest_at timestamp, updated_manifest_at timestamp"
    ),
    "main_rows": (
        "raw_payload string, source string, sheet_kind string, source_file_id string, source_file_name string, "
        "source_yyyymm string, source_row_number bigint, drive_modified_time timestamp, row_hash string, "
        "ingested_at timestamp, updated_ingestion_at timestamp, order_name string, lineitem_id string, "
        "lineitem_sku string, created_at timestamp, updated_at timestamp, cancelled_at timestamp, shipping_lines_ids string"
    ),
}

KIND_ROWS = [
    ("order", "注文", ["order_name", "lineitem_id"]),
    ("shipping", "出荷", ["order_name", "lineitem_id"]),
    ("cancel", "キャンセル", ["order_name", "lineitem_id", "updated_at", "source_row_number"]),
    ("expired", "期限切れ", ["order_name", "lineitem_id", "updated_at"]),
]


class FeedBuilder:
    """Accumulates listings, tabs and rows; ``write`` makes a fresh feed folder of them."""

    def __init__(self):
        self.files, self.tabs, self.rows, self.errors = [], [], [], []
        self.folders = [(FOLDER, "pta", "shop pta"), ("folder-none", None, "drafts")]

    def version(self, file_id, name, modified, tabs, listed=None, folder=FOLDER, mime=SHEET_MIME, trashed=False):
        """Add a listed version; ``tabs`` maps title -> list of rows (cell lists), row 1 first."""
        self.files.append((file_id, folder, name, mime, modified, trashed, 1, None, None, "u", listed or modified))
        for i, (title, rows) in enumerate(tabs.items()):
            self.tabs.append((file_id, modified, title, i, i, len(rows), 5))
            for n, cells in enumerate(rows, start=1):
                if cells is not None:
                    self.rows.append((file_id, modified, title, n, cells))

    def error(self, file_id, modified, stage, message, tab_title=None):
        self.errors.append((file_id, modified, stage, tab_title, message))

    def write(self, spark, main=None, manifest=None):
        folder = tempfile.mkdtemp(prefix="gridmill-feed-")
        data = {
            "feed_folders": self.folders, "tab_kinds": KIND_ROWS, "drive_files": self.files,
            "sheet_tabs": self.tabs, "sheet_rows": self.rows, "read_errors": self.errors,
            "manifest_history": [], "main_rows": [],
        }
        for name, rows in data.items():
            df = spark.createDataFrame(rows, SCHEMAS[name])
            if name == "main_rows" and main is not None:
                df = main
            if name == "manifest_history" and manifest is not None:
                df = manifest
            df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder
