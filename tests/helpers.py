"""Builders of small in-memory grids and staged rows for tests."""

import datetime as dt


from gridmill.feed import KindSpec

UTC = dt.timezone.utc
CELLS = "array<struct<type:string,value:string,raw:string>>"
ROWS_SCHEMA = f"file_id string, modified_time timestamp, tab_title string, row_number bigint, cells {CELLS}"
TABS_SCHEMA = (
    "file_id string, modified_time timestamp, tab_title string, source string, sheet_kind string, "
    "source_file_name string, source_yyyymm string"
)
KINDS = (
    KindSpec("order", "注文", ("order_name", "lineitem_id")),
    KindSpec("shipping", "出荷", ("order_name", "lineitem_id")),
    KindSpec("cancel", "キャンセル", ("order_name", "lineitem_id", "updated_at", "source_row_number")),
    KindSpec("expired", "期限切れ", ("order_name", "lineitem_id", "updated_at")),
)


def s(v):
    """A string cell."""
    return ("string", v, None)


def cell(t, v, raw=None):
    return (t, v, raw)


def grid(spark, rows, file_id="file-1", modified=dt.datetime(2026, 6, 2, tzinfo=UTC), title="注文"):
    """Sheet rows of one tab: ``rows`` is a list of cell lists, row 1 first; None skips a row number."""
    data = [(file_id, modified, title, i + 1, cells) for i, cells in enumerate(rows) if cells is not None]
    return spark.createDataFrame(data, ROWS_SCHEMA)


def tab(spark, file_id="file-1", modified=dt.datetime(2026, 6, 2, tzinfo=UTC), title="注文", source="pta",
        kind="order", name="monthly_order_202606", month="202606"):
    return spark.createDataFrame([(file_id, modified, title, source, kind, name, month)], TABS_SCHEMA)
