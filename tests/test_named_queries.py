"""Named queries over one small feed whose results are worked out by hand."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from gridmill.feed import RunOptions, open_feed
from gridmill.plans import ingest as I
from gridmill.plans import queries as q
from tests.feedkit import SCHEMAS, FeedBuilder
from tests.helpers import UTC, cell, s

NONE = cell("none", None)
KEYS = [s("Order Name"), s("Lineitem ID")]
LOADED = dt.datetime(2026, 6, 1, 10)


def _t(day):
    return dt.datetime(2026, 6, day, tzinfo=UTC)


def _main(source, kind, order, item, row, created=None, updated=None, cancelled=None):
    return ("{}", source, kind, "f1", "monthly_order_202605", "202605", row, _t(1), f"hash {kind} {row}", _t(1), None,
            order, item, None, created, updated, cancelled, None)


@pytest.fixture(scope="module")
def folder(spark):
    """Three months of one shop: a tab with bad keys, one without rows, one with a time of day, and rows loaded earlier."""
    fb = FeedBuilder()
    fb.version("f1", "monthly_order_202605", _t(2), {
        "注文": [[*KEYS, s("Source"), s("Gift Note"), NONE], [s("#1"), s("10"), s("x"), s("g")], [s("#2"), s("20")], [s("#2"), s("20")],
               [s("#3"), NONE], [s("#3"), s(" ")]],
        "出荷": [KEYS, [s("#1"), s("10")], [s("　")], [s("#4"), s("40")]],
        "キャンセル": [[*KEYS, s("Updated At")], [s("#1"), s("10"), s("2026-06-01 10:00:00")], [s("#5"), s("50"), s("2026/06/01 9:00")]],
        "期限切れ": [[*KEYS, s("Updated At")]],
    })
    # Made-up cell that no load can encode.
    fb.version("f2", "monthly_order_202606", _t(2), {"注文": [KEYS, [s("#1"), s("10")], [s("#6"), s("60")]], "出荷": [KEYS, [s("#6"), cell("time", "12:00:00")]]})
    fb.version("f3", "monthly_order_202607", _t(3), {"注文": [KEYS, [s("#7"), s("70")]]})
    main = [_main("pta", "cancel", "#1", "10", 7, updated=_t(1).replace(hour=10), cancelled=_t(1)), _main("ptb", "order", "#8", "80", 2, created=_t(1))]
    return fb.write(spark, main=spark.createDataFrame(main, SCHEMAS["main_rows"]))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_key_checks(spark, folder):
    assert rows(q.null_key_check(spark, folder)) == [("f1", "order", ["#3", None], 2)]
    assert rows(q.duplicate_key_check(spark, folder)) == [("f1", "order", ["#2", "20"], 2), ("f1", "order", ["#3", None], 2)]
    assert [tuple(r) for r in q.key_issue_report(spark, folder).collect()] == [
        ("f1", "order", "duplicate_key", ["#2", "20"], 2), ("f1", "order", "duplicate_key", ["#3", None], 2), ("f1", "order", "null_key", ["#3", None], 2)]
    assert rows(q.rejected_unit_report(spark, folder)) == [("f1", "order", "202605", 1, 2, ["#2", "20"])]
    assert rows(q.unparseable_key_rows(spark, folder)) == [("f1", "cancel", 1)]


def test_business_keys(spark, folder):
    got = q.business_key(spark, folder).filter("source_file_id = 'f1' and sheet_kind in ('cancel', 'shipping')")
    assert rows(got, "sheet_kind", "source_row_number", "key_text", "key_updated_at", "key_row_number") == [
        ("cancel", 2, ["#1", "10", "2026-06-01 10:00:00", "2"], LOADED, 2), ("cancel", 3, ["#5", "50", "2026/06/01 9:00", "3"], None, 3),
        ("shipping", 2, ["#1", "10"], None, None), ("shipping", 4, ["#4", "40"], None, None)]


def test_staged_units(spark, folder):
    assert rows(q.staging_row_counts(spark, folder), "source_file_id", "sheet_kind", "source_yyyymm", "row_count", "min_row_number", "max_row_number") == [
        ("f1", "cancel", "202605", 2, 2, 3), ("f1", "order", "202605", 5, 2, 6), ("f1", "shipping", "202605", 2, 2, 4),
        ("f2", "order", "202606", 2, 2, 3), ("f3", "order", "202607", 1, 2, 2)]
    assert rows(q.unit_load_summary(spark, folder).filter("source_file_id = 'f2'")) == [
        ("pta", "order", "f2", "monthly_order_202606", "202606", dt.datetime(2026, 6, 2), 2)]
    assert rows(q.ingest_dry_run(spark, folder)) == [
        ("pta", "cancel", "f1", "202605", "initial", 2), ("pta", "expired", "f1", "202605", "initial", 0), ("pta", "order", "f1", "202605", "initial", 5),
        ("pta", "order", "f2", "202606", "initial", 2), ("pta", "order", "f3", "202607", "initial", 1), ("pta", "shipping", "f1", "202605", "initial", 2)]


def test_header_inventory(spark, folder):
    assert rows(q.header_inventory(spark, folder).filter("sheet_kind = 'order'")) == [
        ("pta", "order", "gift_note", 1, "202605", "202605", False, False), ("pta", "order", "lineitem_id", 3, "202605", "202607", False, True),
        ("pta", "order", "order_name", 3, "202605", "202607", False, True), ("pta", "order", "source", 1, "202605", "202605", True, False)]


def test_content_hash_covers_payload_source_and_kind_only(spark, folder):
    def content(order, item):
        full = {"order_name": order, "lineitem_id": item, "source": "pta", "sheet_kind": "order"}
        return hashlib.sha256(json.dumps(full, sort_keys=True, separators=(",", ":")).encode()).hexdigest()

    got = q.content_only_row_hash(spark, folder)
    assert rows(got.filter("source_file_id <> 'f1'")) == [("f2", "order", 2, content("#1", "10")), ("f2", "order", 3, content("#6", "60")), ("f3", "order", 2, content("#7", "70"))]


def test_a_unit_without_rows_empties_the_staging_area(spark, tmp_path):
    fb = FeedBuilder()
    fb.version("f1", "monthly_order_202606", _t(2), {"注文": [KEYS, [s("#1"), s("10")]], "出荷": [KEYS]})
    # Made-up cell that can't be encoded: the last workbook never reaches the staging area.
    fb.version("f2", "monthly_order_202607", _t(2), {"注文": [KEYS, [s("#1"), cell("time", "12:00:00")]]})
    feed = open_feed(spark, fb.write(spark))
    staged = I.stage_one_by_one(feed, RunOptions(run_ts=_t(3), mode="full"), str(tmp_path / "run"))
    assert staged.count() == 0 and spark.read.parquet(str(tmp_path / "run" / "staging")).count() == 0


def test_loads_and_their_audits(spark, folder):
    loaded = lambda df: rows(df.filter(F.col("ingested_at") > F.lit(_t(1))), "source_file_id", "sheet_kind", "order_name", "lineitem_id", "source_row_number")
    # Months after the documented range stay out; the tab with bad keys is rejected as a whole.
    assert loaded(q.month_range_backfill(spark, folder)) == [
        ("f1", "cancel", "#1", "10", 2), ("f1", "cancel", "#5", "50", 3), ("f1", "shipping", "#1", "10", 2), ("f1", "shipping", "#4", "40", 4),
        ("f2", "order", "#1", "10", 2), ("f2", "order", "#6", "60", 3)]
    assert rows(q.full_load_then_audit(spark, folder), "source", "sheet_kind", "status", "file_count", "row_count") == [
        ("pta", "cancel", "success", 1, 2), ("pta", "expired", "success", 1, 0), ("pta", "order", "error", 1, 0), ("pta", "order", "success", 1, 2),
        ("pta", "shipping", "error", 1, 0), ("pta", "shipping", "success", 1, 2)]
    # The cancelled line moved from sheet row 7 to 2 since it was loaded.
    assert rows(q.stale_fallback_rows(spark, folder)) == [("pta", "#1", "10", LOADED, 2, [2, 7])]
    assert rows(q.source_mixing_check(spark, folder)) == [("f1", "ptb", "pta", 1)]
    assert rows(q.order_line_status(spark, folder)) == [
        ("pta", "#1", "10", False, False, True, False, None, dt.datetime(2026, 6, 1), None),
        ("ptb", "#8", "80", True, False, False, False, dt.datetime(2026, 6, 1), None, None)]


def test_first_load_creates_both_tables(spark, tmp_path):
    fb = FeedBuilder()
    fb.version("f1", "monthly_order_202606", _t(2), {"注文": [KEYS]})
    feed = open_feed(spark, fb.write(spark))
    load = lambda run, **state: I.ingest(feed, RunOptions(run_ts=_t(3)), str(tmp_path / run), create=True, **state)
    load("headers")
    assert spark.read.parquet(str(tmp_path / "headers" / "main")).count() == 0
    assert rows(spark.read.parquet(str(tmp_path / "headers" / "manifest")), "source_file_id", "status", "row_count") == [("f1", "success", 0)]
    load("nothing", targets=I.targets_for(feed, RunOptions(run_ts=_t(3))).filter("false"))
    assert [spark.read.parquet(str(tmp_path / "nothing" / name)).count() for name in ("main", "manifest")] == [0, 0]
    assert q.first_load(spark, fb.write(spark)).columns == feed.main_rows.columns


def test_error_cells_give_back_their_stored_text(spark):
    fb = FeedBuilder()
    # Made-up error cells, with and without the text behind them.
    fb.version("f1", "monthly_order_202606", _t(2), {"注文": [
        [s("Order Name"), cell("error", "#REF!")], [s("#1"), cell("error", "#VALUE!", "16729635193057")], [cell("error", "#VALUE!"), cell("error", "#VALUE!", " ")]]})
    fb.rows += fb.rows
    assert rows(q.error_cell_recovery(spark, fb.write(spark)), "row_number", "position", "recovered_type", "recovered_value") == [
        (1, 2, "error", "#REF!"), (2, 2, "string", "16729635193057"), (3, 1, "error", "#VALUE!"), (3, 2, "string", " ")]
