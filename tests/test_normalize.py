"""Normalisation of grids into staged rows: documented examples and the edge cases."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from gridmill.operators import normalize as N
from tests.helpers import UTC, cell, grid, s, tab

GOLDEN_TEXT = (
    '{"drive_modified_time":"2026-06-02T00:00:00Z","lineitem_id":"100","lineitem_sku":"SKU-1",'
    '"order_name":"pTa-1","sheet_kind":"order","source":"pta","source_file_id":"file-1",'
    '"source_file_name":"monthly_order_202606","source_row_number":"2","source_yyyymm":"202606"}'
)
GOLDEN_HASH = "cd7cfa0229c6df13be95b4dd8afbee170784df820d5ac92b8ba8f0b7d2414f38"


def _staged(spark, rows, **tab_kw):
    g = grid(spark, rows, **{k: v for k, v in tab_kw.items() if k in ("file_id", "modified", "title")})
    t = tab(spark, **tab_kw)
    return N.normalize(N.distinct_rows(g), t).orderBy("source_row_number").collect()


def test_golden_hash(spark):
    assert hashlib.sha256(GOLDEN_TEXT.encode()).hexdigest() == GOLDEN_HASH
    out = _staged(spark, [[s("Order Name"), s("Lineitem ID"), s("Lineitem SKU")], [s("pTa-1"), s("100"), s("SKU-1")]])
    assert len(out) == 1
    assert out[0].source_row_number == 2
    assert out[0].order_name == "pTa-1"
    assert out[0].row_hash == GOLDEN_HASH
    assert out[0].raw_payload == '{"lineitem_id":"100","lineitem_sku":"SKU-1","order_name":"pTa-1"}'


def test_payload_and_envelope_split(spark):
    out = _staged(spark, [[s("Order Name"), s("Lineitem ID")], [s("pTa-1"), s("100")]])
    assert json.loads(out[0].raw_payload) == {"order_name": "pTa-1", "lineitem_id": "100"}


def test_blank_rows_keep_numbers_and_short_rows_pad(spark):
    rows = [
        [s("A"), s("B"), s("C")],
        [s("x"), s("y"), s("z")],
        [s("  "), cell("none", None), s("　")],
        [s("only-a")],
        [],
        [cell("none", None), cell("none", None), cell("none", None), s("past")],
    ]
    out = _staged(spark, rows)
    assert [r.source_row_number for r in out] == [2, 4, 6]
    assert json.loads(out[1].raw_payload) == {"a": "only-a", "b": None, "c": None}
    # Kept for a value past the header; its payload is all NULL.
    assert json.loads(out[2].raw_payload) == {"a": None, "b": None, "c": None}


def test_repeated_headers_rightmost_wins(spark):
    # Headers 備考, NULL, A, a, a 2 -> unnamed, unnamed_2, a, a_2, a_2 (last supplies a_2).
    rows = [
        [s("備考"), cell("none", None), s("A"), s("a"), s("a 2")],
        [s("n1"), s("n2"), s("v1"), s("v2"), s("v3")],
    ]
    out = _staged(spark, rows)
    assert json.loads(out[0].raw_payload) == {"unnamed": "n1", "unnamed_2": "n2", "a": "v1", "a_2": "v3"}


def test_reserved_names_never_reach_payload_or_lineage(spark):
    rows = [[s("Order Name"), s("Source")], [s("#1"), s("other-shop")]]
    out = _staged(spark, rows)
    assert json.loads(out[0].raw_payload) == {"order_name": "#1"}
    assert out[0].source == "pta"


def test_booleans_unquoted_and_time_flagged(spark):
    rows = [
        [s("Flag"), s("At")],
        [cell("bool", "true"), cell("time", "12:00:00")],
        [cell("bool", "false"), s("x")],
    ]
    out = _staged(spark, rows)
    assert out[0].raw_payload == '{"at":null,"flag":true}'
    assert out[0].has_time is True
    assert out[1].raw_payload == '{"at":"x","flag":false}'
    assert out[1].has_time is False


def test_hash_matches_python_with_microseconds(spark):
    modified = dt.datetime(2026, 6, 2, 3, 4, 5, 6, tzinfo=UTC)
    rows = [[s("Order Name"), s("Note")], [s("#9"), s('tab\tquote" 日本 \x1f')]]
    out = _staged(spark, rows, modified=modified)[0]
    payload = json.loads(out.raw_payload)
    full = dict(payload, source="pta", sheet_kind="order", source_file_id="file-1",
                source_file_name="monthly_order_202606", source_yyyymm="202606", source_row_number="2",
                drive_modified_time="2026-06-02T03:04:05.000006Z")
    text = json.dumps(full, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    assert out.row_hash == hashlib.sha256(text.encode()).hexdigest()


def test_typed_times(spark):
    rows = [
        [s("Updated At"), s("Cancelled At"), s("Created At")],
        [cell("datetime", "2026-06-01T18:02:20.5"), s("2026-06-02"), s("2026/06/01 18:02")],
        [s("2026-6-1 8:2:0"), s("2026-06-01T18:02:20"), s("2026-06-01 18:02:20+09:00")],
    ]
    out = _staged(spark, rows)
    assert out[0].updated_at_text == "2026-06-01 18:02:20"
    assert out[0].updated_at is not None
    assert out[0].cancelled_at is None and out[0].created_at is None
    assert out[1].updated_at is not None
    assert out[1].cancelled_at is None and out[1].created_at is None


def test_header_only_and_empty_tabs_give_no_rows(spark):
    assert _staged(spark, [[s("A")]]) == []
    assert _staged(spark, [[s("A")], [s(" ")], []]) == []


def test_repeated_delivery_counts_once(spark):
    g = grid(spark, [[s("A")], [s("x")]])
    rows = N.distinct_rows(g.unionByName(g))
    assert N.normalize(rows, tab(spark)).count() == 1


def test_header_dedupe_cells(spark):
    g = grid(spark, [[s("Order Name"), s("Lineitem ID"), s("Lineitem ID"), s("Discount Codes (Code)")]])
    cells = N.header_cells(g).orderBy("position").collect()
    assert [c.final for c in cells] == ["order_name", "lineitem_id", "lineitem_id_2", "discount_codes_code"]
    assert [c.shadowed for c in cells] == [False, False, False, False]
    g2 = grid(spark, [[s("a"), s("a"), s("a_2")]])
    cells2 = N.header_cells(g2).orderBy("position").collect()
    assert [c.final for c in cells2] == ["a", "a_2", "a_2"]
    assert [c.shadowed for c in cells2] == [False, True, False]


def test_empty_cells_end_the_header(spark):
    none = cell("none", None)
    rows = [
        [s("Order Name"), none, s("Lineitem ID"), s("Lineitem SKU"), none, cell("string", None)],
        [s("pTa-1"), s("mid"), s("100"), s("SKU-1"), s("past"), none],
        [none, none, none, none, s("only past the header")],
    ]
    out = _staged(spark, rows)
    assert [json.loads(r.raw_payload) for r in out] == [
        {"order_name": "pTa-1", "unnamed": "mid", "lineitem_id": "100", "lineitem_sku": "SKU-1"},
        {"order_name": None, "unnamed": None, "lineitem_id": None, "lineitem_sku": None},
    ]
    names = N.header_cells(grid(spark, rows)).orderBy("position").collect()
    assert [n.final for n in names] == ["order_name", "unnamed", "lineitem_id", "lineitem_sku"]
    # The fingerprint covers named columns only: the documented example keeps its hash with empty cells behind its header.
    golden = [[s("Order Name"), s("Lineitem ID"), s("Lineitem SKU"), none, none], [s("pTa-1"), s("100"), s("SKU-1"), s("x")]]
    assert _staged(spark, golden)[0].row_hash == GOLDEN_HASH
    # A header row of empty cells names nothing; its rows still count.
    assert [r.raw_payload for r in _staged(spark, [[none, none], [s("x")]])] == ["{}"]


def test_session_time_zone_is_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_lineage_text_is_rendered_for_tabs_not_rows(spark):
    staged = N.normalize(grid(spark, [[s("Order Name")], [s("#1")]]), tab(spark)).select("row_hash")
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    # What stands above the join with the tabs is worked out for every row.
    assert "date_format" in plan and "date_format" not in plan[: plan.index("Join")]


def test_rows_are_searched_for_escapes_once_not_for_every_cell(spark):
    rows = [
        [s("Order Name"), s("Flag"), s("Note"), s("Code")],
        [s("#1"), cell("bool", "true"), s(" plain "), cell("error", "#VALUE!")],
        [s('#"2"'), cell("bool", "false"), s("a\\b\x0b"), cell("error", "#VALUE!", 'raw "text"')],
        [s("#3")],
    ]
    g = grid(spark, rows)
    staged = N.normalize(N.distinct_rows(g), tab(spark))
    assert [json.loads(r.raw_payload) for r in staged.orderBy("source_row_number").collect()] == [
        {"order_name": "#1", "flag": True, "note": "plain", "code": "#VALUE!"},
        {"order_name": '#"2"', "flag": False, "note": "a\\b", "code": 'raw "text"'},
        {"order_name": "#3", "flag": None, "note": None, "code": None},
    ]
    plan = staged.select("raw_payload")._jdf.queryExecution().optimizedPlan().toString()
    # What stands above the join with the tabs may run in the loop over a row's cells.
    assert "array_join(cells" in plan and "array_join(cells" not in plan[: plan.index("Join")]


def test_rows_of_a_tab_meet_before_copies_are_dropped(spark):
    g = grid(spark, [[s("A")]] + [[s(str(i))] for i in range(50)])
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        rows = N.distinct_rows(g.unionByName(g))
        # One task holds the tab, so the joins with its header and lineage don't shuffle the cells again.
        assert rows.count() == 51
        assert rows.filter("cells is not null").select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.set(adaptive, before)
