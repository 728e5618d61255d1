"""Changes between workbook versions, and main rows that vanished from their workbook: hand-written cases."""

import datetime as dt

from gridmill.plans import queries as q
from tests.feedkit import SCHEMAS, FeedBuilder
from tests.helpers import UTC, cell, s

HEADER = [s("Order Name"), s("Lineitem ID"), s("Note"), s("Quantity")]
NAME = "monthly_order_202606"


def _t(day):
    return dt.datetime(2026, 6, day, tzinfo=UTC)


def _line(order, item, note="n", quantity="1"):
    return [s(order), s(item), s(note), cell("int", quantity)]


def _changes(spark, fb):
    rows = q.workbook_version_changes(spark, fb.write(spark)).collect()
    return sorted(((r.previous_time.day, r.drive_modified_time.day, r.sheet_kind, r.order_name, r.lineitem_id, r.change, r.changed_columns)
                   for r in rows), key=repr)


def test_added_removed_and_edited_lines(spark):
    fb = FeedBuilder()
    fb.version("f1", NAME, _t(2), {"注文": [HEADER, _line("#1", "10"), _line("#2", "20"), _line("#3", "30")], "メモ": [[s("A")], [s("x")]]})
    # Another order of rows and columns, blank rows between them: nothing changed.
    swapped = [[r[1], r[0], r[3], r[2]] for r in (HEADER, _line("#3", "30"), _line("#1", "10"), _line("#2", "20"))]
    fb.version("f1", NAME, _t(3), {"注文": [swapped[0], swapped[1], [s(" ")], *swapped[2:]], "メモ": [[s("A")], [s("y")]]})
    # One line gone, one new, one edited in two columns; a new column counts only where it holds something.
    fb.version("f1", NAME, _t(5), {"注文": [
        [*HEADER, s("Extra")], _line("#1", "10"), [*_line("#2", "20", "other", "2"), s("e")], _line("#4", "40")]})
    # Only the header left: every line is gone.
    fb.version("f1", NAME, _t(7), {"注文": [HEADER]})
    fb.version("f2", NAME, _t(2), {"注文": [HEADER, _line("#9", "90")]})
    assert _changes(spark, fb) == sorted([
        (3, 5, "order", "#2", "20", "edited", ["extra", "note", "quantity"]),
        (3, 5, "order", "#3", "30", "removed", None),
        (3, 5, "order", "#4", "40", "added", None),
        (5, 7, "order", "#1", "10", "removed", None),
        (5, 7, "order", "#2", "20", "removed", None),
        (5, 7, "order", "#4", "40", "removed", None),
    ], key=repr)


def test_lines_of_several_rows_and_without_keys(spark):
    fb = FeedBuilder()
    none = cell("none", None)
    fb.version("f1", NAME, _t(2), {"出荷": [HEADER, _line("#1", "10", "a", "1"), _line("#1", "10", "b", "2"), [s("#2"), none, s("x"), none]]})
    # Values swapped between the rows of a line: each column still holds the same ones.
    fb.version("f1", NAME, _t(3), {"出荷": [HEADER, _line("#1", "10", "a", "2"), _line("#1", "10", "b", "1"), [s("#2"), none, s("x"), none]]})
    # A line without an id is edited; the other has a row less, which changes every column.
    fb.version("f1", NAME, _t(4), {"出荷": [HEADER, _line("#1", "10", "a", "2"), [s("#2"), none, s("y"), none]]})
    # The id column is gone: lines without id stay, the rest is another line.
    fb.version("f1", NAME, _t(5), {"出荷": [[s("Order Name"), s("Note"), s("Quantity")], [s("#1"), s("a"), cell("int", "2")], [s("#2"), s("y"), none]]})
    assert _changes(spark, fb) == sorted([
        (3, 4, "shipping", "#1", "10", "edited", ["lineitem_id", "note", "order_name", "quantity"]),
        (3, 4, "shipping", "#2", None, "edited", ["note"]),
        (4, 5, "shipping", "#1", "10", "removed", None),
        (4, 5, "shipping", "#1", None, "added", None),
    ], key=repr)


def test_repeated_deliveries_change_nothing(spark):
    fb = FeedBuilder()
    for day in (2, 3):
        fb.version("f1", NAME, _t(day), {"注文": [HEADER, _line("#1", "10")]})
    fb.rows += fb.rows
    assert _changes(spark, fb) == []


def test_vanished_rows(spark):
    fb = FeedBuilder()
    fb.version("f1", NAME, _t(2), {"注文": [HEADER, _line("#1", "10"), _line("#2", "20")], "出荷": [HEADER, _line("#1", "10")], "期限切れ": [HEADER, _line("#1", "10")]})
    # Newest version: one line moved and edited, one gone; an empty tab; an unreadable tab; a missing tab.
    fb.version("f1", NAME, _t(4), {"注文": [HEADER, [s("")], _line("#1", "10", "edited")], "出荷": [HEADER], "期限切れ": [HEADER]})
    fb.error("f1", _t(4), "tab", "made-up failure", tab_title="期限切れ")
    fb.version("broken", NAME, _t(4), {"注文": [HEADER]})
    fb.error("broken", _t(4), "export", "made-up failure")
    fb.version("other", NAME + "_copy", _t(4), {"注文": [HEADER]})

    def main(kind, file, order, item, row=2):
        return (None, "pta", kind, file, NAME, "202606", row, _t(2), "h", _t(3), None, order, item, None, None, _t(1), None, None)

    rows = [main("order", "f1", "#1", "10"), main("order", "f1", "#2", "20"), main("order", "f1", "#2", "20", 3), main("order", "f1", None, "20"),
            main("shipping", "f1", "#1", "10"), main("expired", "f1", "#1", "10"), main("cancel", "f1", "#1", "10"),
            main("order", "broken", "#1", "10"), main("order", "other", "#1", "10"), main("order", "f1", "#1", "10 ")]
    folder = fb.write(spark, main=spark.createDataFrame(rows, SCHEMAS["main_rows"]))
    got = q.vanished_rows(spark, folder)
    assert sorted((r.sheet_kind, r.order_name, r.lineitem_id, r.source_row_number) for r in got.collect()) == [
        ("order", "#1", "10 ", 2), ("order", "#2", "20", 2), ("order", "#2", "20", 3), ("shipping", "#1", "10", 2)]
    assert got.columns == ["source", "sheet_kind", "source_file_id", "source_yyyymm", "source_row_number", "order_name", "lineitem_id",
                           "updated_at", "drive_modified_time"]
