"""Removing leftovers, the feed of changes, month coverage and sales: hand-written cases."""

import datetime as dt

from pyspark.sql import functions as F

from gridmill.feed import RunOptions, open_feed
from gridmill.operators.audit import month_coverage, monthly_sales
from gridmill.operators.merge import change_feed, leftovers
from gridmill.plans.ingest import ingest
from gridmill.plans.queries import _resolved
from tests.feedkit import SCHEMAS, FeedBuilder
from tests.helpers import UTC, s

HEADER = [s("Order Name"), s("Lineitem ID"), s("Note")]
NAME = "monthly_order_202606"


def _t(day):
    return dt.datetime(2026, 6, day, tzinfo=UTC)


def _line(order, note="n"):
    return [s(order), s("1"), s(note)]


def _names(df):
    return sorted((r.sheet_kind, r.order_name, r.source_row_number) for r in df.collect())


def test_full_load_removes_what_workbooks_no_longer_hold(spark, tmp_path):
    fb = FeedBuilder()
    cancelled = [s("Order Name"), s("Lineitem ID"), s("Updated At")]
    at = s("2026-06-01 10:00:00")
    fb.version("f1", NAME, _t(2), {"注文": [HEADER, _line("A"), _line("B")], "出荷": [HEADER, _line("A")], "期限切れ": [HEADER],
                                   "キャンセル": [cancelled, [s("C"), s("1"), at], [s("D"), s("1"), at]]})
    feed = open_feed(spark, fb.write(spark))
    first = ingest(feed, RunOptions(run_ts=_t(3)), str(tmp_path / "first"))
    # B is gone, the shipping tab is empty, the cancelled line D moved up; the expired tab is gone, so its rows are not judged.
    fb.version("f1", NAME, _t(4), {"注文": [HEADER, _line("A")], "出荷": [HEADER], "キャンセル": [cancelled, [s("D"), s("1"), at]]})
    feed = open_feed(spark, fb.write(spark))
    stray = spark.createDataFrame([(None, "pta", "expired", "f1", NAME, "202604", 2, _t(1), "h", _t(1), None, "E", "1", None, None, None, None, None),
                                   (None, "ptb", "order", "f1", NAME, "202603", 2, _t(1), "h", _t(1), None, "F", "1", None, None, None, None, None)], SCHEMAS["main_rows"])
    before = first.main.unionByName(stray)
    kept = ingest(feed, RunOptions(run_ts=_t(5), mode="full"), str(tmp_path / "plain"), main=before, manifest_history=first.manifest).main
    assert _names(kept) == [("cancel", "C", 2), ("cancel", "D", 2), ("cancel", "D", 3), ("expired", "E", 2), ("order", "A", 2), ("order", "B", 3),
                            ("order", "F", 2), ("shipping", "A", 2)]
    sync = lambda run, day, main: ingest(feed, RunOptions(run_ts=_t(day), mode="full"), str(tmp_path / run), main=main, manifest_history=first.manifest, remove_leftovers=True)
    synced = sync("sync", 5, before).main
    assert _names(synced) == [("cancel", "D", 2), ("expired", "E", 2), ("order", "A", 2)]
    assert _names(spark.read.parquet(str(tmp_path / "sync" / "removed"))) == [
        ("cancel", "C", 2), ("cancel", "D", 3), ("order", "B", 3), ("order", "F", 2), ("shipping", "A", 2)]
    assert sorted(map(tuple, sync("again", 6, synced).main.collect()), key=repr) == sorted(map(tuple, synced.collect()), key=repr)


def test_marked_rows_of_a_tab_stay_in_one_task(spark):
    # Rows gathered by tab can be written by month without another shuffle.
    line = lambda file, i: (None, "pta", "order", file, NAME, "202606", i, _t(1), f"h{i}", _t(1), None, str(i), "1", None, None, None, None, None)
    main = spark.createDataFrame([line(file, i) for file in ("f1", "f2", "f3") for i in range(40)] + [line("f1", 0)], SCHEMAS["main_rows"])
    staged = main.filter("source_row_number < 30")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        marked = leftovers(main, staged.filter("source_file_id != 'f3'"), staged).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len({(r.source_file_id, r.task) for r in marked}) == 3
    assert sorted((r.source_file_id, r.source_row_number) for r in marked if r.leftover) == [
        ("f1", 0), *[("f1", i) for i in range(30, 40)], *[("f2", i) for i in range(30, 40)]]


def test_changes_tell_edits_from_saves(spark, tmp_path):
    fb = FeedBuilder()
    fb.version("f1", NAME, _t(2), {"注文": [HEADER, _line("A"), _line("B")]})
    feed = open_feed(spark, fb.write(spark))
    first = ingest(feed, RunOptions(run_ts=_t(3)), str(tmp_path / "first"))
    assert {r.change for r in change_feed(first.written).collect()} == {"inserted"}
    fb.version("f1", NAME, _t(4), {"注文": [[*HEADER, s("Extra")], _line("A"), _line("B", "other"), [*_line("C"), s("x")]]})
    feed = open_feed(spark, fb.write(spark))
    second = ingest(feed, RunOptions(run_ts=_t(5)), str(tmp_path / "second"), main=first.main, manifest_history=first.manifest)
    assert sorted((r.order_name, r.change, r.changed_fields) for r in change_feed(second.written).collect()) == [
        ("A", "resaved", None), ("B", "edited", ["note"]), ("C", "inserted", None)]
    assert ingest(feed, RunOptions(run_ts=_t(6)), str(tmp_path / "third"), main=second.main, manifest_history=second.manifest).written is None


def test_payloads_compare_as_json_values(spark):
    base = spark.createDataFrame([(None, "pta", "order", "f1", NAME, "202606", i, _t(1), "h", _t(1), _t(2), "A", "1", None, None, None, None, None) for i in range(5)],
                                 SCHEMAS["main_rows"]).drop("raw_payload")
    # Made-up payloads: other field order, a null field, text instead of a truth value, no JSON at all.
    pairs = spark.createDataFrame([(0, '{"a":"1","b":null}', '{"a":"1"}'), (1, '{"b":"x","a":true}', '{"a":"true","b":"x"}'), (2, '{"a":"1"}', "not json"),
                                   (3, None, None), (4, '{"b":{"y":1,"x":[2]},"a":"1"}', '{"a":"1","b":{"x":[2],"y":1}}')],
                                  "source_row_number long, raw_payload string, replaced_payload string").selectExpr("*", "false as inserted")
    got = change_feed(base.join(pairs, "source_row_number")).orderBy("source_row_number").collect()
    assert [(r.change, r.changed_fields) for r in got] == [("resaved", None), ("edited", ["a"]), ("edited", ["a"]), ("resaved", None), ("resaved", None)]


def test_month_coverage(spark):
    fb = FeedBuilder()
    tabs = {"注文": [HEADER]}
    for name, month in (("loaded", "202604"), ("old", "202604"), ("failed", "202605"), ("new", "202605"), ("tied", "202606"), ("odd", "202613")):
        fb.version(name, f"monthly_order_{month}", _t(5), tabs)

    def record(file, status, modified, day):
        return ("pta", "order", file, NAME, "202604", modified, None, None, status, None, None, None, None, None, None, _t(1), _t(day))

    history = [record("loaded", "error", _t(5), 6), record("loaded", "success", _t(5), 7), record("old", "success", _t(4), 7), record("failed", "error", _t(5), 7),
               record("tied", "success", _t(5), 7), record("tied", "error", _t(5), 7)]
    feed = open_feed(spark, fb.write(spark, manifest=spark.createDataFrame(history, SCHEMAS["manifest_history"])))
    got = month_coverage(_resolved(feed), feed.manifest_history, feed.feed_folders, feed.kinds_df(), "202603", "202606").collect()
    assert len(got) == 16
    assert sorted(tuple(r)[1:] for r in got if r.sheet_kind == "order") == [
        ("202603", "order", 0, 0, 0, 0, 0, False), ("202604", "order", 2, 0, 0, 1, 1, False),
        ("202605", "order", 2, 0, 1, 1, 0, False), ("202606", "order", 1, 0, 1, 0, 0, False)]
    assert {(r.files, r.missing) for r in got if r.sheet_kind == "cancel"} == {(0, 0), (2, 2), (1, 1)}


def test_monthly_sales(spark):
    def row(kind, order, price, quantity="1", number=2, month="202606", currency="JPY", created=_t(1)):
        payload = f'{{"currency":"{currency}","lineitem_price":{price},"lineitem_quantity":"{quantity}"}}'
        return (payload, "pta", kind, "f1", NAME, month, number, _t(1), "h", _t(1), None, order, "1", None, created, None, None, None)

    rows = [row("order", "A", '"100"', "3"), row("order", "A", '"90"', "3", month="202605"), row("order", "A", '"100"', "3"), row("order", "B", '"1.5e1"', "2"),
            row("cancel", "B", "null"), row("expired", "B", "null"), row("order", "C", '"¥5"'), row("order", "D", "null"), row("cancel", "Z", '"7"'),
            row("order", "E", '"8"', currency="USD", created=None), row("order", None, '"8"')]
    got = monthly_sales(spark.createDataFrame(rows, SCHEMAS["main_rows"])).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("pta", "202606", "JPY", 4, 2, 330.0, 30.0, 30.0, 300.0), ("pta", None, "USD", 1, 0, 8.0, 0.0, 0.0, 8.0)], key=repr)
