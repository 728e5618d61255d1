"""End-to-end loads over small feeds: the multi-run manifest scenario and failure isolation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmill.feed import RunOptions, open_feed
from gridmill.plans.ingest import LoadStopped, ingest, run_report
from gridmill.plans.store import LoadStore
from tests.feedkit import FeedBuilder
from tests.helpers import cell, s

UTC = dt.timezone.utc
HEADER = [s("Order Name"), s("Lineitem ID"), s("Note")]
NAME = "monthly_order_202606"


def _t(day, hour=0):
    return dt.datetime(2026, 6, day, hour, tzinfo=UTC)


def _state(store):
    main, manifest = store.current()
    rows = {(r.order_name, r.lineitem_id): r for r in main.collect()}
    m = {(r.source_file_id, r.sheet_kind): r for r in manifest.collect()}
    return rows, m


def test_manifest_transitions_over_seven_runs(spark, tmp_path):
    fb = FeedBuilder()
    root = str(tmp_path / "store")

    def run(day, mode):
        feed = open_feed(spark, fb.write(spark))
        store = LoadStore(feed, root)
        store.run(RunOptions(run_ts=_t(day, 12), mode=mode))
        return _state(store)

    # 1 delta: a new file with keys A, B.
    fb.version("f1", NAME, _t(2), {"注文": [HEADER, [s("A"), s("1"), s("x")], [s("B"), s("1"), s("x")]]})
    main, man = run(3, "delta")
    assert set(main) == {("A", "1"), ("B", "1")}
    assert (man[("f1", "order")].status, man[("f1", "order")].row_count) == ("success", 2)
    first_hash = main[("A", "1")].row_hash

    # 2 delta: nothing changed.
    main2, man2 = run(4, "delta")
    assert {k: v.row_hash for k, v in main2.items()} == {k: v.row_hash for k, v in main.items()}
    assert man2[("f1", "order")].updated_manifest_at == man[("f1", "order")].updated_manifest_at

    # 3 full: same hashes, manifest time advances.
    main3, man3 = run(5, "full")
    assert {k: (v.row_hash, v.updated_ingestion_at) for k, v in main3.items()} == {
        k: (v.row_hash, v.updated_ingestion_at) for k, v in main.items()}
    assert man3[("f1", "order")].updated_manifest_at > man[("f1", "order")].updated_manifest_at
    assert man3[("f1", "order")].row_count == 2

    # 4 delta: re-saved, B removed, C added: A updated (lineage is hashed), B stays, C inserted.
    fb.version("f1", NAME, _t(6), {"注文": [HEADER, [s("A"), s("1"), s("x")], [s("C"), s("1"), s("x")]]})
    main4, man4 = run(7, "delta")
    assert set(main4) == {("A", "1"), ("B", "1"), ("C", "1")}
    assert main4[("A", "1")].row_hash != first_hash and main4[("A", "1")].updated_ingestion_at is not None
    assert main4[("C", "1")].updated_ingestion_at is None
    assert (man4[("f1", "order")].status, man4[("f1", "order")].row_count) == ("success", 2)

    # 5 delta: re-saved with A twice: rejected, main unchanged, count and load time kept.
    fb.version("f1", NAME, _t(8), {"注文": [HEADER, [s("A"), s("1"), s("x")], [s("A"), s("1"), s("y")]]})
    main5, man5 = run(9, "delta")
    assert {k: v.row_hash for k, v in main5.items()} == {k: v.row_hash for k, v in main4.items()}
    rec = man5[("f1", "order")]
    assert rec.status == "error" and rec.error_message == "primary key validation failed: 1 issue rows"
    assert rec.row_count == 2 and rec.last_ingested_at == man4[("f1", "order")].last_ingested_at

    # 6 delta: nothing changed, retried because of the error, fails again.
    main6, man6 = run(10, "delta")
    assert man6[("f1", "order")].status == "error"
    assert man6[("f1", "order")].updated_manifest_at > rec.updated_manifest_at

    # 7 delta: re-saved with the header only: success with 0 rows, error cleared, main unchanged.
    fb.version("f1", NAME, _t(11), {"注文": [HEADER]})
    main7, man7 = run(12, "delta")
    assert set(main7) == {("A", "1"), ("B", "1"), ("C", "1")}
    assert (man7[("f1", "order")].status, man7[("f1", "order")].row_count, man7[("f1", "order")].error_message) == (
        "success", 0, None)


def test_a_restart_uses_what_a_stopped_run_had_staged(spark, tmp_path):
    fb = FeedBuilder()
    fb.version("f1", NAME, _t(2), {"注文": [HEADER, [s("A"), s("1"), s("x")], [s("B"), s("1"), s("x")]]})
    feed = open_feed(spark, fb.write(spark))
    store, smooth = LoadStore(feed, str(tmp_path / "stopped")), LoadStore(feed, str(tmp_path / "smooth"))
    opts = RunOptions(run_ts=_t(3), mode="delta")
    for point in ("staging", "main"):
        with pytest.raises(LoadStopped):
            store.run(opts, stop_after=point)
    store.run(opts)
    smooth.run(opts)
    assert _state(store) == _state(smooth)
    staged = lambda: [(tmp_path / "stopped" / "runs" / r / "staging").exists() for r in store.runs()]
    assert staged() == [True, False, False]
    # Another workbook version is another plan: nothing staged earlier fits it.
    fb.version("f1", NAME, _t(4), {"注文": [HEADER, [s("C"), s("1"), s("x")]]})
    LoadStore(open_feed(spark, fb.write(spark)), store.root).run(RunOptions(run_ts=_t(5), mode="delta"))
    assert staged() == [True, False, False, True] and ("C", "1") in _state(store)[0]


def test_failures_are_isolated(spark, tmp_path):
    fb = FeedBuilder()
    good = {"注文": [HEADER, [s("A"), s("1"), s("x")]], "出荷": [HEADER, [s("A"), s("1"), s("x")]]}
    fb.version("good", "monthly_order_202605", _t(2), good)
    # Made-up failures for the test: a workbook that cannot be opened (no tabs, an inspect failure).
    fb.version("corrupt", "monthly_order_202606", _t(2), {})
    fb.error("corrupt", _t(2), "inspect", "workbook could not be opened: bad zip")
    # Made-up failures: a tab that cannot be read, and a tab with a time-of-day cell.
    fb.version("partly", "monthly_order_202604", _t(2), {
        "注文": [HEADER, [s("P"), s("1"), s("x")]],
        "出荷": [HEADER, [s("P"), s("1"), cell("time", "12:00:00")]],
        "キャンセル": [HEADER],
    })
    fb.error("partly", _t(2), "tab", "malformed worksheet part" + "!" * 9000, tab_title="注文")
    feed = open_feed(spark, fb.write(spark))
    res = ingest(feed, RunOptions(run_ts=_t(3), mode="delta"), str(tmp_path / "run"))
    man = {(r.source_file_id, r.sheet_kind): r for r in res.manifest.collect()}
    assert {k[1] for k in man if k[0] == "corrupt"} == {"order", "shipping", "cancel", "expired"}
    assert all(man[("corrupt", k)].error_message.startswith("failed to inspect spreadsheet: ") for k in
               ("order", "shipping", "cancel", "expired"))
    assert man[("partly", "order")].status == "error" and len(man[("partly", "order")].error_message) == 8000
    assert man[("partly", "shipping")].status == "error"
    assert (man[("partly", "cancel")].status, man[("partly", "cancel")].row_count) == ("success", 0)
    assert ("partly", "expired") not in man
    assert man[("good", "order")].status == "success" and man[("good", "shipping")].status == "success"
    main = res.main.collect()
    assert sorted((r.source_file_id, r.sheet_kind) for r in main) == [("good", "order"), ("good", "shipping")]
    report = {(r.source_file_id, r.sheet_kind): r for r in
              run_report(res.planned, res.outcomes, res.staging, feed.kinds).collect()}
    assert report[("corrupt", "order")].outcome == "ERROR"
    assert report[("partly", "expired")].outcome == "MISS"
    assert report[("partly", "cancel")].outcome == "OK" and report[("partly", "cancel")].staged_rows == 0
    assert report[("good", "order")].outcome == "OK" and report[("good", "order")].staged_rows == 1


def test_target_selection_rules(spark):
    from gridmill.operators.targets import select_target_files

    fb = FeedBuilder()
    for fid, name in [("ok", NAME), ("odd", "monthly_order_202613"), ("wide", "monthly_order_２０２６０６"),
                      ("short", "monthly_order_20266"), ("nl", NAME + "\n"), ("work", NAME + "_作業用"),
                      ("case", "Monthly_Order_202606"), ("xlsx", NAME + ".xlsx")]:
        fb.version(fid, name, _t(2), {})
    fb.version("csv", NAME, _t(2), {}, mime="text/csv")
    fb.version("nofeed", NAME, _t(2), {}, folder="folder-none")
    fb.version("trash", NAME, _t(2), {})
    fb.version("trash", NAME, _t(3), {}, trashed=True)
    fb.version("late", NAME, _t(5), {})
    fb.version("late", NAME, _t(4), {}, listed=_t(9))
    feed = open_feed(spark, fb.write(spark))
    got = {r.source_file_id: (r.source_yyyymm, r.drive_modified_time) for r in
           select_target_files(feed.drive_files, feed.feed_folders).collect()}
    assert set(got) == {"ok", "odd", "wide", "late"}
    assert got["wide"][0] == "２０２６０６"
    assert got["late"][1].day == 5


def test_change_detection_decisions(spark):
    from gridmill.operators.manifest import decision

    rows = [
        (_t(2), None, None, False),
        (_t(2), "success", _t(1), True),
        (_t(2), "success", _t(2), True),
        (_t(2), "error", _t(2), True),
        (_t(2), "success", None, True),
        (_t(2), "success", _t(3), True),
    ]
    df = spark.createDataFrame(rows, "f timestamp, st string, m timestamp, has boolean")
    got = [r.d for r in df.select(decision(F.col("f"), F.col("st"), F.col("m"), F.col("has")).alias("d")).collect()]
    assert got == ["initial", "modified", "skip", "modified", "modified", "skip"]
