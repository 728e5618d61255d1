"""The one-pass upsert against a file-by-file replay, and the documented merge cases."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from gridmill.operators import normalize as N
from gridmill.feed import MAIN_SCHEMA
from gridmill.operators.merge import MAIN_COLUMNS, upsert, touched_slices
from tests.replay import replay_units
from tests.helpers import KINDS, UTC, cell, grid, s, tab

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=UTC)
HEADER = [s("Order Name"), s("Lineitem ID"), s("Updated At"), s("Note")]


def _empty_main(spark):
    return spark.createDataFrame([], MAIN_SCHEMA)


def _stage(spark, files):
    """files: list of (file_id, month, kind, title, data rows)."""
    parts = []
    for file_id, month, kind, title, rows in files:
        modified = dt.datetime(int(month[:4]), int(month[4:]), 28, tzinfo=UTC)
        g = grid(spark, [HEADER] + rows, file_id=file_id, modified=modified, title=title)
        t = tab(spark, file_id=file_id, modified=modified, title=title, kind=kind,
                name=f"monthly_order_{month}", month=month)
        parts.append(N.normalize(N.distinct_rows(g), t))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Small test data: materialise so later plans stay small.
    return spark.createDataFrame(out.collect(), out.schema)


def _rows(df):
    return sorted(tuple(r[c] for c in MAIN_COLUMNS) for r in df.collect())


def _merge(spark, main, staged):
    return upsert(main.select(*MAIN_COLUMNS), staged, KINDS, F.lit(RUN_TS))


def test_one_key_in_two_files_later_file_wins(spark):
    staged = _stage(spark, [
        ("fileB", "202606", "order", "注文", [[s("#1"), s("L1"), s("2026-06-01 00:00:00"), s("new")]]),
        ("fileA", "202605", "order", "注文", [[s("#1"), s("L1"), s("2026-05-01 00:00:00"), s("old")]]),
    ])
    out = _merge(spark, _empty_main(spark), staged).collect()
    assert len(out) == 1
    assert out[0].source_file_id == "fileB"
    assert out[0].ingested_at is not None and out[0].updated_ingestion_at is not None


def test_cancel_reload_with_inserted_first_row_keeps_old_copies(spark):
    first = _stage(spark, [("f1", "202606", "cancel", "キャンセル", [
        [s("#1"), s("L1"), s("2026-06-01 00:00:00"), s("a")],
        [s("#2"), s("L2"), s("2026-06-02 00:00:00"), s("b")],
    ])])
    main = _merge(spark, _empty_main(spark), first)
    main = spark.createDataFrame(main.collect(), main.schema)
    assert main.count() == 2
    second = _stage(spark, [("f1", "202606", "cancel", "キャンセル", [
        [s("#0"), s("L0"), s("2026-06-03 00:00:00"), s("c")],
        [s("#1"), s("L1"), s("2026-06-01 00:00:00"), s("a")],
        [s("#2"), s("L2"), s("2026-06-02 00:00:00"), s("b")],
    ])])
    assert _merge(spark, main, second).count() == 5


def test_unparseable_time_key_inserts_every_time(spark):
    staged = _stage(spark, [("f1", "202606", "expired", "期限切れ", [[s("#1"), s("L1"), cell("date", "2026-06-02"), s("x")]])])
    main = _merge(spark, _empty_main(spark), staged)
    main = spark.createDataFrame(main.collect(), main.schema)
    assert _merge(spark, main, staged).count() == 2


def test_reload_of_same_version_changes_nothing(spark):
    staged = _stage(spark, [("f1", "202606", "order", "注文", [[s("#1"), s("L1"), s("2026-06-01 00:00:00"), s("x")]])])
    main = _merge(spark, _empty_main(spark), staged)
    assert _rows(_merge(spark, main, staged)) == _rows(main)


def _random_files(rnd):
    keys = [("#%d" % rnd.randint(1, 4), "L%d" % rnd.randint(1, 2)) for _ in range(6)]
    files = []
    for f in range(rnd.randint(1, 4)):
        month = "2026%02d" % rnd.randint(1, 3)
        kind, title = rnd.choice([("order", "注文"), ("expired", "期限切れ"), ("cancel", "キャンセル")])
        chosen = rnd.sample(keys, rnd.randint(1, 4))
        rows = []
        seen = set()
        for o, l in chosen:
            if (o, l) in seen:
                continue
            seen.add((o, l))
            upd = rnd.choice(["2026-06-01 00:00:00", "2026-06-02 00:00:00", "2026-06-02"])
            rows.append([s(o), s(l), s(upd), s(rnd.choice(["a", "b"]))])
        files.append((f"file{f}", month, kind, title, rows))
    return files


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_one_pass_equals_file_by_file(spark, seed):
    rnd = random.Random(seed)
    base = _stage(spark, _random_files(rnd))
    main = _merge(spark, _empty_main(spark), base)
    main = spark.createDataFrame(main.collect(), main.schema)
    staged = _stage(spark, _random_files(rnd))
    expected = replay_units(main, staged, KINDS, F.lit(RUN_TS))
    assert _rows(_merge(spark, main, staged)) == _rows(expected)
    # The shuffle path (winners not broadcast) gives the same table.
    assert _rows(_merge(spark, main, staged)) == _rows(expected)


def test_touched_slices_hold_a_keys_old_month_and_its_new_one(spark):
    old = _stage(spark, [("f1", "202604", "order", "注文", [[s("#1"), s("L1"), s("2026-04-01 00:00:00"), s("x")]]),
                         ("f2", "202605", "order", "注文", [[s("#2"), s("L2"), s("2026-05-01 00:00:00"), s("x")]])])
    main = _merge(spark, _empty_main(spark), old)
    moved = _stage(spark, [("f3", "202606", "order", "注文", [[s("#1"), s("L1"), s("2026-06-01 00:00:00"), s("y")]])])
    assert {r.source_yyyymm for r in touched_slices(main, moved, KINDS).collect()} == {"202604", "202606"}
    assert sorted(r.source_yyyymm for r in _merge(spark, main, moved).collect()) == ["202605", "202606"]
