"""File-by-file replay of merges: the model the one-pass upsert must equal.

Units are applied one at a time in ascending (source_yyyymm, source_file_id)
and kind order; each is merged alone: a main row matching on (source,
sheet_kind, typed key) takes the staged row if the hashes differ, an
unmatched staged row inserts. Merges of different keys never interact, so
the replay runs per key group (``applyInPandas``), replaying that key's
versions in order against that key's main rows. Rows with a NULL typed key
part never match anything: main ones stay, staged ones insert.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.feed import KindSpec
from gridmill.operators.keys import key_slots, match_slots, null_typed_part
from gridmill.operators.merge import MAIN_COLUMNS, as_main_rows
from gridmill.spec import DEFAULT_SPEC, FeedSpec
from pyspark import cloudpickle

# Functions of this module run inside tasks: ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _make_replay(columns: tuple[str, ...], key_columns: tuple[str, ...], run_value):
    """The replay of one bucket of keys; self-contained so executors need no import of this package."""
    keep_on_update = ("source", "sheet_kind", "ingested_at")

    def replay_key(main: list[dict], staged: list[dict]) -> list[dict]:
        main.sort(key=lambda r: r["_order"])
        staged.sort(key=lambda r: (r["source_yyyymm"], r["source_file_id"], r["_kind_rank"], r["source_row_number"]))
        rows = main
        for v in staged:
            if not rows:
                rows.append(dict(v, ingested_at=run_value, updated_ingestion_at=None))
                continue
            for i, r in enumerate(rows):
                if r["row_hash"] != v["row_hash"]:
                    upd = dict(v)
                    for c in keep_on_update:
                        upd[c] = r[c]
                    upd["updated_ingestion_at"] = run_value
                    rows[i] = upd
        return rows

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        groups: dict[tuple, tuple[list, list]] = {}
        for rec in pdf.to_dict("records"):
            key = tuple(rec[c] for c in key_columns)
            sides = groups.setdefault(key, ([], []))
            sides[rec["_side"]].append(rec)
        out: list[dict] = []
        for main, staged in groups.values():
            out.extend(replay_key(main, staged))
        return pd.DataFrame(out, columns=list(columns))

    return replay


def replay_units(main: DataFrame, staged: DataFrame, kinds: tuple[KindSpec, ...], run_ts: Column,
                 spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Main after applying the staged units one at a time (see module docstring)."""
    ts_value = main.sparkSession.range(1).select(run_ts.alias("t")).first().t
    run_value = pd.Timestamp(ts_value)
    if run_value.tzinfo is None:
        run_value = run_value.tz_localize("UTC")
    slots = [f"k_{s}" for s in key_slots(kinds)]
    rank = F.create_map(*[x for i, k in enumerate(spec.kind_order) for x in (F.lit(k), F.lit(i))])

    staged_keyed = as_main_rows(staged.filter(~null_typed_part(kinds))).select(
        *MAIN_COLUMNS, *match_slots(kinds, spec)
    )
    staged_side = staged_keyed.select(
        *MAIN_COLUMNS,
        *slots,
        F.lit(1).alias("_side"),
        F.coalesce(F.try_element_at(rank, F.col("sheet_kind")), F.lit(99)).alias("_kind_rank"),
        F.lit(0).cast("bigint").alias("_order"),
    )
    main_keyed = main.select(*MAIN_COLUMNS, *match_slots(kinds, spec))
    has_null = F.greatest(*[F.col(s).isNull() for s in slots])
    main_side = main_keyed.filter(~has_null).select(
        *MAIN_COLUMNS, *slots, F.lit(0).alias("_side"), F.lit(0).alias("_kind_rank"),
        F.monotonically_increasing_id().alias("_order"),
    )
    both = main_side.unionByName(staged_side)
    schema = main.select(*MAIN_COLUMNS).schema

    key_columns = ("source", "sheet_kind", *slots)
    replay = _make_replay(tuple(MAIN_COLUMNS), key_columns, run_value)
    # Many keys per pandas call: bucket keys by hash so each call replays a
    # whole bucket, key by key.
    buckets = int(main.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = both.withColumn("_bucket", F.pmod(F.hash(*key_columns), F.lit(buckets)))
    replayed = bucketed.groupBy("_bucket").applyInPandas(replay, schema)
    unkeyed_main = main_keyed.filter(has_null).select(*MAIN_COLUMNS)
    inserts = as_main_rows(staged.filter(null_typed_part(kinds))).withColumn("ingested_at", run_ts)
    return replayed.unionByName(unkeyed_main).unionByName(inserts.select(*MAIN_COLUMNS))
