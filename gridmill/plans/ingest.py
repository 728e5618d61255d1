"""The load job: plan the units of a run, stage them once, gate, merge, record.

One run handles every target workbook in one set-based Spark job:

1. plan: target files at their newest version x the four kinds, the exact
   required tab found or not, the change decision against the manifest and
   any read failure of the version or its tab;
2. stage: read the cells of pending tabs only, normalise them and write the
   staging set once (the gate, the merge and the manifest all read it);
3. gate: per unit, reject NULL/empty or repeated key texts;
4. merge: upsert rows of units that passed into main (see ``operators.merge``)
   and write the new main version;
5. record: write the manifest after main, so a stop in between causes a
   reload next time, never a lost load.

Units fail alone: read failures, time-of-day cells and gate failures become
error records while the other units load.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.feed import Feed, RunOptions
from gridmill.operators import keys as K
from gridmill.operators.manifest import (
    UNIT_KEY,
    apply_manifest_writes,
    change_detection,
    latest_manifest_record,
    manifest_lookup,
    outcome_records,
)
from gridmill.operators.merge import MAIN_COLUMNS, SLICE_COLUMNS, leftovers, touched_slices, upsert, written_rows
from gridmill.operators.normalize import STAGING_COLUMNS, STAGING_SCHEMA, normalize, rows_of_tabs
from gridmill.operators.tabs import resolve_required_tabs
from gridmill.operators.targets import select_target_files, source_month_filter
from gridmill.runtime import run_timestamp, write_and_reload

TIME_CELL_ERROR = "unsupported cell value: time of day"

# Staged columns kept on disk: the envelope plus what the gate and merge need.
_STAGED_EXTRA = ("order_name", "lineitem_id", "lineitem_sku", "shipping_lines_ids",
                 "created_at", "updated_at", "cancelled_at",
                 "created_at_text", "updated_at_text", "cancelled_at_text", "has_time")
STAGED_SCHEMA = (
    STAGING_SCHEMA + ", order_name string, lineitem_id string, lineitem_sku string, shipping_lines_ids string, "
    "created_at timestamp, updated_at timestamp, cancelled_at timestamp, created_at_text string, "
    "updated_at_text string, cancelled_at_text string, has_time boolean"
)
_STATS_SCHEMA = "source_file_id string, sheet_kind string, staged_rows bigint, has_time int"
_GROUPS_SCHEMA = "source_file_id string, sheet_kind string, key_text array<string>, row_count bigint"
_GATE_SCHEMA = "source_file_id string, sheet_kind string, issue_rows bigint, passed boolean, error_message string"


def default_run_ts(feed: Feed) -> dt.datetime:
    """Start of the day after the latest listing: a deterministic run time after every observation."""
    latest = feed.drive_files.agg(F.max("listed_at").alias("t")).first().t
    if latest is None:
        return dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)
    latest = run_timestamp(latest)
    return dt.datetime(latest.year, latest.month, latest.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def targets_for(feed: Feed, opts: RunOptions, drive_files: DataFrame | None = None) -> DataFrame:
    targets = select_target_files(drive_files if drive_files is not None else feed.drive_files, feed.feed_folders, feed.spec)
    return source_month_filter(targets, opts.source, opts.from_yyyymm, opts.to_yyyymm)


def version_errors(read_errors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read failures per version (inspect, export) and per (version, tab)."""
    errs = read_errors.select(
        F.col("file_id").alias("source_file_id"),
        F.col("modified_time").alias("drive_modified_time"),
        "stage",
        "tab_title",
        "message",
    )
    per_version = (
        errs.filter(F.col("stage").isin("inspect", "export"))
        .groupBy("source_file_id", "drive_modified_time")
        .agg(
            F.min(F.when(F.col("stage") == "inspect", F.col("message"))).alias("inspect_message"),
            F.min(F.when(F.col("stage") == "export", F.col("message"))).alias("export_message"),
        )
    )
    per_tab = (
        errs.filter(F.col("stage") == "tab")
        .groupBy("source_file_id", "drive_modified_time", "tab_title")
        .agg(F.min("message").alias("tab_message"))
    )
    return per_version, per_tab


def plan_units(feed: Feed, opts: RunOptions, targets: DataFrame | None = None,
               manifest: DataFrame | None = None) -> DataFrame:
    """Every target file x kind with found flag, decision, read failures and the run's intent.

    Columns added: ``pending`` (the tab will be read), ``recorded`` (the run
    writes a manifest record: pending, or the version could not be inspected)
    and ``read_error`` (the error text of a failed read, cut to the limit).
    """
    targets = targets if targets is not None else targets_for(feed, opts)
    history = manifest if manifest is not None else feed.manifest_history
    resolved = resolve_required_tabs(targets, feed.kinds_df(), feed.sheet_tabs)
    decided = change_detection(resolved, manifest_lookup(history, targets))
    per_version, per_tab = version_errors(feed.read_errors)
    planned = decided.join(per_version, ["source_file_id", "drive_modified_time"], "left").join(
        per_tab, ["source_file_id", "drive_modified_time", "tab_title"], "left"
    )
    limit = feed.spec.error_text_limit
    full = F.lit(opts.mode == "full")
    pending = F.col("found") & (full | (F.col("decision") != F.lit("skip")))
    inspect = F.col("inspect_message").isNotNull()
    read_error = (
        F.when(inspect, F.concat(F.lit("failed to inspect spreadsheet: "), F.col("inspect_message")))
        .when(F.col("export_message").isNotNull(), F.concat(F.lit("failed to export spreadsheet: "), F.col("export_message")))
        .when(F.col("tab_message").isNotNull(), F.col("tab_message"))
    )
    return planned.select(
        "*",
        pending.alias("pending"),
        (pending | inspect).alias("recorded"),
        F.when(pending | inspect, F.substring(read_error, 1, limit)).alias("read_error"),
    )


def read_units(planned: DataFrame) -> DataFrame:
    """Units whose tab is read: pending and without a read failure."""
    return planned.filter(F.col("pending") & F.col("read_error").isNull())


def unit_tabs(units: DataFrame) -> DataFrame:
    """The tab versions of units, with the lineage to stamp on their rows."""
    return units.select(
        F.col("source_file_id").alias("file_id"),
        F.col("drive_modified_time").alias("modified_time"),
        "tab_title",
        "source",
        "sheet_kind",
        "source_file_name",
        "source_yyyymm",
    )


def stamped(staged: DataFrame, run_ts: Column, *others: str) -> DataFrame:
    """Staging records of normalised rows, stamped with the run time, plus any ``others`` of their columns."""
    return staged.select(
        *[
            run_ts.alias(c) if c == "ingested_at"
            else F.lit(None).cast("timestamp").alias(c) if c == "updated_ingestion_at"
            else F.col(c)
            for c in STAGING_COLUMNS
        ],
        *others,
    )


def stage(feed: Feed, units: DataFrame, run_ts: Column) -> DataFrame:
    """Normalised rows of the given units (not yet written), stamped with the run time."""
    tabs = unit_tabs(units)
    return stamped(normalize(rows_of_tabs(feed.sheet_rows, tabs), tabs, feed.spec), run_ts, *_STAGED_EXTRA)


def write_staging(feed: Feed, units: DataFrame, run_ts: Column, path: str) -> DataFrame:
    """Stage the units and write the staging set once; returns it read back."""
    return write_and_reload(stage(feed, units, run_ts), path)


def unit_stats(staging: DataFrame) -> DataFrame:
    """Staged row count and time-cell flag per unit."""
    return staging.groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.max(F.col("has_time").cast("int")).alias("has_time")
    )


def outcomes(planned: DataFrame, stats: DataFrame, gate: DataFrame) -> DataFrame:
    """Outcome of every recorded unit: status, error text, staged rows, gate counts."""
    recorded = planned.filter(F.col("recorded"))
    joined = recorded.join(stats, list(UNIT_KEY), "left").join(
        gate.select(*UNIT_KEY, "passed", "issue_rows", F.col("error_message").alias("gate_error")), list(UNIT_KEY), "left"
    )
    time_error = F.coalesce(F.col("has_time"), F.lit(0)) == 1
    error = (
        F.when(F.col("read_error").isNotNull(), F.col("read_error"))
        .when(time_error, F.lit(TIME_CELL_ERROR))
        .when(F.col("passed") == F.lit(False), F.col("gate_error"))
    )
    return joined.select(
        "*",
        F.when(error.isNull(), F.lit("success")).otherwise(F.lit("error")).alias("status"),
        error.alias("error_message"),
    ).withColumn(
        "staged_rows",
        F.when(F.col("read_error").isNull(), F.coalesce(F.col("staged_rows"), F.lit(0))).cast("bigint"),
    )


class LoadStopped(RuntimeError):
    """Raised when a run is asked to stop part-way (to rehearse recovery)."""


@dataclass
class LoadResult:
    main: DataFrame
    manifest: DataFrame
    outcomes: DataFrame
    staging: DataFrame
    planned: DataFrame
    gate: DataFrame
    groups: DataFrame
    recorded: bool = True
    # The main rows that the load inserted or updated, worked out when read; None if there are none.
    written: DataFrame | None = None


def in_slices(slices: list[tuple[str, str, str]]) -> Column:
    """Whether a main row lies in one of the (source, sheet_kind, source_yyyymm) slices.

    On a table partitioned by these columns the test prunes partitions.
    """
    name = F.to_json(F.array(*[F.col(c) for c in SLICE_COLUMNS]))
    return F.coalesce(name.isin([json.dumps(s, ensure_ascii=False, separators=(",", ":")) for s in slices]), F.lit(False))


def ingest(feed: Feed, opts: RunOptions, out: str, main: DataFrame | None = None,
           manifest_history: DataFrame | None = None, targets: DataFrame | None = None,
           stop_after: str | None = None, on_main_written=None, main_out: str | None = None, create: bool = False,
           remove_leftovers: bool = False, staged_before=None) -> LoadResult:
    """Run one load (``opts.mode`` delta or full) and write main, then the manifest, under ``out``.

    ``main`` and ``manifest_history`` default to the feed's tables, or to empty
    ones where a first load finds none; the manifest may be a history (several
    writes per key) or a current table. ``create`` writes both even if there is
    nothing to put in them, for a first load. ``remove_leftovers`` also clears main of
    rows that the loaded workbooks no longer hold, and keeps them in a table of their
    own (``out/removed``); main's folder then has a partition column ``leftover``, false
    for the rows of the new main. Only the months of main that the load can change are
    merged and written (to ``main_out``, by default ``out/main``); the returned main is
    those plus the untouched rest of the input. ``on_main_written`` is called with the
    touched slices after main is written and before the manifest. ``stop_after``
    ("staging", "main" or "record", after ``on_main_written``) ends the run there, as a
    crash would.
    ``staged_before`` may return the staging set that a stopped run finished for the
    same plan, or None; it is then not made again.
    """
    spark = feed.spark
    run_ts = F.lit(run_timestamp(opts.run_ts))
    history = manifest_history if manifest_history is not None else feed.manifest_history
    main = (main if main is not None else feed.main_rows).select(*MAIN_COLUMNS)
    kinds = feed.kinds

    def stopped(point: str) -> None:
        if stop_after == point:
            raise LoadStopped(f"stopped after {point} under {out}")

    # Steps that several others read are written once; nothing stays cached.
    planned = write_and_reload(plan_units(feed, opts, targets, history), f"{out}/plan")
    staging, gate, groups, stats = (spark.createDataFrame([], s) for s in (STAGED_SCHEMA, _GATE_SCHEMA, _GROUPS_SCHEMA, _STATS_SCHEMA))
    if not create and planned.filter(F.col("recorded")).isEmpty():
        # Nothing to load or record: the current tables stay as they are.
        return LoadResult(main, latest_manifest_record(history), outcomes(planned, stats, gate), staging, planned, gate, groups, recorded=False)

    if not read_units(planned).isEmpty():
        ready = staged_before(planned) if staged_before is not None else None
        staging = ready if ready is not None else write_staging(feed, read_units(planned), run_ts, f"{out}/staging")
        stopped("staging")
        stats = unit_stats(staging)
        clean = staging.join(stats.filter(F.col("has_time") == 0).select(*UNIT_KEY), list(UNIT_KEY), "left_semi")
        groups = K.key_groups(clean, kinds, feed.spec)
        gate = write_and_reload(K.key_gate(groups), f"{out}/gate")
    result = write_and_reload(outcomes(planned, stats, gate), f"{out}/outcomes")

    ok = result.filter((F.col("status") == "success") & (F.col("staged_rows") > 0))
    loadable = staging.join(ok.select(*UNIT_KEY), list(UNIT_KEY), "left_semi")
    slices = touched_slices(main, loadable, kinds)
    loaded = result.filter(F.col("status") == "success").select(*UNIT_KEY)
    if remove_leftovers:
        slices = slices.unionByName(main.join(loaded, list(UNIT_KEY), "left_semi").select(*SLICE_COLUMNS)).distinct()
    # At most one slice per source, kind and month: a list that doesn't grow with the rows.
    touched = [tuple(r) for r in slices.collect()]
    new_main = main
    if touched:
        merged = upsert(main.filter(in_slices(touched)), loadable, kinds, run_ts)
        if remove_leftovers:
            # One pass writes both parts; the rows to keep are the new main.
            marked = write_and_reload(leftovers(merged, loaded, loadable), main_out or f"{out}/main", ("leftover", *SLICE_COLUMNS))
            marked.filter("leftover").drop("leftover").write.parquet(f"{out}/removed")
            written_main = marked.filter("not leftover").drop("leftover")
        else:
            # Gathered by slice, each task writes few, large files; Spark splits a very large slice by its measured size.
            written_main = write_and_reload(merged.hint("rebalance", *SLICE_COLUMNS), main_out or f"{out}/main", SLICE_COLUMNS)
        new_main = written_main.unionByName(main.filter(~in_slices(touched)))
    elif create:
        new_main = write_and_reload(main, main_out or f"{out}/main")
    stopped("main")
    if on_main_written is not None:
        on_main_written(touched)
    stopped("record")
    new_manifest = write_and_reload(
        apply_manifest_writes(latest_manifest_record(history), outcome_records(result, run_ts)), f"{out}/manifest")
    written = written_rows(main.filter(in_slices(touched)), loadable, kinds, run_ts) if touched else None
    return LoadResult(new_main, new_manifest, result, staging, planned, gate, groups, written=written)


def dry_run(feed: Feed, opts: RunOptions, out: str) -> DataFrame:
    """Plan and normalise pending tabs, write their staging JSON lines; no gate, no table writes.

    Returns one row per unit read (no read failure, no time cell) with its
    decision and staged row count (0 for a header-only tab).
    """
    from gridmill.sources.jsonl import UNIT_COLUMNS, write_staging_jsonl

    planned = write_and_reload(plan_units(feed, opts), f"{out}/plan")
    units = read_units(planned)
    counts = write_staging_jsonl(stage(feed, units, F.lit(run_timestamp(opts.run_ts))), units.select(*UNIT_COLUMNS), f"{out}/jsonl")
    return units.join(counts, list(UNIT_COLUMNS)).select(
        "source", "sheet_kind", "source_file_id", "source_yyyymm", "decision", F.col("rows_written").alias("row_count"))


def stage_one_by_one(feed: Feed, opts: RunOptions, out: str) -> DataFrame:
    """A staging area that only ever holds the unit staged last, as it is after the run's last unit.

    Units go in order of month, file and kind, and each replaces all that the area
    holds, also if it has no rows. A unit that can't be read or encoded leaves the area
    as it was. Since whatever earlier workbooks leave is replaced, the work starts
    at the last workbook, and with the one before it only if none of its units gets
    that far.
    """
    units = read_units(write_and_reload(plan_units(feed, opts), f"{out}/plan"))
    place = F.struct("source_yyyymm", "source_file_id")
    area, before = f"{out}/staging", F.lit(True)
    while (last := units.filter(before).agg(F.max(place).alias("last")).first().last) is not None:
        number = F.lit(last.source_file_id)
        workbook = units.filter(F.col("source_file_id") == number)
        kinds = {row.sheet_kind for row in workbook.select("sheet_kind").collect()}
        staged = write_and_reload(stage(feed, workbook, F.lit(run_timestamp(opts.run_ts))), f"{out}/workbooks/{last.source_yyyymm}-{last.source_file_id}")
        timed = {row.sheet_kind for row in staged.filter("has_time").select("sheet_kind").distinct().collect()}
        ready = [k.sheet_kind for k in feed.kinds if k.sheet_kind in kinds - timed]
        for kind in ready:
            staged.filter(F.col("sheet_kind") == kind).select(*STAGING_COLUMNS).write.mode("overwrite").parquet(area)
        if ready:
            return feed.spark.read.schema(staged.select(*STAGING_COLUMNS).schema).parquet(area)
        before = place < F.struct(F.lit(last.source_yyyymm).alias("source_yyyymm"), number.alias("source_file_id"))
    return feed.spark.createDataFrame([], STAGING_SCHEMA)


def run_report(planned: DataFrame, result: DataFrame, staging: DataFrame, kinds) -> DataFrame:
    """One outcome line per target file and kind: MISS, SKIP, ERROR or OK with counts and error text."""
    unparsed = (
        staging.filter(K.null_typed_part(kinds))
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("unparsed"))
    )
    r = result.select(*UNIT_KEY, F.col("status").alias("r_status"), F.col("error_message").alias("r_error"),
                      F.col("staged_rows").alias("r_staged"), F.col("passed").alias("r_passed"))
    joined = planned.join(r, list(UNIT_KEY), "left").join(unparsed, list(UNIT_KEY), "left")
    inspect = F.col("inspect_message").isNotNull()
    outcome = (
        F.when(inspect, F.lit("ERROR"))
        .when(~F.col("found"), F.lit("MISS"))
        .when(~F.col("pending"), F.lit("SKIP"))
        .when(F.col("r_status") == "error", F.lit("ERROR"))
        .otherwise(F.lit("OK"))
    )
    gate_failed = (F.col("r_status") == "error") & (F.col("r_passed") == F.lit(False)) & F.col("read_error").isNull()
    return joined.select(
        "source",
        "source_yyyymm",
        "source_file_id",
        "sheet_kind",
        outcome.alias("outcome"),
        F.when((outcome == "OK") | gate_failed, F.col("r_staged")).cast("bigint").alias("staged_rows"),
        F.when(outcome == "OK", F.coalesce(F.col("unparsed"), F.lit(0))).cast("bigint").alias("unparsed_key_rows"),
        F.when(outcome == "ERROR", F.col("r_error")).alias("error_message"),
    )

