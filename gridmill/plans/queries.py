"""Named queries over a feed folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the jobs and reports a data team runs against a feed: loads,
their building blocks exposed as inspectable steps, and audits. Jobs that
write (loads, staging files, partitioned tables) write under a fresh run
folder below ``spark.checkpoint.dir`` and return what they wrote, read back.

Unless a query says otherwise, the run time is :func:`default_run_ts` (the
day after the latest listing) and checks that inspect a load use the full
work list (every found tab of every target file).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.feed import MAIN_SCHEMA, STATE_SCHEMAS, Feed, RunOptions, open_feed
from gridmill.operators import audit as A
from gridmill.operators import keys as K
from gridmill.operators import normalize as N
from gridmill.operators import versions as V
from gridmill.operators.manifest import (
    MANIFEST_COLUMNS,
    UNIT_KEY,
    change_detection as _change_detection,
    latest_manifest_record as _latest_manifest_record,
    manifest_lookup as _manifest_lookup,
    outcome_records,
)
from gridmill.operators.merge import MAIN_COLUMNS, change_feed, stale_fallback_rows as _stale_fallback_rows, upsert
from gridmill.operators.tabs import (
    missing_tab_report as _missing_tab_report,
    resolve_required_tabs as _resolve_required_tabs,
    tab_catalog_scan as _tab_catalog_scan,
)
from gridmill.operators.targets import (
    latest_file_versions as _latest_file_versions,
    select_target_files as _select_target_files,
    source_month_filter as _source_month_filter,
    target_versions,
)
from gridmill.plans import ingest as I
from gridmill.runtime import new_run_folder, run_timestamp, write_and_reload
from gridmill.sources.catalog import file_catalog_scan as _file_catalog_scan
from gridmill.sources.textgrid import text_grid


def _feed(spark: SparkSession, folder: str) -> Feed:
    return open_feed(spark, folder)


def _opts(feed: Feed, mode: str = "delta", **kw) -> RunOptions:
    return RunOptions(run_ts=I.default_run_ts(feed), mode=mode, **kw)


# ------------------------------------------------------------------ catalog


def file_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current, non-trashed files of every folder with their metadata."""
    return _file_catalog_scan(_feed(spark, folder).drive_files)


def select_target_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly export workbooks in configured feed folders, with their month."""
    feed = _feed(spark, folder)
    return _select_target_files(feed.drive_files, feed.feed_folders)


def source_month_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Target files within the documented backfill months (all sources)."""
    feed = _feed(spark, folder)
    return _source_month_filter(
        _select_target_files(feed.drive_files, feed.feed_folders), None, feed.spec.backfill_from, feed.spec.backfill_to
    )


def latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest listed version of every target file over all observations."""
    feed = _feed(spark, folder)
    return _latest_file_versions(feed.drive_files, feed.feed_folders, None)


def tab_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Tabs of each target workbook's newest version."""
    feed = _feed(spark, folder)
    return _tab_catalog_scan(_select_target_files(feed.drive_files, feed.feed_folders), feed.sheet_tabs)


def _resolved(feed: Feed) -> DataFrame:
    return _resolve_required_tabs(_select_target_files(feed.drive_files, feed.feed_folders), feed.kinds_df(), feed.sheet_tabs)


def resolve_required_tabs(spark: SparkSession, folder: str) -> DataFrame:
    """Found or missing, per target workbook and required tab."""
    return _resolved(_feed(spark, folder)).select("source_file_id", "sheet_kind", "found", "sheet_id")


def missing_tab_report(spark: SparkSession, folder: str) -> DataFrame:
    """Required tabs absent from target workbooks, with near-miss titles."""
    feed = _feed(spark, folder)
    return _missing_tab_report(_resolved(feed), feed.sheet_tabs, feed.read_errors)


# ------------------------------------------------------------------ manifest


def latest_manifest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Current manifest: newest record per file and kind."""
    return _latest_manifest_record(_feed(spark, folder).manifest_history)


def manifest_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current manifest record of each target file for each kind."""
    feed = _feed(spark, folder)
    targets = _select_target_files(feed.drive_files, feed.feed_folders)
    return _manifest_lookup(feed.manifest_history, targets).select(
        "source_file_id", "sheet_kind", "drive_modified_time", "status", "last_ingested_at", "row_count", "error_message"
    )


def _decided(feed: Feed) -> DataFrame:
    targets = _select_target_files(feed.drive_files, feed.feed_folders)
    return _change_detection(_resolved(feed), _manifest_lookup(feed.manifest_history, targets))


def change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Load decision (initial, modified, skip) per target file and kind."""
    return _decided(_feed(spark, folder)).select("source_file_id", "sheet_kind", "decision")


def work_list(spark: SparkSession, folder: str) -> DataFrame:
    """Units a delta run loads (plus all kinds of versions that cannot be inspected)."""
    feed = _feed(spark, folder)
    planned = I.plan_units(feed, _opts(feed, "delta"))
    return planned.filter(F.col("recorded")).select(
        "source", "source_file_id", "source_yyyymm", "drive_modified_time", "sheet_kind", "decision"
    )


def late_month_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Past months changed after their last successful load (current month = month of the run)."""
    feed = _feed(spark, folder)
    current = I.default_run_ts(feed).strftime("%Y%m")
    return A.late_month_edits(_decided(feed), current)


def error_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Error records the next delta run retries, with whether their tab exists."""
    feed = _feed(spark, folder)
    return A.error_retry_queue(_latest_manifest_record(feed.manifest_history), _resolved(feed))


# ------------------------------------------------------------------ normalisation of all tab versions


def _all_rows(feed: Feed) -> DataFrame:
    return N.distinct_rows(feed.sheet_rows)


def header_snake_case(spark: SparkSession, folder: str) -> DataFrame:
    """Snake-case name of every header cell of every tab version."""
    feed = _feed(spark, folder)
    return N.header_cells(_all_rows(feed), feed.spec).select(*N.TAB_KEY, "position", "header", F.col("base").alias("name"))


def header_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column names per tab version (repeats suffixed), with shadowing."""
    feed = _feed(spark, folder)
    return N.header_cells(_all_rows(feed), feed.spec).select(*N.TAB_KEY, "position", "base", "final", "shadowed")


def canonical_value(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical text of every data cell of every tab version."""
    feed = _feed(spark, folder)
    rows = _all_rows(feed).filter(F.col("row_number") >= 2)
    cells = rows.select(*N.ROW_KEY, F.posexplode(N.canonical_cells(F.col("cells"))).alias("p", "c"))
    return cells.select(
        *N.ROW_KEY, (F.col("p") + 1).alias("position"), "c.canonical", "c.is_bool", "c.unsupported"
    )


def error_cell_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Error cells with the raw text recovered where the file keeps one."""
    feed = _feed(spark, folder)
    cells = _all_rows(feed).select(*N.ROW_KEY, F.posexplode("cells").alias("p", "c")).filter(F.col("c.type") == "error")
    recovered = F.col("c.raw").isNotNull()
    return cells.select(
        *N.ROW_KEY,
        (F.col("p") + 1).alias("position"),
        F.when(recovered, F.lit("string")).otherwise(F.lit("error")).alias("recovered_type"),
        F.when(recovered, F.col("c.raw")).otherwise(F.col("c.value")).alias("recovered_value"),
    )


def _all_tabs(feed: Feed) -> DataFrame:
    return feed.sheet_rows.select(*N.TAB_KEY).distinct()


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank data rows of every tab version (row numbers keep their gaps)."""
    rows = _feed(spark, folder).sheet_rows.filter(F.col("row_number") >= 2)
    # Copies have equal cells, so the cells are judged first and only the keys are shuffled.
    return rows.filter(N.has_content(F.col("cells"))).select(*N.ROW_KEY).distinct()


def align_ragged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept row's values under its tab's column names (NULL-padded, overflow dropped)."""
    feed = _feed(spark, folder)
    rows = _all_rows(feed)
    kept = N.kept_rows(rows, _all_tabs(feed), feed.spec, with_all=True)
    # Fields are exploded before their values are rendered: compiled code does that faster than a loop over an array.
    fields = kept.select(*N.ROW_KEY, "cells", F.explode("all_fields").alias("f"))
    value = N.aligned_value(F.col("f"), F.get("cells", F.col("f.pos") - 1))
    return fields.select(*N.ROW_KEY, value.alias("v")).select(*N.ROW_KEY, "v.name", "v.value", "v.is_bool")


def _lineage_tabs(feed: Feed) -> DataFrame:
    """Every listed version of every target file x each tab titled like a kind, with lineage."""
    targets = _select_target_files(feed.drive_files, feed.feed_folders)
    versions = target_versions(feed.drive_files, targets)
    return versions.crossJoin(feed.kinds_df().select("sheet_kind", "tab_title")).select(
        F.col("source_file_id").alias("file_id"),
        F.col("drive_modified_time").alias("modified_time"),
        "tab_title",
        "source",
        "sheet_kind",
        "source_file_name",
        "source_yyyymm",
    )


def _version_staging(feed: Feed) -> DataFrame:
    tabs = _lineage_tabs(feed)
    rows = N.rows_of_tabs(feed.sheet_rows, tabs)
    return N.normalize(rows, tabs, feed.spec)


def attach_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage of every kept data row of every version of every target tab."""
    return _version_staging(_feed(spark, folder)).select(
        "source", "sheet_kind", "source_file_id", "source_file_name", "source_yyyymm", "source_row_number", "drive_modified_time"
    )


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 fingerprint of every normalised row (payload and lineage)."""
    return _version_staging(_feed(spark, folder)).select(
        "source_file_id", "drive_modified_time", "sheet_kind", "source_row_number", "row_hash"
    )


def staging_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every normalised row as a staging record (payload JSON, envelope, load time)."""
    feed = _feed(spark, folder)
    run_ts = F.lit(I.default_run_ts(feed))
    return I.stamped(_version_staging(feed), run_ts)


def promote_typed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted text and time columns of every normalised row."""
    return _version_staging(_feed(spark, folder)).select(
        "source_file_id", "drive_modified_time", "sheet_kind", "source_row_number",
        "order_name", "lineitem_id", "lineitem_sku", "shipping_lines_ids", "created_at", "updated_at", "cancelled_at",
    )


def business_key(spark: SparkSession, folder: str) -> DataFrame:
    """Business key (text and typed parts) of every normalised row."""
    feed = _feed(spark, folder)
    return K.business_key(_version_staging(feed), feed.kinds, feed.spec)


def header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Column names seen per source and kind, flagging envelope and unknown names."""
    feed = _feed(spark, folder)
    tabs = _lineage_tabs(feed)
    rows = N.rows_of_tabs(feed.sheet_rows, tabs)
    cells = N.header_cells(rows, feed.spec).join(tabs, list(N.TAB_KEY))
    known = F.array(*[F.lit(v) for v in sorted(set(feed.spec.known_headers.values()))])
    reserved = F.array(*[F.lit(v) for v in feed.spec.envelope])
    return (
        cells.groupBy("source", "sheet_kind", F.col("final").alias("name"))
        .agg(
            F.count_distinct("file_id", "modified_time").alias("tab_versions"),
            F.min("source_yyyymm").alias("first_yyyymm"),
            F.max("source_yyyymm").alias("last_yyyymm"),
        )
        .select(
            "source", "sheet_kind", "name", "tab_versions", "first_yyyymm", "last_yyyymm",
            F.array_contains(reserved, F.col("name")).alias("reserved"),
            F.array_contains(known, F.col("name")).alias("known"),
        )
    )


# ------------------------------------------------------------------ workbook versions


def workbook_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that each re-save of a workbook added, removed or edited, with the columns that differ."""
    feed = _feed(spark, folder)
    run = new_run_folder(spark, "workbook_version_changes")
    return V.version_changes(feed.sheet_rows, feed.kinds_df(), lambda df, name: write_and_reload(df, f"{run}/{name}"), feed.spec)


def vanished_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Main rows whose order line is gone from the newest version of their workbook; loads never delete them."""
    feed = _feed(spark, folder)
    planned = write_and_reload(I.plan_units(feed, _opts(feed, "full")), f"{new_run_folder(spark, 'vanished_rows')}/plan")
    units = I.read_units(planned)
    tabs = I.unit_tabs(units)
    lines = V.order_lines(N.rows_of_tabs(feed.sheet_rows, tabs), tabs, feed.spec)
    return V.vanished_rows(feed.main_rows, units, lines)


# ------------------------------------------------------------------ staging JSON lines


# ------------------------------------------------------------------ load checks (full work list)


@dataclass
class _Checks:
    feed: Feed
    planned: DataFrame
    staging: DataFrame
    stats: DataFrame
    groups: DataFrame
    gate: DataFrame
    result: DataFrame


def _checks(spark: SparkSession, folder: str, mode: str = "full") -> _Checks:
    feed = _feed(spark, folder)
    opts = _opts(feed, mode)
    run = new_run_folder(spark, f"checks_{mode}")
    run_ts = F.lit(run_timestamp(opts.run_ts))
    planned = write_and_reload(I.plan_units(feed, opts), f"{run}/plan")
    staging = I.write_staging(feed, I.read_units(planned), run_ts, f"{run}/staging")
    stats = I.unit_stats(staging)
    clean = staging.join(
        stats.filter(F.col("has_time") == 0).select(*UNIT_KEY),
        list(UNIT_KEY), "left_semi",
    )
    groups = K.key_groups(clean, feed.kinds, feed.spec)
    gate = K.key_gate(groups)
    result = I.outcomes(planned, stats, gate)
    return _Checks(feed, planned, clean, stats, groups, gate, result)


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging set of a full run: every readable found tab, normalised once."""
    return _checks(spark, folder).staging.select(*N.STAGING_COLUMNS)


def null_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key groups with a NULL or empty part, per unit."""
    return K.null_key_check(_checks(spark, folder).groups)


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key texts repeated within a unit."""
    return K.duplicate_key_check(_checks(spark, folder).groups)


def key_issue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null-key and duplicate-key findings per unit, stacked."""
    return K.order_issue_report(K.key_issue_report(_checks(spark, folder).groups))


def key_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or reject per staged unit, with the issue row count."""
    return _checks(spark, folder).gate


def rejected_unit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units the key gate rejected, with issue counts and the worst key."""
    c = _checks(spark, folder)
    return K.rejected_unit_report(c.gate, c.groups, c.planned)


def staging_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows and their smallest and largest sheet row per file and kind."""
    return _checks(spark, folder).staging.groupBy(
        "source", "sheet_kind", "source_file_id", "source_file_name", "source_yyyymm"
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("source_row_number").alias("min_row_number"),
        F.max("source_row_number").alias("max_row_number"),
    )


def unit_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and manifest lineage of each staged unit."""
    return _checks(spark, folder).staging.groupBy(
        "source", "sheet_kind", "source_file_id", "source_file_name", "source_yyyymm", "drive_modified_time"
    ).agg(F.count(F.lit(1)).alias("row_count"))


def unparseable_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose key time has text but does not parse, per unit passing the gate."""
    c = _checks(spark, folder)
    passed = c.gate.filter("passed").select(*UNIT_KEY)
    return K.unparseable_key_rows(c.staging.join(passed, list(UNIT_KEY), "left_semi"), c.feed.kinds)


def content_only_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of payload, source and kind only, for each staged row."""
    feed = _feed(spark, folder)
    opts = _opts(feed, "full")
    planned = I.plan_units(feed, opts)
    units = I.read_units(planned).select(
        F.col("source_file_id").alias("file_id"), F.col("drive_modified_time").alias("modified_time"),
        "tab_title", "source", "sheet_kind", "source_file_name", "source_yyyymm",
    )
    staged = N.normalize(N.rows_of_tabs(feed.sheet_rows, units), units, feed.spec)
    timed = staged.filter("has_time").select(*UNIT_KEY).distinct()
    return staged.join(timed, list(UNIT_KEY), "left_anti").select(
        "source_file_id", "sheet_kind", "source_row_number", N.content_hash(F.col("entries")).alias("content_hash")
    )


def _passing(c: _Checks) -> DataFrame:
    ok = c.result.filter((F.col("status") == "success") & (F.col("staged_rows") > 0)).select(*UNIT_KEY)
    return c.staging.join(ok, list(UNIT_KEY), "left_semi")


def last_file_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Winning version and version count per typed key across files."""
    from gridmill.operators.merge import last_file_wins as _lfw

    c = _checks(spark, folder)
    w = _lfw(_passing(c), c.feed.kinds)
    slot = {s: f"k_{s}" for s in K.key_slots(c.feed.kinds)}
    timed = [k.sheet_kind for k in c.feed.kinds if "updated_at" in k.key_columns]
    numbered = [k.sheet_kind for k in c.feed.kinds if "source_row_number" in k.key_columns]
    return w.select(
        "source", "sheet_kind",
        F.col(slot["order_name"]).alias("order_name"),
        F.col(slot["lineitem_id"]).alias("lineitem_id"),
        F.when(F.col("sheet_kind").isin(timed), F.col(slot["updated_at"])).alias("key_updated_at"),
        F.when(F.col("sheet_kind").isin(numbered), F.col(slot["source_row_number"])).alias("key_row_number"),
        "source_file_id", "source_row_number", "versions",
    )


def _upsert_kinds(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> DataFrame:
    c = _checks(spark, folder)
    staged = _passing(c).filter(F.col("sheet_kind").isin(list(kinds)))
    run_ts = F.lit(I.default_run_ts(c.feed))
    return upsert(c.feed.main_rows.select(*MAIN_COLUMNS), staged, c.feed.kinds, run_ts)


def upsert_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Main after merging staged order, shipping and expired rows on their primary keys."""
    return _upsert_kinds(spark, folder, ("order", "shipping", "expired"))


def upsert_fallback_key(spark: SparkSession, folder: str) -> DataFrame:
    """Main after merging staged cancel rows on the fallback key (with the sheet row number)."""
    return _upsert_kinds(spark, folder, ("cancel",))


def stale_fallback_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cancel rows kept more than once because their sheet row number shifted."""
    return _stale_fallback_rows(upsert_fallback_key(spark, folder))


def _written(spark: SparkSession, folder: str) -> DataFrame:
    c = _checks(spark, folder)
    return outcome_records(c.result, F.lit(I.default_run_ts(c.feed))), c


def manifest_success(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest records a full run writes for units that loaded rows."""
    written, c = _written(spark, folder)
    ok = c.result.filter((F.col("status") == "success") & (F.col("staged_rows") > 0)).select(*UNIT_KEY)
    return written.join(ok, list(UNIT_KEY), "left_semi").select(*MANIFEST_COLUMNS)


def manifest_zero_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest records a full run writes for found tabs without data rows."""
    written, c = _written(spark, folder)
    empty = c.result.filter((F.col("status") == "success") & (F.col("staged_rows") == 0)).select(*UNIT_KEY)
    return written.join(empty, list(UNIT_KEY), "left_semi").select(*MANIFEST_COLUMNS)


def manifest_error(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest records a full run writes for failed units."""
    written, _ = _written(spark, folder)
    return written.filter(F.col("status") == "error")


# ------------------------------------------------------------------ loads


def _load(spark: SparkSession, folder: str, mode: str, remove_leftovers: bool = False, **kw) -> I.LoadResult:
    feed = _feed(spark, folder)
    run = new_run_folder(spark, f"ingest_{mode}")
    return I.ingest(feed, _opts(feed, mode, **kw), run, remove_leftovers=remove_leftovers)


def ingest_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Main table after an incremental load of new, changed and failed tabs."""
    return _load(spark, folder, "delta").main


def ingest_full(spark: SparkSession, folder: str) -> DataFrame:
    """Main table after reloading every found tab of every target workbook."""
    return _load(spark, folder, "full").main


def full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Main after reloading every workbook and removing the rows that loaded workbooks no longer hold."""
    return _load(spark, folder, "full", remove_leftovers=True).main


def delta_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The main rows an incremental load wrote: inserted, edited or merely saved again."""
    feed, run = _feed(spark, folder), new_run_folder(spark, "delta_change_feed")
    written = I.ingest(feed, _opts(feed), run).written
    if written is None:
        written = spark.createDataFrame([], f"{MAIN_SCHEMA}, inserted boolean, replaced_payload string")
    return write_and_reload(change_feed(written), f"{run}/changes")


def month_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Main table after a full load of the documented backfill months."""
    feed = _feed(spark, folder)
    return _load(spark, folder, "full", from_yyyymm=feed.spec.backfill_from, to_yyyymm=feed.spec.backfill_to).main


def failure_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest after a delta run: failures recorded per unit, the rest loaded."""
    return _load(spark, folder, "delta").manifest.select(*MANIFEST_COLUMNS)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per target file and kind of a delta run."""
    res = _load(spark, folder, "delta")
    feed = _feed(spark, folder)
    return I.run_report(res.planned, res.outcomes, res.staging, feed.kinds)


def ingest_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Pending units of a delta run with their staged row counts; writes only JSON lines."""
    feed = _feed(spark, folder)
    return I.dry_run(feed, _opts(feed, "delta"), new_run_folder(spark, "ingest_dry_run"))


def full_load_then_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill in full mode, write the three audit reports, return the status summary."""
    feed = _feed(spark, folder)
    run = new_run_folder(spark, "full_load_then_audit")
    res = I.ingest(feed, _opts(feed, "full", from_yyyymm=feed.spec.backfill_from, to_yyyymm=feed.spec.backfill_to), run)
    summary = write_and_reload(A.manifest_status_summary(res.manifest), f"{run}/audit/manifest_status_summary")
    A.manifest_error_report(res.manifest).write.parquet(f"{run}/audit/manifest_error_report")
    A.main_rows_by_month(res.main).write.parquet(f"{run}/audit/main_rows_by_month")
    return summary


# ------------------------------------------------------------------ audits of the stored state


def manifest_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, row counts and latest load time per source, kind and status."""
    return A.manifest_status_summary(_latest_manifest_record(_feed(spark, folder).manifest_history))


def manifest_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current manifest records not in success."""
    return A.manifest_error_report(_latest_manifest_record(_feed(spark, folder).manifest_history))


def main_rows_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Main rows per source, kind and file month."""
    return A.main_rows_by_month(_feed(spark, folder).main_rows)


def month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How far every documented month of every shop is loaded, months without a workbook included."""
    feed = _feed(spark, folder)
    return A.month_coverage(_resolved(feed), feed.manifest_history, feed.feed_folders, feed.kinds_df(), feed.spec.backfill_from, feed.spec.backfill_to)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts ordered, cancelled, expired and kept per shop, order month and currency."""
    return A.monthly_sales(_feed(spark, folder).main_rows)


def union_tagged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source, per-kind manifest tables stacked with their tags."""
    feed = _feed(spark, folder)
    return A.union_tagged_tables(_latest_manifest_record(feed.manifest_history), feed.feed_folders, feed.kinds_df())


def route_by_source_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source, per-kind main and manifest tables with their row counts."""
    feed = _feed(spark, folder)
    return A.route_by_source_kind(
        feed.main_rows, _latest_manifest_record(feed.manifest_history), feed.feed_folders, feed.kinds_df()
    )


def manifest_main_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Successful records' row counts beside the main rows of their file and kind."""
    feed = _feed(spark, folder)
    return A.manifest_main_reconciliation(_latest_manifest_record(feed.manifest_history), feed.main_rows)


def source_mixing_check(spark: SparkSession, folder: str) -> DataFrame:
    """Main rows whose source is not the feed of the folder their file is in."""
    from gridmill.operators.targets import feed_sources

    feed = _feed(spark, folder)
    current = _file_catalog_scan(feed.drive_files).join(feed_sources(feed.feed_folders), "folder_id", "left")
    return A.source_mixing_check(feed.main_rows, current.select(F.col("file_id").alias("source_file_id"), "source"))


def partitioned_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write main partitioned by source, kind and creation date; report the partitions."""
    from gridmill.sources.tables import write_main_partitioned

    feed = _feed(spark, folder)
    written = write_main_partitioned(feed.main_rows, new_run_folder(spark, "partitioned_clustered_write"))
    return A.partition_report(written)


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Main after loading every target workbook where neither main nor a manifest exists."""
    feed = _feed(spark, folder)
    run = new_run_folder(spark, "first_load")
    main, manifest = (spark.createDataFrame([], STATE_SCHEMAS[t]) for t in ("main_rows", "manifest_history"))
    return I.ingest(feed, _opts(feed, "delta"), run, main=main, manifest_history=manifest, create=True).main


def order_line_status(spark: SparkSession, folder: str) -> DataFrame:
    """What the four kinds of tables know of each order line; lines that lack an order have ``ordered`` false."""
    main = _feed(spark, folder).main_rows.dropna(subset=["source", "order_name", "lineitem_id"])
    states = {"ordered": "order", "shipped": "shipping", "cancelled": "cancel", "expired": "expired"}
    main = main.filter(F.col("sheet_kind").isin(list(states.values())))
    latest = lambda kind, column: F.max(F.when(F.col("sheet_kind") == kind, F.col(column)))
    return main.groupBy("source", "order_name", "lineitem_id").agg(
        *[F.bool_or(F.col("sheet_kind") == kind).alias(name) for name, kind in states.items()],
        latest("order", "created_at").alias("created_at"),
        latest("cancel", "cancelled_at").alias("cancelled_at"),
        latest("expired", "updated_at").alias("expired_at"))


def text_grid_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and cells, as displayed, of every tab that was delivered as text."""
    return text_grid(_feed(spark, folder).table("text_exports"))


def staging_replace(spark: SparkSession, folder: str) -> DataFrame:
    """What a staging area that each unit replaces holds after a full run's last unit."""
    feed = _feed(spark, folder)
    return I.stage_one_by_one(feed, _opts(feed, "full"), new_run_folder(spark, "staging_replace"))
