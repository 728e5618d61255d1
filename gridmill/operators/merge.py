"""Upsert of staged rows into the main table, equal to applying files one by one.

A file-by-file load applies units in ascending (source_yyyymm, source_file_id);
each merge matches main rows on (source, sheet_kind, typed key) with plain
equality, updates matches whose hash differs and inserts the rest, never
deleting. The one-pass merge here gives the same table:

1. rows with a NULL typed key part never match: each one inserts;
2. other rows are reduced per key to the last version applied, with the
   count of versions (a map-side-combined aggregate, so a hot key is cheap);
3. a matched main row takes the winner when the hashes differ or there were
   several versions (versions from different files always differ in hash,
   so the file-by-file load would have updated at least once), stamping
   ``updated_ingestion_at``; an unmatched winner inserts, stamped as updated
   too when it had several versions.

Main rows whose key has a NULL part stay out of the join, so they cannot pile
up in one partition. :func:`touched_slices` tells which months of main a load
can change at all; only those need to be merged and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.feed import KindSpec
from gridmill.operators.keys import key_slots, match_slots, null_typed_part

SLICE_COLUMNS = ("source", "sheet_kind", "source_yyyymm")

MAIN_COLUMNS = (
    "raw_payload",
    "source",
    "sheet_kind",
    "source_file_id",
    "source_file_name",
    "source_yyyymm",
    "source_row_number",
    "drive_modified_time",
    "row_hash",
    "ingested_at",
    "updated_ingestion_at",
    "order_name",
    "lineitem_id",
    "lineitem_sku",
    "created_at",
    "updated_at",
    "cancelled_at",
    "shipping_lines_ids",
)

def as_main_rows(staged: DataFrame) -> DataFrame:
    """Staged rows in the main table's shape (load times left NULL)."""
    return staged.select(
        *[
            F.lit(None).cast("timestamp").alias(c) if c in ("ingested_at", "updated_ingestion_at") else F.col(c)
            for c in MAIN_COLUMNS
        ]
    )


def last_file_wins(staged: DataFrame, kinds: tuple[KindSpec, ...]) -> DataFrame:
    """Per (source, kind, typed key) without NULL parts: the last version applied and the version count.

    Versions apply in ascending (source_yyyymm, source_file_id); within one
    file the later sheet row wins. Returns the ``k_`` slots, ``versions`` and
    the winner's main-table columns.
    """
    keyed = as_main_rows(staged.filter(~null_typed_part(kinds))).select(
        "source", "sheet_kind", *match_slots(kinds), *[c for c in MAIN_COLUMNS if c not in ("source", "sheet_kind")]
    )
    slots = [f"k_{s}" for s in key_slots(kinds)]
    order = ("source_yyyymm", "source_file_id", "source_row_number")
    rest = [c for c in MAIN_COLUMNS if c not in ("source", "sheet_kind") and c not in order]
    return (
        keyed.groupBy("source", "sheet_kind", *slots)
        .agg(F.max(F.struct(*order, *rest)).alias("w"), F.count(F.lit(1)).alias("versions"))
        .select("source", "sheet_kind", *slots, "versions", "w.*")
    )


def _updated(main: str, win: str, run_ts: Column) -> list[Column]:
    """Columns of a main row that takes the winner."""
    out = []
    for c in MAIN_COLUMNS:
        if c in ("source", "sheet_kind", "ingested_at"):
            out.append(F.col(f"{main}.{c}").alias(c))
        elif c == "updated_ingestion_at":
            out.append(run_ts.alias(c))
        else:
            out.append(F.col(f"{win}.{c}").alias(c))
    return out


def touched_slices(main: DataFrame, staged: DataFrame, kinds: tuple[KindSpec, ...]) -> DataFrame:
    """(source, sheet_kind, source_yyyymm) slices of main that merging ``staged`` can change.

    These are the months of the staged rows, and the months where their keys sit in
    main now: a row whose key comes in with another month's file moves there.
    Only key columns are read.
    """
    slots = [f"k_{s}" for s in key_slots(kinds)]
    keys = staged.filter(~null_typed_part(kinds)).select("source", "sheet_kind", *match_slots(kinds)).distinct()
    held = main.select(*SLICE_COLUMNS, *match_slots(kinds)).join(keys, ["source", "sheet_kind", *slots], "left_semi")
    return held.select(*SLICE_COLUMNS).unionByName(staged.select(*SLICE_COLUMNS)).distinct()


def upsert(main: DataFrame, staged: DataFrame, kinds: tuple[KindSpec, ...], run_ts: Column) -> DataFrame:
    """Main after merging ``staged`` (rows of units that passed the gate)."""
    return _merged(main, staged, kinds, run_ts).select(*MAIN_COLUMNS)


def written_rows(main: DataFrame, staged: DataFrame, kinds: tuple[KindSpec, ...], run_ts: Column) -> DataFrame:
    """The rows that :func:`upsert` inserts or updates, with ``inserted`` and the payload they replace."""
    return _merged(main, staged, kinds, run_ts).filter("inserted is not null")


def _merged(main: DataFrame, staged: DataFrame, kinds: tuple[KindSpec, ...], run_ts: Column) -> DataFrame:
    """Main after the merge; ``inserted`` is NULL for rows it left alone, false for updated ones."""
    slots = [f"k_{s}" for s in key_slots(kinds)]
    nothing = F.lit(None).cast("string").alias("replaced_payload")
    inserts_null = as_main_rows(staged.filter(null_typed_part(kinds))).withColumn("ingested_at", run_ts)
    main_keyed = main.select(*MAIN_COLUMNS, *match_slots(kinds))
    unmatchable = F.greatest(*[F.col(s).isNull() for s in slots])
    joined = main_keyed.filter(~unmatchable).alias("m").join(
        last_file_wins(staged, kinds).alias("w"), ["source", "sheet_kind", *slots], "full")

    held = F.col("m.row_hash").isNotNull()
    take = held & F.col("w.row_hash").isNotNull() & ((F.col("w.versions") > 1) | (F.col("m.row_hash") != F.col("w.row_hash")))
    merged = []
    for c, updated, inserted in zip(MAIN_COLUMNS, _updated("m", "w", run_ts), _inserted("w", run_ts)):
        if c in ("source", "sheet_kind"):
            merged.append(F.col(c))
        else:
            merged.append(F.when(~held, inserted).when(take, updated).otherwise(F.col(f"m.{c}")).alias(c))
    merged += [F.when(~held, F.lit(True)).when(take, F.lit(False)).alias("inserted"), F.col("m.raw_payload").alias("replaced_payload")]
    return (joined.select(*merged)
            .unionByName(main_keyed.filter(unmatchable).select(*MAIN_COLUMNS, F.lit(None).cast("boolean").alias("inserted"), nothing))
            .unionByName(inserts_null.select(*MAIN_COLUMNS, F.lit(True).alias("inserted"), nothing)))


def _inserted(win: str, run_ts: Column) -> list[Column]:
    out = []
    for c in MAIN_COLUMNS:
        if c == "ingested_at":
            out.append(run_ts.alias(c))
        elif c == "updated_ingestion_at":
            out.append(F.when(F.col(f"{win}.versions") > 1, run_ts).otherwise(F.lit(None).cast("timestamp")).alias(c))
        elif c in ("source", "sheet_kind"):
            out.append(F.col(c))
        else:
            out.append(F.col(f"{win}.{c}").alias(c))
    return out


def stale_fallback_rows(main: DataFrame, kind: str = "cancel") -> DataFrame:
    """Rows of a positional-key kind kept more than once for one (order, line, update time)."""
    return (
        main.filter(
            (F.col("sheet_kind") == F.lit(kind))
            & F.col("order_name").isNotNull()
            & F.col("lineitem_id").isNotNull()
            & F.col("updated_at").isNotNull()
        )
        .groupBy("source", "order_name", "lineitem_id", "updated_at")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("source_row_number")).alias("row_numbers"))
        .filter(F.col("copies") > 1)
    )


def leftovers(main: DataFrame, loaded: DataFrame, staged: DataFrame) -> DataFrame:
    """Main with ``leftover``: true for rows that their freshly loaded workbook doesn't hold.

    ``loaded`` are the units that loaded, those without rows included, and
    ``staged`` their rows. Such a unit's main row is a leftover if no staged row
    has its hash, or if another main row with that hash was ingested earlier.

    Whole rows are shuffled once, by unit, together with the staged hashes. The result
    is still gathered by unit, so it can be written by month without another shuffle.
    """
    unit = ("source_file_id", "sheet_kind")
    hashes = staged.select(*unit, "row_hash", F.lit(True).alias("staged"))
    rows = main.withColumn("staged", F.lit(False)).unionByName(hashes, allowMissingColumns=True).repartition(*unit)
    same = Window.partitionBy(*unit, "row_hash")
    in_order = same.orderBy("staged", "ingested_at", *[c for c in MAIN_COLUMNS if c != "ingested_at"])
    marked = (rows.select("*", F.row_number().over(in_order).alias("copy"), F.max("staged").over(same).alias("held")).filter(~F.col("staged"))
              .join(loaded.select(*unit).distinct().withColumn("loaded", F.lit(True)), list(unit), "left"))
    leftover = F.col("loaded").isNotNull() & (~F.col("held") | (F.col("copy") > 1))
    return marked.select(*MAIN_COLUMNS, leftover.alias("leftover"))


def change_feed(written: DataFrame) -> DataFrame:
    """The rows of :func:`written_rows` as a feed of changes: inserted, edited or merely saved again.

    Payloads are compared field by field as JSON values; a missing field equals
    null, and a payload that is NULL or not an object has no fields.
    ``changed_fields`` names what an edit changed.
    """
    def fields(payload: str) -> Column:
        values = F.coalesce(F.try_variant_get(F.try_parse_json(payload), "$", "map<string,variant>"), F.from_json(F.lit("{}"), "map<string,variant>"))
        return F.map_filter(F.transform_values(values, lambda _, v: F.to_json(v)), lambda _, v: v != "null")

    both = written.select("*", fields("raw_payload").alias("after"), fields("replaced_payload").alias("before"))
    names = F.array_sort(F.array_union(F.map_keys("after"), F.map_keys("before")))
    differing = F.filter(names, lambda n: ~F.try_element_at("after", n).eqNullSafe(F.try_element_at("before", n)))
    compared = both.select("*", differing.alias("differing"))
    change = F.when(F.col("inserted"), "inserted").when(F.size("differing") > 0, "edited").otherwise("resaved")
    return compared.select(*MAIN_COLUMNS, change.alias("change"), F.when(change == "edited", F.col("differing")).alias("changed_fields"))
