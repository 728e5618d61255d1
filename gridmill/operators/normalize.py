"""Normalisation of decoded sheet rows into staged rows.

Per tab version the header row (row 1, up to its last non-empty cell) becomes
column names: snake case, repeats suffixed ``_2``, ``_3``..., the rightmost of
equal names winning.
Every data row then maps its canonical cell values onto those names, drops
blank rows (row numbers keep their gaps), gets the seven lineage values, a
SHA-256 fingerprint and the JSON payload.

Cell values are built with higher-order array functions on one row at a
time, header names with window functions over header cells, so all of it
stays in the JVM. Cells are shuffled once: the rows of a tab meet in one task,
which drops repeated deliveries and joins the rows to their tab's header and
lineage. A spreadsheet's size limit bounds a tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.functions.cells import canonical_cell, canonical_text, nonblank_cell
from gridmill.functions.jsonenc import NEEDS_ESCAPING, json_entry, json_key, json_object, json_plain, json_string
from gridmill.functions.text import snake_case
from gridmill.functions.times import iso_z, parse_payload_time
from gridmill.spec import DEFAULT_SPEC, FeedSpec

_EXPRESSIONS: dict[tuple, Column] = {}


def _memo(key: tuple, build) -> Column:
    """Reuse a column expression built from fixed column names.

    Building the larger expressions costs hundreds of calls into the JVM;
    they only depend on column names and the spec, so each is built once per
    JVM gateway.
    """
    from pyspark import SparkContext

    full = (id(SparkContext._gateway),) + key
    if full not in _EXPRESSIONS:
        _EXPRESSIONS[full] = build()
    return _EXPRESSIONS[full]


TAB_KEY = ("file_id", "modified_time", "tab_title")
ROW_KEY = TAB_KEY + ("row_number",)

STAGING_COLUMNS = (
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
)

STAGING_SCHEMA = (
    "raw_payload string, source string, sheet_kind string, source_file_id string, "
    "source_file_name string, source_yyyymm string, source_row_number bigint, "
    "drive_modified_time timestamp, row_hash string, ingested_at timestamp, "
    "updated_ingestion_at timestamp"
)


# ---------------------------------------------------------------- rows


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Each sheet row once: rows equal in file, version, tab and row number are copies.

    Copies are few, so rows are gathered by tab before any are dropped: no task sorts
    them ahead of the shuffle, and later joins and groupings by tab need no other one.
    """
    return sheet_rows.repartition(*TAB_KEY).dropDuplicates(list(ROW_KEY))


def rows_of_tabs(sheet_rows: DataFrame, tabs: DataFrame) -> DataFrame:
    """Distinct sheet rows of the given tab versions (``tabs`` holds ``TAB_KEY``).

    Only the wanted tabs are read past the filter, so cells of tabs that are
    not pending never reach the shuffle.
    """
    wanted = tabs.select(*TAB_KEY).distinct()
    return distinct_rows(sheet_rows.join(wanted, list(TAB_KEY), "left_semi"))


# ---------------------------------------------------------------- headers


def header_width(cells: Column) -> Column:
    """Number of header cells: empty cells at the end of the row are not part of the header."""
    filled = F.transform(cells, lambda c, i: F.when((c["type"] != "none") & c["value"].isNotNull(), i + 1))
    return F.coalesce(F.array_max(filled), F.lit(0))


def header_cells(rows: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per header cell of each tab version: position, header, base, final, shadowed.

    Empty cells at the end of the row get no name; those further left do.

    ``base`` is the snake-case name; the n-th repeat of a base (n >= 2) gets
    ``_n`` (counting by base only, so suffixes may collide); ``shadowed``
    marks a position whose final name reappears further right (the right one
    supplies the value). Header rows are exploded to one row per cell and
    numbered with window functions: small data, each name computed once.
    """
    cells = rows.filter(F.col("row_number") == 1).select(
        *TAB_KEY, F.posexplode(F.slice("cells", F.lit(1), header_width(F.col("cells")))).alias("p", "c")
    ).select(
        *TAB_KEY,
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("c.value").alias("header"),
        snake_case(F.col("c.value"), spec.known_headers).alias("base"),
    )
    by_base = Window.partitionBy(*TAB_KEY, "base").orderBy("position")
    n = F.row_number().over(by_base)
    named = cells.withColumn(
        "final", F.when(n == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("_"), n.cast("string")))
    )
    by_final = Window.partitionBy(*TAB_KEY, "final")
    return named.withColumn("shadowed", F.col("position") < F.max("position").over(by_final))


def header_fields(cells: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Per tab version: sorted ``array<struct<name, pos, key>>`` of positions that supply a value.

    ``key`` is the name as JSON text. ``fields`` leaves out shadowed positions and envelope names (they never
    reach the payload); ``all_fields`` keeps envelope names.
    """
    reserved = F.col("final").isin(*spec.envelope)
    entry = F.struct(F.col("final").alias("name"), F.col("position").alias("pos"), json_key(F.col("final")).alias("key"))
    return cells.groupBy(*TAB_KEY).agg(
        F.sort_array(F.collect_list(F.when(~F.col("shadowed") & ~reserved, entry))).alias("fields"),
        F.sort_array(F.collect_list(F.when(~F.col("shadowed"), entry))).alias("all_fields"),
    )


# ---------------------------------------------------------------- values


def canonical_cells(cells: Column) -> Column:
    """Canonical struct of every cell."""
    return F.transform(cells, canonical_cell)


def has_content(cells: Column) -> Column:
    """A data row is kept if any cell (past the header too) is non-blank or a time cell."""
    return F.exists(cells, nonblank_cell)


def has_time_cell(cells: Column) -> Column:
    return F.coalesce(F.array_contains(cells["type"], F.lit("time")), F.lit(False))


def aligned_cells(fields: Column, cells: Column) -> Column:
    """The cell at each field position (NULL past the row)."""
    return F.transform(fields, lambda f: F.get(cells, f["pos"] - 1))


def aligned_texts(positions: Column, cells: Column) -> Column:
    """The canonical text at each position (NULL past the row)."""
    return F.transform(F.transform(positions, lambda p: F.get(cells, p - 1)), canonical_text)


def aligned_value(field: Column, cell: Column) -> Column:
    """``struct<name, value, is_bool>``: a field's canonical value (NULL past the row)."""
    return F.struct(
        field["name"].alias("name"),
        canonical_text(cell).alias("value"),
        F.coalesce(cell["type"] == "bool", F.lit(False)).alias("is_bool"),
    )


def aligned_values(fields: Column, cells: Column) -> Column:
    """:func:`aligned_value` of every field."""
    return F.zip_with(fields, aligned_cells(fields, cells), aligned_value)


def value_entries(fields: Column, cells: Column, plain: Column) -> Column:
    """JSON entry of the canonical value at each field position, straight from the cells.

    ``plain`` says that no cell of the row holds a character that JSON escapes.
    """
    def entry(f: Column, c: Column) -> Column:
        text = canonical_text(c)
        filled = (
            F.when(c["type"] == "bool", F.concat(f["key"], text))
            .when(plain, F.concat(f["key"], F.lit('"'), text, F.lit('"')))
            .otherwise(F.concat(f["key"], json_string(text)))
        )
        return F.coalesce(filled, F.concat(f["key"], F.lit("null")))

    return F.zip_with(fields, aligned_cells(fields, cells), entry)


def is_plain(cells: Column) -> Column:
    """Whether no cell holds a character that JSON escapes: one search for each row, not for each cell."""
    return ~F.concat(F.array_join(cells["value"], ""), F.array_join(cells["raw"], "")).rlike(NEEDS_ESCAPING)


# ---------------------------------------------------------------- the pipeline


def _field_position(name: str) -> Column:
    return F.get(F.filter("fields", lambda f: f["name"] == F.lit(name)), 0)["pos"]


def tab_info(rows: DataFrame, tabs: DataFrame, spec: FeedSpec = DEFAULT_SPEC, with_all: bool = False) -> DataFrame:
    """One row per wanted tab version: its lineage columns and header fields.

    ``tabs`` holds ``TAB_KEY`` and any lineage columns to stamp (source,
    sheet_kind, source_file_name, source_yyyymm). ``fields`` are the payload
    positions; ``positions`` holds that of each promoted field (NULL when
    the tab lacks it); with ``with_all``, ``all_fields`` keeps envelope names
    too. A tab without a header row gets no fields.
    """
    fields = header_fields(header_cells(rows, spec), spec)
    empty = F.array().cast("array<struct<name:string,pos:int,key:string>>")
    out = [F.coalesce("fields", empty).alias("fields")]
    if with_all:
        out.append(F.coalesce("all_fields", empty).alias("all_fields"))
    joined = tabs.join(fields, list(TAB_KEY), "left").select(*tabs.columns, *out)
    return joined.select("*", F.array(*[_field_position(n) for n in spec.text_fields + spec.time_fields]).alias("positions"))


def kept_rows(rows: DataFrame, tabs: DataFrame, spec: FeedSpec = DEFAULT_SPEC, with_all: bool = False) -> DataFrame:
    """Non-blank data rows of the wanted tabs, joined to their tab's fields and lineage.

    Adds the row's ``cells``, ``plain`` (see :func:`is_plain`), its tab's ``fields``, ``has_time`` and the
    promoted fields' text; with ``with_all`` also ``all_fields`` (every non-shadowed name,
    envelope names included).
    """
    # tab_info has at most one row per wanted tab, so the tab list bounds it.
    info = tab_info(rows, tabs, spec, with_all)
    data = rows.filter((F.col("row_number") >= 2) & _memo(("has_content",), lambda: has_content(F.col("cells"))))
    # Below the join "plain" is worked out once for each row; above it, Spark would move it into the loop over the cells.
    data = data.select(*ROW_KEY, "cells", is_plain(F.col("cells")).alias("plain"))
    joined = data.join(info, list(TAB_KEY)).select("*", aligned_texts(F.col("positions"), F.col("cells")).alias("promoted"))
    return joined.select(
        *ROW_KEY,
        *[c for c in tabs.columns if c not in TAB_KEY],
        "cells",
        "plain",
        "fields",
        *(["all_fields"] if with_all else []),
        has_time_cell(F.col("cells")).alias("has_time"),
        *[F.get(F.col("promoted"), F.lit(i)).alias(f"{n}_text") for i, n in enumerate(spec.text_fields + spec.time_fields)],
    )


def tab_lineage() -> Column:
    """The six lineage values that all rows of a tab share, as JSON entries (file time as ISO ``Z`` text)."""
    texts = {
        "source": json_string(F.col("source")),
        "sheet_kind": json_string(F.col("sheet_kind")),
        "source_file_id": json_string(F.col("file_id")),
        "source_file_name": json_string(F.col("source_file_name")),
        "source_yyyymm": json_string(F.col("source_yyyymm")),
        "drive_modified_time": json_plain(iso_z(F.col("modified_time"))),
    }
    return F.array(*[json_entry(F.lit(n), texts[n]) for n in texts])


def lineage_entries() -> Column:
    """The seven lineage values of a row as JSON entries: its tab's and the row number as text."""
    number = json_plain(F.col("source_row_number").cast("string"))
    return F.concat("lineage", F.array(json_entry(F.lit("source_row_number"), number)))


def fingerprint(entries: Column, extra_entries: Column) -> Column:
    """SHA-256 hex of the key-sorted JSON of payload entries plus extra entries."""
    return F.sha2(json_object(F.sort_array(F.concat(entries, extra_entries))), 256)


def normalize(rows: DataFrame, tabs: DataFrame, spec: FeedSpec = DEFAULT_SPEC) -> DataFrame:
    """Staged rows with their helper columns.

    ``rows``: distinct sheet rows of the wanted tabs. ``tabs``: ``TAB_KEY``
    plus source, sheet_kind, source_file_name, source_yyyymm. Output: the
    staging columns except the two load times, plus the promoted payload
    fields (text and typed times, with the raw time text as ``<name>_text``),
    ``entries`` and ``has_time``.
    """
    # Rendered once for each tab, not for each row.
    tabs = tabs.select("*", _memo(("tab_lineage",), tab_lineage).alias("lineage"))
    kept = kept_rows(rows, tabs, spec).select(
        "*",
        F.col("file_id").alias("source_file_id"),
        F.col("row_number").alias("source_row_number"),
        F.col("modified_time").alias("drive_modified_time"),
    )
    entries = _memo(("value_entries",), lambda: value_entries(F.col("fields"), F.col("cells"), F.col("plain")))
    with_entries = kept.select("*", entries.alias("entries"))
    staged = with_entries.select(
        json_object(F.col("entries")).alias("raw_payload"),
        "source",
        "sheet_kind",
        "source_file_id",
        "source_file_name",
        "source_yyyymm",
        "source_row_number",
        "drive_modified_time",
        fingerprint(F.col("entries"), lineage_entries()).alias("row_hash"),
        *[F.col(f"{n}_text").alias(n) for n in spec.text_fields],
        *[F.col(f"{n}_text") for n in spec.time_fields],
        "entries",
        "has_time",
    )
    return staged.select(
        "*", *[parse_payload_time(F.col(f"{n}_text")).alias(n) for n in spec.time_fields]
    )


def content_hash(entries: Column) -> Column:
    """Fingerprint of the payload plus source and kind only: stable across re-saves of unchanged rows."""
    extra = F.array(*[json_entry(F.lit(n), json_string(F.col(n))) for n in ("sheet_kind", "source")])
    return fingerprint(entries, extra)
