"""Staging JSON lines and the partitioned main write: exact round trips."""

import datetime as dt
import glob
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from gridmill.operators import normalize as N
from gridmill.operators.merge import MAIN_COLUMNS
from gridmill.sources.tables import write_main_partitioned
from tests.helpers import UTC, cell, grid, s, tab

RUN_TS = dt.datetime(2026, 6, 26, tzinfo=UTC)


def _records(spark):
    rows = [
        [s("Order Name"), s("Lineitem ID"), s("Note"), s("Flag")],
        [s("#1"), s("100"), s('日本 "quoted" \\ tab\t'), cell("bool", "true")],
        [s("#2"), cell("none", None), s("x"), cell("bool", "false")],
    ]
    staged = N.normalize(N.distinct_rows(grid(spark, rows, modified=dt.datetime(2026, 6, 2, 1, 2, 3, 4, tzinfo=UTC))),
                         tab(spark, modified=dt.datetime(2026, 6, 2, 1, 2, 3, 4, tzinfo=UTC)))
    return staged.select(
        *[F.lit(RUN_TS).alias(c) if c == "ingested_at" else F.lit(None).cast("timestamp").alias(c)
          if c == "updated_ingestion_at" else F.col(c) for c in N.STAGING_COLUMNS]
    )


def test_partitioned_main_write_reads_back_exactly(spark, tmp_path):
    records = _records(spark).select(
        *N.STAGING_COLUMNS,
        F.lit("#1").alias("order_name"), F.lit("100").alias("lineitem_id"), F.lit(None).cast("string").alias("lineitem_sku"),
        F.when(F.col("source_row_number") == 2, F.lit(RUN_TS)).alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("timestamp").alias("cancelled_at"),
        F.lit(None).cast("string").alias("shipping_lines_ids"),
    ).select(*MAIN_COLUMNS)
    written = write_main_partitioned(records, str(tmp_path / "main"))
    assert sorted(map(tuple, written.select(*MAIN_COLUMNS).collect())) == sorted(map(tuple, records.collect()))
    dates = {r.created_date for r in written.select("created_date").collect()}
    assert dates == {dt.date(2026, 6, 26), None}


def test_many_small_partitions_are_written_by_many_tasks(spark, tmp_path):
    one = {c: F.lit(None) for c in MAIN_COLUMNS} | {"source": F.lit("pta"), "sheet_kind": F.lit("order")}
    days = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 86_400)
    main = spark.range(40).select(*[(days if c == "created_at" else one[c]).cast("timestamp" if c.endswith("_at") else "string").alias(c)
                                    for c in MAIN_COLUMNS])
    written = write_main_partitioned(main, str(tmp_path / "main"))
    assert written.count() == 40
    # However little data there is, the files are shared out among the tasks.
    assert written.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count() > 4
