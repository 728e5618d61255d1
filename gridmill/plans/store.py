"""A folder of load runs: the current main table and manifest, and restart after a stop.

Every run writes its staging, manifest and other small tables to a folder of its
own, and the months of main that it changed to ``<root>/main/run=<name>``. Its
``main_sources`` says which run holds each month now. A marker file, written last,
makes the run count. So a daily load writes only what it changed, and main is
read in a single scan that prunes to the newest copy of each month.

A run stopped at any point has no marker and nothing reads it; running again
starts from the last complete state and, with the same run time, leaves exactly
what the stopped run would have left. Rows that a stopped run had staged to the end are
used again, not read and normalised anew. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.feed import MAIN_SCHEMA, MANIFEST_SCHEMA, Feed, RunOptions
from gridmill.operators.merge import MAIN_COLUMNS
from gridmill.plans.ingest import STAGED_SCHEMA, LoadResult, in_slices, ingest
from gridmill.runtime import folders, mark, marked, run_timestamp

SOURCES_SCHEMA = "run string, source string, sheet_kind string, source_yyyymm string"


class LoadStore:
    def __init__(self, feed: Feed, root: str):
        self.feed = feed
        self.root = root.rstrip("/")

    def runs(self) -> list[str]:
        """Names of all runs, oldest first, complete or not."""
        return folders(self.feed.spark, f"{self.root}/runs")

    def last_complete(self) -> str | None:
        """The newest run that wrote all it had to; a stopped one before it is passed over."""
        return next((r for r in reversed(self.runs()) if marked(self.feed.spark, f"{self.root}/runs/{r}/complete")), None)

    def sources(self) -> list[tuple[str, str, str, str]]:
        """(run, source, sheet_kind, source_yyyymm) of every month that some run has written."""
        last = self.last_complete()
        if last is None:
            return []
        rows = self.feed.spark.read.schema(SOURCES_SCHEMA).parquet(f"{self.root}/runs/{last}/main_sources").collect()
        return [tuple(r) for r in rows]

    def current(self) -> tuple[DataFrame, DataFrame]:
        """Main table and manifest of the newest complete run (the feed's tables before any)."""
        spark, last, sources = self.feed.spark, self.last_complete(), self.sources()
        main = self.feed.main_rows.select(*MAIN_COLUMNS)
        if sources:
            runs: dict[str, list[tuple[str, str, str]]] = {}
            for run, *part in sources:
                runs.setdefault(run, []).append(tuple(part))
            newest = F.lit(False)
            for run, parts in runs.items():
                newest = newest | ((F.col("run") == run) & in_slices(parts))
            written = spark.read.schema(f"{MAIN_SCHEMA}, run string").parquet(f"{self.root}/main").filter(newest)
            main = main.filter(~in_slices([tuple(s[1:]) for s in sources])).unionByName(written.select(*MAIN_COLUMNS))
        if last is None:
            return main, self.feed.manifest_history
        return main, spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/runs/{last}/manifest")

    def staged_before(self, planned: DataFrame, opts: RunOptions) -> DataFrame | None:
        """The staging set of a run that stopped since the last complete one, if it had the same plan and run time.

        A plan names each workbook version to read, and a version's cells never change.
        """
        spark, last = self.feed.spark, self.last_complete()
        for run in reversed([r for r in self.runs() if last is None or r > last]):
            folder = f"{self.root}/runs/{run}"
            if not marked(spark, f"{folder}/staging/_SUCCESS"):
                continue
            staging = spark.read.schema(STAGED_SCHEMA).parquet(f"{folder}/staging")
            before = spark.read.schema(planned.schema).parquet(f"{folder}/plan")
            same_time = not staging.filter(F.col("ingested_at") == F.lit(run_timestamp(opts.run_ts))).isEmpty()
            if same_time and planned.exceptAll(before).isEmpty() and before.exceptAll(planned).isEmpty():
                return staging
        return None

    def run(self, opts: RunOptions, stop_after: str | None = None, tag: str = "run",
            targets: DataFrame | None = None) -> LoadResult:
        """Run one load from the current state into a new run folder.

        ``stop_after`` is passed on to :func:`~gridmill.plans.ingest.ingest` and
        leaves an incomplete run behind. ``tag`` labels the run (letters and digits only).
        """
        spark = self.feed.spark
        sources = self.sources()
        main, manifest = self.current()
        runs = self.runs()
        name = f"{int(runs[-1].split('-')[0]) + 1 if runs else 0:06d}-{tag}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/runs/{name}"

        def record(touched: list[tuple[str, str, str]]) -> None:
            kept = [s for s in sources if tuple(s[1:]) not in set(touched)]
            entries = kept + [(name, *part) for part in touched]
            spark.createDataFrame(entries, SOURCES_SCHEMA).coalesce(1).write.parquet(f"{folder}/main_sources")

        result = ingest(self.feed, opts, folder, main=main, manifest_history=manifest, targets=targets,
                        stop_after=stop_after, on_main_written=record, main_out=f"{self.root}/main/run={name}",
                        staged_before=lambda planned: self.staged_before(planned, opts))
        if result.recorded:
            mark(spark, f"{folder}/complete")
        return result
