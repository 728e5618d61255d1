"""Incremental refresh as a Structured Streaming query over listing observations.

Listing observations (rows shaped like ``drive_files``) arrive as a stream.
Each micro-batch:

1. folds the batch into the newest observation per file seen so far (an
   older version listed late never rolls a file back) and writes that state;
2. runs an incremental (delta) load for the files observed so far, from the
   current state of a :class:`~gridmill.plans.store.LoadStore` (main written
   before the manifest, only touched slices rewritten);
3. writes a commit marker for the batch.

There is no watermark: a late edit of an old month is just a newer version of
its file and is loaded like any other change. Spark checkpoints the stream's
progress in ``<state>/_stream``. A batch that Spark re-executes after a
failure finds its own commit marker (nothing to do) or the load run it
already completed (only the marker is written), so committed work is never
redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.feed import Feed, RunOptions
from gridmill.plans.ingest import targets_for
from gridmill.plans.store import LoadStore
from gridmill.runtime import folders, mark, run_timestamp

LISTING_COLUMNS = ("file_id", "folder_id", "name", "mime_type", "modified_time", "trashed", "size_bytes",
                   "md5_checksum", "sha256_checksum", "web_url", "listed_at")


def committed_batches(spark: SparkSession, state: str) -> list[int]:
    return [int(name.split("-")[0]) for name in folders(spark, f"{state}/commits")]


def newest_per_file(observations: DataFrame) -> DataFrame:
    """Newest observation per file (version time, then listing time)."""
    fields = [c for c in LISTING_COLUMNS if c != "file_id"]
    ordered = ["modified_time", "listed_at"] + [c for c in fields if c not in ("modified_time", "listed_at")]
    return (
        observations.groupBy("file_id")
        .agg(F.max(F.struct(*ordered)).alias("o"))
        .select("file_id", *[F.col(f"o.{c}").alias(c) for c in fields])
        .select(*LISTING_COLUMNS)
    )


def apply_batch(feed: Feed, state: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of observations into the state and run a delta load."""
    spark = feed.spark
    if batch_id in committed_batches(spark, state):
        return
    incoming = batch.select(*LISTING_COLUMNS)
    earlier = [name for name in folders(spark, f"{state}/commits") if int(name.split("-")[0]) < batch_id]
    if earlier:
        # Every committed batch has its state, so only the newest is read.
        incoming = spark.read.parquet(f"{state}/observed/{earlier[-1]}").select(*LISTING_COLUMNS).unionByName(incoming)
    # A batch that runs again after a failure writes its state under a new name.
    attempt = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
    observed = f"{state}/observed/{attempt}"
    newest_per_file(incoming).write.parquet(observed)
    newest = spark.read.parquet(observed)
    latest = newest.agg(F.max("listed_at").alias("t")).first().t
    store = LoadStore(feed, f"{state}/store")
    last, tag = store.last_complete(), f"b{batch_id}"
    if latest is not None and (last is None or last.split("-")[1] != tag):
        # The run time of a batch is the latest listing it has seen: replaying
        # the same batch gives the same stamps.
        opts = RunOptions(run_ts=run_timestamp(latest), mode="delta")
        store.run(opts, tag=tag, targets=targets_for(feed, opts, newest))
    mark(spark, f"{state}/commits/{attempt}")


def start_refresh(feed: Feed, listings: DataFrame, state: str, available_now: bool = True):
    """Start the refresh query over a streaming DataFrame of listing observations."""
    writer = (
        listings.writeStream.option("checkpointLocation", f"{state}/_stream")
        .foreachBatch(lambda df, batch_id: apply_batch(feed, state, df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def listing_stream(spark: SparkSession, landing: str, schema) -> DataFrame:
    """Listing observations landing as Parquet files; all that are there at the start form one micro-batch."""
    return spark.readStream.schema(schema).parquet(landing)


def refreshed_main(feed: Feed, state: str) -> DataFrame:
    """The main table of the refresh's newest complete load."""
    return LoadStore(feed, f"{state}/store").current()[0]
