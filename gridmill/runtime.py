"""Session settings and work folders.

The library works in UTC: file versions, load times and payload times are all
instants, and their text forms end in ``Z``. Jobs pin the session time zone
before they build any plan.

Durable intermediate results (staging sets, new table versions, stream state)
are written under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Make timestamp parsing and rendering use UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune_session(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew-join splitting (defaults in 4.x, kept explicit).

    The JVM never optimises methods of over 8,000 bytes of code, so Spark splits steps whose compiled form is longer.
    """
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.codegen.hugeMethodLimit", "8000"),
    ):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate results.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder; one of them must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of one job under the checkpoint root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/gridmill/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Used for sets that several later steps read (staging) and for new table
    versions. A lost executor then costs a re-read, not a recomputation.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read with the written schema: an empty result leaves no data file to infer it from.
    reloaded = df.sparkSession.read.schema(df.schema).parquet(path)
    # Partition columns come back last; restore the written column order.
    return reloaded.select(*df.columns)


def run_timestamp(value) -> dt.datetime:
    """Normalise a run time (datetime or ISO text) to an aware UTC datetime."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def _path(spark: SparkSession, path: str):
    """A path and its filesystem, whichever store it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, written last to say that a folder is complete."""
    where, files = _path(spark, path)
    files.create(where, False).close()


def marked(spark: SparkSession, path: str) -> bool:
    where, files = _path(spark, path)
    return files.exists(where)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    where, files = _path(spark, path)
    files.mkdirs(where)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it doesn't exist."""
    where, files = _path(spark, path)
    return sorted(st.getPath().getName() for st in files.listStatus(where)) if files.exists(where) else []
