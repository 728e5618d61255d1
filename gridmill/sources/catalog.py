"""File catalog: the current state of every listed file, from listing observations.

A listing observation says "at ``listed_at`` the folder held file ``file_id``
at version ``modified_time``". Observations arrive late and repeat, so the
current state of a file is its observation with the greatest version time
(then the latest listing), never simply the last one listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = (
    "file_id",
    "folder_id",
    "name",
    "mime_type",
    "modified_time",
    "web_url",
    "md5_checksum",
    "sha256_checksum",
)

_NEWEST_FIELDS = ("modified_time", "listed_at", "trashed", "folder_id", "name", "mime_type",
                  "web_url", "md5_checksum", "sha256_checksum")


def _newest_observation(observations: DataFrame, with_count: bool = False) -> DataFrame:
    # max over a struct ordered (modified_time, listed_at, ...) picks the newest
    # version, then the latest listing; equal leading fields mean exact repeats.
    # A plain aggregate combines map-side, so a file listed very often costs
    # no more than any other.
    aggs = [F.max(F.struct(*[F.col(c) for c in _NEWEST_FIELDS])).alias("newest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("observations"))
    extra = ["observations"] if with_count else []
    return observations.groupBy("file_id").agg(*aggs).select("file_id", "newest.*", *extra)


def file_catalog_scan(drive_files: DataFrame) -> DataFrame:
    """One row per file: its newest observation, unless that observation is trashed."""
    newest = _newest_observation(drive_files.select("file_id", *_NEWEST_FIELDS))
    return newest.filter(~F.col("trashed")).select(*CATALOG_COLUMNS)


def newest_observations(drive_files: DataFrame, as_of=None) -> DataFrame:
    """Newest observation per file listed up to ``as_of`` (all if None), with the observation count.

    Trashed files are kept here (with ``trashed``) so callers can decide.
    """
    obs = drive_files.select("file_id", *_NEWEST_FIELDS)
    if as_of is not None:
        obs = obs.filter(F.col("listed_at") <= F.lit(as_of).cast("timestamp"))
    return _newest_observation(obs, with_count=True)
