"""The corpus tables that a folder holds, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of ``documents``, ``labels`` and ``benchmark``, read lazily."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
