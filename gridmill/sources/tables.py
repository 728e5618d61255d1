"""Table writes: the main table laid out for pruning by source, kind and creation date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.operators.merge import MAIN_COLUMNS

PARTITION_COLUMNS = ("source", "sheet_kind", "created_date")
CLUSTER_COLUMNS = ("source_yyyymm", "order_name", "lineitem_id")


def write_main_partitioned(main: DataFrame, path: str) -> DataFrame:
    """Write main partitioned by (source, sheet_kind, UTC creation date), rows ordered within files.

    Range partitioning on the partition columns followed by the clustering
    columns keeps each task to a few adjacent table partitions while
    splitting a very large date across several tasks. The time goes into making
    many small files, so the number of tasks is fixed: by the size of the data
    adaptive execution would leave most cores idle. A NULL creation date
    goes to the default (NULL) partition. Returns the written table, read
    back (partition columns included).
    """
    tasks = int(main.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        main.select(*MAIN_COLUMNS)
        .withColumn("created_date", F.to_date("created_at"))
        .repartitionByRange(tasks, *PARTITION_COLUMNS, *CLUSTER_COLUMNS)
        .sortWithinPartitions(*PARTITION_COLUMNS, *CLUSTER_COLUMNS)
    )
    laid_out.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)
    return main.sparkSession.read.parquet(path)
