"""Repartitioning helpers that parallelise expensive per-row work across all cores.

Spark sizes tasks by stored bytes, which is a poor estimate of the cost of opening, decompressing or parsing a row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the target task count: one per core, or at least the shuffle partition count on a cluster.

    The higher count allows for the cluster scaling up.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local_mode(spark)
        else max(num_cores, shuffle_partition_count(spark))
    )


def repartition_by_hash(
    df: DataFrame, column: str, tasks: int | None = None
) -> DataFrame:
    """Repartition into a fixed number of partitions by the hash of a column.

    Partitioning by the column itself is not enough: after an aggregation on that column, Spark removes the
    shuffle as redundant and then coalesces the small partitions into one.
    """
    return df.repartition(tasks or task_count(df.sparkSession), xxhash64(column))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would leave at least half of them idle.

    A scan with at least one file per core is returned unchanged. Otherwise, the file footers are enough to count
    the non-empty partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().take(num_cores)
    return (
        df.repartition(num_cores) if 2 * len(non_empty_partitions) <= num_cores else df
    )
