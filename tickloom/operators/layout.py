"""Helpers for partitioning rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def partition_by_range(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order_cols``, allowing rows with equal values to span partitions.

    The input partition id is the tiebreaker and is stable across task retries.
    Without ``num_partitions``, Spark coalesces partitions by compressed size. That suits
    aggregates, but would put the duplicates of a raw row back in the same partition.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    partition_args = [num_partitions] if num_partitions else []
    return tagged_df.repartitionByRange(*partition_args, *order_cols, "_origin").drop(
        "_origin"
    )


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the task count for a full file scan: one per split, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file scan or micro-batch that would use fewer than half of the cores.

    Spark splits input by size in bytes, which is too coarse for compressed JSON that has yet to be
    parsed. Larger inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )
