"""Helpers for DataFrame size estimation and partition sizing."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Session config: keys or groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS_CONF = "spark.stockflow.maxGroupRows"


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, num_items: int, items_per_task: int
) -> int:
    """Return a partition count that uses every core and gives each task at most about ``items_per_task`` items."""
    return max(spark.sparkContext.defaultParallelism, ceil(num_items / items_per_task))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
