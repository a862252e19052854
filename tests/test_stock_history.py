"""Snapshot rows must be aggregated in bounded partitions, regardless of the input layout."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from stockflow.operators.stock_history import explode_interval_bounds
from stockflow.plans.balance import explain_stock_differences


def count_interval_ends_per_partition(spark, num_rows, splits, batch):
    snapshots_df = spark.range(num_rows, numPartitions=splits).selectExpr(
        "make_timestamp_ntz(2024, 6, 1 + id % 20, 6, 0, 0) AS snapshot_ts",
        "'007' AS product",
        f"{batch} AS batch",
        "1L AS qty",
    )
    return [
        count
        for _, count in explode_interval_bounds(snapshots_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]


@pytest.mark.parametrize("rows", [1_000_000, 6_000_000])
def test_partition_size_stays_bounded_as_input_split_grows(spark, rows):
    partition_sizes = count_interval_ends_per_partition(
        spark, rows, splits=1, batch="string(id div 20)"
    )
    assert sum(partition_sizes) == rows // 20 * 38 and max(partition_sizes) < 1_000_000


def test_heavily_duplicated_batch_spans_multiple_partitions(spark):
    partition_sizes = count_interval_ends_per_partition(
        spark, 64_000, splits=64, batch="'A'"
    )
    assert sum(partition_sizes) == 121_600 and len(partition_sizes) > 1


def test_snapshots_are_repartitioned_before_counting_duplicates(spark, awkward_dir):
    plan = (
        explain_stock_differences(spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"HashAggregate\(keys=\[snapshot_ts#.*partial_count.*\n.*Project.*\n.*REPARTITION_BY_NUM",
        plan,
    )
