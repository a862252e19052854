"""Tests that fuzzy matching of mistyped batch codes keeps its partitions small."""

import re

import pytest

from stockflow.operators.batch_codes import suggest_nearest_codes


@pytest.mark.parametrize(("count", "tasks"), [(300_000, 40), (1_800_000, 240)])
def test_pattern_partition_count_scales_with_code_count(spark, count, tasks):
    codes_df = spark.range(count).selectExpr(
        "'007' AS sku", "string(id + 100000000) AS batch"
    )
    plan = (
        suggest_nearest_codes(codes_df, codes_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan
    partition_counts = re.findall(
        r"hashpartitioning\(pattern#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        partition_counts == [str(max(tasks, spark.sparkContext.defaultParallelism))] * 2
    )
