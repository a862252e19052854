"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stockflow.cli import get_jobs
from stockflow.operators import merge
from stockflow.operators.joins import join_on, salted_join
from stockflow.sources import csv_reports
from stockflow.sources.warehouse import Warehouse

JOBS = get_jobs()


def plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if ".steps." not in job.__module__]
)
def test_empty_tables_produce_empty_result(spark, land, side_by_side, name):
    folder = land()
    rows = side_by_side(lambda name: JOBS[name](spark, folder).collect())
    if name == "source_table_audit":
        assert [row[2:] for row in rows] == [(0, 0, 0, 0)] * 30
    else:
        assert rows == (
            [("total", None, None, 0, 0, 0, 0)] if name == "movement_rollup" else []
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stock_mutation", ["snapshot_ts"]),
        ("expiring_stock", ["snapshot_ts"]),
        (
            "batch_reconciliation",
            ["snapshot_ts", "inbound_serial", "ship_serial", "return_serial"],
        ),
    ],
)
def test_date_range_filters_are_pushed_down(spark, sample_dir, name, columns):
    plan_text = plan(JOBS[name](spark, sample_dir))
    assert all(
        f"GreaterThanOrEqual({column}," in plan_text
        and f"LessThan({column}," in plan_text
        for column in columns
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "struct<sku:string,description:string,qty:bigint,batch:string>" in plan(
        JOBS["sum_sales"](spark, sample_dir)
    )
    assert "file_bytes" not in plan(JOBS["report_date_from_path"](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stock_mutation",
        "report_tab_manifest",
        "merge_conflicts",
        "daily_reconciliation",
        "trace_coverage",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|MapIn", plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stock_mutation", "stock_snapshots"),
        ("movement_rollup", "order_lines"),
        ("trace_coverage", "order_batches"),
        ("trace_vs_order_lines", "order_batches"),
        ("batch_exposure", "order_batches"),
    ],
)
def test_reused_table_is_scanned_once(spark, sample_dir, name, table):
    df = JOBS[name](spark, sample_dir)
    df.collect()
    assert plan(df).count(f"{table}.parquet") == 1


def test_explain_stock_differences_does_not_broadcast_code_patterns(spark, awkward_dir):
    plan_text = plan(JOBS["explain_stock_differences"](spark, awkward_dir))
    assert re.findall(r"(\w+Join) \[[^\]]*\b(?:gap|pattern)#", plan_text) == [
        "SortMergeJoin"
    ]


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    latest_df = merge.get_latest_lines(
        csv_reports.report_lines(Warehouse(spark, sample_dir).table("report_files"))
    )
    for df in (latest_df, JOBS["top_return_causes"](spark, sample_dir)):
        assert re.search(r"WindowGroupLimit .* Partial", plan(df))


@pytest.mark.parametrize(
    ("join", "qty", "skewed_bytes"),
    [(join_on, "hash(id)", "64k"), (salted_join, "1", "256m")],
)
def test_skewed_join_key_is_split_across_partitions(
    spark, configure, join, qty, skewed_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": skewed_bytes,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id % 9999) AS key", f"{qty} AS qty"
    )
    joined_df = join(df, df.groupBy("key").agg(count("*").alias("copies")), ["key"])
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("qty"), F.max("copies")
    )
    partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000


def test_hot_key_in_single_file_is_split_across_partitions(spark, configure, output):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    spark.range(600_000, numPartitions=3).selectExpr(
        "if(id < 200000, -1, id) AS key", "1 AS qty"
    ).write.parquet(output)
    df = spark.read.parquet(output)
    joined_df = salted_join(
        df, df.groupBy("key").agg(count("*").alias("copies")), ["key"]
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("copies"))
        .collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 60_000
