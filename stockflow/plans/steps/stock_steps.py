"""Individual steps of the stock snapshot comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add

from stockflow.functions import dates
from stockflow.functions.dates import DateLike
from stockflow.operators import cleaning, stock
from stockflow.plans import defaults
from stockflow.schemas import STOCK_KEY
from stockflow.sources.warehouse import Warehouse


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot date with the start (Monday) and end (Sunday) of its reporting week."""
    snapshot_dates = (
        stock.dated(Warehouse(spark, data_dir).snapshots())
        .select("snapshot_date")
        .distinct()
    )
    week_start = dates.week_start("snapshot_date")
    return snapshot_dates.withColumns(
        {"start_date": week_start, "end_date": date_add(week_start, 6)}
    )


def filter_snapshot_day(
    spark: SparkSession, data_dir: str, day: DateLike = defaults.CLOSING_DAY
) -> DataFrame:
    """Return the snapshot rows for ``day``, including their timestamps."""
    return stock.filter_by_days(Warehouse(spark, data_dir).snapshots(), day)


def scan_stock_snapshot(
    spark: SparkSession, data_dir: str, day: DateLike = defaults.OPENING_DAY
) -> DataFrame:
    """Return the snapshot for ``day`` with the columns used in the comparison: product, batch and quantity."""
    return filter_snapshot_day(spark, data_dir, day).select(*STOCK_KEY, "qty")


def distinct_stock_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product and batch pairs across all snapshots."""
    return stock.get_distinct_stock_keys(Warehouse(spark, data_dir).snapshots())


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot rows with a duplicate date and stock key, which cause fan-out in the comparison join."""
    return cleaning.find_duplicate_rows(
        stock.dated(Warehouse(spark, data_dir).snapshots()),
        ["snapshot_date", *STOCK_KEY],
    )


def singleton_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot rows whose combination of date and stock key occurs exactly once."""
    return cleaning.find_unique_rows(
        stock.dated(Warehouse(spark, data_dir).snapshots()),
        ["snapshot_date", *STOCK_KEY],
    )


def align_snapshots(
    spark: SparkSession, data_dir: str, as_of: DateLike = defaults.AS_OF
) -> DataFrame:
    """Return a week's opening and closing snapshots, zero-filling batches that appear in only one."""
    return stock.align_period_snapshots(
        Warehouse(spark, data_dir).snapshots(), dates.reporting_period(as_of)
    )


def join_snapshots(
    spark: SparkSession, data_dir: str, as_of: DateLike = defaults.AS_OF
) -> DataFrame:
    """Join a week's opening and closing quantities for batches present in both snapshots."""
    return stock.join_period_snapshots(
        Warehouse(spark, data_dir).snapshots(), dates.reporting_period(as_of)
    )


def quantity_change(
    spark: SparkSession, data_dir: str, as_of: DateLike = defaults.AS_OF
) -> DataFrame:
    """Compute a week's quantity change per batch, summing each day's duplicate rows first."""
    return stock.compute_stock_change(
        Warehouse(spark, data_dir).snapshots(), dates.reporting_period(as_of), "sum"
    )
