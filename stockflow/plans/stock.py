"""Jobs that analyze stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.dates import DateLike, reporting_period
from stockflow.operators import stock, stock_history
from stockflow.plans import defaults
from stockflow.sinks.named import open_table
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder


def stock_mutation(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike | None = defaults.AS_OF,
    start: DateLike | None = None,
    end: DateLike | None = None,
    duplicates: stock.DuplicateStrategy = "pair",
) -> DataFrame:
    """Compute each batch's stock change between Monday and Sunday of a week.

    ``as_of=None`` selects the current week. ``start`` and ``end`` override the opening and closing dates.
    """
    return stock.compute_stock_change(
        Warehouse(spark, data_dir).snapshots(),
        reporting_period(as_of, start, end),
        duplicates,
    )


def stock_statement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: DateLike | None = defaults.AS_OF,
    start: DateLike | None = None,
    end: DateLike | None = None,
    duplicates: stock.DuplicateStrategy = "pair",
) -> DataFrame:
    """Write a week's opening stock, changes and closing stock, overwriting the previous statement."""
    statement_df = stock.build_stock_statement(
        Warehouse(spark, data_dir).snapshots(),
        reporting_period(as_of, start, end),
        duplicates,
    )
    with open_table(
        spark, resolve_output_folder(spark, output, "stock_statement")
    ).replace() as load:
        return load.write(statement_df)


def missing_stock_keys(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = defaults.OPENING_DAY,
    end: DateLike = defaults.CLOSING_DAY,
) -> DataFrame:
    """Find batches that appear in only one of the ``start`` and ``end`` snapshots."""
    return stock.find_missing_keys(
        Warehouse(spark, data_dir).snapshots(), reporting_period(start=start, end=end)
    )


def weekly_stock_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Monday-to-Sunday stock change for every week."""
    return stock_history.compute_weekly_changes(Warehouse(spark, data_dir).snapshots())


def daily_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each batch's stock level changed."""
    return stock_history.compute_daily_changes(Warehouse(spark, data_dir).snapshots())


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock levels from the latest snapshot of each month."""
    return stock_history.get_month_end_levels(Warehouse(spark, data_dir).snapshots())


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, duplicate and suspect snapshot rows per day."""
    return stock_history.compute_completeness_metrics(
        Warehouse(spark, data_dir).snapshots()
    )


def stock_count_spikes(
    spark: SparkSession, data_dir: str, factor: float = 3.0, minimum: float = 10.0
) -> DataFrame:
    """Detect likely miscounts: stock levels that are outliers relative to the surrounding days."""
    return stock_history.detect_count_spikes(
        Warehouse(spark, data_dir).snapshots(), factor, minimum
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods and their durations."""
    return stock_history.find_stockout_periods(Warehouse(spark, data_dir).snapshots())
