"""Jobs that analyze shelf life and best-before dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.dates import DateLike, lookback_period
from stockflow.operators import expiry
from stockflow.plans import defaults
from stockflow.sources.warehouse import Warehouse


def expiring_stock(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = defaults.CLOSING_DAY,
    warning_days: int = expiry.WARNING_DAYS,
) -> DataFrame:
    """Classify the stock on ``day`` as expired, near expiry, within shelf life or undated."""
    warehouse = Warehouse(spark, data_dir)
    return expiry.compute_stock_aging(
        warehouse.snapshots(), _load_batch_expiries(warehouse), day, warning_days
    )


def shelf_life_at_shipping(
    spark: SparkSession, data_dir: str, warning_days: int = expiry.WARNING_DAYS
) -> DataFrame:
    """Compute the remaining shelf life at ship date, by SKU and month."""
    return expiry.shelf_life_at_shipping(
        Warehouse(spark, data_dir).order_lines(), warning_days
    )


def expiry_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that violate first-expired, first-out (FEFO) rotation."""
    warehouse = Warehouse(spark, data_dir)
    return expiry.find_rotation_violations(
        warehouse.order_lines(),
        warehouse.snapshots(),
        _load_batch_expiries(warehouse),
        warehouse.products(),
    )


def expiry_waste_projection(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = defaults.CLOSING_DAY,
    rate_days: int = expiry.RATE_DAYS,
) -> DataFrame:
    """Estimate how much of the stock on ``day`` will expire before it is sold."""
    warehouse = Warehouse(spark, data_dir)
    recent_shipments = warehouse.order_lines(shipped=lookback_period(day, rate_days))
    return expiry.project_waste(
        warehouse.snapshots(),
        recent_shipments,
        _load_batch_expiries(warehouse),
        warehouse.products(),
        day,
        rate_days,
    )


def _load_batch_expiries(warehouse: Warehouse) -> DataFrame:
    return expiry.get_batch_expiries(warehouse.inbound_lines(), warehouse.products())
