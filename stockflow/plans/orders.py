"""Jobs that analyze demand and order fulfilment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.dates import DateLike, reporting_period
from stockflow.models import demand, lead_time
from stockflow.operators import expiry, fulfilment, supply
from stockflow.plans import defaults
from stockflow.sources.warehouse import Warehouse


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's shipment status and, for completed orders, the lead time in days."""
    return fulfilment.compute_order_states(Warehouse(spark, data_dir).order_lines())


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: DateLike = defaults.FIRST_DAY,
    last_day: DateLike = defaults.LAST_DAY,
) -> DataFrame:
    """Compute the backlog of unshipped orders per day and SKU."""
    period = reporting_period(start=first_day, end=last_day)
    return fulfilment.compute_backlog(Warehouse(spark, data_dir).order_lines(), period)


def days_of_cover(
    spark: SparkSession, data_dir: str, rate_days: int = expiry.RATE_DAYS
) -> DataFrame:
    """Compute days of cover per product and day, based on the recent shipment rate."""
    warehouse = Warehouse(spark, data_dir)
    return supply.compute_days_of_cover(
        warehouse.snapshots(), warehouse.order_lines(), warehouse.products(), rate_days
    )


def allocate_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the latest stock to open orders, and report any shortfall."""
    warehouse = Warehouse(spark, data_dir)
    stock = supply.get_sellable_stock(
        warehouse.snapshots(),
        expiry.get_batch_expiries(warehouse.inbound_lines(), warehouse.products()),
    )
    return supply.allocate_stock(
        supply.open_demand(warehouse.order_lines(), warehouse.products()), stock
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of shipping lead time per SKU."""
    return fulfilment.lead_time_quantiles(Warehouse(spark, data_dir).order_lines())


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: DateLike = defaults.FIRST_DAY,
    last_day: DateLike = defaults.LAST_TRAINING_DAY,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each SKU's daily demand after the training period, with a baseline and actuals for comparison."""
    training_period = reporting_period(start=first_day, end=last_day)
    return demand.forecast(
        Warehouse(spark, data_dir).order_lines(), training_period, horizon_days
    )


def ship_lead_prediction(
    spark: SparkSession, data_dir: str, split: DateLike = defaults.PREDICT_FROM
) -> DataFrame:
    """Predict the days to first shipment for orders placed on or after ``split``."""
    return lead_time.predict_lead_times(Warehouse(spark, data_dir).order_lines(), split)
