"""Shelf-life analysis: stock aging, first-expired-first-out (FEFO) rotation and projected waste."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from stockflow.functions.dates import DateLike, as_date, lookback_period, month_start
from stockflow.functions.quantities import coalesce_zero, total
from stockflow.operators.catalog import with_product
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import join_on
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.stock import compute_daily_levels, get_stock_on_hand
from stockflow.schemas import STOCK_KEY

WARNING_DAYS = 30
RATE_DAYS = 28


def get_batch_expiries(inbound_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the earliest ``best_before`` recorded on receipt for each product and batch that has one."""
    lines = with_product(
        inbound_lines.where(all_not_null(["sku", "batch", "best_before"])), products
    )
    return lines.groupBy(*STOCK_KEY).agg(F.min("best_before").alias("best_before"))


def compute_stock_aging(
    snapshots: DataFrame,
    expiries: DataFrame,
    as_of_date: DateLike,
    warning_days: int = WARNING_DAYS,
) -> DataFrame:
    """Return the stock on hand at ``as_of_date``, with its ``days_left`` and expiry ``band``."""
    days_left = datediff("best_before", lit(as_date(as_of_date)))
    band = (
        when(days_left.isNull(), "unknown")
        .when(days_left < 0, "expired")
        .when(days_left <= warning_days, "soon")
        .otherwise("ok")
    )
    stock = get_stock_on_hand(snapshots, as_of_date).join(expiries, STOCK_KEY, "left")
    return stock.withColumns({"days_left": days_left, "band": band})


def shelf_life_at_shipping(
    order_lines: DataFrame, warning_days: int = WARNING_DAYS
) -> DataFrame:
    """Summarize the remaining shelf life of shipped units per SKU and month."""
    days_left, qty = col("days_left"), col("qty")
    return (
        order_lines.withColumn("days_left", datediff("best_before", "ship_date"))
        .where(all_not_null(["sku", "days_left"]) & (qty > 0))
        .groupBy("sku", month_start("ship_date").alias("month"))
        .agg(
            total(qty).alias("qty"),
            total(qty, days_left < 0).alias("expired_qty"),
            total(qty, days_left.between(0, warning_days)).alias("short_qty"),
            F.min(days_left).alias("min_days_left"),
            (F.sum(qty.cast("double") * days_left) / F.sum(qty)).alias(
                "mean_days_left"
            ),
        )
    )


def find_rotation_violations(
    order_lines: DataFrame,
    snapshots: DataFrame,
    expiries: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Find shipments made from a batch while an unexpired batch with an earlier expiry was in stock.

    Only the next batch to expire can be reported as skipped, so stock is aggregated to one row per
    product and day before the join with shipments.
    """
    next_to_expire = (
        compute_daily_levels(snapshots)
        .where(col("qty") > 0)
        .join(expiries, STOCK_KEY)
        .where(col("best_before") >= col("snapshot_date"))
        .groupBy("product", col("snapshot_date").alias("ship_date"))
        .agg(F.min(struct("best_before", "batch")).alias("due"))
    )
    shipments = (
        with_product(
            order_lines.where(all_not_null(["sku", "batch", "ship_date"])), products
        )
        .groupBy(*STOCK_KEY, "ship_date")
        .agg(total("qty").alias("qty"))
        .join(expiries, STOCK_KEY)
    )
    return (
        join_on(shipments, next_to_expire, ["product", "ship_date"])
        .withColumn("days_earlier", datediff("best_before", "due.best_before"))
        .where(col("days_earlier") > 0)
        .select(
            *STOCK_KEY,
            "ship_date",
            "qty",
            col("due.batch").alias("skipped_batch"),
            "days_earlier",
        )
    )


def project_waste(
    snapshots: DataFrame,
    order_lines: DataFrame,
    expiries: DataFrame,
    products: DataFrame,
    as_of_date: DateLike,
    rate_days: int = RATE_DAYS,
) -> DataFrame:
    """Project sold and wasted units per batch, assuming the recent sales rate and FEFO order.

    Cumulative waste at a batch is the running maximum of cumulative stock minus demand, and that
    excess only increases within one best-before date. A running sum and a window over the dates
    therefore give the same result as iterating over the batches.
    """
    sales_volumes = (
        with_product(
            order_lines.where(
                col("ship_date").between(*lookback_period(as_of_date, rate_days))
            ),
            products,
        )
        .groupBy("product")
        .agg(F.sum("qty").alias("volume"))
    )
    stock = get_stock_on_hand(snapshots, as_of_date).join(expiries, STOCK_KEY)
    ordered_stock = OrderedGroups.of(stock, ["product", "best_before"], ["batch"])

    days_left = datediff("best_before", lit(as_date(as_of_date)))
    zero = lit(0)
    demand = call_function(
        "div", greatest("volume", zero) * greatest(days_left, zero), lit(rate_days)
    )
    prior_dates_window = (
        Window.partitionBy("product")
        .orderBy("best_before")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_demand_by_expiry = (
        ordered_stock.to_frame()
        .groupBy("product", "best_before")
        .agg(F.sum("qty").alias("date_qty"))
        .join(sales_volumes, "product", "left")
        .withColumn(
            "excess", coalesce_zero(F.sum("date_qty").over(prior_dates_window)) - demand
        )
        .withColumn(
            "earlier_waste",
            greatest(
                F.max(col("excess") + col("date_qty")).over(prior_dates_window), zero
            ),
        )
        .select(
            "product",
            "best_before",
            (col("earlier_waste") - col("excess")).alias("open_demand"),
        )
    )
    qty = col("qty")
    waste = least(qty, greatest(col("queued") - col("open_demand"), zero))
    batches = join_on(
        ordered_stock.running_sum("queued", qty).to_frame(),
        open_demand_by_expiry,
        ["product", "best_before"],
    )
    return batches.select(
        *STOCK_KEY,
        "best_before",
        qty,
        (qty - waste).alias("sold_qty"),
        waste.alias("waste_qty"),
    )
