"""Supply and demand: days of cover and allocation of batches to open orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from stockflow.functions.quantities import coalesce_zero, share
from stockflow.functions.text import is_cancelled
from stockflow.operators.catalog import with_product
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.expiry import RATE_DAYS
from stockflow.operators.joins import union_by_name
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.stock import dated, get_stock_on_hand
from stockflow.schemas import STOCK_KEY


def compute_days_of_cover(
    snapshots: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    rate_days: int = RATE_DAYS,
) -> DataFrame:
    """Compute days of cover per product and snapshot date from shipments in the preceding ``rate_days`` days."""
    stock = dated(snapshots).select(
        "product", "snapshot_date", coalesce_zero("qty").alias("stock_qty")
    )
    shipments = with_product(order_lines, products).select(
        "product", col("ship_date").alias("snapshot_date"), "qty"
    )
    trailing_window = (
        Window.partitionBy("product")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-rate_days, -1)
    )
    return (
        union_by_name(stock, shipments)
        .where(all_not_null(["product", "snapshot_date"]))
        .groupBy("product", "snapshot_date")
        .agg(F.sum("stock_qty").alias("stock_qty"), F.sum("qty").alias("shipped_qty"))
        .withColumn(
            "shipped_qty", coalesce_zero(F.sum("shipped_qty").over(trailing_window))
        )
        .where(col("stock_qty").isNotNull())
        .withColumn(
            "cover_days", share(col("stock_qty") * float(rate_days), col("shipped_qty"))
        )
    )


def open_demand(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum unshipped, uncancelled units per product and order, with the earliest ``order_date``."""
    is_open = (
        all_not_null(["order_no", "sku"])
        & (col("qty") > 0)
        & isnull("ship_date")
        & ~is_cancelled()
    )
    return (
        with_product(order_lines.where(is_open), products)
        .groupBy("product", "order_no")
        .agg(F.sum("qty").alias("qty"), F.min("order_date").alias("order_date"))
    )


def get_sellable_stock(snapshots: DataFrame, expiries: DataFrame) -> DataFrame:
    """Return the batches that are on hand and unexpired as of the latest snapshot date."""
    # Collect the latest date first so that predicate pushdown can skip all other days.
    latest_date = (
        snapshots.agg(F.max("snapshot_ts").cast("date")).first()[0] or date.today()
    )
    stock = (
        get_stock_on_hand(snapshots, latest_date)
        .where(all_not_null(STOCK_KEY))
        .join(expiries, STOCK_KEY, "left")
    )
    return stock.where(isnull("best_before") | (col("best_before") >= lit(latest_date)))


def allocate_stock(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Allocate the earliest-expiring batches to the oldest orders (FEFO); a null batch marks unmet demand.

    Per product, running sums map orders and batches to intervals of cumulative quantity. An allocation
    starts wherever an order or batch interval starts, and ends when the current order or batch is exhausted.
    This requires a sort but avoids a join between orders and batches.
    """
    queues = union_by_name(
        _build_allocation_queue("order", demand, "order_date", "order_no"),
        _build_allocation_queue("lot", supply, "best_before", "batch"),
    )
    running_totals = OrderedGroups.of(
        queues, ["product", "side"], ["undated", "day", "name"]
    ).running_sum("end", "qty")

    start = col("end") - col("qty")
    is_order = col("side") == "order"
    starting_interval = when(col("at") == start, struct("name", "end"))
    # Batches also emit their end offset, since a shortfall starts there if no other batch follows.
    boundaries = (
        running_totals.to_frame()
        .withColumn(
            "at", explode(when(is_order, array(start)).otherwise(array(start, "end")))
        )
        .groupBy("product", "at")
        .agg(
            F.max(when(is_order, starting_interval)).alias("new_order"),
            F.max(when(~is_order, starting_interval)).alias("new_lot"),
        )
    )
    forward_filled = (
        OrderedGroups.of(boundaries, ["product"], ["at"])
        .last_seen("order", "new_order")
        .last_seen("lot", "new_lot")
    )
    offset = col("at")
    active_batch = when(col("lot.end") > offset, col("lot"))
    return (
        forward_filled.to_frame()
        .where(col("order.end") > offset)
        .select(
            "product",
            col("order.name").alias("order_no"),
            active_batch["name"].alias("batch"),
            (least("order.end", active_batch["end"]) - offset).alias("qty"),
        )
    )


def _build_allocation_queue(
    side: str, df: DataFrame, date_col: str, id_col: str
) -> DataFrame:
    return df.select(
        "product",
        lit(side).alias("side"),
        isnull(date_col).alias("undated"),
        col(date_col).alias("day"),
        col(id_col).alias("name"),
        "qty",
    )
