"""Returns analysis: validation against shipments, return rates and top return causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from stockflow.functions.quantities import coalesce_zero, share, total
from stockflow.functions.text import is_restocked, extract_main_cause
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import join_on, salted_join, union_by_name
from stockflow.operators.ordered import OrderedGroups
from stockflow.schemas import BATCH_KEY
from stockflow.storage import stage


def match_to_shipments(return_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compare returned and shipped units per order, SKU and batch, assigning the first matching ``verdict``."""
    join_keys = ["order_id", *BATCH_KEY]
    return_totals = return_lines.groupBy(*join_keys).agg(
        total("qty").alias("returned_qty"), F.min("return_date").alias("first_return")
    )
    # Few orders have a return, so filter out the rest with a semi join before aggregating.
    lines = order_lines.withColumnRenamed("order_no", "order_id").where(
        col("order_id").isNotNull()
    )
    order_items = stage(
        salted_join(
            lines, return_lines.select("order_id").distinct(), ["order_id"], "left_semi"
        )
        .groupBy(*join_keys)
        .agg(
            total("qty", isnotnull("ship_date")).alias("shipped_qty"),
            F.min("ship_date").alias("first_shipment"),
        )
    )
    shipped_items = order_items.where(all_not_null(["sku", "first_shipment"]))
    known_orders = (
        order_items.select("order_id").distinct().withColumn("known_order", lit(True))
    )
    shipped_qty = coalesce_zero("shipped_qty")
    match_status = (
        when(isnull("known_order"), "unknown_order")
        .when(isnull("first_shipment"), "not_shipped")
        .when(col("first_return") < col("first_shipment"), "before_shipment")
        .when(col("returned_qty") > shipped_qty, "over_returned")
        .otherwise("ok")
    )
    joined = join_on(
        join_on(return_totals, shipped_items, join_keys, "left"),
        known_orders,
        ["order_id"],
        "left",
    )
    return joined.select(
        *join_keys,
        "returned_qty",
        shipped_qty.alias("shipped_qty"),
        match_status.alias("verdict"),
    )


def compute_batch_return_rates(
    order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Compute each shipped batch's return rate, its SKU's overall rate and its rank within the SKU."""
    movements = union_by_name(
        order_lines.where(col("ship_date").isNotNull()).select(
            *BATCH_KEY, col("qty").alias("shipped_qty")
        ),
        return_lines.select(*BATCH_KEY, col("qty").alias("returned_qty")),
    )
    total_shipped = total("shipped_qty")
    total_returned = total("returned_qty")
    batch_rates = stage(
        movements.where(all_not_null(BATCH_KEY))
        .groupBy(*BATCH_KEY)
        .agg(
            total_shipped.alias("shipped_qty"),
            total_returned.alias("returned_qty"),
            share(total_returned, total_shipped).alias("return_rate"),
        )
        .where(col("shipped_qty") > 0)
    )
    sku_rates = batch_rates.groupBy("sku").agg(
        share(total_returned, total_shipped).alias("sku_rate")
    )
    # Ties share a rank, so only the distinct rates need to be sorted.
    rate_counts = (
        batch_rates.groupBy("sku", "return_rate")
        .count()
        .withColumn("descending", -col("return_rate"))
    )
    cumulative_counts = (
        OrderedGroups.of(rate_counts, ["sku"], ["descending"])
        .running_sum("at_least", "count")
        .to_frame()
    )
    rank = (col("at_least") - col("count") + 1).cast("int")
    ranks = join_on(cumulative_counts, sku_rates, ["sku"]).select(
        "sku", "return_rate", "sku_rate", rank.alias("rate_rank")
    )
    return salted_join(batch_rates, ranks, ["sku", "return_rate"])


def get_top_return_causes(return_lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` causes per SKU by returned units. Ranking shuffles only each task's top rows."""
    rank = row_number().over(Window.partitionBy("sku").orderBy(desc("qty"), "cause"))
    return (
        return_lines.where(col("sku").isNotNull())
        .groupBy("sku", extract_main_cause("return_cause").alias("cause"))
        .agg(
            count("*").alias("line_count"),
            total("qty").alias("qty"),
            total("qty", is_restocked()).alias("restocked_qty"),
        )
        .select(
            "sku", rank.alias("place"), "cause", "line_count", "qty", "restocked_qty"
        )
        .where(col("place") <= top_n)
    )
