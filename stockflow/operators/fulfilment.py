"""Order fulfilment metrics: order state, backlog and lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    countDistinct,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from stockflow.functions.dates import Period
from stockflow.functions.quantities import total
from stockflow.functions.text import is_cancelled
from stockflow.operators.cleaning import all_not_null

_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Limits the relative rank error of percentile_approx to 1 / 2000.
_QUANTILE_ACCURACY = 2_000


def compute_order_states(order_lines: DataFrame) -> DataFrame:
    """Return each order's shipped and open quantity, shipment count, state and lead time, excluding cancelled lines."""
    is_shipped = col("ship_date").isNotNull()
    is_complete = bool_and(is_shipped)
    return (
        order_lines.where(col("order_no").isNotNull() & ~is_cancelled())
        .groupBy("order_no")
        .agg(
            F.min("order_date").alias("order_date"),
            total("qty", is_shipped).alias("shipped_qty"),
            total("qty", ~is_shipped).alias("open_qty"),
            countDistinct("ship_date").alias("shipments"),
            when(is_complete, "complete")
            .when(bool_or(is_shipped), "partial")
            .otherwise("open")
            .alias("state"),
            when(is_complete, datediff(F.max("ship_date"), F.min("order_date"))).alias(
                "lead_days"
            ),
        )
    )


def compute_backlog(order_lines: DataFrame, period: Period) -> DataFrame:
    """Aggregate the ordered but unshipped lines per SKU and day of the period.

    Lines that are open over the same date range are pre-aggregated before the range is exploded into days.
    """
    first_day = greatest("order_date", lit(period.start))
    last_day = least(date_sub("ship_date", 1), lit(period.end))
    open_ranges = (
        order_lines.where(all_not_null(["sku", "order_date"]) & ~is_cancelled())
        .groupBy("sku", first_day.alias("first_day"), last_day.alias("last_day"))
        .agg(
            count("*").alias("lines"),
            F.sum("qty").alias("qty"),
            F.min("order_date").alias("order_date"),
        )
        .where(col("first_day") <= col("last_day"))
    )
    return (
        open_ranges.withColumn(
            "backlog_date", explode(sequence("first_day", "last_day"))
        )
        .groupBy("sku", "backlog_date")
        .agg(
            total("lines").alias("open_lines"),
            total("qty").alias("open_qty"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def lead_time_quantiles(order_lines: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of days from order to shipment per SKU."""
    lead_days = col("ship_serial") - col("order_serial")
    quantiles = percentile_approx(
        lead_days, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        order_lines.where(
            all_not_null(["sku", "order_date", "ship_date"]) & (lead_days >= 0)
        )
        .groupBy("sku")
        .agg(
            count("*").alias("line_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
