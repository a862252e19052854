"""The stock ledger of receipts, shipments and restocked returns, and the aggregates derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when

from stockflow.functions.dates import month_start, week_start
from stockflow.functions.quantities import share, total
from stockflow.functions.text import is_restocked
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import union_by_name
from stockflow.schemas import BATCH_KEY

# Maps each movement type to the column that holds its total quantity.
FLOW_COLUMNS = {
    "inbound": "inbound_qty",
    "shipment": "shipped_qty",
    "return": "returned_qty",
}


def movements(
    inbound_lines: DataFrame, order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Build a ledger with one row per receipt, shipped line and restocked return. Supports streaming inputs.

    ``qty`` is the recorded quantity and ``signed_qty`` is its effect on stock. A line counts as
    shipped once it has a ship date, regardless of its status.
    """
    ledger = union_by_name(
        _to_ledger_entries(
            "shipment",
            order_lines.where(col("ship_date").isNotNull()),
            "ship_date",
            col("order_no"),
        ),
        _to_ledger_entries(
            "inbound", inbound_lines, "inbound_date", lit(None).cast("string")
        ),
        _to_ledger_entries(
            "return", return_lines.where(is_restocked()), "return_date", col("order_id")
        ),
    )
    qty = col("qty")
    return ledger.withColumn(
        "signed_qty", when(is_movement("shipment"), -qty).otherwise(qty)
    )


def _to_ledger_entries(
    movement_type: str, lines: DataFrame, date_column: str, order_no: Column
) -> DataFrame:
    return lines.select(
        lit(movement_type).alias("movement"),
        col(date_column).alias("move_date"),
        order_no.alias("order_no"),
        *BATCH_KEY,
        "qty",
        "loaded_at",
    )


def is_movement(movement_type: str) -> Column:
    return col("movement") == movement_type


def flow_totals() -> list[Column]:
    """Return aggregate expressions for the inbound, shipped and returned quantities."""
    return [
        total("qty", is_movement(movement_type)).alias(name)
        for movement_type, name in FLOW_COLUMNS.items()
    ]


def net_flow() -> Column:
    return col("inbound_qty") - col("shipped_qty") + col("returned_qty")


def monthly_rollup(ledger: DataFrame) -> DataFrame:
    """Aggregate flows per SKU and month, per SKU and overall, with the aggregation level in ``grain``."""
    monthly = (
        ledger.where(col("move_date").isNotNull())
        .groupBy("sku", month_start("move_date").alias("month"))
        .agg(*flow_totals())
    )
    sum_exprs = [total(name).alias(name) for name in FLOW_COLUMNS.values()]
    # Unlike rollup(), this produces a total row even for empty input. All three grains share one shuffle.
    grains = {
        "sku_month": monthly,
        "sku": monthly.groupBy("sku").agg(*sum_exprs),
        "total": monthly.agg(*sum_exprs),
    }
    combined = union_by_name(
        *(
            flows.select(lit(grain).alias("grain"), "*")
            for grain, flows in grains.items()
        )
    )
    return combined.withColumn("net_qty", net_flow())


def find_late_postings(ledger: DataFrame) -> DataFrame:
    """Return the weeks with late-arriving lines, loaded after the Monday on which the week was reported."""
    is_late = col("late")
    return (
        ledger.where(col("move_date").isNotNull())
        .withColumn("week_start", week_start("move_date"))
        .withColumn("late", datediff(col("loaded_at").cast("date"), "week_start") > 7)
        .groupBy("movement", "week_start", "sku")
        .agg(
            total("qty", ~is_late).alias("reported_qty"),
            total("qty", is_late).alias("late_qty"),
            count_if(is_late).alias("late_lines"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(col("late_lines") > 0)
    )


def running_balance(ledger: DataFrame) -> DataFrame:
    """Return each batch's closing book balance for every day with a movement.

    Movements are aggregated first, so each window partition holds only one row per day.
    """
    cumulative_window = (
        Window.partitionBy(*BATCH_KEY)
        .orderBy("move_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ledger.where(all_not_null([*BATCH_KEY, "move_date"]))
        .groupBy(*BATCH_KEY, "move_date")
        .agg(total("signed_qty").alias("net_qty"))
        .withColumn("balance_qty", F.sum("net_qty").over(cumulative_window))
        .withColumn("ever_negative", F.min("balance_qty").over(cumulative_window) < 0)
    )


def batch_lifecycle(
    inbound_lines: DataFrame, order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Return each batch's flow totals, non-restocked returns, expected remaining stock and key dates."""
    rejected_returns = return_lines.where(~is_restocked().eqNullSafe(True))
    ledger = union_by_name(
        movements(inbound_lines, order_lines, return_lines),
        _to_ledger_entries(
            "rejection", rejected_returns, "return_date", col("order_id")
        ),
    )
    inbound_date, ship_date = (
        when(is_movement(name), col("move_date")) for name in ("inbound", "shipment")
    )
    return (
        ledger.where(all_not_null(BATCH_KEY))
        .groupBy(*BATCH_KEY)
        .agg(
            *flow_totals(),
            total("qty", is_movement("rejection")).alias("rejected_qty"),
            F.min(inbound_date).alias("first_inbound"),
            F.min(ship_date).alias("first_ship"),
            F.max(ship_date).alias("last_ship"),
        )
        .select(
            *BATCH_KEY,
            "inbound_qty",
            "shipped_qty",
            col("returned_qty").alias("restocked_qty"),
            "rejected_qty",
            net_flow().alias("remaining_qty"),
            "first_inbound",
            "first_ship",
            "last_ship",
            share(col("shipped_qty") - col("returned_qty"), col("inbound_qty")).alias(
                "sell_through"
            ),
        )
    )
