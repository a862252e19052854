"""Stock reconciliation: opening stock + inbound - shipped + restocked returns = closing stock.

A snapshot reflects stock before that day's movements. ``ledger`` is the result of
:func:`stockflow.operators.movements.movements` with a ``product`` column.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    sequence,
)

from stockflow.functions.dates import Period, week_start
from stockflow.functions.quantities import total
from stockflow.operators.joins import union_by_name
from stockflow.operators.movements import flow_totals, net_flow
from stockflow.operators.stock import dated, falls_on, filter_by_days
from stockflow.operators.stock_history import explode_interval_bounds, snapshot_days
from stockflow.schemas import STOCK_KEY

INTERVAL_COLUMNS = ["from_date", "to_date"]


def get_movement_period(period: Period) -> Period:
    """Return the date range of the movements between a period's opening and closing snapshots."""
    return Period(period.start, period.end - timedelta(days=1))


def reconcile(snapshots: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Compute each term of the stock balance per product and batch, with the residual as ``unexplained_qty``."""
    period_movements = ledger.where(
        col("move_date").between(*get_movement_period(period))
    )
    return (
        union_by_name(
            filter_by_days(snapshots, *period),
            period_movements.select(*STOCK_KEY, "movement", "qty"),
        )
        .groupBy(*STOCK_KEY)
        .agg(
            total("qty", falls_on(period.start)).alias("opening_qty"),
            *flow_totals(),
            total("qty", falls_on(period.end)).alias("closing_qty"),
        )
        .withColumn(
            "unexplained_qty", col("closing_qty") - col("opening_qty") - net_flow()
        )
    )


def assign_snapshot_intervals(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the consecutive snapshot dates that bound each movement, dropping movements outside any interval."""
    calendar = (
        snapshot_days(snapshots)
        .where(col("next_date").isNotNull())
        .select(
            col("snapshot_date").alias("from_date"),
            col("next_date").alias("to_date"),
            explode(sequence("snapshot_date", date_sub("next_date", 1))).alias(
                "move_date"
            ),
        )
    )
    # The calendar has one row per day, which turns a range join into a broadcast equi-join.
    return ledger.join(broadcast(calendar), "move_date")


def compute_interval_discrepancies(
    snapshots: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the stock change not explained by movements, per batch and pair of consecutive snapshot dates.

    ``opening_qty`` and ``closing_qty`` are null where no quantity was recorded.
    """
    difference = total("closing_qty") - total("opening_qty") - total("signed_qty")
    return (
        union_by_name(
            explode_interval_bounds(snapshots),
            assign_snapshot_intervals(ledger, snapshots),
        )
        .groupBy(*INTERVAL_COLUMNS, *STOCK_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("opening_qty", "closing_qty")),
            difference.alias("difference"),
        )
        .where(col("difference") != 0)
    )


def compute_product_discrepancies(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_interval_discrepancies` per product, summing surplus and shortage separately."""
    difference = col("difference")
    return (
        compute_interval_discrepancies(snapshots, ledger)
        .groupBy("from_date", "product", "to_date")
        .agg(
            count("*").alias("batches_off"),
            total(difference, difference > 0).alias("surplus_qty"),
            total(-difference, difference < 0).alias("missing_qty"),
        )
    )


def impute_missing_stock_levels(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Impute stock for each day without a snapshot as the previous snapshot plus the net movements since.

    Gaps are filled through the Sunday of the last snapshot's week. Each window partition holds at most one
    row per day of a single gap.
    """
    gap_end = coalesce(
        date_sub("next_date", 1), date_add(week_start("snapshot_date"), 6)
    )
    gaps = snapshot_days(snapshots).select(
        col("snapshot_date").alias("base_date"), gap_end.alias("last_gap")
    )
    preceding_days = explode(sequence("base_date", date_sub("last_gap", 1)))
    # One row per calendar day that precedes a missing day. Of these, only the base date has snapshot rows.
    calendar = broadcast(
        gaps.where("last_gap > base_date").withColumn("day", preceding_days)
    )
    entries = union_by_name(
        dated(snapshots).selectExpr(
            "snapshot_date AS day", *STOCK_KEY, "qty AS base_qty"
        ),
        ledger.selectExpr("move_date AS day", *STOCK_KEY, "signed_qty AS net_qty"),
    )
    qty_columns = ("base_qty", "net_qty")
    gap_window = Window.partitionBy(*STOCK_KEY, "base_date").orderBy("day")
    return (
        entries.join(calendar, "day")
        .groupBy(*STOCK_KEY, "base_date", "last_gap", "day")
        .agg(*(total(name).alias(name) for name in qty_columns))
        .withColumns({name: F.sum(name).over(gap_window) for name in qty_columns})
        .withColumn("holds_until", coalesce(lead("day").over(gap_window), "last_gap"))
        .withColumn("stock_date", explode(sequence(date_add("day", 1), "holds_until")))
        .selectExpr(
            "stock_date",
            *STOCK_KEY,
            "base_date",
            *qty_columns,
            "base_qty + net_qty AS qty",
        )
    )
