"""Time series analysis of the stock snapshot history.

Every window here runs over one row per key and calendar day, and every broadcast holds at most one
row per calendar day, so neither grows with the input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
)

from stockflow.functions.dates import week_start
from stockflow.functions.quantities import total
from stockflow.operators.joins import union_by_name
from stockflow.operators.stock import compute_daily_levels, dated, with_change_qty
from stockflow.schemas import STOCK_KEY
from stockflow.sizes import compute_num_partitions

_MONDAY, _SUNDAY = 0, 6
_ROWS_PER_TASK = 500_000


def repartition_by_row_count(snapshots: DataFrame) -> DataFrame:
    """Repartition snapshots based on their row count, ahead of grouping by day and batch.

    A row takes about 4 bytes on disk but 100 as a group, so a file split can hold more groups than fit in a task.
    A batch's rows are co-located only within each input split, so a heavily duplicated row does not skew one task.
    """
    num_partitions = compute_num_partitions(
        snapshots.sparkSession, snapshots.count(), _ROWS_PER_TASK
    )
    return snapshots.repartition(num_partitions, spark_partition_id(), *STOCK_KEY)


def snapshot_days(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its zero-based ``day_no``, previous and next dates, and ``final_day_no``."""
    days = dated(snapshots).select("snapshot_date").distinct()
    sorted_days = days.agg(sort_array(collect_list("snapshot_date")).alias("days"))
    day_no = col("day_no")
    return sorted_days.select(
        "days", posexplode("days").alias("day_no", "snapshot_date")
    ).select(
        "snapshot_date",
        "day_no",
        get("days", day_no - 1).alias("previous_date"),
        get("days", day_no + 1).alias("next_date"),
        (size("days") - 1).alias("final_day_no"),
    )


def explode_interval_bounds(snapshots: DataFrame) -> DataFrame:
    """Emit each row as both the closing quantity of the previous interval and the opening quantity of the next.

    Grouping the result by interval and key compares consecutive snapshot dates without a self-join.
    """

    def build_interval(
        from_col: str, to_col: str, opening_qty: Column, closing_qty: Column
    ) -> Column:
        return struct(
            col(from_col).alias("from_date"),
            col(to_col).alias("to_date"),
            opening_qty.alias("opening_qty"),
            closing_qty.alias("closing_qty"),
        )

    qty, null_qty = col("qty"), lit(None)
    intervals = array(
        build_interval("previous_date", "snapshot_date", null_qty, qty),
        build_interval("snapshot_date", "next_date", qty, null_qty),
    )
    dated_snapshots = dated(repartition_by_row_count(snapshots)).join(
        broadcast(snapshot_days(snapshots)), "snapshot_date"
    )
    return dated_snapshots.select(*STOCK_KEY, inline(intervals)).dropna(
        subset=["from_date", "to_date"]
    )


def compute_daily_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per key and snapshot date where the stock level differs from the previous snapshot date."""
    levels = (
        explode_interval_bounds(snapshots)
        .groupBy(
            col("to_date").alias("snapshot_date"),
            *STOCK_KEY,
            col("from_date").alias("previous_date"),
        )
        .agg(
            total("opening_qty").alias("previous_qty"),
            total("closing_qty").alias("qty"),
        )
    )
    return with_change_qty(levels, "previous_qty", "qty").where(col("change_qty") != 0)


def compute_weekly_changes(snapshots: DataFrame) -> DataFrame:
    """Compute Monday and Sunday stock levels and their difference, for weeks with a snapshot on both days."""
    weekday = F.weekday("snapshot_date")
    boundary_snapshots = dated(snapshots).where(weekday.isin(_MONDAY, _SUNDAY))
    days = boundary_snapshots.select("snapshot_date").distinct()
    complete_weeks = (
        days.groupBy(week_start("snapshot_date").alias("week_start"))
        .count()
        .where(col("count") == 2)
    )
    return with_change_qty(
        boundary_snapshots.withColumn("week_start", week_start("snapshot_date"))
        .join(broadcast(complete_weeks), "week_start", "left_semi")
        .groupBy("week_start", *STOCK_KEY)
        .agg(
            total("qty", weekday == _MONDAY).alias("opening_qty"),
            total("qty", weekday == _SUNDAY).alias("closing_qty"),
        )
    )


def get_month_end_levels(snapshots: DataFrame) -> DataFrame:
    """Return the stock levels on the last snapshot date of each month."""
    dated_snapshots = dated(snapshots)
    closing_days = dated_snapshots.groupBy(
        last_day("snapshot_date").alias("month_end")
    ).agg(F.max("snapshot_date").alias("snapshot_date"))
    return (
        dated_snapshots.join(broadcast(closing_days), "snapshot_date")
        .groupBy("month_end", *STOCK_KEY, "snapshot_date")
        .agg(total("qty").alias("qty"))
    )


def compute_completeness_metrics(snapshots: DataFrame) -> DataFrame:
    """Count rows, keys, duplicate keys, null or negative quantities and single-day key gaps per calendar date."""
    dated_snapshots = dated(snapshots)
    day = col("snapshot_date")
    key_metrics = dated_snapshots.groupBy("snapshot_date", *STOCK_KEY).agg(
        count("*").alias("row_count"),
        lit(1).alias("key_count"),
        (count("*") > 1).cast("int").alias("repeated_keys"),
        count_if(col("qty").isNull()).alias("null_qty_rows"),
        count_if(col("qty") < 0).alias("negative_rows"),
    )
    metric_columns = [
        "row_count",
        "key_count",
        "repeated_keys",
        "null_qty_rows",
        "negative_rows",
    ]
    days_to_next = datediff(
        lead(day).over(Window.partitionBy(*STOCK_KEY).orderBy(day)), day
    )
    # If a key next appears two days later, emit an extra row flagged as skipped for the day in between.
    entries = (
        key_metrics.withColumn("skips", days_to_next.eqNullSafe(2).cast("int"))
        .withColumn("skipped", explode(sequence(lit(0), "skips")))
        .withColumn("snapshot_date", date_add(day, col("skipped")))
    )
    calendar = dated_snapshots.agg(
        sequence(F.min(day), F.max(day)).alias("days")
    ).select(explode("days").alias("snapshot_date"))
    is_present = col("skipped") == 0
    return (
        union_by_name(entries, calendar)
        .groupBy("snapshot_date")
        .agg(
            *(total(name, is_present).alias(name) for name in metric_columns),
            total("skipped").alias("skipped_keys"),
        )
    )


def detect_count_spikes(
    snapshots: DataFrame,
    relative_threshold: float = 3,
    absolute_threshold: float = 10,
    radius_days: int = 3,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find stock levels that deviate from the median of the surrounding days by more than both thresholds."""
    key_window = Window.partitionBy(*STOCK_KEY).orderBy("day_no")
    neighbours = concat(
        collect_list("qty").over(key_window.rangeBetween(-radius_days, -1)),
        collect_list("qty").over(key_window.rangeBetween(1, radius_days)),
    )
    num_neighbours = size("neighbours")
    median_qty = col("usual_qty")
    median_low, median_high = (
        get("neighbours", (n / 2).cast("int"))
        for n in (num_neighbours - 1, num_neighbours)
    )
    return (
        compute_daily_levels(snapshots)
        .withColumn("day_no", unix_date("snapshot_date"))
        .withColumn("neighbours", sort_array(neighbours))
        .where(num_neighbours >= min_neighbours)
        .select(
            "snapshot_date",
            *STOCK_KEY,
            "qty",
            (median_low / 2 + median_high / 2).alias("usual_qty"),
        )
        .where(
            F.abs(col("qty") - median_qty)
            > greatest(lit(absolute_threshold), relative_threshold * F.abs(median_qty))
        )
    )


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshot dates on which a previously stocked product was out of stock.

    Each stockout is derived from the gap after an in-stock date, so out-of-stock rows are never generated.
    """
    days = snapshot_days(snapshots)
    in_stock_days = (
        dated(snapshots)
        .where(col("product").isNotNull())
        .groupBy("product", "snapshot_date")
        .agg(total("qty").alias("qty"))
        .where(col("qty") > 0)
        .join(broadcast(days), "snapshot_date")
    )
    next_in_stock_day_no = lead("day_no").over(
        Window.partitionBy("product").orderBy("day_no")
    )
    end_day_no = col("last_no")
    end_dates = days.select(
        col("day_no").alias("last_no"), col("snapshot_date").alias("last_date")
    )
    return (
        in_stock_days.withColumn(
            "last_no", coalesce(next_in_stock_day_no - 1, "final_day_no")
        )
        .where(end_day_no > col("day_no"))
        .join(broadcast(end_dates), "last_no")
        .select(
            "product",
            col("next_date").alias("first_date"),
            "last_date",
            (end_day_no - col("day_no")).cast("bigint").alias("snapshot_days"),
            (end_day_no == col("final_day_no")).alias("ongoing"),
        )
    )
