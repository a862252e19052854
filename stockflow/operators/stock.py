"""Point-in-time stock levels and comparison of opening and closing snapshots."""

from __future__ import annotations

import operator
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockflow.functions.dates import DateLike, Period, as_date
from stockflow.functions.quantities import total
from stockflow.operators.cleaning import repeat_rows
from stockflow.operators.joins import join_on, union_by_name
from stockflow.schemas import STOCK_KEY
from stockflow.sizes import get_shuffle_partitions

DuplicateStrategy = Literal["pair", "sum"]

# Approximate number of a key's opening quantities, and of its closing quantities, in one cross join tile.
_TILE_SIZE = 64


def snapshot_date() -> Column:
    return col("snapshot_ts").cast("date")


def falls_on(day: DateLike) -> Column:
    return snapshot_date() == lit(as_date(day))


def filter_by_days(snapshots: DataFrame, *days: DateLike) -> DataFrame:
    """Filter snapshots to the given days. Unlike ``isin``, equality predicates push down to Parquet as ranges."""
    return snapshots.where(reduce(operator.or_, map(falls_on, days)))


def dated(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and derive ``snapshot_date``."""
    timestamped = snapshots.where(col("snapshot_ts").isNotNull())
    return timestamped.select(snapshot_date().alias("snapshot_date"), *STOCK_KEY, "qty")


def compute_daily_levels(snapshots: DataFrame) -> DataFrame:
    """Sum ``qty`` per snapshot date, product and batch."""
    return (
        dated(snapshots)
        .groupBy("snapshot_date", *STOCK_KEY)
        .agg(total("qty").alias("qty"))
    )


def get_stock_on_hand(snapshots: DataFrame, day: DateLike) -> DataFrame:
    """Return the batches with a positive stock level on ``day``."""
    return (
        compute_daily_levels(filter_by_days(snapshots, day))
        .where(col("qty") > 0)
        .drop("snapshot_date")
    )


def get_distinct_stock_keys(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*STOCK_KEY).distinct()


def find_missing_keys(snapshots: DataFrame, period: Period) -> DataFrame:
    """Find keys present in only one of the period's two snapshots, labeled as appeared or disappeared."""
    direction = when(col("opening_rows") == 0, "appeared").when(
        col("closing_rows") == 0, "disappeared"
    )
    keys = _count_period_rows(snapshots, period, STOCK_KEY).select(
        *STOCK_KEY, direction.alias("direction")
    )
    return keys.where(col("direction").isNotNull())


def align_period_snapshots(snapshots: DataFrame, period: Period) -> DataFrame:
    """Return opening and closing rows labeled by ``section``, zero-filling keys missing from either side."""
    return repeat_rows(_build_zero_filled_sections(snapshots, period, "pair"), "copies")


def join_period_snapshots(snapshots: DataFrame, period: Period) -> DataFrame:
    """Join opening and closing quantities for the keys present on both days."""
    return repeat_rows(
        _cross_join_sections(
            _counts_to_sections(
                _count_period_rows(snapshots, period, [*STOCK_KEY, "qty"])
            )
        ),
        "copies",
    )


def compute_stock_change(
    snapshots: DataFrame, period: Period, duplicates: DuplicateStrategy = "pair"
) -> DataFrame:
    """Compute opening stock, closing stock and change per product and batch.

    A key missing on one day defaults to 0 for that day, so a day without a snapshot is treated as an
    empty warehouse. Null quantities stay null. With ``duplicates="pair"``, a key with m opening
    and n closing rows produces m * n rows; ``"sum"`` aggregates each day's rows first.
    """
    return repeat_rows(
        with_change_qty(
            _cross_join_sections(
                _build_zero_filled_sections(snapshots, period, duplicates)
            )
        ),
        "copies",
    )


def build_stock_statement(
    snapshots: DataFrame, period: Period, duplicates: DuplicateStrategy = "pair"
) -> DataFrame:
    """Return :func:`compute_stock_change` as three sections with the same keys: opening, change and closing."""
    sections = _build_zero_filled_sections(snapshots, period, duplicates)
    changes = with_change_qty(_cross_join_sections(sections)).select(
        lit("change").alias("section"),
        *STOCK_KEY,
        col("change_qty").alias("qty"),
        "copies",
    )
    is_opening = col("section") == "opening"
    is_closing = col("section") == "closing"
    return repeat_rows(union_by_name(sections, changes), "copies").select(
        when(is_opening, 1).when(is_closing, 3).otherwise(2).alias("section_order"),
        "section",
        when(is_opening, period.start).when(is_closing, period.end).alias("as_of_date"),
        *STOCK_KEY,
        "qty",
    )


def with_change_qty(
    levels: DataFrame, before_col: str = "opening_qty", after_col: str = "closing_qty"
) -> DataFrame:
    return levels.withColumn("change_qty", col(after_col) - col(before_col))


def _count_period_rows(
    snapshots: DataFrame, period: Period, keys: list[str]
) -> DataFrame:
    return (
        filter_by_days(snapshots, *period)
        .groupBy(*keys)
        .agg(
            count_if(falls_on(period.start)).alias("opening_rows"),
            count_if(falls_on(period.end)).alias("closing_rows"),
        )
    )


def _unpivot_counts(row_counts: DataFrame) -> DataFrame:
    renamed = row_counts.withColumnsRenamed(
        {"opening_rows": "opening", "closing_rows": "closing"}
    )
    return renamed.unpivot(
        [*STOCK_KEY, "qty"], ["opening", "closing"], "section", "copies"
    )


def _counts_to_sections(row_counts: DataFrame) -> DataFrame:
    return _unpivot_counts(row_counts).where(col("copies") > 0)


def _build_zero_filled_sections(
    snapshots: DataFrame, period: Period, duplicates: DuplicateStrategy
) -> DataFrame:
    """Build both sections, collapsing duplicate rows into a ``copies`` count to avoid join fan-out."""
    if duplicates not in ("pair", "sum"):
        raise ValueError(f"duplicates must be 'pair' or 'sum', not {duplicates!r}")
    row_counts = _count_period_rows(snapshots, period, [*STOCK_KEY, "qty"])
    counts_per_key = row_counts.groupBy(*STOCK_KEY).agg(
        lit(0).alias("qty"),
        *(F.sum(name).alias(name) for name in ("opening_rows", "closing_rows")),
    )
    zero_rows = (
        _unpivot_counts(counts_per_key)
        .where(col("copies") == 0)
        .withColumn("copies", lit(1))
    )
    sections = union_by_name(_counts_to_sections(row_counts), zero_rows)
    if duplicates == "pair":
        return sections
    return sections.groupBy(*STOCK_KEY, "section").agg(
        total(col("qty") * col("copies")).alias("qty"), lit(1).alias("copies")
    )


def _cross_join_sections(sections: DataFrame) -> DataFrame:
    """Cross join the opening and closing quantities within each key.

    Each key's cross product is split into tiles of bounded size. The partition count is set explicitly because
    adaptive query execution sees only the small input size and would coalesce the tiles into one partition.
    """
    section_names = ("opening", "closing")

    def is_section(name: str) -> Column:
        return col("section") == name

    def get_tile_indices(name: str) -> Column:
        num_buckets = coalesce(col(f"{name}_lanes"), lit(1))
        return when(
            is_section(name), array(pmod(xxhash64("qty"), num_buckets))
        ).otherwise(sequence(lit(0), num_buckets - 1))

    def collect_section(name: str) -> Column:
        qty_with_count = struct(
            col("qty").alias(f"{name}_qty"), col("copies").alias(f"{name}_rows")
        )
        return collect_list(when(is_section(name), qty_with_count)).alias(name)

    bucket_counts = (
        ceil(count_if(is_section(name)) / _TILE_SIZE).alias(f"{name}_lanes")
        for name in section_names
    )
    skewed_keys = (
        sections.groupBy(*STOCK_KEY)
        .agg(*bucket_counts)
        .where("opening_lanes > 1 OR closing_lanes > 1")
    )
    tile_key = [*STOCK_KEY, "tile_row", "tile_column"]
    return (
        join_on(sections, skewed_keys, STOCK_KEY, "left")
        .withColumn("tile_row", explode(get_tile_indices("opening")))
        .withColumn("tile_column", explode(get_tile_indices("closing")))
        .repartition(get_shuffle_partitions(sections.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .agg(*map(collect_section, section_names))
        .select(*STOCK_KEY, inline("opening"), "closing")
        .select(*STOCK_KEY, "opening_qty", "opening_rows", inline("closing"))
        .selectExpr(
            *STOCK_KEY,
            "opening_qty",
            "closing_qty",
            "opening_rows * closing_rows AS copies",
        )
    )
