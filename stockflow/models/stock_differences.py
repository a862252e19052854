"""Attribute stock discrepancies (changes not explained by movements) to likely causes.

Causes are evaluated in order, and each is allocated the part of the remaining difference it explains:

``repeated_count``
    A snapshot row was duplicated.
``mistyped_batch``
    Lines were booked under a batch code that was never received. This appears as a surplus on the
    mistyped code and a shortage on the code that was probably intended.
``missing_batch``
    Lines were booked without a batch. This appears on the blank code, and on a batch of the same
    product whose difference equals the quantity of one such line.
``repeated_line``
    The same line was booked more than once.
``missing_count``
    A batch has no counted quantity on one day and reappears the next.
``misdated_line``
    An equal and opposite difference occurs within a few days, and lines booked on one of the two
    days could belong to the other.
``miscount``
    The next snapshot reverses the difference, or this one reverses the previous difference.
``wrong_quantity``
    A line was booked with a null quantity or a quantity below 1.
``write_off``
    The remaining stock of a batch dropped to zero.
``unbooked_receipt``
    A batch appears with more units than were booked in.

Any remainder is reported as ``unexplained_loss`` or ``unexplained_surplus``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    exists,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from stockflow.functions.quantities import coalesce_zero, total
from stockflow.functions.text import is_null_or_empty
from stockflow.operators.joins import join_on, salted_join, union_by_name
from stockflow.operators.movements import is_movement
from stockflow.operators.reconciliation import (
    INTERVAL_COLUMNS,
    assign_snapshot_intervals,
    compute_interval_discrepancies,
)
from stockflow.operators.stock import snapshot_date
from stockflow.operators.stock_history import repartition_by_row_count
from stockflow.schemas import BATCH_KEY, STOCK_KEY
from stockflow.storage import stage

CAUSES = [
    "repeated_count",
    "mistyped_batch",
    "missing_batch",
    "repeated_line",
    "missing_count",
    "misdated_line",
    "miscount",
    "wrong_quantity",
    "write_off",
    "unbooked_receipt",
    "unexplained_loss",
    "unexplained_surplus",
]

_CASE_KEY = [*INTERVAL_COLUMNS, *STOCK_KEY]


def explain_differences(
    snapshots: DataFrame,
    ledger: DataFrame,
    orphan_batches: DataFrame,
    misdating_days: int = 14,
) -> DataFrame:
    """Return one row per discrepancy and ``cause``, where ``cause_qty`` sums to the difference.

    ``ledger`` holds the movements with their product, ``orphan_batches`` the codes never received.
    """
    discrepancies = stage(compute_interval_discrepancies(snapshots, ledger))
    lines = stage(
        salted_join(
            assign_snapshot_intervals(ledger, snapshots),
            discrepancies.select(_CASE_KEY),
            _CASE_KEY,
            "left_semi",
        )
        .groupBy(
            *_CASE_KEY, "movement", "move_date", "order_no", "sku", "qty", "signed_qty"
        )
        .agg(count("*").alias("copies"))
    )
    evidence = join_on(
        discrepancies,
        _aggregate_line_evidence(lines, orphan_batches),
        _CASE_KEY,
        "left",
    )
    evidence = _add_duplicate_snapshot_units(
        _flag_unbatched_line_matches(evidence, lines), snapshots
    )
    allocations = _attribute_causes(
        evidence.withColumn("rest", col("difference")), misdating_days
    )
    return (
        allocations.unpivot([*_CASE_KEY, "difference"], CAUSES, "cause", "cause_qty")
        .where(col("cause_qty") != 0)
        .withColumnRenamed("difference", "difference_qty")
    )


def _aggregate_line_evidence(lines: DataFrame, orphan_batches: DataFrame) -> DataFrame:
    """Aggregate booked units, invalid-quantity flags and the impact of duplicates and typos per discrepancy."""
    signed_qty = col("signed_qty")
    booked_qty = signed_qty * col("copies")
    has_invalid_qty = coalesce_zero("qty") < 1
    is_shipment = is_movement("shipment")
    corrections = orphan_batches.where(col("suggestion").isNotNull()).select(
        *BATCH_KEY, "suggestion"
    )
    mistyped_lines = join_on(lines, corrections, BATCH_KEY)
    typo_adjustments = array(
        struct(col("batch"), (-booked_qty).alias("from_typos")),
        struct(col("suggestion").alias("batch"), booked_qty.alias("from_typos")),
    )
    return (
        union_by_name(
            lines,
            mistyped_lines.select(
                *INTERVAL_COLUMNS, "product", inline(typo_adjustments)
            ),
        )
        .groupBy(*_CASE_KEY)
        .agg(
            total(booked_qty, signed_qty > 0).alias("booked_in"),
            total(-booked_qty, signed_qty < 0).alias("booked_out"),
            bool_or(has_invalid_qty & ~is_shipment).alias("doubtful_in"),
            bool_or(has_invalid_qty & is_shipment).alias("doubtful_out"),
            total(signed_qty - booked_qty).alias("from_repeats"),
            total("from_typos").alias("from_typos"),
        )
    )


def _flag_unbatched_line_matches(
    discrepancies: DataFrame, lines: DataFrame
) -> DataFrame:
    """Flag discrepancies equal to the quantity of an unbatched line for the same product and interval."""
    join_keys = [*INTERVAL_COLUMNS, "product", "difference"]
    unbatched_lines = (
        lines.where(is_null_or_empty("batch"))
        .withColumnRenamed("signed_qty", "difference")
        .select(join_keys)
        .distinct()
    )
    return join_on(
        discrepancies,
        unbatched_lines.withColumn("fits_unbatched", lit(True)),
        join_keys,
        "left",
    )


def _add_duplicate_snapshot_units(
    discrepancies: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add the excess units that exact duplicate snapshot rows contribute to the opening and closing levels."""
    duplicate_units = (
        repartition_by_row_count(snapshots)
        .groupBy("snapshot_ts", *STOCK_KEY, "qty")
        .count()
        .where(col("count") > 1)
        .groupBy(snapshot_date(), *STOCK_KEY)
        .agg(F.sum(col("qty") * (col("count") - 1)))
    )
    for date_col, surplus_col in zip(
        INTERVAL_COLUMNS, ("opening_surplus", "closing_surplus")
    ):
        discrepancies = join_on(
            discrepancies,
            duplicate_units.toDF(date_col, *STOCK_KEY, surplus_col),
            [date_col, *STOCK_KEY],
            "left",
        )
    return discrepancies


def _attribute_causes(discrepancies: DataFrame, misdating_days: int) -> DataFrame:
    """Add one quantity column per cause. Window partitions hold at most one row per snapshot day."""
    window = Window.partitionBy(*STOCK_KEY).orderBy("day_no")
    remainder = col("rest")
    is_opening_missing = isnull("opening_qty")
    is_closing_missing = isnull("closing_qty")
    both_counts_missing = is_opening_missing & is_closing_missing
    has_unbatched_line = when(is_null_or_empty("batch"), both_counts_missing).otherwise(
        col("fits_unbatched")
    )
    has_invalid_qty_line = when(remainder > 0, col("doubtful_in")).otherwise(
        col("doubtful_out")
    )

    prev_reversal = when(
        lag("to_date").over(window) == col("from_date"), -lag(remainder).over(window)
    )
    next_reversal = when(
        lead("from_date").over(window) == col("to_date"), -lead(remainder).over(window)
    )
    is_booked = remainder.between(-col("booked_in"), col("booked_out"))
    nearby_differences = collect_list(
        struct(remainder, is_booked.alias("is_booked"))
    ).over(window.rangeBetween(-misdating_days, misdating_days))
    has_offsetting_difference = exists(
        nearby_differences,
        lambda other: (other["rest"] == -remainder) & (other["is_booked"] | is_booked),
    )

    discrepancies = discrepancies.withColumn("day_no", unix_date("from_date"))
    # Errors observed directly in the data are allocated in full if that reduces the absolute remainder.
    observed_causes = {
        "repeated_count": coalesce_zero("closing_surplus")
        - coalesce_zero("opening_surplus"),
        "mistyped_batch": coalesce_zero("from_typos"),
    }
    for cause, amount in observed_causes.items():
        discrepancies = _allocate_to_cause(
            discrepancies,
            cause,
            when(F.abs(remainder - amount) < F.abs(remainder), amount).otherwise(
                _clip_to_remainder(amount)
            ),
        )
    suspected_causes = {
        "missing_batch": when(has_unbatched_line, remainder),
        "repeated_line": col("from_repeats"),
        "missing_count": _clip_to_remainder(when(is_opening_missing, prev_reversal))
        + _clip_to_remainder(when(is_closing_missing, next_reversal)),
        "misdated_line": when(has_offsetting_difference, remainder),
        "miscount": _clip_to_remainder(prev_reversal)
        + _clip_to_remainder(next_reversal),
        "wrong_quantity": when(has_invalid_qty_line, remainder),
        "write_off": when(
            (coalesce_zero("closing_qty") == 0)
            & (col("opening_qty") > 0)
            & (remainder < 0),
            remainder,
        ),
        "unbooked_receipt": when(
            is_opening_missing & (col("closing_qty") > 0) & (remainder > 0), remainder
        ),
        "unexplained_loss": least(remainder, lit(0)),
        "unexplained_surplus": remainder,
    }
    for cause, amount in suspected_causes.items():
        discrepancies = _allocate_to_cause(
            discrepancies, cause, _clip_to_remainder(amount)
        )
    return discrepancies


def _clip_to_remainder(amount: Column) -> Column:
    """Clip ``amount`` to the range between 0 and the unexplained remainder."""
    zero = lit(0)
    return greatest(
        least(coalesce_zero(amount), greatest("rest", zero)), least("rest", zero)
    )


def _allocate_to_cause(
    discrepancies: DataFrame, cause: str, amount: Column
) -> DataFrame:
    return discrepancies.withColumn(cause, amount).withColumn(
        "rest", col("rest") - col(cause)
    )
