"""Consolidate and validate order lines, and track their history across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from stockflow.functions.quantities import total
from stockflow.functions.text import is_null_or_empty
from stockflow.operators.cleaning import all_not_null, consolidate
from stockflow.operators.ordered import OrderedGroups
from stockflow.schemas import LINE_KEY, MERGE_KEY, ORDER_LINE_COLUMNS

# Sort key that determines the order in which reports are applied.
FILE_ORDER = ["fetched_at", "report_id"]


def audit_consolidation(
    lines: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line key with its ``copies``, flagging rows that :func:`consolidate_lines` drops by default."""
    has_complete_key = all_not_null(
        [name for name in LINE_KEY if name != "best_before"]
    )
    is_dropped = (col("copies") > 1) & ~has_complete_key
    consolidated = consolidate(lines, [*group_columns, *LINE_KEY])
    return consolidated.select(
        *group_columns,
        *ORDER_LINE_COLUMNS,
        "copies",
        is_dropped.alias("lost_by_default"),
    )


def consolidate_lines(
    lines: DataFrame, group_columns: Sequence[str] = (), keep_null_keys: bool = False
) -> DataFrame:
    """Sum the picked quantities per line key and ``group_columns``.

    By default, duplicated lines are dropped if any key column other than best_before is null; a line
    that occurs once is always kept. Set ``keep_null_keys`` to preserve all quantities.
    """
    consolidated = audit_consolidation(lines, group_columns)
    retained = (
        consolidated if keep_null_keys else consolidated.where(~col("lost_by_default"))
    )
    return retained.select(*group_columns, *ORDER_LINE_COLUMNS)


def _get_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a line violates it."""
    ship_date = col("ship_date")
    return {
        "no_order_no": is_null_or_empty("order_no"),
        "no_sku": is_null_or_empty("sku"),
        "no_order_date": col("order_date").isNull(),
        "bad_qty": col("qty").isNull() | (col("qty") < 1),
        "no_batch": ship_date.isNotNull() & is_null_or_empty("batch"),
        "shipped_before_ordered": ship_date < col("order_date"),
        "shipped_expired": ship_date > col("best_before"),
    }


def validate(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and invalid DataFrames, listing each invalid line's failed rules in ``reasons``."""
    reasons = concat_ws(
        ",",
        *(
            when(is_violated, name)
            for name, is_violated in _get_validation_rules().items()
        ),
    )
    validated = lines.withColumn("reasons", reasons)
    is_valid = col("reasons") == ""
    return validated.where(is_valid).drop("reasons"), validated.where(~is_valid)


def build_line_history(report_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line's reported states, with version numbers and validity intervals."""
    states = (
        report_lines.where(col("order_no").isNotNull())
        .groupBy(*MERGE_KEY, *FILE_ORDER)
        .agg(
            F.max("ship_date").alias("ship_date"),
            F.max("status").alias("status"),
            total("qty").alias("qty"),
        )
    )
    state = struct("ship_date", "status", "qty")
    versions = (
        OrderedGroups.of(states, MERGE_KEY, FILE_ORDER)
        .last_seen("earlier_state", state, before=True)
        .where(~state.eqNullSafe(col("earlier_state")))
        .row_number("version")
        .next_value("valid_to", "fetched_at")
    )
    return versions.to_frame().select(
        *MERGE_KEY,
        col("version").cast("int"),
        "ship_date",
        "status",
        "qty",
        "report_id",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )
