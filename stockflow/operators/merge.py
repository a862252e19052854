"""Upsert order lines from reports into the target table.

A merge is first planned, which assigns each source line an ``action``, and then applied. The target
is always the streamed side of a join to one row per key: it is not shuffled when the reports are
small enough to broadcast, and its hot keys are salted otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_format,
    desc,
    explode,
    lit,
    rank,
    struct,
    when,
)

from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import hot_keys, join_on, salted_join, union_by_name
from stockflow.operators.order_lines import FILE_ORDER, consolidate_lines
from stockflow.schemas import MERGE_KEY, ORDER_LINE_COLUMNS
from stockflow.storage import MaterializeFn, stage

# Columns overwritten on update; the target's order_date and description are preserved.
UPDATE_COLUMNS = ["ship_date", "status", "qty"]


class MergeConflictError(ValueError):
    """Raised when multiple source lines match the same target row."""


def get_latest_lines(
    report_lines: DataFrame, keep_null_keys: bool = False
) -> DataFrame:
    """Return the consolidated lines from the latest file for each merge key, with their count as ``source_lines``.

    Spark also applies the rank filter before the shuffle, so for a key that appears in every file,
    each task shuffles the lines of only one file.
    """
    key_window = Window.partitionBy(*MERGE_KEY)
    recency_rank = rank().over(key_window.orderBy(*map(desc, FILE_ORDER)))
    return (
        consolidate_lines(report_lines, FILE_ORDER, keep_null_keys)
        .withColumn("recency", recency_rank)
        .where(col("recency") == 1)
        .select(
            "report_id",
            *ORDER_LINE_COLUMNS,
            count("*").over(key_window).alias("source_lines"),
        )
    )


def order_month() -> Column:
    """Return a line's partition value in the target table. A merge never changes it."""
    return coalesce(date_format("order_date", "yyyy-MM"), lit("undated"))


@dataclass(frozen=True)
class MergePlan:
    """A merge ``plan`` and the target's ``hot`` keys, cached so that they are sampled only once."""

    plan: DataFrame
    hot: Sequence[int]

    @classmethod
    def of(
        cls,
        target: DataFrame,
        source: DataFrame,
        null_safe: bool = False,
        keep: MaterializeFn = stage,
    ) -> MergePlan:
        """Assign each line from :func:`get_latest_lines` an ``action``: update, insert or conflict.

        best_before is always compared null-safely. Unless ``null_safe`` is set, a line with a null in
        any other key column never matches and is inserted again on every merge. Only the key columns
        and order_date are read from the target.
        """
        source = keep(source)
        hot = hot_keys(target, source, MERGE_KEY)
        action = (
            when(col("target_rows").isNull(), "insert")
            .when(col("source_lines") == 1, "update")
            .otherwise("conflict")
        )
        joined = join_on(
            source,
            _count_target_matches(target, source, null_safe, hot),
            MERGE_KEY,
            "left",
        )
        months = coalesce("months", array(order_month()))
        return cls(
            keep(
                joined.select(
                    "report_id",
                    *ORDER_LINE_COLUMNS,
                    action.alias("action"),
                    months.alias("months"),
                )
            ),
            hot,
        )

    def conflicts(self) -> DataFrame:
        return self._with_action("conflict")

    def touched_months(self) -> list[str]:
        """Return the :func:`order_month` partitions affected by updates or inserts."""
        upserts = self.plan.where(col("action") != "conflict")
        return [
            month for (month,) in upserts.select(explode("months")).distinct().collect()
        ]

    def applied_to(self, target: DataFrame) -> DataFrame:
        """Apply the plan to the target or its affected partitions. Nulls overwrite values; no rows are deleted."""
        is_matched = col("action").isNotNull()
        updated = self._beside_updates(target, "left").withColumns(
            {
                name: when(is_matched, col(f"new_{name}")).otherwise(col(name))
                for name in UPDATE_COLUMNS
            }
        )
        return union_by_name(
            updated.select(ORDER_LINE_COLUMNS),
            self._with_action("insert").select(ORDER_LINE_COLUMNS),
        )

    def change_log(self, target: DataFrame) -> DataFrame:
        """Return the rows that :meth:`applied_to` would change, insert or reject, with old and new values."""
        old_columns, new_columns = (
            [f"{prefix}_{name}" for name in UPDATE_COLUMNS] for prefix in ("old", "new")
        )
        updates = (
            self._beside_updates(target, "inner")
            .withColumnsRenamed(dict(zip(UPDATE_COLUMNS, old_columns)))
            .where(struct(*old_columns) != struct(*new_columns))
        )
        non_updates = self._new_values().where(col("action") != "update")
        return union_by_name(updates, non_updates).select(
            "action",
            *MERGE_KEY,
            *(name for pair in zip(old_columns, new_columns) for name in pair),
        )

    def _with_action(self, action: str) -> DataFrame:
        return self.plan.where(col("action") == action).drop("action", "months")

    def _new_values(self) -> DataFrame:
        return self.plan.select(
            "action",
            *MERGE_KEY,
            *(col(name).alias(f"new_{name}") for name in UPDATE_COLUMNS),
        )

    def _beside_updates(self, target: DataFrame, how: str) -> DataFrame:
        updates = self._new_values().where(col("action") == "update")
        return salted_join(
            target.select(ORDER_LINE_COLUMNS), updates, MERGE_KEY, how, hot=self.hot
        )


def find_file_conflicts(report_lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return, per report, the target's merge keys that match multiple source lines, such as split shipments."""
    duplicate_keys = (
        consolidate_lines(report_lines, ["report_id"])
        .groupBy("report_id", *MERGE_KEY)
        .agg(count("*").alias("source_lines"))
        .where(col("source_lines") > 1)
    )
    joined = join_on(
        duplicate_keys,
        _count_target_matches(target, duplicate_keys, null_safe=False),
        MERGE_KEY,
        "left",
    )
    return joined.dropna(subset=["target_rows"]).drop("months")


def _count_target_matches(
    target: DataFrame,
    source: DataFrame,
    null_safe: bool,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Count the target rows that match each source key and collect their partitions as ``months``."""
    target_keys = target.select(*MERGE_KEY, "order_date")
    if not null_safe:
        target_keys = target_keys.where(all_not_null(["order_no", "sku", "batch"]))
    matched = salted_join(
        target_keys, source.select(MERGE_KEY), MERGE_KEY, "left_semi", hot=hot
    )
    return matched.groupBy(*MERGE_KEY).agg(
        count("*").alias("target_rows"), collect_set(order_month()).alias("months")
    )
