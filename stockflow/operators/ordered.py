"""Window functions (running sum, forward fill, lead) for groups that may be too large for one task.

A standard window sorts each group in a single task. That works for a group with one row per calendar
day, but not for groups that grow with the data, such as a product's orders or a report tab's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stockflow.functions.quantities import coalesce_zero
from stockflow.operators.joins import join_on
from stockflow.sizes import max_group_rows
from stockflow.storage import stage

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered ascending by columns that are unique within each group.

    If any group is too large, the rows are range-partitioned into consecutive slices. Windows then
    run per slice, and one aggregate per slice carries the result across slice boundaries.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_columns: Sequence[str], order_columns: Sequence[str]
    ) -> OrderedGroups:
        max_rows = max_group_rows(df.sparkSession)
        df = stage(df)
        # Group by hash to keep the shuffle small; a collision can only overestimate a group's size.
        if (
            df.groupBy(xxhash64(*group_columns))
            .count()
            .where(col("count") > max_rows)
            .isEmpty()
        ):
            return cls(df, group_columns, order_columns, sliced=False)
        # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
        sliced_df = df.repartitionByRange(*group_columns, *order_columns).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return cls(stage(sliced_df), group_columns, order_columns, sliced=True)

    def running_sum(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the cumulative sum of ``value``, including the current row."""
        return self._add(
            name,
            within=F.sum(value).over(
                _cumulative_window(self._within_slice(), Window.currentRow)
            ),
            summary=F.sum(value),
            carry=F.sum(_CARRY_COLUMN).over(
                _cumulative_window(self._across_slices(), -1)
            ),
            combine=lambda within, carry: coalesce_zero(within) + coalesce_zero(carry),
        )

    def row_number(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.running_sum(name, lit(1))

    def last_seen(
        self, name: str, value: Column | str, before: bool = False
    ) -> OrderedGroups:
        """Add the last non-null ``value`` up to each row (forward fill); ``before`` excludes the current row."""
        frame_end = -1 if before else Window.currentRow
        return self._add(
            name,
            within=last(value, ignorenulls=True).over(
                _cumulative_window(self._within_slice(), frame_end)
            ),
            summary=max_by(value, when(isnotnull(value), struct(*self.order))),
            carry=last(_CARRY_COLUMN, ignorenulls=True).over(
                _cumulative_window(self._across_slices(), -1)
            ),
            combine=coalesce,
        )

    def next_value(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the next row's ``value`` (lead), or null for a group's last row. ``value`` must never be null."""
        return self._add(
            name,
            within=lead(value).over(self._within_slice()),
            summary=min_by(value, struct(*self.order)),
            carry=lead(_CARRY_COLUMN).over(self._across_slices()),
            combine=coalesce,
        )

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE_COLUMN)

    def _add(
        self,
        name: str,
        within: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        if not self.sliced:
            return replace(
                self, rows=self.rows.withColumn(name, combine(within, lit(None)))
            )
        carry_df = (
            self.rows.groupBy(*self.group, _SLICE_COLUMN)
            .agg(summary.alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, carry)
            .where(col(_CARRY_COLUMN).isNotNull())
        )
        # Safe to broadcast: only a group that crosses a slice boundary has a carry, so at most one row per slice.
        joined = join_on(
            self.rows, broadcast(carry_df), [*self.group, _SLICE_COLUMN], "left"
        )
        return replace(
            self,
            rows=joined.withColumn(name, combine(within, col(_CARRY_COLUMN))).drop(
                _CARRY_COLUMN
            ),
        )

    def _within_slice(self) -> WindowSpec:
        partition_columns = [*self.group, _SLICE_COLUMN] if self.sliced else self.group
        return Window.partitionBy(*partition_columns).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
