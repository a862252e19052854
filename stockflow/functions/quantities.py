"""Column expressions for parsing and aggregating quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

_INTEGER_PATTERN = r"\A(-?\d+)(\.0+)?\z"


def cell_to_qty(cell: Column) -> Column:
    """Parse a cell containing a whole number, such as ``3`` or ``-3.0``; otherwise null."""
    return regexp_extract(cell, _INTEGER_PATTERN, 1).try_cast("bigint")


def total(qty: Column | str, condition: Column | None = None) -> Column:
    """Sum ``qty`` over the rows matching ``condition``, ignoring nulls. Return 0 if there are no values."""
    qty = col(qty) if isinstance(qty, str) else qty
    return coalesce_zero(F.sum(qty if condition is None else when(condition, qty)))


def coalesce_zero(qty: Column | str) -> Column:
    return coalesce(qty, lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator)
