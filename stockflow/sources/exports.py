"""Column layouts of the export files, and helpers that convert raw cells to named, typed columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, expr, format_string, raise_error, when

from stockflow.functions.dates import cell_to_date
from stockflow.functions.quantities import cell_to_qty

Layout = Mapping[str, str]

# Canonical column name -> header in the warehouse export.
ORDER_SHEET_LAYOUT: Layout = {
    "order_no": "OrderNummer",
    "order_date": "Besteldatum",
    "ship_date": "Verzenddatum",
    "sku": "SKU",
    "description": "Omschrijving",
    "qty": "Aantal",
    "batch": "Batch",
    "best_before": "THT Datum",
    "status": "Orderstatus",
}
ORDER_CSV_LAYOUT: Layout = {
    "order_no": "OrderNummer",
    "order_date": "BestelDatum",
    "ship_date": "Verzenddatum",
    "sku": "Sku",
    "description": "Omschrijving",
    "qty": "Aantal",
    "batch": "Batch",
    "best_before": "ThtDatum",
    "status": "OrderStatus",
}
INBOUND_SHEET_LAYOUT: Layout = {
    "sku": "SKU",
    "qty": "Qty",
    "inbound_date": "Inbound date",
    "batch": "Batch",
    "best_before": "BatchBestBeforeDate",
}
RETURN_SHEET_LAYOUT: Layout = {
    "order_id": "WebshopOrderID",
    "return_date": "ReturnDate",
    "sku": "SKU",
    "description": "Description",
    "qty": "Qty",
    "batch": "LOT nr",
    "sellable": "Sellable",
    "return_cause": "Return cause",
}

# All other columns remain strings, to preserve identifiers such as "007" or "NA".
_COLUMN_PARSERS = {
    "order_date": cell_to_date,
    "ship_date": cell_to_date,
    "inbound_date": cell_to_date,
    "return_date": cell_to_date,
    "best_before": cell_to_date,
    "qty": cell_to_qty,
}


def get_header_positions(layout: Layout) -> Column:
    """Return the 1-based index of each layout header's first occurrence in ``header``, or 0 if it is missing."""
    positions = ", ".join(
        f"int(array_position(header, {header_name!r}))"
        for header_name in layout.values()
    )
    return expr(f"array({positions})")


def has_headers(layout: Layout) -> Column:
    return array_min(get_header_positions(layout)) > 0


def map_cells_to_columns(
    df: DataFrame, layout: Layout, keep: Sequence[str]
) -> DataFrame:
    """Select the layout's columns from ``cells`` using the header ``positions``. Empty strings become null."""
    column_exprs = (
        f"nullif(get(cells, positions[{index}] - 1), '') AS {name}"
        for index, name in enumerate(layout)
    )
    return df.selectExpr(*keep, *column_exprs)


def parse_typed_columns(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the date and quantity columns from strings.

    Invalid values become null or, with ``strict``, fail the job.
    """
    parsed_columns = {
        name: _COLUMN_PARSERS[name](col(name))
        for name in df.columns
        if name in _COLUMN_PARSERS
    }
    if strict:
        parsed_columns = {
            name: when(_is_invalid_cell(name), _raise_parse_error(name)).otherwise(
                value
            )
            for name, value in parsed_columns.items()
        }
    return df.withColumns(parsed_columns)


def count_invalid_cells(layout: Layout) -> Column:
    """Count the non-null date and quantity cells in a raw row that cannot be parsed."""
    return sum(
        _is_invalid_cell(name).cast("int") for name in layout if name in _COLUMN_PARSERS
    )


def _is_invalid_cell(column_name: str) -> Column:
    return (
        col(column_name).isNotNull()
        & _COLUMN_PARSERS[column_name](col(column_name)).isNull()
    )


def _raise_parse_error(column_name: str) -> Column:
    return raise_error(
        format_string(f"Cannot read '%s' as {column_name}.", column_name)
    )
