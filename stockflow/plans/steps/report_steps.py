"""Individual steps of the tabbed report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.functions.dates import date_in_path
from stockflow.functions.text import RESTOCK_MARKER
from stockflow.operators import cleaning, reports
from stockflow.sinks.tables import StoredTable
from stockflow.sinks.tabs import sort_by_tab, write_tabs
from stockflow.sources import workbooks
from stockflow.sources.exports import RETURN_SHEET_LAYOUT
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder


def report_date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each workbook's path without opening the file; null means the file is skipped."""
    files = Warehouse(spark, data_dir).table("workbooks")
    return files.select("file_path", date_in_path("file_path").alias("report_date"))


def scan_xlsx_report(
    spark: SparkSession, data_dir: str, kind: str = "sales"
) -> DataFrame:
    """Return the typed lines of the accepted workbooks of the given ``kind``, with their source file and row."""
    files = workbooks.read_workbook_files(
        spark, Warehouse(spark, data_dir).table("workbooks"), kind
    )
    return workbooks.parse_sheet_lines(workbooks.parse_first_sheets(files), kind)


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null descriptions and batches in the return lines with empty strings, as done for grouping."""
    return cleaning.fill_null_strings(
        _load_return_lines(Warehouse(spark, data_dir)), ["description", "batch"]
    )


def filter_sellable(
    spark: SparkSession, data_dir: str, marker: str = RESTOCK_MARKER
) -> DataFrame:
    """Filter the return lines to those that were restocked."""
    return reports.restocked(_load_return_lines(Warehouse(spark, data_dir)), marker)


def sum_sales(
    spark: SparkSession, data_dir: str, keep_null_keys: bool = False
) -> DataFrame:
    """Aggregate the order lines by SKU, description and batch."""
    return reports.aggregate_sales(
        Warehouse(spark, data_dir).table("order_lines"), keep_null_keys
    )


def sum_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the inbound lines by SKU and batch."""
    return reports.aggregate_inbound(Warehouse(spark, data_dir).table("inbound_lines"))


def sum_returns(
    spark: SparkSession, data_dir: str, keep_null_keys: bool = False
) -> DataFrame:
    """Aggregate the return lines by SKU, description, batch and disposition."""
    return reports.aggregate_returns(
        Warehouse(spark, data_dir).table("return_lines"), keep_null_keys
    )


def lookup_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the inbound totals with the catalog product name as their description."""
    warehouse = Warehouse(spark, data_dir)
    return reports.build_inbound_groups(
        warehouse.table("inbound_lines"), warehouse.products()
    )


def route_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the sales totals to their report tabs."""
    return reports.route_to_tabs(
        reports.with_report_name("sales", sum_sales(spark, data_dir)),
        Warehouse(spark, data_dir).routes(),
    )


def sort_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the routed sales totals into output order."""
    return sort_by_tab(route_products(spark, data_dir), reports.SALES_GROUP_KEY)


def sink_report_tabs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the routed sales totals as tabs and return the table of contents."""
    routes = Warehouse(spark, data_dir).routes().where(col("report") == "sales")
    with StoredTable(
        spark, resolve_output_folder(spark, output, "sales_tabs")
    ).replace() as load:
        contents = write_tabs(
            load,
            load.write(route_products(spark, data_dir)),
            routes,
            reports.SALES_GROUP_KEY,
        )
    return contents.drop("folder")


def _load_return_lines(warehouse: Warehouse) -> DataFrame:
    return warehouse.return_lines().select(*RETURN_SHEET_LAYOUT)
