"""Jobs that publish the tabbed sales, inbound and returns reports and validate their routing.

A published report contains ``rows`` (Parquet), ``tabs`` (CSV, one folder per tab), ``contents`` (the
row count of each tab) and, if it was built from workbooks, the ``rejected`` files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.functions.text import RESTOCK_MARKER
from stockflow.operators import reports
from stockflow.sinks.tables import StoredTable
from stockflow.sinks.tabs import write_tabs
from stockflow.sources.warehouse import Warehouse
from stockflow.sources.workbooks import (
    LAYOUTS,
    parse_first_sheets,
    rejected_files,
    parse_sheet_lines,
    read_workbook_files,
)
from stockflow.storage import resolve_output_folder, staged


def publish_sales_report(
    workbooks: DataFrame | str,
    routes: DataFrame,
    output: str,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Publish a report of units sold from a table or folder of sales workbooks."""

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return reports.aggregate_sales(lines, keep_null_keys)

    return _publish_report(
        "sales", workbooks, routes, output, aggregate_lines, reports.SALES_GROUP_KEY
    )


def publish_inbound_report(
    workbooks: DataFrame | str, routes: DataFrame, output: str, products: DataFrame
) -> DataFrame:
    """Publish a report of units received from a table or folder of inbound workbooks."""

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return reports.build_inbound_groups(lines, products)

    return _publish_report(
        "inbound", workbooks, routes, output, aggregate_lines, reports.INBOUND_GROUP_KEY
    )


def publish_returns_report(
    workbooks: DataFrame | str,
    routes: DataFrame,
    output: str,
    marker: str = RESTOCK_MARKER,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Publish a report of units restocked from a table or folder of returns workbooks."""

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return reports.build_returns_groups(lines, marker, keep_null_keys)

    return _publish_report(
        "returns", workbooks, routes, output, aggregate_lines, reports.RETURNS_GROUP_KEY
    )


def _publish_report(
    report_name: str,
    workbooks: DataFrame | str,
    routes: DataFrame,
    output: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    group_key: list[str],
) -> DataFrame:
    spark = routes.sparkSession
    routes = routes.where(col("report") == report_name)
    required_columns = {
        name: header
        for name, header in LAYOUTS[report_name].items()
        if name in (*group_key, "qty")
    }
    parsed_sheets = parse_first_sheets(
        read_workbook_files(spark, workbooks, report_name),
        list(required_columns.values()),
    )
    with staged(parsed_sheets) as sheets, StoredTable(spark, output).replace() as load:
        routed_df = reports.route_to_tabs(
            reports.with_report_name(
                report_name,
                aggregate_fn(
                    parse_sheet_lines(sheets, report_name).select(*required_columns)
                ),
            ),
            routes,
        )
        report_df = load.write(routed_df, rejected=rejected_files(sheets))
        write_tabs(load, report_df, routes, group_key)
    return report_df.drop("report")


def sales_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Publish units sold per SKU and batch from the sales workbooks, with one tab per product."""
    warehouse = Warehouse(spark, data_dir)
    output = resolve_output_folder(spark, output, "sales_report")
    return publish_sales_report(
        warehouse.table("workbooks"), warehouse.routes(), output, keep_null_keys
    )


def inbound_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish units received per SKU and batch from the inbound workbooks, with one tab per product."""
    warehouse = Warehouse(spark, data_dir)
    output = resolve_output_folder(spark, output, "inbound_report")
    return publish_inbound_report(
        warehouse.table("workbooks"), warehouse.routes(), output, warehouse.products()
    )


def returns_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    marker: str = RESTOCK_MARKER,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Publish units restocked per SKU and batch from the returns workbooks, with one tab per product."""
    warehouse = Warehouse(spark, data_dir)
    output = resolve_output_folder(spark, output, "returns_report")
    return publish_returns_report(
        warehouse.table("workbooks"), warehouse.routes(), output, marker, keep_null_keys
    )


def history_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all three reports from the stored line tables, with row numbers."""
    warehouse = Warehouse(spark, data_dir)
    routed_df = reports.route_to_tabs(
        reports.build_all_report_groups(*warehouse.line_tables(), warehouse.products()),
        warehouse.routes(),
    )
    with StoredTable(
        spark, resolve_output_folder(spark, output, "history_reports")
    ).replace() as load:
        report_df = load.write(
            reports.add_row_numbers(routed_df, reports.RETURNS_GROUP_KEY)
        )
        write_tabs(load, report_df, warehouse.routes(), ["row_no"])
    return report_df


def report_tab_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tab of the three reports from the stored lines, including empty tabs."""
    warehouse = Warehouse(spark, data_dir)
    return reports.build_tab_manifest(
        reports.build_all_report_groups(*warehouse.line_tables(), warehouse.products()),
        warehouse.routes(),
    )


def report_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and units that the reports drop or double-count, by reason."""
    warehouse = Warehouse(spark, data_dir)
    return reports.compute_report_leakage(
        *warehouse.line_tables(), warehouse.products(), warehouse.routes()
    )


def route_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would match a route if case and surrounding whitespace were ignored."""
    warehouse = Warehouse(spark, data_dir)
    return reports.find_route_near_misses(
        warehouse.table("order_lines"),
        warehouse.table("return_lines"),
        warehouse.routes(),
    )
