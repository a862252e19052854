"""Individual steps of the order line full reload and upsert jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from stockflow.functions.dates import iso_date_text
from stockflow.operators import cleaning, feeds, merge, order_lines
from stockflow.operators.joins import union_by_name
from stockflow.plans.order_lines import with_month_partition, merge_reports
from stockflow.schemas import ORDER_LINE_COLUMNS, ORDER_SERIAL_COLUMNS
from stockflow.sinks.named import open_table
from stockflow.sources import csv_reports, workbooks
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder


def scan_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the readable CSV reports as strings, before dates and quantities are parsed."""
    return csv_reports.parse_raw_rows(
        Warehouse(spark, data_dir).table("report_files")
    ).drop("fetched_at")


def scan_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines of the reports listed first in an index response."""
    return csv_reports.report_lines(
        _load_selected_files(Warehouse(spark, data_dir))
    ).drop("fetched_at")


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the order workbook and CSV report lines, mapping their different headers to a common schema."""
    warehouse = Warehouse(spark, data_dir)
    sheets = workbooks.parse_first_sheets(
        workbooks.read_workbook_files(spark, warehouse.table("workbooks"), "orders")
    )
    return union_by_name(
        workbooks.parse_sheet_lines(sheets, "orders").select(
            col("file_path").alias("source"), *ORDER_LINE_COLUMNS
        ),
        csv_reports.report_lines(warehouse.table("report_files")).select(
            col("report_id").alias("source"), *ORDER_LINE_COLUMNS
        ),
    )


def serial_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates converted from each order line's Excel serials, with a count of failed conversions."""
    invalid_serial_count = sum(
        (isnotnull(serial_col) & isnull(date_col)).cast("int")
        for date_col, serial_col in ORDER_SERIAL_COLUMNS.items()
    )
    return (
        Warehouse(spark, data_dir)
        .order_lines()
        .select(
            "order_no", *ORDER_SERIAL_COLUMNS, invalid_serial_count.alias("bad_serials")
        )
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine target table columns from the landed order lines."""
    return Warehouse(spark, data_dir).order_lines().select(ORDER_LINE_COLUMNS)


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format order line dates as ISO strings and null best-before dates as empty, for tools that require it."""
    lines = select_columns(spark, data_dir).withColumns(
        {name: iso_date_text(name) for name in ORDER_SERIAL_COLUMNS}
    )
    return cleaning.fill_null_strings(lines, ["best_before"])


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed order lines with the CSV report lines, which retain their report ID."""
    report_lines = csv_reports.report_lines(
        Warehouse(spark, data_dir).table("report_files")
    )
    return union_by_name(
        select_columns(spark, data_dir),
        report_lines.select("report_id", *ORDER_LINE_COLUMNS),
    )


def consolidate_duplicates(
    spark: SparkSession, data_dir: str, keep_null_keys: bool = False
) -> DataFrame:
    """Consolidate the landed order lines using the same logic as the full reload."""
    return order_lines.consolidate_lines(
        Warehouse(spark, data_dir).order_lines(), keep_null_keys=keep_null_keys
    )


def merge_order_lines(
    spark: SparkSession, data_dir: str, null_safe: bool = False
) -> DataFrame:
    """Merge all reports into the landed order lines and return the result without writing it."""
    warehouse = Warehouse(spark, data_dir)
    target_df = warehouse.order_lines()
    source_df = merge.get_latest_lines(
        csv_reports.report_lines(warehouse.table("report_files"))
    )
    return merge.MergePlan.of(target_df, source_df, null_safe).applied_to(target_df)


def sink_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the target table with the consolidated landed order lines."""
    with open_table(
        spark, resolve_output_folder(spark, output, "order_lines")
    ).replace() as load:
        return load.write(with_month_partition(consolidate_duplicates(spark, data_dir)))


def sink_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the selected reports into the target table, initializing it from the consolidated lines if missing."""
    target = resolve_output_folder(spark, output, "order_lines")
    if not open_table(spark, target).exists():
        sink_replace(spark, data_dir, target)
    return merge_reports(
        spark, _load_selected_files(Warehouse(spark, data_dir)), target
    )


def _load_selected_files(warehouse: Warehouse) -> DataFrame:
    return feeds.get_selected_files(
        feeds.first_reports(warehouse.table("feed_responses")),
        warehouse.table("report_files"),
    )
