"""Jobs that ingest source files and responses and report on their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.operators import intake
from stockflow.sinks.tables import StoredTable
from stockflow.sources import csv_reports, workbooks
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder, scratch, stage, staged


def read_cells(
    spark: SparkSession, source: DataFrame | str, kind: str | None = None
) -> DataFrame:
    """Read the non-empty cells of the accepted workbooks in a table or folder."""
    return workbooks.explode_sheet_cells(
        workbooks.parse_first_sheets(workbooks.read_workbook_files(spark, source, kind))
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and position of every non-empty cell in the accepted workbooks."""
    return read_cells(spark, Warehouse(spark, data_dir).table("workbooks"))


def workbook_intake_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every workbook, and list the invalid ones in the ``rejected`` output."""
    with staged(
        workbooks.parse_first_sheets(Warehouse(spark, data_dir).table("workbooks"))
    ) as sheets:
        audit = intake.workbook_audit(sheets)
        return _write_audit(
            audit,
            workbooks.ACCEPTED,
            resolve_output_folder(spark, output, "workbook_audit"),
        )


def overlapping_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and units in each workbook that duplicate an earlier workbook of the same kind."""
    files = (
        Warehouse(spark, data_dir)
        .table("workbooks")
        .where(col("kind").isin(*workbooks.LAYOUTS))
    )
    with scratch() as materialize:
        return stage(
            intake.find_workbook_overlaps(
                materialize(workbooks.parse_first_sheets(files)), files, materialize
            )
        )


def source_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, suspect and distinct values in every column of the line and snapshot tables."""
    warehouse = Warehouse(spark, data_dir)
    table_names = ("order_lines", "inbound_lines", "return_lines", "stock_snapshots")
    return intake.profile_columns({name: warehouse.table(name) for name in table_names})


def scan_report_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed lines of the CSV reports, and list unreadable files in the ``rejected`` output."""
    files = Warehouse(spark, data_dir).table("report_files")
    with StoredTable(
        spark, resolve_output_folder(spark, output, "report_lines")
    ).replace() as load:
        return load.write(
            csv_reports.report_lines(files).drop("fetched_at"),
            rejected=csv_reports.get_rejected_files(files),
        )


def report_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every CSV report, and list the unreadable ones in the ``rejected`` output."""
    audit = intake.report_audit(Warehouse(spark, data_dir).table("report_files"))
    return _write_audit(
        audit,
        csv_reports.READABLE,
        resolve_output_folder(spark, output, "report_audit"),
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid JSON responses, including their bodies, and return a list of them."""
    tables = map(
        Warehouse(spark, data_dir).table,
        ("order_pages", "order_docs", "order_batches", "feed_responses"),
    )
    with StoredTable(
        spark, resolve_output_folder(spark, output, "rejected_responses")
    ).replace() as load:
        return load.write(intake.find_invalid_responses(*tables)).drop(
            "fetched_at", "body"
        )


def _write_audit(audit: DataFrame, valid_outcome: str, output: str) -> DataFrame:
    with StoredTable(audit.sparkSession, output).replace() as load:
        stored_audit = load.write(audit)
        load.write_output(
            "rejected", stored_audit.where(col("outcome") != valid_outcome)
        )
    return stored_audit
