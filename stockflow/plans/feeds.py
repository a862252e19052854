"""Jobs that process the report index and the inbound feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import feeds
from stockflow.plans import defaults
from stockflow.sinks.tables import StoredTable
from stockflow.sources.csv_reports import is_downloaded
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder


def save_first_reports(
    feed_responses: DataFrame, report_files: DataFrame, output: str
) -> DataFrame:
    """Save the first report of each poll, without duplicates, and return each poll's outcome.

    The raw file bytes are stored as table rows to avoid creating millions of small files. ``output``
    can be passed to the upsert as its reports folder. Selected reports without a file are listed in
    the ``failed`` output.
    """
    with StoredTable(report_files.sparkSession, output).replace() as load:
        selected_reports = load.write_output(
            "picks", feeds.first_reports(feed_responses)
        )
        files = feeds.get_selected_files(
            selected_reports, report_files.where(is_downloaded())
        )
        saved_files = load.write(
            files, failed=feeds.find_failed_downloads(selected_reports, report_files)
        )
    return feeds.get_download_outcomes(selected_reports, saved_files)


def save_inbounds(feed_responses: DataFrame, since_id: int, output: str) -> DataFrame:
    """Write the inbound records after the ``since_id`` cursor, and list failed polls in the ``failed`` output."""
    with StoredTable(feed_responses.sparkSession, output).replace() as load:
        records = feeds.inbound_records(feed_responses, since_id)
        return load.write(
            records, failed=feeds.find_failed_polls(feed_responses, "inbounds")
        )


def fetch_first_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the first report from each poll of the report index as input for the upsert."""
    warehouse = Warehouse(spark, data_dir)
    output = resolve_output_folder(spark, output, "picked_reports")
    return save_first_reports(
        warehouse.table("feed_responses"), warehouse.table("report_files"), output
    )


def fetch_inbounds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since_id: int = defaults.SINCE_ID,
) -> DataFrame:
    """Write the inbound feed records with an id greater than ``since_id``."""
    responses = Warehouse(spark, data_dir).table("feed_responses")
    return save_inbounds(
        responses, since_id, resolve_output_folder(spark, output, "inbound_records")
    )


def reports_created_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new reports in each poll of the report index, with their download status."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.with_download_flag(
        feeds.get_reports_after(warehouse.table("feed_responses")),
        warehouse.table("report_files"),
    )


def inbound_feed_vs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile receipts per batch between the inbound feed and the inbound export."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.reconcile_feed_with_export(
        warehouse.table("feed_responses"), warehouse.table("inbound_lines")
    )


def inbound_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous ranges read from the inbound feed, and the cursors to resume from."""
    return feeds.find_cursor_chains(Warehouse(spark, data_dir).table("feed_responses"))
