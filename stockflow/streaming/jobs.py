"""Jobs that incrementally update a live table from the files in ``data_dir`` and return it.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators.feeds import inbound_records
from stockflow.operators.movements import movements
from stockflow.plans import defaults
from stockflow.sources.warehouse import Warehouse, WarehouseStreams
from stockflow.storage import resolve_output_folder
from stockflow.streaming import tables


def stream_upsert_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new CSV reports into a table with one order line per merge key."""
    table = tables.OrderLines(
        spark, resolve_output_folder(spark, output, "live_order_lines")
    )
    return table.catch_up(WarehouseStreams(spark, data_dir).table("report_files"))


def stream_sales_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate new sales workbooks into the stored sales report."""
    table = tables.SalesReport(
        resolve_output_folder(spark, output, "live_sales_report"),
        Warehouse(spark, data_dir).routes(),
    )
    return table.catch_up(WarehouseStreams(spark, data_dir).table("workbooks"))


def stream_order_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new order and batch responses into the stored order trace."""
    streams = WarehouseStreams(spark, data_dir)
    table = tables.OrderTrace(
        resolve_output_folder(spark, output, "live_order_trace"),
        Warehouse(spark, data_dir).products(),
    )
    return table.catch_up(
        tables.union_document_responses(
            streams.table("order_docs"), streams.table("order_batches")
        )
    )


def stream_inbound_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since_id: int = defaults.SINCE_ID,
) -> DataFrame:
    """Upsert new inbound feed responses into the stored records and advance the cursor."""
    table = tables.InboundRecords(
        spark, resolve_output_folder(spark, output, "live_inbound_records")
    )
    return table.catch_up(
        inbound_records(
            WarehouseStreams(spark, data_dir).table("feed_responses"), since_id
        )
    )


def stream_latest_stock(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each batch's latest stock level and quantity change from new snapshot rows."""
    table = tables.LatestStock(
        spark, resolve_output_folder(spark, output, "live_stock")
    )
    return table.catch_up(WarehouseStreams(spark, data_dir).snapshots())


def stream_batch_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply new receipts, shipments and restocked returns to the stored batch balances."""
    table = tables.BatchBalances(
        spark, resolve_output_folder(spark, output, "live_batch_balances")
    )
    return table.catch_up(movements(*WarehouseStreams(spark, data_dir).line_tables()))


def stream_return_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_days: int = 7,
    threshold: int = 3,
) -> DataFrame:
    """Store an alert for each batch and sliding window with at least ``threshold`` unsellable returns."""
    table = tables.ReturnAlerts(
        spark,
        resolve_output_folder(spark, output, "live_return_alerts"),
        window_days,
        threshold,
    )
    return table.catch_up(WarehouseStreams(spark, data_dir).return_lines())
