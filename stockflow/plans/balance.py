"""Jobs that compute book stock and reconcile it with counted stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.dates import DateLike, Period, reporting_period
from stockflow.models.stock_differences import explain_differences
from stockflow.operators import batch_codes, movements, reconciliation
from stockflow.operators.catalog import with_product
from stockflow.plans import defaults
from stockflow.sinks.tables import StoredTable
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder


def movement_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ledger with a signed entry for every receipt, shipment and restocked return."""
    entries = _load_product_ledger(Warehouse(spark, data_dir)).select(
        "movement", "move_date", "order_no", "sku", "product", "batch", "signed_qty"
    )
    with StoredTable(
        spark, resolve_output_folder(spark, output, "movement_ledger")
    ).replace() as load:
        return load.write(entries)


def movement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock movements by SKU and month, by SKU, and overall."""
    return movements.monthly_rollup(_load_ledger(Warehouse(spark, data_dir)))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekly figures that changed after they were reported."""
    return movements.find_late_postings(_load_ledger(Warehouse(spark, data_dir)))


def batch_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running book balance of each batch."""
    return movements.running_balance(_load_ledger(Warehouse(spark, data_dir)))


def batch_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the received, shipped, returned and remaining quantities of each batch."""
    return movements.batch_lifecycle(*Warehouse(spark, data_dir).line_tables())


def batch_reconciliation(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = defaults.OPENING_DAY,
    end: DateLike = defaults.CLOSING_DAY,
) -> DataFrame:
    """Compute the mass balance of every batch between two snapshots."""
    warehouse = Warehouse(spark, data_dir)
    period = reporting_period(start=start, end=end)
    ledger = _load_product_ledger(warehouse, reconciliation.get_movement_period(period))
    return reconciliation.reconcile(warehouse.snapshots(), ledger, period)


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mass balance discrepancies by day and product."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.compute_product_discrepancies(
        warehouse.snapshots(), _load_product_ledger(warehouse)
    )


def fill_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute stock levels for days without a snapshot, which would otherwise appear as zero stock."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.impute_missing_stock_levels(
        warehouse.snapshots(), _load_product_ledger(warehouse)
    )


def explain_stock_differences(
    spark: SparkSession, data_dir: str, misdating_days: int = 14
) -> DataFrame:
    """Attribute each daily mass balance discrepancy to its likely causes."""
    warehouse = Warehouse(spark, data_dir)
    orphan_batches = batch_codes.find_orphan_batches(*warehouse.line_tables())
    return explain_differences(
        warehouse.snapshots(),
        _load_product_ledger(warehouse),
        orphan_batches,
        misdating_days,
    )


def _load_ledger(
    warehouse: Warehouse, movement_period: Period | None = None
) -> DataFrame:
    return movements.movements(*warehouse.line_tables(movement_period))


def _load_product_ledger(
    warehouse: Warehouse, movement_period: Period | None = None
) -> DataFrame:
    return with_product(_load_ledger(warehouse, movement_period), warehouse.products())
