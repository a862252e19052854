"""Jobs that validate and repair batch data in the line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.models.missing_batches import infer_batches
from stockflow.operators import batch_codes
from stockflow.sources.warehouse import Warehouse


def orphan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch codes that were never received, with any received code that differs by a single typo."""
    return batch_codes.find_orphan_batches(*Warehouse(spark, data_dir).line_tables())


def best_before_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches whose lines have conflicting best-before dates."""
    warehouse = Warehouse(spark, data_dir)
    return batch_codes.find_best_before_conflicts(
        warehouse.inbound_lines(), warehouse.order_lines()
    )


def infer_missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a batch, with supporting evidence, for each shipment and return recorded without one."""
    warehouse = Warehouse(spark, data_dir)
    return infer_batches(
        *warehouse.line_tables(),
        warehouse.snapshots(),
        warehouse.table("order_batches"),
        warehouse.products(),
    )
