"""Jobs that prepare a product recall and estimate its scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import recall
from stockflow.sources.warehouse import Warehouse


def batch_recall_list(
    spark: SparkSession,
    data_dir: str,
    causes: Sequence[str] = recall.QUALITY_CAUSES,
    threshold: int = 3,
) -> DataFrame:
    """List the recipients of batches whose returns for the given ``causes`` reach the ``threshold``."""
    warehouse = Warehouse(spark, data_dir)
    recalled_batches = recall.find_batches_with_complaints(
        warehouse.table("return_lines"), causes, threshold
    )
    return recall.build_recall_list(
        recalled_batches,
        warehouse.table("order_batches"),
        warehouse.table("order_docs"),
    )


def batch_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's recall exposure, i.e. how widely it was distributed."""
    warehouse = Warehouse(spark, data_dir)
    return recall.compute_batch_exposure(
        warehouse.table("order_batches"), warehouse.table("order_docs")
    )


def recipient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that share an email or an address, so that each household is notified only once."""
    return recall.recipient_groups(Warehouse(spark, data_dir).table("order_docs"))


def approx_recipient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recipients per SKU, by month and overall."""
    warehouse = Warehouse(spark, data_dir)
    return recall.estimate_recipient_reach(
        warehouse.order_lines(), warehouse.table("order_docs")
    )
