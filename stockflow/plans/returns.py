"""Jobs that analyze product returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.dates import DateLike
from stockflow.models.restock import predict_restocking
from stockflow.operators import returns
from stockflow.plans import defaults
from stockflow.sources.warehouse import Warehouse


def returns_matched_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each return against the shipped lines of its order."""
    warehouse = Warehouse(spark, data_dir)
    return returns.match_to_shipments(warehouse.return_lines(), warehouse.order_lines())


def batch_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's return rate with the other batches of the same SKU."""
    warehouse = Warehouse(spark, data_dir)
    return returns.compute_batch_return_rates(
        warehouse.order_lines(), warehouse.table("return_lines")
    )


def top_return_causes(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Rank the top return causes for each SKU."""
    return returns.get_top_return_causes(
        Warehouse(spark, data_dir).table("return_lines"), top_n
    )


def restock_prediction(
    spark: SparkSession, data_dir: str, split_date: DateLike = defaults.PREDICT_FROM
) -> DataFrame:
    """Predict the probability that each return on or after ``split_date`` can be restocked."""
    return predict_restocking(Warehouse(spark, data_dir).return_lines(), split_date)
