"""Individual steps for ingesting the report index and inbound feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import feeds
from stockflow.plans import defaults
from stockflow.sources import responses
from stockflow.sources.warehouse import Warehouse


def scan_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report listed in a valid index response, with its position in the list."""
    return responses.parse_report_entries(
        Warehouse(spark, data_dir).table("feed_responses")
    )


def filter_created_after(
    spark: SparkSession, data_dir: str, cursor: str = defaults.CREATED_AFTER
) -> DataFrame:
    """Return the listed reports created after the ``cursor`` timestamp."""
    return feeds.get_reports_after(
        Warehouse(spark, data_dir).table("feed_responses"), cursor
    )


def first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report in each index response, or null if there is none."""
    return feeds.first_reports(Warehouse(spark, data_dir).table("feed_responses"))


def scan_inbound_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the valid inbound responses as a JSON string, including those without an ID."""
    entries = responses.parse_inbound_entries(
        Warehouse(spark, data_dir).table("feed_responses")
    )
    return entries.select("response_id", "request_key", "pos", "record")


def filter_since_id(
    spark: SparkSession, data_dir: str, since_id: int = defaults.SINCE_ID
) -> DataFrame:
    """Return the parsed inbound records after ``since_id`` without writing them."""
    return feeds.inbound_records(
        Warehouse(spark, data_dir).table("feed_responses"), since_id
    ).drop("record")
