"""Individual steps of the batch trace job, from order listing pages to batch lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from stockflow.functions.dates import DateLike
from stockflow.operators import listing, trace
from stockflow.operators.catalog import filter_listed_skus
from stockflow.plans import defaults
from stockflow.sinks.tables import StoredTable
from stockflow.sources import responses
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import resolve_output_folder


def scan_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page with its order count, which is null if the page has no order array."""
    return _count_orders_per_page(
        responses.parse_order_pages(Warehouse(spark, data_dir).table("order_pages"))
    )


def truncate_pages(
    spark: SparkSession, data_dir: str, page_size: int = listing.PAGE_SIZE
) -> DataFrame:
    """Return each run's pages up to the point where pagination completed or was interrupted."""
    return _count_orders_per_page(
        listing.get_accepted_pages(
            Warehouse(spark, data_dir).listing_pages(), page_size
        )
    )


def extract_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order IDs from all valid pages, including pages after a pagination interruption."""
    return responses.explode_page_entries(
        responses.parse_order_pages(Warehouse(spark, data_dir).table("order_pages"))
    )


def count_order_ids(
    spark: SparkSession, data_dir: str, max_orders: int | None = None
) -> DataFrame:
    """Count the order IDs per listing run."""
    pages = Warehouse(spark, data_dir).listing_pages()
    return listing.count_ids_per_run(
        pages, listing.order_ids(pages, max_orders=max_orders)
    )


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order responses, including superseded versions."""
    return (
        Warehouse(spark, data_dir)
        .table("order_docs")
        .where(responses.is_valid_object())
        .drop("status", "body")
    )


def scan_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every order response; payload fields are null for invalid responses."""
    parsed_df = responses.decoded(
        Warehouse(spark, data_dir).table("order_docs"), responses.order_payload()
    )
    return parsed_df.select("response_id", "request_key", "status", "payload.*")


def flatten_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each order's current document into a single row."""
    return responses.current_orders(Warehouse(spark, data_dir).table("order_docs"))


def filter_created_range(
    spark: SparkSession,
    data_dir: str,
    since: DateLike = defaults.AUDIT_SINCE,
    until: DateLike = defaults.AUDIT_UNTIL,
) -> DataFrame:
    """Return the traceable orders received from ``since`` up to ``until``."""
    traceable_orders = _load_traceable_orders(
        Warehouse(spark, data_dir),
        trace.is_received_within(col("order.ordered"), since, until),
    )
    return traceable_orders.select("request_key", "order.order_id", "order.ordered")


def scan_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every batch response and return its line count, which is null if it has no line array."""
    parsed_df = responses.decoded(
        Warehouse(spark, data_dir).table("order_batches"),
        responses.batches_payload(["sku"]),
    )
    return parsed_df.select(
        "response_id",
        "request_key",
        "status",
        array_size("payload.lines").alias("line_count"),
    )


def explode_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the current batch documents into one row per line."""
    return _load_batch_lines(Warehouse(spark, data_dir), responses.BATCH_LINE_COLUMNS)


def absolute_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch line's signed source quantity and the absolute quantity used in the trace."""
    return _load_batch_lines(
        Warehouse(spark, data_dir), ["sku", "signed_quantity", "quantity"]
    )


def optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three optional document fields for each batch line: batch, best-before date and ship time."""
    warehouse = Warehouse(spark, data_dir)
    lines = _load_batch_lines(warehouse, ["batch_title", "batch_bestbeforedate"])
    return lines.join(
        responses.current_orders(warehouse.table("order_docs"), ["shipped"]),
        "request_key",
        "left",
    )


def keep_known_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the batch lines to SKUs in the catalog and add the product name."""
    return filter_listed_skus(
        explode_batch_lines(spark, data_dir), Warehouse(spark, data_dir).products()
    )


def join_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed orders that have both an order and a batch document, with listing and line counts."""
    return _load_traceable_orders(Warehouse(spark, data_dir)).select(
        "request_key",
        "times_listed",
        "order.order_id",
        array_size("batches.lines").alias("line_count"),
    )


def sink_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the batch lines for catalog SKUs to a table without deduplicating, and return the full table."""
    table = StoredTable(spark, resolve_output_folder(spark, output, "batch_lines"))
    with table.append() as load:
        load.write(keep_known_products(spark, data_dir))
    return table.read()


def _load_traceable_orders(
    warehouse: Warehouse, condition: Column | None = None
) -> DataFrame:
    order_ids = listing.order_ids(warehouse.listing_pages())
    joined_df = trace.join_current_documents(
        order_ids,
        warehouse.table("order_docs"),
        warehouse.table("order_batches"),
        only=condition,
    )
    return joined_df.where(trace.has_both_documents())


def _count_orders_per_page(pages: DataFrame) -> DataFrame:
    return pages.select(
        "run_id", "page", "status", array_size("order_ids").alias("order_count")
    )


def _load_batch_lines(warehouse: Warehouse, columns: list[str]) -> DataFrame:
    return responses.explode_lines(
        responses.get_current_batches(warehouse.table("order_batches"), columns)
    )
