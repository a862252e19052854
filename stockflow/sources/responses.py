"""Parsers for stored warehouse API responses: listing pages, order documents and cursor feeds.

A response is valid if its status is 200 and its body is a well-formed, non-empty JSON object or
array, depending on the endpoint.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    get,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    transform,
    when,
)

from stockflow.functions import json

# Column name -> API field name in a delivery address.
ADDRESS_FIELDS = {
    "first_name": "FirstName",
    "last_name": "LastName",
    "email": "EmailAddress",
    "street": "Street",
    "house_number": "HouseNumber",
    "house_number_addition": "HouseNumberAddition",
    "postal_code": "PostalCode",
    "city": "City",
    "country": "CountryCode",
}
ADDRESS_COLUMNS = list(ADDRESS_FIELDS)

# Column name -> JSON path in an order document.
_ORDER_PATHS = {
    "order_id": "WebshopOrderId",
    **{
        name: f"ConsumerDetails.DeliveryAddress.{field}"
        for name, field in ADDRESS_FIELDS.items()
    },
    "ordered": "Received",
    "shipped": "Shipped",
}
ORDER = list(_ORDER_PATHS)

# Column name -> JSON path in a batch line.
_LINE_PATHS = {
    "sku": "Sku",
    "quantity": "Quantity",
    "signed_quantity": "Quantity",
    "batch_title": "BatchContent.Title",
    "batch_bestbeforedate": "BatchContent.BestBefore",
}
BATCH_LINE_COLUMNS = ["sku", "quantity", "batch_title", "batch_bestbeforedate"]

# All other fields in order and batch documents are strings.
_FIELD_TYPES = {"Quantity": "bigint"}

_LISTED_REPORT_SCHEMA = "Id string, Created string"
_INBOUND_SCHEMA = "Id bigint, Sku string, Quantity bigint, Batch string, Created string"


def parse_array_elements() -> Column:
    """Return the elements of a successful array response as JSON strings, or null for any other response."""
    return when(col("status") == 200, json.array_elements(col("body")))


def is_valid_array() -> Column:
    return coalesce(array_size(parse_array_elements()) > 0, lit(False))


def is_valid_object() -> Column:
    return col("status").eqNullSafe(200) & json.is_non_empty_object(col("body"))


def rejected(responses: DataFrame, is_valid: Column) -> DataFrame:
    """Return the invalid responses with a ``reason`` of failed, empty or malformed."""
    return responses.where(~is_valid).withColumn("reason", _get_failure_reason())


def _get_failure_reason() -> Column:
    return (
        when(~col("status").eqNullSafe(200), "failed")
        .when(json.is_empty_json(col("body")), "empty")
        .otherwise("malformed")
    )


def _build_pruned_schema(paths: Iterable[str]) -> str:
    """Build a DDL schema containing only the given dotted paths, so that the parser skips all other fields."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        field, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(field, []).append(subpath)
    return ", ".join(
        (
            f"{field}: struct<{_build_pruned_schema(subpaths)}>"
            if all(subpaths)
            else f"{field}: {_FIELD_TYPES.get(field, 'string')}"
        )
        for field, subpaths in subpaths_by_field.items()
    )


def _parse_payload(schema: str, shape: Callable[[Column], Column]) -> Column:
    return when(
        col("status") == 200, json.parse_non_empty_object(col("body"), schema, shape)
    )


def _get_nested_field(struct: Column, path: str) -> Column:
    return reduce(operator.getitem, path.split("."), struct)


def order_payload(columns: Sequence[str] = ORDER) -> Column:
    """Parse an order response into a flat struct of ``columns``, or null if the response is invalid."""
    return _parse_payload(
        _build_pruned_schema(map(_ORDER_PATHS.get, columns)),
        lambda order: F.struct(
            *(
                _get_nested_field(order, _ORDER_PATHS[name]).alias(name)
                for name in columns
            )
        ),
    )


def batches_payload(columns: Sequence[str] = BATCH_LINE_COLUMNS) -> Column:
    """Parse a batch response into a struct whose ``lines`` have ``columns``, or null if the response is invalid."""

    def flatten_line(line: Column) -> Column:
        values = {name: _get_nested_field(line, _LINE_PATHS[name]) for name in columns}
        if "quantity" in values:
            # The API reports outbound quantities as negative.
            values["quantity"] = F.abs(values["quantity"])
        return F.struct(*(value.alias(name) for name, value in values.items()))

    return _parse_payload(
        f"BatchLines: array<struct<{_build_pruned_schema(map(_LINE_PATHS.get, columns))}>>",
        lambda document: F.struct(
            transform(document["BatchLines"], flatten_line).alias("lines")
        ),
    )


def decoded(responses: DataFrame, payload: Column) -> DataFrame:
    """Replace each response body with its parsed ``payload``, dropping responses with a null request_key."""
    keyed_df = responses.where(col("request_key").isNotNull())
    return keyed_df.select(
        "response_id", "request_key", "status", payload.alias("payload")
    )


def get_latest_per_request(responses: DataFrame) -> DataFrame:
    """Return one row per request_key with its latest valid ``payload``, if any, and its last attempt's status.

    Responses are ordered by response_id. Partial aggregation deduplicates retries before the
    shuffle, and only parsed fields are shuffled.
    """
    valid_response_id = when(col("payload").isNotNull(), col("response_id"))
    return responses.groupBy("request_key").agg(
        max_by("payload", valid_response_id).alias("payload"),
        max_by("status", "response_id").alias("last_status"),
    )


def _current(responses: DataFrame) -> DataFrame:
    return (
        get_latest_per_request(responses)
        .where(col("payload").isNotNull())
        .select("request_key", "payload.*")
    )


def current_orders(order_docs: DataFrame, columns: Sequence[str] = ORDER) -> DataFrame:
    """Return request_key and the selected ``columns`` from each order's latest valid document."""
    return _current(decoded(order_docs, order_payload(columns)))


def get_current_batches(
    order_batches: DataFrame, columns: Sequence[str] = BATCH_LINE_COLUMNS
) -> DataFrame:
    """Return request_key and the ``lines`` array from each order's latest valid batch document."""
    return _current(decoded(order_batches, batches_payload(columns)))


def explode_lines(documents_df: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per element, indexed by ``pos``. Documents without lines are dropped."""
    other_columns = [name for name in documents_df.columns if name != "lines"]
    return documents_df.select(
        *other_columns, posexplode("lines").alias("pos", "line")
    ).select(*other_columns, "pos", "line.*")


def parse_order_pages(order_pages: DataFrame) -> DataFrame:
    """Replace each listing page's body with its ``order_ids``, or a failure ``reason`` if they cannot be parsed."""
    order_ids = when(
        col("status") == 200, json.extract_array_field(col("body"), "WebshopOrderId")
    )
    # Wrap the parse in a generator so that it is not re-evaluated for each downstream use of the IDs.
    pages_df = order_pages.withColumn("order_ids", explode(array(order_ids)))
    return pages_df.withColumn(
        "reason", when(isnull("order_ids"), _get_failure_reason())
    ).drop("body")


def explode_page_entries(pages_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_order_pages` into rows of run_id, page, pos and order_id."""
    return pages_df.select(
        "run_id", "page", posexplode("order_ids").alias("pos", "order_id")
    )


def feed(feed_responses: DataFrame, endpoint: str) -> DataFrame:
    return feed_responses.where(col("endpoint") == endpoint)


def _parse_feed_entries(
    feed_responses: DataFrame, endpoint: str, schema: str
) -> DataFrame:
    entries_df = feed(feed_responses, endpoint).select(
        "response_id",
        "request_key",
        posexplode(parse_array_elements()).alias("pos", "record"),
    )
    # Wrap the parse in a generator so that it is not re-evaluated for each downstream filter on its fields.
    return entries_df.select("*", inline(array(from_json("record", schema))))


def parse_report_entries(feed_responses: DataFrame) -> DataFrame:
    """Return one row per report listed in a valid report index response."""
    return _parse_feed_entries(feed_responses, "reports", _LISTED_REPORT_SCHEMA).select(
        "response_id",
        "request_key",
        "pos",
        col("Id").alias("report_id"),
        col("Created").alias("created"),
    )


def extract_first_report_id() -> Column:
    """Return the first report ID in a report index response, or null if the response is invalid."""
    return from_json(get(parse_array_elements(), 0), _LISTED_REPORT_SCHEMA)["Id"]


def parse_inbound_entries(feed_responses: DataFrame) -> DataFrame:
    """Return one row per element of a valid inbound response. A non-integer Id is parsed as null."""
    return _parse_feed_entries(feed_responses, "inbounds", _INBOUND_SCHEMA).select(
        "response_id",
        "request_key",
        "pos",
        col("Id").alias("inbound_id"),
        col("Sku").alias("sku"),
        col("Quantity").alias("qty"),
        col("Batch").alias("batch"),
        col("Created").alias("created"),
        "record",
    )
