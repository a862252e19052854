"""Traceability: which recipient received which batch, and where trace data is missing.

Both document tables are filtered to the listed orders before parsing, then deduplicated to one row per
order. The join reuses that partitioning, and batch lines are exploded last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from stockflow.functions.dates import DateLike, iso_time, month_start
from stockflow.functions.quantities import coalesce_zero, total
from stockflow.operators.catalog import filter_listed_skus
from stockflow.operators.cleaning import repeat_rows
from stockflow.operators.joins import join_on, salted_join, union_by_name
from stockflow.schemas import BATCH_KEY
from stockflow.sources import responses
from stockflow.storage import MaterializeFn, stage

TRACE_COLUMNS = [*responses.ORDER, *responses.BATCH_LINE_COLUMNS, "product_name"]


def is_received_within(
    received: Column, since: DateLike | None, until: DateLike | None
) -> Column:
    """Check whether an ISO timestamp string is in ``[since, until)``. A bound of ``None`` is ignored."""
    in_period = lit(True)
    if since is not None:
        in_period &= iso_time(received) >= lit(str(since)).cast("timestamp_ntz")
    if until is not None:
        in_period &= iso_time(received) < lit(str(until)).cast("timestamp_ntz")
    return in_period


def get_orders_received_in_period(
    order_docs: DataFrame, since: DateLike, until: DateLike
) -> DataFrame:
    """Return the flattened current documents of the orders received in a period.

    A response outside the period can still supersede one inside it, so it cannot be filtered out
    before deduplication. Its order fields are nulled instead to reduce the shuffle size.
    """
    order_in_period = when(
        is_received_within(col("payload.ordered"), since, until), col("payload")
    ).alias("order")
    decoded = responses.decoded(order_docs, responses.order_payload())
    current = responses.get_latest_per_request(
        decoded.withColumn(
            "payload", when(isnotnull("payload"), struct(order_in_period))
        )
    )
    return current.where(isnotnull("payload.order")).select(
        "request_key", "payload.order.*"
    )


def filter_responses_by_keys(wanted: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the responses whose request_key is in ``wanted``. Spark broadcasts the keys if they are small enough."""
    return join_on(
        responses_df, wanted.select("request_key"), ["request_key"], "left_semi"
    )


def join_current_documents(
    listed_ids: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    tags: Sequence[str] = (),
    only: Column | None = None,
    materialize: MaterializeFn = stage,
) -> DataFrame:
    """Return one row per listed id and ``tags`` combination, with ``times_listed`` and both current documents.

    ``order`` or ``batches`` is null if there is no valid response. ``only`` is a filter on the tags and
    the order; batch documents of the ids it excludes are never parsed. ``materialize`` persists the
    intermediate results that are read twice.
    """
    grouped_ids = listed_ids.groupBy(*tags, col("order_id").alias("request_key"))
    request_keys = materialize(grouped_ids.agg(count("*").alias("times_listed")))

    def join_latest_document(
        df: DataFrame, name: str, responses_df: DataFrame, payload: Column
    ) -> DataFrame:
        renames = {"payload": name, "last_status": f"{name}_status"}
        # Without tags each id has one row. With tags it can have many, so the join must allow skewed keys to be split.
        filtered = filter_responses_by_keys(
            request_keys.dropDuplicates(["request_key"]) if tags else request_keys,
            responses_df,
        )
        documents = responses.get_latest_per_request(
            responses.decoded(filtered, payload)
        ).withColumnsRenamed(renames)
        if tags:
            return join_on(df, documents, ["request_key"], "left")
        return df.join(documents, "request_key", "left")

    orders = join_latest_document(
        request_keys, "order", order_docs, responses.order_payload()
    )
    if only is not None:
        request_keys = orders = materialize(orders.where(only))
    return join_latest_document(
        orders, "batches", order_batches, responses.batches_payload()
    )


def filter_ids_by_received_date(
    ids: DataFrame,
    order_docs: DataFrame,
    since: DateLike | None,
    until: DateLike | None,
) -> DataFrame:
    """Return the listed ids whose current order document has a received date in the period."""
    keys = ids.select(col("order_id").alias("request_key")).distinct()
    orders = responses.current_orders(
        filter_responses_by_keys(keys, order_docs), ["ordered"]
    )
    received_ids = orders.where(
        is_received_within(col("ordered"), since, until)
    ).selectExpr("request_key AS order_id")
    return join_on(ids, received_ids, ["order_id"], "left_semi")


def has_both_documents() -> Column:
    return col("order").isNotNull() & col("batches").isNotNull()


def find_skipped_orders(documents: DataFrame) -> DataFrame:
    """Return the untraceable ids, with their missing documents in ``lacking`` and each document's last status."""
    missing_documents = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in ("order", "batches"))
    )
    return (
        documents.where(~has_both_documents())
        .withColumn("lacking", missing_documents)
        .drop("order", "batches")
    )


def trace_rows(
    documents: DataFrame, products: DataFrame, tags: Sequence[str] = ()
) -> DataFrame:
    """Return one row per batch line of a listed SKU, repeated for each time its order was listed."""
    listings = repeat_rows(documents.where(has_both_documents()), "times_listed")
    return flatten_documents(listings, products, tags).drop("pos")


def flatten_documents(
    documents: DataFrame, products: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten the ``order`` and ``batches`` structs into one row per batch line of a listed SKU."""
    lines = responses.explode_lines(
        documents.select(*extra_columns, "order.*", "batches.lines")
    )
    return filter_listed_skus(lines, products).select(
        *extra_columns, "pos", *TRACE_COLUMNS
    )


def build_refetch_worklist(
    order_pages: DataFrame, order_docs: DataFrame, order_batches: DataFrame
) -> DataFrame:
    """List the documents that have no valid response, with their attempt counts, for the ids on any valid page."""
    tables_by_document = {"order": order_docs, "batches": order_batches}
    expected_documents = responses.explode_page_entries(
        responses.parse_order_pages(order_pages)
    ).select(
        "order_id",
        explode(lit(list(tables_by_document))).alias("document"),
        lit(True).alias("listed"),
    )
    attempts = (
        table.select(
            col("request_key").alias("order_id"),
            lit(document).alias("document"),
            responses.is_valid_object().alias("usable"),
            "response_id",
            "status",
            "fetched_at",
        )
        for document, table in tables_by_document.items()
    )
    return (
        union_by_name(expected_documents, *attempts)
        .groupBy("order_id", "document")
        .agg(
            (
                bool_or("listed")
                & (count_if("usable") == 0)
                & col("order_id").isNotNull()
            ).alias("due"),
            count("response_id").alias("attempts"),
            max_by("status", "response_id").alias("last_status"),
            max_by("fetched_at", "response_id").alias("last_fetched_at"),
        )
        .where("due")
        .drop("due")
    )


def get_current_batch_documents(order_batches: DataFrame) -> DataFrame:
    """Return each order_no with the ``lines`` of its current batch document, using the line tables' column names."""
    lines = col("lines").cast(
        "array<struct<sku: string, batch: string, quantity: bigint>>"
    )
    current = responses.get_current_batches(
        order_batches, ["sku", "batch_title", "quantity"]
    )
    return current.select(col("request_key").alias("order_no"), lines)


def get_current_batch_lines(order_batches: DataFrame) -> DataFrame:
    """Return the order_no, sku, batch and quantity of every current batch line."""
    return get_current_batch_documents(order_batches).select(
        "order_no", inline("lines")
    )


def get_current_order_documents(order_docs: DataFrame, columns: list[str]) -> DataFrame:
    return responses.current_orders(order_docs, columns).withColumnRenamed(
        "request_key", "order_no"
    )


def find_shipment_mismatches(
    order_batches: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Find mismatches between batch documents and shipped lines for the orders present in both sources."""
    shipped = order_lines.where(
        col("order_no").isNotNull() & col("ship_date").isNotNull()
    )
    export_qty = col("export_qty")
    trace_qty = col("trace_qty")
    mismatches = (
        union_by_name(
            shipped.select(
                "order_no", *BATCH_KEY, coalesce_zero("qty").alias("export_qty")
            ),
            get_current_batch_lines(order_batches).withColumn(
                "trace_qty", coalesce_zero("quantity")
            ),
        )
        .groupBy("order_no", *BATCH_KEY)
        .agg(F.sum(export_qty).alias("export_qty"), F.sum(trace_qty).alias("trace_qty"))
        .where(~export_qty.eqNullSafe(trace_qty))
    )
    common_orders = (
        get_current_batch_documents(order_batches)
        .select("order_no")
        .join(order_lines.select("order_no").distinct(), "order_no")
    )
    mismatch_type = (
        when(trace_qty.isNull(), "export_only")
        .when(export_qty.isNull(), "trace_only")
        .otherwise("qty_differs")
    )
    return join_on(mismatches, common_orders, ["order_no"]).withColumn(
        "finding", mismatch_type
    )


def compute_trace_coverage(
    order_lines: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count shipped lines and units per month, SKU and ``outcome`` (traced, or the first failed check).

    A line is ``documented`` if its order has both documents and it appears in the batch document. These
    lines are aggregated early. Only the others retain their order_no and are joined again to determine
    what is missing.
    """
    line_key = ["order_no", *BATCH_KEY]
    present_flag = lit(True)
    is_undocumented = isnull("documented")
    shipped = order_lines.where(col("ship_date").isNotNull()).select(
        *line_key, month_start("ship_date").alias("month"), "qty"
    )
    valid_response_keys = order_docs.where(responses.is_valid_object()).select(
        col("request_key").alias("order_no")
    )
    orders = valid_response_keys.distinct()
    document_flags = orders.withColumn("has_order", present_flag).join(
        get_current_batch_documents(order_batches).select(
            "order_no", present_flag.alias("has_batches")
        ),
        "order_no",
        "left",
    )
    # Deduplicate with row_number: unlike distinct, it shares its sort with the orders join and buffers the lines only once.
    row_num = row_number().over(Window.partitionBy(*line_key).orderBy("order_no"))
    documented_lines = (
        get_current_batch_lines(order_batches)
        .select(*line_key, (row_num == 1).alias("documented"))
        .where("documented")
    )
    line_totals = (
        salted_join(
            shipped, orders.join(documented_lines, "order_no", "left"), line_key, "left"
        )
        .withColumns(
            {
                "order_no": when(is_undocumented, col("order_no")),
                "lacks_batch": isnull("batch"),
            }
        )
        .groupBy("order_no", "month", "sku", "lacks_batch", "documented")
        .agg(count("*").alias("line_count"), total("qty").alias("qty"))
    )
    outcome = (
        when(is_undocumented & isnull("has_order"), "no_order")
        .when(is_undocumented & isnull("has_batches"), "no_batches")
        .when(isnull("product_name"), "unlisted_sku")
        .when(col("lacks_batch"), "no_batch")
        .when(is_undocumented, "not_in_document")
        .otherwise("traced")
    )
    return (
        join_on(line_totals, document_flags, ["order_no"], "left")
        .join(products, "sku", "left")
        .groupBy("month", "sku", outcome.alias("outcome"))
        .agg(total("line_count").alias("line_count"), total("qty").alias("qty"))
    )
