"""Jobs that trace batches to orders and recipients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, isnull, lit

from stockflow.functions.dates import DateLike, as_date
from stockflow.functions.quantities import coalesce_zero
from stockflow.operators import listing, trace
from stockflow.operators.catalog import with_product_name
from stockflow.operators.joins import join_on, salted_join, union_by_name
from stockflow.plans import defaults
from stockflow.sinks.named import open_table
from stockflow.sinks.tables import Load, StoredTable
from stockflow.sources import responses
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import MaterializeFn, resolve_output_folder, scratch, staged

_TRACE_INPUT_TABLES = ("order_pages", "order_docs", "order_batches", "products")


def save_order_ids(
    order_pages: DataFrame,
    output: str,
    page_size: int = listing.PAGE_SIZE,
    max_orders: int | None = None,
) -> DataFrame:
    """Write the order IDs of every listing run, along with per-run ``counts`` and the ``failed`` pages."""
    with staged(responses.parse_order_pages(order_pages)) as pages:
        return _write_ids(
            pages, listing.order_ids(pages, page_size, max_orders), output
        )


def save_period_ids(
    since: DateLike | None,
    until: DateLike | None,
    order_pages: DataFrame,
    order_docs: DataFrame,
    output: str,
    page_size: int = listing.PAGE_SIZE,
    max_orders: int | None = None,
) -> DataFrame:
    """Like :func:`save_order_ids`, but limited to orders from ``since`` up to ``until``.

    Runs fully within the period keep all their IDs, and partially overlapping runs keep only the
    orders received in the period. Other runs are not parsed.
    """
    with scratch() as materialize:
        pages, order_ids = _load_period_listing(
            order_pages, since, until, materialize, page_size, max_orders
        )
        period_ids = union_by_name(
            order_ids.where("inside"),
            trace.filter_ids_by_received_date(
                order_ids.where("NOT inside"), order_docs, since, until
            ),
        )
        return _write_ids(pages, period_ids.drop("inside"), output)


def append_period_trace(
    since: DateLike,
    until: DateLike,
    order_pages: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    products: DataFrame,
    target: str,
) -> DataFrame:
    """Append and return trace rows, with listing positions, for the IDs that :func:`save_period_ids` selects.

    The period's untraceable orders are written to the ``skipped`` output, and its runs' failed pages
    to ``failed``.
    """
    position_columns = ["run_id", "page", "listed_at"]
    in_period = col("inside") | trace.is_received_within(
        col("order.ordered"), since, until
    )
    with scratch() as materialize, open_table(
        order_pages.sparkSession, target
    ).append() as load:
        pages, order_ids = _load_period_listing(order_pages, since, until, materialize)
        order_ids = order_ids.withColumnRenamed("pos", "listed_at")
        joined_df = materialize(
            trace.join_current_documents(
                order_ids,
                order_docs,
                order_batches,
                [*position_columns, "inside"],
                in_period,
                materialize,
            )
        )
        lines = trace.flatten_documents(
            joined_df.where(trace.has_both_documents()), products, position_columns
        )
        skipped_df = (
            trace.find_skipped_orders(joined_df)
            .drop("inside", "times_listed")
            .withColumnRenamed("listed_at", "pos")
        )
        trace_df = lines.toDF("run_id", "page", "pos", "line_pos", *trace.TRACE_COLUMNS)
        return load.write(
            trace_df, skipped=skipped_df, failed=listing.find_failed_pages(pages)
        )


def append_trace(
    order_pages: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    products: DataFrame,
    target: str,
    max_orders: int | None = None,
    since: DateLike | None = None,
    until: DateLike | None = None,
) -> DataFrame:
    """Append the trace rows of all listed orders to the table at ``target``, and return those rows.

    This is not idempotent: rerunning it appends duplicates. Use :func:`load_new_runs` for incremental
    loads. Orders with a missing document are written to the ``skipped`` output. ``since`` and ``until``
    filter on the time an order was received, regardless of which run listed it.
    """
    in_period = isnull("order") | trace.is_received_within(
        col("order.ordered"), since, until
    )
    table = open_table(order_pages.sparkSession, target)
    with staged(
        responses.parse_order_pages(order_pages)
    ) as pages, table.append() as load:
        order_ids = listing.order_ids(pages, max_orders=max_orders)
        return _write_trace(
            load,
            order_ids,
            order_docs,
            order_batches,
            products,
            only=in_period if since or until else None,
        )


def load_new_runs(
    order_pages: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    products: DataFrame,
    target: str,
) -> bool:
    """Append trace rows for listing runs not yet in ``target``; return False if it is already up to date.

    The rows are committed atomically with the ``runs`` output, which records the completed runs. An
    interrupted load therefore commits neither, and the next load reprocesses its runs.
    """
    table = StoredTable(order_pages.sparkSession, target)
    load_number = len(table.published()) + 1
    if table.exists():
        order_pages = salted_join(
            order_pages, table.read("runs"), ["run_id"], "left_anti"
        )
    with staged(responses.parse_order_pages(order_pages)) as pending_pages:
        if table.exists() and pending_pages.isEmpty():
            return False
        with table.append() as load:
            load.write_output(
                "runs",
                pending_pages.select(
                    "run_id", lit(load_number).alias("sitting")
                ).distinct(),
            )
            _write_trace(
                load,
                listing.order_ids(pending_pages),
                order_docs,
                order_batches,
                products,
                tags=["run_id"],
            )
    return True


def summarize_loaded_runs(spark: SparkSession, target: str) -> DataFrame:
    """Return the load number (``sitting``) and row, order and unit totals for each completed run in ``target``."""
    table = StoredTable(spark, target)
    totals = (
        table.read()
        .groupBy("run_id")
        .agg(
            count("*").alias("trace_rows"),
            countDistinct("order_id").alias("orders"),
            F.sum("quantity").alias("quantity"),
        )
    )
    zero_filled_metrics = {
        name: coalesce_zero(name) for name in ("trace_rows", "orders", "quantity")
    }
    return (
        table.read("runs")
        .join(totals, "run_id", "left")
        .withColumns(zero_filled_metrics)
    )


def _write_trace(
    load: Load,
    order_ids: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    products: DataFrame,
    tags: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    with scratch() as materialize:
        joined_df = materialize(
            trace.join_current_documents(
                order_ids, order_docs, order_batches, tags, only, materialize
            )
        )
        return load.write(
            trace.trace_rows(joined_df, products, tags),
            skipped=trace.find_skipped_orders(joined_df),
        )


def _write_ids(pages: DataFrame, order_ids: DataFrame, output: str) -> DataFrame:
    with open_table(pages.sparkSession, output).replace() as load:
        written_ids = load.write(order_ids, failed=listing.find_failed_pages(pages))
        load.write_output("counts", listing.count_ids_per_run(pages, written_ids))
    return written_ids


def _load_period_listing(
    order_pages: DataFrame,
    since: DateLike | None,
    until: DateLike | None,
    materialize: MaterializeFn,
    page_size: int = listing.PAGE_SIZE,
    max_orders: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed pages and order IDs of runs overlapping a period; ``inside`` flags runs fully within it."""
    runs = materialize(listing.get_runs_in_period(order_pages, since, until))
    pages = materialize(
        responses.parse_order_pages(
            salted_join(order_pages, runs, ["run_id"], "left_semi")
        )
    )
    return pages, join_on(
        listing.order_ids(pages, page_size, max_orders), runs, ["run_id"]
    )


def collect_order_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    page_size: int = listing.PAGE_SIZE,
    max_orders: int | None = None,
    since: DateLike | None = None,
    until: DateLike | None = None,
) -> DataFrame:
    """Write the order IDs each listing run fetched before it completed or was interrupted, optionally for one period."""
    warehouse = Warehouse(spark, data_dir)
    output = resolve_output_folder(spark, output, "order_ids")
    pages = warehouse.table("order_pages")
    if since or until:
        return save_period_ids(
            since,
            until,
            pages,
            warehouse.table("order_docs"),
            output,
            page_size,
            max_orders,
        )
    return save_order_ids(pages, output, page_size, max_orders)


def cap_order_ids(
    spark: SparkSession,
    data_dir: str,
    page_size: int = listing.PAGE_SIZE,
    max_orders: int = listing.MAX_ORDERS,
) -> DataFrame:
    """Number each listing run's order IDs in arrival order, keeping at most ``max_orders`` per run."""
    pages = Warehouse(spark, data_dir).listing_pages()
    return listing.get_first_order_ids(pages, page_size, max_orders).select(
        "run_id", "seq", "page", "order_id"
    )


def listing_run_summary(
    spark: SparkSession, data_dir: str, page_size: int = listing.PAGE_SIZE
) -> DataFrame:
    """Return each listing run's completion status and the page to resume from."""
    return listing.summarize_runs(Warehouse(spark, data_dir).listing_pages(), page_size)


def order_batch_trace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_orders: int | None = None,
    since: DateLike | None = None,
    until: DateLike | None = None,
) -> DataFrame:
    """Append one row per listed order and batch line to the trace table, including the recipient."""
    inputs = map(Warehouse(spark, data_dir).table, _TRACE_INPUT_TABLES)
    return append_trace(
        *inputs,
        resolve_output_folder(spark, output, "order_trace"),
        max_orders,
        since,
        until,
    )


def period_order_trace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: DateLike = defaults.AUDIT_SINCE,
    until: DateLike = defaults.AUDIT_UNTIL,
) -> DataFrame:
    """Append the trace rows for one period's orders without parsing the rest of the history."""
    inputs = map(Warehouse(spark, data_dir).table, _TRACE_INPUT_TABLES)
    return append_period_trace(
        since, until, *inputs, resolve_output_folder(spark, output, "period_trace")
    )


def resume_order_trace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backlog_until: DateLike = defaults.AUDIT_SINCE,
) -> DataFrame:
    """Build the trace in two incremental loads, backlog first, and return a summary per loaded run."""
    pages, *other_inputs = map(Warehouse(spark, data_dir).table, _TRACE_INPUT_TABLES)
    target = resolve_output_folder(spark, output, "order_trace_by_run")
    later_runs = (
        pages.where(col("created_until") > lit(as_date(backlog_until)))
        .select("run_id")
        .distinct()
    )
    load_new_runs(
        salted_join(pages, later_runs, ["run_id"], "left_anti"), *other_inputs, target
    )
    load_new_runs(pages, *other_inputs, target)
    return summarize_loaded_runs(spark, target)


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents of listed orders that have no valid response and need to be refetched."""
    return trace.build_refetch_worklist(
        *map(Warehouse(spark, data_dir).table, _TRACE_INPUT_TABLES[:3])
    )


def orders_in_period(
    spark: SparkSession,
    data_dir: str,
    since: DateLike = defaults.AUDIT_SINCE,
    until: DateLike = defaults.AUDIT_UNTIL,
) -> DataFrame:
    """Return the orders received from ``since`` up to ``until``, with their delivery addresses."""
    return trace.get_orders_received_in_period(
        Warehouse(spark, data_dir).table("order_docs"), since, until
    )


def scan_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the current batch documents, including SKUs that are not in the catalog."""
    warehouse = Warehouse(spark, data_dir)
    lines = responses.explode_lines(
        responses.get_current_batches(warehouse.table("order_batches"))
    )
    return with_product_name(lines, warehouse.products())


def trace_vs_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's batch document against its shipped lines and return the mismatched batches."""
    warehouse = Warehouse(spark, data_dir)
    return trace.find_shipment_mismatches(
        warehouse.table("order_batches"), warehouse.order_lines()
    )


def trace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipped units that are traceable to a recipient, and break down the rest by reason."""
    warehouse = Warehouse(spark, data_dir)
    return trace.compute_trace_coverage(
        warehouse.order_lines(), *map(warehouse.table, _TRACE_INPUT_TABLES[1:])
    )
