"""Run the stock, order-line and trace jobs as one pipeline that reads and writes catalog tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stockflow.functions.dates import DateLike, reporting_period
from stockflow.functions.quantities import total
from stockflow.operators import order_lines, stock
from stockflow.operators.joins import union_by_name
from stockflow.plans import defaults
from stockflow.plans.order_lines import merge_reports, create_empty_merge_log
from stockflow.plans.trace import append_trace
from stockflow.sinks.named import CatalogTable
from stockflow.sources import workbooks
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import NewFolder, get_shared_root, staged

SOURCE_TABLES = (
    "stock_snapshots",
    "workbooks",
    "report_files",
    "order_pages",
    "order_docs",
    "order_batches",
    "products",
)


def publish_tables(
    spark: SparkSession,
    sources: Mapping[str, str] | str,
    stock_table: str,
    orders_table: str,
    trace_table: str,
    as_of: DateLike | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Overwrite the stock statement, rebuild the order lines, append to the trace, and return control totals.

    ``sources`` maps each of :data:`SOURCE_TABLES` to its catalog name, or is a database or folder as accepted by
    :class:`Warehouse`. All sources are checked for required columns before anything is written. The statement covers
    the current week unless dates are given. If no order workbook is accepted, the order lines are left unchanged.
    Rejected, conflicting and skipped records are available in ``<orders_table>_rejected_workbooks``,
    ``<orders_table>_rejected``, ``<orders_table>_conflicts`` and ``<trace_table>_skipped``.
    """
    snapshots, workbook_files, reports, *trace_inputs = map(
        Warehouse(spark, sources).table, SOURCE_TABLES
    )
    with CatalogTable(spark, stock_table).replace() as load:
        load.write(
            stock.build_stock_statement(snapshots, reporting_period(as_of, start, end))
        )
    if _rebuild_order_lines(workbook_files, CatalogTable(spark, orders_table)):
        merge_reports(spark, reports, f"catalog:{orders_table}")
    append_trace(*trace_inputs, f"catalog:{trace_table}")
    published = union_by_name(
        spark.table(stock_table).selectExpr(
            "'stock' AS target", "section AS category", "product AS item", "qty"
        ),
        spark.table(orders_table).selectExpr(
            "'orders' AS target", "status AS category", "sku AS item", "qty"
        ),
        spark.table(trace_table).selectExpr(
            "'trace' AS target", "country AS category", "sku AS item", "quantity AS qty"
        ),
    )
    return published.groupBy("target", "category", "item").agg(
        count("*").alias("row_count"), total("qty").alias("qty")
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    as_of: DateLike | None = defaults.AS_OF,
) -> DataFrame:
    """Publish the ``stock``, ``orders`` and ``trace`` tables to a database, and return their control totals.

    If ``database`` is omitted, a new one is created on shared storage.
    """
    if database is None:
        database_folder = NewFolder(spark, get_shared_root(spark), "published")
        database = database_folder.name.replace("-", "_")
        spark.sql(f"CREATE DATABASE {database} LOCATION {database_folder.path!r}")
        logging.getLogger(__name__).info(
            "No database was given; publishing in %s", database
        )
    return publish_tables(
        spark,
        data_dir,
        f"{database}.stock",
        f"{database}.orders",
        f"{database}.trace",
        as_of,
    )


def _rebuild_order_lines(workbook_files: DataFrame, orders_table: CatalogTable) -> bool:
    """Rebuild the order lines if any workbook is accepted, and return whether one was.

    Otherwise the table is left unchanged, or created empty if it does not exist.
    """
    spark = orders_table.spark
    with staged(
        workbooks.parse_first_sheets(
            workbooks.read_workbook_files(spark, workbook_files, "orders")
        )
    ) as sheets:
        with CatalogTable(
            spark, f"{orders_table.name}_rejected_workbooks"
        ).replace() as load:
            load.write(workbooks.rejected_files(sheets))
        any_accepted = workbooks.has_accepted_files(sheets)
        if any_accepted or not orders_table.exists():
            with orders_table.replace() as load:
                load.write(
                    order_lines.consolidate_lines(
                        workbooks.parse_sheet_lines(sheets, "orders")
                    ),
                    merged=create_empty_merge_log(spark),
                )
    if not any_accepted:
        logging.getLogger(__name__).warning(
            "No order workbook was accepted; %s is left as it was.", orders_table.name
        )
    return any_accepted
