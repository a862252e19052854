"""Live table implementations. Results are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    date_sub,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from stockflow.functions.quantities import total
from stockflow.functions.text import is_restocked
from stockflow.operators import feeds, reports, stock, trace
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import union_by_name
from stockflow.operators.merge import UPDATE_COLUMNS
from stockflow.operators.order_lines import FILE_ORDER
from stockflow.schemas import BATCH_KEY, MERGE_KEY, ORDER_LINE_COLUMNS, STOCK_KEY
from stockflow.sinks.tables import ROWS, Load
from stockflow.sources import csv_reports, responses, workbooks
from stockflow.sources.warehouse import repartition_small_scan
from stockflow.storage import staged
from stockflow.streaming.live_table import LiveTable


class OrderLines(LiveTable):
    """One order line per merge key, upserted from a stream of report files. All key columns are compared null-safely.

    order_date and description come from the earliest file containing the line, and the other columns from the
    latest. Both sets are stored with their file's sort key, so a late-arriving file cannot overwrite newer data.
    """

    _KEPT = ["order_date", "description"]

    def store(self, load: Load, batch_df: DataFrame) -> None:
        load.write(
            self.fold(self.digest(batch_df)),
            rejected=csv_reports.get_rejected_files(batch_df),
        )

    def digest(self, batch_df: DataFrame) -> DataFrame:
        def build_agg_exprs(columns: list[str]) -> list[Column]:
            return [
                (F.sum(name) if name == "qty" else F.max(name)).alias(name)
                for name in columns
            ]

        return (
            csv_reports.report_lines(repartition_small_scan(batch_df))
            .groupBy(*MERGE_KEY, *FILE_ORDER)
            .agg(
                struct(*FILE_ORDER, *build_agg_exprs(self._KEPT)).alias("earliest"),
                struct(*FILE_ORDER, *build_agg_exprs(UPDATE_COLUMNS)).alias("latest"),
            )
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*MERGE_KEY).agg(
            F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.select(*MERGE_KEY, "earliest.*", "latest.*").select(
            ORDER_LINE_COLUMNS
        )


class SalesReport(LiveTable):
    """The sales report routed to tabs, with a source file count per row, built from a stream of workbooks."""

    def __init__(self, path: str, routes: DataFrame):
        super().__init__(routes.sparkSession, path)
        self.routes = routes

    def store(self, load: Load, batch_df: DataFrame) -> None:
        with staged(self._sheets(batch_df)) as sheets_df:
            load.write(
                self._report(sheets_df), rejected=workbooks.rejected_files(sheets_df)
            )

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return self._report(self._sheets(batch_df))

    def fold(self, df: DataFrame) -> DataFrame:
        # Each file belongs to exactly one micro-batch, so distinct file counts are additive.
        sum_exprs = (F.sum(name).alias(name) for name in ("qty", "file_count"))
        return df.groupBy("tab", *reports.SALES_GROUP_KEY).agg(*sum_exprs)

    def _sheets(self, batch_df: DataFrame) -> DataFrame:
        return workbooks.parse_first_sheets(
            workbooks.read_workbook_files(
                self.spark, repartition_small_scan(batch_df), "sales"
            )
        )

    def _report(self, sheets_df: DataFrame) -> DataFrame:
        totals_df = (
            workbooks.parse_sheet_lines(sheets_df, "sales")
            .where(all_not_null(reports.SALES_GROUP_KEY))
            .groupBy(*reports.SALES_GROUP_KEY)
            .agg(
                total("qty").alias("qty"),
                countDistinct("file_path").alias("file_count"),
            )
        )
        return reports.route_to_tabs(
            reports.with_report_name("sales", totals_df), self.routes
        ).drop("report")


class OrderTrace(LiveTable):
    """Trace rows for every order that has both documents, built from :func:`union_document_responses`.

    The latest valid response from each side is stored per order, so an unmatched document is retained
    indefinitely until the other side arrives, and a newer response replaces all rows of the previous one.
    """

    _SIDES = {"order": responses.order_payload, "batches": responses.batches_payload}

    def __init__(self, path: str, products: DataFrame):
        super().__init__(products.sparkSession, path)
        self.products = products

    def digest(self, batch_df: DataFrame) -> DataFrame:
        payloads = {
            side: when(col("side") == side, parse_payload())
            for side, parse_payload in self._SIDES.items()
        }
        versioned_payloads = {
            side: when(
                isnotnull(side), struct("response_id", col(side).alias("payload"))
            )
            for side in payloads
        }
        return (
            repartition_small_scan(batch_df)
            .withColumns(payloads)
            .withColumns(versioned_payloads)
        )

    def fold(self, df: DataFrame) -> DataFrame:
        latest_exprs = (
            max_by(side, f"{side}.response_id").alias(side) for side in self._SIDES
        )
        return df.groupBy("request_key").agg(*latest_exprs)

    def present(self, df: DataFrame) -> DataFrame:
        matched_df = df.where(trace.has_both_documents())
        documents_df = matched_df.withColumns(
            {side: col(f"{side}.payload") for side in self._SIDES}
        )
        return trace.flatten_documents(documents_df, self.products, ["request_key"])


def union_document_responses(
    order_docs: DataFrame, order_batches: DataFrame
) -> DataFrame:
    """Union the order and batch response streams, tagging each row's source in a ``side`` column."""
    return union_by_name(
        order_docs.withColumn("side", lit("order")),
        order_batches.withColumn("side", lit("batches")),
    )


class InboundRecords(LiveTable):
    """The latest version of each inbound record, deduplicated from a stream of polled records."""

    _highest_id: int | None = None

    def store(self, load: Load, batch_df: DataFrame) -> None:
        records_df = load.write(self.fold(batch_df))
        max_id = greatest(F.max("inbound_id"), lit(self._highest_id or self.cursor()))
        self._highest_id = load.write_output(
            "cursor", records_df.agg(max_id.alias("since_id"))
        ).first()[0]

    def fold(self, df: DataFrame) -> DataFrame:
        return feeds.get_latest_records(df)

    def present(self, df: DataFrame) -> DataFrame:
        return df.drop("pos")

    def cursor(self) -> int | None:
        """Return the highest stored ID, from which the next poll resumes. It is committed together with the rows."""
        return (
            self.side_output("cursor", last_only=True).first()[0]
            if self.exists()
            else None
        )


class LatestStock(LiveTable):
    """Each batch's two most recent daily stock levels, built from a stream of snapshot rows.

    A date that falls out of a batch's latest two can never re-enter them, so older dates are not stored.
    """

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return stock.dated(batch_df)

    def fold(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*STOCK_KEY).orderBy(desc("snapshot_date"))
        )
        levels_df = df.groupBy(*STOCK_KEY, "snapshot_date").agg(
            total("qty").alias("qty")
        )
        return levels_df.withColumn("age", recency_rank).where(col("age") <= 2)

    def present(self, df: DataFrame) -> DataFrame:
        def get_value_at_rank(rank: int, column: str) -> Column:
            return F.max(when(col("age") == rank, col(column)))

        levels_df = df.groupBy(*STOCK_KEY).agg(
            get_value_at_rank(1, "snapshot_date").alias("last_date"),
            get_value_at_rank(1, "qty").alias("qty"),
            get_value_at_rank(2, "snapshot_date").alias("previous_date"),
            get_value_at_rank(2, "qty").alias("previous_qty"),
        )
        return stock.with_change_qty(levels_df, "previous_qty", "qty")


class BatchBalances(LiveTable):
    """The book balance of every SKU and batch, aggregated from a stream of stock movements."""

    def digest(self, batch_df: DataFrame) -> DataFrame:
        column_mapping = {"signed_qty": "balance_qty", "move_date": "last_move_date"}
        return batch_df.withColumnsRenamed(column_mapping).withColumn(
            "movements", lit(1)
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*BATCH_KEY).agg(
            total("balance_qty").alias("balance_qty"),
            total("movements").alias("movements"),
            F.max("last_move_date").alias("last_move_date"),
        )


class ReturnAlerts(LiveTable):
    """Sliding windows, with a one-day slide, in which a batch had at least ``threshold`` unsellable returns.

    Only daily counts per batch are stored and the windows are derived from them, so late-arriving returns
    count toward their event date and the streaming query stays stateless. Each micro-batch also writes its
    new or updated alerts to the ``alerts`` side output for downstream consumers.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_days: int = 7, threshold: int = 3
    ):
        super().__init__(spark, path)
        self.window_days = window_days
        self.threshold = threshold

    def store(self, load: Load, batch_df: DataFrame) -> None:
        delta_df = daily_df = load.write(self.fold(self.digest(batch_df)))
        if self._spans:
            history_df = self.read_loads([r.name for r in self._spans], ROWS)
            daily_df = union_by_name(
                delta_df,
                history_df.join(delta_df.select(BATCH_KEY), BATCH_KEY, "left_semi"),
            )
        load.write_output(
            "alerts",
            self.present(daily_df).join(
                self._windows(delta_df), [*BATCH_KEY, "window_start"], "semi"
            ),
        )

    def digest(self, batch_df: DataFrame) -> DataFrame:
        unsellable_df = batch_df.where(
            all_not_null([*BATCH_KEY, "return_date"]) & ~is_restocked()
        )
        return unsellable_df.withColumn("line_count", lit(1))

    def fold(self, df: DataFrame) -> DataFrame:
        return self._totals(df, "return_date")

    def present(self, df: DataFrame) -> DataFrame:
        return self._totals(self._windows(df), "window_start").where(
            col("line_count") >= self.threshold
        )

    def _windows(self, daily_df: DataFrame) -> DataFrame:
        window_starts = sequence(
            date_sub("return_date", self.window_days - 1), "return_date"
        )
        return daily_df.withColumn("window_start", explode(window_starts))

    @staticmethod
    def _totals(df: DataFrame, date_column: str) -> DataFrame:
        return df.groupBy(*BATCH_KEY, date_column).agg(
            *(total(name).alias(name) for name in ("line_count", "qty"))
        )
