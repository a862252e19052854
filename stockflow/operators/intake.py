"""Data quality audits for ingested workbooks, CSV reports and JSON responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stockflow.functions.dates import serial_to_date
from stockflow.functions.quantities import coalesce_zero, total
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import join_on, union_by_name
from stockflow.sources import csv_reports, exports, responses, workbooks
from stockflow.storage import MaterializeFn

_CELL_SCHEMA = (
    "struct<column_name: string, value: string, is_null: boolean, suspect: boolean>"
)


def workbook_audit(sheets: DataFrame) -> DataFrame:
    """Return each workbook's outcome and, if accepted, its counts of data rows and invalid cells."""
    rows = union_by_name(
        *(
            workbooks.extract_raw_rows(sheets, kind).select(
                "file_path", exports.count_invalid_cells(layout).alias("bad_cells")
            )
            for kind, layout in workbooks.LAYOUTS.items()
        )
    )
    invalid_cell_counts = rows.groupBy("file_path").agg(
        F.sum("bad_cells").alias("bad_cells")
    )
    row_counts = sheets.groupBy("file_path").agg(
        F.sum(array_size("rows")).alias("data_rows")
    )
    return _with_file_counts(
        workbooks.file_outcomes(sheets),
        workbooks.ACCEPTED,
        row_counts,
        invalid_cell_counts,
    )


def report_audit(files: DataFrame) -> DataFrame:
    """Return each report's outcome and, if readable, its counts of rows, invalid cells and null-key rows."""
    counts = (
        csv_reports.parse_raw_rows(files)
        .groupBy("report_id")
        .agg(
            count("*").alias("data_rows"),
            F.sum(exports.count_invalid_cells(exports.ORDER_CSV_LAYOUT)).alias(
                "bad_cells"
            ),
            count_if(~all_not_null(["order_no", "sku", "batch"])).alias("keyless_rows"),
        )
    )
    return _with_file_counts(
        csv_reports.get_file_outcomes(files).drop("status"),
        csv_reports.READABLE,
        counts,
    )


def _with_file_counts(
    outcomes: DataFrame, success_outcome: str, *count_dfs: DataFrame
) -> DataFrame:
    """Join per-file counts to ``outcomes``. Counts default to 0 for successful files and are null for all others."""
    for count_df in count_dfs:
        join_key, *count_columns = count_df.columns
        outcomes = outcomes.join(count_df, join_key, "left").withColumns(
            {
                name: when(col("outcome") == success_outcome, coalesce_zero(name))
                for name in count_columns
            }
        )
    return outcomes


def find_invalid_responses(
    order_pages: DataFrame,
    order_docs: DataFrame,
    order_batches: DataFrame,
    feed_responses: DataFrame,
) -> DataFrame:
    """Return the stored responses that the jobs skip, with their source table, rejection reason and body."""

    def select_rejected(source: str, df: DataFrame, is_valid: Column) -> DataFrame:
        return responses.rejected(df, is_valid).select(
            lit(source).alias("source"),
            col("response_id").alias("source_id"),
            "request_key",
            "status",
            "reason",
            "fetched_at",
            "body",
        )

    pages = order_pages.withColumns(
        {"response_id": col("run_id"), "request_key": col("page").cast("string")}
    )
    is_valid_array = responses.is_valid_array()
    is_valid_object = responses.is_valid_object()
    return union_by_name(
        select_rejected("order_pages", pages, is_valid_array),
        select_rejected("order_docs", order_docs, is_valid_object),
        select_rejected("order_batches", order_batches, is_valid_object),
        select_rejected("feed_responses", feed_responses, is_valid_array),
    )


def find_workbook_overlaps(
    sheets: DataFrame, files: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Count each accepted workbook's rows and those duplicated from earlier files of the same kind.

    ``main_origin`` is the file that most of the duplicates came from. Each distinct row is joined to
    the earliest file that contains it, which avoids comparing files pairwise.
    """
    accepted = workbooks.file_outcomes(sheets).where(
        col("outcome") == workbooks.ACCEPTED
    )
    accepted = materialize(
        accepted.join(files.select("file_path", "modified_at"), "file_path")
    )
    line_dfs = (
        workbooks.parse_sheet_lines(sheets, kind).select(
            "file_path", to_json(struct(*layout)).alias("row"), "qty"
        )
        for kind, layout in workbooks.LAYOUTS.items()
    )
    row_counts = (
        union_by_name(*line_dfs)
        .groupBy("file_path", "row")
        .agg(count("*").alias("copies"), F.sum("qty").alias("qty"))
    )
    rows = materialize(
        join_on(
            row_counts,
            accepted.select("file_path", "kind", "modified_at"),
            ["file_path"],
        )
    )
    origins = rows.groupBy("kind", "row").agg(
        F.min(struct("modified_at", "file_path"))["file_path"].alias("origin")
    )
    counts_by_origin = (
        join_on(rows, origins, ["kind", "row"])
        .groupBy("file_path", "kind", "origin")
        .agg(F.sum("copies").alias("copies"), F.sum("qty").alias("qty"))
    )
    is_duplicate = col("origin") != col("file_path")
    return (
        union_by_name(counts_by_origin, accepted)
        .groupBy("file_path", "kind")
        .agg(
            total("copies").alias("data_rows"),
            total("copies", is_duplicate).alias("repeated_rows"),
            total("qty", is_duplicate).alias("repeated_qty"),
            F.min(when(is_duplicate, struct(-col("copies"), "origin")))["origin"].alias(
                "main_origin"
            ),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, suspect and distinct counts for every column of the given landed tables.

    Suspect values are empty or space-padded strings, invalid date serials and negative quantities.
    Date serials are converted to dates for the distinct count. Values are pre-aggregated before the
    shuffle, so frequent values do not cause skew.
    """

    def build_cell_struct(name: str, dtype: str) -> Column:
        value, is_suspect = col(name), lit(False)
        if name.endswith("_serial"):
            value = serial_to_date(value)
            is_suspect = isnotnull(name) & value.isNull()
        elif dtype == "string":
            is_suspect = (value == "") | value.startswith(" ") | value.endswith(" ")
        elif name == "qty":
            is_suspect = value < 0
        return struct(lit(name), value.cast("string"), isnull(name), is_suspect).cast(
            _CELL_SCHEMA
        )

    def unpivot_table(source: str, df: DataFrame) -> DataFrame:
        cells = df.select(
            inline(
                array(*(build_cell_struct(name, dtype) for name, dtype in df.dtypes))
            )
        )
        # Placeholder rows keep an empty table's columns in the output without affecting the counts.
        placeholders = df.sparkSession.range(1, numPartitions=1).select(
            explode(lit(df.columns)).alias("column_name")
        )
        return union_by_name(cells, placeholders).withColumn("source", lit(source))

    count_exprs = {
        "row_count": count("is_null"),
        "null_count": count_if("is_null"),
        "suspect_count": count_if("suspect"),
    }
    return (
        union_by_name(*(unpivot_table(source, df) for source, df in tables.items()))
        .groupBy("source", "column_name", "value")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("source", "column_name")
        .agg(
            *(total(name).alias(name) for name in count_exprs),
            count("value").alias("distinct_count"),
        )
    )
