"""Read and validate spreadsheet exports, and extract their cells and lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, lit, posexplode, when

from stockflow.functions.dates import date_in_path
from stockflow.sources import exports, xlsx
from stockflow.sources.folders import read_files

# Serialize the XLSX parser with the task, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ACCEPTED = "accepted"

LAYOUTS = {
    "sales": exports.ORDER_SHEET_LAYOUT,
    "orders": exports.ORDER_SHEET_LAYOUT,
    "inbound": exports.INBOUND_SHEET_LAYOUT,
    "returns": exports.RETURN_SHEET_LAYOUT,
}


def read_workbook_files(
    spark: SparkSession,
    source: DataFrame | str,
    kind: str | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read workbooks from a DataFrame, filtered by ``kind``, or from a directory, labeling all files as ``kind``.

    With ``stream``, a directory is read as a file stream.
    """
    if isinstance(source, DataFrame):
        return source.where(col("kind") == kind) if kind else source
    files_df = read_files(spark, source, "*.xlsx", stream)
    return files_df.toDF("file_path", "modified_at", "file_bytes").withColumn(
        "kind", lit(kind or "other")
    )


def parse_first_sheets(
    workbooks_df: DataFrame, headers: Sequence[str] = ()
) -> DataFrame:
    """Parse each workbook's first sheet into chunks of bounded size, tagged with the file's ``outcome``.

    Every file yields a chunk with ``piece`` 0, even if it cannot be opened, so a corrupt file never fails
    the job. Files without a date in their path are not opened, and only accepted files have rows. If
    ``headers`` is given, the parser emits only the cells in those columns.
    """
    content = when(date_in_path("file_path").isNotNull(), col("file_bytes")).alias(
        "file_bytes"
    )
    parse_workbooks = partial(xlsx.unpack_workbooks, wanted=list(headers))
    sheets_df = workbooks_df.select("file_path", "kind", content).mapInArrow(
        parse_workbooks, xlsx.SHEET_SCHEMA
    )
    accepted_rows = when(col("outcome") == ACCEPTED, col("rows")).alias("rows")
    return sheets_df.withColumn("outcome", _classify_outcome()).select(
        "file_path", "kind", "piece", "outcome", "header", accepted_rows
    )


def _classify_outcome() -> Column:
    outcome = (
        when(date_in_path("file_path").isNull(), "no_date")
        .when(~col("opens"), "unreadable")
        .when(col("epoch_1904"), "epoch_1904")
    )
    for kind, layout in LAYOUTS.items():
        is_missing_header = (col("kind") == kind) & ~exports.has_headers(layout)
        outcome = outcome.when(is_missing_header, "missing_header")
    return outcome.otherwise(ACCEPTED)


def file_outcomes(sheets_df: DataFrame) -> DataFrame:
    """Return one row per file with its report date and ``outcome``: accepted, or the rejection reason."""
    return sheets_df.where(col("piece") == 0).select(
        "file_path", "kind", date_in_path("file_path").alias("report_date"), "outcome"
    )


def rejected_files(sheets_df: DataFrame) -> DataFrame:
    return file_outcomes(sheets_df).where(col("outcome") != ACCEPTED)


def has_accepted_files(sheets_df: DataFrame) -> bool:
    return not sheets_df.where(col("outcome") == ACCEPTED).isEmpty()


def explode_sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per non-null data cell in the accepted files, across all columns."""
    rows_df = sheets_df.where(col("outcome") == ACCEPTED).select(
        "file_path", "header", inline("rows")
    )
    cells_df = rows_df.select(
        "file_path", "header", "row_no", posexplode("cells").alias("place", "cell_text")
    )
    return cells_df.where(col("cell_text").isNotNull()).select(
        "file_path",
        "row_no",
        (col("place") + 1).alias("column_no"),
        get("header", "place").alias("header"),
        "cell_text",
    )


def extract_raw_rows(sheets_df: DataFrame, kind: str) -> DataFrame:
    """Extract the data rows from accepted files of the given ``kind``, as strings with canonical column names."""
    layout = LAYOUTS[kind]
    rows_df = (
        sheets_df.where((col("outcome") == ACCEPTED) & (col("kind") == kind))
        .withColumn("positions", exports.get_header_positions(layout))
        .select("file_path", "positions", inline("rows"))
    )
    return exports.map_cells_to_columns(rows_df, layout, keep=["file_path", "row_no"])


def parse_sheet_lines(
    sheets_df: DataFrame, kind: str, strict: bool = False
) -> DataFrame:
    """Like :func:`extract_raw_rows`, but with typed dates and quantities; ``strict`` fails on invalid values."""
    return exports.parse_typed_columns(extract_raw_rows(sheets_df, kind), strict)
