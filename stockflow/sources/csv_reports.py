"""Readers for downloaded CSV reports of new and updated order lines.

Reports are stored as bytes and column order varies between them, which rules out Spark's CSV file
source. Instead, they are split into records and fields with regular expressions, inside the JVM.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from stockflow.operators.joins import join_on, union_by_name
from stockflow.sinks.named import open_table
from stockflow.sources import exports
from stockflow.sources.folders import read_files
from stockflow.storage import literal

READABLE = "readable"

_CSV_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
# Disable glob expansion so that special characters in a path are treated literally.
_NO_GLOB_OPTIONS = {"__globPaths__": False}
# Each scan adds a branch to the query plan, so cap the number of scans.
_MAX_SEPARATE_SCANS = 32

# A quote opens a quoted field only at the start of the field. Possessive quantifiers prevent
# backtracking, so a field of any length is matched in one pass.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_UNQUOTED_RECORD = r'[^"\r\n]*+(?!")'
_RECORD = rf"{_UNQUOTED_RECORD}|{_FIELD}(?:,{_FIELD})*+"
_EMPTY_FIELD = r'(?:""|"\z)?+'
_EMPTY_RECORD = rf"{_EMPTY_FIELD}(?:,{_EMPTY_FIELD})*+(?:[\r\n]++|\z)"

_HEADER = rf"\A\uFEFF?+({_RECORD})"
# Matches the header, then each non-empty record, skipping any empty records that follow it.
_NEXT_RECORD = rf"\G(?!\z)(?:\A\uFEFF)?+({_RECORD})(?:{_EMPTY_RECORD})*+"
_NEXT_FIELD = rf"\G,({_FIELD})"
_QUOTED_FIELD = rf'\A"({_QUOTED_TEXT})"?+'


def report_files(
    spark: SparkSession, source: DataFrame | str, stream: bool = False
) -> DataFrame:
    """Read reports from a DataFrame, a stored or catalog table, or a directory of CSV files.

    With ``stream``, a directory of CSV files is read as a file stream.
    """
    if isinstance(source, DataFrame):
        return source
    table = open_table(spark, source)
    if table.exists():
        return table.read()
    files_df = read_files(spark, source, "*.csv", stream)
    return files_df.toDF("report_id", "fetched_at", "body").withColumn(
        "status", lit(200)
    )


def is_downloaded() -> Column:
    """Return whether a report has status 200 and a non-empty body, without validating its content."""
    return (col("status") == 200) & (length("body") > 0)


def get_file_outcomes(files_df: DataFrame) -> DataFrame:
    """Return one row per report with its ``outcome``: readable, or the rejection reason."""
    outcome = (
        when(~col("status").eqNullSafe(200), "failed")
        .when(col("body").isNull() | (length("body") == 0), "empty")
        .when(~exports.has_headers(exports.ORDER_CSV_LAYOUT), "missing_header")
        .otherwise(READABLE)
    )
    return _with_header(files_df).select(
        "report_id", "status", outcome.alias("outcome")
    )


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    return get_file_outcomes(files_df).where(col("outcome") != READABLE)


def parse_raw_rows(files_df: DataFrame) -> DataFrame:
    """Parse readable reports into rows of strings with canonical column names, numbered from 1."""
    records_df = _filter_readable_files(files_df).select(
        "report_id",
        "fetched_at",
        "positions",
        posexplode(regexp_extract_all(_body_as_string(), lit(_NEXT_RECORD))).alias(
            "row_no", "record"
        ),
    )
    rows_df = records_df.where(col("row_no") > 0).withColumns(
        {
            "row_no": col("row_no").cast("bigint"),
            "cells": _split_record_once(col("record")),
        }
    )
    return exports.map_cells_to_columns(
        rows_df, exports.ORDER_CSV_LAYOUT, keep=["report_id", "fetched_at", "row_no"]
    )


def report_lines(files_df: DataFrame, strict: bool = False) -> DataFrame:
    """Like :func:`parse_raw_rows`, but with typed dates and quantities; ``strict`` fails on invalid values."""
    return exports.parse_typed_columns(parse_raw_rows(files_df), strict)


def find_missing_headers(files_df: DataFrame) -> DataFrame:
    """Return the reports that lack required headers, with those headers listed in ``missing``."""
    missing_headers = array_except(
        lit(list(exports.ORDER_CSV_LAYOUT.values())), "header"
    ).alias("missing")
    return (
        _with_header(files_df)
        .select("report_id", missing_headers)
        .where(size("missing") > 0)
    )


def read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`report_files` for a file or directory, but with only each file's first line as its body.

    A multi-file scan cannot skip the remainder of a file. Up to ``_MAX_SEPARATE_SCANS`` files are therefore
    scanned separately, so that each scan stops after one line regardless of file size.
    """
    first_splits_df = _filter_first_splits(
        spark.read.text(literal(path), **_CSV_FILE_OPTIONS)
    )
    if 0 < len(uris := first_splits_df.inputFiles()) <= _MAX_SEPARATE_SCANS:
        scans = (
            spark.read.options(**_NO_GLOB_OPTIONS).text(unquote(uri)) for uri in uris
        )
        # Coalesce to a single task so that the limit is reached before the other splits are opened.
        first_splits_df = union_by_name(
            *(_filter_first_splits(scan).coalesce(1).limit(1) for scan in scans)
        )
    grouped_by_file = first_splits_df.withColumn(
        "place", monotonically_increasing_id()
    ).groupBy(
        col("file_path").alias("report_id"),
        col("file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
    )
    return grouped_by_file.agg(
        min_by("value", "place").cast("binary").alias("body")
    ).withColumn("status", lit(200))


def read_splittable_lines(
    path: str, headers_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Read typed lines from the files at ``path`` that have a valid header in ``headers_df``.

    ``headers_df`` comes from :func:`read_header_lines`. Fields must not contain line breaks, so that Spark
    can split files of any size at line boundaries and read them in parallel. Lines are not numbered, and
    whitespace-only lines are treated as blank.
    """
    # With a delimiter that never occurs, the CSV reader returns whole lines and skips each file's header.
    lines_df = headers_df.sparkSession.read.csv(
        literal(path),
        "record string",
        sep=f"\x1f{uuid.uuid4().hex}",
        quote="",
        header=True,
        **_CSV_FILE_OPTIONS,
    )
    non_empty_df = lines_df.where(~col("record").rlike(rf"\A{_EMPTY_RECORD}"))
    layouts_df = _filter_readable_files(headers_df).select(
        "report_id", "fetched_at", "positions"
    )
    records_df = join_on(
        non_empty_df.selectExpr("_metadata.file_path AS report_id", "record"),
        layouts_df,
        ["report_id"],
    )
    rows_df = records_df.withColumn("cells", _split_record_once(col("record")))
    return exports.parse_typed_columns(
        exports.map_cells_to_columns(
            rows_df, exports.ORDER_CSV_LAYOUT, keep=["report_id", "fetched_at"]
        ),
        strict,
    )


def _filter_first_splits(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.*", "value").where("file_block_start = 0")


def _filter_readable_files(files_df: DataFrame) -> DataFrame:
    readable_df = _with_header(files_df.where(is_downloaded())).where(
        exports.has_headers(exports.ORDER_CSV_LAYOUT)
    )
    return readable_df.withColumn(
        "positions", exports.get_header_positions(exports.ORDER_CSV_LAYOUT)
    )


def _body_as_string() -> Column:
    return col("body").cast("string")


def _with_header(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "header", _split_record_once(regexp_extract(_body_as_string(), _HEADER, 1))
    )


def _split_record_once(record: Column) -> Column:
    """Split a record into cells. Wrapping the split in a generator stops downstream filters from re-evaluating it."""
    fields = regexp_extract_all(concat(lit(","), record), lit(_NEXT_FIELD))
    cells = when(record.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(record, ",")
    )
    return explode(array(cells))


def _unquote_field(field: Column) -> Column:
    unescaped_text = replace(
        regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
    )
    trailing_text = regexp_replace(field, _QUOTED_FIELD, "")
    return when(field.startswith('"'), concat(unescaped_text, trailing_text)).otherwise(
        field
    )
