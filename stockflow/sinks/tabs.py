"""Sink for tabbed reports: one CSV directory per tab, plus a table of contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    replace,
    translate,
    url_encode,
)

from stockflow.functions.quantities import coalesce_zero
from stockflow.sinks.tables import Load

TABS_OUTPUT = "tabs"
CONTENTS_OUTPUT = "contents"

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TAB_KEY = ["report", "tab"]


def write_tabs(
    load: Load, df: DataFrame, routes_df: DataFrame, sort_columns: list[str]
) -> DataFrame:
    """Write one directory per route under ``tabs`` and return the table of contents listing them.

    Each tab has one or more part files, each with a header. Read in file name order, the rows are
    sorted by ``sort_columns``. An empty tab has a single header-only part file.
    """
    encoded_keys = {name: _encode_folder_name(name) for name in _TAB_KEY}
    partition_path = format_string("report=%s/tab=%s", *encoded_keys.values())
    contents_df = load.write_output(
        CONTENTS_OUTPUT,
        _build_table_of_contents(df, routes_df).withColumn("folder", partition_path),
    )

    df = df.withColumns(encoded_keys)
    sort_by_tab(df, sort_columns).write.partitionBy(*_TAB_KEY).csv(
        load / TABS_OUTPUT, header=True, **CSV_OPTIONS
    )

    header_columns = {name: lit(name) for name in df.columns if name not in _TAB_KEY}
    empty_tabs_df = (
        contents_df.where(col("row_count") == 0)
        .select(_TAB_KEY)
        .withColumns(encoded_keys | header_columns)
    )
    empty_tabs_df.write.partitionBy(*_TAB_KEY).csv(
        load / TABS_OUTPUT, mode="append", **CSV_OPTIONS
    )
    return contents_df


def sort_by_tab(df: DataFrame, sort_columns: list[str]) -> DataFrame:
    return df.repartitionByRange(*_TAB_KEY, *sort_columns).sortWithinPartitions(
        *_TAB_KEY, *sort_columns
    )


def _build_table_of_contents(df: DataFrame, routes_df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(*_TAB_KEY).count()
    return (
        routes_df.join(counts_df, _TAB_KEY, "left")
        .select("report", "tab_order", "tab", coalesce_zero("count").alias("row_count"))
        .repartition("report")
        .sortWithinPartitions("report", "tab_order", "tab")
    )


def _encode_folder_name(column: str) -> Column:
    """Encode a directory name as ASCII, since a JVM without a UTF-8 locale cannot create non-ASCII paths.

    Uses URL encoding with ``~`` instead of ``%``, which Spark would double-escape.
    """
    return replace(translate(url_encode(column), "%+", "~ "), lit("*"), lit("~2A"))
