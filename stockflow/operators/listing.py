"""Operators for the paginated order listing.

Each run is read from page 0 up to its stop page: the first that is missing, invalid or short. A short
page is included; all pages after the stop page are ignored. Every function except
:func:`get_runs_in_period` takes the materialized result of
:func:`stockflow.sources.responses.parse_order_pages`, so each response body is parsed only once.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    try_add,
    when,
)

from stockflow.functions.dates import DateLike, as_date
from stockflow.functions.quantities import coalesce_zero
from stockflow.operators.joins import salted_join
from stockflow.sources import responses

PAGE_SIZE = 30
MAX_ORDERS = 10_000


def get_runs_in_period(
    order_pages: DataFrame, since: DateLike | None, until: DateLike | None
) -> DataFrame:
    """Return the runs that overlap ``[since, until)``, flagging fully contained runs as ``inside``."""
    since, until = (
        lit(str(as_date(day))).cast("date")
        for day in (since or date.min, until or date.max)
    )
    runs = order_pages.groupBy("run_id").agg(
        F.min("created_since").alias("start"), F.max("created_until").alias("end")
    )
    start, end = runs["start"], runs["end"]
    is_contained = (start >= since) & (end <= until)
    return runs.where((start < until) & (end > since)).select(
        "run_id", is_contained.alias("inside")
    )


def find_stop_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each run's ``stop_page``, ``stop_reason`` and number of ``usable_pages``.

    The candidates are page 0, every stored page and its successor. The stop page is the lowest
    candidate that is not full, which takes two aggregations and avoids sorting a run's pages.
    """
    page, size = col("page"), col("size")
    page_sizes = pages.select("run_id", "page", array_size("order_ids").alias("size"))
    candidates = (
        page_sizes.withColumn(
            "stop_page", explode(array(lit(0), page, try_add(page, lit(1))))
        )
        .where(col("stop_page") >= 0)
        .groupBy("run_id", "stop_page")
        .agg(
            bool_or(page == col("stop_page")).alias("stored"),
            F.max(when(page == col("stop_page"), size)).alias("size"),
        )
    )
    stop_reason = (
        when(~col("stored"), "missing")
        .when(size.isNull(), "failed")
        .when(size == 0, "empty")
        .when(size < page_size, "short")
    )
    stop = when(
        stop_reason.isNotNull(), struct("stop_page", stop_reason.alias("stop_reason"))
    )
    return (
        candidates.groupBy("run_id")
        .agg(F.min(stop).alias("stop"), count_if(size > 0).alias("usable_pages"))
        .select("run_id", "stop.*", "usable_pages")
    )


def get_accepted_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the pages before each run's stop page, plus the stop page itself if it is short."""
    last_page = col("stop_page") - (col("stop_reason") != "short").cast("int")
    last_pages = find_stop_pages(pages, page_size).select(
        "run_id", last_page.alias("last_page")
    )
    return salted_join(
        pages, last_pages, ["run_id"], "left_semi", where="page BETWEEN 0 AND last_page"
    )


def order_ids(
    pages: DataFrame, page_size: int = PAGE_SIZE, max_orders: int | None = None
) -> DataFrame:
    """Return run_id, page, pos and order_id for every listed order, including null and duplicate ids."""
    if max_orders is not None:
        return get_first_order_ids(pages, page_size, max_orders).drop("seq")
    return responses.explode_page_entries(get_accepted_pages(pages, page_size))


def get_first_order_ids(
    pages: DataFrame, page_size: int = PAGE_SIZE, max_orders: int = MAX_ORDERS
) -> DataFrame:
    """Return the first ``max_orders`` ids of each run, numbered from 1 in ``seq``."""
    # All pages but the last are full, so pages past the limit can be filtered out to keep the window small.
    pages_within_limit = pages.where(col("page") < math.ceil(max_orders / page_size))
    seq = row_number().over(Window.partitionBy("run_id").orderBy("page", "pos"))
    return (
        order_ids(pages_within_limit, page_size)
        .withColumn("seq", seq)
        .where(col("seq") <= max_orders)
    )


def count_ids_per_run(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Count the collected ``ids`` per run, returning 0 for runs without any."""
    runs = pages.select("run_id").distinct()
    id_counts = runs.join(ids.groupBy("run_id").count(), "run_id", "left")
    return id_counts.select("run_id", coalesce_zero("count").alias("id_count"))


def find_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages, excluding the empty page that marks the end of a listing."""
    return pages.where(isnotnull("reason")).select(
        "run_id", "page", "fetched_at", "status", "reason"
    )


def summarize_runs(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each run's stop page and reason, completeness flag, id counts and number of ignored pages."""
    id_counts = (
        order_ids(pages, page_size)
        .groupBy("run_id")
        .agg(
            count("*").alias("id_count"),
            countDistinct("order_id").alias("distinct_ids"),
        )
    )
    stop_reason = col("stop_reason")
    pages_ignored = (
        col("usable_pages") - col("stop_page") - (stop_reason == "short").cast("int")
    )
    return (
        find_stop_pages(pages, page_size)
        .join(id_counts, "run_id", "left")
        .select(
            "run_id",
            "stop_page",
            "stop_reason",
            (stop_reason.isin("short", "empty") & (pages_ignored == 0)).alias(
                "complete"
            ),
            coalesce_zero("id_count").alias("id_count"),
            coalesce_zero("distinct_ids").alias("distinct_ids"),
            pages_ignored.alias("pages_ignored"),
        )
    )
