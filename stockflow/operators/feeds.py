"""Transformations for the two cursor-based feeds: the report index and the inbound records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
    when,
)

from stockflow.functions.dates import iso_time
from stockflow.functions.quantities import coalesce_zero
from stockflow.operators.graph import resolve_chains
from stockflow.operators.joins import join_on, union_by_name
from stockflow.schemas import BATCH_KEY
from stockflow.sources import responses
from stockflow.sources.csv_reports import is_downloaded

INBOUND_RECORD = ["sku", "qty", "batch", "created"]


def find_failed_polls(feed_responses: DataFrame, endpoint: str) -> DataFrame:
    """Return a feed's failed or invalid responses. An empty result list is not a failure."""
    failed_polls = responses.rejected(
        responses.feed(feed_responses, endpoint),
        responses.parse_array_elements().isNotNull(),
    )
    return failed_polls.select(
        "response_id", "request_key", "fetched_at", "status", "reason"
    )


def first_reports(feed_responses: DataFrame) -> DataFrame:
    """Return the first report listed in each index poll, which is not necessarily the latest."""
    polls = responses.feed(feed_responses, "reports")
    return polls.select(
        "response_id", responses.extract_first_report_id().alias("report_id")
    )


def get_selected_files(
    selected_reports: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Filter ``report_files`` to the selected reports, without duplicating rows."""
    return report_files.join(
        selected_reports.select("report_id").distinct(), "report_id", "left_semi"
    )


def find_failed_downloads(
    selected_reports: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Return the selected reports that were not downloaded, with the status of the attempt, if any."""
    downloads = report_files.select(
        "report_id", "status", is_downloaded().alias("downloaded")
    )
    report_statuses = (
        selected_reports.select("report_id")
        .dropna()
        .distinct()
        .join(downloads, "report_id", "left")
    )
    return report_statuses.where(~col("downloaded").eqNullSafe(True)).drop("downloaded")


def get_download_outcomes(
    selected_reports: DataFrame, saved_files: DataFrame
) -> DataFrame:
    """Return each poll's download outcome, with the size and SHA-256 digest of the saved file."""
    digests = saved_files.select(
        "report_id",
        length("body").cast("bigint").alias("byte_count"),
        sha2("body", 256).alias("sha256"),
    )
    outcome = (
        when(isnull("report_id"), "no_report")
        .when(isnull("sha256"), "download_failed")
        .otherwise("saved")
    )
    return selected_reports.join(digests, "report_id", "left").select(
        "response_id", "report_id", outcome.alias("outcome"), "byte_count", "sha256"
    )


def get_reports_after(
    feed_responses: DataFrame, cursor: str | None = None
) -> DataFrame:
    """Return reports created after the ISO timestamp ``cursor``, which defaults to each poll's own cursor."""
    cutoff = (
        iso_time(col("request_key"))
        if cursor is None
        else lit(cursor).cast("timestamp_ntz")
    )
    reports = responses.parse_report_entries(feed_responses).withColumn(
        "created", iso_time(col("created"))
    )
    return reports.where(col("created") > cutoff).drop("request_key")


def with_download_flag(reports: DataFrame, report_files: DataFrame) -> DataFrame:
    """Add a ``downloaded`` flag indicating whether each report's file was downloaded."""
    downloaded_reports = report_files.where(is_downloaded()).select(
        "report_id", lit(True).alias("downloaded")
    )
    return join_on(reports, downloaded_reports, ["report_id"], "left").fillna(
        {"downloaded": False}
    )


def inbound_records(
    feed_responses: DataFrame, since_id: int | None = None
) -> DataFrame:
    """Return all inbound records with an id, including duplicates, optionally only those after ``since_id``."""
    inbound_id = col("inbound_id")
    id_filter = inbound_id.isNotNull() if since_id is None else inbound_id > since_id
    return (
        responses.parse_inbound_entries(feed_responses)
        .where(id_filter)
        .drop("request_key")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record and ``times_seen`` per inbound id. The output can be reused as input."""
    times_seen = "times_seen" if "times_seen" in records.columns else lit(1)
    return (
        records.groupBy("inbound_id")
        .agg(
            F.max(struct("response_id", "pos", *INBOUND_RECORD)).alias("newest"),
            F.sum(times_seen).alias("times_seen"),
        )
        .select("inbound_id", "newest.*", "times_seen")
    )


def reconcile_feed_with_export(
    feed_responses: DataFrame, inbound_lines: DataFrame
) -> DataFrame:
    """Compare units received per batch between the feed and the export, with the result in ``finding``."""
    records = get_latest_records(inbound_records(feed_responses))
    feed_qty = col("feed_qty")
    export_qty = col("export_qty")
    finding = (
        when(export_qty.isNull(), "feed_only")
        .when(feed_qty.isNull(), "export_only")
        .when(feed_qty == export_qty, "equal")
        .otherwise("qty_differs")
    )
    return (
        union_by_name(
            records.select(*BATCH_KEY, coalesce_zero("qty").alias("feed_qty")),
            inbound_lines.select(*BATCH_KEY, coalesce_zero("qty").alias("export_qty")),
        )
        .groupBy(*BATCH_KEY)
        .agg(F.sum(feed_qty).alias("feed_qty"), F.sum(export_qty).alias("export_qty"))
        .withColumn("finding", finding)
    )


def find_cursor_chains(feed_responses: DataFrame) -> DataFrame:
    """Find contiguous cursor chains in the inbound feed, linking each cursor to the highest id it returned."""
    cursor = regexp_extract("request_key", r"\A\d+\z", 0).try_cast("bigint")
    edges = (
        responses.parse_inbound_entries(feed_responses)
        .groupBy(cursor.alias("cursor"))
        .agg(F.max("inbound_id").alias("highest_id"))
        .where(col("highest_id") > col("cursor"))
    )
    return resolve_chains(edges).toDF("start_cursor", "resume_cursor", "step_count")
