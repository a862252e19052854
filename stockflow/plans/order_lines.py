"""Jobs that load, upsert and audit the order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockflow.operators import cleaning, merge, order_lines
from stockflow.operators.joins import union_by_name
from stockflow.plans.feeds import save_first_reports
from stockflow.schemas import LINE_KEY, ORDER_LINE_COLUMNS
from stockflow.sinks.named import open_table
from stockflow.sinks.tables import PARTITION_COLUMN, StoredTable
from stockflow.sources import csv_reports
from stockflow.sources.warehouse import Warehouse
from stockflow.sources.workbooks import (
    has_accepted_files,
    parse_first_sheets,
    rejected_files,
    parse_sheet_lines,
    read_workbook_files,
)
from stockflow.storage import (
    Folder,
    MaterializeFn,
    resolve_output_folder,
    scratch,
    staged,
)


class LoadRejectedError(ValueError):
    """Raised when the input files fail validation. The target table is left unchanged."""


def with_month_partition(lines: DataFrame) -> DataFrame:
    """Add the order month as the partition column, so that a merge can rewrite individual months."""
    return lines.withColumn(PARTITION_COLUMN, merge.order_month())


def reload_table(
    spark: SparkSession,
    workbooks: DataFrame | str,
    target: str,
    keep_null_keys: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the table at ``target`` with the consolidated lines from a table or folder of workbooks.

    Rejected files are listed in the ``rejected`` output. With ``strict``, the whole reload fails
    if no file is accepted, or if a date or quantity cannot be parsed.
    """
    parsed_sheets = parse_first_sheets(read_workbook_files(spark, workbooks, "orders"))
    with staged(parsed_sheets) as sheets, open_table(spark, target).replace() as load:
        if strict and not has_accepted_files(sheets):
            raise LoadRejectedError("No order workbook was accepted.")
        lines = order_lines.consolidate_lines(
            parse_sheet_lines(sheets, "orders", strict), keep_null_keys=keep_null_keys
        )
        return load.write(
            with_month_partition(lines),
            rejected=rejected_files(sheets),
            merged=create_empty_merge_log(spark),
        )


def load_export(
    spark: SparkSession,
    path: str,
    target: str,
    multiline: bool = True,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Overwrite the table at ``target`` with the consolidated lines from a CSV export or a folder of exports.

    Without ``multiline``, fields must not contain line breaks, and files of any size are split across tasks.
    With it, each file must fit in one task. A missing header fails the load.
    """
    with scratch() as materialize, open_table(spark, target).replace() as load:
        files = _read_report_files(spark, path, multiline, materialize)
        if files.isEmpty():
            raise LoadRejectedError(f"There is no CSV file with a header at {path}.")
        if invalid_file := csv_reports.find_missing_headers(files).first():
            raise LoadRejectedError(
                f"{invalid_file.report_id} lacks the header {', '.join(invalid_file.missing)}."
            )
        lines = (
            csv_reports.report_lines(files)
            if multiline
            else csv_reports.read_splittable_lines(path, files)
        )
        lines = order_lines.consolidate_lines(lines, keep_null_keys=keep_null_keys)
        return load.write(
            with_month_partition(lines), merged=create_empty_merge_log(spark)
        )


def merge_reports(
    spark: SparkSession,
    reports: DataFrame | str,
    target: str,
    base: DataFrame | None = None,
    strict: bool = False,
    null_safe: bool = False,
    keep_null_keys: bool = False,
    skip_merged: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Upsert a table or folder of CSV reports into the table at ``target``, and return the table.

    For a folder target, only month partitions with updates or inserts are rewritten. If ``base`` is given,
    the reports are merged into it instead and the result overwrites the table. Unreadable files go to the
    ``rejected`` output and conflicting lines to ``conflicts``; with ``strict``, any conflict fails the whole
    merge. The ``merged`` output logs the reports merged since the last rebuild, and ``skip_merged`` skips
    them. See :func:`load_export` for ``multiline``. A failed run leaves the table unchanged.
    """
    table = open_table(spark, target)
    report_key = order_lines.FILE_ORDER
    in_place = base is None and table.has_parts()
    merge_log = (
        table.read("merged")
        if base is None and table.has_output("merged")
        else create_empty_merge_log(spark)
    )
    with scratch() as materialize, (
        table.patch() if in_place else table.replace()
    ) as load:
        files = _read_report_files(spark, reports, multiline, materialize)
        if skip_merged:
            files = files.join(merge_log, report_key, "left_anti")
        lines = (
            csv_reports.report_lines(files)
            if multiline
            else csv_reports.read_splittable_lines(reports, files)
        )
        current_lines = table.read() if base is None else base
        merge_plan = merge.MergePlan.of(
            current_lines,
            merge.get_latest_lines(lines, keep_null_keys),
            null_safe,
            materialize,
        )
        if strict and (conflict_count := merge_plan.conflicts().count()):
            raise merge.MergeConflictError(
                f"{conflict_count} reported lines compete for stored lines."
            )
        load.write(
            with_month_partition(
                merge_plan.applied_to(
                    table.read_parts(merge_plan.touched_months())
                    if in_place
                    else current_lines
                )
            ),
            rejected=csv_reports.get_rejected_files(files),
            conflicts=merge_plan.conflicts(),
            merged=union_by_name(
                merge_log, files.where(col("status") == 200).select(report_key)
            ).distinct(),
        )
    return table.read()


def create_empty_merge_log(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the schema of the ``merged`` output."""
    return spark.sql(
        "SELECT CAST(NULL AS timestamp_ntz) AS fetched_at, CAST(NULL AS string) AS report_id LIMIT 0"
    )


def refresh_table(
    workbooks: DataFrame | str,
    feed_responses: DataFrame,
    report_files: DataFrame,
    target: str,
    run: str | None = None,
) -> DataFrame:
    """Reload from workbooks, select reports from the index and merge them, as one resumable ``run``.

    Each stage checkpoints its result under ``<target>/_refreshes/<run>/``, and rerunning with the same
    ``run`` skips completed stages. If ``run`` is omitted, runs are numbered: the latest is resumed if
    incomplete, otherwise a new one starts. Only the last stage modifies the target table. It always
    starts from the reloaded lines, so it is idempotent.
    """
    spark = report_files.sparkSession
    runs_folder = Folder(spark, f"{target}/_refreshes")
    if run is None:
        last_run = max(
            (int(name) for name in runs_folder.names() if name.isdecimal()), default=1
        )
        run = str(
            last_run + StoredTable(spark, runs_folder / f"{last_run}/merged").exists()
        )
    reload_checkpoint, reports_checkpoint, merge_checkpoint = (
        StoredTable(spark, runs_folder / f"{run}/{name}")
        for name in ("reloaded", "picked", "merged")
    )
    if not reload_checkpoint.exists():
        reload_table(spark, workbooks, reload_checkpoint.path)
    if not reports_checkpoint.exists():
        save_first_reports(feed_responses, report_files, reports_checkpoint.path)
    if not merge_checkpoint.exists():
        reports = reports_checkpoint.read()
        merge_reports(spark, reports, target, base=reload_checkpoint.read())
        with merge_checkpoint.replace() as load:
            load.write(reports.select("report_id"))
    return StoredTable(spark, target).read()


def reload_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_null_keys: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the order-line table from the order workbooks."""
    workbooks = Warehouse(spark, data_dir).table("workbooks")
    return reload_table(
        spark,
        workbooks,
        resolve_output_folder(spark, output, "order_lines"),
        keep_null_keys,
        strict,
    )


def upsert_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    null_safe: bool = False,
    skip_merged: bool = False,
) -> DataFrame:
    """Upsert the CSV reports into the order-line table, seeding it from the landed order lines if it does not exist."""
    warehouse = Warehouse(spark, data_dir)
    target = resolve_output_folder(spark, output, "order_lines")
    base = None if open_table(spark, target).exists() else warehouse.order_lines()
    return merge_reports(
        spark,
        warehouse.table("report_files"),
        target,
        base,
        strict,
        null_safe,
        skip_merged=skip_merged,
    )


def refresh_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Reload the order-line table and merge the selected reports into it, resuming an interrupted run."""
    warehouse = Warehouse(spark, data_dir)
    inputs = map(warehouse.table, ("workbooks", "feed_responses", "report_files"))
    return refresh_table(
        *inputs, resolve_output_folder(spark, output, "order_lines"), run
    )


def upsert_change_log(
    spark: SparkSession, data_dir: str, null_safe: bool = False
) -> DataFrame:
    """Preview the upsert's updates, inserts and conflicts without writing a table."""
    warehouse = Warehouse(spark, data_dir)
    target = warehouse.order_lines()
    return merge.MergePlan.of(
        target, merge.get_latest_lines(_load_report_lines(warehouse)), null_safe
    ).change_log(target)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per report, the target lines that match more than one update."""
    warehouse = Warehouse(spark, data_dir)
    return merge.find_file_conflicts(
        _load_report_lines(warehouse), warehouse.order_lines()
    )


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every order line from the reports."""
    return order_lines.build_line_history(
        _load_report_lines(Warehouse(spark, data_dir))
    )


def validate_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid order lines to the table and invalid ones to the ``quarantine`` output, and return the latter."""
    lines = (
        Warehouse(spark, data_dir)
        .order_lines()
        .select(*ORDER_LINE_COLUMNS, "remark", "loaded_at")
    )
    valid_lines, invalid_lines = order_lines.validate(lines)
    table = StoredTable(
        spark, resolve_output_folder(spark, output, "validated_order_lines")
    )
    with table.replace() as load:
        load.write(valid_lines, quarantine=invalid_lines)
    return table.read("quarantine").select(*ORDER_LINE_COLUMNS, "reasons")


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with a duplicate line key."""
    return cleaning.find_duplicate_rows(
        Warehouse(spark, data_dir).order_lines().select(ORDER_LINE_COLUMNS), LINE_KEY
    )


def singleton_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose line key occurs exactly once."""
    return cleaning.find_unique_rows(
        Warehouse(spark, data_dir).order_lines().select(ORDER_LINE_COLUMNS), LINE_KEY
    )


def consolidate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by line key, keeping and flagging those that a reload would drop."""
    return order_lines.audit_consolidation(Warehouse(spark, data_dir).order_lines())


def _read_report_files(
    spark: SparkSession, source: DataFrame | str, multiline: bool, keep: MaterializeFn
) -> DataFrame:
    """Read the report files in full if ``multiline``; otherwise read only their headers, for a later split read."""
    return (
        csv_reports.report_files(spark, source)
        if multiline
        else keep(csv_reports.read_header_lines(spark, source))
    )


def _load_report_lines(warehouse: Warehouse) -> DataFrame:
    return csv_reports.report_lines(warehouse.table("report_files"))
