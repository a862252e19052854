from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.operators import cleaning, joins, merge
from stockflow.plans import feeds, order_lines
from stockflow.plans.steps.order_line_steps import sink_replace, sink_upsert
from stockflow.schemas import ORDER_LINE_COLUMNS
from stockflow.sinks.tables import StoredTable
from stockflow.sources import csv_reports
from stockflow.sources.exports import ORDER_CSV_LAYOUT
from stockflow.storage import get_shared_root, stage
from tests.support import by_hand
from tests.support.files import (
    to_csv_bytes,
    build_sheet_rows,
    order_line,
    report,
    response,
    workbook,
)
from tests.support.metrics import get_scan_row_counts
from tests.support.tables import to_multiset, read_table, run_sql


def stored(*lines):
    return to_multiset(
        [
            [
                by_hand.parse_cell(name, line[name] and str(line[name]))
                for name in ORDER_LINE_COLUMNS
            ]
            for line in lines
        ]
    )


def get_selected_report_files(folder):
    selected_ids = {
        report_id
        for (report_id,) in run_sql(folder, "SELECT report_id FROM first_reports")[1]
    }
    return [
        file
        for file in read_table(folder, "report_files")
        if file["report_id"] in selected_ids
    ]


def stop(*_, **__):
    raise InterruptedError


def test_reload_and_refresh_match_python_reference(spark, data_dir):
    reloaded = by_hand.consolidate(by_hand.read_workbook_lines(data_dir, "orders"))
    assert to_multiset(order_lines.reload_order_lines(spark, data_dir)) == to_multiset(
        by_hand.select_columns(reloaded, ORDER_LINE_COLUMNS)
    )
    assert to_multiset(order_lines.refresh_order_lines(spark, data_dir)) == to_multiset(
        by_hand.merge(reloaded, get_selected_report_files(data_dir))
    )


def test_upsert_into_stored_table_matches_python_reference(spark, sample_dir):
    columns, rows = run_sql(sample_dir, "SELECT * FROM plain_order_lines")
    target = by_hand.consolidate([dict(zip(columns, row)) for row in rows])
    assert to_multiset(sink_upsert(spark, sample_dir)) == to_multiset(
        by_hand.merge(target, get_selected_report_files(sample_dir))
    )


def test_reload_sums_duplicates_and_drops_duplicates_with_null_keys(
    spark, land, output
):
    duplicated_lines = [
        order_line(qty=2),
        order_line(best_before=None),
        order_line(batch=None),
        order_line(sku="x", qty=None),
    ]
    unique_lines = [
        order_line(order_no="B", batch=None),
        order_line(order_no="C", qty=None),
    ]
    folder = land(
        workbooks=[
            workbook("a", "orders", duplicated_lines + unique_lines),
            workbook("copy", "orders", duplicated_lines),
        ]
    )
    expected = stored(
        order_line(qty=4),
        order_line(best_before=None, qty=2),
        order_line(sku="x", qty="0"),
        *unique_lines,
    )
    for _ in range(2):
        order_lines.reload_order_lines(spark, folder, output)
        assert to_multiset(StoredTable(spark, output).read()) == expected
    with_null_keys_df = order_lines.reload_order_lines(
        spark, folder, keep_null_keys=True
    )
    assert to_multiset(with_null_keys_df) == expected + stored(
        order_line(batch=None, qty=2)
    )


def test_strict_reload_rejects_unparseable_cell(spark, land, output):
    folder = land(workbooks=[workbook("a", "orders", [order_line(ship_date=None)])])
    order_lines.reload_order_lines(spark, folder, output, strict=True)
    land(workbooks=[workbook("b", "orders", [order_line(ship_date="soon")])])
    with pytest.raises(Exception, match="Cannot read 'soon' as ship_date"):
        order_lines.reload_order_lines(spark, folder, output, strict=True)
    assert to_multiset(StoredTable(spark, output).read()) == stored(
        order_line(ship_date=None)
    )


@pytest.fixture
def upsert(spark, land, output):
    """Return a factory that loads the target lines, lands the source lines as a report and returns the upsert job."""

    def prepare_upsert(target, source):
        folder = land(
            workbooks=[workbook("a", "orders", target)],
            report_files=[report("R", source)],
        )
        order_lines.reload_order_lines(spark, folder, output)
        return lambda **options: order_lines.upsert_order_lines(
            spark, folder, output, **options
        )

    return prepare_upsert


def test_upsert_updates_matches_inserts_new_rows_and_records_conflicts(
    spark, upsert, output
):
    updated_values = {"ship_date": None, "status": "queued", "qty": 9}
    conflicts = [
        order_line(order_no="split", ship_date=day)
        for day in ("2024-06-05", "2024-06-06")
    ]
    inserts = [line | {"order_no": "fresh"} for line in conflicts]
    matched = [
        order_line(),
        order_line(description="second row"),
        order_line(best_before=None),
    ]
    unchanged = [
        order_line(order_no="split"),
        order_line(order_no="old"),
        order_line(batch=None),
    ]
    updates = [
        order_line(order_date="2020-01-01", description="ignored", **updated_values),
        order_line(best_before=None, **updated_values),
    ]

    merged_df = upsert(
        matched + unchanged, [*updates, *conflicts, *inserts, order_line(batch=None)]
    )()
    assert to_multiset(merged_df) == stored(
        *(line | updated_values for line in matched),
        *unchanged,
        *inserts,
        order_line(batch=None),
    )
    assert to_multiset(
        StoredTable(spark, output).read("conflicts").select(ORDER_LINE_COLUMNS)
    ) == stored(*conflicts)


def test_null_safe_upsert_is_idempotent(upsert):
    run_upsert = upsert(
        [order_line(batch=None)], [order_line(batch=None, qty=5), order_line(sku=None)]
    )
    for _ in range(2):
        assert to_multiset(run_upsert(null_safe=True)) == stored(
            order_line(batch=None, qty=5), order_line(sku=None)
        )


def test_rejected_merge_leaves_table_and_files_unchanged(spark, upsert, output):
    run_upsert = upsert(
        [order_line()],
        [order_line(status="a"), order_line(status="b"), order_line(order_no="new")],
    )

    def list_files():
        return {*Path(output).rglob("*"), *Path(get_shared_root(spark)).iterdir()}

    files_before = list_files()
    with pytest.raises(merge.MergeConflictError):
        run_upsert(strict=True)
    assert list_files() == files_before
    assert to_multiset(StoredTable(spark, output).read()) == stored(order_line())


def test_upsert_uses_latest_file_containing_key_after_consolidation(spark, land):
    dropped_by_consolidation = [order_line(ship_date=None)] * 2
    folder = land(
        report_files=[
            report("R9", [order_line(qty=1)], fetched_at=datetime(2024, 6, 1)),
            report("R2", [order_line(qty=3)], fetched_at=datetime(2024, 6, 2)),
            report("R1", [order_line(qty=2)], fetched_at=datetime(2024, 6, 2)),
            report("R3", dropped_by_consolidation, fetched_at=datetime(2024, 6, 3)),
        ]
    )
    assert to_multiset(order_lines.upsert_order_lines(spark, folder)) == stored(
        order_line(qty=3)
    )


def test_merge_reads_selected_reports_or_csv_directory(
    spark, land, upsert, output, tmp_path
):
    upsert([order_line()], [order_line(qty=2)])
    folder = land(
        feed_responses=[
            response(response_id, "", [{"Id": "R"}], endpoint="reports")
            for response_id in (1, 2)
        ]
    )
    feeds.fetch_first_report(spark, folder, str(tmp_path / "picks"))
    assert to_multiset(
        order_lines.merge_reports(spark, str(tmp_path / "picks"), output)
    ) == stored(order_line(qty=2))

    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "report.csv").write_bytes(
        report("", [order_line(ship_date=45470.5)])["body"]
    )
    assert order_lines.merge_reports(
        spark, str(tmp_path / "csv"), output
    ).first().ship_date == date(2024, 6, 27)


def test_refresh_resumes_after_each_stage(spark, land, output, monkeypatch):
    folder = land(
        workbooks=[workbook("a", "orders", [order_line()])],
        feed_responses=[
            response(1, "", [{"Id": "R1"}, {"Id": "R2"}], endpoint="reports")
        ],
        report_files=[
            report("R1", [order_line(qty=2), order_line(batch=None)]),
            report("R2", [order_line(qty=7)]),
        ],
    )
    stages = ["reload_table", "save_first_reports", "merge_reports"]
    for active_stage in stages[:-1]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            for stage in set(stages) - {active_stage}:
                patch.setattr(order_lines, stage, stop)
            order_lines.refresh_order_lines(spark, folder, output)
        assert not StoredTable(spark, output).exists()

    original_merge_reports = order_lines.merge_reports
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            order_lines,
            "merge_reports",
            lambda *args, **kwargs: stop(original_merge_reports(*args, **kwargs)),
        )
        order_lines.refresh_order_lines(spark, folder, output)

    for completed_stages, run_id in ((stages[:-1], None), (stages, "1")):
        for stage in completed_stages:
            monkeypatch.setattr(order_lines, stage, stop)
        refreshed_df = order_lines.refresh_order_lines(spark, folder, output, run_id)
        assert to_multiset(refreshed_df) == stored(
            order_line(qty=2), order_line(batch=None)
        )
    assert StoredTable(spark, f"{output}/_refreshes/1/merged").read().collect() == [
        ("R1",)
    ]


def test_second_refresh_loads_new_workbooks(spark, land, output):
    for expected_count, name in enumerate("ab", 1):
        folder = land(workbooks=[workbook(name, "orders", [order_line(order_no=name)])])
        assert (
            order_lines.refresh_order_lines(spark, folder, output).count()
            == expected_count
        )


def test_strict_reload_without_valid_files_preserves_table(
    spark, land, output, tmp_path
):
    order_lines.reload_order_lines(
        spark, land(workbooks=[workbook("a", "orders", [order_line()])]), output
    )
    (tmp_path / "2024-06-17.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(order_lines.LoadRejectedError):
        order_lines.reload_table(spark, str(tmp_path), output, strict=True)
    assert to_multiset(StoredTable(spark, output).read()) == stored(order_line())


def test_merge_rewrites_only_affected_month_partitions(spark, upsert, output):
    april, may, june = (
        order_line(order_no=month, order_date=f"2024-{month}-03")
        for month in ("04", "05", "06")
    )
    undated = order_line(order_no="new", order_date=None)
    table = StoredTable(spark, output)
    run_upsert = upsert(
        [april, may, june], [may | {"order_date": "2024-06-30", "qty": 5}, undated]
    )
    locations_before = set(table.locations())
    assert to_multiset(run_upsert()) == stored(april, may | {"qty": 5}, june, undated)
    assert {
        Path(folder).name for folder in set(table.locations()) - locations_before
    } == {"part=2024-05", "part=undated"}
    assert table.superseded() == list(locations_before - set(table.locations())) != []


def test_skip_merged_ignores_already_merged_reports(upsert, land):
    run_upsert = upsert([order_line()], [order_line(batch=None)])
    for _ in range(2):
        assert to_multiset(run_upsert(skip_merged=True)) == stored(
            order_line(), order_line(batch=None)
        )
    land(report_files=[report("S", [order_line(qty=3)])])
    assert to_multiset(run_upsert(skip_merged=True)) == stored(
        order_line(qty=3), order_line(batch=None)
    )


def test_large_merge_samples_target_for_hot_keys_once(upsert, configure, monkeypatch):
    run_upsert = upsert([order_line()], [order_line(qty=2)])
    calls = []
    original_hot_keys = joins.hot_keys
    for module in (joins, merge):
        monkeypatch.setattr(
            module,
            "hot_keys",
            lambda *args: calls.append(args) or original_hot_keys(*args),
        )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert to_multiset(run_upsert()) == stored(order_line(qty=2)) and len(calls) == 1


def test_sink_replace_is_idempotent(spark, land, output):
    folder = land(order_lines=[{"order_no": "A", "qty": 2}])
    for _ in range(2):
        sink_replace(spark, folder, output)
        assert StoredTable(spark, output).read().select(
            "order_no", "qty"
        ).collect() == [("A", 2)]


def test_split_read_of_large_export_matches_whole_file_read(
    spark, configure, output, tmp_path
):
    lines = [
        order_line(order_no=f"{n % 700:05d}", description=' "a", b\\ ', qty=n)
        for n in range(1000)
    ]
    (input_dir := tmp_path / "drop folder").mkdir()
    (input_dir / "all.csv").write_bytes(
        b"\xef\xbb\xbf"
        + report("", [*lines, {}, ORDER_CSV_LAYOUT])["body"]
        + b"\n#short"
    )
    (input_dir / "other order.csv").write_bytes(
        to_csv_bytes(
            build_sheet_rows(
                ORDER_CSV_LAYOUT, lines[:5], ["extra", *reversed(ORDER_CSV_LAYOUT)]
            )
        )
    )
    whole_file_rows = to_multiset(
        order_lines.load_export(spark, str(input_dir), output)
    )
    assert whole_file_rows.total() == 702

    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    scanned_df = csv_reports.read_splittable_lines(
        str(input_dir), stage(csv_reports.read_header_lines(spark, str(input_dir)))
    )
    assert scanned_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert (
        to_multiset(
            order_lines.load_export(spark, str(input_dir), output, multiline=False)
        )
        == whole_file_rows
    )
    merged_df = order_lines.merge_reports(
        spark, str(input_dir / "other order.csv"), output, multiline=False
    )
    assert merged_df.where("order_no = '00003'").first().qty == 3


@pytest.mark.parametrize("count", [1, 3])
def test_header_read_scans_only_first_line_of_each_file(
    spark, configure, tmp_path, count
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    for index in range(count):
        (tmp_path / f"{index}.csv").write_text(
            f"header {index}\n" + "some,line\n" * 1000
        )
    headers_df = csv_reports.read_header_lines(spark, str(tmp_path))
    assert sorted(row.body.decode() for row in headers_df.collect()) == [
        f"header {index}" for index in range(count)
    ]
    assert sum(get_scan_row_counts(headers_df)) == count


@pytest.mark.parametrize("empty_files", [1, 50])
def test_edge_case_paths_and_rows_load_regardless_of_file_count(
    spark, output, tmp_path, empty_files
):
    # The unusual file names and malformed files are synthetic.
    null_key_line = order_line(order_no=None, qty=None)
    csv_body = report("", [order_line(), {}, order_line(batch=None)])["body"]
    files = {
        "a b+%20é#.csv": b"\xef\xbb\xbf" + csv_body,
        "10:30/[1]{a,b}*\\.csv": csv_body,
        "value=1/a.csv": to_csv_bytes(
            build_sheet_rows(
                ORDER_CSV_LAYOUT,
                [order_line(), null_key_line],
                list(reversed(ORDER_CSV_LAYOUT)),
            )
        ),
        "a.csv": report("", [])["body"],
        "only a mark.csv": b"\xef\xbb\xbf",
        "notes.txt": b"no header",
    } | {f"empty {index}.csv": b"" for index in range(empty_files)}
    for name, body in files.items():
        (file := tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body)
    loaded_df = order_lines.load_export(
        spark, str(tmp_path / "drop"), output, multiline=False
    )
    assert to_multiset(loaded_df) == stored(order_line(qty=3), null_key_line)


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        ("a.txt", "", "no CSV file"),
        ("a.csv", "", "no CSV file"),
        (
            "a.csv",
            "\n" + ",".join(ORDER_CSV_LAYOUT.values()),
            "a.csv lacks the header OrderNummer",
        ),
    ],
)
def test_export_without_header_line_is_rejected(
    spark, output, tmp_path, name, text, complaint
):
    (tmp_path / name).write_text(text)
    with pytest.raises(order_lines.LoadRejectedError, match=complaint):
        order_lines.load_export(spark, str(tmp_path), output, multiline=False)


@pytest.mark.parametrize("multiline", [True, False])
def test_export_with_missing_column_is_rejected_with_column_name(
    spark, output, tmp_path, multiline
):
    (tmp_path / "a.csv").write_bytes(
        to_csv_bytes(
            build_sheet_rows(ORDER_CSV_LAYOUT, [order_line()], ORDER_LINE_COLUMNS[:-1])
        )
    )
    with pytest.raises(
        order_lines.LoadRejectedError, match="a.csv lacks the header OrderStatus"
    ):
        order_lines.load_export(spark, str(tmp_path / "a.csv"), output, multiline)
    assert not StoredTable(spark, output).exists()


def test_validation_routes_each_line_to_exactly_one_output(spark, awkward_dir, output):
    order_lines.validate_order_lines(spark, awkward_dir, output)
    valid, quarantined = (
        to_multiset(StoredTable(spark, output).read(name).select(ORDER_LINE_COLUMNS))
        for name in ("rows", "quarantine")
    )
    assert valid and not valid & quarantined
    assert valid + quarantined == to_multiset(
        run_sql(awkward_dir, "SELECT * FROM plain_order_lines")[1]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "", None]), st.none() | st.integers(-2, 2)),
        max_size=6,
    )
)
def test_duplicate_split_preserves_rows_and_consolidation_preserves_totals(spark, rows):
    lines_df = spark.createDataFrame(rows, "key string, qty bigint")
    duplicates_df = cleaning.find_duplicate_rows(lines_df, ["key"]).drop("copies")
    unique_df = cleaning.find_unique_rows(lines_df, ["key"])
    assert to_multiset(duplicates_df.union(unique_df)) == to_multiset(rows)

    consolidated_df = cleaning.consolidate(lines_df, ["key"]).drop("copies")
    assert to_multiset(
        cleaning.consolidate(consolidated_df, ["key"]).drop("copies")
    ) == (consolidated_rows := to_multiset(consolidated_df))
    assert sum(qty or 0 for _, qty in consolidated_rows) == sum(
        qty or 0 for _, qty in rows
    )
