import csv
from pathlib import Path

from stockflow.functions.text import RESTOCK_MARKER
from stockflow.operators.reports import (
    INBOUND_GROUP_KEY,
    RETURNS_GROUP_KEY,
    SALES_GROUP_KEY,
)
from stockflow.plans import reports
from stockflow.plans.steps.report_steps import sort_report_rows
from stockflow.sinks.tables import StoredTable
from stockflow.sinks.tabs import write_tabs
from stockflow.sources.warehouse import Warehouse
from stockflow.streaming.jobs import stream_sales_report
from tests.support import by_hand
from tests.support.files import order_line, workbook
from tests.support.tables import to_multiset, read_table

ROUTES = [
    {
        "report": "sales",
        "tab_order": 1,
        "tab": "Tonic 50/50",
        "match_on": "description",
        "match_value": "Tonic",
    },
    {
        "report": "sales",
        "tab_order": 2,
        "tab": "By SKU",
        "match_on": "sku",
        "match_value": "008",
    },
    {
        "report": "returns",
        "tab_order": 1,
        "tab": "Other report",
        "match_on": "sku",
        "match_value": "007",
    },
]
HEADER = ["sku", "description", "batch", "qty"]


def read_tabs(spark, output, report="sales"):
    """Map each tab name to its header followed by its rows, reading the CSV files in name order."""
    table = StoredTable(spark, output)
    (location,) = table.locations("tabs")
    tabs = {}
    for entry in table.read("contents").where(f"report = '{report}'").collect():
        assert entry.folder.isascii()
        for path in sorted(Path(location, entry.folder).glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as csv_file:
                header, *rows = csv.reader(csv_file)
            tabs.setdefault(entry.tab, [header]).extend(rows)
    return tabs


def assert_report_matches(result_df, folder, report, lines, keys):
    expected = by_hand.compute_tab_totals(folder, report, lines, keys)
    assert expected and to_multiset(result_df) == to_multiset(
        by_hand.select_columns(expected, result_df.columns)
    )


def fill_nulls_with_empty(line, *columns):
    return line | {column: line[column] or "" for column in columns}


def test_batch_and_streaming_sales_reports_match_python_reference(spark, data_dir):
    lines = [
        line
        for line in by_hand.read_workbook_lines(data_dir, "sales")
        if all(map(line.get, SALES_GROUP_KEY))
    ]
    assert_report_matches(
        reports.sales_report(spark, data_dir), data_dir, "sales", lines, SALES_GROUP_KEY
    )
    assert_report_matches(
        stream_sales_report(spark, data_dir), data_dir, "sales", lines, SALES_GROUP_KEY
    )


def test_inbound_report_matches_python_reference(spark, data_dir):
    product_names = dict(
        by_hand.select_columns(
            read_table(data_dir, "products"), ["sku", "product_name"]
        )
    )
    lines = [
        fill_nulls_with_empty(line, "sku", "batch")
        | {"description": product_names.get(line["sku"], "")}
        for line in by_hand.read_workbook_lines(data_dir, "inbound")
    ]
    assert_report_matches(
        reports.inbound_report(spark, data_dir),
        data_dir,
        "inbound",
        lines,
        INBOUND_GROUP_KEY,
    )


def test_returns_report_matches_python_reference(spark, data_dir):
    lines = [
        fill_nulls_with_empty(line, "description", "batch")
        for line in by_hand.read_workbook_lines(data_dir, "returns")
        if line["sku"] and RESTOCK_MARKER in (line["sellable"] or "")
    ]
    assert_report_matches(
        reports.returns_report(spark, data_dir),
        data_dir,
        "returns",
        lines,
        RETURNS_GROUP_KEY,
    )


def test_tabs_are_sorted_and_overwritten_on_rerun(spark, land, output, tmp_path):
    lines = [
        order_line(sku="008", qty=5),
        order_line(batch=' L"2, ', qty=None),
        order_line(qty=2),
        order_line(qty=3, status="cancelled"),
        order_line(batch=None),
        order_line(description="tonic"),
    ]
    workbooks = [
        workbook("a", "sales", lines),
        workbook("junk", "sales", content=b"?"),
        workbook("b", "orders", lines),
    ]
    folder = land(workbooks=workbooks, report_routes=ROUTES)
    reports.sales_report(spark, folder, output)
    table = StoredTable(spark, output)
    row_in_both_tabs = ["008", "Tonic", "L1", "5"]
    assert read_tabs(spark, output) == {
        "Tonic 50/50": [
            HEADER,
            ["007", "Tonic", ' L"2, ', "0"],
            ["007", "Tonic", "L1", "5"],
            row_in_both_tabs,
        ],
        "By SKU": [HEADER, row_in_both_tabs],
    }
    assert to_multiset(table.read("rejected").select("outcome")) == to_multiset(
        [("unreadable",)]
    )

    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    (input_dir / "Sales 2024-06-24.xlsx").write_bytes(
        workbook("c", "sales", [order_line()])["file_bytes"]
    )
    reports.publish_sales_report(
        str(input_dir), Warehouse(spark, folder).routes(), output
    )
    assert read_tabs(spark, output) == {
        "Tonic 50/50": [HEADER, ["007", "Tonic", "L1", "1"]],
        "By SKU": [HEADER],
    }
    assert table.read("contents").collect() == [
        ("sales", 1, "Tonic 50/50", 1, "report=sales/tab=Tonic 50~2F50"),
        ("sales", 2, "By SKU", 0, "report=sales/tab=By SKU"),
    ]
    assert table.read("rejected").isEmpty()


def test_keep_null_keys_retains_sales_with_null_batch(spark, land):
    folder = land(
        workbooks=[workbook("a", "sales", [order_line(batch=None)])],
        report_routes=ROUTES,
    )
    report_df = reports.sales_report(spark, folder, keep_null_keys=True)
    assert report_df.collect() == [("Tonic 50/50", "007", "Tonic", None, 1)]


def test_large_tab_is_written_as_ordered_part_files(spark, configure, land, output):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr(
        "'sales' AS report", "'By SKU' AS tab", "id * 7 % 500 AS row_no"
    )
    routes = Warehouse(spark, land(report_routes=ROUTES[1:2])).routes()
    with StoredTable(spark, output).replace() as load:
        write_tabs(load, df, routes, ["row_no"])
    assert len(list(Path(output).rglob("*.csv"))) > 4
    assert read_tabs(spark, output) == {
        "By SKU": [["row_no"], *([str(row_no)] for row_no in range(500))]
    }


def test_history_tabs_are_sorted_by_row_number(spark, awkward_dir, output):
    rows = reports.history_reports(spark, awkward_dir, output).collect()
    for report in ("sales", "inbound", "returns"):
        tabs = read_tabs(spark, output, report)
        assert len(tabs) == 8
        for tab, (header, *lines) in tabs.items():
            row_count = sum(row[:2] == (report, tab) for row in rows)
            assert header[0] == "row_no" and [int(line[0]) for line in lines] == list(
                range(1, row_count + 1)
            )


def test_report_rows_are_sorted_by_tab_and_group_key(spark, land):
    keys = [("008", "L2"), ("007", "b"), ("008", "L10"), ("007", "C")]
    lines = [
        {"sku": sku, "description": "Tonic", "batch": batch} for sku, batch in keys
    ]
    rows = sort_report_rows(
        spark, land(order_lines=lines, report_routes=ROUTES)
    ).collect()
    assert [(row.tab, row.batch) for row in rows] == [
        *(("By SKU", batch) for batch in ("L10", "L2")),
        *(("Tonic 50/50", batch) for batch in ("C", "b", "L10", "L2")),
    ]
