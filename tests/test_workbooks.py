import random
import re

import pyarrow as pa
import pytest

from stockflow.plans import intake
from stockflow.plans.steps import order_line_steps, report_steps
from stockflow.schemas import ORDER_LINE_COLUMNS
from stockflow.sinks.tables import StoredTable
from stockflow.sources import workbooks, xlsx
from stockflow.sources.exports import ORDER_SHEET_LAYOUT
from stockflow.sources.warehouse import Warehouse
from tests.support import by_hand, files
from tests.support.tables import to_multiset, read_table


def unpack_workbook(content):
    batch = pa.RecordBatch.from_pylist(
        [{"file_path": "a.xlsx", "kind": "sales", "file_bytes": content}]
    )
    return pa.Table.from_batches(xlsx.unpack_workbooks(iter([batch]))).to_pylist()


def test_reads_shared_inline_and_formula_strings(spark, land):
    shared_strings_xml = (
        "<si><t>Head</t></si>"
        '<si><r><t xml:space="preserve">Rich </t></r><r><t>&amp;\nmore</t></r><rPh><t>hint</t></rPh></si><si><t/></si>'
    )
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" t="s"><v>2</v></c><c r="AB4"><v>2941000554330</v></c></row>'
        '<row><c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c><c s="9"/>'
        '<c t="str"><f>A1</f><v>computed</v></c></row>'
    )
    input_dir = land(
        workbooks=[
            files.workbook(
                "a", "other", content=files.xlsx_from_xml(rows_xml, shared_strings_xml)
            )
        ]
    )
    assert to_multiset(
        intake.scan_workbook_cells(spark, input_dir).drop("file_path")
    ) == to_multiset(
        [
            (4, 1, "Head", "Rich &\nmore"),
            (4, 28, None, "2941000554330"),
            (5, 1, "Head", "inline"),
            (5, 3, None, "computed"),
        ]
    )


def test_large_sheet_is_chunked_without_data_loss():
    rows = [["Number", "Text"], *([i, f"line {i}"] for i in range(30_000))]
    chunks = unpack_workbook(files.xlsx(rows))
    assert len(chunks) > 10
    assert [chunk["piece"] for chunk in chunks] == list(range(len(chunks)))
    assert all(chunk["header"] == rows[0] for chunk in chunks)
    assert [row["cells"] for chunk in chunks for row in chunk["rows"]] == [
        [str(number), text] for number, text in rows[1:]
    ]


@pytest.mark.parametrize("padding", [0, 2 << 20])
def test_rows_in_other_xml_namespaces_are_ignored_at_any_sheet_size(padding):
    rows_xml = '<row r="1"><c><v>1</v></c></row><row xmlns="urn:other" r="2"><c><v>2</v></c></row>'
    (chunk,) = unpack_workbook(
        files.xlsx_from_xml(
            f'{rows_xml}{" " * padding}<row r="3"><c><v>3</v></c></row>'
        )
    )
    assert chunk["rows"] == [{"row_no": 3, "cells": ["3"]}]


def test_parser_returns_only_requested_columns_of_accepted_files(spark, land):
    lines = [files.order_line(qty=4), {"status": "only a status"}]
    input_dir = land(
        workbooks=[
            files.workbook("a", "sales", lines),
            files.workbook("b", "sales", lines, columns=["sku"]),
        ]
    )
    sheets_df = workbooks.parse_first_sheets(
        Warehouse(spark, input_dir).table("workbooks"), ["Aantal", "SKU"]
    )
    assert sheets_df.orderBy("file_path").select("outcome", "rows.cells").collect() == [
        ("accepted", [["4", "007"], [None, None]]),
        ("missing_header", None),
    ]


def test_overlaps_match_reference_implementation(spark, data_dir):
    accepted_files = [
        file
        for file, outcome, *_ in by_hand.opened_workbooks(data_dir)
        if outcome == "accepted"
    ]
    expected = []
    for kind, layout in by_hand.LAYOUTS.items():
        lines, first_path_by_key = by_hand.read_workbook_lines(data_dir, kind), {}
        for _, path in sorted(
            (file["modified_at"], file["file_path"])
            for file in accepted_files
            if file["kind"] == kind
        ):
            file_lines = [line for line in lines if line["file_path"] == path]
            origins = [
                first_path_by_key.setdefault(tuple(map(line.get, layout)), path)
                for line in file_lines
            ]
            duplicates = sorted(
                (origin, line["qty"] or 0)
                for origin, line in zip(origins, file_lines)
                if origin != path
            )
            top_origin = max(
                (origin for origin, _ in duplicates), key=origins.count, default=None
            )
            expected.append(
                (
                    path,
                    kind,
                    len(file_lines),
                    len(duplicates),
                    sum(qty for _, qty in duplicates),
                    top_origin,
                )
            )
    assert to_multiset(intake.overlapping_workbooks(spark, data_dir)) == to_multiset(
        expected
    )


def test_row_is_duplicate_only_if_in_earlier_file_of_same_kind(spark, land):
    line = files.order_line(qty=2)
    line_with_nulls = files.order_line(batch=None, qty=None)
    lines_by_file = {
        "a": [line, line],
        "b": [line_with_nulls],
        "c": [line | {"qty": "2.0"}, line_with_nulls],
        "d": [],
    }
    workbook_rows = [
        *(
            files.workbook(name, "sales", lines)
            for name, lines in lines_by_file.items()
        ),
        files.workbook("e", "orders", [line]),
    ]
    overlaps_df = (
        intake.overlapping_workbooks(spark, land(workbooks=workbook_rows))
        .orderBy("file_path")
        .drop("file_path", "kind")
    )
    assert overlaps_df.collect() == [
        (2, 0, 0, None),
        (1, 0, 0, None),
        (2, 2, 2, workbook_rows[0]["file_path"]),
        (0, 0, 0, None),
        (1, 0, 0, None),
    ]


def test_corrupted_workbook_does_not_raise():
    # Fuzz a valid workbook by overwriting one random byte per iteration.
    rng = random.Random(5)
    valid_bytes = files.xlsx([["a"], ["b"]])
    for _ in range(1500):
        corrupted_bytes = bytearray(valid_bytes)
        corrupted_bytes[rng.randrange(len(valid_bytes))] = rng.randrange(256)
        assert unpack_workbook(bytes(corrupted_bytes))[0]["rows"] in (
            None,
            [{"row_no": 2, "cells": ["b"]}],
        )


def test_audit_reports_outcomes_and_rejected_files(spark, land, output):
    sheet_rows = files.build_sheet_rows(
        ORDER_SHEET_LAYOUT,
        [files.order_line(qty="n/a", ship_date="soon"), {}, files.order_line()],
    )
    date1904_xml = '<workbookPr date1904="1"/>'
    content_by_file = {
        "sound": files.xlsx(sheet_rows),
        "bare": files.xlsx(sheet_rows[:1]),
        "junk": b"not a workbook",
        "cut": files.xlsx(sheet_rows, properties=date1904_xml, sheet_end="<row"),
        "epoch": files.xlsx([["SKU"]], properties=date1904_xml),
        "cased": files.xlsx([[title.lower() for title in sheet_rows[0]]]),
    }
    workbook_rows = [
        files.workbook(name, "sales", content=content)
        for name, content in content_by_file.items()
    ]
    audit_df = intake.workbook_intake_audit(
        spark,
        land(workbooks=[*workbook_rows, workbook_rows[2] | {"file_path": "in/late"}]),
        output,
    )
    assert {row.file_path[3:].split()[0]: row[3:] for row in audit_df.collect()} == {
        "sound": ("accepted", 2, 2),
        "bare": ("accepted", 0, 0),
        "junk": ("unreadable", None, None),
        "cut": ("unreadable", None, None),
        "epoch": ("epoch_1904", None, None),
        "cased": ("missing_header", None, None),
        "late": ("no_date", None, None),
    }
    assert StoredTable(spark, output).read("rejected").count() == 5


def test_duplicate_header_resolves_to_leftmost_column(spark, land):
    header, row = files.build_sheet_rows(ORDER_SHEET_LAYOUT, [files.order_line()])
    workbook = files.workbook(
        "a", "sales", content=files.xlsx([["Batch", *header], ["first", *row]])
    )
    assert (
        report_steps.scan_xlsx_report(spark, land(workbooks=[workbook])).first().batch
        == "first"
    )


def test_read_cells_from_directory_skips_undated_paths(spark, tmp_path):
    (tmp_path / "drop 2024-06-17").mkdir()
    (tmp_path / "drop 2024-06-17" / "a.xlsx").write_bytes(
        files.xlsx([["Head"], ["007"]])
    )
    (tmp_path / "undated.xlsx").write_bytes(files.xlsx([["Head"], ["008"]]))
    assert to_multiset(
        intake.read_cells(spark, str(tmp_path)).select("header", "cell_text")
    ) == to_multiset([("Head", "007")])


def test_cells_match_reference_reader(spark, data_dir):
    assert to_multiset(intake.scan_workbook_cells(spark, data_dir)) == to_multiset(
        [
            (file["file_path"], row_no, column_no, header.get(column_no), text)
            for file, _, header, rows in by_hand.opened_workbooks(data_dir)
            for row_no, cells in rows.items()
            for column_no, text in cells.items()
        ]
    )


def test_audit_matches_reference_reader(spark, data_dir):
    lines = [
        line
        for kind in by_hand.LAYOUTS
        for line in by_hand.read_workbook_lines(data_dir, kind)
    ]
    expected = []
    for file, outcome, _, rows in by_hand.opened_workbooks(data_dir):
        path, date_match = file["file_path"], re.search(
            r"\d{4}-\d\d-\d\d", file["file_path"]
        )
        counts = len(rows), sum(
            line["bad_cells"] for line in lines if line["file_path"] == path
        )
        if outcome != "accepted":
            counts = None, None
        expected.append(
            (path, file["kind"], date_match and date_match[0], outcome, *counts)
        )
    assert to_multiset(intake.workbook_intake_audit(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("kind", by_hand.LAYOUTS)
def test_lines_match_reference_reader(spark, awkward_dir, kind):
    lines_df = report_steps.scan_xlsx_report(spark, awkward_dir, kind)
    assert to_multiset(lines_df) == to_multiset(
        by_hand.select_columns(
            by_hand.read_workbook_lines(awkward_dir, kind), lines_df.columns
        )
    )


def test_workbooks_and_reports_are_harmonized_to_common_schema(spark, awkward_dir):
    report_lines = [
        line
        for file in read_table(awkward_dir, "report_files")
        for line in by_hand.report_lines(file)
    ]
    expected = by_hand.select_columns(
        by_hand.read_workbook_lines(awkward_dir, "orders") + report_lines,
        ORDER_LINE_COLUMNS,
    )
    assert to_multiset(
        order_line_steps.harmonize_columns(spark, awkward_dir).drop("source")
    ) == to_multiset(expected)
