import csv
import io
import random

from stockflow.plans import intake
from stockflow.plans.steps.order_line_steps import scan_csv_report
from stockflow.schemas import ORDER_LINE_COLUMNS
from stockflow.sinks.tables import StoredTable
from stockflow.sources.exports import ORDER_CSV_LAYOUT
from tests.support import by_hand, files
from tests.support.tables import to_multiset, read_table

HEADER = list(ORDER_CSV_LAYOUT.values())


def build_numbered_rows(report_id, rows):
    non_empty_rows = [row for row in rows if any(row)]
    return [
        (report_id, row_no, *(cell or None for cell in (row + [""] * 9)[:9]))
        for row_no, row in enumerate(non_empty_rows, 1)
    ]


def test_cell_values_round_trip(spark, land):
    rng = random.Random(7)
    tokens = [*'",\n\r\\ é﻿ $', "", "", "007", "NA", "null", '""']
    reports, expected = [], []
    for i in range(200):
        rows = [
            ["".join(rng.choices(tokens, k=rng.randrange(3))) for _ in range(size)]
            for size in range(12)
        ]
        rng.shuffle(rows)
        body = files.to_csv_bytes([HEADER, *rows], quoting=i % 2)
        reports.append(
            files.report(f"R{i}", body=b"\xef\xbb\xbf" * (i % 3 == 0) + body)
        )
        expected += build_numbered_rows(f"R{i}", rows)
    assert to_multiset(
        scan_csv_report(spark, land(report_files=reports))
    ) == to_multiset(expected)


def test_malformed_quoting_matches_csv_module(spark, land):
    # Fuzz the parser with randomly generated text.
    rng = random.Random(8)
    texts = ["".join(rng.choices('"",,\n\rab', k=14)) for _ in range(2000)]
    reports = [
        files.report(str(i), body=files.to_csv_bytes([HEADER]) + text.encode())
        for i, text in enumerate(texts)
    ]
    parsed = (list(csv.reader(io.StringIO(text, newline=""))) for text in texts)
    expected = [
        line
        for i, rows in enumerate(parsed)
        for line in build_numbered_rows(str(i), rows)
    ]
    assert to_multiset(
        scan_csv_report(spark, land(report_files=reports))
    ) == to_multiset(expected)


def test_handles_large_cells_wide_rows_and_many_blank_lines(spark, land):
    description = 'a "long", text\n' * 50_000
    header, row = files.build_sheet_rows(
        ORDER_CSV_LAYOUT, [files.order_line(description=description)]
    )
    body = files.to_csv_bytes([header, *[[]] * 50_000, row + ["surplus"] * 50_000])
    lines_df = scan_csv_report(spark, land(report_files=[files.report("R", body=body)]))
    assert to_multiset(
        lines_df.select("row_no", "description", "status")
    ) == to_multiset([(1, description, "shipped")])


def test_replaces_invalid_utf8_bytes(spark, land):
    body = files.report("R", [files.order_line()])["body"].replace(
        b"Tonic", b"Ton\xefc"
    )
    assert (
        scan_csv_report(spark, land(report_files=[files.report("R", body=body)]))
        .first()
        .description
        == "Ton�c"
    )


def test_quarantines_unreadable_files(spark, land, output):
    valid_report = files.report("sound", [files.order_line()])
    input_dir = land(
        report_files=[
            valid_report,
            files.report("timeout", [files.order_line()], status=None),
            files.report("nothing", body=b""),
            files.report("mark", body=b"\xef\xbb\xbf"),
            files.report("low", body=b"\n" + valid_report["body"]),
            files.report("cased", body=valid_report["body"].replace(b"Sku", b"SKU")),
        ]
    )
    assert to_multiset(
        intake.scan_report_lines(spark, input_dir, output).select("report_id")
    ) == to_multiset([("sound",)])
    assert dict(
        StoredTable(spark, output)
        .read("rejected")
        .select("report_id", "outcome")
        .collect()
    ) == {
        "timeout": "failed",
        "nothing": "empty",
        "mark": "missing_header",
        "low": "missing_header",
        "cased": "missing_header",
    }


def test_parsed_lines_match_csv_module(spark, data_dir):
    expected = [
        line
        for file in read_table(data_dir, "report_files")
        for line in by_hand.report_lines(file)
    ]
    assert to_multiset(
        intake.scan_report_lines(spark, data_dir).select(ORDER_LINE_COLUMNS)
    ) == to_multiset(by_hand.select_columns(expected, ORDER_LINE_COLUMNS))


def test_persists_scanned_lines(spark, land, output):
    lines_df = intake.scan_report_lines(
        spark, land(report_files=[files.report("R", [files.order_line()])]), output
    )
    assert StoredTable(spark, output).read().collect() == lines_df.collect() != []
