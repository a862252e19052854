"""Builders for workbooks, CSV reports and JSON responses. All names and addresses are synthetic."""

import csv
import io
import json
import zipfile
from datetime import date
from xml.sax.saxutils import escape

from stockflow.sources.exports import ORDER_CSV_LAYOUT
from stockflow.sources.workbooks import LAYOUTS
from tests.support.tables import DEFAULT_TIMESTAMP

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx_from_xml(
    rows_xml, shared_strings="", properties="", sheet_end="</sheetData></worksheet>"
):
    """Build XLSX bytes from raw XML. The first sheet is not sheet1.xml, and the styles are deliberately corrupt."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>'
            '<sheet name="Export" sheetId="7" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/export.xml"/>'
            f'<Relationship Id="rId3" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/export.xml": f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{rows_xml}{sheet_end}',
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{shared_strings}</sst>',
        "xl/styles.xml": "<styleSheet><fonts",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def xlsx(rows, **options):
    """Build XLSX bytes from lists of values, using inline string and numeric cells and skipping None."""

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no, values):
        return f'<row r="{row_no}">{"".join(render_cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(values))}</row>'

    return xlsx_from_xml(
        "".join(render_row(row_no, values) for row_no, values in enumerate(rows, 1)),
        **options,
    )


def build_sheet_rows(layout, lines, columns=None):
    """Return a header row followed by one row per dict of column values."""
    columns = columns or list(layout)
    return [
        [layout.get(name, name) for name in columns],
        *([line.get(name) for name in columns] for line in lines),
    ]


def workbook(name, kind, lines=(), content=None, columns=None):
    content = (
        xlsx(build_sheet_rows(LAYOUTS[kind], lines, columns))
        if content is None
        else content
    )
    return {
        "file_path": f"in/{name} 2024-06-17.xlsx",
        "kind": kind,
        "modified_at": DEFAULT_TIMESTAMP,
        "file_bytes": content,
    }


def to_csv_bytes(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def report(report_id, lines=(), body=None, fetched_at=DEFAULT_TIMESTAMP, status=200):
    body = (
        to_csv_bytes(build_sheet_rows(ORDER_CSV_LAYOUT, lines))
        if body is None
        else body
    )
    return {
        "report_id": report_id,
        "fetched_at": fetched_at,
        "status": status,
        "body": body,
    }


def order_line(**overrides):
    """Return a fully populated order line in export format, with optional field overrides."""
    defaults = {
        "order_no": "A1",
        "order_date": "2024-06-03",
        "ship_date": "2024-06-04",
        "sku": "007",
        "description": "Tonic",
        "qty": 1,
        "batch": "L1",
        "best_before": "2024-12-01",
        "status": "shipped",
    }
    return {**defaults, **overrides}


def response(response_id, request_key, payload, status=200, **fields):
    body = (
        payload
        if payload is None or isinstance(payload, str)
        else json.dumps(payload, separators=(",", ":"))
    )
    row = {
        "response_id": response_id,
        "request_key": request_key,
        "fetched_at": DEFAULT_TIMESTAMP,
        "status": status,
    }
    return {**row, "body": body, **fields}


def page(run_id, page_no, order_ids, status=200, until=date(2024, 5, 1)):
    payload = [{"WebshopOrderId": order_id} for order_id in order_ids]
    return response(
        0,
        "",
        payload,
        status,
        run_id=run_id,
        page=page_no,
        created_since=until,
        created_until=until,
    )


def order_doc(order_id, **address):
    consumer_details = {"DeliveryAddress": address}
    return {
        "WebshopOrderId": order_id,
        "Received": "2024-04-02T10:00:00",
        "ConsumerDetails": consumer_details,
    }


def build_batch_document(*lines):
    return {
        "BatchLines": [
            {"Sku": sku, "Quantity": qty, "BatchContent": {"Title": batch}}
            for sku, qty, batch in lines
        ]
    }
