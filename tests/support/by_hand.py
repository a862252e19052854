"""Pure-Python reference implementations of jobs that SQL cannot express. They share no logic with the library."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from xml.dom import minidom

from stockflow.schemas import LINE_KEY, MERGE_KEY, ORDER_LINE_COLUMNS
from stockflow.sources.exports import ORDER_CSV_LAYOUT
from stockflow.sources.workbooks import LAYOUTS
from tests.support.tables import read_table


def parse_workbook(content):
    """Return whether the workbook uses the 1904 date system, and its first sheet as {row_no: {column_no: text}}."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = relationships[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = defaultdict(dict)
    for cell in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "c"):
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") + get_text(cell, "t")
        )
        if value:
            cell_ref = cell.getAttribute("r")
            rows[int(cell_ref[1:])][ord(cell_ref[0]) - 64] = value
    date1904_flags = [
        item.getAttribute("date1904")
        for item in find_elements("xl/workbook.xml", "workbookPr")
    ]
    return date1904_flags in (["1"], ["true"]), rows


@cache
def opened_workbooks(folder):
    """Return (file, outcome, header, rows) for every workbook in a data folder."""

    def parse_and_validate(file):
        if not re.search(r"\d{4}-\d\d-\d\d", file["file_path"]):
            return "no_date", {}, {}
        try:
            epoch_1904, rows = parse_workbook(file["file_bytes"])
        except zipfile.BadZipFile:
            return "unreadable", {}, {}
        header = rows.pop(1, {})
        if epoch_1904:
            return "epoch_1904", {}, {}
        if not set(LAYOUTS.get(file["kind"], {}).values()) <= set(header.values()):
            return "missing_header", {}, {}
        return "accepted", header, rows

    return [
        (file, *parse_and_validate(file)) for file in read_table(folder, "workbooks")
    ]


def parse_cell(column, text):
    if text and column == "qty":
        return int(text.split(".")[0]) if re.fullmatch(r"-?\d+(\.0+)?", text) else None
    if text and column.endswith(("_date", "_before")):
        try:
            if re.fullmatch(r"-?\d+(\.\d+)?", text):
                return date(1899, 12, 30) + timedelta(days=math.floor(float(text)))
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except (ValueError, OverflowError):
            return None
    return text or None


def parse_line(layout, header, cells):
    """Parse a row into typed values plus a ``bad_cells`` count. ``header`` and ``cells`` map column index to text."""
    raw_values = {
        name: cells.get(min(i for i in header if header[i] == title))
        for name, title in layout.items()
    }
    line = {name: parse_cell(name, text) for name, text in raw_values.items()}
    return line | {
        "bad_cells": sum(
            bool(raw_values[name]) and line[name] is None for name in layout
        )
    }


def read_workbook_lines(folder, kind):
    return [
        parse_line(LAYOUTS[kind], header, cells)
        | {"file_path": file["file_path"], "row_no": row_no}
        for file, _, header, rows in opened_workbooks(folder)
        if file["kind"] == kind
        for row_no, cells in rows.items()
    ]


def report_lines(file):
    text = (file["body"] or b"").decode("utf-8-sig")
    header, *rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
    if file["status"] != 200 or not set(ORDER_CSV_LAYOUT.values()) <= set(header):
        return []
    return [
        parse_line(ORDER_CSV_LAYOUT, dict(enumerate(header)), dict(enumerate(row)))
        for row in rows
        if any(row)
    ]


def select_columns(rows, columns):
    return [tuple(row[column] for column in columns) for row in rows]


def group_by(rows, key_columns):
    groups = defaultdict(list)
    for key, row in zip(select_columns(rows, key_columns), rows):
        groups[key].append(row)
    return groups


def consolidate(lines):
    result = []
    for first, *duplicates in group_by(lines, LINE_KEY).values():
        if not duplicates:
            result.append(first)
        elif all(first[name] is not None for name in LINE_KEY if name != "best_before"):
            result.append(
                first | {"qty": sum(line["qty"] or 0 for line in (first, *duplicates))}
            )
    return result


def merge(target, report_files):
    """Return the target rows after upserting the lines from the report files."""
    latest_by_key = {}
    for file in sorted(
        report_files, key=lambda file: (file["fetched_at"], file["report_id"])
    ):
        latest_by_key |= group_by(consolidate(report_lines(file)), MERGE_KEY)
    merged_rows = [dict(line) for line in target]
    existing_by_key = group_by(merged_rows, MERGE_KEY)
    for key, lines in latest_by_key.items():
        if None in key[:3] or key not in existing_by_key:
            merged_rows += lines
        elif len(lines) == 1:
            for line in existing_by_key[key]:
                line.update(
                    {name: lines[0][name] for name in ("ship_date", "status", "qty")}
                )
    return select_columns(merged_rows, ORDER_LINE_COLUMNS)


def compute_tab_totals(folder, report, lines, key_columns):
    """Aggregate lines by ``key_columns`` and return one dict per group and tab, with ``qty`` and ``file_count``."""
    routes = [
        route
        for route in read_table(folder, "report_routes")
        if route["report"] == report
    ]
    return [
        group[0]
        | {
            "tab": route["tab"],
            "qty": sum(line["qty"] or 0 for line in group),
            "file_count": len({line["file_path"] for line in group}),
        }
        for group in group_by(lines, key_columns).values()
        for route in routes
        if route["match_on"] in ("sku", "description")
        and group[0][route["match_on"]] == route["match_value"]
    ]


def find_connected_components(edges):
    """Return the connected components of an undirected graph, each as a frozenset of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - members
            )
        components.add(frozenset(members))
    return components
