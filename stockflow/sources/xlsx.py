"""Parse XLSX workbooks inside Spark tasks, since Spark has no built-in reader for the format.

Only the cell text of the first sheet is extracted. Styles are never read, so corrupt styles are harmless
and dates remain serial numbers. File validation and type casting are left to Spark.
"""

from __future__ import annotations

import functools
import io
import lzma
import posixpath
import string
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

SHEET_SCHEMA = (
    "file_path string, kind string, piece int, opens boolean, epoch_1904 boolean, "
    "header array<string>, rows array<struct<row_no: int, cells: array<string>>>"
)

_CELLS_TYPE = pa.list_(pa.string())
_ROWS_TYPE = pa.list_(pa.struct({"row_no": pa.int32(), "cells": _CELLS_TYPE}))
_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "kind": pa.string(),
        "piece": pa.int32(),
        "opens": pa.bool_(),
        "epoch_1904": pa.bool_(),
        "header": _CELLS_TYPE,
        "rows": _ROWS_TYPE,
    }
)

_CELLS_PER_CHUNK = 2_000
_CHUNKS_PER_BATCH = 256
_BYTES_PER_READ = 1 << 16
_MAX_COLUMNS = 16_384

# Exceptions the standard library raises for corrupt archives and malformed XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_workbooks(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    """Parse (file_path, kind, file_bytes) records into one or more chunks of rows per file.

    If ``wanted`` lists column names, they are moved to the front of the header and rows are pruned to those columns.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for path, kind, content in zip(*batch.columns):
            file = {"file_path": path.as_py(), "kind": kind.as_py()}
            try:
                # Parse the whole file first: corruption may only surface at the end, and it invalidates every row.
                chunks = list(_iter_sheet_chunks(file, content.as_py(), wanted))
            except _CORRUPT_FILE_ERRORS:
                chunks = [_to_record_batch({**file, "piece": 0, "opens": False})]
            for chunk in chunks:
                buffer.append(chunk)
                if len(buffer) == _CHUNKS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _to_record_batch(record: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([record], _ARROW_SCHEMA)


def _iter_sheet_chunks(
    file: dict, content: bytes | None, wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, namespace, shared_strings, epoch_1904 = _open_first_sheet(archive)
        chunk = {
            **file,
            "piece": 0,
            "opens": True,
            "epoch_1904": epoch_1904,
            "header": [],
            "rows": [],
        }
        chunk_size, column_indices = 0, []
        for row_no, cells in _rows(archive, sheet_part, namespace, shared_strings):
            if row_no == 1:
                column_indices = [cells.index(name) for name in wanted if name in cells]
                chunk["header"] = [
                    *(cells[i] for i in column_indices),
                    *(name for name in cells if name not in wanted),
                ]
                continue
            if wanted:
                cells = [cells[i] if i < len(cells) else None for i in column_indices]
            if chunk_size >= _CELLS_PER_CHUNK:
                yield _to_record_batch(chunk)
                chunk.update(piece=chunk["piece"] + 1, rows=[])
                chunk_size = 0
            chunk["rows"].append((row_no, cells))
            chunk_size += len(cells) + 1
        yield _to_record_batch(chunk)


def _open_first_sheet(archive: zipfile.ZipFile) -> tuple[str, str, list[str], bool]:
    """Return the first sheet's part name, the XML namespace, the shared strings and the 1904 date system flag."""
    workbook_part = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    namespace = workbook.tag[: workbook.tag.find("}") + 1]
    parts = _read_relationships(archive, workbook_part)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][0]
    shared_strings = []
    if parts.get("sharedStrings") in archive.namelist():
        shared_strings = [
            _extract_text(item, namespace)
            for item in _iter_elements(
                archive, parts["sharedStrings"], f"{namespace}si"
            )
        ]
    epoch_1904 = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.findall("{*}workbookPr")
    )
    return parts[rel_id], namespace, shared_strings, epoch_1904


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    targets = {}
    if rels_path in archive.namelist():
        for rel in ElementTree.fromstring(archive.read(rels_path)):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target", ""))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[
                posixpath.basename(rel.get("Type", ""))
            ] = target
    return targets


def _rows(
    archive: zipfile.ZipFile, sheet_part: str, namespace: str, shared_strings: list[str]
) -> Iterator[tuple[int, list]]:
    """Yield (row number, cells) for each non-empty row, with None for empty or missing cells."""
    get_column_number = functools.cache(_column_letters_to_number)
    row_no = 0
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    for row in _iter_elements(archive, sheet_part, f"{namespace}row"):
        row_no = int(row.get("r") or row_no + 1)
        text_by_column, column_no = {}, 0
        for cell in row:
            cell_ref = cell.get("r")
            column_no = (
                get_column_number(cell_ref.rstrip(string.digits))
                if cell_ref
                else column_no + 1
            )
            text = cell.findtext(value_tag)
            if text and cell.get("t") == "s":
                text = shared_strings[int(text)]
            elif not text and (inline_string := cell.find(inline_tag)) is not None:
                text = _extract_text(inline_string, namespace)
            if text:
                text_by_column[column_no] = text
        if text_by_column:
            yield row_no, list(
                map(text_by_column.get, range(1, max(text_by_column) + 1))
            )


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Concatenate an element's plain text and rich-text runs, ignoring phonetic hints."""
    text = element.findtext(f"{namespace}t", "")
    for run in element.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return text


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements of a part that match the namespace-qualified ``tag``, clearing each one after use."""
    parser = ElementTree.XMLPullParser()
    with archive.open(part) as xml_file:
        data = True
        while data:
            data = xml_file.read(_BYTES_PER_READ)
            if data:
                parser.feed(data)
            else:
                parser.close()
            for _, element in parser.read_events():
                if element.tag == tag:
                    yield element
                    element.clear()
