"""The framing of WARC 1.1 records and of chunked HTTP bodies, for use inside tasks."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*?)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")


class Record(NamedTuple):
    """A record's fields, by lower-case name, and its block."""

    fields: Mapping[str, str]
    block: bytes


class WarcFormatError(ValueError):
    """The bytes do not follow the format."""


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own. Null fields are left out, and line breaks in values are escaped."""
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    return zlib.compress(
        b"%b\r\n\r\n%b\r\n\r\n" % (head.encode(), block), level=3, wbits=31
    )


def iter_records(archive: bytes) -> Iterator[Record]:
    """The records of a plain or gzipped archive; raises :class:`BrokenFraming` where it is damaged."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("A record does not begin with its version.")
            head = []
            while (line := stream.readline()).strip():
                head.append(line)
            fields = parse_header_fields(b"".join(head))
            length = int(fields["content-length"])
            if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
                raise WarcFormatError("A record is cut off.")
            yield Record(fields, block)
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as damage:
        raise WarcFormatError(str(damage)) from damage


def parse_header_fields(head: bytes) -> dict[str, str]:
    """``Name: value`` lines by lower-case name; a line that starts with white space continues the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")
    return {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def parse_http_response(message: bytes) -> tuple[int, bytes]:
    """The status and the body of an HTTP response, without its transfer framing."""
    status = re.match(rb"HTTP/\S+ +(\d{3})", message)
    head_end = _HEADER_END_PATTERN.search(message)
    if not status or not head_end:
        raise WarcFormatError("The block is not an HTTP response.")
    codings = parse_header_fields(message[: head_end.start()]).get(
        "transfer-encoding", ""
    )
    if not codings.lower().endswith("chunked"):
        return int(status[1]), message[head_end.end() :]
    chunks, at = [], head_end.end()
    while size_line := _CHUNK_SIZE_PATTERN.match(message, at):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return int(status[1]), b"".join(chunks)
        if end > len(message) or not (
            line_end := _LINE_END_PATTERN.match(message, end)
        ):
            break
        chunks.append(message[start:end])
        at = line_end.end()
    raise WarcFormatError("A chunk is malformed or the last one is missing.")
