"""Write pages as segmented, deduplicated WARC files and reassemble their records on read.

A long record is split into a first segment and ``continuation`` records, which may be in any file. The reader
groups continuations by origin id, sorts them by segment number and validates the total length before decoding
the HTTP message, since a chunk can span two segments. Unsegmented records are decoded in the task that reads them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockflow.llm.warc_format import (
    WarcFormatError,
    Record,
    chunked,
    compress_record,
    parse_http_response,
    iter_records,
)
from stockflow.llm.words import slice_batches
from stockflow.operators.joins import join_on, salted_join
from stockflow.storage import Folder, literal, stage

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20

# Maps column names to WARC header fields. The source id is an extension field.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "source_id": "warc-source-id",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMERIC_FIELDS = {
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("file", *_TEXT_FIELDS, "payload_digest", "problem")
        ),
        *(
            (name, pa.int64())
            for name in (*_NUMERIC_FIELDS, "segments", "http_status", "payload_bytes")
        ),
        ("block", pa.binary()),
        ("payload", pa.binary()),
    ]
)
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one record per row to ``.warc.gz`` files in ``folder``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is written as a
    response and the rest as revisit records. HTTP bodies are encoded in chunks of ``chunk_bytes``, blocks are
    split into segments of ``segment_bytes``, and each file holds at most ``file_bytes`` of blocks.

    A null payload is written as empty, and a null id or URL omits its header field. Null ids sort last, and
    rows that tie for the smallest id are all written as responses. Other columns are ignored, and
    empty input produces no records.
    """
    payload = coalesce(pages[payload_col].cast("binary"), lit(b""))
    records = pages.select(
        pages[id_col], pages[url_col], payload, sha2(payload, 256)
    ).toDF("id", "url", "payload", "digest")
    records = records.withColumn(
        "record_id", _record_id(to_json(struct("id", "url", "digest")))
    )
    sort_key = struct(isnull("id").alias("lacks_id"), "id", "record_id")
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    refers_to = when(
        ~col("id").eqNullSafe(col("original.id")), col("original.record_id")
    )
    output_records = salted_join(records, stage(originals), ["digest"], "left").select(
        col("id").cast("string"),
        "url",
        "payload",
        "digest",
        "record_id",
        refers_to.alias("refers_to"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload"):
            members = [
                member
                for page in batch.to_pylist()
                for member in _iter_gzip_members(page, date, segment_bytes, chunk_bytes)
            ]
            if any(member[-1] for member in members):
                raise ValueError(
                    "A segment with its fields must be shorter than 16 MiB."
                )
            yield pa.record_batch(
                {"value": pa.array([member[:-1] for member in members], pa.binary())}
            )

    # Spark's text writer handles task retries and any file system, but appends a separator to each value. A gzip
    # member under 16 MiB uncompressed ends in a zero byte, so that byte is stripped and written as the separator.
    serialized = output_records.mapInArrow(serialize, "value binary").select(
        col("value").cast("string")
    )
    serialized.write.option(
        "maxRecordsPerFile", max(file_bytes // segment_bytes, 1)
    ).text(folder, "none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files in ``folder``, returning one row per logical record.

    The columns are ``file, record_id, record_type, url, date, source_id, refers_to, refers_to_source_id,
    segments, http_status, payload, payload_bytes, payload_digest, problem``. A revisit record takes its payload
    from the record it refers to. Each file and each logical record must fit in one task's memory.

    No records are dropped. One without a valid payload has ``problem`` set to ``missing_first_segment``,
    ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``broken_http``, ``wrong_digest`` or
    ``missing_original``. A corrupt file yields the records before the corruption, plus one ``broken_file`` row.
    Duplicate records each yield a row, but continuations are deduplicated. With no files, the result is empty.
    """
    files = spark.read.load(
        literal(folder),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    parsed = stage(
        files.select("path", "content").mapInArrow(
            _parse_files, from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    logical_records = parsed.where("segment IS NULL").unionByName(
        stage(_reassemble_segments(parsed.where("segment IS NOT NULL")))
    )

    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = logical_records.where(is_revisit)
    non_revisits = logical_records.where(~is_revisit)
    referenced_ids = stage(
        revisits.select(col("refers_to").alias("record_id")).distinct()
    )
    originals = non_revisits.where("problem IS NULL").join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = originals.selectExpr(
        "record_id AS refers_to", "source_id AS refers_to_source_id", *_PAYLOAD_COLUMNS
    )
    resolved = join_on(
        revisits.drop(*_PAYLOAD_COLUMNS),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    resolved = resolved.withColumn(
        "problem", when(isnull("payload_bytes"), "missing_original")
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        *(
            "file",
            "record_id",
            "record_type",
            "url",
            "date",
            "source_id",
            "refers_to",
            "refers_to_source_id",
        ),
        *("segments", "http_status", *_PAYLOAD_COLUMNS, "problem"),
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID, so task retries and revisit records in other tasks derive the same id."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_gzip_members(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    common_fields = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        **common_fields,
        "WARC-Source-ID": page["id"],
    }
    response_fields |= {
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to"],
        }
        yield compress_record(response_fields | revisit_fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + chunked(page["payload"], chunk_bytes)
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    yield compress_record(
        response_fields | {"WARC-Segment-Number": 1 if len(segments) > 1 else None},
        segments[0],
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        segment_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{page['record_id']}{segment_number}"
        )
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{segment_id.urn}>",
            **common_fields,
        }
        fields |= {
            "WARC-Segment-Origin-ID": page["record_id"],
            "WARC-Segment-Number": segment_number,
        }
        fields["WARC-Segment-Total-Length"] = (
            len(block) if segment_number == len(segments) else None
        )
        yield compress_record(fields, segment)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            try:
                for record in iter_records(content.as_py()):
                    yield _record_to_row(path.as_py(), record)
            except WarcFormatError:
                yield {"file": path.as_py(), "problem": "broken_file"}

    return _to_record_batches(iter_rows())


def _record_to_row(path: str, record: Record) -> dict:
    row = {"file": path, "block": record.block} | {
        name: record.fields.get(field) for name, field in _TEXT_FIELDS.items()
    }
    for name, field in _NUMERIC_FIELDS.items():
        raw_value = record.fields.get(field, "")
        row[name] = (
            int(raw_value) if raw_value.isdecimal() and len(raw_value) < 19 else None
        )
    if row["record_type"] == "continuation":
        return row | {"segment": row["segment"] or 0}
    return _decode_payload(row | {"segments": 1}) if row["segment"] is None else row


def _decode_payload(row: dict) -> dict:
    """Replace a complete record's block with its decoded payload, or set ``problem`` if it is invalid."""
    payload, status = row.pop("block"), None
    if row.get("problem") or row["record_type"] == "revisit":
        return row
    if row["record_type"] == "response" and (
        row["content_type"] or ""
    ).lower().startswith("application/http"):
        try:
            status, payload = parse_http_response(payload)
        except WarcFormatError:
            return row | {"problem": "broken_http"}
    digest = hashlib.sha256(payload).hexdigest()
    algorithm, _, expected_digest = (row["stated_digest"] or "").lower().partition(":")
    if (
        algorithm == "sha256"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return row | {"problem": "wrong_digest"}
    return row | {
        "http_status": status,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1000 + len(row.get("block") or row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    is_continuation = col("record_type").eqNullSafe("continuation")
    continuations = (
        segments.where(is_continuation)
        # Give continuations without an origin id their own key, so they are not all grouped under null.
        .groupBy(
            coalesce("origin_id", "record_id", sha2("block", 256)).alias("record_id")
        ).agg(
            sort_array(
                array_distinct(collect_list(struct("segment", "total_length", "block")))
            ).alias("tail"),
            F.min("file").alias("tail_file"),
        )
    )
    joined = segments.where(~is_continuation).join(continuations, "record_id", "full")
    parts = concat(
        array(struct("segment", "total_length", "block")), coalesce("tail", array())
    )
    problem = expr("""CASE
        WHEN NOT segment <=> 1 THEN 'missing_first_segment'
        WHEN size(array_distinct(parts.segment)) < size(parts) THEN 'conflicting_segments'
        WHEN parts.segment != sequence(1L, size(parts)) OR element_at(parts, -1).total_length IS NULL
            THEN 'missing_segment'
        WHEN aggregate(parts, 0L, (n, part) -> n + length(part.block)) != element_at(parts, -1).total_length
            THEN 'wrong_length'
    END""")
    validated = joined.withColumn("parts", parts).select(
        coalesce("file", "tail_file").alias("file"),
        *_TEXT_FIELDS,
        size(array_compact("parts.segment")).alias("segments"),
        problem.alias("problem"),
        "parts.block",
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _to_record_batches(
            _decode_payload(row | {"block": b"".join(filter(None, row["block"]))})
            for row in rows
        )

    return validated.mapInArrow(decode, from_arrow_schema(_RECORD_SCHEMA))
