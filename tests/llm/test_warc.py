import gzip
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm import queries
from stockflow.llm.warc import read_archives, write_archives
from stockflow.llm.warc_format import (
    WarcFormatError,
    chunked,
    compress_record,
    parse_http_response,
)
from tests.llm.support import make_df, run_duckdb_query
from tests.support.tables import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_segmented_pages_round_trip_across_multiple_files(spark, output):
    delimiter_html = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00" * 20
    long_html = random.Random(1).randbytes(100_000).hex()
    rows = [
        (5, "a", delimiter_html),
        (2, "b\r\nWARC-Type: x", delimiter_html),
        (2, "b\r\nWARC-Type: x", delimiter_html),
        (None, None, delimiter_html),
    ]
    rows += [
        (6, "c", "x" * 99),
        (7, "c", "x" * 99),
        (8, "d", None),
        (9, "e", ""),
        (10, "f", long_html),
    ]
    write_archives(
        make_df(spark, rows, PAGES_SCHEMA),
        output,
        segment_bytes=200,
        chunk_bytes=77,
        file_bytes=40_000,
    )
    files = sorted(Path(output).glob("*.warc.gz"))
    assert len(files) > 4 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    records_df = read_archives(spark, output).select(
        "source_id", "record_type", "refers_to_source_id", "payload", "problem"
    )
    expected_revisits = dict.fromkeys((5, None), ("revisit", "2"))
    assert to_multiset(records_df) == to_multiset(
        [
            (
                page_id and str(page_id),
                *expected_revisits.get(page_id, ("response", None)),
                (html or "").encode(),
                None,
            )
            for page_id, _, html in rows
        ]
    )


def test_reports_each_corruption_type(spark, tmp_path):
    # These records are intentionally corrupted.
    message = CHUNKED_RESPONSE_HEADER + b"5;note=1\r\nhello\r\n0\r\nTrailer: x\r\n\r\n"
    segments = message[:50], message[50:60], message[60:]

    def make_response(record_id, block=segments[0], segment_no=1, **extra_headers):
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http",
        }
        return compress_record(
            headers | {"WARC-Segment-Number": segment_no} | extra_headers, block
        )

    def make_continuation(record_id, segment_no, block=None, total_length=len(message)):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_no,
        }
        return compress_record(
            headers
            | {"WARC-Segment-Total-Length": total_length if segment_no == 3 else None},
            block or segments[segment_no - 1],
        )

    cases = {
        None: lambda record_id: [
            make_continuation(record_id, 3),
            make_continuation(record_id, 2),
            make_response(record_id),
            make_continuation(record_id, 2),
        ],
        "missing_first_segment": lambda record_id: [
            make_continuation(record_id, 2),
            make_continuation(record_id, 3),
        ],
        "missing_segment": lambda record_id: [
            make_response(record_id),
            make_continuation(record_id, 3),
        ],
        "conflicting_segments": lambda record_id: [
            make_response(record_id),
            make_continuation(record_id, 2),
            make_continuation(record_id, 2, b"other"),
            make_continuation(record_id, 3),
        ],
        "wrong_length": lambda record_id: [
            make_response(record_id),
            make_continuation(record_id, 2),
            make_continuation(record_id, 3, total_length=7),
        ],
        "broken_http": lambda record_id: [
            make_response(record_id, message[:-20], None)
        ],
        "wrong_digest": lambda record_id: [
            make_response(
                record_id,
                message,
                None,
                **{"WARC-Payload-Digest": "sha256:" + "0" * 64},
            )
        ],
        "missing_original": lambda record_id: [
            make_response(
                record_id,
                CHUNKED_RESPONSE_HEADER,
                None,
                **{"WARC-Type": "revisit", "WARC-Refers-To": "x"},
            )
        ],
    }
    gzip_members = [
        *(
            member
            for problem, make_records in cases.items()
            for member in make_records(str(problem))
        ),
        make_response("no last"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip_members[::2]) + gzip_members[0][:-20]
    )
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(gzip_members[1::2])))
    assert to_multiset(
        read_archives(spark, str(tmp_path)).select("record_id", "problem", "payload")
    ) == to_multiset(
        [
            *(
                (str(problem), problem, None if problem else b"hello")
                for problem in cases
            ),
            ("no last", "missing_segment", None),
            (None, "broken_file", None),
        ]
    )


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips_and_missing_last_chunk_raises(
    payload, chunk_size
):
    message = CHUNKED_RESPONSE_HEADER + chunked(payload, chunk_size)
    assert parse_http_response(message) == (200, payload)
    with pytest.raises(WarcFormatError):
        parse_http_response(message[:-5])


def test_empty_input_produces_no_records(spark, output):
    write_archives(make_df(spark, [], PAGES_SCHEMA), output)
    assert read_archives(spark, output).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert to_multiset(queries.archived_pages(spark, sample_dir)) == to_multiset(
        run_duckdb_query(sample_dir, queries.get_reference_sql("archived_pages"))
    )
