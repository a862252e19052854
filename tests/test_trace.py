import hashlib
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from stockflow.operators import listing
from stockflow.plans import feeds, intake, trace
from stockflow.plans.steps import trace_steps
from stockflow.sinks.tables import StoredTable
from stockflow.sources import responses
from stockflow.sources.warehouse import Warehouse
from tests.support.files import build_batch_document, order_doc, page, report, response
from tests.support.tables import to_multiset, run_sql

MISSING, FAILED = "missing", "failed"

# Each case is (page sizes starting at page 0, expected (id_count, stop_page, stop_reason, complete)).
PAGINATION_CASES = [
    ([3, 3, 1, 3], (7, 2, "short", False)),
    ([3, 0, 3], (3, 1, "empty", False)),
    ([3, 0], (3, 1, "empty", True)),
    ([3, FAILED, 3], (3, 1, FAILED, False)),
    ([3, MISSING, 3], (3, 1, MISSING, False)),
    ([MISSING, 3], (0, 0, MISSING, False)),
    ([5, 3], (8, 2, MISSING, False)),
    ([2], (2, 0, "short", True)),
]


@pytest.fixture
def listings(land):
    return land(
        order_pages=[
            (
                page(run_id, page_no, ["x"] * 3, status=503)
                if size == FAILED
                else page(run_id, page_no, [None] * size)
            )
            for run_id, (page_sizes, _) in enumerate(PAGINATION_CASES)
            for page_no, size in reversed(list(enumerate(page_sizes)))
            if size != MISSING
        ]
    )


def test_pagination_stop_conditions(spark, listings, output):
    summary_df = trace.listing_run_summary(spark, listings, page_size=3).orderBy(
        "run_id"
    )
    assert summary_df.select(
        "id_count", "stop_page", "stop_reason", "complete"
    ).collect() == [expected for _, expected in PAGINATION_CASES]

    trace.collect_order_ids(spark, listings, output, page_size=3)
    table = StoredTable(spark, output)
    assert dict(table.read("counts").collect()) == {
        run_id: expected[0] for run_id, (_, expected) in enumerate(PAGINATION_CASES)
    }
    assert table.read("failed").select("run_id", "page", "status").collect() == [
        (3, 1, 503)
    ]


def test_max_orders_can_truncate_a_page(spark, listings):
    ids_df = trace.collect_order_ids(spark, listings, page_size=3, max_orders=4).where(
        "run_id IN (0, 6)"
    )
    two_page_rows = [(0, 0, 0), (0, 0, 1), (0, 0, 2), (0, 1, 0)]
    assert to_multiset(ids_df.drop("order_id")) == to_multiset(
        two_page_rows + [(6, 0, pos) for pos in range(4)]
    )


@pytest.fixture
def orders(land):
    lines_without_batch = [
        {"Sku": "007", "Quantity": 1, **content}
        for content in ({}, {"BatchContent": {}})
    ]
    return land(
        products=[{"sku": "007", "product_name": "Tonic"}],
        order_pages=[
            page(1, 0, ["A", "B", "C", "D", None]),
            page(2, 0, ["A"]),
            page(3, 0, []),
        ],
        order_docs=[
            response(1, "A", order_doc("a", City="Old")),
            response(2, "A", order_doc("a", City="New")),
            response(3, "A", order_doc("a", City="Failed"), status=503),
            response(4, "B", {"WebshopOrderId": "b"}),
            response(5, "C", None, status=404),
            response(6, "D", order_doc("d")),
            response(7, "unlisted", order_doc("u")),
        ],
        order_batches=[
            response(
                1, "A", build_batch_document(("007", -2, "L1"), ("unknown", -1, "L9"))
            ),
            response(2, "B", {"BatchLines": lines_without_batch}),
            response(3, "C", build_batch_document(("007", -1, "L1"))),
            response(4, "D", {}),
            response(5, "unlisted", build_batch_document(("007", -1, "L1"))),
        ],
    )


def test_trace_rows_and_skipped_orders(spark, orders, output):
    trace_df = trace.order_batch_trace(spark, orders, output).select(
        "order_id", "city", "quantity", "batch_title"
    )
    assert to_multiset(trace_df) == to_multiset(
        [("a", "New", 2, "L1"), ("b", None, 1, None)] * 2
    )
    table = StoredTable(spark, output)
    assert to_multiset(
        table.read("skipped").select(
            "request_key", "lacking", "order_status", "batches_status"
        )
    ) == to_multiset(
        [
            ("C", "order", 404, 200),
            ("D", "batches", 200, 200),
            (None, "order,batches", None, None),
        ]
    )

    trace.order_batch_trace(
        spark, orders, output, since="2024-04-02", until="2024-04-03"
    )
    assert dict(table.read().groupBy("order_id").count().collect()) == {"a": 4, "b": 2}


def test_failed_load_leaves_no_partial_output(spark, orders, output):
    input_dfs = map(
        Warehouse(spark, orders).table,
        ("order_pages", "order_docs", "order_batches", "products"),
    )
    pages_df, docs_df, batches_df, products_df = input_dfs
    assert trace.load_new_runs(
        pages_df.where("run_id = 2"), docs_df, batches_df, products_df, output
    )

    paths_before = set(Path(output).rglob("*"))
    failing_products_df = products_df.withColumn(
        "product_name", raise_error(lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        trace.load_new_runs(pages_df, docs_df, batches_df, failing_products_df, output)
    assert set(Path(output).rglob("*")) == paths_before

    assert trace.load_new_runs(pages_df, docs_df, batches_df, products_df, output)
    assert not trace.load_new_runs(pages_df, docs_df, batches_df, products_df, output)
    assert to_multiset(trace.summarize_loaded_runs(spark, output)) == to_multiset(
        [(1, 2, 3, 2, 4), (2, 1, 1, 1, 2), (3, 2, 0, 0, 0)]
    )
    assert to_multiset(StoredTable(spark, output).read().drop("run_id")) == to_multiset(
        trace.order_batch_trace(spark, orders)
    )


def test_only_responses_for_selected_orders_are_decoded(spark, orders, monkeypatch):
    decoded_keys = []
    original_decode = responses.decoded

    def decode_spy(df, payload):
        decoded_keys.append({row.request_key for row in df.collect()})
        return original_decode(df, payload)

    monkeypatch.setattr(responses, "decoded", decode_spy)
    trace.order_batch_trace(spark, orders, since="2024-04-02")
    assert decoded_keys == [{"A", "B", "C", "D"}, {"A", "C", "D"}]


def test_listing_pages_are_parsed_only_during_staging(spark, orders):
    pages_df = Warehouse(spark, orders).listing_pages()
    for df in (
        listing.order_ids(pages_df),
        listing.find_failed_pages(pages_df),
        listing.summarize_runs(pages_df),
    ):
        assert "from_json" not in df._jdf.queryExecution().analyzed().toString()


def test_steps_use_same_order_scope_as_trace(spark, orders):
    assert to_multiset(
        trace_steps.optional_fields(spark, orders).where("request_key IN ('B', 'C')")
    ) == to_multiset(
        [
            ("B", 0, None, None, None),
            ("B", 1, None, None, None),
            ("C", 0, "L1", None, None),
        ]
    )
    assert trace_steps.filter_created_range(spark, orders).collect() == [
        ("A", "a", "2024-04-02T10:00:00")
    ]


def test_appending_twice_duplicates_rows(spark, orders, output):
    initial_rows = to_multiset(trace_steps.sink_append(spark, orders, output))
    assert (
        initial_rows.total() == 5
        and to_multiset(trace_steps.sink_append(spark, orders, output))
        == initial_rows + initial_rows
    )


def test_period_includes_contained_runs_and_filters_boundary_runs_by_received_date(
    spark, land, output
):
    def build_run_page(run_id, since, until, page_no=0, **kwargs):
        page_row = page(
            run_id,
            page_no,
            ["april", "march", "unknown"],
            until=date(2024, *until),
            **kwargs,
        )
        return page_row | {"created_since": date(2024, *since)}

    march_doc = order_doc("m") | {"Received": "2024-03-31T23:59:59"}
    input_dir = land(
        products=[{"sku": "007", "product_name": "Tonic"}],
        order_pages=[
            *(
                build_run_page(1, (4, 1), (5, 1)),
                build_run_page(2, (3, 25), (4, 8)),
                build_run_page(3, (3, 1), (4, 1)),
            ),
            *(
                build_run_page(2, (3, 25), (3, 26), 1, status=500),
                build_run_page(3, (3, 1), (4, 1), 1, status=500),
            ),
        ],
        order_docs=[
            response(1, "april", order_doc("a")),
            response(2, "march", march_doc),
        ],
        order_batches=[
            response(i, key, build_batch_document(("x", -1, "L"), ("007", -1, "L")))
            for i, key in enumerate(["april", "march"])
        ],
    )
    for _ in range(2):
        trace_df = trace.period_order_trace(spark, input_dir, output).select(
            "run_id", "pos", "line_pos", "order_id"
        )
        assert to_multiset(trace_df) == to_multiset(
            [(1, 0, 1, "a"), (1, 1, 1, "m"), (2, 0, 1, "a")]
        )
    table = StoredTable(spark, output)
    assert table.read().count() == 6
    assert (
        table.read("skipped").select("run_id", "request_key").collect()
        == [(1, "unknown")] * 2
    )
    assert table.read("failed").select("run_id", "page").collect() == [(2, 1)] * 2

    trace.collect_order_ids(
        spark, input_dir, f"{output}-ids", since="2024-04-01", until="2024-05-01"
    )
    assert dict(StoredTable(spark, f"{output}-ids").read("counts").collect()) == {
        1: 3,
        2: 1,
    }


def test_body_with_unmatched_closing_bracket_is_malformed(spark, land):
    # The bodies of responses 2 and 3 are intentionally malformed.
    input_dir = land(
        order_docs=[
            response(1, "A", order_doc("sound")),
            response(
                2,
                "A",
                '{"WebshopOrderId":"bad","Received":"2024-04-02T10:00:00"},{"x":1}]',
            ),
        ],
        feed_responses=[
            response(3, "0", '[{"Id":5}],[{"Id":6}]] junk', endpoint="inbounds"),
            response(4, "0", ['{"Id": 7}'], endpoint="inbounds"),
        ],
    )
    assert to_multiset(
        intake.rejected_responses(spark, input_dir).select("source_id", "reason")
    ) == to_multiset([(2, "malformed"), (3, "malformed")])
    assert trace.orders_in_period(spark, input_dir).first().order_id == "sound"
    assert feeds.fetch_inbounds(spark, input_dir).isEmpty()


def test_selected_report_is_saved_once_and_unchanged(spark, land, output):
    body = b"\xef\xbb\xbf\x00\xff\r\n"
    report_lists = [
        [{"Id": "R1"}],
        [{"Id": "R1"}, {"Id": "R2"}],
        [{"Id": "R2"}, {"Id": "R1"}],
        [{}, {"Id": "R1"}],
        [],
    ]
    input_dir = land(
        feed_responses=[
            response(i, "", reports, endpoint="reports")
            for i, reports in enumerate(report_lists)
        ],
        report_files=[
            report("R1", body=body),
            report("R2", body=b""),
            report("R3", body=body),
        ],
    )
    polls = (
        feeds.fetch_first_report(spark, input_dir, output)
        .orderBy("response_id")
        .collect()
    )
    assert [poll.outcome for poll in polls] == [
        "saved",
        "saved",
        "download_failed",
        "no_report",
        "no_report",
    ]
    assert (polls[0].byte_count, polls[0].sha256) == (
        len(body),
        hashlib.sha256(body).hexdigest(),
    )
    assert StoredTable(spark, output).read().select("report_id", "body").collect() == [
        ("R1", body)
    ]
    assert StoredTable(spark, output).read("failed").collect() == [("R2", 200)]


def test_inbound_ids_must_be_integers_greater_than_cursor(spark, land, output):
    records = [
        {"Id": 5},
        {"Id": "6"},
        {"Id": 6.5},
        7,
        None,
        {"Id": 2**63},
        {"Quantity": "x", "Id": 2**63 - 1},
    ]
    input_dir = land(
        feed_responses=[
            response(1, "0", records, endpoint="inbounds"),
            response(2, "0", records, status=429, endpoint="inbounds"),
            response(3, "0", [], endpoint="inbounds"),
        ]
    )
    inbounds_df = feeds.fetch_inbounds(spark, input_dir, output, since_id=5)
    assert inbounds_df.select("pos", "inbound_id", "qty").collect() == [
        (6, 2**63 - 1, None)
    ]
    assert StoredTable(spark, output).read("failed").select(
        "response_id", "status"
    ).collect() == [(2, 429)]


def test_quarantine_preserves_response_bodies(spark, awkward_dir, output):
    intake.rejected_responses(spark, awkward_dir, output)
    quarantined_df = (
        StoredTable(spark, output)
        .read()
        .where("source = 'order_docs'")
        .select("source_id", "body")
    )
    expected_sql = "SELECT response_id, body FROM order_docs JOIN decoded_orders USING (response_id) WHERE NOT usable"
    assert to_multiset(quarantined_df) == to_multiset(
        run_sql(awkward_dir, expected_sql)[1]
    )
