"""Tests for trace coverage of shipped order lines. All orders and responses are synthetic."""

from datetime import date

import pytest

from stockflow.plans.trace import trace_coverage
from stockflow.sizes import MAX_GROUP_ROWS_CONF
from tests.support.files import build_batch_document, order_doc, response
from tests.support.metrics import get_shuffle_row_counts
from tests.support.tables import to_multiset, serial

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
PRODUCTS = [{"sku": "007", "product_name": "Tonic"}]


def shipped(order_no, sku="007", batch="A", qty=1, day=JUNE):
    return {
        "order_no": order_no,
        "sku": sku,
        "batch": batch,
        "qty": qty,
        "ship_serial": day and serial(day),
    }


@pytest.fixture(autouse=True)
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_order_lines_and_batch_lines_are_each_shuffled_once(spark, land):
    order_nos = list("abcde")
    batches = [f"L{i}" for i in range(200)]
    batch_doc = build_batch_document(*(("007", -1, batch) for batch in batches))
    input_dir = land(
        order_lines=[
            shipped(order_no, batch=batch)
            for order_no in order_nos
            for batch in batches
        ],
        order_docs=[
            response(i, order_no, order_doc(order_no))
            for i, order_no in enumerate(order_nos)
        ],
        order_batches=[
            response(i, order_no, batch_doc) for i, order_no in enumerate(order_nos)
        ],
        products=PRODUCTS,
    )
    coverage_df = trace_coverage(spark, input_dir)
    assert to_multiset(coverage_df) == to_multiset(
        [(JUNE, "007", "traced", 1000, 1000)]
    )
    assert sum(get_shuffle_row_counts(coverage_df)) < 2.1 * 1000
    plan = coverage_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("FileScan") == 4


def test_skewed_duplicate_lines_are_salted(spark, land, configure):
    configure({MAX_GROUP_ROWS_CONF: "100"})
    coverage_df = trace_coverage(spark, land(order_lines=[shipped(None)] * 1000))
    assert to_multiset(coverage_df) == to_multiset(
        [(JUNE, "007", "no_order", 1000, 1000)]
    )
    assert "_salt" in coverage_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("max_group_rows", ["0", "50000"])
def test_each_line_is_counted_once_with_nulls_duplicates_and_retries(
    spark, land, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_CONF: max_group_rows})
    batch_doc = build_batch_document(
        ("007", -1, "A"),
        ("007", -2, "A"),
        ("007", -1, None),
        (None, -1, None),
        ("008", -1, "A"),
    )
    order_responses = [
        response(i, key, order_doc(key))
        for i, key in enumerate(["both", "order only", "emptied"])
    ]
    batch_responses = [
        response(1, "both", batch_doc),
        response(2, "both", None, status=503),
        response(3, "batches only", batch_doc),
        response(4, "emptied", batch_doc),
        response(5, "emptied", build_batch_document()),
        response(6, None, batch_doc),
    ]
    lines = [
        *(shipped("both", qty=qty) for qty in (2, 2, None)),
        *(shipped("both", qty=None, day=day) for day in (MAY, None)),
        *(shipped("both", batch=batch) for batch in (None, "", "B")),
        *(
            shipped(order_no)
            for order_no in ("order only", "batches only", "emptied", "", None)
        ),
        *(
            shipped(order_no, None, None)
            for order_no in ("both", "order only", "batches only", "emptied")
        ),
        shipped("both", "008"),
    ]
    input_dir = land(
        order_lines=lines,
        order_docs=order_responses * 2,
        order_batches=batch_responses * 2,
        products=PRODUCTS,
    )
    assert to_multiset(trace_coverage(spark, input_dir)) == to_multiset(
        [
            (MAY, "007", "traced", 1, 0),
            (JUNE, "007", "traced", 3, 4),
            (JUNE, "007", "no_order", 3, 3),
            (JUNE, "007", "no_batches", 1, 1),
            (JUNE, "007", "no_batch", 1, 1),
            (JUNE, "007", "not_in_document", 3, 3),
            (JUNE, "008", "unlisted_sku", 1, 1),
            (JUNE, None, "no_order", 1, 1),
            (JUNE, None, "no_batches", 1, 1),
            (JUNE, None, "unlisted_sku", 2, 2),
        ]
    )
