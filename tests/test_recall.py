"""Tests for batch recall exposure. All orders and addresses are synthetic."""

import json
import re

import pytest

from stockflow.operators import recall
from stockflow.operators.recall import compute_batch_exposure
from stockflow.plans.recall import batch_exposure
from stockflow.sizes import MAX_GROUP_ROWS_CONF
from tests.support.files import build_batch_document, order_doc, response
from tests.support.metrics import get_shuffle_row_counts
from tests.support.tables import to_multiset


def create_responses_df(spark, bodies):
    rows = [
        (response_id, f"order {response_id}", 200, json.dumps(body))
        for response_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "response_id long, request_key string, status int, body string"
    )


def test_partition_count_scales_with_order_count(spark):
    responses_df = spark.range(30_000_000).selectExpr(
        "id AS response_id",
        "string(id) AS request_key",
        "200 AS status",
        "string(id) AS body",
    )
    plan = (
        compute_batch_exposure(responses_df, responses_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["300", "300"]
    assert "Expand" not in plan


def test_recipients_are_deduplicated_across_partitions_and_countries(spark):
    line = {"Sku": "007", "Quantity": -2, "BatchContent": {"Title": "A"}}
    contacts = [
        ("a@example.org", "NL"),
        (" A@example.org", "BE"),
        ("b@example.org", None),
        ("", "DE"),
    ] * 25
    addresses = (
        {"EmailAddress": email, "CountryCode": country} for email, country in contacts
    )
    docs_df = create_responses_df(
        spark,
        ({"ConsumerDetails": {"DeliveryAddress": address}} for address in addresses),
    )
    batches_df = create_responses_df(spark, [{"BatchLines": [line, line]}] * 103)
    assert to_multiset(compute_batch_exposure(batches_df, docs_df)) == to_multiset(
        [("007", "A", 103, 412, 2, 28, 3)]
    )


def test_orders_are_shuffled_once_after_join(spark):
    docs_df = create_responses_df(
        spark,
        (
            order_doc("", EmailAddress=f"{n}@example.org", CountryCode="NL")
            for n in range(500)
        ),
    )
    exposure_df = compute_batch_exposure(
        create_responses_df(spark, [build_batch_document(("007", -1, "A"))] * 500),
        docs_df,
    )
    assert to_multiset(exposure_df) == to_multiset([("007", "A", 500, 500, 500, 0, 1)])
    assert sum(get_shuffle_row_counts(exposure_df)) < 3.1 * 500


def test_large_single_recipient_batch_is_aggregated_across_partitions(
    spark, configure, monkeypatch
):
    configure({MAX_GROUP_ROWS_CONF: "400"})
    captured_dfs = []
    original_exposure_of_parts = recall._exposure_of_parts
    monkeypatch.setattr(recall, "_ORDERS_PER_TASK", 250)
    monkeypatch.setattr(
        recall,
        "_exposure_of_parts",
        lambda lines, large: captured_dfs.append(lines)
        or original_exposure_of_parts(lines, large),
    )
    docs_df = create_responses_df(
        spark,
        [order_doc("", EmailAddress="depot@example.org", CountryCode="NL")] * 2000,
    )
    batches_df = create_responses_df(
        spark, [build_batch_document(("007", -1, "A"))] * 2000
    )
    assert to_multiset(compute_batch_exposure(batches_df, docs_df)) == to_multiset(
        [("007", "A", 2000, 2000, 1, 0, 1)]
    )
    assert (
        max(to_multiset(captured_dfs[0].selectExpr("spark_partition_id()")).values())
        < 600
    )


@pytest.mark.parametrize("max_group_rows", ["0", "3", "50000"])
def test_handles_nulls_duplicates_and_retries_regardless_of_batch_splitting(
    spark, land, configure, max_group_rows
):
    configure({MAX_GROUP_ROWS_CONF: max_group_rows})
    docs = [
        response(
            1, "a", order_doc("a", EmailAddress="old@example.org", CountryCode="FR")
        ),
        response(
            2, "a", order_doc("a", EmailAddress="x@example.org", CountryCode="NL")
        ),
        response(3, "b", order_doc("b", EmailAddress=" X@example.org", CountryCode="")),
        response(4, "c", order_doc("c", EmailAddress=" ")),
        response(
            5, None, order_doc("d", EmailAddress="y@example.org", CountryCode="DE")
        ),
    ]
    batches = [
        response(
            1,
            "a",
            build_batch_document(
                ("007", -2, "A"), ("007", None, ""), ("007", 3, "A"), (None, 1, "A")
            ),
        ),
        response(2, "a", None, status=503),
        response(3, "b", build_batch_document(("007", None, "A"), ("007", 1, None))),
        response(4, "c", build_batch_document(("007", -1, "A"), ("007", -1, "A"))),
        response(5, "d", build_batch_document(("007", -1, "A"))),
        response(6, "e", build_batch_document(("007", -9, "A"))),
        response(7, "e", build_batch_document()),
        response(8, "f", {"BatchLines": [None]}),
        response(9, None, build_batch_document(("007", -9, "A"))),
    ]
    exposure_df = batch_exposure(
        spark, land(order_docs=docs * 2, order_batches=batches * 2)
    )
    assert to_multiset(exposure_df) == to_multiset(
        [("007", "A", 4, 8, 1, 2, 2), ("007", "", 1, 0, 1, 0, 1)]
    )
