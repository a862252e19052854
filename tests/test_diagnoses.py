"""Tests for root cause analysis and batch inference, using injected faults and masked ground truth."""

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64

from stockflow.models.missing_batches import infer_batches
from stockflow.plans.balance import daily_reconciliation, explain_stock_differences
from stockflow.plans.batches import infer_missing_batches
from stockflow.sources.warehouse import Warehouse
from tests.support.files import build_batch_document, response
from tests.support.tables import to_multiset, serial

JUNE_SERIAL_BASE = serial("2024-05-31")


def shipment(batch, day, qty, order_no="A", sku="007", **fields):
    return {
        "order_no": order_no,
        "sku": sku,
        "batch": batch,
        "ship_serial": JUNE_SERIAL_BASE + day,
        "qty": qty,
        **fields,
    }


def levels(batch, *quantities):
    return [
        {
            "snapshot_ts": datetime(2024, 6, day),
            "product": "007",
            "batch": batch,
            "qty": qty,
        }
        for day, qty in enumerate(quantities, 1)
        if qty is not None
    ]


def test_classifies_injected_faults(spark, land):
    daily_qty_by_batch = {
        "sound": [50, 45, 45, 45, 45],
        "doubled": [50, 50, 50, 50, 50],
        "typo": [50, 44, 44, 44, 44],
        "rebooked": [50, 47, 47, 47, 47],
        "skipped": [50, 50, None, 50, 50],
        "misdated": [50, 50, 50, 50, 43],
        "tenfold": [50, 500, 50, 50, 50],
        "scrapped": [50, 50, 50, None, None],
        "found": [50, 50, 51, 51, 51],
        "unnamed": [50, 50, 41, 41, 41],
        "unweighed": [50, 50, 50, 48, 48],
        "unannounced": [None, None, 30, 30, 30],
    }
    snapshots = [
        row
        for batch, quantities in daily_qty_by_batch.items()
        for row in levels(batch, *quantities)
    ]
    input_dir = land(
        stock_snapshots=snapshots + levels("doubled", None, 50),
        inbound_lines=[{"sku": "007", "batch": batch} for batch in daily_qty_by_batch],
        order_lines=[
            shipment("sound", 1, 5),
            shipment("typ0", 1, 4),
            *[shipment("rebooked", 1, 3)] * 2,
            shipment("misdated", 1, 7),
            shipment(None, 2, 9),
            shipment("unweighed", 3, None),
        ],
    )
    causes_df = explain_stock_differences(spark, input_dir).select(
        "batch", F.day("from_date"), "cause", "cause_qty"
    )
    assert to_multiset(causes_df) == to_multiset(
        [
            ("doubled", 1, "repeated_count", 50),
            ("doubled", 2, "repeated_count", -50),
            ("typ0", 1, "mistyped_batch", 4),
            ("typo", 1, "mistyped_batch", -4),
            ("typo", 1, "unexplained_loss", -2),
            (None, 2, "missing_batch", 9),
            ("unnamed", 2, "missing_batch", -9),
            ("unweighed", 3, "wrong_quantity", -2),
            ("unannounced", 2, "unbooked_receipt", 30),
            ("rebooked", 1, "repeated_line", 3),
            ("skipped", 2, "missing_count", -50),
            ("skipped", 3, "missing_count", 50),
            ("misdated", 1, "misdated_line", 7),
            ("misdated", 4, "misdated_line", -7),
            ("tenfold", 1, "miscount", 450),
            ("tenfold", 2, "miscount", -450),
            ("scrapped", 3, "write_off", -50),
            ("found", 2, "unexplained_surplus", 1),
        ]
    )


def test_cause_quantities_sum_to_each_difference(spark, data_dir):
    cause_totals = Counter()
    for row in explain_stock_differences(spark, data_dir).collect():
        cause_totals[
            row.from_date, row.product, row.batch, row.difference_qty
        ] += row.cause_qty
    assert all(key[-1] == explained_qty for key, explained_qty in cause_totals.items())
    reconciliation_rows = daily_reconciliation(spark, data_dir).collect()
    assert Counter(key[:2] for key in cause_totals) == {
        row[:2]: row.batches_off for row in reconciliation_rows
    }


def test_batch_inference_uses_highest_priority_evidence(spark, land):
    input_dir = land(
        inbound_lines=[
            {
                "sku": "007",
                "batch": "dated",
                "qty": 5,
                "best_before_serial": JUNE_SERIAL_BASE + 90,
            }
        ],
        stock_snapshots=levels("large", 30) + levels("small", 10),
        order_batches=[
            response(
                1,
                "documented",
                build_batch_document(("007", -5, "exported"), ("007", -1, "left over")),
            )
        ],
        order_lines=[
            shipment("exported", 1, 5, "documented"),
            shipment(
                None, 1, 1, "documented", best_before_serial=JUNE_SERIAL_BASE + 90
            ),
            shipment("", 1, 1, "with date", best_before_serial=JUNE_SERIAL_BASE + 90),
            shipment("sent", 1, 1, "returned"),
            shipment(" ", 1, 1, None),
            shipment(None, 9, 1, "no snapshot"),
            shipment(None, 1, 1, "gift", sku="card"),
        ],
        return_lines=[
            {"order_id": order_id, "sku": "007", "qty": 1}
            for order_id in ("returned", "documented")
        ],
    )
    inferred_df = infer_missing_batches(spark, input_dir)
    assert to_multiset(
        inferred_df.select(
            "source", "order_no", "inferred_batch", "evidence", "confidence"
        )
    ) == to_multiset(
        [
            ("shipment", "documented", "left over", "batch_document", 1.0),
            ("return", "documented", "exported", "batch_document", 5 / 6),
            ("shipment", "with date", "dated", "same_best_before", 1.0),
            ("return", "returned", "sent", "same_order", 1.0),
            ("shipment", None, "large", "stock_on_hand", 0.75),
            ("shipment", "no snapshot", None, "no_evidence", None),
            ("shipment", "gift", None, "not_batch_tracked", None),
        ]
    )


def test_batch_inference_recovers_masked_batches(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    inbound_df, shipped_df, returned_df = warehouse.line_tables()
    is_masked = pmod(xxhash64("order_no", "sku"), lit(20)) == 0
    ground_truth = defaultdict(set)
    for row in shipped_df.where(
        is_masked & (col("batch") != "") & isnotnull("order_no")
    ).collect():
        ground_truth[row.order_no, row.sku].add(row.batch)

    masked_df = shipped_df.withColumn("batch", when(~is_masked, col("batch")))
    documents_df = warehouse.table("order_batches")
    for evidence_df, min_accuracy in (
        (documents_df, 0.95),
        (documents_df.limit(0), 0.85),
    ):
        inferred = infer_batches(
            inbound_df,
            masked_df,
            returned_df,
            warehouse.snapshots(),
            evidence_df,
            warehouse.products(),
        ).collect()
        hits = [
            row.inferred_batch in ground_truth[key]
            for row in inferred
            if (key := (row.order_no, row.sku)) in ground_truth
        ]
        assert len(hits) > 500 and sum(hits) / len(hits) > min_accuracy
