from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from stockflow.plans import balance, stock
from stockflow.sinks.tables import StoredTable
from tests.support.tables import to_multiset, serial

MONDAY = datetime(2024, 6, 17)
SUNDAY = datetime(2024, 6, 23, 23, 59, 59, 999_999)


def counts(snapshot_ts, *rows):
    return [
        {"snapshot_ts": snapshot_ts, "product": product, "batch": batch, "qty": qty}
        for product, batch, qty in rows
    ]


@pytest.fixture
def week(land):
    return land(
        stock_snapshots=[
            *counts(
                MONDAY, ("A", "1", 10), ("A", "2", 5), ("B", None, 4), ("D", "1", None)
            ),
            *counts(
                SUNDAY, ("A", "1", 7), ("B", None, 6), ("C", "1", 3), ("D", "1", 2)
            ),
            *counts(MONDAY, ("E", "1", 10), ("E", "1", 12)),
            *counts(SUNDAY, ("E", "1", 7), ("E", "1", 7)),
            *counts(datetime(2024, 6, 24), ("A", "1", 99)),
            *counts(None, ("A", "1", 99)),
        ]
    )


def test_missing_keys_default_to_zero_and_duplicates_fan_out(spark, week):
    assert to_multiset(stock.stock_mutation(spark, week)) == to_multiset(
        [
            ("A", "1", 10, 7, -3),
            ("A", "2", 5, 0, -5),
            ("B", None, 4, 6, 2),
            ("C", "1", 0, 3, 3),
            ("D", "1", None, 2, None),
            *[("E", "1", 10, 7, -3), ("E", "1", 12, 7, -5)] * 2,
        ]
    )


def test_duplicates_can_be_summed_before_join(spark, week):
    summed_df = stock.stock_mutation(spark, week, duplicates="sum").where(
        "product >= 'D'"
    )
    assert to_multiset(summed_df) == to_multiset(
        [("D", "1", 0, 2, 2), ("E", "1", 22, 14, -8)]
    )
    with pytest.raises(ValueError, match="duplicates"):
        stock.stock_mutation(spark, week, duplicates="first")


def test_missing_snapshot_does_not_fall_back_to_another_date(spark, week):
    assert {
        row.closing_qty
        for row in stock.stock_mutation(spark, week, end="2024-06-22").collect()
    } == {0}


def test_same_start_and_end_date_yields_zero_change(spark, week):
    assert to_multiset(
        stock.stock_mutation(spark, week, start="2024-06-24", end="2024-06-24")
    ) == to_multiset([("A", "1", 99, 99, 0)])


def test_heavily_duplicated_rows_produce_full_cross_product(spark, land):
    folder = land(
        stock_snapshots=counts(MONDAY, ("A", "1", 1)) * 3000
        + counts(SUNDAY, ("A", "1", 3)) * 1001
    )
    assert to_multiset(
        stock.stock_mutation(spark, folder).groupBy("change_qty").count()
    ) == to_multiset([(2, 3000 * 1001)])


def test_stock_statement_overwrites_previous_output(spark, week, output):
    stock.stock_statement(spark, week, output)
    stock.stock_statement(spark, week, output, as_of="2024-06-26")
    assert to_multiset(StoredTable(spark, output).read()) == to_multiset(
        [
            (1, "opening", date(2024, 6, 24), "A", "1", 99),
            (2, "change", None, "A", "1", -99),
            (3, "closing", date(2024, 6, 30), "A", "1", 0),
        ]
    )


def test_single_key_fan_out_is_distributed_across_partitions(spark, configure, land):
    configure({"spark.sql.shuffle.partitions": "16"})
    folder = land(
        stock_snapshots=[
            row
            for day in (MONDAY, SUNDAY)
            for n in range(2000)
            for row in counts(day, ("A", None, n))
        ]
    )
    by_partition = stock.stock_mutation(spark, folder).groupBy(spark_partition_id())
    _, partition_sizes, checksums = zip(
        *by_partition.agg(
            count("*"), F.sum(col("opening_qty") * col("closing_qty"))
        ).collect()
    )
    assert sum(partition_sizes) == 2000**2 and sum(checksums) == sum(range(2000)) ** 2
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_gaps_are_filled_from_last_snapshot_and_intervening_movements(spark, land):
    def build_shipment(day, batch, qty):
        return {
            "sku": "A",
            "batch": batch,
            "qty": qty,
            "ship_serial": serial(f"2024-06-{day}"),
        }

    folder = land(
        stock_snapshots=[
            *counts(datetime(2024, 6, 19), ("A", "1", 6), ("A", "1", 4)),
            *counts(datetime(2024, 6, 22), ("B", None, None)),
        ],
        order_lines=[
            build_shipment(18, "1", 50),
            build_shipment(19, "1", 1),
            build_shipment(20, "1", 2),
            build_shipment(20, None, 3),
            build_shipment(21, "1", 50),
        ],
    )
    filled_rows = balance.fill_snapshot_gaps(spark, folder).collect()
    assert sorted(
        (row.stock_date.day, row.base_date.day, *row[4:]) for row in filled_rows
    ) == [
        (20, 19, 10, -1, 9),
        (21, 19, 0, -3, -3),
        (21, 19, 10, -3, 7),
        (23, 22, 0, 0, 0),
    ]
