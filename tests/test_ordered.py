import random
from collections import Counter
from datetime import date
from itertools import zip_longest

import pytest

from stockflow.operators.batch_codes import suggest_nearest_codes
from stockflow.operators.cleaning import repeat_rows
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.supply import allocate_stock
from stockflow.sizes import MAX_GROUP_ROWS_CONF
from tests.support.tables import to_multiset


@pytest.fixture(params=[False, True], ids=["whole", "sliced"])
def sliced(request, configure):
    if request.param:
        configure(
            {
                MAX_GROUP_ROWS_CONF: "10",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
    return request.param


def test_window_functions_match_python_reference(spark, sliced):
    rng = random.Random(6)
    rows, expected = [], []
    for group, size in {"hot": 300, None: 60, "lone": 1, "small": 5}.items():
        values = [
            rng.randrange(-5, 9) if rng.random() < 0.03 else None for _ in range(size)
        ]
        for position, value in enumerate(values):
            running_values, preceding_values = (
                [None, *(v for v in values[:end] if v is not None)]
                for end in (position + 1, position)
            )
            rows.append((group, position, value))
            next_position = position + 1 if position + 1 < size else None
            expected.append(
                (
                    *rows[-1],
                    position + 1,
                    sum(running_values[1:]),
                    running_values[-1],
                    preceding_values[-1],
                    next_position,
                )
            )
    rng.shuffle(rows)

    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
    )
    result = (
        groups.row_number("number")
        .running_sum("so_far", "value")
        .last_seen("seen", "value")
        .last_seen("earlier", "value", before=True)
        .next_value("following", "place")
    )
    assert groups.sliced == sliced
    assert to_multiset(result.to_frame()) == to_multiset(expected)


def test_allocation_matches_unit_by_unit_reference(spark, sliced):
    rng = random.Random(9)

    def generate_rows(prefix, sizes):
        days = [date(2024, 1, 1), date(2024, 1, 2), None]
        return [
            (product, f"{prefix}{n}", rng.randint(1, 4), rng.choice(days))
            for product, size in sizes.items()
            for n in range(size)
        ]

    def expand_to_units(rows, product):
        sorted_rows = sorted(rows, key=lambda row: (row[3] or date.max, row[1]))
        return [
            name
            for row_product, name, qty, _ in sorted_rows
            if row_product == product
            for _ in range(qty)
        ]

    order_counts = {"short": 60, "ample": 20, "absent": 3}
    demand = generate_rows("order ", order_counts)
    supply = generate_rows("batch ", {"short": 30, "ample": 50, "unwanted": 3})
    expected_allocations = Counter(
        (product, order_no, batch)
        for product in order_counts
        for order_no, batch in zip_longest(
            expand_to_units(demand, product), expand_to_units(supply, product)
        )
        if order_no
    )
    allocations_df = allocate_stock(
        spark.createDataFrame(
            demand, "product string, order_no string, qty bigint, order_date date"
        ),
        spark.createDataFrame(
            supply, "product string, batch string, qty bigint, best_before date"
        ),
    )
    assert to_multiset(allocations_df) == to_multiset(
        [(*key, qty) for key, qty in expected_allocations.items()]
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"none": 0, "one": 1, "full": 10, "over": 11, "hot": 1000}
    repeated_df = repeat_rows(
        spark.createDataFrame(list(counts.items()), "key string, n bigint"),
        "n",
        per_task=10,
    )
    rows = repeated_df.selectExpr("key", "spark_partition_id() AS task").collect()
    assert Counter(row.key for row in rows) == Counter(counts)
    assert max(Counter(row.task for row in rows).values()) < 200


def test_nearest_codes_match_brute_force_search(spark):
    rng = random.Random(10)
    codes = sorted(
        {"".join(rng.choices("aAbé😀 ", k=rng.randint(1, 5))) for _ in range(700)}
    )
    known_codes = rng.sample(codes, 40)

    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    def find_nearest(code):
        distance, best_match = min(
            (levenshtein(code.strip().upper(), candidate.strip().upper()), candidate)
            for candidate in known_codes
        )
        return (
            ("007", code, best_match, distance)
            if distance <= 1
            else ("007", code, None, None)
        )

    def create_batches_df(batches, *extra_rows):
        return spark.createDataFrame(
            [*(("007", batch) for batch in batches), *extra_rows],
            "sku string, batch string",
        )

    suggestions_df = suggest_nearest_codes(
        create_batches_df(codes),
        create_batches_df(known_codes, *(("008", code) for code in codes)),
    )
    assert to_multiset(suggestions_df) == to_multiset(
        [find_nearest(code) for code in codes]
    )
