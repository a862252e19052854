import random

import pytest

from stockflow.operators.graph import connected_components, resolve_chains
from stockflow.plans.recall import recipient_groups
from tests.support import by_hand
from tests.support.tables import to_multiset, run_sql


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *((f"path {n:03d}", f"path {n + 1:03d}") for n in range(200)),
        *((f"leaf {n}", "hub") for n in range(200)),
        *(
            (f"node {rng.randrange(0, 300, 2)}", f"node {rng.randrange(1, 300, 2)}")
            for _ in range(120)
        ),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], ("loop", "loop")], "a string, b string"
    )
    labels = connected_components(edges_df).collect()
    components = {
        frozenset(row.node for row in rows)
        for rows in by_hand.group_by(labels, ["component"]).values()
    }
    assert components == by_hand.find_connected_components(edges)
    assert len(labels) == sum(map(len, components))


@pytest.mark.parametrize("rows_per_batch", [1, 16, 10_000])
def test_resolves_long_interleaved_and_converging_chains(
    spark, configure, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    rng, id_offset = random.Random(4), 2**62
    successors = {
        id_offset + n: id_offset + n + rng.choice([1, 2, 3, 3])
        for n in range(400)
        if rng.random() < 0.99
    }

    def traverse_chain(start):
        node, length = start, 0
        while node in successors:
            node, length = successors[node], length + 1
        return start, node, length

    chains_df = resolve_chains(
        spark.createDataFrame(list(successors.items()), "a bigint, b bigint")
    )
    assert to_multiset(chains_df) == to_multiset(
        [traverse_chain(start) for start in successors.keys() - successors.values()]
    )


def test_recipient_groups_match_reference_implementation(spark, data_dir):
    columns = (
        "request_key, email, country, postal_code, house_number, house_number_addition"
    )
    edges = []
    for order_no, email, *address_parts in run_sql(
        data_dir, f"SELECT {columns} FROM current_orders"
    )[1]:
        email = (email or "").strip(" ").lower()
        address = [(part or "").replace(" ", "").upper() for part in address_parts]
        edges.append((order_no, (email,) if email else order_no))
        edges.append((order_no, tuple(address) if all(address[:3]) else order_no))
    groups = [
        [node for node in component if isinstance(node, str)]
        for component in by_hand.find_connected_components(edges)
    ]
    expected = [
        (order_no, min(group), len(group)) for group in groups for order_no in group
    ]
    assert to_multiset(recipient_groups(spark, data_dir)) == to_multiset(expected)
