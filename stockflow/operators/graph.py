"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stockflow.functions.quantities import coalesce_zero
from stockflow.operators.joins import join_on, union_by_name
from stockflow.storage import scratch, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges`` must have two columns of the same type. Each component is labelled with one of its nodes.

    Uses randomized contraction: each iteration points every node at its lowest-hashing neighbour and
    merges it into that neighbour or the neighbour's own target. This is expected to remove a constant
    fraction of the nodes for any graph (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020), and contracts a star or a clique in one iteration. High-degree nodes are only
    aggregated or looked up.
    """
    with scratch() as materialize:
        edges = materialize(_simplify_graph(edges.toDF("a", "b")))
        mappings = []
        while not edges.isEmpty():
            mappings.append(
                mapping := materialize(_choose_merge_targets(edges, seed=len(mappings)))
            )
            edges = materialize(
                _simplify_graph(
                    relabel(relabel(edges, "a", mapping).distinct(), "b", mapping)
                )
            )
        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = relabel(mapping, "component", labels)
        return stage(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    joined = join_on(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    pointers = symmetric_edges.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("near")
    )
    two_hop_pointers = join_on(pointers, pointers.toDF("near", "far"), ["near"])
    merge_target = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    return two_hop_pointers.select("node", merge_target.alias("component"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return the ``source``, final ``target`` and ``length`` of each chain whose source has no incoming edge.

    ``edges`` has two 64-bit columns: a unique source and a greater target. Edges are range-partitioned
    by source so that each task can compress paths locally. Only chain starts and the entry points of
    the compressed segments go on to the next iteration, where a self-join doubles each hop (pointer jumping).
    """
    with scratch() as materialize:
        edges = materialize(edges.toDF("source", "target"))
        flagged_edges = join_on(edges, _distinct_targets(edges), ["source"], "left")
        hops = flagged_edges.select(
            "source",
            "target",
            lit(1).cast("bigint").alias("length"),
            isnull("entered").alias("is_start"),
        )
        while True:
            hops = materialize(_compress_paths(hops))
            next_hops = hops.drop("is_start").toDF(
                "target", "next_target", "next_length"
            )
            starts = hops.where("is_start")
            if join_on(starts, next_hops, ["target"], "left_semi").isEmpty():
                return stage(starts.drop("is_start"))
            active_hops = union_by_name(
                starts, join_on(hops, _distinct_targets(hops), ["source"], "left_semi")
            )
            hops = join_on(active_hops, next_hops, ["target"], "left").select(
                "source",
                coalesce("next_target", "target").alias("target"),
                (col("length") + coalesce_zero("next_length")).alias("length"),
                "is_start",
            )


def _distinct_targets(hops: DataFrame) -> DataFrame:
    return (
        hops.select(col("target").alias("source"))
        .distinct()
        .withColumn("entered", lit(True))
    )


def _compress_paths(hops: DataFrame) -> DataFrame:
    """Extend each hop to the furthest target reachable within its Arrow batch."""

    def compress_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sources = pd.Index(pdf["source"])
            target, length = (
                pdf[name].to_numpy(copy=True) for name in ("target", "length")
            )
            while (has_next := (next_idx := sources.get_indexer(target)) >= 0).any():
                length[has_next] += length[next_idx[has_next]]
                target[has_next] = target[next_idx[has_next]]
            yield pdf.assign(target=target, length=length)

    return (
        hops.repartitionByRange("source")
        .sortWithinPartitions("source")
        .mapInPandas(compress_batches, hops.schema)
    )
