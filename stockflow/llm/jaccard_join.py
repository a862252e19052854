"""Cluster near-duplicate documents with an exact grouped prefix join on word shingles.

Documents with the same prefix and size are collapsed into a group; groups that share a prefix shingle
are filtered by size and position; the remaining pairs are expanded to their members and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Clustering needs far fewer edges than there are similar pairs, so the join runs in two passes. The first
compares each set with one likely match per shingle, which merges a large cluster of near duplicates in
linear time. The second compares every remaining candidate pair that is not yet in the same cluster. No
edge that could change a cluster is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
)

from stockflow.llm.bloom import bloom_join
from stockflow.llm.frames import (
    select_keyed_texts,
    row_key,
    unique_column_name,
    workspace,
)
from stockflow.llm.shingles import (
    SimilaritySettings,
    distinct,
    fewest_differences,
    build_shingle_profiles,
    compute_rarity_levels,
)
from stockflow.llm.words import slice_batches
from stockflow.operators.graph import connected_components, relabel
from stockflow.operators.joins import join_on, salted_join, union_by_name
from stockflow.storage import MaterializeFn, stage


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    counter_bits: int = 22,
) -> DataFrame:
    """Assign each document to a cluster, returning ``doc_id, n_shingles, component_id, component_size, is_first, row_key``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A cluster is a connected component of the
    graph of similar pairs; ``component_id`` is its smallest id, and ``is_first`` marks the document with
    that id. Shingles are compared by 64-bit hashes and ordered by rarity using ``2 ** counter_bits``
    counters; more counters mean fewer candidates but never change the result.

    A null or blank text has no shingles and forms a singleton cluster. A text shorter than the shingle length
    is a single shingle. Every input row produces an output row, even if its id is duplicated or null; null ids
    sort last. Other columns are ignored, and an empty input gives an empty result.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    with workspace(docs.sparkSession) as materialize:
        profiles = materialize(
            build_shingle_profiles(
                texts,
                similarity,
                compute_rarity_levels(texts, similarity, counter_bits),
            )
        )
        non_empty = profiles.where("size > 0")
        groups = materialize(
            non_empty.select("group", "size", "rare", "frequent").distinct()
        )
        sets = materialize(
            non_empty.groupBy("set_id", "group", "size", "bitmap").agg(
                F.min(
                    struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
                ).alias("first"),
                count("*").alias("copies"),
            )
        )
        members = _cluster_sets(sets, groups, texts, similarity, materialize)
        clusters = members.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("copies").alias("documents")
        )
        duplicate_sets = materialize(
            join_on(
                members.select("set_id", "label"),
                clusters.where("documents > 1"),
                ["label"],
            )
        )
        clustered_docs = salted_join(
            profiles.select("doc_id", "row_key", "set_id", "size"),
            duplicate_sets,
            ["set_id"],
            "left",
        )
        return stage(
            clustered_docs.select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("first.doc_id", "doc_id").alias("component_id"),
                coalesce("documents", lit(1)).alias("component_size"),
                coalesce(col("first.row_key") == col("row_key"), lit(True)).alias(
                    "is_first"
                ),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first document of each cluster found by :func:`cluster_near_duplicates`, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_col = unique_column_name(docs, "row_key")
    first_keys = (
        cluster_near_duplicates(docs, similarity, id_col, text_col)
        .where("is_first")
        .select("row_key")
        .toDF(key_col)
    )
    keyed_docs = docs.withColumn(key_col, row_key(docs[id_col], docs[text_col]))
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(first_keys.distinct(), key_col)
        .drop(key_col)
    )


def _cluster_sets(
    sets: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return the distinct shingle sets, each with its cluster ``label``."""
    members = sets.select("group", "set_id")
    representatives = members.groupBy("group").agg(F.min("set_id").alias("set_id"))
    rare_postings = _build_postings(groups, "rare", skipped=lit(0))
    frequent_postings = _build_postings(groups, "frequent", skipped=size("rare"))

    # Few groups share a rare shingle, so these pairs are cheap to enumerate with a self-join.
    rare_group_pairs = _join_postings(rare_postings, rare_postings, similarity).where(
        "a_group < b_group"
    )
    rare_pairs = materialize(
        _filter_by_bitmap(
            _expand_group_pairs(rare_group_pairs, members, members), sets, similarity
        )
    )

    # For each frequent shingle, pivot on the group with the lowest share of rarer ones: it is nearest the cluster's centre.
    centrality = struct(col("rest") / col("size"), "size", "group")
    pivots = frequent_postings.groupBy("shingle").agg(
        max_by(struct("group", "size", "rest"), centrality).alias("leader")
    )
    pivot_pairs = _join_postings(
        pivots.select("shingle", "leader.*"), frequent_postings, similarity
    )
    self_pairs = groups.selectExpr("group AS a_group", "group AS b_group")
    likely_pairs = materialize(
        union_by_name(
            _expand_group_pairs(
                union_by_name(pivot_pairs, self_pairs), representatives, members
            ),
            rare_pairs.groupBy("b_set_id").agg(F.min("a_set_id").alias("a_set_id")),
        ).distinct()
    )

    candidate_ids = union_by_name(
        union_by_name(rare_pairs, likely_pairs).select(
            explode(array("a_set_id", "b_set_id")).alias("set_id")
        ),
        join_on(
            members, groups.where(size("frequent") > 0), ["group"], "left_semi"
        ).select("set_id"),
    )
    candidate_sets = materialize(
        sets.join(candidate_ids.distinct(), "set_id").select(
            "set_id", "group", "first.row_key"
        )
    )
    set_texts = materialize(
        bloom_join(texts, candidate_sets, "row_key")
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )
    initial_components = connected_components(
        _verify_pairs(likely_pairs, set_texts, similarity)
    )

    labelled = relabel(
        candidate_sets.selectExpr("set_id", "group", "set_id AS label"),
        "label",
        initial_components,
    )
    # Use the group id as a synthetic shingle so that its members are paired even if no other group shares their prefix.
    group_postings = groups.selectExpr(
        "group", "size", "group AS shingle", "size AS rest"
    )
    frequent_pairs = _find_cross_label_pairs(
        materialize(
            join_on(
                labelled, union_by_name(frequent_postings, group_postings), ["group"]
            )
        ),
        similarity,
    )
    cross_label_pairs = _join_pair_details(
        union_by_name(rare_pairs, frequent_pairs).distinct(),
        labelled.drop("group"),
        "set_id",
    ).where("a_label != b_label")
    edges = _verify_pairs(
        materialize(_filter_by_bitmap(cross_label_pairs, sets, similarity)),
        set_texts,
        similarity,
    )
    merged_components = connected_components(edges.select("a_label", "b_label"))

    singletons = sets.selectExpr("set_id", "first", "copies", "set_id AS label")
    return materialize(
        relabel(
            relabel(singletons, "label", initial_components), "label", merged_components
        )
    )


def _build_postings(groups: DataFrame, prefix_col: str, skipped: Column) -> DataFrame:
    """Return one row per group and prefix shingle; ``rest`` counts the set's shingles from that position onward."""
    entries = groups.select(
        "group",
        "size",
        skipped.alias("skipped"),
        posexplode(prefix_col).alias("at", "shingle"),
    )
    return entries.selectExpr("group", "size", "shingle", "size - skipped - at AS rest")


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"{side}_{name}" for name in df.columns)
    )


def _join_pair_details(
    pairs: DataFrame, details: DataFrame, join_key: str
) -> DataFrame:
    for side in "ab":
        pairs = join_on(pairs, _prefix_columns(details, side), [f"{side}_{join_key}"])
    return pairs


def _join_postings(
    left: DataFrame, right: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Join postings on shingle, keeping the pairs that could be similar if it is their first common shingle."""
    pairs = join_on(
        _prefix_columns(right, "b"), _prefix_columns(left, "a"), ["shingle"]
    )
    return pairs.where(
        similarity.allows(least("a_rest", "b_rest"), col("a_size"), col("b_size"))
    )


def _expand_group_pairs(
    group_pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    pairs = join_on(
        group_pairs.select("a_group", "b_group").distinct(),
        _prefix_columns(left, "a"),
        ["a_group"],
    )
    return (
        join_on(_prefix_columns(right, "b"), pairs, ["b_group"])
        .where("a_set_id != b_set_id")
        .select("a_set_id", "b_set_id")
    )


def _find_cross_label_pairs(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find candidate pairs of sets with different labels, without generating pairs within a label.

    Postings that are equivalent under the filter share a bucket, and the join runs on buckets. Only a bucket
    that could match a set of its own size can be the smaller side, which prunes a large cluster's outliers.
    """
    bucket_cols = ["shingle", "label", "size", "rest"]
    buckets = postings.select(bucket_cols).distinct()
    smaller_buckets = buckets.where(
        similarity.allows(col("rest"), col("size"), col("size"))
    )
    pairs = _join_postings(smaller_buckets, buckets, similarity).where(
        "a_label != b_label AND (a_size < b_size OR a_size = b_size AND a_label < b_label)"
    )
    for side in "ab":
        bucket_members = _prefix_columns(postings.select(*bucket_cols, "set_id"), side)
        pairs = join_on(bucket_members, pairs, bucket_members.columns[:-1])
    return pairs.select("a_set_id", "b_set_id")


def _filter_by_bitmap(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop the pairs whose bitmaps differ too much for them to be similar, before their texts are joined in."""
    columns = pairs.columns

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a = batch["a_size"].to_numpy()
            size_b = batch["b_size"].to_numpy()
            bitmaps = batch["a_bitmap"].to_pylist(), batch["b_bitmap"].to_pylist()
            max_overlap = (
                size_a
                + size_b
                - np.fromiter(map(fewest_differences, *bitmaps), np.int64)
            ) // 2
            yield batch.select(columns).filter(
                similarity.allows(max_overlap, size_a, size_b)
            )

    return _join_pair_details(
        pairs, sets.select("set_id", "size", "bitmap"), "set_id"
    ).mapInArrow(filter_batches, pairs.schema)


def _verify_pairs(
    pairs: DataFrame, set_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the similarity threshold."""
    columns = pairs.columns

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        a, b = distinct(a), distinct(b)
        overlap = np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
        return similarity.allows(overlap, len(a), len(b))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "a_text", "b_text"):
            shingles = similarity.shingles(batch["a_text"]), similarity.shingles(
                batch["b_text"]
            )
            yield batch.select(columns).filter(
                np.fromiter(map(is_similar, *shingles), bool)
            )

    return _join_pair_details(pairs, set_texts, "set_id").mapInArrow(
        verify, pairs.schema
    )
