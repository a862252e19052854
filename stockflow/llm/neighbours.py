"""Approximate nearest neighbour search using balanced posting lists (Chen et al., "SPANN", 2021).

Each vector is assigned to the posting list of its nearest centroid; boundary vectors are also replicated to
adjacent lists. A query finds candidate centroids by traversing a graph that each task holds in memory, prunes
them by distance ratio to the nearest, and is routed to their posting lists. Posting lists and queries are
cogrouped in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    md5,
    pmod,
    sequence,
    size,
    to_json,
    unhex,
    xxhash64,
)

from stockflow.llm.centroids import Centroids, squared_distances
from stockflow.llm.frames import deduplicate_by_id, workspace
from stockflow.llm.words import to_list_array
from stockflow.operators.joins import join_on
from stockflow.storage import stage

_TILE_VECTORS = 4096
_TILE_QUERIES = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index with one posting list per ``list_size`` vectors, capped at ``max_lists``.

    Centroids are fitted on a sample of at most ``sample_rows`` distinct vectors, which is also used to tune the
    search to the target ``recall`` at ``k``. A vector is replicated to at most ``replicas`` lists: those whose
    centroids are within ``closure`` times the distance to its nearest centroid.
    """

    list_size: int = 128
    max_lists: int = 4096
    sample_rows: int = 32_768
    replicas: int = 6
    closure: float = 1.1
    k: int = 10
    recall: float = 0.98


@dataclass(frozen=True)
class VectorIndex:
    """Centroids (None for an empty index) and ``postings`` with ``vec_id``, ``vector`` and its assigned ``lists``."""

    centroids: Centroids | None
    postings: DataFrame


def build_index(
    rows: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index over all valid vectors.

    A vector is excluded if it is null, empty or all zeros, has a null or non-finite component, has a null id, or
    does not have the most common dimension. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored.
    """
    vectors = _select_valid_vectors(rows, id_col, vector_col)
    most_common_size = (
        vectors.groupBy(size("vector").alias("n"))
        .count()
        .orderBy(desc("count"), "n")
        .first()
    )
    if most_common_size is None:
        return VectorIndex(
            None, vectors.withColumn("lists", array().cast("array<int>"))
        )
    dimensions, count = most_common_size
    vectors = vectors.where(size("vector") == dimensions)
    hash_bucket = pmod(xxhash64("vec_id"), lit(count))
    sampled_df = (
        vectors.where(hash_bucket < 2 * settings.sample_rows)
        .select("vector")
        .distinct()
    )
    sample = _to_matrix(
        sampled_df.orderBy(xxhash64("vector"))
        .limit(settings.sample_rows)
        .toArrow()["vector"]
    )
    num_lists = min(
        math.ceil(count / settings.list_size),
        math.ceil(len(sample) / 8),
        settings.max_lists,
    )
    centroids = Centroids.fit(
        sample,
        num_lists,
        settings.replicas,
        settings.closure,
        settings.k,
        settings.recall,
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = centroids.lists_to_store(_to_matrix(batch["vector"]))
            offsets = np.append(0, np.cumsum((list_ids >= 0).sum(axis=1))).astype(
                np.int32
            )
            yield batch.append_column(
                "lists", pa.ListArray.from_arrays(offsets, list_ids[list_ids >= 0])
            )

    return VectorIndex(
        centroids,
        stage(
            vectors.mapInArrow(
                assign_lists, f"{vectors.schema.toDDL()}, lists array<int>"
            )
        ),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exhaustive: bool = False,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k``, excluding its own id.

    ``score`` is the Euclidean distance in double precision, and ties are broken by the smaller id. A query whose
    posting lists contain too few vectors falls back to a full scan; ``exhaustive`` forces this for all queries.
    Queries are validated as in :func:`build_index`. The result is empty if the index or the queries are empty.
    """
    dimensions = index.centroids.points.shape[1] if index.centroids else -1
    with workspace(queries.sparkSession) as materialize:
        valid_queries = _select_valid_vectors(queries, id_col, vector_col).where(
            size("vector") == dimensions
        )
        valid_queries = materialize(
            valid_queries.toDF("query_id", "vector").withColumn(
                "query", unhex(md5(to_json("vector")))
            )
        )
        # Search each distinct query vector once, fetching k + 1 neighbours because the self-match is dropped later.
        distinct_queries = valid_queries.select("query", "vector").distinct()
        routed_queries = materialize(
            _route_queries(distinct_queries.where(lit(not exhaustive)), index.centroids)
        )
        matches = materialize(
            _scan_posting_lists(index.postings, routed_queries, k + 1)
        )
        complete_queries = matches.groupBy("query").count().where(col("count") > k)
        fallback_queries = materialize(
            distinct_queries.join(complete_queries, "query", "left_anti")
        )
        if not fallback_queries.isEmpty():
            single_list = array(lit(0))
            exact_matches = _scan_posting_lists(
                index.postings.withColumn("lists", single_list),
                fallback_queries.withColumn("lists", single_list),
                k + 1,
            )
            matches = matches.join(fallback_queries, "query", "left_anti").unionByName(
                exact_matches
            )
        ranked = (
            join_on(valid_queries.drop("vector"), matches, ["query"])
            .where("query_id != vec_id")
            .selectExpr(
                "query_id",
                "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank",
                "vec_id",
                "score",
            )
        )
        return stage(ranked.where(col("rank") <= k))


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return recall at ``k`` of :func:`search` against a tiled brute-force search, or 1 if there are no neighbours."""
    exact, approximate = (
        search(index, queries, k, id_col, vector_col, exhaustive)
        for exhaustive in (True, False)
    )
    return 1 - exact.join(
        approximate, ["query_id", "vec_id"], "left_anti"
    ).count() / max(exact.count(), 1)


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(rows[id_col], rows[vector_col].cast("array<double>")).toDF(
        "vec_id", "vector"
    )
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    return deduplicate_by_id(vectors.where(is_valid))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _route_queries(queries: DataFrame, centroids: Centroids | None) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = [
                centroids.lists_to_read(query) for query in _to_matrix(batch["vector"])
            ]
            yield batch.append_column("lists", to_list_array(list_ids, pa.int32()))

    return queries.mapInArrow(
        route_batches, f"{queries.schema.toDDL()}, lists array<int>"
    )


def _scan_posting_lists(postings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query, vec_id, score`` for each query's ``k`` nearest neighbours within its posting lists."""

    def count_splits(rows: DataFrame, output_col: str, split_size: int) -> DataFrame:
        per_list = rows.select(explode("lists").alias("list")).groupBy("list")
        return per_list.agg(ceil(F.count("*") / split_size).alias(output_col))

    # Safe to broadcast: there is one row per posting list, and the index settings cap the number of lists.
    split_counts = broadcast(
        count_splits(postings, "shards", _TILE_VECTORS).join(
            count_splits(queries, "blocks", _TILE_QUERIES), "list"
        )
    )

    def group_by_tile(
        rows: DataFrame, key_col: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        exploded = rows.select(key_col, "vector", explode("lists").alias("list")).join(
            split_counts, "list"
        )
        tile_keys = {
            salt_col: pmod(xxhash64(key_col), salt_col),
            replica_col: explode(sequence(lit(0), col(replica_col) - 1)),
        }
        return exploded.withColumns(tile_keys).groupBy("list", "shards", "blocks")

    def search_tile(tile_postings: pa.Table, tile_queries: pa.Table) -> pa.Table:
        tile_postings = tile_postings.sort_by("vec_id")
        matches = []
        if len(tile_postings) and len(tile_queries):
            vectors = _to_matrix(tile_postings["vector"])
            query_vectors = _to_matrix(tile_queries["vector"])
            approx_distances = squared_distances(query_vectors, vectors)
            tolerance = 1e-12 * (
                np.square(vectors).sum(axis=1).max()
                + np.square(query_vectors).sum(axis=1)
            )
            cutoffs = (
                np.partition(approx_distances, min(k, len(vectors)) - 1, axis=1)[
                    :, min(k, len(vectors)) - 1
                ]
                + tolerance
            )
            for query_index, query_vector in enumerate(query_vectors):
                candidate_indices = np.flatnonzero(
                    approx_distances[query_index] <= cutoffs[query_index]
                )
                scores = np.sqrt(
                    np.square(vectors[candidate_indices] - query_vector).cumsum(axis=1)[
                        :, -1
                    ]
                )
                matches.extend(
                    (query_index, candidate_indices[i], scores[i])
                    for i in scores.argsort(kind="stable")[:k]
                )
        query_indices, vector_indices, scores = np.array(matches).reshape(-1, 3).T
        id_columns = {
            "query": tile_queries["query"].take(query_indices.astype(int)),
            "vec_id": tile_postings["vec_id"].take(vector_indices.astype(int)),
        }
        return pa.table({**id_columns, "score": scores})

    tiles = group_by_tile(postings, "vec_id", "shards", "blocks").cogroup(
        group_by_tile(queries, "query", "blocks", "shards")
    )
    candidates = tiles.applyInArrow(
        search_tile,
        f"query binary, {postings.select('vec_id').schema.toDDL()}, score double",
    )
    # A replicated vector can be returned more than once with the same score; dense_rank gives its duplicates one rank.
    rank = expr("dense_rank() OVER (PARTITION BY query ORDER BY score, vec_id)")
    return (
        candidates.withColumn("place", rank)
        .where(col("place") <= k)
        .drop("place")
        .distinct()
    )
