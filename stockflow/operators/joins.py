"""Null-safe, skew-tolerant join and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stockflow.sizes import max_group_rows, get_shuffle_partitions, is_broadcastable

# Any key past this limit holds under 1 / 10,000 of the rows and is left to AQE skew handling.
_MAX_SALTED_KEYS = 10_000
# Salt buckets are hashed to tasks, so the load is only balanced if each task gets several.
_PARTITIONS_PER_TASK = 4
_HOT_KEY_SAMPLE_COUNT = 40


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys`` and the ``where`` condition.

    Adaptive query execution (AQE) can split skewed partitions of this join because both sides come
    directly from a shuffle. A plain join to an aggregate on the same keys reuses the aggregate's
    partitioning and is never split.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run :func:`join_on` with hot keys salted, for ``rows`` that may be mostly duplicates.

    Duplicates compress so well that AQE, which measures partitions in bytes, can miss the skew.
    Unless ``other`` is broadcastable, hot keys are therefore detected from a sample first. Their rows
    are salted round-robin, regardless of input partitioning, and the matching rows of ``other`` are
    replicated for each salt value. Sampling affects only the partitioning, never the result.

    The join keys must have the same types on both sides. Pass the result of :func:`hot_keys` as
    ``hot`` to reuse it across several joins of the same rows.
    """
    hot = hot_keys(rows, other, keys) if hot is None else hot
    if not hot:
        return join_on(rows, other, keys, how, where)
    is_hot = xxhash64(*keys).isin(*hot)
    num_salts = when(
        is_hot, _PARTITIONS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # Sort hot rows by content hash so that salts are deterministic on task retry, regardless of input order.
    sorted_rows = rows.sortWithinPartitions(
        when(is_hot, xxhash64(*(f"`{name}`" for name in rows.columns)))
    )
    row_index = monotonically_increasing_id() + spark_partition_id()
    salted = sorted_rows.withColumn("_salt", (row_index % num_salts).cast("int"))
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_on(salted, replicated, [*keys, "_salt"], how, where).drop("_salt")


def hot_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the largest keys with too many ``rows`` for one task; empty if ``other`` is broadcastable."""
    if is_broadcastable(other):
        return []
    max_rows = max(max_group_rows(rows.sparkSession), 1)
    fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / max_rows)
    sample_counts = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    hot = sample_counts.where(col("count") > max_rows * fraction).orderBy(desc("count"))
    return [key_hash for key_hash, _ in hot.take(_MAX_SALTED_KEYS)]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    A union followed by a group-by can replace a full outer join of aggregates: it needs one shuffle,
    and every key is partially aggregated before it.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
