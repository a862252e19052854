"""Helpers for handling nulls and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first, least, lit, sequence, when

from stockflow.functions.quantities import total
from stockflow.operators.joins import salted_join
from stockflow.sizes import get_shuffle_partitions

COPIES_PER_TASK = 10_000


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def fill_null_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with ``''`` in the given string columns, or in all string columns by default."""
    return df.fillna("", subset=columns and list(columns))


def consolidate(df: DataFrame, keys: Sequence[str], measure: str = "qty") -> DataFrame:
    """Aggregate to one row per key, with the summed measure and the row count in ``copies``.

    A single-row group keeps its measure even if it is null; a group of several nulls sums to 0.
    """
    row_count = F.count("*")
    measure_sum = when(row_count == 1, F.sum(measure)).otherwise(total(measure))
    return df.groupBy(*keys).agg(measure_sum.alias(measure), row_count.alias("copies"))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once, with the key's row count in ``copies``.

    Aggregating and joining back avoids skew: a window would send all rows of a key to one task.
    """
    duplicate_keys = (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).where(col("copies") > 1)
    )
    return salted_join(df, duplicate_keys, keys)


def find_unique_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    non_key_aggs = [first(name).alias(name) for name in df.columns if name not in keys]
    grouped_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"), *non_key_aggs)
    return grouped_df.where(col("_copies") == 1).select(df.columns)


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    This lets a join run on pre-aggregated rows instead of duplicates. Rows with a count above
    ``per_task`` are split into chunks and repartitioned across tasks; other rows are not shuffled.
    """
    count = col(count_col)
    chunks = (
        df.where(count > per_task)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(per_task))))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(count_col, least(count - col("_done"), lit(per_task)))
        .drop("_done")
    )
    bounded_df = df.where(count.between(1, per_task)).unionByName(chunks)
    return bounded_df.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )
