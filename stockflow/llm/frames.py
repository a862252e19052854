"""Row key and intermediate storage helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, isnotnull, isnull, lit, xxhash64

from stockflow.llm.memory import release_freed_memory
from stockflow.storage import MaterializeFn, literal, scratch, stage

_WORKSPACE_SETTINGS = {
    # A materialized result is never recomputed, so its shuffle files can be deleted as soon as it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size because each Python worker holds a few batches outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes intermediate results on shared storage until the block exits.

    Within the block, the session is configured to limit disk usage and Python worker memory, and memory used
    for query planning is released after each step. Results that must outlive the block should be written with
    :func:`stockflow.storage.stage`.
    """
    original_conf = {key: spark.conf.get(key) for key in _WORKSPACE_SETTINGS}
    for key, value in _WORKSPACE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        with scratch() as write_scratch:

            def materialize(rows: DataFrame) -> DataFrame:
                materialized = write_scratch(rows)
                release_freed_memory(spark)
                return materialized

            release_freed_memory(spark)
            yield materialize
            release_freed_memory(spark)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def row_key(identifier: Column, *content: Column) -> Column:
    """Build a short, non-null string key that is equal for rows with the same id and content.

    It is the join key for matching results back to input rows, even when ids are duplicated or null.
    """
    digest = xxhash64(*content, *(isnull(column) for column in content))
    return concat_ws(":", identifier.cast("string"), F.hex(digest)).alias("row_key")


def select_keyed_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id``, ``row_key`` and ``text``, replacing null text with an empty string."""
    identifier, text = rows[id_col], rows[text_col]
    return rows.select(
        identifier.alias("doc_id"),
        row_key(identifier, text),
        coalesce(text, lit("")).alias("text"),
    )


def exclude_keys(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` matches a ``row_key`` in ``unwanted``, preserving all columns."""
    excluded_keys = stage(unwanted.select("row_key").distinct())
    return rows.join(excluded_keys, key == excluded_keys["row_key"], "left_anti")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate a two-column (id, value) DataFrame, keeping the maximum value per id and dropping null ids.

    Only the ids are shuffled to find duplicates, and values are compared only for duplicated ids.
    """
    id_col, value_col = df.columns
    df = df.where(isnotnull(id_col))
    duplicate_ids = stage(df.groupBy(id_col).count().where("count > 1").drop("count"))
    if duplicate_ids.isEmpty():
        return df
    max_values = (
        df.join(duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(F.max(value_col).alias(value_col))
    )
    return df.join(duplicate_ids, id_col, "left_anti").unionByName(max_values)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
