"""A size-bounded Bloom filter that removes non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, xxhash64

# Bounds on the number of 64-bit blocks (at most 64 MiB). Past the cap, more values only raise the false positive rate.
_MIN_BLOCKS = 1 << 17
_MOST_BLOCKS = 1 << 23
_BIT_SHIFTS = (34, 40, 46, 52, 58)


def build_bloom_filter(hashes: DataFrame, values_per_block: int = 6) -> np.ndarray:
    """Build a blocked Bloom filter from a single column of 64-bit hashes and return its blocks."""
    num_blocks = min(
        max(1 << (hashes.count() // values_per_block).bit_length(), _MIN_BLOCKS),
        _MOST_BLOCKS,
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_blocks = (
        hashes.toDF("hash")
        .groupBy(col("hash").bitwiseAND(num_blocks - 1))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return blocks


def probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    probed_blocks = blocks[hashes & (len(blocks) - 1)]
    candidates = np.flatnonzero(probed_blocks)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            (probed_blocks[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def bloom_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Inner join a large, wide ``df`` to the materialized table ``wanted``, which matches few of its rows."""
    return _apply_bloom_filter(
        df, key, _broadcast_key_filter(wanted, key), passes=True
    ).join(wanted, key)


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a large, wide ``df`` to a materialized table with few matches, shuffling only candidate rows."""
    blocks = _broadcast_key_filter(lookup_df, key)
    joined = _apply_bloom_filter(df, key, blocks, passes=True).join(
        lookup_df, key, "left"
    )
    return joined.unionByName(
        _apply_bloom_filter(df, key, blocks, passes=False), allowMissingColumns=True
    )


def _broadcast_key_filter(df: DataFrame, key: str) -> Broadcast[np.ndarray]:
    return df.sparkSession.sparkContext.broadcast(
        build_bloom_filter(df.select(xxhash64(key)))
    )


def _apply_bloom_filter(
    df: DataFrame, key: str, blocks: Broadcast[np.ndarray], passes: bool
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_mask = np.full(len(batch), not passes)
            keep_mask[probe_bloom_filter(blocks.value, batch[0].to_numpy())] = passes
            yield batch.remove_column(0).filter(keep_mask)

    return df.select(xxhash64(key), "*").mapInArrow(filter_batches, df.schema)
