"""Build rarity-ordered shingle sets and the per-text profiles used by a prefix-filtering similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stockflow.llm.words import (
    TokenizedTexts,
    to_list_array,
    slice_batches,
    window_hashes,
)

# Levels below this threshold are quantile ranks of the counts; levels at or above it scale with the log of the count.
_FREQUENT_THRESHOLD = 128
_LEVEL_SHIFT = np.uint64(56)
_COUNTERS_PER_ROW = 1 << 12


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100."
            )

    def allows(self, overlap, size_a, size_b):
        """Check whether sets sharing ``overlap`` shingles meet the Jaccard threshold. Accepts numbers or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size_a + size_b)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees at least one shingle in common with any similar set."""
        return size * (100 - self.percent) // 100 + 1

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes, including duplicates. A text under ``words`` words yields one shingle."""
        tokens = TokenizedTexts.between_spaces(texts)
        windows = tokens.windows(range(self.words))
        return [
            (
                windows[start : end - self.words + 1]
                if end - start >= self.words
                else window_hashes(tokens.hashes[start:end], range(max(end - start, 1)))
            )
            for start, end in pairwise(tokens.bounds.tolist())
        ]


def compute_rarity_levels(
    texts: DataFrame, similarity: SimilaritySettings, counter_bits: int
) -> np.ndarray:
    """Count the corpus's shingles in a fixed number of hashed counters and quantize the counts into levels.

    A prefix join is exact under any fixed ordering; sorting frequent shingles last makes it fast. Counters
    never underestimate, so they also bound the number of texts that can share a shingle below
    the frequent levels.
    """
    num_counters = max(1 << counter_bits, _COUNTERS_PER_ROW)

    def pack_counts(counts_by_row: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = [
            counts.astype(np.min_scalar_type(counts.max())).tobytes()
            for counts in counts_by_row.values()
        ]
        return pa.record_batch(
            {
                "row": pa.array(list(counts_by_row), pa.int32()),
                "counts": pa.array(packed, pa.binary()),
            }
        )

    def unpack_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(counts, f"u{len(counts) // _COUNTERS_PER_ROW}")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for batch in slice_batches(batches, "text"):
            hashes = np.concatenate(similarity.shingles(batch["text"]))
            np.add.at(counts, hashes.view(np.int64) & (num_counters - 1), np.uint32(1))
        yield pack_counts(
            {
                row: row_counts
                for row, row_counts in enumerate(counts.reshape(-1, _COUNTERS_PER_ROW))
                if row_counts.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row, counts in zip(batch["row"].to_pylist(), batch["counts"]):
                totals[row] = totals.get(row, 0) + unpack_counts(counts.as_py()).astype(
                    np.int64
                )
        yield pack_counts(totals)

    schema = "row int, counts binary"
    totals_df = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition("row")
        .mapInArrow(merge_counts, schema)
    )
    nonzero_rows = {row: unpack_counts(counts) for row, counts in totals_df.collect()}
    min_dtype = np.result_type(
        np.uint8, *{counts.dtype for counts in nonzero_rows.values()}
    )
    table = np.zeros((num_counters // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), min_dtype)
    for row, counts in nonzero_rows.items():
        table[row] = counts
    return _quantize_counts(table).ravel()


def _quantize_counts(table: np.ndarray) -> np.ndarray:
    """Map each counter to its rarity level. Rows are upcast one at a time to avoid a 64-bit copy of the table."""
    bin_edges = np.quantile(
        table, np.arange(1, _FREQUENT_THRESHOLD) / _FREQUENT_THRESHOLD, method="lower"
    ).astype(np.int64)
    median = bin_edges[len(bin_edges) // 2]
    noise_threshold = median + 4 * np.sqrt(median) + 16
    levels = np.empty(table.shape, np.uint8)
    for row_levels, row in zip(levels, table):
        counts = row.astype(np.int64)
        row_levels[:] = np.searchsorted(bin_edges, counts)
        is_frequent = counts > noise_threshold
        row_levels[is_frequent] = np.minimum(
            _FREQUENT_THRESHOLD + 3 * np.log2(counts[is_frequent] - median), 255
        )
    return levels


def build_shingle_profiles(
    texts: DataFrame, similarity: SimilaritySettings, levels: np.ndarray
) -> DataFrame:
    """Replace the ``text`` column with a profile of its shingle set.

    Identical sets share a ``set_id``, and sets with the same ``size`` and prefix share a ``group``. The prefix
    is split into its ``rare`` shingles followed by its ``frequent`` ones. ``bitmap`` holds the parity of the
    shingle count in each hash bucket; the number of buckets is a power of two.
    """
    # The broadcast takes one byte per counter, regardless of corpus size.
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity_levels = broadcast_levels.value
        min_frequent_rank = np.uint64(_FREQUENT_THRESHOLD) << _LEVEL_SHIFT
        for batch in slice_batches(batches, "text"):
            shingles = similarity.shingles(batch["text"])
            hashes = np.concatenate(shingles)
            ranks = (
                rarity_levels[hashes.view(np.int64) & (len(rarity_levels) - 1)].astype(
                    np.uint64
                )
                << _LEVEL_SHIFT
            )
            ranks |= hashes >> np.uint64(8)
            sets = [
                distinct(ranks[start:end])
                for start, end in pairwise(np.cumsum([0, *map(len, shingles)]))
            ]
            prefixes = [
                members[: similarity.prefix_length(len(members))] for members in sets
            ]
            rare_counts = [
                prefix.searchsorted(min_frequent_rank) for prefix in prefixes
            ]
            group_ids = [
                xxhash.xxh3_64_intdigest(prefix, seed=len(members))
                for prefix, members in zip(prefixes, sets)
            ]
            profile_columns = {
                "set_id": pa.array(
                    [xxhash.xxh3_128_digest(members) for members in sets]
                ),
                "size": pa.array(map(len, sets), pa.int64()),
                "group": np.array(group_ids, np.uint64).view(np.int64),
                "rare": to_list_array(
                    [
                        prefix[:num_rare]
                        for prefix, num_rare in zip(prefixes, rare_counts)
                    ],
                    pa.int64(),
                ),
                "frequent": to_list_array(
                    [
                        prefix[num_rare:]
                        for prefix, num_rare in zip(prefixes, rare_counts)
                    ],
                    pa.int64(),
                ),
                "bitmap": pa.array(map(_parity_bitmap, sets), pa.binary()),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | profile_columns
            )

    profile_schema = "set_id binary, size long, group long, rare array<long>, frequent array<long>, bitmap binary"
    return texts.mapInArrow(
        compute_profiles, f"{texts.drop('text').schema.toDDL()}, {profile_schema}"
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _parity_bitmap(members: np.ndarray) -> bytes:
    num_buckets = max(2 << len(members).bit_length(), 64)
    counts = np.bincount(
        (members.view(np.int64) >> 24) & (num_buckets - 1), minlength=num_buckets
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def fewest_differences(bitmap_a: bytes, bitmap_b: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two shingle sets."""
    width = min(len(bitmap_a), len(bitmap_b))
    parity = 0
    concatenated = bitmap_a + bitmap_b
    for start in range(0, len(concatenated), width):
        parity ^= int.from_bytes(concatenated[start : start + width])
    return parity.bit_count()
