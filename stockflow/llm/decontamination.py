"""Detect benchmark contamination in training documents with spaced-seed hashing.

A spaced seed hashes the words at the 1 positions of a mask and ignores those at the 0 positions, so it can
still match when a word was substituted (Ma, Tromp and Li, "PatternHunter", 2002). Benchmark seeds are
joined to document seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
)

from stockflow.llm.bloom import build_bloom_filter, probe_bloom_filter
from stockflow.llm.frames import select_keyed_texts, row_key, exclude_keys, workspace
from stockflow.llm.words import TokenizedTexts, slice_batches
from stockflow.operators.joins import join_on
from stockflow.storage import stage

_SPAN_COLUMNS = ("start", "end", "n_words", "n_substituted", "item_words")


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for an overlap: ``window`` consecutive words, of which at most ``substitutions`` differ.

    An item shorter than the window must match exactly and in full. Items with fewer than ``min_words`` words are
    too short to indicate contamination and are ignored. The ``masks`` are validated to detect every such overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        cases = [
            (self.window, set(substituted))
            for substituted in combinations(range(self.window), self.substitutions)
        ]
        for length, substituted in [*cases, (self.min_words, set())]:
            placements = (
                [start + offset for offset in mask]
                for mask in self.offsets
                for start in range(length - mask[-1])
            )
            if not any(map(substituted.isdisjoint, placements)):
                raise ValueError(
                    f"No mask hits {length} words with substitutions at {sorted(substituted)}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def along(
        self, doc: np.ndarray, item: np.ndarray, shift: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, substitutions)`` per overlap, with the item aligned at word ``shift`` of the document."""
        start = max(shift, 0)
        end = min(len(doc), len(item) + shift)
        window, max_substitutions = (
            (self.window, self.substitutions)
            if len(item) >= self.window
            else (len(item), 0)
        )
        if len(item) < self.min_words or end - start < window:
            return
        is_match = doc[start:end] == item[start - shift : end - shift]
        window_starts = np.flatnonzero(
            np.convolve(is_match, np.ones(window, int), "valid")
            >= window - max_substitutions
        )
        for run in filter(
            len,
            np.split(
                window_starts, np.flatnonzero(np.diff(window_starts) > window) + 1
            ),
        ):
            matches = (
                start + run[0] + np.flatnonzero(is_match[run[0] : run[-1] + window])
            )
            yield matches[0], matches[-1] + 1, matches[-1] + 1 - matches[0] - len(
                matches
            )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document passage that overlaps an item of ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id, row_key, item_id, start, end, n_words, n_substituted, item_words``, with
    ``start`` and ``end`` in code points. Text is tokenized into lowercase runs of letters and digits.

    Null and empty texts on either side never match, and an empty input gives an empty result. Ids may be
    null or duplicated; rows with the same id and text are reported once. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as materialize:
        items = materialize(
            _add_seeds(
                select_keyed_texts(benchmark, "item_id", "text").distinct(), overlap
            )
        )
        item_seeds = _explode_seeds(items).toDF("item_key", "seed", "item_at")
        candidates = materialize(
            _add_seeds(
                select_keyed_texts(docs, id_col, text_col),
                overlap,
                item_seeds.select("seed"),
            )
        )
        hits = (
            join_on(_explode_seeds(candidates), item_seeds, ["seed"])
            .groupBy("row_key", "item_key")
            .agg(collect_set(col("at") - col("item_at")).alias("shifts"))
        )
        item_texts = items.select("doc_id", "row_key", "text").toDF(
            "item_id", "item_key", "item_text"
        )
        doc_texts = candidates.select("doc_id", "row_key", "text").dropDuplicates(
            ["row_key"]
        )
        return stage(
            _verify_hits(
                join_on(hits, item_texts, ["item_key"]).join(doc_texts, "row_key"),
                overlap,
            )
        )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Summarize :func:`find_benchmark_overlaps` per input row: ``doc_id, contaminated, n_items, longest_overlap`` (in words)."""
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, overlap, id_col, text_col)
        .groupBy("row_key")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("n_words").alias("longest_overlap"),
        )
    )
    return join_on(
        select_keyed_texts(docs, id_col, text_col), overlap_stats, ["row_key"], "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_items", "longest_overlap")
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` reported by :func:`find_benchmark_overlaps`, preserving all columns."""
    contaminated = find_benchmark_overlaps(docs, benchmark, overlap, id_col, text_col)
    return exclude_keys(docs, row_key(docs[id_col], docs[text_col]), contaminated)


def _add_seeds(
    texts: DataFrame, overlap: OverlapSettings, wanted: DataFrame | None = None
) -> DataFrame:
    """Add a ``seeds`` column of seed hashes and word positions, dropping texts that have no seeds.

    If ``wanted`` is given, only seeds that pass a Bloom filter built from it are kept.
    """
    # One false positive among a text's thousands of seeds makes it a candidate, so keep the Bloom filter sparse.
    bloom_filter = (
        None
        if wanted is None
        else texts.sparkSession.sparkContext.broadcast(build_bloom_filter(wanted, 1))
    )

    def add_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = TokenizedTexts.alphanumeric(batch["text"])
            seeds_by_mask = []
            for mask_index, mask in enumerate(overlap.offsets):
                seeds = tokens.windows(mask).view(np.int64) ^ mask_index
                starts = (
                    np.arange(len(seeds))
                    if bloom_filter is None
                    else probe_bloom_filter(bloom_filter.value, seeds)
                )
                starts, rows, positions = tokens.locate(starts, mask[-1] + 1)
                seeds_by_mask.append((rows, seeds[starts], positions))
            rows, seeds, positions = map(np.concatenate, zip(*seeds_by_mask))
            order = np.argsort(rows, kind="stable")
            rows, row_starts = np.unique(rows[order], return_index=True)
            seed_structs = pa.StructArray.from_arrays(
                [seeds[order], positions[order]], ["seed", "at"]
            )
            offsets = np.append(row_starts, len(order)).astype(np.int32)
            yield batch.take(rows).append_column(
                "seeds", pa.ListArray.from_arrays(offsets, seed_structs)
            )

    return texts.mapInArrow(
        add_seeds, f"{texts.schema.toDDL()}, seeds array<struct<seed: long, at: int>>"
    )


def _explode_seeds(seeded_texts: DataFrame) -> DataFrame:
    return seeded_texts.select("row_key", inline("seeds"))


def _verify_hits(hits: DataFrame, overlap: OverlapSettings) -> DataFrame:
    key_cols = ["doc_id", "row_key", "item_id"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", "item_text"):
            docs = TokenizedTexts.alphanumeric(batch["text"])
            items = TokenizedTexts.alphanumeric(batch["item_text"])
            matches = []
            for row, shifts in enumerate(batch["shifts"].to_pylist()):
                doc = docs.of_text(row)
                item = items.of_text(row)
                char_spans = docs.characters(row)
                for shift in shifts:
                    for start, end, n_substituted in overlap.along(doc, item, shift):
                        matches.append(
                            (
                                row,
                                char_spans[start, 0],
                                char_spans[end - 1, 1],
                                end - start,
                                n_substituted,
                                len(item),
                            )
                        )
            if matches:
                rows, *spans = np.array(matches, np.int32).T
                yield pa.record_batch(
                    [*batch.select(key_cols).take(rows).columns, *spans],
                    [*key_cols, *_SPAN_COLUMNS],
                )

    return hits.mapInArrow(
        verify,
        ", ".join(
            [
                hits.select(key_cols).schema.toDDL(),
                *(f"`{name}` int" for name in _SPAN_COLUMNS),
            ]
        ),
    )
