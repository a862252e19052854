"""Byte-level BPE tokenization that applies ranked merges to distinct words with Spark higher-order functions.

Each task splits its texts into words and dictionary-encodes them. Only words that the task has not cached
are merged, as byte arrays, with the merge ranks in a literal map. The task then concatenates the token ids
of each text's words. There is no shuffle, so frequent words cannot cause skew.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from stockflow.llm.arrays import let
from stockflow.llm.words import slice_batches
from stockflow.sizes import estimate_size_in_bytes

# The pre-tokenization pattern used with the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# During merging, a single byte's symbol is its value, and a longer piece's symbol is this offset plus its rank.
_NUM_BYTE_VALUES = 256
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_NO_MERGE = 1 << 3 * _FIELD_BITS
# Spark map lookups are linear scans, so the ranks are hashed into this (prime) number of small maps.
_NUM_BUCKETS = 16_381
_BLOCK_BYTES = 2 << 20
_TASK_BYTES = 96 << 20
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(_NUM_BYTE_VALUES), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the rank of each piece, which is also its token id, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(_NUM_BYTE_VALUES)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        if _NUM_BYTE_VALUES + max(self.ranks.values()) >= _FIELD_MASK:
            raise ValueError(
                f"Ranks from {_FIELD_MASK - _NUM_BYTE_VALUES} up are not supported."
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 piece and its rank per line. The file is only needed on the driver."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in lines}, pattern
        )

    def symbol(self, piece: bytes) -> int:
        return piece[0] if len(piece) == 1 else _NUM_BYTE_VALUES + self.ranks[piece]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    remembered_bytes: int = 32 << 20,
    longest_folded_word: int = 512,
) -> DataFrame:
    """Tokenize each row and return the ``keep`` columns, ``token_ids`` and ``packed_ids`` (little-endian uint32).

    Words are encoded independently. A word in the vocabulary is a single token; otherwise the lowest-ranked
    pair, leftmost on ties, is merged until no merge applies. There are no special tokens.
    A task resets its word cache once it exceeds ``remembered_bytes``. The Spark merge expression is quadratic in
    word length, so words longer than ``longest_folded_word`` bytes use an equivalent heap-based merge. Neither
    setting affects the token ids.

    Null or empty text produces no tokens. Rows are independent, so null and duplicate ids pass through, and
    empty input produces empty output. A ``keep`` column with the same name as an output column is overwritten.
    """
    keep = [name for name in keep if name.lower() not in ("token_ids", "packed_ids")]
    passthrough = struct(*(docs[name] for name in keep), lit(True).alias("token_ids"))
    rows = docs.select(
        passthrough.alias("kept"), docs[text_col].cast("string").alias("text")
    )
    # Every task re-encodes the common words, so coalesce small input splits, which avoids a shuffle.
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        min(estimate_size_in_bytes(docs) // _TASK_BYTES, 2**30),
    )
    blocks = _dictionary_encode_words(
        rows.coalesce(num_partitions), vocabulary, remembered_bytes, longest_folded_word
    )
    encoded = _assemble_token_ids(
        blocks.withColumn("words", apply_merges(col("words"), vocabulary)), vocabulary
    )
    return encoded.select(
        *(col("kept")[name].alias(name) for name in keep), "token_ids", "packed_ids"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null input returns null; a null or unknown id decodes to U+FFFD."""
    pieces_by_rank = [None] * (max(vocabulary.ranks.values()) + 1)
    for piece, rank in vocabulary.ranks.items():
        pieces_by_rank[rank] = base64.b64encode(piece).decode()
    # Join pieces as strings, which Spark keeps as raw bytes; concatenating binaries one by one is quadratic.
    pieces = _large_literal(pieces_by_rank, "array<binary>").cast("array<string>")
    return array_join(
        transform(token_ids, lambda token_id: get(pieces, token_id)), "", "�"
    ).cast("binary")


def apply_merges(words: Column, vocabulary: Vocabulary) -> Column:
    """Apply the ranked merges to an array of words, each an array of 64-bit symbols.

    Each symbol is packed into an entry with three bit fields: the merged symbol of the pair, the previous symbol
    and the symbol itself. The minimum entry is therefore the next merge. A piece always forms from the same
    pair, so tied merges have equal entries, and searching for the minimum finds the leftmost.
    """

    def unpack_symbol(entry: Column) -> Column:
        return entry.bitwiseAND(_FIELD_MASK)

    def merge_words(rank_map: Column) -> Column:
        def build_entry(pair: Column) -> Column:
            bucket = get(rank_map, (pair % lit(_NUM_BUCKETS).cast("long")).cast("int"))
            merge_bits = shiftleft(try_element_at(bucket, pair), 2 * _FIELD_BITS)
            return coalesce(merge_bits, lit(_NO_MERGE)).bitwiseOR(pair)

        def merge_pair(entries: Column, left_index: Column) -> Column:
            merged_symbol = shiftright(get(entries, left_index + 1), 2 * _FIELD_BITS)
            prev_pair = (
                get(entries, left_index)
                .bitwiseAND(_FIELD_MASK << _FIELD_BITS)
                .bitwiseOR(merged_symbol)
            )
            next_pair = unpack_symbol(get(entries, left_index + 2)).bitwiseOR(
                shiftleft(merged_symbol, _FIELD_BITS)
            )
            updated_entries = transform(array(prev_pair, next_pair), build_entry)
            return flatten(
                array(
                    F.slice(entries, 1, left_index),
                    updated_entries,
                    F.slice(entries, left_index + 4, size(entries)),
                )
            )

        def merge_step(entries: Column, _: Column) -> Column:
            # Merging the last two entries leaves a trailing null, which array_min ignores.
            left_index = array_position(entries, array_min(entries)).cast("int") - 2
            return when(
                array_min(entries) < _NO_MERGE,
                let(left_index, lambda i: merge_pair(entries, i)),
            ).otherwise(entries)

        def merge_word(word: Column) -> Column:
            def pack_pair(symbol: Column, i: Column) -> Column:
                return shiftleft(
                    coalesce(get(word, i - 1), lit(_FIELD_MASK)), _FIELD_BITS
                ).bitwiseOR(symbol)

            iterations = array_repeat(lit(0), size(word) - 1)
            merged = aggregate(
                iterations,
                transform(transform(word, pack_pair), build_entry),
                merge_step,
            )
            return transform(array_compact(merged), unpack_symbol)

        return transform(words, merge_word)

    buckets = _large_literal(
        _iter_merge_buckets(vocabulary), "array<map<string, long>>"
    )
    return let(buckets.cast("array<map<long, long>>"), merge_words)


def _iter_merge_buckets(vocabulary: Vocabulary) -> Iterator[dict[int, int]]:
    """Yield the hash buckets that map symbol pairs to merged symbols, one at a time to limit memory use."""

    def iter_merges() -> Iterator[tuple[int, int]]:
        for piece in vocabulary.ranks:
            if pair := _find_merge_pair(piece, vocabulary.ranks):
                left, right = map(vocabulary.symbol, pair)
                yield left << _FIELD_BITS | right, vocabulary.symbol(piece)

    merges = np.fromiter(iter_merges(), (np.int64, 2))
    merges = merges[np.argsort(merges[:, 0] % _NUM_BUCKETS, kind="stable")]
    for start, end in pairwise(
        np.searchsorted(merges[:, 0] % _NUM_BUCKETS, np.arange(_NUM_BUCKETS + 1))
    ):
        yield dict(merges[start:end].tolist())


def _find_merge_pair(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the unique pair that merges into ``piece``, or None if merging never produces it.

    Wherever a piece forms, its bytes merge in the same order as in isolation, so no other split needs a rank.
    """
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _FIELD_MASK) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == _FIELD_MASK:
            return None
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts if len(parts) == 2 else None


def _large_literal(values: Iterable, schema: str) -> Column:
    """Build a large array literal from one constant-folded JSON string instead of an expression per element."""
    elements = ",".join(map(json.JSONEncoder(separators=(",", ":")).encode, values))
    return from_json(lit(f"[{elements}]"), schema)


def _dictionary_encode_words(
    rows: DataFrame,
    vocabulary: Vocabulary,
    remembered_bytes: int,
    longest_folded_word: int,
) -> DataFrame:
    """Return blocks of ``texts`` encoded as word ids, each with its new ``words``, whose ids start at ``known``."""

    def to_symbols(word: bytes) -> list[int]:
        if word in vocabulary.ranks:
            return [vocabulary.symbol(word)]
        return (
            list(word)
            if len(word) <= longest_folded_word
            else _merge_with_heap(word, vocabulary)
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(vocabulary.pattern).findall
        is_default_pattern = vocabulary.pattern == SPLIT_PATTERN
        word_cache = pa.chunked_array([], pa.binary())
        for batch in slice_batches(batches, "text", size=_BLOCK_BYTES):
            runs, text_offsets = _split_into_word_runs(
                batch["text"], vocabulary.pattern
            )
            run_words, run_offsets = [], [0]
            for run in runs.dictionary.to_numpy(False):
                is_single_word = is_default_pattern and run.removeprefix(" ").isalpha()
                run_words += [run] if is_single_word else split(run, concurrent=False)
                run_offsets.append(len(run_words))
            word_cache = (
                word_cache
                if word_cache.nbytes <= remembered_bytes
                else pa.chunked_array([], pa.binary())
            )
            num_cached, (word_ids, new_words) = len(word_cache), _assign_word_ids(
                pa.array(run_words, pa.binary()), word_cache
            )
            word_cache = pa.chunked_array([*word_cache.chunks, new_words])
            word_symbols = list(map(to_symbols, new_words.to_numpy(False)))
            text_word_ids = _concat_lists(
                pa.ListArray.from_arrays(run_offsets, word_ids).take(runs.indices),
                text_offsets,
            )
            texts = pa.StructArray.from_arrays(
                [batch["kept"], _pack_lists(text_word_ids)], ["kept", "numbers"]
            )
            yield pa.record_batch(
                {
                    "texts": pa.ListArray.from_arrays([0, len(texts)], texts),
                    "known": pa.array([num_cached], pa.int32()),
                    "words": pa.array([word_symbols], pa.list_(pa.list_(pa.int64()))),
                }
            )
            pa.default_memory_pool().release_unused()

    text_schema = (
        StructType()
        .add("kept", rows.schema["kept"].dataType)
        .add("numbers", BinaryType())
    )
    block_schema = (
        StructType().add("texts", ArrayType(text_schema)).add("known", IntegerType())
    )
    return rows.mapInArrow(
        encode_batches, block_schema.add("words", ArrayType(ArrayType(LongType())))
    )


def _assign_word_ids(
    words: pa.Array, word_cache: pa.ChunkedArray
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's id and the new words. Ids index into ``word_cache`` with the new words appended."""
    encoded = words.dictionary_encode()
    # Build the hash table on the block's distinct words rather than on the much larger cache.
    dictionary_indices = (
        pc.index_in(word_cache, encoded.dictionary).fill_null(-1).to_numpy()
    )
    word_ids = np.full(len(encoded.dictionary), -1, np.int32)
    cached_ids = np.flatnonzero(dictionary_indices >= 0)
    word_ids[dictionary_indices[cached_ids]] = cached_ids
    new_indices = np.flatnonzero(word_ids < 0)
    word_ids[new_indices] = len(word_cache) + np.arange(len(new_indices))
    return word_ids[encoded.indices.to_numpy()], encoded.dictionary.take(new_indices)


def _split_into_word_runs(
    texts: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into runs that can be pre-tokenized independently; return the runs and each text's run offset.

    With the default pattern, a space before non-whitespace starts a word, and an ASCII non-letter after a letter
    ends one. Splitting at these boundaries yields few distinct runs. With any other pattern, each text is one run.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = texts.buffers()[2][offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
            byte_values[1:]
        ]
        is_letter = (byte_values | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return runs.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets`` into a single list."""
    return pa.ListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )


def _pack_lists(lists: pa.ListArray) -> pa.Array:
    parts = np.split(
        lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()[1:-1]
    )
    return pa.array([part.tobytes() for part in parts])


def _assemble_token_ids(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace word ids with token ids. Must run in the task that assigned the word ids, on its blocks in order."""
    byte_token_ids = np.array(
        [vocabulary.ranks[bytes([value])] for value in range(_NUM_BYTE_VALUES)],
        np.int32,
    )

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_cache = pa.array([], pa.list_(pa.int32()))
        for texts, num_cached, words in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            if num_cached.as_py() not in (0, len(token_cache)):
                raise RuntimeError("Blocks of numbered words arrived out of order.")
            symbols = words.values.flatten().to_numpy()
            offsets = words.values.offsets.to_numpy()
            new_token_ids = np.where(
                symbols < _NUM_BYTE_VALUES,
                byte_token_ids[symbols % _NUM_BYTE_VALUES],
                symbols - _NUM_BYTE_VALUES,
            ).astype(np.int32)
            token_cache = pa.concat_arrays(
                [
                    token_cache[: num_cached.as_py()],
                    pa.ListArray.from_arrays(offsets - offsets[0], new_token_ids),
                ]
            )
            passthrough, packed_word_ids = texts.values.flatten()
            word_ids = [
                np.frombuffer(packed, np.int32)
                for packed in packed_word_ids.to_pylist()
            ]
            token_ids = _concat_lists(
                token_cache.take(np.concatenate(word_ids)),
                np.cumsum([0, *map(len, word_ids)]),
            )
            yield pa.record_batch(
                {
                    "kept": passthrough,
                    "token_ids": token_ids,
                    "packed_ids": _pack_lists(token_ids),
                }
            )
            pa.default_memory_pool().release_unused()

    output_schema = StructType([blocks.schema["texts"].dataType.elementType["kept"]])
    output_schema.add("token_ids", ArrayType(IntegerType())).add(
        "packed_ids", BinaryType()
    )
    return blocks.mapInArrow(assemble_batches, output_schema)


def _merge_with_heap(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Return the same symbols as ``apply_merges``, using a heap to run in ``O(n log n)`` time."""
    # Piece boundaries form a doubly linked list; a boundary removed by a merge has no successor.
    next_boundary = [*range(1, len(word) + 1), None]
    prev_boundary = [None, *range(len(word))]
    heap = []

    def push_candidate(boundary: int) -> None:
        start = prev_boundary[boundary]
        end = next_boundary[boundary]
        if (
            start is not None
            and end is not None
            and word[start:end] in vocabulary.ranks
        ):
            heapq.heappush(
                heap, (vocabulary.ranks[word[start:end]], start, boundary, end)
            )

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if next_boundary[start] == boundary and next_boundary[boundary] == end:
            next_boundary[start], next_boundary[boundary], prev_boundary[end] = (
                end,
                None,
                start,
            )
            push_candidate(start)
            push_candidate(end)
    return [
        vocabulary.symbol(word[start:end])
        for start, end in enumerate(next_boundary)
        if end is not None
    ]
