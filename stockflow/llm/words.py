"""Words and word windows of an Arrow column of texts as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes in ``columns``, to bound a task's memory."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        firsts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
        for start, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, end - start)


def to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all texts, each after one space and the last before eight, and where each text's space is."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    joined = b" " + b" ".join(texts.to_pylist()) + b" " * 8
    return np.frombuffer(joined, np.uint8), offsets - offsets[0] + np.arange(
        len(offsets)
    )


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-case UTF-8 belong to letters: a to z, and all beyond ASCII but punctuation."""
    is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    # Latin-1 signs, general punctuation and CJK punctuation: first byte, highest second byte, length.
    for first, second, length in ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3)):
        starts = np.flatnonzero(data == first)
        is_letter[starts[data[starts + 1] <= second, None] + np.arange(length)] = False
    return is_letter


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map in which every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For every start at which they fit, one hash of the words at the ascending ``offsets`` from it."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def to_list_array(parts: Sequence[np.ndarray], item: pa.DataType) -> pa.ListArray:
    """An Arrow column with one list per array; there must be at least one."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(parts).astype(item.to_pandas_dtype()))
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, end to end. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    _data: np.ndarray
    _text_offsets: np.ndarray
    _edges: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Runs of anything but ASCII white space, with A to Z in lower case."""
        data, offsets = to_space_delimited_bytes(texts)
        data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20))
        return cls._of(data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 4))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Runs of letters and digits, in lower case, so that punctuation and case make no difference."""
        data, offsets = to_space_delimited_bytes(pc.utf8_lower(texts))
        return cls._of(
            data, offsets, letter_bytes(data) | (data - np.uint8(ord("0")) < 10)
        )

    @classmethod
    def _of(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> TokenizedTexts:
        edges = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
        starts = edges[:, 0].copy()
        lengths = edges[:, 1] - edges[:, 0]
        eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        heads = eight_bytes[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            part = (
                eight_bytes[starts[longer] + done]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[longer] - done, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ part)
            longer = longer[lengths[longer] > done + 8]
        hashes[longer] = [
            xxhash.xxh3_64_intdigest(data[start:end]) for start, end in edges[longer]
        ]
        return cls(hashes, np.searchsorted(starts, offsets), data, offsets, edges)

    def of_text(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def windows(self, offsets: Sequence[int]) -> np.ndarray:
        """:func:`window_hashes` over all words, including the windows that straddle two texts."""
        return window_hashes(self.hashes, offsets)

    def runs(self, span: int) -> np.ndarray:
        """The same as ``windows(range(span))``, in steps that double the words covered."""
        combined, width = self.hashes, 1
        for bit in f"{span:b}"[1:]:
            combined = (
                combined[:-width]
                * np.uint64(pow(int(_HASH_MULTIPLIER), width, 1 << 64))
                + combined[width:]
            )
            width *= 2
            if bit == "1":
                combined = combined[:-1] * _HASH_MULTIPLIER + self.hashes[width:]
                width += 1
        return mix64(combined)

    def locate(
        self, starts: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those ``starts`` that have ``span`` words within one text, with that text and their place in it."""
        texts = np.searchsorted(self.bounds, starts, side="right") - 1
        fits = starts + span <= self.bounds[texts + 1]
        starts, texts = starts[fits], texts[fits]
        return starts, texts, (starts - self.bounds[texts]).astype(np.int32)

    def characters(self, text: int) -> np.ndarray:
        """The start and end of each word of a text, in code points."""
        first = self._text_offsets[text] + 1
        last = self._text_offsets[text + 1]
        continuations = np.flatnonzero(self._data[first:last] & 0xC0 == 0x80)
        edges = self._edges[self.bounds[text] : self.bounds[text + 1]] - first
        return edges - np.searchsorted(continuations, edges)
