"""Column expressions over arrays and text spans that run in near-linear time in the row size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative ``combine``, by stride doubling."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``.

    Spans are structs whose first fields are ``start`` and ``end``: zero-based code point offsets, end exclusive.
    Overlapping spans are merged and use the first span's replacement. Null text stays null, and null
    spans leave the text unchanged.
    """

    def rewrite(
        utf32_text: Column, sorted_spans: Column, running_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a BOM so that the decoder does not strip a leading U+FEFF that belongs to the text.
            slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        suffix = slice_text(
            array_max(running_max_ends), (length(utf32_text) / 4).cast("int")
        )
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        # Fixed-width UTF-32 allows random access; slicing UTF-8 scans from the start of the string.
        return let(
            encode(text, "UTF-32"),
            lambda utf32_text: let(
                prefix_scan(sorted_spans["end"], greatest),
                lambda running_max_ends: rewrite(
                    utf32_text, sorted_spans, running_max_ends
                ),
            ),
        )

    return when(
        size(spans) > 0, let(sort_array(spans), replace_sorted_spans)
    ).otherwise(text)
