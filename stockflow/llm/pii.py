"""PII detection: high-recall patterns generate candidate spans, which boosted trees classify at calibrated thresholds.

Detection, scoring and redaction are row-level column expressions, so they need no shuffle and no Python on executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    format_string,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
)

from stockflow.llm.arrays import let, replace_spans, prefix_scan
from stockflow.llm.boosting import BoostedTrees
from stockflow.llm.frames import unique_column_name
from stockflow.llm.pii_spans import (
    CERTAIN_KINDS,
    CANDIDATE_KINDS,
    find_candidate_spans,
    find_certain_spans,
)

_THRESHOLDS = np.arange(50, 100) / 100


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and, per kind, the minimum calibrated probability at which a candidate is classified as PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated_df: DataFrame, precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``start``, ``end``, ``kind``; null means no spans).

    A candidate is labelled positive if a ground-truth span contains it, unless that span is of a different
    candidate kind. At most ``max_candidates``, sampled by hash, are collected to the driver. Candidates from a
    quarter of the texts are held out to calibrate the probabilities and to select, per kind, the lowest threshold
    of at least 0.5 that reaches ``precision``.
    """
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        is_compatible_kind = (span["kind"] == candidate["kind"]) | ~span["kind"].isin(
            *CANDIDATE_KINDS
        )
        return (
            is_compatible_kind
            & (span["start"] <= candidate["start"])
            & (candidate["end"] <= span["end"])
        )

    is_positive = exists("spans", matches_candidate)
    sample = (
        annotated_df.select(
            "text",
            "spans",
            explode_outer(find_candidate_spans(col("text"))).alias("candidate"),
        )
        .select(
            "candidate",
            coalesce(is_positive, lit(False)).alias("is_true"),
            xxhash64("text").alias("draw"),
        )
        .where(candidate.isNotNull())
        .orderBy("draw", "candidate.start", "candidate.kind")
        .select("candidate.features", "candidate.kind", "is_true", col("draw") % 4 == 0)
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("The annotated texts hold no candidate to learn from.")
    features, kinds, labels, held_out = map(np.array, zip(*sample))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)

    def select_threshold(kind: str) -> float:
        for threshold in _THRESHOLDS:
            accepted_labels = labels[
                held_out & (kinds == kind) & (probabilities >= threshold)
            ]
            if accepted_labels.sum() >= precision * len(accepted_labels):
                break
        return float(threshold)

    return SpanModel(trees, {kind: select_threshold(kind) for kind in CANDIDATE_KINDS})


def detect_pii(
    docs: DataFrame, model: SpanModel, text_col: str = "text", output: str = "spans"
) -> DataFrame:
    """Add an array of ``start, end, kind`` spans, sorted by kind and start, with end-exclusive code point offsets.

    The array contains all spans of ``CERTAIN_KINDS``, plus accepted candidates that are not nested in another span.
    Null or empty text has no spans. Rows are processed independently, so duplicates, null ids and other columns
    pass through; only an existing column named ``output`` is overwritten. Empty input gives an empty result.
    """
    candidates_col = unique_column_name(docs, f"{output}_candidates")
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {value!r}D" for kind, value in model.thresholds.items()
    )
    accepted = expr(
        f"filter(`{candidates_col}`, c -> {model.trees.sql('c.features')} >= CASE c.kind {threshold_cases} END)"
    )
    accepted = transform(accepted, lambda candidate: candidate.dropFields("features"))
    spans = _sort_by_kind(
        _drop_nested_spans(concat(find_certain_spans(docs[text_col]), accepted))
    )
    return (
        docs.withColumn(candidates_col, find_candidate_spans(docs[text_col]))
        .withColumn(output, spans)
        .drop(candidates_col)
    )


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving rows, columns and null text."""
    spans_col = unique_column_name(docs, "spans")
    detected_df = detect_pii(docs, model, text_col, spans_col)
    redacted_text = replace_spans(
        detected_df[text_col],
        detected_df[spans_col],
        lambda span: format_string("<%s>", upper(span["kind"])),
    )
    return detected_df.withColumn(text_col, redacted_text).drop(spans_col)


def _kind_rank(span: Column) -> Column:
    return array_position(lit([*CERTAIN_KINDS, *CANDIDATE_KINDS]), span["kind"])


def _sort_by_kind(spans: Column) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(_kind_rank(span), span.alias("span")))
    )["span"]


def _drop_nested_spans(spans: Column) -> Column:
    def keep_outermost(sorted_spans: Column) -> Column:
        def should_keep(span: Column, previous_max_end: Column) -> Column:
            return span["kind"].isin(*CERTAIN_KINDS) | (
                span["end"] > coalesce(previous_max_end, lit(0))
            )

        running_max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    keyed_spans = transform(
        spans,
        lambda span: struct(
            span["start"], -span["end"], _kind_rank(span), span.alias("span")
        ),
    )
    return let(sort_array(keyed_spans)["span"], keep_outermost)
