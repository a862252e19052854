"""Per-language text likelihoods estimated from counts of hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract

from stockflow.llm.words import letter_bytes, slice_batches, to_space_delimited_bytes

UNDETERMINED = "und"

_NUM_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _NUM_BUCKET_BITS
# Uniform smoothing weight, to allow for out-of-language trigrams such as those in names and loanwords.
_FOREIGN_SHARE = 0.05


def primary_language_subtag(language: Column) -> Column:
    """Extract the primary subtag, e.g. ``en`` from ``en``, ``EN-gb`` or ``en_US``. Null or blank input gives null."""
    return nullif(
        regexp_extract(lower(language.cast("string")), r"[a-z0-9]+", 0), lit("")
    )


@dataclass(frozen=True)
class TextModel:
    """Trigram log probabilities, one row per language. The last row, ``und``, is a uniform fallback for unknown text."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_text_model(
    labelled: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_languages: int = 256,
) -> TextModel:
    """Fit a model from the trigram counts of labelled rows. Rows without a language or without letters are ignored.

    The model takes 256 KiB per language. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    training_df = labelled.select(
        primary_language_subtag(labelled[language_col]).alias("language"),
        labelled[text_col].cast("string").alias("text"),
    ).where(col("language") != UNDETERMINED)
    if training_df.select("language").distinct().count() > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in slice_batches(batches, "text"):
            for language in batch["language"].unique():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                counts[language.as_py()] += np.bincount(buckets, minlength=_NUM_BUCKETS)
        for language, bucket_counts in counts.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": bucket_counts[buckets],
                }
            )

    partial_counts = training_df.mapInArrow(
        count_trigrams, "language string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = totals["language"].unique().sort()
    counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
    counts[
        pc.index_in(totals["language"], languages).to_numpy(),
        totals["bucket"].to_numpy(),
    ] = totals["n"].to_numpy()
    counts[-1] = 1
    probabilities = (1 - _FOREIGN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _FOREIGN_SHARE / _NUM_BUCKETS
    return TextModel(
        (*languages.to_pylist(), UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def compute_log_likelihoods(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with its ``letter_bytes`` count and its ``log_likelihood`` under each language."""
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            buckets, bounds = _hash_trigrams(batch["text"])
            letter_counts = np.diff(bounds)
            sums = np.zeros((len(batch), len(broadcast_log_probs.value)))
            for language_index, log_probs in enumerate(broadcast_log_probs.value):
                sums[letter_counts > 0, language_index] = np.add.reduceat(
                    log_probs[buckets], bounds[:-1][letter_counts > 0], dtype=float
                )
            offsets = np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32)
            # Trigrams overlap, so every byte has been counted three times.
            scores = pa.ListArray.from_arrays(offsets, sums.ravel() / 3)
            scored = batch.drop_columns("text").append_column(
                "letter_bytes", pa.array(letter_counts)
            )
            yield scored.append_column("log_likelihood", scores)

    return df.mapInArrow(
        score_batches,
        f"{df.drop('text').schema.toDDL()}, letter_bytes long, log_likelihood array<double>",
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into those buckets."""
    data, offsets = to_space_delimited_bytes(pc.utf8_lower(texts))
    is_letter = letter_bytes(data)
    codes = (data * is_letter).astype(np.uint32)
    hashes = (
        (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
    ) >> (32 - _NUM_BUCKET_BITS)
    positions = np.flatnonzero(is_letter[1:-1])
    return hashes[positions].astype(np.intp), np.searchsorted(positions, offsets)
