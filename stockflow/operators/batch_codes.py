"""Detect mistyped batch codes and batches with conflicting best-before dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
    trim,
    upper,
    when,
)

from stockflow.functions.quantities import total
from stockflow.functions.text import is_null_or_empty
from stockflow.operators.cleaning import all_not_null
from stockflow.operators.joins import union_by_name
from stockflow.schemas import BATCH_KEY
from stockflow.sizes import compute_num_partitions
from stockflow.storage import stage

_PATTERN_KEY = ["sku", "gap", "rest"]
_NO_GAP = -1
# Each character of a code generates up to three patterns.
_CHARACTERS_PER_TASK = 150_000


def find_orphan_batches(
    inbound_lines: DataFrame, order_lines: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Find batch codes that were sold or returned but never received, with a suggested correction."""
    sources = ((inbound_lines, True), (order_lines, False), (return_lines, False))
    codes = stage(
        union_by_name(
            *(
                lines.select(*BATCH_KEY, lit(is_received).alias("received"))
                for lines, is_received in sources
            )
        )
        .where(col("sku").isNotNull() & ~is_null_or_empty("batch"))
        .groupBy(*BATCH_KEY)
        .agg(bool_or("received").alias("received"), count("*").alias("line_count"))
    )
    return suggest_nearest_codes(
        codes.where(~col("received")).drop("received"), codes.where("received")
    )


def suggest_nearest_codes(
    unmatched_codes: DataFrame, known_codes: DataFrame
) -> DataFrame:
    """Add a ``suggestion`` from the SKU's known codes at edit ``distance`` 0 or 1, ignoring case and padding.

    To avoid pairwise comparison, both sides are expanded into patterns with at most one wildcard
    character, and each known pattern keeps only its lowest code. A single equi-join on the pattern
    then finds the matches.

    The exploded patterns are many times larger than the planner estimates from the codes. They are
    therefore never broadcast, and the partition count is derived from the codes' total length.
    """
    (total_chars,) = (
        union_by_name(unmatched_codes.select("batch"), known_codes.select("batch"))
        .agg(total(length("batch") + 1))
        .first()
    )
    num_partitions = compute_num_partitions(
        unmatched_codes.sparkSession, total_chars, _CHARACTERS_PER_TASK
    )
    code, position = col("code"), col("at")
    code_without_char = when(
        position < length(code), overlay(code, lit(""), position + 1, 1)
    )
    exact_match = _pattern_struct(lit(_NO_GAP), when(position == 0, code), distance=0)
    substitution = _pattern_struct(position, code_without_char)
    insertion = _pattern_struct(position, code)
    deletion = _pattern_struct(lit(_NO_GAP), code_without_char)

    candidates = (
        _explode_patterns(known_codes, num_partitions, exact_match, substitution)
        .groupBy("pattern")
        .agg(F.min("batch").alias("suggestion"))
    )
    probes = _explode_patterns(
        unmatched_codes, num_partitions, exact_match, substitution, insertion, deletion
    )
    best_match = F.min(when(isnotnull("suggestion"), struct("distance", "suggestion")))
    return (
        probes.join(candidates.hint("merge"), "pattern", "left")
        # Keep each code's exact-match probe so that codes without a suggestion are not dropped.
        .where(isnotnull("suggestion") | (col("distance") == 0))
        .groupBy(*unmatched_codes.columns)
        .agg(
            best_match["suggestion"].alias("suggestion"),
            best_match["distance"].alias("distance"),
        )
    )


def _pattern_struct(
    wildcard_position: Column, literal_chars: Column, distance: int = 1
) -> Column:
    return struct(
        wildcard_position.alias("gap"),
        literal_chars.alias("rest"),
        lit(distance).alias("distance"),
    )


def _explode_patterns(
    codes: DataFrame, num_partitions: int, *patterns: Column
) -> DataFrame:
    return (
        codes.repartition(num_partitions, *BATCH_KEY)
        .withColumn("code", upper(trim("batch")))
        .withColumn("at", explode(sequence(lit(0), length("code"))))
        .select(*codes.columns, inline(array(*patterns)))
        .where(col("rest").isNotNull())
        .select(*codes.columns, "distance", struct(*_PATTERN_KEY).alias("pattern"))
        .repartition(num_partitions, "pattern")
    )


def find_best_before_conflicts(
    inbound_lines: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Find batches with multiple best-before dates, with the most frequent date and the deviating line count."""
    columns = [*BATCH_KEY, "best_before"]
    return (
        union_by_name(inbound_lines.select(columns), order_lines.select(columns))
        .where(all_not_null(columns))
        .groupBy(*columns)
        .count()
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("date_count"),
            F.min("best_before").alias("earliest"),
            F.max("best_before").alias("latest"),
            min_by("best_before", struct(-col("count"), "best_before")).alias(
                "usual_best_before"
            ),
            (F.sum("count") - F.max("count")).alias("deviating_lines"),
        )
        .where(col("date_count") > 1)
    )
