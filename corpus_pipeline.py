"""Corpus pipeline: language identification, deduplication, decontamination, PII redaction and tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is written to shared storage as Parquet and
read back as the next stage's ``docs``, so losing an executor recomputes at most the current stage. All stages
but the last return only the ``documents`` columns. Empty input produces empty output.
Stages that run Python workers first shrink the executor heaps to release memory held from earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from stockflow.llm import bpe, decontamination, jaccard_join, language_id, pii
from stockflow.llm.frames import read_table, workspace
from stockflow.llm.language_model import fit_text_model
from stockflow.llm.memory import shrink_executor_heaps
from stockflow.llm.pii_examples import generate_synthetic_examples
from stockflow.llm.queries import load_multilingual_vocabulary
from stockflow.llm.shingles import SimilaritySettings
from stockflow.storage import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts without letters.

    ``lang`` is the declared language and ``source`` the host; either may be null. The text model is trained
    on the labelled rows of the ``documents`` table in ``sf_dir``. Duplicate rows get the same result.
    """
    shrink_executor_heaps(spark)
    model = fit_text_model(read_table(spark, sf_dir, "documents"))
    return language_id.drop_unidentified(
        docs.select(DOCUMENT_COLUMNS), model, declared_col="lang", host_col="source"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Duplicate rows are kept once. Null or blank texts are never treated as near-duplicates.
    """
    shrink_executor_heaps(spark)
    return jaccard_join.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SimilaritySettings(words=5, percent=80)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item of the ``benchmark`` table in ``sf_dir``. Null texts never match."""
    shrink_executor_heaps(spark)
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    redacted = pii.redact(
        docs.select(DOCUMENT_COLUMNS),
        pii.fit_span_model(generate_synthetic_examples(docs)),
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Materialize each row's token ids (empty for null text) and the SHA-256 digest of the decoded bytes."""
    shrink_executor_heaps(spark)
    vocabulary = load_multilingual_vocabulary()
    encoded = bpe.encode(docs, vocabulary, keep=["doc_id", "lang", "source"]).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )
    with workspace(spark):
        return stage(encoded)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is kept in storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage_fn in intermediate_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
