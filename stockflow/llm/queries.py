"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from stockflow.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    neighbours,
    pii,
    url_filter,
    warc,
)
from stockflow.llm.frames import read_table, workspace
from stockflow.llm.language_model import fit_text_model
from stockflow.llm.pii_examples import generate_synthetic_examples
from stockflow.llm.pii_spans import CERTAIN_KINDS
from stockflow.llm.shingles import SimilaritySettings
from stockflow.llm.url_filter import Rule
from stockflow.operators.joins import union_by_name
from stockflow.storage import NewFolder, get_shared_root, stage

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def get_reference_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. Model-based and approximate queries have no reference SQL."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page URL using the rules, falling back to path templates learned from them."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page; each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the documents. Additional signals are the markup and URL for pages, and the
    declared language and source for documents.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = fit_text_model(docs)
    doc_languages = language_id.identify_languages(
        docs, model, declared_col="lang", host_col="source"
    ).drop("row_key")
    page_languages = language_id.identify_page_languages(pages, model)
    return union_by_name(doc_languages, page_languages).select(
        "doc_id", *page_languages.columns
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100, k: int = 10
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of those with an id divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings, neighbours.IndexSettings(k=k))
    return neighbours.search(
        index, embeddings.where(col("vec_id") % query_stride == 0), k
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the record metadata for each page.

    If ``output`` is not set, the archives are written to shared storage and deleted when the application exits.
    """
    temp_dir = NewFolder(spark, get_shared_root(spark), "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output or temp_dir.path)
    temp_dir.remove_on_exit()
    return warc.read_archives(spark, output or temp_dir.path).select(
        col("source_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_source_id").cast("long").alias("refers_to"),
        "problem",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The per-kind counts and the digest cover only ``CERTAIN_KINDS``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detected_df = pii.detect_pii(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detected_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    digests = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )
    with workspace(spark):
        return stage(digests)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for a few word substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 90 percent Jaccard similarity of three-word shingles."""
    clusters = jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(words=3, percent=90),
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")
