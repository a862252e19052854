import random
import re
from itertools import combinations

import pytest

from stockflow.llm import queries
from stockflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from stockflow.llm.shingles import SimilaritySettings
from tests.llm.support import documents, replace_words, run_duckdb_query, words
from tests.support.by_hand import find_connected_components
from tests.support.tables import to_multiset


def brute_force_clusters(rows, similarity):
    def extract_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        return {tuple(tokens[start : start + similarity.words]) for start in starts}

    shingles_by_doc = {doc_id: extract_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles_by_doc.items(), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap
        >= similarity.percent * (len(shingles_a) + len(shingles_b) - overlap)
    ]
    component_ids = {
        doc_id: min(members)
        for members in find_connected_components(edges)
        for doc_id in members
    }
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingles_by_doc.items()
    ]


@pytest.mark.parametrize(
    ("similarity", "counter_bits"),
    [(SimilaritySettings(3, 90), 18), (SimilaritySettings(5, 80), 12)],
)
def test_clusters_match_brute_force_pairwise_comparison(
    spark, similarity, counter_bits
):
    rng = random.Random(1)
    base_words = words(120, 1)
    long_words = words(30_000, 2)
    sliding_words = words(300, 3)
    lines = [words(6, seed) for seed in range(10, 18)]
    texts = [
        *(
            replace_words(base_words, *rng.sample(range(120), rng.randint(1, 4)))
            for _ in range(150)
        ),
        *(sliding_words[start : start + 100] for start in range(0, 200, 4)),
        *(sum(rng.sample(lines, rng.randint(1, 3)), []) for _ in range(150)),
        *(words(150, 4) + line for line in lines),
        *(words(24, 5)[:count] for count in (22, 20, 17)),
        *(
            long_words,
            replace_words(long_words, 5, 20_000),
            long_words[:15_000],
            ["la"] * 5000,
            ["la"] * 5,
        ),
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É",
        "é",
        "one two",
        "one\xa0two",
        "x" * 100_000,
        "x" * 100_001,
    ]
    rows = list(
        zip(
            rng.sample(range(-500, 500), len(texts) + len(edge_cases)),
            [*map(" ".join, texts), *edge_cases],
        )
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), similarity, counter_bits=counter_bits
    )
    assert to_multiset(
        clusters_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(brute_force_clusters(rows, similarity))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text, near_duplicate, unrelated = (
        " ".join(tokens)
        for tokens in (words(80, 1), replace_words(words(80, 1), 40), words(80, 2))
    )
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (3, unrelated),
        (None, "alone"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, near_duplicate),
        (3, unrelated),
        (None, "alone"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "row_key")
    ) == to_multiset([(*row, "mine") for row in expected])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, []), counter_bits=12).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        sample_dir, queries.get_reference_sql("similar_document_classes")
    )
    assert to_multiset(
        queries.similar_document_classes(spark, sample_dir)
    ) == to_multiset(expected)
