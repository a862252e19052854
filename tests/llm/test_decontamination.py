import random
from itertools import combinations

import pytest

from stockflow.llm import queries
from stockflow.llm.decontamination import (
    OverlapSettings,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.llm.support import documents, replace_words, make_df, run_duckdb_query, words
from tests.support.tables import to_multiset


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def test_contamination_flags_match_brute_force_window_comparison(spark):
    rng, item = random.Random(1), words(30, 1)
    texts = [
        *(
            ["before", *replace_words(item[5:18], *positions), "after"]
            for positions in combinations(range(13), 2)
        ),
        *(
            words(5, n)
            + replace_words(item, *rng.sample(range(30), rng.randint(4, 12)))
            for n in range(2, 200)
        ),
        words(50_000, 200) + item[-13:],
    ]

    def is_contaminated(tokens):
        starts = [
            i
            for i in range(len(tokens) - 12)
            if not set(item).isdisjoint(tokens[i : i + 3])
        ]
        return any(
            sum(map(str.__ne__, tokens[i : i + 13], item[j:])) <= 2
            for i in starts
            for j in range(18)
        )

    docs = documents(spark, enumerate(map(" ".join, texts)))
    report = contamination_report(docs, benchmark(spark, [(1, " ".join(item))]))
    expected = dict(enumerate(map(is_contaminated, texts)))
    assert dict(report.select("doc_id", "contaminated").collect()) == expected
    assert 100 < sum(expected.values()) < len(texts) - 20


def test_overlaps_ignore_case_and_punctuation_and_short_items_require_full_match(spark):
    short_item = "Which élan of the seven moons is the coldest"
    quoted = "“WHICH Élan — of the seven moons, is the coldest”"
    items = benchmark(
        spark,
        [
            (1, short_item),
            (1, short_item),
            (None, short_item),
            (2, "far too short"),
            (3, None),
            (4, ""),
        ],
    )
    docs = documents(
        spark,
        [
            (1, f"ñ😀 {quoted}?"),
            (2, short_item.replace("seven", "nine")),
            (3, "far too short"),
        ],
    )
    overlaps_df = find_benchmark_overlaps(docs, items).select(
        "doc_id", "item_id", "start", "end", "n_words", "n_substituted"
    )
    assert to_multiset(overlaps_df) == to_multiset(
        [(1, item_id, 4, 2 + len(quoted), 9, 0) for item_id in (1, None)]
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    leaked_text = " ".join(words(20, 1))
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None), (3, "")]
    docs = documents(
        spark,
        [
            (1, leaked_text),
            (None, leaked_text),
            (4, leaked_text),
            (4, leaked_text),
            *clean_rows,
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, leaked_text)]))
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_handles_empty_input(spark):
    rows = [(1, " ".join(words(20, 1)))]
    assert contamination_report(
        documents(spark, rows), benchmark(spark, [])
    ).collect() == [(1, False, 0, 0)]
    assert contamination_report(documents(spark, []), benchmark(spark, rows)).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask hits"):
        OverlapSettings(masks=("1111111",))


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    exact_matches = run_duckdb_query(
        sample_dir,
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    flagged = (
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .select("doc_id")
        .collect()
    )
    assert (
        exact_matches
        and set(exact_matches) <= set(map(tuple, flagged))
        and len(flagged) <= 1.2 * len(exact_matches)
    )
