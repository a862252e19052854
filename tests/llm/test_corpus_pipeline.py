import hashlib

import pytest

import corpus_pipeline
from stockflow.llm.queries import load_multilingual_vocabulary
from tests.llm.support import make_df, run_duckdb_query

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder_with(spark, output):
    def write_corpus(document_rows, benchmark_rows):
        make_df(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
            f"{output}/documents.parquet"
        )
        make_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
            f"{output}/benchmark.parquet"
        )
        return output

    return write_corpus


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, sample_dir, folder_with
):
    plain_text_filter = "lang = 'en' AND n_chars > 2000 AND regexp_full_match(text, '[A-Za-z,.\\s]*') AND doc_id % 20 = 0"
    texts = run_duckdb_query(
        sample_dir,
        f"SELECT text FROM documents WHERE {plain_text_filter} ORDER BY doc_id LIMIT 4",
    )
    clean_text, repeated_text, contaminated_text, pii_text = (text for (text,) in texts)
    clean_rows = [
        (1, clean_text, "en", "a", 1),
        (None, repeated_text * 200, None, None, None),
    ]
    rows = [
        *clean_rows * 2,
        *((2, None, "en", "a", 1), (3, "", None, "a", 0), (4, "12 34", "en", None, 5)),
        (5, f"{clean_text} The end.", "en", "b", 1),
        (6, contaminated_text, "en", "b", 1),
        (7, f"{pii_text} made.up@example.org", "en", "b", 1),
    ]
    encoded = corpus_pipeline.run(
        spark, folder_with(rows, [(1, contaminated_text[1000:1300])])
    ).collect()

    tokens_by_id = {
        rank: token for token, rank in load_multilingual_vocabulary().ranks.items()
    }
    decoded = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids)) for row in encoded
    }
    assert (
        decoded
        == {
            1: clean_text.encode(),
            None: repeated_text.encode() * 200,
            7: f"{pii_text} <EMAIL>".encode(),
        }
        and len(encoded) == 3
    )
    assert all(
        row.decoded_sha256 == hashlib.sha256(decoded[row.doc_id]).hexdigest()
        for row in encoded
    )


def test_empty_input_returns_empty_output_with_documents_schema(spark, folder_with):
    folder = folder_with([], [])
    docs_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    results = [
        run_stage(spark, docs_df, folder) for _, run_stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs_df.dtypes[:5] for result in results[:-1])
