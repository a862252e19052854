import hashlib
import random
import struct

import pytest
import tiktoken

from stockflow.llm import bpe, queries
from tests.llm.support import documents, make_df, run_duckdb_query
from tests.support.tables import to_multiset

BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, texts, vocabulary, **options):
    encoded_df = bpe.encode(documents(spark, enumerate(texts)), vocabulary, **options)
    rows = sorted(
        encoded_df.select(
            "doc_id", "token_ids", bpe.decode("token_ids", vocabulary)
        ).collect()
    )
    assert [row[1] for row in rows] == list(
        map(make_reference_encoder(vocabulary), texts)
    )
    assert [row[2] for row in rows] == [(text or "").encode() for text in texts]


def test_edge_case_texts_match_tiktoken(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 500)
    rng = random.Random(1)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\ufeff\x00'.-s1²aaenté中😀\u0301",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *(
            None,
            "",
            " ",
            "It's  we'll\n\n 12345 ½",
            "a" * 512,
            "a" * 513,
            " " * 20_000,
            "ab" * 10_000,
            "word " * 200_000,
        ),
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    assert_round_trip(
        spark, texts, queries.load_multilingual_vocabulary(), remembered_bytes=3000
    )


@pytest.mark.parametrize("longest_folded_word", [0, 512])
def test_merge_ties_and_shuffled_ranks_match_tiktoken(spark, longest_folded_word):
    rng = random.Random(2)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(60)})
    ranks = {
        token: rank
        for rank, token in enumerate(
            rng.sample([*BYTE_VOCABULARY, *tokens], 256 + len(tokens))
        )
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(500)]
    assert_round_trip(
        spark, texts, bpe.Vocabulary(ranks), longest_folded_word=longest_folded_word
    )


def test_token_unreachable_by_merges_matches_only_whole_words(spark):
    vocabulary = bpe.Vocabulary(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"cd": 258, b"abcd": 259}
    )
    assert_round_trip(spark, ["abcd", "abcdx", "xabcd", "abxcd"], vocabulary)


def test_encode_preserves_rows_without_shuffle(spark):
    vocabulary = bpe.Vocabulary(BYTE_VOCABULARY | {b"ab": 300})
    docs_df = documents(spark, [(1, "ab"), (1, "ab"), (None, None)])
    encoded_df = bpe.encode(docs_df, vocabulary, keep=["doc_id", "words", "text"])
    assert to_multiset(encoded_df.drop("token_ids")) == to_multiset(
        [*[(1, "mine", "ab", b",\1\0\0")] * 2, (None, "mine", None, b"")]
    )
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()

    ids_df = make_df(spark, [([300, 299, None, -1, 999],), (None,)], "ids array<int>")
    assert ids_df.select(bpe.decode("ids", vocabulary)).collect() == [
        (("ab" + "\ufffd" * 4).encode(),),
        (None,),
    ]


def test_token_digests_match_tiktoken(spark, data_root):
    folder = str(data_root / "sf0.001")
    encode = make_reference_encoder(queries.load_multilingual_vocabulary())

    def compute_digests(text):
        token_ids = encode(text)
        return len(token_ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in run_duckdb_query(
            folder, "SELECT doc_id, text FROM documents"
        )
    ]
    assert to_multiset(queries.token_digests(spark, folder)) == to_multiset(expected)
