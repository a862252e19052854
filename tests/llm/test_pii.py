"""Tests for PII detection and redaction. All personal data and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from stockflow.llm import pii, queries
from stockflow.llm.boosting import BoostedTrees
from stockflow.llm.pii_examples import generate_synthetic_examples
from stockflow.llm.pii_spans import CERTAIN_KINDS
from tests.llm.support import documents, make_df, run_duckdb_query
from tests.support.tables import to_multiset


def plain_spans(text):
    def passes_luhn_check(digits):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        generate_synthetic_examples(
            documents(spark, [(1, "some plain words to stand in"), (2, None)])
        )
    )


def test_rule_based_spans_match_reference_regexes(spark, model, assert_native):
    rng = random.Random(1)
    fragments = [
        *"@@..  -+_(é😀\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "4111111111111111",
        "+1 555",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1000)),
    ]
    detected_df = pii.detect_pii(documents(spark, enumerate(texts)), model)
    rows = sorted(detected_df.select("doc_id", "spans").collect())
    assert [
        [span for span in spans if span.kind in CERTAIN_KINDS] for _, spans in rows
    ] == list(map(plain_spans, texts))
    assert_native(detected_df)


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(documents(spark, []), examples=1500, seed=99)
    rows = pii.detect_pii(examples, model, output="found").collect()
    outcomes = [
        (bool(row.spans), bool(row.found)) for row in rows if not plain_spans(row.text)
    ]
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((False, True)))


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    digest = hashlib.sha1(b"made up").hexdigest()
    expected_redactions = {
        f'set token = "{digest}" first': 'set token = "<SECRET>" first',
        "please call 030 5550123 today": "please call <LOCAL_PHONE> today",
        "Kim was born 1984-03-12 in town": "Kim was born <BIRTH_DATE> in town",
        "\ufeff😀 écrire à zoé.9@example.org \ufeffmerci": "\ufeff😀 écrire à <OTHER_EMAIL> \ufeffmerci",
        "from 10.0.0.17 4111111111111111 paid": "from <IP> <PAYMENT_CARD> paid",
        "a@example.org,b@example.org": "<EMAIL>,<EMAIL>",
    }
    non_pii_texts = [
        f"see commit {digest} first",
        "on 1984-03-12 at 10:30:00",
        "part 4111111111111112 of version 2.0",
        "",
        None,
    ]
    docs = documents(
        spark, [(None, text) for text in [*expected_redactions, *non_pii_texts] * 2]
    )
    redacted_df = pii.redact(docs, model)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("text", "spans")) == to_multiset(
        [(text, "mine") for text in [*expected_redactions.values(), *non_pii_texts] * 2]
    )


def test_handles_long_character_runs_and_many_spans(spark, model):
    long_runs = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 10_000,
        "+1" + "-" * 200_000,
    ]
    docs = documents(
        spark,
        enumerate(
            [*long_runs, "é a@example.org " * 10_000, "a@" + "b." * 50_000 + "c"]
        ),
    )
    redacted_texts = [row.text for row in sorted(pii.redact(docs, model).collect())]
    assert redacted_texts == [*long_runs, "é <EMAIL> " * 10_000, "<EMAIL>"]
    assert pii.redact(documents(spark, []), model).isEmpty()


def test_boosted_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(1).integers(0, 10, (900, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    trees = BoostedTrees.fit(features[:500], labels[:500]).calibrated(
        features[500:700], labels[500:700]
    )
    probabilities = trees.probabilities(features[700:])
    assert np.abs(probabilities - labels[700:]).max() < 0.1
    scored_df = make_df(spark, zip(features[700:].tolist()), "f array<int>").selectExpr(
        trees.sql("f")
    )
    assert [probability for (probability,) in scored_df.collect()] == pytest.approx(
        probabilities
    )


def test_query_reports_rule_based_spans_and_secrets(spark, sample_dir):
    texts = dict(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents"))
    for row in queries.personal_data_spans(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in plain_spans(text)
        )
        assert row[1:6] == (
            *map(expected_spans.count, CERTAIN_KINDS),
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(expected_spans) and row.spans.count(
            "secret"
        ) >= text.count('token = "')
        assert not row.spans or re.search("[0-9]{4}|@", text) or expected_spans
    assert not texts
