import pytest

from stockflow.llm.queries import URL_RULES
from stockflow.llm.url_filter import Rule, TreeSettings, filter_urls
from tests.llm.support import make_df
from tests.support.tables import to_multiset

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark, assert_native):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/a?x=/en/#y",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "http://com/de/" + "x" * 100_000,
            "com",
            "/de/" + "x" * 100_000,
            "com/de/",
            "block",
        ),
        ("http://a.org?b/c", "a.org", "", None, "allow"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        ("a/b://c://d", "c:", "//d", None, "allow"),
        ("http://tie.net/a", "tie.net", "/a", "tie.net/", "block"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")),
    ]
    rules = [*URL_RULES, Rule("allow", "tie.net", "/"), Rule("block", "tie.net", "/")]
    verdicts_df = filter_urls(
        make_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA), rules
    )
    assert to_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == to_multiset([case[1:] for case in cases])
    assert_native(verdicts_df)


def test_templates_generalise_merge_and_propagate_labels_to_unlabelled_urls(spark):
    slugs = [a + b for a in "ghij" for b in "klmno"]
    labelled_paths = [
        *(
            (f"/{section}/{slug}", True)
            for section in ("tag", "topic")
            for slug in slugs
        ),
        *((f"/news/{i}.html", i == 0) for i in range(60)),
        *((f"/forum/{slug}", i % 2 == 0) for i, slug in enumerate(slugs)),
        ("/once", True),
    ]
    expected = {
        "/topic/unseen": ("/{tag|...}/*", "block"),
        "/news/999.html": ("/news/{n}.html", "allow"),
        "/forum/unseen": ("/forum/*", "allow"),
        "/once": ("/once", "allow"),
        "/files/0badc0de-1234-abcd/a/b": ("/files/{id}/a/b", "allow"),
        "": ("/", "allow"),
    }
    rows = [
        *((None, f"http://a.example{path}", spam) for path, spam in labelled_paths),
        (None, "http://b.example/tag/x"),
    ]
    pages_df = make_df(
        spark,
        [*rows, *((1, f"http://a.example{path}") for path in expected)],
        PAGES_SCHEMA,
    )
    results = filter_urls(
        pages_df, settings=TreeSettings(max_depth=2), unwanted_col="spam"
    ).collect()
    assert {
        row.path: (row.template, row.verdict) for row in results if row.page_id
    } == expected
    assert [row.verdict for row in results if row.host == "b.example"] == ["allow"]

    purity = 0
    for unwanted_count, label_count in (
        (52, len(labelled_paths)),
        (52, len(labelled_paths)),
        (40, 40),
        (40, 40),
    ):
        purity = (unwanted_count + 4 * purity) / (label_count + 4)
    assert [row.purity for row in results if row.path == "/topic/unseen"] == [
        pytest.approx(purity)
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(make_df(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
