import pytest

from stockflow.llm import queries
from stockflow.llm.frames import read_table
from stockflow.llm.language_id import (
    FusionSettings,
    drop_unidentified,
    identify_languages,
    identify_page_languages,
)
from stockflow.llm.language_model import fit_text_model
from tests.llm.support import documents, make_df
from tests.support.tables import to_multiset

# Both texts have the same number of letters, so their shared word is equally likely in either language.
ENGLISH = "the weather is fine taxi " * 20
GERMAN = "das wetter war sehr taxi " * 20
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        ("unlabelled", None),
        (None, "fr"),
        ("123", "es"),
    ]
    return fit_text_model(make_df(spark, rows, "text string, lang string"))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions_df = identify_languages(
        docs.where("doc_id % 2 = 1"), fit_text_model(docs.where("doc_id % 2 = 0"))
    )
    assert (
        predictions_df.join(docs, "doc_id")
        .selectExpr("avg(int(accepted AND language = lang))")
        .first()[0]
        >= 0.99
    )


def test_each_signal_resolves_ambiguous_text(spark, model):
    def make_html(text, opening_tag="<html>"):
        return f"{opening_tag}<script>{ENGLISH}</script><!-- {ENGLISH} --><p>{text}&nbsp;</p>"

    cases = {
        "markup": (None, make_html(EITHER, "<HTML class=a LANG='de-AT'>")),
        "header": (
            None,
            make_html(EITHER, '<meta content="de" http-equiv="Content-Language">'),
        ),
        "suffix": ("http://example.de/", make_html(EITHER)),
        "host": ("http://user@WWW.wetter.example:80/a", make_html(EITHER)),
        "domain": ("http://new.wetter.example/", make_html(EITHER)),
        "text against all else": (
            "http://www.weather.example/",
            make_html(GERMAN, '<html lang="en">'),
        ),
        "english host": ("http://www.weather.example/", make_html(EITHER)),
    }
    host_prior_pages = [("http://www.wetter.example/", make_html(GERMAN))] * 40 + [
        ("http://www.weather.example/", make_html(ENGLISH))
    ] * 50
    rows = [
        (page_id, *row)
        for page_id, row in enumerate(
            [*cases.values(), *host_prior_pages, (None, None)]
        )
    ]
    predictions = sorted(
        identify_page_languages(
            make_df(spark, rows, "page_id long, url string, html string"), model
        ).collect()
    )
    assert {
        name: (row.language, row.accepted) for name, row in zip(cases, predictions)
    } == {name: ("en" if name == "english host" else "de", True) for name in cases}
    assert predictions[-1][1:] == ("und", 0.0, False, "und", None)


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, model):
    prediction = identify_languages(documents(spark, [(1, EITHER)]), model).first()
    assert prediction[1:4] == ("de", pytest.approx(0.5, abs=1e-4), False)


def test_drops_rows_with_unidentified_or_unwanted_language(spark, model):
    english_rows = [(1, ENGLISH), (1, ENGLISH), (None, ENGLISH * 2000)]
    docs = documents(
        spark,
        [
            *english_rows,
            (1, None),
            (2, ""),
            (None, "12 + 34 …"),
            (3, "погода была хорошая"),
            (4, GERMAN),
        ],
    )
    filtered_df = drop_unidentified(
        docs,
        model,
        FusionSettings(wanted=["en"]),
        declared_col="label",
        host_col="host",
    )
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(english_rows)


def test_handles_empty_input(spark, model):
    assert model.languages == ("de", "en", "und")
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_text_model(make_df(spark, [], "text string, lang string"))
    assert identify_languages(documents(spark, [(1, ENGLISH)]), empty_model).first()[
        1:4
    ] == ("und", 1.0, False)


def test_query_classifies_all_documents_and_pages(spark, sample_dir):
    predictions_df = queries.text_languages(spark, sample_dir)
    *counts, agreement = predictions_df.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(language = declared_language))"
    ).first()
    assert counts == [
        read_table(spark, sample_dir, name).count() for name in ("documents", "pages")
    ]
    assert agreement > 0.98
