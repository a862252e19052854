"""Language identification that combines a text model with evidence from markup, URL and host.

The posterior P(language | evidence) is proportional to:

    P(text | language) * P(declared tag | language) * P(language | host, domain, suffix)

Only the text model needs labels. The other two factors are estimated from the input rows, each of which
contributes its text-only posterior as a soft vote. A host's prior is smoothed towards the other hosts of its domain,
those towards the other domains of the suffix, and the suffix towards the corpus and its country's language.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    substring_index,
    transform,
    when,
    zip_with,
)

from stockflow.llm.arrays import let
from stockflow.llm.frames import row_key, exclude_keys, workspace
from stockflow.llm.language_model import (
    UNDETERMINED,
    TextModel,
    primary_language_subtag,
    compute_log_likelihoods,
)
from stockflow.llm.web import (
    declared_language,
    host_name,
    html_to_text,
    registered_domain,
    url_host,
)
from stockflow.operators.joins import join_on, salted_join
from stockflow.storage import stage

# Primary language of selected country-code top-level domains (ccTLDs).
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}


@dataclass(frozen=True)
class FusionSettings:
    """Settings for weighting the evidence and accepting a prediction.

    ``strength`` is a prior's pseudo-count, in rows, at the next level down. ``trust`` is the prior probability
    that a declared tag or ccTLD is reliable. A row is accepted if its language is known, is listed in
    ``wanted`` (when given), and has a posterior of at least ``min_confidence``.
    """

    strength: float = 10.0
    trust: float = 0.8
    min_confidence: float = 0.65
    wanted: Sequence[str] | None = None
    country_languages: Mapping[str, str] = field(default_factory=COUNTRY_LANGUAGES.copy)


def identify_languages(
    df: DataFrame,
    model: TextModel,
    fusion: FusionSettings = FusionSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = None,
    host_col: str | None = None,
) -> DataFrame:
    """Return each row's id with its ``language, confidence, accepted, text_language, declared_language, row_key``.

    A text that is null, has no letters or resembles no known language is ``und`` and not accepted. Null or
    unknown tags and hosts contribute no evidence. Ties go to the language that sorts first. Null and duplicate
    ids pass through, and each duplicate row counts as a separate vote. Other columns are ignored, and an empty
    input gives an empty result.
    """
    text, declared, host = _evidence_columns(df, text_col, declared_col, host_col)
    evidence = df.select(
        df[id_col].alias("id"),
        row_key(df[id_col], text, declared, host),
        primary_language_subtag(declared).alias("declared"),
        host_name(lower(host)).alias("host"),
        text.alias("text"),
    )
    with workspace(df.sparkSession) as materialize:
        scored = materialize(
            compute_log_likelihoods(evidence, model).withColumn("vote", _text_vote())
        )
        votes_by_tag = _sum_votes_by_tag(scored, model.languages)
        corpus_votes = [
            1 + sum(votes[i] for votes in votes_by_tag.values())
            for i in range(len(model.languages))
        ]
        host_priors = materialize(
            _compute_host_priors(scored, model.languages, corpus_votes, fusion)
        )

        leave_one_out_votes = zip_with(
            "votes", "vote", lambda host_votes, row_vote: host_votes - row_vote
        )
        prior = coalesce(
            _posterior_mean(leave_one_out_votes, col("prior"), fusion),
            _normalize(lit(corpus_votes)),
        )
        log_context = zip_with(
            prior,
            _tag_likelihood(votes_by_tag, model.languages, fusion),
            lambda a, b: log(a * b),
        )
        posterior = _softmax(
            zip_with("log_likelihood", log_context, lambda a, b: a + b)
        )
        fused = salted_join(scored, host_priors, ["host"], "left").withColumn(
            "posterior", posterior
        )

        has_letters = col("letter_bytes") > 0
        language = when(
            has_letters, _most_likely_language("posterior", model)
        ).otherwise(UNDETERMINED)
        confidence = when(has_letters, F.round(array_max("posterior"), 6)).otherwise(
            0.0
        )
        allowed_languages = model.languages if fusion.wanted is None else fusion.wanted
        accepted = (
            language.isin(*allowed_languages)
            & (language != UNDETERMINED)
            & (confidence >= fusion.min_confidence)
        )
        return stage(
            fused.select(
                col("id").alias(id_col),
                language.alias("language"),
                confidence.alias("confidence"),
                accepted.alias("accepted"),
                when(has_letters, _most_likely_language("log_likelihood", model))
                .otherwise(UNDETERMINED)
                .alias("text_language"),
                col("declared").alias("declared_language"),
                "row_key",
            )
        )


def identify_page_languages(
    pages: DataFrame, model: TextModel, fusion: FusionSettings = FusionSettings()
) -> DataFrame:
    """Run :func:`identify_languages` on raw pages (``page_id``, ``url``, ``html``); any of these columns may be null."""
    html = pages["html"]
    parsed_pages = pages.select(
        "page_id", html_to_text(html), declared_language(html), url_host(pages["url"])
    )
    columns = ("page_id", "text", "declared", "host")
    return identify_languages(
        parsed_pages.toDF(*columns), model, fusion, *columns
    ).drop("row_key")


def drop_unidentified(
    df: DataFrame,
    model: TextModel,
    fusion: FusionSettings = FusionSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = None,
    host_col: str | None = None,
) -> DataFrame:
    """Keep the rows that :func:`identify_languages` accepts, preserving all columns."""
    predictions = identify_languages(
        df, model, fusion, id_col, text_col, declared_col, host_col
    )
    key = row_key(df[id_col], *_evidence_columns(df, text_col, declared_col, host_col))
    return exclude_keys(df, key, predictions.where("NOT accepted"))


def _evidence_columns(df: DataFrame, *names: str | None) -> list[Column]:
    return [(df[name] if name else lit(None)).cast("string") for name in names]


def _text_vote() -> Column:
    has_letters = (col("letter_bytes") > 0).cast("int")
    return transform(
        _softmax(col("log_likelihood")), lambda probability: probability * has_letters
    )


def _sum_votes_by_tag(
    scored: DataFrame, languages: Sequence[str]
) -> dict[str | None, list[float]]:
    """Sum the votes per declared language, grouping unknown tags under None. Collects at most one row per language."""
    tag = when(
        col("declared").isin(*languages) & (col("declared") != UNDETERMINED),
        col("declared"),
    )
    return dict(scored.groupBy(tag).agg(_sum_votes("vote", languages)).collect())


def _tag_likelihood(
    votes_by_tag: Mapping[str | None, list[float]],
    languages: Sequence[str],
    fusion: FusionSettings,
) -> Column:
    """Estimate P(declared tag | language). A tag that sites use regardless of page language ends up uninformative."""
    tags = sorted(tag for tag in votes_by_tag if tag)
    tagged_totals = [
        sum(votes_by_tag[tag][i] for tag in tags) for i in range(len(languages))
    ]

    def likelihood(tag: str, i: int) -> float:
        prior = fusion.trust * (tag == languages[i]) + (1 - fusion.trust) / len(
            languages
        )
        return (votes_by_tag[tag][i] + fusion.strength * prior) / (
            tagged_totals[i] + fusion.strength
        )

    tag_cases = (
        when(
            col("declared") == tag,
            lit([likelihood(tag, i) for i in range(len(languages))]),
        )
        for tag in tags
    )
    return coalesce(*tag_cases, lit([1.0] * len(languages)))


def _compute_host_priors(
    scored: DataFrame,
    languages: Sequence[str],
    corpus_votes: list[float],
    fusion: FusionSettings,
) -> DataFrame:
    """Return each ``host`` with its summed ``votes`` and the ``prior`` derived from its domain and suffix."""
    hosts = (
        scored.where("host != ''")
        .groupBy("host")
        .agg(_sum_votes("vote", languages).alias("votes"))
    )
    hosts = hosts.withColumn("domain", registered_domain(col("host")))
    domains = hosts.groupBy("domain").agg(_sum_votes("votes", languages).alias("votes"))
    domains = domains.withColumn("suffix", substring_index("domain", ".", -1))
    suffixes = domains.groupBy("suffix").agg(
        _sum_votes("votes", languages).alias("votes")
    )

    def suffix_prior(country_language: str | None) -> Column:
        trust = fusion.trust if country_language else 0.0
        return lit(
            [
                trust * (language == country_language)
                + (1 - trust) * n / sum(corpus_votes)
                for language, n in zip(languages, corpus_votes)
            ]
        )

    def propagate_prior(
        children: DataFrame, parents: DataFrame, join_key: str
    ) -> DataFrame:
        joined = join_on(
            children,
            parents.select(join_key, col("votes").alias("parent_votes"), "prior"),
            [join_key],
        )
        sibling_votes = zip_with(
            "parent_votes", "votes", lambda parent, child: parent - child
        )
        return joined.withColumn(
            "prior", _posterior_mean(sibling_votes, col("prior"), fusion)
        )

    suffix_languages = (
        (suffix, language)
        for suffix, language in fusion.country_languages.items()
        if language in languages
    )
    suffix_cases = (
        when(col("suffix") == suffix, suffix_prior(language))
        for suffix, language in suffix_languages
    )
    suffixes = suffixes.withColumn("prior", coalesce(*suffix_cases, suffix_prior(None)))
    return propagate_prior(
        hosts, propagate_prior(domains, suffixes, "suffix"), "domain"
    ).select("host", "votes", "prior")


def _sum_votes(votes_col: str, languages: Sequence[str]) -> Column:
    return array(*(F.sum(col(votes_col)[i]) for i in range(len(languages))))


def _posterior_mean(votes: Column, prior: Column, fusion: FusionSettings) -> Column:
    """Compute the Dirichlet posterior mean. Votes are clamped because rounding can leave a difference just below zero."""
    return _normalize(
        zip_with(votes, prior, lambda n, p: greatest(n, lit(0.0)) + fusion.strength * p)
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda x: exp(x - max_value)),
        )

    return _normalize(let(logits, shifted_exp))


def _most_likely_language(scores_col: str, model: TextModel) -> Column:
    return element_at(
        lit(list(model.languages)),
        array_position(scores_col, array_max(scores_col)).cast("int"),
    )
