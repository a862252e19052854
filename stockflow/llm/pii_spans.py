"""Column expressions that find certain and candidate PII spans in text and extract features for the candidates.

Offsets are zero-based, end-exclusive code point positions. The patterns use possessive quantifiers and only match
from the start of a run, so long runs of digits or letters take linear time and cannot overflow the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    translate,
    when,
)

from stockflow.llm.arrays import let, prefix_scan

_CONTEXT_CHARACTERS = 32
_TEXT_FIELDS = ("value", "before", "after")

# Cheap checks on the whole text, keyed by name. A pattern can only match if its prefilter passes.
_PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "at": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "plus": lambda text: text.contains("+"),
    "assignment": lambda text: text.contains("=") | text.contains(":"),
    "dot": lambda text: text.rlike(r"(?i)dot[\]) ]"),
}

# Formats treated as PII regardless of context: kind -> (prefilter, pattern, validator).
_CERTAIN_PATTERNS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
    ),
    "card": (
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _count_characters(value, "0-9").between(13, 19)
        & _passes_luhn(value),
    ),
    "phone": (
        "plus",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_characters(value, "0-9").between(9, 15),
    ),
}

# High-recall patterns that overlap each other and produce many false positives: kind -> (prefilter, pattern).
_CANDIDATE_PATTERNS = {
    "other_email": (
        "at",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    ),
    "spelled_email": (
        "dot",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[( ]at[\]) ] ?[\w-]++(?: ?[\[( ]dot[\]) ] ?[\w-]++)++",
    ),
    "payment_card": (
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    "local_phone": (
        "digit",
        r"[(0-9](?<!\w.)[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    "national_id": (
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
    ),
    "bank_account": (
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    "birth_date": (
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
    ),
    "street_address": (
        "digit",
        r"[0-9](?<!\w.)[0-9]{0,4}(?: \p{Lu}\p{Ll}{1,20}+){2,4}",
    ),
    "device_address": (
        "assignment",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
    ),
    "secret": ("digit", r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+"),
    "password": ("assignment", r"""[^\s"',;=:](?<=[=:] ?["']?.)[^\s"',;]{5,}+"""),
}

CERTAIN_KINDS = tuple(_CERTAIN_PATTERNS)
CANDIDATE_KINDS = tuple(_CANDIDATE_PATTERNS)

# Context keywords that precede a value, in English, German, French and Spanish. The last pattern indicates non-PII.
_CONTEXT_PATTERNS = (
    r"token|secret|api.?key|access.?key|private.?key|bearer|credential|auth",
    r"passw|pwd|kennwort|mot de passe|contraseña",
    r"phone|\bt[eé]l|\bcall|mobile|\bfax|handy|móvil|appel",
    r"\bssn|social security|tax id|passport|ausweis|\bdni\b",
    r"\bborn|birth|\bdob\b|geboren|geburt|née? le|naci",
    r"card|visa|amex|karte|carte|tarjeta",
    r"\biban|account|konto|compte|cuenta",
    r"order|invoice|serial|tracking|isbn|sku|commit|sha\d|md5|checksum|version|build|\bref|bestell|commande|pedido",
)
# Format features matched against the candidate value itself.
_VALUE_PATTERNS = (
    r"^\p{XDigit}++$",
    r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|sk[-_]|xox[abps]-)",
    r"(?:\.|dot[\]) ] ?)\p{L}{2,6}$",
    r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"^[3-6]",
    r"^\(?0",
    r" (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Way|Court|Place)$",
)
_CHARACTER_CLASSES = ("0-9", r"\p{Lu}", r"\p{Ll}", " ", ".", r"\-", ":", "/", r"(\[")


def find_certain_spans(text: Column) -> Column:
    """Return ``start, end, kind`` spans for emails, IP addresses, card numbers and international phone numbers.

    Spans are sorted by kind and start. Matches are leftmost and do not overlap within a kind; a match that fails
    validation is dropped without a retry.
    """

    def is_valid(match: Column) -> Column:
        checks = (
            when(match["kind"] == kind, validator(match["value"]))
            for kind, (*_, validator) in _CERTAIN_PATTERNS.items()
        )
        return coalesce(*checks)

    return transform(
        F.filter(_find_matches(text, _CERTAIN_PATTERNS), is_valid),
        lambda match: match.dropFields(*_TEXT_FIELDS),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return ``start, end, kind, features`` for every candidate PII span."""
    return transform(
        _find_matches(text, _CANDIDATE_PATTERNS),
        lambda match: match.dropFields(*_TEXT_FIELDS).withField(
            "features", _extract_features(match)
        ),
    )


def _find_matches(text: Column, patterns: dict[str, tuple]) -> Column:
    """Find all matches, deriving offsets and context from the gaps between them to avoid a rescan per match."""

    def apply_patterns(prefilter_flags: Column) -> Column:
        def extract_segments(kind: str, pattern: str) -> Column:
            values = regexp_extract_all(text, lit(pattern), 0)
            gaps = split(text, pattern)
            return struct(
                lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
            )

        segments_per_kind = (
            when(
                prefilter_flags[prefilter] & text.rlike(pattern),
                extract_segments(kind, pattern),
            )
            for kind, (prefilter, pattern, *_) in patterns.items()
        )
        return F.filter(
            array(*segments_per_kind), lambda segments: segments.isNotNull()
        )

    def build_spans(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        end_offsets = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            end_offsets,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                segments["kind"].alias("kind"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(2)).alias("after"),
            ),
        )

    prefilters = (
        _PREFILTERS[name](text).alias(name)
        for name in sorted({entry[0] for entry in patterns.values()})
    )
    return flatten(transform(let(struct(*prefilters), apply_patterns), build_spans))


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    format_features = [
        *(match["kind"] == kind for kind in CANDIDATE_KINDS),
        length(value),
        *(_count_characters(value, char_class) for char_class in _CHARACTER_CLASSES),
        *(value.rlike(pattern) for pattern in _VALUE_PATTERNS),
        (match["kind"] == "payment_card") & _passes_luhn(value),
        (match["kind"] == "bank_account") & _passes_mod_97(value),
    ]
    context_features = [
        *(before.rlike(f"(?iu){pattern}") for pattern in _CONTEXT_PATTERNS),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:\w|[0-9][.:/-])\z"),
        after.rlike(r"^(?:\w|[.:/-][0-9])"),
    ]
    features = array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
    return transform(features, lambda feature: least(feature, lit(63)))


def _count_characters(value: Column, char_class: str) -> Column:
    return regexp_count(value, lit(f"[{char_class}]"))


def _passes_luhn(value: Column) -> Column:
    def apply_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    weighted_digits = transform(
        reverse(regexp_extract_all(value, lit("[0-9]"), 0)), apply_weight
    )
    return (
        aggregate(weighted_digits, lit(0), lambda total, digit: total + digit) % 10 == 0
    )


def _passes_mod_97(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, in which A to Z map to 10 to 35."""
    chars = regexp_extract_all(
        regexp_replace(value, "^(.{4})(.*)", "$2$1"), lit("[0-9A-Z]"), 0
    )
    numbers = transform(chars, lambda char: conv(char, 36, 10))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda remainder, number: concat(remainder, number).cast("int") % 97,
        )
        == 1
    )
