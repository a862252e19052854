"""Synthetic training data for the PII model, for use when no annotated texts are available.

Random values in PII formats and similar-looking non-PII values (hard negatives) are inserted into corpus
snippets. All values are synthetic.
"""

from __future__ import annotations

import json
import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    from_json,
    inline,
    lit,
    regexp_extract,
    substring,
    xxhash64,
)

# Alphabets for format placeholders: <d4> expands to four random digits, <w20-40> to 20 to 40 letters or digits.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "l": string.ascii_lowercase,
    "e": string.ascii_lowercase + "éèüöäßñç",
    "L": string.ascii_uppercase,
    "W": string.ascii_uppercase + string.digits,
    "w": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/_-",
    "p": string.ascii_letters + string.digits + "!#$%*_-",
}
_PHONE_FORMATS = (
    "0<d2-4> <d6-8>",
    "0<n1> <d2> <d2> <d2> <d2>",
    "<n1><d2> <d3> <d3>",
    "<n1><d9>",
    "0<d9-10>",
    "<d3>-<d4>",
)
_DATE_FORMATS = (
    "19<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "<n1>/2<d1>/20<d2>",
    "20<d2>-0<n1>-2<d1>",
)
_DIGEST_FORMATS = (
    "<x32>",
    "<x40>",
    "<x64>",
    "<w20-48>",
    "<b24-60>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
)
_CARD_FORMATS = (
    "4<d15>",
    "5<d15>",
    "6011<d12>",
    "37<d13>",
    "4<d3> <d4> <d4> <d4>",
    "5<d3>-<d4>-<d4>-<d4>",
    "4<d3>.<d4>.<d4>.<d4>",
)
_IBAN_FORMATS = (
    "DE<d2> <d4> <d4> <d4> <d4> <d2>",
    "NL<d2><L4><d10>",
    "FR<d25>",
    "GB<d2> <L4> <d4> <d4> <d4> <d2>",
)

# Each template is (kind, context prefixes, value formats). The kind is None for negative examples.
_EXAMPLE_TEMPLATES = (
    (
        "other_email",
        ("", "mail "),
        (
            "<e3-12>@<e4-9>.<l2-3>",
            "<e2-9>.<d2>@<l4><d1>.<l7>.<l3>",
            "<e1-9>.<e5>@<e6>.<l2>",
        ),
    ),
    (
        "spelled_email",
        ("", "write "),
        (
            "<l6> [at] <l7> [dot] com",
            "<l4>.<l5>(at)<l6>(dot)org",
            "<l5> at <l6> dot net",
        ),
    ),
    (
        "payment_card",
        ("", "", "card ", "Karte: ", "<d2> ", "<d3>.<d2> "),
        _CARD_FORMATS,
    ),
    (
        "local_phone",
        ("phone: ", "call ", "Tel. ", "tél ", "teléfono ", "mobile ", "Fax "),
        _PHONE_FORMATS,
    ),
    (
        "local_phone",
        ("", "", "call me on "),
        ("(<n3>) 555-<d4>", "<n3>-555-<d4>", "<n3>.555.<d4>"),
    ),
    ("national_id", ("", "SSN "), ("<d3>-<d2>-<d4>",)),
    (
        "national_id",
        ("SSN: ", "social security number ", "passport ", "tax id "),
        ("<d9>", "<d3> <d2> <d4>"),
    ),
    ("bank_account", ("", "IBAN ", "Konto: "), _IBAN_FORMATS),
    (
        "birth_date",
        ("born ", "date of birth: ", "DOB ", "geboren am ", "née le ", "nacido el "),
        _DATE_FORMATS,
    ),
    (
        "street_address",
        ("", "lives at "),
        (
            "<d1-4> <L1><l3-8> Street",
            "<d1-3> <L1><l5> Rd",
            "<d2> <L1><l4> <L1><l4> Ave",
        ),
    ),
    (
        "device_address",
        ("", "from "),
        ("2001:db8::<x4>:<x2>", "2001:db8" + ":<x1-4>" * 6, "<X2>" + ":<X2>" * 5),
    ),
    (
        "secret",
        (
            'token = "',
            "api_key=",
            "secret: '",
            "Bearer ",
            "ACCESS_KEY ",
            "the token is ",
        ),
        _DIGEST_FORMATS,
    ),
    (
        "secret",
        ("", "use ", 'key = "'),
        ("AKIA<W16>", "ghp_<w36>", "sk-<w32-48>", "xoxb-<d11>-<w24>", "AIza<b35>"),
    ),
    (
        "password",
        ("password: ", "pwd=", 'passwd = "', "Kennwort: ", "contraseña: "),
        ("<p8-18>", "<l6-9><d0-4>"),
    ),
    (
        None,
        ("", "", "install "),
        ("<l4-9>@latest", "<d1-2>@<d1-3>", "<l5>@<d1>.<d2>.<d1>", "root@<l6>"),
    ),
    (
        None,
        ("", "", "order ", "tracking: "),
        ("<d16>", "<d12-20>", "<d4> <d4> <d4> <d4>", *_CARD_FORMATS),
    ),
    (
        None,
        ("", "", "order ", "invoice ", "serial ", "Bestellung "),
        ("<d6-11>", "<d3> <d2> <d4>", *_PHONE_FORMATS),
    ),
    (
        None,
        ("", "total "),
        (
            "<n1> <d3> <d3>",
            "<d2>.<d3>.<d3>",
            "19<d2>-20<d2>",
            "978-<d1>-<d3>-<d5>-<d1>",
            "<d3>.<d4>",
        ),
    ),
    (None, ("", "version "), ("<d1-3>.<d1-3>.<d1-3>.<d1-3>", "<d1-2>.<d1-2>.<d2>")),
    (None, ("sku ", "ref ", "order no. "), ("<n3>-<d3>-<d4>", "<d3>-<d2>-<d4>")),
    (None, ("", "part "), ("<L2><d2><W8-20>", *_IBAN_FORMATS)),
    (None, ("", "on ", "released ", "updated: ", "am ", "le "), _DATE_FORMATS),
    (
        None,
        ("", "top "),
        ("<d1-4> <L1><l3-8> <L1><l3-8>", "<d2> <L1><l4> <L1><l4> <L1><l6>"),
    ),
    (
        None,
        ("", "at "),
        ("1<d1>:<d2>:<d2>", "<d1>:<d2>:<d2>", "<d1>:<d1>:<d1>", "<x3>::<x3>"),
    ),
    (
        None,
        ("", "", "commit ", "sha256: ", 'checksum = "', "id=", "build "),
        _DIGEST_FORMATS,
    ),
    (
        None,
        ("", "see ", "the author of "),
        ("/<l5>/<l7>/<l6><d1>/<l8>", "<l6>-<l7>-<l5>-20<d2>", "<l7>_<l8>_<l6>_v<d1>"),
    ),
    (
        None,
        ("name: ", "color=", 'title = "', "note: ", "https:", "status: "),
        ("<l6-12>", "<L1><l6>", "<w8>", "//<l9>"),
    ),
)


def generate_synthetic_examples(
    docs: DataFrame,
    text_col: str = "text",
    examples: int = 4000,
    max_snippets: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Generate ``examples`` rows of ``text`` and ground-truth ``spans``, using up to ``max_snippets`` from ``docs``.

    Only alphabetic words are sampled from the corpus, so that any PII it contains is not mislabelled as negative.
    If no snippets are found, the values are generated without surrounding corpus text.
    """
    words = regexp_extract(
        substring(docs[text_col], 1, 200), r"(?:\p{L}{1,20}+ ){4}", 0
    ).alias("words")
    sample = (
        docs.select(words)
        .where("words != ''")
        .distinct()
        .orderBy(xxhash64("words"))
        .limit(max_snippets)
    )
    snippets = [row.words for row in sample.collect()] or [""]
    rng = random.Random(seed)
    rows = [
        _generate_example(
            rng, snippets, *_EXAMPLE_TEMPLATES[i % len(_EXAMPLE_TEMPLATES)]
        )
        for i in range(examples)
    ]
    schema = "array<struct<text: string, spans: array<struct<start: int, end: int, kind: string>>>>"
    return docs.sparkSession.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def _generate_example(
    rng: random.Random,
    snippets: list[str],
    kind: str | None,
    prefixes: tuple,
    formats: tuple,
) -> dict:
    def fill_template(template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return "".join(
                rng.choices(
                    _ALPHABETS[match[1]],
                    k=rng.randint(int(match[2]), int(match[3] or match[2])),
                )
            )

        return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)

    prefix = rng.choice(snippets) + fill_template(rng.choice(prefixes))
    value = fill_template(rng.choice(formats))
    while kind is None and value == _with_luhn_digit(value):
        value = fill_template(rng.choice(formats))
    value = {
        "payment_card": _with_luhn_digit,
        "bank_account": _with_iban_check_digits,
    }.get(kind, str)(value)
    closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    spans = (
        [{"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}]
        if kind
        else []
    )
    return {
        "text": f"{prefix}{value}{closing_quote} {rng.choice(snippets).lower()}",
        "spans": spans,
    }


def _with_luhn_digit(card: str) -> str:
    digits = [int(char) for char in reversed(card[:-1]) if char.isdigit()]
    return card[:-1] + str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _with_iban_check_digits(account: str) -> str:
    number = int(
        "".join(
            str(int(char, 36))
            for char in f"{account[4:]}{account[:2]}00"
            if char != " "
        )
    )
    return f"{account[:2]}{98 - number % 97:02d}{account[4:]}"
