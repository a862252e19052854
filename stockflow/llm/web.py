"""Column expressions for parsing URLs and HTML. Null input is treated as an empty string."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Handles common second-level suffixes under country-code TLDs, as in example.co.uk.
_REGISTERED_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?[a-z0-9]{1,10};"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without a ``://``."""
    return translate(
        _extract_group(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty without a ``://``."""
    return _extract_group(url, _URL_PATTERN, 2)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(
        substring_index(coalesce(host, lit("")), "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )


def registered_domain(hostname: Column) -> Column:
    """Extract the registered domain from a hostname. A single-label name is returned unchanged."""
    return coalesce(
        nullif(_extract_group(hostname, _REGISTERED_DOMAIN_PATTERN, 1), lit("")),
        hostname,
    )


def declared_language(html: Column) -> Column:
    """Extract the primary language subtag from the ``html`` element or a content-language meta tag, else null."""
    return lower(
        coalesce(
            *(
                nullif(_extract_group(html, pattern, 1), lit(""))
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            )
        )
    )


def html_to_text(html: Column) -> Column:
    """Extract a page's text by stripping tags, entities, comments, scripts, styles and navigation."""
    return regexp_replace(coalesce(html, lit("")), _BOILERPLATE_PATTERN, " ")


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return regexp_extract(coalesce(text, lit("")), pattern, group)
