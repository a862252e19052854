"""String matching and normalization for dispositions, return causes and recipients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    least,
    length,
    lit,
    lower,
    nullif,
    replace,
    substring_index,
    trim,
    upper,
    when,
)

# The warehouse's wording for a return that was booked back into stock as sellable.
RESTOCK_MARKER = "Opgeboekt bij voorraad: Verkoopbaar"


def is_restocked(marker: str = RESTOCK_MARKER) -> Column:
    """Check whether a return line's disposition contains the marker; null if it has no disposition yet."""
    return col("sellable").contains(marker)


def is_cancelled() -> Column:
    """Check whether an order line is cancelled. A null status counts as not cancelled."""
    return col("status").eqNullSafe("cancelled")


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_null_or_empty(text: Column | str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not empty."""
    return coalesce_empty(text) == ""


def fold(text: Column | str) -> Column:
    """Normalize a string by trimming spaces and lowercasing it."""
    return lower(trim(text))


def recipient(email: Column | str) -> Column:
    """Return the normalized email address that identifies a recipient, or null if it is blank."""
    return nullif(fold(email), lit(""))


def address_key(
    country: str, postal_code: str, house_number: str, addition: str
) -> Column:
    """Build a normalized delivery address key; null if the country, postal code or house number is missing."""
    *required, optional = (
        upper(replace(coalesce_empty(part), lit(" ")))
        for part in (country, postal_code, house_number, addition)
    )
    is_complete = least(*(length(part) for part in required)) > 0
    # Spaces have been removed from every part, so a space is an unambiguous delimiter.
    return when(is_complete, concat_ws(" ", *required, optional))


def extract_main_cause(return_cause: Column | str) -> Column:
    """Return the normalized text before the first colon of a return cause, or ``unknown`` if it is blank."""
    main_cause = fold(substring_index(return_cause, ":", 1))
    return when(main_cause != "", main_cause).otherwise("unknown")
