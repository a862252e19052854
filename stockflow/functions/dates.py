"""Date helpers for spreadsheet serial dates, ISO 8601 strings and reporting weeks."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    floor,
    lit,
    regexp_substr,
    trunc,
    weekday,
    when,
)

DateLike = date | str

# The date that spreadsheet serial number 0 represents.
SERIAL_EPOCH = date(1899, 12, 30)

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_ISO_DATE_PATTERN = rf"\A(?!0000){_DATE_PATTERN}\z"
_ISO_DATETIME_PATTERN = rf"\A(?!0000){_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"


class Period(NamedTuple):
    """A date range, inclusive of both bounds."""

    start: date
    end: date


def as_date(day: DateLike) -> date:
    """Convert a job parameter, given as a date, datetime or ISO string, to a plain date."""
    if isinstance(day, str):
        return date.fromisoformat(day)
    return day.date() if isinstance(day, datetime) else day


def reporting_period(
    as_of: DateLike | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> Period:
    """Return the Monday-to-Sunday week containing ``as_of`` (default: today). Either bound can be overridden."""
    day = as_date(as_of or date.today())
    monday = day - timedelta(days=day.weekday())
    return Period(as_date(start or monday), as_date(end or monday + timedelta(days=6)))


def lookback_period(day: DateLike, days: int) -> Period:
    """Return the ``days`` calendar days before ``day``, excluding ``day`` itself."""
    return Period(as_date(day) - timedelta(days=days), as_date(day) - timedelta(days=1))


def is_serial_in_period(serial: Column, period: Period) -> Column:
    """Check whether a serial date is in the period, using a range predicate that allows Parquet pushdown."""
    start_serial, end_serial = ((day - SERIAL_EPOCH).days for day in period)
    return (serial >= start_serial) & (serial < end_serial + 1)


def serial_to_date(serial: Column) -> Column:
    """Convert a serial number to a date, dropping the time. Return null for NaN and years outside 1 to 9999."""
    return when(
        is_serial_in_period(serial, Period(date.min, date.max)),
        date_add(lit(SERIAL_EPOCH.isoformat()), floor(serial).cast("int")),
    )


def cell_to_date(cell: Column) -> Column:
    """Parse a cell containing a plain decimal serial number or a valid ``yyyy-MM-dd`` date; otherwise null."""
    return when(
        cell.rlike(_DECIMAL_PATTERN), serial_to_date(cell.try_cast("double"))
    ).when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone. Spark's lenient formats, such as a bare year, return null."""
    return when(text.rlike(_ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def iso_date_text(day: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return date_format(day, "yyyy-MM-dd")


def date_in_path(path: Column | str) -> Column:
    """Extract the first substring of a path that matches the date pattern, or null if there is none."""
    return regexp_substr(path, lit(_DATE_PATTERN))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")
