"""Parsing and formatting of date and time strings.

Spark's casts are more lenient than ISO-8601 (they accept ``2023`` as a date), so every string
cast here is guarded by a regex. Strings that do not match yield null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    trunc,
    unix_seconds,
    when,
    year,
)

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_CLOCK = r"T(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d{2}(?::?\d{2})?"

_CHARGE_TIME = rf"^{_DAY}{_CLOCK}{_SECONDS}Z?\z"
_FULL_INSTANT = rf"^{_DAY}{_CLOCK}{_SECONDS}(?:{_ZONE})\z"
_ANY_INSTANT = rf"^({_DAY})(?:({_CLOCK})({_SECONDS})?({_ZONE})?)?\z"

_SECONDS_PER_DAY = 86_400


def leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a string as a date, without time zone conversion."""
    return when(text.rlike(f"^{_DAY}"), substring(text, 1, 10).try_cast("date"))


def parse_leading_month(text: Column) -> Column:
    """Return :func:`leading_date` truncated to the first day of the month."""
    return month_start(leading_date(text))


def is_charge_time(text: Column) -> Column:
    """Check for a valid ``yyyy-MM-ddTHH:mm:ss``, with optional fractional seconds and ``Z``."""
    return (
        text.rlike(_CHARGE_TIME) & substring(text, 1, 10).try_cast("date").isNotNull()
    )


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or date-time as a timestamp, assuming UTC if it has no offset."""
    parts = [
        regexp_replace(regexp_extract(text, _ANY_INSTANT, group), "^$", default)
        for group, default in enumerate(["", "T00:00", ":00", "Z"], start=1)
    ]
    normalized = when(text.rlike(_FULL_INSTANT), text).when(
        text.rlike(_ANY_INSTANT), concat(*parts)
    )
    return normalized.try_cast("timestamp")


def iso_date(text: Column) -> Column:
    """Return the date as written if the entire string is a valid ISO-8601 date or date-time."""
    return when(
        iso_timestamp(text).isNotNull(), substring(text, 1, 10).try_cast("date")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_clock(instant: Column) -> Column:
    """Format a timestamp as 24-hour ``HH:mm`` in UTC."""
    minutes = floor(pmod(unix_seconds(instant), lit(_SECONDS_PER_DAY)) / 60)
    return format_string("%02d:%02d", floor(minutes / 60), minutes % 60)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def previous_month_start(day: Column) -> Column:
    """Return the first day of the previous month."""
    return add_months(month_start(day), -1)


def months_apart(end_date: Column, start_date: Column) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def period_label(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2023-08``."""
    return date_format(day, "yyyy-MM")


def month_name(day: Column) -> Column:
    """Format a date as its month name, e.g. ``August``."""
    return date_format(day, "MMMM")


def month_label(day: Column) -> Column:
    """Format a date as month name and year, e.g. ``August_2023``."""
    return date_format(day, "MMMM_yyyy")
