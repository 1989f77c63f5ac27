"""Helpers for date and billing month job parameters."""

import re
from datetime import date, timedelta


def parse_day(value: str | date) -> date:
    """Parse a ``yyyy-MM-dd`` parameter, rejecting any other format."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(text)


def first_day(month: str) -> date:
    """Return the first day of a ``yyyy-MM`` month."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"expected a month as yyyy-MM, got {month!r}")
    return date.fromisoformat(f"{month}-01")


def month_before(day: date) -> str:
    """Return the previous calendar month relative to ``day``, as ``yyyy-MM``."""
    return (day - timedelta(days=day.day)).isoformat()[:7]
