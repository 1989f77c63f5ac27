"""Expressions for parsing storage URLs and ``Key=value`` segments and building path-safe names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    url_decode,
    url_encode,
    when,
)

_URL = r"^https?://([^/?#]*)([^?#]*)"
_MONTH_SEGMENT = r"^((?!0000)\d{4})(0[1-9]|1[0-2])\z"


def account_url(url: Column) -> Column:
    """Return ``https://<authority>``, including any port; null for a non-HTTP(S) URL."""
    return when(url.rlike(_URL), concat(lit("https://"), regexp_extract(url, _URL, 1)))


def container_path(url: Column) -> Column:
    """Extract the full path without outer slashes, query or fragment; null if not HTTP(S)."""
    return when(url.rlike(_URL), btrim(regexp_extract(url, _URL, 2), lit("/")))


def storage_path(directory: Column, file_name: Column) -> Column:
    """Build ``<host>/<path>/<file_name>``; null if a component is missing or is ``..``."""
    host = regexp_replace(regexp_extract(directory, _URL, 1), r"^.*@|:\d*$", "")
    path = concat(host, lit("/"), container_path(directory), lit("/"), file_name)
    return when(~path.rlike(r"(?:^|/)\.\.(?:/|\z)|/\.?\z"), path)


def segment(path: Column, key: str) -> Column:
    """Extract the value of the first ``key=value`` path segment; null if missing or empty."""
    without_query = regexp_extract(path, r"^[^?#]*", 0)
    return nullif(regexp_extract(without_query, rf"(?:^|/){key}=([^/]*)", 1), lit(""))


def segment_month(text: Column) -> Column:
    """Parse a ``yyyyMM`` string as the first day of that month; null for any other format."""
    first_day = regexp_replace(text, _MONTH_SEGMENT, "$1-$2-01")
    return when(text.rlike(_MONTH_SEGMENT), first_day.try_cast("date"))


def file_key(directory: Column, file_name: Column) -> Column:
    """Hash an export file's directory and name into a compact key; null if either is null.

    Directory URLs are too long to use as folder names and too large to shuffle with every row.
    """
    return md5(concat(directory, lit("\n"), file_name))


def safe_name(text: Column) -> Column:
    """Replace every character other than ASCII letters, digits and ``-`` with ``_``."""
    return regexp_replace(text, "[^A-Za-z0-9-]", "_")


def to_folder_name(text: Column) -> Column:
    """Reversibly encode an id as an ASCII partition value that is safe on any file system.

    Uses URL encoding with ``~`` in place of ``%``, which Spark would escape again. An empty id is
    encoded as a single ``~``, because Spark would otherwise read it back as null.
    """
    return when(text == "", "~").otherwise(translate(url_encode(text), "%", "~"))


def from_folder_name(name: Column) -> Column:
    """Decode an id encoded with :func:`to_folder_name` or plain URL encoding."""
    return when(name == "~", "").otherwise(url_decode(translate(name, "~", "%")))
