"""Extract the host, domain and suffix of a URL. Missing components are empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract, rtrim

# Common second-level labels under country-code TLDs, as in example.co.uk.
_SECOND_LEVELS = "ac|co|com|edu|gov|net|org"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL or hostname, without user info, port or trailing dot."""
    pattern = (
        r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+(\[[^\]]*+\]|[^/?#:\s]*+)"
    )
    host = regexp_extract(lower(url), pattern, 1)
    return coalesce(rtrim(host, lit(".")), lit(""))


def domain_of(host: Column) -> Column:
    """Return the registered domain. IP addresses and single-label hosts are returned unchanged."""
    pattern = rf"(?:^|\.)([^.]++\.(?:(?:{_SECOND_LEVELS})\.[a-z]{{2}}|\p{{L}}[^.]*+))$"
    return coalesce(nullif(regexp_extract(host, pattern, 1), lit("")), host)


def suffix_of(host: Column) -> Column:
    """Return the top-level domain of a hostname, such as ``org`` or ``de``."""
    return regexp_extract(host, r"\.(\p{L}[^.]*+)$", 1)
