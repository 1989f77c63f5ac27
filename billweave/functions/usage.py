"""Expressions for a usage row's resource path, tags and fingerprint."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    map_entries,
    nullif,
    octet_length,
    sha2,
    split,
    struct,
    transform,
    trim,
    unhex,
    unix_micros,
)

from billweave.functions.records import bind, parse_object, string_value
from billweave.schemas import DOUBLE, TIMESTAMP, USAGE


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def resource_name() -> Column:
    """Return the resource path in lowercase, as feeds use inconsistent casing; null if empty."""
    return lower(non_empty(col("resourceuri")))


def segment_after(resource: Column, marker: str, skip: int = 0) -> Column:
    """Return the path segment after the first ``marker`` segment, skipping ``skip`` segments."""
    segments = split(resource, "/")
    position = nullif(array_position(segments, marker), lit(0))
    return get(segments, position.cast("int") + skip)


def tag_value(tags: Column, key: str) -> Column:
    """Extract the non-empty string value of ``key`` (case-sensitive).

    Returns null if there is no such value or ``tags`` is not exactly one JSON object.
    """
    return bind(parse_object(tags)[key], lambda value: non_empty(string_value(value)))


def tag_pairs(tags: Column) -> Column:
    """Return the distinct string-valued ``(tag_key, tag_value)`` pairs, with normalized keys."""

    def to_pair(entry: Column) -> Column:
        return struct(
            lower(trim(entry["key"])).alias("tag_key"),
            string_value(entry["value"]).alias("tag_value"),
        )

    pairs = transform(map_entries(parse_object(tags)), to_pair)
    return array_distinct(F.filter(pairs, lambda tag: tag["tag_value"].isNotNull()))


def row_fingerprint() -> Column:
    """Compute a SHA-256 hash of all 53 usage columns. Equal rows produce the same hash."""

    def canonicalize(name: str) -> Column:
        value = col(name)
        data_type = USAGE[name].dataType
        if data_type == TIMESTAMP:
            return unix_micros(value)
        # Adding zero normalizes -0.0 to 0.0; they compare equal but cast to different strings.
        return value + 0.0 if data_type == DOUBLE else value

    values = [canonicalize(name).cast("string") for name in USAGE.names]
    # Prefix the value lengths so that different rows never serialize to the same string.
    lengths = [coalesce(octet_length(value), lit(-1)) for value in values]
    return unhex(sha2(concat_ws(",", *lengths, *values), 256))
