"""Parse usage export lines into typed rows and compute basic cost aggregates."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from billweave.functions.money import total_cost
from billweave.functions.records import bind, parse_declared, typed_fields
from billweave.schemas import DATE, DOUBLE, TEXT, TIMESTAMP, USAGE_FIELDS

NON_OBJECT_ERRORS = ("blank", "not_object")
"""Parse errors for which no fields can be recovered from the line."""


def parse_lines(lines: DataFrame, text_keys: Iterable[str] = USAGE_FIELDS) -> DataFrame:
    """Parse ``line_text`` into usage columns, plus columns describing any parse error.

    Numeric, date and timestamp fields are always parsed, because they determine whether a line
    can be loaded. String fields are parsed only if listed in ``text_keys``. Missing or invalid
    values become null.

    ``reason`` is the first matching error of ``blank``, ``not_object``, ``bad_number`` and
    ``bad_time``. For the last two, ``field_name`` is the first invalid column.
    """
    requested = set(text_keys)
    keys = tuple(
        key for key, dtype in USAGE_FIELDS.items() if dtype != TEXT or key in requested
    )
    # The generator blocks predicate pushdown, which would otherwise parse the line twice.
    parsed = lines.select("*", inline(array(_parse_values_and_error(keys))))
    return parsed.select(*lines.columns, "values.*", "fault.*")


@cache
def _parse_values_and_error(keys: tuple[str, ...]) -> Column:
    fields = {key: USAGE_FIELDS[key] for key in keys}

    def with_error(record: Column, values: Column) -> Column:
        return struct(
            values.alias("values"), _first_parse_error(record, values).alias("fault")
        )

    return bind(
        parse_declared(col("line_text"), keys),
        lambda record: bind(
            typed_fields(record, fields), lambda typed: with_error(record, typed)
        ),
    )


def _first_parse_error(record: Column, values: Column) -> Column:
    """Return the first parse error. A field is invalid if its non-null raw value parses to null."""

    def build_error(reason: str, field_name: str | None = None) -> Column:
        return struct(lit(reason).alias("reason"), lit(field_name).alias("field_name"))

    error = when(
        record.isNull() & col("line_text").rlike(r"^\s*\z"), build_error("blank")
    )
    error = error.when(record.isNull(), build_error("not_object"))
    for reason, dtypes in {
        "bad_number": [DOUBLE],
        "bad_time": [TIMESTAMP, DATE],
    }.items():
        for key, dtype in USAGE_FIELDS.items():
            if dtype in dtypes:
                is_invalid = record[key].isNotNull() & values[key.lower()].isNull()
                error = error.when(is_invalid, build_error(reason, key.lower()))
    return error


def parse_lines_strict(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse lines into typed usage rows plus ``extra_cols``, failing on the first invalid line."""
    message = concat_ws(
        " ", lit("bad line in file"), "file_key", "reason", "field_name"
    )
    is_valid = when(col("reason").isNull(), True).otherwise(raise_error(message))
    return (
        parse_lines(lines)
        .filter(is_valid)
        .select(*[key.lower() for key in USAGE_FIELDS], *extra_cols)
    )


def cost_summary(usage: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate usage by ``keys`` into ``row_count`` and exact ``cost``."""
    return usage.groupBy(*keys).agg(
        count("*").alias("row_count"), total_cost().alias("cost")
    )


def daily_cost(usage: DataFrame, entity_col: str, *keys: str) -> DataFrame:
    """Compute ``day_cost`` by non-null ``entity_col`` and ``usagedate``, plus any ``keys``."""
    valid_usage = usage.filter(
        col(entity_col).isNotNull() & col("usagedate").isNotNull()
    )
    return valid_usage.groupBy(entity_col, "usagedate", *keys).agg(
        total_cost().alias("day_cost")
    )
