"""Expressions for parsing JSON records with arbitrary keys and loosely typed values."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    json_object_keys,
    left,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from billweave.functions.dates import iso_date, iso_timestamp

NESTED_TYPES = (ArrayType, MapType, StructType)

RECORD = "map<string,variant>"
"""Schema for a JSON object that preserves value types and full decimal precision."""

TEXT_RECORD = "map<string,string>"
"""Cheaper schema with string values. Numbers pass through doubles and may lose precision."""

_NUMBER_PARTS_PATTERN = r"^(-?)(\d+)\.?(\d*)[eE]?([+-]?\d*)"
_SENTINEL_KEY = "_seal"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d{1,4})?\z"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once however often it is referenced.

    This also excludes ``func`` from whole-stage code generation. Inlining dozens of conversions
    there produces a method too large for the JVM to JIT-compile, which runs many times slower.
    """
    return aggregate(array(), value, lambda acc, _: acc, func)


def parse_object(text: Column, ddl: str = RECORD) -> Column:
    """Parse exactly one JSON object into the struct or map type ``ddl``; null for other input.

    ``from_json`` ignores anything after the object's closing brace. To detect trailing content,
    the text is parsed as the first element of a two-element array. The second is a sentinel
    holding the text's hash, so input that closes the array early cannot forge it.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"'), checksum, lit('"}]')
    )
    is_struct = ddl.startswith("struct<")
    element_ddl = (
        f"struct<{_SENTINEL_KEY}:string,{ddl.removeprefix('struct<')}"
        if is_struct
        else ddl
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (
            get(parsed, 1)[_SENTINEL_KEY].cast("string") == checksum
        )
        return when(
            is_valid, parsed[0].dropFields(_SENTINEL_KEY) if is_struct else parsed[0]
        )

    return bind(from_json(wrapped, f"array<{element_ddl}>", _STRICT_JSON), unwrap)


def parse_declared(text: Column, keys: Iterable[str]) -> Column:
    """Parse exactly one JSON object into a struct of strings, matching keys case-insensitively.

    The parser skips undeclared fields but is case-sensitive. An object is parsed a second time
    only if one of the keys does not appear in its declared case.
    """
    declared = list(keys)
    ddl = f"struct<{','.join(f'{key}:string' for key in declared)}>"
    normalized = from_json(
        to_json(_with_declared_key_case(parse_object(text, TEXT_RECORD), declared)), ddl
    )

    def resolve_key_case(record: Column) -> Column:
        # A regex can skip ahead in long strings, whereas ``contains`` scans byte by byte.
        missing_flags = [
            record[key].isNull() & ~text.rlike(f'"{key}":') for key in declared
        ]
        has_mismatch = reduce(or_, missing_flags) & _has_case_mismatch(
            json_object_keys(text), declared
        )
        return when(record.isNotNull() & has_mismatch, normalized).otherwise(record)

    return bind(parse_object(text, ddl), resolve_key_case)


def normalize_key_case(record: Column, keys: Iterable[str]) -> Column:
    """Normalize the case of a map's keys so that lookups by the declared ``keys`` succeed."""
    declared = list(keys)
    has_mismatch = _has_case_mismatch(map_keys(record), declared)
    return when(has_mismatch, _with_declared_key_case(record, declared)).otherwise(
        record
    )


def _has_case_mismatch(actual_keys: Column, declared: list[str]) -> Column:
    undeclared = array_except(actual_keys, _text_array(declared))
    return exists(
        undeclared, lambda key: key.rlike(rf"(?i)^(?:{'|'.join(declared)})\z")
    )


def _with_declared_key_case(record: Column, declared: list[str]) -> Column:
    keys = _text_array(declared)

    def extract_values(parsed: Column) -> Column:
        def get_value(key: Column) -> Column:
            matches = map_filter(parsed, lambda name, _: lower(name) == lower(key))
            return get(map_values(matches), 0)

        return transform(keys, get_value)

    return map_from_arrays(keys, bind(record, extract_values))


def _text_array(values: Iterable[str]) -> Column:
    return split(lit(",".join(values)), ",")


def to_number(text: Column, data_type: DataType) -> Column:
    """Cast a numeric string to ``data_type``. Other strings, including ``NaN``, yield null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def typed_fields(
    record: Column,
    fields: Mapping[str, DataType],
    to_date: Callable[[Column], Column] = iso_date,
) -> Column:
    """Cast a record's declared fields into a struct with lowercase field names.

    Numbers may be quoted. A value that is missing or cannot be cast becomes null without
    affecting the record's other fields.
    """

    def cast_value(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, NESTED_TYPES):
            return value.try_cast(data_type)
        text = value.cast("string")
        match data_type:
            case StringType():
                return text
            case NumericType():
                return to_number(text, data_type)
            case TimestampType():
                return iso_timestamp(text)
            case DateType():
                return to_date(text)
        raise TypeError(f"no conversion from JSON to {data_type.simpleString()}")

    return struct(
        *[
            cast_value(record[key], data_type).alias(key.lower())
            for key, data_type in fields.items()
        ]
    )


def json_type(value: Column) -> Column:
    """Return ``array``, ``boolean``, ``number``, ``object`` or ``string``; null for JSON null."""
    type_prefix = substring(schema_of_variant(value), 1, 4)
    return (
        when(type_prefix == "STRI", "string")
        .when(type_prefix.isin("BIGI", "DECI", "DOUB"), "number")
        .when(type_prefix == "OBJE", "object")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "BOOL", "boolean")
    )


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def plain_number(text: Column) -> Column:
    """Expand scientific notation and trim redundant zeros, e.g. ``1.50E-4`` to ``0.00015``."""
    sign, integer, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in range(1, 5)
    )
    shift = coalesce(exponent.try_cast("int"), lit(0))
    zeros = repeat(lit("0"), F.abs(shift))
    digits = concat(zeros, integer, fraction, zeros)
    point_pos = F.abs(shift) + length(integer) + shift
    expanded = concat(left(digits, point_pos), lit("."), substr(digits, point_pos + 1))
    trimmed = regexp_replace(btrim(expanded, lit("0")), r"^\.", "0.")
    plain = concat(when(trimmed != "0.", sign).otherwise(""), rtrim(trimmed, lit(".")))
    return when(text.rlike(r"[eE]|\.\d*0\z"), plain).otherwise(text)


def value_text(value: Column) -> Column:
    """Stringify a JSON value: strings unchanged, numbers in plain notation, the rest as JSON."""
    text = value.cast("string")
    return when(json_type(value) == "number", bind(text, plain_number)).otherwise(text)


def json_text(nested: Column) -> Column:
    """Serialize a struct, array or map as compact JSON, preserving null fields."""
    return to_json(nested, {"ignoreNullFields": "false"})
