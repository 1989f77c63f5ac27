"""Edge case tests for column functions. The malformed dates, URLs and JSON are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from billweave import periods
from billweave.functions import dates, locations, money, records
from billweave.functions.usage import row_fingerprint, tag_pairs
from billweave.runtime import session_settings
from billweave.schemas import AMOUNT
from tests.builders import NOON, table, usage


def assert_maps(spark, column_fn, cases: dict) -> None:
    """Assert that a column function maps each key of ``cases`` to its expected value."""
    df = spark.createDataFrame(pa.table({"value": list(cases)}))
    results = df.select(column_fn(col("value")).alias("result")).toArrow()["result"]
    assert dict(zip(cases, results.to_pylist(), strict=True)) == cases


def test_leading_date_parses_prefix_without_timezone_conversion(spark):
    cases = {
        "2023-08-31T23:59:59.9999999Z": date(2023, 8, 31),
        "2024-02-29T23:00:00-05:00": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023", "2023-1-05T", "2023-01-1T", "2023-02-30", "0000-01-01", "", None]
        ),
    }
    assert_maps(spark, dates.leading_date, cases)


def test_is_charge_time_validates_entire_string(spark):
    valid = [
        "2023-08-01T00:00:00",
        "2023-08-01T00:00:00Z",
        "2023-08-01T23:59:59.123456789012Z",
    ]
    invalid = [
        *[
            "2023-08-01",
            "2023-08-01T24:00:00",
            "2023-02-30T00:00:00",
            "2023-08-01T00:00:00.",
        ],
        *["2023-08-01T00:00:00+01:00", "2023-08-01T00:00:00Z\n"],
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, dates.is_charge_time, cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_date_functions_are_independent_of_session_timezone(spark, zone):
    midnight = datetime(2024, 3, 10, tzinfo=UTC)
    timestamp_cases = {
        **dict.fromkeys(
            ["2024-03-10", "2024-03-10T00:00", "2024-03-10T05:30+05:30"], midnight
        ),
        "2024-03-10T02:30:00.1234567": midnight.replace(
            hour=2, minute=30, microsecond=123456
        ),
        **dict.fromkeys(
            ["2024-03", "2024-03-10 00:00:00", "2024-03-10T00:00:00 UTC", "now"]
        ),
    }
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(spark, dates.iso_timestamp, timestamp_cases)
        assert_maps(
            spark, dates.utc_date, {ts: ts.date() for ts in (midnight, before_epoch)}
        )
        assert_maps(spark, dates.utc_clock, {midnight: "00:00", before_epoch: "23:59"})
        assert_maps(spark, dates.month_label, {date(2023, 8, 1): "August_2023"})


def test_periods_compute_previous_month_and_reject_invalid_months():
    assert periods.month_before(date(2025, 1, 15)) == "2024-12"
    assert periods.month_before(date(2024, 3, 31)) == "2024-02"
    for invalid_month in ["2024-7", "2024-13", "202407", "2024-07-01"]:
        with pytest.raises(ValueError):
            periods.first_day(invalid_month)


def test_storage_urls_are_split_without_decoding(spark):
    url = "http://Store.example.com:443/c/v%201/x/?q=/1#top"
    invalid = dict.fromkeys(["pending", "ftp://host/c", None])
    assert_maps(
        spark, locations.account_url, {url: "https://Store.example.com:443", **invalid}
    )
    assert_maps(
        spark,
        locations.container_path,
        {url: "c/v%201/x", "https://host": "", **invalid},
    )


def test_extracts_first_fully_matching_path_segment(spark):
    cases = {
        "c/Currency=INR/Currency=USD": "INR",
        "Currency=USD?view=1": "USD",
        **dict.fromkeys(["c/OldCurrency=INR", "c/Currency=/x", "c?next=/Currency=INR"]),
    }
    assert_maps(spark, lambda path: locations.segment(path, "Currency"), cases)
    months = {
        "202402": date(2024, 2, 1),
        **dict.fromkeys(["202413", "20241", "2024021", "000001"]),
    }
    assert_maps(spark, locations.segment_month, months)


def test_safe_name_replaces_each_unsafe_character_with_one_underscore(spark):
    assert_maps(spark, locations.safe_name, {"G-1/é (\U0001f600)": "G-1______"})


def test_parses_only_a_single_complete_json_object(spark):
    invalid = [
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1',
    ]
    cases = {
        ' {"a": 1}\n': True,
        "{}": True,
        **dict.fromkeys([*invalid, "null", "", None], False),
    }
    assert_maps(spark, lambda text: records.parse_object(text).isNotNull(), cases)
    assert_maps(
        spark, lambda text: records.parse_declared(text, ["A"]).isNotNull(), cases
    )


def test_declared_keys_match_case_insensitively(spark):
    cases = {
        '{"UnitPrice":1.5,"Tags":"t"}': {"UnitPrice": "1.5", "Tags": "t"},
        '{"unitprice":"2","TAGS":{"a":1},"Other":0}': {
            "UnitPrice": "2",
            "Tags": '{"a":1}',
        },
        '{"Tags" : null}': {"UnitPrice": None, "Tags": None},
    }
    assert_maps(
        spark, lambda text: records.parse_declared(text, ["UnitPrice", "Tags"]), cases
    )


def test_quoted_and_unquoted_amounts_preserve_precision(spark):
    digits = "12345678901234.1234567891"
    cases = {
        f'{{"n":{digits}}}': Decimal(digits),
        f'{{"n":"-{digits}"}}': -Decimal(digits),
        '{"n":1.5e2}': Decimal(150),
        **dict.fromkeys(
            ['{"n":1e20}', '{"n":"1,5"}', '{"n":" 1"}', '{"n":true}', '{"n":[1]}', "{}"]
        ),
    }

    def parse_amount(text):
        return records.typed_fields(records.parse_object(text), {"n": AMOUNT})["n"]

    assert_maps(spark, parse_amount, cases)


def test_duplicate_tag_keys_keep_each_distinct_value(spark):
    pairs = [{"tag_key": "env", "tag_value": value} for value in ("a", "b")]
    assert_maps(spark, tag_pairs, {'{"env":"a","env":"b"," ENV":"a","n":1}': pairs})


def test_fingerprints_are_consistent_with_row_equality(spark):
    rows = [
        usage("2024-01-01", 0.0),
        usage("2024-01-01", -0.0),
        usage("2024-01-01", 0.0, tags=""),
        usage("2024-01-01", 0.0, tags="null"),
        usage("2024-01-01", 0.0, additionalinfo=""),
        usage("2024-01-01", 0.0, chargestartdate=NOON),
        usage("2024-01-01", 0.0, chargestartdate=NOON.replace(microsecond=1)),
    ]
    assert (
        table(spark, "daily_usage", rows).select(row_fingerprint()).distinct().count()
        == 6
    )


_amounts = st.one_of(
    st.decimals(-(10**8), 10**8, places=10),
    st.decimals(10**9, 10**10, places=10),
    st.decimals(-(10**10), -(10**9), places=10),
    st.sampled_from(
        [Decimal(text) for text in ("0", "1", "3", "0.015", "0.0149999999", "-0.01")]
    ),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(_amounts, _amounts, _amounts), min_size=60, max_size=60))
def test_prorate_matches_exact_rational_arithmetic(spark, triples):
    def prorate_exact(amount, numerator, denominator):
        if denominator == 0:
            return None
        cents = Fraction(amount) * Fraction(numerator) / Fraction(denominator) * 100
        return Fraction(
            math.floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1), 100
        )

    columns = [
        pa.array(values, pa.decimal128(35, 10)) for values in zip(*triples, strict=True)
    ]
    df = spark.createDataFrame(pa.table(columns, names=["amount", "part", "whole"]))
    results = df.select(money.prorate(df.amount, df.part, df.whole)).collect()
    assert [result for (result,) in results] == [
        prorate_exact(*triple) for triple in triples
    ]


def test_prorate_returns_same_result_for_equivalent_ratios(spark):
    amount = lit(Decimal("2000000000.0099999999"))
    halves = [money.prorate(amount, lit(n), lit(2 * n)) for n in (1, 10**9, 10**18)]
    assert (
        tuple(spark.range(1).select(*halves).first()) == (Decimal("1000000000.00"),) * 3
    )


@pytest.mark.parametrize(
    "ddl", [records.RECORD, records.TEXT_RECORD, "struct<a:string>"]
)
def test_parse_object_rejects_json_array_fragments(spark, ddl):
    fragments = [
        '{"a":1},{"b":2}]',
        '{"a":1},null] x',
        '{"a":1},{"_seal":"0"}]',
        '{"a":1}]',
    ]
    cases = {**dict.fromkeys(fragments), '{"a":1}': "1", ' {"a":1, "_seal":[]} ': "1"}
    assert_maps(
        spark, lambda text: records.parse_object(text, ddl)["a"].cast("string"), cases
    )


def test_plain_number_normalizes_to_decimal_notation(spark):
    cases = {
        "1.50E-4": "0.00015",
        "-1.0E30": "-1" + "0" * 30,
        "1.25E1": "12.5",
        "1200": "1200",
        "-0.0": "0",
        "0.10": "0.1",
        None: None,
    }
    assert_maps(spark, records.plain_number, cases)
