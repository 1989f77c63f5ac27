"""Test state storage and edge-case handling in the spend streams.

All usage rows are synthetic.
"""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from billweave.runtime import session_settings, make_unique_name
from billweave.sinks.partitioned import usage_table
from billweave.sources.tables import stream_table, table_path
from billweave.streaming.file_log import FileLog
from billweave.streaming.spend import (
    _DAILY_COST_SCHEMA,
    _SEEN_SCHEMA,
    DailySpend,
    OverspendAlerts,
)
from tests.builders import add_file, collect_sorted_rows, table, usage


@pytest.fixture
def deliver(spark, tmp_path):
    """Write usage files, process them as one micro-batch, and return the stream's output."""

    def run(stream, *files: list[dict]) -> list[tuple]:
        for rows in files:
            add_file(tmp_path, "daily_usage", rows)
        stream.start(
            stream_table(spark, str(tmp_path), "daily_usage")
        ).awaitTermination()
        return collect_sorted_rows(stream.read())

    return run


@pytest.fixture
def reload(spark, tmp_path, deliver):
    """Overwrite the given usage rows' month partitions, run the stream, and return its output."""
    source_table = usage_table(
        spark, make_unique_name("usage"), table_path(str(tmp_path), "daily_usage")
    )

    def run(stream, *rows: dict) -> list[tuple]:
        source_table.replace_partitions(table(spark, "daily_usage", rows))
        return deliver(stream)

    return run


def test_batch_writes_only_inserted_and_updated_keys(spark, output, deliver):
    spend = DailySpend(spark, output)
    deliver(spend, [usage("2024-01-05"), usage("2024-01-05", customerid="untouched")])
    deliver(spend, [usage(f"2024-01-0{day}", 2) for day in (4, 5, 6, 6)])
    changes_df = spark.read.parquet(f"{output}/spend/changes/batch=1")
    totals = [(4, 1, 2), (5, 2, 3), (6, 1, 2)]
    assert collect_sorted_rows(changes_df) == [
        ("c", date(2024, 1, day), None, *metrics) for day, *metrics in totals
    ]


def test_spend_preserves_null_keys_and_deduplicates_rows(spark, output, deliver):
    spend = DailySpend(spark, output)
    day = date(2024, 1, 5)
    null_key_row = usage("2024-01-05", 2, customerid=None)
    missing_cost_rows = [
        usage("2024-01-05", cost, metercategory="") for cost in (None, float("nan"))
    ]
    assert deliver(spend, [usage(None)], []) == []
    expected = [("c", day, "", 2, 0), (None, day, None, 1, 2)]
    assert (
        deliver(
            spend,
            [null_key_row, null_key_row, *missing_cost_rows],
            [null_key_row, *missing_cost_rows],
        )
        == expected
    )
    assert deliver(spend, [null_key_row]) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/spend/changes/batch=2"))
        == expected[1:]
    )


def test_reload_retracts_spend_with_null_key(spark, output, reload):
    spend = DailySpend(spark, output)
    assert reload(spend, usage("2024-01-05", customerid=None))
    assert reload(spend, usage("2024-01-06", 3)) == [
        ("c", date(2024, 1, 6), None, 1, 3)
    ]
    assert reload(spend, usage(None)) == []


def test_spend_deduplicates_against_unpartitioned_fingerprints(spark, output, deliver):
    unpartitioned_stream = DailySpend(spark, output)
    unpartitioned_stream._seen = FileLog(spark, f"{output}/seen", _SEEN_SCHEMA)
    deliver(unpartitioned_stream, [usage("2024-01-05", 1), usage("2024-01-05", 2)])
    result = deliver(
        DailySpend(spark, output), [usage("2024-01-05", 2), usage("2024-01-05", 4)]
    )
    assert result == [("c", date(2024, 1, 5), None, 3, 7)]


def test_alerts_include_unpartitioned_daily_totals(spark, output, deliver):
    unpartitioned_stream = OverspendAlerts(spark, output)
    unpartitioned_stream._days = FileLog(spark, f"{output}/days", _DAILY_COST_SCHEMA)
    deliver(
        unpartitioned_stream, [usage(f"2024-0{month}-05", month) for month in (1, 2, 3)]
    )
    new_rows = [usage("2024-01-06", 1), usage("2024-04-05", 4)]
    assert deliver(OverspendAlerts(spark, output), new_rows) == [
        ("c", date(2024, month, 1), month - 1, date(2024, month, 5), month)
        for month in (3, 4)
    ]
