"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billweave.operators import joins
from billweave.operators.exports import SCOPE_COLUMNS
from billweave.plans import streams_sql
from billweave.runtime import session_settings, make_unique_name
from billweave.sinks.partitioned import (
    line_table,
    usage_table,
    usage_table_by_currency,
    with_invoice_partition,
)
from billweave.sources.tables import read_table, stream_table, table_path
from billweave.streaming.reconciliation import LiveReconciliation
from billweave.streaming.spend import DailySpend, OverspendAlerts
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    add_file,
    list_data_files,
    invoice,
    line,
    collect_sorted_rows,
    table,
    usage,
)
from tests.comparison import assert_matches_sql

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def whole_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("whole")
    write_edge_case_tables(data_dir, seed=2)
    return str(data_dir)


def test_stream_joins_invoices_above_broadcast_threshold(
    spark, whole_dir, output, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    reconciliation = LiveReconciliation(spark, output)
    invoices_df = read_table(spark, whole_dir, "invoices")
    lines_stream = stream_table(spark, whole_dir, "invoice_lines")
    reconciliation.start(
        invoices_df, lines_stream, "2024-07", "2024-08"
    ).awaitTermination()
    assert assert_matches_sql(
        reconciliation.read(), streams_sql.STREAM_RECONCILIATION, whole_dir
    )


def test_late_usage_updates_and_retracts_alert(spark, tmp_path, output):
    alerts = OverspendAlerts(spark, output)

    def process_batch(*rows):
        add_file(tmp_path, "daily_usage", rows)
        alerts.start(
            stream_table(spark, str(tmp_path), "daily_usage")
        ).awaitTermination()
        return collect_sorted_rows(alerts.read(), "budget", "crossed_on", "spent")

    assert process_batch(usage("2023-12-31", 10), usage("2024-01-09", 11)) == [
        (10, date(2024, 1, 9), 11)
    ]
    assert process_batch(usage("2024-01-02", 12), usage("2024-01-03", -30)) == [
        (10, date(2024, 1, 2), 12)
    ]
    assert process_batch(usage("2023-12-01", 2)) == []


def test_running_stream_processes_new_files(spark, tmp_path, output):
    alerts = OverspendAlerts(spark, output)
    add_file(tmp_path, "daily_usage", [usage("2024-01-31", 1)])
    query = alerts.start(
        stream_table(spark, str(tmp_path), "daily_usage"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert alerts.read().isEmpty()
        add_file(tmp_path, "daily_usage", [usage("2024-02-29", 2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(alerts.read(), "crossed_on") == [(date(2024, 2, 29),)]


def test_stream_processes_file_with_old_modification_time(spark, tmp_path, output):
    spend = DailySpend(spark, output)
    for file_index, day in enumerate(["2024-09-01", "2024-01-01"]):
        add_file(tmp_path, "daily_usage", [usage(day)])
        mtime = datetime.fromisoformat(day).timestamp()
        os.utime(
            tmp_path / "daily_usage.parquet" / f"{file_index}.parquet", (mtime, mtime)
        )
        spend.start(
            stream_table(spark, str(tmp_path), "daily_usage")
        ).awaitTermination()
    assert spend.read().count() == 2


def test_stream_reads_partitioned_table(spark, tmp_path, output):
    source_table = usage_table(
        spark, make_unique_name("usage"), table_path(str(tmp_path), "daily_usage")
    )
    spend = DailySpend(spark, output)
    for month in (date(2024, 1, 1), date(2024, 2, 1)):
        source_table.append(
            table(spark, "daily_usage", [usage("2024-01-31", billing_month=month)])
        )
        spend.start(
            stream_table(spark, str(tmp_path), "daily_usage")
        ).awaitTermination()
    assert collect_sorted_rows(spend.read(), "row_count") == [(2,)]


def test_month_partition_overwrite_replaces_spend(spark, tmp_path, output):
    data_dir = str(tmp_path / "billing data")
    source_table = usage_table(
        spark, make_unique_name("usage"), table_path(data_dir, "daily_usage")
    )
    alerts = OverspendAlerts(spark, f"{output}/alerts")
    spend = DailySpend(spark, f"{output}/spend")

    def overwrite_and_process(*rows):
        source_table.replace_partitions(table(spark, "daily_usage", rows))
        usage_stream = stream_table(spark, data_dir, "daily_usage")
        for query in [alerts.start(usage_stream), spend.start(usage_stream)]:
            query.awaitTermination()
        return collect_sorted_rows(alerts.read(), "spent"), collect_sorted_rows(
            spend.read(), "cost"
        )

    assert overwrite_and_process(
        usage("2024-01-05", 100), usage("2024-02-09", 101)
    ) == ([(101,)], [(100,), (101,)])
    for _ in range(2):
        assert overwrite_and_process(usage("2024-02-05", 60)) == ([], [(60,), (100,)])


def test_invoice_partition_overwrite_updates_reconciliation(spark, tmp_path, output):
    source_table = line_table(
        spark, make_unique_name("lines"), table_path(str(tmp_path), "invoice_lines")
    )
    invoices_df = table(
        spark, "invoices", [invoice("G1", "2024-07"), invoice("G2", "2024-08")]
    )
    reconciliation = LiveReconciliation(spark, output)
    initial_lines = [
        line("G1", "Alder", 5),
        line("G2", "Alder", 3),
        line("G2", "Birch", 1),
    ]
    for lines in (initial_lines, [line("G2", "Alder", 4)]):
        source_table.replace_partitions(
            with_invoice_partition(table(spark, "invoice_lines", lines))
        )
        lines_stream = stream_table(spark, str(tmp_path), "invoice_lines")
        reconciliation.start(
            invoices_df, lines_stream, "2024-07", "2024-08"
        ).awaitTermination()
    assert collect_sorted_rows(reconciliation.read()) == [("Alder", 5, 4, 1, 2)]


def test_fingerprint_files_are_range_partitioned_by_date(spark, data_root, output):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        usage_stream = stream_table(spark, f"{data_root}/sf0.001", "daily_usage")
        DailySpend(spark, output).start(usage_stream).awaitTermination()
    dates_per_file = [
        pq.read_table(path)["usagedate"].to_pylist()
        for path in list_data_files(f"{output}/seen")
    ]
    ranges = sorted((min(dates), max(dates)) for dates in dates_per_file if dates)
    assert len(ranges) > 3 and all(
        end <= start for (_, end), (start, _) in pairwise(ranges)
    )
