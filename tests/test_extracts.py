"""Tests for extract and backfill outputs and their behavior on reruns."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.jobs import backfills, extracts
from billweave.sinks.datasets import write_csv
from tests.builders import list_data_files, invoice, line, collect_sorted_rows, table

AUGUST_RUN = date(2024, 8, 31)
JULY_CHARGE = "2024-07-31T23:59:59.9999999Z"


def list_folders(output: str) -> list[str]:
    return sorted(path.name for path in Path(output).iterdir() if path.is_dir())


@pytest.fixture
def listing(spark):
    periods = {
        "G2": "2024-07",
        "G1": "2024-07",
        "G/6": "2024-06",
        "G0": None,
        "D7": "2024-07",
    }
    return table(spark, "invoices", [invoice(*entry) for entry in periods.items()])


@pytest.fixture
def lines(spark):
    ids = ["G2", "G2", "G1", "G/6", "G0", "D7"]
    return table(
        spark,
        "invoice_lines",
        [line(invoice_id, chargestartdate=JULY_CHARGE) for invoice_id in ids],
    )


# Synthetic text built from the characters that CSV writers and readers treat specially.
_tricky_text = st.text(alphabet='a ,"\\\r\n\t\x00#\ufeff\u2028é\U0001f600', max_size=5)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | _tricky_text, min_size=100, max_size=100))
def test_csv_round_trips_special_characters(spark, tmp_path_factory, texts):
    df = spark.createDataFrame(
        pa.table({"a": pa.array(texts, pa.string()), "n": range(100)})
    )
    written_df = write_csv(
        df.selectExpr("*", "a AS z"), str(tmp_path_factory.mktemp("csv"))
    )
    expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
    assert collect_sorted_rows(written_df, "n", "a", "z") == expected


def test_previous_month_is_exported_only_once(listing, lines, output):
    assert extracts.extract_previous_month(
        listing, lines, date(2020, 1, 1), output
    ).isEmpty()
    assert extracts.extract_previous_month(
        listing, lines.limit(0), AUGUST_RUN, output
    ).isEmpty()
    assert not Path(output).exists()

    initial_rows = collect_sorted_rows(
        extracts.extract_previous_month(listing, lines, AUGUST_RUN, output), "line_id"
    )
    initial_files = list_data_files(output)
    rerun_df = extracts.extract_previous_month(
        listing, lines, AUGUST_RUN, output, all_matches=True
    )
    assert initial_rows == collect_sorted_rows(rerun_df, "line_id") == [(1,), (2,)]
    assert (
        list_folders(output) == ["2024-07"] and list_data_files(output) == initial_files
    )


def test_interrupted_export_is_overwritten(listing, lines, output):
    Path(output, "2024-07").mkdir(parents=True)
    Path(output, "2024-07", "part-0.csv").write_text("line_id,invoi")
    export_df = extracts.extract_previous_month(
        listing, lines, AUGUST_RUN, output, all_matches=True
    )
    assert collect_sorted_rows(export_df, "line_id") == [(1,), (2,), (3,)]


def test_latest_extract_is_empty_when_invoice_is_newer_than_expected(
    listing, lines, caplog
):
    extract_df = extracts.extract_latest_invoice(listing, lines, AUGUST_RUN)
    assert (
        collect_sorted_rows(extract_df, "invoiceid", "billing_month")
        == [("G2", date(2024, 7, 1))] * 2
    )
    assert extracts.extract_latest_invoice(listing, lines, date(2024, 7, 1)).isEmpty()
    assert "2024-06" in caplog.text


def test_month_extract_preserves_other_invoice_partitions(listing, lines, output):
    assert extracts.extract_given_month(listing, lines, "2020-01", output).isEmpty()
    assert not Path(output).exists()
    extracts.extract_given_month(listing, lines, "2024-06", output)
    june_files = list_data_files(output)
    extracts.extract_given_month(listing, lines, "2024-07", output)
    rerun_df = extracts.extract_given_month(
        listing, lines.filter("line_id > 1"), "2024-07", output
    )
    assert collect_sorted_rows(rerun_df, "line_id") == [(2,)]
    assert june_files < list_data_files(output)


def test_backfill_overwrites_only_affected_period_partitions(
    listing, lines, output, caplog
):
    initial_df = backfills.backfill_by_period(listing, lines, output)
    assert collect_sorted_rows(initial_df, "invoiceid") == [
        ("G/6",),
        ("G1",),
        ("G2",),
        ("G2",),
    ]
    assert "G0" in caplog.text
    rerun_df = backfills.backfill_by_period(
        listing, lines.filter("invoiceid = 'G1'"), output
    )
    assert collect_sorted_rows(rerun_df, "invoiceid", "period") == [
        ("G/6", "2024-06"),
        ("G1", "2024-07"),
    ]


def test_consolidated_backfill_overwrites_entire_dataset(listing, lines, output):
    assert backfills.backfill_consolidated(listing, lines, output).count() == 5
    assert (
        backfills.backfill_consolidated(
            listing, lines.filter("line_id = 1"), output
        ).count()
        == 1
    )
    assert list_folders(output) == ["full_load"]


def test_export_skips_invoices_without_lines(listing, lines, output):
    backfills.export_csv_by_invoice(listing, lines.filter("line_id IN (1, 4)"), output)
    assert list_folders(output) == ["export_name=invoice_G2", "export_name=invoice_G_6"]


def test_rejects_invoice_with_any_malformed_charge_date(spark, listing, output, caplog):
    start_dates = {
        "G1": [JULY_CHARGE, "2024"],
        "G2": [JULY_CHARGE, "", None],
        "G/6": [JULY_CHARGE],
    }
    rows = [
        line(invoice_id, chargestartdate=start)
        for invoice_id in start_dates
        for start in start_dates[invoice_id]
    ]
    result = backfills.split_by_charge_month(
        listing, table(spark, "invoice_lines", rows), ["2024-06", "2024-07"], output
    )
    assert collect_sorted_rows(result.lines, "invoiceid") == [("G/6",), ("G2",)]
    assert list_folders(output) == ["month_label=July_2024"]
    assert collect_sorted_rows(result.refused) == [("G1", 1, "2024")]
    assert [
        record.levelname for record in caplog.records if "G1" in record.message
    ] == ["ERROR"]


def test_archive_rerun_does_not_create_duplicates(listing, lines, output):
    initial_rows = collect_sorted_rows(
        backfills.archive_invoices_since(listing, lines, date(2024, 6, 1), output)
    )
    rerun_rows = collect_sorted_rows(
        backfills.archive_invoices_since(listing, lines, date(2024, 6, 2), output)
    )
    assert len(initial_rows) == 4 and initial_rows == rerun_rows


def test_archive_supports_long_and_special_character_invoice_ids(spark, output):
    ids = sorted(["G*", "G..", "G=%2F", "G\n", "G" * 300, "G" * 301])
    listing = table(
        spark, "invoices", [invoice(invoice_id, "2024-07") for invoice_id in ids]
    )
    lines = table(spark, "invoice_lines", [line(invoice_id) for invoice_id in ids])
    archive_df = backfills.archive_invoices_since(
        listing, lines, date(2024, 7, 1), output
    )
    assert collect_sorted_rows(archive_df, "invoiceid") == [
        (invoice_id,) for invoice_id in ids
    ]
    assert len(list_folders(f"{output}/billing_month=2024-07-01")) == len(ids)
