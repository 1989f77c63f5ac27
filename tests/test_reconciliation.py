"""Tests for the two-period reconciliation, its drill-down and user-supplied SQL."""

import csv

import pytest
from pyspark.errors import AnalysisException

from billweave.jobs.reconciliation import (
    DETAIL_DATASET,
    HEADER_DATASET,
    publish_reconciliation,
)
from billweave.jobs.user_sql import run_statements
from billweave.operators import reconcile
from tests.builders import list_data_files, invoice, line, table

LISTING = [
    invoice("Gjul", "2024-08"),
    invoice("Gaug", "2024-08"),
    invoice("Gaug", "2024-08"),
    invoice("Gjul", "2024-07"),
    invoice("gjul", "2024-07"),
]
AMOUNTS = {
    "Alder": ([100, 50], [120]),
    "Birch": ([10, -4], [20]),
    "Cedar": ([70], []),
    "Dogwood": ([], [5]),
    "Elm": (["1.005"], ["0.004"]),
    "Fir": ([None], [2]),
    None: ([3], [4]),
}
LINES = [
    line(invoice_id, name, total)
    for name, period_amounts in AMOUNTS.items()
    for invoice_id, totals in zip(["Gjul", "Gaug"], period_amounts, strict=True)
    for total in totals
] + [line("gjul"), line("Gunlisted")]


def read_csv_files(dataset_dir) -> list[list[str]]:
    """Read CSV part files in order without Spark, returning one header and all data rows."""
    parts = []
    for path in sorted(list_data_files(dataset_dir)):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return [parts[0][0], *[row for part in parts for row in part[1:]]]


@pytest.fixture
def invoicing(spark):
    return table(spark, "invoices", LISTING), table(spark, "invoice_lines", LINES)


def test_publish_overwrites_previous_report(invoicing, output):
    swapped_report = publish_reconciliation(*invoicing, "2024-08", "2024-07", output)
    assert [str(row.diff) for row in swapped_report.detail.take(3)] == [
        "14.00",
        "-1.00",
        "-30.00",
    ]

    publish_reconciliation(*invoicing, "2024-07", "2024-08", output)
    detail = read_csv_files(f"{output}/{DETAIL_DATASET}")
    assert detail[:7] == [
        ["cx_name", "prev_total", "curr_total", "diff"],
        ["Alder", "150.00", "120.00", "30.00"],
        ["Elm", "1.01", "0.00", "1.00"],
        ["Birch", "6.00", "20.00", "-14.00"],
        ["Cedar", "70.00", "", ""],
        ["Dogwood", "", "5.00", ""],
        ["Fir", "", "2.00", ""],
    ]
    assert sorted(detail[7:]) == [["", "", "4.00", ""], ["", "3.00", "", ""]]
    header = read_csv_files(f"{output}/{HEADER_DATASET}")
    assert header == [["jt", "aug_total", "dt"], ["230.01", "151.00", "17.00"]]


def test_empty_periods_produce_null_header_totals(invoicing, output):
    report = publish_reconciliation(*invoicing, "2020-01", "2020-02", output)
    assert report.detail.isEmpty()
    assert [tuple(row) for row in report.header.collect()] == [(None, None, None)]


def test_comparing_identical_periods_raises(invoicing):
    with pytest.raises(ValueError, match="must differ"):
        reconcile.period_lines(*invoicing, "2024-07", "2024-07")


def test_drilldown_matches_literally_and_sorts_nulls_last(spark):
    expected = [
        ("B", "2"),
        ("B", "2"),
        ("B", None),
        ("a", "1"),
        (None, "1"),
        (None, None),
    ]
    lines = [
        line("Gaug", "A_%1", skuname=sku, subscriptionid=sub)
        for sku, sub in expected[::-1]
    ]
    lines += [line("Gaug", name) for name in ["Ab%1", "a_%", " A_%", None]]
    input_dfs = table(spark, "invoices", LISTING), table(spark, "invoice_lines", lines)
    period_lines_df = reconcile.period_lines(*input_dfs, "2024-07", "2024-08")
    actual = reconcile.drilldown(period_lines_df, "A_%").collect()
    assert [(row.skuname, row.subscriptionid) for row in actual] == expected


def test_statements_can_reference_tables_parameters_and_earlier_results(
    spark, invoicing, output
):
    statements = {
        "large": "SELECT CustomerName FROM LINES WHERE totalForCustomer >= :least",
        "counted": "SELECT count(*) AS n, min(customername) AS name FROM Large",
    }
    run_statements(spark, {"lines": invoicing[1]}, statements, {"least": 70}, output)
    assert read_csv_files(output) == [["n", "name"], ["3", "Alder"]]


def test_error_message_names_failing_statement(spark):
    with pytest.raises(AnalysisException, match="in statement 'broken'"):
        run_statements(
            spark, {}, {"fine": "SELECT 1 AS n", "broken": "SELECT m FROM fine"}
        )
