"""End-to-end CLI tests, from argument parsing to output files."""

import os
from pathlib import Path

import pytest

from billweave.cli import build_parser, main
from billweave.commands import COMMANDS
from billweave.sources.pages import land_fetch_pages, land_listing_pages
from billweave.streaming.line_pages import LineIngestion
from tests.builders import (
    add_file,
    body,
    list_data_files,
    invoice,
    line,
    page,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def data(spark, data_root):
    return ["--data", f"{data_root}/sf0.001"]


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and f"billweave {name}" in capsys.readouterr().out


def test_rejects_malformed_date_before_execution(capsys):
    with pytest.raises(SystemExit):
        main(["archive", "--data", "in", "--output", "out", "--cutoff", "01/04/2023"])
    assert "--cutoff" in capsys.readouterr().err


def test_reconcile_writes_both_reports_and_prints_header(data, output, capsys):
    main(
        [
            "reconcile",
            *data,
            "--earlier",
            "2024-07",
            "--later",
            "2024-08",
            "--output",
            output,
        ]
    )
    assert {path.parent.name for path in list_data_files(output)} == {
        "recon_header",
        "recon_line_items",
    }
    assert "aug_total" in capsys.readouterr().out


def test_monthly_extract_accepts_run_date(data, output):
    options = ["--run-date", "2024-01-31", "--all-matches", "--output", output]
    main(["extract-previous-month", *data, *options])
    assert Path(output, "2023-12", "_SUCCESS").exists()


def test_load_pages_creates_tables_readable_by_other_commands(spark, tmp_path, output):
    listing_dir = str(tmp_path / "listing")
    landing_dir = str(tmp_path / "landed")
    listing_body = body({"id": "G1", "billingPeriodStartDate": "2024-07-01T00:00:00Z"})
    land_listing_pages(
        table(spark, "invoice_pages", [{"body": listing_body}]), listing_dir
    )
    item = {"skuName": "Mail", "promotionId": "Spring"}
    land_fetch_pages(table(spark, "line_pages", [page(1, 1, body(item))]), landing_dir)

    data_args = ["--data", os.path.relpath(tmp_path / "data")]
    main(
        [
            "load-pages",
            "--listing-pages",
            listing_dir,
            "--landed",
            landing_dir,
            *data_args,
            "--table",
            "loaded",
        ]
    )
    main(["extract-month", *data_args, "--month", "2024-07", "--output", output])
    (extract_file,) = list_data_files(f"{output}/invoice=G1")
    header, row = extract_file.read_text().splitlines()
    assert (
        ",Mail," in row
        and header.endswith(",promotionId,billing_month")
        and ",Spring," in row
    )


def test_closed_month_can_be_reconciled(spark, tmp_path, output):
    listing_dir = str(tmp_path / "listing")
    landing_dir = str(tmp_path / "landed")
    add_file(tmp_path / "data", "invoices", [invoice("G1", "2024-09")])
    listing_body = body({"id": "G2", "billingPeriodStartDate": "2024-10-01T00:00:00Z"})
    land_listing_pages(
        table(spark, "invoice_pages", [{"body": listing_body}]), listing_dir
    )
    page_bodies = {
        n: body({"customerName": "Alder", "totalForCustomer": n}) for n in (1, 2)
    }
    pages = [page(n, 1, text, f"G{n}") for n, text in page_bodies.items()]
    land_fetch_pages(table(spark, "line_pages", pages), landing_dir)

    data_args = ["--data", str(tmp_path / "data")]
    input_args = [
        "--listing-pages",
        listing_dir,
        "--landed",
        landing_dir,
        *data_args,
        "--table",
        "closed",
    ]
    main(
        [
            "close-month",
            "--month",
            "2024-10",
            *input_args,
            "--output",
            str(tmp_path / "closing"),
        ]
    )
    main(
        [
            "reconcile",
            *data_args,
            "--earlier",
            "2024-09",
            "--later",
            "2024-10",
            "--output",
            output,
        ]
    )
    main(["reconcile-invoices", *data_args, "--pairs", "G1,G2", "--output", output])
    for dataset in ("recon_line_items", "pair_line_items/prev=G1/curr=G2"):
        (detail_file,) = list_data_files(f"{output}/{dataset}")
        assert detail_file.read_text().endswith("Alder,1.00,2.00,-1.00\n")


def test_export_from_pages_preserves_undeclared_fields(spark, tmp_path, output):
    add_file(tmp_path, "invoices", [invoice("G1", "2024-07"), invoice("G2", "2024-07")])
    items = [
        {"invoiceId": "other", "Term.Info": {"n": 1}, "isTrial": True},
        {"ISTRIAL": False},
    ]
    pages = [page(1, 1, body(*items)), page(2, 1, body({"held": 1}, more=True), "G2")]
    landing_dir = str(tmp_path / "landed")
    land_fetch_pages(table(spark, "line_pages", pages), landing_dir)

    options = [
        "--data",
        str(tmp_path),
        "--all-fields-from",
        landing_dir,
        "--output",
        output,
    ]
    main(["backfill-by-period", *options])
    export_df = spark.read.csv(f"{output}/period=2024-07", header=True, escape='"')
    assert export_df.columns[-3:] == ["subscriptionenddate", "istrial", "term_info"]
    expected = [("G1", "false", None), ("G1", "true", '{"n":1}')]
    assert (
        collect_sorted_rows(export_df, "invoiceid", "istrial", "term_info") == expected
    )


def test_sql_files_run_in_order(data, tmp_path, output):
    (tmp_path / "chosen.sql").write_text("SELECT * FROM invoices WHERE src_pos <= :n")
    (tmp_path / "counted.sql").write_text("SELECT count(*) AS n FROM chosen")
    files = [str(tmp_path / name) for name in ("chosen.sql", "counted.sql")]
    main(
        [
            "sql",
            *data,
            "--statements",
            *files,
            "--parameters",
            '{"n": 3}',
            "--output",
            output,
        ]
    )
    assert [path.read_text() for path in list_data_files(output)] == ["n\n3\n"]


def test_stream_command_terminates_after_processing_available_pages(
    spark, tmp_path, output
):
    landing_dir = str(tmp_path / "landed")
    land_fetch_pages(
        table(spark, "line_pages", [page(4, 1, body({"quantity": 2}), "G é/1")]),
        landing_dir,
    )
    main(["stream-line-pages", "--landed", landing_dir, "--output", output])
    lines = LineIngestion(spark, output).read()
    assert collect_sorted_rows(lines, "fetch_id", "invoiceid", "quantity") == [
        (4, "G é/1", 2)
    ]


def test_plan_accepts_parameters(spark, data, output):
    parameters = ["--parameters", '{"run_date": "2025-01-01", "horizon": "2025-03-31"}']
    main(
        ["plan", "--name", "upcoming_renewals", *data, *parameters, "--output", output]
    )
    renewals = spark.read.parquet(f"{output}/upcoming_renewals").collect()
    assert {row.term_end.year for row in renewals} == {2025}


def test_rejected_invoice_fails_command_after_export(spark, tmp_path, output):
    start_dates = {"G1": "2024-07-01T00:00:00Z", "G2": "n/a"}
    add_file(
        tmp_path,
        "invoices",
        [invoice(invoice_id, "2024-07") for invoice_id in start_dates],
    )
    add_file(
        tmp_path,
        "invoice_lines",
        [
            line(invoice_id, chargestartdate=start_dates[invoice_id])
            for invoice_id in start_dates
        ],
    )
    options = ["--data", str(tmp_path), "--months", "2024-07", "--output", output]
    with pytest.raises(SystemExit, match="refused"):
        main(["split-by-charge-month", *options])
    assert list_data_files(output)


def test_plan_does_not_default_to_sample_parameters(data):
    with pytest.raises(SystemExit, match="give run_date in --parameters"):
        main(["plan", "--name", "first_matching_invoice", *data])
    main(["plan", "--name", "first_matching_invoice", *data, "--sample-parameters"])
