"""Test that per-task memory use and per-page landing overhead do not grow with table size.

All records, including malformed ones, are synthetic.
"""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from billweave.jobs import ingestion
from billweave.plans import storage_steps, workspace
from billweave.plans.pages import scan_line_pages
from billweave.sources.pages import land_fetch_pages
from tests.builders import (
    add_file,
    body,
    export_file,
    manifest,
    page,
    collect_sorted_rows,
    table,
    usage,
)


def assert_writes_without_sort(spark, data_dir, monkeypatch, plan) -> None:
    """Run a plan on small tables and assert that no usage table write sorts by billing month."""
    month_mismatch_row = usage(
        "2024-09-05", billing_month=usage("2024-08-05")["billing_month"]
    )
    month_mismatch_row["chargestartdate"] = manifest("e", 1)["createddatetime"]
    add_file(
        data_dir,
        "daily_usage",
        [usage("2024-06-05"), month_mismatch_row, usage("2024-09-06")],
    )
    add_file(data_dir, "export_manifests", [manifest("e", 1)])
    add_file(data_dir, "export_lines", export_file("e", [{"Quantity": 1}]))
    add_file(data_dir, "usage_pages", [page(1, 1, body({"quantity": 2}))])
    original_insert = DataFrameWriter.insertInto
    write_plans = []

    def explain_and_insert(writer, table_name, overwrite):
        statement = f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{rows}}"
        write_plans.append(spark.sql(statement, rows=writer._df).first()[0])
        original_insert(writer, table_name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain_and_insert)
    assert plan(spark, str(data_dir)).collect() and write_plans
    assert all(
        "WriteFiles" in write_plan and "Sort [billing_month" not in write_plan
        for write_plan in write_plans
    )


@pytest.mark.parametrize(
    "plan",
    [
        storage_steps.create_usage_table,
        storage_steps.replace_month,
        storage_steps.delete_month,
    ],
)
def test_usage_writes_do_not_sort_by_billing_month(spark, tmp_path, monkeypatch, plan):
    assert_writes_without_sort(spark, tmp_path, monkeypatch, plan)


def list_landed_entries(landing_dir) -> list[str]:
    return sorted(
        str(entry.relative_to(landing_dir)) for entry in landing_dir.glob("*/*")
    )


@pytest.mark.parametrize(
    ("plan", "name"),
    [
        (storage_steps.scan_usage_pages, "usage_pages"),
        (storage_steps.scan_line_items, "line_pages"),
    ],
)
def test_pagination_lands_one_file_per_page_without_subdirs(
    spark, tmp_path, monkeypatch, plan, name
):
    monkeypatch.setattr(
        workspace, "scratch_folder", lambda *_: str(tmp_path / "landed")
    )
    first_body = body({"quantity": 1}, more=True)
    last_body = body({"quantity": 2})
    add_file(tmp_path, name, [page(7, 1, first_body), page(7, 2, last_body)])
    assert collect_sorted_rows(plan(spark, str(tmp_path)), "quantity", "complete") == [
        (1, True),
        (2, True),
    ]
    expected = ["invoice=G1/page=7_1_1.json", "invoice=G1/page=7_2_2.json"]
    assert list_landed_entries(tmp_path / "landed") == expected


def test_landing_line_pages_is_idempotent(spark, tmp_path):
    invoice_ids = ["", "G é/1*+%", "../G2"]
    page_body = body({"quantity": 1})
    pages = [
        page(i, 1, page_body, invoice_id) for i, invoice_id in enumerate(invoice_ids)
    ] + [page(9, 1, None)]
    for _ in range(2):
        land_fetch_pages(
            table(spark, "line_pages", pages), str(tmp_path / "landed pages")
        )
    entries = list_landed_entries(tmp_path / "landed pages")
    assert len(entries) == 4 and all(entry.endswith(".json") for entry in entries)
    lines_df = ingestion.scan_line_pages(spark, str(tmp_path / "landed pages"))
    assert collect_sorted_rows(lines_df, "invoiceid", "quantity") == [
        (invoice_id, 1) for invoice_id in sorted(invoice_ids)
    ]


@pytest.mark.parametrize("plan", [scan_line_pages, storage_steps.scan_line_items])
def test_small_page_scan_partitions_do_not_exceed_default_parallelism(
    spark, tmp_path, plan
):
    parallelism = spark.sparkContext.defaultParallelism
    indices = range(100 * parallelism)
    add_file(
        tmp_path, "line_pages", [page(n, 1, body({"quantity": n})) for n in indices]
    )
    lines_df = plan(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "quantity") == [(n,) for n in indices]
    assert lines_df.rdd.getNumPartitions() <= parallelism
