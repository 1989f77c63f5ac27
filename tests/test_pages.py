"""Tests for jobs that ingest API response pages. The malformed bodies are synthetic."""

import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from billweave.functions.usage import tag_pairs
from billweave.jobs import ingestion, month_end, ragged_export
from billweave.jobs.usage_staging import UsageStaging
from billweave.operators import pages as page_ops
from billweave.plans import pages as page_plans
from billweave.plans.shared_sql import followed_pages, latest_pages
from billweave.runtime import FINDINGS_SETTING, session_settings, make_unique_name
from billweave.schemas import LINE_FIELDS
from billweave.sinks.partitioned import line_table, with_invoice_partition
from tests.builders import (
    body,
    list_data_files,
    invoice,
    line,
    page,
    collect_sorted_rows,
    table,
)
from tests.comparison import run_sql

JUNE = date(2024, 6, 1)


def land_documents(landing_dir, documents: dict[str, str]) -> str:
    for relative_path, text in documents.items():
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / f"{relative_path}.json").write_text(text, encoding="utf-8")
    return str(landing_dir)


def test_preview_invoices_returns_first_rows_and_registers_view(
    spark, tmp_path, caplog
):
    documents = {
        "page=10": json.dumps({"items": [{"id": "G3"}]}, indent=2),
        "page=2": body({"id": "G1"}, {"id": "G2"}),
        "page=3": '{"items": [{"id": "cut',
    }
    preview_df = ingestion.preview_invoices(
        spark, land_documents(tmp_path, documents), count=2
    )
    assert [row.id for row in preview_df.collect()] == ["G1", "G2"]
    assert collect_sorted_rows(
        spark.sql("SELECT src_pos FROM invoice_listing WHERE id = 'G3'")
    ) == [(3,)]
    assert "1 unreadable pages, such as [{'page_no': 3}]" in caplog.text


def test_latest_page_version_is_used_even_if_malformed(spark, tmp_path):
    documents = {
        "invoice=007/page=1_1_5": body({"skuName": "stale"}),
        "invoice=007/page=1_1_6": body({"skuName": "fresh", "invoiceId": "other"}),
        "invoice=G%2F1/page=2_1_7": body({"skuName": "kept"}, more=True),
        "invoice=G%2F1/page=2_2_8": body({"skuName": "displaced"}),
        "invoice=G%2F1/page=2_2_9": "<html>",
    }
    lines_df = ingestion.scan_line_pages(spark, land_documents(tmp_path, documents))
    assert collect_sorted_rows(lines_df, "page_id", "invoiceid", "skuname") == [
        (6, "007", "fresh"),
        (7, "G/1", "kept"),
    ]


def test_empty_landing_directory_returns_no_lines(spark, tmp_path):
    assert ingestion.scan_line_pages(spark, str(tmp_path)).isEmpty()


def test_invalid_page_file_name_raises(spark, tmp_path):
    landing_dir = land_documents(
        tmp_path, {"invoice=G1/page=1_1_1": body(), "invoice=G1/page-two": body()}
    )
    with pytest.raises(PySparkException, match="page-two.json"):
        ingestion.scan_line_pages(spark, landing_dir)


def test_large_pages_are_written_in_small_row_groups(spark):
    rng = random.Random(8)
    pages = [
        page(1, n, body({"filler": rng.randbytes(500_000).hex()})) for n in range(1, 21)
    ]
    materialized_df = page_ops.materialize_with_headers(
        table(spark, "line_pages", pages).coalesce(1)
    )
    (path,) = materialized_df.inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).num_row_groups >= 4


def test_malformed_item_does_not_drop_other_items_on_page(spark):
    bodies = [
        '{"items": [{"SKUNAME": "a", "Quantity": "2"}, 5]}',
        '{"items": [{"skuName": "b", "skuName": "b"}, "text"]}',
        '{"items": [{"skuName": "c", "extra": {"k": 1, "k": 2}}]}',
    ]
    pages_df = table(spark, "line_pages", [page(1, 1, text) for text in bodies])
    lines_df = page_ops.typed_items(pages_df, LINE_FIELDS)
    expected = [("a", 2), ("b", None), ("c", None), (None, None), (None, None)]
    assert collect_sorted_rows(lines_df, "skuname", "quantity") == expected


def test_staging_appends_late_arriving_pages_idempotently(spark, output):
    def stage(pages):
        incomplete_df = staging.stage(table(spark, "usage_pages", pages), JUNE)
        return collect_sorted_rows(incomplete_df), collect_sorted_rows(
            staging.read(), "quantity", "complete"
        )

    staging = UsageStaging(spark, output)
    initial_pages = [
        page(1, 1, body({"quantity": 1, "attributes": {"kind": "x"}}, more=True)),
        page(1, 3, body({"quantity": 3})),
        page(2, 1, body({"quantity": 4})),
    ]
    all_pages = [
        *initial_pages,
        page(1, 2, body({"quantity": "2"}, more=True)),
        page(2, 1, body({"quantity": 5})),
    ]
    assert stage(initial_pages) == ([(1, 2, "missing")], [(1, False), (4, True)])
    initial_files = list_data_files(output)
    assert (
        stage(all_pages)
        == stage(all_pages)
        == ([], [(1, True), (2, True), (3, True), (5, True)])
    )
    assert initial_files < list_data_files(output)
    assert staging.read().filter("quantity = 1").first().other_fields == {
        "attributes": '{"kind":"x"}'
    }


def test_ragged_export_includes_union_of_item_fields(spark, output):
    items = [
        {
            "a.b": "1.50",
            "`q`": True,
            "note": "[1]",
            "Note": {"x": None},
            "attributes": {},
        },
        {"invoiceId": "other", "note": "", "wide": 1e30, "Note": "plain"},
    ]
    pages_df = table(
        spark,
        "line_pages",
        [page(1, 1, body(*items)), page(2, 1, body({"d": 1}), "D1")],
    )
    export = ragged_export.consolidate_ragged_pages(pages_df, output)
    assert export.fields == ["invoiceId", "Note", "`q`", "a.b", "note", "wide"]
    assert collect_sorted_rows(
        ragged_export.read_cells(spark, export).drop("page_id")
    ) == [
        (1, "Note", None, None, '{"x":null}'),
        (1, "`q`", "true", None, None),
        (1, "a.b", None, Decimal("1.5"), None),
        (1, "invoiceId", "G1", None, None),
        (1, "note", "[1]", None, None),
        (2, "Note", "plain", None, None),
        (2, "invoiceId", "G1", None, None),
        (2, "wide", "1.0E30", None, None),
    ]


def test_ragged_export_preserves_all_values_in_sample_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    valid_pages_sql = f"FROM {latest_pages('line_pages')} WHERE items IS NOT NULL AND invoiceid LIKE 'G%'"
    excluded_fields = {"priceAdjustmentDescription", "attributes", "productQualifiers"}
    expected = {}
    for row in run_sql(valid_pages_sql, data_dir).to_pylist():
        for position, item in enumerate(row["items"], start=1):
            values = json.loads(item, parse_float=Decimal) | {
                "invoiceId": row["invoiceid"]
            }
            for key in values.keys() - excluded_fields:
                if values[key] not in (None, ""):
                    value = Decimal(values[key]) if key == "unitPrice" else values[key]
                    expected[row["page_id"], position, key] = value

    cells = page_plans.consolidate_ragged_pages(spark, data_dir).collect()
    booleans = {"true": True, "false": False}
    actual = {
        tuple(cell_key): (
            json.loads(json_text) if json_text else booleans.get(text, text or number)
        )
        for *cell_key, text, number, json_text in cells
    }
    assert len(cells) == len(actual) and actual == expected


def test_schema_is_inferred_from_union_of_keys(spark):
    text = body(
        {"n": 1.5, "flag": True, "mixed": 1}, {"mixed": "x", "never": None, "list": [1]}
    )
    items_df = page_ops.explode_page_items(
        table(spark, "line_pages", [page(1, 1, text)])
    )
    inferred_df = page_ops.infer_record_table(items_df, "item_pos")
    assert inferred_df.columns == ["item_pos", "flag", "list", "mixed", "n", "never"]
    assert collect_sorted_rows(inferred_df) == [
        (1, True, None, "1", Decimal("1.5"), None),
        (2, None, "[1]", "x", None, None),
    ]


@pytest.fixture
def stored_lines(spark, tmp_path):
    target_table = line_table(spark, make_unique_name("lines"), str(tmp_path / "lines"))
    rows = [
        line(invoice_id, total=100)
        for invoice_id in ["Gfull", "Gheld", "G/void", "Gother"]
    ]
    target_table.append(with_invoice_partition(table(spark, "invoice_lines", rows)))
    return target_table


@pytest.fixture
def refetched(spark):
    item = {"customerName": "Alder", "totalForCustomer": "7"}
    pages = [
        page(1, 1, body(item, more=True), "Gfull"),
        page(1, 2, body(item), "Gfull"),
        page(1, 3, body(item), "Gfull"),
        page(2, 1, body(item), "Gheld"),
        page(3, 1, body(item, more=True), "Gheld"),
        page(4, 1, body(), "G/void"),
        page(5, 1, body(item), "Gnew"),
    ]
    return table(spark, "line_pages", pages)


def test_merge_overwrites_only_fully_fetched_invoices(stored_lines, refetched):
    table_dir = stored_lines.location
    unchanged_files = list_data_files(f"{table_dir}/invoice=Gheld") | list_data_files(
        f"{table_dir}/invoice=Gother"
    )
    outcomes = month_end.merge_refetched_invoices(stored_lines, refetched)
    assert collect_sorted_rows(month_end.summarize_merge(stored_lines, outcomes)) == [
        ("G/void", "replaced", 0, None),
        ("Gfull", "replaced", 2, 14),
        ("Gheld", "held", 1, 100),
        ("Gnew", "inserted", 1, 7),
        ("Gother", "untouched", 1, 100),
    ]
    assert len(unchanged_files) == 2 and unchanged_files < list_data_files(
        stored_lines.location
    )

    merged_rows = collect_sorted_rows(stored_lines.read())
    month_end.merge_refetched_invoices(stored_lines, refetched)
    assert collect_sorted_rows(stored_lines.read()) == merged_rows
    assert len({row[0] for row in merged_rows}) == 5


def test_month_end_close_can_be_rerun_after_interruption(
    spark, stored_lines, refetched, tmp_path, output, monkeypatch
):
    invoices = month_end.invoice_table(spark, str(tmp_path / "invoices"))
    invoices.upsert(
        table(
            spark,
            "invoices",
            [invoice("Gfull", "2024-09"), invoice("G/void", "2024-09")],
        )
    )
    listing = [{"body": body({"id": "Gnew", "billingPeriodStartDate": "2024-10-01"})}]
    inputs = (
        "2024-10",
        table(spark, "invoice_pages", listing),
        refetched,
        invoices,
        stored_lines,
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(stored_lines), "clear_partition", raise_interrupted)
        month_end.close_billing_month(*inputs, output)
    report = month_end.close_billing_month(*inputs, output)
    assert collect_sorted_rows(report.detail) == [("Alder", 14, 7, 7)]
    assert collect_sorted_rows(invoices.read(), "id") == [
        ("G/void",),
        ("Gfull",),
        ("Gnew",),
    ]


def test_schema_inference_preserves_precision_and_colliding_keys(spark, output):
    text = """{"items": [
        {"n": 123456789012345, "wide": 1e30, "invoiceId": "own", "Key": 1, "key": 2},
        {"n": 0.000000000012, "wide": 1e-30}]}"""
    items_df = page_ops.explode_page_items(
        table(spark, "line_pages", [page(1, 1, text)])
    )
    page_ops.infer_record_table(items_df, "item_pos", "invoiceid").write.parquet(output)
    inferred_df = spark.read.parquet(output)
    assert inferred_df.columns[2:] == ["Key", "invoiceId_2", "key_2", "n", "wide"]
    assert collect_sorted_rows(inferred_df) == [
        (1, "G1", 1, "own", 2, 123456789012345, "1" + "0" * 30),
        (2, "G1", None, None, None, Decimal("12e-12"), "0." + "0" * 29 + "1"),
    ]


def test_too_many_fields_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(page_ops, "MAX_FIELDS", 2)
    pages_df = table(spark, "line_pages", [page(1, 1, body(dict.fromkeys("abc")))])
    with pytest.raises(ValueError, match="more than 2 fields"):
        page_ops.discover_fields(page_ops.explode_page_items(pages_df))


def test_all_malformed_pages_are_reported(spark, tmp_path, caplog):
    pages_df = table(spark, "line_pages", [page(n, 1, "<html>") for n in range(25)])
    with session_settings(spark, {FINDINGS_SETTING: str(tmp_path)}):
        ingestion.check_fetch_pages(pages_df)
    (findings_dir,) = tmp_path.iterdir()
    assert "25 unreadable pages" in caplog.text and str(findings_dir) in caplog.text
    assert collect_sorted_rows(spark.read.json(str(findings_dir)), "fetch_id") == [
        (n,) for n in range(25)
    ]


@pytest.mark.parametrize(("page_id", "item_pos"), [(2**42, 1), (1, 2**20)])
def test_line_id_overflow_raises(spark, page_id, item_pos):
    item_df = spark.sql(f"SELECT {page_id}L AS page_id, {item_pos} AS item_pos")
    with pytest.raises(PySparkException, match="no line_id"):
        item_df.select(page_ops.line_id()).collect()


def test_long_invoice_ids_get_short_unique_partition_values_that_keep_the_prefix(spark):
    lines_df = table(
        spark, "invoice_lines", [line("G" + "7" * 300 + suffix) for suffix in "ab"]
    )
    names = {row.invoice for row in with_invoice_partition(lines_df).collect()}
    assert len(names) == 2 and all(
        name.startswith("G777") and len(name) < 120 for name in names
    )


def test_incremental_staging_reads_only_new_pages(spark, output):
    staging = UsageStaging(spark, f"{output}/staging")
    pages = [page(n, 1, body({"quantity": n})) for n in (1, 2, 3)]
    staging.stage(table(spark, "usage_pages", pages[:2]), JUNE)
    table(spark, "usage_pages", pages).write.parquet(f"{output}/landed")
    guarded_body = when(col("page_id") == 3, col("body")).otherwise(
        raise_error("opened")
    )
    staging.stage(
        spark.read.parquet(f"{output}/landed").withColumn("body", guarded_body), JUNE
    )
    assert collect_sorted_rows(staging.read(), "quantity") == [(1,), (2,), (3,)]


def test_undeclared_fields_are_stored_and_exported(spark, stored_lines, output):
    def load_and_export(invoice_id, item):
        pages_df = table(
            spark, "line_pages", [page(1, 1, f'{{"items": [{item}]}}', invoice_id)]
        )
        month_end.load_and_export_invoices(stored_lines, pages_df, output)
        return spark.read.csv(
            f"{output}/invoice={invoice_id}", header=True, escape='"'
        ).first()

    row = load_and_export(
        "Gfull",
        '{"SKUNAME": "Mail", "invoiceId": "own", "rate": 1.50E-7, "none": null}',
    )
    assert row.__fields__[-4:] == ["subscriptionenddate", "invoiceId_2", "none", "rate"]
    assert (row.skuname, *row[-3:]) == ("Mail", "own", None, "0.00000015")
    assert (
        load_and_export("Gnew", '{"term": {"n": [1, null]}, "attributes": {}}').term
        == '{"n":[1,null]}'
    )
    stored_fields = (
        stored_lines.read().filter("invoiceid = 'Gfull'").first().other_fields
    )
    assert stored_fields == {
        "invoiceId": ("own", None),
        "rate": ("0.00000015", None),
        "none": (None, None),
    }


def test_all_undeclared_values_in_sample_pages_are_stored(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    declared_fields = {key.lower() for key in LINE_FIELDS}
    loaded_pages_sql = f"""
        WITH followed AS (FROM {followed_pages("line_pages")} WHERE complete)
        FROM followed WHERE invoiceid NOT IN (
            SELECT invoiceid FROM line_pages WHERE fetch_id NOT IN (SELECT fetch_id FROM followed)
        )"""
    expected = Counter(
        (row["invoiceid"], key, json.dumps(value, sort_keys=True).strip('"'))
        for row in run_sql(loaded_pages_sql, data_dir).to_pylist()
        for item in row["items"]
        for key, value in json.loads(item).items()
        if key.lower() not in declared_fields and value is not None
    )
    actual = Counter(
        (row.invoiceid, row.field_name, json.dumps(value, sort_keys=True).strip('"'))
        for row in page_plans.store_undeclared_fields(spark, data_dir).collect()
        if row.field_name is not None
        for value in [json.loads(row.json_value) if row.json_value else row.text_value]
    )
    assert expected and actual == expected


def test_json_with_trailing_array_fragment_yields_no_items_or_tags(spark):
    malformed_bodies = [
        body({"id": "G1"}) + ',{"b":2}]',
        body({"id": "G2"}) + ",null] x",
    ]
    pages_df = table(
        spark, "invoice_pages", [{"body": text} for text in malformed_bodies]
    )
    assert page_ops.explode_page_items(pages_df).isEmpty()
    assert spark.range(1).select(tag_pairs(lit('{"env":"a"},{"b":"c"}]'))).first() == (
        None,
    )
