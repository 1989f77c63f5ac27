"""CLI commands. Each reads its inputs from the given paths and delegates to a job."""

import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billweave import filesystem, periods
from billweave.jobs import (
    backfills,
    export_files,
    extracts,
    ingestion,
    month_end,
    ragged_export,
    usage_loads,
    usage_upkeep,
)
from billweave.jobs.reconciliation import publish_invoice_pairs, publish_reconciliation
from billweave.jobs.statements import publish_customer_statements
from billweave.jobs.usage_staging import UsageStaging
from billweave.jobs.user_sql import run_statements
from billweave.operators import reconcile as reconcile_ops
from billweave.operators.frames import require_rows
from billweave.operators.lines import flatten_other_fields
from billweave.plans.catalog import all_plans
from billweave.sinks import partitioned
from billweave.sinks.datasets import write_csv, write_parquet
from billweave.sources import exports, pages, tables
from billweave.streaming.export_readiness import ExportReadiness
from billweave.streaming.line_pages import LineIngestion
from billweave.streaming.reconciliation import LiveReconciliation
from billweave.streaming.row_counts import HOURLY, RowCountMonitor
from billweave.streaming.spend import DailySpend, OverspendAlerts
from billweave.streaming.usage_refresh import UsageRefresh

COMMANDS: dict[str, Callable] = {}

OPTION_HELP = {
    "all_matches": "take every invoice of the month, not only the first listed",
    "all_fields_from": "landing folder of line pages to export from, instead of the stored lines",
    "currency": "currency code of the exports, such as INR",
    "cutoff": "first period start to include, as yyyy-MM-dd",
    "data": "folder of the billing tables",
    "earlier": "the earlier period, as yyyy-MM",
    "every": "keep running at this interval, such as '10 minutes'; without it, stop when done",
    "files": "landing folder of the gzipped export files",
    "journal": "folder in which repairs are recorded; use the same one for every run",
    "landed": "landing folder of the response pages",
    "later": "the later period, as yyyy-MM",
    "listing_pages": "landing folder of the invoice listing's pages",
    "location": "folder of the table's files; needed where there is no metastore",
    "manifests": "landing folder of the export manifests",
    "month": "billing month, as yyyy-MM",
    "months": "invoice months, each as yyyy-MM",
    "name": "name of the plan",
    "name_start": "literal, case-sensitive start of the customer's name",
    "once": "stop when the landed manifests are used up, instead of running hourly",
    "output": "folder to write to",
    "pairs": "invoices to compare, each pair as EARLIER_ID,LATER_ID",
    "parameters": "JSON object with the plan's parameters, or the values of SQL's :name markers",
    "replies": "landing folder of the status replies that hold the manifests",
    "run_date": "date to run as, as yyyy-MM-dd; today by default",
    "sample_parameters": "fill missing parameters with values that suit the sample tables",
    "statements": "SQL files, run in order; each result is named after its file",
    "storage": "folder that mirrors the object store, as <host>/<path>/<file name>",
    "table": "name of the table in Spark's catalog",
}


def command(function: Callable) -> Callable:
    """Register a function that takes a SparkSession and named options as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


# Invoices


@command
def preview_invoices(spark: SparkSession, listing_pages: str) -> DataFrame:
    """Load the invoice listing and show its first five invoices."""
    return ingestion.preview_invoices(spark, listing_pages)


@command
def load_pages(
    spark: SparkSession,
    listing_pages: str,
    landed: str,
    data: str,
    table: str = "invoice_lines",
) -> DataFrame:
    """Load landed pages into the invoices and invoice_lines tables.

    The listing is overwritten. An invoice's lines are replaced once all its pages have arrived.
    """
    listing = ingestion.load_listing(pages.read_listing_pages(spark, listing_pages))
    write_parquet(
        require_rows(listing, "the listing"), tables.table_path(data, "invoices")
    )
    line_table = _line_table(spark, table, data)
    return month_end.merge_refetched_invoices(
        line_table, pages.read_fetch_pages(spark, landed)
    )


@command
def reconcile(
    spark: SparkSession, data: str, earlier: str, later: str, output: str
) -> DataFrame:
    """Write the customer reconciliation for two periods and show its control totals."""
    listing, lines = tables.read_invoicing(spark, data)
    return publish_reconciliation(listing, lines, earlier, later, output).header


@command
def reconcile_invoices(
    spark: SparkSession, data: str, pairs: Sequence[str], output: str
) -> DataFrame:
    """Write the customer reconciliation for invoice pairs and show their control totals."""
    pairs_df = spark.createDataFrame(
        [pair.split(",") for pair in pairs], "prev string, curr string"
    )
    lines = tables.read_table(spark, data, "invoice_lines")
    return publish_invoice_pairs(pairs_df, lines, output).header


@command
def drilldown(
    spark: SparkSession,
    data: str,
    earlier: str,
    later: str,
    name_start: str,
    output: str = "",
) -> DataFrame:
    """Show the invoice lines behind a customer's variance, optionally writing them all as CSV."""
    period_lines = reconcile_ops.period_lines(
        *tables.read_invoicing(spark, data), earlier, later
    )
    lines = reconcile_ops.drilldown(period_lines, name_start)
    if output:
        write_csv(lines, f"{output}/drilldown")
    return lines


@command
def extract_previous_month(
    spark: SparkSession,
    data: str,
    output: str,
    run_date: date | None = None,
    all_matches: bool = False,
    all_fields_from: str | None = None,
) -> None:
    """Export last month's invoice as CSV, unless it has already been exported."""
    listing, lines = _load_export_inputs(spark, data, all_fields_from)
    extracts.extract_previous_month(
        listing, lines, run_date or date.today(), output, all_matches
    )


@command
def extract_latest_invoice(
    spark: SparkSession,
    data: str,
    output: str,
    run_date: date | None = None,
    all_matches: bool = False,
    all_fields_from: str | None = None,
) -> None:
    """Write last month's lines as Parquet partitioned by month, if no newer invoice exists."""
    listing, lines = _load_export_inputs(spark, data, all_fields_from)
    extract = extracts.extract_latest_invoice(
        listing, lines, run_date or date.today(), all_matches
    )
    write_parquet(extract, output, ["billing_month"])


@command
def extract_month(
    spark: SparkSession,
    data: str,
    month: str,
    output: str,
    all_matches: bool = False,
    all_fields_from: str | None = None,
) -> None:
    """Export the given month's invoice as CSV, including nested fields."""
    listing, lines = _load_export_inputs(spark, data, all_fields_from)
    extracts.extract_given_month(listing, lines, month, output, all_matches)


@command
def backfill_by_period(
    spark: SparkSession, data: str, output: str, all_fields_from: str | None = None
) -> None:
    """Export the full invoice history as one CSV dataset per billing period."""
    backfills.backfill_by_period(
        *_load_export_inputs(spark, data, all_fields_from), output
    )


@command
def backfill_consolidated(
    spark: SparkSession, data: str, output: str, all_fields_from: str | None = None
) -> None:
    """Export the full invoice history as a single CSV dataset."""
    backfills.backfill_consolidated(
        *_load_export_inputs(spark, data, all_fields_from), output
    )


@command
def export_by_invoice(
    spark: SparkSession, data: str, output: str, all_fields_from: str | None = None
) -> None:
    """Export each invoice as a separate CSV dataset."""
    backfills.export_csv_by_invoice(
        *_load_export_inputs(spark, data, all_fields_from), output
    )


@command
def split_by_charge_month(
    spark: SparkSession,
    data: str,
    months: Sequence[str],
    output: str,
    all_fields_from: str | None = None,
) -> None:
    """Export the given months' invoices as one CSV dataset per charge month."""
    listing, lines = _load_export_inputs(spark, data, all_fields_from)
    if not backfills.split_by_charge_month(
        listing, lines, months, output
    ).refused.isEmpty():
        raise SystemExit("some invoices were refused; the others were exported")


@command
def archive(
    spark: SparkSession,
    data: str,
    cutoff: date,
    output: str,
    all_fields_from: str | None = None,
) -> None:
    """Archive all invoices since the cutoff date as Parquet."""
    backfills.archive_invoices_since(
        *_load_export_inputs(spark, data, all_fields_from), cutoff, output
    )


@command
def consolidate_pages(spark: SparkSession, landed: str, output: str) -> None:
    """Export all fields of the raw line pages as one CSV dataset."""
    ragged_export.consolidate_ragged_pages(
        pages.read_fetch_pages(spark, landed), output
    )


@command
def close_month(
    spark: SparkSession,
    month: str,
    listing_pages: str,
    landed: str,
    data: str,
    output: str,
    table: str = "invoice_lines",
) -> DataFrame:
    """Merge landed pages into the invoices and invoice_lines tables, then reconcile the month."""
    listing_path = tables.table_path(data, "invoices")
    invoices = month_end.invoice_table(spark, f"{data}/_invoice_changes")
    if filesystem.exists(spark, listing_path):
        month_end.upsert_invoices(invoices, tables.read_table(spark, data, "invoices"))
    reconciliation = month_end.close_billing_month(
        month,
        pages.read_listing_pages(spark, listing_pages),
        pages.read_fetch_pages(spark, landed),
        invoices,
        _line_table(spark, table, data),
        output,
    )
    write_parquet(invoices.read(), listing_path)
    return reconciliation.header


@command
def load_and_export(
    spark: SparkSession,
    landed: str,
    data: str,
    output: str,
    table: str = "invoice_lines",
) -> DataFrame:
    """Load fully fetched invoices with all their fields and export each as CSV."""
    raw_pages = pages.read_fetch_pages(spark, landed)
    return month_end.load_and_export_invoices(
        _line_table(spark, table, data), raw_pages, output
    )


@command
def publish_statements(spark: SparkSession, data: str, month: str, output: str) -> None:
    """Write each customer's monthly statement, with metered charges broken down by resource."""
    usage = tables.read_table(spark, data, "daily_usage")
    publish_customer_statements(
        *tables.read_invoicing(spark, data), usage, month, output
    )


# Usage


@command
def refresh_usage(
    spark: SparkSession,
    manifests: str,
    files: str,
    currency: str,
    table: str,
    location: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Overwrite each month's usage partition, or just one, with its latest valid export."""
    target = partitioned.usage_table(spark, table, location)
    inputs = _read_landed_exports(spark, manifests, files)
    return _summarize_loaded_exports(
        usage_loads.refresh_usage(*inputs, currency, target, month)
    )


@command
def load_export(
    spark: SparkSession,
    replies: str,
    storage: str,
    currency: str,
    table: str,
    location: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Refresh the usage table from the export files referenced in status responses."""
    target = partitioned.usage_table(spark, table, location)
    result = usage_loads.load_delivered_export(
        spark, replies, storage, month, currency, target
    )
    return _summarize_loaded_exports(result)


@command
def append_usage(
    spark: SparkSession,
    manifests: str,
    files: str,
    currency: str,
    table: str,
    location: str | None = None,
) -> DataFrame:
    """Append each month's latest valid export to the usage table."""
    target = partitioned.usage_table(spark, table, location)
    result = usage_loads.append_usage(
        *_read_landed_exports(spark, manifests, files), currency, target
    )
    return _summarize_loaded_exports(result)


@command
def delete_month(
    spark: SparkSession, month: str, table: str, location: str | None = None
) -> None:
    """Remove one billing month from the usage table."""
    target = partitioned.usage_table(spark, table, location)
    usage_upkeep.delete_month(target, periods.first_day(month))


@command
def repair_months(
    spark: SparkSession, table: str, journal: str, location: str | None = None
) -> DataFrame:
    """Move usage rows to the partition for the month in which they were charged."""
    target = partitioned.usage_table(spark, table, location)
    return usage_upkeep.repair_billing_months(target, journal)


@command
def deduplicate_usage(spark: SparkSession, data: str, output: str) -> None:
    """Write a copy of the usage table with exact duplicates removed."""
    usage_upkeep.deduplicate_usage(
        tables.read_table(spark, data, "daily_usage"), output
    )


@command
def stage_usage(spark: SparkSession, landed: str, month: str, output: str) -> None:
    """Append billed usage pages to the staging table, skipping those already staged."""
    raw_pages = pages.read_fetch_pages(spark, landed)
    UsageStaging(spark, output).stage(raw_pages, periods.first_day(month))


@command
def salvage_usage(
    spark: SparkSession, files: str, month: str, currency: str, output: str
) -> None:
    """Write all readable export records for the given month and currency as Parquet."""
    records = export_files.conform_usage_records(spark, files, month, currency)
    write_parquet(records, f"{output}/salvaged_usage")


@command
def quarantine(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Quarantine export lines that would fail a load and show the affected files."""
    return export_files.quarantine_export_lines(spark, files, output).files.filter(
        "rejected > 0"
    )


@command
def snapshot_export(
    spark: SparkSession, manifests: str, files: str, currency: str, output: str
) -> None:
    """Write a decompressed snapshot of the latest complete export."""
    export_files.snapshot_latest_export(
        *_read_landed_exports(spark, manifests, files), currency, output
    )


# Streaming


@command
def monitor_row_counts(
    spark: SparkSession, manifests: str, files: str, output: str, once: bool = False
) -> StreamingQuery:
    """Log the row counts of incoming exports hourly and snapshot the latest export."""
    manifest_stream = exports.stream_manifests(spark, manifests)
    return RowCountMonitor(spark, files, output).start(
        manifest_stream, None if once else HOURLY
    )


@command
def stream_usage(
    spark: SparkSession,
    manifests: str,
    files: str,
    table: str,
    output: str,
    location: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh a usage table by month and currency as manifests arrive."""
    target = partitioned.usage_table_by_currency(spark, table, location)
    refresh = UsageRefresh(
        target, lambda: exports.read_export_files(spark, files), output
    )
    file_arrivals = exports.stream_file_arrivals(spark, files)
    return refresh.start(
        exports.stream_manifests(spark, manifests), file_arrivals, every
    )


@command
def stream_line_pages(
    spark: SparkSession, landed: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest line pages as they land."""
    return LineIngestion(spark, output).start(
        pages.stream_fetch_pages(spark, landed), every
    )


@command
def stream_reconciliation(
    spark: SparkSession,
    data: str,
    earlier: str,
    later: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update the reconciliation for two periods as invoice lines arrive."""
    listing = tables.read_table(spark, data, "invoices")
    lines = tables.stream_table(spark, data, "invoice_lines")
    return LiveReconciliation(spark, output).start(
        listing, lines, earlier, later, every
    )


@command
def stream_daily_spend(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Update each customer's daily spend as usage arrives."""
    return DailySpend(spark, output).start(
        tables.stream_table(spark, data, "daily_usage"), every
    )


@command
def stream_overspend_alerts(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of customers whose spend exceeds their previous month's total."""
    usage = tables.stream_table(spark, data, "daily_usage")
    return OverspendAlerts(spark, output).start(usage, every)


@command
def stream_export_readiness(
    spark: SparkSession, data: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table that tracks which exports have fully landed."""
    manifests = tables.stream_table(spark, data, "export_manifests")
    lines = tables.stream_table(spark, data, "export_lines")
    return ExportReadiness(spark, output).start(manifests, lines, every)


# Ad hoc queries and plans


@command
def sql(
    spark: SparkSession,
    data: str,
    statements: Sequence[str],
    parameters: str = "{}",
    output: str | None = None,
) -> DataFrame:
    """Run Spark SQL files against the billing tables, optionally writing the results as CSV."""
    queries = {
        Path(path).stem: Path(path).read_text(encoding="utf-8") for path in statements
    }
    return run_statements(
        spark, tables.read_all(spark, data), queries, json.loads(parameters), output
    )


@command
def plan(
    spark: SparkSession,
    name: str,
    data: str,
    parameters: str = "{}",
    output: str | None = None,
    sample_parameters: bool = False,
) -> DataFrame:
    """Run a report, model or dry run by name, optionally writing the result as Parquet."""
    plans = all_plans()
    if name not in plans:
        raise SystemExit(
            f"there is no plan {name!r}; choose from {', '.join(sorted(plans))}"
        )
    param_types = plans[name].__annotations__
    arguments = {
        key: periods.parse_day(value) if param_types.get(key) is date else value
        for key, value in json.loads(parameters).items()
    }
    plan_params = list(inspect.signature(plans[name]).parameters.values())[2:]
    missing = [
        p.name for p in plan_params if p.name not in arguments and p.default is not None
    ]
    if missing and not sample_parameters:
        raise SystemExit(
            f"give {', '.join(missing)} in --parameters, or use --sample-parameters"
        )
    result = plans[name](spark, data, **arguments)
    return write_parquet(result, f"{output}/{name}") if output else result


def _load_export_inputs(
    spark: SparkSession, data: str, landed: str | None
) -> tuple[DataFrame, DataFrame]:
    if landed is None:
        lines = flatten_other_fields(tables.read_stored_lines(spark, data))
    else:
        lines = ingestion.lines_with_all_fields(pages.read_fetch_pages(spark, landed))
    return tables.read_table(spark, data, "invoices"), lines


def _line_table(
    spark: SparkSession, table: str, data: str
) -> partitioned.PartitionedTable:
    return partitioned.line_table(
        spark, table, tables.table_path(data, "invoice_lines")
    )


def _summarize_loaded_exports(result: usage_loads.UsageLoad) -> DataFrame:
    if result.loaded.isEmpty() and not result.is_current:
        raise SystemExit("nothing was loaded")
    return result.loaded.select("billing_month", "export_id", "row_count")


def _read_landed_exports(
    spark: SparkSession, manifests: str, files: str
) -> tuple[DataFrame, DataFrame]:
    return exports.read_manifests(spark, manifests), exports.read_export_files(
        spark, files
    )
