"""Plans that run a single source or sink in isolation. Sink plans read their output back."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billweave.jobs import export_files, ingestion, usage_loads, usage_upkeep
from billweave.jobs.usage_staging import UsageStaging
from billweave.jobs.user_sql import run_statements
from billweave.operators import exports, invoices, pages
from billweave.operators import lines as line_ops
from billweave.operators.joins import join_lookup
from billweave.operators.usage import cost_summary
from billweave.plans import steps, workspace
from billweave.plans.defaults import (
    BILLED_USAGE_MONTH,
    EARLIER_PERIOD,
    HOME_CURRENCY,
    LATER_PERIOD,
    OPEN_USAGE_MONTH,
)
from billweave.runtime import scratch_folder
from billweave.schemas import LINE_FIELDS
from billweave.sinks.datasets import write_csv, write_csv_if_absent, write_parquet
from billweave.sinks.partitioned import with_invoice_partition
from billweave.sources import exports as landed
from billweave.sources.pages import read_fetch_pages, read_listing_pages
from billweave.sources.tables import read_invoicing, read_table
from billweave.streaming.row_counts import RowCountMonitor

RECONCILIATION_STATEMENTS = {
    "period_totals": """
        SELECT period, customerName, CAST(sum(totalForCustomer) AS DECIMAL(35, 10)) AS total
        FROM period_lines GROUP BY period, customerName
    """,
    "changed_customers": """
        SELECT customername, CAST(earlier.total - later.total AS DECIMAL(38, 2)) AS diff
        FROM period_totals earlier JOIN period_totals later USING (customername)
        WHERE earlier.period = :earlier AND later.period = :later AND earlier.total <> later.total
    """,
}

# Sources


def scan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all invoice records from the landed listing pages, in the order received."""
    return ingestion.load_listing(
        read_listing_pages(spark, workspace.prepare_listing_folder(spark, data_dir))
    )


def scan_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read line items from the landed pages, following each fetch's pagination."""
    line_pages = _read_paginated_pages(spark, data_dir, "line_pages")
    return pages.typed_items(
        line_pages, LINE_FIELDS, "page_id", "item_pos", "invoiceid", "complete"
    )


def scan_usage_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read usage records from the landed pages, following each fetch's pagination."""
    usage_pages = _read_paginated_pages(spark, data_dir, "usage_pages")
    return pages.typed_items(
        usage_pages, pages.BILLED_USAGE_FIELDS, "page_id", "item_pos", "complete"
    )


def infer_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table from the raw line items, inferring columns from the union of their keys."""
    items = pages.explode_page_items(
        pages.latest_landings(read_table(spark, data_dir, "line_pages"))
    )
    return pages.infer_record_table(items, "page_id", "item_pos", "invoiceid")


def scan_usage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from the latest valid gzipped export for each month and currency."""
    lines = workspace.read_landed_export_lines(spark, data_dir)
    read_export_lines = partial(exports.lines_of, lines)
    return usage_loads.choose_exports(_exports(spark, data_dir), read_export_lines).rows


def filter_usage_scope(
    spark: SparkSession,
    data_dir: str,
    month: str = OPEN_USAGE_MONTH,
    currency: str = HOME_CURRENCY,
) -> DataFrame:
    """List the landed files scanned for one month and currency, with their line counts."""
    folder = workspace.landed_exports(spark, data_dir)
    lines = landed.read_placed_lines(spark, folder, month, currency)
    files = exports.count_file_lines(lines).join(
        landed.read_file_index(spark, folder), "file_key"
    )
    return files.select("rootdirectory", "blob_name", "line_count")


def export_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physical lines in the gzipped files of each fully landed export."""
    file_line_counts = exports.count_file_lines(
        workspace.read_landed_export_lines(spark, data_dir)
    )
    validated_exports = exports.validate_exports(
        _exports(spark, data_dir), file_line_counts
    )
    return validated_exports.filter(exports.is_usable()).select(
        "export_id", "row_count"
    )


def sql_over_frames(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Run parameterised SQL over a DataFrame to find the customers whose total changed."""
    frames = {"period_lines": steps.union_periods(spark, data_dir, earlier, later)}
    parameters = {"earlier": earlier, "later": later}
    return run_statements(spark, frames, RECONCILIATION_STATEMENTS, parameters)


# Usage table


def create_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``create_if_absent`` on an existing usage table, then summarise its contents."""
    with workspace.temp_usage_table(spark, data_dir) as table:
        table.create_if_absent()
    return cost_summary(table.read(), "billing_month")


def replace_month(
    spark: SparkSession, data_dir: str, billing_month: date = BILLED_USAGE_MONTH
) -> DataFrame:
    """Overwrite a month's loaded usage with its final billed usage."""
    with workspace.temp_usage_table(spark, data_dir) as table:
        billed_usage = steps.conform_usage_schema(spark, data_dir, billing_month)
        usage_loads.replace_months(table, billed_usage)
    return cost_summary(table.read(), "billing_month")


def delete_month(
    spark: SparkSession, data_dir: str, billing_month: date = BILLED_USAGE_MONTH
) -> DataFrame:
    """Delete one billing month and summarise the remaining months."""
    with workspace.temp_usage_table(spark, data_dir) as table:
        usage_upkeep.delete_month(table, billing_month)
    return cost_summary(table.read(), "billing_month")


def stage_usage_batches(
    spark: SparkSession, data_dir: str, billing_month: date = BILLED_USAGE_MONTH
) -> DataFrame:
    """Stage each fetch's first page, then all pages; return row count and cost per invoice."""
    staging = UsageStaging(spark, scratch_folder(spark, "usage_staging"))
    usage_pages = read_table(spark, data_dir, "usage_pages")
    for batch in (usage_pages.filter(col("page_no") == 1), usage_pages):
        staging.stage(batch, billing_month)
    return cost_summary(staging.read(), "billing_month", "invoiceid", "complete")


# Datasets and logs


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines, with every field, to a single CSV dataset."""
    return write_csv(
        read_table(spark, data_dir, "invoice_lines"), scratch_folder(spark, "csv")
    )


def export_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounting fields of all lines to CSV twice; the second write is a no-op."""
    lines = steps.drop_line_fields(spark, data_dir)
    output = scratch_folder(spark, "csv")
    write_csv_if_absent(lines, output)
    return write_csv_if_absent(lines, output)


def export_csv_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both billing systems' lines, with every field, to CSV partitioned by period."""
    listing, lines = read_invoicing(spark, data_dir)
    dated_invoices = invoices.with_billing_month(invoices.latest_records(listing))
    period_lines = invoices.lines_for_invoices(
        lines, dated_invoices, invoices.period_text().alias("period")
    )
    return write_csv(period_lines, scratch_folder(spark, "csv"), ["period"])


def export_csv_by_charge_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines with a valid charge timestamp to CSV, partitioned by charge month."""
    valid_lines = steps.filter_dated_charges(spark, data_dir).filter(
        ~line_ops.has_bad_charge_date()
    )
    return write_csv(
        line_ops.with_charge_month(valid_lines),
        scratch_folder(spark, "csv"),
        ["month_label"],
    )


def export_parquet_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines to Parquet, partitioned by invoice."""
    lines = with_invoice_partition(read_table(spark, data_dir, "invoice_lines"))
    return write_parquet(lines, scratch_folder(spark, "parquet"), ["invoice"]).drop(
        "invoice"
    )


def snapshot_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a decompressed copy of the latest export's landed files, regardless of currency."""
    output = scratch_folder(spark, "export_copy")
    lines = workspace.read_landed_export_lines(spark, data_dir)
    export_files.copy_export(
        lines, exports.latest_export(_exports(spark, data_dir)), output
    )
    return export_files.read_export_copy(spark, output)


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all manifests in one batch, without streaming, and return the row-count log."""
    exports_dir = workspace.landed_exports(spark, data_dir)
    monitor = RowCountMonitor(spark, exports_dir, scratch_folder(spark, "row_counts"))
    monitor.observe(read_table(spark, data_dir, "export_manifests"), batch=0)
    return monitor.read()


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.distinct_exports(read_table(spark, data_dir, "export_manifests"))


def _read_paginated_pages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    raw_pages = read_fetch_pages(
        spark, workspace.prepare_pages_folder(spark, data_dir, table)
    )
    reachable_pages = ingestion.resolve_page_chains(raw_pages).filter("followed")
    # Incomplete fetches are rare, so they can be flagged without shuffling the page bodies.
    incomplete_fetches = (
        reachable_pages.filter("NOT complete").select("fetch_id", "complete").distinct()
    )
    selected_pages = pages.filter_by_page_ids(raw_pages, reachable_pages)
    flagged_pages = join_lookup(
        selected_pages, incomplete_fetches, "fetch_id", spread_by="page_id", how="left"
    )
    return flagged_pages.fillna({"complete": True})
