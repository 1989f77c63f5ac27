"""Plans that process raw API response pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode_outer, map_filter

from billweave.analytics import pages as page_audits
from billweave.jobs import ingestion, month_end, ragged_export
from billweave.jobs.usage_staging import UsageStaging
from billweave.plans import workspace
from billweave.plans.defaults import BILLED_USAGE_MONTH, CLOSING_MONTH
from billweave.runtime import scratch_folder
from billweave.sources.tables import read_table


def preview_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice listing, register it as a SQL view and return the first five rows."""
    return ingestion.preview_invoices(
        spark, workspace.prepare_listing_folder(spark, data_dir)
    )


def scan_invoice_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice listing, parse billing periods and flag the latest record per ID."""
    return ingestion.scan_invoice_pages(
        spark, workspace.prepare_listing_folder(spark, data_dir)
    )


def scan_line_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw line pages for all invoices into one typed DataFrame."""
    return ingestion.scan_line_pages(
        spark, workspace.prepare_pages_folder(spark, data_dir, "line_pages")
    )


def stage_usage_pages(
    spark: SparkSession, data_dir: str, billing_month: date = BILLED_USAGE_MONTH
) -> DataFrame:
    """Stage the billed usage pages and return the main columns of the staging table."""
    staging = UsageStaging(spark, scratch_folder(spark, "usage_staging"))
    staging.stage(read_table(spark, data_dir, "usage_pages"), billing_month)
    return staging.read().select(
        "fetch_id",
        "page_no",
        "item_pos",
        "invoiceid",
        "customerid",
        "customername",
        "subscriptionid",
        "usagedate",
        "meterid",
        "resourceuri",
        "quantity",
        "billingpretaxtotal",
        "billing_month",
        "complete",
    )


def consolidate_ragged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all fields of the raw line pages as one CSV dataset and return its cell values."""
    raw_pages_df = read_table(spark, data_dir, "line_pages")
    export = ragged_export.consolidate_ragged_pages(
        raw_pages_df, scratch_folder(spark, "ragged")
    )
    return ragged_export.read_cells(spark, export)


def infer_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw line item fields and types per invoice to detect schema drift."""
    return page_audits.infer_line_schema(read_table(spark, data_dir, "line_pages"))


def check_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line and usage fetch's pagination status, with a resume page if incomplete."""
    feeds = {
        name: read_table(spark, data_dir, name)
        for name in ("line_pages", "usage_pages")
    }
    return page_audits.check_page_chains(feeds)


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newly fetched listing into the invoices table."""
    listing_df = ingestion.load_listing(read_table(spark, data_dir, "invoice_pages"))
    return month_end.upsert_invoices(
        workspace.create_invoices_table(spark, data_dir), listing_df
    )


def diff_refetched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that merging the fully refetched invoices would add or remove."""
    return page_audits.diff_refetched_lines(
        read_table(spark, data_dir, "invoice_lines"),
        read_table(spark, data_dir, "line_pages"),
    )


def merge_refetched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fully refetched invoices in the lines table and return a per-invoice summary."""
    with workspace.temp_lines_table(spark, data_dir) as table:
        outcomes = month_end.merge_refetched_invoices(
            table, read_table(spark, data_dir, "line_pages")
        )
    return month_end.summarize_merge(table, outcomes)


def store_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and export refetched invoices; return each stored line's fields outside the schema."""
    raw_pages_df = read_table(spark, data_dir, "line_pages")
    output_dir = scratch_folder(spark, "invoices")
    with workspace.temp_lines_table(spark, data_dir) as table:
        month_end.load_and_export_invoices(table, raw_pages_df, output_dir)
    non_null_fields = map_filter(
        "other_fields",
        lambda _, value: coalesce(value.text_value, value.json_value).isNotNull(),
    )
    line_cols = ["invoiceid", "subscriptionid", "totalforcustomer"]
    fields_df = table.read().select(
        *line_cols, explode_outer(non_null_fields).alias("field_name", "value")
    )
    return fields_df.select(*line_cols, "field_name", "value.*")


def close_billing_month(
    spark: SparkSession, data_dir: str, month: str = CLOSING_MONTH
) -> DataFrame:
    """Update invoices and lines from raw pages, then reconcile ``month`` with the prior month."""
    with workspace.temp_lines_table(spark, data_dir) as lines_table:
        result = month_end.close_billing_month(
            month,
            listing_pages=read_table(spark, data_dir, "invoice_pages"),
            line_pages=read_table(spark, data_dir, "line_pages"),
            invoices=workspace.create_invoices_table(spark, data_dir),
            lines=lines_table,
            output=scratch_folder(spark, "month_end"),
        )
    return result.detail
