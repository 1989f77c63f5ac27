"""Plans that export invoice lines and read the export back."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.jobs import backfills, extracts
from billweave.plans.defaults import (
    ARCHIVE_CUTOFF,
    EXTRACT_MONTH,
    RUN_DATE,
    SPLIT_MONTHS,
)
from billweave.runtime import scratch_folder
from billweave.sources.tables import read_invoicing


def extract_previous_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export last month's invoice to CSV."""
    output_dir = scratch_folder(spark, "monthly_extract")
    return extracts.extract_previous_month(
        *read_invoicing(spark, data_dir), run_date, output_dir
    )


def extract_latest_invoice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return last month's invoice lines with ``billing_month`` added, if no newer invoice exists."""
    return extracts.extract_latest_invoice(*read_invoicing(spark, data_dir), run_date)


def extract_given_month(
    spark: SparkSession, data_dir: str, month: str = EXTRACT_MONTH
) -> DataFrame:
    """Export one month's invoice to CSV with all columns."""
    output_dir = scratch_folder(spark, "invoice_extract")
    return extracts.extract_given_month(
        *read_invoicing(spark, data_dir), month, output_dir
    )


def backfill_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as one CSV dataset per billing period."""
    output_dir = scratch_folder(spark, "by_period")
    return backfills.backfill_by_period(*read_invoicing(spark, data_dir), output_dir)


def backfill_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as a single CSV dataset."""
    output_dir = scratch_folder(spark, "consolidated")
    return backfills.backfill_consolidated(*read_invoicing(spark, data_dir), output_dir)


def export_csv_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each invoice to a separate CSV dataset."""
    output_dir = scratch_folder(spark, "by_invoice")
    return backfills.export_csv_by_invoice(*read_invoicing(spark, data_dir), output_dir)


def split_by_charge_month(
    spark: SparkSession, data_dir: str, months: Sequence[str] = SPLIT_MONTHS
) -> DataFrame:
    """Export the invoices for ``months`` as one CSV dataset per charge month."""
    invoices_df, lines_df = read_invoicing(spark, data_dir)
    output_dir = scratch_folder(spark, "by_charge_month")
    return backfills.split_by_charge_month(
        invoices_df, lines_df, months, output_dir
    ).lines


def archive_invoices_since(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive every invoice since the cutoff as Parquet."""
    output_dir = scratch_folder(spark, "archive")
    return backfills.archive_invoices_since(
        *read_invoicing(spark, data_dir), cutoff, output_dir
    )
