"""Plans that audit and report on invoices, invoice lines and customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.analytics import charges, customers, invoices, subscriptions
from billweave.plans.defaults import RENEWAL_HORIZON, RUN_DATE
from billweave.sources.tables import read_invoicing, read_table


def audit_invoice_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoice each monthly extract selects, with skipped line counts and totals."""
    return invoices.audit_invoice_selection(*read_invoicing(spark, data_dir))


def late_charge_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice lines by billing month and charge start month."""
    return invoices.late_charge_matrix(*read_invoicing(spark, data_dir))


def net_amended_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each invoice to its root invoice and compute the net total with all amendments."""
    return invoices.net_amended_invoices(*read_invoicing(spark, data_dir))


def validate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice lines with data quality issues that affect extracts or reconciliation."""
    return charges.validate_invoice_lines(*read_invoicing(spark, data_dir))


def find_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that were billed more than once."""
    return charges.find_duplicate_charges(_lines(spark, data_dir))


def find_overlapping_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring charges with overlapping date ranges for the same subscription and SKU."""
    return charges.find_overlapping_charges(_lines(spark, data_dir))


def find_unbilled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbilled gaps between each subscription's recurring charges."""
    return charges.find_unbilled_periods(_lines(spark, data_dir))


def billed_seat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's billed seat counts as contiguous date ranges."""
    return subscriptions.billed_seat_history(
        read_table(spark, data_dir, "invoice_lines")
    )


def match_credits_to_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to the charge it refunds, flagging over-refunds and unmatched credits."""
    return subscriptions.match_credits_to_charges(
        read_table(spark, data_dir, "invoice_lines")
    )


def amortize_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each charge across the calendar months it covers."""
    return charges.amortize_charges(_lines(spark, data_dir))


def upcoming_renewals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    horizon: date = RENEWAL_HORIZON,
) -> DataFrame:
    """Return subscriptions whose term ends between ``run_date`` and ``horizon``."""
    return charges.upcoming_renewals(_lines(spark, data_dir), run_date, horizon)


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match customer names to find likely spelling variants."""
    return customers.similar_customer_names(_lines(spark, data_dir))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by subscription transfers into accounts."""
    return customers.link_customer_accounts(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")
