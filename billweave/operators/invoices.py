"""Filter the invoice listing and look up the lines of the selected invoices.

A listing has one row per record, with its position in ``src_pos``. A later record with the same
id is a correction.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring

from billweave import periods
from billweave.functions.dates import leading_date, month_start
from billweave.operators.joins import join_lookup
from billweave.operators.sequences import latest_by

# Invoice ids from the current billing system start with this prefix.
CURRENT_SYSTEM_PREFIX = "G"


def period_text() -> Column:
    """Return the ``yyyy-MM`` prefix of the billing period start date."""
    return substring("billingperiodstartdate", 1, 7)


def period_date() -> Column:
    """Return the billing period start date, or null if it cannot be parsed."""
    return leading_date(col("billingperiodstartdate"))


def latest_records(listing: DataFrame) -> DataFrame:
    """Deduplicate by invoice id, keeping the last record in the listing."""
    return latest_by(listing, ["id"], "src_pos")


def filter_current_system(invoices: DataFrame, id_column: str = "id") -> DataFrame:
    """Keep invoices from the current billing system. Ids are case-sensitive and not trimmed."""
    return invoices.filter(col(id_column).startswith(CURRENT_SYSTEM_PREFIX))


def filter_months(invoices: DataFrame, months: Iterable[str]) -> DataFrame:
    """Keep invoices whose period starts in one of the ``yyyy-MM`` months."""
    validated_months = [periods.first_day(month).isoformat()[:7] for month in months]
    return invoices.filter(period_text().isin(validated_months))


def in_previous_month(invoices: DataFrame, run_date: date) -> DataFrame:
    """Keep invoices from the calendar month before ``run_date``."""
    return filter_months(invoices, [periods.month_before(run_date)])


def filter_since(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Keep invoices whose period starts on or after ``cutoff``."""
    return invoices.filter(period_date() >= lit(cutoff))


def latest_period(invoices: DataFrame) -> DataFrame:
    """Return one row with the latest period start date as ``latest_period``."""
    return invoices.agg(F.max(period_date()).alias("latest_period"))


def filter_latest_if_previous_month(invoices: DataFrame, run_date: date) -> DataFrame:
    """Return the previous month's invoices, or no rows if a later month has an invoice."""
    previous_month_invoices = in_previous_month(invoices, run_date)
    latest_start = latest_period(invoices).scalar()
    return previous_month_invoices.filter(
        month_start(period_date()) == month_start(latest_start)
    )


def first_listed(invoices: DataFrame) -> DataFrame:
    """Return the first record in the listing, if any."""
    return invoices.orderBy("src_pos").limit(1)


def with_billing_month(invoices: DataFrame) -> DataFrame:
    """Add ``billing_month`` (first day of the period's month), dropping unparseable periods."""
    with_month = invoices.withColumn("billing_month", month_start(period_date()))
    return with_month.filter(col("billing_month").isNotNull())


def lines_for_invoices(
    lines: DataFrame, invoices: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Return the lines of the given invoices, with ``extra_cols`` joined from the invoice.

    Invoices are deduplicated before the join, so one listed repeatedly contributes its lines once.
    """
    lookup = invoices.select(col("id").alias("invoiceid"), *extra_cols).distinct()
    joined = join_lookup(lines, lookup, "invoiceid", spread_by="line_id")
    return joined.select(*lines.columns, *lookup.columns[1:])


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``total`` (null if all amounts are null) per invoice ``id``."""
    return lines.groupBy(col("invoiceid").alias("id")).agg(
        count("*").alias("line_count"), F.sum("totalforcustomer").alias("total")
    )
