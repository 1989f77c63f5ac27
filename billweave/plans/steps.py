"""Plans that run a single job step, so that its output can be inspected in isolation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from billweave import periods
from billweave.functions import dates, locations
from billweave.operators import frames, invoices, pages, reconcile
from billweave.operators import lines as line_ops
from billweave.plans.defaults import (
    ARCHIVE_CUTOFF,
    BILLED_USAGE_MONTH,
    DRILLDOWN_NAME,
    EARLIER_PERIOD,
    LATER_PERIOD,
    RUN_DATE,
    SPLIT_MONTHS,
)
from billweave.schemas import LINE_FIELDS, TOTAL, USAGE
from billweave.sources.tables import read_exports, read_invoicing, read_table

# Invoice selection. Each plan also counts the lines an extract of those invoices would contain.


def invoice_period_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice id with the billing period of its latest record."""
    return _with_period_and_line_count(
        spark, data_dir, invoices.latest_records(_read_invoices(spark, data_dir))
    )


def parse_period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each invoice record's period as a date; unparseable values become null."""
    return _with_period_and_line_count(spark, data_dir, _read_invoices(spark, data_dir))


def filter_invoice_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice records from the current billing system."""
    return _with_period_and_line_count(
        spark, data_dir, _read_current_system_invoices(spark, data_dir)
    )


def filter_invoice_months(
    spark: SparkSession, data_dir: str, months: Sequence[str] = SPLIT_MONTHS
) -> DataFrame:
    """Return the invoice records in ``months``, as selected for the split by charge month."""
    return _with_period_and_line_count(
        spark,
        data_dir,
        invoices.filter_months(_read_current_system_invoices(spark, data_dir), months),
    )


def filter_previous_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the invoice records for the month before the run date."""
    matches = invoices.in_previous_month(
        _read_current_system_invoices(spark, data_dir), run_date
    )
    return _with_period_and_line_count(spark, data_dir, matches)


def first_matching_invoice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the previous month's first listed invoice record, used by the monthly extract."""
    matches = invoices.in_previous_month(
        _read_current_system_invoices(spark, data_dir), run_date
    )
    return _with_period_and_line_count(spark, data_dir, invoices.first_listed(matches))


def filter_latest_if_previous(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the previous month's invoice records, or no rows if a newer invoice exists."""
    matches = invoices.filter_latest_if_previous_month(
        _read_current_system_invoices(spark, data_dir), run_date
    )
    return _with_period_and_line_count(spark, data_dir, matches)


def filter_invoices_since(
    spark: SparkSession, data_dir: str, cutoff: date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Return the invoice records whose period starts on or after the archive cutoff."""
    return _with_period_and_line_count(
        spark,
        data_dir,
        invoices.filter_since(_read_current_system_invoices(spark, data_dir), cutoff),
    )


def latest_invoice_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current billing system's latest period start and that period's line count."""
    current_invoices = _read_current_system_invoices(spark, data_dir)
    latest_period = invoices.latest_period(current_invoices)
    latest_invoices = current_invoices.filter(
        invoices.period_date() == latest_period.scalar()
    )
    line_count = invoices.lines_for_invoices(
        _lines(spark, data_dir), latest_invoices
    ).agg(count("*"))
    return latest_period.withColumn("line_count", line_count.scalar())


def join_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines to the current billing system's invoices, adding the invoice period."""
    current_invoices = invoices.latest_records(
        _read_current_system_invoices(spark, data_dir)
    )
    period = invoices.period_date().alias("period_date")
    return invoices.lines_for_invoices(
        _lines(spark, data_dir), current_invoices, period
    )


# Line transformations


def select_line_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six drill-down columns from all lines."""
    return _lines(spark, data_dir).select(*reconcile.DRILLDOWN_COLUMNS)


def drop_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the line fields that are excluded from accounting extracts."""
    return line_ops.drop_descriptive_fields(_lines(spark, data_dir))


def stamp_billing_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add ``billing_month`` to all lines, set to the month before the run date."""
    month = periods.first_day(periods.month_before(run_date))
    return line_ops.stamp_billing_month(_lines(spark, data_dir), month)


def default_subscription_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's subscription dates, filling nulls with empty strings."""
    filled = line_ops.default_subscription_dates(_lines(spark, data_dir))
    return filled.select("line_id", *line_ops.SUBSCRIPTION_DATES)


def stringify_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each line's nested fields as JSON strings for CSV output."""
    nested = _lines(spark, data_dir).select(
        "line_id", "attributes", "productqualifiers"
    )
    return frames.stringify_nested(nested)


def filter_dated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with a non-empty charge start date, whether or not it is valid."""
    return _lines(spark, data_dir).filter(line_ops.has_charge_date())


def derive_charge_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's charge start month and flag dates that would be rejected."""
    return line_ops.with_charge_month(filter_dated_charges(spark, data_dir)).select(
        "line_id", "billing_month", line_ops.has_bad_charge_date().alias("is_refused")
    )


def union_invoices_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and refetched lines by name, filling missing columns with nulls."""
    refetched = pages.typed_items(
        _pages(spark, data_dir, "line_pages"), LINE_FIELDS, "page_id", "invoiceid"
    )
    return frames.union_by_name([_lines(spark, data_dir), refetched])


def conform_usage_schema(
    spark: SparkSession, data_dir: str, billing_month: date = BILLED_USAGE_MONTH
) -> DataFrame:
    """Reorder and cast billed usage columns to match the usage table's 53-column schema."""
    records = pages.typed_items(
        _pages(spark, data_dir, "usage_pages"), pages.BILLED_USAGE_FIELDS
    )
    return frames.conform_to_schema(
        line_ops.stamp_billing_month(records, billing_month), USAGE
    )


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage rows per billing month, failing if the table is empty."""
    usage = frames.require_rows(
        read_table(spark, data_dir, "daily_usage"), "daily_usage"
    )
    return usage.groupBy("billing_month").agg(count("*").alias("row_count"))


# Reconciliation


def union_periods(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Return all lines from the two compared periods, including duplicates."""
    return _read_period_lines(spark, data_dir, earlier, later).drop("is_earlier")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line totals by invoice and customer name."""
    totals = reconcile.customer_totals(_lines(spark, data_dir), "invoiceid")
    return totals.withColumn("totalforcustomer", col("totalforcustomer").cast(TOTAL))


def join_period_totals(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Return unrounded totals by customer name, with one column per period."""
    totals = reconcile.pivot_period_totals(
        _read_period_lines(spark, data_dir, earlier, later)
    )
    return totals.select(
        "cx_name", col("prev_total").cast(TOTAL), col("curr_total").cast(TOTAL)
    )


def coalesce_customer(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Return each report row's customer name, coalesced across periods, and its line count."""
    totals = reconcile.pivot_period_totals(
        _read_period_lines(spark, data_dir, earlier, later)
    )
    return totals.select("cx_name", "line_count")


def round_difference(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Round both period totals and their difference to cents, per subscription and customer."""
    period_lines = _read_period_lines(spark, data_dir, earlier, later)
    return reconcile.compare_customers(period_lines, "subscriptionid")


def sort_by_difference(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Sort the reconciliation detail by largest decrease, without publishing it."""
    detail = reconcile.compare_customers(
        _read_period_lines(spark, data_dir, earlier, later)
    )
    return reconcile.sort_by_largest_decrease(detail)


def filter_customer_prefix(
    spark: SparkSession, data_dir: str, name_start: str = DRILLDOWN_NAME
) -> DataFrame:
    """Return the lines from all periods whose customer name starts with ``name_start``."""
    return reconcile.of_customer(_lines(spark, data_dir), name_start)


def sort_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down columns of all lines, sorted by SKU."""
    return reconcile.by_sku(_lines(spark, data_dir)).select(
        *reconcile.DRILLDOWN_COLUMNS
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines in ingestion order."""
    return _lines(spark, data_dir).orderBy("line_id").limit(5)


# Date labels and storage paths


def month_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage date with the first day of its month and of the previous month."""
    usage_date = col("usagedate")
    return _read_usage_dates(spark, data_dir).select(
        usage_date,
        dates.month_start(usage_date).alias("month_start"),
        dates.previous_month_start(usage_date).alias("previous_month_start"),
    )


def format_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct line page fetch timestamp as the labels used in exports and logs."""
    fetched_at = col("fetched_at")
    fetch_date = dates.utc_date(fetched_at)
    return (
        read_table(spark, data_dir, "line_pages")
        .select(fetched_at)
        .distinct()
        .select(
            fetched_at,
            dates.period_label(fetch_date).alias("period"),
            dates.month_name(fetch_date).alias("month_name"),
            dates.month_label(fetch_date).alias("month_label"),
            dates.utc_clock(fetched_at).alias("clock"),
        )
    )


def sanitize_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a path-safe version of every invoice id that has lines."""
    ids = _lines(spark, data_dir).select("invoiceid").distinct()
    return ids.withColumn("safe_id", locations.safe_name(col("invoiceid")))


def split_storage_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each manifest or landed export directory into an account URL and container path."""
    manifest_dirs, landed_dirs = (
        table.select("rootdirectory") for table in read_exports(spark, data_dir)
    )
    url = col("rootdirectory")
    url_parts = {
        "account_url": locations.account_url(url),
        "container_path": locations.container_path(url),
    }
    return manifest_dirs.union(landed_dirs).distinct().withColumns(url_parts)


def _read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def _read_current_system_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.filter_current_system(_read_invoices(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _read_period_lines(
    spark: SparkSession, data_dir: str, earlier: str, later: str
) -> DataFrame:
    listing, lines = read_invoicing(spark, data_dir)
    return reconcile.period_lines(listing, lines, earlier, later)


def _pages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return pages.latest_landings(read_table(spark, data_dir, table))


def _read_usage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_usage").select("usagedate").distinct()


def _with_period_and_line_count(
    spark: SparkSession, data_dir: str, chosen: DataFrame
) -> DataFrame:
    """Return the selected invoice records with their ``period_date`` and ``line_count``.

    The selected invoice ids are pushed down to the lines scan, which reads only that column.
    """
    invoice_totals = invoices.invoice_totals(
        invoices.lines_for_invoices(_lines(spark, data_dir), chosen)
    )
    return chosen.join(invoice_totals, "id", "left").select(
        "src_pos",
        "id",
        invoices.period_date().alias("period_date"),
        coalesce("line_count", lit(0)).alias("line_count"),
    )
