"""Monthly extracts of invoice lines.

A month often has several invoices. An extract selects the first one listed, or all of them if
``all_matches`` is set. :func:`billweave.analytics.invoices.audit_invoice_selection` reports what
is omitted when only the first is selected.
"""

from datetime import date

from pyspark.sql import DataFrame

from billweave import periods
from billweave.operators import invoices
from billweave.operators.frames import stringify_nested
from billweave.operators.joins import join_lookup
from billweave.operators.lines import drop_descriptive_fields, stamp_billing_month
from billweave.runtime import logger
from billweave.sinks.datasets import write_csv, write_csv_if_absent
from billweave.sinks.partitioned import with_invoice_partition


def extract_previous_month(
    listing: DataFrame,
    lines: DataFrame,
    run_date: date,
    output: str,
    all_matches: bool = False,
) -> DataFrame:
    """Export the previous month's invoice to ``<output>/<yyyy-MM>`` once and return the export.

    On a rerun, a completed export is left untouched without scanning the lines, and an incomplete
    one is rewritten. No output is created unless a matching invoice has lines.
    """
    matches = invoices.in_previous_month(
        invoices.filter_current_system(listing), run_date
    )
    extract = invoices.lines_for_invoices(
        drop_descriptive_fields(lines), _select_invoices(matches, all_matches)
    )
    return write_csv_if_absent(extract, f"{output}/{periods.month_before(run_date)}")


def extract_latest_invoice(
    listing: DataFrame, lines: DataFrame, run_date: date, all_matches: bool = False
) -> DataFrame:
    """Return the previous month's lines with their billing month, if no newer invoice exists."""
    month = periods.month_before(run_date)
    matches = invoices.filter_latest_if_previous_month(
        invoices.filter_current_system(listing), run_date
    )
    if matches.isEmpty():
        logger.warning("the newest invoice is not one of %s", month)
    extract = invoices.lines_for_invoices(
        lines.drop("attributes"), _select_invoices(matches, all_matches)
    )
    return stamp_billing_month(extract, periods.first_day(month))


def extract_given_month(
    listing: DataFrame,
    lines: DataFrame,
    month: str,
    output: str,
    all_matches: bool = False,
) -> DataFrame:
    """Export the invoice for a ``yyyy-MM`` month with all fields to ``<output>/invoice=<id>``.

    A rerun overwrites only that invoice's partition. Returns the exported lines, read back from
    the output.
    """
    selected_invoices = _select_invoices(
        invoices.filter_months(invoices.filter_current_system(listing), [month]),
        all_matches,
    )
    extract = stamp_billing_month(
        invoices.lines_for_invoices(lines, selected_invoices), periods.first_day(month)
    )
    if extract.isEmpty():
        logger.warning("no invoice with lines for %s", month)
        return stringify_nested(extract)
    exports = write_csv(with_invoice_partition(extract), output, ["invoice"])
    partitions = with_invoice_partition(
        selected_invoices.withColumnRenamed("id", "invoiceid")
    ).select("invoice")
    return join_lookup(
        exports, partitions.distinct(), "invoice", spread_by="line_id"
    ).drop("invoice")


def _select_invoices(matches: DataFrame, all_matches: bool) -> DataFrame:
    return matches if all_matches else invoices.first_listed(matches)
