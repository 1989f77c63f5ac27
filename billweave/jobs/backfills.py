"""Bulk invoice exports.

Each job scans the lines once, joins them to the selected invoices and writes them in parallel.
Jobs that partition by period, month or invoice overwrite only the partitions they write, so
rerunning an interrupted job completes the output without duplicating lines. Each job returns
the data read back from its output folder.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from billweave.functions.locations import safe_name
from billweave.operators import invoices
from billweave.operators import lines as line_ops
from billweave.runtime import materialize, report_findings
from billweave.sinks.datasets import write_csv, write_parquet
from billweave.sinks.partitioned import with_invoice_partition

CONSOLIDATED_DATASET = "full_load"


class ChargeMonthSplit(NamedTuple):
    """The exported lines and the invoices rejected for having an unparseable charge date."""

    lines: DataFrame
    refused: DataFrame


def backfill_by_period(listing: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Export the full history to ``<output>/period=<yyyy-MM>``, partitioned by billing period."""
    current_invoices = invoices.filter_current_system(invoices.latest_records(listing))
    undated = current_invoices.filter(invoices.period_date().isNull())
    report_findings(
        undated.select("id", "billingperiodstartdate"),
        "invoices without a readable period",
    )
    history = invoices.lines_for_invoices(
        line_ops.drop_descriptive_fields(line_ops.repartition_by_invoice(lines)),
        invoices.with_billing_month(current_invoices),
        invoices.period_text().alias("period"),
    )
    return write_csv(history, output, ["period"])


def backfill_consolidated(
    listing: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Export the full history as a single dataset, overwriting ``<output>/full_load``."""
    export_lines = line_ops.drop_descriptive_fields(
        line_ops.repartition_by_invoice(lines)
    )
    history = invoices.lines_for_invoices(
        export_lines, invoices.filter_current_system(listing)
    )
    return write_csv(history, f"{output}/{CONSOLIDATED_DATASET}")


def export_csv_by_invoice(
    listing: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Export each invoice with all fields to ``<output>/export_name=invoice_<sanitized id>``.

    Ids that sanitize to the same name share a partition; ``invoiceid`` distinguishes their rows.
    """
    export_name = concat(lit("invoice_"), safe_name(col("id"))).alias("export_name")
    current_invoices = invoices.filter_current_system(listing)
    export_lines = invoices.lines_for_invoices(
        line_ops.repartition_by_invoice(lines), current_invoices, export_name
    )
    return write_csv(export_lines, output, ["export_name"])


def split_by_charge_month(
    listing: DataFrame, lines: DataFrame, months: Sequence[str], output: str
) -> ChargeMonthSplit:
    """Export invoices for ``months`` by charge month to ``<output>/month_label=<Month>_<yyyy>``.

    Lines without a charge date are dropped. An invoice with any unparseable charge date is
    rejected entirely, since a partial invoice would not reconcile. Each run overwrites the
    partitions it writes, so pass all invoice months that contribute to the same partitions.
    """
    selected_invoices = invoices.filter_months(
        invoices.filter_current_system(listing), months
    )
    dated_lines = lines.drop("attributes", "productqualifiers").filter(
        line_ops.has_charge_date()
    )
    rejected = materialize(
        invoices.lines_for_invoices(
            dated_lines.filter(line_ops.has_bad_charge_date()), selected_invoices
        )
        .groupBy(col("invoiceid").alias("id"))
        .agg(count("*").alias("bad_lines"), F.min("chargestartdate").alias("example"))
    )
    report_findings(
        rejected, "refused invoices with unreadable charge dates", logging.ERROR
    )

    valid_lines = invoices.lines_for_invoices(
        dated_lines, selected_invoices.join(rejected, "id", "left_anti")
    )
    by_month = line_ops.with_charge_month(
        line_ops.default_subscription_dates(valid_lines)
    )
    return ChargeMonthSplit(write_csv(by_month, output, ["month_label"]), rejected)


def archive_invoices_since(
    listing: DataFrame, lines: DataFrame, cutoff: date, output: str
) -> DataFrame:
    """Archive invoices as Parquet under ``<output>/billing_month=<period start>/invoice=<id>``."""
    selected_invoices = invoices.filter_since(
        invoices.filter_current_system(invoices.latest_records(listing)), cutoff
    )
    period = invoices.period_date().alias("billing_month")
    archive_lines = invoices.lines_for_invoices(
        line_ops.repartition_by_invoice(lines), selected_invoices, period
    )
    archive = write_parquet(
        with_invoice_partition(archive_lines), output, ["billing_month", "invoice"]
    )
    return archive.drop("invoice")
