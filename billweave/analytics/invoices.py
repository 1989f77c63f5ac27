"""Invoice-level reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from billweave.functions.dates import parse_leading_month, months_apart
from billweave.functions.money import sum_or_zero
from billweave.operators import invoices
from billweave.operators.graphs import find_roots
from billweave.operators.joins import with_group_totals
from billweave.schemas import COUNT, SUBTOTAL, TOTAL


def audit_invoice_selection(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Report the invoice selected by each monthly extract and the lines and amounts it skips."""
    headers = invoices.with_billing_month(invoices.filter_current_system(listing))
    period_invoices = headers.groupBy(invoices.period_text().alias("period"), "id").agg(
        F.min("src_pos").alias("src_pos")
    )
    invoice_stats = period_invoices.join(
        invoices.invoice_totals(lines), "id", "left"
    ).withColumns(
        {
            "line_count": coalesce("line_count", lit(0)),
            "total": coalesce("total", lit(0)),
        }
    )
    monthly_stats = invoice_stats.groupBy("period").agg(
        count("*").alias("invoice_count"),
        min_by(struct("id", "line_count", "total"), "src_pos").alias("chosen"),
        sum_or_zero(col("line_count"), COUNT).alias("all_lines"),
        sum_or_zero(col("total"), SUBTOTAL).alias("all_total"),
    )
    return monthly_stats.select(
        "period",
        "invoice_count",
        col("chosen.id").alias("chosen_id"),
        col("chosen.line_count").alias("chosen_lines"),
        col("chosen.total").cast(TOTAL).alias("chosen_total"),
        (col("all_lines") - col("chosen.line_count")).alias("skipped_lines"),
        (col("all_total") - col("chosen.total")).cast(TOTAL).alias("skipped_total"),
        (col("period") == headers.agg(F.max(invoices.period_text())).scalar()).alias(
            "is_latest"
        ),
    )


def late_charge_matrix(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate lines by billing month and charge start month, with the lag between the two."""
    headers = invoices.with_billing_month(invoices.latest_records(listing))
    charge_month = parse_leading_month(col("chargestartdate")).alias("charge_month")
    totals = (
        invoices.lines_for_invoices(lines, headers, "billing_month")
        .groupBy("billing_month", charge_month)
        .agg(
            count("*").alias("line_count"),
            F.sum("totalforcustomer").cast(TOTAL).alias("total"),
        )
    )
    lag = months_apart(col("billing_month"), col("charge_month")).alias("lag_months")
    return totals.select("billing_month", "charge_month", lag, "line_count", "total")


def net_amended_invoices(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve each adjustment note to its root invoice and compute the net total per root.

    Notes that form a cycle have no root, so their net total is null.
    """
    roots = find_roots(
        invoices.latest_records(listing).select("id", "amendsof"), "id", "amendsof"
    )
    own_total = coalesce("total", lit(0)).cast(TOTAL).alias("own_total")
    totals = invoices.invoice_totals(lines)
    with_totals = roots.join(totals, "id", "left").select(*roots.columns, own_total)
    net_total = F.sum(when(col("root_id").isNotNull(), col("own_total")))
    return with_group_totals(
        with_totals, ["root_id"], net_total.alias("net_total"), spread_by="id"
    )
