"""Reconcile customer billing between two periods.

Customers are matched on their exact name, which is what the accounts team sees on an invoice.
Customers with the same name are merged, a renamed customer appears as two, and null names never
match. Differences are always earlier minus later, so a positive value means billing decreased.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from billweave.functions.money import to_cents
from billweave.operators import invoices as invoice_ops
from billweave.operators.joins import join_lookup
from billweave.schemas import SUBTOTAL

INVOICE_PAIR_KEYS = ("prev_invoiceid", "curr_invoiceid")
REPORT_COLUMNS = ("cx_name", "prev_total", "curr_total", "diff")
DRILLDOWN_COLUMNS = (
    "customername",
    "subscriptionid",
    "skuname",
    "unitprice",
    "quantity",
    "totalforcustomer",
)


def period_lines(
    listing: DataFrame, lines: DataFrame, earlier: str, later: str
) -> DataFrame:
    """Return the lines of two ``yyyy-MM`` periods, labeled with ``period`` and ``is_earlier``.

    ``lines`` may be a streaming DataFrame.
    """
    if earlier == later:
        raise ValueError(f"the two periods must differ, got {earlier} twice")
    invoices = invoice_ops.filter_current_system(invoice_ops.latest_records(listing))
    period_invoices = invoice_ops.filter_months(invoices, [earlier, later])
    joined = invoice_ops.lines_for_invoices(
        lines, period_invoices, invoice_ops.period_text().alias("period")
    )
    return joined.withColumn("is_earlier", col("period") == earlier)


def customer_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum ``totalforcustomer`` by ``keys`` and customer name; null if all amounts are null."""
    total = F.sum("totalforcustomer").alias("totalforcustomer")
    return lines.groupBy(*keys, "customername").agg(total)


def pivot_period_totals(labeled_lines: DataFrame, *keys: str) -> DataFrame:
    """Compute the unrounded ``prev_total``, ``curr_total`` and ``line_count`` per customer name.

    This is equivalent to a full outer join of the two periods' totals, but uses one aggregation:
    a single scan and a single shuffle of partial sums, which also works on a stream.
    ``nameless_side`` prevents null customer names from matching across periods.
    """
    name = col("customername")
    amount = col("totalforcustomer")
    is_earlier = col("is_earlier")
    null_name_period = when(name.isNull(), is_earlier).alias("nameless_side")
    return labeled_lines.groupBy(*keys, name.alias("cx_name"), null_name_period).agg(
        F.sum(when(is_earlier, amount)).cast(SUBTOTAL).alias("prev_total"),
        F.sum(when(~is_earlier, amount)).cast(SUBTOTAL).alias("curr_total"),
        count("*").alias("line_count"),
    )


def with_difference(totals: DataFrame) -> DataFrame:
    """Compute ``diff`` from the unrounded totals, then round all three columns to cents.

    ``diff`` is null if either total is null.
    """
    prev_total = col("prev_total")
    curr_total = col("curr_total")
    return totals.withColumns(
        {
            "prev_total": to_cents(prev_total),
            "curr_total": to_cents(curr_total),
            "diff": to_cents(prev_total - curr_total),
        }
    )


def compare_customers(labeled_lines: DataFrame, *keys: str) -> DataFrame:
    """Build the per-customer reconciliation detail from lines labeled with ``is_earlier``."""
    return with_difference(pivot_period_totals(labeled_lines, *keys)).select(
        *keys, *REPORT_COLUMNS
    )


def compare_invoice_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the reconciliation detail for each distinct pair of invoice ids in a single scan."""
    prev_id, curr_id = map(col, INVOICE_PAIR_KEYS)
    pair_lookup = (
        pairs.toDF(*INVOICE_PAIR_KEYS)
        .distinct()
        .withColumn("is_earlier", explode(lit([True, False])))
        .withColumn("invoiceid", when(col("is_earlier"), prev_id).otherwise(curr_id))
    )
    matched_lines = invoice_ops.lines_for_invoices(
        lines, pair_lookup.withColumnRenamed("invoiceid", "id")
    )
    totals = customer_totals(matched_lines, "invoiceid")
    labeled_totals = join_lookup(
        totals, pair_lookup, "invoiceid", spread_by="customername"
    )
    return compare_customers(labeled_totals, *INVOICE_PAIR_KEYS)


def sort_by_largest_decrease(detail: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``, then ``diff`` descending; customers billed in only one period come last."""
    return detail.orderBy(*keys, desc_nulls_last("diff"), asc_nulls_last("cx_name"))


def control_totals(detail: DataFrame, *keys: str) -> DataFrame:
    """Sum the detail's three amount columns by ``keys``, as ``jt``, ``aug_total`` and ``dt``.

    ``dt`` excludes customers billed in only one period, so it may not equal ``jt - aug_total``.
    """
    return detail.groupBy(*keys).agg(
        F.sum("prev_total").alias("jt"),
        F.sum("curr_total").alias("aug_total"),
        F.sum("diff").alias("dt"),
    )


def of_customer(lines: DataFrame, name_prefix: str) -> DataFrame:
    """Filter lines by a literal, case-sensitive customer name prefix."""
    return lines.filter(col("customername").startswith(name_prefix))


def by_sku(lines: DataFrame) -> DataFrame:
    """Sort lines by SKU, then subscription, nulls last.

    ``line_id`` breaks ties, which lets the sort split a very large subscription across tasks.
    """
    return lines.orderBy(
        asc_nulls_last("skuname"), asc_nulls_last("subscriptionid"), "line_id"
    )


def drilldown(labeled_lines: DataFrame, name_prefix: str) -> DataFrame:
    """Return a customer's lines for both periods, sorted so comparable charges are adjacent."""
    return by_sku(of_customer(labeled_lines, name_prefix)).select(*DRILLDOWN_COLUMNS)


def preview(labeled_lines: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` lines across both periods, earlier period first."""
    return (
        labeled_lines.orderBy(desc("is_earlier"), "line_id")
        .limit(num_rows)
        .drop("is_earlier")
    )


def comparable_months(invoices: DataFrame) -> DataFrame:
    """Return the billing months of ``invoices`` whose previous calendar month also has invoices."""
    months = invoices.select("billing_month").distinct()
    next_months = months.select(add_months("billing_month", 1).alias("billing_month"))
    return months.join(next_months, "billing_month", "left_semi")


def pair_consecutive_months(
    monthly_totals: DataFrame, invoices: DataFrame, spread_by: str
) -> DataFrame:
    """Label monthly totals for month-over-month comparison.

    Each total is the later period for its own month and the earlier period for the next. In the
    result, ``billing_month`` is the later month of the comparison.
    """
    month_lookup = comparable_months(invoices).select(
        col("billing_month").alias("_compared"),
        explode(lit([True, False])).alias("is_earlier"),
    )
    month_offset = col("is_earlier").cast("int")
    month_lookup = month_lookup.withColumn(
        "billing_month", add_months("_compared", -month_offset)
    )
    joined = join_lookup(
        monthly_totals, month_lookup, "billing_month", spread_by=spread_by
    )
    return joined.drop("billing_month").withColumnRenamed("_compared", "billing_month")


def compare_all_months(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile every month against the previous month in a single scan of the lines."""
    invoices = invoice_ops.with_billing_month(
        invoice_ops.filter_current_system(invoice_ops.latest_records(listing))
    )
    monthly_totals = customer_totals(
        invoice_ops.lines_for_invoices(lines, invoices, "billing_month"),
        "billing_month",
    )
    labeled_totals = pair_consecutive_months(
        monthly_totals, invoices, spread_by="customername"
    )
    return compare_customers(labeled_totals, "billing_month")
