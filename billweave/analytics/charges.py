"""Line-level invoice audits, amortization and renewal schedules."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    min_by,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
)

from billweave.functions.dates import leading_date, month_start
from billweave.functions.money import prorate, to_cents
from billweave.operators import lines as line_ops
from billweave.operators.joins import join_lookup, salted_join, with_group_totals
from billweave.schemas import SUBTOTAL

# Business key of a charge: lines that match on all of these columns are duplicates.
CHARGE_IDENTITY = (
    "subscriptionid",
    "skuname",
    "chargetype",
    "chargestartdate",
    "chargeenddate",
    "quantity",
    "totalforcustomer",
)

_OVERLAP_SLICES = 256


def validate_invoice_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per invoice line and failed data quality check.

    The checks flag lines that would be dropped, misattributed or miscounted downstream.
    """
    listed = listing.select(
        col("id").alias("invoiceid"), lit(True).alias("listed")
    ).distinct()
    total = col("totalforcustomer")
    start_date = leading_date(col("chargestartdate"))
    end_date = leading_date(col("chargeenddate"))
    checks = {
        "unknown_invoice": col("listed").isNull(),
        "no_customer_name": coalesce(trim("customername"), lit("")) == "",
        "no_total": total.isNull(),
        "total_mismatch": F.abs(col("subtotal") + col("taxtotal") - total)
        > expr("0.01BD"),
        "undated": ~line_ops.has_charge_date(),
        "bad_charge_date": line_ops.has_bad_charge_date(),
        "ends_before_start": end_date < start_date,
    }
    problems = array(*[when(failed, problem) for problem, failed in checks.items()])
    return (
        join_lookup(lines, listed, "invoiceid", spread_by="line_id", how="left")
        .select("line_id", explode(problems).alias("problem"), "invoiceid")
        .filter(col("problem").isNotNull())
    )


def find_duplicate_charges(lines: DataFrame) -> DataFrame:
    """Return duplicate charge lines with the line and invoice IDs of their first occurrence."""
    candidates = lines.filter(
        (col("subscriptionid") != "") & line_ops.has_charge_date()
    )
    duplicates = with_group_totals(
        candidates,
        CHARGE_IDENTITY,
        count("*").alias("copies"),
        F.min("line_id").alias("first_line_id"),
        min_by("invoiceid", "line_id").alias("first_invoiceid"),
        spread_by="line_id",
        having=col("copies") > 1,
    )
    return duplicates.filter(col("line_id") != col("first_line_id")).select(
        "line_id",
        "invoiceid",
        "subscriptionid",
        "totalforcustomer",
        "first_line_id",
        "first_invoiceid",
    )


def find_overlapping_charges(lines: DataFrame) -> DataFrame:
    """Find pairs of recurring charges with overlapping dates for the same subscription and SKU.

    Two intervals overlap if and only if one contains the other's start date. Each interval is
    first joined, by month, to the start dates it contains, then to the lines starting on those
    dates. This avoids generating non-overlapping line pairs. Both joins are salted to handle
    skew: the first for months with many intervals, the second for start dates with many lines.
    """
    product_keys = ["subscriptionid", "skuname"]
    recurring = lines.filter(line_ops.is_recurring()).dropna(subset=product_keys)
    spans = line_ops.with_charge_span(recurring).select(
        "line_id", *product_keys, "first_day", "last_day"
    )

    join_keys = [*product_keys, "overlap_start", "slice"]
    salted_lines = spans.select(
        *product_keys,
        col("first_day").alias("overlap_start"),
        pmod(xxhash64("line_id"), lit(_OVERLAP_SLICES)).alias("slice"),
        col("line_id").alias("starter_id"),
        col("last_day").alias("starter_last_day"),
    )
    start_dates = salted_lines.groupBy(*join_keys).agg(
        F.max("starter_id").alias("greatest_id")
    )
    start_dates = start_dates.withColumn(
        "service_month", month_start(col("overlap_start"))
    )

    def sorts_after_span(id_col: str) -> Column:
        """Compare by start date, breaking ties by line ID so each pair is emitted once."""
        starts_later = col("overlap_start") > col("first_day")
        return starts_later | (col(id_col) > col("line_id"))

    monthly_spans = line_ops.explode_service_months(spans)
    pairs = (
        salted_join(
            monthly_spans,
            start_dates,
            *product_keys,
            "service_month",
            spread_by="line_id",
        )
        .filter(col("overlap_start").between(col("first_day"), col("last_day")))
        .filter(sorts_after_span("greatest_id"))
        .join(salted_lines.hint("merge"), join_keys)
        .filter(sorts_after_span("starter_id"))
    )
    overlap_end = least("last_day", "starter_last_day")
    return pairs.select(
        least("line_id", "starter_id").alias("line_id"),
        greatest("line_id", "starter_id").alias("other_line_id"),
        *product_keys,
        "overlap_start",
        (datediff(overlap_end, "overlap_start") + 1).alias("overlap_days"),
    )


def find_unbilled_periods(lines: DataFrame) -> DataFrame:
    """Find gaps in recurring charge coverage for each subscription and SKU.

    Charges are pre-aggregated to one interval per start date, which limits each window partition
    to one row per calendar day.
    """
    product_keys = ["subscriptionid", "skuname"]
    recurring = lines.filter(line_ops.is_recurring()).dropna(subset=product_keys)
    spans = line_ops.with_charge_span(recurring).groupBy(*product_keys, "first_day")
    window = Window.partitionBy(*product_keys).orderBy("first_day")
    billed_through = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.agg(F.max("last_day").alias("last_day")).select(
        *product_keys,
        date_add(billed_through, 1).alias("gap_start"),
        date_sub("first_day", 1).alias("gap_end"),
        (datediff("first_day", billed_through) - 1).alias("gap_days"),
    )
    return gaps.filter(col("gap_days") > 0)


def amortize_charges(lines: DataFrame) -> DataFrame:
    """Amortize each line's subtotal over its service months, prorated by days covered.

    Each monthly amount is the difference between two cumulative amounts rounded to cents, so the
    monthly amounts sum exactly to the line's subtotal.
    """
    spans = line_ops.with_charge_span(lines.filter(col("subtotal").isNotNull()))
    month = col("service_month")
    subtotal = col("subtotal")
    total_days = datediff("last_day", "first_day") + 1
    days_before = greatest(datediff(month, "first_day"), lit(0))
    days_through = least(datediff(last_day(month), "first_day") + 1, total_days)

    def accrued_amount(days: Column) -> Column:
        amount = when(days == 0, 0).when(days == total_days, to_cents(subtotal))
        return amount.otherwise(prorate(subtotal, days, total_days)).cast(SUBTOTAL)

    return line_ops.explode_service_months(spans).select(
        "line_id",
        "service_month",
        "customerid",
        (days_through - days_before).alias("days_covered"),
        to_cents(accrued_amount(days_through) - accrued_amount(days_before)).alias(
            "amount"
        ),
    )


def upcoming_renewals(lines: DataFrame, run_date: date, end_date: date) -> DataFrame:
    """Return uncancelled subscriptions expiring between ``run_date`` and ``end_date``, inclusive.

    Each row includes the subscription's latest recurring charge.
    """
    detail_cols = [
        "customerid",
        "customername",
        "skuname",
        "quantity",
        "totalforcustomer",
    ]
    is_cancellation = col("chargetype") == "cancelImmediate"
    events = (
        lines.filter(line_ops.is_recurring() | is_cancellation)
        .withColumn("charge_day", leading_date(col("chargestartdate")))
        .dropna(subset=["subscriptionid", "charge_day"])
    )
    charge = struct("charge_day", "line_id", *detail_cols, "subscriptionenddate")
    subscriptions = events.groupBy("subscriptionid").agg(
        F.max(when(~is_cancellation, charge)).alias("current"),
        F.max(when(is_cancellation, col("charge_day"))).alias("cancelled_on"),
    )
    term_end = leading_date(col("subscriptionenddate"))
    return (
        subscriptions.select("subscriptionid", "current.*", "cancelled_on")
        .filter(
            col("cancelled_on").isNull() | (col("cancelled_on") < col("charge_day"))
        )
        .filter(term_end.between(run_date, end_date))
        .select(
            "subscriptionid",
            *detail_cols,
            term_end.alias("term_end"),
            datediff(term_end, lit(run_date)).alias("days_left"),
        )
    )
