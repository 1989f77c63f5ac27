"""Reconciliation of metered usage against billed charges.

Each reconciliation unions its two inputs and aggregates the result. This is equivalent to a
null-safe full outer join and needs only one shuffle of partial sums.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from billweave.functions.dates import parse_leading_month
from billweave.functions.money import exact_cost, sum_or_zero, to_cents
from billweave.operators import pages as page_ops
from billweave.operators.frames import union_by_name
from billweave.operators.joins import join_lookup
from billweave.operators.usage import cost_summary
from billweave.runtime import materialize
from billweave.schemas import COST, COUNT, DATE, DOUBLE, SUBTOTAL, TEXT

_COMPARED_FIELDS = {
    "subscriptionId": TEXT,
    "meterId": TEXT,
    "usageDate": DATE,
    "billingPreTaxTotal": DOUBLE,
}


def reconcile_usage_to_invoices(
    usage: DataFrame, lines: DataFrame, group_col: str = "subscriptionid"
) -> DataFrame:
    """Compare metered cost with invoiced usage charges per month and ``group_col``."""
    metered = usage.select(
        "billing_month",
        group_col,
        coalesce(exact_cost(col("billingpretaxtotal")), lit(0)).alias("usage_cost"),
    )
    usage_charges = lines.filter(col("chargetype") == "usage").select(
        parse_leading_month(col("chargestartdate")).alias("billing_month"),
        group_col,
        coalesce("subtotal", lit(0)).alias("invoiced"),
    )
    keys = ["billing_month", group_col]
    totals = (
        union_by_name([metered, usage_charges])
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(name).cast(SUBTOTAL).alias(name)
                for name in ("usage_cost", "invoiced")
            ]
        )
    )
    cost = col("usage_cost")
    invoiced = col("invoiced")
    status = when(invoiced.isNull(), "not_invoiced").when(cost.isNull(), "no_usage")
    return totals.select(
        *keys,
        to_cents(cost).alias("usage_cost"),
        to_cents(invoiced).alias("invoiced"),
        to_cents(coalesce(invoiced, lit(0)) - coalesce(cost, lit(0))).alias("diff"),
        status.otherwise("both").alias("status"),
    )


def customer_usage_margin(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the monthly and cumulative usage margin for each customer.

    A month is closed once any customer's usage for that month or a later one has been invoiced.
    Unbilled usage in a closed month counts as a loss. Unbilled usage in an open month has a null
    margin and does not affect the running margin.
    """
    monthly = materialize(reconcile_usage_to_invoices(usage, lines, "customerid"))
    last_closed = (
        monthly.filter(col("status") == "both").agg(F.max("billing_month")).scalar()
    )
    margin = when(
        col("invoiced").isNotNull() | (col("billing_month") <= col("last_closed")),
        col("diff"),
    )
    running_window = Window.partitionBy("customerid").orderBy("billing_month")
    return monthly.withColumn("last_closed", last_closed).select(
        "billing_month",
        "customerid",
        "usage_cost",
        "invoiced",
        margin.alias("margin"),
        try_divide(margin.cast("double"), col("invoiced").cast("double")).alias(
            "margin_rate"
        ),
        F.sum(margin).over(running_window).alias("running_margin"),
    )


def reconcile_billed_usage(
    landings: DataFrame, usage: DataFrame, billing_month: date
) -> DataFrame:
    """Compare a month's final billed usage with the rows loaded while the month was open.

    Only subscriptions present in the billed pages are compared, per meter and day.
    """
    keys = ["subscriptionid", "meterid", "usagedate"]
    records = page_ops.typed_items(page_ops.latest_landings(landings), _COMPARED_FIELDS)
    billed = materialize(cost_summary(records, *keys)).dropna(subset=["subscriptionid"])
    loaded = join_lookup(
        usage.filter(col("billing_month") == lit(billing_month)),
        billed.select("subscriptionid").distinct(),
        "subscriptionid",
        spread_by="billingpretaxtotal",
    )
    union_inputs = [
        billed.withColumnsRenamed({"row_count": "billed_rows", "cost": "billed_cost"}),
        loaded.select(
            *keys,
            lit(1).alias("loaded_rows"),
            exact_cost(col("billingpretaxtotal")).alias("loaded_cost"),
        ),
    ]
    measures = {
        "billed_rows": COUNT,
        "loaded_rows": COUNT,
        "billed_cost": COST,
        "loaded_cost": COST,
    }
    totals = (
        union_by_name(union_inputs)
        .groupBy(*keys)
        .agg(
            *[
                sum_or_zero(col(name), dtype).alias(name)
                for name, dtype in measures.items()
            ]
        )
    )
    return totals.withColumn("diff", col("billed_cost") - col("loaded_cost"))
