"""Period-over-period revenue variance and retention analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from billweave.functions.dates import months_apart
from billweave.functions.money import prorate, sum_or_zero, to_cents
from billweave.operators import invoices, reconcile
from billweave.operators.lines import is_recurring
from billweave.schemas import SUBTOTAL


def price_volume_variance(period_lines: DataFrame) -> DataFrame:
    """Decompose each subscription's variance (earlier minus later) into three additive effects.

    The volume effect values the change in recurring quantity at the earlier price. The other
    effect is the change in one-off charges. The price effect is the residual.
    """
    earlier = col("is_earlier")
    recurring = is_recurring()

    def sum_if(column: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(column)), SUBTOTAL)

    def period_diff(column: str, condition: Column) -> Column:
        return sum_if(column, condition & earlier) - sum_if(
            column, condition & ~earlier
        )

    products = period_lines.groupBy("subscriptionid", "skuname").agg(
        sum_if("quantity", recurring & earlier).alias("base_quantity"),
        sum_if("totalforcustomer", recurring & earlier).alias("base_amount"),
        period_diff("quantity", recurring).alias("quantity_change"),
        period_diff("totalforcustomer", recurring).alias("recurring_change"),
        period_diff("totalforcustomer", ~recurring).alias("other_change"),
    )
    volume_effect = prorate(
        col("base_amount"), col("quantity_change"), col("base_quantity")
    )
    effects = products.withColumns(
        {
            "diff": to_cents(col("recurring_change") + col("other_change")),
            "volume_effect": coalesce(volume_effect, to_cents(col("recurring_change"))),
            "other_effect": to_cents(col("other_change")),
        }
    )
    price_effect = to_cents(col("diff") - col("volume_effect") - col("other_effect"))
    return effects.select(
        "subscriptionid",
        "skuname",
        "diff",
        "volume_effect",
        price_effect.alias("price_effect"),
        "other_effect",
    )


def revenue_bridge(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Break down monthly revenue change into new business, churn, expansion and contraction.

    Customers are matched by ID, so name changes do not affect the result.
    """
    dated_invoices = invoices.with_billing_month(
        invoices.filter_current_system(invoices.latest_records(listing))
    )
    paired_months = reconcile.pair_consecutive_months(
        _monthly_totals(lines, dated_invoices), dated_invoices, spread_by="customerid"
    )
    before, after = col("before"), col("after")
    customer_totals = paired_months.groupBy("billing_month", "customerid").agg(
        F.max(when(col("is_earlier"), col("total"))).alias("before"),
        F.max(when(~col("is_earlier"), col("total"))).alias("after"),
    )
    components = {
        "opening": before,
        "gained": when(before.isNull(), after),
        "lost": when(after.isNull(), -before),
        "growth": when(after > before, after - before),
        "shrinkage": when(after < before, after - before),
        "closing": after,
    }
    # Add placeholder rows so that months with invoices but no lines still get a row of zeros.
    padded_totals = customer_totals.unionByName(
        reconcile.comparable_months(dated_invoices), allowMissingColumns=True
    )
    return padded_totals.groupBy("billing_month").agg(
        *[sum_or_zero(amount).alias(name) for name, amount in components.items()]
    )


def customer_cohort_retention(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return monthly active customers and revenue, with cohorts defined by first billing month."""
    dated_invoices = invoices.with_billing_month(invoices.latest_records(listing))
    customer_totals = _monthly_totals(
        lines.filter(col("customerid").isNotNull()), dated_invoices
    )
    members = customer_totals.withColumn(
        "cohort_month", F.min("billing_month").over(Window.partitionBy("customerid"))
    )
    cohort_age = months_apart(col("billing_month"), col("cohort_month")).alias(
        "months_since"
    )
    retention = members.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_customers"), sum_or_zero(col("total")).alias("total")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    return retention.select(
        "cohort_month", "months_since", size, "active_customers", "total"
    )


def _monthly_totals(lines: DataFrame, dated_invoices: DataFrame) -> DataFrame:
    total = sum_or_zero(col("totalforcustomer"), SUBTOTAL).alias("total")
    dated_lines = invoices.lines_for_invoices(lines, dated_invoices, "billing_month")
    return dated_lines.groupBy("billing_month", "customerid").agg(total)
