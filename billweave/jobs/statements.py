"""Build monthly customer statements, with metered charges broken down by resource."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, when
from pyspark.sql.types import DecimalType

from billweave.functions.dates import parse_leading_month
from billweave.functions.money import prorate, to_cents, total_cost
from billweave.functions.usage import resource_name
from billweave.operators import invoices
from billweave.operators.joins import join_lookup
from billweave.operators.sequences import with_running_total
from billweave.runtime import materialize, report_findings
from billweave.sinks.datasets import write_csv

STATEMENT_DATASET = "statements"
TOTAL_DATASET = "customer_totals"

_STATEMENT_COLUMNS = (
    "customerid",
    "invoiceid",
    "line_id",
    "subscriptionid",
    "skuname",
    "chargetype",
)
_USAGE_JOIN_KEYS = ("subscriptionid", "skuname", "billing_month")
_RESOURCE_COST = DecimalType(34, 6)
_SUMMABLE_CENTS = DecimalType(36, 2)


def publish_customer_statements(
    listing: DataFrame, lines: DataFrame, usage: DataFrame, month: str, output_dir: str
) -> DataFrame:
    """Write a ``yyyy-MM`` month's pre-tax charges and customer totals, and return the charges.

    Both are CSV datasets under ``<output_dir>/<month>``, sorted by customer and overwritten on
    rerun. Lines with a null customer ID are reported but not dropped.
    """
    current_invoices = invoices.filter_current_system(invoices.latest_records(listing))
    charges = materialize(
        invoices.lines_for_invoices(
            lines, invoices.filter_months(current_invoices, [month])
        )
    )
    missing_customer = charges.filter(col("customerid").isNull())
    report_findings(
        missing_customer.select("invoiceid", "line_id"),
        "statement lines without a customer",
    )

    statement_lines = materialize(split_by_resource(charges, usage))
    totals = statement_lines.groupBy("customerid").agg(F.sum("amount").alias("total"))
    month_dir = f"{output_dir}/{month}"
    write_csv(
        statement_lines.orderBy("customerid", "line_id", "resource"),
        f"{month_dir}/{STATEMENT_DATASET}",
    )
    write_csv(totals.orderBy("customerid"), f"{month_dir}/{TOTAL_DATASET}")
    return statement_lines


def split_by_resource(lines: DataFrame, usage: DataFrame) -> DataFrame:
    """Prorate each usage line's subtotal across its resources by cost; other lines are not split.

    Each ``amount`` is the difference between two cumulative amounts rounded to cents, so a line's
    allocations sum exactly to its rounded subtotal.
    """
    usage_month = when(
        col("chargetype") == "usage", parse_leading_month(col("chargestartdate"))
    )
    charges = lines.select(
        *_STATEMENT_COLUMNS,
        usage_month.alias("billing_month"),
        coalesce("subtotal", lit(0)).alias("subtotal"),
    )
    usage_keys = charges.select(*_USAGE_JOIN_KEYS).dropna().distinct()
    costs = (
        join_lookup(
            usage, usage_keys, *_USAGE_JOIN_KEYS, spread_by="billingpretaxtotal"
        )
        .groupBy(*_USAGE_JOIN_KEYS, resource_name().alias("resource"))
        .agg(total_cost().cast(_RESOURCE_COST).alias("cost"))
        .filter(col("resource").isNotNull() & (col("cost") > 0))
    )
    resources = with_running_total(costs, _USAGE_JOIN_KEYS, ["resource"], "cost")
    cumulative, prev_cumulative = (
        prorate(col("subtotal"), running_cost, col("total")).cast(_SUMMABLE_CENTS)
        for running_cost in (col("running"), col("running") - col("cost"))
    )
    amount = nvl2(
        "resource", to_cents(cumulative - prev_cumulative), to_cents(col("subtotal"))
    )
    # Either side may be skewed on a join key, so leave skew handling to Spark.
    matched = charges.join(resources, list(_USAGE_JOIN_KEYS))
    unmatched = charges.join(
        resources.select(*_USAGE_JOIN_KEYS).distinct(),
        list(_USAGE_JOIN_KEYS),
        "left_anti",
    )
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return combined.select(*_STATEMENT_COLUMNS, "resource", amount.alias("amount"))
