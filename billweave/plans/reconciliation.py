"""Plans that reconcile billing across periods or against usage."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.analytics import billed_usage, revenue
from billweave.jobs import statements
from billweave.jobs.reconciliation import (
    publish_header,
    publish_invoice_pairs,
    publish_reconciliation,
)
from billweave.jobs.user_sql import run_statements
from billweave.operators import reconcile
from billweave.operators.invoices import latest_records
from billweave.plans.defaults import (
    BILLED_USAGE_MONTH,
    DRILLDOWN_NAME,
    EARLIER_PERIOD,
    INVOICE_PAIRS,
    LATER_PERIOD,
)
from billweave.runtime import materialize, scratch_folder
from billweave.sources.tables import read_all, read_invoicing, read_table

SKU_TOTALS_BY_DOCUMENT_TYPE = {
    "invoice_sku_totals": """
        SELECT invoiceId, skuName, count(*) AS line_count, sum(totalForCustomer) AS total
        FROM invoice_lines
        GROUP BY invoiceId, skuName
    """,
    "document_sku_totals": """
        WITH current_invoices AS (
            SELECT id, max_by(documentType, src_pos) AS documenttype FROM invoices GROUP BY id
        )
        SELECT documenttype, skuname, count(*) AS invoice_count, sum(line_count) AS line_count,
               sum(total) AS total
        FROM invoice_sku_totals LEFT JOIN current_invoices ON invoiceid = id
        GROUP BY documenttype, skuname
    """,
}


def reconcile_periods(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Publish per-customer totals for two periods, sorted with the largest decrease first."""
    output_dir = scratch_folder(spark, "reconciliation")
    return publish_reconciliation(
        *read_invoicing(spark, data_dir), earlier, later, output_dir
    ).detail


def reconciliation_header(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Publish the reconciliation control totals as a single row."""
    detail_df = reconcile.compare_customers(
        _period_lines(spark, data_dir, earlier, later)
    )
    return publish_header(detail_df, scratch_folder(spark, "reconciliation"))


def customer_drilldown(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
    name_start: str = DRILLDOWN_NAME,
) -> DataFrame:
    """Return both periods' lines for a customer name prefix, sorted by SKU and subscription."""
    return reconcile.drilldown(
        _period_lines(spark, data_dir, earlier, later), name_start
    )


def preview_period_union(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Return the first ten invoice lines from the union of the two periods."""
    return reconcile.preview(_period_lines(spark, data_dir, earlier, later), 10)


def reconcile_invoice_pairs(
    spark: SparkSession, data_dir: str, pairs: Sequence[Sequence[str]] = INVOICE_PAIRS
) -> DataFrame:
    """Publish reconciliations for the given invoice pairs and all invoice-amendment pairs."""
    invoices_df, lines_df = read_invoicing(spark, data_dir)
    amendments_df = latest_records(invoices_df).select("amendsof", "id").dropna()
    pairs_df = spark.createDataFrame(
        [tuple(pair) for pair in pairs], amendments_df.schema
    )
    output_dir = scratch_folder(spark, "invoice_pairs")
    return publish_invoice_pairs(
        materialize(amendments_df.union(pairs_df)), lines_df, output_dir
    ).detail


def publish_customer_statements(
    spark: SparkSession, data_dir: str, month: str = LATER_PERIOD
) -> DataFrame:
    """Publish a month's charges per customer, with metered charges broken down by resource."""
    usage_df = read_table(spark, data_dir, "daily_usage")
    output_dir = scratch_folder(spark, "statements")
    invoices_df, lines_df = read_invoicing(spark, data_dir)
    return statements.publish_customer_statements(
        invoices_df, lines_df, usage_df, month, output_dir
    )


def reconcile_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every pair of consecutive billing months."""
    return reconcile.compare_all_months(*read_invoicing(spark, data_dir))


def price_volume_variance(
    spark: SparkSession,
    data_dir: str,
    earlier: str = EARLIER_PERIOD,
    later: str = LATER_PERIOD,
) -> DataFrame:
    """Split each subscription's variance between periods into volume, price and one-off effects."""
    return revenue.price_volume_variance(_period_lines(spark, data_dir, earlier, later))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue changes into new business, churn, expansion and contraction."""
    return revenue.revenue_bridge(*read_invoicing(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and billed totals by cohort (first billing month)."""
    return revenue.customer_cohort_retention(*read_invoicing(spark, data_dir))


def reconcile_usage_to_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered cost with invoiced usage charges per month and subscription."""
    return billed_usage.reconcile_usage_to_invoices(
        read_table(spark, data_dir, "daily_usage"),
        read_table(spark, data_dir, "invoice_lines"),
    )


def customer_usage_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and cumulative margin on each customer's usage."""
    return billed_usage.customer_usage_margin(
        read_table(spark, data_dir, "daily_usage"),
        read_table(spark, data_dir, "invoice_lines"),
    )


def reconcile_billed_usage(
    spark: SparkSession, data_dir: str, billing_month: date = BILLED_USAGE_MONTH
) -> DataFrame:
    """Compare a month's final billed usage with the daily usage loaded before month-end close."""
    return billed_usage.reconcile_billed_usage(
        read_table(spark, data_dir, "usage_pages"),
        read_table(spark, data_dir, "daily_usage"),
        billing_month,
    )


def run_user_sql(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, str] | None = None,
    parameters: Mapping[str, object] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run named SQL statements on the billing tables (default: SKU totals by document type)."""
    queries = SKU_TOTALS_BY_DOCUMENT_TYPE if statements is None else statements
    return run_statements(spark, read_all(spark, data_dir), queries, parameters, output)


def _period_lines(
    spark: SparkSession, data_dir: str, earlier: str, later: str
) -> DataFrame:
    return reconcile.period_lines(*read_invoicing(spark, data_dir), earlier, later)
