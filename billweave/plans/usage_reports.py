"""Plans that report on the usage table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.analytics import (
    commitments,
    customers,
    estimates,
    pricing,
    resources,
    spend,
    spend_change,
)
from billweave.plans.defaults import (
    COMMITMENT_DISCOUNT,
    COMMITMENT_END,
    COMMITMENT_START,
    LATER_PERIOD,
)
from billweave.runtime import scratch_folder
from billweave.sinks.datasets import write_parquet
from billweave.sources.tables import read_table


def usage_cost_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly cost with subtotals to Parquet, overwriting the previous output."""
    rollup = spend.usage_cost_rollup(_read_usage(spark, data_dir))
    return write_parquet(rollup, _table_path(spark, output, "usage_cost_rollup"))


def customer_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer name history to Parquet, overwriting the previous output."""
    history = customers.customer_name_history(_read_usage(spark, data_dir))
    return write_parquet(history, _table_path(spark, output, "customer_name_history"))


def approx_active_resources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate active resource counts at every grain."""
    sketches = estimates.activity_sketches(_read_usage(spark, data_dir))
    path = _table_path(spark, output, "activity_sketches")
    return estimates.estimate_active_resources(
        write_parquet(sketches, path, ["billing_month"])
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of usage row cost per month and meter category."""
    return estimates.approx_cost_quantiles(_read_usage(spark, data_dir))


def profile_usage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings and distinct values for each exported column, per month."""
    return estimates.profile_usage_columns(_read_usage(spark, data_dir))


def month_to_date_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily, month-to-date and projected spend."""
    return spend.month_to_date_spend(_read_usage(spark, data_dir))


def detect_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a subscription's spend far exceeded its trailing four-week baseline."""
    return spend.detect_spend_spikes(_read_usage(spark, data_dir))


def cost_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's monthly cost by resource tag."""
    return spend.cost_by_tag(_read_usage(spark, data_dir))


def allocate_untagged_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate untagged cost to each customer's cost centres."""
    return spend.allocate_untagged_cost(_read_usage(spark, data_dir))


def explain_spend_change(
    spark: SparkSession, data_dir: str, month: str = LATER_PERIOD
) -> DataFrame:
    """Attribute a month's cost change to the top five usage segments and a remainder."""
    return spend_change.explain_spend_change(_read_usage(spark, data_dir), month)


def top_resources_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive resources per customer and billing month."""
    return resources.top_resources_by_customer(_read_usage(spark, data_dir))


def resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all resources with their type, group, owner, lifetime and cost."""
    return resources.resource_inventory(_read_usage(spark, data_dir))


def find_usage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a resource reported no usage."""
    return resources.find_usage_gaps(_read_usage(spark, data_dir))


def audit_usage_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage totals that are inconsistent with their quantity, price and exchange rate."""
    return pricing.audit_usage_rating(_read_usage(spark, data_dir))


def credit_and_benefit_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute savings against list price from credits, savings plans and reservations."""
    return pricing.credit_and_benefit_savings(_read_usage(spark, data_dir))


def revalue_usage_at_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue usage at the usage date's exchange rate and compare it with the billed cost."""
    return pricing.revalue_usage_at_daily_rate(_read_usage(spark, data_dir))


def size_usage_commitments(
    spark: SparkSession,
    data_dir: str,
    first_day: date = COMMITMENT_START,
    last_day: date = COMMITMENT_END,
    discount: float = COMMITMENT_DISCOUNT,
) -> DataFrame:
    """Find the daily commitment that minimises past on-demand usage cost, and its savings."""
    usage = _read_usage(spark, data_dir)
    return commitments.size_usage_commitments(usage, first_day, last_day, discount)


def meter_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges over which each meter's list price was constant."""
    return pricing.meter_price_history(_read_usage(spark, data_dir))


def _read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_usage")


def _table_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output or scratch_folder(spark, 'reports')}/{name}"
