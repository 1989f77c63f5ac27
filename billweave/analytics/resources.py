"""Resource-level analytics over cloud usage data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    try_divide,
    unix_date,
    when,
)

from billweave.functions.dates import month_start
from billweave.functions.money import total_cost
from billweave.functions.usage import resource_name, segment_after


def top_resources_by_customer(usage: DataFrame, count: int = 5) -> DataFrame:
    """Return the most expensive resources per customer and billing month, with their cost share.

    Spark applies the rank filter in every task before the shuffle, so a customer with millions
    of resources sends only a few of them to the final ranking.
    """
    keys = ["billing_month", "customerid"]
    costs = (
        _with_resource(usage.dropna(subset=keys))
        .groupBy(*keys, "resource")
        .agg(total_cost().alias("cost"))
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("cost"), "resource")
    )
    top_resources = costs.withColumn("cost_rank", rank).filter(
        col("cost_rank") <= count
    )
    totals = costs.groupBy(*keys).agg(F.sum("cost").cast("double").alias("total"))
    share = try_divide(col("cost").cast("double"), "total").alias("share")
    return top_resources.join(totals, keys).select(
        *keys, "cost_rank", "resource", "cost", share
    )


def resource_inventory(usage: DataFrame) -> DataFrame:
    """Return one row per resource with its type, latest owner, lifetime and cost."""
    day = col("usagedate")
    resource = col("resource")
    monthly_by_customer = (
        _with_resource(usage)
        .groupBy(resource, month_start(day).alias("month"), "customerid")
        .agg(
            _usage_days_bitmask().alias("days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            total_cost().alias("cost"),
        )
    )
    # The minimum of this key selects the latest usage date, breaking ties by lowest customer ID.
    owner_sort_key = struct(
        col("last_day").isNull(), -unix_date("last_day"), "customerid"
    )
    lifetime_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("cost").alias("cost"),
    ]
    monthly_usage = monthly_by_customer.groupBy(resource, "month").agg(
        bit_or("days").alias("days"),
        F.min(when(col("customerid").isNotNull(), owner_sort_key)).alias("owner"),
        *lifetime_aggs,
    )
    resources = monthly_usage.groupBy(resource).agg(
        coalesce(F.sum(bit_count("days")), lit(0)).alias("active_days"),
        F.min("owner").alias("owner"),
        *lifetime_aggs,
    )
    return resources.select(
        resource,
        segment_after(resource, "resourcegroups").alias("resource_group"),
        segment_after(resource, "providers").alias("service"),
        segment_after(resource, "providers", skip=1).alias("resource_type"),
        "owner.customerid",
        "first_day",
        "last_day",
        "active_days",
        "cost",
    )


def find_usage_gaps(usage: DataFrame) -> DataFrame:
    """Find date ranges without usage between each resource's first and last active days."""
    day = col("usagedate")
    monthly_masks = (
        _with_resource(usage.filter(day.isNotNull()))
        .groupBy("resource", month_start(day).alias("month"))
        .agg(_usage_days_bitmask().alias("days"))
    )
    # A run of active or inactive days starts wherever a bit differs from the previous one.
    # Only these transitions need to be sorted, not the days between them.
    transition_mask = col("days").bitwiseXOR(shiftleft("days", 1))
    offsets = monthly_masks.withColumn("offset", explode(sequence(lit(0), lit(31))))
    transitions = offsets.filter(bit_get(transition_mask, "offset") == 1).select(
        "resource",
        date_add("month", "offset").alias("gap_start"),
        (bit_get("days", "offset") == 1).alias("is_present"),
    )
    resource_window = Window.partitionBy("resource").orderBy("gap_start", "is_present")
    next_start = lead("gap_start").over(resource_window)
    intervals = transitions.withColumns(
        {
            "gap_end": date_sub(next_start, 1),
            "gap_days": datediff(next_start, "gap_start"),
        }
    )
    return intervals.filter(~col("is_present") & (col("gap_days") > 0)).drop(
        "is_present"
    )


def _with_resource(usage: DataFrame) -> DataFrame:
    return usage.filter(col("resourceuri") != "").withColumn(
        "resource", resource_name()
    )


def _usage_days_bitmask() -> Column:
    """Aggregate usage dates into a day-of-month bitmask, so a month shuffles as one row."""
    return bit_or(expr("shiftleft(1L, dayofmonth(usagedate) - 1)"))
