"""Customer spend on metered usage, aggregated by month, day and tag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    explode,
    get,
    grouping_id,
    inline_outer,
    last_day,
    least,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from billweave.functions.dates import month_start
from billweave.functions.money import sum_or_zero
from billweave.functions.usage import tag_pairs, tag_value
from billweave.operators.frames import with_null_row
from billweave.operators.joins import with_group_totals
from billweave.operators.usage import cost_summary, daily_cost
from billweave.runtime import materialize
from billweave.schemas import COST, COUNT

ROLLUP_LEVELS = ("billing_month", "customerid", "subscriptionid", "metercategory")


def usage_cost_rollup(usage: DataFrame) -> DataFrame:
    """Roll up row counts and cost with subtotals; ``depth`` is a row's number of grouping levels.

    Usage is pre-aggregated at the finest grain, so the rollup only expands the aggregated rows.
    """
    depth = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    return (
        with_null_row(cost_summary(usage, *ROLLUP_LEVELS))
        .rollup(*ROLLUP_LEVELS)
        .agg(depth.alias("depth"), *_measure_aggregations())
        .filter((col("row_count") > 0) | (col("depth") == 0))
        .select("depth", *ROLLUP_LEVELS, "row_count", "cost")
    )


def month_to_date_spend(usage: DataFrame) -> DataFrame:
    """Return each customer's daily cost, month-to-date cost and run-rate projection for the month.

    Days without usage are zero-filled, up to the latest usage date across all customers.
    """
    daily_costs = materialize(daily_cost(usage, "customerid"))
    latest_day = daily_costs.agg(F.max("usagedate")).scalar()
    day, month = col("usagedate"), col("month")
    customer_months = daily_costs.groupBy(
        "customerid", month_start(day).alias("month")
    ).agg(map_from_entries(collect_list(struct(day, "day_cost"))).alias("costs"))
    calendar = customer_months.withColumn(
        "end", least(last_day(month), latest_day)
    ).withColumn("usagedate", explode(sequence(month, col("end"))))
    day_cost = coalesce(try_element_at("costs", day), lit(0).cast(COST))
    running_cost = F.sum(day_cost).over(
        Window.partitionBy("customerid", month).orderBy(day)
    )
    forecast = running_cost.cast("double") * dayofmonth(last_day(day)) / dayofmonth(day)
    return calendar.select(
        "customerid",
        day,
        day_cost.alias("day_cost"),
        running_cost.alias("running_cost"),
        forecast.alias("projected_cost"),
    )


def detect_spend_spikes(
    usage: DataFrame, history_days: int = 28, min_history: int = 14
) -> DataFrame:
    """Find days on which a subscription's spend is far above its rolling baseline.

    A day is a spike when its cost exceeds both twice the trailing median and that median plus
    five median absolute deviations. Using medians prevents one spike from masking the next.
    """

    def lower_median(values: Column) -> Column:
        return get(sort_array(values), shiftright(size("history") - 1, 1))

    window = Window.partitionBy("subscriptionid").orderBy(unix_date("usagedate"))
    history = collect_list("day_cost").over(window.rangeBetween(-history_days, -1))
    cost = col("day_cost")
    baseline = col("baseline")
    return (
        daily_cost(usage, "subscriptionid")
        .withColumn("history", history)
        .filter(size("history") >= min_history)
        .withColumn("baseline", lower_median(col("history")))
        .filter(cost > baseline * 2)
        .withColumn(
            "spread", lower_median(transform("history", lambda c: F.abs(c - baseline)))
        )
        .filter(cost > baseline + col("spread") * 5)
        .drop("history")
    )


def cost_by_tag(usage: DataFrame) -> DataFrame:
    """Aggregate row counts and cost by billing month, customer and tag.

    A row counts in full under each of its tags. Usage is pre-aggregated by raw tag string, so
    each string is parsed once per customer and month.
    """
    raw_tag_costs = cost_summary(usage, "billing_month", "customerid", "tags")
    exploded_tags = raw_tag_costs.select("*", inline_outer(tag_pairs(col("tags"))))
    groups = exploded_tags.groupBy(
        "billing_month", "customerid", "tag_key", "tag_value"
    )
    return groups.agg(*_measure_aggregations())


def allocate_untagged_cost(usage: DataFrame, tag: str = "costcenter") -> DataFrame:
    """Allocate each customer's untagged monthly cost to its cost centres, pro rata by direct cost.

    If no cost centre has a positive cost, the untagged cost stays on a row with a null cost centre.
    """
    keys = ["billing_month", "customerid"]
    cost_centres = (
        cost_summary(usage, *keys, "tags")
        .groupBy(*keys, tag_value(col("tags"), tag).alias("costcenter"))
        .agg(F.sum("cost").alias("cost"))
    )
    cost = col("cost")
    is_tagged = col("costcenter").isNotNull()
    is_eligible = is_tagged & (cost > 0)
    costs_with_totals = with_group_totals(
        materialize(cost_centres),
        keys,
        sum_or_zero(when(~is_tagged, cost), COST).cast("double").alias("untagged"),
        F.sum(when(is_eligible, cost)).cast("double").alias("basis"),
        spread_by="costcenter",
    )
    allocated_cost = (
        when(is_eligible, col("untagged") * cost.cast("double") / col("basis"))
        .when(is_tagged, 0.0)
        .otherwise(col("untagged"))
    )
    return costs_with_totals.filter(is_tagged | col("basis").isNull()).select(
        *keys,
        "costcenter",
        when(is_tagged, cost).otherwise(lit(0).cast(COST)).alias("direct_cost"),
        allocated_cost.alias("allocated_cost"),
    )


def _measure_aggregations() -> list[Column]:
    measures = {"row_count": COUNT, "cost": COST}
    return [
        sum_or_zero(col(name), dtype).alias(name) for name, dtype in measures.items()
    ]
