"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from billweave.functions.money import is_finite
from billweave.functions.usage import non_empty, resource_name
from billweave.operators.frames import with_null_row
from billweave.schemas import TEXT, USAGE

SKETCH_PRECISION = 14
"""HyperLogLog precision: 2^14 registers, at most 8 KB per sketch, with a 0.8% standard error."""

QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``; the relative rank error is at most ``1 / accuracy``."""

# Grain labels for the cube by month and meter category, indexed by grouping ID.
_GRAINS = ["month_category", "month", "category", "all"]


def activity_sketches(usage: DataFrame) -> DataFrame:
    """Count rows and build HLL sketches of resources and subscriptions per month and category."""
    subscription = non_empty(col("subscriptionid"))
    return usage.groupBy("billing_month", "metercategory").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(resource_name(), SKETCH_PRECISION).alias("resources"),
        hll_sketch_agg(subscription, SKETCH_PRECISION).alias("subscriptions"),
    )


def estimate_active_resources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct resources and subscriptions by month, by category, by both and overall.

    Requires only the output of :func:`activity_sketches`. Filter the sketches by month to get
    estimates for a specific period.
    """
    keys = ["billing_month", "metercategory"]
    return (
        with_null_row(sketches)
        .cube(*keys)
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("resources")).alias("resources"),
            hll_sketch_estimate(hll_union_agg("subscriptions")).alias("subscriptions"),
        )
        .filter((col("row_count") > 0) | (col("grain") == "all"))
        .select("grain", *keys, "row_count", "resources", "subscriptions")
    )


def approx_cost_quantiles(usage: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of row cost per month and meter category."""
    cost = col("billingpretaxtotal")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(cost, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        usage.filter(is_finite(cost))
        .groupBy("billing_month", "metercategory")
        .agg(
            count("*").alias("row_count"),
            F.min(cost).alias("min_cost"),
            F.max(cost).alias("max_cost"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def profile_usage_columns(usage: DataFrame) -> DataFrame:
    """Compute null, empty and approximate distinct counts per month and exported column.

    All columns are profiled in a single pass and unpivoted only after aggregation.
    """

    def profile_column(name: str) -> Column:
        value = col(name)
        empty = (
            count_if(value == "")
            if USAGE[name].dataType == TEXT
            else lit(0).cast("long")
        )
        # Hash values first: HLL sketches ignore empty strings and do not support doubles or dates.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            empty.alias("empty_count"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    profiles = array(
        *[profile_column(name) for name in USAGE.names if name != "billing_month"]
    )
    monthly_profiles = usage.groupBy("billing_month").agg(profiles.alias("profiles"))
    return monthly_profiles.select("billing_month", inline("profiles"))
