"""Attribute a month-over-month cost change to the usage slices that best explain it.

A *slice* filters on any combination of customer, service, region, meter and one tag. Its score
is its squared cost change divided by its cost across both months. This favours large,
concentrated changes: a new resource outranks the large, stable customer that it belongs to.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    inline,
    lit,
    lower,
    struct,
    transform,
    try_divide,
    when,
)

from billweave import periods
from billweave.functions.money import exact_cost, sum_or_zero
from billweave.functions.usage import tag_pairs
from billweave.operators.frames import union_by_name
from billweave.runtime import materialize
from billweave.schemas import COST, TEXT

DIMENSIONS = ("customerid", "service", "region", "meterid")
_COSTS = ("prev_cost", "curr_cost")
_SHORTLIST = 500


def explain_spend_change(usage: DataFrame, month: str, count: int = 5) -> DataFrame:
    """Return up to ``count`` slices explaining a ``yyyy-MM`` month's cost change, plus a residual.

    Each step greedily selects the highest-scoring slice and excludes its usage, so no cost is
    double-counted and ``change`` (later minus earlier) sums to the total change. A null dimension
    means the slice does not filter on it. The last row, with all dimensions null, is the residual.
    """
    remaining = materialize(_aggregate_by_dimensions(usage, month))
    slices: list[Row] = []
    while len(slices) < count and (
        best := _find_best_slice(_prune_dimension_values(remaining))
    ):
        slices.append(best)
        in_slice = (
            lit(True) if best["tag"] is None else array_contains("tags", best["tag"])
        )
        for name in DIMENSIONS:
            if best[name] is not None:
                in_slice &= col(name).eqNullSafe(best[name])
        remaining = remaining.filter(~in_slice)

    one_row = usage.sparkSession.range(1, numPartitions=1)
    slice_dfs = [
        one_row.select(
            *[lit(best[name]).cast(TEXT).alias(name) for name in (*DIMENSIONS, "tag")],
            *[lit(best[name]).cast(COST).alias(name) for name in _COSTS],
        )
        for best in slices
    ]
    residual = remaining.agg(
        *[lit(None).cast(TEXT).alias(name) for name in (*DIMENSIONS, "tag")],
        *[sum_or_zero(col(name), COST).alias(name) for name in _COSTS],
    )
    steps = union_by_name(
        df.select(lit(i).alias("step"), "*")
        for i, df in enumerate([*slice_dfs, residual], 1)
    )
    return steps.withColumn("change", col("curr_cost") - col("prev_cost"))


def _aggregate_by_dimensions(usage: DataFrame, month: str) -> DataFrame:
    """Aggregate both months' cost into one cell per combination of dimensions and ``tags``."""
    curr_month = periods.first_day(month)
    prev_month = periods.first_day(periods.month_before(curr_month))
    cost = exact_cost(col("billingpretaxtotal"))
    billing_month = col("billing_month")
    cells = (
        usage.filter(billing_month.isin(prev_month, curr_month))
        .groupBy(
            "customerid",
            lower("consumedservice").alias("service"),
            lower("resourcelocation").alias("region"),
            "meterid",
            "tags",
        )
        .agg(
            sum_or_zero(when(billing_month == lit(prev_month), cost), COST).alias(
                "prev_cost"
            ),
            sum_or_zero(when(billing_month == lit(curr_month), cost), COST).alias(
                "curr_cost"
            ),
        )
    )
    tag_labels = transform(
        tag_pairs(col("tags")),
        lambda tag: concat_ws("=", tag["tag_key"], tag["tag_value"]),
    )
    return cells.withColumns(
        {
            "tags": coalesce(array_distinct(tag_labels), array()),
            "size": F.abs("prev_cost") + F.abs("curr_cost"),
        }
    )


def _signed_score() -> Column:
    change = (col("curr_cost") - col("prev_cost")).cast("double")
    return try_divide(change * F.abs(change), col("size").cast("double"))


def _measure_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in (*_COSTS, "size")]


def _prune_dimension_values(cells: DataFrame) -> DataFrame:
    """Null out values that cannot be part of the best slice, then re-aggregate the cells.

    By the Cauchy-Schwarz inequality, the score of a slice that filters on a value is bounded by
    the summed scores of that value's increasing or decreasing cells, whichever is greater. Values
    whose upper bound is below a known score are pruned, which removes nearly all customers and
    tags. If the candidates fill the shortlist, the cells are returned unchanged. Pruning does not
    affect which slice is selected.
    """

    def to_struct(dimension: str, value: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), value.alias("value"))

    dimension_values = concat(
        array(*[to_struct(name, col(name)) for name in DIMENSIONS]),
        transform("tags", lambda tag: to_struct("tags", tag)),
    )
    pos_sum, neg_sum = (
        F.sum(greatest(sign * _signed_score(), lit(0.0))) for sign in (1, -1)
    )
    shortlist = (
        cells.select(*_COSTS, "size", inline(dimension_values))
        .dropna(subset=["value"])
        .groupBy("dimension", "value")
        .agg(*_measure_aggregations(), greatest(pos_sum, neg_sum).alias("bound"))
        .withColumn("score", F.abs(_signed_score()))
        .orderBy(desc("bound"))
        .take(_SHORTLIST)
    )
    # Leave a margin for floating-point error when summing doubles.
    threshold = 0.999 * max((row["score"] or 0.0 for row in shortlist), default=0.0)
    candidates = [row for row in shortlist if row["bound"] >= threshold]
    if len(candidates) == _SHORTLIST:
        return cells

    def is_candidate(dimension: str, value: Column) -> Column:
        return value.isin(
            [row["value"] for row in candidates if row["dimension"] == dimension]
        )

    pruned_dims = [
        when(is_candidate(dim, col(dim)), col(dim)).alias(dim) for dim in DIMENSIONS
    ]
    pruned_tags = F.filter("tags", lambda tag: is_candidate("tags", tag)).alias("tags")
    pruned_cells = cells.select(*pruned_dims, pruned_tags, *_COSTS, "size")
    return pruned_cells.groupBy(*DIMENSIONS, "tags").agg(*_measure_aggregations())


def _find_best_slice(cells: DataFrame) -> Row | None:
    """Return the highest-scoring slice, or ``None`` if no slice's cost changed.

    Tied slices usually cover the same usage, so the most specific one is preferred.
    """
    # Expand each cell into every slice that contains it, using null as a wildcard.
    slices = cells.withColumn("tag", explode(array_append("tags", None)))
    for name in DIMENSIONS:
        slices = slices.withColumn(
            name, explode(array_distinct(array(name, lit(None))))
        )
    keys = [*DIMENSIONS, "tag"]
    filter_count = sum(col(name).isNotNull().cast("int") for name in keys)
    score = F.abs(_signed_score())
    return (
        slices.filter(filter_count > 0)
        .groupBy(*keys)
        .agg(*_measure_aggregations())
        .filter(score > 0)
        .orderBy(desc(score), desc(filter_count), *keys)
        .first()
    )
