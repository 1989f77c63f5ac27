"""Short-term forecast of each customer's daily usage cost.

Cloud spend differs between weekdays and weekends, shifts as resources are added or removed, and has
one-day spikes. The median of the last few days of the same type (weekday or weekend) tracks level
shifts, is robust to spikes, and needs one aggregation and no model fitting.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    weekday,
    when,
)

from billweave.functions.money import is_finite, sum_or_zero
from billweave.schemas import DOUBLE

HISTORY_DAYS = 28
HORIZON_DAYS = 14
RECENT_DAYS_PER_DAY_TYPE = 3

_SATURDAY = 5


def forecast_customer_spend(
    usage: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily ``forecast`` from ``start``, using only the preceding four weeks.

    Only customers with usage in those weeks are included. ``baseline`` is their mean daily cost.
    """
    history = [start - timedelta(days=lag) for lag in range(1, HISTORY_DAYS + 1)]

    def recent_median(weekend: bool) -> Column:
        matching_days = [
            day for day in history if (day.weekday() >= _SATURDAY) == weekend
        ]
        costs = [
            sum_or_zero(when(col("usagedate") == lit(day), col("actual")), DOUBLE)
            for day in matching_days[:RECENT_DAYS_PER_DAY_TYPE]
        ]
        return greatest(sort_array(array(*costs))[len(costs) // 2], lit(0.0))

    levels = (
        _actual_cost(usage, history[-1], history[0])
        .groupBy("customerid")
        .agg(
            (F.sum("actual") / HISTORY_DAYS).alias("baseline"),
            recent_median(weekend=False).alias("weekday_level"),
            recent_median(weekend=True).alias("weekend_level"),
        )
    )
    horizon = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    is_weekend = weekday("usagedate") >= _SATURDAY
    level = when(is_weekend, col("weekend_level")).otherwise(col("weekday_level"))
    return levels.withColumn("usagedate", explode(horizon)).select(
        "customerid", "usagedate", "baseline", level.alias("forecast")
    )


def forecast_errors(forecast: DataFrame, usage: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    start, end = forecast.agg(F.min("usagedate"), F.max("usagedate")).first()
    joined = forecast.join(
        _actual_cost(usage, start, end), ["customerid", "usagedate"], "left"
    )
    actual = coalesce("actual", lit(0.0))
    return joined.agg(
        F.sum(F.abs(col("forecast") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("baseline") - actual)).alias("baseline_error"),
    )


def _actual_cost(usage: DataFrame, start: date | None, end: date | None) -> DataFrame:
    cost = col("billingpretaxtotal")
    filtered = usage.filter(
        col("customerid").isNotNull() & col("usagedate").between(start, end)
    )
    actual = sum_or_zero(when(is_finite(cost), cost), DOUBLE).alias("actual")
    return filtered.groupBy("customerid", "usagedate").agg(actual)
