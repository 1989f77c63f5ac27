"""Spend commitment sizing based on historical usage."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    sort_array,
)
from pyspark.sql.types import DecimalType

from billweave.functions.money import to_cents, total_cost
from billweave.schemas import COST

# Benefit types whose usage is already covered by a prepaid commitment.
COMMITTED_BENEFITS = ("Reservation", "SavingsPlan")

_DEMAND = DecimalType(26, 6)


def size_usage_commitments(
    usage: DataFrame, start_date: date, end_date: date, discount: float | Decimal
) -> DataFrame:
    """Find the smallest daily ``commitment`` that minimizes cost per customer and meter category.

    A commitment is charged daily, less the ``discount`` (0.3 for 30%), and covers that day's
    on-demand cost up to the committed amount. An additional unit saves money if its utilization
    exceeds ``1 - discount``, so the optimum is a quantile of daily demand, selected by rank.
    """
    if end_date < start_date or not 0 <= discount <= 1:
        raise ValueError("the days must be in order, and the discount between 0 and 1")
    break_even_days = (1 - Decimal(str(discount))) * ((end_date - start_date).days + 1)
    keys = ["customerid", "metercategory"]
    demands = (
        usage.filter(col("usagedate").between(start_date, end_date))
        .filter(~col("benefittype").isin(*COMMITTED_BENEFITS).eqNullSafe(True))
        .dropna(subset=keys)
        .groupBy(*keys, "usagedate")
        .agg(greatest(total_cost(), lit(0)).cast(_DEMAND).alias("demand"))
        .groupBy(*keys)
        .agg(
            F.sum("demand").cast(COST).alias("on_demand_cost"),
            sort_array(collect_list("demand"), asc=False).alias("demands"),
        )
    )
    zero = lit(0).cast(_DEMAND)
    commitment = coalesce(get("demands", int(break_even_days)), zero)

    def add_covered_cost(acc: Column, demand: Column) -> Column:
        return (acc + least(demand, commitment)).cast(_DEMAND)

    savings = aggregate("demands", zero, add_covered_cost) - commitment * lit(
        break_even_days
    )
    return demands.select(
        *keys,
        "on_demand_cost",
        commitment.cast(COST).alias("commitment"),
        to_cents(savings).alias("savings"),
    )
