"""Price, discount and exchange rate reports derived from usage data."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, when

from billweave.functions.dates import utc_date
from billweave.functions.money import is_finite, sum_or_zero
from billweave.operators.frames import union_by_name
from billweave.operators.joins import join_lookup
from billweave.operators.sequences import value_runs
from billweave.runtime import materialize
from billweave.schemas import DOUBLE

_CURRENCY_PAIR = ("pricingcurrency", "billingcurrency")


def audit_usage_rating(usage: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Count rows with rating or currency conversion mismatches per month and subscription."""
    rating_cols = ("quantity", "effectiveunitprice", "pricingpretaxtotal")
    conversion_cols = ("pricingpretaxtotal", "pctobcexchangerate", "billingpretaxtotal")

    def exceeds_tolerance(amount_col: str, factor_col: str, total_col: str) -> Column:
        deviation = F.abs(col(amount_col) * col(factor_col) - col(total_col))
        return _all_finite(amount_col, factor_col, total_col) & (deviation > tolerance)

    return usage.groupBy("billing_month", "subscriptionid").agg(
        count("*").alias("row_count"),
        count_if(exceeds_tolerance(*rating_cols)).alias("misrated"),
        count_if(exceeds_tolerance(*conversion_cols)).alias("misconverted"),
        count_if(~_all_finite(*rating_cols, *conversion_cols)).alias("unchecked"),
    )


def credit_and_benefit_savings(usage: DataFrame) -> DataFrame:
    """Compute savings against list price by credit and benefit type, in billing currency."""
    is_priced = _all_finite(
        "quantity", "unitprice", "effectiveunitprice", "pctobcexchangerate"
    )

    def total_at_price(price: Column) -> Column:
        amount = col("quantity") * price * col("pctobcexchangerate")
        return sum_or_zero(when(is_priced, amount), DOUBLE)

    return usage.groupBy(
        "billing_month", "customerid", "credittype", "benefittype"
    ).agg(
        count("*").alias("row_count"),
        count_if(is_priced).alias("priced_rows"),
        total_at_price(col("unitprice")).alias("list_cost"),
        total_at_price(col("unitprice") - col("effectiveunitprice")).alias("savings"),
    )


def meter_price_history(usage: DataFrame) -> DataFrame:
    """Return each meter's periods of constant list price. Gaps in usage do not end a period."""
    priced = usage.dropna(subset=["meterid", "usagedate"]).filter(
        _all_finite("unitprice")
    )
    daily_prices = priced.groupBy("meterid", "usagedate").agg(
        F.max("unitprice").alias("unitprice")
    )
    return value_runs(daily_prices, "meterid", "usagedate", "unitprice").select(
        "meterid",
        col("first_seen").alias("first_day"),
        col("last_seen").alias("last_day"),
        "unitprice",
        col("previous_value").alias("previous_price"),
    )


def revalue_usage_at_daily_rate(usage: DataFrame) -> DataFrame:
    """Compare billed cost with the cost at the exchange rate effective on the usage date.

    As-of rates are precomputed in a lookup table keyed by currency pair and date. Usage rows are
    equi-joined to that table, which avoids sorting them by currency.
    """
    daily_rates = _rate_calendar(usage)
    usage_with_rates = join_lookup(
        usage,
        daily_rates,
        *_CURRENCY_PAIR,
        "usagedate",
        spread_by="billingpretaxtotal",
        how="left"
    )
    can_revalue = _all_finite("rate", "pricingpretaxtotal", "billingpretaxtotal")

    def sum_valid_amounts(amount: Column) -> Column:
        return sum_or_zero(when(can_revalue, amount), DOUBLE)

    return usage_with_rates.groupBy(
        "billing_month", "customerid", "billingcurrency"
    ).agg(
        count_if(can_revalue).alias("valued_rows"),
        count_if(~can_revalue).alias("unvalued_rows"),
        sum_valid_amounts(col("billingpretaxtotal")).alias("billed_cost"),
        sum_valid_amounts(col("pricingpretaxtotal") * col("rate")).alias(
            "revalued_cost"
        ),
    )


def _rate_calendar(usage: DataFrame) -> DataFrame:
    """Return the forward-filled ``rate`` per currency pair for each usage date and quote date."""
    keys = list(_CURRENCY_PAIR)
    rate = col("pctobcexchangerate")
    observed_rates = materialize(
        usage.dropna(subset=keys)
        .groupBy(
            *keys,
            "usagedate",
            utc_date(col("pctobcexchangeratedate")).alias("quoted_on")
        )
        .agg(F.max(when(is_finite(rate) & (rate > 0), rate)).alias("rate"))
    )
    quotes = observed_rates.select(*keys, col("quoted_on").alias("usagedate"), "rate")
    daily_rates = (
        union_by_name([quotes, observed_rates.select(*keys, "usagedate")])
        .dropna(subset=["usagedate"])
        .groupBy(*keys, "usagedate")
        .agg(F.max("rate").alias("rate"))
    )
    as_of_rate = last("rate", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("usagedate")
    )
    return daily_rates.select(*keys, "usagedate", as_of_rate.alias("rate"))


def _all_finite(*columns: str) -> Column:
    return reduce(and_, [is_finite(col(name)) for name in columns])
