"""Exact decimal arithmetic on amounts, so that totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    nullif,
    split,
    struct,
    try_multiply,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from billweave.schemas import AMOUNT, CENTS, COST, TOTAL

_INTEGER_DECIMAL = DecimalType(38, 0)
_UNITS_PER_CENT = 10 ** (AMOUNT.scale - CENTS.scale)


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def to_cents(amount: Column) -> Column:
    """Round a decimal to two places, with ties rounded away from zero."""
    return amount.cast(CENTS)


def exact_cost(pretax_total: Column) -> Column:
    """Cast a usage cost to a decimal with scale 6; null if the double cannot be represented."""
    return pretax_total.try_cast(COST)


def sum_or_zero(amount: Column, data_type: DataType = TOTAL) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount).cast(data_type), lit(0).cast(data_type))


def total_cost() -> Column:
    """Sum the exact cost of the usage rows in a group. Null and non-finite totals count as 0."""
    return sum_or_zero(exact_cost(col("billingpretaxtotal")), COST)


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Compute ``amount * part / total``, rounded half away from zero to two decimal places.

    Returns null if ``total`` is 0. Spark reduces the scale of high-precision products and
    quotients, which can turn a near tie into an exact tie and shift the result by a cent. Integer
    arithmetic avoids this double rounding.
    """

    def to_units(value: Column) -> Column:
        return (value.cast(TOTAL) * 10**AMOUNT.scale).cast(_INTEGER_DECIMAL)

    factors = (to_units(amount), to_units(part))
    divisor = nullif(to_units(total), lit(0))
    half_cent = lit(_UNITS_PER_CENT // 2)
    half_cents = coalesce(
        _integer_divide(try_multiply(*factors), try_multiply(divisor, half_cent)),
        _integer_divide(_long_divide_product(*factors, divisor), half_cent),
    )
    return to_cents(half_cents / 200)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating towards zero."""
    return ((dividend - dividend % divisor) / divisor).cast(_INTEGER_DECIMAL)


def _long_divide_product(left: Column, right: Column, divisor: Column) -> Column:
    """Like :func:`_integer_divide`, for a product ``left * right`` that would overflow a decimal.

    Uses long division, processing one digit of ``right`` at a time.
    """

    def step(acc: Column, digit: Column) -> Column:
        dividend = acc["rest"] * 10 + when(right < 0, -left).otherwise(left) * digit
        quotient = acc["quotient"] * 10 + _integer_divide(dividend, divisor)
        return struct(quotient.alias("quotient"), (dividend % divisor).alias("rest"))

    zero = lit(0).try_cast(_INTEGER_DECIMAL)
    digits = split(F.abs(right).cast("string"), "").cast("array<int>")
    initial = struct(zero, zero).cast(
        "struct<quotient: decimal(38,0), rest: decimal(38,0)>"
    )
    return aggregate(digits, initial, step)["quotient"]
