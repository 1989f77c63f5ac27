"""Subscription analytics: seat history and credit-to-charge matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from billweave.functions.dates import leading_date, month_start
from billweave.operators import lines as line_ops
from billweave.operators.joins import join_lookup
from billweave.operators.sequences import with_running_total
from billweave.runtime import materialize
from billweave.schemas import SUBTOTAL, TOTAL

# Charge types that add or remove seats for the rest of a billing cycle.
SEAT_CHANGE_TYPES = ("addQuantity", "removeQuantity", "cancelImmediate")

_PRODUCT_KEYS = ["subscriptionid", "skuname"]


def billed_seat_history(lines: DataFrame) -> DataFrame:
    """Return maximal contiguous billed date ranges with constant ``seats`` per subscription and SKU.

    ``seat_change`` is relative to the previous range, even across unbilled gaps. Lines are first
    aggregated into daily deltas, so each window partition has at most one row per day.
    """

    def make_event(day: Column, sign: int) -> Column:
        seats = (col("quantity") * sign).cast(SUBTOTAL)
        return struct(day.alias("day"), seats.alias("seats"), lit(sign).alias("spans"))

    seat_lines = lines.filter(
        line_ops.is_recurring() | col("chargetype").isin(*SEAT_CHANGE_TYPES)
    )
    events = array(
        make_event(col("first_day"), 1), make_event(date_add("last_day", 1), -1)
    )
    daily_deltas = (
        line_ops.with_charge_span(
            seat_lines.dropna(subset=[*_PRODUCT_KEYS, "quantity"])
        )
        .select(*_PRODUCT_KEYS, inline(events))
        .groupBy(*_PRODUCT_KEYS, "day")
        .agg(F.sum("seats").alias("added"), F.sum("spans").alias("opened"))
    )
    window = Window.partitionBy(*_PRODUCT_KEYS).orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "seats": F.sum("added").over(window).cast(SUBTOTAL),
            "open": F.sum("opened").over(window),
        }
    )
    is_billing_boundary = (col("open") == col("opened")) | (col("open") == 0)
    intervals = (
        running_totals.filter((col("added") != 0) | is_billing_boundary)
        .withColumn("last_day", date_sub(lead("day").over(window), 1))
        .filter(col("open") > 0)
    )
    return intervals.select(
        *_PRODUCT_KEYS,
        col("day").alias("first_day"),
        "last_day",
        col("seats").cast(TOTAL),
        (col("seats") - lag("seats").over(window)).cast(TOTAL).alias("seat_change"),
    )


def match_credits_to_charges(lines: DataFrame) -> DataFrame:
    """Match each credit to the charge it refunds and compute that charge's ``remaining`` balance.

    A matching charge has the same subscription and SKU and covers the credit's start date. Ties
    are broken by latest start date, then earliest landed line. ``status`` is ``covered``,
    ``exceeded`` or ``unmatched``. Credit dates and charge spans are deduplicated before the join
    to avoid fan-out from repeated lines.
    """
    credits = lines.filter(col("subtotal") < 0).withColumn(
        "day", leading_date(col("chargestartdate"))
    )
    is_charge = line_ops.is_recurring() | (col("chargetype") == "usage")
    charge = struct(
        (-unix_date("first_day")).alias("recency"),
        col("line_id").alias("charge_line_id"),
        col("invoiceid").alias("charge_invoiceid"),
        col("subtotal").alias("charged"),
    )
    charge_spans = (
        line_ops.with_charge_span(lines.filter(is_charge & (col("subtotal") > 0)))
        .groupBy(*_PRODUCT_KEYS, "first_day", "last_day")
        .agg(F.min(charge).alias("charge"))
    )
    days = credits.select(
        *_PRODUCT_KEYS, "day", month_start(col("day")).alias("service_month")
    )
    charge_lookup = (
        days.distinct()
        .join(
            line_ops.explode_service_months(charge_spans),
            [*_PRODUCT_KEYS, "service_month"],
        )
        .filter(col("day").between(col("first_day"), col("last_day")))
        .groupBy(*_PRODUCT_KEYS, "day")
        .agg(F.min("charge").alias("charge"))
    )
    credit_columns = ["line_id", "invoiceid", "customerid", "subtotal"]
    joined = materialize(
        join_lookup(
            credits,
            materialize(charge_lookup),
            *_PRODUCT_KEYS,
            "day",
            spread_by="line_id",
            how="left",
        ).select(
            *credit_columns,
            "charge.*",
            col("subtotal").cast(SUBTOTAL).alias("credited"),
        )
    )
    is_matched = col("charge_line_id").isNotNull()
    matched = with_running_total(
        joined.filter(is_matched), ["charge_line_id"], ["line_id"], "credited"
    )
    balance = (col("charged") + col("running")).cast(TOTAL)
    status = (
        when(balance < 0, "exceeded").when(is_matched, "covered").otherwise("unmatched")
    )
    return matched.unionByName(
        joined.filter(~is_matched), allowMissingColumns=True
    ).select(
        *credit_columns,
        "charge_line_id",
        "charge_invoiceid",
        balance.alias("remaining"),
        status.alias("status"),
    )
