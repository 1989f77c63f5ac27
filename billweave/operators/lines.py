"""Projections and predicates on invoice lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    sequence,
)

from billweave.functions.dates import (
    is_charge_time,
    leading_date,
    parse_leading_month,
    month_label,
    month_start,
    months_apart,
)
from billweave.operators.frames import unique_column_names
from billweave.runtime import collect_bounded, id_block, spread
from billweave.schemas import MAX_FIELDS

# Free-text and nested fields excluded from the accounting extracts.
DESCRIPTIVE_FIELDS = ("priceAdjustmentDescription", "attributes", "productQualifiers")

# Charge types that cover a full subscription billing cycle.
RECURRING_CHARGE_TYPES = ("new", "cycleCharge", "renew")

SUBSCRIPTION_DATES = ("subscriptionstartdate", "subscriptionenddate")

# Columns that exports add to lines.
_EXPORT_LABELS = ("billing_month", "export_name", "invoice", "month_label", "period")


def is_recurring() -> Column:
    """Return whether a line covers a full billing cycle. Never null."""
    return coalesce(col("chargetype").isin(*RECURRING_CHARGE_TYPES), lit(False))


def has_charge_date() -> Column:
    """Return whether a line has a non-empty charge start date. Never null."""
    start = col("chargestartdate")
    return start.isNotNull() & (start != "")


def has_bad_charge_date() -> Column:
    """Return whether a line's charge start date is present but invalid. Never null."""
    return has_charge_date() & ~is_charge_time(col("chargestartdate"))


def repartition_by_invoice(lines: DataFrame) -> DataFrame:
    """Repartition lines to write on all cores without splitting an invoice into small files."""
    return spread(lines, "invoiceid", id_block("line_id"))


def drop_descriptive_fields(lines: DataFrame) -> DataFrame:
    """Drop any ``DESCRIPTIVE_FIELDS`` columns that are present."""
    return lines.drop(*[field.lower() for field in DESCRIPTIVE_FIELDS])


def flatten_other_fields(lines: DataFrame) -> DataFrame:
    """Flatten the ``other_fields`` map into one string column per distinct key."""
    distinct_keys = lines.select(explode(map_keys("other_fields"))).distinct()
    keys = sorted(
        key
        for (key,) in collect_bounded(distinct_keys, MAX_FIELDS, "undeclared fields")
    )
    declared = lines.drop("other_fields").columns

    def get_value(key: str) -> Column:
        value = col("other_fields")[key]
        return coalesce(value["text_value"], value["json_value"])

    names = unique_column_names(keys, [*declared, *_EXPORT_LABELS])
    return lines.select(
        *declared, *[get_value(key).alias(name) for key, name in names.items()]
    )


def stamp_billing_month(df: DataFrame, month: date) -> DataFrame:
    """Set ``billing_month`` to ``month`` on every row, regardless of the row's own dates."""
    return df.withColumn("billing_month", lit(month))


def default_subscription_dates(lines: DataFrame) -> DataFrame:
    """Fill null or missing subscription dates with an empty string."""
    empty = lit("")
    return lines.withColumns(
        {
            name: coalesce(name, empty) if name in lines.columns else empty
            for name in SUBSCRIPTION_DATES
        }
    )


def with_charge_month(lines: DataFrame) -> DataFrame:
    """Add ``billing_month`` and ``month_label``, derived from the charge start date."""
    with_month = lines.withColumn(
        "billing_month", parse_leading_month(col("chargestartdate"))
    )
    return with_month.withColumn("month_label", month_label(col("billing_month")))


def with_charge_span(lines: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, keeping only lines that cover at least one day."""
    spans = lines.withColumns(
        {
            "first_day": leading_date(col("chargestartdate")),
            "last_day": leading_date(col("chargeenddate")),
        }
    )
    return spans.filter(col("first_day") <= col("last_day"))


def explode_service_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per calendar month it overlaps, as ``service_month``."""
    start, end = col("first_day"), col("last_day")
    exploded = spans.withColumn(
        "_step", explode(sequence(lit(0), months_apart(end, start)))
    )
    month = add_months(month_start(start), col("_step"))
    return exploded.withColumn("service_month", month).drop("_step")
