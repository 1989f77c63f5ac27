"""Predict each customer's risk of churning (no longer being billed) within a few months.

Activity declines before churn: customers remove seats, cancel subscriptions and stop adding seats.
A logistic regression is trained on these signals from earlier months whose outcome is already
known, so the features use no data after the scoring month.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log1p

from billweave import periods
from billweave.functions.dates import leading_date, months_apart
from billweave.operators.lines import is_recurring
from billweave.runtime import materialize

HORIZON_MONTHS = 3
RECENT_MONTHS = 3

RISK_DECIMALS = 4
"""Further digits are floating-point noise from summation order and would vary between runs."""

_EVENT_TYPES = (
    "addQuantity",
    "removeQuantity",
    "cancelImmediate",
    "customerCredit",
    "usage",
)


def predict_customer_churn(lines: DataFrame, month: str) -> DataFrame:
    """Predict the churn ``risk`` of each customer with a charge in the ``yyyy-MM`` month.

    ``lost`` is the outcome observed in ``lines``: no charge three or more months later.
    """
    activity = materialize(_monthly_activity(lines, month))
    age = col("age")
    by_customer = Window.partitionBy("customerid")
    snapshots = materialize(
        activity.withColumn("lost", F.max(age).over(by_customer) < HORIZON_MONTHS)
        .filter(age <= 0)
        .select(
            "customerid",
            "age",
            "lost",
            (F.max(age).over(by_customer) < age + HORIZON_MONTHS)
            .cast("double")
            .alias("label"),
            array(*_churn_features()).alias("signs"),
        )
    ).withColumn("features", array_to_vector("signs"))
    training = snapshots.filter(age <= -HORIZON_MONTHS)
    current = snapshots.filter(age == 0)

    churn_rate = training.agg(avg("label")).first()[0] or 0.0
    if 0 < churn_rate < 1:
        model = LogisticRegression(regParam=0.01, maxIter=30).fit(training)
        scored = model.transform(current).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = current.withColumn("risk", lit(churn_rate))
    return scored.select(
        "customerid", "lost", F.round("risk", RISK_DECIMALS).alias("risk")
    )


def roc_auc(scores: DataFrame) -> float | None:
    """Compute ROC AUC: the fraction of (churned, retained) pairs that ``risk`` ranks correctly.

    Ties count as half. Only the counts per rounded risk are collected, at most 10,001 rows.
    """
    churned = col("lost")
    counts = scores.groupBy(F.round("risk", RISK_DECIMALS)).agg(
        count_if(churned), count_if(~churned)
    )
    positives = negatives = concordant = 0
    for _, bin_positives, bin_negatives in sorted(counts.collect()):
        concordant += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return concordant / (positives * negatives) if positives and negatives else None


def _monthly_activity(lines: DataFrame, month: str) -> DataFrame:
    """Count lines per customer and ``age``, the charge month's offset from the scoring month."""
    age = months_apart(
        leading_date(col("chargestartdate")), lit(periods.first_day(month))
    )
    return (
        lines.groupBy("customerid", age.alias("age"))
        .agg(
            count("*").alias("lines"),
            count_if(is_recurring()).alias("recurring"),
            *[
                count_if(col("chargetype") == event).alias(event)
                for event in _EVENT_TYPES
            ],
        )
        .dropna(subset=["customerid", "age"])
    )


def _churn_features() -> list[Column]:
    """Build the features for each customer and month, using only that month and earlier ones."""
    history_window = Window.partitionBy("customerid").orderBy("age")
    recent_window = history_window.rangeBetween(1 - RECENT_MONTHS, 0)
    features = [
        log1p("lines"),
        (col("recurring") + 1) / (F.max("recurring").over(history_window) + 1),
    ]
    for event in _EVENT_TYPES:
        features.append(col(event) / col("lines"))
        features.append(
            F.sum(event).over(recent_window) / F.sum("lines").over(recent_window)
        )
    return features
