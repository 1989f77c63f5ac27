"""Plans that run a model and log its evaluation metrics on holdout data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.models import customer_loss, environment_tags, forecast, segments
from billweave.plans.defaults import FORECAST_START, CHURN_SCORING_MONTH
from billweave.runtime import logger, materialize
from billweave.sources.tables import read_table


def forecast_customer_spend(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each customer's daily cost for the two weeks from ``start``."""
    usage_df = read_table(spark, data_dir, "daily_usage")
    forecast_df = materialize(forecast.forecast_customer_spend(usage_df, start))
    errors = forecast.forecast_errors(forecast_df, usage_df).first()
    logger.info("absolute errors on the two weeks held out: %s", errors.asDict())
    return forecast_df


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by service mix."""
    return segments.segment_customers(read_table(spark, data_dir, "daily_usage"))


def predict_customer_loss(
    spark: SparkSession, data_dir: str, month: str = CHURN_SCORING_MONTH
) -> DataFrame:
    """Score each active customer's churn risk (no longer billed three months after ``month``)."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    scores_df = customer_loss.predict_customer_churn(lines_df, month)
    logger.info("share of correctly ranked pairs: %s", customer_loss.roc_auc(scores_df))
    return scores_df


def suggest_environment_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each resource's environment tag, using the other resources as training data."""
    usage_df = read_table(spark, data_dir, "daily_usage")
    suggestions_df = materialize(environment_tags.suggest_environment_tags(usage_df))
    accuracy = environment_tags.suggestion_accuracy(suggestions_df).first()
    logger.info(
        "suggestions for tagged resources, each held out: %s", accuracy.asDict()
    )
    return suggestions_df
