"""Tests for the models: holdout accuracy, target leakage and very small inputs."""

import logging
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from billweave.models import customer_loss, environment_tags, forecast, segments
from billweave.plans import models
from billweave.sources.tables import read_table
from tests.builders import line, collect_sorted_rows, table, usage
from tests.comparison import run_sql

START = date(2024, 9, 1)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def test_forecast_beats_mean_baseline_on_holdout_weeks(spark, data_dir):
    usage_df = read_table(spark, data_dir, "daily_usage")
    forecast_df = forecast.forecast_customer_spend(usage_df, START)
    errors = forecast.forecast_errors(forecast_df, usage_df).first()
    assert errors.forecast_error <= 0.9 * errors.baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    history = [START - timedelta(days=days_ago) for days_ago in range(1, 29)]
    rows = [usage(str(day), 1 if day.weekday() >= 5 else 8) for day in history]
    rows += [
        usage("2024-08-30", 112),
        usage("2024-08-29", float("nan")),
        usage("2024-09-01", 500),
    ]
    rows += [usage(str(day), -1, customerid="refunded") for day in history]
    rows += [
        usage("2024-08-03", customerid="gone"),
        usage("2024-08-30", customerid=None),
    ]
    forecast_df = forecast.forecast_customer_spend(
        table(spark, "daily_usage", rows), START, horizon_days=2
    )
    monday = date(2024, 9, 2)
    assert collect_sorted_rows(forecast_df) == [
        ("c", START, 10, 1),
        ("c", monday, 10, 8),
        ("refunded", START, -1, 0),
        ("refunded", monday, -1, 0),
    ]


def test_segments_are_compact_with_correct_centroid_distances(spark, data_dir):
    query = """SELECT customerid, metercategory, sum(billingpretaxtotal) AS cost FROM daily_usage
               WHERE billingpretaxtotal > 0 GROUP BY ALL"""
    costs = run_sql(query, data_dir).to_pandas().dropna()
    matrix = costs.pivot(
        index="customerid", columns="metercategory", values="cost"
    ).fillna(0)
    result = segments.segment_customers(
        read_table(spark, data_dir, "daily_usage")
    ).toPandas()
    assert sorted(result.customerid) == sorted(matrix.index)

    profiles = (
        matrix.loc[result.customerid].to_numpy() / result.total_cost.to_numpy()[:, None]
    )
    centroids = np.array(
        [profiles[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(profiles.sum(axis=1), 1)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    costs = {"a": 1, "b": 5}
    rows = [
        usage(None, costs[name], customerid=name, metercategory="Disk")
        for name in costs
    ]
    refund = usage(None, -1, metercategory="Disk")
    segments_df = segments.segment_customers(
        table(spark, "daily_usage", [*rows, refund])
    )
    assert collect_sorted_rows(segments_df) == [("a", 1, 0, 0), ("b", 5, 0, 0)]
    assert segments.segment_customers(table(spark, "daily_usage", [refund])).isEmpty()


def test_segmentation_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(segments, "_TOLERANCE", 0)
    rows = [usage(None, customerid=name, metercategory=name) for name in "abc"]
    assert (
        segments.segment_customers(table(spark, "daily_usage", rows), 2, 1).count() == 3
    )
    assert "had not converged after 1 iterations" in caplog.text


def test_churn_risk_meets_auc_threshold_without_leaking_future_data(spark, data_dir):
    lines_df = read_table(spark, data_dir, "invoice_lines")
    scores_df = customer_loss.predict_customer_churn(lines_df, "2024-05")
    risks_by_label = scores_df.toPandas().groupby("lost").risk.apply(np.array)
    pairwise_diffs = risks_by_label[True][:, None] - risks_by_label[False]
    auc = (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2
    assert auc >= 0.75
    assert customer_loss.roc_auc(scores_df) == pytest.approx(auc)

    point_in_time_df = customer_loss.predict_customer_churn(
        lines_df.where("chargestartdate < '2024-06'"), "2024-05"
    )
    assert collect_sorted_rows(
        point_in_time_df, "customerid", "risk"
    ) == collect_sorted_rows(scores_df, "customerid", "risk")


def test_churn_risk_is_zero_without_history(spark):
    starts = [
        ("a", "2024-05-31"),
        ("a", "2024-08-01"),
        ("b", "2024-05-01"),
        ("b", "2024-07-31"),
    ]
    starts += [("c", "2024-05"), (None, "2024-05-01")]
    lines_df = table(
        spark,
        "invoice_lines",
        [line(customerid=c, chargestartdate=s) for c, s in starts],
    )
    scores_df = customer_loss.predict_customer_churn(lines_df, "2024-05")
    assert collect_sorted_rows(scores_df) == [("a", False, 0), ("b", True, 0)]


def test_tag_suggestions_beat_majority_class_baseline(spark, data_dir):
    suggestions_df = environment_tags.suggest_environment_tags(
        read_table(spark, data_dir, "daily_usage")
    )
    rows = suggestions_df.collect()
    label_counts = Counter(row.known_env for row in rows if row.known_env)
    assert all(
        row.suggested_env in label_counts and 0 < row.confidence < 1 for row in rows
    )
    accuracy = (
        sum(row.suggested_env == row.known_env for row in rows) / label_counts.total()
    )
    assert accuracy >= max(label_counts.values()) / label_counts.total() + 0.15
    metrics = environment_tags.suggestion_accuracy(suggestions_df).first()
    assert metrics.accuracy == pytest.approx(accuracy)


def test_existing_resource_tag_does_not_leak_into_its_suggestion(spark):
    def get_suggestion(own_tag, other_tags):
        env_by_resource = {"/resourceGroups/rg-lab/own": own_tag, **other_tags}
        rows = [
            usage(None, resourceuri=path, tags=f'{{"env": "{env}"}}')
            for path, env in env_by_resource.items()
        ]
        result_df = environment_tags.suggest_environment_tags(
            table(spark, "daily_usage", rows)
        )
        return collect_sorted_rows(
            result_df.where(col("resource").endswith("own")),
            "suggested_env",
            "confidence",
        )

    others = {
        f"/resourceGroups/rg-lab/{n}": env
        for n, env in enumerate(["DEV", "dev", "test"])
    }
    others |= {"/resourceGroups/rg-live/9": "prod"}
    for own_tag in ["test", "dev", ""]:
        assert get_suggestion(own_tag, others) == [("dev", 0.6)]
    assert get_suggestion("prod", {}) == [(None, None)]


@pytest.mark.parametrize(
    ("plan", "parameters", "reported"),
    [
        (
            models.forecast_customer_spend,
            {"start": date(2024, 7, 15)},
            "forecast_error",
        ),
        (models.predict_customer_loss, {"month": "2024-02"}, "correctly ranked pairs"),
        (models.suggest_environment_tags, {}, "accuracy"),
        (models.segment_customers, {}, ""),
    ],
)
def test_models_return_finite_results_on_edge_case_tables(
    spark, table_folders, caplog, plan, parameters, reported
):
    caplog.set_level(logging.INFO, "billweave")
    floats = (
        plan(spark, table_folders["awkward"], **parameters)
        .toPandas()
        .select_dtypes(float)
    )
    assert len(floats) and np.isfinite(floats).all(axis=None)
    assert reported in caplog.text
