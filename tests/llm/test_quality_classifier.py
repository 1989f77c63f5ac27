"""Tests that the quality classifier uses only training labels and scores every document."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, max_by, when, xxhash64

from billweave.llm.quality_classifier import (
    Ftrl,
    drop_low_quality,
    score_documents,
    train_quality_model,
)
from billweave.llm.queries import (
    fit_quality_model,
    is_test_split,
    quality_scores,
    read_corpus_table,
)
from tests.llm.corpus import ODD_TEXTS, documents, generate_words, text

LABELS_SCHEMA = "doc_id long, quality int"


def test_ftrl_update_matches_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert optimizer.weights(*state) == pytest.approx([0.4 / 1.5, 0, 0])


def test_held_out_accuracy(spark, data_root):
    labels_df = read_corpus_table(spark, f"{data_root}/sf0.01", "labels")
    scores_df = quality_scores(spark, f"{data_root}/sf0.01")
    test_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in test_rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in test_rows if row.quality == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_and_partitioning_do_not_change_the_model(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    docs_df = read_corpus_table(spark, data_dir, "documents")
    flipped_label = when(is_test_split(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    weights = fit_quality_model(spark, docs_df.repartition(5), str(tmp_path))
    assert weights.any() and np.allclose(
        weights, fit_quality_model(spark, docs_df, data_dir)
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    good_texts = [text(generate_words(50, seed)) for seed in range(20)]
    repetitive_texts = [f"word{i} " * 50 for i in range(20)]
    texts = [*good_texts, *repetitive_texts, *ODD_TEXTS, "again", "again", "no id"]
    docs_df = documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    labels = [(i, int(i < 20)) for i in range(42)] + [
        (99, 0),
        (99, 1),
        (None, 1),
        (45, None),
    ]
    weights = train_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    scores = [row.score for row in score_documents(docs_df, weights).collect()]
    assert len(scores) == len(texts) and all(
        0 <= s <= 1 and math.isfinite(s) for s in scores
    )
    test_df = documents(spark, [text(generate_words(50, 77)), "unseen " * 50])
    assert (
        drop_low_quality(test_df, weights).collect()
        == test_df.filter("doc_id = 0").collect()
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    weights = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), passes=1
    )
    assert score_documents(documents(spark, [None]), weights).collect() == [(0, 0.5, 1)]
    assert score_documents(documents(spark, []), weights).collect() == []


def test_training_uses_every_labelled_document(spark):
    ids_df = spark.range(21_000).toDF("doc_id")
    max_hash_id = ids_df.agg(max_by("doc_id", xxhash64("doc_id"))).first()[0]
    docs_df = ids_df.withColumn("text", when(col("doc_id") == max_hash_id, "singular"))
    labels_df = docs_df.select(
        "doc_id", col("text").isNotNull().cast("int").alias("quality")
    )
    assert train_quality_model(docs_df, labels_df, passes=1).max() > 0
