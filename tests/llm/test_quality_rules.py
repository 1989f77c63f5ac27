"""Tests for text quality metrics and domain filtering by Bayesian-smoothed failure rate."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from billweave.llm.quality_rules import apply_quality_rules, fit_beta_prior
from billweave.llm.queries import quality_rule_results
from billweave.llm.queries_sql import TEXT_MEASURES
from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents, generate_words, text


def test_metrics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é#\n \né#\n \né# \né#": (4, 8, 4, 2, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b": (7, 7, 0, 0, 6, True),
        "a b c d e x A b c d e": (11, 11, 0, 0, 0, False),
        "a b c d e\ta b c d e "
        + text([f"{n}" for n in range(10, 50)]): (50, 90, 0, 0, 10, False),
        "a b c d e\ta b c d e "
        + text([f"{n}" for n in range(10, 49)]): (49, 88, 0, 0, 10, True),
        ODD_TEXTS[-1]: (300_000, 1_200_000, 0, 0, 300_000, True),
    }
    rows = collect_by_id(
        apply_quality_rules(documents(spark, list(cases), source=[None] * len(cases)))
    )
    assert [rows[doc_id][1:7] for doc_id in range(len(cases))] == list(cases.values())
    assert all(
        row.kept != row.base_failed and row.domain is None for row in rows.values()
    )


def test_edge_case_texts_and_sample_corpus_match_sql(spark, data_root):
    connection = duckdb.connect()
    edge_case_df = documents(spark, ODD_TEXTS[:-1], source=ODD_TEXTS[:-1])
    sample_relation = connection.read_parquet(f"{data_root}/sf0.001/documents.parquet")
    for relation, result_df in [
        (
            connection.from_arrow(edge_case_df.toArrow().select(["doc_id", "text"])),
            apply_quality_rules(edge_case_df),
        ),
        (sample_relation, quality_rule_results(spark, f"{data_root}/sf0.001")),
    ]:
        expected = relation.query("documents", TEXT_MEASURES).fetchall()
        assert sorted(row[:7] for row in result_df.collect()) == sorted(expected)


def test_drops_low_quality_domain_only_with_sufficient_sample_size(spark):
    good_text = text(generate_words(30, 1))
    rows = [(1, "https://a.spam.example/x", good_text), (2, "tiny.example", good_text)]
    rows += [(None, "https://b.spam.example/y", "junk")] * 80 + [
        (3, "tiny.example", "junk")
    ] * 2
    for i in range(12):
        rows += [(4, f"fine{i}.example", doc) for doc in [good_text] * 19 + ["junk"]]
    ids, sources, texts = zip(*rows, strict=True)
    result = apply_quality_rules(documents(spark, texts, ids, source=sources)).collect()
    assert len(result) == len(rows)
    outcomes = {
        row.doc_id: (row.domain, row.kept) for row in result if not row.base_failed
    }
    assert outcomes[1] == ("spam.example", False) and outcomes[2] == (
        "tiny.example",
        True,
    )
    assert sum(row.kept for row in result) == 12 * 19 + 1


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    n = rng.integers(1, 60, 20_000)
    domain_stats = pa.table(
        {"n": n, "failures": rng.binomial(n, rng.beta(4, 16, len(n)))}
    )
    assert fit_beta_prior(spark.createDataFrame(domain_stats)) == pytest.approx(
        (0.2, 20), rel=0.1
    )


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [], source=[])).collect() == []
