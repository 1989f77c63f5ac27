"""Tests for detecting verbatim and paraphrased synthetic benchmark leaks without false positives."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from billweave.llm import decontamination, latent_space
from billweave.llm.decontamination import Item, drop_contaminated, find_contamination
from billweave.llm.latent_space import (
    TERMS,
    split_passages,
    profile_corpus,
    right_singular_vectors,
)
from billweave.llm.queries import read_corpus_table
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    apply_edits,
    generate_words,
    text,
)

ITEMS = [generate_words(count, 100 + count) for count in (15, 40, 41, 200, 5)]
BENCHMARK_SCHEMA = "item_id long, text string, answer string"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_longest_common_subsequence_matches_dynamic_programming(words, region):
    row = [0] * (len(region) + 1)
    for word in words:
        prev_row, row = row, [0]
        for j, region_word in enumerate(region):
            row.append(
                max(prev_row[j] + (word == region_word), prev_row[j + 1], row[j])
            )
    assert Item(np.array(words), np.array([])).common_subsequence(region) == row[-1]


def test_randomised_svd_finds_leading_subspace(spark):
    texts = [
        text(generate_words(20, topic), generate_words(5, 50 + n))
        for topic in range(4)
        for n in range(30)
    ]
    idf = np.linspace(0, 3, TERMS, dtype=np.float32)
    passages = split_passages(pa.array(texts))
    terms = [
        passages.strips[start : start + 2].ravel() for start in passages.first_strip
    ]
    term_counts = [np.bincount(passage, minlength=TERMS) for passage in terms]
    tfidf = term_counts * idf / np.linalg.norm(term_counts * idf, axis=1, keepdims=True)
    weighted_df = documents(spark, texts).selectExpr("text", "1D AS weight")
    basis = right_singular_vectors(weighted_df, idf, 4)
    assert basis.T @ basis == pytest.approx(np.eye(4), abs=1e-4)
    exact_eigenvalues = np.linalg.eigvalsh(tfidf @ tfidf.T)[::-1][:4]
    assert ((tfidf @ basis) ** 2).sum(axis=0) == pytest.approx(
        exact_eigenvalues, rel=0.01
    )


def test_classifies_leaks_across_multiple_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "QUERY_BYTES_PER_DIMENSION", 5)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    search_spy = Mock(wraps=decontamination._search)
    monkeypatch.setattr(decontamination, "_search", search_spy)
    paraphrase = [word if i % 5 < 3 else "other" for i, word in enumerate(ITEMS[2])]
    cases = {
        text(generate_words(500, 1), ITEMS[0], generate_words(500, 2)): [(0, "copy")],
        text(generate_words(9, 3), ["“" + "”, — “".join(ITEMS[1]).upper()]): [
            (1, "copy")
        ],
        text(generate_words(70, 4), apply_edits(ITEMS[1], 4), ITEMS[0]): [
            (0, "copy"),
            (1, "copy"),
        ],
        text(generate_words(70, 5), paraphrase, ["Answer:", "forty-two"]): [
            (2, "paraphrase")
        ],
        text(generate_words(70, 6), paraphrase, ["Answer:", "seven"]): [],
        text(generate_words(70, 7), ITEMS[3][90:115], generate_words(70, 8)): [
            (3, "excerpt")
        ],
        text(generate_words(60_000, 9), ITEMS[3]): [(3, "copy")],
        text(ITEMS[1][::-1]): [],
        text(ITEMS[4]): [(4, "copy")],
        **{text(generate_words(300, seed)): [] for seed in range(20, 50)},
        **{edge_case: [] for edge_case in ODD_TEXTS},
    }
    items = [
        (n, text(words), "forty two" if n == 2 else None)
        for n, words in enumerate(ITEMS)
    ]
    items += [items[0], (None, None, None), (9, "", "")]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    rows = collect_by_id(
        find_contamination(documents(spark, list(cases)), benchmark_df)
    )
    assert [[leak[:2] for leak in rows[n].leaks] for n in range(len(cases))] == list(
        cases.values()
    )
    assert all(row.contaminated == bool(row.leaks) for row in rows.values())
    assert [len(call.args[1]) for call in search_spy.call_args_list] == [2, 1]


def test_short_items_require_full_match(spark):
    # These questions are synthetic.
    items = [
        "Who built Zarn Bridge?",
        "青い塔の高さは何メートルですか？",
        "?!",
        "who built zarn bridge",
    ]
    cases = {
        items[0]: [0, 3],
        text(
            generate_words(500, 1), ["WHO built\nZarn-Bridge"], generate_words(500, 2)
        ): [0, 3],
        "次の問題青い塔の高さは何メートルですか答えは百": [1],
        "青い塔の高さは百メートルです。": [],
        "Who built Zarn Bridges?!": [],
        "Who built the Zarn Bridge?": [],
        "Who built": [],
        "Zarn Bridge": [],
    }
    benchmark_df = spark.createDataFrame(
        [(*item, None) for item in enumerate(items)], BENCHMARK_SCHEMA
    )
    rows = collect_by_id(
        find_contamination(documents(spark, list(cases)), benchmark_df)
    )
    for doc_id, expected in enumerate(cases.values()):
        assert rows[doc_id].leaks == [
            (item_id, "copy", 1.0, 1.0) for item_id in expected
        ]


def test_drop_contaminated_preserves_schema_and_handles_duplicate_and_null_ids(spark):
    leak = text(ITEMS[1])
    docs_df = documents(
        spark, [leak, leak, "clean", "clean", leak, None], [1, 1, 1, 1, None, None]
    )
    benchmark_df = spark.createDataFrame([(None, leak)], "item_id long, text string")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "None",
        "clean",
        "clean",
    ]


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_handles_empty_inputs(spark, texts):
    result_df = find_contamination(
        documents(spark, texts), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert result_df.collect() == [(0, False, [])] * len(texts)


def test_recall_of_edited_items_against_brute_force(spark, data_root):
    benchmark_df = read_corpus_table(spark, f"{data_root}/sf0.1", "benchmark")
    items = sorted(benchmark_df.collect())
    corpus_rows = read_corpus_table(spark, f"{data_root}/sf0.01", "documents").collect()
    texts = [text(row.text.split()[:60]) for row in corpus_rows]
    for doc_id, item in enumerate(items):
        doc_words = texts[doc_id].split()
        texts[doc_id] = text(
            doc_words[:23], apply_edits(item.text.split(), 3), doc_words[23:40]
        )

    def tokenize(raw_text):
        return split_passages(pa.array([raw_text])).words

    items_by_id = {row.item_id: Item(tokenize(row.text), tokenize("")) for row in items}
    expected = {
        (doc_id, item_id)
        for doc_id, region in enumerate(map(tokenize, texts))
        for item_id, item in items_by_id.items()
        if item.judge(region)[1]
    }
    rows = find_contamination(documents(spark, texts), benchmark_df).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 150


def test_sketch_covers_rare_texts_in_large_corpus(spark):
    rare_texts = [f"rare{i}" for i in range(20)]
    texts = [f"w{i} " * 100_000 for i in range(20)] + rare_texts + rare_texts[:5]
    sketch = profile_corpus(documents(spark, texts)).sketch
    terms = split_passages(pa.array(rare_texts)).strips[::2, -1]
    assert (sketch[terms] ** 2).sum(axis=1) == pytest.approx(np.ones(20), rel=0.01)


def test_fit_term_vectors_has_bounded_peak_memory(spark):
    docs_df = documents(spark, [text(generate_words(300, seed)) for seed in range(20)])
    tracemalloc.start()
    try:
        term_vectors = latent_space.fit_term_vectors(
            profile_corpus(docs_df), docs_df.filter("doc_id < 10")
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        term_vectors.shape == (TERMS, latent_space.RANK)
        and peak_bytes < 3.5 * term_vectors.nbytes
    )
