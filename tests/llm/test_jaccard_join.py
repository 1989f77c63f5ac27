"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.llm import blocks, jaccard_join
from billweave.llm.arrays import offsets_of
from billweave.llm.jaccard_join import drop_near_duplicates, jaccard_components
from billweave.llm.prefix_filter import PrefixIndex
from billweave.llm.queries import similar_documents
from billweave.llm.queries_sql import SIMILAR_DOCUMENTS
from tests.llm.corpus import ODD_TEXTS, documents, apply_edits, generate_words, text


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(texts, n, percent):
    word_lists = [
        re.findall(rb"[^\x20\x09-\x0D]+", (doc or "").encode().lower()) for doc in texts
    ]
    shingles = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in word_lists
    ]
    component, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if is_similar(shingles[a], shingles[b], percent):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_label, max_label = sorted([component[a], component[b]])
            component = [
                min_label if label == max_label else label for label in component
            ]
    return [
        (i, len(shingles[i]), component[i], link_counts[i], component[i] == i)
        for i in range(len(texts))
    ]


def assert_same_groups_without_counts(spark, texts, n, percent):
    result_df = jaccard_components(
        documents(spark, texts), n, percent, count_links=False
    )
    expected = [(*row[:3], row[4]) for row in brute_force(texts, n, percent)]
    assert sorted(result_df.drop("text_hash").collect()) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 29), max_size=12), min_size=1, max_size=12),
    st.integers(1, 100),
)
def test_prefix_index_finds_all_similar_pairs(changes, percent):
    sets = [set(range(0, 30, 2)) ^ change for change in changes]
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate([sorted(members) for members in sets])
    index = PrefixIndex(elements, offsets_of(sizes), sizes, sizes > 0, percent)
    for probe, probe_set in enumerate(sets):
        expected = [
            other
            for other in range(probe)
            if is_similar(probe_set, sets[other], percent)
        ]
        assert list(index.earlier_partners(probe)) == expected
        cross_group_matches = [other for other in expected if other % 3 != probe % 3]
        assert (
            list(index.earlier_partners(probe, np.arange(len(sets)) % 3))
            == cross_group_matches
        )


@pytest.mark.parametrize(
    ("n", "percent", "fan_out"), [(3, 90, blocks.MAX_FAN_OUT), (5, 80, 3)]
)
def test_components_match_brute_force_across_blocks_and_tiles(
    spark, monkeypatch, n, percent, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(jaccard_join, "SHARD_WEIGHT", 8_000)
    rng = random.Random(1)
    base = generate_words(120, 1)
    chain = generate_words(400, 2)
    texts = [text(base)] * 20 + [
        text(base).upper(),
        "\n".join(base),
        "a b",
        "A  b",
        "b a",
        "a",
    ]
    for _ in range(120):
        variant = list(base)
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(variant))
            variant[position : position + 1] = rng.choice(
                [[], ["same"], [str(rng.random())]]
            )
        texts.append(text(variant))
    texts += [text(chain[start : start + 100]) for start in range(0, 120, 4)]
    unique_words = [f"w{i}" for i in range(100 + n)]
    texts += [text(unique_words[: size + n - 1]) for size in (percent, 100, 101)]
    texts += ODD_TEXTS * 2
    rng.shuffle(texts)
    result_df = jaccard_components(documents(spark, texts), n, percent).drop(
        "text_hash"
    )
    assert sorted(result_df.collect()) == brute_force(texts, n, percent)
    assert_same_groups_without_counts(spark, texts, n, percent)


@pytest.fixture
def routed_sets(monkeypatch):
    """Record the number of sets routed to tiles in each pass, with about three sets per shard."""
    monkeypatch.setattr(jaccard_join, "SHARD_WEIGHT", 1_200)
    routed_counts = []
    original_links = jaccard_join._links

    def record_routed_count(routed_df, percent):
        routed_counts.append(routed_df.count())
        return original_links(routed_df, percent)

    monkeypatch.setattr(jaccard_join, "_links", record_routed_count)
    return routed_counts


def test_clusters_near_duplicates_with_linear_work(spark, routed_sets):
    texts = [text(generate_words(120, 1), [f"own{i}"]) for i in range(200)]
    assert_same_groups_without_counts(spark, texts, 5, 80)
    assert sum(routed_sets) <= 3 * len(texts)


def test_finds_matches_among_many_false_positive_candidates(spark, routed_sets):
    rng = random.Random(3)
    texts = [text(rng.sample("abcdefghijklmnopqrst", 10)) for _ in range(150)]
    assert_same_groups_without_counts(spark, texts, 1, 80)
    assert len(routed_sets) == 2


def test_near_misses_do_not_relink_connected_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARD_WEIGHT", 4_000)
    links_per_pass = []
    original_links = jaccard_join._links

    def record_links(routed_df, percent):
        links_per_pass.append(original_links(routed_df, percent))
        return links_per_pass[-1]

    monkeypatch.setattr(jaccard_join, "_links", record_links)
    near_duplicates = [text(generate_words(120, 1), [f"own{i}"]) for i in range(60)]
    near_misses = [
        text(generate_words(120, 1)[:105], generate_words(15, 10 + i))
        for i in range(30)
    ]
    assert_same_groups_without_counts(spark, near_duplicates + near_misses, 5, 80)
    assert [links_df.isEmpty() for links_df in links_per_pass] == [False, True]


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark, capsys):
    first_words = generate_words(200, 3)
    second_text = text(generate_words(200, 4))
    rows = [
        *[(5, text(first_words))] * 2,
        (7, text(apply_edits(first_words, 90))),
        (5, second_text),
        (9, second_text),
        (None, second_text),
        (10, None),
        (11, None),
    ]
    docs_df = documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (5, text(first_words)),
        (5, second_text),
        (None, second_text),
        (10, None),
        (11, None),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )

    # Expect one shuffle for the input rows and one for the retained IDs.
    deduplicated_df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, data_root):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_root}/sf0.001/documents.parquet").create_view(
        "documents"
    )
    expected = sorted(connection.sql(SIMILAR_DOCUMENTS).fetchall())
    assert (
        sorted(similar_documents(spark, f"{data_root}/sf0.001").collect()) == expected
    )
    assert any(row[3] for row in expected)
