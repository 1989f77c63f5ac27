"""Tests that exact and near-duplicate passages are removed and all other text is preserved."""

import random
from itertools import pairwise, permutations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.llm import substring_dedup
from billweave.llm.arrays import mix64
from billweave.llm.chaining import (
    GAP_COST,
    Anchor,
    chain_anchors,
    edit_distance,
    find_shared_passages,
)
from billweave.llm.queries import read_corpus_table, deduplicated_texts
from billweave.llm.seeding import MatchThresholds, long_seed_hashes
from billweave.llm.substring_dedup import remove_repeated_passages, deduplicate_passages
from billweave.llm.words import split_words
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    apply_edits,
    generate_words,
    text,
)

SHARED = generate_words(120, 1)
OTHER = generate_words(60, 2)
STOCK = generate_words(55, 3)
SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


def own(doc_id, count=30):
    return [f"ö{doc_id}x{position}" for position in range(count)]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 12))
def test_edit_distance_matches_full_dp_table(first, second, limit):
    row = list(range(len(second) + 1))
    for a in first:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    assert edit_distance(first, second, limit) == min(row[-1], limit + 1)


@settings(deadline=None)
@given(
    st.sets(
        st.builds(Anchor, *[st.integers(0, 60)] * 2, st.integers(3, 12)), min_size=1
    )
)
def test_first_chain_has_optimal_score(anchors):
    def gap_cost(a, b):
        gaps = (
            b.start - a.start - a.length + 2,
            b.source_start - a.source_start - a.length + 2,
        )
        return GAP_COST * sum(gaps) if min(gaps) >= 0 else np.inf

    scores = {}
    for b in sorted(anchors):
        scores[b] = b.length + max(
            [0, *(score - gap_cost(a, b) for a, score in scores.items())]
        )
    chains = list(chain_anchors(sorted(anchors)))
    score = sum(a.length for a in chains[0]) - sum(
        gap_cost(a, b) for a, b in pairwise(chains[0])
    )
    assert score == max(scores.values()) and sorted(sum(chains, [])) == sorted(anchors)


@settings(deadline=None, max_examples=200)
@given(SEQUENCES, SEQUENCES, SEQUENCES, SEQUENCES)
def test_finds_all_exact_matches_in_repetitive_input(
    prefix, common, suffix, source_prefix
):
    target = prefix + common + suffix
    source = source_prefix + common
    passages = find_shared_passages(
        mix64(np.array(target) + 1), mix64(np.array(source) + 1), 12, 0.8
    )
    windows = [source[i : i + 12] for i in range(len(source) - 11)]
    for start in (i for i in range(len(target)) if target[i : i + 12] in windows):
        assert any(
            match.start <= start and start + 12 <= match.end for match in passages
        )
    assert all(
        match.end - match.start >= 12 and match.similarity >= 0.8 for match in passages
    )


TEXTS = [
    text(own(0), SHARED, own(100, 25), OTHER),
    text(own(1), SHARED[:50], own(101)),
    text(own(2), SHARED[:49], own(102)),
    text(own(3), apply_edits(SHARED, 13), own(103)),
    text(SHARED, own(4, 25), OTHER),
    "\n".join(SHARED).replace("a", "A"),
    text(own(6), STOCK[:45]),
    text(own(7), STOCK),
    text(own(8), STOCK, own(108), STOCK),
    text(own(9, 60), own(9, 60)),
    text(SHARED[::-1]),
    text(own(11, 60_000), OTHER),
    *ODD_TEXTS,
    *[text(own(doc_id), OTHER) for doc_id in range(1000, 1040)],
]


@pytest.fixture(scope="module")
def cut(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substring_dedup, "PAIRS_PER_TASK", 8)
        return collect_by_id(remove_repeated_passages(documents(spark, TEXTS)))


def test_preserves_first_occurrences_and_short_reordered_or_edge_case_texts(cut):
    for doc_id in [0, 2, 6, 7, 9, 10, *range(12, 12 + len(ODD_TEXTS))]:
        assert cut[doc_id] == (doc_id, TEXTS[doc_id], 0, [])


def test_removes_exact_duplicate_at_character_offsets(cut):
    (passage,) = cut[1].passages
    assert TEXTS[1][passage.start : passage.end] == text(SHARED[:50])
    assert passage[2:] == (50, 0, 1.0)
    assert cut[1].text == f"{text(own(1))}  {text(own(101))}"


def test_removes_entire_near_duplicate_passage(cut):
    assert cut[3].text.split() == own(3) + own(103)
    assert cut[3].passages[0].similarity == pytest.approx(1 - 9 / 120)


def test_preserves_unique_text_between_duplicate_passages(cut):
    assert cut[4].text.split() == own(4, 25)


def test_matching_ignores_case_and_whitespace(cut):
    assert cut[5].text == ""


def test_finds_source_despite_earlier_partial_match(cut):
    assert cut[8].text.split() == own(8) + own(108)
    assert [passage.source_id for passage in cut[8].passages] == [7, 7]


def test_removes_duplicate_whose_fragments_all_appear_earlier(spark):
    fragments = [
        text(own(start), OTHER[start : start + 49], own(start + 20))
        for start in range(12)
    ]
    full_texts = [text(own(doc_id), OTHER, own(doc_id + 10)) for doc_id in (40, 41, 42)]
    results = collect_by_id(
        remove_repeated_passages(documents(spark, fragments + full_texts))
    )
    assert [doc_id for doc_id, row in sorted(results.items()) if row.passages] == [
        13,
        14,
    ]
    for doc_id in (13, 14):
        (passage,) = results[doc_id].passages
        assert full_texts[doc_id - 12][passage.start : passage.end] == text(OTHER)
        assert (passage.n_words, passage.similarity) == (60, 1.0)
        assert passage.source_id in range(12, doc_id)


def test_exact_dedup_of_common_phrases_matches_brute_force(spark):
    rng = random.Random(2)
    phrases = [generate_words(rng.randint(2, 7), seed) for seed in range(5)] + [
        ["la"] * 3
    ]
    doc_words = [
        sum(rng.choices(phrases, k=rng.randint(1, 12)), []) for _ in range(150)
    ]
    texts = [text(words) for words in doc_words]
    results = collect_by_id(
        remove_repeated_passages(
            documents(spark, texts), min_words=15, min_similarity=1
        )
    )
    seen = set()
    for doc_id, words in enumerate(doc_words):
        windows = [tuple(words[i : i + 15]) for i in range(len(words) - 14)]
        removed = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(15)
        }
        assert results[doc_id].text.split() == [
            w for i, w in enumerate(words) if i not in removed
        ]
        for passage in results[doc_id].passages:
            assert (
                len(texts[doc_id][passage.start : passage.end].split())
                == passage.n_words
            )
        seen.update(windows)


def replaced(words, positions):
    return [f"new{i}" if i in positions else word for i, word in enumerate(words)]


def test_removes_passages_at_or_above_min_similarity(spark):
    rng = random.Random(3)
    cases = [(60, range(step - 2, 59, step)) for step in (5, 6, 7, 8, 10)]
    cases += [
        (50, range(3, 40, 4)),
        (50, range(2, 50, 5)),
        (50, [1, 48]),
        (60, range(8, 53, 4)),
    ]
    cases += [
        (60, rng.sample(range(1, 59), edits))
        for edits in (6, 9, 11, 12)
        for _ in range(25)
    ]
    cases += [(60, range(3, 60, 4))]
    passages = [
        generate_words(count, 200 + doc_id) for doc_id, (count, _) in enumerate(cases)
    ]
    passages += [
        replaced(words, case[1]) for words, case in zip(passages, cases, strict=True)
    ]
    texts = [text(own(n), words, own(n + 500)) for n, words in enumerate(passages)]
    results = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [n for n in sorted(results) if results[n].passages] == list(
        range(len(cases), len(texts) - 1)
    )
    for doc_id, row in results.items():
        assert row.text.split()[:30] + row.text.split()[-30:] == own(doc_id) + own(
            doc_id + 500
        )
        assert all(
            match.n_words >= 50 and match.similarity >= 0.8 for match in row.passages
        )


def test_fuzzy_dedup_of_frequent_lines_matches_pairwise_alignment(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "OPEN_BYTES_PER_PASS", 40_000, raising=False)
    rng = random.Random(4)
    lines = [generate_words(12, 400 + i) for i in range(10)]
    line_pairs = [first + second for first, second in permutations(lines, 2)]
    originals = [sum(rng.sample(lines, 5), []) for _ in range(10)]
    copies = [
        replaced(words, positions)
        for words in originals
        for positions in ([30], range(4, 59, 6))
    ]
    doc_words = [
        own(n) + words + own(n + 500)
        for n, words in enumerate(line_pairs + originals + copies)
    ]
    results = collect_by_id(
        remove_repeated_passages(documents(spark, [text(words) for words in doc_words]))
    )
    hashes = [split_words(pa.array([text(words)])).hashes() for words in doc_words]
    for doc_id, words in enumerate(doc_words):
        matches = [
            find_shared_passages(hashes[doc_id], source, 50, 0.8)
            for source in hashes[:doc_id]
        ]
        removed = {
            i for match in sum(matches, []) for i in range(match.start, match.end)
        }
        assert results[doc_id].text.split() == [
            w for i, w in enumerate(words) if i not in removed
        ]
    for doc_id in range(len(doc_words) - len(copies), len(doc_words)):
        assert results[doc_id].text.split() == own(doc_id) + own(doc_id + 500)


def test_removes_passage_from_many_documents_and_end_of_long_document(cut):
    for doc_id in [11, *range(len(TEXTS) - 40, len(TEXTS))]:
        assert cut[doc_id].removed_chars == len(text(OTHER))


def test_preserves_schema_with_negative_duplicate_and_null_ids(spark):
    quoting_text = text(own(1), SHARED)
    texts = [
        text(SHARED),
        text(SHARED),
        quoting_text,
        quoting_text,
        "other",
        text(SHARED),
        quoting_text,
        None,
    ]
    docs = documents(spark, texts, [-1, -1, 2, 2, 2, 3, None, 4])
    deduplicated_df = deduplicate_passages(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(-1, text(SHARED)), (2, text(own(1)) + " ")] * 2
    expected += [(2, "other"), (None, quoting_text), (4, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_deduplicated_sample_documents_share_no_50_grams(spark, data_root):
    def count_repeated_ngrams(df):
        seen, count = set(), 0
        for row in df.collect():
            words = row.text.split()
            windows = {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
            count += len(windows & seen)
            seen |= windows
        return count

    assert (
        count_repeated_ngrams(
            read_corpus_table(spark, f"{data_root}/sf0.01", "documents")
        )
        > 1000
    )
    assert count_repeated_ngrams(deduplicated_texts(spark, f"{data_root}/sf0.01")) == 0


def test_preserves_short_quotation_before_long_duplicate(spark):
    long_passage = generate_words(300, 5)
    quoting_text = text(own(2), STOCK[:30], own(3), long_passage)
    results = collect_by_id(
        remove_repeated_passages(
            documents(spark, [text(own(0), STOCK), text(long_passage), quoting_text])
        )
    )
    assert results[2].text.split() == own(2) + STOCK[:30] + own(3)


def test_near_duplicates_share_three_long_seeds_for_any_edit_distribution():
    def compute_seeds(words):
        return long_seed_hashes(
            mix64(np.array(words)), np.array([0, len(words)]), np.arange(len(words))
        )

    assert (
        MatchThresholds(50, 0.8).keeps_long_seed
        and not MatchThresholds(50, 0.75).keeps_long_seed
    )
    rng = random.Random(5)
    word_ids = iter(range(1, 10**6))
    for _ in range(500):
        run_lengths = rng.choice([[3] * 11, [5, 1] * 5 + [5]])
        for run_index in rng.choices(range(11), k=40 - sum(run_lengths)):
            run_lengths[run_index] += 1
        target, source = [], []
        for length in run_lengths:
            common = [next(word_ids) for _ in range(length)]
            target_gap, source_gap = rng.choice([(1, 1), (1, 0), (0, 1)])
            target += common + [next(word_ids)] * target_gap
            source += common + [next(word_ids)] * source_gap
        hashes, positions = compute_seeds(target)
        assert len(set(positions[np.isin(hashes, compute_seeds(source)[0])])) >= 3


def test_large_groups_are_searched_in_tiles_without_broadcasting_text(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "OPEN_BYTES_PER_PASS", 3000)
    monkeypatch.setattr(substring_dedup, "STRETCH_BYTES_PER_BLOCK", 5000)
    broadcast_spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    rng = random.Random(6)
    lines = [generate_words(12, 600 + i) for i in range(10)]
    line_pairs = [first + second for first, second in permutations(lines, 2)]
    originals = [sum(rng.sample(lines, 5), []) for _ in range(10)]
    copies = [
        replaced(words, positions)
        for words in originals
        for positions in ([], range(3, 59, 5))
    ]
    doc_words = [
        own(n) + words + own(n + 500)
        for n, words in enumerate(line_pairs + originals + copies)
    ]
    results = collect_by_id(
        remove_repeated_passages(documents(spark, [text(words) for words in doc_words]))
    )
    assert not any(results[doc_id].passages for doc_id in range(len(line_pairs)))
    for doc_id in range(len(doc_words) - len(copies), len(doc_words)):
        assert results[doc_id].text.split() == own(doc_id) + own(doc_id + 500)
    broadcast_spy.assert_not_called()
