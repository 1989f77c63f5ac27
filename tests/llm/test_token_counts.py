"""Tests that WordPiece trie token counts match greedy longest-match tokenization."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from billweave.llm.queries import (
    WORD_PIECE_FILE,
    read_corpus_table,
    vocabulary_path,
    word_piece_counts,
)
from billweave.llm.token_counts import WordPieceTrie, count_tokens, read_word_pieces
from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents

PUNCTUATION = re.escape(string.punctuation)
WORD_PATTERN = re.compile(rf"[{PUNCTUATION}]|[^{PUNCTUATION}\x20\x09-\x0D]+")


def count_greedy_tokens(word, vocabulary):
    count = start = 0
    while start < len(word):
        ends = range(min(len(word), start + 20), start, -1)
        start = next(
            (e for e in ends if "##" * bool(count) + word[start:e] in vocabulary), None
        )
        if start is None:
            return 0
        count += 1
    return count


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.sets(st.sampled_from(["a", "b", "é", "##a", "##b", "##é"])),
    st.text("abéè", min_size=1, max_size=12),
)
def test_trie_count_matches_greedy_tokenization(pieces, letters, word):
    assert WordPieceTrie(pieces | letters).count(word.encode()) == count_greedy_tokens(
        word, pieces | letters
    )


def test_counts_tokens_for_edge_case_texts_and_duplicate_rows(spark):
    vocabulary = set(read_word_pieces(vocabulary_path(WORD_PIECE_FILE)))
    texts = [*ODD_TEXTS, "twice", "twice"]
    token_counts = [
        [
            count_greedy_tokens(word, vocabulary)
            for word in WORD_PATTERN.findall(text or "")
        ]
        for text in texts
    ]
    expected = [
        (len(counts), sum(counts) + counts.count(0), counts.count(0))
        for counts in token_counts
    ]
    result = count_tokens(
        documents(spark, texts, [None] * len(texts)), vocabulary
    ).collect()
    assert sorted(row[1:] for row in result) == sorted(expected)
    assert any(row.n_unknown for row in result)


def test_supports_vocabulary_file_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##able\n")
    vocabulary = read_word_pieces(str(tmp_path / "vocab.txt"))
    assert count_tokens(documents(spark, ["unable able"]), vocabulary).first() == (
        0,
        2,
        3,
        1,
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_sample_corpus_counts_match_reference_tokenizer(spark, data_root):
    pieces = ["[UNK]", *read_word_pieces(vocabulary_path(WORD_PIECE_FILE))]
    model = WordPiece(
        {piece: i for i, piece in enumerate(pieces)}, max_input_chars_per_word=10**6
    )
    counts_by_id = collect_by_id(word_piece_counts(spark, f"{data_root}/sf0.001"))
    for row in read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect():
        expected = sum(
            len(model.tokenize(word)) for word in WORD_PATTERN.findall(row.text)
        )
        assert counts_by_id[row.doc_id].n_tokens == expected
