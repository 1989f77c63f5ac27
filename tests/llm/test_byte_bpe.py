"""Tests that pretokenization, BPE merging and decoding match ``tiktoken``."""

import hashlib
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from billweave.llm.byte_bpe import decode, encode, merge_pairs, read_ranks, round_trip
from billweave.llm.pretokenizer import Pretokenizer
from billweave.llm.queries import (
    RANK_FILE,
    read_corpus_table,
    token_digests,
    vocabulary_path,
)
from tests.llm.corpus import ODD_TEXTS, documents

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [*"''  \n \x1cstmdrelSé1½.", "'re", "'ve", "'ll", "'s"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(RANK_FILE))


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def build_reference_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(texts, pa.string()))
    actual = [
        pieces[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("lead", "pattern"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(
    pretokenizer, lead, pattern
):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point >> 11 != 27
    ]
    _, offsets = pretokenizer.split(
        pa.array([lead + character for character in characters])
    )
    same_class = "".join(characters[i] for i in np.flatnonzero(np.diff(offsets) == 1))
    matched = build_reference_encoding(SINGLE_BYTES, pattern).encode_ordinary(
        "".join(characters)
    )
    assert same_class == bytes(matched).decode()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=30),
)
def test_merge_pairs_matches_tiktoken_for_arbitrary_ranks(tokens, piece):
    ranks = SINGLE_BYTES | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    assert merge_pairs(piece.encode(), ranks) == build_reference_encoding(
        ranks, "[ab]+"
    ).encode_ordinary(piece)


def test_round_trips_edge_case_texts_and_duplicate_rows(spark, ranks):
    texts = [*ODD_TEXTS, "again", "again"]
    encoding = build_reference_encoding(ranks)
    docs_df = documents(spark, texts, [*range(len(ODD_TEXTS)), None, None])
    rows = decode(encode(docs_df, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[-1 if row.doc_id is None else row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (len(ids), ids)
        assert row.decoded == text.encode()
        offsets = [*np.frombuffer(row.offsets, "<u4").tolist(), len(row.decoded)]
        assert [
            row.decoded[a:b] for a, b in pairwise(offsets)
        ] == encoding.decode_tokens_bytes(ids)


def test_decode_rejects_mismatched_ranks(spark, ranks):
    other_ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    encoded_df = encode(
        documents(spark, ["Several ordinary words make several tokens."]), ranks
    )
    with pytest.raises(PythonException, match="not made with these ranks"):
        decode(encoded_df, other_ranks).collect()


def test_handles_empty_input_and_invalid_utf8(spark, ranks):
    assert round_trip(documents(spark, []), ranks).collect() == []
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert round_trip(invalid_utf8_df, ranks).first().decoded == "a�".encode()


def test_sample_corpus_digests_match_reference(spark, data_root, ranks):
    expected = []
    encoding = build_reference_encoding(ranks)
    for row in read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect():
        ids = np.array(encoding.encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(token_digests(spark, f"{data_root}/sf0.001").collect()) == sorted(
        expected
    )
