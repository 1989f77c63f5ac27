"""Tests that token files round-trip Hugging Face token IDs in order with optimal Huffman coding."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from billweave.llm.huffman import BLOCK_TOKENS, HuffmanCode, code_lengths
from billweave.llm.pretokenizer import Pretokenizer
from billweave.llm.queries import (
    TOKENIZER_FILE,
    read_corpus_table,
    token_file_index,
    vocabulary_path,
)
from billweave.llm.token_files import (
    HuggingFaceEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import ODD_TEXTS, documents


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = code_lengths(np.array(counts), max_length)
    assert lengths.tolist() in decodable.tolist()
    assert lengths @ np.array(counts) == (decodable @ counts).min()


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3]))
    assert code.encode(np.array([1, 0, 3, 4]))[0] == bytes([0b0_10_110_11, 0b1_0000000])
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([2]))


@pytest.mark.parametrize("count", [0, 1, BLOCK_TOKENS, 10 * BLOCK_TOKENS + 7])
def test_blocks_decode_independently(count):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 18))
    ids = np.random.default_rng(0).integers(0, 40, count)
    payload, checkpoints = code.encode(ids)
    assert np.array_equal(code.decode(payload, checkpoints, count), ids)
    for block in range(len(checkpoints)):
        expected = ids[block * BLOCK_TOKENS :][:BLOCK_TOKENS]
        assert np.array_equal(
            code.decode(payload, checkpoints[[block]], len(expected)), expected
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = HuggingFaceEncoder(
        Tokenizer.from_file(vocabulary_path(name)).to_str(), Pretokenizer()
    )
    unicode_text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(1, 0x1FFFF, 3)
        if codepoint >> 11 != 27
    )
    texts = [*ODD_TEXTS[:-2], unicode_text]
    actual = [
        encoder.encode(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    assert actual == reference_token_ids(texts, name)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, output):
    texts = [*ODD_TEXTS, *["again"] * 40, "no id"]
    doc_ids = [*range(-3, len(ODD_TEXTS) - 3), *[2**62] * 40, None]
    docs = documents(spark, texts[::-1], doc_ids[::-1])
    write_token_files(docs, vocabulary_path(TOKENIZER_FILE), output, end_id=70_000)

    rows = read_token_files(spark, output).orderBy("start").collect()
    expected = [[*token_ids, 70_000] for token_ids in reference_token_ids(texts)]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        np.cumsum(list(map(len, expected)))
    )
    segments = pq.read_table(f"{output}/segments")
    assert (
        [row.doc_id for row in rows]
        == sum(segments["doc_ids"].to_pylist(), [])
        == doc_ids
    )
    assert len(segments["shard"].unique()) > 1
    with pytest.raises(AnalysisException):
        write_token_files(docs.limit(1), vocabulary_path(TOKENIZER_FILE), output)


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_writes_no_tokens_except_end_id(spark, output, texts):
    write_token_files(documents(spark, texts), vocabulary_path(TOKENIZER_FILE), output)
    assert read_token_files(spark, output).collect() == [(0, 0, 1, bytes(4))] * len(
        texts
    )


def test_sample_corpus_index_matches_reference_tokenizer(spark, data_root):
    docs = sorted(
        read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()
    )
    expected, start = [], 0
    for row, ids in zip(
        docs, reference_token_ids([row.text for row in docs]), strict=True
    ):
        expected.append(
            (row.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(token_file_index(spark, f"{data_root}/sf0.001").collect()) == expected
