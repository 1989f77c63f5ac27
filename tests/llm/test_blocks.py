"""Tests that each block receives corpus-wide aggregates for its keys over any number of hops."""

from collections import Counter, namedtuple

import numpy as np
import pyarrow as pa
import pytest

from billweave.llm import blocks
from billweave.llm.blocks import to_keys, reduce_across_corpus
from billweave.llm.words import split_words
from tests.llm.corpus import documents, generate_words, text


@pytest.mark.parametrize("fan_out", [blocks.MAX_FAN_OUT, 5])
def test_returns_global_word_count_for_every_occurrence(spark, monkeypatch, fan_out):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    texts = [text(["everywhere"], generate_words(30, seed % 70)) for seed in range(100)]
    KeyValues = namedtuple("Found", "keys values")

    def extract(block):
        keys = to_keys(split_words(block["text"]).hashes())
        return KeyValues(keys, np.ones_like(keys))

    def finalize(block, _, totals):
        return pa.table(
            {"word": " ".join(block["text"].to_pylist()).split(), "n": totals}
        )

    schema = "word string, n long"
    counts_df = reduce_across_corpus(
        documents(spark, texts), extract, np.add, finalize, schema
    )
    words = " ".join(texts).split()
    totals = Counter(words)
    assert sorted(counts_df.collect()) == sorted((word, totals[word]) for word in words)


@pytest.mark.parametrize("fan_out", [blocks.MAX_FAN_OUT, 2])
def test_partitions_keys_evenly_across_passes(spark, monkeypatch, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    texts = [text(generate_words(100, seed % 15)) for seed in range(20)]
    KeyValues = namedtuple("Found", "keys values")
    original_answers = blocks._answers
    keys_per_pass = []

    def extract(block):
        keys = to_keys(split_words(block["text"]).hashes())
        return KeyValues(keys, np.ones_like(keys))

    def finalize(_, extracted, totals):
        return pa.table({"key": extracted.keys, "n": totals})

    def record_requested_keys(requests_df, reduce, route, hop):
        if hop == 1:
            keys_per_pass.append(
                set(blocks._decode_requests(requests_df.toArrow())[0].tolist())
            )
        return original_answers(requests_df, reduce, route, hop)

    monkeypatch.setattr(blocks, "_answers", record_requested_keys)
    docs_df = documents(spark, texts)
    counts_df = reduce_across_corpus(
        docs_df, extract, np.add, finalize, "key long, n long", passes=2
    )
    keys = extract(pa.table({"text": texts})).keys.tolist()
    totals = Counter(keys)
    assert sorted(counts_df.collect()) == sorted((key, totals[key]) for key in keys)
    assert sum(map(len, keys_per_pass)) == len(totals) and max(
        map(len, keys_per_pass)
    ) < 0.6 * len(totals)
