"""Tests for the array helpers against pure Python reference implementations."""

import re
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.llm.batches import SLICE_BYTES, slices
from billweave.llm.piece_cache import PieceCache
from billweave.llm.words import ngram_hashes, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaabé\x00 \n\x0b\x1c", max_size=40), min_size=1))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert list(words.offsets[1:] - words.offsets[:-1]) == [
        len(matches) for matches in expected
    ]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(st.text("ab", max_size=60), st.integers(1, 12))
def test_ngram_hashes_match_iff_ngrams_are_equal(letters, n):
    hashes = ngram_hashes(
        split_words(pa.array([" ".join(letters)])).hashes(), n
    ).tolist()
    ngrams = [letters[i : i + n] for i in range(len(letters) - n + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slices_are_size_bounded_and_do_not_split_texts():
    texts = ["x" * 300_000] * 9 + [None, "y" * 3 * SLICE_BYTES, ""]
    batches = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})])
    ]
    assert sum(batches, []) == texts
    assert all(
        sum(len(text or "") for text in batch[:-1]) < SLICE_BYTES for batch in batches
    )


def test_cache_memoizes_pieces_and_evicts_when_full():
    cache_misses = []

    def encode_length(piece):
        cache_misses.append(piece)
        return struct.pack("I", len(piece))

    cache = PieceCache(encode_length, max_bytes=300)
    for pieces in ([b"a", b"bb", b"a"], [b"a", b"ccc"], [b"a"]):
        assert list(cache.results(pa.array(pieces))[0]) == [
            len(piece) for piece in pieces
        ]
    assert cache_misses == [b"a", b"bb", b"ccc", b"a"]
