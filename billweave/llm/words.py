"""Vectorized word splitting and hashing for batches of texts.

Words and n-grams are compared by 64-bit hashes. Whitespace is U+0020 and U+0009 to U+000D.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from billweave.llm.arrays import mix64, offsets_of, concat_ranges, segment_sums
from billweave.llm.batches import bytes_of

_PUNCTUATION = string.punctuation.encode()
_CAPITALS = string.ascii_uppercase.encode()

LOWER_CASE = bytes.maketrans(_CAPITALS, _CAPITALS.lower())
NO_PUNCTUATION = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

_IS_PUNCTUATION = bytes(byte in _PUNCTUATION for byte in range(256))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word spans for a batch of texts. ``starts`` and ``ends`` are byte offsets into ``data``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return hash_spans(self.data, self.starts, self.ends)

    def ngram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each n-gram within a text, and the per-text offsets."""
        ngram_counts = np.maximum(np.diff(self.offsets) - n + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), offsets_of(ngram_counts)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte with its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: pa.Array,
    translation_table: bytes | None = None,
    *,
    isolate_punctuation: bool = False
) -> Words:
    """Split texts on whitespace, after mapping their bytes through ``translation_table``.

    With ``isolate_punctuation``, each ASCII punctuation mark becomes a separate word.
    """
    data, text_offsets = bytes_of(texts)
    if translation_table:
        data = translate(data, translation_table)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundary = in_word[1:] != in_word[:-1]
    boundary[text_offsets] = True
    if isolate_punctuation:
        is_punctuation = translate(data, _IS_PUNCTUATION).view(bool)
        boundary[:-1] |= is_punctuation
        boundary[1:] |= is_punctuation
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # The remaining length encodes the chunk's position and separates zero bytes from padding.
        content = mix64(windows[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
        return mix64(content + remaining.view(np.uint64) * _GOLDEN_RATIO)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    extra_hashes = hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] += segment_sums(extra_hashes, offsets_of(extra_chunks)).view(
        np.uint64
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive values, in log(n) passes."""
    if n == 1:
        return hashes
    count = max(len(hashes) - n + 1, 0)
    # Combine the hashes of the two halves, which overlap by one value if n is odd.
    halves = ngram_hashes(hashes, (n + 1) // 2)
    return mix64(
        halves[:count] * _GOLDEN_RATIO + halves[n // 2 : n // 2 + count] + np.uint64(n)
    )
