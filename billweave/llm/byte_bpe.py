"""Byte-level BPE encoding and decoding from a rank file, matching the output of ``tiktoken``.

``ids`` and ``offsets`` are binary columns of little-endian unsigned 32-bit integers, the format
that training code memory-maps. Read them with ``numpy.frombuffer(value, "<u4")``.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billweave.llm.arrays import offsets_of
from billweave.llm.batches import binary_array, bytes_of, slices
from billweave.llm.piece_cache import PieceCache
from billweave.llm.pretokenizer import Pretokenizer
from billweave.llm.tables import doc_id, sanitized_text

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary, offsets binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split(b" ") for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, token ``ids`` and byte ``offsets``.

    Special tokens are not used. Null or empty text produces no tokens, and invalid UTF-8 is treated
    as U+FFFD. Document IDs are passed through, so they may be null or duplicated.
    """
    return _map_batches(
        docs.select(doc_id(), sanitized_text()),
        "text",
        Codec(ranks).encode,
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a binary ``decoded`` column to :func:`encode` output, or to contiguous token spans of it.

    Null ``ids`` decode to empty bytes. Token IDs that are missing from ``ranks`` or inconsistent
    with the offsets raise an error, since they are corrupt or were encoded with different ranks.
    """
    df = encoded.select(doc_id(), "n_tokens", "ids", "offsets")
    return _map_batches(df, "ids", Codec(ranks).decode, _DECODED_SCHEMA)


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` without leaving the Python worker in between."""
    codec = Codec(ranks)
    texts = docs.select(doc_id(), sanitized_text())
    return _map_batches(
        texts, "text", lambda batch: codec.decode(codec.encode(batch)), _DECODED_SCHEMA
    )


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all BPE merges in O(n log n), lowest rank first and leftmost first on ties."""
    get_rank, size = ranks.get, len(piece)
    if (piece_rank := get_rank(piece)) is not None:
        return [piece_rank]
    # Linked list indexed by start byte: each part's end (0 once merged) and its predecessor's start.
    end = [*range(1, size + 1), 0]
    prev = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or end[middle] != stop:
            continue
        end[start], end[middle], prev[stop] = stop, 0, start
        if start and (rank := get_rank(piece[prev[start] : stop])) is not None:
            heappush(heap, (rank, prev[start], stop))
        if stop < size and (rank := get_rank(piece[start : end[stop]])) is not None:
            heappush(heap, (rank, start, end[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(end) if stop]


class Codec:
    """A BPE encoder and decoder for Arrow batches. Each task has its own copy and cache."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("byte-level ranks must include every single byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._token_sizes = np.diff(bytes_of(self._tokens)[1])
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache(partial(_encode_piece, dict(ranks)))

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Tokenize a batch with ``doc_id`` and ``text`` columns."""
        pieces, piece_offsets = self._pretokenizer.split(batch["text"])
        ids, id_offsets = self._cache.results(pieces)
        row_offsets = id_offsets[piece_offsets]
        starts = _subtract_segment_start(
            offsets_of(self._token_sizes[ids])[:-1], row_offsets
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(row_offsets),
                "ids": binary_array(ids.astype("<u4", copy=False), row_offsets),
                "offsets": binary_array(starts.astype("<u4"), row_offsets),
            }
        )

    def decode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Validate a batch's ``ids`` against its ``offsets`` and append the ``decoded`` bytes."""
        (ids, id_offsets), (starts, _) = bytes_of(batch["ids"]), bytes_of(
            batch["offsets"]
        )
        row_offsets = id_offsets // 4
        tokens = self._tokens.take(ids.view("<u4"))
        data, byte_offsets = bytes_of(tokens)
        if (
            tokens.null_count
            or len(starts) != len(ids)
            or _subtract_segment_start(
                byte_offsets[:-1] - starts.view("<u4"), row_offsets
            ).any()
        ):
            raise ValueError("the ids and their offsets were not made with these ranks")
        return batch.append_column(
            "decoded", binary_array(data, byte_offsets[row_offsets])
        )


def _encode_piece(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    return array("I", merge_pairs(piece, ranks)).tobytes()


def _subtract_segment_start(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Subtract each segment's first value from every value in that segment."""
    return values - values[np.repeat(offsets[:-1], np.diff(offsets))]


def _map_batches(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, slices(batches, column))

    return df.mapInArrow(process_partition, schema)
