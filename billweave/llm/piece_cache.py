"""Memoisation of results per text piece, since most pieces occur repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from billweave.llm.batches import bytes_of

CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD = 120


class PieceCache(dict):
    """Cache of ``compute`` results by piece, cleared between batches when over ``max_bytes``."""

    def __init__(self, compute: Callable[[bytes], bytes], max_bytes: int = CACHE_BYTES):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, piece: bytes) -> bytes:
        result = self[piece] = self._compute(piece)
        self._bytes += len(piece) + len(result) + _ENTRY_OVERHEAD
        return result

    def results(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the results for all pieces as a flat uint32 array, with per-piece offsets."""
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        encoded = pieces.dictionary_encode()
        unique_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        cached_results = pa.array(
            list(map(self.__getitem__, unique_pieces)), pa.large_binary()
        )
        data, offsets = bytes_of(cached_results.take(encoded.indices))
        return data.view(np.uint32), offsets // 4
