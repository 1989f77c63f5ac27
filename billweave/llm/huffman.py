"""A canonical, length-limited Huffman code for token ids."""

import numpy as np

from billweave.llm.arrays import offsets_of, run_offsets

MAX_BITS = 18
BLOCK_TOKENS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using the package-merge algorithm.

    Unused ids get length 0. When two ids have equal counts, the lower never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= 24 or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most 24, and enough for {len(used_ids)} ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    level = np.zeros(0, np.int64)
    leaf_masks = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, ordered by code length and then id. Bits are packed MSB first."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._table_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Each code spans all lookup table entries that have it as a prefix.
        spans = 1 << (self._table_bits - lengths[used_ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_ids] = (
            offsets_of(spans)[:-1].view(np.uint64) << 64 - self._table_bits
        )
        self._id_at = np.repeat(used_ids, spans).astype(np.uint32)
        self._length_at = self._lengths[self._id_at]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes and the bit offset of each block of ``BLOCK_TOKENS`` ids."""
        lengths = self._lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = offsets_of(lengths).view(np.uint64)
        starts = offsets[:-1]
        # The codes that start in one 32-bit word fit into that word and the next.
        shifted_codes = self._left_aligned.take(ids) >> (starts & 31)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, run_offsets(starts >> 5)[:-1]
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        payload = words.astype(">u4").tobytes()[: (int(offsets[-1]) + 7) // 8]
        return payload, starts[::BLOCK_TOKENS].astype(np.int64)

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks starting at ``block_offsets`` (in bits).

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        padded = payload + bytes(BLOCK_TOKENS * self._table_bits // 8 + 4)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        table_indices = np.empty((BLOCK_TOKENS, len(bit_offsets)), np.uint32)
        for row in table_indices:
            lookahead = word_at_byte.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            np.right_shift(lookahead, 32 - self._table_bits, out=row)
            bit_offsets += self._length_at.take(row)
        return self._id_at.take(table_indices).T.ravel()[:count]
