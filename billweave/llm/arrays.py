"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

*Offsets* delimit the segments: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2**64. Empty segments sum to 0."""
    return np.diff(offsets_of(values)[offsets])


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    runs = run_offsets(sorted_values)
    return sorted_values[runs[:-1]], np.diff(runs)


def is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``lookup``, without sorting ``values``."""
    if not len(lookup):
        return np.zeros(len(values), bool)
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
