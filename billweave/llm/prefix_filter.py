"""Candidate filtering and verification within one tile of the Jaccard similarity join.

Implements the PPJoin+ filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008), vectorised over all candidates of a probe set. Similarity thresholds are integer
percentages, so comparisons have no rounding error.
"""

import numpy as np

from billweave.llm.arrays import offsets_of, segment_ids, concat_ranges, segment_sums

SUFFIX_PARTS = 8


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return prefix lengths that guarantee any two similar sets share a prefix element."""
    min_overlap = -(-percent * sizes // 100)
    return np.minimum(sizes - min_overlap + 1, sizes)


class PrefixIndex:
    """Ordered sets with an inverted index over the prefixes of those selected by ``indexed``.

    ``sizes`` may exceed the number of stored ``elements``: elements unique to one set sort first
    and are omitted.
    """

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        indexed: np.ndarray,
        percent: int,
    ):
        distinct, self.ranks = np.unique(elements, return_inverse=True)
        self.offsets = offsets
        self.sizes = sizes
        self.percent = percent
        self.owner = segment_ids(offsets)
        self.by_set_and_rank = self.owner * len(distinct) + self.ranks
        self.prefixes = prefix_lengths(sizes, percent) - (sizes - np.diff(offsets))
        self.marked = np.zeros(len(distinct), bool)

        positions = concat_ranges(offsets[:-1][indexed], self.prefixes[indexed])
        self.postings = positions[np.argsort(self.ranks[positions])]
        self.first_posting = offsets_of(
            np.bincount(self.ranks[positions], minlength=len(distinct))
        )

    def earlier_partners(
        self, probe: int, groups: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the indexed sets that precede ``probe`` and meet the similarity threshold.

        If ``groups`` provides a label per set, sets in the same group as ``probe`` are skipped.
        """
        probe_ranks = self.ranks[self.offsets[probe] : self.offsets[probe + 1]]
        candidates, overlap, starts = self._prefix_matches(
            probe, probe_ranks[: self.prefixes[probe]]
        )
        if not len(candidates):
            return candidates
        probe_size = self.sizes[probe]
        sizes = self.sizes[candidates]
        # Overlap still required from the suffixes, which start after the last prefix match.
        required = (
            -(-self.percent * (probe_size + sizes) // (100 + self.percent)) - overlap
        )
        probe_starts = np.searchsorted(probe_ranks, self.ranks[starts - 1], "right")

        length_ok = 100 * np.minimum(probe_size, sizes) >= self.percent * np.maximum(
            probe_size, sizes
        )
        position_ok = (
            np.minimum(
                len(probe_ranks) - probe_starts, self.offsets[candidates + 1] - starts
            )
            >= required
        )
        active = np.flatnonzero(length_ok & position_ok)
        if groups is not None:
            active = active[groups[candidates[active]] != groups[probe]]
        upper_bound = self._suffix_bound(
            probe_ranks, probe_starts[active], candidates[active], starts[active]
        )
        active = active[upper_bound >= required[active]]
        return candidates[active][
            self._suffix_overlap(probe_ranks, candidates[active], starts[active])
            >= required[active]
        ]

    def _prefix_matches(self, probe: int, prefix: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return candidate sets, their prefix overlaps, and the position after each last match."""
        starts = self.first_posting[prefix]
        positions = self.postings[
            concat_ranges(starts, self.first_posting[prefix + 1] - starts)
        ]
        positions = np.sort(positions[positions < self.offsets[probe]])
        last = np.flatnonzero(np.diff(self.owner[positions], append=-1))
        return (
            self.owner[positions[last]],
            np.diff(last, prepend=-1),
            positions[last] + 1,
        )

    def _suffix_bound(
        self,
        probe_ranks: np.ndarray,
        probe_starts: np.ndarray,
        candidates: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each candidate's suffix overlap with the probe.

        Both suffixes are split at the same pivots. The overlap of each pair of segments is at most
        the length of the shorter one.
        """
        pivots = np.arange(1, SUFFIX_PARTS) * len(probe_ranks) // SUFFIX_PARTS
        pivot_keys = candidates[:, None] * len(self.marked) + probe_ranks[pivots]
        positions = np.searchsorted(self.by_set_and_rank, pivot_keys)
        splits = np.maximum(
            np.column_stack([starts, positions, self.offsets[candidates + 1]]),
            starts[:, None],
        )
        probe_splits = np.maximum(
            np.concatenate([[0], pivots, [len(probe_ranks)]]), probe_starts[:, None]
        )
        return np.minimum(np.diff(splits), np.diff(probe_splits)).sum(axis=1)

    def _suffix_overlap(
        self, probe_ranks: np.ndarray, candidates: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self.offsets[candidates + 1] - starts
        self.marked[probe_ranks] = True
        in_probe = self.marked[self.ranks[concat_ranges(starts, lengths)]]
        self.marked[probe_ranks] = False
        return segment_sums(in_probe, offsets_of(lengths))
