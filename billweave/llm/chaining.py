"""Find approximately matching passages in two word sequences using seed-chain-extend alignment.

Shared k-mers form *anchors*. Collinear anchors are chained, with a penalty for the gaps between
them. The gaps in each chain are then aligned to measure the passage's similarity. Edits near the
ends of a passage leave no anchors there, so each chain is also extended in both directions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from billweave.llm.arrays import run_offsets
from billweave.llm.words import ngram_hashes

ANCHOR_WORDS = 3
GAP_COST = 0.25
"""Penalty per word skipped in either sequence. A matched word scores 1."""
MAX_GAP_EDITS = 10
"""A gap that needs more edits is treated as unrelated text and splits the passage."""

# Anchors next to an insertion or deletion can overlap by this many words and still be chained.
_SLACK = ANCHOR_WORDS - 1
_NO_ANCHOR = -1


class Anchor(NamedTuple):
    """An exact ``length``-word match at ``start`` in the target and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """The word span ``[start, end)`` of the target; ``similarity`` is 1 minus edits per word."""

    start: int
    end: int
    similarity: float


class PrefixMaximum:
    """A Fenwick tree for prefix-maximum queries over (score, anchor) entries."""

    def __init__(self, size: int):
        self._tree = [(-np.inf, _NO_ANCHOR)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update the zero-based ``position`` to the maximum of its current value and ``entry``."""
        position += 1
        while position < len(self._tree):
            self._tree[position] = max(self._tree[position], entry)
            position += position & -position

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum entry in the first ``count`` positions."""
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count &= count - 1
        return best


def find_shared_passages(
    target: np.ndarray, source: np.ndarray, min_words: int, min_similarity: float
) -> list[Passage]:
    """Return the sorted, non-overlapping passages of ``target`` that have a match in ``source``.

    Every exact match of at least ``min_words`` words is contained in one of the passages.
    """
    # Also seed with min_words-long k-mers: short ones can match the wrong part of a repetitive source.
    exact_anchors = find_anchors(target, source, min_words)
    covered_end = 0
    for anchor in exact_anchors:
        covered_end = (
            anchor.start + anchor.length if anchor.start <= covered_end else covered_end
        )
    if exact_anchors and covered_end == len(target):
        return [Passage(0, covered_end, 1.0)]
    anchors = {*exact_anchors, *find_anchors(target, source, ANCHOR_WORDS)}
    passages = [
        passage
        for chain in chain_anchors(sorted(anchors))
        for passage in _align(chain, target, source, min_words, min_similarity)
    ]
    merged: list[Passage] = []
    for passage in sorted(passages):
        if merged and passage.start <= merged[-1].end:
            start, end, similarity = merged.pop()
            passage = Passage(
                start, max(end, passage.end), min(similarity, passage.similarity)
            )
        merged.append(passage)
    return merged


def allowed_edits(n_words: int, min_similarity: float) -> int:
    """Return the maximum edits for ``n_words``, tolerating floating-point error as in ``1 - 0.8``."""
    return int(n_words * (1 - min_similarity) + 1e-9)


def find_anchors(target: np.ndarray, source: np.ndarray, k: int) -> list[Anchor]:
    """Match each target k-mer to its first occurrence in the source and merge adjacent matches."""
    if min(len(target), len(source)) < k:
        return []
    source_hashes, first_positions = np.unique(
        ngram_hashes(source, k), return_index=True
    )
    target_hashes = ngram_hashes(target, k)
    indices = np.minimum(
        np.searchsorted(source_hashes, target_hashes), len(source_hashes) - 1
    )
    starts = np.flatnonzero(source_hashes[indices] == target_hashes)
    source_starts = first_positions[indices[starts]]
    runs = run_offsets(starts - np.arange(len(starts)), starts - source_starts)
    anchors = np.column_stack(
        [starts[runs[:-1]], source_starts[runs[:-1]], np.diff(runs) + k - 1]
    )
    # Among anchors starting in the same k-word bucket, the first and last cover all the others.
    bucket_offsets = run_offsets(anchors[:, 0] // k)
    keep_mask = np.zeros(len(anchors), bool)
    keep_mask[bucket_offsets[:-1]] = keep_mask[bucket_offsets[1:] - 1] = True
    return [Anchor(*anchor) for anchor in anchors[keep_mask].tolist()]


def chain_anchors(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Group anchors sorted by ``start`` into collinear chains, highest score first, in O(n log n).

    The gap penalty separates into one term for each adjacent anchor, so a sweep along the target
    only needs the best completed anchor that ends early enough in the source.
    """
    ends = [
        (a.start + a.length - _SLACK, a.source_start + a.length - _SLACK)
        for a in anchors
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    completed = PrefixMaximum(len(source_ends))
    scores, predecessors = [], []
    for anchor in anchors:
        while ends[pending[-1]][0] <= anchor.start:
            index = pending.pop()
            entry = scores[index] + GAP_COST * sum(ends[index]), index
            completed.offer(bisect_left(source_ends, ends[index][1]), entry)
        best_score, predecessor = completed.best(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = best_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else _NO_ANCHOR)

    visited = {_NO_ANCHOR}
    for current in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while current not in visited:
            visited.add(current)
            chain.append(anchors[current])
            current = predecessors[current]
        if chain:
            yield chain[::-1]


def edit_distance(first: Sequence[int], second: Sequence[int], max_edits: int) -> int:
    """Return the Levenshtein distance between two sequences, capped at ``max_edits + 1``."""
    for edits, wavefront in enumerate(_edit_wavefronts(first, second, max_edits)):
        if wavefront.get(len(second) - len(first)) == len(first):
            return edits
    return max_edits + 1


def _edit_wavefronts(
    first: Sequence[int], second: Sequence[int], max_edits: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest offset reached in ``first`` per diagonal, for 0 to ``max_edits`` edits.

    A diagonal is the offset in ``second`` minus the offset in ``first``.
    """
    wavefront = {0: -1}
    for edits in range(max_edits + 1):
        previous, wavefront = wavefront, {}
        for diagonal in range(max(-edits, -len(first)), min(edits, len(second)) + 1):
            end = min(len(first), len(second) - diagonal)
            substitution = previous.get(diagonal, -2) + 1
            deletion = previous.get(diagonal + 1, -2) + 1
            pos = min(max(substitution, deletion, previous.get(diagonal - 1, -1)), end)
            while pos < end and first[pos] == second[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront


def _extension_lengths_by_edits(
    first: Sequence[int], second: Sequence[int]
) -> dict[int, int]:
    """Map each edit count to the length of the longest aligned prefix of ``first``.

    A prefix must end in a match. To rule out chance alignments, it also needs either one matching
    word per edit or at least ``ANCHOR_WORDS`` matching words.
    """
    lengths = {0: 0}
    n_shared = min(
        sum(word in second for word in first), sum(word in first for word in second)
    )
    max_edits = n_shared if n_shared < ANCHOR_WORDS else MAX_GAP_EDITS
    for edits, wavefront in enumerate(_edit_wavefronts(first, second, max_edits)):
        min_length = edits + min(edits, ANCHOR_WORDS)
        for diagonal, pos in wavefront.items():
            shorter, longer = (
                (pos, pos + diagonal) if diagonal > 0 else (pos + diagonal, pos)
            )
            if (
                shorter > 0
                and longer >= min_length
                and first[pos - 1] == second[pos + diagonal - 1]
            ):
                lengths[edits] = max(pos, lengths.get(edits, 0))
    return lengths


def _can_reach_similarity(
    n_words: int, edits: int, min_words: int, min_similarity: float
) -> bool:
    """Check if a chain could meet ``min_similarity`` at ``min_words`` by anchor-free extension."""
    extra_edits = max(-(-(min_words - n_words) // ANCHOR_WORDS), 0)
    return edits + extra_edits <= allowed_edits(
        n_words + ANCHOR_WORDS * extra_edits, min_similarity
    )


def _extend_chain(
    chain: list[Anchor],
    edits: int,
    target: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> Passage | None:
    """Extend a chain containing ``edits`` edits at both ends and return the best passage, if any."""
    head, tail = chain[0], chain[-1]
    start, end = head.start, tail.start + tail.length
    left_flank = target[:start][::-1], source[: head.source_start][::-1]
    right_flank = target[end:], source[tail.source_start + tail.length :]
    window_size = ANCHOR_WORDS * MAX_GAP_EDITS
    flanks = [
        [words[:window_size].tolist() for words in flank]
        for flank in (left_flank, right_flank)
    ]
    n_shared = sum(
        word in source_words
        for target_words, source_words in flanks
        for word in target_words
    )
    if end - start - edits + n_shared < min_words - allowed_edits(
        min_words, min_similarity
    ):
        return None
    candidates = []
    for (left_edits, left_len), (right_edits, right_len) in product(
        *(_extension_lengths_by_edits(*flank).items() for flank in flanks)
    ):
        n_words = left_len + end - start + right_len
        total_edits = edits + left_edits + right_edits
        if n_words >= min_words and total_edits <= allowed_edits(
            n_words, min_similarity
        ):
            passage = Passage(
                start - left_len, end + right_len, 1 - total_edits / n_words
            )
            candidates.append((n_words - 2 * total_edits, n_words, passage))
    return max(candidates)[-1] if candidates else None


def _align(
    chain: list[Anchor],
    target: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> Iterator[Passage]:
    """Align a chain's gaps, splitting at the gap with the most edits until the subchains qualify."""
    if not _can_reach_similarity(
        chain[-1].start + chain[-1].length - chain[0].start,
        0,
        min_words,
        min_similarity,
    ):
        return
    edits = np.array(
        [
            edit_distance(
                target[a.start + a.length - _SLACK : b.start].tolist(),
                source[a.source_start + a.length - _SLACK : b.source_start].tolist(),
                MAX_GAP_EDITS,
            )
            for a, b in pairwise(chain)
        ]
    )
    subchains = [(0, len(chain) - 1)]
    while subchains:
        first, last = subchains.pop()
        n_words = chain[last].start + chain[last].length - chain[first].start
        if not _can_reach_similarity(n_words, 0, min_words, min_similarity):
            continue
        gap_edits, passage = edits[first:last], None
        total_edits = int(gap_edits.sum())
        if gap_edits.max(initial=0) <= MAX_GAP_EDITS and _can_reach_similarity(
            n_words, total_edits, min_words, min_similarity
        ):
            passage = _extend_chain(
                chain[first : last + 1],
                total_edits,
                target,
                source,
                min_words,
                min_similarity,
            )
        if passage:
            yield passage
        elif first < last:
            worst_gap = first + int(gap_edits.argmax())
            subchains += [(first, worst_gap), (worst_gap + 1, last)]
