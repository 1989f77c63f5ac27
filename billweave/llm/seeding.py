"""Seed density filters for finding candidate duplicate passages.

A seed is an n-gram of ``SEED_WORDS`` words. One edit invalidates at most that many seeds, so a
passage's length and similarity give a lower bound on the seeds it shares with its source.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from billweave.llm.arrays import mix64
from billweave.llm.chaining import ANCHOR_WORDS, allowed_edits
from billweave.llm.words import ngram_hashes

SEED_WORDS = ANCHOR_WORDS

_SEED_BATCH_SIZE = 2048


class MatchThresholds(NamedTuple):
    """A duplicate passage's minimum length and minimum similarity to its source."""

    min_words: int
    min_similarity: float

    @property
    def least_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source, e.g. 18 for 50 words at 0.8."""
        return min(_max_spans_by_seed_count(self))

    @property
    def longest_span(self) -> int:
        """Maximum window length, in words, that must be checked in a passage or its source.

        A passage of ``2 * min_words`` or more has a half that is at least as similar as the whole.
        """
        return 2 * self.min_words + allowed_edits(
            2 * self.min_words, self.min_similarity
        )

    @property
    def several(self) -> int:
        """Seed count threshold for direct alignment.

        A document with the first occurrence of this many of a passage's seeds is aligned with the
        passage immediately.
        """
        return max(self.least_seeds // 4, 1)

    @property
    def keeps_long_seed(self) -> bool:
        """Whether a passage must share a :func:`long_seed_hashes` key with any other source.

        With no shared long seed, the matching runs between edits average at most three words, and
        the last has five. Two adjacent seeds that first occur in the source can mask a long seed,
        or two more words.
        """
        max_extra_words = 5 + 2 * max(self.several - 2, 0)
        lengths = range(self.min_words, 2 * self.min_words)
        return all(
            n - 4 * allowed_edits(n, self.min_similarity) > max_extra_words
            for n in lengths
        )


def long_seed_hashes(
    hashes: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the four words at each position plus the next two, with and without a one-word gap.

    Contiguous and gapped seeds are hashed the same way, so they match across a substitution,
    insertion or deletion. Unlike three-word seeds, six-word seeds rarely match by chance.
    Returns the hash keys and their positions.
    """
    text_ends = offsets[np.searchsorted(offsets, positions, "right")]
    prefix_hashes = ngram_hashes(hashes, 4)
    suffix_hashes = ngram_hashes(hashes, 2)
    starts_by_shift = {
        shift: positions[positions + shift + 2 <= text_ends] for shift in (4, 5)
    }
    keys = [
        mix64(prefix_hashes[starts] + suffix_hashes[starts + shift])
        for shift, starts in starts_by_shift.items()
    ]
    return np.concatenate(keys), np.concatenate(list(starts_by_shift.values()))


def dense_seed_mask(
    text_ids: np.ndarray, positions: np.ndarray, rule: MatchThresholds, spare: int = 0
) -> np.ndarray:
    """Return a mask of the seeds that are dense enough to belong to a duplicate passage.

    Seeds must be sorted by text and position. Required seed counts are reduced by ``spare``.
    """
    return dense_window_mask(
        text_ids,
        positions,
        {count - spare: span for count, span in _max_spans_by_seed_count(rule).items()},
    )


def dense_window_mask(
    text_ids: np.ndarray, positions: np.ndarray, max_spans: dict[int, int]
) -> np.ndarray:
    """Flag seeds in any group of ``count`` seeds of one text within ``max_spans[count]`` words."""
    packed_positions = (text_ids << 32) + positions
    indices = np.arange(len(positions))
    window_sizes = np.zeros(len(packed_positions), np.int64)
    counts = np.maximum([*max_spans], 1)[:, None]
    span_limits = np.array([*max_spans.values()])[:, None]
    padded = np.concatenate([packed_positions, np.full(counts.max(), 1 << 62)])
    for start in range(0, len(packed_positions), _SEED_BATCH_SIZE):
        batch = slice(start, start + _SEED_BATCH_SIZE)
        within_span = (
            padded.take(indices[batch] + (counts - 1)) - packed_positions[batch]
            <= span_limits - SEED_WORDS
        )
        window_sizes[batch] = (within_span * counts.astype(np.int32)).max(axis=0)
    return np.maximum.accumulate(indices + window_sizes) > indices


def dense_shared_word_mask(
    text_ids: np.ndarray, positions: np.ndarray, rule: MatchThresholds
) -> np.ndarray:
    """Return a mask of the shared words that are dense enough to belong to a duplicate passage.

    Words must be sorted by text and position. Unlike seed density, word density distinguishes a
    passage from a shorter phrase or a run of one repeated word.
    """
    min_matches = rule.min_words - allowed_edits(*rule)
    indices = np.arange(len(positions))
    is_window_start = np.zeros(len(positions), bool)
    if len(positions) < min_matches:
        return is_window_start
    # From a passage's first matching word to its last, this score drops by less than one word.
    score = indices - rule.min_similarity * positions - text_ids * len(positions)
    lower_bound = np.minimum.accumulate(score) - (1 - rule.min_similarity) - 1e-3
    suffix_max = np.maximum.accumulate(score[::-1])[::-1]
    is_window_start[: len(positions) - min_matches + 1] = (
        suffix_max[min_matches - 1 :] >= lower_bound[: len(positions) - min_matches + 1]
    )
    return np.maximum.accumulate(indices + min_matches * is_window_start) > indices


@cache
def _max_spans_by_seed_count(rule: MatchThresholds) -> dict[int, int]:
    """Map each seed count to the maximum passage or source length that can share so few seeds."""
    return {
        n - SEED_WORDS + 1 - SEED_WORDS * allowed_edits(n, rule.min_similarity): n
        for n in range(rule.min_words, rule.longest_span)
    }
