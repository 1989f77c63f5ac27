r"""Vectorised state-machine pretokenizer, equivalent to the standard byte-level BPE regex.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class
defines a state transition function. Because function composition is associative, a prefix scan
computes the state at every position in a few array operations per level, with no character loop.
"""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billweave.llm.batches import binary_array, bytes_of

# Character classes. _LAST_* is whitespace followed by non-whitespace; _APOSTROPHE_* may start a
# one- or two-letter contraction.
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _WHITE,
    _LAST_SPACE,
    _LAST_WHITE,
    _APOSTROPHE_1,
    _APOSTROPHE_2,
) = range(8)
# States. Values 0-3 mean inside a run of the character class with the same value.
_AFTER_SPACE, _BETWEEN, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_CLASSES = _STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new piece."""
    if char_class == _LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    if char_class == _LAST_SPACE:
        return _AFTER_SPACE, True
    if char_class == _LAST_WHITE:
        return _BETWEEN, True
    if char_class in (_APOSTROPHE_1, _APOSTROPHE_2):
        if state in (_OTHER, _AFTER_SPACE):
            return _OTHER, False
        return (_ONE_TO_GO if char_class == _APOSTROPHE_1 else _TWO_TO_GO), True
    return char_class, state not in (char_class, _AFTER_SPACE)


class Pretokenizer:
    """Splits text using lookup tables for character classes and transition composition."""

    def __init__(self):
        self._classes = _code_point_classes()
        self._begins = np.array(
            [
                _step(state, char_class)[1]
                for state in _STATES
                for char_class in _CLASSES
            ]
        )
        char_transitions = [
            tuple(_step(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        start_transitions = [
            (_step(_BETWEEN, char_class)[0],) * len(_STATES) for char_class in _CLASSES
        ]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        transitions = char_transitions + start_transitions
        for transition in transitions:
            successors = {compose(transition, step) for step in char_transitions}
            transitions += sorted(successors.difference(transitions))
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._product = np.zeros(1 << 16, np.uint8)
        for low, first in enumerate(transitions):
            for high, second in enumerate(transitions):
                self._product[high << 8 | low] = transition_ids[compose(first, second)]
        self._state_after = np.array(
            [transition[_BETWEEN] for transition in transitions], np.uint8
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces, returning UTF-8 byte slices and per-text offsets."""
        data, offsets = bytes_of(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        is_boundary = np.zeros(len(code_points) + 2, bool)
        is_boundary[np.searchsorted(char_starts, offsets)] = True
        text_starts = np.flatnonzero(is_boundary[: len(code_points)])

        classes = self._classify(code_points, is_boundary)
        transitions = classes.copy()
        transitions[text_starts] += len(_CLASSES)
        states = np.roll(self._state_after.take(self._scan(transitions)), 1)
        states[text_starts] = _BETWEEN
        starts = char_starts[
            np.flatnonzero(self._begins.take(states * len(_CLASSES) + classes))
        ]
        return binary_array(data, np.append(starts, len(data))), np.searchsorted(
            starts, offsets
        )

    def _classify(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Assign character classes, using lookahead that stops at text boundaries."""
        classes = self._classes.take(code_points)
        is_space = classes == _WHITE
        run_ends = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(code_points)]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            classes[positions] = _APOSTROPHE_1 if len(suffix) == 1 else _APOSTROPHE_2
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of ``transitions`` under composition.

        Adjacent pairs are composed and scanned recursively, then the even positions are filled in.
        """
        if len(transitions) < 2:
            return transitions
        adjacent_pairs = transitions[: len(transitions) // 2 * 2].view("<u2")
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(self._product.take(adjacent_pairs))
        prefix_and_next = prefixes[1 : (len(transitions) - 1) // 2 * 2 + 1].view("<u2")
        prefixes[2::2] = self._product.take(prefix_and_next)
        return prefixes


def _code_point_classes() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Uses Arrow's character tables, which, like tokenizers, follow a newer Unicode version than
    Python's.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    text = code_points.tobytes().decode("utf-32-le")
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    characters = binary_array(data, np.append(starts, len(data))).view(pa.string())

    def build_mask(predicate) -> np.ndarray:
        return predicate(characters).to_numpy(zero_copy_only=False)

    classes = np.full(len(code_points), _OTHER, np.uint8)
    numerals = filter(str.isnumeric, text)
    classes[[ord(c) for c in numerals if unicodedata.category(c).startswith("N")]] = (
        _NUMBER
    )
    classes[build_mask(pc.utf8_is_decimal)] = _NUMBER
    classes[build_mask(pc.utf8_is_alpha)] = _LETTER
    classes[build_mask(pc.utf8_is_space)] = _WHITE
    classes[_SEPARATOR_CONTROLS] = _OTHER
    return classes
