r"""Finding the slices of byte-level BPE with arrays, in place of the customary split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Every code point gets a class, which includes the little look-ahead that the pattern needs. A class is a function
from the splitter's state before the character to its state after it. Functions compose associatively, so one prefix
scan gives the state at every position, and state and class together tell whether a slice starts there.
"""

from enum import IntEnum

import numpy as np
import pyarrow.compute as pc

from sheetwright.llm.batches import all_characters, as_mask
from sheetwright.llm.scan import prefix_scan

# Suffixes that form their own slice together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Sentinel inserted after each text. As an index, it selects the entry appended to the class lookup table.
_SEPARATOR = -1


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    SHORT_APOSTROPHE = 3  # starts a one-letter contraction
    LONG_APOSTROPHE = 4  # starts a two-letter contraction
    WHITE = 5
    LAST_SPACE = 6  # U+0020 followed by non-whitespace
    LAST_WHITE = 7  # any other whitespace followed by non-whitespace
    SEPARATOR = 8


class _State(IntEnum):
    CLOSED = 0  # the next character always starts a slice
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    WHITE = 4
    LEADING_SPACE = 5
    ONE_TO_GO = 6  # letters remaining in a contraction
    TWO_TO_GO = 7


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a slice."""
    match char_class:
        case _CharClass.LETTER if state is _State.TWO_TO_GO:
            return _State.ONE_TO_GO, False
        case _CharClass.LETTER if state is _State.ONE_TO_GO:
            return _State.CLOSED, False
        case _CharClass.LETTER:
            return _State.LETTERS, state not in (_State.LETTERS, _State.LEADING_SPACE)
        case _CharClass.NUMBER:
            return _State.NUMBERS, state not in (_State.NUMBERS, _State.LEADING_SPACE)
        case _CharClass.WHITE:
            return _State.WHITE, state is not _State.WHITE
        case _CharClass.LAST_SPACE:
            return _State.LEADING_SPACE, True
        case _CharClass.LAST_WHITE | _CharClass.SEPARATOR:
            return _State.CLOSED, True
        case _ if state in (_State.OTHERS, _State.LEADING_SPACE):
            return _State.OTHERS, False
        case _CharClass.SHORT_APOSTROPHE:
            return _State.ONE_TO_GO, True
        case _CharClass.LONG_APOSTROPHE:
            return _State.TWO_TO_GO, True
        case _:
            return _State.OTHERS, True


class Pretokenizer:
    def __init__(self) -> None:
        characters = all_characters()
        class_masks = [
            as_mask(pc.utf8_is_alpha(characters)),
            as_mask(pc.utf8_is_numeric(characters)),
        ]
        classes = np.select(
            class_masks, [_CharClass.LETTER, _CharClass.NUMBER], _CharClass.OTHER
        )
        classes[_WHITE_SPACE] = _CharClass.WHITE
        self._classes = np.append(classes, _CharClass.SEPARATOR).astype(np.uint8)

        # The classes generate only a few dozen transition functions. Index them, classes first, to compose by lookup.
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _State)
            for char_class in _CharClass
        ]
        for first in transitions:
            composed = dict.fromkeys(
                _compose_transitions(first, second)
                for second in transitions[: len(_CharClass)]
            )
            transitions.extend(
                [transition for transition in composed if transition not in transitions]
            )
        self._composed = np.array(
            [
                [transitions.index(_compose_transitions(a, b)) for b in transitions]
                for a in transitions
            ],
            np.uint8,
        )
        self._starts = np.array(
            [
                [
                    _transition(prefix[_State.CLOSED], char_class)[1]
                    for char_class in _CharClass
                ]
                for prefix in transitions
            ]
        )

    def slice_starts(
        self, code_points: np.ndarray, text_stops: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the code points that start a slice, for concatenated texts ending at ``text_stops``."""
        classes = self._classify(np.insert(code_points, text_stops, _SEPARATOR))
        prefix_transitions = prefix_scan(
            classes, lambda first, second: _lookup_2d(self._composed, first, second)
        )
        # The last position is a separator, so rolling it to the front gives the first text the correct initial state.
        return _lookup_2d(self._starts, np.roll(prefix_transitions, 1), classes)[
            classes != _CharClass.SEPARATOR.value
        ]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _CharClass.WHITE.value)
            & (classes[1:] <= _CharClass.OTHER.value)
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "),
            _CharClass.LAST_SPACE,
            _CharClass.LAST_WHITE,
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = (
                _CharClass.SHORT_APOSTROPHE
                if len(contraction) == 1
                else _CharClass.LONG_APOSTROPHE
            )
        return classes


def _compose_transitions(
    first: tuple[_State, ...], second: tuple[_State, ...]
) -> tuple[_State, ...]:
    return tuple(second[state] for state in first)


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Equivalent to ``table[rows, columns]``, but several times faster for single-byte indices."""
    return table.take(rows * np.uint16(table.shape[1]) + columns)
