r"""Regex-free pre-tokenization of text into the pieces that byte-level BPE encodes independently.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is classified with a lookup table and two code points of lookahead. A small finite
automaton over those classes detects piece boundaries. Its transitions are state-to-state functions,
and function composition is associative, so a parallel prefix scan computes all states at once.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopmart.llm.arrays import to_binary

LETTER, NUMBER, OTHER, BLANK, LAST_BLANK, LEADING_SPACE, QUOTE_1, QUOTE_2 = _CLASSES = (
    range(8)
)
IDLE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, OWES_1, OWES_2 = (
    _STATES
) = range(8)

# Suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SURROGATES = slice(0xD800, 0xE000)
_START_STATE_BY_CLASS = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    OTHER: IN_OTHERS,
    BLANK: IN_BLANKS,
    LAST_BLANK: IDLE,
    LEADING_SPACE: AFTER_SPACE,
    QUOTE_1: OWES_1,
    QUOTE_2: OWES_2,
}


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after consuming a code point, and whether that code point starts a piece."""
    if state in (OWES_1, OWES_2) and char_class == LETTER:
        return (OWES_1 if state == OWES_2 else IDLE), False
    if state in (AFTER_SPACE, IN_OTHERS) and char_class in (QUOTE_1, QUOTE_2):
        return IN_OTHERS, False
    extends = char_class in (LETTER, NUMBER, OTHER, BLANK) and state in (
        _START_STATE_BY_CLASS[char_class],
        AFTER_SPACE,
    )
    return _START_STATE_BY_CLASS[char_class], not extends


class _Automaton:
    """Lookup tables for the automaton's transition functions and their closure under composition.

    An input symbol is a character class. At the start of a text, it is offset by the number of
    classes to signal a state reset.
    """

    def __init__(self):
        transitions = [
            [_step(state, char_class) for state in _STATES] for char_class in _CLASSES
        ]
        transitions += [
            [_step(IDLE, char_class)] * len(_STATES) for char_class in _CLASSES
        ]
        base_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(base_functions))
        for first in functions:
            composed = dict.fromkeys(
                self._then(first, second) for second in base_functions
            )
            functions.extend([func for func in composed if func not in functions])
        func_ids = {func: index for index, func in enumerate(functions)}
        self._of_symbol = np.array(
            [func_ids[func] for func in base_functions], np.uint8
        )
        # Both tables are indexed by a packed byte pair, with the earlier element in the low byte.
        self._composed = np.zeros((len(functions), 256), np.uint8)
        self._begins = np.zeros((len(transitions), 256), bool)
        for index, first in enumerate(functions):
            self._composed[:, index] = [
                func_ids[self._then(first, second)] for second in functions
            ]
            self._begins[:, index] = [row[first[IDLE]][1] for row in transitions]

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def _scan(self, func_ids: np.ndarray) -> np.ndarray:
        """Compose the functions with an inclusive prefix scan in linear work (Blelloch, 1990)."""
        if len(func_ids) < 2:
            return func_ids
        scanned = func_ids.copy()
        even_length = len(func_ids) // 2 * 2
        scanned[1::2] = self._scan(
            self._composed.take(func_ids[:even_length].view("<u2"))
        )
        scanned[2::2] = self._composed.take(
            _pack_byte_pair(scanned[1:-1:2], func_ids[2::2])
        )
        return scanned

    def beginnings(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that start a piece. The first symbol must start a text."""
        prefixes = np.roll(self._scan(self._of_symbol.take(symbols)), 1)
        return self._begins.take(_pack_byte_pair(prefixes, symbols))


def _pack_byte_pair(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high.astype(np.uint16) << 8 | low


_get_automaton = cache(_Automaton)


@cache
def _build_class_table() -> np.ndarray:
    """Map each code point to its class using Arrow's Unicode data, which is newer than Python's."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = to_binary(
        data, np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    )
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
    ):
        table[code_points[np.asarray(predicate(characters.cast(pa.string())))]] = (
            char_class
        )
    table[_WHITESPACE_CODE_POINTS] = BLANK
    return table


def _classify_code_points(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the class of each code point, accounting for the pattern's lookahead."""
    classes = _build_class_table().take(code_points)
    same_text = np.ones(len(code_points) + 2, bool)
    same_text[text_starts] = False
    run_ends = np.flatnonzero(
        (classes[:-1] == BLANK) & (classes[1:] != BLANK) & same_text[1:-2]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), LEADING_SPACE, LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            lookahead = code_points.take(matches + offset, mode="clip")
            matches = matches[same_text[matches + offset] & (lookahead == letter)]
        classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
    classes[text_starts[text_starts < len(code_points)]] += len(_CLASSES)
    return classes


def find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each piece's byte offset in the concatenated UTF-8 ``data``, then the end offset.

    An invalid UTF-8 byte is treated as a character that is not a letter, number or whitespace.
    """
    byte_starts = offsets[offsets < len(data)]
    # A leading continuation byte must not complete a character from the previous text.
    if len(invalid_starts := byte_starts[data[byte_starts] >> 6 == 0b10]):
        data = data.copy()
        data[invalid_starts] = 0xFF
    text = str(data, "utf-8", "surrogateescape")
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    non_ascii_indices = np.flatnonzero(code_points > 0x7F)
    non_ascii = code_points[non_ascii_indices]
    is_invalid_byte = non_ascii >> 8 == 0xDC
    extra_bytes = np.where(
        is_invalid_byte, 0, 1 + (non_ascii > 0x7FF) + (non_ascii > 0xFFFF)
    )
    # Difference between the byte offset and code point index after each non-ASCII character.
    shifts = np.append(0, extra_bytes.cumsum())
    text_starts = (
        offsets - shifts[np.searchsorted(non_ascii_indices + shifts[:-1], offsets)]
    )
    starts = np.flatnonzero(
        _get_automaton().beginnings(_classify_code_points(code_points, text_starts))
    )
    return np.append(
        starts + shifts[np.searchsorted(non_ascii_indices, starts)], len(data)
    )
