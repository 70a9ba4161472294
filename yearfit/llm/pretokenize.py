r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regex.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

A lookup table assigns each code point a character class, and shifted copies of the array encode the pattern's
lookahead in that class. This reduces the pattern to a small finite automaton. Each class is a state transition
function and function composition is associative, so a parallel prefix scan computes the state before every code
point (Hillis and Steele, 1986).
"""

from functools import cache

import numpy as np
import tiktoken

# Character classes. The last four require lookahead: the final space or other whitespace before a non-whitespace
# character, and an apostrophe that starts a one- or two-letter contraction.
OTHER, LETTER, NUMBER, WHITE, LAST_SPACE, LAST_WHITE, QUOTE_ONE, QUOTE_TWO = (
    _CLASSES
) = range(8)

# States: inside a run of one of the first four classes, after a leading space, between pieces, and with one or
# two letters of a contraction remaining. A new piece enters the state with the same index as its first class.
(
    _IN_OTHER,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_WHITE,
    _AFTER_SPACE,
    _BETWEEN,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = _STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def class_table() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Unicode versions differ between libraries, so the classes are derived from tiktoken, which defines the encoding.
    Given a single class as its pattern, tiktoken drops all other characters.
    """
    code_points = np.setdiff1d(
        np.arange(0x110000), np.arange(0xD800, 0xE000), assume_unique=True
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    table = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        table[
            np.frombuffer(
                encoding.decode(encoding.encode_ordinary(all_chars)).encode(
                    "utf-32-le"
                ),
                "<u4",
            )
        ] = char_class
    return table


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the pieces in the UTF-8 texts stored in ``data`` at ``offsets``."""
    if not len(data):
        return np.zeros(1, np.int64)
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    classes = _with_lookahead(
        code_points, table.take(code_points), has_next=~is_text_start[1:]
    )
    states = _AUTOMATON.states_before(classes, np.flatnonzero(is_text_start[:-1]))
    return np.append(
        char_offsets[_AUTOMATON.opens_piece.take(states * len(_CLASSES) + classes)],
        len(data),
    )


def _with_lookahead(
    code_points: np.ndarray, classes: np.ndarray, has_next: np.ndarray
) -> np.ndarray:
    last_whitespace = np.flatnonzero(
        (classes[:-1] == WHITE) & (classes[1:] != WHITE) & has_next[:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[has_next[matches + offset]]
            matches = matches[code_points[matches + offset + 1] == ord(letter)]
        classes[matches] = QUOTE_ONE if len(suffix) == 1 else QUOTE_TWO
    return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new piece."""
    if state in (_ONE_TO_GO, _TWO_TO_GO) and char_class == LETTER:
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    base_class = OTHER if char_class in (QUOTE_ONE, QUOTE_TWO) else char_class
    if (
        base_class == state
        and base_class <= WHITE
        or state == _AFTER_SPACE
        and base_class < WHITE
    ):
        return base_class, False
    return char_class, True


class _Automaton:
    """Enumerates the transition functions of all class sequences so that composition is a table lookup."""

    def __init__(self):
        functions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        self._restarts = np.arange(len(functions), 2 * len(functions), dtype=np.uint8)
        functions += [(function[_BETWEEN],) * len(_STATES) for function in functions]
        for first in functions:
            for second in functions[: 2 * len(_CLASSES)]:
                if (
                    composed := tuple(second[state] for state in first)
                ) not in functions:
                    functions.append(composed)
        self._then = np.zeros(2**16, np.uint8)
        for row, first in enumerate(functions):
            for column, second in enumerate(functions):
                self._then[row << 8 | column] = functions.index(
                    tuple(second[state] for state in first)
                )
        self._is_open = np.array([len(set(function)) > 1 for function in functions])
        self._outcome = np.array(
            [function[_BETWEEN] for function in functions], np.uint8
        )
        self.opens_piece = np.array(
            [
                _transition(state, char_class)[1]
                for state in _STATES
                for char_class in _CLASSES
            ]
        )

    def states_before(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state before each code point, using a prefix scan that stops once every function is constant."""
        functions = classes.copy()
        functions[text_starts] = self._restarts[classes[text_starts]]
        stride = 1
        while self._is_open.take(functions).any():
            functions[stride:] = self._then.take(
                functions[:-stride].astype(np.uint16) << 8 | functions[stride:]
            )
            stride *= 2
        states = np.roll(self._outcome.take(functions), 1)
        states[text_starts] = _BETWEEN
        return states


_AUTOMATON = _Automaton()
