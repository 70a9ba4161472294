"""Vectorized Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word are a selector that gives the count and bit width of the values packed into the
other 60, lowest bits first. Selector 0 is an escape for values wider than 60 bits: it stores the top four bits and
emits no value itself, and the next word stores the rest. Every word can thus be parsed without the preceding ones.

Values are encoded in word-aligned blocks, so a reader with the block offsets can decode any range independently.
"""

import numpy as np

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)
ESCAPE, SINGLE = 0, 15

BLOCK_VALUES = 1024

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = np.uint64(2**_PAYLOAD_BITS - 1)


def encode(
    values: np.ndarray, block_values: int = BLOCK_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the words and the word offset of each block of ``block_values`` values."""
    if len(values) and values.min() < 0:
        raise ValueError("only values that are not negative can be coded")
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    best_selectors = _choose_selectors(values, block_values)
    starts = _find_word_starts(
        SELECTOR_COUNTS.astype(np.uint8)[best_selectors], block_values
    )
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[value_offsets + slot].astype(np.uint64) << slot * int(
                SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload & _PAYLOAD_MASK
    escape_indices = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    words = np.insert(
        words,
        escape_indices,
        values[starts[escape_indices]].astype(np.uint64) >> _PAYLOAD_BITS,
    )
    block_starts = np.searchsorted(starts, np.arange(0, len(values), block_values))
    return words, block_starts + np.searchsorted(escape_indices, block_starts)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of one or more complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_BIT_WIDTHS[selector])
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[value_offsets + slot] = payload >> slot * width & 2**width - 1
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _choose_selectors(values: np.ndarray, block_values: int) -> np.ndarray:
    """Return, for each position, the selector that packs the most values without crossing a block boundary.

    If a selector fits, so does every selector that packs fewer values, so it is enough to count those that fit.
    Each sliding-window maximum is computed from two overlapping windows of the previous length.
    """
    n_blocks = -(-len(values) // block_values)
    remaining = np.tile(
        np.minimum(np.arange(block_values, 0, -1), 255).astype(np.uint8), n_blocks
    )[: len(values)]
    tail = min(len(values), 255)
    remaining[len(values) - tail :] = np.minimum(
        remaining[len(values) - tail :], np.arange(tail, 0, -1)
    )
    selectors = np.full(len(values), SINGLE, np.uint8)
    window_max = values
    for selector in range(SINGLE - 1, ESCAPE, -1):
        count = int(SELECTOR_COUNTS[selector])
        shift = int(SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1])
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        fits = (window_max < 2 ** int(SELECTOR_BIT_WIDTHS[selector])) & (
            remaining[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(steps: np.ndarray, block_values: int) -> np.ndarray:
    """Return the index of each word's first value, using a greedy scan vectorized across blocks."""
    is_start = np.zeros(len(steps) + 1, bool)
    is_start[-1] = True
    cursors = np.arange(0, len(steps), block_values)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + steps[cursors]
        cursors = cursors[~is_start[cursors]]
    return np.flatnonzero(is_start[:-1])
