"""Cache the token ids of pre-tokenised pieces to avoid re-encoding repeated pieces."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from yearfit.llm.batches import lengths_to_offsets, to_byte_buffers, take_segments

# A slot holds a piece shorter than _KEY_BYTES (the last byte encodes its length) and at most _MAX_IDS token ids.
_KEY_BYTES = 24
_MAX_IDS = 12

# For each length, the 64-bit masks that select that many leading bytes of a key.
_KEY_MASKS = (255 * np.tri(_KEY_BYTES, k=-1, dtype=np.uint8)).view("<u8")
_ID_MASKS = np.tri(_MAX_IDS + 1, _MAX_IDS, k=-1, dtype=bool)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class PieceCache:
    """A fixed-size, array-backed, direct-mapped cache from pieces to token ids. A collision evicts the old entry."""

    def __init__(self, vocab_size: int, slot_bits: int):
        self._slot_bits = slot_bits
        self._keys = np.zeros((2**slot_bits, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (2**slot_bits, _MAX_IDS), np.min_scalar_type(vocab_size - 1)
        )
        self._counts = np.zeros(2**slot_bits, np.uint8)

    def ids(
        self, pieces: pa.Array, encode: Callable[[pa.Array], tuple]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pieces and each piece's offset into them.

        ``encode`` receives the distinct cache misses and returns their concatenated ids and per-piece token counts.
        """
        encoded = pieces.dictionary_encode()
        keys, key_fits = _make_cache_keys(encoded.dictionary)
        slots = (
            (keys ^ keys >> 29) @ _HASH_MULTIPLIERS >> 64 - self._slot_bits
        ).astype(np.intp)
        is_hit = reduce(
            np.logical_and, (self._keys.take(slots, axis=0) == keys).T, key_fits
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_counts = self._counts[slots[hits]]
        cached_ids = self._ids.take(slots[hits], axis=0)[
            _ID_MASKS.take(cached_counts, axis=0)
        ]
        new_ids, new_counts = encode(encoded.dictionary.take(misses))
        new_ids = np.asarray(new_ids, self._ids.dtype)
        new_counts = np.asarray(new_counts, np.int64)
        self._remember(
            slots[misses], keys[misses], key_fits[misses], new_ids, new_counts
        )

        segment_idx = np.empty(len(keys), np.int32)
        segment_idx[np.append(hits, misses)] = np.arange(len(keys))
        offsets = lengths_to_offsets(np.append(cached_counts, new_counts))
        return take_segments(
            np.append(cached_ids, new_ids),
            offsets,
            segment_idx.take(encoded.indices.to_numpy()),
        )

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        key_fits: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ):
        to_cache = np.flatnonzero(key_fits & (counts <= _MAX_IDS))
        slots, first_idx = np.unique(slots[to_cache], return_index=True)
        to_cache = to_cache[first_idx]
        self._keys[slots], self._counts[slots] = keys[to_cache], counts[to_cache]
        self._ids[slots] = sliding_window_view(np.pad(ids, (0, _MAX_IDS)), _MAX_IDS)[
            lengths_to_offsets(counts)[to_cache]
        ]


def _make_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each piece into a key of 64-bit words. Return the keys and a mask of the pieces that fit untruncated."""
    data, offsets = to_byte_buffers(pieces)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES - 1)
    windows = np.ndarray(
        (len(data) + 1, _KEY_BYTES // 8),
        "<u8",
        np.pad(data, (0, _KEY_BYTES)),
        strides=(1, 8),
    )
    keys = windows[offsets[:-1]] & _KEY_MASKS[lengths]
    keys[:, -1] |= (lengths + 1).astype(np.uint64) << 56
    return keys, lengths == np.diff(offsets)
