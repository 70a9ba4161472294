"""Quantiles for every position of a vector column, without a global sort or a shuffle of the rows.

Spark's exact ``percentile`` collects a group's values in one task. This module uses radix selection instead:
doubles are mapped to order-preserving integer keys, and each scan builds a histogram of the next few bits
for the keys that match the prefix found so far. It takes two scans for a small table and about four for
a hundred billion rows. Duplicate values only increment a count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame

from yearfit.operators.blocks import sum_blocks

# The first scan resolves the sign, the exponent and six mantissa bits.
_UNRESOLVED_BITS_AFTER_FIRST_SCAN = 46
_BITS_PER_SCAN = 11
# A key range with at most this many values is resolved in one final scan.
FINISH_AT = 16_384

_SIGN_BIT = np.uint64(1 << 63)


class _KeyRange(NamedTuple):
    """The keys ``low..high`` of one position. A scan buckets them by all but their lowest ``open_bits`` bits."""

    pos: int
    low: int = 0
    high: int = 2**64 - 1
    open_bits: int = _UNRESOLVED_BITS_AFTER_FIRST_SCAN


@dataclass(frozen=True)
class _BucketStats:
    """The minimum key, maximum key and count of each bucket in a key range, in ascending order."""

    open_bits: int
    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    @classmethod
    def merged(
        cls, open_bits: int, lows: np.ndarray, highs: np.ndarray, sizes: np.ndarray
    ) -> Self:
        """Merge entries that belong to the same bucket. The input must be sorted by ``lows``."""
        prefixes = lows >> np.uint64(open_bits)
        starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        return cls(
            open_bits,
            lows[starts],
            np.maximum.reduceat(highs, starts),
            np.add.reduceat(sizes, starts),
        )

    def __add__(self, other: Self) -> Self:
        lows = np.append(self.lows, other.lows)
        highs = np.append(self.highs, other.highs)
        order = np.argsort(lows, kind="stable")
        return self.merged(
            self.open_bits,
            lows[order],
            highs[order],
            np.append(self.sizes, other.sizes)[order],
        )


def exact_quantiles(
    df: DataFrame,
    vector: Column | str,
    probabilities: Sequence[float],
    around: np.ndarray | None = None,
) -> np.ndarray | None:
    """Return a matrix with a row per probability and a column per position of ``vector``, or None if ``df`` is empty.

    The p-quantile of n values is at rank ``p * (n - 1)``, interpolated linearly. Values must be finite.
    If ``around`` is given, quantiles are computed over the absolute deviations from those centres.
    """

    def to_ranks(n: int) -> np.ndarray:
        return np.asarray(probabilities) * (n - 1)

    n, values = _select_order_statistics(
        df.select(vector),
        lambda n: [*np.floor(to_ranks(n)), *np.ceil(to_ranks(n))],
        0.0,
        around,
    )
    if not n:
        return None
    lower, upper = np.split(values, 2)
    return lower + (upper - lower) * (to_ranks(n) % 1)[:, None]


def approximate_quantiles(
    df: DataFrame,
    vector: Column | str,
    probabilities: Sequence[float],
    rank_error: float,
) -> tuple[int, np.ndarray]:
    """Return the row count ``n`` and uninterpolated quantiles in the same layout as ``exact_quantiles``.

    Each is within ``rank_error * n + 1`` ranks of the exact quantile. This usually takes two scans at any table size.
    """
    return _select_order_statistics(
        df.select(vector),
        lambda n: np.round(np.asarray(probabilities) * (n - 1)),
        rank_error,
        None,
    )


def median_of_counts(counts: dict) -> float:
    """Return the median of a ``{value: count}`` histogram, averaging the two middle values."""
    values = sorted(counts)
    cum_counts = np.cumsum([counts[value] for value in values])
    lower, upper = np.searchsorted(
        cum_counts, [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], side="right"
    )
    return (values[lower] + values[upper]) / 2


def _select_order_statistics(
    vectors_df: DataFrame,
    get_ranks: Callable[[int], Sequence[float]],
    rank_error: float,
    around: np.ndarray | None,
) -> tuple[int, np.ndarray]:
    """Return the row count ``n`` and each position's values at the 0-based ranks ``get_ranks(n)``."""
    histograms = _scan_buckets(vectors_df, around, None)
    if histograms is None:
        return 0, np.empty((0, 0))
    full_ranges = sorted(histograms)
    n = int(histograms[full_ranges[0]].sizes.sum())
    targets = [
        (key_range, int(rank)) for rank in get_ranks(n) for key_range in full_ranges
    ]
    while True:
        targets = [
            _narrow_key_range(key_range, rank, histograms, rank_error * n)
            for key_range, rank in targets
        ]
        unresolved = {
            key_range for key_range, _ in targets if key_range.low < key_range.high
        }
        if not unresolved:
            keys = np.array(
                [key_range.low for key_range, _ in targets], dtype=np.uint64
            )
            return n, _from_sortable_keys(keys).reshape(-1, len(full_ranges))
        histograms = _scan_buckets(vectors_df, around, unresolved)


def _scan_buckets(
    vectors_df: DataFrame, around: np.ndarray | None, key_ranges: set[_KeyRange] | None
) -> dict | None:
    """Build a histogram for each key range, or for the full range of every position if none are given."""

    def summarize(values: np.ndarray) -> dict[_KeyRange, _BucketStats]:
        keys = _to_sortable_keys(
            (values if around is None else np.abs(values - around)).T
        )
        keys.sort(axis=1)
        histograms = {}
        for key_range in key_ranges or map(_KeyRange, range(len(keys))):
            column = keys[key_range.pos]
            low = np.uint64(key_range.low)
            high = np.uint64(key_range.high)
            matched = column[
                column.searchsorted(low) : column.searchsorted(high, side="right")
            ]
            if len(matched):
                histograms[key_range] = _BucketStats.merged(
                    key_range.open_bits,
                    matched,
                    matched,
                    np.ones(len(matched), dtype=int),
                )
        return histograms

    return sum_blocks(vectors_df, summarize)


def _narrow_key_range(
    key_range: _KeyRange,
    rank: int,
    histograms: dict[_KeyRange, _BucketStats],
    tolerance: float,
) -> tuple[_KeyRange, int]:
    """Return the key range of the bucket containing ``rank``, and the rank within that bucket.

    If the new rank is at most ``tolerance``, the bucket's minimum is close enough and the range collapses to it.
    """
    if key_range.low == key_range.high:
        return key_range, rank
    buckets = histograms[key_range]
    cum_counts = np.cumsum(buckets.sizes)
    index = cum_counts.searchsorted(rank, side="right")
    low, high, size = (
        int(column[index]) for column in (buckets.lows, buckets.highs, buckets.sizes)
    )
    rank -= int(cum_counts[index]) - size
    open_bits = (
        0 if size <= FINISH_AT else max((low ^ high).bit_length() - _BITS_PER_SCAN, 0)
    )
    return (
        _KeyRange(key_range.pos, low, low if rank <= tolerance else high, open_bits),
        rank,
    )


def _to_sortable_keys(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving unsigned integers: flip all bits of negatives, and the sign bit otherwise."""
    bits = np.add(values, 0.0, dtype=np.float64, order="C").view(np.uint64)
    bits ^= (bits.view(np.int64) >> 63).view(np.uint64) | _SIGN_BIT
    return bits


def _from_sortable_keys(keys: np.ndarray) -> np.ndarray:
    return np.where(keys & _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float64)
