"""Helpers for k-fold cross-validation."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import pmod

from yearfit.operators.blocks import add
from yearfit.operators.moments import Moments


def assign_fold(key: Column, num_folds: int) -> Column:
    """Map an integer key to a zero-based fold index."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return pmod(key, num_folds)


def moments_excluding_fold(
    moments_by_fold: dict[int, Moments], held_out_fold: int
) -> Moments | None:
    """Merge the moments of all folds except the held-out fold."""
    return reduce(
        add,
        (stats for fold, stats in moments_by_fold.items() if fold != held_out_fold),
        None,
    )
