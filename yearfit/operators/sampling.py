"""Bounded-size samples, used only to initialise or tune computations that then run over all rows."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from yearfit.operators.blocks import as_matrix


@dataclass(frozen=True)
class Reservoir:
    """Sample of the ``size`` vectors with the smallest random draws. Mergeable with ``+``, so it can share a scan."""

    size: int
    draws: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, size: int, draws: np.ndarray, vectors: np.ndarray) -> Self:
        indices = np.argsort(draws)[:size]
        return cls(size, draws[indices], vectors[indices])

    def __add__(self, other: Self) -> Self:
        return self.of(
            self.size,
            np.append(self.draws, other.draws),
            np.vstack([self.vectors, other.vectors]),
        )


def uniform_draw(seed: int, *id_cols: str) -> Column:
    """Hash the seed and id columns to a uniform value in 0..1 that is stable across partitionings and retries."""
    return xxhash64(lit(seed), *id_cols) / 2.0**64 + 0.5


def sample_matrix(
    df: DataFrame, column: str, n_rows: int, size: float, seed: int
) -> np.ndarray:
    """Collect about ``size`` of the ``n_rows`` vectors in ``df``. Use when a per-task reservoir would be too large."""
    return as_matrix(
        df.select(column).sample(min(1.0, size / n_rows), seed=seed).toArrow()[column]
    )
