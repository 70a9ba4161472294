"""Nonlinear models: quadratic terms, a single-index spline and isotonic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from yearfit.models.linear import require_rows
from yearfit.models.shrinkage import ridge
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.scans import FitSteps, run_fit_steps

# Spline knot locations, in standard deviations of the linear index from its mean.
_KNOTS = np.array([-3.0, -2.0, -1.25, -0.5, 0.0, 0.5, 1.0, 1.5])
# Ridge prior strength for both stages, in zero-effect pseudo-observations. Only matters for small tables.
_PRIOR_ROWS = 30


@dataclass(frozen=True)
class SplineModel:
    """A linear model plus a piecewise-linear spline over a single linear index of the features.

    Years are left-skewed, concentrated near the present with a long tail into the past, so a linear fit
    overpredicts at one end and underpredicts at the other. The spline captures that nonlinearity.
    """

    index_weights: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    lo: float = -np.inf
    hi: float = np.inf

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a block of features, clipped to ``[lo, hi]``."""
        raw = (
            _rowwise_dot(
                _spline_terms(features, self.index_weights, self.knots), self.weights
            )
            + self.intercept
        )
        return raw.clip(self.lo, self.hi)


@dataclass(frozen=True)
class QuadraticModel:
    """A linear model on ``quadratic_terms``, with the intercept last and predictions clipped to ``[lo, hi]``."""

    centres: np.ndarray
    coefficients: np.ndarray
    lo: float = -np.inf
    hi: float = np.inf

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a block of features, using a quadratic form to avoid materialising the products."""
        width = features.shape[1]
        centred = features[:, : len(self.centres)] - self.centres
        form = np.zeros((len(self.centres),) * 2)
        form[np.triu_indices(len(form))] = self.coefficients[width:-1]
        raw = (
            features @ self.coefficients[:width]
            + (centred @ form * centred).sum(axis=1)
            + self.coefficients[-1]
        )
        return raw.clip(self.lo, self.hi)


def fit_spline_model(train_df: DataFrame) -> SplineModel:
    """Fit a spline model in two scans: the first fits the index, the second fits all weights given that index."""
    return run_fit_steps(train_df, spline_fit_steps(require_rows(moments_of(train_df))))


def spline_fit_steps(stats: Moments) -> FitSteps:
    """Yield the fit step for the second scan of ``fit_spline_model``, given the training moments."""
    penalty = _PRIOR_ROWS / stats.n
    index_weights = ridge(stats, penalty).weights
    index_stddev = np.sqrt(
        max(index_weights @ stats.scatter[:-1, :-1] @ index_weights, 0.0) / stats.n
    )
    knots = index_weights @ stats.feature_means + index_stddev * _KNOTS

    def summarize(features: np.ndarray, labels: np.ndarray) -> Moments:
        return Moments.of(_spline_terms(features, index_weights, knots), labels)

    second_stage = ridge((yield summarize), penalty)
    return SplineModel(
        index_weights, knots, second_stage.weights, second_stage.intercept
    )


def quadratic_terms(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Append the pairwise products (``i <= j``) of the first ``len(centres)`` features, centred on ``centres``."""
    centred = features[:, : len(centres)] - centres
    i, j = np.triu_indices(len(centres))
    return np.hstack([features, centred[:, i] * centred[:, j]])


def isotonic_regression(
    values: Sequence[float], weights: Sequence[float]
) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_length = pools.pop()
            mean += (prev_mean - mean) * prev_weight / (prev_weight + weight)
            weight, length = weight + prev_weight, length + prev_length
        pools.append((mean, weight, length))
    return np.array([mean for mean, _, length in pools for _ in range(length)])


def _spline_terms(
    features: np.ndarray, index_weights: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            features,
            np.maximum(_rowwise_dot(features, index_weights)[:, None] - knots, 0.0),
        ]
    )


def _rowwise_dot(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` without BLAS, whose rounding depends on a row's position in the block."""
    return np.einsum("ij,j->i", matrix, vector)
