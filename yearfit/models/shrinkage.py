"""Regularised linear models: penalised regression, early stopping and dimensionality reduction.

Under squared loss, the moments are sufficient statistics for all of these models. A full regularisation
path therefore needs only the scan that computed the moments, regardless of the number of steps.
"""

import math
from collections.abc import Iterator

import numpy as np

from yearfit.models.linear import (
    LinearModel,
    checked_correlation,
    inverse_scatter,
    solve_if_unique,
    solve_ols,
)
from yearfit.operators.moments import Moments

_LASSO_DUALITY_GAP = 1e-8

# Reductions in squared error within this relative tolerance are treated as ties.
_TIE_TOLERANCE = 1e-10


def ridge(
    stats: Moments, penalty: float, scales: np.ndarray | None = None
) -> LinearModel:
    """Minimise the mean squared error plus ``penalty`` times the sum of the squared weights.

    The penalty applies to the weights of the features divided by ``scales`` (z-scores by default).
    """
    scales = stats.deviations if scales is None else scales
    gram, xty = _scaled_normal_equations(stats, scales)
    weights = np.linalg.solve(gram + penalty * np.eye(stats.width), xty)
    return LinearModel.through_means(weights / scales, stats)


def lasso(stats: Moments, penalty: float, max_steps: int = 500_000) -> LinearModel:
    """Minimise ``lasso_objective``; dropped features get a weight of exactly 0.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009), restarting whenever the
    momentum opposes the descent direction. Stops once the relative duality gap is at most 1e-8.
    """
    gram, xty = _scaled_normal_equations(stats, stats.deviations)
    label_variance = stats.scatter[-1, -1] / stats.n
    step_size = 1 / max(np.linalg.eigvalsh(gram)[-1], 1.0)
    weights = lookahead = np.zeros(stats.width)
    momentum_steps = 0
    for _ in range(max_steps):
        if _lasso_is_optimal(weights, gram, xty, label_variance, penalty):
            return LinearModel.through_means(weights / stats.deviations, stats)
        updated = lookahead + step_size * (xty - gram @ lookahead)
        thresholded = updated - updated.clip(-step_size * penalty, step_size * penalty)
        momentum_steps = (
            0
            if (lookahead - thresholded) @ (thresholded - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = thresholded, thresholded + momentum_steps / (
            momentum_steps + 3
        ) * (thresholded - weights)
    raise ArithmeticError(f"the lasso did not converge in {max_steps:,} steps")


def lasso_objective(model: LinearModel, stats: Moments, penalty: float) -> float:
    """Return half the mean squared error plus ``penalty`` times the L1 norm of the standardised weights."""
    return model.squared_error(stats) / stats.n / 2 + penalty * float(
        np.abs(model.weights) @ stats.deviations
    )


def gradient_descent(
    stats: Moments, learning_rate: float, num_steps: int
) -> Iterator[LinearModel]:
    """Yield the initial zero-weight model, then the model after each full-batch gradient step on z-scores."""
    gram, xty = _scaled_normal_equations(stats, stats.deviations)
    weights = np.zeros(stats.width)
    for _ in range(num_steps + 1):
        yield LinearModel.through_means(weights / stats.deviations, stats)
        weights = weights + learning_rate * (xty - gram @ weights)


def fit_component_regressions(stats: Moments) -> tuple[np.ndarray, list[LinearModel]]:
    """Return the descending correlation eigenvalues and the fits on the first 1, 2, ... principal components."""
    correlation, norms = checked_correlation(stats)
    eigenvalues, components = (
        array[..., ::-1] for array in np.linalg.eigh(correlation)
    )
    component_weights = components.T @ (stats.scatter[:-1, -1] / norms) / eigenvalues
    weights_by_count = np.cumsum(components * component_weights, axis=1).T / norms
    return eigenvalues, [
        LinearModel.through_means(weights, stats) for weights in weights_by_count
    ]


def forward_selection(
    stats: Moments, max_features: int
) -> Iterator[tuple[int, LinearModel]]:
    """Greedily add the feature that most reduces the squared error; yield its position and the refitted model.

    Ties are broken by lowest position. Features that would make the fit singular are skipped.
    """
    residual_scatter = stats.scatter.copy()
    selected, remaining = [], list(range(stats.width))
    while remaining and len(selected) < max_features:
        sum_sq = np.diag(residual_scatter)[remaining]
        gains = np.divide(
            residual_scatter[remaining, -1] ** 2,
            sum_sq,
            out=np.zeros(len(sum_sq)),
            where=sum_sq > 0,
        )
        pos = remaining.pop(int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))))
        if model := solve_if_unique(stats, [*selected, pos]):
            selected.append(pos)
            residual_scatter -= (
                np.outer(residual_scatter[pos], residual_scatter[pos])
                / residual_scatter[pos, pos]
            )
            yield pos, model


def fit_feature_ablations(stats: Moments) -> list[LinearModel]:
    """Return one OLS model per feature, refitted with that feature excluded."""
    full_weights = solve_ols(stats).weights
    inverse = inverse_scatter(stats)
    ablated_weights = (
        full_weights - inverse * (full_weights / np.diag(inverse))[:, None]
    )
    np.fill_diagonal(ablated_weights, 0.0)
    return [LinearModel.through_means(weights, stats) for weights in ablated_weights]


def weight_norm(model: LinearModel, stats: Moments) -> float:
    """Return the L2 norm of the model's standardised weights."""
    return math.hypot(*(model.weights * stats.deviations))


def _scaled_normal_equations(
    stats: Moments, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X'X / n`` and ``X'y / n`` for the centred, scaled features ``X`` and centred label ``y``."""
    covariance = stats.scatter / stats.n
    return covariance[:-1, :-1] / np.outer(scales, scales), covariance[:-1, -1] / scales


def _lasso_is_optimal(
    weights: np.ndarray,
    gram: np.ndarray,
    xty: np.ndarray,
    label_variance: float,
    penalty: float,
) -> bool:
    """Check the duality gap, using the lower bound obtained by rescaling the residuals to be dual feasible."""
    neg_gradient = xty - gram @ weights
    label_residual_cov = label_variance - xty @ weights
    mse = label_residual_cov - weights @ neg_gradient
    scale = penalty / max(np.abs(neg_gradient).max(), penalty)
    objective = mse / 2 + penalty * np.abs(weights).sum()
    dual_bound = scale * label_residual_cov - scale**2 * mse / 2
    return objective - dual_bound <= _LASSO_DUALITY_GAP * objective
