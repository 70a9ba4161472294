"""Linear regression that is robust to mislabelled rows.

The loss is not quadratic, so every iteration rescans the data. Each scan starts from the source
table, so lineage does not grow and losing an executor only requires rerunning its active tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from yearfit.models.linear import LinearModel, solve_ols
from yearfit.operators.blocks import sum_blocks
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.scans import FitSteps, run_fit_steps

# Fractions of the Newton step, all evaluated in one scan to avoid a separate line search.
_STEP_SIZES = np.array([1.0, 0.6, 0.3, 0.12, 0.04])
# Multipliers for the smoothing once the Newton decrement is small, and for the step after a scan with no improvement.
_SMOOTHING_DECAY = 0.3
_BACKOFF_FACTOR = 0.02
_MAX_SCANS = 200
_TOLERANCE = 4e-4
# An error below this fraction of the label standard deviation is treated as an exact fit.
_EPSILON = 1e-9


@dataclass(frozen=True)
class _SmoothedLoss:
    """Sums of ``|r|``, the smoothed loss ``hypot(r, smoothing)`` and its derivatives over residuals ``r``."""

    absolute: float
    smoothed: float
    # Sums of ``r * slope`` and ``r * curvature * design_row``, used to estimate the duality gap.
    slope_by_residual: float
    curvature_by_residual: np.ndarray
    descent: np.ndarray
    hessian: np.ndarray

    @classmethod
    def of(cls, design: np.ndarray, residuals: np.ndarray, smoothing: float) -> Self:
        smoothed = np.hypot(residuals, smoothing)
        slope = residuals / smoothed
        curvature = smoothing**2 / smoothed**3
        weighted_design = design * np.sqrt(curvature)[:, None]
        return cls(
            np.abs(residuals).sum(),
            smoothed.sum(),
            slope @ residuals,
            (curvature * residuals) @ design,
            slope @ design,
            weighted_design.T @ weighted_design,
        )

    def __add__(self, other: Self) -> Self:
        return _SmoothedLoss(
            *(
                left + right
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )

    def newton_step(self) -> np.ndarray:
        return np.linalg.lstsq(self.hessian, self.descent, rcond=None)[0]

    def gap(self, step: np.ndarray) -> float:
        """Estimate the suboptimality of ``absolute`` as the duality gap plus the step's predicted decrease."""
        dual = self.slope_by_residual - self.curvature_by_residual @ step
        return abs(self.absolute - dual) + self.descent @ step


def fit_least_absolute(
    train_df: DataFrame, tolerance: float = _TOLERANCE
) -> tuple[LinearModel, float]:
    """Fit least absolute deviations to a relative ``tolerance``; return the model and its mean absolute error.

    Starting from the OLS solution, Newton's method minimises a smoothed absolute loss while gradually
    reducing the smoothing. Large tables need about six scans.
    """
    return run_fit_steps(
        train_df, least_absolute_steps(moments_of(train_df), tolerance)
    )


def least_absolute_steps(
    stats: Moments | None, tolerance: float = _TOLERANCE
) -> FitSteps:
    """Yield the fit steps for the scans of ``fit_least_absolute`` after the first, given the training moments."""
    initial_model = solve_ols(stats)
    error_floor = _EPSILON * stats.stddev[-1]
    point = np.append(initial_model.weights * stats.deviations, 0.0)
    smoothing = max(initial_model.rmse(stats) / 8, error_floor) or 1.0
    candidates, step, best = [point], None, None
    for _ in range(_MAX_SCANS):
        losses = yield partial(_compute_smoothed_losses, stats, candidates, smoothing)
        best_index = min(range(len(losses)), key=lambda i: losses[i].smoothed)
        if best is not None and losses[best_index].smoothed > best.smoothed:
            step = step * _BACKOFF_FACTOR
        else:
            point = candidates[best_index]
            best = losses[best_index]
            step = best.newton_step()
            if (
                best.gap(step) <= tolerance * best.absolute
                or best.absolute <= error_floor * stats.n
            ):
                centred = LinearModel.through_means(
                    point[:-1] / stats.deviations, stats
                )
                return (
                    LinearModel(centred.weights, centred.intercept + point[-1]),
                    best.absolute / stats.n,
                )
            if best.descent @ step <= best.absolute - best.slope_by_residual:
                smoothing *= _SMOOTHING_DECAY
        candidates = point + np.outer(_STEP_SIZES, step)
    raise ArithmeticError(
        f"the least-absolute fit did not converge in {_MAX_SCANS} scans"
    )


def iter_trimmed_fits(
    train_df: DataFrame, num_refits: int, cutoff: float
) -> Iterator[tuple[LinearModel, Moments]]:
    """Yield ``(model, moments)`` for the OLS fit, then for ``num_refits`` refits with outliers removed.

    Each refit filters the full training set, keeping rows whose absolute residual under the previous model
    is at most ``cutoff`` times that model's RMSE.
    """
    stats = moments_of(train_df)
    model = solve_ols(stats)
    yield model, stats
    for _ in range(num_refits):
        stats = _inlier_moments(
            train_df,
            model,
            max(cutoff * model.rmse(stats), _EPSILON * stats.stddev[-1]),
        )
        model = solve_ols(stats)
        yield model, stats


def _inlier_moments(
    train_df: DataFrame, model: LinearModel, max_residual: float
) -> Moments | None:
    def summarize(features: np.ndarray, labels: np.ndarray) -> Moments | None:
        is_inlier = np.abs(labels - model.predict(features)) <= max_residual
        return Moments.of(features[is_inlier], labels[is_inlier])

    return sum_blocks(train_df.select("features", "label"), summarize)


def _compute_smoothed_losses(
    stats: Moments,
    points: Sequence[np.ndarray],
    smoothing: float,
    features: np.ndarray,
    labels: np.ndarray,
) -> tuple[_SmoothedLoss, ...]:
    """Compute a block's loss at each point. A point holds z-score weights, then an offset from the mean label."""
    design = np.column_stack([stats.z_scores(features), np.ones(len(labels))])
    return tuple(
        _SmoothedLoss.of(design, labels - stats.label_mean - design @ point, smoothing)
        for point in points
    )
