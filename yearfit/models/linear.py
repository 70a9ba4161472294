"""Ordinary least squares (OLS) with an intercept, fitted with one scan and a small linear solve."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, raise_error, when

from yearfit.functions.vectors import add_intercept, dot, scale_columns, vector_literal
from yearfit.operators.metrics import mean_absolute_errors
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.small import table_from_columns

WEIGHTS_SCHEMA = "pos int, weight double"

# Ratios below these thresholds are treated as rounding error: a feature's standard deviation to its
# mean, and the smallest to the largest eigenvalue of the feature correlation matrix.
_CONSTANT_RATIO = 1e-15
_SINGULAR_RATIO = 1e-13


class SingularFitError(ValueError):
    """Raised when the training data does not determine a unique solution."""


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``weights . features + intercept`` from raw features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def from_coefficients(cls, coefficients: Sequence[float]) -> Self:
        """Build a model from a sequence of weights followed by the intercept."""
        return cls(np.array(coefficients[:-1], dtype=float), float(coefficients[-1]))

    @classmethod
    def through_means(cls, weights: np.ndarray, stats: Moments) -> Self:
        """Build a model from weights, choosing the intercept that gives a zero mean residual on ``stats``."""
        return cls(weights, stats.label_mean - float(weights @ stats.feature_means))

    @property
    def coefficients(self) -> np.ndarray:
        """The weights followed by the intercept."""
        return np.append(self.weights, self.intercept)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a block of features."""
        return features @ self.weights + self.intercept

    def prediction(self, features: Column) -> Column:
        """Return the prediction as a Spark expression that raises on a vector of the wrong width."""
        return (
            dot(
                _require_width(features, len(self.weights)),
                vector_literal(self.weights),
            )
            + self.intercept
        )

    def squared_error(self, stats: Moments) -> float:
        """Compute the residual sum of squares from ``stats``, without rescanning the data."""
        augmented_weights = np.append(self.weights, -1.0)
        bias = augmented_weights @ stats.mean + self.intercept
        return (
            max(float(augmented_weights @ stats.scatter @ augmented_weights), 0.0)
            + stats.n * bias**2
        )

    def rmse(self, stats: Moments) -> float:
        """Compute the root mean squared error from ``stats``."""
        return math.sqrt(self.squared_error(stats) / stats.n)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a ``pos, weight`` DataFrame, with the intercept last."""
        return table_from_columns(
            spark, WEIGHTS_SCHEMA, range(len(self.weights) + 1), self.coefficients
        )


@dataclass(frozen=True)
class ScaledModel:
    """A linear model on columns scaled by their training L2 norms. The intercept column is last."""

    norms: np.ndarray
    weights: np.ndarray

    def prediction(self, features: Column) -> Column:
        """Return a Spark expression that scales raw features by the training norms and applies the weights."""
        design = add_intercept(_require_width(features, len(self.weights) - 1))
        return dot(scale_columns(design, self.norms), vector_literal(self.weights))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a ``pos, norm, weight`` DataFrame."""
        positions = range(len(self.weights))
        return table_from_columns(
            spark,
            "pos int, norm double, weight double",
            positions,
            self.norms,
            self.weights,
        )


def fit_ols(train_df: DataFrame) -> LinearModel:
    """Fit OLS on labelled rows. Raises ``SingularFitError`` if the solution is not unique."""
    return solve_ols(moments_of(train_df))


def fit_ols_scaled(train_df: DataFrame) -> ScaledModel:
    """Fit OLS on L2-scaled columns, computing the norms in the same scan."""
    return solve_ols_scaled(moments_of(train_df))


def predict(df: DataFrame, model: LinearModel | ScaledModel) -> DataFrame:
    """Add a ``prediction`` column."""
    return df.withColumn("prediction", model.prediction(col("features")))


def evaluate_models(
    df: DataFrame,
    models: Sequence[LinearModel | None],
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> tuple[int, np.ndarray]:
    """Return the row count and each model's mean absolute error, using one scan and one matrix product per block.

    ``transform`` maps raw features to model inputs. The error is NaN for a missing model or empty input.
    """
    fitted_coefs = [model.coefficients for model in models if model]
    if not fitted_coefs:
        return df.count(), np.full(len(models), np.nan)
    coefs = np.column_stack(
        [model.coefficients if model else fitted_coefs[0] * np.nan for model in models]
    )
    return mean_absolute_errors(
        df, lambda features: transform(features) @ coefs[:-1] + coefs[-1], len(models)
    )


def solve_ols(
    stats: Moments | None, positions: Sequence[int] | None = None
) -> LinearModel:
    """Solve OLS from precomputed moments. If ``positions`` is given, all other features get weight 0."""
    stats = require_rows(stats)
    positions = list(range(stats.width) if positions is None else positions)
    selected_stats = stats.select(positions)
    correlation, norms = checked_correlation(selected_stats)
    weights = np.zeros(stats.width)
    weights[positions] = (
        np.linalg.solve(correlation, selected_stats.scatter[:-1, -1] / norms) / norms
    )
    return LinearModel.through_means(weights, stats)


def solve_if_unique(
    stats: Moments | None, positions: Sequence[int] | None = None
) -> LinearModel | None:
    """Like ``solve_ols``, but return None instead of raising when the solution is not unique."""
    try:
        return solve_ols(stats, positions)
    except SingularFitError:
        return None


def solve_ols_scaled(stats: Moments | None) -> ScaledModel:
    """Solve OLS on L2-scaled columns. Dividing a column by its norm multiplies its weight by that norm."""
    model = solve_ols(stats)
    return ScaledModel(stats.norms, model.coefficients * stats.norms)


def inverse_scatter(stats: Moments) -> np.ndarray:
    """Return the inverse of the centred feature scatter matrix, used for standard errors and leverage."""
    correlation, norms = checked_correlation(stats)
    return np.linalg.inv(correlation) / np.outer(norms, norms)


def checked_correlation(stats: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature correlation matrix and centred column norms. Raises with the cause if it is singular.

    Using correlations makes both the singularity check and the solve invariant to feature scale.
    """
    if stats.n <= stats.width:
        raise SingularFitError(
            f"the fit is not unique: {stats.n:g} rows for {stats.width + 1} coefficients"
        )
    if not np.isfinite(stats.scatter).all():
        raise OverflowError("the features are too large to square in double precision")
    norms = np.sqrt(np.diag(stats.scatter)[:-1].clip(0))
    constant_positions = np.flatnonzero(
        norms <= _CONSTANT_RATIO * np.abs(stats.feature_means) * math.sqrt(stats.n)
    )
    if len(constant_positions):
        raise SingularFitError(
            f"the fit is not unique: features {constant_positions.tolist()} are constant"
        )
    correlation = stats.scatter[:-1, :-1] / np.outer(norms, norms)
    eigenvalues = np.linalg.eigvalsh(correlation)
    if eigenvalues[0] <= _SINGULAR_RATIO * eigenvalues[-1]:
        raise SingularFitError(
            "the fit is not unique: the features are linearly dependent"
        )
    return correlation, norms


def require_rows(stats: Moments | None) -> Moments:
    """Return ``stats``, or raise ``SingularFitError`` if there were no usable training rows."""
    if stats is None:
        raise SingularFitError(
            "the fit is not unique: there are no usable training rows"
        )
    return stats


def _require_width(features: Column, width: int) -> Column:
    width_error = raise_error(f"the model needs vectors of {width} features")
    return when(array_size(features) != width, width_error).otherwise(features)
