"""OLS inference statistics: leverage, residual variance and standard errors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from yearfit.models.linear import LinearModel, inverse_scatter, solve_ols
from yearfit.operators.blocks import sum_blocks
from yearfit.operators.moments import Moments, moments_of

# A residual sum of squares below this fraction of the total sum of squares is treated as rounding error.
_EXACT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class OlsFit:
    """A fitted OLS model and the statistics needed for inference. ``G`` denotes the Gram matrix ``X'X``."""

    stats: Moments
    model: LinearModel
    inverse: np.ndarray

    @classmethod
    def of(cls, train_df: DataFrame) -> Self:
        """Fit OLS on labelled rows in one scan. Requires more rows than coefficients."""
        stats = moments_of(train_df)
        model = solve_ols(stats)
        if stats.n == stats.width + 1:
            raise ValueError(
                "there are only as many rows as coefficients, so the error cannot be estimated"
            )
        return cls(stats, model, inverse_scatter(stats))

    @property
    def residual_variance(self) -> float:
        """The residual sum of squares divided by the residual degrees of freedom."""
        return self.model.squared_error(self.stats) / (
            self.stats.n - self.stats.width - 1
        )

    @property
    def is_exact(self) -> bool:
        """Whether the model fits every training label exactly, up to rounding error."""
        return (
            self.model.squared_error(self.stats)
            <= _EXACT_FIT_TOLERANCE * self.stats.scatter[-1, -1]
        )

    def leverage(self, features: np.ndarray) -> np.ndarray:
        """Return the leverage ``x' G^-1 x`` of each row in a block."""
        centred = features - self.stats.feature_means
        return 1 / self.stats.n + np.einsum("ij,ij->i", centred @ self.inverse, centred)

    def standard_errors(self) -> np.ndarray:
        """Return the coefficient standard errors assuming homoscedasticity, with the intercept last."""
        origin_leverage = self.leverage(np.zeros((1, self.stats.width)))
        return np.sqrt(
            np.append(np.diag(self.inverse), origin_leverage) * self.residual_variance
        )

    def robust_standard_errors(self, train_df: DataFrame) -> np.ndarray:
        """Return White's heteroscedasticity-consistent standard errors. Requires a second scan."""

        def summarize(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            weight_sens = (features - self.stats.feature_means) @ self.inverse
            intercept_sens = 1 / self.stats.n - weight_sens @ self.stats.feature_means
            return (labels - self.model.predict(features)) ** 2 @ np.column_stack(
                [weight_sens, intercept_sens]
            ) ** 2

        return np.sqrt(sum_blocks(train_df.select("features", "label"), summarize))

    def variance_inflation(self) -> np.ndarray:
        """Return each feature's variance inflation factor: ``1 / (1 - R^2)`` when regressed on the others."""
        return np.diag(self.inverse) * np.diag(self.stats.scatter)[:-1]
