"""OLS diagnostics: coefficients, feature contributions, prediction intervals and influential observations."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from yearfit.models.inference import OlsFit
from yearfit.models.linear import predict, solve_ols
from yearfit.operators.blocks import map_blocks
from yearfit.operators.moments import moments_of
from yearfit.operators.quantiles import exact_quantiles
from yearfit.operators.small import table_from_columns
from yearfit.session import checkpoint
from yearfit.sources.tables import read_test_songs, read_training_songs

# Standard normal critical value for a two-sided 95% interval.
_Z_95 = 1.96
# Above this leverage, a single song fully determines a coefficient and its Cook's distance is undefined.
_LEVERAGE_THRESHOLD = 0.999999


def coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coefficient with its classical and robust standard errors, standardized value and VIF."""
    train_df = read_training_songs(spark, data_dir)
    fit = OlsFit.of(train_df)
    return table_from_columns(
        spark,
        "pos int, weight double, std_error double, robust_std_error double, standardized_weight double, vif double",
        range(fit.stats.width + 1),
        fit.model.coefficients,
        fit.standard_errors(),
        fit.robust_standard_errors(train_df),
        [*(fit.model.weights * fit.stats.deviations), None],
        [*fit.variance_inflation(), None],
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` feature contributions to each test prediction by magnitude, relative to the mean year."""
    stats = moments_of(read_training_songs(spark, data_dir))
    model = solve_ols(stats)

    def rank_contributions(song_ids: np.ndarray, features: np.ndarray) -> tuple:
        contributions = (features - stats.feature_means) * model.weights
        magnitudes = np.abs(contributions)
        row_indices = np.arange(len(song_ids))
        ranked = []
        for rank in range(1, min(top_k, stats.width) + 1):
            positions = magnitudes.argmax(axis=1)
            magnitudes[row_indices, positions] = -1
            ranked.append(
                (
                    song_ids,
                    np.full(len(row_indices), rank),
                    positions,
                    contributions[row_indices, positions],
                )
            )
        return tuple(map(np.concatenate, zip(*ranked)))

    test_df = read_test_songs(spark, data_dir).select("song_id", "features")
    return map_blocks(
        test_df,
        rank_contributions,
        "song_id bigint, rank int, pos int, contribution double",
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% prediction interval for each test song and flag whether it covers the actual year."""
    fit = OlsFit.of(read_training_songs(spark, data_dir))

    def compute_intervals(
        song_ids: np.ndarray, features: np.ndarray, years: np.ndarray
    ) -> tuple:
        prediction = fit.model.predict(features)
        std_error = np.sqrt(fit.residual_variance * (1 + fit.leverage(features)))
        low = prediction - _Z_95 * std_error
        high = prediction + _Z_95 * std_error
        return (
            song_ids,
            prediction,
            std_error,
            low,
            high,
            (low <= years) & (years <= high),
        )

    schema = "song_id bigint, prediction double, std_error double, low double, high double, covered boolean"
    return map_blocks(
        read_test_songs(spark, data_dir).select("song_id", "features", "label"),
        compute_intervals,
        schema,
    )


def empirical_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.95
) -> DataFrame:
    """Compute test prediction intervals from the quantiles of the leave-one-out (LOO) errors.

    The errors need not be normal or symmetric. A training song's LOO error is ``residual / (1 - leverage)``.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    train_df = read_training_songs(spark, data_dir)
    fit = OlsFit.of(train_df)

    def compute_loo_errors(features: np.ndarray, years: np.ndarray) -> tuple:
        residual = years - fit.model.predict(features)
        leverage = fit.leverage(features)
        is_defined = leverage <= _LEVERAGE_THRESHOLD
        return (residual[is_defined] / (1 - leverage[is_defined]),)

    errors_df = checkpoint(
        map_blocks(
            train_df.select("features", "label"), compute_loo_errors, "error double"
        )
    )
    q_low, q_high = (
        exact_quantiles(
            errors_df, array("error"), [(1 - coverage) / 2, (1 + coverage) / 2]
        )
        .ravel()
        .tolist()
    )
    low = col("prediction") + q_low
    high = col("prediction") + q_high
    covered = col("label").between(low, high)
    scored_df = predict(read_test_songs(spark, data_dir), fit.model)
    return scored_df.select(
        "song_id",
        "prediction",
        low.alias("low"),
        high.alias("high"),
        covered.alias("covered"),
    )


def influential_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the influential training songs: those whose Cook's distance exceeds 4 / n or is undefined."""
    train_df = read_training_songs(spark, data_dir)
    fit = OlsFit.of(train_df)
    if fit.is_exact:
        raise ValueError("the model fits every song exactly, so influence is undefined")

    def filter_influential(
        song_ids: np.ndarray, features: np.ndarray, years: np.ndarray
    ) -> tuple:
        residual = years - fit.model.predict(features)
        leverage = fit.leverage(features)
        one_minus_leverage = np.where(
            leverage > _LEVERAGE_THRESHOLD, np.nan, 1 - leverage
        )
        cooks_distance = (
            residual**2
            * leverage
            / ((fit.stats.width + 1) * fit.residual_variance * one_minus_leverage**2)
        )
        mask = np.isnan(cooks_distance) | (cooks_distance > 4 / fit.stats.n)
        return song_ids[mask], residual[mask], leverage[mask], cooks_distance[mask]

    schema = "song_id bigint, residual double, leverage double, cooks_distance double"
    return map_blocks(
        train_df.select("song_id", "features", "label"), filter_influential, schema
    )
