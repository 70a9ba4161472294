"""Jobs that fit linear regression models of the release year."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearfit.models import linear, robust, shrinkage
from yearfit.models.grouped import fit_per_group
from yearfit.operators.moments import moments_of
from yearfit.operators.small import table_from_columns, table_from_rows
from yearfit.session import new_work_dir
from yearfit.sources.tables import (
    MEASURE_COLUMNS,
    read_test_songs,
    read_table,
    select_labeled,
    read_training_songs,
    filter_valid_rows,
)


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the raw features and return the weights, with the intercept last."""
    return linear.fit_ols(read_training_songs(spark, data_dir)).to_table(spark)


def fit_ols_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on L2-normalised columns and return the column norms and weights."""
    return linear.fit_ols_scaled(read_training_songs(spark, data_dir)).to_table(spark)


def fit_lasso(spark: SparkSession, data_dir: str, penalty: float = 0.1) -> DataFrame:
    """Fit a lasso model and return its objective value and standardised weights (exactly 0 for dropped features)."""
    stats = linear.require_rows(moments_of(read_training_songs(spark, data_dir)))
    model = shrinkage.lasso(stats, penalty)
    standardised_model = linear.LinearModel(
        model.weights * stats.deviations, stats.label_mean
    )
    return standardised_model.to_table(spark).withColumn(
        "objective", lit(shrinkage.lasso_objective(model, stats, penalty))
    )


def fit_least_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights that minimise mean absolute error (MAE), the metric used to compare models."""
    model, train_mae = robust.fit_least_absolute(read_training_songs(spark, data_dir))
    return model.to_table(spark).withColumn("train_mae", lit(train_mae))


def fit_ols_per_artist(
    spark: SparkSession, data_dir: str, min_rows: int = 20
) -> DataFrame:
    """Fit OLS on the four summary measures for each artist with enough rows, and return weights and training MAE."""
    summaries = read_table(spark, data_dir, "song_summaries").filter(
        col("artist_id").isNotNull()
    )
    valid_rows = filter_valid_rows(
        select_labeled(summaries, "release_year", MEASURE_COLUMNS, keep=["artist_id"]),
        len(MEASURE_COLUMNS),
    )
    names = ("w_duration", "w_tempo", "w_loudness", "w_hiss", "intercept")
    coefficients = [
        col("coefficients")[pos].alias(name) for pos, name in enumerate(names)
    ]
    return fit_per_group(
        valid_rows, "artist_id", len(MEASURE_COLUMNS), min_rows
    ).select("artist_id", "n", *coefficients, "mae")


def gradient_descent_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: float = 0.1,
    steps: int = 50,
) -> DataFrame:
    """Run gradient descent on standardised features and return the errors at each step, for early stopping.

    The final weights are written to ``output`` with the means and standard deviations used for scaling.
    The last position in that table is the intercept.
    """
    stats = linear.require_rows(moments_of(read_training_songs(spark, data_dir)))
    models = list(shrinkage.gradient_descent(stats, rate, steps))
    table_from_columns(
        spark,
        "pos int, weight double, mean double, deviation double",
        range(stats.width + 1),
        np.append(models[-1].weights * stats.deviations, stats.label_mean),
        np.append(stats.feature_means, 0.0),
        np.append(stats.deviations, 1.0),
    ).coalesce(1).write.parquet(
        output or new_work_dir(spark, "gradient-descent-weights")
    )
    _, test_maes = linear.evaluate_models(read_test_songs(spark, data_dir), models)
    rows = [
        (step, shrinkage.weight_norm(model, stats), model.rmse(stats), test_maes[step])
        for step, model in enumerate(models)
    ]
    return table_from_rows(
        spark, "step int, weight_norm double, train_rmse double, test_mae double", rows
    )


def trimmed_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    refits: int = 5,
    cutoff: float = 3.0,
) -> DataFrame:
    """Refit repeatedly without residual outliers, return each round's errors and write final weights to ``output``."""
    fits = list(
        robust.iter_trimmed_fits(read_training_songs(spark, data_dir), refits, cutoff)
    )
    models = [model for model, _ in fits]
    models[-1].to_table(spark).coalesce(1).write.parquet(
        output or new_work_dir(spark, "trimmed-weights")
    )
    _, test_maes = linear.evaluate_models(read_test_songs(spark, data_dir), models)
    rows = [
        (index, inlier_stats.n, model.rmse(inlier_stats), test_maes[index])
        for index, (model, inlier_stats) in enumerate(fits)
    ]
    return table_from_rows(
        spark, "round int, n_kept bigint, train_rmse double, test_mae double", rows
    )
