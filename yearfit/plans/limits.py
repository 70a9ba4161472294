"""Data-driven alternatives to the fixed clamp bounds on predicted years."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from yearfit.functions.years import round_prediction
from yearfit.models.linear import fit_ols, predict
from yearfit.models.nonlinear import isotonic_regression
from yearfit.operators.blocks import to_numpy
from yearfit.operators.metrics import mean_absolute_errors
from yearfit.operators.small import collect_bounded, table_from_columns
from yearfit.sources.tables import read_test_songs, read_training_songs

_LOWER_LIMITS = range(1920, 1981, 5)
_UPPER_LIMITS = range(2000, 2016)
# Training predictions have lower variance than the labels, so the number of distinct rounded predictions
# grows only as the cube root of the row count.
_MAX_PREDICTED_YEARS = 1_000_000


def clamp_bounds_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search clamp bounds, returning training and test MAE and flagging the pair with the lowest training MAE.

    Ties are broken in favour of the widest bounds: the lowest ``lo``, then the highest ``hi``.
    """
    train = read_training_songs(spark, data_dir)
    model = fit_ols(train)
    lo, hi = np.array(list(product(_LOWER_LIMITS, _UPPER_LIMITS))).T

    def predict_clamped(features: np.ndarray) -> np.ndarray:
        return model.predict(features)[:, None].clip(lo, hi)

    _, train_mae = mean_absolute_errors(train, predict_clamped, len(lo))
    _, test_mae = mean_absolute_errors(
        read_test_songs(spark, data_dir), predict_clamped, len(lo)
    )
    is_best = np.arange(len(lo)) == np.lexsort((-hi, lo, train_mae.round(6)))[0]
    schema = "lo int, hi int, train_mae double, test_mae double, best boolean"
    return table_from_columns(spark, schema, lo, hi, train_mae, test_mae, is_best)


def monotone_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing (isotonic) calibration from rounded prediction to actual year on the training songs."""
    train = read_training_songs(spark, data_dir)
    per_year = (
        predict(train, fit_ols(train))
        .groupBy(round_prediction(col("prediction")).alias("predicted_year"))
        .agg(count("*"), avg("label"))
    )
    collected = collect_bounded(
        per_year, _MAX_PREDICTED_YEARS, "distinct predicted years"
    )
    predicted_years, counts, means = to_numpy(collected.sort_by("predicted_year"))
    schema = "predicted_year bigint, n bigint, mean_year double, calibrated_year double"
    return table_from_columns(
        spark,
        schema,
        predicted_years,
        counts,
        means,
        isotonic_regression(means, counts),
    )
