"""Scoring jobs: apply saved models, impute missing release years and score songs with missing features."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, size, when

from yearfit.functions.vectors import is_complete
from yearfit.functions.years import EARLIEST_YEAR, LATEST_YEAR, clamp, round_prediction
from yearfit.models.linear import (
    LinearModel,
    checked_correlation,
    fit_ols,
    require_rows,
)
from yearfit.operators.blocks import map_blocks
from yearfit.operators.metrics import mean_absolute_errors
from yearfit.operators.moments import moments_of
from yearfit.operators.small import table_from_rows
from yearfit.session import new_work_dir, write_table
from yearfit.sources.model_store import (
    get_deployed_model,
    is_valid_model,
    iter_valid_model_pages,
)
from yearfit.sources.tables import (
    NUM_FEATURES,
    read_test_songs,
    read_table,
    read_training_songs,
)


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every test song with the deployed model and write the predictions to ``output``.

    Songs with an incomplete feature vector are kept, with null predictions.
    """
    model_id, model = get_deployed_model(read_table(spark, data_dir, "saved_models"))
    features = col("features")
    prediction = (
        when(is_complete(features, NUM_FEATURES), model.prediction(features))
        if model
        else lit(None)
    )
    predictions_df = (
        read_table(spark, data_dir, "test_songs")
        .withColumns(
            {
                "model_id": lit(model_id).cast("bigint"),
                "prediction": prediction.cast("double"),
            }
        )
        .select(
            "song_id",
            "model_id",
            "prediction",
            _prediction_to_year(col("prediction")).alias("predicted_year"),
        )
    )
    return write_table(predictions_df, output or new_work_dir(spark, "predictions"))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clamped test MAE of every saved model. Invalid models get ``n = 0`` and null metrics."""
    models_df = read_table(spark, data_dir, "saved_models")
    test_df = read_test_songs(spark, data_dir)
    rows = [
        row
        for model_ids, weights in iter_valid_model_pages(models_df)
        for row in _score_model_batch(test_df, model_ids, weights)
    ]
    metrics_df = table_from_rows(
        spark, "model_id bigint, n bigint, mae double, mae_clamped double", rows
    )
    return (
        models_df.select("model_id", is_valid_model().alias("sound"))
        .join(metrics_df, "model_id", "left")
        .fillna({"n": 0})
    )


def fill_missing_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing release years with a model fitted on the labeled songs and write the catalogue to ``output``."""
    model = fit_ols(read_training_songs(spark, data_dir))
    release_year = col("release_year")
    features = col("features")
    prediction = col("prediction")
    origin = (
        when(release_year.isNotNull(), "given")
        .when(prediction.isNotNull(), "predicted")
        .otherwise("unknown")
    )
    catalogue_df = (
        read_table(spark, data_dir, "train_songs")
        .withColumn(
            "prediction",
            when(
                release_year.isNull() & is_complete(features, NUM_FEATURES),
                model.prediction(features),
            ),
        )
        .select(
            "song_id",
            coalesce(release_year, _prediction_to_year(prediction)).alias(
                "release_year"
            ),
            origin.alias("origin"),
        )
    )
    return write_table(catalogue_df, output or new_work_dir(spark, "catalogue"))


def predict_incomplete_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test song with an OLS model of its non-missing features and report that model's training RMSE.

    The moments are computed in one scan of the training set. Each task uses them to solve a model for every
    missing-value pattern it encounters. Songs with no features, or a feature array of the wrong length, get nulls.
    """
    stats = require_rows(moments_of(read_training_songs(spark, data_dir)))
    correlation, norms = checked_correlation(stats)
    scaled_xty = stats.scatter[:-1, -1] / norms

    def predict_block(song_ids: np.ndarray, features: np.ndarray) -> tuple:
        is_present = np.isfinite(features)
        patterns, pattern_ids = np.unique(
            np.packbits(is_present, axis=1), axis=0, return_inverse=True
        )
        weights = np.zeros((len(patterns), NUM_FEATURES))
        rmses = np.empty(len(patterns))
        for i, mask in enumerate(
            np.unpackbits(patterns, axis=1, count=NUM_FEATURES).astype(bool)
        ):
            weights[i, mask] = (
                np.linalg.solve(correlation[np.ix_(mask, mask)], scaled_xty[mask])
                / norms[mask]
            )
            rmses[i] = (
                LinearModel.through_means(weights[i], stats).rmse(stats)
                if mask.any()
                else np.nan
            )
        centred = np.where(is_present, features - stats.feature_means, 0.0)
        predictions = stats.label_mean + np.einsum(
            "ij,ij->i", centred, weights[pattern_ids.ravel()]
        )
        return (
            song_ids,
            is_present.sum(axis=1),
            np.where(is_present.any(axis=1), predictions, np.nan),
            rmses[pattern_ids.ravel()],
        )

    feature_vector = when(size("features") == NUM_FEATURES, col("features")).otherwise(
        array_repeat(lit(np.nan), NUM_FEATURES)
    )
    songs_df = read_table(spark, data_dir, "test_songs").select(
        "song_id", feature_vector
    )
    return map_blocks(
        songs_df,
        predict_block,
        "song_id bigint, n_present int, prediction double, train_rmse double",
    )


def _prediction_to_year(prediction: Column) -> Column:
    return round_prediction(clamp(prediction)).cast("int")


def _score_model_batch(
    test_df: DataFrame, model_ids: np.ndarray, weights: np.ndarray
) -> list[tuple]:
    """Evaluate a batch of models in a single scan of the test set."""

    def predict_raw_and_clamped(features: np.ndarray) -> np.ndarray:
        raw = features @ weights[:, :-1].T + weights[:, -1]
        return np.hstack([raw, raw.clip(EARLIEST_YEAR, LATEST_YEAR)])

    n, maes = mean_absolute_errors(test_df, predict_raw_and_clamped, 2 * len(model_ids))
    return [
        (model_id, n, *mae_pair)
        for model_id, mae_pair in zip(model_ids, maes.reshape(2, -1).T)
    ]
