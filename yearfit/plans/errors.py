"""Error analysis of the OLS model on the test set."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from yearfit.functions.years import clamp, decade, round_prediction
from yearfit.models.linear import fit_ols, predict, solve_ols
from yearfit.operators.blocks import sum_blocks, count_values
from yearfit.operators.histogram import cumulative_histogram
from yearfit.operators.metrics import absolute_error, bootstrap_mean
from yearfit.operators.moments import Moments
from yearfit.operators.ordering import assign_quantile_groups, top_k_per_group
from yearfit.operators.quantiles import exact_quantiles, median_of_counts
from yearfit.operators.small import table_from_rows
from yearfit.session import checkpoint
from yearfit.sources.tables import read_test_songs, read_training_songs


def _score_test_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the training songs and return the test songs with a ``prediction`` column."""
    return predict(
        read_test_songs(spark, data_dir), fit_ols(read_training_songs(spark, data_dir))
    ).drop("features")


def compare_prediction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MAE, RMSE and median error of two constant baselines and raw, rounded and clamped OLS predictions."""
    train_df = read_training_songs(spark, data_dir).select("features", "label")
    train_summary = sum_blocks(
        train_df,
        lambda features, years: (Moments.of(features, years), count_values(years)),
    )
    stats, year_counts = train_summary or (None, None)
    scored_df = predict(read_test_songs(spark, data_dir), solve_ols(stats))
    prediction = col("prediction")
    rules = {
        "mean": lit(stats.label_mean),
        "median": lit(median_of_counts(year_counts)),
        "ols": prediction,
        "rounded": F.round(prediction),
        "clamped": clamp(prediction),
    }
    # Exact medians take several scans, so checkpoint the label and prediction to avoid rereading the features.
    errors_df = checkpoint(scored_df.select("label", "prediction")).select(
        array(*map(absolute_error, rules.values())).alias("errors")
    )
    schema = "rule string, n bigint, mae double, rmse double, median_error double"
    totals = sum_blocks(
        errors_df, lambda block: (len(block), block.sum(axis=0), (block**2).sum(axis=0))
    )
    if totals is None:
        return table_from_rows(
            spark, schema, [(rule, 0, None, None, None) for rule in rules]
        )
    n, sum_abs, sum_squared = totals
    (medians,) = exact_quantiles(errors_df, "errors", [0.5])
    return table_from_rows(
        spark,
        schema,
        zip(rules, [n] * len(rules), sum_abs / n, np.sqrt(sum_squared / n), medians),
    )


def error_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test MAE and bias by actual release year, by decade and overall."""
    prediction = col("prediction")
    yearly_df = (
        _score_test_songs(spark, data_dir)
        .groupBy(col("label").alias("year"))
        .agg(
            count("*").alias("songs"),
            F.sum(absolute_error()).alias("mae"),
            F.sum(prediction - col("label")).alias("bias"),
            F.sum(absolute_error(clamp(prediction))).alias("mae_clamped"),
        )
    )
    metric_columns = ("mae", "bias", "mae_clamped")
    level = (
        when(col("decade").isNull(), "all")
        .when(col("year").isNull(), "decade")
        .otherwise("year")
    )
    return (
        yearly_df.withColumn("decade", decade(col("year")))
        .rollup("decade", "year")
        .agg(
            F.sum("songs").alias("n"),
            *[(F.sum(name) / F.sum("songs")).alias(name) for name in metric_columns]
        )
        .select(
            level.alias("level"),
            coalesce("year", "decade", lit(0)).alias("period"),
            "n",
            *metric_columns
        )
    )


def error_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's test MAE, bias and share of total error. The total includes songs with no artist."""
    artist_errors_df = checkpoint(
        _score_test_songs(spark, data_dir)
        .groupBy("artist_id")
        .agg(
            count("*").alias("n"),
            F.sum(absolute_error()).alias("error"),
            avg(col("prediction") - col("label")).alias("bias"),
        )
    )
    total_error = artist_errors_df.agg(F.sum("error")).scalar()
    return artist_errors_df.filter(col("artist_id").isNotNull()).select(
        "artist_id",
        "n",
        (col("error") / col("n")).alias("mae"),
        "bias",
        try_divide("error", total_error).alias("error_share"),
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of test errors (rounded prediction minus actual year) with cumulative shares."""
    return cumulative_histogram(
        _score_test_songs(spark, data_dir),
        round_prediction(col("prediction")) - col("label"),
    )


def worst_predictions(
    spark: SparkSession, data_dir: str, per_decade: int = 10
) -> DataFrame:
    """Return the test songs with the largest absolute error in each decade, as candidates for label review."""
    scored_df = _score_test_songs(spark, data_dir).select(
        decade(col("label")).alias("decade"),
        "song_id",
        col("label").alias("release_year"),
        "prediction",
        absolute_error().alias("abs_error"),
    )
    worst_df = top_k_per_group(
        scored_df, "decade", [F.round("abs_error", 6).desc(), "song_id"], per_decade
    )
    return worst_df.select(
        "decade", "rank", "song_id", "release_year", "prediction", "abs_error"
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual years within each decile of the test predictions."""
    # Sorting reads its input twice (first to sample range boundaries), so checkpoint the three columns it needs.
    scored_df = checkpoint(_score_test_songs(spark, data_dir).drop("artist_id"))
    return (
        assign_quantile_groups(
            scored_df, [F.round("prediction", 6), "song_id"], 10, "decile"
        )
        .groupBy("decile")
        .agg(
            count("*").alias("n"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            avg("prediction").alias("mean_prediction"),
            avg("label").alias("mean_year"),
            avg(absolute_error()).alias("mae"),
        )
    )


def bootstrap_mae_interval(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute the test MAE with its bootstrap standard error and 95% confidence interval."""
    interval_df = bootstrap_mean(
        _score_test_songs(spark, data_dir), absolute_error(), "song_id", resamples, seed
    )
    return interval_df.withColumnRenamed("mean", "mae")
