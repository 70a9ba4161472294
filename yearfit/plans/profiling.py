"""Data profiling jobs for the song tables: distributions, trends, correlations, drift and outliers."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate

from yearfit.functions.vectors import append_element
from yearfit.operators import histogram, summary
from yearfit.operators.blocks import map_blocks
from yearfit.operators.moments import moments_of
from yearfit.operators.quantiles import approximate_quantiles, exact_quantiles
from yearfit.operators.ranks import compare_distributions, spearman_with_label
from yearfit.operators.small import table_from_columns, table_from_rows
from yearfit.sources.tables import (
    MEASURE_COLUMNS,
    read_test_songs,
    read_table,
    read_training_songs,
)

_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%, so a 5% error is a six-sigma event.
_SKETCH_PRECISION_BITS = 14


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each training feature."""
    return summary.feature_stats(read_training_songs(spark, data_dir))


def summary_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and distinct counts, mean, standard deviation and range for each numeric summary column."""
    return summary.column_profile(
        read_table(spark, data_dir, "song_summaries"),
        ["release_year", *MEASURE_COLUMNS],
    )


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each training feature, including empty bins."""
    return histogram.feature_histograms(read_training_songs(spark, data_dir), bins)


def feature_trends_by_year(
    spark: SparkSession, data_dir: str, window_radius: int = 2
) -> DataFrame:
    """Compute each feature's mean per release year and its rolling mean over songs within ``window_radius`` years."""
    per_year = (
        summary.explode_features(read_training_songs(spark, data_dir), "label")
        .groupBy(col("label").alias("release_year"), "pos")
        .agg(count("*").alias("n"), F.sum("value").alias("total"))
    )
    year_window = (
        Window.partitionBy("pos")
        .orderBy(col("release_year").cast("bigint"))
        .rangeBetween(-window_radius, window_radius)
    )
    return per_year.select(
        "release_year",
        "pos",
        "n",
        (col("total") / col("n")).alias("mean"),
        (F.sum("total").over(year_window) / F.sum("n").over(year_window)).alias(
            "smoothed_mean"
        ),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and Pearson correlation of the training columns; the last column is the year."""
    schema = "i int, j int, covariance double, correlation double"
    stats = moments_of(read_training_songs(spark, data_dir))
    if stats is None or stats.n < 2:
        return table_from_rows(spark, schema, [])
    i, j = np.triu_indices(stats.width + 1, k=1)
    covariance = stats.scatter[i, j] / (stats.n - 1)
    stddev = np.where(stats.stddev > 0, stats.stddev, np.nan)
    return table_from_columns(
        spark,
        schema,
        i,
        j,
        covariance,
        (covariance / stddev[i] / stddev[j]).clip(-1, 1),
    )


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with the year, a measure that is robust to heavy tails."""
    return spearman_with_label(read_training_songs(spark, data_dir))


def feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and median absolute deviation of each training feature."""
    schema = "pos int, q1 double, median double, q3 double, mad double"
    songs = read_training_songs(spark, data_dir)
    quartiles = exact_quantiles(songs, "features", [0.25, 0.5, 0.75])
    if quartiles is None:
        return table_from_rows(spark, schema, [])
    (mads,) = exact_quantiles(songs, "features", [0.5], around=quartiles[1])
    return table_from_columns(spark, schema, range(len(mads)), *quartiles, mads)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate seven percentiles (1st to 99th) of each training feature, with rank error at most ``rank_error``."""
    fractions = [percent / 100 for percent in _PERCENTS]
    n, values = approximate_quantiles(
        read_training_songs(spark, data_dir), "features", fractions, rank_error
    )
    rows = [
        (pos, _PERCENTS[index], n, value)
        for (index, pos), value in np.ndenumerate(values)
    ]
    return table_from_rows(spark, "pos int, percent int, n bigint, value double", rows)


def approx_artists_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact summary count and approximate distinct song and artist counts for each release year."""
    song_count, artist_count = (
        hll_sketch_estimate(hll_sketch_agg(id_col, _SKETCH_PRECISION_BITS))
        for id_col in ("song_id", "artist_id")
    )
    return (
        read_table(spark, data_dir, "song_summaries")
        .filter(col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(
            count("*").alias("n"),
            song_count.alias("songs"),
            artist_count.alias("artists"),
        )
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test features by mean and exact Kolmogorov-Smirnov distance; the year comes last."""
    features_with_year = append_element(col("features"), col("label")).alias("features")
    train = read_training_songs(spark, data_dir).select(features_with_year)
    test = read_test_songs(spark, data_dir).select(features_with_year)
    return compare_distributions(train, test).toDF(
        "pos", "train_mean", "test_mean", "ks"
    )


def outlier_songs(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Return the training songs with any feature more than ``threshold`` standard deviations from its mean."""
    songs = read_training_songs(spark, data_dir)
    stats = moments_of(songs)

    def find_outliers(song_ids: np.ndarray, features: np.ndarray) -> tuple:
        z_scores = stats.z_scores(features)
        n_extreme = (np.abs(z_scores) > threshold).sum(axis=1)
        (outlier_indices,) = n_extreme.nonzero()
        worst_pos = np.abs(z_scores[outlier_indices]).argmax(axis=1)
        return (
            song_ids[outlier_indices],
            n_extreme[outlier_indices],
            worst_pos,
            z_scores[outlier_indices, worst_pos],
        )

    schema = "song_id bigint, n_extreme int, worst_pos int, worst_z double"
    return map_blocks(songs.select("song_id", "features"), find_outliers, schema)
