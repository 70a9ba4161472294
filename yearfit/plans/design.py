"""Feature preparation jobs: design matrix construction, vector validation, moments and scaling."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearfit.functions import vectors
from yearfit.operators import moments, summary
from yearfit.sources import tables
from yearfit.sources.tables import (
    MEASURE_COLUMNS,
    NUM_FEATURES,
    union_train_test,
    read_test_songs,
    read_table,
    read_training_songs,
)


def select_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each song summary to a design matrix row of four measures and an intercept, nulling invalid values."""
    labeled_df = tables.select_labeled(
        read_table(spark, data_dir, "song_summaries"),
        "release_year",
        MEASURE_COLUMNS,
        ["song_id"],
    )
    complete = col("label").isNotNull() & vectors.is_complete(
        col("features"), len(MEASURE_COLUMNS)
    )
    design_row = vectors.add_intercept(col("features"))
    return labeled_df.select(
        "song_id", "label", design_row.alias("features"), complete.alias("complete")
    )


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, wrong-width, invalid-value and complete vectors in each feature table."""
    check_dfs = (
        summary.feature_width(read_table(spark, data_dir, name), NUM_FEATURES).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("train_songs", "test_songs", "song_feed")
    )
    return reduce(DataFrame.unionByName, check_dfs)


def feature_label_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``X^T y``, the right-hand side of the normal equations, over the training songs."""
    return moments.feature_label_moments(read_training_songs(spark, data_dir))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of the training features and the intercept column."""
    return moments.gram_matrix(read_training_songs(spark, data_dir))


def column_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each training column, with the intercept last."""
    return moments.column_norms(read_training_songs(spark, data_dir))


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each column of the training and test design matrices by its L2 norm in the training set."""
    stats = moments.moments_of(read_training_songs(spark, data_dir))
    norms = stats.norms if stats else np.zeros(NUM_FEATURES + 1)
    scaled = vectors.scale_columns(vectors.add_intercept(col("features")), norms)
    return _select_all_songs(spark, data_dir, scaled.alias("scaled"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert training and test features to z-scores using training statistics.

    Returns no rows if the training set is empty.
    """
    stats = moments.moments_of(read_training_songs(spark, data_dir))
    if stats is None:
        return _select_all_songs(spark, data_dir, col("features").alias("z")).filter(
            lit(False)
        )
    z_scores = vectors.standardize(
        col("features"), stats.feature_means, stats.deviations
    )
    return _select_all_songs(spark, data_dir, z_scores.alias("z"))


def _select_all_songs(spark: SparkSession, data_dir: str, vector: Column) -> DataFrame:
    songs_df = union_train_test(
        read_training_songs(spark, data_dir), read_test_songs(spark, data_dir)
    )
    return songs_df.select(
        "side", "song_id", col("label").alias("release_year"), vector
    )
