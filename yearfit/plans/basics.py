"""Basic jobs over the typed song tables, each wrapping a single operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearfit.functions import vectors, years
from yearfit.models import linear
from yearfit.operators import histogram, metrics, moments, ordering, summary
from yearfit.sources.tables import read_test_songs, read_table, read_training_songs

_PREVIEW_SIZE = 4


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid training songs."""
    return summary.row_count(read_training_songs(spark, data_dir))


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean release year of the valid training songs."""
    return summary.column_mean(read_training_songs(spark, data_dir), "label")


def column_stddev(spark: SparkSession, data_dir: str, ddof: int = 1) -> DataFrame:
    """Compute the standard deviation of the valid training songs' release years."""
    return summary.column_stddev(read_training_songs(spark, data_dir), "label", ddof)


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest release years of the valid training songs."""
    return summary.column_range(read_training_songs(spark, data_dir), "label")


def column_dot(spark: SparkSession, data_dir: str, i: int = 0, j: int = 1) -> DataFrame:
    """Compute the dot product of two feature columns over the valid training songs."""
    return summary.column_dot(read_training_songs(spark, data_dir), i, j)


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid training songs in one scan: count, year statistics and dot product of features 0 and 1."""
    return summary.profile(read_training_songs(spark, data_dir)).drop("n_rejected")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of ``song_summaries`` for each distinct release year."""
    return histogram.value_counts(
        read_table(spark, data_dir, "song_summaries"), "release_year"
    )


def dense_histogram(
    spark: SparkSession, data_dir: str, tick_every: int = 10
) -> DataFrame:
    """Build a release year histogram of ``song_summaries``, including empty bins and axis tick labels."""
    return histogram.dense_histogram(
        read_table(spark, data_dir, "song_summaries"), "release_year", tick_every
    )


def tick_labels(spark: SparkSession, data_dir: str, tick_every: int = 10) -> DataFrame:
    """Return the axis tick label for each distinct release year in ``song_summaries``."""
    return value_counts(spark, data_dir).select(
        "bin", years.tick_labels(col("bin"), tick_every).alias("tick")
    )


def add_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix of the valid training songs by appending a constant 1 to their features."""
    design_row = vectors.add_intercept(col("features"))
    return read_training_songs(spark, data_dir).select(
        "song_id", "label", design_row.alias("features")
    )


def matrix_block(
    spark: SparkSession, data_dir: str, k: int = _PREVIEW_SIZE
) -> DataFrame:
    """Return the top-left ``k`` by ``k`` block of the training Gram matrix."""
    sliced_df = read_training_songs(spark, data_dir).withColumn(
        "features", F.slice("features", 1, k)
    )
    return ordering.matrix_block(moments.gram_matrix(sliced_df), k)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual year and OLS prediction for each valid test song."""
    model = linear.fit_ols(read_training_songs(spark, data_dir))
    return linear.predict(read_test_songs(spark, data_dir), model).select(
        "song_id", "label", "prediction"
    )


def round_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the test predictions to whole years."""
    return predict(spark, data_dir).select(
        "song_id", years.round_prediction(col("prediction")).alias("rounded")
    )


def clamp(
    spark: SparkSession,
    data_dir: str,
    lo: float = years.EARLIEST_YEAR,
    hi: float = years.LATEST_YEAR,
) -> DataFrame:
    """Clamp the test predictions to the plausible year range ``[lo, hi]``."""
    return predict(spark, data_dir).select(
        "song_id", years.clamp(col("prediction"), lo, hi).alias("clamped")
    )


def head(spark: SparkSession, data_dir: str, k: int = _PREVIEW_SIZE) -> DataFrame:
    """Return the first ``k`` test predictions, ordered by ``song_id``."""
    return ordering.head(predict(spark, data_dir), "song_id", k)


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the test predictions."""
    return metrics.mean_absolute_error(predict(spark, data_dir))
