"""Pipelines that profile text files, fit a linear model and evaluate it on a test set.

Jobs have two entry points: one takes arbitrary text file paths, the other reads the raw line
tables in a data directory. Lines that fail validation are dropped, unless the format is strict.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from yearfit.functions.years import EARLIEST_YEAR, LATEST_YEAR, clamp, round_prediction
from yearfit.models.linear import LinearModel, predict, solve_ols, solve_ols_scaled
from yearfit.operators import moments
from yearfit.operators.blocks import sum_blocks, count_values
from yearfit.operators.histogram import dense_histogram, fill_missing_bins
from yearfit.operators.metrics import absolute_error
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.ordering import head
from yearfit.operators.small import table_from_rows
from yearfit.operators.summary import profile
from yearfit.session import checkpoint
from yearfit.sources.lines import (
    SONG_LINE_FORMAT,
    LineFormat,
    parse_lines,
    read_labeled,
    read_lines,
    parse_valid_lines,
)
from yearfit.sources.tables import table_path

# Number of moments, weights and predictions to preview in the report.
_PREVIEW_SIZE = 4
_REPORT_SCHEMA = "section string, i int, j int, value double"


@dataclass(frozen=True)
class _TrainingSummary:
    """Summary statistics for the training set. ``products`` holds the leading columns of ``[X y]'X``."""

    n_rejected: int = 0
    stats: Moments | None = None
    year_counts: dict | None = None
    products: np.ndarray | None = None


def profile_file(
    spark: SparkSession, train_path: str, fmt: LineFormat = SONG_LINE_FORMAT
) -> DataFrame:
    """Return valid and rejected line counts, year statistics and the dot product of the first two features."""
    return profile(parse_lines(read_lines(spark, train_path), fmt))


def histogram_of_file(
    spark: SparkSession, train_path: str, fmt: LineFormat = SONG_LINE_FORMAT
) -> DataFrame:
    """Count songs per year, filling in missing years and labelling every tenth year."""
    return dense_histogram(read_labeled(spark, train_path, fmt), "label")


def evaluate_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
) -> DataFrame:
    """Fit an OLS model of release year and return its test mean absolute error, scanning each input once."""
    train = _compute_training_summary(spark, train_path, fmt)
    predictions_df = predict(
        parse_lines(read_lines(spark, test_path), fmt), solve_ols(train.stats)
    )
    return predictions_df.agg(
        lit(train.stats.n).cast("bigint").alias("n_train"),
        count("label").alias("n_test"),
        (count("error") + train.n_rejected).alias("n_rejected"),
        avg(absolute_error()).alias("mae"),
    )


def evaluate_files_scaled(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
    lo: float = EARLIEST_YEAR,
    hi: float = LATEST_YEAR,
) -> DataFrame:
    """Fit OLS on L2-scaled columns, clamp predictions to ``[lo, hi]`` and return the test mean absolute error."""
    train_moments = moments_of(read_labeled(spark, train_path, fmt))
    predictions_df = predict(
        read_labeled(spark, test_path, fmt), solve_ols_scaled(train_moments)
    )
    prediction = col("prediction")
    return predictions_df.agg(
        lit(train_moments.n).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        count_if(prediction < lo).alias("n_raised"),
        count_if(prediction > hi).alias("n_lowered"),
        avg(absolute_error(clamp(prediction, lo, hi))).alias("mae"),
    )


def predict_file(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
) -> DataFrame:
    """Return the actual year and the raw, rounded and clamped predictions for each valid test line."""
    model = solve_ols(moments_of(read_labeled(spark, train_path, fmt)))
    prediction = col("prediction")
    return predict(
        parse_valid_lines(read_lines(spark, test_path, numbered=True), fmt), model
    ).select(
        "line_id",
        col("label").alias("release_year"),
        prediction,
        round_prediction(prediction).alias("rounded"),
        clamp(prediction).alias("clamped"),
        absolute_error().alias("abs_error"),
    )


def report_on_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
) -> DataFrame:
    """Report the profile, the histogram, previews of moments, weights and predictions, and both models' errors.

    Each input is parsed once. Each row holds one ``value`` of a ``section`` at indexes ``i, j`` (0 if unused).
    """
    train = _compute_training_summary(spark, train_path, fmt)
    model = solve_ols(train.stats)
    scaled_model = solve_ols_scaled(train.stats)
    test_df = parse_valid_lines(read_lines(spark, test_path, numbered=True), fmt)
    predictions_df = checkpoint(
        predict(test_df, model).select(
            "line_id",
            "label",
            "prediction",
            scaled_model.prediction(col("features")).alias("scaled"),
        )
    )
    histogram_df = fill_missing_bins(
        table_from_rows(spark, "bin bigint, n bigint", train.year_counts.items())
    )
    return table_from_rows(
        spark,
        _REPORT_SCHEMA,
        _build_training_report_rows(train, model)
        + _build_test_report_rows(predictions_df),
    ).union(
        histogram_df.select(
            lit("histogram"), col("bin").cast("int"), lit(0), col("n").cast("double")
        )
    )


def profile_training_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ``train_lines`` table."""
    return profile_file(spark, table_path(data_dir, "train_lines"))


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs per year in the ``train_lines`` table."""
    return histogram_of_file(spark, table_path(data_dir, "train_lines"))


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ``train_lines`` table into a single matrix containing ``X'y`` and ``X'X``."""
    return moments.normal_equations(
        read_labeled(spark, table_path(data_dir, "train_lines"))
    )


def evaluate_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on ``train_lines`` and return its error on ``test_lines``."""
    return evaluate_files(spark, *_get_line_table_paths(data_dir))


def evaluate_ols_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaled OLS on ``train_lines`` and return the error of its clamped predictions on ``test_lines``."""
    return evaluate_files_scaled(spark, *_get_line_table_paths(data_dir))


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted year for each valid line in ``test_lines``."""
    return predict_file(spark, *_get_line_table_paths(data_dir))


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report from the ``train_lines`` and ``test_lines`` tables."""
    return report_on_files(spark, *_get_line_table_paths(data_dir))


def _get_line_table_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "train_lines"), table_path(data_dir, "test_lines")


def _compute_training_summary(
    spark: SparkSession, path: str, fmt: LineFormat
) -> _TrainingSummary:
    def summarize_block(features: np.ndarray, labels: np.ndarray) -> tuple:
        valid_mask = ~np.isnan(labels)
        if not valid_mask.any():
            return len(valid_mask), None, None, None
        features = features[valid_mask]
        years = labels[valid_mask].astype(int)
        leading_cols = np.column_stack(
            [features[:, :_PREVIEW_SIZE], np.ones(len(years))]
        )[:, :_PREVIEW_SIZE]
        products = np.column_stack([leading_cols, years]).T @ leading_cols
        return (
            len(valid_mask) - len(years),
            Moments.of(features, years),
            count_values(years),
            products,
        )

    parsed_df = parse_lines(read_lines(spark, path), fmt)
    return _TrainingSummary(
        *sum_blocks(parsed_df.select("features", "label"), summarize_block) or ()
    )


def _build_training_report_rows(
    train: _TrainingSummary, model: LinearModel
) -> list[tuple]:
    gram = train.products[:-1]
    xty = train.products[-1]
    return [
        ("n", 0, 0, train.stats.n),
        ("mean", 0, 0, train.stats.label_mean),
        ("stddev", 0, 0, train.stats.stddev[-1]),
        ("dot", 0, 0, gram[0, 1]),
        *(("xty", i, 0, value) for i, value in enumerate(xty)),
        *(("gram", i, j, value) for (i, j), value in np.ndenumerate(gram)),
        *(
            ("weight", i, 0, value)
            for i, value in enumerate(model.coefficients[:_PREVIEW_SIZE])
        ),
    ]


def _build_test_report_rows(predictions_df: DataFrame) -> list[tuple]:
    mae, mae_scaled = predictions_df.agg(
        avg(absolute_error()), avg(absolute_error(clamp(col("scaled"))))
    ).first()
    preview_rows = (
        head(predictions_df, "line_id", _PREVIEW_SIZE)
        .select("prediction", F.round("prediction").alias("rounded"))
        .collect()
    )
    return [
        ("mae", 0, 0, mae),
        ("mae_scaled", 0, 0, mae_scaled),
        *(
            (section, i, 0, row[section])
            for i, row in enumerate(preview_rows)
            for section in ("prediction", "rounded")
        ),
    ]
