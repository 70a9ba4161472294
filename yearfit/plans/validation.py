"""Cross-validation and backtesting on the training data.

Moments are additive, so one scan fits the models for all folds or weeks and a second scan evaluates them all.
"""

from datetime import date, timedelta
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, trunc, unix_date

from yearfit.functions.years import EARLIEST_YEAR, LATEST_YEAR
from yearfit.models.linear import solve_if_unique
from yearfit.operators.blocks import add, sum_blocks_by_key
from yearfit.operators.folds import moments_excluding_fold, assign_fold
from yearfit.operators.moments import Moments, moments_by
from yearfit.operators.small import table_from_rows
from yearfit.sources.lines import read_lines, parse_valid_lines
from yearfit.sources.tables import table_path, read_training_songs

_EPOCH = date(1970, 1, 1)


def cross_validate_ols(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Return the raw and clamped out-of-fold MAE for each fold, or nulls if its OLS fit has no unique solution."""
    return _cross_validate(read_training_songs(spark, data_dir), col("song_id"), folds)


def cross_validate_by_artist(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation grouped by artist to estimate the error on unseen artists."""
    return _cross_validate(
        read_training_songs(spark, data_dir), coalesce("artist_id", "song_id"), folds
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Backtest weekly retraining: return each week's MAE for a model trained on all lines ingested before that week."""
    lines_df = parse_valid_lines(read_lines(spark, table_path(data_dir, "train_lines")))
    week_start = unix_date(trunc(col("landed_at").cast("date"), "week"))
    weekly_stats = moments_by(lines_df, week_start)
    train_stats = dict(
        zip(weekly_stats, accumulate([None, *weekly_stats.values()], add))
    )
    models = {
        week: solve_if_unique(stats)
        for week, stats in train_stats.items()
        if _get_row_count(stats) >= min_rows
    }

    def compute_partial_mae(
        week: int, features: np.ndarray, years: np.ndarray
    ) -> float | None:
        return (
            np.abs(models[week].predict(features) - years).sum() / weekly_stats[week].n
            if models.get(week)
            else None
        )

    maes = sum_blocks_by_key(
        lines_df.select(week_start, "features", "label"), compute_partial_mae
    )
    rows = [
        (
            _EPOCH + timedelta(days=week),
            _get_row_count(train_stats[week]),
            weekly_stats[week].n,
            maes[week],
        )
        for week in weekly_stats
    ]
    return table_from_rows(
        spark, "week_start date, n_train bigint, n_test bigint, mae double", rows
    )


def _cross_validate(train_df: DataFrame, fold_key: Column, folds: int) -> DataFrame:
    fold_col = assign_fold(fold_key, folds)
    fold_stats = moments_by(train_df, fold_col)
    train_stats = [moments_excluding_fold(fold_stats, fold) for fold in range(folds)]
    models = [solve_if_unique(stats) for stats in train_stats]

    def compute_partial_maes(
        fold: int, features: np.ndarray, years: np.ndarray
    ) -> tuple | None:
        if models[fold] is None:
            return None
        raw = models[fold].predict(features)
        clamped = raw.clip(EARLIEST_YEAR, LATEST_YEAR)
        return (
            np.abs(raw - years).sum() / fold_stats[fold].n,
            np.abs(clamped - years).sum() / fold_stats[fold].n,
        )

    maes = sum_blocks_by_key(
        train_df.select(fold_col, "features", "label"), compute_partial_maes
    )
    rows = [
        (
            fold,
            _get_row_count(train_stats[fold]),
            _get_row_count(fold_stats.get(fold)),
            *(maes.get(fold) or (None, None)),
        )
        for fold in range(folds)
    ]
    schema = "fold int, n_train bigint, n_test bigint, mae double, mae_clamped double"
    return table_from_rows(train_df.sparkSession, schema, rows)


def _get_row_count(stats: Moments | None) -> int:
    return stats.n if stats else 0
