"""Experiments measuring how feature sets, sample weights and regularization affect test error.

Each experiment fits all of its models from shared moments and evaluates them in a single scan of the test set.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, concat, lit, when

from yearfit.functions.vectors import is_complete
from yearfit.functions.years import decade
from yearfit.models import shrinkage
from yearfit.models.linear import (
    evaluate_models,
    require_rows,
    solve_if_unique,
    solve_ols,
)
from yearfit.models.nonlinear import quadratic_terms
from yearfit.operators.blocks import add, sum_blocks
from yearfit.operators.metrics import absolute_error
from yearfit.operators.moments import Moments, moments_by, moments_of
from yearfit.operators.small import (
    broadcast_if_small,
    table_from_columns,
    table_from_rows,
)
from yearfit.session import checkpoint, scratch_space
from yearfit.sources.tables import (
    NUM_LEADING_FEATURES,
    MEASURE_COLUMNS,
    NUM_FEATURES,
    read_test_songs,
    read_table,
    read_training_songs,
)

_RIDGE_EXPONENTS = range(-4, 3)
_MAX_BROADCAST_DECADES = 1_000_000

# Each task accumulates separate moments for every decade in this range. Out-of-range years share one sentinel key.
_EXPECTED_YEAR_RANGE = (1800, 2099)
_OUT_OF_RANGE_KEY = -1


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weight norm and errors of ridge models on standardized features, for penalties from 0.0001 to 100."""
    stats = _training_moments(spark, data_dir)
    models = [shrinkage.ridge(stats, 10.0**exponent) for exponent in _RIDGE_EXPONENTS]
    _, test_maes = evaluate_models(read_test_songs(spark, data_dir), models)
    rows = [
        (
            exponent,
            10.0**exponent,
            shrinkage.weight_norm(model, stats),
            model.rmse(stats),
            test_mae,
        )
        for exponent, model, test_mae in zip(_RIDGE_EXPONENTS, models, test_maes)
    ]
    schema = "exponent int, penalty double, weight_norm double, train_rmse double, test_mae double"
    return table_from_rows(spark, schema, rows)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model without each feature in turn and report its errors alongside the full model's test MAE."""
    stats = _training_moments(spark, data_dir)
    models = shrinkage.fit_feature_ablations(stats)
    _, test_maes = evaluate_models(
        read_test_songs(spark, data_dir), [*models, solve_ols(stats)]
    )
    rows = [
        (pos, model.rmse(stats), test_maes[pos], test_maes[-1])
        for pos, model in enumerate(models)
    ]
    return table_from_rows(
        spark, "pos int, train_rmse double, test_mae double, full_test_mae double", rows
    )


def forward_selection(spark: SparkSession, data_dir: str, steps: int = 15) -> DataFrame:
    """Run greedy forward feature selection and report the training and test errors at each step."""
    stats = moments_of(read_training_songs(spark, data_dir))
    path = list(shrinkage.forward_selection(stats, steps)) if stats else []
    _, test_maes = evaluate_models(
        read_test_songs(spark, data_dir), [model for _, model in path]
    )
    rows = [
        (index + 1, pos, model.rmse(stats), test_maes[index])
        for index, (pos, model) in enumerate(path)
    ]
    return table_from_rows(
        spark, "step int, pos int, train_rmse double, test_mae double", rows
    )


def principal_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance and test MAE of a regression on the first ``k`` principal components."""
    eigenvalues, models = shrinkage.fit_component_regressions(
        _training_moments(spark, data_dir)
    )
    _, test_maes = evaluate_models(read_test_songs(spark, data_dir), models)
    cumulative_variance = np.cumsum(eigenvalues)
    columns = (
        range(1, len(models) + 1),
        eigenvalues,
        cumulative_variance / cumulative_variance[-1],
        test_maes,
    )
    return table_from_columns(
        spark,
        "k int, eigenvalue double, explained_share double, test_mae double",
        *columns,
    )


def evaluate_ols_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-decade test MAE of unweighted OLS and a model that gives every decade equal total weight."""
    song_decade = decade(col("label")).alias("decade")
    train_df = read_training_songs(spark, data_dir).select(
        song_decade, "features", "label"
    )
    unweighted, balanced, counts_df = _decade_balanced_moments(train_df)
    # Rescale the weights to sum to the row count, since the check for a unique solution depends on it.
    models = {
        "mae_plain": solve_ols(unweighted),
        "mae_balanced": solve_ols(balanced.weighted(unweighted.n / balanced.n)),
    }
    mae_exprs = [
        avg(absolute_error(model.prediction(col("features")))).alias(name)
        for name, model in models.items()
    ]
    return (
        read_test_songs(spark, data_dir)
        .groupBy(song_decade)
        .agg(F.count("*").alias("n_test"), *mae_exprs)
        .join(counts_df, "decade", "left")
        .select(
            "decade", coalesce("n_train", lit(0)).alias("n_train"), "n_test", *models
        )
    )


def evaluate_ols_quadratic(
    spark: SparkSession, data_dir: str, num_leading: int = NUM_LEADING_FEATURES
) -> DataFrame:
    """Compare the linear model with one that adds squares and interactions of the first ``num_leading`` features."""
    train_df = read_training_songs(spark, data_dir).select("features", "label")
    # Centring spans the same model space, but keeps the products from being nearly collinear with the features.
    linear_stats = moments_of(train_df)
    expand = partial(
        quadratic_terms,
        centres=(
            linear_stats.feature_means[:num_leading]
            if linear_stats
            else np.zeros(num_leading)
        ),
    )
    stats = sum_blocks(
        train_df, lambda features, years: Moments.of(expand(features), years)
    )
    n_terms = {
        "linear": NUM_FEATURES,
        "quadratic": NUM_FEATURES + num_leading * (num_leading + 1) // 2,
    }
    models = [solve_if_unique(stats, range(count)) for count in n_terms.values()]
    _, test_maes = evaluate_models(read_test_songs(spark, data_dir), models, expand)
    rows = zip(
        n_terms,
        n_terms.values(),
        [model and model.rmse(stats) for model in models],
        test_maes,
    )
    return table_from_rows(
        spark, "model string, n_terms int, train_rmse double, test_mae double", rows
    )


def evaluate_ols_with_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test MAE using the audio features, the summary measures or both, on songs that have both."""
    averages_df = (
        read_table(spark, data_dir, "song_summaries")
        .filter(is_complete(array(*MEASURE_COLUMNS), len(MEASURE_COLUMNS)))
        .groupBy("song_id")
        .agg(array(*map(avg, MEASURE_COLUMNS)).alias("measures"))
    )
    all_positions = range(NUM_FEATURES + len(MEASURE_COLUMNS))
    feature_sets = {
        "features": all_positions[:NUM_FEATURES],
        "measures": all_positions[NUM_FEATURES:],
        "both": all_positions,
    }
    with scratch_space(spark):
        measures_df = checkpoint(averages_df)
        train_df, test_df = (
            songs_df.join(measures_df, "song_id").withColumn(
                "features", concat("features", "measures")
            )
            for songs_df in (
                read_training_songs(spark, data_dir),
                read_test_songs(spark, data_dir),
            )
        )
        stats = moments_of(train_df)
        n_test, maes = evaluate_models(
            test_df,
            [solve_if_unique(stats, positions) for positions in feature_sets.values()],
        )
    rows = [
        (name, stats.n if stats else 0, n_test, mae)
        for name, mae in zip(feature_sets, maes)
    ]
    return table_from_rows(
        spark, "model string, n_train bigint, n_test bigint, mae double", rows
    )


def _decade_balanced_moments(
    train_df: DataFrame,
) -> tuple[Moments | None, Moments | None, DataFrame]:
    """Return unweighted moments, moments with a total weight of 1 per decade, and ``decade, n_train`` counts.

    Years in the expected range need only one scan. Outlier years can span an unbounded number of decades, so any
    such songs are read again and weighted per row.
    """
    is_in_range = col("label").between(*_EXPECTED_YEAR_RANGE)
    moments_by_key = moments_by(
        train_df, when(is_in_range, col("decade")).otherwise(_OUT_OF_RANGE_KEY)
    )
    moments_by_decade = {
        key: stats for key, stats in moments_by_key.items() if key != _OUT_OF_RANGE_KEY
    }
    balanced = reduce(
        add, (stats.weighted(1 / stats.n) for stats in moments_by_decade.values()), None
    )
    counts = [(key, stats.n) for key, stats in moments_by_decade.items()]
    counts_df = table_from_rows(
        train_df.sparkSession, "decade int, n_train bigint", counts
    )
    if _OUT_OF_RANGE_KEY in moments_by_key:
        outliers_df = checkpoint(train_df.filter(~is_in_range))
        outlier_counts_df = checkpoint(
            outliers_df.groupBy("decade").agg(F.count("*").alias("n_train"))
        )
        weighted_df = outliers_df.join(
            broadcast_if_small(outlier_counts_df, _MAX_BROADCAST_DECADES), "decade"
        )
        balanced = add(
            balanced,
            sum_blocks(
                weighted_df.select("features", "label", 1 / col("n_train")), Moments.of
            ),
        )
        counts_df = counts_df.union(outlier_counts_df)
    return reduce(add, moments_by_key.values(), None), balanced, counts_df


def _training_moments(spark: SparkSession, data_dir: str) -> Moments:
    return require_rows(moments_of(read_training_songs(spark, data_dir)))
