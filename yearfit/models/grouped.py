"""Fit a small least-squares model per key, for any number of groups of any size."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    least,
    spark_partition_id,
    when,
)

from yearfit.operators.blocks import map_blocks
from yearfit.operators.metrics import absolute_error
from yearfit.operators.skew import salt_skewed_keys
from yearfit.session import checkpoint

ROWS_PER_SHARD = 1_000_000
# A group is not fitted if the determinant of its feature correlation matrix is below this threshold.
_MIN_DETERMINANT = 1e-6


def fit_per_group(df: DataFrame, key: str, width: int, min_rows: int) -> DataFrame:
    """Return ``key, n, coefficients, mae`` for each value of a bigint key with at least ``min_rows`` labelled rows.

    The intercept is the last coefficient. Coefficients and MAE are null if the label or a feature is constant or
    the features are nearly collinear. A group's rows are never collected: moments are aggregated map-side,
    and the scoring join salts skewed keys. Intended for a small number of features.
    """
    moments = checkpoint(_group_moments(df, key, width).filter(col("n") >= min_rows))
    models = map_blocks(
        moments,
        _solve_groups,
        f"{key} bigint, fitted boolean, coefficients array<double>",
    )
    coef_names = [f"c{pos}" for pos in range(width + 1)]
    coefficients = [
        when(col("fitted"), col("coefficients")[pos]).alias(name)
        for pos, name in enumerate(coef_names)
    ]
    models = models.select(key, *coefficients)
    # Salting by scan partition id also spreads out exact duplicate rows.
    df, models = salt_skewed_keys(
        df, models, key, spark_partition_id(), ROWS_PER_SHARD, sizes=moments
    )
    prediction = sum(
        (col("features")[pos] * col(coef_names[pos]) for pos in range(width)),
        col(coef_names[-1]),
    )
    return (
        df.join(models, [key, "shard"])
        .groupBy(key, *coef_names)
        .agg(count("*").alias("n"), avg(absolute_error(prediction)).alias("mae"))
        .select(key, "n", array(*coef_names).alias("coefficients"), "mae")
    )


def _group_moments(df: DataFrame, key: str, width: int) -> DataFrame:
    columns = [
        *(col("features")[pos] for pos in range(width)),
        col("label").cast("double"),
    ]
    return df.groupBy(key).agg(
        count("*").alias("n"),
        least(*[F.max(column) > F.min(column) for column in columns]).alias("all_vary"),
        array(*map(avg, columns)).alias("means"),
        array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]
        ).alias("covariances"),
    )


def _solve_groups(
    keys: np.ndarray,
    sizes: np.ndarray,
    all_vary: np.ndarray,
    means: np.ndarray,
    triangle: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Solve the normal equations for a block of groups, given the upper triangles of their covariance matrices."""
    n_columns = means.shape[1]
    row_indices, col_indices = np.triu_indices(n_columns)
    covariance = np.empty((len(keys), n_columns, n_columns))
    covariance[:, row_indices, col_indices] = covariance[
        :, col_indices, row_indices
    ] = triangle
    covariance[~all_vary] = np.eye(n_columns)
    std = np.sqrt(np.einsum("gii->gi", covariance))
    correlation = covariance / (std[:, :, None] * std[:, None, :])
    fitted = (
        all_vary
        & (sizes >= n_columns)
        & (np.linalg.det(correlation[:, :-1, :-1]) >= _MIN_DETERMINANT)
    )
    correlation[~fitted] = np.eye(n_columns)
    standardized_weights = np.linalg.solve(
        correlation[:, :-1, :-1], correlation[:, :-1, -1:]
    )[:, :, 0]
    weights = standardized_weights * std[:, -1:] / std[:, :-1]
    return (
        keys,
        fitted,
        np.column_stack(
            [weights, means[:, -1] - (weights * means[:, :-1]).sum(axis=1)]
        ),
    )
