"""Prediction error metrics."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from yearfit.operators.blocks import sum_blocks
from yearfit.operators.small import table_from_rows

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Batch size for drawing resampling weights; small enough for the weights to stay in the CPU cache.
_ROWS_PER_DRAW = 128


def absolute_error(prediction: Column | str = "prediction") -> Column:
    """Return the absolute difference between ``label`` and the prediction."""
    return F.abs(
        col("label") - (col(prediction) if isinstance(prediction, str) else prediction)
    )


def mean_absolute_error(predictions_df: DataFrame) -> DataFrame:
    """Aggregate the ``label`` and ``prediction`` columns into a single row with ``n`` and ``mae``."""
    return predictions_df.agg(
        F.count("*").alias("n"), avg(absolute_error()).alias("mae")
    )


def mean_absolute_errors(
    df: DataFrame, predict: Callable[[np.ndarray], np.ndarray], n_models: int
) -> tuple[int, np.ndarray]:
    """Evaluate multiple models in a single scan of labelled rows.

    ``predict`` maps a batch of features to one column of predictions per model. Returns the row count
    and each model's mean absolute error, which is NaN if there are no rows.
    """

    def summarize(features: np.ndarray, labels: np.ndarray) -> tuple:
        return len(labels), np.abs(predict(features) - labels[:, None]).sum(axis=0)

    n, error_sums = sum_blocks(df.select("features", "label"), summarize) or (0, None)
    return n, error_sums / n if n else np.full(n_models, np.nan)


def bootstrap_mean(
    df: DataFrame, value: Column, id_col: str, n_resamples: int, seed: int
) -> DataFrame:
    """Return one row with ``n, mean`` and the bootstrap ``std_error`` and 95% confidence interval ``low, high``.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, which samples with
    replacement in one scan and without a shuffle. The weights depend only on ``seed`` and the row's
    unique id, so they are deterministic across partitionings and task retries.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])

    def summarize(values: np.ndarray, row_seeds: np.ndarray) -> tuple:
        weight_lookup = np.searchsorted(
            poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(float)
        terms = np.stack([values, np.ones(len(values))])
        totals = np.zeros((2, n_resamples))
        for start in range(0, len(values), _ROWS_PER_DRAW):
            chunk = slice(start, start + _ROWS_PER_DRAW)
            totals += terms[:, chunk] @ weight_lookup.take(
                _uniform_draws(row_seeds[chunk], n_resamples)
            )
        return len(values), values.sum(), totals

    schema = "n bigint, mean double, std_error double, low double, high double"
    summary = sum_blocks(df.select(value, xxhash64(lit(seed), id_col)), summarize)
    if summary is None:
        return table_from_rows(df.sparkSession, schema, [(0, None, None, None, None)])
    n, total, (sums, sizes) = summary
    means = sums[sizes > 0] / sizes[sizes > 0]
    row = (n, total / n, means.std(ddof=1), *np.percentile(means, [2.5, 97.5]))
    return table_from_rows(df.sparkSession, schema, [row])


def _uniform_draws(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit integers per seed with SplitMix64."""
    increment, multiplier_1, multiplier_2 = map(np.uint64, _SPLITMIX_CONSTANTS)
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * increment
    )
    state = (state ^ (state >> np.uint64(30))) * multiplier_1
    state = (state ^ (state >> np.uint64(27))) * multiplier_2
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :count]
