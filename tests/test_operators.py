"""Test operators with lowered size thresholds so that small inputs exercise the large-input code paths."""

from math import nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException, PythonException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, sqrt, when

from tests.brute_force import fits, live, profiles
from tests.compare import assert_rows_match, collect_rows
from yearfit.cli import JOBS
from yearfit.models import grouped
from yearfit.models.linear import fit_ols
from yearfit.operators import blocks, histogram, intervals, quantiles, ranks, skew
from yearfit.operators.metrics import bootstrap_mean
from yearfit.operators.moments import Moments, gram_matrix, moments_of
from yearfit.operators.skew import salt_skewed_keys
from yearfit.operators.small import collect_bounded
from yearfit.plans import artists
from yearfit.sources import model_store
from yearfit.sources.tables import read_training_songs


def make_labelled_df(spark, features, labels=None, partitions=3):
    columns = {
        "features": list(features),
        "label": np.zeros(len(features)) if labels is None else labels,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


@given(arrays(float, (12, 3), elements=st.floats(-1e3, 1e3)), st.integers(1, 11))
def test_moments_add_and_subtract(matrix, split):
    first, second, total = (
        Moments.of(part[:, :2], part[:, 2])
        for part in (matrix[:split], matrix[split:], matrix)
    )
    for actual, expected in [(first + second, total), (total - second, first)]:
        assert actual.n == expected.n
        np.testing.assert_allclose(actual.mean, expected.mean, atol=1e-9)
        np.testing.assert_allclose(actual.scatter, expected.scatter, atol=1e-6)


def test_sum_blocks_tree_aggregates_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_PARTIALS", 2)
    total = blocks.sum_blocks(
        spark.range(0, 5000, 1, 17),
        lambda ids: (len(ids), blocks.count_values(ids // 2000)),
    )
    assert total == (5000, {0: 2000, 1: 2000, 2: 1000})


def test_ols_is_numerically_stable_with_large_means(spark):
    noise = np.random.default_rng(0).integers(-50, 50, size=(2000, 3)).astype(float)
    model = fit_ols(
        make_labelled_df(spark, noise + [1e10, -1e9, 0], noise @ [2, -3, 0.5] + 7)
    )
    assert model.weights == pytest.approx([2, -3, 0.5], rel=1e-7)


def test_ols_matches_mllib(spark, sample_dir):
    train_df = read_training_songs(spark, sample_dir)
    mllib_model = LinearRegression(solver="normal").fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    assert fit_ols(train_df).coefficients == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], rel=1e-6
    )


@pytest.mark.parametrize(
    ("vectors", "reason"),
    [
        ([[1.0, 2.0], [1.0]], "differ in width"),
        ([[1.0, nan]], "NaN"),
        ([[1.0, None]], "null"),
        ([[1.0], None], "null"),
    ],
)
def test_moments_reject_invalid_rows(spark, vectors, reason):
    invalid_df = make_labelled_df(spark, vectors, partitions=1)
    for compute in (moments_of, lambda df: gram_matrix(df).collect()):
        with pytest.raises(PythonException, match=reason):
            compute(invalid_df)


def test_moments_reject_width_mismatch_across_partitions(spark):
    df = make_labelled_df(spark, [[1.0, 2.0]], partitions=1).union(
        make_labelled_df(spark, [[1.0]], partitions=2)
    )
    with pytest.raises(ValueError, match="differ in width"):
        moments_of(df)
    with pytest.raises(PySparkException, match="differ in width"):
        gram_matrix(df).collect()


@pytest.mark.parametrize("finish_at", [1, quantiles.FINISH_AT])
def test_exact_quantiles_handle_floating_point_edge_cases(
    spark, monkeypatch, finish_at
):
    monkeypatch.setattr(quantiles, "FINISH_AT", finish_at)
    rng, n = np.random.default_rng(1), 1002
    columns = [
        rng.normal(size=n),
        1e9 + rng.integers(0, 500, n) * np.spacing(1e9),
        rng.choice([-0.0, 0.0, 1.0, -1.0], n),
        rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 300, n),
        np.full(n, -7.25),
    ]
    values = np.column_stack(columns)
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    actual = quantiles.exact_quantiles(
        make_labelled_df(spark, values), "features", probabilities
    )
    np.testing.assert_allclose(
        actual, np.quantile(values, probabilities, axis=0), rtol=1e-14
    )


@given(st.lists(st.integers(-5, 5), min_size=1))
def test_median_of_counts(values):
    assert quantiles.median_of_counts(
        blocks.count_values(np.array(values))
    ) == np.median(values)


@pytest.mark.parametrize(
    ("expected", "module", "limit", "value"),
    [
        (profiles.feature_rank_correlations, ranks, "ROWS_PER_RANGE", 150),
        (profiles.train_test_drift, ranks, "ROWS_PER_RANGE", 150),
        (fits.fit_ols_per_artist, grouped, "ROWS_PER_SHARD", 30),
        (fits.predict_with_artist_offsets, artists, "SONGS_PER_SHARD", 8),
        (fits.residual_histogram, histogram, "BINS_PER_RUN", 16),
        (live.stream_delayed_error, intervals, "ROWS_PER_SHARD", 5),
        (live.stream_delayed_error, intervals, "BUSY_ROWS", 0),
        (live.stream_delayed_error, intervals, "BUSY_ROWS", 10**6),
        (live.compare_saved_models, model_store, "MODELS_PER_PAGE", 2),
    ],
)
def test_results_are_independent_of_partitioning_thresholds(
    spark, awkward_dir, monkeypatch, expected, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    assert_rows_match(
        JOBS[expected.__name__](spark, awkward_dir), list(expected(awkward_dir))
    )


def test_deciles_split_ties_across_many_partitions(spark, awkward_dir, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 13,
        }
    )
    assert_rows_match(
        JOBS["calibration_by_decile"](spark, awkward_dir),
        list(fits.calibration_by_decile(awkward_dir)),
    )


def test_dense_histogram_fills_gaps_up_to_extreme_outlier(spark):
    values_df = spark.createDataFrame([(-3,), (-3,), (None,), (300_000,)], "value int")
    totals_df = histogram.dense_histogram(values_df, "value").agg(
        count_distinct("bin"), count("*"), F.sum("n")
    )
    assert_rows_match(totals_df, [(300_004, 300_004, 3)])


@pytest.mark.parametrize("broadcast_keys", [skew.MAX_BROADCAST_KEYS, 0])
def test_salting_skewed_keys_preserves_join_result(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") < 1000, -1).otherwise(col("id"))
    )
    lookup_df = spark.range(-1, 2500).select(col("id").alias("key"))
    left_df, right_df = salt_skewed_keys(
        skewed_df, lookup_df, "key", col("id"), rows_per_shard=100
    )
    assert_rows_match(
        left_df.join(right_df, ["key", "shard"]).select("id"),
        [(row_id,) for row_id in range(2500)],
    )
    assert left_df.groupBy("key", "shard").count().agg(F.max("count")).first()[0] == 100
    assert right_df.count() == lookup_df.count() + 9


def test_pair_errors_splits_hot_key_into_multiple_ranges(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    calls, original_fn = [], intervals.running_totals
    monkeypatch.setattr(
        intervals,
        "running_totals",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    events_df = spark.range(3000).selectExpr(
        "1L AS song", "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 1 SECOND AS time"
    )
    predictions_df = events_df.withColumn("prediction", lit(1990.5))
    labels_df = events_df.withColumn("label", lit(1990))
    pairs_df = intervals.pair_errors(
        predictions_df, labels_df, ["song"], expr("INTERVAL 1 DAY")
    )
    assert_rows_match(
        pairs_df.agg(F.sum("n_pairs"), F.sum("total_error")),
        [(3000 * 3001 // 2, 3000 * 3001 / 4)],
    )
    ((points_df, _, bucket, *_),) = calls
    assert (
        points_df.groupBy(bucket).count().agg(F.max("count")).first()[0]
        < points_df.count() / 2
    )


def test_bootstrap_is_independent_of_partitioning(spark):
    single_df, multi_df = (
        bootstrap_mean(spark.range(0, 900, 1, n), sqrt("id"), "id", 200, seed=4)
        for n in (1, 7)
    )
    assert_rows_match(single_df, collect_rows(multi_df), rtol=1e-10)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")
