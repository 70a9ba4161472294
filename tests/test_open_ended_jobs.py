"""Test approximate and non-deterministic jobs against their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.brute_force import data, fits
from tests.compare import assert_rows_match, collect_rows
from yearfit.cli import JOBS
from yearfit.models import clusters
from yearfit.models.discriminant import DiscriminantModel
from yearfit.models.linear import SingularFitError
from yearfit.models.nonlinear import SplineModel
from yearfit.operators import neighbors
from yearfit.operators.moments import moments_of
from yearfit.plans import errors, fitting, learning, profiling, search
from yearfit.sources.model_store import load_model
from yearfit.sources.tables import read_test_songs, read_training_songs


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_train_test(data_dir):
    return data.usable(data_dir, "train_songs"), data.usable(data_dir, "test_songs")


def test_lasso_minimizes_objective(spark, folder):
    _, x, y = data.usable(folder, "train_songs")
    z = data.z_scores(x, x)
    result = fitting.fit_lasso(spark, folder).toPandas().sort_values("pos")

    def objective(weights, intercept):
        return ((y - z @ weights - intercept) ** 2).mean() / 2 + 0.1 * np.abs(
            weights
        ).sum()

    ref_weights = np.zeros(90)
    residuals = y - y.mean()
    for pos in list(range(90)) * 400:
        residuals += z[:, pos] * ref_weights[pos]
        rho = (z[:, pos] * residuals).mean()
        ref_weights[pos] = (
            np.sign(rho) * max(abs(rho) - 0.1, 0) / (z[:, pos] ** 2).mean()
        )
        residuals -= z[:, pos] * ref_weights[pos]
    *weights, intercept = result.weight
    assert result.objective.unique() == pytest.approx(
        [objective(weights, intercept)], rel=1e-10
    )
    assert objective(weights, intercept) <= 1.00001 * objective(ref_weights, y.mean())
    assert np.array_equal(np.equal(weights, 0), ref_weights == 0)


def least_absolute_error(x, y) -> float:
    """Return the lowest MAE from iteratively reweighted least squares, run well past convergence."""
    weights, mae_history = None, []
    for _ in range(300):
        abs_errors = np.abs(
            y - data.design_matrix(x) @ data.least_squares(x, y, weights)
        )
        weights = 1 / abs_errors.clip(1e-6)
        mae_history.append(abs_errors.mean())
    return min(mae_history)


def check_least_absolute_fit(spark, data_dir):
    _, x, y = data.usable(data_dir, "train_songs")
    result = fitting.fit_least_absolute(spark, data_dir).toPandas().sort_values("pos")
    actual_mae = data.mae(data.design_matrix(x) @ result.weight.to_numpy(), y)
    assert result.train_mae.unique() == pytest.approx([actual_mae], rel=1e-9, abs=1e-8)
    assert actual_mae <= 1.001 * least_absolute_error(x, y) + 1e-8


def test_least_absolute_fit_is_near_optimal(spark, folder):
    check_least_absolute_fit(spark, folder)


@pytest.mark.parametrize("count", [91, 120])
def test_least_absolute_fit_with_minimal_training_rows(spark, tmp_path, count):
    check_least_absolute_fit(
        spark, made_up.write_tables(tmp_path, train_songs=made_up.songs(count, 1))
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, folder):
    x = data.usable(folder, "train_songs").x
    rows = collect_rows(profiling.approx_feature_quantiles(spark, folder))
    assert len({row[:2] for row in rows}) == len(rows) == 90 * 7
    for pos, percent, n, value in rows:
        assert n == len(x) and value in x[:, pos]
        assert (x[:, pos] < value).sum() <= (percent / 100 + 0.001) * n + 1
        assert (x[:, pos] <= value).sum() >= (percent / 100 - 0.001) * n - 1


def test_approximate_distinct_counts_are_within_five_percent(spark, folder):
    by_year = data.group_rows(
        data.table(folder, "song_summaries"), lambda row: row["release_year"]
    )
    rows = collect_rows(profiling.approx_artists_per_year(spark, folder))
    assert {row[0] for row in rows} == by_year.keys() - {None}
    for year, n, *estimates in rows:
        assert n == len(by_year[year])
        for estimate, column in zip(estimates, ("song_id", "artist_id")):
            exact = len({row[column] for row in by_year[year]} - {None})
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


@pytest.mark.parametrize(
    ("cell_rows", "levels"), [(neighbors.MAX_CELL_ROWS, 4), (130, 4), (40, 1)]
)
def test_nearest_neighbors_meet_recall_target(
    spark, folder, monkeypatch, cell_rows, levels
):
    monkeypatch.setattr(neighbors, "_MAX_LEVELS", levels)
    monkeypatch.setattr(neighbors, "MAX_CELL_ROWS", cell_rows)
    train, test = load_train_test(folder)
    train_z = data.z_scores(train.x, train.x)
    index_by_id = {train_id: i for i, train_id in enumerate(train.ids)}
    by_song = data.group_rows(
        sorted(collect_rows(learning.nearest_songs_year(spark, folder))),
        lambda row: row[0],
    )
    assert sorted(by_song) == sorted(test.ids)
    hits = 0
    for song_id, query in zip(test.ids, data.z_scores(test.x, train.x)):
        _, ranks, ids, years, distances, predictions = zip(*by_song[song_id])
        true_distances = np.linalg.norm(train_z - query, axis=1)
        indices = [index_by_id[train_id] for train_id in ids]
        assert ranks == tuple(range(1, 11)) and len(set(ids)) == 10
        assert sorted(zip(distances, ids)) == list(zip(distances, ids))
        assert distances == pytest.approx(true_distances[indices])
        assert years == tuple(train.y[indices]) and predictions == pytest.approx(
            [np.mean(years)] * 10
        )
        hits += (true_distances[indices] <= np.sort(true_distances)[9]).sum()
    assert hits >= 0.8 * 10 * len(test.ids)


def test_neighbor_search_uses_quantized_queries_and_bounded_cells(
    spark, sample_dir, monkeypatch
):
    calls = []
    original_search = neighbors.NeighborSearch._search
    monkeypatch.setattr(neighbors, "MAX_CELL_ROWS", 50)
    monkeypatch.setattr(neighbors, "_MAX_LEVELS", 1)
    monkeypatch.setattr(
        neighbors.NeighborSearch,
        "_search",
        lambda *args: calls.append(args) or original_search(*args),
    )
    learning.nearest_songs_year(spark, sample_dir)
    assert len(calls) == 2
    for _, members_df, probes_df in calls:
        assert dict(probes_df.dtypes) == {
            "id": "bigint",
            "code": "array<smallint>",
            "cell": "bigint",
        }
        assert members_df.groupBy("cell").count().where("count > 75").isEmpty()


def test_all_songs_are_neighbors_when_fewer_than_ten(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, train_songs=made_up.songs(7, 1), test_songs=made_up.songs(3, 2)
    )
    pairs_df = learning.nearest_songs_year(spark, data_dir).select(
        "song_id", "neighbor_id"
    )
    assert_rows_match(
        pairs_df,
        [(song_id, neighbor_id) for song_id in range(3) for neighbor_id in range(7)],
    )


def test_bootstrap_interval_matches_normal_approximation(spark, sample_dir):
    train, test = load_train_test(sample_dir)
    abs_errors = np.abs(
        data.design_matrix(test.x) @ data.least_squares(train.x, train.y) - test.y
    )
    std_error = abs_errors.std(ddof=1) / np.sqrt(len(abs_errors))
    results = [
        errors.bootstrap_mae_interval(spark, sample_dir, seed=seed).first()
        for seed in (0, 1, 2)
    ]
    assert len(set(results)) == 3
    for result in results:
        assert (result.n, result.mae) == (
            len(abs_errors),
            pytest.approx(abs_errors.mean()),
        )
        assert result.std_error == pytest.approx(std_error, rel=0.15)
        assert result.low == pytest.approx(
            abs_errors.mean() - 1.96 * std_error, abs=0.6 * std_error
        )
        assert result.high == pytest.approx(
            abs_errors.mean() + 1.96 * std_error, abs=0.6 * std_error
        )


def test_spline_model_beats_ols_and_round_trips(spark, sample_dir, tmp_path):
    train, test = load_train_test(sample_dir)
    rows = collect_rows(
        learning.nonlinear_year_model(spark, sample_dir, f"{tmp_path}/model")
    )
    _, years, predictions = map(np.array, zip(*rows))
    ols_preds = data.limited(
        data.design_matrix(test.x) @ data.least_squares(train.x, train.y)
    )
    assert data.mae(predictions, years) < min(
        data.mae(ols_preds, test.y), 0.75 * data.mae(train.y.mean(), test.y)
    )
    model = load_model(spark, SplineModel, f"{tmp_path}/model")
    assert_rows_match(
        rows, list(zip(test.ids, test.y, data.limited(model.predict(test.x))))
    )


def test_classifier_beats_class_priors_and_round_trips(spark, sample_dir, tmp_path):
    train, test = load_train_test(sample_dir)
    result_df = learning.decade_classifier(spark, sample_dir, f"{tmp_path}/model")
    actual = result_df.toPandas()
    decades = train.y // 10 * 10
    assert len(actual) == len(test.y) * len(set(decades))
    assert actual.groupby("song_id").probability.sum().to_numpy() == pytest.approx(
        1, abs=1e-9
    )
    assert (
        actual.is_true
        == (actual.decade == actual.song_id.map(dict(zip(test.ids, test.y // 10 * 10))))
    ).all()
    priors = actual.decade.map(lambda decade: (decades == decade).mean())
    assert ((actual.probability - actual.is_true) ** 2).sum() <= 0.9 * (
        (priors - actual.is_true) ** 2
    ).sum()
    model = load_model(spark, DiscriminantModel, f"{tmp_path}/model")
    assert_rows_match(
        learning.predict_decades(read_test_songs(spark, sample_dir), model),
        collect_rows(result_df),
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [("nonlinear_year_model", "prediction"), ("decade_classifier", "probability")],
)
def test_duplicate_songs_get_identical_results(spark, awkward_dir, name, column):
    test = data.usable(awkward_dir, "test_songs")
    actual = JOBS[name](spark, awkward_dir).toPandas()
    duplicates = actual[
        actual.song_id.isin(test.ids[(test.x == test.x[0]).all(axis=1)])
    ]
    assert duplicates.song_id.nunique() > 100
    assert duplicates.groupby("song_id")[column].apply(tuple).nunique() == 1


def test_handles_high_cardinality_decades(spark, tmp_path):
    songs = [
        (song_id, 1, song_id % 5000 * 10, features)
        for song_id, _, _, features in made_up.songs(6000, 1)
    ]
    data_dir = made_up.write_tables(tmp_path, train_songs=songs, test_songs=songs[:3])
    assert_rows_match(
        JOBS["evaluate_ols_balanced"](spark, data_dir),
        list(fits.evaluate_ols_balanced(data_dir)),
    )
    totals_df = (
        learning.decade_classifier(spark, data_dir)
        .groupBy("song_id")
        .agg(F.count("*"), F.sum("probability"))
    )
    assert_rows_match(totals_df, [(song_id, 5000, 1.0) for song_id in range(3)])


def check_clusters(spark, data_dir, output_path):
    train = data.usable(data_dir, "train_songs")
    order = np.argsort(train.ids)
    z = data.z_scores(train.x, train.x)[order]
    years = train.y[order]
    actual = (
        learning.song_clusters(spark, data_dir, output_path)
        .toPandas()
        .sort_values("song_id")
    )
    assert actual.song_id.tolist() == sorted(train.ids) and set(actual.cluster) == set(
        range(10)
    )
    centroids = np.array(
        [z[actual.cluster == cluster].mean(axis=0) for cluster in range(10)]
    )
    assert actual.distance.to_numpy() == pytest.approx(
        np.linalg.norm(z - centroids[actual.cluster], axis=1), abs=1e-8
    )
    mean_years = np.array(
        [years[actual.cluster == cluster].mean() for cluster in range(10)]
    )
    assert actual.cluster_year.to_numpy() == pytest.approx(mean_years[actual.cluster])
    assert_rows_match(
        spark.read.parquet(output_path).select("cluster", "z"),
        list(enumerate(centroids)),
    )

    ref_centroids = z[np.sort(np.unique(z, axis=0, return_index=True)[1])[:10]]
    for _ in range(20):
        nearest = ((z[:, None] - ref_centroids) ** 2).sum(axis=2).argmin(axis=1)
        ref_centroids = np.array(
            [
                z[nearest == c].mean(axis=0) if c in nearest else ref_centroids[c]
                for c in range(10)
            ]
        )
    assert (actual.distance**2).sum() <= 1.1 * (
        (z - ref_centroids[nearest]) ** 2
    ).sum() + 1e-9


def test_cluster_inertia_is_comparable_to_lloyds_algorithm(spark, folder, tmp_path):
    check_clusters(spark, folder, f"{tmp_path}/centres")


@pytest.mark.parametrize("shape", ["a few far songs", "unequal groups"])
def test_clustering_handles_outliers_and_imbalanced_groups(spark, tmp_path, shape):
    rng, count = np.random.default_rng(2), 20_000
    features = rng.normal(size=(count, 90))
    if shape == "a few far songs":
        features[[700, 9000, 15_000]] *= 300
    else:
        groups = np.append(
            np.arange(10), rng.choice(10, count - 10, p=rng.dirichlet(np.ones(10)))
        )
        features = features / 5 + rng.normal(size=(10, 90))[groups]
    songs = [
        (song_id, 1, 2000, vector) for song_id, vector in enumerate(features.tolist())
    ]
    check_clusters(
        spark, made_up.write_tables(tmp_path, train_songs=songs), f"{tmp_path}/centres"
    )


def test_centroids_converge_on_full_dataset(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "_SAMPLE_ROWS", 60)
    songs_df = read_training_songs(spark, sample_dir)
    model = clusters.fit_clusters(songs_df, "song_id", 10)
    initial_centroids = clusters._init_centroids(
        songs_df, "song_id", model.stats, 10, seed=0
    )
    z = model.stats.z_scores(data.usable(sample_dir, "train_songs").x)
    steps = initial_centroids, model.anchors, model.centres
    initial_sse, final_sse, next_sse = (
        ((z[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
        for centroids in steps
    )
    assert 0.999 * final_sse < next_sse <= final_sse < 0.95 * initial_sse


def test_empty_cluster_is_reseeded(spark, sample_dir):
    songs_df = read_training_songs(spark, sample_dir)
    centroids = np.outer([0, 1e3, 2e3], np.ones(90))
    assert clusters._lloyd_step(songs_df, moments_of(songs_df), centroids).sizes.all()


def test_clustering_finds_rare_vectors_among_duplicates(spark, tmp_path):
    distinct = made_up.songs(10, 1)
    duplicates = [(100 + index, *distinct[0][1:]) for index in range(9000)]
    check_clusters(
        spark,
        made_up.write_tables(tmp_path, train_songs=distinct + duplicates),
        f"{tmp_path}/centres",
    )
    too_few_dir = made_up.write_tables(
        tmp_path / "nine", train_songs=distinct[:9] + duplicates[:50]
    )
    with pytest.raises(ValueError, match="9 different vectors"):
        learning.song_clusters(spark, too_few_dir)


def test_search_evaluates_and_saves_only_best_model(spark, folder, tmp_path):
    train, test = load_train_test(folder)
    results = (
        search.model_search(spark, folder, f"{tmp_path}/model")
        .toPandas()
        .sort_values("rank")
    )
    assert (
        results.validation_mae.is_monotonic_increasing
        and results.kind.nunique() == 6
        and results.scaling.nunique() == 3
    )
    assert (
        results.chosen.tolist()
        == results.test_mae.notna().tolist()
        == [True] + [False] * (len(results) - 1)
    )
    model = search.load_chosen_model(spark, f"{tmp_path}/model")
    assert results.test_mae.iloc[0] == pytest.approx(
        data.mae(model.predict(test.x), test.y)
    )
    assert results.test_mae.iloc[0] < 0.75 * data.mae(train.y.mean(), test.y)


def test_search_lists_every_candidate_with_out_of_fold_error(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(search, "_LASSO_STEPS", 2)
    results = search.model_search(spark, sample_dir, folds=2).toPandas()
    assert (
        len(results) == 2 * len(search.CANDIDATES)
        and results[results.chosen].kind.item() == "spline"
    )
    assert results["rank"].isna().equals(
        results.kind == "lasso"
    ) and results.problem.notna().equals(results.kind == "lasso")
    assert set(results.problem.dropna()) == {"the lasso did not converge in 2 steps"}

    songs_df = read_training_songs(spark, sample_dir).selectExpr(
        "pmod(xxhash64(features), 2)", "features", "label"
    )
    folds, x, y = map(np.array, zip(*collect_rows(songs_df)))
    fold_weights = np.array(
        [data.least_squares(x[folds != fold], y[folds != fold]) for fold in range(2)]
    )
    predictions = (data.design_matrix(x) * fold_weights[folds]).sum(axis=1)
    ols_maes = (
        results[(results.kind == "ols") & (results.terms == "linear")]
        .sort_values("limited")
        .validation_mae
    )
    assert ols_maes.tolist() == pytest.approx(
        [data.mae(predictions, y), data.mae(data.limited(predictions), y)]
    )


def test_test_set_does_not_leak_into_search(spark, awkward_dir, untested_dir):
    results = [
        search.model_search(spark, data_dir).drop("rank", "test_mae")
        for data_dir in (awkward_dir, untested_dir)
    ]
    assert_rows_match(results[0], collect_rows(results[1]), rtol=1e-5)


def test_saved_weights_reproduce_final_test_mae(spark, sample_dir, tmp_path):
    _, test = load_train_test(sample_dir)
    steps = (
        fitting.gradient_descent_fit(spark, sample_dir, f"{tmp_path}/descent")
        .orderBy("step")
        .collect()
    )
    saved = spark.read.parquet(f"{tmp_path}/descent").toPandas().sort_values("pos")
    z = (test.x - saved["mean"].to_numpy()[:-1]) / saved.deviation.to_numpy()[:-1]
    assert data.mae(
        data.design_matrix(z) @ saved.weight.to_numpy(), test.y
    ) == pytest.approx(steps[-1].test_mae)

    refits = (
        fitting.trimmed_refit(spark, sample_dir, f"{tmp_path}/trimmed")
        .orderBy("round")
        .collect()
    )
    weights = (
        spark.read.parquet(f"{tmp_path}/trimmed")
        .toPandas()
        .sort_values("pos")
        .weight.to_numpy()
    )
    assert data.mae(data.design_matrix(test.x) @ weights, test.y) == pytest.approx(
        refits[-1].test_mae
    )


@pytest.mark.parametrize(
    "name", ["fit_lasso", "fit_least_absolute", "nonlinear_year_model", "model_search"]
)
def test_fit_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(SingularFitError):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "approx_feature_quantiles",
        "approx_artists_per_year",
        "nearest_songs_year",
        "decade_classifier",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


def test_handles_empty_test_set(spark, untested_dir):
    assert_rows_match(
        errors.bootstrap_mae_interval(spark, untested_dir),
        [(0, None, None, None, None)],
    )
    for name in ("nearest_songs_year", "nonlinear_year_model", "decade_classifier"):
        assert JOBS[name](spark, untested_dir).isEmpty()
