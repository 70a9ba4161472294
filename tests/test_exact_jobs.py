"""Compare every job that has an exact result with its brute-force reference implementation."""

import inspect

import pytest

from tests import made_up
from tests.brute_force import fits, live, profiles
from tests.compare import assert_rows_match
from yearfit.cli import JOBS
from yearfit.models.linear import SingularFitError


def _public_functions(module) -> dict:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


PROFILES, FITS, LIVE = map(_public_functions, (profiles, fits, live))
REFERENCE_JOBS = PROFILES | FITS | LIVE

# On a singular fit, these jobs return nulls or omit the result instead of raising.
TOLERANT_FITS = [
    "cross_validate_by_artist",
    "cross_validate_ols",
    "evaluate_ols_quadratic",
    "evaluate_ols_with_summaries",
    "fit_ols_per_artist",
    "forward_selection",
    "walk_forward_backtest",
]
STRICT_FITS = sorted({*FITS, "refresh_model", "promote_model"} - {*TOLERANT_FITS})
PER_FEATURE_JOBS = [name for name in PROFILES if name.startswith("feature_")] + [
    "scale_columns",
    "standardize",
]
Z_SCORE_JOBS = ["outlier_songs", "ridge_path", "gradient_descent_fit"]


def check(spark, job_name: str, data_dir: str) -> None:
    assert_rows_match(
        JOBS[job_name](spark, data_dir), list(REFERENCE_JOBS[job_name](data_dir))
    )


@pytest.fixture(scope="module")
def degenerate_dir(tmp_path_factory):
    """Write tables whose training songs have one all-zero, one constant and one duplicate feature."""

    def make_degenerate(songs):
        return [(*song[:3], [0.0, 0.1, song[3][3], *song[3][3:]]) for song in songs]

    tables = {
        "train_songs": make_degenerate(made_up.songs(300, 1)),
        "test_songs": made_up.songs(40, 2, first_id=1000),
    }
    tables |= {
        name: made_up.awkward_tables()[name] for name in ("song_summaries", "song_feed")
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("degenerate"), files=3, **tables
    )


@pytest.mark.parametrize("name", REFERENCE_JOBS)
def test_sample_tables(sample_result, sample_dir, name):
    assert_rows_match(sample_result(name), list(REFERENCE_JOBS[name](sample_dir)))


@pytest.mark.parametrize("name", REFERENCE_JOBS)
def test_edge_case_tables(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [*TOLERANT_FITS, *STRICT_FITS, "train_test_drift", "predict_with_saved_model"],
)
def test_empty_test_set(spark, untested_dir, name):
    check(spark, name, untested_dir)


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_JOBS if name not in STRICT_FITS]
)
def test_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", STRICT_FITS)
def test_fit_raises_on_empty_training_set(spark, empty_dir, name):
    with pytest.raises(SingularFitError, match="no usable training rows"):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", [*PER_FEATURE_JOBS, *TOLERANT_FITS, *Z_SCORE_JOBS, "stream_feature_drift"]
)
def test_constant_and_duplicate_features(spark, degenerate_dir, name):
    check(spark, name, degenerate_dir)


@pytest.mark.parametrize("name", [*PER_FEATURE_JOBS, *Z_SCORE_JOBS, "train_test_drift"])
def test_single_training_row(spark, tmp_path, name):
    check(
        spark,
        name,
        made_up.write_tables(
            tmp_path, train_songs=made_up.songs(1, 1), test_songs=made_up.songs(5, 2)
        ),
    )


@pytest.mark.parametrize(
    "name", ["prediction_intervals", "influential_songs", "coefficient_report"]
)
def test_uncertainty_estimates_require_more_rows_than_coefficients(
    spark, tmp_path, name
):
    data_dir = made_up.write_tables(tmp_path, train_songs=made_up.songs(91, 1))
    assert JOBS["fit_ols"](spark, data_dir).count() == 91
    with pytest.raises(ValueError, match="as many rows as coefficients"):
        JOBS[name](spark, data_dir)


def test_cooks_distance_is_null_when_leverage_is_one(spark, tmp_path):
    songs = [
        (*song[:3], [float(song[0] == 5), *song[3][1:]])
        for song in made_up.songs(200, 1)
    ]
    data_dir = made_up.write_tables(tmp_path, train_songs=songs)
    check(spark, "influential_songs", data_dir)
    assert (
        JOBS["influential_songs"](spark, data_dir)
        .filter("cooks_distance IS NULL")
        .first()
        .song_id
        == 5
    )


def test_influential_songs_raises_on_perfect_fit(spark, tmp_path):
    songs = [
        (*song[:3], [float(song[2]), *song[3][1:]]) for song in made_up.songs(200, 1)
    ]
    with pytest.raises(ValueError, match="fits every song exactly"):
        JOBS["influential_songs"](
            spark, made_up.write_tables(tmp_path, train_songs=songs)
        )
