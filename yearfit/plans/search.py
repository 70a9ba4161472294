"""Cross-validated model selection over model types, feature scaling and hyperparameters.

All candidates and folds share their scans of the training set: one for the means, one for the per-fold moments,
about six for the fits that need more than moments, and one to evaluate each fold's models on its validation rows.
"""

from dataclasses import astuple, dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from yearfit.functions.years import EARLIEST_YEAR, LATEST_YEAR
from yearfit.models import shrinkage
from yearfit.models.linear import LinearModel, require_rows, solve_ols
from yearfit.models.nonlinear import (
    QuadraticModel,
    SplineModel,
    quadratic_terms,
    spline_fit_steps,
)
from yearfit.models.robust import least_absolute_steps
from yearfit.operators.blocks import sum_blocks_by_key
from yearfit.operators.folds import moments_excluding_fold, assign_fold
from yearfit.operators.metrics import mean_absolute_errors
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.scans import FitSteps, run_fits_with_shared_scans
from yearfit.operators.small import table_from_rows
from yearfit.session import new_work_dir
from yearfit.sources.model_store import load_model, save_model
from yearfit.sources.tables import (
    NUM_LEADING_FEATURES,
    NUM_FEATURES,
    read_test_songs,
    read_training_songs,
)

# Sentinel fold ID that matches no rows, so excluding it gives the full training set.
_NO_FOLD = -1
# Prediction bounds, keyed by whether predictions are clamped to the plausible year range.
_CLAMP_BOUNDS = {
    False: (-np.inf, np.inf),
    True: (float(EARLIEST_YEAR), float(LATEST_YEAR)),
}
# A well-posed lasso converges in a few hundred iterations; exceeding this limit is reported as non-convergence.
_LASSO_STEPS = 10_000

_LEADERBOARD_SCHEMA = (
    "rank int, terms string, kind string, scaling string, setting double, limited boolean, "
    "validation_mae double, chosen boolean, test_mae double, problem string"
)


@dataclass(frozen=True)
class Candidate:
    """A model configuration. ``setting`` is the regularization strength or the fraction of principal components kept."""

    terms: str
    kind: str
    scaling: str
    setting: float

    def steps(self, stats: Moments | None, centres: np.ndarray) -> FitSteps:
        """Yield this candidate's fit steps, given the moments of the quadratic terms around ``centres``."""
        stats = require_rows(stats)
        if self.terms == "linear":
            stats = stats.select(range(NUM_FEATURES))
            centres = centres[:0]
        if self.kind == "spline":
            return (yield from spline_fit_steps(stats))
        model = (
            (yield from least_absolute_steps(stats))[0]
            if self.kind == "least_absolute"
            else self._solve(stats)
        )
        return QuadraticModel(centres, model.coefficients)

    def _solve(self, stats: Moments) -> LinearModel:
        match self.kind:
            case "ols":
                return solve_ols(stats)
            case "ridge":
                return shrinkage.ridge(stats, self.setting, self._scales(stats))
            case "lasso":
                return shrinkage.lasso(stats, self.setting, _LASSO_STEPS)
            case "components":
                return shrinkage.fit_component_regressions(stats)[1][
                    round(self.setting * stats.width) - 1
                ]
        raise ValueError(f"unknown kind of model: {self.kind}")

    def _scales(self, stats: Moments) -> np.ndarray:
        root_mean_squares = stats.norms[:-1] / stats.norms[-1]
        l2_scales = np.where(root_mean_squares > 0, root_mean_squares, 1.0)
        return {
            "none": np.ones(stats.width),
            "z_score": stats.deviations,
            "l2": l2_scales,
        }[self.scaling]


CANDIDATES = tuple(
    Candidate(terms, *params)
    for terms in ("linear", "quadratic")
    for params in (
        ("ols", "none", 0.0),
        *product(["ridge"], ["none"], [1.0, 10.0, 100.0]),
        *product(["ridge"], ["z_score", "l2"], [0.001, 0.01, 0.1, 1.0]),
        *product(["lasso"], ["z_score"], [0.03, 0.1, 0.3]),
        *product(["components"], ["z_score"], [0.25, 0.5]),
    )
) + (
    Candidate("linear", "spline", "z_score", 0.0),
    Candidate("linear", "least_absolute", "z_score", 0.0),
)


def model_search(
    spark: SparkSession, data_dir: str, output: str | None = None, folds: int = 5
) -> DataFrame:
    """Rank candidates by cross-validated MAE, then refit the best model, evaluate it and save it to ``output``.

    Only the best model is evaluated on the test set. A candidate that fails to fit on any fold is listed with a
    null rank and its error message in ``problem``. Use ``load_chosen_model`` to load the saved model.
    """
    train_df = read_training_songs(spark, data_dir)
    centres = require_rows(moments_of(train_df)).feature_means[:NUM_LEADING_FEATURES]
    # Assign folds by feature hash so that duplicate songs cannot leak between training and validation.
    folds_df = train_df.select(
        assign_fold(xxhash64("features"), folds), "features", "label"
    )
    fold_stats = sum_blocks_by_key(
        folds_df,
        lambda _, features, years: Moments.of(
            quadratic_terms(features, centres), years
        ),
    )
    train_stats = {
        fold: moments_excluding_fold(fold_stats, fold)
        for fold in [*fold_stats, _NO_FOLD]
    }
    fits = {
        (fold, candidate): candidate.steps(train_stats[fold], centres)
        for fold, candidate in product(train_stats, CANDIDATES)
    }
    models = run_fits_with_shared_scans(folds_df, fits)
    failures = {
        key[1]: models[key] for key in fits if isinstance(models[key], Exception)
    }
    if len(failures) == len(CANDIDATES):
        raise failures[CANDIDATES[0]]
    ranking = _rank(
        folds_df,
        [candidate for candidate in CANDIDATES if candidate not in failures],
        models,
    )

    _, best_candidate, is_clamped = ranking[0]
    best_model = replace(
        models[_NO_FOLD, best_candidate],
        lo=_CLAMP_BOUNDS[is_clamped][0],
        hi=_CLAMP_BOUNDS[is_clamped][1],
    )
    save_model(spark, best_model, output or new_work_dir(spark, "chosen-model"))
    test_df = read_test_songs(spark, data_dir)
    _, (test_mae,) = mean_absolute_errors(
        test_df, lambda features: best_model.predict(features)[:, None], 1
    )
    n_train = train_stats[_NO_FOLD].n
    rows = [
        (
            rank,
            *astuple(candidate),
            is_clamped,
            total_error / n_train,
            rank == 1,
            test_mae if rank == 1 else None,
            None,
        )
        for rank, (total_error, candidate, is_clamped) in enumerate(ranking, start=1)
    ]
    for (candidate, exc), is_clamped in product(failures.items(), _CLAMP_BOUNDS):
        rows.append(
            (None, *astuple(candidate), is_clamped, None, False, None, str(exc))
        )
    return table_from_rows(spark, _LEADERBOARD_SCHEMA, rows)


def load_chosen_model(spark: SparkSession, path: str) -> QuadraticModel | SplineModel:
    """Load the model saved by ``model_search``, inferring its type from the stored schema."""
    return load_model(
        spark,
        SplineModel if "knots" in spark.read.parquet(path).columns else QuadraticModel,
        path,
    )


def _rank(
    folds_df: DataFrame, candidates: list[Candidate], models: dict
) -> list[tuple[float, Candidate, bool]]:
    """Return ``(total out-of-fold absolute error, candidate, is_clamped)`` tuples, sorted by ascending error."""

    def sum_absolute_errors(
        fold: int, features: np.ndarray, years: np.ndarray
    ) -> np.ndarray:
        predictions = np.column_stack(
            [models[fold, candidate].predict(features) for candidate in candidates]
        )
        return np.hstack(
            [
                np.abs(predictions.clip(*bounds) - years[:, None]).sum(axis=0)
                for bounds in _CLAMP_BOUNDS.values()
            ]
        )

    totals = sum(sum_blocks_by_key(folds_df, sum_absolute_errors).values())
    entries = [
        (total, candidate, is_clamped)
        for total, (is_clamped, candidate) in zip(
            totals, product(_CLAMP_BOUNDS, candidates)
        )
    ]
    return sorted(entries, key=lambda entry: entry[0])
