"""Reference implementations of the model-fitting jobs. Every model is refitted from scratch on the input rows."""

from datetime import timedelta
from functools import cache
from itertools import combinations_with_replacement, product

import numpy as np

from tests.brute_force import data
from tests.brute_force.data import (
    MEASURE_COLUMNS,
    NUM_FEATURES,
    design_matrix,
    least_squares,
    limited,
    mae,
    rmse,
    rounded,
    table,
    usable,
)


def evaluate_ols(folder):
    train, test, predictions = _predict_holdout(folder, "lines")
    n_lines = len(table(folder, "train_lines")) + len(table(folder, "test_lines"))
    yield len(train.y), len(test.y), n_lines - len(train.y) - len(test.y), mae(
        predictions, test.y
    )


def evaluate_ols_scaled(folder):
    train, test, y_pred = _predict_holdout(folder, "lines")
    yield len(train.y), len(test.y), (y_pred < 1930).sum(), (y_pred > 2010).sum(), mae(
        limited(y_pred), test.y
    )


def pair_predictions(folder):
    _, test, y_pred = _predict_holdout(folder, "lines")
    return zip(
        [row["line_id"] for row in test.rows],
        test.y,
        y_pred,
        rounded(y_pred),
        limited(y_pred),
        abs(y_pred - test.y),
    )


def predict_incomplete_songs(folder):
    _, x, y = usable(folder, "train_songs")

    @cache
    def fit_feature_subset(observed):
        weights = least_squares(x[:, observed], y)
        return weights, rmse(design_matrix(x[:, observed]) @ weights, y)

    for row in table(folder, "test_songs"):
        values = row["features"] if len(row["features"] or ()) == NUM_FEATURES else []
        observed = tuple(pos for pos, value in enumerate(values) if data.finite(value))
        weights, train_rmse = fit_feature_subset(observed)
        prediction = np.dot(weights, [*(values[pos] for pos in observed), 1])
        yield row["song_id"], len(observed), *(
            (prediction, train_rmse) if observed else (None, None)
        )


def full_report(folder):
    train, test, y_pred = _predict_holdout(folder, "lines")
    _, x, y = train
    scalars = {
        "n": len(y),
        "mean": y.mean(),
        "stddev": y.std(ddof=1),
        "dot": x[:, 0] @ x[:, 1],
    }
    scalars |= {"mae": mae(y_pred, test.y), "mae_scaled": mae(limited(y_pred), test.y)}
    ordered_pred = y_pred[np.argsort([row["line_id"] for row in test.rows])]
    previews = {
        "xty": y @ x,
        "weight": least_squares(x, y),
        "prediction": ordered_pred,
        "rounded": rounded(ordered_pred),
    }
    yield from ((section, 0, 0, value) for section, value in scalars.items())
    yield from (
        (section, i, 0, v)
        for section, values in previews.items()
        for i, v in enumerate(values[:4])
    )
    yield from (("histogram", year, 0, n) for year, n in data.dense_counts(y))
    yield from (
        ("gram", i, j, x[:, i] @ x[:, j]) for i, j in product(range(4), repeat=2)
    )


def fit_ols(folder):
    return enumerate(least_squares(*usable(folder, "train_songs")[1:]))


def fit_ols_scaled(folder):
    _, x, y = usable(folder, "train_songs")
    norms = np.linalg.norm(design_matrix(x), axis=0)
    return zip(
        range(NUM_FEATURES + 1), norms, np.linalg.lstsq(design_matrix(x) / norms, y)[0]
    )


def compare_prediction_rules(folder):
    train, test, y_pred = _predict_holdout(folder)
    rules = {"mean": train.y.mean(), "median": np.median(train.y)}
    rules |= {"ols": y_pred, "rounded": rounded(y_pred), "clamped": limited(y_pred)}
    for rule, rule_pred in rules.items():
        median_error = np.median(abs(rule_pred - test.y)) if test.rows else None
        yield rule, len(test.y), mae(rule_pred, test.y), rmse(
            rule_pred, test.y
        ), median_error


def error_by_period(folder):
    _, (_, _, y), y_pred = _predict_holdout(folder)
    for level, periods in {"year": y, "decade": y // 10 * 10, "all": y * 0}.items():
        for period in set(periods):
            mask = periods == period
            yield level, period, mask.sum(), mae(y_pred[mask], y[mask]), (y_pred - y)[
                mask
            ].mean(), mae(limited(y_pred[mask]), y[mask])


def error_by_artist(folder):
    _, test, y_pred = _predict_holdout(folder)
    errors = y_pred - test.y
    artists = np.array([row["artist_id"] for row in test.rows])
    for artist in set(artists) - {None}:
        artist_errors = errors[artists == artist]
        yield artist, len(artist_errors), abs(
            artist_errors
        ).mean(), artist_errors.mean(), abs(artist_errors).sum() / abs(errors).sum()


def residual_histogram(folder):
    _, test, y_pred = _predict_holdout(folder)
    errors = rounded(y_pred) - test.y
    return [
        (error, n, (errors <= error).mean()) for error, n in data.dense_counts(errors)
    ]


def worst_predictions(folder):
    _, test, y_pred = _predict_holdout(folder)
    songs = sorted(
        zip(test.ids, test.y, y_pred, abs(y_pred - test.y)),
        key=lambda song: (-round(song[3], 6), song[0]),
    )
    for decade, decade_songs in data.group_rows(
        songs, lambda song: song[1] // 10 * 10
    ).items():
        yield from (
            (decade, rank, *song)
            for rank, song in enumerate(decade_songs[:10], start=1)
        )


def calibration_by_decile(folder):
    _, test, y_pred = _predict_holdout(folder)
    order = np.lexsort((test.ids, y_pred.round(6)))
    for decile, ranks in data.group_rows(
        range(len(y_pred)), lambda rank: 10 * rank // len(y_pred) + 1
    ).items():
        bin_pred = y_pred[order[ranks]]
        years = test.y[order[ranks]]
        yield decile, len(
            bin_pred
        ), bin_pred.min(), bin_pred.max(), bin_pred.mean(), years.mean(), mae(
            bin_pred, years
        )


def clamp_bounds_search(folder):
    train, test, y_pred = _predict_holdout(folder)
    fitted = design_matrix(train.x) @ least_squares(train.x, train.y)
    grid = product(range(1920, 1985, 5), range(2000, 2016))
    rows = [
        (lo, hi, mae(fitted.clip(lo, hi), train.y), mae(y_pred.clip(lo, hi), test.y))
        for lo, hi in grid
    ]
    best = min(rows, key=lambda row: (round(row[2], 6), row[0], -row[1]))
    return [(*row, row is best) for row in rows]


def explain_predictions(folder):
    train, test, _ = _predict_holdout(folder)
    weights = least_squares(train.x, train.y)[:-1]
    for song_id, contributions in zip(
        test.ids, (test.x - train.x.mean(axis=0)) * weights
    ):
        order = sorted(range(NUM_FEATURES), key=(-abs(contributions)).__getitem__)
        yield from (
            (song_id, rank, pos, contributions[pos])
            for rank, pos in enumerate(order[:3], start=1)
        )


def prediction_intervals(folder):
    train, test, y_pred = _predict_holdout(folder)
    _, gram_inv, variance = _ols_inference_stats(train)
    std_err = np.sqrt(
        variance
        * (1 + (design_matrix(test.x) @ gram_inv * design_matrix(test.x)).sum(axis=1))
    )
    return zip(
        test.ids,
        y_pred,
        std_err,
        y_pred - 1.96 * std_err,
        y_pred + 1.96 * std_err,
        abs(y_pred - test.y) <= 1.96 * std_err,
    )


def influential_songs(folder):
    train = usable(folder, "train_songs")
    residuals, gram_inv, variance = _ols_inference_stats(train)
    for song_id, row, residual in zip(train.ids, design_matrix(train.x), residuals):
        leverage = row @ gram_inv @ row
        cooks_distance = (
            None
            if leverage > 0.999999
            else residual**2 * leverage / (91 * variance * (1 - leverage) ** 2)
        )
        if cooks_distance is None or cooks_distance > 4 / len(residuals):
            yield song_id, residual, leverage, cooks_distance


def coefficient_report(folder):
    train = usable(folder, "train_songs")
    residuals, gram_inv, variance = _ols_inference_stats(train)
    robust_cov = (
        gram_inv
        @ (design_matrix(train.x).T * residuals**2)
        @ design_matrix(train.x)
        @ gram_inv
    )
    for pos, weight in enumerate(least_squares(train.x, train.y)):
        standardized = vif = None
        if pos < NUM_FEATURES:
            column = train.x[:, pos]
            other_columns = np.delete(train.x, pos, axis=1)
            standardized = weight * column.std(ddof=1)
            vif = (
                column.var()
                / (
                    column
                    - design_matrix(other_columns)
                    @ least_squares(other_columns, column)
                ).var()
            )
        yield pos, weight, np.sqrt(gram_inv[pos, pos] * variance), np.sqrt(
            robust_cov[pos, pos]
        ), standardized, vif


def cross_validate_ols(folder):
    train = usable(folder, "train_songs")
    return _cross_validate(train, train.ids)


def cross_validate_by_artist(folder):
    train = usable(folder, "train_songs")
    fold_keys = [
        row["song_id"] if row["artist_id"] is None else row["artist_id"]
        for row in train.rows
    ]
    return _cross_validate(train, np.array(fold_keys))


def predict_with_artist_offsets(folder):
    train, test, y_pred = _predict_holdout(folder)
    by_artist = data.group_rows(
        zip(train.rows, _ols_inference_stats(train)[0]),
        lambda pair: pair[0]["artist_id"],
    ) | {None: []}
    for row, prediction in zip(test.rows, y_pred):
        residuals = [residual for _, residual in by_artist.get(row["artist_id"], [])]
        yield row["song_id"], row["artist_id"], row[
            "release_year"
        ], prediction, prediction + np.mean([0, *residuals])


def empirical_intervals(folder):
    train, test, y_pred = _predict_holdout(folder)
    x = design_matrix(data.z_scores(train.x, train.x))
    y = train.y - train.y.mean()
    gram, xty = x.T @ x, x.T @ y
    loo_residuals = [
        year - row @ np.linalg.solve(gram - np.outer(row, row), xty - row * year)
        for row, year in zip(x, y)
    ]
    lower = y_pred + np.quantile(loo_residuals, 0.025)
    upper = y_pred + np.quantile(loo_residuals, 0.975)
    return zip(test.ids, y_pred, lower, upper, (lower <= test.y) & (test.y <= upper))


def walk_forward_backtest(folder):
    rows, x, y = usable(folder, "train_lines")
    weeks = np.array(
        [
            row["landed_at"].date() - timedelta(days=row["landed_at"].weekday())
            for row in rows
        ]
    )
    for week in set(weeks):
        is_train, is_test = weeks < week, weeks == week
        test_mae = (
            _fit_and_evaluate(x[is_train], y[is_train], x[is_test], y[is_test])[1]
            if is_train.sum() >= 100
            else None
        )
        yield week, is_train.sum(), is_test.sum(), test_mae


def ridge_path(folder):
    z, y, z_test, y_test = _load_standardized(folder)
    for exponent in range(-4, 3):
        augmented = np.vstack(
            [z, np.sqrt(len(y) * 10.0**exponent) * np.eye(NUM_FEATURES)]
        )
        w = np.linalg.lstsq(augmented, np.append(y, np.zeros(NUM_FEATURES)))[0]
        yield exponent, 10.0**exponent, np.linalg.norm(w), rmse(z @ w, y), mae(
            z_test @ w, y_test
        )


def gradient_descent_fit(folder):
    z, y, z_test, y_test = _load_standardized(folder)
    w = np.zeros(NUM_FEATURES)
    for step in range(51):
        yield step, np.linalg.norm(w), rmse(z @ w, y), mae(z_test @ w, y_test)
        w = w + 0.1 * (z * (y - z @ w)[:, None]).mean(axis=0)


def principal_component_regression(folder):
    z, y, z_test, y_test = _load_standardized(folder)
    _, singular_values, components = np.linalg.svd(z, full_matrices=False)
    eigenvalues = singular_values**2 / (len(y) - 1)
    for k in range(1, NUM_FEATURES + 1):
        _, test_mae = _fit_and_evaluate(
            z @ components[:k].T, y, z_test @ components[:k].T, y_test
        )
        yield k, eigenvalues[k - 1], eigenvalues[:k].sum() / eigenvalues.sum(), test_mae


def fit_ols_per_artist(folder):
    columns = (*MEASURE_COLUMNS, "release_year", "artist_id")
    rows = [[row[name] for name in columns] for row in table(folder, "song_summaries")]
    for artist, group in data.group_rows(
        [row for row in rows if all(map(data.finite, row))], lambda row: row[-1]
    ).items():
        x = np.array(group)[:, :4]
        y = np.array(group)[:, 4]
        if len(group) < 20:
            continue
        if (
            not (np.ptp(y) and np.ptp(x, axis=0).all())
            or np.linalg.det(np.corrcoef(x.T)) < 1e-6
        ):
            yield artist, len(group), *[None] * 6
        else:
            yield artist, len(group), *least_squares(x, y), _fit_and_evaluate(
                x, y, x, y
            )[1]


def evaluate_ols_balanced(folder):
    train, test, unweighted_pred = _predict_holdout(folder)
    decades = (train.y // 10 * 10).tolist()
    balanced_pred = design_matrix(test.x) @ least_squares(
        train.x, train.y, 1 / np.array([decades.count(d) for d in decades])
    )
    for decade in set(test.y // 10 * 10):
        mask = test.y // 10 * 10 == decade
        yield decade, decades.count(decade), mask.sum(), mae(
            unweighted_pred[mask], test.y[mask]
        ), mae(balanced_pred[mask], test.y[mask])


def evaluate_ols_quadratic(folder):
    train = usable(folder, "train_songs")
    test = usable(folder, "test_songs")

    def add_quadratic_terms(x):
        return np.column_stack(
            [
                x,
                *(
                    x[:, i] * x[:, j]
                    for i, j in combinations_with_replacement(range(12), 2)
                ),
            ]
        )

    yield "linear", 90, *_fit_and_evaluate(train.x, train.y, test.x, test.y)
    yield "quadratic", 168, *_fit_and_evaluate(
        add_quadratic_terms(train.x), train.y, add_quadratic_terms(test.x), test.y
    )


def evaluate_ols_with_summaries(folder):
    valid_rows = [
        row
        for row in table(folder, "song_summaries")
        if all(data.finite(row[name]) for name in MEASURE_COLUMNS)
    ]
    summaries = data.group_rows(valid_rows, lambda row: row["song_id"])

    def join_summaries(name):
        rows = [row for row in usable(folder, name).rows if row["song_id"] in summaries]
        x = [
            row["features"]
            + [
                np.mean([s[m] for s in summaries[row["song_id"]]])
                for m in MEASURE_COLUMNS
            ]
            for row in rows
        ]
        return np.array(x).reshape(-1, NUM_FEATURES + 4), np.array(
            [row["release_year"] for row in rows]
        )

    (x, y), (x_test, y_test) = join_summaries("train_songs"), join_summaries(
        "test_songs"
    )
    for model, columns in {
        "features": slice(NUM_FEATURES),
        "measures": slice(NUM_FEATURES, None),
        "both": slice(None),
    }.items():
        yield model, len(y), len(y_test), _fit_and_evaluate(
            x[:, columns], y, x_test[:, columns], y_test
        )[1]


def feature_ablation(folder):
    train, test, y_pred = _predict_holdout(folder)
    for pos in range(NUM_FEATURES):
        metrics = _fit_and_evaluate(
            np.delete(train.x, pos, axis=1),
            train.y,
            np.delete(test.x, pos, axis=1),
            test.y,
        )
        yield pos, *metrics, mae(y_pred, test.y)


def forward_selection(folder):
    train = usable(folder, "train_songs")
    test = usable(folder, "test_songs")
    selected = []
    for step in range(1, 16):
        candidates = [
            [*selected, pos] for pos in range(NUM_FEATURES) if pos not in selected
        ]
        trials = [
            (
                *_fit_and_evaluate(
                    train.x[:, subset], train.y, test.x[:, subset], test.y
                ),
                subset,
            )
            for subset in candidates
        ]
        trials = [trial for trial in trials if trial[0] is not None]
        if not trials:
            return
        train_rmse, test_mae, selected = min(
            trials, key=lambda trial: round(trial[0], 10)
        )
        yield step, selected[-1], train_rmse, test_mae


def trimmed_refit(folder):
    train = usable(folder, "train_songs")
    test = usable(folder, "test_songs")
    is_inlier = np.ones(len(train.y), dtype=bool)
    for iteration in range(6):
        weights = least_squares(train.x[is_inlier], train.y[is_inlier])
        fitted = design_matrix(train.x) @ weights
        inlier_rmse = rmse(fitted[is_inlier], train.y[is_inlier])
        yield iteration, is_inlier.sum(), inlier_rmse, mae(
            design_matrix(test.x) @ weights, test.y
        )
        is_inlier = abs(fitted - train.y) <= 3 * inlier_rmse


def monotone_recalibration(folder):
    _, x, y = usable(folder, "train_songs")
    predicted = rounded(design_matrix(x) @ least_squares(x, y))
    levels, counts = np.unique(predicted, return_counts=True)
    totals = np.array([y[predicted == level].sum() for level in levels])

    def pooled_mean(first, last):
        return totals[first : last + 1].sum() / counts[first : last + 1].sum()

    means = np.array(
        [
            [pooled_mean(first, max(first, last)) for last in range(len(levels))]
            for first in range(len(levels))
        ]
    )
    for index, level in enumerate(levels):
        yield level, counts[index], means[index, index], means[: index + 1, index:].min(
            axis=1
        ).max()


def fill_missing_years(folder):
    weights = least_squares(*usable(folder, "train_songs")[1:])
    for row in table(folder, "train_songs"):
        if row["release_year"] is not None:
            yield row["song_id"], row["release_year"], "given"
        elif data.complete(row["features"]):
            yield row["song_id"], rounded(
                limited(weights @ [*row["features"], 1])
            ), "predicted"
        else:
            yield row["song_id"], None, "unknown"


def _predict_holdout(folder, kind="songs"):
    train = usable(folder, f"train_{kind}")
    test = usable(folder, f"test_{kind}")
    return train, test, design_matrix(test.x) @ least_squares(train.x, train.y)


def _cross_validate(train, fold_keys):
    for fold in range(5):
        in_fold = fold_keys % 5 == fold
        weights = least_squares(train.x[~in_fold], train.y[~in_fold])
        metrics = (None, None)
        if weights is not None:
            y_pred = design_matrix(train.x[in_fold]) @ weights
            metrics = mae(y_pred, train.y[in_fold]), mae(
                limited(y_pred), train.y[in_fold]
            )
        yield fold, (~in_fold).sum(), in_fold.sum(), *metrics


def _fit_and_evaluate(x, y, x_test, y_test):
    weights = least_squares(x, y)
    return (
        (None, None)
        if weights is None
        else (
            rmse(design_matrix(x) @ weights, y),
            mae(design_matrix(x_test) @ weights, y_test),
        )
    )


def _ols_inference_stats(train):
    residuals = train.y - design_matrix(train.x) @ least_squares(train.x, train.y)
    pseudo_inverse = np.linalg.pinv(design_matrix(train.x))
    return (
        residuals,
        pseudo_inverse @ pseudo_inverse.T,
        residuals @ residuals / (len(residuals) - 91),
    )


def _load_standardized(folder):
    """Return standardized features and centered years for the train and test splits, using training statistics."""
    train = usable(folder, "train_songs")
    test = usable(folder, "test_songs")
    mean_year = train.y.mean()
    return (
        data.z_scores(train.x, train.x),
        train.y - mean_year,
        data.z_scores(test.x, train.x),
        test.y - mean_year,
    )
