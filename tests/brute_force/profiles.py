"""Reference implementations of the data profiling and preparation jobs, which do not fit models."""

from itertools import combinations

import numpy as np
import pandas as pd

from tests.brute_force import data
from tests.brute_force.data import MEASURE_COLUMNS, NUM_FEATURES, table, usable


def ingest_song_files(folder):
    for split in ("train", "test"):
        for file_name, lines in data.group_rows(
            table(folder, f"{split}_lines"), lambda row: row["file_name"]
        ).items():
            years = [line["release_year"] for line in lines if not line["error"]]
            yield split, file_name, len(lines), len(years), len(lines) - len(
                years
            ), *data.summary_stats(years)[2:]


def parse_labeled(folder):
    return [
        (r["line_id"], r["release_year"], r["features"], r["error"])
        for r in table(folder, "train_lines")
    ]


def profile_training_file(folder):
    _, x, y = usable(folder, "train_lines")
    yield len(y), len(table(folder, "train_lines")) - len(y), *data.summary_stats(y), (
        x[:, 0] @ x[:, 1] if len(y) else None
    )


def year_histogram(folder):
    for year, n in data.dense_counts(usable(folder, "train_lines").y):
        yield year, n, "" if year % 10 else str(year)


def normal_equations(folder):
    _, x, y = usable(folder, "train_lines")
    products = np.column_stack([y, data.design_matrix(x)]).T @ data.design_matrix(x)
    return [(i, j, value) for (i, j), value in np.ndenumerate(products) if len(y)]


def select_labeled(folder):
    for row in table(folder, "song_summaries"):
        features = [
            float(row[name]) if data.finite(row[name]) else None
            for name in MEASURE_COLUMNS
        ] + [1.0]
        yield row["song_id"], row["release_year"], features, None not in [
            row["release_year"],
            *features,
        ]


def feature_width(folder):
    for name in ("train_songs", "test_songs", "song_feed"):
        vectors = [row["features"] for row in table(folder, name)]
        widths = [len(vector) for vector in vectors if vector is not None]
        n_valid_width = widths.count(NUM_FEATURES)
        n_complete = sum(map(data.complete, vectors))
        category_counts = (
            len(widths) - n_valid_width,
            n_valid_width - n_complete,
            n_complete,
        )
        yield name, len(vectors), vectors.count(None), *data.summary_stats(widths)[
            2:
        ], *category_counts


def feature_label_moments(folder):
    _, x, y = usable(folder, "train_songs")
    return enumerate(y @ data.design_matrix(x) if len(y) else [])


def gram_matrix(folder):
    x = data.design_matrix(usable(folder, "train_songs").x)
    return [(i, j, value) for (i, j), value in np.ndenumerate(x.T @ x) if len(x)]


def column_norms(folder):
    x = data.design_matrix(usable(folder, "train_songs").x)
    return enumerate(np.linalg.norm(x, axis=0) if len(x) else [])


def scale_columns(folder):
    norms = np.linalg.norm(data.design_matrix(usable(folder, "train_songs").x), axis=0)
    return _transform_splits(
        folder, lambda x: data.design_matrix(x) / np.where(norms > 0, norms, 1)
    )


def standardize(folder):
    x_train = usable(folder, "train_songs").x
    return (
        _transform_splits(folder, lambda x: data.z_scores(x, x_train))
        if len(x_train)
        else []
    )


def feature_stats(folder):
    return [
        (pos, *data.summary_stats(column)[:2])
        for pos, column in _feature_columns(folder)
    ]


def summary_column_profile(folder):
    for name in ("release_year", *MEASURE_COLUMNS):
        raw = [row[name] for row in table(folder, "song_summaries")]
        values = [float(value) for value in raw if data.finite(value)]
        mean, stddev, min_value, max_value = data.summary_stats(values)
        counts = (
            len(values),
            raw.count(None),
            len(raw) - len(values) - raw.count(None),
            len(set(values)),
        )
        yield name, *counts, mean, stddev, (
            np.std(values) if values else None
        ), min_value, max_value


def feature_histograms(folder):
    for pos, column in _feature_columns(folder):
        lo, hi = column.min(), column.max()
        bins = (
            np.minimum(np.floor((column - lo) / (hi - lo) * 50), 49)
            if hi > lo
            else column * 0
        )
        yield from ((pos, index, lo, hi, (bins == index).sum()) for index in range(50))


def feature_trends_by_year(folder):
    years = usable(folder, "train_songs").y
    for pos, column in _feature_columns(folder):
        for year in set(years):
            yield year, pos, (years == year).sum(), column[
                years == year
            ].mean(), column[abs(years - year) <= 2].mean()


def feature_correlations(folder):
    _, x, y = usable(folder, "train_songs")
    if len(y) < 2:
        return
    columns = np.column_stack([x, y])
    covariance = np.cov(columns.T)
    has_variance = np.ptp(columns, axis=0) > 0
    for i, j in combinations(range(NUM_FEATURES + 1), 2):
        scale = np.sqrt(covariance[i, i] * covariance[j, j])
        yield i, j, covariance[i, j], (
            covariance[i, j] / scale if has_variance[i] and has_variance[j] else None
        )


def feature_rank_correlations(folder):
    year_ranks = pd.Series(usable(folder, "train_songs").y).rank()
    for pos, column in _feature_columns(folder):
        yield pos, (
            pd.Series(column).rank().corr(year_ranks)
            if np.ptp(column) and np.ptp(year_ranks)
            else None
        )


def feature_quartiles(folder):
    for pos, column in _feature_columns(folder):
        yield pos, *np.quantile(column, [0.25, 0.5, 0.75]), np.median(
            np.abs(column - np.median(column))
        )


def train_test_drift(folder):
    train, test = (
        np.column_stack(usable(folder, name)[1:])
        for name in ("train_songs", "test_songs")
    )
    for pos in range(NUM_FEATURES + 1 if len(train) and len(test) else 0):
        a, b = train[:, pos], test[:, pos]
        values = np.append(a, b)[:, None]
        yield pos, a.mean(), b.mean(), np.abs(
            (a <= values).mean(axis=1) - (b <= values).mean(axis=1)
        ).max()


def outlier_songs(folder):
    train = usable(folder, "train_songs")
    for song_id, z in zip(
        train.ids, data.z_scores(train.x, train.x) if train.rows else []
    ):
        if (abs(z) > 6).any():
            yield song_id, (abs(z) > 6).sum(), abs(z).argmax(), z[abs(z).argmax()]


def _feature_columns(folder):
    x = usable(folder, "train_songs").x
    return enumerate(x.T if len(x) else [])


def _transform_splits(folder, transform):
    for split in ("train", "test"):
        songs = usable(folder, f"{split}_songs")
        yield from (
            (split, *row) for row in zip(songs.ids, songs.y, transform(songs.x))
        )
