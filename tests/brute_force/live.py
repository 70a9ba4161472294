"""Batch reference implementations of the jobs that use saved models, the song feed and year reports."""

from datetime import datetime, timedelta
from operator import itemgetter

import numpy as np

from tests.brute_force import data
from tests.brute_force.data import NUM_FEATURES, complete, limited, mae, table, usable


def predict_with_saved_model(folder):
    model = _active_model_at(folder, datetime.max)
    for row in table(folder, "test_songs"):
        prediction = _predict(model, row)
        year = None if prediction is None else data.rounded(limited(prediction))
        yield row["song_id"], model and model["model_id"], prediction, year


def compare_saved_models(folder):
    _, x, y = usable(folder, "test_songs")
    for model in table(folder, "saved_models"):
        if complete(model["weights"], NUM_FEATURES + 1):
            y_pred = data.design_matrix(x) @ model["weights"]
            yield model["model_id"], True, len(y), mae(y_pred, y), mae(
                limited(y_pred), y
            )
        else:
            yield model["model_id"], False, 0, None, None


def promote_model(folder):
    train, (_, x, y) = usable(folder, "train_lines"), usable(folder, "test_lines")
    new_pred = limited(data.design_matrix(x) @ data.least_squares(train.x, train.y))
    if not (active_model := _active_model_at(folder, datetime.max)):
        return [(len(train.y), len(y), None, None, mae(new_pred, y), None, True)]
    old_pred = limited(data.design_matrix(x) @ active_model["weights"])
    std_err = (
        np.std(abs(old_pred - y) - abs(new_pred - y), ddof=1) / np.sqrt(len(y))
        if len(y) > 1
        else None
    )
    promoted = (
        std_err is not None and mae(old_pred, y) - mae(new_pred, y) > 1.96 * std_err
    )
    return [
        (
            len(train.y),
            len(y),
            active_model["model_id"],
            mae(old_pred, y),
            mae(new_pred, y),
            std_err,
            promoted,
        )
    ]


def merge_year_reports(folder):
    base_years = {
        row["song_id"]: row["release_year"] for row in table(folder, "train_songs")
    }
    latest_reports = _latest_reports(folder)
    for song_id in base_years | latest_reports:
        latest = latest_reports.get(song_id) or {
            "release_year": base_years[song_id],
            "report_id": None,
        }
        status = (
            "unchanged"
            if latest["release_year"] == base_years.get(song_id)
            else "updated"
        )
        yield song_id, latest["release_year"], latest["report_id"], (
            status if song_id in base_years else "inserted"
        )


def refresh_model(folder):
    catalog = {row["song_id"]: row for row in table(folder, "train_songs")}
    events = [row for row in table(folder, "song_feed") if complete(row["features"])]
    feature_rows = catalog | _latest_per_song(events, "sent_at", "event_id")
    label_rows = catalog | _latest_reports(folder)
    matched_ids = feature_rows.keys() & label_rows.keys()
    _, x, y = data.Songs.of(
        [
            label_rows[song_id] | {"features": feature_rows[song_id]["features"]}
            for song_id in matched_ids
        ]
    )
    return [
        (pos, weight, len(y)) for pos, weight in enumerate(data.least_squares(x, y))
    ]


def stream_landing_profile(folder):
    for day, lines in data.group_rows(
        table(folder, "train_lines"), lambda row: row["landed_at"].date()
    ).items():
        years = [line["release_year"] for line in lines if not line["error"]]
        yield day, len(years), len(lines) - len(years), *data.summary_stats(years)


def stream_year_counts(folder):
    years = [report["release_year"] for report in _latest_reports(folder).values()]
    return data.dense_counts(year for year in years if year is not None)


def stream_fit_ols(folder):
    _, x, y = usable(folder, "train_lines")
    weights = data.least_squares(x, y)
    return (
        []
        if weights is None
        else [(pos, weight, len(y)) for pos, weight in enumerate(weights)]
    )


def stream_score_feed(folder):
    for event in _read_deduplicated(folder, "song_feed", "event_id"):
        model = _active_model_at(folder, event["sent_at"] or event["arrived_at"])
        prediction = _predict(model, event)
        yield event["event_id"], event["song_id"], model and model[
            "model_id"
        ], prediction and limited(prediction)


def stream_delayed_error(folder):
    model = _active_model_at(folder, datetime.max)
    dated_errors = []
    reports = [
        report
        for report in _read_deduplicated(folder, "year_reports", "report_id")
        if None not in report.values()
    ]
    for event in _read_deduplicated(folder, "song_feed", "event_id"):
        prediction = _predict(model, event)
        for report in reports if prediction is not None and event["sent_at"] else []:
            delay = report["reported_at"] - event["sent_at"]
            if report["song_id"] == event["song_id"] and timedelta(
                0
            ) <= delay <= timedelta(hours=168):
                dated_errors.append(
                    (
                        event["sent_at"].date(),
                        abs(report["release_year"] - limited(prediction)),
                    )
                )
    for day, group in data.group_rows(dated_errors, itemgetter(0)).items():
        yield day, len(group), np.mean([error for _, error in group])


def stream_feature_drift(folder):
    x_train = usable(folder, "train_songs").x
    events = [
        row
        for row in _read_deduplicated(folder, "song_feed", "event_id")
        if row["sent_at"] and complete(row["features"])
    ]
    windowed = [
        (row["sent_at"].date() - timedelta(days=offset), row["features"])
        for row in events
        for offset in range(7)
    ]
    for window_start, group in data.group_rows(windowed, itemgetter(0)).items():
        for pos, mean in enumerate(
            np.mean([features for _, features in group], axis=0)
        ):
            column = x_train[:, pos]
            shift = (
                (mean - column.mean()) / column.std(ddof=1)
                if len(column) and np.ptp(column)
                else None
            )
            yield window_start, pos, len(group), mean, shift


def _read_deduplicated(folder, name, key):
    return list({row[key]: row for row in table(folder, name)}.values())


def _latest_per_song(rows, time_col, tiebreak_col):
    valid_rows = [row for row in rows if row["song_id"] is not None and row[time_col]]
    return {
        row["song_id"]: row
        for row in sorted(valid_rows, key=itemgetter(time_col, tiebreak_col))
    }


def _latest_reports(folder):
    return _latest_per_song(table(folder, "year_reports"), "reported_at", "report_id")


def _active_model_at(folder, as_of):
    valid_models = [
        model
        for model in table(folder, "saved_models")
        if complete(model["weights"], NUM_FEATURES + 1)
    ]
    candidates = [
        model
        for model in valid_models
        if model["active_from"] and model["active_from"] <= as_of
    ]
    return max(candidates, key=itemgetter("active_from", "model_id"), default=None)


def _predict(model, row):
    return (
        np.dot(model["weights"], [*row["features"], 1])
        if model and complete(row["features"])
        else None
    )
