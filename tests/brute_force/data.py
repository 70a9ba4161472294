"""Table loading and least-squares helpers for the reference implementations."""

import math
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

NUM_FEATURES = 90
MEASURE_COLUMNS = ("duration_ms", "tempo_bpm", "loudness_db", "hiss_ratio")

_WHITESPACE = " \t\n\r\f\v"
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Songs(NamedTuple):
    rows: list[dict]
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def of(cls, rows: list[dict]) -> "Songs":
        rows = [
            row
            for row in rows
            if row["release_year"] is not None and complete(row["features"])
        ]
        features = np.array([row["features"] for row in rows]).reshape(-1, NUM_FEATURES)
        return cls(
            rows, features, np.array([row["release_year"] for row in rows], dtype=int)
        )

    @property
    def ids(self) -> np.ndarray:
        return np.array([row["song_id"] for row in self.rows], dtype=int)


@cache
def table(folder: str, name: str) -> list[dict]:
    """Load a table's rows. For ``*lines`` tables, add the fields parsed from ``raw_line``."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return (
        [row | parse_line(row["raw_line"]) for row in rows]
        if name.endswith("lines")
        else rows
    )


@cache
def usable(folder: str, name: str) -> Songs:
    return Songs.of(table(folder, name))


def parse_line(line: str | None, width: int = NUM_FEATURES) -> dict:
    fields = [field.strip(_WHITESPACE) for field in (line or "").split(",")]
    if fields == [""]:
        error = "blank"
    elif len(fields) != width + 1:
        error = "width"
    elif (
        not re.fullmatch("[+-]?[0-9]+", fields[0])
        or not -(2**31) <= int(fields[0]) < 2**31
    ):
        error = "year"
    elif not all(
        _NUMBER_PATTERN.fullmatch(field) and math.isfinite(float(field))
        for field in fields[1:]
    ):
        error = "feature"
    else:
        return {
            "release_year": int(fields[0]),
            "features": [float(field) for field in fields[1:]],
            "error": None,
        }
    return {"release_year": None, "features": None, "error": error}


def finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def complete(vector: list | None, width: int = NUM_FEATURES) -> bool:
    return vector is not None and len(vector) == width and all(map(finite, vector))


def design_matrix(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def least_squares(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray | None:
    """Solve least squares by SVD. Return the coefficients (intercept last), or None if the solution is not unique."""
    if len(x) <= x.shape[1]:
        return None
    sqrt_weights = np.ones(len(y)) if weights is None else np.sqrt(weights)
    norms = np.linalg.norm(design_matrix(x), axis=0).clip(1e-300)
    solution, _, rank, _ = np.linalg.lstsq(
        design_matrix(x) / norms * sqrt_weights[:, None], y * sqrt_weights
    )
    return solution / norms if rank > x.shape[1] else None


def z_scores(x: np.ndarray, train: np.ndarray) -> np.ndarray:
    has_variance = train.max(axis=0) > train.min(axis=0)
    return (x - train.mean(axis=0)) / np.where(
        has_variance, train.std(axis=0, ddof=min(1, len(train) - 1)), 1.0
    )


def limited(predictions):
    return np.clip(predictions, 1930.0, 2010.0)


def rounded(predictions):
    return (np.sign(predictions) * np.floor(np.abs(predictions) + 0.5)).astype(int)


def mae(predictions, years: np.ndarray) -> float | None:
    return np.abs(predictions - years).mean() if len(years) else None


def rmse(predictions, years: np.ndarray) -> float | None:
    return np.sqrt(((predictions - years) ** 2).mean()) if len(years) else None


def dense_counts(values) -> list[tuple[int, int]]:
    values = list(values)
    return [
        (value, values.count(value))
        for value in range(min(values, default=0), max(values, default=-1) + 1)
    ]


def summary_stats(values) -> tuple:
    """Return the mean, sample standard deviation, minimum and maximum."""
    if not len(values):
        return None, None, None, None
    return (
        np.mean(values),
        np.std(values, ddof=1) if len(values) > 1 else None,
        min(values),
        max(values),
    )


def group_rows(rows, key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups
