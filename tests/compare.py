"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_match(
    actual: DataFrame | list[tuple],
    expected: list[tuple],
    rtol: float = 1e-7,
    atol: float = 1e-8,
) -> None:
    """Assert that floats and float lists match within tolerance and all other values, including nulls, are equal."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for index, (actual_col, expected_col) in enumerate(
        zip(zip(*actual), zip(*expected), strict=True)
    ):
        assert [value is None for value in actual_col] == [
            value is None for value in expected_col
        ], f"nulls in column {index}"
        actual_col, expected_col = (
            [value for value in column if value is not None]
            for column in (actual_col, expected_col)
        )
        if actual_col and isinstance(actual_col[0], float | list):
            actual_col, expected_col = np.array(actual_col, dtype=float), np.array(
                expected_col, dtype=float
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=rtol,
                atol=atol,
                err_msg=f"column {index}",
            )
        else:
            assert actual_col == expected_col, f"column {index}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB on the Parquet files in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_match(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows that have a key."""
    float_types = float | list | np.ndarray
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float_types)
    ]
    return exact_values, [
        np.array(value, dtype=float).round(5).tobytes()
        for value in row
        if isinstance(value, float_types)
    ]
