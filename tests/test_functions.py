"""Edge-case tests for column expressions."""

from math import inf, isnan, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests import made_up
from yearfit.functions import vectors, years
from yearfit.models.linear import LinearModel


def evaluate_expression(spark, expression, values, data_type="double") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", expression(col("value"))).collect())
    ]


def test_round_prediction_rounds_half_away_from_zero(spark):
    values = [2000.5, 2001.5, -2.5, 0.49999999999999994, None, 1e300]
    assert evaluate_expression(spark, years.round_prediction, values) == [
        2001,
        2002,
        -3,
        0,
        None,
        None,
    ]


def test_clamp_preserves_null_and_nan(spark):
    *clamped, nan_result = evaluate_expression(
        spark, years.clamp, [1929.9, 1930.0, 2010.0, 2010.1, -inf, inf, None, nan]
    )
    assert clamped == [1930, 1930, 2010, 2010, 1930, 2010, None] and isnan(nan_result)
    with pytest.raises(ValueError, match="lies above"):
        years.clamp(lit(1.0), 2010, 1930)


def test_decade_and_tick_labels_handle_negative_years(spark):
    assert evaluate_expression(spark, years.decade, [1999, 2000, -1, -10], "int") == [
        1990,
        2000,
        -10,
        -10,
    ]
    assert evaluate_expression(
        spark, years.tick_labels, [1990, 1991, 0, -10, -5], "int"
    ) == ["1990", "", "0", "-10", ""]


def test_is_complete_never_returns_null(spark):
    values = [[-1e308] * 90, *made_up.invalid_vectors()]
    actual = evaluate_expression(
        spark, lambda vector: vectors.is_complete(vector, 90), values, "array<double>"
    )
    assert actual == [True] + [False] * (len(values) - 1)


def test_vector_literal_preserves_precision(spark):
    values = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, 1e22, -inf]
    assert spark.range(1).select(vectors.vector_literal(values)).first()[0] == values


def test_zero_and_nan_divisors_are_treated_as_one(spark):
    vector = vectors.vector_literal([6, 6, 6])
    scaled = vectors.scale_columns(vector, [2, 0, 3])
    z_scores = vectors.standardize(vector, [2, 1, 0], [2, 0, nan])
    assert spark.range(1).select(scaled, z_scores).first() == ([3, 6, 2], [2, 5, 6])


def test_prediction_raises_on_wrong_vector_length(spark):
    model = LinearModel(np.array([2.0, 3.0]), 1.0)
    assert evaluate_expression(
        spark, model.prediction, [[1.0, 1.0], None], "array<double>"
    ) == [6.0, None]
    with pytest.raises(PySparkException, match="vectors of 2 features"):
        evaluate_expression(spark, model.prediction, [[1.0]], "array<double>")
