"""Expressions over feature vectors held as ``array<double>``."""

from collections.abc import Iterable
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    coalesce,
    concat,
    expr,
    lit,
    size,
    transform,
    zip_with,
)


def vector_literal(values: Iterable[float]) -> Column:
    """Build a vector literal, sending the values to the JVM in one call and without loss of precision."""
    return expr(
        "array({})".format(", ".join(f"'{float(value)!r}'" for value in values))
    ).cast("array<double>")


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity; null input returns null."""
    return F.abs(value) < inf


def is_complete(vector: Column, width: int) -> Column:
    """Check that a vector has exactly ``width`` values and none is null, NaN or infinite. Never returns null.

    ``array_contains`` returns null if there is no match and an element is null, so together with ``array_max`` it
    catches null, NaN and both infinities. Unlike ``forall``, both support whole-stage code generation.
    """
    is_valid = (
        (size(vector) == width)
        & ~array_contains(vector, -inf)
        & (array_max(vector) < inf)
    )
    return coalesce(is_valid, lit(False))


def append_element(vector: Column, value: Column) -> Column:
    """Append a value to a vector. Unlike ``array_append``, this does not box the elements."""
    return concat(vector, array(value.cast("double")))


def add_intercept(features: Column) -> Column:
    """Append the constant 1 to the features as an intercept term."""
    return append_element(features, lit(1.0))


def scale_columns(features: Column, norms: Iterable[float]) -> Column:
    """Divide each value by its column's norm. A zero norm is treated as 1."""
    return zip_with(features, _safe_divisors(norms), lambda value, norm: value / norm)


def standardize(
    features: Column, means: Iterable[float], stddevs: Iterable[float]
) -> Column:
    """Compute z-scores from the given column statistics. A zero or undefined standard deviation is treated as 1."""
    mean_vector = vector_literal(means)
    divisors = _safe_divisors(stddevs)
    return transform(
        features, lambda value, pos: (value - mean_vector[pos]) / divisors[pos]
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors, or null if their lengths differ or either contains a null."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _safe_divisors(values: Iterable[float]) -> Column:
    return vector_literal(value if value > 0 else 1.0 for value in values)
