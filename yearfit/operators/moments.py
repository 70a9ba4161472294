"""First and second moments of labelled rows: the sufficient statistics for a least-squares fit."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    posexplode,
    raise_error,
    sqrt,
    when,
)

from yearfit.functions.vectors import add_intercept
from yearfit.operators.blocks import (
    arrow_schema,
    as_matrix,
    sum_blocks,
    sum_blocks_by_key,
    to_block,
)
from yearfit.session import ship_package

_MATRIX_ENTRY_SCHEMA = "i int, j int, value double, width int"


@dataclass(frozen=True)
class Moments:
    """Count (or total weight), means and scatter matrix of the features and the label, with the label last.

    Centring avoids the precision loss of raw sums when a column's mean is large relative to its standard
    deviation, as with years. Partial moments are merged with the pairwise update of Chan, Golub and LeVeque (1983).
    """

    n: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> Self | None:
        """Compute the moments of one batch of rows, or return None if it is empty."""
        if not len(labels):
            return None
        columns = np.column_stack([features, labels]).astype(float, copy=False)
        _require_finite(columns)
        # Shift by the first row so that a constant column has a scatter of exactly zero.
        origin = columns[0].copy()
        columns -= origin
        offset = np.average(columns, axis=0, weights=weights)
        columns -= offset
        if weights is not None:
            columns *= np.sqrt(weights)[:, None]
        return cls(
            len(labels) if weights is None else weights.sum(),
            origin + offset,
            columns.T @ columns,
        )

    def __add__(self, other: Self) -> Self:
        if self.width != other.width:
            raise ValueError(
                f"vectors differ in width: found {self.width} and {other.width}"
            )
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def __sub__(self, other: Self) -> Self | None:
        """Return the moments excluding the rows of ``other``, which must already be included."""
        return self + other.weighted(-1) if self.n > other.n else None

    def weighted(self, factor: float) -> Self:
        """Return the moments with every row's weight multiplied by ``factor``."""
        return Moments(self.n * factor, self.mean, self.scatter * factor)

    def select(self, positions: Sequence[int]) -> Self:
        """Return the moments of the selected features and the label."""
        indices = [*positions, self.width]
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.mean) - 1

    @property
    def feature_means(self) -> np.ndarray:
        return self.mean[:-1]

    @property
    def label_mean(self) -> float:
        return float(self.mean[-1])

    @property
    def stddev(self) -> np.ndarray:
        """Sample standard deviations of the features and the label; NaN for a single row."""
        if self.n <= 1:
            return np.full(len(self.mean), np.nan)
        return np.sqrt(np.diag(self.scatter) / (self.n - 1))

    @property
    def deviations(self) -> np.ndarray:
        """Scale factors for z-scores: each feature's standard deviation, or 1 if it is zero or undefined."""
        feature_stddev = self.stddev[:-1]
        return np.where(feature_stddev > 0, feature_stddev, 1.0)

    @property
    def norms(self) -> np.ndarray:
        """Uncentred L2 norms of the feature columns, followed by that of the intercept column."""
        sum_squares = np.diag(self.scatter)[:-1] + self.n * self.feature_means**2
        return np.sqrt(np.append(sum_squares, self.n))

    def z_scores(self, features: np.ndarray) -> np.ndarray:
        """Standardise a batch of features using these moments."""
        return (features - self.feature_means) / self.deviations


def moments_of(rows: DataFrame) -> Moments | None:
    """Compute the moments of labelled rows in one scan, or return None if there are no rows."""
    return sum_blocks(rows.select("features", "label"), Moments.of)


def moments_by(rows: DataFrame, key: Column) -> dict[object, Moments]:
    """Compute moments grouped by a low-cardinality key, such as a fold or a week, in one scan."""
    return sum_blocks_by_key(
        rows.select(key, "features", "label"), lambda _, *columns: Moments.of(*columns)
    )


def gram_matrix(rows: DataFrame) -> DataFrame:
    """Compute ``X'X`` as ``i, j, value``, where each row of ``X`` is the features followed by 1."""
    return _cross_products(rows, add_intercept(col("features")))


def normal_equations(rows: DataFrame) -> DataFrame:
    """Compute ``X'y`` (row 0) and ``X'X`` (the remaining rows) as ``i, j, value`` in one scan."""
    augmented = concat(
        array(col("label").cast("double")), add_intercept(col("features"))
    )
    return (
        _cross_products(rows, augmented)
        .filter(col("j") > 0)
        .withColumn("j", col("j") - 1)
    )


def feature_label_moments(rows: DataFrame) -> DataFrame:
    """Compute ``X'y`` as ``pos, value``; the last position holds the sum of the labels."""
    return (
        _explode_design_matrix(rows)
        .groupBy("pos")
        .agg(F.sum(col("x") * col("label")).alias("value"))
    )


def column_norms(rows: DataFrame) -> DataFrame:
    """Compute the L2 norm of each column of ``X``, including the intercept, as ``pos, value``."""
    return (
        _explode_design_matrix(rows)
        .groupBy("pos")
        .agg(sqrt(F.sum(col("x") * col("x"))).alias("value"))
    )


def _explode_design_matrix(rows: DataFrame) -> DataFrame:
    return rows.select(
        "label", posexplode(add_intercept(col("features"))).alias("pos", "x")
    )


def _cross_products(rows: DataFrame, vector: Column) -> DataFrame:
    """Sum each vector's outer product with itself. Each task shuffles one matrix, regardless of its row count."""
    output_schema = arrow_schema(_MATRIX_ENTRY_SCHEMA)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (_require_finite(as_matrix(batch["vector"])) for batch in batches)
        gram = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(gram):
            yield to_block(
                [
                    *np.indices(gram.shape).reshape(2, -1),
                    gram.ravel(),
                    [len(gram)] * gram.size,
                ],
                output_schema,
            )

    ship_package(rows.sparkSession)
    partials_df = rows.select(vector.alias("vector")).mapInArrow(
        compute_partial_gram, _MATRIX_ENTRY_SCHEMA
    )
    total = when(F.min("width") == F.max("width"), F.sum("value")).otherwise(
        raise_error("vectors differ in width")
    )
    return partials_df.groupBy("i", "j").agg(total.alias("value"))


def _require_finite(matrix: np.ndarray) -> np.ndarray:
    if not np.isfinite(matrix).all():
        raise ValueError(
            "found a null, NaN or infinite value; keep only usable rows before taking moments"
        )
    return matrix
