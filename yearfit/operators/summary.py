"""Descriptive statistics, each computed in a single scan with map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    posexplode,
    stddev_pop,
    stddev_samp,
    when,
)

from yearfit.functions.vectors import is_complete, is_finite
from yearfit.operators.small import table_from_columns


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``n``."""
    return df.agg(count("*").alias("n"))


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the ``mean`` of a column."""
    return df.agg(avg(column).alias("mean"))


def column_stddev(df: DataFrame, column: str, ddof: int = 1) -> DataFrame:
    """Return a single row with the sample (``ddof=1``) or population (``ddof=0``) ``stddev`` of a column."""
    return df.agg(_stable_stddev(col(column), ddof).alias("stddev"))


def column_range(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the ``min`` and ``max`` of a column."""
    return df.agg(F.min(column).alias("min"), F.max(column).alias("max"))


def column_dot(df: DataFrame, i: int = 0, j: int = 1) -> DataFrame:
    """Return a single row with the uncentred dot product of features ``i`` and ``j`` as ``dot``."""
    return df.agg(_feature_dot_product(i, j).alias("dot"))


def profile(df: DataFrame) -> DataFrame:
    """Return a single row with the label's count, mean, stddev and range, and the dot product of features 0 and 1.

    Rejected input lines are parsed as rows with a null label and null features, and count only in ``n_rejected``.
    """
    label = col("label")
    return df.agg(
        count(label).alias("n"),
        count_if(label.isNull()).alias("n_rejected"),
        avg(label).alias("mean"),
        _stable_stddev(label).alias("stddev"),
        F.min(label).alias("min"),
        F.max(label).alias("max"),
        _feature_dot_product(0, 1).alias("dot"),
    )


def explode_features(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode the feature vectors to long format, returning ``keep_columns``, ``pos`` and ``value``."""
    return df.select(*keep_columns, posexplode("features").alias("pos", "value"))


def feature_stats(df: DataFrame) -> DataFrame:
    """Return ``pos, mean, stddev`` for each feature."""
    value = col("value")
    return (
        explode_features(df)
        .groupBy("pos")
        .agg(avg(value).alias("mean"), _stable_stddev(value).alias("stddev"))
    )


def feature_width(df: DataFrame, width: int) -> DataFrame:
    """Return a single row with the width range and counts of null, wrong-width, invalid-value and complete vectors."""
    features = col("features")
    checks_df = df.select(
        array_size(features).alias("size"),
        is_complete(features, width).alias("complete"),
    )
    size, complete = col("size"), col("complete")
    return checks_df.agg(
        count("*").alias("n"),
        count_if(size.isNull()).alias("n_null"),
        F.min(size).alias("min_width"),
        F.max(size).alias("max_width"),
        count_if(size != width).alias("n_wrong_width"),
        count_if((size == width) & ~complete).alias("n_bad_value"),
        count_if(complete).alias("n_complete"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its null, non-finite and distinct counts, mean, stddev and range."""
    unpivoted_df = df.select([col(name).cast("double") for name in columns]).unpivot(
        [], None, "column_name", "raw"
    )
    raw, value = col("raw"), col("value")
    flagged_df = unpivoted_df.select(
        "column_name",
        raw.isNull().alias("missing"),
        (~is_finite(raw)).alias("not_finite"),
        when(is_finite(raw), raw + 0.0).alias("value"),
    )
    # Placeholder rows do not affect the aggregates, but ensure each column has an output row if the input is empty.
    placeholders_df = table_from_columns(df.sparkSession, "column_name string", columns)
    return (
        flagged_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count(value).alias("n"),
            count_if("missing").alias("n_null"),
            count_if("not_finite").alias("n_not_finite"),
            count_distinct(value).alias("n_distinct"),
            avg(value).alias("mean"),
            _stable_stddev(value).alias("stddev"),
            _stable_stddev(value, ddof=0).alias("stddev_pop"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )


def _stable_stddev(value: Column, ddof: int = 1) -> Column:
    """Return the standard deviation, forced to 0 for a constant since merging partial means adds rounding error."""
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 or 1")
    stddev = stddev_samp(value) if ddof else stddev_pop(value)
    return when(F.min(value) == F.max(value), stddev * 0).otherwise(stddev)


def _feature_dot_product(i: int, j: int) -> Column:
    return F.sum(get("features", i) * get("features", j))
