"""Dense histograms, in which empty bins appear with a count of zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from yearfit.functions.vectors import vector_literal
from yearfit.functions.years import tick_labels
from yearfit.operators.ordering import running_totals
from yearfit.operators.small import table_from_rows
from yearfit.operators.summary import explode_features

# Empty bins are generated in chunks of this size across partitions, so an extreme outlier cannot overload one task.
BINS_PER_RUN = 65_536


def value_counts(df: DataFrame, column: Column | str) -> DataFrame:
    """Return ``bin, n`` for each distinct integer value in a column, excluding nulls."""
    column = col(column) if isinstance(column, str) else column
    counts = df.groupBy(column.cast("bigint").alias("bin")).agg(
        count(column).alias("n")
    )
    return counts.filter(col("n") > 0)


def fill_missing_bins(counts: DataFrame) -> DataFrame:
    """Zero-fill ``bin, n`` counts to cover every integer from the minimum bin to the maximum."""
    return _densify_bin_ranges(counts).select("bin", "n")


def dense_histogram(
    df: DataFrame, column: Column | str, tick_every: int = 10
) -> DataFrame:
    """Return ``bin, n, tick`` for every integer in the range of a column."""
    return fill_missing_bins(value_counts(df, column)).withColumn(
        "tick", tick_labels(col("bin"), tick_every)
    )


def cumulative_histogram(df: DataFrame, column: Column | str) -> DataFrame:
    """Return ``bin, n, cumulative_share`` for every integer in the range of a column."""
    dense_counts = _densify_bin_ranges(value_counts(df, column))
    cumulative = running_totals(
        dense_counts, {"at_or_below": "n"}, bucket=col("start"), order=["bin"]
    )
    return cumulative.select(
        "bin", "n", (col("at_or_below") / col("total")).alias("cumulative_share")
    )


def feature_histograms(df: DataFrame, num_bins: int) -> DataFrame:
    """Return equal-width ``pos, bin, lo, hi, n`` bins per feature, using one scan for ranges and one for counts."""
    values = explode_features(df)
    ranges = sorted(
        values.groupBy("pos")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .collect()
    )
    lo = vector_literal(row.lo for row in ranges)[col("pos")]
    hi = vector_literal(row.hi for row in ranges)[col("pos")]
    bin_index = when(
        hi > lo, floor((col("value") - lo) / (hi - lo) * num_bins)
    ).otherwise(0)
    binned = values.select(
        "pos",
        least(bin_index, lit(num_bins - 1)).cast("int").alias("bin"),
        lit(1).alias("n"),
    )
    grid = [(row.pos, index, 0) for row in ranges for index in range(num_bins)]
    zero_counts = table_from_rows(df.sparkSession, "pos int, bin int, n int", grid)
    counts = (
        binned.unionByName(zero_counts).groupBy("pos", "bin").agg(F.sum("n").alias("n"))
    )
    return counts.select("pos", "bin", lo.alias("lo"), hi.alias("hi"), "n")


def _densify_bin_ranges(counts: DataFrame) -> DataFrame:
    """Return ``start, bin, n, total`` for every bin in the range, partitioned by the ``start`` of its chunk."""
    # The rollup yields a single-bin span per existing bin, plus a grand-total row that zero-fills the full range.
    spans = (
        counts.withColumn("own", col("bin"))
        .rollup("own")
        .agg(
            F.min("bin").alias("lo"),
            F.max("bin").alias("hi"),
            F.sum("n").alias("total"),
        )
        .withColumn("n", when(col("own").isNull(), 0).otherwise(col("total")))
    )
    lo = col("lo")
    hi = col("hi")
    start = col("start")
    chunks = spans.withColumn(
        "start", explode(sequence(lo - pmod(lo, BINS_PER_RUN), hi, lit(BINS_PER_RUN)))
    )
    bins = explode(sequence(greatest(lo, start), least(hi, start + (BINS_PER_RUN - 1))))
    exploded = chunks.repartition("start").withColumn("bin", bins)
    return exploded.groupBy("start", "bin").agg(
        F.sum("n").alias("n"), F.max("total").alias("total")
    )
