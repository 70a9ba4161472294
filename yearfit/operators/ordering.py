"""Order-dependent operators that avoid sending a whole table or key to a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from yearfit.operators.small import table_from_rows
from yearfit.session import checkpoint


def head(df: DataFrame, order_by: Column | str, k: int = 4) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, which is required because DataFrames are unordered."""
    return df.orderBy(order_by).limit(k)


def matrix_block(matrix_df: DataFrame, k: int = 4) -> DataFrame:
    """Return the top-left ``k`` by ``k`` block of a matrix stored as ``i, j, value``."""
    return matrix_df.filter((col("i") < k) & (col("j") < k))


def top_k_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Catalyst also applies the limit before the shuffle, so a skewed group sends only ``k`` rows per map task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    bucket: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums partitioned by the non-null ``keys`` and ordered by ``bucket``, then ``order``.

    ``totals`` maps each output column to the column it sums. Tied rows get the same total.
    A plain window would send each key to a single task. Instead, one window sums within each bucket,
    and a second window over one row per bucket computes the offset from the preceding buckets.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = df.withColumn("_bucket", bucket)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*[F.sum(source).alias(name) for name, source in totals.items()])
        .withColumns(
            {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in totals}
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    cumulative_sums = {
        name: col(name) + F.sum(source).over(bucket_window)
        for name, source in totals.items()
    }
    return (
        bucketed_df.join(offsets_df, bucket_keys)
        .withColumns(cumulative_sums)
        .drop("_bucket")
    )


def assign_quantile_groups(
    df: DataFrame, order: Sequence[Column | str], n_groups: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` as ``floor(n_groups * r / N) + 1``, where ``r`` is the row's 0-based rank among ``N`` rows.

    ``order`` should end in a unique column so that range partitioning can split a run of equal values.
    The sorted rows are checkpointed so that a retried task cannot number them differently.
    """
    indexed_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        indexed_df.groupBy("_part")
        .agg(count("*").alias("n"), F.min("_id").alias("first"))
        .collect()
    )
    *starts, n_rows = accumulate((partition.n for partition in partitions), initial=0)
    offsets = [
        (partition["_part"], start - partition.first)
        for partition, start in zip(partitions, starts)
    ]
    offsets_df = table_from_rows(df.sparkSession, "_part int, _shift bigint", offsets)
    quantile_group = expr(
        f"({n_groups} * (_id + _shift)) div {max(n_rows, 1)} + 1"
    ).cast("int")
    return indexed_df.join(offsets_df, "_part").select(
        *df.columns, quantile_group.alias(output_col)
    )
