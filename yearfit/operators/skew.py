"""Utilities for mitigating data skew from hot join keys and low parallelism from few input files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from yearfit.session import checkpoint

# Maximum number of skewed keys to broadcast. Larger key sets are checkpointed and use a shuffle join.
MAX_BROADCAST_KEYS = 100_000


def salt_skewed_keys(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    salt: Column,
    rows_per_shard: int,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``shard`` column to both sides so that joining on ``key, shard`` is equivalent to joining on ``key``.

    Rows of ``df`` with a skewed key are split by the integer ``salt`` into shards of about ``rows_per_shard``
    rows, and the matching rows of ``other_df`` are replicated to each shard. All other keys use shard 0. Null
    keys never match, so those rows are distributed by the salt alone. Pass precomputed row counts as ``sizes``
    (columns ``key, n``) to avoid a scan of ``df``.
    """
    sizes = df.groupBy(key).agg(count(key).alias("n")) if sizes is None else sizes
    skewed_df = sizes.filter(col("n") > rows_per_shard).select(
        key, ceil(col("n") / rows_per_shard).alias("shards")
    )
    skewed_keys = skewed_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    can_broadcast = skewed_keys.num_rows <= MAX_BROADCAST_KEYS
    skewed_df = (
        broadcast(df.sparkSession.createDataFrame(skewed_keys))
        if can_broadcast
        else checkpoint(skewed_df)
    )
    num_shards = (
        coalesce("shards", lit(1)) if skewed_keys.num_rows else lit(1).cast("bigint")
    )

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        return (
            side.join(skewed_df, key, "left") if skewed_keys.num_rows else side
        ).select(*side.columns, shard.alias("shard"))

    salted_shard = when(col(key).isNull(), salt).otherwise(pmod(salt, num_shards))
    return with_shard(df, salted_shard), with_shard(
        other_df, explode(sequence(lit(0), num_shards - 1))
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition an input with few files across all cores. Use before work that costs far more than the shuffle.

    A compressed text file or a Parquet row group is not splittable, so one task reads it regardless of size.
    An input that already has enough parallelism is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() <= parallelism
        and 2 * len(df.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism)
    return df
