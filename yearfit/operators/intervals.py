"""Error aggregation over all pairs of a prediction and a subsequent label, with cost linear in the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from yearfit.operators.metrics import absolute_error
from yearfit.operators.ordering import running_totals
from yearfit.operators.skew import salt_skewed_keys
from yearfit.session import checkpoint

# Hot keys, those with more rows than this, use a sweep line instead of an interval join.
BUSY_ROWS = 128
ROWS_PER_SHARD = 100_000

# Events with equal timestamps sort as open, query, close, so both interval endpoints are inclusive.
_OPENS, _ASKS, _CLOSES = range(3)


def pair_errors(
    predictions: DataFrame, labels: DataFrame, keys: Sequence[str], horizon: Column
) -> DataFrame:
    """Return ``time, n_pairs, total_error`` partial aggregates, to be summed by prediction ``time``.

    ``predictions`` has ``keys``, ``time`` and ``prediction``; ``labels`` has ``keys``, ``time`` and a
    discrete ``label``; none may be null. A label is paired with every prediction that has the same join keys
    and was made at most ``horizon`` before it.

    An interval join is cheapest for a typical key with few rows, but is quadratic for a hot key. Hot keys
    therefore use a sweep-line algorithm, which gives the same sums without materialising the pairs.
    """
    keys = list(keys)
    sides = predictions.select(*keys, "time", "prediction"), labels.select(
        *keys, "time", "label"
    )
    key_counts = (
        predictions.select(keys).union(labels.select(keys)).groupBy(keys).count()
    )
    hot_keys = checkpoint(key_counts.filter(col("count") > BUSY_ROWS))
    if hot_keys.isEmpty():
        return _pair_errors_by_join(*sides, keys, horizon)
    joined = _pair_errors_by_join(
        *(df.join(hot_keys, keys, "left_anti") for df in sides), keys, horizon
    )
    return joined.unionByName(
        _pair_errors_by_sweep(
            *(df.join(hot_keys, keys, "left_semi") for df in sides), keys, horizon
        )
    )


def _pair_errors_by_join(
    predictions: DataFrame, labels: DataFrame, keys: list[str], horizon: Column
) -> DataFrame:
    time = col("time")
    return (
        predictions.join(labels.withColumnRenamed("time", "labelled_at"), keys)
        .filter(col("labelled_at").between(time, time + horizon))
        .select(time, lit(1).alias("n_pairs"), absolute_error().alias("total_error"))
    )


def _pair_errors_by_sweep(
    predictions: DataFrame, labels: DataFrame, keys: list[str], horizon: Column
) -> DataFrame:
    """Compute pair errors with a sweep line, counting the label intervals open at each prediction per label value.

    Duplicate rows are pre-aggregated and events are range-partitioned, so a burst cannot overload a single task.
    """
    label_values = labels.select(*keys, "label").distinct()
    predictions, labels = (
        df.groupBy(df.columns).agg(count("*").alias("n"))
        for df in (predictions, labels)
    )
    salt = xxhash64("time", "prediction")
    predictions, label_values = salt_skewed_keys(
        checkpoint(predictions), label_values, keys[0], salt, ROWS_PER_SHARD
    )
    queries = predictions.join(label_values, [*keys, "shard"]).select(
        *keys,
        "label",
        "prediction",
        "n",
        inline(array(_sweep_event(col("time"), _ASKS, 0))),
    )
    endpoints = array(
        _sweep_event(col("time") - horizon, _OPENS, 1),
        _sweep_event(col("time"), _CLOSES, -1),
    )
    events = queries.unionByName(
        labels.select(*keys, "label", inline(endpoints)), allowMissingColumns=True
    )
    partitioned = events.repartitionByRange(
        *keys, "label", "time", "kind", "prediction"
    )
    checkpointed = checkpoint(partitioned.withColumn("range", spark_partition_id()))
    open_counts = running_totals(
        checkpointed,
        {"open": "change"},
        col("range"),
        ["time", "kind"],
        [*keys, "label"],
    )
    n_pairs = col("open") * col("n")
    return open_counts.filter((col("kind") == _ASKS) & (n_pairs > 0)).select(
        "time",
        n_pairs.alias("n_pairs"),
        (n_pairs * absolute_error()).alias("total_error"),
    )


def _sweep_event(time: Column, kind: int, delta: int) -> Column:
    return struct(
        time.alias("time"), lit(kind).alias("kind"), (delta * col("n")).alias("change")
    )
