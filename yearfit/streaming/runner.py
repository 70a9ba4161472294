"""Helpers for running streaming queries with exactly-once semantics across restarts and duplicate deliveries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yearfit.operators.blocks import block_udf
from yearfit.session import is_local, scratch_space
from yearfit.sources.batches import BatchFolder, PendingBatch

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch and checkpoints under ``output``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; without one it terminates
    after processing all available data.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _with_state_store_defaults(stream.sparkSession):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


def start_publishing(
    stream: DataFrame,
    output: str,
    update_fn: Callable[[DataFrame, BatchFolder, PendingBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Commit one batch to ``output`` per micro-batch by calling ``update_fn(batch_df, folder, pending_batch)``.

    After a restart Spark replays the last micro-batch with the same rows and batch ID. If that ID is already
    committed, the rows go to the ``noop`` sink so that upstream stateful operators can still commit their state.
    """
    folder = BatchFolder(stream.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folder.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(folder.spark), folder.new_batch() as batch:
            update_fn(batch_df, folder, batch)

    return start_stream(stream, output, process_batch, interval)


def union_and_deduplicate(**streams: DataFrame) -> DataFrame:
    """Union the streams and deduplicate by ID across all micro-batches. Each keyword names its stream's ID column.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each block. This prevents
    a burst of redeliveries of one event from skewing a shuffle partition.
    """

    def is_first_in_block(ids: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(ids), dtype=bool)
        mask[np.unique(ids, return_index=True)[1]] = True
        return mask

    is_first_udf = block_udf(is_first_in_block, "boolean").asNondeterministic()
    prefiltered_streams = (
        stream.filter(is_first_udf(id_column)) for id_column, stream in streams.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), prefiltered_streams
    ).dropDuplicates(list(streams))


@contextmanager
def _with_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config when it starts."""
    # Without a watermark the deduplication state grows indefinitely, so keep it off the executor heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Limit the partition count: every state partition is opened and committed per micro-batch, regardless of size.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
