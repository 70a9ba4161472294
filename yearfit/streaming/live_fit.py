"""Incrementally fit a least-squares model on a stream of training lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yearfit.models.linear import solve_if_unique
from yearfit.operators.blocks import add
from yearfit.operators.moments import moments_of
from yearfit.session import new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.lines import SONG_LINE_FORMAT, LineFormat, parse_valid_lines
from yearfit.sources.model_store import (
    publish_weights,
    read_moments,
    read_weights,
    write_moments,
)
from yearfit.sources.tables import stream_table
from yearfit.streaming.runner import start_publishing


def start_fitting(
    lines: DataFrame,
    output: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the stored moments, and publish new weights whenever the solution is unique.

    The state size is independent of the number of lines, and the model equals a batch fit on all lines seen so far.
    """

    def process_batch(
        batch_df: DataFrame, state: BatchFolder, batch: PendingBatch
    ) -> None:
        moments = add(read_moments(state), moments_of(batch_df))
        write_moments(batch, moments)
        if model := solve_if_unique(moments):
            publish_weights(batch, model, moments.n)

    return start_publishing(
        parse_valid_lines(lines, fmt).select("label", "features"),
        output,
        process_batch,
        interval,
    )


def stream_fit_ols(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Fit a model on the stream of training lines, and return the latest published weights."""
    output = output or new_work_dir(spark, "streamed-model")
    start_fitting(
        stream_table(spark, data_dir, "train_lines"), output, interval=interval
    ).awaitTermination()
    return read_weights(spark, output)
