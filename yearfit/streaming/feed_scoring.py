"""Predict each incoming song's release year with the saved model that was active when the song was sent."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from yearfit.functions.bisection import count_at_most
from yearfit.functions.vectors import add_intercept, dot, is_complete
from yearfit.functions.years import clamp
from yearfit.operators.small import collect_bounded, table_from_rows
from yearfit.session import new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.model_store import deployments
from yearfit.sources.tables import SCHEMAS, NUM_FEATURES, read_table, stream_table
from yearfit.streaming.runner import union_and_deduplicate, start_publishing

# The deployment history is broadcast; this limit keeps it under 8 MB.
_MAX_DEPLOYMENTS = 10_000
_PREDICTIONS_SCHEMA = (
    "event_id bigint, song_id bigint, model_id bigint, prediction double"
)


def score_as_of(events: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Add ``model_id`` and ``prediction`` to feed events, using an as-of join on the deployment history.

    The event time is ``sent_at``, falling back to ``arrived_at``. The prediction is clamped to the
    plausible year range, and is null if no model was active or the feature vector is incomplete.
    """
    history = collect_bounded(
        deployments(saved_models), _MAX_DEPLOYMENTS, "deployed models"
    ).sort_by("model_id")
    # Deduplicate by deployment time. The history is sorted by ID, so the highest ID wins ties.
    model_by_start = {model["active_from"]: model for model in history.to_pylist()}
    rows = [
        (model["model_id"], start, model["weights"])
        for start, model in model_by_start.items()
    ]
    deployments_df = table_from_rows(events.sparkSession, SCHEMAS["saved_models"], rows)
    starts = lit([start.isoformat() for start in sorted(model_by_start)]).cast(
        "array<timestamp_ntz>"
    )
    latest_start = get(
        starts,
        count_at_most(starts, len(model_by_start), coalesce("sent_at", "arrived_at"))
        - 1,
    )
    features = col("features")
    return (
        events.withColumn("active_from", latest_start)
        .join(broadcast(deployments_df), "active_from", "left")
        .withColumn(
            "raw",
            when(
                is_complete(features, NUM_FEATURES),
                dot(add_intercept(features), col("weights")),
            ),
        )
        .select(*events.columns, "model_id", clamp(col("raw")).alias("prediction"))
    )


def start_scoring(
    feed: DataFrame,
    read_models: Callable[[], DataFrame],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction per event. Models are reloaded every micro-batch, so deployments need no restart.

    Only event IDs pass through the state store. Rows are scored before the shuffle and then matched with the
    newly seen IDs, so feature vectors are never shuffled.
    """

    def process_batch(batch_df: DataFrame, _: BatchFolder, batch: PendingBatch) -> None:
        prediction_struct = when(
            col("is_new").isNull(), struct("song_id", "model_id", "prediction")
        )
        scored_events = (
            score_as_of(batch_df, read_models())
            .groupBy("event_id")
            .agg(
                F.max(prediction_struct).alias("outcome"),
                bool_or("is_new").alias("is_new"),
            )
        )
        batch.write(
            "predictions",
            scored_events.filter("is_new").select("event_id", "outcome.*"),
        )

    new_ids = union_and_deduplicate(event_id=feed.select("event_id")).withColumn(
        "is_new", lit(True)
    )
    return start_publishing(
        feed.unionByName(new_ids, allowMissingColumns=True),
        output,
        process_batch,
        interval,
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all predictions appended so far."""
    return BatchFolder(spark, output).read_all("predictions", _PREDICTIONS_SCHEMA)


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score the feed as a stream, and return one prediction per event."""
    output = output or new_work_dir(spark, "feed-predictions")
    read_models = partial(read_table, spark, data_dir, "saved_models")
    start_scoring(
        stream_table(spark, data_dir, "song_feed"), read_models, output, interval
    ).awaitTermination()
    return read_predictions(spark, output)
