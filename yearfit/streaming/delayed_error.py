"""Track the deployed model's daily error by joining predictions with release years that are reported later."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from yearfit.functions.vectors import is_complete
from yearfit.functions.years import clamp
from yearfit.models.linear import LinearModel, predict
from yearfit.operators.intervals import pair_errors
from yearfit.session import checkpoint, new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.model_store import get_deployed_model
from yearfit.sources.slices import PartitionedTable
from yearfit.sources.tables import NUM_FEATURES, read_table, stream_table
from yearfit.streaming.runner import union_and_deduplicate, start_publishing

# A report joins with events for the same song that were sent at most this long before it.
JOIN_HORIZON = timedelta(hours=168)

# An event has a prediction and no label; a report has a label and no prediction.
_ARRIVALS_SCHEMA = (
    "song_id bigint, time timestamp_ntz, is_event boolean, prediction double, label int"
)
_DAILY_ERROR_SCHEMA = "sent_on date, n_pairs bigint, total_error double"


def start_delayed_error(
    feed: DataFrame,
    reports: DataFrame,
    model: LinearModel,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts each event-report pair once, in the micro-batch where the later of the two arrives."""

    def process_batch(
        batch_df: DataFrame, state: BatchFolder, batch: PendingBatch
    ) -> None:
        new_df = batch.hold(batch_df.drop("event_id", "report_id"))
        arrivals = PartitionedTable(state, "arrivals", _ARRIVALS_SCHEMA)
        partitions = new_df.select(_time_partition(), "is_event").distinct().collect()
        # An event matches reports in the same or next partition; a report matches events in the same or previous one.
        join_partitions = {
            part + offset
            for part, is_event in partitions
            for offset in (0, 1 if is_event else -1)
        }
        existing_df = arrivals.read(join_partitions).join(
            new_df.select("song_id").distinct(), "song_id", "left_semi"
        )
        arrivals.replace(
            batch,
            arrivals.read(part for part, _ in partitions).unionByName(new_df),
            _time_partition(),
        )
        pairs = _join_new_pairs(new_df, existing_df).select(
            col("time").cast("date").alias("sent_on"), "n_pairs", "total_error"
        )
        by_day = (
            state.read_latest("days", _DAILY_ERROR_SCHEMA)
            .unionByName(pairs)
            .groupBy("sent_on")
        )
        batch.write(
            "days",
            by_day.agg(
                F.sum("n_pairs").alias("n_pairs"),
                F.sum("total_error").alias("total_error"),
            ),
        )

    return start_publishing(
        _union_events_and_reports(feed, reports, model), output, process_batch, interval
    )


def read_delayed_error(spark: SparkSession, output: str) -> DataFrame:
    """Return ``sent_on, n_pairs, mae`` for each UTC day with at least one event matched to a report."""
    daily_df = BatchFolder(spark, output).read_latest("days", _DAILY_ERROR_SCHEMA)
    return daily_df.select(
        "sent_on", "n_pairs", (col("total_error") / col("n_pairs")).alias("mae")
    )


def stream_delayed_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the feed and the reports, and return the daily error of the model that was deployed at job start."""
    output = output or new_work_dir(spark, "delayed-error")
    _, model = get_deployed_model(read_table(spark, data_dir, "saved_models"))
    if model:
        feed = stream_table(spark, data_dir, "song_feed")
        reports = stream_table(spark, data_dir, "year_reports")
        start_delayed_error(feed, reports, model, output, interval).awaitTermination()
    return read_delayed_error(spark, output)


def _union_events_and_reports(
    feed: DataFrame, reports: DataFrame, model: LinearModel
) -> DataFrame:
    """Score the valid events and union them with the valid reports into one deduplicated stream."""
    valid_events = feed.dropna(subset=["song_id", "sent_at"]).filter(
        is_complete(col("features"), NUM_FEATURES)
    )
    scored_events = predict(valid_events, model).select(
        "event_id",
        "song_id",
        col("sent_at").alias("time"),
        lit(True).alias("is_event"),
        clamp(col("prediction")).alias("prediction"),
    )
    valid_reports = reports.dropna(
        subset=["song_id", "reported_at", "release_year"]
    ).select(
        "report_id",
        "song_id",
        col("reported_at").alias("time"),
        lit(False).alias("is_event"),
        col("release_year").alias("label"),
    )
    return union_and_deduplicate(event_id=scored_events, report_id=valid_reports)


def _time_partition() -> Column:
    """Return the event-time partition ID. Each partition spans one join horizon, so a batch reads only a few."""
    return floor(unix_date(col("time").cast("date")) / JOIN_HORIZON.days)


def _join_new_pairs(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Join new events with all reports, and existing events with new reports only."""
    is_event = col("is_event")
    # ``event_is_new`` is part of the join key, so each new report is replicated for both of its values.
    new_flag = explode(when(is_event, lit([True])).otherwise(lit([True, False])))
    new_df = new_df.withColumn("event_is_new", new_flag)
    existing_df = existing_df.withColumn("event_is_new", ~is_event)
    keyed = checkpoint(new_df.unionByName(existing_df))
    return pair_errors(
        keyed.filter(is_event),
        keyed.filter(~is_event),
        ["song_id", "event_is_new"],
        lit(JOIN_HORIZON),
    )
