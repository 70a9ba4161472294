"""Monitor incoming songs for feature drift relative to the training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    lit,
    transform,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from yearfit.functions.vectors import is_complete, vector_literal
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.summary import explode_features
from yearfit.session import new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.tables import NUM_FEATURES, stream_table, read_training_songs
from yearfit.streaming.runner import union_and_deduplicate, start_publishing

# Sliding window length in days. A new window starts at every UTC midnight.
WINDOW_DAYS = 7

_SUMS_SCHEMA = "window_start date, pos int, n bigint, total double"
_WINDOWS_SCHEMA = "window_start date, pos int, n bigint, mean double, shift double"


def start_drift_monitor(
    feed: DataFrame, baseline: Moments | None, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track each feature's mean per sliding window, and its shift from the training mean in standard deviations."""

    def process_batch(
        batch_df: DataFrame, state: BatchFolder, batch: PendingBatch
    ) -> None:
        # Pre-aggregate by day so that only the daily sums, not the events, are replicated across seven windows.
        feature_values = explode_features(batch_df, "day")
        daily_sums = feature_values.groupBy("day", "pos").agg(
            count("*").alias("n"), F.sum("value").alias("total")
        )
        window_starts = transform(
            lit(list(range(WINDOW_DAYS))), lambda offset: date_sub("day", offset)
        )
        delta_df = daily_sums.select(
            explode(window_starts).alias("window_start"), "pos", "n", "total"
        )
        windows_df = (
            state.read_latest("windows", _SUMS_SCHEMA)
            .unionByName(delta_df)
            .groupBy("window_start", "pos")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .withColumn("mean", col("total") / col("n"))
            .withColumn("shift", _standardized_mean_shift(baseline))
        )
        batch.write("windows", windows_df)

    valid_events = feed.filter(
        col("sent_at").isNotNull() & is_complete(col("features"), NUM_FEATURES)
    )
    events_with_day = valid_events.select(
        "event_id", col("sent_at").cast("date").alias("day"), "features"
    )
    return start_publishing(
        union_and_deduplicate(event_id=events_with_day), output, process_batch, interval
    )


def read_drift(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored window statistics: ``window_start, pos, n, mean, shift``."""
    return BatchFolder(spark, output).read_latest("windows", _WINDOWS_SCHEMA)


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the feed, and return each feature's drift per seven-day sliding window."""
    output = output or new_work_dir(spark, "feature-drift")
    baseline = moments_of(read_training_songs(spark, data_dir))
    start_drift_monitor(
        stream_table(spark, data_dir, "song_feed"), baseline, output, interval
    ).awaitTermination()
    return read_drift(spark, output)


def _standardized_mean_shift(baseline: Moments | None) -> Column:
    """Return the window mean as a z-score; null if the training standard deviation is zero or undefined."""
    if baseline is None or baseline.n < 2:
        return lit(None).cast("double")
    pos = col("pos")
    return try_divide(
        col("mean") - vector_literal(baseline.mean)[pos],
        vector_literal(baseline.stddev)[pos],
    )
