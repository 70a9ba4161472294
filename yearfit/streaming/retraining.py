"""Streaming inference with automatic retraining and model hot-swapping when the live error degrades.

Input is processed in drift *checks*. Each check scores its events with the active model and applies its events and
reports to the stored moments. If the live error is too high, a new model is fitted from the moments and used from
the next check onward. The query keeps running throughout, and each check is committed atomically.

The live error is computed on served predictions. A song is evaluated once both the prediction for its latest
analysis and its reported year are available, in either order, and again if either changes. Only the active model's
predictions count, so songs that never appeared in the feed and previous models do not affect the retraining decision.
"""

import math
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from yearfit.functions.vectors import is_complete
from yearfit.functions.years import clamp
from yearfit.models.linear import LinearModel, solve_if_unique, solve_ols
from yearfit.operators.moments import Moments
from yearfit.operators.small import table_from_rows
from yearfit.plans.refresh import apply_changes, create_state
from yearfit.session import checkpoint, scratch_space, new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.model_store import get_deployed_model, read_moments
from yearfit.sources.slices import BucketedTable
from yearfit.sources.tables import NUM_FEATURES, read_table, stream_table
from yearfit.streaming.runner import union_and_deduplicate, start_stream

_PREDICTIONS_SCHEMA = (
    "event_id bigint, song_id bigint, model_version int, prediction double"
)
_CHECKS_SCHEMA = (
    "micro_batch bigint, month date, model_version int, n_events bigint, n_measured bigint, "
    "live_rmse double, expected_rmse double, retrained boolean, next_weights array<double>"
)


@dataclass(frozen=True)
class RetrainPolicy:
    """Retrain once the live error over at least ``min_songs`` exceeds ``tolerance`` times the expected error."""

    tolerance: float = 1.1
    min_songs: int = 50


@dataclass(frozen=True)
class _CheckRecord:
    """A row of the ``checks`` table. The latest row is sufficient to resume after a restart."""

    micro_batch: int = -1
    month: date = date.min
    model_version: int = 0
    n_events: int = 0
    n_measured: int = 0
    live_rmse: float | None = None
    expected_rmse: float | None = None
    retrained: bool = False
    next_weights: list[float] | None = None


def start_retraining(
    feed: DataFrame,
    reports: DataFrame,
    catalogue: DataFrame,
    initial_model: LinearModel | None,
    output: str,
    policy: RetrainPolicy = RetrainPolicy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start scoring the feed with ``initial_model`` or, if it is ``None``, a model fitted on the catalogue.

    Each micro-batch is one check. A backlog is split into one check per calendar month of arrival, so that
    catching up does not score everything with a single stale model.
    """
    create_state(catalogue, output)
    folder = BatchFolder(catalogue.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(folder.spark):
            arrival_month = trunc(col("arrived_at").cast("date"), "month")
            input_df = checkpoint(
                batch_df.withColumn("month", arrival_month), folder.spark
            )
            last_check = _load_last_check(folder, initial_model)
            for month, n_events in sorted(
                input_df.groupBy("month").agg(count("event_id")).collect()
            ):
                if (batch_id, month) > (last_check.micro_batch, last_check.month):
                    check = _CheckRecord(
                        batch_id,
                        month,
                        last_check.model_version + last_check.retrained,
                        n_events,
                    )
                    last_check = _run_check(
                        check,
                        last_check,
                        input_df.filter(col("month") == month),
                        folder,
                        policy,
                    )

    return start_stream(
        union_and_deduplicate(event_id=feed, report_id=reports),
        output,
        process_batch,
        interval,
    )


def read_checks(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per check: the active model, its live and expected RMSE, and whether it was retrained."""
    return (
        BatchFolder(spark, output)
        .read_all("checks", _CHECKS_SCHEMA)
        .drop("next_weights")
    )


def read_versioned_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Return each event's prediction and the model version that produced it. Version 0 is the initial model."""
    return BatchFolder(spark, output).read_all("predictions", _PREDICTIONS_SCHEMA)


def stream_retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score the feed starting with the deployed model, retrain on drift, and return the check history."""
    output = output or new_work_dir(spark, "retraining")
    _, model = get_deployed_model(read_table(spark, data_dir, "saved_models"))
    feed = stream_table(spark, data_dir, "song_feed")
    reports = stream_table(spark, data_dir, "year_reports")
    catalogue = read_table(spark, data_dir, "train_songs")
    start_retraining(
        feed, reports, catalogue, model, output, interval=interval
    ).awaitTermination()
    return read_checks(spark, output)


def _load_last_check(
    folder: BatchFolder, initial_model: LinearModel | None
) -> _CheckRecord:
    if row := folder.read_latest("checks", _CHECKS_SCHEMA).first():
        return _CheckRecord(*row)
    return _CheckRecord(
        next_weights=(
            initial_model or solve_ols(read_moments(folder))
        ).coefficients.tolist()
    )


def _run_check(
    check: _CheckRecord,
    last_check: _CheckRecord,
    input_df: DataFrame,
    folder: BatchFolder,
    policy: RetrainPolicy,
) -> _CheckRecord:
    model = LinearModel.from_coefficients(last_check.next_weights)
    features = col("features")
    events, reports = (
        input_df.filter(col(id_column).isNotNull())
        for id_column in ("event_id", "report_id")
    )
    predictions = (
        events.withColumn(
            "raw", when(is_complete(features, NUM_FEATURES), model.prediction(features))
        )
        .withColumn("model_version", lit(check.model_version))
        .select(
            "event_id",
            "song_id",
            "model_version",
            clamp(col("raw")).alias("prediction"),
        )
    )
    with folder.new_batch() as batch:
        served_predictions = batch.write("predictions", predictions)
        moments, changes = apply_changes(events, reports, folder, batch)
        errors = _record_predictions_and_get_errors(
            served_predictions, changes, folder, batch
        ).filter(col("model_version") == check.model_version)
        check = _retrain_if_needed(
            _measure(check, last_check, errors, policy), moments, policy
        )
        batch.write(
            "checks", table_from_rows(folder.spark, _CHECKS_SCHEMA, [astuple(check)])
        )
    return check


def _record_predictions_and_get_errors(
    served_predictions: DataFrame,
    changes: DataFrame,
    folder: BatchFolder,
    batch: PendingBatch,
) -> DataFrame:
    """Upsert new predictions and return ``model_version, error`` for songs with a new prediction or reported year."""
    predictions_table = BucketedTable(
        folder, "standing_predictions", _PREDICTIONS_SCHEMA
    )
    year = col("report.release_year")
    event_id = col("analysis.event_id")
    changed_songs = changes.withColumn("event_id", event_id)
    new_predictions = checkpoint(
        served_predictions.join(changed_songs, "event_id", "left_semi")
    )
    predictions_table.upsert(batch, new_predictions)
    is_unchanged = year.eqNullSafe(
        col("old_report.release_year")
    ) & event_id.eqNullSafe(col("old_analysis.event_id"))
    labeled_songs = changed_songs.filter(
        year.isNotNull() & event_id.isNotNull() & ~is_unchanged
    )
    labeled_predictions = labeled_songs.join(
        predictions_table.look_up(labeled_songs).unionByName(new_predictions),
        ["song_id", "event_id"],
    )
    return labeled_predictions.select(
        "model_version", (col("prediction") - year).alias("error")
    )


def _measure(
    check: _CheckRecord,
    last_check: _CheckRecord,
    errors: DataFrame,
    policy: RetrainPolicy,
) -> _CheckRecord:
    """Return ``check`` with its live RMSE, including the previous check's samples if fewer than ``min_songs``."""
    n_measured, sum_squared_error = errors.agg(
        count("*"), coalesce(F.sum(F.pow("error", 2)), lit(0.0))
    ).first()
    if 0 < last_check.n_measured < policy.min_songs:
        n_measured += last_check.n_measured
        sum_squared_error += last_check.n_measured * last_check.live_rmse**2
    live_rmse = math.sqrt(sum_squared_error / n_measured) if n_measured else None
    return replace(
        check,
        n_measured=n_measured,
        live_rmse=live_rmse,
        next_weights=last_check.next_weights,
    )


def _retrain_if_needed(
    check: _CheckRecord, moments: Moments | None, policy: RetrainPolicy
) -> _CheckRecord:
    """Compare the live RMSE with the expected out-of-sample RMSE of a full refit, and retrain if ``policy`` requires."""
    candidate_model = solve_if_unique(moments)
    if candidate_model is None or moments.n == moments.width + 1:
        return check
    # Akaike's final prediction error: corrects the optimistic bias of the training error.
    expected_rmse = candidate_model.rmse(moments) * math.sqrt(
        (moments.n + moments.width + 1) / (moments.n - moments.width - 1)
    )
    if (
        check.n_measured >= max(policy.min_songs, 1)
        and check.live_rmse > policy.tolerance * expected_rmse
    ):
        return replace(
            check,
            expected_rmse=expected_rmse,
            retrained=True,
            next_weights=candidate_model.coefficients.tolist(),
        )
    return replace(check, expected_rmse=expected_rmse)
