"""Incrementally refresh a stored model as songs are added, re-analysed, relabelled or retracted.

The state consists of the training moments and two tables bucketed by song ID: the catalogue, and the latest
analysis and report of each changed song. A refresh subtracts each changed song's old version from the moments
and adds the new one. It reads only the affected buckets, so its cost scales with the size of the change.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    posexplode,
    struct,
    when,
)

from yearfit.functions.vectors import is_complete
from yearfit.models.linear import solve_ols
from yearfit.operators.blocks import add
from yearfit.operators.moments import Moments, moments_by, moments_of
from yearfit.plans.labels import REPORT_TYPE, to_sortable_reports
from yearfit.session import checkpoint, scratch_space, new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.model_store import (
    publish_weights,
    read_moments,
    read_weights,
    write_moments,
)
from yearfit.sources.slices import BucketedTable
from yearfit.sources.tables import (
    NUM_FEATURES,
    read_table,
    select_labeled,
    filter_valid_rows,
)

# As with reports, the maximum struct is a song's latest analysis.
_ANALYSIS_TYPE = (
    "struct<sent_at: timestamp_ntz, event_id: bigint, features: array<double>>"
)
_VERSIONS_SCHEMA = f"song_id bigint, analysis {_ANALYSIS_TYPE}, report {REPORT_TYPE}"

# If subtraction leaves less than this fraction of a column's scatter, assume catastrophic cancellation and recompute.
_MIN_REMAINING_FRACTION = 1e-4


def create_state(catalogue: DataFrame, path: str) -> None:
    """Initialise the state with the catalogue's songs and their moments, unless it already exists."""
    folder = BatchFolder(catalogue.sparkSession, path)
    if not folder.has(0):
        with folder.new_batch() as batch:
            _catalogue_table(folder).upsert(batch, catalogue)
            write_moments(
                batch,
                moments_of(
                    filter_valid_rows(
                        select_labeled(catalogue, "release_year", "features")
                    )
                ),
            )


def refresh(feed: DataFrame, reports: DataFrame, path: str) -> None:
    """Apply feed events and reports to the stored state, and publish the refreshed weights in the same batch.

    Raises and leaves the state unchanged if the fit has no unique solution.
    """
    folder = BatchFolder(feed.sparkSession, path)
    with scratch_space(folder.spark), folder.new_batch() as batch:
        stats, _ = apply_changes(feed, reports, folder, batch)
        publish_weights(batch, solve_ols(stats), stats.n)


def apply_changes(
    feed: DataFrame, reports: DataFrame, folder: BatchFolder, batch: PendingBatch
) -> tuple[Moments | None, DataFrame]:
    """Write the updated state to ``batch``, and return the moments of all songs and a DataFrame of changed songs.

    The DataFrame has columns ``song_id``, ``analysis``, ``report``, ``old_analysis`` and ``old_report``.
    """
    catalogue = _catalogue_table(folder)
    versions_table = BucketedTable(folder, "versions", _VERSIONS_SCHEMA)
    incoming = batch.hold(
        _get_latest_versions(
            _extract_analyses(feed).unionByName(
                to_sortable_reports(reports), allowMissingColumns=True
            )
        )
    )
    changes = checkpoint(
        _find_changed_songs(versions_table.look_up(incoming), incoming)
    )
    versions_table.upsert(batch, changes)

    songs = changes.join(catalogue.look_up(changes), "song_id", "left")
    old_and_new = array(
        _resolve_labelled_row("old_analysis", "old_report"),
        _resolve_labelled_row("analysis", "report"),
    )
    delta_rows = songs.select(
        posexplode(old_and_new).alias("direction", "version")
    ).select("direction", "version.*")
    delta_stats = moments_by(filter_valid_rows(delta_rows), col("direction"))
    removed_stats = delta_stats.get(0)
    added_stats = delta_stats.get(1)

    stats = combined_stats = add(read_moments(folder), added_stats)
    if removed_stats:
        stats = combined_stats - removed_stats
        if (
            stats
            and not (
                np.diag(stats.scatter)
                >= _MIN_REMAINING_FRACTION * np.diag(combined_stats.scatter)
            ).all()
        ):
            stats = _recompute_moments(
                catalogue.read(),
                versions_table.read().union(
                    changes.select("song_id", "analysis", "report")
                ),
            )
    write_moments(batch, stats)
    return stats, changes


def refresh_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the model stored at ``output`` from the song feed and year reports, and return its weights."""
    output = output or new_work_dir(spark, "model-state")
    create_state(read_table(spark, data_dir, "train_songs"), output)
    refresh(
        read_table(spark, data_dir, "song_feed"),
        read_table(spark, data_dir, "year_reports"),
        output,
    )
    return read_weights(spark, output)


def _catalogue_table(folder: BatchFolder) -> BucketedTable:
    return BucketedTable(
        folder, "catalogue", "song_id bigint, release_year int, features array<double>"
    )


def _extract_analyses(feed: DataFrame) -> DataFrame:
    events = feed.dropna(subset=["song_id", "sent_at"]).filter(
        is_complete(col("features"), NUM_FEATURES)
    )
    return events.select(
        "song_id", struct("sent_at", "event_id", "features").alias("analysis")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("song_id").agg(
        F.max("analysis").alias("analysis"), F.max("report").alias("report")
    )


def _find_changed_songs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return songs whose incoming analysis or report is newer than the stored one, with old and new versions."""
    songs = incoming.join(
        stored.toDF("song_id", "old_analysis", "old_report"), "song_id", "left"
    ).withColumns(
        {name: greatest(name, f"old_{name}") for name in ("analysis", "report")}
    )
    same_event = col("analysis.event_id").eqNullSafe(col("old_analysis.event_id"))
    same_report = col("report.report_id").eqNullSafe(col("old_report.report_id"))
    return songs.filter(~(same_event & same_report))


def _resolve_labelled_row(analysis_col: str, report_col: str) -> Column:
    """Build a ``label, features`` struct from the report and analysis, using the catalogue where either is null."""
    year = when(col(report_col).isNull(), col("release_year")).otherwise(
        col(f"{report_col}.release_year")
    )
    return struct(
        year.alias("label"),
        coalesce(f"{analysis_col}.features", "features").alias("features"),
    )


def _recompute_moments(catalogue: DataFrame, versions: DataFrame) -> Moments | None:
    """Recompute the moments from scratch, as needed after removing a song that dominated a column's variance."""
    songs = catalogue.join(_get_latest_versions(versions), "song_id", "full").select(
        _resolve_labelled_row("analysis", "report").alias("song")
    )
    return moments_of(filter_valid_rows(songs.select("song.*")))
