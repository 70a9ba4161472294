"""Maintain the release year label table from reports that may be late, duplicated or retracted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from yearfit.session import checkpoint, scratch_space, new_work_dir
from yearfit.sources.batches import BatchFolder
from yearfit.sources.slices import BucketedTable
from yearfit.sources.tables import read_table

# Structs compare field by field, so the maximum is a song's latest report. A null year retracts the label.
REPORT_TYPE = "struct<reported_at: timestamp_ntz, report_id: bigint, release_year: int>"

_LABELS_SCHEMA = (
    f"song_id bigint, in_catalogue boolean, starting_year int, report {REPORT_TYPE}"
)


def to_sortable_reports(reports: DataFrame) -> DataFrame:
    """Return ``song_id`` and a sortable ``report`` struct, dropping rows with a null song ID or timestamp."""
    return reports.dropna(subset=["song_id", "reported_at"]).select(
        "song_id", struct("reported_at", "report_id", "release_year").alias("report")
    )


def create_labels(songs: DataFrame, path: str) -> None:
    """Initialise the label table from the catalogue's release years, unless it already exists."""
    folder = BatchFolder(songs.sparkSession, path)
    if folder.has(0):
        return
    with folder.new_batch() as batch:
        starting_year = col("release_year").alias("starting_year")
        null_report = lit(None).cast(REPORT_TYPE).alias("report")
        initial_labels = songs.select(
            "song_id", lit(True).alias("in_catalogue"), starting_year, null_report
        )
        _labels_table(folder).upsert(batch, initial_labels)


def merge_reports(reports: DataFrame, path: str) -> None:
    """Upsert reports into the label table and publish a new version.

    Each song keeps the later of its stored and incoming reports, so the merge is idempotent and
    independent of report order and batching. Only buckets that contain changed songs are
    rewritten.
    """
    folder = BatchFolder(reports.sparkSession, path)
    labels = _labels_table(folder)
    with scratch_space(folder.spark), folder.new_batch() as batch:
        incoming = checkpoint(
            to_sortable_reports(reports)
            .groupBy("song_id")
            .agg(F.max("report").alias("incoming"))
        )
        is_newer = col("report").isNull() | (col("incoming") > col("report"))
        updates = incoming.join(labels.look_up(incoming), "song_id", "left").filter(
            is_newer
        )
        labels.upsert(batch, checkpoint(updates.withColumn("report", col("incoming"))))


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Return each song's current year, source report ID and merge action relative to the catalogue."""
    year = when(col("report").isNull(), col("starting_year")).otherwise(
        col("report.release_year")
    )
    action = (
        when(col("in_catalogue").isNull(), "inserted")
        .when(year.eqNullSafe(col("starting_year")), "unchanged")
        .otherwise("updated")
    )
    labels = _labels_table(BatchFolder(spark, path)).read()
    return labels.select(
        "song_id",
        year.alias("release_year"),
        "report.report_id",
        action.alias("action"),
    )


def merge_year_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert reported, corrected and retracted years into the label table at ``output``."""
    output = output or new_work_dir(spark, "labels")
    create_labels(read_table(spark, data_dir, "train_songs"), output)
    merge_reports(read_table(spark, data_dir, "year_reports"), output)
    return read_labels(spark, output)


def _labels_table(folder: BatchFolder) -> BucketedTable:
    return BucketedTable(folder, "labels", _LABELS_SCHEMA)
