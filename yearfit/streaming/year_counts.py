"""A histogram of songs per year, updated incrementally from reports, corrections and retractions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from yearfit.operators.histogram import fill_missing_bins
from yearfit.plans.labels import REPORT_TYPE, to_sortable_reports
from yearfit.session import checkpoint, new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.slices import BucketedTable
from yearfit.sources.tables import stream_table
from yearfit.streaming.runner import start_publishing

_LATEST_REPORTS_SCHEMA = f"song_id bigint, report {REPORT_TYPE}"
_COUNTS_SCHEMA = "bin bigint, n bigint"


def start_year_counts(
    reports: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the histogram, re-binning a song when a report supersedes its previous one."""

    def update_counts(
        batch_df: DataFrame, folder: BatchFolder, batch: PendingBatch
    ) -> None:
        incoming_reports = batch.hold(
            batch_df.groupBy("song_id").agg(F.max("report").alias("report"))
        )
        reports_table = BucketedTable(folder, "winners", _LATEST_REPORTS_SCHEMA)
        previous_reports = reports_table.look_up(incoming_reports).withColumnRenamed(
            "report", "previous"
        )
        supersedes_previous = col("previous").isNull() | (
            col("report") > col("previous")
        )
        updates = checkpoint(
            incoming_reports.join(previous_reports, "song_id", "left").filter(
                supersedes_previous
            )
        )
        reports_table.upsert(batch, updates)
        deltas = updates.selectExpr(
            "stack(2, report.release_year, 1, previous.release_year, -1) AS (bin, n)"
        )
        counts = folder.read_latest("counts", _COUNTS_SCHEMA).unionByName(
            deltas.dropna()
        )
        batch.write(
            "counts",
            counts.groupBy("bin").agg(F.sum("n").alias("n")).filter(col("n") > 0),
        )

    return start_publishing(
        to_sortable_reports(reports), output, update_counts, interval
    )


def read_year_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return ``bin, n`` for every year from the earliest to the latest current release year, including empty bins."""
    return fill_missing_bins(
        BatchFolder(spark, output).read_latest("counts", _COUNTS_SCHEMA)
    )


def stream_year_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Process the year reports as a stream and return the histogram of songs by current release year."""
    output = output or new_work_dir(spark, "year-counts")
    start_year_counts(
        stream_table(spark, data_dir, "year_reports"), output, interval
    ).awaitTermination()
    return read_year_counts(spark, output)
