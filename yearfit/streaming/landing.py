"""Ingest training files as they land and maintain a daily data profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from yearfit.plans.ingest import route_lines
from yearfit.session import new_work_dir
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.lines import SONG_LINE_FORMAT, LineFormat
from yearfit.sources.tables import stream_table
from yearfit.streaming.runner import start_publishing

LANDED_SCHEMAS = {
    "songs": "line_id bigint, file_name string, landed_at timestamp_ntz, release_year int, features array<double>",
    "quarantine": "line_id bigint, file_name string, landed_at timestamp_ntz, raw_line string, error string",
}

# The sums are exact integers, so the profile does not depend on how the lines were batched.
_SUM_COLUMNS = ("n", "n_rejected", "total", "squares")
_DAILY_PROFILE_SCHEMA = "landed_on date, n bigint, n_rejected bigint, total decimal(38, 0), squares decimal(38, 0), min int, max int"


def start_landing(
    lines: DataFrame,
    output: str,
    fmt: LineFormat = SONG_LINE_FORMAT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to ``songs`` and invalid lines to ``quarantine``, and update the daily profile."""

    def process_batch(
        batch_df: DataFrame, state: BatchFolder, batch: PendingBatch
    ) -> None:
        written_df = batch.route(route_lines(batch_df, fmt, valid_table=lit("songs")))
        year = col("release_year")
        delta_df = written_df.select(
            col("landed_at").cast("date").alias("landed_on"),
            year.isNotNull().cast("bigint").alias("n"),
            year.isNull().cast("bigint").alias("n_rejected"),
            year.alias("total"),
            (year.cast("bigint") * year).alias("squares"),
            year.alias("min"),
            year.alias("max"),
        )
        daily_df = (
            state.read_latest("days", _DAILY_PROFILE_SCHEMA)
            .unionByName(delta_df)
            .groupBy("landed_on")
            .agg(
                *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
                F.min("min").alias("min"),
                F.max("max").alias("max")
            )
        )
        batch.write("days", daily_df)

    return start_publishing(lines, output, process_batch, interval)


def read_landed_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read all rows appended to the ``songs`` or ``quarantine`` table."""
    return BatchFolder(spark, output).read_all(table, LANDED_SCHEMAS[table])


def read_landing_profile(spark: SparkSession, output: str) -> DataFrame:
    """Return valid and rejected line counts and the year's mean, stddev, min and max per UTC landing date."""
    n, total = col("n"), col("total")
    variance = try_divide(
        (n * col("squares") - total * total).cast("double"), n.cast("double") * (n - 1)
    )
    mean = try_divide(total.cast("double"), n).alias("mean")
    stddev = sqrt(variance).alias("stddev")
    daily_df = BatchFolder(spark, output).read_latest("days", _DAILY_PROFILE_SCHEMA)
    return daily_df.select("landed_on", "n", "n_rejected", mean, stddev, "min", "max")


def stream_landing_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the training lines as a stream, and return the daily profile."""
    output = output or new_work_dir(spark, "landing")
    start_landing(
        stream_table(spark, data_dir, "train_lines"), output, interval=interval
    ).awaitTermination()
    return read_landing_profile(spark, output)
