"""Schemas, readers and row validation for the song tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from yearfit.functions.vectors import is_complete, is_finite

# Number of audio features per song, and how many leading features are used for squared and interaction terms.
NUM_FEATURES = 90
NUM_LEADING_FEATURES = 12

# The scalar measure columns of ``song_summaries``, in model input order.
MEASURE_COLUMNS = ("duration_ms", "tempo_bpm", "loudness_db", "hiss_ratio")

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000

# Timestamps are stored as UTC without a time zone, so results do not depend on the session time zone.
LINES_SCHEMA = (
    "line_id bigint, file_name string, landed_at timestamp_ntz, raw_line string"
)
SONGS_SCHEMA = (
    "song_id bigint, artist_id bigint, release_year int, features array<double>"
)
SCHEMAS = {
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "train_songs": SONGS_SCHEMA,
    "test_songs": SONGS_SCHEMA,
    "song_summaries": (
        "song_id bigint, artist_id bigint, release_year int, "
        "duration_ms int, tempo_bpm double, loudness_db double, hiss_ratio double"
    ),
    "song_feed": (
        "event_id bigint, song_id bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"
    ),
    "year_reports": (
        "report_id bigint, song_id bigint, release_year int, reported_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "saved_models": "model_id bigint, active_from timestamp_ntz, weights array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, oldest files first."""
    # The file source rejects a single-file path, but accepts a glob pattern that matches only that path.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def select_labeled(
    df: DataFrame, label: str, features: str | Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Project any table to the ``keep`` columns, ``label`` and ``features``.

    ``features`` names either one array column, which is cast to doubles, or several numeric columns,
    whose NaN and infinite values become null elements.
    """
    if isinstance(features, str):
        vector = col(features).cast("array<double>")
    else:
        values = [col(name).cast("double") for name in features]
        vector = array(*[when(is_finite(value), value) for value in values])
    return df.select(*keep, col(label).alias("label"), vector.alias("features"))


def filter_valid_rows(df: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Keep the rows with a non-null label and exactly ``width`` finite features."""
    return df.filter(col("label").isNotNull() & is_complete(col("features"), width))


def read_training_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training songs as ``song_id, artist_id, label, features``; the label is the release year."""
    return _select_valid_songs(read_table(spark, data_dir, "train_songs"))


def read_test_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid test songs, with the same columns as the training songs."""
    return _select_valid_songs(read_table(spark, data_dir, "test_songs"))


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test rows, adding a ``side`` column that identifies the split."""
    return train_df.withColumn("side", lit("train")).unionByName(
        test_df.withColumn("side", lit("test"))
    )


def _select_valid_songs(songs: DataFrame) -> DataFrame:
    return filter_valid_rows(
        select_labeled(songs, "release_year", "features", keep=("song_id", "artist_id"))
    )
