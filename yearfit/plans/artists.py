"""Release year prediction using per-artist offsets in addition to audio features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from yearfit.models.linear import fit_ols, predict
from yearfit.operators.skew import salt_skewed_keys
from yearfit.session import checkpoint
from yearfit.sources.tables import read_test_songs, read_training_songs

SONGS_PER_SHARD = 1_000_000


def predict_with_artist_offsets(
    spark: SparkSession, data_dir: str, prior_songs: float = 1.0
) -> DataFrame:
    """Return each test prediction with and without an adjustment for the artist's mean training residual.

    Residuals tend to be correlated across an artist's songs. The offset is the artist's mean residual, shrunk
    towards zero by ``prior_songs`` pseudo-observations with zero residual. Unknown artists are not adjusted.
    """
    train_df = read_training_songs(spark, data_dir)
    model = fit_ols(train_df)
    prediction = col("prediction")
    offsets_df = (
        predict(train_df.filter(col("artist_id").isNotNull()), model)
        .groupBy("artist_id")
        .agg(
            (F.sum(col("label") - prediction) / (count("*") + prior_songs)).alias(
                "offset"
            )
        )
    )
    scored_df = checkpoint(
        predict(read_test_songs(spark, data_dir), model).drop("features")
    )
    scored_df, offsets_df = salt_skewed_keys(
        scored_df, offsets_df, "artist_id", xxhash64("song_id"), SONGS_PER_SHARD
    )
    adjusted = prediction + coalesce("offset", lit(0.0))
    return scored_df.join(offsets_df, ["artist_id", "shard"], "left").select(
        "song_id",
        "artist_id",
        col("label").alias("release_year"),
        prediction,
        adjusted.alias("adjusted"),
    )
