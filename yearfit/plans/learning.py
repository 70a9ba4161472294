"""Alternatives to the linear model: spline regression, decade classification, clustering and nearest neighbours."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, posexplode, size

from yearfit.functions.years import clamp, decade
from yearfit.models.clusters import fit_clusters
from yearfit.models.discriminant import DiscriminantModel, fit_discriminant
from yearfit.models.nonlinear import QuadraticModel, SplineModel, fit_spline_model
from yearfit.operators.blocks import block_udf, map_blocks
from yearfit.operators.moments import moments_of
from yearfit.operators.neighbors import NeighborSearch
from yearfit.operators.small import table_from_columns, table_from_rows
from yearfit.session import new_work_dir
from yearfit.sources.model_store import save_model
from yearfit.sources.tables import read_test_songs, read_training_songs

_PROBABILITIES_PER_BLOCK = 2**18

_DECADES_SCHEMA = "song_id bigint, decade int, probability double, is_true boolean"
_NEIGHBORS_SCHEMA = "song_id bigint, rank int, neighbor_id bigint, neighbor_year int, distance double, prediction double"


def nonlinear_year_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a spline model of the release year, save it to ``output`` and score the test songs."""
    model = fit_spline_model(read_training_songs(spark, data_dir))
    save_model(spark, model, output or new_work_dir(spark, "spline-model"))
    return predict_years(read_test_songs(spark, data_dir), model).withColumn(
        "prediction", clamp(col("prediction"))
    )


def predict_years(songs: DataFrame, model: SplineModel | QuadraticModel) -> DataFrame:
    """Return ``song_id, release_year, prediction``. Feature vectors must be complete; ``label`` may be null."""
    prediction = block_udf(model.predict, "double")("features")
    return songs.select(
        "song_id", col("label").alias("release_year"), prediction.alias("prediction")
    )


def decade_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a decade classifier, save it to ``output`` and return class probabilities for each test song."""
    model = fit_discriminant(read_training_songs(spark, data_dir), decade(col("label")))
    if model is None:
        return table_from_rows(spark, _DECADES_SCHEMA, [])
    save_model(spark, model, output or new_work_dir(spark, "decade-model"))
    return predict_decades(read_test_songs(spark, data_dir), model)


def predict_decades(songs: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Return one probability row per song and decade class.

    Feature vectors must be complete. If ``label`` is null, ``is_true`` is false for every decade.
    """

    def score_block(
        song_ids: np.ndarray, labels: np.ndarray, features: np.ndarray
    ) -> tuple:
        decades = np.tile(model.classes, len(song_ids))
        is_true = decades == np.repeat(labels // 10 * 10, len(model.classes))
        return (
            np.repeat(song_ids, len(model.classes)),
            decades,
            model.probabilities(features).ravel(),
            is_true,
        )

    rows_per_block = max(1, _PROBABILITIES_PER_BLOCK // len(model.classes))
    return map_blocks(
        songs.select("song_id", "label", "features"),
        score_block,
        _DECADES_SCHEMA,
        rows_per_block,
    )


def song_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster training songs by audio features, attach each cluster's mean year and write centroids to ``output``."""
    songs = read_training_songs(spark, data_dir)
    clustering = fit_clusters(songs, "song_id", clusters, seed)
    stats = clustering.stats
    table_from_columns(
        spark,
        "cluster int, n bigint, cluster_year double, z array<double>, features array<double>",
        range(clusters),
        clustering.sizes,
        clustering.label_means,
        list(clustering.centres),
        list(clustering.centres * stats.deviations + stats.feature_means),
    ).coalesce(1).write.parquet(output or new_work_dir(spark, "cluster-centres"))

    def assign_clusters(song_ids: np.ndarray, features: np.ndarray) -> tuple:
        cluster_ids, distances = clustering.assign(features)
        return song_ids, cluster_ids, distances, clustering.label_means[cluster_ids]

    schema = "song_id bigint, cluster int, distance double, cluster_year double"
    return map_blocks(songs.select("song_id", "features"), assign_clusters, schema)


def nearest_songs_year(
    spark: SparkSession, data_dir: str, neighbors: int = 10, seed: int = 0
) -> DataFrame:
    """Predict each test song's year as the mean year of its approximate nearest neighbours in the training set."""
    train = read_training_songs(spark, data_dir).withColumnRenamed("song_id", "id")
    test = read_test_songs(spark, data_dir).withColumnRenamed("song_id", "id")
    stats = moments_of(train)
    if stats is None:
        return table_from_rows(spark, _NEIGHBORS_SCHEMA, [])
    year_sum = aggregate(
        "neighbors", lit(0.0), lambda acc, neighbor: acc + neighbor.neighbor_label
    )
    return (
        NeighborSearch(stats, neighbors, seed)
        .run(train, test)
        .withColumn("prediction", year_sum / size("neighbors"))
        .select("id", "prediction", posexplode("neighbors").alias("place", "neighbor"))
        .select(
            col("id").alias("song_id"),
            (col("place") + 1).alias("rank"),
            "neighbor.neighbor_id",
            col("neighbor.neighbor_label").alias("neighbor_year"),
            "neighbor.distance",
            "prediction",
        )
    )
