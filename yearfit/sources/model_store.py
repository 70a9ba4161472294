"""Save and load fitted models and their moments, and select models from the ``saved_models`` table."""

from collections.abc import Iterator
from dataclasses import asdict
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from yearfit.functions.vectors import is_complete
from yearfit.models.linear import WEIGHTS_SCHEMA, LinearModel
from yearfit.operators.blocks import to_numpy
from yearfit.operators.moments import Moments
from yearfit.operators.small import table_from_rows
from yearfit.sources.batches import BatchFolder, PendingBatch
from yearfit.sources.tables import NUM_FEATURES

Model = TypeVar("Model")

# Maximum number of saved models loaded into memory and scored at once.
MODELS_PER_PAGE = 500

_MOMENTS_SCHEMA = "n bigint, mean array<double>, scatter array<array<double>>"


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a dataclass of numbers and arrays as a single-row Parquet table. ``path`` must not already exist."""
    _model_to_df(spark, model).write.parquet(path)


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Load a saved model as an instance of ``kind``."""
    return _model_from_row(kind, spark.read.parquet(path).first())


def write_moments(batch: PendingBatch, moments: Moments | None) -> None:
    """Write the moments to a batch, or an empty table if ``moments`` is None (no input rows)."""
    spark = batch.spark
    batch.write(
        "moments",
        (
            _model_to_df(spark, moments)
            if moments
            else table_from_rows(spark, _MOMENTS_SCHEMA, [])
        ),
    )


def read_moments(folder: BatchFolder) -> Moments | None:
    """Return the most recently stored moments, or None if there are none."""
    row = folder.read_latest("moments", _MOMENTS_SCHEMA).first()
    return _model_from_row(Moments, row) if row else None


def publish_weights(
    batch: PendingBatch, model: LinearModel, n_train: int | None
) -> None:
    """Write a model's weights and training row count to a batch."""
    weights = model.to_table(batch.spark).withColumn(
        "n_train", lit(n_train).cast("bigint")
    )
    batch.write("weights", weights.coalesce(1))


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Return ``pos, weight, n_train`` for the latest model published under ``path``; empty if there is none."""
    return BatchFolder(spark, path).read_latest(
        "weights", f"{WEIGHTS_SCHEMA}, n_train bigint"
    )


def is_valid_model(width: int = NUM_FEATURES) -> Column:
    """Return whether a ``saved_models`` row has one finite weight per feature, plus an intercept."""
    return is_complete(col("weights"), width + 1)


def iter_valid_model_pages(
    saved_models: DataFrame,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the IDs and weight matrix of the valid models, in pages of at most ``MODELS_PER_PAGE``."""
    remaining_df = valid_df = saved_models.filter(is_valid_model()).select(
        "model_id", "weights"
    )
    while page := remaining_df.orderBy("model_id").limit(MODELS_PER_PAGE).toArrow():
        model_ids, weights = to_numpy(page)
        yield model_ids, weights
        if len(page) < MODELS_PER_PAGE:
            return
        remaining_df = valid_df.filter(col("model_id") > int(model_ids.max()))


def deployments(saved_models: DataFrame) -> DataFrame:
    """Return the valid models that have a deployment time."""
    return saved_models.filter(is_valid_model() & col("active_from").isNotNull())


def get_deployed_model(
    saved_models: DataFrame,
) -> tuple[int, LinearModel] | tuple[None, None]:
    """Return the ID and model of the latest valid deployment, breaking ties by highest ID."""
    latest = (
        deployments(saved_models).orderBy(desc("active_from"), desc("model_id")).first()
    )
    if latest is None:
        return None, None
    return latest.model_id, LinearModel.from_coefficients(latest.weights)


def _model_to_df(spark: SparkSession, model: Any) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: [np.asarray(v).tolist()] for name, v in asdict(model).items()})
    )


def _model_from_row(kind: type[Model], row: Row) -> Model:
    return kind(
        **{
            name: np.array(v) if isinstance(v, list) else v
            for name, v in row.asDict().items()
        }
    )
