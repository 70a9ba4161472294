"""Decide whether to promote a newly fitted model, and record the decision in the model registry."""

import math
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    stddev_samp,
    try_add,
    when,
)

from yearfit.functions.vectors import vector_literal
from yearfit.functions.years import clamp
from yearfit.models.linear import LinearModel, solve_ols
from yearfit.operators.metrics import absolute_error
from yearfit.operators.moments import moments_of
from yearfit.operators.small import table_from_rows
from yearfit.session import new_work_dir
from yearfit.sources.batches import BatchFolder
from yearfit.sources.lines import read_labeled
from yearfit.sources.model_store import get_deployed_model, deployments
from yearfit.sources.tables import SCHEMAS, read_table, table_path

# A challenger must reduce MAE by more than this many standard errors to be promoted.
_PROMOTION_Z_THRESHOLD = 1.96


def promote_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a challenger on the training lines, and promote it if no model is deployed or its MAE is significantly lower.

    The models are compared with a paired test on the test file, with predictions clamped to plausible years. The
    registry at ``output`` holds all saved models plus the challenger, whose ``active_from`` is set only if it was
    promoted. The write is atomic, and rerunning on the same tables leaves the registry unchanged.
    """
    saved_models = read_table(spark, data_dir, "saved_models")
    stats = moments_of(read_labeled(spark, table_path(data_dir, "train_lines")))
    challenger, (incumbent_id, incumbent) = solve_ols(stats), get_deployed_model(
        saved_models
    )
    test = read_labeled(spark, table_path(data_dir, "test_lines"))
    n_test, incumbent_mae, challenger_mae, diff_stddev = _paired_error_stats(
        test, incumbent, challenger
    ).first()
    std_error = None if diff_stddev is None else diff_stddev / math.sqrt(n_test)
    promoted = (
        incumbent is None
        or std_error is not None
        and incumbent_mae - challenger_mae > _PROMOTION_Z_THRESHOLD * std_error
    )
    _register_model(
        saved_models, challenger, promoted, output or new_work_dir(spark, "registry")
    )
    schema = (
        "n_train bigint, n_test bigint, incumbent_id bigint, incumbent_mae double, challenger_mae double, "
        "std_error double, promoted boolean"
    )
    row = (
        stats.n,
        n_test,
        incumbent_id,
        incumbent_mae,
        challenger_mae,
        std_error,
        promoted,
    )
    return table_from_rows(spark, schema, [row])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest registry written by ``promote_model``, which uses the ``saved_models`` schema."""
    return BatchFolder(spark, path).read_latest("registry", SCHEMAS["saved_models"])


def _paired_error_stats(
    test: DataFrame, incumbent: LinearModel | None, challenger: LinearModel
) -> DataFrame:
    features = col("features")
    incumbent_prediction = (
        incumbent.prediction(features) if incumbent else lit(None).cast("double")
    )
    scored = test.withColumns(
        {"old": incumbent_prediction, "new": challenger.prediction(features)}
    )
    incumbent_error, challenger_error = (
        absolute_error(clamp(col(name))) for name in ("old", "new")
    )
    return scored.agg(
        count("*"),
        avg(incumbent_error),
        avg(challenger_error),
        stddev_samp(incumbent_error - challenger_error),
    )


def _register_model(
    saved_models: DataFrame, challenger: LinearModel, promoted: bool, path: str
) -> None:
    spark = saved_models.sparkSession
    folder = BatchFolder(spark, path)
    if folder.has(0) and _is_registered(
        read_registry(spark, path), saved_models, challenger, promoted
    ):
        return
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    next_active_from = greatest(
        now, F.max("active_from") + expr("INTERVAL 1 MICROSECOND")
    )
    entry = deployments(saved_models).agg(
        lit(_find_unused_id(saved_models)).cast("bigint"),
        when(lit(promoted), next_active_from),
        vector_literal(challenger.coefficients),
    )
    with folder.new_batch() as batch:
        batch.write("registry", saved_models.union(entry))


def _is_registered(
    registry: DataFrame,
    saved_models: DataFrame,
    challenger: LinearModel,
    promoted: bool,
) -> bool:
    added_rows = registry.exceptAll(saved_models).take(2)
    if len(added_rows) != 1 or not saved_models.exceptAll(registry).isEmpty():
        return False
    weights_match = np.allclose(
        added_rows[0].weights, challenger.coefficients, rtol=1e-7, atol=0
    )
    return weights_match and promoted == (added_rows[0].active_from is not None)


def _find_unused_id(saved_models: DataFrame) -> int:
    """Return the largest unused ID adjacent to an existing one: ``max(model_id) + 1``, unless that would overflow."""
    adjacent_ids = explode(
        array(*(try_add("model_id", lit(offset)) for offset in (1, -1)))
    ).alias("model_id")
    unused_ids = saved_models.select(adjacent_ids).join(
        saved_models, "model_id", "left_anti"
    )
    return unused_ids.agg(coalesce(F.max("model_id"), lit(1))).first()[0]
