"""Helpers for creating, collecting and broadcasting small DataFrames, such as per-feature statistics."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_from_columns(
    spark: SparkSession, schema: str, *columns: Iterable
) -> DataFrame:
    """Create a DataFrame from columns given in ``schema`` order, converting NaN to null.

    Using Arrow produces a local relation, so Catalyst knows its size and scanning it does not trigger a job.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


def table_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a possibly empty iterable of rows."""
    columns = list(zip(*rows, strict=True)) or [()] * len(StructType.fromDDL(schema))
    return table_from_columns(spark, schema, *columns)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return table


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most ``max_rows`` rows; larger ones use a shuffle join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )
