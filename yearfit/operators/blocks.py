"""Matrix arithmetic on the rows of a DataFrame, one Arrow batch (a *block*) at a time.

Spark SQL has no matrix product, and emulating one requires a row or an expression per cell. These
operators pass each block's columns to a function as NumPy arrays (vector columns as matrices), while
Spark handles scanning, partitioning and shuffling.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearfit.session import ship_package

# Maximum partial sums to collect to the driver; beyond this, they are first aggregated on the executors.
MAX_COLLECTED_PARTIALS = 16

# Keyed sums are for low-cardinality keys such as weeks or folds. Larger summaries are rejected before collection.
MAX_SUMMARY_BYTES = 256 * 2**20


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-width vectors to a matrix. A null vector becomes a row of NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = vectors.value_lengths().drop_null().unique().to_pylist() or [0]
    if len(widths) > 1:
        raise ValueError(
            f"vectors differ in width: found {min(widths)} and {max(widths)}"
        )
    values = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors) - vectors.null_count, widths[0])
    )
    if not vectors.null_count:
        return values
    matrix = np.full((len(vectors), widths[0]), np.nan)
    matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = values
    return matrix


def to_numpy(block: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Convert a block's columns to NumPy arrays. Vector columns become matrices."""
    return [_from_arrow(column) for column in block.columns]


def to_block(columns: Sequence[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    """Convert NumPy arrays to a record batch; the inverse of ``to_numpy``. NaN in a scalar column becomes null."""
    arrays = [
        _to_arrow(np.asarray(values), field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def block_udf(
    func: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Wrap a NumPy function as a vectorised Arrow UDF that returns one value or vector per row.

    Only the arguments and result are serialised between the JVM and Python; other columns stay in the JVM.
    """
    result_type = arrow_schema(f"result {return_type}").field(0).type

    def compute_block(*columns: pa.Array) -> pa.Array:
        return _to_arrow(func(*map(_from_arrow, columns)), result_type)

    ship_package(SparkSession.active())
    return arrow_udf(compute_block, return_type)


def map_blocks(
    df: DataFrame,
    transform: Callable[..., Sequence[np.ndarray]],
    schema: str,
    max_rows: int = 2**31,
) -> DataFrame:
    """Lazily apply ``transform(*columns)`` to blocks of at most ``max_rows``. Its output must match ``schema``."""
    output_schema = arrow_schema(schema)

    def transform_partition(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            block.slice(start, max_rows)
            for block in blocks
            for start in range(0, len(block), max_rows)
        )
        return (
            to_block(transform(*to_numpy(chunk)), output_schema) for chunk in chunks
        )

    return _map_in_arrow(df, transform_partition, schema)


def sum_blocks(df: DataFrame, summarize: Callable[..., Any]) -> Any:
    """Scan ``df`` once and return the sum of ``summarize(*columns)`` over its blocks, or None if it is empty.

    A summary can be any type that ``add`` supports, and its size must not grow with the row count. Each task
    keeps one partial sum, and these are merged by tree aggregation, so data skew cannot overload any task.
    """

    def summarize_partition(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_partial_sum(summarize(*to_numpy(block)) for block in blocks)

    # Getting the partition count already runs the upstream shuffles, so reuse this RDD to avoid repeating them.
    partials = _map_in_arrow(df, summarize_partition, "partial binary").rdd
    num_partitions = partials.getNumPartitions()
    if num_partitions <= MAX_COLLECTED_PARTIALS:
        return reduce(
            add, (pickle.loads(row.partial) for row in partials.collect()), None
        )
    depth = math.ceil(math.log(num_partitions, MAX_COLLECTED_PARTIALS))
    return partials.map(lambda row: pickle.loads(row.partial)).treeAggregate(
        None, add, add, depth
    )


def sum_blocks_by_key(df: DataFrame, summarize: Callable[..., Any]) -> dict:
    """Like ``sum_blocks``, but grouped by the first column, which must be low-cardinality and non-null.

    ``summarize`` receives the key and the remaining columns filtered to that key. Rows are not shuffled.
    """

    def summarize_groups(keys: np.ndarray, *columns: np.ndarray) -> dict:
        key_masks = ((key.item(), keys == key) for key in np.unique(keys))
        return {
            key: summarize(key, *(column[mask] for column in columns))
            for key, mask in key_masks
        }

    return dict(sorted((sum_blocks(df, summarize_groups) or {}).items()))


def add(left: Any, right: Any) -> Any:
    """Add two summaries: tuples element-wise, dictionaries by key, other types with ``+``. None is the identity."""
    if left is None or right is None:
        return right if left is None else left
    if isinstance(left, tuple):
        return tuple(map(add, left, right))
    if isinstance(left, dict):
        return left | {key: add(left.get(key), value) for key, value in right.items()}
    return left + right


def count_values(values: np.ndarray) -> dict:
    """Count the occurrences of each value in a block, as a summary that ``sum_blocks`` can aggregate."""
    distinct, counts = np.unique(values, return_counts=True)
    return dict(zip(distinct.tolist(), counts.tolist()))


def _map_in_arrow(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Call ``mapInArrow`` with positional column names, as it cannot resolve the names of unaliased expressions."""
    ship_package(df.sparkSession)
    return df.toDF(*(f"c{index}" for index in range(len(df.columns)))).mapInArrow(
        func, schema
    )


def _from_arrow(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        as_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def _to_arrow(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, kind, from_pandas=True)
    offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), kind.value_type), kind
    )


def _serialize_partial_sum(summaries: Iterable) -> Iterator[pa.RecordBatch]:
    total = reduce(add, summaries, None)
    if total is None:
        return
    payload = pickle.dumps(total, pickle.HIGHEST_PROTOCOL)
    if len(payload) > MAX_SUMMARY_BYTES:
        raise ValueError(
            f"a summary of {len(payload):,} bytes is too large; there are too many keys or features"
        )
    yield pa.record_batch({"partial": [payload]})
