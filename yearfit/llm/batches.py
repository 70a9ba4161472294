"""Helpers for running NumPy code on text inside Spark tasks, in *chunks* of a few megabytes."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, translate

from yearfit.operators.blocks import arrow_schema
from yearfit.session import ship_package

# Maximum bytes of text per chunk. A single text above this limit gets its own chunk.
CHUNK_BYTES = 2 * 2**20

# Small results are buffered into batches of about this size before being returned to the JVM.
_RESULT_BYTES = 2**18

BatchIterator = Iterator[pa.RecordBatch]
BatchColumns = Sequence[np.ndarray | pa.Array | list]


def text_or_empty(column: Column | str) -> Column:
    """Normalise a text column for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def chunk_slices(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text or list column into row slices of at most ``max_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slice_by_offsets(
        lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1), max_size
    )


def slice_by_offsets(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive segments into slices of at most ``max_size`` elements. A longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: BatchIterator, max_bytes: int = CHUNK_BYTES
) -> BatchIterator:
    """Split record batches into chunks based on the size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], max_bytes)
    )


def buffer_by_size(items: Iterable, min_bytes: int) -> Iterator[list]:
    """Buffer arrays or batches into lists totalling at least ``min_bytes``. The last list may be smaller."""
    buffer, buffered_bytes = [], 0
    for item in items:
        buffer.append(item)
        buffered_bytes += item.nbytes
        if buffered_bytes >= min_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        if len(binary)
        else np.zeros(1, np.int64)
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and offsets of the segments at ``indices``."""
    data, byte_offsets = to_byte_buffers(
        binary_array(values, offsets * values.itemsize).take(indices)
    )
    return data.view(values.dtype), byte_offsets // values.itemsize


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and row offsets of a list column. A null list is treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, each token's index into them, and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = encoded.dictionary
    tokens = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    empty_index = words.index("").as_py()
    if empty_index < 0:
        return words, tokens, offsets
    empty_positions = np.flatnonzero(tokens == empty_index)
    tokens = np.delete(tokens, empty_positions)
    words = pa.concat_arrays([words[:empty_index], words[empty_index + 1 :]])
    return (
        words,
        tokens - (tokens > empty_index),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def chunk_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array | list]], return_type: str
) -> Callable:
    """Build an Arrow UDF over one text or list column. Each task calls ``func_factory`` to get its per-chunk function.

    The UDF is marked nondeterministic only to stop Catalyst from re-evaluating it for a filter on its result.
    """
    arrow_type = arrow_schema(f"result {return_type}").field(0).type

    def process_chunks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for column in columns:
            for row_slice in chunk_slices(column, CHUNK_BYTES // 2):
                yield _to_arrow_array(func(column[row_slice]), arrow_type)
        _release_memory()

    ship_package(SparkSession.active())
    return arrow_udf(process_chunks, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], Iterable[BatchColumns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition. It must yield columns that match ``schema``."""
    fields = arrow_schema(schema)

    def to_batch(columns: BatchColumns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                _to_arrow_array(*pair)
                for pair in zip(columns, fields.types, strict=True)
            ],
            schema=fields,
        )

    def process_partition(batches: BatchIterator) -> BatchIterator:
        results = (to_batch(columns) for columns in func(batches) if len(columns[0]))
        yield from map(pa.concat_batches, buffer_by_size(results, _RESULT_BYTES))
        _release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[BatchIterator], Iterable[BatchColumns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_batches``, but per integer ``key``. Groups are streamed in ``order_by`` order, not materialised."""

    def split_by_key(batches: BatchIterator) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(run_offsets(keys).tolist()):
                yield keys[start], batch[start:stop]

    def process_partition(batches: BatchIterator) -> Iterator[BatchColumns]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        process_partition,
        schema,
    )


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Otherwise each idle worker would retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
