"""Exact rank statistics for every position of a vector column.

Rank statistics need sorted values, so each position is range-partitioned into ranges of bounded size.
One task sorts and summarises each range, and a window over those few summaries supplies the offset
from the preceding ranges. Equal values are pre-aggregated before the shuffle, so even a value that
fills a third of the table causes no skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sqrt,
    try_divide,
)

from yearfit.operators.blocks import arrow_schema, to_block, to_numpy
from yearfit.operators.small import collect_bounded, table_from_columns, table_from_rows
from yearfit.session import ship_package

ROWS_PER_RANGE = 2_000_000
# Caps the broadcast range boundaries at half a megabyte per position.
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 32
_MAX_DISTINCT_LABELS = 1_000_000
# Sort buffer size per map task. Longer runs merge more equal values and shuffle fewer, larger rows.
_RUN_BYTES = 512 * 2**20

# An entry is three doubles: a distinct value, its row count and the sum of ``mark`` over those rows.
_ENTRY_FIELDS = 3


def spearman_with_label(df: DataFrame) -> DataFrame:
    """Return each feature's rank correlation with a discrete label as ``pos, spearman``; null if either is constant."""
    spark = df.sparkSession
    label_counts = collect_bounded(
        df.groupBy("label").count(), _MAX_DISTINCT_LABELS, "distinct labels"
    )
    labels, counts = to_numpy(label_counts.sort_by("label"))
    n = int(counts.sum())
    label_ranks = _centred_ranks(counts)
    label_ranks_df = table_from_columns(
        spark, "label double, mark double", labels.astype(float), label_ranks
    )
    marked_df = df.join(broadcast(label_ranks_df), "label").select("features", "mark")

    def summarize(
        _: np.ndarray, tie_counts: np.ndarray, label_rank_sums: np.ndarray
    ) -> tuple:
        ranks = _centred_ranks(tie_counts)
        return (
            tie_counts.sum(),
            label_rank_sums.sum(),
            ranks @ label_rank_sums,
            ranks**2 @ tie_counts,
        )

    range_stats_df = _summarize_ranges(
        marked_df, n, summarize, ["size", "marks", "product", "square"]
    )
    size, centre = col("size"), col("centre")
    sum_products = F.sum(col("product") + centre * col("marks"))
    sum_squares = F.sum(col("square") + centre * centre * size)
    return (
        range_stats_df.withColumn(
            "centre", _sum_preceding_ranges("size") + (size - n) / 2
        )
        .groupBy("pos")
        .agg(
            try_divide(
                sum_products, sqrt(sum_squares * float(label_ranks**2 @ counts))
            ).alias("spearman")
        )
    )


def compare_distributions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return ``pos, first_mean, second_mean, ks`` for two tables of ``features``, or no rows if either is empty.

    ``ks`` is the two-sample Kolmogorov-Smirnov statistic: the maximum absolute difference between the
    two empirical CDFs.
    """
    marked_df = first.select("features", lit(1.0).alias("mark")).union(
        second.select("features", lit(0.0))
    )
    n_first, n_second = marked_df.agg(
        count_if(col("mark") == 1), count_if(col("mark") == 0)
    ).first()
    if not (n_first and n_second):
        return table_from_rows(
            first.sparkSession,
            "pos int, first_mean double, second_mean double, ks double",
            [],
        )

    def summarize(
        values: np.ndarray, tie_counts: np.ndarray, first_counts: np.ndarray
    ) -> tuple:
        second_counts = tie_counts - first_counts
        cdf_diff = (
            np.cumsum(first_counts) / n_first - np.cumsum(second_counts) / n_second
        )
        return (
            values @ first_counts,
            values @ second_counts,
            cdf_diff[-1],
            cdf_diff.min(),
            cdf_diff.max(),
        )

    stat_cols = ["first_total", "second_total", "change", "least", "greatest"]
    offset = _sum_preceding_ranges("change")
    return (
        _summarize_ranges(marked_df, n_first + n_second, summarize, stat_cols)
        .withColumn(
            "gap",
            greatest(F.abs(offset + col("least")), F.abs(offset + col("greatest"))),
        )
        .groupBy("pos")
        .agg(
            (F.sum("first_total") / n_first).alias("first_mean"),
            (F.sum("second_total") / n_second).alias("second_mean"),
            least(F.max("gap"), lit(1.0)).alias("ks"),
        )
    )


def _summarize_ranges(
    marked_df: DataFrame, n_rows: int, summarize: Callable, stat_cols: Sequence[str]
) -> DataFrame:
    """Aggregate ``features, mark`` rows by position and value range into ``pos``, ``range`` and ``stat_cols``.

    ``summarize`` receives the range's distinct values in ascending order, their row counts and their ``mark`` sums.
    """
    spark = marked_df.sparkSession
    boundaries = spark.sparkContext.broadcast(
        _sample_range_boundaries(marked_df, n_rows)
    )
    schema = ", ".join(
        ["pos int", "range int", *(f"{name} double" for name in stat_cols)]
    )
    output_schema = arrow_schema(schema)

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while run := _read_next_run(batches):
            by_position, marks = zip(*run)
            marks = np.concatenate(marks)
            for pos, chunks in enumerate(zip(*by_position)):
                yield _pack_entries(
                    pos,
                    _merge_ties(np.concatenate(chunks), None, marks),
                    boundaries.value.get(pos, ()),
                )

    def summarize_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row = (
            key[0].as_py(),
            key[1].as_py(),
            *summarize(*_merge_packed_entries(batches).T),
        )
        yield to_block([[value] for value in row], output_schema)

    ship_package(spark)
    packed_df = marked_df.mapInArrow(
        partition_by_range, "pos int, range int, entries binary"
    )
    return packed_df.groupBy("pos", "range").applyInArrow(summarize_range, schema)


def _sample_range_boundaries(
    marked_df: DataFrame, n_rows: int
) -> dict[int, np.ndarray]:
    """Estimate each position's range boundaries from a sample. They affect only load balancing across tasks."""
    n_ranges = min(math.ceil(n_rows / ROWS_PER_RANGE), _MAX_RANGES)
    if n_ranges <= 1:
        return {}
    sample_df = marked_df.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows), seed=0
    )
    probabilities = lit(np.arange(1, n_ranges) / n_ranges)
    boundaries_df = (
        sample_df.select(posexplode("features"))
        .groupBy("pos")
        .agg(percentile("col", probabilities))
    )
    positions, boundaries = to_numpy(boundaries_df.toArrow())
    return dict(zip(positions.tolist(), map(np.unique, boundaries)))


def _read_next_run(
    batches: Iterator[pa.RecordBatch],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buffer about ``_RUN_BYTES`` of batches, usually a whole partition, as transposed features and ``mark`` values."""
    run, n_bytes = [], 0
    while n_bytes < _RUN_BYTES and (batch := next(batches, None)) is not None:
        features, marks = to_numpy(batch)
        run.append((np.ascontiguousarray(features.T), marks.copy()))
        n_bytes += features.nbytes
    return run


def _merge_ties(
    values: np.ndarray, tie_counts: np.ndarray | None, marks: np.ndarray
) -> np.ndarray:
    """Return one entry per distinct value, in ascending order. Without ``tie_counts``, each value counts as one row."""
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    counts = (
        np.diff(starts, append=len(values))
        if tie_counts is None
        else np.add.reduceat(tie_counts[order], starts)
    )
    return np.column_stack(
        [values[starts], counts, np.add.reduceat(marks[order], starts)]
    )


def _pack_entries(
    pos: int, entries: np.ndarray, boundaries: Sequence[float]
) -> pa.RecordBatch:
    """Serialise entries into one binary row per non-empty range, which shuffles far faster than one row per entry."""
    ranges, starts = np.unique(
        np.searchsorted(boundaries, entries[:, 0]), return_index=True
    )
    offsets = (np.append(starts, len(entries)) * entries[0].nbytes).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(ranges), [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    )
    return pa.record_batch(
        {
            "pos": np.full(len(ranges), pos, np.int32),
            "range": ranges.astype(np.int32),
            "entries": packed,
        }
    )


def _merge_packed_entries(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Merge the packed entries of one range, compacting them to keep about twice its distinct values in memory."""
    chunks = [np.empty((0, _ENTRY_FIELDS))]
    for batch in batches:
        chunks.append(
            np.frombuffer(b"".join(batch["entries"].to_pylist())).reshape(
                -1, _ENTRY_FIELDS
            )
        )
        if sum(map(len, chunks[1:])) > max(len(chunks[0]), ROWS_PER_RANGE):
            chunks = [_merge_ties(*np.concatenate(chunks).T)]
    return _merge_ties(*np.concatenate(chunks).T)


def _centred_ranks(tie_counts: np.ndarray) -> np.ndarray:
    """Return the average rank of each group of ties, centred on the overall mean rank."""
    return np.cumsum(tie_counts) - tie_counts / 2 - tie_counts.sum() / 2


def _sum_preceding_ranges(column: str) -> Column:
    """Sum a column over the preceding ranges of the same position."""
    window = (
        Window.partitionBy("pos")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0.0))
