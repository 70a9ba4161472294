"""Exchange clustering for class bigram models (Kneser and Ney, 1993), distributed as in Uszkoreit and Brants (2008).

The items to cluster are *units*, numbered from 0; unit 0 is the text boundary marker and the only member of class 0.
Bigram counts are stored in a sparse table in which a unit's counts are never split across rows. In each pass, every
task iterates over its units and moves each to the class that increases the likelihood most. Only the class
assignments (one small integer per unit) and the class bigram matrix are transferred between passes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yearfit.llm.batches import (
    BatchIterator,
    BatchColumns,
    slice_by_offsets,
    buffer_by_size,
    map_batches,
    map_groups,
    offsets_to_segment_ids,
    run_offsets,
)
from yearfit.session import checkpoint

PACKED_COUNTS_SCHEMA = "shard int, cells binary"

# Units are assigned round-robin to shards, which are aggregated in parallel. This is the target token count per shard.
_TOKENS_PER_SHARD = 2**20
_MIN_SHARDS = 256

# A task flushes its counts once it has buffered this many bytes of units, plus the same amount of their successors.
_FLUSH_BYTES = 2**23

# Maximum number of cells per stored row, unless a single unit has more.
_CELLS_PER_ROW = 2**12


@dataclass(frozen=True)
class ShardLayout:
    """Cell indexing scheme. Within its shard, a unit has one cell per successor, followed by one per predecessor."""

    n_units: int
    n_tokens: int

    @property
    def n_shards(self) -> int:
        return max(_MIN_SHARDS, min(self.n_tokens // _TOKENS_PER_SHARD, self.n_units))

    @property
    def shard_cells(self) -> int:
        return -(-self.n_units // self.n_shards) * 2 * self.n_units

    def first_cells(self, units: np.ndarray) -> np.ndarray:
        local_indices, shards = np.divmod(units, self.n_shards)
        return shards * np.int64(self.shard_cells) + local_indices * np.int64(
            2 * self.n_units
        )


def count_bigrams(
    pairs: Iterable[np.ndarray], layout: ShardLayout
) -> Iterator[BatchColumns]:
    """Yield one task's bigram counts as ``PACKED_COUNTS_SCHEMA``, given two-row arrays of units and their successors.

    Counts are pre-aggregated and compressed before the shuffle, so the cost of a frequent unit depends only on its
    number of distinct neighbours.
    """
    for chunks in buffer_by_size(pairs, 2 * _FLUSH_BYTES):
        units, successors = np.concatenate(chunks, axis=1)
        cells = np.empty(2 * len(units), np.int64)
        cells[: len(units)] = layout.first_cells(units) + successors
        cells[len(units) :] = layout.first_cells(successors) + units + layout.n_units
        cells.sort()
        shard_offsets = np.searchsorted(
            cells, np.arange(layout.n_shards + 1) * layout.shard_cells
        )
        shards = np.flatnonzero(np.diff(shard_offsets))
        packed = []
        for shard in shards:
            cells_in_shard = cells[shard_offsets[shard] : shard_offsets[shard + 1]]
            runs = run_offsets(cells_in_shard)
            packed.append(
                _pack_counts(
                    cells_in_shard[runs[:-1]] - shard * layout.shard_cells,
                    np.diff(runs),
                )
            )
        yield shards, packed


def aggregate_neighbour_counts(
    partial_counts: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Sum each unit's successor and predecessor counts across all tasks and checkpoint the result."""
    return checkpoint(
        map_groups(
            partial_counts,
            "shard",
            partial(_sum_shard_counts, layout),
            PACKED_COUNTS_SCHEMA,
        )
    )


def cluster_units(
    neighbours: DataFrame, layout: ShardLayout, n_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram counts, after ``passes`` passes or on convergence.

    Tasks cannot see each other's moves. If the combined moves do not improve the likelihood, half of them are retried.
    """
    classes = np.append(0, 1 + np.arange(layout.n_units - 1) % (n_classes - 1)).astype(
        np.min_scalar_type(n_classes)
    )
    bigrams = _count_class_bigrams(neighbours, layout, classes, n_classes)
    for _ in range(passes):
        moves = map_batches(
            neighbours,
            partial(_reassign_units, layout, classes, bigrams),
            "unit int, target int",
        ).toArrow()
        units, targets = (column.to_numpy() for column in moves.sort_by("unit").columns)
        while len(units):
            candidate_classes = classes.copy()
            candidate_classes[units] = targets
            candidate_bigrams = _count_class_bigrams(
                neighbours, layout, candidate_classes, n_classes
            )
            if log_likelihood(candidate_bigrams) > log_likelihood(bigrams):
                classes = candidate_classes
                bigrams = candidate_bigrams
                break
            units, targets = units[1::2], targets[1::2]
        else:
            break
    return classes, bigrams


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=0)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts. Key deltas and counts are mostly small, so byte planes compress well."""
    values = np.concatenate([np.diff(keys, prepend=0), counts]).astype("<i8")
    planes = (
        values.view(np.uint8)
        .reshape(-1, 8)[:, : (int(values.max()).bit_length() + 7) // 8]
        .T
    )
    return np.array(planes.shape, "<i8").tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n_planes, n_values = np.frombuffer(packed, "<i8", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[16:], n_planes * n_values, "zstd"), np.uint8
    ).reshape(n_planes, n_values)
    values = sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )
    return np.cumsum(values[: n_values // 2]), values[n_values // 2 :]


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    starts = run_offsets(cells[order])[:-1]
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _sum_shard_counts(
    layout: ShardLayout, batches: BatchIterator
) -> Iterator[BatchColumns]:
    partial_counts, pending_bytes = [], 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for packed in batch["cells"]:
            partial_counts.append(_unpack_counts(packed.as_py()))
            pending_bytes += partial_counts[-1][0].nbytes
            if pending_bytes > max(_FLUSH_BYTES, partial_counts[0][0].nbytes):
                partial_counts = [_merge_counts(partial_counts)]
                pending_bytes = 0
    cells, counts = _merge_counts(partial_counts)
    offsets = run_offsets(cells // (2 * layout.n_units))
    row_slices = [
        slice(offsets[units.start], offsets[units.stop])
        for units in slice_by_offsets(offsets, _CELLS_PER_ROW)
    ]
    yield [shard] * len(row_slices), [
        _pack_counts(cells[row], counts[row]) for row in row_slices
    ]


def _decode_neighbour_rows(
    layout: ShardLayout, batches: BatchIterator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each row's units and their cell offsets, then each cell's neighbour id, predecessor flag and count."""
    for batch in batches:
        for shard, packed in zip(batch["shard"].to_pylist(), batch["cells"]):
            cells, counts = _unpack_counts(packed.as_py())
            # The low bit is the direction (1 for predecessors); the other bits are the unit's index in its shard.
            unit_directions = cells // layout.n_units
            offsets = run_offsets(unit_directions >> 1)
            units = (unit_directions[offsets[:-1]] >> 1) * layout.n_shards + shard
            yield units, offsets, cells - unit_directions * layout.n_units, unit_directions & 1, counts


def _count_class_bigrams(
    neighbours: DataFrame, layout: ShardLayout, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def aggregate_partition(batches: BatchIterator) -> Iterator[BatchColumns]:
        sums = np.zeros(n_classes**2)
        for (
            units,
            offsets,
            neighbour_ids,
            is_predecessor,
            counts,
        ) in _decode_neighbour_rows(layout, batches):
            pair_ids = (classes[units] * np.int64(n_classes))[
                offsets_to_segment_ids(offsets)
            ] + classes[neighbour_ids]
            sums += np.bincount(pair_ids, counts * (1 - is_predecessor), len(sums))
        yield np.flatnonzero(sums), sums[sums > 0]

    totals = (
        map_batches(neighbours, aggregate_partition, "pair bigint, n double")
        .groupBy("pair")
        .sum("n")
        .toArrow()
    )
    bigrams = np.zeros((n_classes, n_classes))
    bigrams.put(*(column.to_numpy() for column in totals.columns))
    return bigrams


def _reassign_units(
    layout: ShardLayout,
    classes: np.ndarray,
    bigrams: np.ndarray,
    batches: BatchIterator,
) -> Iterator[BatchColumns]:
    """Yield one task's class reassignments, updating a task-local copy of the bigram counts after each move."""
    assignments, bigrams, n_classes = classes.copy(), bigrams.copy(), len(bigrams)

    def update_bigrams(
        class_id: int, out_counts: np.ndarray, in_counts: np.ndarray, self_count: float
    ) -> None:
        bigrams[class_id] += out_counts
        bigrams[:, class_id] += in_counts
        bigrams[class_id, class_id] += self_count

    for units, offsets, neighbour_ids, is_predecessor, counts in _decode_neighbour_rows(
        layout, batches
    ):
        is_self_loop = neighbour_ids == units[offsets_to_segment_ids(offsets)]
        # Halve the total because a unit that follows itself is counted as both successor and predecessor.
        self_counts = np.add.reduceat(counts * is_self_loop, offsets[:-1]) / 2
        bin_offsets = is_predecessor * n_classes
        weights = np.where(is_self_loop, 0.0, counts)
        for unit, span, self_count in zip(
            units.tolist(), map(slice, offsets, offsets[1:]), self_counts.tolist()
        ):
            if unit:
                histogram = np.bincount(
                    bin_offsets[span] + assignments[neighbour_ids[span]],
                    weights[span],
                    2 * n_classes,
                )
                out_counts, in_counts, source = (
                    histogram[:n_classes],
                    histogram[n_classes:],
                    int(assignments[unit]),
                )
                update_bigrams(source, -out_counts, -in_counts, -self_count)
                assignments[unit] = target = _best_class(
                    bigrams, out_counts, in_counts, self_count, source
                )
                update_bigrams(target, out_counts, in_counts, self_count)
    moved_units = np.flatnonzero(assignments != classes)
    yield moved_units, assignments[moved_units]


def _best_class(
    bigrams: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_count: float,
    current_class: int,
) -> int:
    """Return the class with the highest likelihood gain for a unit, preferring ``current_class`` on ties.

    The unit's counts must already have been subtracted from ``bigrams``.
    """
    out_classes = out_counts.nonzero()[0]
    in_classes = in_counts.nonzero()[0]
    diagonal = bigrams.diagonal()
    # Only these counts change for a candidate class: bigrams with the unit's neighbours, its diagonal entry, its total.
    old_counts = np.concatenate(
        [
            bigrams.T[out_classes],
            bigrams[in_classes],
            [diagonal, bigrams.sum(axis=1) + in_counts],
        ]
    )
    new_counts = (
        old_counts
        + np.concatenate(
            [
                out_counts[out_classes],
                in_counts[in_classes],
                [self_count, out_counts.sum() + self_count],
            ]
        )[:, None]
    )
    new_counts[-2] += out_counts + in_counts
    deltas = _x_log_x(new_counts) - _x_log_x(old_counts)
    deltas[
        np.arange(len(old_counts) - 2), np.concatenate([out_classes, in_classes])
    ] = 0
    gains = deltas[:-1].sum(axis=0) - 2 * deltas[-1]
    best = 1 + gains[1:].argmax()
    return best if gains[best] > gains[current_class] else current_class
