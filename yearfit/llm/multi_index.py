"""Near-duplicate detection for embeddings using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the two codes identify the vector's *home* cell in a
product grid. Every vector also probes its nearest cells in multi-sequence order, using as many probes as needed to
reach the target recall. A pair is a candidate if either vector probes the other's home cell.

Vectors are shuffled to cells as int8 codes, along with their quantisation error. This resolves nearly all pairs; the
few within the error bound of the threshold are verified at full precision, so no link is below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    md5,
    pmod,
    sequence,
    size,
    unhex,
    when,
    xxhash64,
)

from yearfit.llm.batches import (
    BatchIterator,
    BatchColumns,
    binary_array,
    list_array,
    map_batches,
    map_groups,
    to_byte_buffers,
)
from yearfit.llm.links import LINK_COUNTS_SCHEMA, LinkAccumulator, assign_components
from yearfit.operators.blocks import as_matrix, sum_blocks
from yearfit.operators.centroids import refine_centres
from yearfit.operators.sampling import uniform_draw
from yearfit.operators.small import broadcast_if_small, collect_bounded, table_from_rows
from yearfit.session import checkpoint, scratch_space, write_table

# Target number of vectors per cell, used to size the grid.
VECTORS_PER_CELL = 32

# Skewed cells are split into tiles of about this many indexed vectors (residents) and probe vectors (visitors).
TILE_RESIDENTS = 2048
TILE_VISITORS = 16_384

# Recall is measured by comparing this many sampled vectors with all vectors.
RECALL_SAMPLE_QUERIES = 1024

_ROWS_PER_BLOCK = 512
_MAX_WIDTHS = 4096


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half of the vectors, and the number of cells that each vector probes."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> Self:
        """Run k-means on each half of the vectors. ``sample`` should be in random order."""
        codebooks = []
        for half in _split_halves(sample):
            unique_idx = np.sort(np.unique(half.round(3), axis=0, return_index=True)[1])
            codebooks.append(
                refine_centres(half, half[unique_idx[:n_codewords]], steps=8)
            )
        return cls(tuple(codebooks))

    @property
    def n_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def nearest_cells(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells of each vector, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited one in some row of the
        grid. ``frontier`` holds the distances of those cells for every vector in the batch.
        """
        distances = [
            (codebook**2).sum(axis=1) - 2 * half @ codebook.T
            for half, codebook in zip(_split_halves(unit_vectors), self.codebooks)
        ]
        rows, columns = (
            np.argsort(values, axis=1, kind="stable")[:, :count] for values in distances
        )
        row_dists, column_dists = (
            np.take_along_axis(*pair, axis=1)
            for pair in zip(distances, (rows, columns))
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, np.intp)
        cells = np.empty((len(unit_vectors), count), np.int64)
        vector_idx = np.arange(len(unit_vectors))
        for step in range(count):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * len(self.codebooks[1])
                + columns[vector_idx, column]
            )
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )
        return cells

    def widened(self) -> Self:
        """Return a copy of the index with 20% more probes, capped at the number of cells."""
        return replace(self, probes=min(math.ceil(1.2 * self.probes), self.n_cells))


def embedding_classes(
    df: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.97,
    sample_size: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning each vector's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if the index finds the pair and their cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that row is kept. The codebooks are fitted on
    about ``sample_size`` vectors; all vectors are indexed. ``target_recall`` is met both for synthetic neighbours of
    that sample at exactly the threshold, and for the brute-force ground truth of a set of sampled queries.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null id. Only
    vectors of the same dimension are compared. Repeated rows count as exact duplicates. Rows that share an id but
    have different vectors are all returned, but may share that id's links. Other columns are ignored, and empty
    input produces empty output.
    """
    if not -1 <= threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "the threshold must be a cosine, and the target recall above 0 and at most 1"
        )
    spark, vector = df.sparkSession, col("vector")
    members = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    ).withColumn(
        "profile",
        when(
            col("id").isNotNull() & _is_valid_vector(vector),
            unhex(md5(vector.cast("string"))),
        ),
    )
    deduplicated = (
        members.filter(col("profile").isNotNull())
        .groupBy("profile")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    with scratch_space(spark) as output_path:
        nodes = checkpoint(
            deduplicated.withColumns(
                {"own_links": col("copies") - 1, "width": size(vector)}
            )
        )
        dim_counts = collect_bounded(
            nodes.groupBy("width").count().filter("count > 1"),
            _MAX_WIDTHS,
            "widths of vectors",
        )
        link_counts = table_from_rows(spark, LINK_COUNTS_SCHEMA, [])
        for dim, n_nodes in zip(*dim_counts.to_pydict().values()):
            same_dim_nodes = nodes.filter(col("width") == dim).select(
                "node", "copies", "vector"
            )
            index = build_index(
                same_dim_nodes, n_nodes, threshold, target_recall, sample_size
            )
            link_counts = link_counts.unionByName(
                _find_links(same_dim_nodes, index, threshold)
            )
        components = assign_components(
            members.drop("vector"),
            nodes.select("profile", "node", "own_links"),
            link_counts,
        )
        is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
        return write_table(
            components.select(
                col("id").alias(id_column), "n_links", "component_id", is_kept
            ),
            output_path,
        )


def build_index(
    nodes: DataFrame,
    n_nodes: int,
    threshold: float,
    target_recall: float,
    sample_size: int,
) -> MultiIndex:
    """Fit an index on materialized ``node, vector`` rows and add probes until it reaches ``target_recall``."""
    sample_df = nodes.withColumn("draw", uniform_draw(0, "node")).filter(
        col("draw") <= max(sample_size, 64) / n_nodes
    )
    sample_table = sample_df.toArrow().sort_by("draw")
    sample = _l2_normalize(as_matrix(sample_table["vector"]))
    index = MultiIndex.fit(
        sample, max(1, min(math.isqrt(n_nodes // VECTORS_PER_CELL), len(sample) // 8))
    )

    queries = sample[np.arange(2 * RECALL_SAMPLE_QUERIES) % len(sample)]
    neighbours = _random_vectors_at_cosine(queries, threshold)
    while index.probes < index.n_cells:
        query_cells, neighbour_cells = (
            index.nearest_cells(vectors, index.probes)
            for vectors in (queries, neighbours)
        )
        if (
            (query_cells == neighbour_cells[:, :1])
            | (neighbour_cells == query_cells[:, :1])
        ).any(axis=1).mean() >= target_recall:
            break
        index = index.widened()

    eval_set = (
        sample_table["node"].to_numpy()[:RECALL_SAMPLE_QUERIES],
        sample[:RECALL_SAMPLE_QUERIES],
    )
    while (
        index.probes < index.n_cells
        and measure_recall(nodes, index, *eval_set, threshold) < target_recall
    ):
        index = index.widened().widened()
    return index


def measure_recall(
    nodes: DataFrame,
    index: MultiIndex,
    query_ids: np.ndarray,
    queries: np.ndarray,
    threshold: float,
) -> float:
    """Return the mean per-query recall against a brute-force search of ``nodes``, or 1 if there are no true links."""
    query_cells = index.nearest_cells(queries, index.probes)

    def count_links(node_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        counts = np.zeros((2, len(queries)), np.int64)
        for start in range(0, len(node_ids), TILE_RESIDENTS):
            unit_vectors = _l2_normalize(vectors[start : start + TILE_RESIDENTS])
            is_link = (queries @ unit_vectors.T >= threshold) & (
                query_ids[:, None] != node_ids[start : start + TILE_RESIDENTS]
            )
            has_links = is_link.any(axis=0)
            cells = index.nearest_cells(unit_vectors[has_links], index.probes)
            is_retrieved = (
                _probe_mask(query_cells, cells[:, 0])
                | _probe_mask(cells, query_cells[:, 0]).T
            )
            counts += [
                is_link.sum(axis=1),
                (is_link[:, has_links] & is_retrieved).sum(axis=1),
            ]
        return counts

    n_true, n_retrieved = sum_blocks(nodes.select("node", "vector"), count_links)
    return (
        float((n_retrieved[n_true > 0] / n_true[n_true > 0]).mean())
        if n_true.any()
        else 1.0
    )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _split_halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split vectors in half. For odd dimensions both halves include the middle component, so neither is empty."""
    dim = vectors.shape[1]
    return vectors[:, : (dim + 1) // 2], vectors[:, dim // 2 :]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _random_vectors_at_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Generate a random neighbour of each vector at exactly this cosine similarity, the worst case for recall."""
    noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise


def _probe_mask(cells: np.ndarray, homes: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose entry (i, j) is true if ``cells[i]`` contains ``homes[j]``."""
    unique_homes, inverse = np.unique(homes, return_inverse=True)
    rows, columns = np.nonzero(np.isin(cells, unique_homes))
    mask = np.zeros((len(cells), len(unique_homes)), bool)
    mask[rows, np.searchsorted(unique_homes, cells[rows, columns])] = True
    return mask[:, inverse]


def _find_links(nodes: DataFrame, index: MultiIndex, threshold: float) -> DataFrame:
    """Find the links between nodes and return their materialized partial link counts."""
    schema = "node bigint, copies bigint, code binary, error double, home bigint, cells array<bigint>"
    encoded = checkpoint(map_batches(nodes, partial(_encode, index), schema))
    compared = checkpoint(
        map_groups(
            _assign_tiles(encoded),
            "tile",
            partial(_compare_tile, threshold),
            LINK_COUNTS_SCHEMA,
            ["is_visitor"],
        )
    )
    # A null count marks a pair that the quantised vectors could not resolve, so it needs exact verification.
    borderline_pairs = (
        compared.filter(col("n_links").isNull())
        .join(nodes, "node")
        .join(nodes.toDF("partner", "partner_copies", "partner_vector"), "partner")
    )
    verified = checkpoint(
        map_batches(
            borderline_pairs, partial(_verify_candidates, threshold), LINK_COUNTS_SCHEMA
        )
    )
    return compared.filter(col("n_links").isNotNull()).unionByName(verified)


def _encode(index: MultiIndex, batches: BatchIterator) -> Iterator[BatchColumns]:
    for batch in batches:
        for start in range(0, len(batch), TILE_RESIDENTS):
            block = batch[start : start + TILE_RESIDENTS]
            unit_vectors = _l2_normalize(as_matrix(block["vector"]))
            row_offsets = np.arange(len(block) + 1)
            codes = np.rint(
                unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
            )
            errors = np.linalg.norm(_l2_normalize(codes) - unit_vectors, axis=1) + 1e-12
            packed_codes = binary_array(
                codes.astype(np.int8).ravel(), row_offsets * unit_vectors.shape[1]
            )
            cells = index.nearest_cells(unit_vectors, index.probes)
            probed_cells = list_array(cells.ravel(), row_offsets * index.probes)
            yield block["node"], block["copies"], packed_codes, errors, cells[
                :, 0
            ], probed_cells


def _assign_tiles(encoded: DataFrame) -> DataFrame:
    """Salt each cell into tiles so that every (indexed, probe) pair of its vectors appears in exactly one tile."""
    indexed = encoded.withColumns({"cell": col("home"), "is_visitor": lit(False)})
    probes = encoded.withColumn("cell", explode("cells"))
    probes = probes.withColumns({"cells": lit(None), "is_visitor": lit(True)})
    combined = indexed.unionByName(probes)
    is_probe = col("is_visitor")
    splits = combined.groupBy("cell").agg(
        ceil(count_if(~is_probe) / TILE_RESIDENTS).alias("rows"),
        ceil(count_if(is_probe) / TILE_VISITORS).alias("columns"),
    )
    skewed_cells = checkpoint(splits.filter(col("rows") * col("columns") > 1))
    n_rows, n_columns = (coalesce(name, lit(1)) for name in ("rows", "columns"))
    salt = pmod(xxhash64("node"), when(is_probe, n_columns).otherwise(n_rows))
    replica = col("other")
    tile_idx = when(is_probe, replica * n_columns + salt).otherwise(
        salt * n_columns + replica
    )
    return (
        combined.join(broadcast_if_small(skewed_cells, 10**6), "cell", "left")
        .withColumn(
            "other",
            explode(sequence(lit(0), when(is_probe, n_rows).otherwise(n_columns) - 1)),
        )
        .select(
            xxhash64("cell", tile_idx).alias("tile"), "is_visitor", *encoded.columns
        )
    )


def _decode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    codes = (
        to_byte_buffers(batch["code"])[0]
        .view(np.int8)
        .reshape(len(batch), -1)
        .astype(float)
    )
    codes /= np.sqrt(np.einsum("ij,ij->i", codes, codes))[:, None]
    return *(batch[name].to_numpy() for name in ("node", "copies", "error")), codes


def _compare_tile(threshold: float, batches: BatchIterator) -> Iterator[BatchColumns]:
    """Count one tile's links. Indexed rows must come first. Mutual probes count once, where the lower id probes."""
    indexed_batches, accumulator = [], None
    for batch in batches:
        n_indexed = batch["is_visitor"].false_count
        indexed_batches += [batch[:n_indexed]] if n_indexed else []
        for start in range(
            n_indexed, len(batch) if indexed_batches else 0, _ROWS_PER_BLOCK
        ):
            if accumulator is None:
                indexed = pa.concat_batches(indexed_batches)
                indexed_ids, indexed_copies, indexed_errors, indexed_vectors = (
                    _decode_batch(indexed)
                )
                accumulator = LinkAccumulator(indexed_ids, indexed_copies)
            probes = batch[start : start + _ROWS_PER_BLOCK]
            probe_ids, probe_copies, probe_errors, probe_vectors = _decode_batch(probes)
            margin = probe_vectors @ indexed_vectors.T - threshold
            error_bound = probe_errors[:, None] + indexed_errors
            is_candidate = (margin >= -error_bound) & (
                probe_ids[:, None] != indexed_ids
            )
            if is_candidate.any():
                is_mutual = _probe_mask(
                    as_matrix(indexed["cells"]), probes["home"].to_numpy()
                ).T
                is_candidate &= ~is_mutual | (probe_ids[:, None] < indexed_ids)
                yield accumulator.add(
                    probe_ids, probe_copies, is_candidate & (margin >= error_bound)
                )
                probe_rows, indexed_rows = np.nonzero(
                    is_candidate & (margin < error_bound)
                )
                yield probe_ids[probe_rows], indexed_ids[indexed_rows], pa.nulls(
                    len(probe_rows)
                )
    if accumulator:
        yield accumulator.hosts()


def _verify_candidates(
    threshold: float, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for batch in batches:
        left, right = (
            _rescale(as_matrix(batch[name])) for name in ("vector", "partner_vector")
        )
        cosines = (left * right).sum(axis=1) / np.sqrt(
            (left**2).sum(axis=1) * (right**2).sum(axis=1)
        )
        matches = batch.filter(cosines >= threshold)
        yield matches["node"], matches["partner"], matches["partner_copies"]
        yield matches["partner"], matches["node"], matches["copies"]
