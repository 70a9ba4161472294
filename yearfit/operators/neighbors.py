"""Approximate nearest neighbour search by recursive partitioning.

The corpus is partitioned into cells around centroids learnt from a sample, and each query probes its nearest cells.
The number of probes is calibrated on sampled queries to meet a target recall: a few percent of all pairs are compared
for clustered data, and over half for uniform high-dimensional data. A cell that is too large for one task is split
recursively and, as a last resort, salted, so the work per task is bounded.

Queries are shuffled to their cells as half-precision codes. Full vectors are joined only to rerank the candidates.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from yearfit.operators.blocks import (
    arrow_schema,
    as_matrix,
    block_udf,
    sum_blocks,
    to_block,
    to_numpy,
)
from yearfit.operators.centroids import (
    nearest_centre,
    nearest_k_centres,
    refine_centres,
)
from yearfit.operators.moments import Moments
from yearfit.operators.ordering import top_k_per_group
from yearfit.operators.sampling import Reservoir, sample_matrix, uniform_draw
from yearfit.operators.skew import salt_skewed_keys
from yearfit.operators.small import table_from_columns
from yearfit.session import checkpoint

# Maximum number of corpus rows and of queries that one task holds.
MAX_CELL_ROWS = 32_768
MAX_QUERIES_PER_CELL = 8_192

# Fraction of true neighbours that may be missed. Each partitioning level but the last uses half the remaining budget.
_TARGET_MISS_RATE = 0.13
# Extra candidates kept per query, because quantising the query can change their order.
_EXTRA_CANDIDATES = 2
_CALIBRATION_QUERIES = 256
# n rows are partitioned into about sqrt(n) cells, capped at 1,024, with centroids learnt from 64 samples per cell.
_SAMPLES_PER_CELL = 64
_MAX_SAMPLE = 1024 * _SAMPLES_PER_CELL
# A cell id is its parent's id followed by 11 more bits, so four levels and a salt fit in a bigint.
_BITS_PER_LEVEL = 11
_FIRST_CELL = 1 << _BITS_PER_LEVEL
_MAX_LEVELS = 4
_SALT_BITS = 18

_NEIGHBOR_LISTS_SCHEMA = "distance array<float>, neighbor_id array<bigint>"


@dataclass(frozen=True)
class _TopKCandidates:
    """Running top ``k`` neighbours of each calibration query, as matrices of distances, ids and cells."""

    k: int
    columns: tuple[np.ndarray, ...]

    def __add__(self, other: Self) -> Self:
        distances, ids, *rest = map(np.hstack, zip(self.columns, other.columns))
        top_k = np.lexsort((ids, distances))[:, : self.k]
        return _TopKCandidates(
            self.k,
            tuple(
                np.take_along_axis(c, top_k, axis=1) for c in (distances, ids, *rest)
            ),
        )


@dataclass(frozen=True)
class NeighborSearch:
    """Finds ``k`` neighbours by Euclidean distance between z-scores; ``stats`` holds the moments of the corpus."""

    stats: Moments
    k: int
    seed: int = 0

    def run(self, corpus: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``id, neighbors`` for each query, with ``k`` corpus rows, or all of them if there are fewer.

        Both inputs need a unique ``id`` and ``features``; the corpus also needs an integer ``label``.
        ``neighbors`` holds ``distance, neighbor_id, neighbor_label`` structs in ascending order.
        """
        corpus = corpus.select("id", "label", "features")
        queries = queries.select("id", "features")
        merged = sort_array(
            flatten(collect_list(arrays_zip("distance", "neighbor_id")))
        )
        top_ids = explode(
            F.slice(merged, 1, self.k + _EXTRA_CANDIDATES)["neighbor_id"]
        ).alias("neighbor_id")
        candidates = checkpoint(
            self._candidates(corpus.drop("label"), queries).groupBy("id").agg(top_ids)
        )
        lookup = corpus.toDF("neighbor_id", "neighbor_label", "neighbor")
        candidates, lookup = salt_skewed_keys(
            candidates, lookup, "neighbor_id", xxhash64("id"), MAX_QUERIES_PER_CELL
        )
        distance_udf = block_udf(
            lambda a, b: np.linalg.norm((a - b) / self.stats.deviations, axis=1),
            "double",
        )
        pairs = candidates.join(lookup, ["neighbor_id", "shard"]).join(queries, "id")
        ranked = sort_array(
            collect_list(struct("distance", "neighbor_id", "neighbor_label"))
        )
        scored_pairs = pairs.withColumn(
            "distance", distance_udf("features", "neighbor")
        )
        return scored_pairs.groupBy("id").agg(
            F.slice(ranked, 1, self.k).alias("neighbors")
        )

    def _candidates(self, corpus: DataFrame, queries: DataFrame) -> DataFrame:
        """Return one list of candidate neighbours per query and probed cell."""
        spark = corpus.sparkSession
        keyed_queries = queries.select(uniform_draw(self.seed, "id"), "features")
        reservoir = sum_blocks(
            keyed_queries,
            lambda keys, features: Reservoir.of(_CALIBRATION_QUERIES, keys, features),
        )
        if reservoir is None:
            return table_from_columns(
                spark, f"id bigint, {_NEIGHBOR_LISTS_SCHEMA}", [], [], []
            )
        sample_size = min(_SAMPLES_PER_CELL * math.sqrt(self.stats.n), _MAX_SAMPLE)
        centres = self._learn_centres(
            sample_matrix(corpus, "features", self.stats.n, sample_size, self.seed)
        )
        sizes, ground_truth = self._measure(corpus, centres, reservoir.vectors)
        oversized = table_from_columns(
            spark,
            "cell bigint, count bigint",
            _FIRST_CELL + np.arange(len(sizes)),
            sizes,
        )
        oversized = oversized.where(col("count") > MAX_CELL_ROWS)
        miss_rate = (
            _TARGET_MISS_RATE / 2 if sizes.max() > MAX_CELL_ROWS else _TARGET_MISS_RATE
        )
        probes = self._probes_needed(
            reservoir.vectors, centres, ground_truth.columns[-1], miss_rate
        )

        results, queries = self._answer_repeated(
            queries, reservoir.vectors, ground_truth
        )
        index_df = corpus.withColumn("cell", self._first_cells(centres, None))
        encoded_df = queries.withColumn(
            "code", block_udf(self._encode, "array<smallint>")("features")
        )
        probe_df = encoded_df.withColumn(
            "cell", self._first_cells(centres, probes)
        ).drop("features")
        for level in range(1, _MAX_LEVELS + 1):
            if oversized.isEmpty():
                break
            results.append(
                self._search(
                    *(
                        df.join(oversized, "cell", "left_anti")
                        for df in (index_df, probe_df)
                    )
                )
            )
            if level == _MAX_LEVELS:
                index_df, probe_df = _salt_skewed_cells(index_df, probe_df, oversized)
                break
            dfs_to_split = (
                df.join(oversized, "cell", "left_semi") for df in (index_df, probe_df)
            )
            index_df, probe_df = self._divide(*dfs_to_split, miss_rate / 2**level)
            oversized = checkpoint(
                index_df.groupBy("cell").count().where(col("count") > MAX_CELL_ROWS)
            )
        return reduce(DataFrame.unionByName, results, self._search(index_df, probe_df))

    def _learn_centres(self, sample: np.ndarray) -> np.ndarray:
        points = self.stats.z_scores(sample)
        rng = np.random.default_rng(self.seed)
        initial_centres = rng.choice(
            points, max(len(points) // _SAMPLES_PER_CELL, 1), replace=False
        )
        centres = refine_centres(points, np.unique(initial_centres, axis=0), steps=4)
        # Dropping a centroid only grows the other cells, so every remaining cell can still supply k neighbours.
        sizes = np.bincount(nearest_centre(points, centres), minlength=len(centres))
        return centres[sizes >= min(2 * self.k, sizes.max())]

    def _measure(
        self, corpus: DataFrame, centres: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, _TopKCandidates]:
        """Compute the cell sizes and the calibration queries' exact neighbours in one scan of the corpus."""

        def summarize(
            ids: np.ndarray, features: np.ndarray
        ) -> tuple[np.ndarray, _TopKCandidates]:
            cells = self._route(features, centres, None).ravel()
            distances, nearest = self._nearest(queries, features)
            top_k = _TopKCandidates(self.k, (distances, ids[nearest], cells[nearest]))
            return np.bincount(cells, minlength=len(centres)), top_k

        return sum_blocks(corpus, summarize)

    def _probes_needed(
        self,
        queries: np.ndarray,
        centres: np.ndarray,
        true_cells: np.ndarray,
        miss_rate: float,
    ) -> int:
        """Return how many cells the calibration queries must probe to reach a recall of ``1 - miss_rate``."""
        cell_ranks = np.argsort(self._route(queries, centres, len(centres)), axis=1)
        true_cell_ranks = np.take_along_axis(cell_ranks, true_cells, axis=1)
        return int(np.quantile(true_cell_ranks, 1 - miss_rate, method="higher")) + 1

    @staticmethod
    def _answer_repeated(
        queries: DataFrame, sample: np.ndarray, ground_truth: _TopKCandidates
    ) -> tuple[list, DataFrame]:
        """Return exact neighbours for vectors duplicated in the calibration sample, and the remaining queries.

        Such a vector accounts for a large share of the queries, so a single miss would affect all of them.
        """
        _, first_indices, counts = np.unique(
            sample, axis=0, return_index=True, return_counts=True
        )
        if counts.max() == 1:
            return [], queries
        distances, ids, _ = ground_truth.columns
        columns = [
            list(column[first_indices[counts > 1]])
            for column in (sample, distances.astype(np.float32), ids)
        ]
        schema = f"features array<double>, {_NEIGHBOR_LISTS_SCHEMA}"
        exact_df = broadcast(table_from_columns(queries.sparkSession, schema, *columns))
        return [queries.join(exact_df, "features").drop("features")], queries.join(
            exact_df, "features", "left_anti"
        )

    def _first_cells(self, centres: np.ndarray, probes: int | None) -> Column:
        route_udf = block_udf(
            lambda features: _FIRST_CELL + self._route(features, centres, probes),
            "array<smallint>",
        )
        return explode(route_udf("features").cast("array<bigint>"))

    def _divide(
        self, index_df: DataFrame, probe_df: DataFrame, miss_rate: float
    ) -> tuple[DataFrame, DataFrame]:
        """Split the given cells and reassign their corpus rows and queries to the child cells."""
        # Centroids cannot separate duplicate vectors, but only the k with the lowest ids are ever needed.
        index_df = checkpoint(
            top_k_per_group(index_df, "features", ["id"], self.k).drop("rank")
        )
        cell_size = count("*")
        sample_rate = (
            least(_SAMPLES_PER_CELL * sqrt(cell_size), lit(_MAX_SAMPLE)) / cell_size
        )
        rates_df = checkpoint(index_df.groupBy("cell").agg(sample_rate.alias("rate")))
        sample_df = index_df.join(rates_df, "cell").where(
            uniform_draw(self.seed, "cell", "id") <= col("rate")
        )
        schema = "cell bigint, centres array<double>, probes int"
        output_schema = arrow_schema(schema)

        def fit_split(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            sample = as_matrix(table.sort_by("id")["features"])
            centres, probes = self._learn_centres(sample), 1
            if len(centres) > 1:
                # Neighbours are farther apart in a sample than in the full cell, so this estimate is conservative.
                queries = np.random.default_rng(self.seed).permutation(sample)[
                    :_CALIBRATION_QUERIES
                ]
                nearest = nearest_k_centres(
                    self.stats.z_scores(queries),
                    self.stats.z_scores(sample),
                    self.k + 1,
                )[:, 1:]
                true_cells = self._route(sample, centres, None).ravel()[nearest]
                probes = self._probes_needed(queries, centres, true_cells, miss_rate)
            return pa.table(
                to_block([[key[0].as_py()], [centres.ravel()], [probes]], output_schema)
            )

        splits_df = checkpoint(
            sample_df.groupBy("cell").applyInArrow(fit_split, schema)
        )
        return self._descend(
            index_df, splits_df.withColumn("probes", lit(0))
        ), self._descend(probe_df, splits_df)

    def _descend(self, df: DataFrame, splits_df: DataFrame) -> DataFrame:
        """Reassign each row to its nearest child cell, or to the nearest ``probes`` of them if that is non-zero."""
        schema = "cell bigint, id bigint, parts array<smallint>"
        output_schema = arrow_schema(schema)

        def route_shard(shard: pa.Table, split: pa.Table) -> pa.Table:
            if not shard.num_rows:
                return output_schema.empty_table()
            cells, ids = to_numpy(shard.select(["cell", "id"]))
            centres, (probes,) = to_numpy(split.select(["centres", "probes"]))
            child_cells = self._route(
                self._vectors(shard), centres.reshape(-1, self.stats.width), probes
            )
            return pa.table(to_block([cells, ids, child_cells], output_schema))

        assignments_df = _cogroup_by_cell(df, splits_df).applyInArrow(
            route_shard, schema
        )
        routed = df.join(assignments_df, ["cell", "id"]).withColumn(
            "part", explode("parts")
        )
        return checkpoint(
            routed.withColumn("cell", shiftleft("cell", _BITS_PER_LEVEL) + col("part"))[
                df.columns
            ]
        )

    def _search(self, index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        """Return the ``k`` nearest corpus rows and their approximate distances for each query and probed cell."""
        schema = f"id bigint, {_NEIGHBOR_LISTS_SCHEMA}"
        output_schema = arrow_schema(schema)

        def search_cell(queries: pa.Table, corpus: pa.Table) -> pa.Table:
            if not queries.num_rows or not corpus.num_rows:
                return output_schema.empty_table()
            ids, features = to_numpy(corpus.sort_by("id").select(["id", "features"]))
            distances, nearest = self._nearest(self._vectors(queries), features)
            return pa.table(
                to_block(
                    [
                        queries["id"].to_numpy(),
                        distances.astype(np.float32),
                        ids[nearest],
                    ],
                    output_schema,
                )
            )

        return _cogroup_by_cell(probe_df, index_df).applyInArrow(search_cell, schema)

    def _encode(self, features: np.ndarray) -> np.ndarray:
        """Quantise z-scores to float16, stored as int16. Out-of-range vectors are scaled down, preserving direction."""
        points = self.stats.z_scores(features)
        scale = np.maximum(np.abs(points).max(axis=1, keepdims=True) / 2**15, 1)
        return (points / scale).astype(np.float16).view(np.int16)

    def _vectors(self, table: pa.Table) -> np.ndarray:
        if "features" in table.column_names:
            return as_matrix(table["features"])
        return (
            as_matrix(table["code"]).view(np.float16) * self.stats.deviations
            + self.stats.feature_means
        )

    def _route(
        self, features: np.ndarray, centres: np.ndarray, probes: int | None
    ) -> np.ndarray:
        """Return a matrix of each row's ``probes`` nearest centroid indices, or just the nearest if None or 0."""
        points = self.stats.z_scores(features)
        return (
            nearest_k_centres(points, centres, probes)
            if probes
            else nearest_centre(points, centres)[:, None]
        )

    def _nearest(
        self, queries: np.ndarray, corpus: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact distances and the indices of the ``k`` nearest corpus vectors for each query."""
        queries, corpus = self.stats.z_scores(queries), self.stats.z_scores(corpus)
        nearest = nearest_k_centres(queries, corpus, self.k)
        return (
            np.column_stack(
                [
                    np.linalg.norm(queries - corpus[column], axis=1)
                    for column in nearest.T
                ]
            ),
            nearest,
        )


def _salt_skewed_cells(
    index_df: DataFrame, probe_df: DataFrame, oversized: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the corpus rows of cells that are still oversized, and replicate their queries to every salt value."""
    n_salts = ceil(col("count") / MAX_CELL_ROWS)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.join(oversized, "cell").withColumn("part", salt)
        return salted_df.withColumn(
            "cell", shiftleft("cell", _SALT_BITS) + col("part")
        )[df.columns]

    return add_salt(index_df, pmod(xxhash64("id"), n_salts)), add_salt(
        probe_df, explode(sequence(lit(0), n_salts - 1))
    )


def _cogroup_by_cell(left_df: DataFrame, right_df: DataFrame) -> PandasCogroupedOps:
    """Cogroup bounded shards of each cell in ``left_df`` with all of that cell's rows in ``right_df``."""
    left_df, right_df = salt_skewed_keys(
        left_df, right_df, "cell", xxhash64("id"), MAX_QUERIES_PER_CELL
    )
    return left_df.groupBy("cell", "shard").cogroup(right_df.groupBy("cell", "shard"))
