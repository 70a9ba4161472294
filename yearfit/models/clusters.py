"""K-means on z-scores, initialized from a sample and refined with Lloyd iterations on all rows until convergence."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from yearfit.operators.blocks import as_matrix, sum_blocks
from yearfit.operators.centroids import cluster_sums, nearest_centre, refine_centres
from yearfit.operators.moments import Moments, moments_of
from yearfit.operators.sampling import Reservoir, uniform_draw

_SAMPLE_ROWS = 4096
_RESTARTS = 2
# Over-seeding and then merging finds small, well-separated clusters that k seeds would miss.
_SEEDS_PER_CLUSTER = 5
# Stop once another iteration would reduce the sum of squared distances by less than this fraction.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Clustering:
    """A k-means model. Rows are assigned to the nearest of ``anchors``; ``centres`` are the resulting means."""

    stats: Moments
    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    label_means: np.ndarray

    @property
    def explained(self) -> float:
        """The between-cluster sum of squares, i.e. how much clustering reduces the sum of squared distances."""
        return self.sizes @ (self.centres**2).sum(axis=1)

    def assign(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's cluster and its distance to that cluster's centroid, for a block of raw features."""
        points = self.stats.z_scores(features)
        clusters = nearest_centre(points, self.anchors)
        return clusters, np.linalg.norm(points - self.centres[clusters], axis=1)


def fit_clusters(df: DataFrame, id_column: str, k: int, seed: int = 0) -> Clustering:
    """Fit ``k`` non-empty clusters to labelled rows. Raises ValueError given fewer than ``k`` distinct vectors."""
    stats = moments_of(df)
    if stats is None:
        raise ValueError(f"cannot form {k} clusters without rows")
    total_squares = (np.diag(stats.scatter)[:-1] / stats.deviations**2).sum()
    clustering = _lloyd_step(df, stats, _init_centroids(df, id_column, stats, k, seed))
    while True:
        prev_explained = clustering.explained
        clustering = _lloyd_step(df, stats, clustering.centres)
        next_gain = clustering.sizes @ (
            (clustering.centres - clustering.anchors) ** 2
        ).sum(axis=1)
        if (
            next_gain <= _TOLERANCE * (total_squares - clustering.explained)
            or clustering.explained <= prev_explained
        ):
            return clustering


def _sample_coreset(
    df: DataFrame, draw: Column, stats: Moments
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a lightweight coreset (Bachem et al., 2018) and return its z-scores and sample weights.

    Sampling probability grows with distance from the mean, because a few outliers can account for most of
    the squared distance and a uniform sample would miss them.
    """

    def compute_importance(points: np.ndarray) -> np.ndarray:
        return 1 + (points**2).mean(axis=1)

    def summarize(draws: np.ndarray, features: np.ndarray) -> Reservoir:
        points = stats.z_scores(features)
        return Reservoir.of(_SAMPLE_ROWS, draws / compute_importance(points), points)

    sample = sum_blocks(df.select(draw, "features"), summarize)
    cutoff = sample.draws.max() if stats.n > _SAMPLE_ROWS else 1.0
    return sample.vectors, 1 / np.minimum(
        compute_importance(sample.vectors) * cutoff, 1
    )


def _init_centroids(
    df: DataFrame, id_column: str, stats: Moments, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several runs on a sample. Each is the nearest centroid to some row."""
    points, weights = _sample_coreset(df, uniform_draw(seed, id_column), stats)
    if len(np.unique(points, axis=0)) < k:
        # Duplicates dominate the sample, so fetch distinct vectors from the full table.
        distinct_vectors = as_matrix(
            df.select("features").distinct().limit(k).toArrow()["features"]
        )
        if len(distinct_vectors) < k:
            raise ValueError(
                f"cannot form {k} clusters from {len(distinct_vectors)} different vectors"
            )
        points, weights = np.vstack(
            [points, stats.z_scores(distinct_vectors)]
        ), np.append(weights, np.ones(k))

    def compute_cost(centroids: np.ndarray) -> float:
        clusters = nearest_centre(points, centroids)
        return (
            weights @ ((points - centroids[clusters]) ** 2).sum(axis=1)
            if len(set(clusters)) == k
            else np.inf
        )

    rng, candidates = np.random.default_rng(seed), []
    for _ in range(_RESTARTS):
        seeds = _kmeans_plus_plus(points, weights, _SEEDS_PER_CLUSTER * k, rng)
        candidates.append(
            _merge_clusters_ward(
                *cluster_sums(
                    points, nearest_centre(points, seeds), len(seeds), weights
                ),
                k,
            )
        )
    return min(
        (
            refine_centres(points, candidate, 10, weights)
            for candidate in [*candidates, seeds[:k]]
        ),
        key=compute_cost,
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``count`` distinct seeds, each by weighted squared distance to the nearest seed (k-means++)."""
    seeds = []
    min_sq_distances = np.inf
    sampling_weights = weights
    while len(seeds) < count and sampling_weights.any():
        seeds.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        deltas = points - seeds[-1]
        min_sq_distances = np.minimum(
            min_sq_distances, np.einsum("ij,ij->i", deltas, deltas)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(seeds)


def _merge_clusters_ward(sizes: np.ndarray, sums: np.ndarray, k: int) -> np.ndarray:
    """Merge the lowest-cost pair of clusters (Ward linkage) until at most ``k`` remain; return their centroids."""
    sizes, sums = sizes[sizes > 0], sums[sizes > 0]
    while len(sizes) > k:
        centroids, (i, j) = sums / sizes[:, None], np.triu_indices(len(sizes), k=1)
        best = np.argmin(
            ((centroids[i] - centroids[j]) ** 2).sum(axis=1)
            / (1 / sizes[i] + 1 / sizes[j])
        )
        sizes[i[best]] += sizes[j[best]]
        sums[i[best]] += sums[j[best]]
        sizes = np.delete(sizes, j[best])
        sums = np.delete(sums, j[best], axis=0)
    return sums / sizes[:, None]


def _lloyd_step(df: DataFrame, stats: Moments, anchors: np.ndarray) -> Clustering:
    """Assign rows to the nearest anchor and compute cluster means. Empty clusters are reseeded at the farthest row."""

    def summarize(features: np.ndarray, labels: np.ndarray) -> tuple:
        points = stats.z_scores(features)
        clusters = nearest_centre(points, anchors)
        farthest = Reservoir.of(
            1, -np.linalg.norm(points - anchors[clusters], axis=1), points
        )
        return (
            *cluster_sums(np.column_stack([points, labels]), clusters, len(anchors)),
            farthest,
        )

    for _ in range(2 * len(anchors)):
        sizes, sums, farthest = sum_blocks(df.select("features", "label"), summarize)
        if sizes.all():
            means = sums / sizes[:, None]
            return Clustering(stats, anchors, means[:, :-1], sizes, means[:, -1])
        anchors = np.vstack(
            [np.delete(anchors, sizes.argmin(), axis=0), farthest.vectors]
        )
    raise ValueError(f"the vectors are too alike to form {len(anchors)} clusters")
