"""Nearest-centre operations on a block of points, shared by clustering and nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

# Target number of distances to hold in memory at once.
_TILE_SIZE = 2**19


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre.

    Near ties resolve to the lowest index, so rounding error cannot assign identical points to different centres.
    """
    tolerance = 1e-12 * centres.var(axis=0).sum()
    tiles = _relative_distances(points, centres)
    return np.concatenate(
        [
            (tile <= tile.min(axis=1, keepdims=True) + tolerance).argmax(axis=1)
            for tile in tiles
        ]
    )


def nearest_k_centres(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest centres for each point, sorted by ascending distance."""
    k, indices = min(k, len(centres)), []
    for tile in _relative_distances(points, centres):
        nearest = np.argpartition(tile, k - 1, axis=1)[:, :k]
        indices.append(
            np.take_along_axis(
                nearest,
                np.take_along_axis(tile, nearest, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.concatenate(indices)


def cluster_sums(
    points: np.ndarray,
    cluster_ids: np.ndarray,
    k: int,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the points in each of ``k`` clusters, optionally weighted."""
    columns = np.ascontiguousarray(points.T if weights is None else points.T * weights)
    sums = [np.bincount(cluster_ids, column, minlength=k) for column in columns]
    return np.bincount(cluster_ids, weights, minlength=k), np.column_stack(sums)


def refine_centres(
    points: np.ndarray,
    centres: np.ndarray,
    steps: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Run up to ``steps`` iterations of Lloyd's algorithm, stopping before any would produce an empty cluster."""
    last_valid_centres = centres
    for _ in range(steps + 1):
        sizes, sums = cluster_sums(
            points, nearest_centre(points, centres), len(centres), weights
        )
        if not sizes.all():
            break
        last_valid_centres = centres
        centres = sums / sizes[:, None]
    return last_valid_centres


def _relative_distances(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tiles of squared point-to-centre distances, omitting a constant term per point."""
    origin = centres.mean(axis=0)
    shifted_centres = centres - origin
    cross_term_coefs = -2 * shifted_centres.T
    squared_norms = (shifted_centres**2).sum(axis=1)
    rows_per_tile = max(_TILE_SIZE // len(centres), 64)
    for start in range(0, len(points), rows_per_tile):
        tile = (points[start : start + rows_per_tile] - origin) @ cross_term_coefs
        tile += squared_norms
        yield tile
