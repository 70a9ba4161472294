"""Test the inverted multi-index against brute-force search."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_match, collect_rows
from tests.llm import brute_force
from yearfit.llm import multi_index
from yearfit.llm.multi_index import MultiIndex, embedding_classes


def embeddings(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(unit_vectors, cosines, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


def test_cells_are_probed_nearest_first():
    points = unit(np.random.default_rng(0).normal(size=(300, 8)))
    index = MultiIndex.fit(points, 6)
    centroids = np.array(
        [
            np.append(first, second)
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    cells_by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_probes in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(points, n_probes), cells_by_distance[:, :n_probes]
        )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(3000, 64)))
    cosines = np.concatenate(
        [0.9 + 10 ** rng.uniform(-9, -2, 1500), 0.9 - 10 ** rng.uniform(-9, -2, 1500)]
    )
    vectors = np.vstack([base, rotate_to_cosines(base, cosines, rng) * 7])
    n_links = np.array(
        [
            row[1]
            for row in sorted(
                collect_rows(embedding_classes(embeddings(spark, vectors)))
            )
        ]
    )
    assert np.array_equal(n_links[:3000], n_links[3000:]) and n_links.max() == 1
    assert n_links[:1500].mean() >= 0.95 and not n_links[1500:3000].any()


def test_search_probes_small_fraction_of_cells(spark):
    nodes_df = embeddings(
        spark, np.random.default_rng(2).normal(size=(12_800, 32))
    ).toDF("node", "vector")
    index = multi_index.build_index(nodes_df, 12_800, 0.9, 0.97, sample_size=4000)
    assert index.n_cells == 400 and index.probes <= 40


@pytest.mark.parametrize("tile", [multi_index.TILE_RESIDENTS, 40])
def test_link_counts_are_exact_for_dense_clusters_of_near_and_exact_duplicates(
    spark, monkeypatch, tile
):
    monkeypatch.setattr(multi_index, "TILE_RESIDENTS", tile)
    monkeypatch.setattr(multi_index, "TILE_VISITORS", 2 * tile)
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(500, 33)))
    near_duplicates = rotate_to_cosines(base[[0] * 300], rng.uniform(0.92, 1, 300), rng)
    vectors = np.vstack([base, near_duplicates, near_duplicates[:20], base[[1] * 200]])
    ids = rng.permutation(len(vectors)).tolist()
    expected = brute_force.classes(ids, vectors @ vectors.T >= 0.9)
    result_df = embedding_classes(embeddings(spark, vectors, ids), target_recall=1.0)
    assert_rows_match(
        result_df,
        [
            (vec_id, n_links, root, vec_id == root)
            for vec_id, (root, n_links) in zip(ids, expected)
        ],
    )


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        *[[1.0, None], [nan, 1.0]] * 2,
        [inf, 1.0],
        [-1.0, -2.0],
    ]
    similar = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-320, 2e-320],
        [3.0],
        [4.0],
        [1.0, 2.0, 0.0],
    ]
    ids = [*range(16), 15, None]
    result_df = embedding_classes(
        embeddings(spark, [*singletons, *similar, similar[-1], similar[0]], ids)
    )
    linked_rows = [
        (10, 2, 10),
        (11, 2, 10),
        (12, 2, 10),
        (13, 1, 13),
        (14, 1, 13),
        (15, 1, 15),
        (15, 1, 15),
    ]
    expected = [(vec_id, 0, vec_id) for vec_id in [*range(10), None]] + linked_rows
    assert_rows_match(result_df, [(*row, row[0] == row[2]) for row in expected])
