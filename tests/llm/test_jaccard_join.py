"""Test the token-group Jaccard join against an all-pairs comparison, and connected components on a path graph."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_match, collect_rows
from tests.llm import brute_force, made_up
from yearfit.llm import jaccard_join, links, queries, queries_sql
from yearfit.llm.shingles import find_shared_shingles


def make_edge_case_texts() -> list:
    """Return texts covering loose clusters, a transitive chain, threshold ties, subsets, templates, duplicates and boilerplate."""
    base = made_up.random_text(120, 1)
    boilerplate = made_up.random_text(60, 2)
    template = made_up.random_text(44, 3)
    texts = [made_up.replace_random_words(base, seed % 6, seed) for seed in range(70)]
    chain = made_up.words(400, 4)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(made_up.words(104, 5)[:length]) for length in (104, 84, 83, 68, 67, 20)
    ]
    texts += [
        f"{boilerplate} {made_up.random_text(seed % 20, 100 + seed)}"
        for seed in range(60)
    ]
    texts += [
        f"{template} {made_up.random_text(length, 200 + seed)}"
        for length in (5, 6, 30)
        for seed in range(4)
    ]
    return [*texts, *[made_up.random_text(30, 6)] * 90, *made_up.EDGE_CASE_TEXTS * 2]


@pytest.mark.parametrize(
    ("percent", "width", "members", "broadcast"),
    [(80, 5, 1024, 10**5), (80, 5, 3, 10**5), (50, 2, 16, 0), (100, 5, 16, 0)],
)
def test_matches_all_pairs_comparison(
    spark, monkeypatch, percent, width, members, broadcast
):
    monkeypatch.setattr(links, "MAX_BROADCAST_NODES", broadcast)
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", members)
    texts = make_edge_case_texts()
    ids = random.Random(0).sample(range(-500, 2**40), len(texts))
    result_df = jaccard_join.jaccard_classes(
        made_up.documents(spark, texts, ids, partitions=5), percent / 100, width
    )
    assert_rows_match(
        result_df, brute_force.jaccard_classes(ids, texts, percent, width)
    )


def test_large_families_yield_same_components_without_link_counts(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(jaccard_join, "CROWDED_FAMILY", 0)
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(jaccard_join, "_HOSTS_PER_SHARD", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = make_edge_case_texts()
    ids = random.Random(0).sample(range(-500, 2**40), len(texts))
    result_df = jaccard_join.jaccard_classes(
        made_up.documents(spark, texts, ids), count_links=False
    )
    assert_rows_match(
        result_df, [row[:3] for row in brute_force.jaccard_classes(ids, texts)]
    )


def test_large_family_avoids_comparing_all_group_pairs(spark, monkeypatch):
    pair_counts = []
    original_tally = jaccard_join._tally
    monkeypatch.setattr(
        jaccard_join,
        "_tally",
        lambda *args: pair_counts.append(args[1].count()) or original_tally(*args),
    )
    monkeypatch.setattr(jaccard_join, "CROWDED_FAMILY", 1000)
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 8)
    base, n_groups = made_up.random_text(300, 1), 500
    docs = made_up.documents(
        spark,
        [made_up.replace_random_words(base, 3, seed) for seed in range(8 * n_groups)],
    )
    assert collect_rows(jaccard_join.drop_near_duplicates(docs).select("doc_id")) == [
        (0,)
    ]
    assert sum(pair_counts) < 4 * n_groups


def test_edits_shared_by_few_duplicates_do_not_fragment_family(spark):
    base = made_up.words(200, 1)
    threshold = Fraction(4, 5)
    variants = [
        [*base[:pos], word, *base[pos + 1 :]]
        for pos in range(200)
        for word in made_up.words(20, 2)
    ]
    docs = made_up.documents(spark, [" ".join(words) for words in variants] * 2).toDF(
        "id", "text"
    )
    nodes_df = jaccard_join._nodes(
        find_shared_shingles(docs, 5, threshold).withColumn(
            "profile", jaccard_join._profile_key()
        ),
        threshold,
    )
    assert nodes_df.select("family").distinct().count() <= 5


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.text_duplicates(spark, sample_dir),
        queries_sql.TEXT_DUPLICATES,
        sample_dir,
    )


def test_long_texts_are_not_truncated(spark):
    prefix = made_up.random_text(30_000, 1)
    suffix = made_up.random_text(20_000, 2)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {made_up.replace_random_words(suffix, 200, 3)}",
        f"{prefix} {made_up.random_text(20_000, 4)}",
    ]
    result_df = jaccard_join.jaccard_classes(made_up.documents(spark, texts))
    assert_rows_match(
        result_df, [(0, 49_996, 0, 1), (1, 49_996, 0, 1), (2, 49_996, 2, 0)]
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = made_up.random_text(100, 1)
    other_text = made_up.random_text(100, 2)
    rows = [
        (7, text),
        (3, made_up.replace_random_words(text, 1, 0)),
        (9, other_text),
        (9, other_text),
        (None, text),
        (4, None),
        (5, None),
    ]
    ids, texts = zip(*rows)
    assert_rows_match(
        jaccard_join.drop_near_duplicates(made_up.documents(spark, texts, ids)),
        rows[1:3] + rows[4:],
    )


def test_boilerplate_shingles_sort_last_and_unique_texts_are_pruned(spark):
    footer = made_up.random_text(14, 0)
    article = made_up.random_text(50, 1)
    texts = [f"{article} {footer}"] * 2 + [
        f"{made_up.random_text(50, seed)} {footer}" for seed in range(2, 40)
    ]
    docs = made_up.documents(spark, [*texts, footer]).toDF("id", "text")
    rows = sorted(collect_rows(find_shared_shingles(docs, 5, Fraction(4, 5))))
    assert [len(shared) for _, _, shared in rows] == [60, 60, *[0] * 38, 10]
    assert rows[0][2][-10:] == rows[-1][2]


@pytest.mark.parametrize("broadcast", [links.MAX_BROADCAST_NODES, 0])
def test_connected_components_on_path_and_star_graphs(
    spark, settings, monkeypatch, broadcast
):
    monkeypatch.setattr(links, "MAX_BROADCAST_NODES", broadcast)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    path_nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (500, 399),
        (900, 900),
    ]
    result_df = links.connected_components(
        spark.createDataFrame(edges, "node bigint, partner bigint")
    )
    assert_rows_match(
        result_df,
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in (*range(101, 400), 500)],
    )
