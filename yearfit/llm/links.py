"""Compute link counts and connected components for similar rows without materializing all pairs.

Equivalent rows, such as exact duplicates, share a ``profile`` key and are compared once, as a single ``node``
identified by their smallest id. Tasks compare blocks of nodes and emit partial link counts: for each linked node,
the number of rows it links to in that block and one node in the same component.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from yearfit.llm.batches import BatchColumns
from yearfit.operators.small import broadcast_if_small
from yearfit.session import checkpoint

LINK_COUNTS_SCHEMA = "node bigint, partner bigint, n_links bigint"

# Node tables up to this many rows (about 10 MB) are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_NODES = 250_000


class LinkAccumulator:
    """Accumulates links from streamed probe nodes to one block of indexed nodes. State does not grow with probes."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(
        self, probe_nodes: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
    ) -> BatchColumns:
        """Add a probe-by-indexed adjacency matrix and return the probes' link counts. Links must not be added twice."""
        has_links = adjacency.any(axis=1)
        adjacency = adjacency[has_links]
        self._links += copies[has_links] @ adjacency
        self._unite(adjacency)
        return (
            probe_nodes[has_links],
            self._nodes[self._roots[adjacency.argmax(axis=1)]],
            adjacency @ self._copies,
        )

    def hosts(self) -> BatchColumns:
        """Return the indexed nodes' link counts. Call after all probe nodes have been added."""
        has_links = self._links > 0
        return (
            self._nodes[has_links],
            self._nodes[self._roots[has_links]],
            self._links[has_links],
        )

    def _unite(self, adjacency: np.ndarray) -> None:
        """Merge the components of indexed nodes that link to the same probe node (union-find)."""
        probe_idx, node_idx = np.nonzero(adjacency)
        anchor_idx = adjacency.argmax(axis=1)[probe_idx]
        while (unmerged := self._roots[node_idx] != self._roots[anchor_idx]).any():
            node_idx = node_idx[unmerged]
            anchor_idx = anchor_idx[unmerged]
            root_pairs = self._roots[node_idx], self._roots[anchor_idx]
            np.minimum.at(self._roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while (self._roots != self._roots[self._roots]).any():
                self._roots = self._roots[self._roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map ``node, partner`` edges to ``node, root`` rows, where ``root`` is the smallest reachable node.

    Roots themselves are omitted. Each iteration makes every node's smallest neighbour its parent, shortcuts that edge
    to the grandparent, and moves the other edges to the parents (Liu and Tarjan, 2019). The edge count never grows
    and path lengths halve. Skew from high-degree nodes is handled by partial aggregation and, in the joins, by
    adaptive query execution. ``edges`` should be materialized.
    """
    arcs = edges.filter(col("node") != col("partner")).select(
        greatest("node", "partner").alias("high"), least("node", "partner").alias("low")
    )
    high_parent = col("parent")
    low_parent = coalesce("above", "low")
    n_arcs = arcs.count()
    is_tree_edge = col("low") == high_parent
    while True:
        parents = _broadcast_or_materialize(
            arcs.groupBy("high").agg(F.min("low").alias("parent")), n_arcs
        )
        with_parents = arcs.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        updated_arcs = with_parents.select(
            when(is_tree_edge, col("high"))
            .otherwise(greatest(high_parent, low_parent))
            .alias("high"),
            least(high_parent, low_parent).alias("low"),
            (~is_tree_edge | col("above").isNotNull()).alias("moved"),
        )
        arcs = checkpoint(updated_arcs.filter(col("high") != col("low")))
        n_arcs, n_updated = arcs.agg(count("*"), count_if("moved")).first()
        if not n_updated:
            return parents.toDF("node", "root")


def assign_components(
    members: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``. All three inputs should be materialized.

    ``members`` has ``id`` and ``profile``, which is null for rows excluded from matching. ``nodes`` has
    ``profile``, ``node`` and ``own_links``, the number of rows with the same profile that each member links to.
    """
    totals = _broadcast_or_materialize(
        link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        link_counts.count(),
    )
    node_stats = nodes.join(totals, "node", "left").join(
        connected_components(link_counts), "node", "left"
    )
    n_links = col("own_links") + coalesce("n_links", lit(0))
    root = coalesce("root", "node")
    linked = checkpoint(
        node_stats.filter(n_links > 0).select(
            "profile", n_links.alias("n_links"), root.alias("root")
        )
    )
    linked = broadcast_if_small(linked, MAX_BROADCAST_NODES)
    joined = members.filter(col("profile").isNotNull()).join(linked, "profile", "left")
    return (
        joined.unionByName(
            members.filter(col("profile").isNull()), allowMissingColumns=True
        )
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "component_id": coalesce("root", "id"),
            }
        )
        .drop("profile", "root")
    )


def _broadcast_or_materialize(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast an aggregate if its bound ``max_rows`` is small; else checkpoint it so AQE can split a skewed join."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_NODES else checkpoint(df)
