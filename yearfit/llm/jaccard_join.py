"""An exact self-join of documents on the Jaccard similarity of their word shingles, by a token-group matrix.

Similar documents are partitioned into *groups* of bounded size, and each group stores the union of its members'
tokens (Li, Yu and Koudas, 2021). A query's overlap with that union bounds its overlap with every member, so a
group is opened only for the queries whose bound reaches the threshold. How well the groups are chosen changes
the cost and never the result.

The matrix of tokens by groups is sparse and is never multiplied out. Two groups meet only if they share one of
their members' rarest tokens (prefix filtering, Xiao and others, 2008), so boilerplate brings none together.

Counting links means opening every two groups of a family of near copies. Components need less: in a crowded
family each group first meets a single other, and groups that this connects into one *clan* never meet again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from yearfit.llm.batches import (
    BatchIterator,
    BatchColumns,
    list_array,
    flatten_lists,
    map_batches,
    map_groups,
    lengths_to_offsets,
    offsets_to_segment_ids,
    text_or_empty,
)
from yearfit.llm.links import (
    MAX_BROADCAST_NODES,
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    assign_components,
    connected_components,
)
from yearfit.llm.shingles import find_shared_shingles
from yearfit.llm.tables import exclude_ids
from yearfit.operators.skew import salt_skewed_keys
from yearfit.operators.small import broadcast_if_small
from yearfit.session import checkpoint, scratch_space, write_table

# A group ends at this many members, or cells of members by tokens. A larger family becomes several groups.
GROUP_MEMBERS = 1024
MAX_GROUP_CELLS = 2**21

# A family of more different texts than this is crowded, and worth the extra pass that finds clans.
CROWDED_FAMILY = 16_384

# A group that visits many others is copied to about this many of them by one task.
_HOSTS_PER_SHARD = 256

_GROUP_PAYLOAD_COLUMNS = ("nodes", "sizes", "copies", "tokens", "cells")
_GROUP_SCHEMA = (
    "group bigint, clan bigint, nodes array<bigint>, sizes array<bigint>, copies array<bigint>, "
    "tokens array<bigint>, cells array<tinyint>, long_prefix array<bigint>, short_prefix array<bigint>"
)


def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """One row per document: its integer id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's set is its distinct runs of ``width`` words, split at ASCII white space with A-Z lower-cased; a
    shorter text is one shingle. Two documents link if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest id reachable by links, and ``n_links`` counts the direct ones. Without
    ``count_links`` that column is left out; the components are the same, and far cheaper for a huge family.

    A null, empty or blank text has no shingles and links with nothing; nor does a row with a null id. Texts count
    whole, however long. Repeated rows are copies of each other. Rows that repeat an id with another text are all
    answered, but may share that id's links. Other columns are ignored, and an empty table gives no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    share = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    with scratch_space(docs.sparkSession) as result:
        sets = checkpoint(
            find_shared_shingles(texts, width, share).withColumn(
                "profile", _profile_key()
            )
        )
        nodes = checkpoint(_nodes(sets, share))
        groups = checkpoint(_build_groups(nodes, share))
        if (
            count_links
            or nodes.groupBy("family")
            .count()
            .filter(col("count") > CROWDED_FAMILY)
            .isEmpty()
        ):
            tallies = _count_all_links(groups, share)
        else:
            tallies = _find_spanning_links(nodes, groups, share)
        classes = assign_components(
            sets.drop("shared"), nodes.select("profile", "node", "own_links"), tallies
        )
        report = classes.select(
            col("id").alias(id_column), "n_shingles", "component_id", "n_links"
        )
        return write_table(report if count_links else report.drop("n_links"), result)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with only the smallest id of each component of ``jaccard_classes``, and one row of a repeated id."""
    classes = jaccard_classes(
        docs, threshold, width, id_column, text_column, count_links=False
    )
    kept = exclude_ids(
        docs, classes.filter(col(id_column) != col("component_id")), id_column
    )
    rows_per_id = classes.groupBy(id_column).agg(count(id_column).alias("n_rows"))
    repeated = checkpoint(rows_per_id.filter(col("n_rows") > 1).select(id_column))
    if not repeated.count():
        return kept
    once_each = kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return exclude_ids(kept, repeated, id_column).unionByName(once_each)


@dataclass(frozen=True)
class _NodeGroup:
    """Member nodes, the sorted union of their tokens, and which member holds which token."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def read(cls, batches: BatchIterator) -> Iterator[Self]:
        for batch in batches:
            for row in zip(*(batch[name] for name in _GROUP_PAYLOAD_COLUMNS)):
                nodes, sizes, copies, tokens, cells = (
                    value.values.to_numpy() for value in row
                )
                holds = np.unpackbits(
                    cells.view(np.uint8), count=len(nodes) * len(tokens)
                ).reshape(len(nodes), -1)
                yield cls(nodes, sizes, copies, tokens, holds)

    def links(self, queries: Self, share: Fraction) -> np.ndarray:
        """Which of the ``queries``' members link with which of these."""
        linked = np.zeros((len(queries.nodes), len(self.nodes)), bool)
        _, theirs, ours = np.intersect1d(
            queries.tokens, self.tokens, assume_unique=True, return_indices=True
        )
        in_union = queries.holds[:, theirs]
        bound = in_union.sum(axis=1, dtype=np.int64)
        qualifies = _meets_threshold(
            bound, queries.sizes, np.maximum(bound, self.sizes.min()), share
        )
        if qualifies.any():
            overlap = in_union[qualifies].astype(float) @ self.holds[:, ours].T.astype(
                float
            )
            linked[qualifies] = _meets_threshold(
                overlap, queries.sizes[qualifies, None], self.sizes, share
            )
        return linked


def _meets_threshold(overlap, size, other_size, share: Fraction):
    """The link condition in whole numbers, for arrays and columns alike."""
    return (
        overlap * share.denominator >= (size + other_size - overlap) * share.numerator
    )


def _profile_key() -> Column:
    """Documents of one size with the same shared tokens are interchangeable: copies, or a filled-in template."""
    spelled = concat_ws(
        ",", col("n_shingles").cast("string"), col("shared").cast("array<string>")
    )
    return when(F.size("shared") > 0, unhex(md5(spelled)))


def _nodes(sets: DataFrame, share: Fraction) -> DataFrame:
    """One row per profile, with two min-hashes; similar sets tend to agree in them.

    The ``family`` ignores the rarest tokens, where near copies differ, so that edits do not splinter it.
    """
    size = col("n_shingles")
    copies = col("copies")
    links_with_itself = _meets_threshold(
        F.size("shared").cast("bigint"), size, size, share
    )
    n_common = least(F.ceil(size * float(share)).cast("int"), F.size("shared"))
    common = F.slice("shared", -n_common, n_common)
    return (
        sets.filter(col("profile").isNotNull())
        .groupBy("profile", "n_shingles")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            F.first("shared").alias("shared"),
        )
        .withColumns(
            {
                "own_links": when(links_with_itself, copies - 1).otherwise(0),
                "clan": lit(None).cast("bigint"),
                "family": array_min(transform(common, lambda token: xxhash64(token))),
                "branch": array_min(transform("shared", lambda token: F.hash(token))),
            }
        )
    )


def _build_groups(nodes: DataFrame, share: Fraction) -> DataFrame:
    """Partition the nodes into groups. Range partitioning spreads a huge family over many tasks."""
    order = ("family", "branch", "profile")
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("row", monotonically_increasing_id())
    return map_batches(
        numbered, partial(_pack_groups, share, GROUP_MEMBERS), _GROUP_SCHEMA
    )


def _pack_groups(
    share: Fraction, most: int, batches: BatchIterator
) -> Iterator[BatchColumns]:
    for batch in batches:
        nodes, sizes, copies = (
            batch[name].to_numpy() for name in ("node", "n_shingles", "copies")
        )
        tokens, offsets = flatten_lists(batch["shared"])
        sets = np.split(tokens, offsets[1:-1])
        families = list(zip(batch["clan"].to_pylist(), batch["family"].to_pylist()))
        names, rows = [], []
        for members in _split_families(families, sets, most):
            bounds = offsets[members.start : members.stop + 1]
            union, places = np.unique(
                tokens[bounds[0] : bounds[-1]], return_inverse=True
            )
            holds = np.zeros((len(bounds) - 1, len(union)), bool)
            holds[offsets_to_segment_ids(bounds), places] = True
            prefixes = [
                _prefix_filter_tokens(sets[members], sizes[members], part)
                for part in (share, 2 * share / (1 + share))
            ]
            cells = np.packbits(holds).view(np.int8)
            names.append(members.start)
            rows.append(
                [
                    nodes[members],
                    sizes[members],
                    copies[members],
                    union,
                    cells,
                    *prefixes,
                ]
            )
        yield batch["row"].take(names), batch["clan"].take(names), *map(
            _to_list_array, zip(*rows)
        )


def _split_families(
    families: list[tuple], sets: list[np.ndarray], most: int
) -> Iterator[slice]:
    start, union = 0, set()
    for row, tokens in enumerate(sets):
        members = row - start + 1
        is_full = (
            members > most or members * (len(union) + len(tokens)) > MAX_GROUP_CELLS
        )
        if row > start and (is_full or families[row] != families[start]):
            yield slice(start, row)
            start, union = row, set()
        union.update(tokens.tolist())
    yield slice(start, len(sets))


def _prefix_filter_tokens(
    sets: list[np.ndarray], sizes: np.ndarray, part: Fraction
) -> np.ndarray:
    """The rarest tokens of each set, so many that an overlap of ``part`` of its size must include one."""
    rarest = [
        tokens[: max(0, len(tokens) - ceil(part * size) + 1)]
        for tokens, size in zip(sets, sizes.tolist())
    ]
    return np.unique(np.concatenate(rarest))


def _to_list_array(arrays: tuple[np.ndarray, ...]) -> pa.Array:
    return list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def _count_all_links(groups: DataFrame, share: Fraction) -> DataFrame:
    """The stored tallies of every link, each counted once."""
    smaller, larger = _prefix_tokens(groups)
    return _tally(
        groups,
        _candidate_group_pairs(smaller.join(larger, "token")).join(groups, "group"),
        share,
    )


def _find_spanning_links(
    nodes: DataFrame, groups: DataFrame, share: Fraction
) -> DataFrame:
    """Stored tallies that connect whatever all links do. They leave out only links between members of one clan."""

    def tally(groups: DataFrame, meetings: DataFrame) -> DataFrame:
        visits, guests = salt_skewed_keys(
            checkpoint(meetings), groups, "group", xxhash64("host"), _HOSTS_PER_SHARD
        )
        return _tally(groups, visits.join(guests, ["group", "shard"]), share)

    first = tally(groups, _hub_group_pairs(groups))
    regrouped = checkpoint(
        _build_groups(checkpoint(_assign_clusters(nodes, first)), share)
    )
    return first.union(tally(regrouped, _cross_cluster_group_pairs(regrouped)))


def _assign_clusters(nodes: DataFrame, tallies: DataFrame) -> DataFrame:
    """Make each component of ``tallies`` that can fill a group a clan, and a family of its own."""
    roots = checkpoint(connected_components(tallies))
    large = checkpoint(
        roots.groupBy("root").count().filter(col("count") >= GROUP_MEMBERS)
    )
    members = roots.join(
        broadcast_if_small(large, MAX_BROADCAST_NODES), "root", "left_semi"
    )
    changes = {"clan": col("root"), "family": coalesce("root", "family")}
    return nodes.join(members, "node", "left").withColumns(changes).drop("root")


def _prefix_tokens(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each ``token`` of ``one`` group's short prefix, and each of an ``other`` group's long prefix.

    Of two linked sets, the smaller one's short prefix always meets the other's long prefix.
    """
    end = struct(F.size("nodes").alias("weight"), "group")
    return (
        groups.select(
            explode("short_prefix").alias("token"),
            end.alias("one"),
            col("clan").alias("own_clan"),
        ),
        groups.select(
            explode("long_prefix").alias("token"), end.alias("other"), "clan"
        ),
    )


def _candidate_group_pairs(matches: DataFrame) -> DataFrame:
    """Each pair of groups whose prefixes match, once: the lighter ``group`` visits the heavier ``host``."""
    return (
        matches.filter(col("one.group") != col("other.group"))
        .select(
            greatest("one", "other")["group"].alias("host"),
            least("one", "other")["group"].alias("group"),
        )
        .distinct()
    )


def _hub_group_pairs(groups: DataFrame) -> DataFrame:
    """At most one guest for each group: the heaviest of those that share the commonest token of its prefix."""
    smaller, larger = _prefix_tokens(groups)
    hubs = checkpoint(
        larger.groupBy("token")
        .agg(count("*").alias("n"), F.max("other").alias("hub"))
        .filter("n > 1")
    )
    guest = F.max(struct("n", "hub"))["hub"]["group"].alias("group")
    return (
        smaller.join(hubs, "token")
        .groupBy(col("one.group").alias("host"))
        .agg(guest)
        .filter("host != group")
    )


def _cross_cluster_group_pairs(groups: DataFrame) -> DataFrame:
    """``_meetings`` but for those within a clan. A token finds clans before groups, so such pairs are never made."""
    smaller, larger = _prefix_tokens(groups)
    holders = larger.select(struct("token", "clan").alias("holding"), "other")
    found = smaller.join(
        checkpoint(holders.select("holding").distinct()),
        col("token") == col("holding.token"),
    )
    is_kin = coalesce(col("own_clan") == col("holding.clan"), lit(False))
    return _candidate_group_pairs(found.filter(~is_kin).join(holders, "holding"))


def _tally(groups: DataFrame, guests: DataFrame, share: Fraction) -> DataFrame:
    """Open every group for its own members and for the ``guests`` that name it as their ``host``."""
    visits = guests.select("host", lit(True).alias("is_guest"), *_GROUP_PAYLOAD_COLUMNS)
    everyone = visits.union(groups.select("group", lit(False), *_GROUP_PAYLOAD_COLUMNS))
    return checkpoint(
        map_groups(
            everyone,
            "host",
            partial(_count_group_links, share),
            LINK_COUNTS_SCHEMA,
            ["is_guest"],
        )
    )


def _count_group_links(
    share: Fraction, batches: BatchIterator
) -> Iterator[BatchColumns]:
    """Tally a host group's links among its own members and with each of its guests."""
    visitors = _NodeGroup.read(batches)
    host = next(visitors)
    tally = LinkAccumulator(host.nodes, host.copies)
    if len(host.nodes) > 1:
        yield tally.add(host.nodes, host.copies, np.tril(host.links(host, share), -1))
    for guest in visitors:
        if (linked := host.links(guest, share)).any():
            yield tally.add(guest.nodes, guest.copies, linked)
    yield tally.hosts()
