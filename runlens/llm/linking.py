"""Cluster similar documents within groups of any size, without materializing all pairs.

Only connectivity matters, so each task returns a spanning forest and skips comparisons between
documents it has already connected. A group too large for one task is hash-partitioned into blocks,
with its lowest-id member replicated to each, which connects a group of near-duplicates in linear
time. Members left outside the group's main component are then compared against every block, so the
result always equals that of an all-pairs comparison within each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import join_with_auto_broadcast
from runlens.llm.tasks import map_rows
from runlens.operators.components import connected_components, relabel
from runlens.operators.frames import lookup
from runlens.scratch import ScratchDir

# Takes a member index and candidate indices, and returns the candidates similar to that member.
Matcher = Callable[[int, list[int]], Iterable[int]]

_TILE_KEYS = ("group", "low", "high")


def find_connected_components(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: Callable[[Sequence[bytes]], Matcher],
    block_weight: int,
) -> DataFrame:
    """Return each linked document as ``node`` with its ``component``, one of the linked ids.

    ``members`` has ``group``, ``doc_id`` and ``weight``, and ``payloads`` has one ``payload`` per
    ``doc_id``. ``matcher_factory`` receives the payloads of at most two blocks, each weighing about
    ``block_weight``, and returns a matcher that decides which are similar.
    """
    with ScratchDir(members.sparkSession) as scratch:

        def compute_edges(tiles: DataFrame) -> DataFrame:
            assignments = scratch.keep(tiles.select(*_TILE_KEYS, "doc_id", "label"))
            return scratch.keep(
                _find_tile_edges(
                    join_with_auto_broadcast(payloads, assignments, "doc_id", "inner"),
                    matcher_factory,
                )
            )

        members = scratch.keep(members)
        groups = members.groupBy("group").agg(
            F.min("doc_id").alias("first"),
            F.count("*").alias("size"),
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        )
        groups = scratch.keep(groups.filter(F.col("size") > 1).drop("size"))
        edges = compute_edges(
            _assign_initial_blocks(
                join_with_auto_broadcast(members, groups, "group", "inner")
            )
        )
        components = connected_components(edges)

        large_groups = groups.filter(F.col("blocks") > 1).select("group")
        if large_groups.count() == 0:
            return components
        large_group_members = join_with_auto_broadcast(
            members, large_groups, "group", "left_semi"
        ).withColumn("label", F.col("doc_id"))
        large_group_members = scratch.keep(
            relabel(large_group_members, "label", components)
        )
        multi_component_groups = scratch.keep(
            _find_multi_component_groups(large_group_members, block_weight)
        )
        if multi_component_groups.count() == 0:
            return components
        extra_edges = compute_edges(
            _build_cross_component_tiles(
                lookup(large_group_members, multi_component_groups, ["group"], "inner")
            )
        )
        return (
            connected_components(edges.union(extra_edges))
            if extra_edges.count()
            else components
        )


def find_spanning_edges(
    labels: Sequence[int], matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield the label pairs that form a spanning forest of the similarity graph.

    Members with the same label are treated as already connected.
    """
    unvisited, frontier = list(range(len(labels))), []
    while unvisited:
        if frontier:
            member = frontier.pop()
            reached_labels = {
                labels[neighbor] for neighbor in matcher(member, unvisited)
            }
            yield from ((labels[member], label) for label in reached_labels)
        else:
            reached_labels = {labels[unvisited[0]]}
        if reached_labels:
            frontier += [
                member for member in unvisited if labels[member] in reached_labels
            ]
            unvisited = [
                member for member in unvisited if labels[member] not in reached_labels
            ]


def _find_tile_edges(
    tile_members: DataFrame, matcher_factory: Callable[[Sequence[bytes]], Matcher]
) -> DataFrame:
    def find_partition_edges(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(rows, key=itemgetter(0, 1, 2)):
            *_, labels, payloads = zip(*tile)
            yield from find_spanning_edges(labels, matcher_factory(payloads))

    tiles = tile_members.select(*_TILE_KEYS, "label", "payload").repartition(
        *_TILE_KEYS
    )
    return map_rows(
        tiles.sortWithinPartitions(*_TILE_KEYS, "label"),
        find_partition_edges,
        "a long, b long",
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, replicating the lowest-id member to all."""
    block_ids = F.when(F.col("doc_id") == F.col("first"), _index_range(F.col("blocks")))
    assignments = members.withColumn(
        "low", F.explode(block_ids.otherwise(F.array(_hash_to_block("blocks"))))
    )
    return assignments.withColumns({"high": F.col("low"), "label": F.col("doc_id")})


def _find_multi_component_groups(
    labeled_members: DataFrame, block_weight: int
) -> DataFrame:
    """Return each multi-component group's main component and block counts inside and outside it."""
    return (
        labeled_members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("label", "weight").alias("main"),
            F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "stray_blocks"
            ),
        )
        .filter(F.col("stray_blocks") > 0)
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in the main component."""
    is_non_main = F.col("label") != F.col("main")
    num_non_main_blocks = F.col("stray_blocks")
    block_id = F.when(is_non_main, _hash_to_block("stray_blocks")).otherwise(
        num_non_main_blocks + _hash_to_block("main_blocks")
    )
    paired_block_ids = _index_range(
        F.when(is_non_main, num_non_main_blocks + F.col("main_blocks")).otherwise(
            num_non_main_blocks
        )
    )
    return members.withColumn("other", F.explode(paired_block_ids)).withColumns(
        {"low": F.least(block_id, "other"), "high": F.greatest(block_id, "other")}
    )


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), num_blocks_col)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)
