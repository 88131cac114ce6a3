"""Longest weighted path to each node in DAGs whose edges go from lower to higher ids.

Each graph is partitioned into blocks of consecutive ids, which are traversed in parallel. Where
edges cross blocks, each traversal uses estimated lengths for incoming paths. The selected paths
are then accumulated across blocks by pointer doubling to update the estimates, until they
converge. A chain of any length takes two traversals, and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens.functions.numbers import floor_to_multiple, null_to_zero
from runlens.operators.frames import lookup
from runlens.scratch import ScratchDir, materialize
from runlens.session import get_max_task_rows

_NODE_KEY = ["graph", "node"]
_CANDIDATE_PATH_TYPE = "struct<length: bigint, steps: bigint, node: int>"

# ``entry`` is the last node on a path before it enters the block, and ``inner_*`` measure the
# path segment inside the block.
_TRAVERSAL_SCHEMA = """
    graph string, node int, weight bigint, via int, length bigint, steps bigint,
    entry int, inner_length bigint, inner_steps bigint"""


def longest_paths(nodes: DataFrame) -> DataFrame:
    """Compute the ``length``, ``steps`` and predecessor ``via`` of each node's longest path.

    ``nodes`` has one row per ``graph`` and ``node``, with a non-negative ``weight`` and a list
    of ``parents``. Parents that are missing or do not have a lower id than the node are ignored.
    Ties are broken by the lowest parent id.
    """
    block = floor_to_multiple(
        F.col("node").cast("bigint"), get_max_task_rows(nodes.sparkSession)
    )
    external_parent = F.explode(
        F.filter("parents", lambda parent: parent < F.col("block"))
    )
    with ScratchDir(nodes.sparkSession) as scratch:
        nodes = scratch.keep(nodes.withColumn("block", block))
        cross_block_edges = nodes.select(
            "graph", F.col("node").alias("child"), external_parent.alias("node")
        )
        if cross_block_edges.isEmpty():
            paths = _walk(
                nodes.withColumn("offer", F.lit(None).cast(_CANDIDATE_PATH_TYPE))
            )
        else:
            cross_block_edges = scratch.keep(
                lookup(
                    cross_block_edges, nodes.select(*_NODE_KEY), _NODE_KEY, "left_semi"
                )
            )
            paths = _traverse_until_converged(nodes, cross_block_edges, scratch)
        return materialize(paths.select(*_NODE_KEY, "weight", "length", "via", "steps"))


def _traverse_until_converged(
    nodes: DataFrame, cross_block_edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Repeat the traversal until the path estimates converge.

    The first k blocks are correct after k iterations, so this always terminates.
    """
    entry_nodes = cross_block_edges.select(*_NODE_KEY).distinct()
    estimates = entry_nodes.withColumns(
        dict.fromkeys(("length", "steps"), F.lit(0).cast("bigint"))
    )
    while True:
        paths = scratch.keep(
            _walk(
                nodes.join(
                    _select_best_cross_block_parents(cross_block_edges, estimates),
                    _NODE_KEY,
                    "left",
                )
            )
        )
        if estimates.join(
            paths, [*_NODE_KEY, "length", "steps"], "left_anti"
        ).isEmpty():
            return paths
        estimates = _accumulate_paths_across_blocks(
            paths.join(entry_nodes, _NODE_KEY, "left_semi"), scratch
        )


def _select_best_cross_block_parents(
    cross_block_edges: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Select each node's cross-block parent with the longest estimated path."""
    sort_key = F.struct("length", F.bitwise_not("node"))
    return (
        lookup(cross_block_edges, estimates, _NODE_KEY, "inner")
        .groupBy("graph", "child")
        .agg(F.max_by(F.struct("length", "steps", "node"), sort_key).alias("offer"))
        .withColumnRenamed("child", "node")
    )


def _accumulate_paths_across_blocks(
    block_paths: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Sum each path's per-block segments, doubling the blocks covered in each iteration."""
    segment_columns = [
        F.col("inner_length").alias("length"),
        F.col("inner_steps").alias("steps"),
    ]
    paths = scratch.keep(block_paths.select(*_NODE_KEY, "entry", *segment_columns))
    while not paths.where(F.col("entry").isNotNull()).isEmpty():
        prefix = F.struct("entry", "length", "steps").alias("rest")
        upstream_paths = paths.select("graph", F.col("node").alias("entry"), prefix)
        extended_paths = lookup(paths, upstream_paths, ["graph", "entry"]).select(
            *_NODE_KEY,
            "rest.entry",
            (F.col("length") + null_to_zero("rest.length")).alias("length"),
            (F.col("steps") + null_to_zero("rest.steps")).alias("steps"),
        )
        paths = scratch.keep(extended_paths)
    return paths.drop("entry")


def _walk(nodes: DataFrame) -> DataFrame:
    """Traverse each block in node id order, extending the longest parent path for each node."""
    schema = to_arrow_schema(StructType.fromDDL(_TRAVERSAL_SCHEMA))

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block, paths = None, {}
        for batch in batches:
            output_rows = []
            for graph, block, node, weight, parents, incoming_path in zip(
                *batch.to_pydict().values()
            ):
                if (graph, block) != current_block:
                    current_block, paths = (graph, block), {}
                candidates = {
                    parent: paths[parent] for parent in parents or () if parent in paths
                }
                if incoming_path:
                    candidates[incoming_path["node"]] = (
                        incoming_path["length"],
                        incoming_path["steps"],
                        incoming_path["node"],
                        0,
                        0,
                    )
                best_parent = max(
                    candidates,
                    key=lambda parent: (candidates[parent][0], -parent),
                    default=None,
                )
                length, steps, entry, inner_length, inner_steps = candidates.get(
                    best_parent, (0, 0, None, 0, 0)
                )
                paths[node] = (
                    length + weight,
                    steps + 1,
                    entry,
                    inner_length + weight,
                    inner_steps + 1,
                )
                output_rows.append((graph, node, weight, best_parent, *paths[node]))
            if output_rows:
                yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)

    return (
        nodes.select("graph", "block", "node", "weight", "parents", "offer")
        .repartition("graph", "block")
        .sortWithinPartitions(*_NODE_KEY)
        .mapInArrow(traverse_partition, _TRAVERSAL_SCHEMA)
    )
