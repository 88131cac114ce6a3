"""Connected components of graphs of any size and diameter.

A graph that is too large for one task is reduced by randomised contraction (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020): each node maps to the node with the
minimum hash among itself and its neighbours. This takes a logarithmic number of iterations, each
an aggregation and two joins, so high-degree nodes need no special handling. The remaining graph
is labelled in memory with union-find.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import null_to_zero, sum_or_zero
from runlens.operators.frames import lookup
from runlens.scratch import ScratchDir, materialize
from runlens.session import get_max_task_rows


def connected_components(edges: DataFrame, graph_key: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` connects non-null nodes ``a`` and ``b``. The ``graph_key`` columns distinguish graphs
    with independent node ids. Nodes that only have self-loops are omitted.
    """
    max_task_rows = get_max_task_rows(edges.sparkSession)
    contractions: list[DataFrame] = []
    with ScratchDir(edges.sparkSession) as scratch:
        while True:
            edges = scratch.keep(_deduplicate_edges(edges, graph_key))
            edge_counts = edges.groupBy(*graph_key).count()
            total_edges, max_graph_edges = edge_counts.agg(
                sum_or_zero("count"), null_to_zero(F.max("count"))
            ).first()
            if max_graph_edges <= max_task_rows:
                break
            leaders = scratch.keep(
                _choose_leaders(edges, graph_key, seed=len(contractions))
            )
            contractions.append(leaders)
            edges = relabel(
                relabel(edges, "a", leaders, graph_key), "b", leaders, graph_key
            )

        labels = _union_find_in_memory(
            edges, graph_key, buckets=max(1, math.ceil(total_edges / max_task_rows))
        )
        for leaders in reversed(contractions):
            labels = relabel(leaders, "component", scratch.keep(labels), graph_key)
        return materialize(labels)


def relabel(
    df: DataFrame, column: str, labels: DataFrame, graph_key: Sequence[str] = ()
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        *graph_key, F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = lookup(df, mapping, [*graph_key, column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _deduplicate_edges(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return (
        edges.filter(F.col("a") != F.col("b")).select(*graph_key, *endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, graph_key: Sequence[str], seed: int) -> DataFrame:
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(*graph_key, F.explode(F.array("a", "b")).alias("node"), "a", "b")
        .groupBy(*graph_key, "node")
        .agg(F.min(F.least(*candidates))["leader"].alias("component"))
    )


def _union_find_in_memory(
    edges: DataFrame, graph_key: Sequence[str], buckets: int
) -> DataFrame:
    """Run union-find on buckets of whole graphs, each with about one task's worth of edges."""

    def label_components(bucket: pa.Table) -> pa.Table:
        parents: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for *graph_id, a, b in zip(*(column.to_pylist() for column in bucket.columns)):
            parents[find_root((*graph_id, b))] = find_root((*graph_id, a))
        labels = [(*node, find_root(node)[-1]) for node in list(parents)]
        return pa.table(list(map(list, zip(*labels))), schema=bucket.schema)

    bucket_id = F.pmod(F.xxhash64(F.lit(0), *graph_key), F.lit(buckets))
    components = edges.groupBy(bucket_id).applyInArrow(label_components, edges.schema)
    return components.withColumnsRenamed({"a": "node", "b": "component"})
