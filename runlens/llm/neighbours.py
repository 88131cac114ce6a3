"""Approximate maximum inner product search (MIPS) using multi-probe p-stable LSH.

Vectors are scaled into the unit ball and lifted onto a sphere with one extra coordinate, which
reduces MIPS to Euclidean nearest neighbour search (Neyshabur and Srebro, 2015). Every row is
indexed in every hash table. Buckets are hash-partitioned into cells, and a query is shuffled only
to the cells that it probes. Each task scores its candidates exactly and emits only the top k, which
are merged across tables. A cell with too many rows or queries is split into tiles.

How selective the tables can be depends on the data, so they are tuned to a target recall, measured
against the exact neighbours of a bounded sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from runlens.llm.frames import join_with_auto_broadcast, deduplicate_by_key
from runlens.llm.hash_tables import HashTables, tune_hash_tables
from runlens.operators.frames import create_empty_df
from runlens.scratch import ScratchDir, materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_TILE_KEYS = ("cell", "row_part", "query_part")
_CELL_SCHEMA = "struct<cell: long, buckets: array<long>>"
_VALUES_PER_BATCH = 1 << 20
# A matrix product may round differently from the exact score. This fraction of the maximum
# possible score is well above that error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings for tuning and partitioning the index.

    Tuning uses ``tuning_queries`` queries with their exact neighbours among all rows, and
    ``tuning_rows`` other rows, all sampled by id hash; nothing else is collected to the driver.
    A tile holds about ``tile_values`` vector components on each side.
    """

    recall: float = 0.96
    tables: int = 16
    tuning_queries: int = 200
    tuning_rows: int = 2000
    tile_values: int = 1 << 21
    seed: int = 0


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings | None = None,
) -> DataFrame:
    """Find the top ``k`` rows by inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id. A query with
    too few candidates falls back to brute force, so it gets ``k`` results, or all available rows.

    Vectors that are null, empty or zero, or have a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Rows with a null id are dropped and the rest are deduplicated
    by id (see :func:`deduplicate_by_key`). Other columns are ignored, and the result is empty if
    either input is empty.
    """
    spark = rows.sparkSession
    settings = settings or SearchSettings()
    with ScratchDir(spark) as scratch:
        rows = scratch.keep(_limit_duplicate_vectors(_filter_valid_vectors(rows), k))
        queries = scratch.keep(_filter_valid_vectors(queries))
        agg_exprs = F.count("*"), F.max(F.size("vector")), F.max("norm")
        row_count, row_dims, max_norm = rows.agg(*agg_exprs).first()
        query_count, query_dims, _ = queries.agg(*agg_exprs).first()
        if not (row_count and query_count):
            return create_empty_df(spark, RESULT_SCHEMA)

        dimensions = max(row_dims, query_dims)
        tile_rows = max(settings.tile_values // dimensions, 1)
        space = _SearchSpace(
            dimensions, max_norm, k, tile_rows, math.ceil(2 * row_count / tile_rows)
        )
        brute_force_tables = HashTables.single_bucket(dimensions + 1)
        tables = _fit_hash_tables(space, rows, queries, row_count, settings)
        results_df = scratch.keep(
            _search_candidates(space, rows, queries, tables, scratch)
        )

        complete_df = results_df.filter(F.size("best") >= min(k, row_count))
        incomplete_df = scratch.keep(
            queries.join(complete_df.select("vec_id"), "vec_id", "left_anti")
        )
        if incomplete_df.count():
            results_df = complete_df.union(
                _search_candidates(
                    space, rows, incomplete_df, brute_force_tables, scratch
                )
            )
        ranked_df = results_df.select(
            F.col("vec_id").alias("query_id"), F.posexplode("best")
        )
        rank = (F.col("pos") + 1).alias("rank")
        return materialize(
            ranked_df.select("query_id", rank, "col.vec_id", "col.score")
        )


@dataclass(frozen=True)
class _SearchSpace:
    """Parameters shared by search tasks: dimensions, maximum row norm, ``k`` and partitioning."""

    dimensions: int
    longest: float
    k: int
    tile_rows: int
    cells_per_table: int

    def lift_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Map rows onto the unit sphere, with smaller norms closer to the pole."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(
            np.maximum(1 - (scaled * scaled).sum(axis=1, keepdims=True), 0)
        )
        return np.hstack([scaled, extra_coord])

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize queries to unit length and append a zero coordinate."""
        return np.pad(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))
        )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a column of vectors to a zero-padded, double-precision matrix."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        value_mask = (
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        )
        matrix = np.zeros(value_mask.shape)
        matrix[value_mask] = vectors.flatten().to_numpy()
        return matrix

    def placed(
        self, vectors: DataFrame, tables: HashTables, probing: bool
    ) -> DataFrame:
        """Add the ``cells`` that each vector hashes to or probes, each with its ``buckets``."""
        table_count = len(tables.offsets)
        batch_size = max(
            _VALUES_PER_BATCH // (table_count * len(tables.steps) + self.dimensions), 1
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, input_batch.num_rows, batch_size):
                    batch = input_batch.slice(start, batch_size)
                    matrix = self.matrix(batch["vector"])
                    if probing:
                        keys = tables.probes(self.lift_queries(matrix))
                    else:
                        keys = tables.buckets(self.lift_rows(matrix))[..., None]
                    cell_offsets = (
                        np.arange(table_count)[:, None] * self.cells_per_table
                    )
                    cells = cell_offsets + (keys >> 32) % self.cells_per_table
                    flattened = (
                        values.reshape(len(matrix), -1) for values in (cells, keys)
                    )
                    yield batch.append_column("cells", _group_keys_by_cell(*flattened))

        vector_type = dict(vectors.dtypes)["vector"]
        schema = f"vec_id long, vector {vector_type}, cells array<{_CELL_SCHEMA}>"
        return vectors.select("vec_id", "vector").mapInArrow(assign_cells, schema)

    def rank_tile(self, row_table: pa.Table, query_table: pa.Table) -> pa.Table:
        """Return each query's top ``k`` rows from the buckets that it probes in this tile."""
        vectors = self.matrix(row_table["vector"])
        queries = self.matrix(query_table["vector"])
        row_ids = row_table["vec_id"].to_numpy()
        query_ids = query_table["vec_id"].to_numpy()
        tolerance = _ROUNDING_TOLERANCE * self.longest * np.linalg.norm(queries, axis=1)
        top_scores = np.full((len(queries), self.k), -np.finfo(float).max)
        candidates = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
        for bucket_queries, bucket_rows in _iter_bucket_matches(
            query_table["buckets"], row_table["buckets"]
        ):
            scores = queries[bucket_queries] @ vectors[bucket_rows].T
            scores[query_ids[bucket_queries, None] == row_ids[bucket_rows]] = -np.inf
            merged = np.partition(
                np.hstack([top_scores[bucket_queries], scores]), -self.k, axis=1
            )
            top_scores[bucket_queries] = merged[:, -self.k :]
            query_idx, row_idx = np.nonzero(
                scores >= (merged[:, -self.k] - tolerance[bucket_queries])[:, None]
            )
            candidates.append(
                (
                    bucket_queries[query_idx],
                    bucket_rows[row_idx],
                    scores[query_idx, row_idx],
                )
            )

        query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
        meets_cutoff = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
        query_idx = query_idx[meets_cutoff]
        row_idx = row_idx[meets_cutoff]
        # Sum in a fixed order so that a pair scores the same in every tile and equal vectors tie.
        exact_scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(queries.T.copy(), vectors.T.copy()):
            exact_scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((row_ids[row_idx], -exact_scores, query_idx))
        order = order[
            np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
            < self.k
        ]
        hits = pa.StructArray.from_arrays(
            [0.0 - exact_scores[order], row_ids[row_idx[order]]], ["negated", "vec_id"]
        )
        offsets = query_idx[order].searchsorted(np.arange(len(queries) + 1))
        return pa.table({"vec_id": query_ids, "best": _to_list_array(offsets, hits)})


def _search_candidates(
    space: _SearchSpace,
    rows: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ranked ``best`` candidates for each query ``vec_id`` that has any."""
    index_df = scratch.keep(space.placed(rows, tables, probing=False))
    probes_df = scratch.keep(space.placed(queries, tables, probing=True))
    index_df, probes_df = (
        df.select("vec_id", "vector", F.inline("cells")) for df in (index_df, probes_df)
    )
    partition_counts = [
        df.groupBy("cell").agg(F.ceil(F.count("*") / space.tile_rows).alias(name))
        for df, name in ((index_df, "row_parts"), (probes_df, "query_parts"))
    ]
    partition_counts = scratch.keep(
        partition_counts[0].join(partition_counts[1], "cell")
    )
    tiles = _group_by_tile(index_df, partition_counts, "row", "query").cogroup(
        _group_by_tile(probes_df, partition_counts, "query", "row")
    )
    ranked_df = tiles.applyInArrow(
        lambda row_table, query_table: space.rank_tile(row_table, query_table),
        "vec_id long, best array<struct<negated: double, vec_id: long>>",
    )

    # A query has at most k candidates from each tile that it probed.
    merged = F.sort_array(F.flatten(F.collect_list("best"))).alias("merged")
    distinct = F.filter(
        "merged", lambda hit, i: ~hit.eqNullSafe(F.get("merged", i - 1))
    )
    top_k = F.transform(
        F.slice(distinct, 1, space.k),
        lambda hit: F.struct(
            hit.vec_id.alias("vec_id"), (0.0 - hit.negated).alias("score")
        ),
    )
    return ranked_df.groupBy("vec_id").agg(merged).select("vec_id", top_k.alias("best"))


def _fit_hash_tables(
    space: _SearchSpace,
    rows: DataFrame,
    queries: DataFrame,
    row_count: int,
    settings: SearchSettings,
) -> HashTables:
    def sample_by_hash(vectors: DataFrame, count: int) -> DataFrame:
        return vectors.orderBy(
            F.xxhash64("vec_id", F.lit(settings.seed)), "vec_id"
        ).limit(count)

    brute_force_tables = HashTables.single_bucket(space.dimensions + 1)
    with ScratchDir(rows.sparkSession) as scratch:
        query_sample = scratch.keep(sample_by_hash(queries, settings.tuning_queries))
        ground_truth_df = _search_candidates(
            space, rows, query_sample, brute_force_tables, scratch
        ).select(
            F.col("vec_id").alias("query_id"), F.explode("best.vec_id").alias("vec_id")
        )
        neighbours = rows.join(F.broadcast(ground_truth_df), "vec_id").toArrow()
        query_sample = query_sample.toArrow().sort_by("vec_id")
    if not neighbours.num_rows:
        return brute_force_tables
    tables = tune_hash_tables(
        space.lift_queries(space.matrix(query_sample["vector"])),
        space.lift_rows(space.matrix(neighbours["vector"])),
        query_sample["vec_id"]
        .to_numpy()
        .searchsorted(neighbours["query_id"].to_numpy()),
        space.lift_rows(
            space.matrix(sample_by_hash(rows, settings.tuning_rows).toArrow()["vector"])
        ),
        row_count,
        settings.tables,
        settings.recall,
        settings.seed,
    )
    logging.getLogger(__name__).info(
        "%d tables of %d hashes, %d probes in each",
        *tables.offsets.shape,
        len(tables.steps),
    )
    return tables


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = deduplicate_by_key(
        vectors.select("vec_id", F.col("embedding").alias("vector")), "vec_id"
    )
    is_float32 = dict(vectors.dtypes)["vector"] == "array<float>"
    vector = F.col("vector").cast("array<float>" if is_float32 else "array<double>")
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norm_df = vectors.select(
        F.col("vec_id").cast("long"), vector, F.sqrt(squared_norm).alias("norm")
    )
    return with_norm_df.filter((F.col("norm") > 0) & (F.col("norm") < math.inf))


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k`` + 1 smallest ids for each distinct vector.

    Duplicates tie, and ties go to the smaller id, so the rest can never appear in a result. Spark
    also applies the limit before the shuffle, which prevents skew from a frequent vector.
    """
    row_num = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return rows.withColumn("copy", row_num).filter(F.col("copy") <= k + 1).drop("copy")


def _group_by_tile(
    df: DataFrame, partition_counts: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Group by tile, salting this side of a cell and replicating it over the other's partitions."""
    other_partitions = F.sequence(
        F.lit(0).cast("long"), F.col(f"{other_side}_parts") - 1
    )
    return (
        join_with_auto_broadcast(df, partition_counts, "cell", "inner")
        .withColumn(f"{side}_part", F.pmod(F.xxhash64("vec_id"), f"{side}_parts"))
        .withColumn(f"{other_side}_part", F.explode(other_partitions))
        .select(*_TILE_KEYS, "vec_id", "vector", "buckets")
        .groupBy(*_TILE_KEYS)
    )


def _group_keys_by_cell(cells: np.ndarray, keys: np.ndarray) -> pa.ListArray:
    """Group each row's bucket keys by cell."""
    order = np.argsort(cells, axis=1, kind="stable")
    cells, keys = (
        np.take_along_axis(values, order, axis=1) for values in (cells, keys)
    )
    is_group_start = np.diff(cells, axis=1, prepend=-1) != 0
    buckets = _to_list_array(
        np.append(np.flatnonzero(is_group_start), is_group_start.size),
        pa.array(keys.ravel()),
    )
    groups = pa.StructArray.from_arrays(
        [cells[is_group_start], buckets], ["cell", "buckets"]
    )
    return _to_list_array(np.append(0, np.cumsum(is_group_start.sum(axis=1))), groups)


def _iter_bucket_matches(
    query_buckets: pa.ChunkedArray, row_buckets: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and row indices of each bucket that has both, in bounded batches."""

    def sort_by_bucket(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        lists = column.combine_chunks()
        keys = lists.flatten().to_numpy()
        order = np.argsort(keys)
        return keys[order], lists.value_parent_indices().to_numpy()[order]

    (query_keys, query_indices), (row_keys, row_indices) = sort_by_bucket(
        query_buckets
    ), sort_by_bucket(row_buckets)
    common_keys = np.intersect1d(query_keys, row_keys)
    sides = "left", "right"
    bounds = (
        keys.searchsorted(common_keys, side)
        for keys in (query_keys, row_keys)
        for side in sides
    )
    for query_start, query_end, row_start, row_end in zip(
        *(positions.tolist() for positions in bounds)
    ):
        batch_size = max(_VALUES_PER_BATCH // (row_end - row_start), 1)
        for offset in range(query_start, query_end, batch_size):
            yield query_indices[
                offset : min(offset + batch_size, query_end)
            ], row_indices[row_start:row_end]


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
