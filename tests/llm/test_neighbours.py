"""Tests for approximate nearest neighbour search, using brute force as the reference."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from runlens.llm.hash_tables import HashTables, generate_perturbations
from runlens.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.samples import table

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_ranking_and_scores_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.01 * rng.standard_normal((500, 24))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    small_tile_settings = SearchSettings(tuning_queries=100, tile_values=24 * 400)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbours_by_query = defaultdict(list)
    for row in sorted(
        find_nearest_neighbours(
            vectors_df, queries_df, 10, small_tile_settings
        ).collect()
    ):
        neighbours_by_query[row.query_id].append(row)

    hits = 0
    assert list(neighbours_by_query) == list(range(0, 3000, 10))
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == scores[ids].tolist()
        assert ids == sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len({*ids} & {*exact_ids[:10]})
    assert hits / 3000 >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [2.0, 0.0]),
        (12, [2.0]),
        (13, [-1.0, 0.0, 5.0]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, valid_rows[0], (None, [9.0, 9.0])],
        SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 10 OR vec_id = 13")
    )
    assert sorted(neighbours_df.collect()) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1.0),
        (13, 1, 10, -1.0),
        (13, 2, 11, -2.0),
        (13, 3, 12, -2.0),
    ]
    assert (
        find_nearest_neighbours(table(spark, [], SCHEMA), vectors_df).dtypes
        == neighbours_df.dtypes
    )


def test_single_vector_has_no_neighbours(spark):
    single_vector_df = table(spark, [(0, [1.0])], SCHEMA)
    assert find_nearest_neighbours(single_vector_df, single_vector_df).count() == 0


def test_probes_cover_all_adjacent_buckets_with_decreasing_hit_rate():
    perturbations = list(generate_perturbations(4))
    assert perturbations[:3] == [[0, 0, 0, 0], [1, 0, 0, 0], [0, 1, 0, 0]]
    assert len(perturbations) == len({*map(tuple, perturbations)}) == 3**4

    rng = np.random.default_rng(2)
    queries = rng.standard_normal((3000, 16))
    neighbours = queries + rng.standard_normal((3000, 16)) / 4
    tables = HashTables.draw(16, tables=4, hashes=6, width=3.0, probes=64, seed=0)
    hit_rates = (tables.probes(queries) == tables.buckets(neighbours)[..., None]).mean(
        axis=(0, 1)
    )
    binned_hit_rates = [rates.mean() for rates in np.split(hit_rates, [1, 4, 16, 32])]
    assert binned_hit_rates == sorted(binned_hit_rates, reverse=True)
