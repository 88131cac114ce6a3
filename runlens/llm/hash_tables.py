"""Multi-probe locality-sensitive hashing (LSH) tables based on Gaussian random projections.

See Datar et al., "Locality-sensitive hashing scheme based on p-stable distributions", 2004,
and Lv et al., "Multi-probe LSH", 2007.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

# Parameter grid for tuning. Widths are multiples of the typical neighbour distance.
_BUCKET_WIDTHS = 2.0, 3.0
_HASH_COUNTS = 1, 2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 28, 32
_MAX_PROBES = 256
# Probing a bucket costs about as much as scoring this many candidates.
_PROBE_COST = 16


@dataclass(frozen=True)
class HashTables:
    """LSH tables whose buckets are grid cells defined by random projections and offsets.

    ``directions`` has shape (dimensions, tables, hashes). A bucket key is the dot product of its
    slot indices and ``multipliers``, modulo 2**64, so moving to an adjacent slot is one addition.
    Each row of ``steps`` is a perturbation vector from :func:`generate_perturbations`.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    steps: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int,
    ) -> HashTables:
        """Sample ``hashes`` random projections per table, quantised into slots of ``width``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((dimensions, tables, hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(-(2**63), 2**63 - 1, (tables, hashes)),
            np.array(list(islice(generate_perturbations(hashes), probes)), np.int64),
        )

    @classmethod
    def single_bucket(cls, dimensions: int) -> HashTables:
        """Return a single table with no hash functions, equivalent to brute-force search."""
        return cls.draw(dimensions, tables=1, hashes=0, width=1.0, probes=1, seed=0)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in each table."""
        return self._keys(self._project(points))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each point and table, most promising first."""
        projections = self._project(points)
        fractions = projections - np.floor(projections)
        boundary_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=-1)
        key_deltas = np.where(fractions < 0.5, -self.multipliers, self.multipliers)
        sorted_deltas = np.take_along_axis(key_deltas, boundary_order, axis=-1)
        return self._keys(projections)[..., None] + sorted_deltas @ self.steps.T

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) + self.offsets

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.multipliers).sum(axis=-1)


def generate_perturbations(hashes: int) -> Iterator[list[int]]:
    """Yield perturbation vectors in descending order of estimated success probability.

    Entry j refers to the hash whose slot boundary is j-th nearest to the query: 1 crosses that
    boundary and -1 the opposite one. The larger the sum of expected squared distances to the
    crossed boundaries, the less likely the bucket is to contain a neighbour.
    """
    yield [0] * hashes
    near_scores = [
        j * (j + 1) / (4 * (hashes + 1) * (hashes + 2)) for j in range(1, hashes + 1)
    ]
    far_scores = [
        1 - j / (hashes + 1) + near_scores[j - 1] for j in range(hashes, 0, -1)
    ]
    scores = near_scores + far_scores
    heap = [(scores[0], (0,))] if hashes else []
    while heap:
        _, boundaries = heapq.heappop(heap)
        if (next_boundary := boundaries[-1] + 1) < len(scores):
            for candidate in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(scores[boundary] for boundary in candidate), candidate)
                )
        perturbation = [
            (j in boundaries) - (len(scores) - 1 - j in boundaries)
            for j in range(hashes)
        ]
        if sum(map(abs, perturbation)) == len(boundaries):
            yield perturbation


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
    sample: np.ndarray,
    num_rows: int,
    tables: int,
    target_recall: float,
    seed: int,
) -> HashTables:
    """Grid-search for the lowest-cost tables that reach ``target_recall`` on known neighbours.

    ``query_indices`` maps each neighbour to its query. The cost covers probing buckets and scoring
    candidates, with the candidate count extrapolated from ``sample`` to ``num_rows`` points.
    """
    distances = np.linalg.norm(neighbours - queries[query_indices], axis=1)
    radius = max(float(np.quantile(distances, target_recall)), 1e-6)
    best_lsh = HashTables.single_bucket(queries.shape[1])
    best_cost = math.inf
    for width in _BUCKET_WIDTHS:
        for hashes in _HASH_COUNTS:
            lsh = HashTables.draw(
                queries.shape[1], tables, hashes, width * radius, _MAX_PROBES, seed
            )
            probe_keys = lsh.probes(queries)
            neighbour_keys = lsh.buckets(neighbours)
            hits = np.zeros((len(neighbours), len(lsh.steps)), bool)
            for table in range(tables):
                hits |= (
                    probe_keys[query_indices, table] == neighbour_keys[:, table, None]
                )
            cumulative_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if cumulative_recall[-1] < target_recall:
                break
            probes = int(np.argmax(cumulative_recall >= target_recall)) + 1
            num_candidates = 0
            for table, sample_keys in enumerate(np.sort(lsh.buckets(sample), axis=0).T):
                query_keys = probe_keys[:, table, :probes]
                num_candidates += (
                    sample_keys.searchsorted(query_keys, "right")
                    - sample_keys.searchsorted(query_keys)
                ).sum()
            cost = (
                num_candidates / len(queries) * num_rows / len(sample)
                + _PROBE_COST * tables * probes
            )
            if cost < best_cost:
                best_lsh = replace(lsh, steps=lsh.steps[:probes])
                best_cost = cost
    return best_lsh
