"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch each text once (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017) and
   deduplicate texts with identical word sequences.
2. Split the sketches into bands. Similar texts share many bands, so each text can skip its few
   largest buckets, which avoids the skew caused by widely quoted passages.
3. Within each bucket, collect texts whose sketches mostly agree into candidate groups.
4. Within each candidate group, verify matches against the full shingle sets.

Steps 1 to 3 shuffle no text. There are no false positives. Steps 2 and 3 each miss a pair exactly
at the threshold with a probability of about ``miss_rate``, which falls steeply above it.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    eager_shuffle_cleanup,
    encode_utf8,
)
from runlens.llm.hashing import (
    GOLDEN_GAMMA,
    hash_words,
    lower_words,
    ngram_hashes,
    mix64,
)
from runlens.llm.linking import Matcher, find_connected_components
from runlens.llm.tasks import map_rows
from runlens.operators.frames import lookup
from runlens.scratch import ScratchDir, materialize

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, n_bytes long, digest binary, low binary, high binary"
)
_EMPTY_BIN = np.iinfo(np.uint64).max
# A block of texts is limited to roughly this many bytes times its maximum number of members.
_BYTES_PER_MEMBER = 1024


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria, with methods to build and compare sketches.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words; a shorter text is
    a single shingle. Words are split on ASCII whitespace, with A to Z lowercased. Two texts match
    if the Jaccard similarity of their shingle sets is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_width: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        if self.least_shared_bands == 0:
            raise ValueError(
                "these bands miss too many pairs; use more or narrower ones"
            )

    @property
    def size(self) -> int:
        """The number of coordinates in a sketch."""
        return self.bands * self.band_width

    @cached_property
    def least_shared_bands(self) -> int:
        """A high-probability lower bound on the number of bands two matching texts share."""
        return _binomial_lower_bound(
            self.bands, self.threshold**self.band_width, self.miss_rate
        )

    @cached_property
    def least_agreement(self) -> int:
        """A high-probability lower bound on the number of coordinates two matching texts share."""
        return _binomial_lower_bound(self.size, self.threshold, self.miss_rate)

    def sketch_texts(self, rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        """Sketch each text, keeping the ``low`` and the ``high`` byte of each coordinate."""
        for doc_id, text in rows:
            if not (words := lower_words(text)):
                yield doc_id, 0, 0, None, None, None
                continue
            *_, ngrams = ngram_hashes(
                hash_words(words), min(self.shingle_words, len(words))
            )
            ngrams = np.sort(ngrams)
            shingles = ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]
            sketch = fast_sketch(shingles, self.size)
            low, high = (
                (sketch >> shift).astype(np.uint8).tobytes() for shift in (0, 8)
            )
            digest = hashlib.blake2b(b" ".join(words), digest_size=20).digest()
            yield doc_id, len(shingles), len(text), digest, low, high

    def match_sketches(self, sketches: Sequence[bytes]) -> Matcher:
        """Return a matcher for pairs whose sketches agree enough to warrant exact verification."""
        sketch_matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(
            -1, self.size
        )

        def find_matches(member: int, candidates: list[int]) -> list[int]:
            agreement = (sketch_matrix[candidates] == sketch_matrix[member]).sum(axis=1)
            return [
                candidates[i] for i in np.flatnonzero(agreement >= self.least_agreement)
            ]

        return find_matches

    def match_texts(self, texts: Sequence[bytes]) -> Matcher:
        """Return a matcher for pairs whose exact shingle Jaccard similarity meets the threshold."""
        shingle_ids: dict[tuple, int] = defaultdict(count().__next__)
        shingle_sets = []
        for words in map(lower_words, texts):
            shifted = (
                words[shift:] for shift in range(min(self.shingle_words, len(words)))
            )
            shingle_sets.append(
                np.fromiter(set(map(shingle_ids.__getitem__, zip(*shifted))), np.intp)
            )
        last_seen_in = np.full(len(shingle_ids), -1, np.int32)
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def find_matches(member: int, candidates: list[int]) -> Iterator[int]:
            last_seen_in[shingle_sets[member]] = member
            for candidate in candidates:
                overlap = int(
                    np.count_nonzero(last_seen_in[shingle_sets[candidate]] == member)
                )
                if denominator * overlap >= numerator * (
                    len(shingle_sets[member]) + len(shingle_sets[candidate]) - overlap
                ):
                    yield candidate

        return find_matches


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, block_members: int = 1024
) -> DataFrame:
    """Label each document with the smallest ``doc_id`` in its connected component of matches.

    Returns ``doc_id``, ``n_shingles``, that ``component_id``, and ``kept``, true when the two ids
    are equal. ``block_members`` limits how many documents a task compares at once and does not
    affect the result.

    A null or blank text has no shingles and matches nothing, including other null or blank texts.
    Texts are never truncated. Rows with a null id are dropped and the rest are deduplicated by id
    (see :func:`deduplicate_by_key`). Other columns are ignored, and empty input returns no rows.
    """
    deduped_df = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id")
    return _build_clusters(deduped_df, similarity or Similarity(), block_members)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, block_members: int = 1024
) -> DataFrame:
    """Return one row per cluster (see :func:`cluster_near_duplicates`), keeping all columns."""
    deduped_df = deduplicate_by_key(docs, "doc_id")
    clusters_df = _build_clusters(deduped_df, similarity or Similarity(), block_members)
    return join_with_auto_broadcast(
        deduped_df,
        clusters_df.filter(~F.col("kept")).select("doc_id"),
        "doc_id",
        "left_anti",
    )


def fast_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Sketch a non-empty set of hashes. Per-coordinate collision probability is Jaccard similarity.

    In each of the first ``size`` rounds, every element is hashed to a random bin and value. In each
    of the next ``size`` rounds, all elements go to one fixed bin, so no bin stays empty. A bin
    keeps the minimum value of its earliest round, so the loop stops once all bins are filled: after
    one round for a large set, and about ``size * log(size)`` hash evaluations for a small one.
    """
    bins = np.full(size, _EMPTY_BIN, np.uint64)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bin_indices = ((hashes >> 32) * size) >> 32
        if start + rounds_per_batch > size:
            bin_indices = np.where(rounds < size, bin_indices, rounds - size)
        values = (rounds << 32) | (hashes & 0xFFFFFFFF)
        np.minimum.at(bins, bin_indices.ravel().view(np.int64), values.ravel())
        if bins.max() != _EMPTY_BIN:
            break
    return bins


def _build_clusters(
    docs: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("payload")
    )
    with eager_shuffle_cleanup(spark), ScratchDir(spark) as scratch:
        sketches_df = scratch.keep(
            map_rows(texts_df, similarity.sketch_texts, _SKETCH_SCHEMA)
        )
        non_empty_df = sketches_df.filter(F.col("n_shingles") > 0)
        exact_duplicates_df = scratch.keep(
            _map_duplicates_to_canonical(
                non_empty_df.select("doc_id", "digest"), "digest"
            )
        )
        canonical_df = join_with_auto_broadcast(
            non_empty_df, exact_duplicates_df.select("doc_id"), "doc_id", "left_anti"
        )

        candidates_df = find_connected_components(
            _assign_lsh_buckets(canonical_df, similarity),
            sketches_df.select("doc_id", F.col("low").alias("payload")),
            similarity.match_sketches,
            block_members,
        )
        block_bytes = block_members * _BYTES_PER_MEMBER
        weight = F.least(
            F.greatest("n_bytes", F.lit(_BYTES_PER_MEMBER)), F.lit(block_bytes)
        )
        groups_df = candidates_df.select(
            F.col("node").alias("doc_id"), F.col("component").alias("group")
        )
        verified_df = find_connected_components(
            join_with_auto_broadcast(
                sketches_df.select("doc_id", weight.alias("weight")),
                groups_df,
                "doc_id",
                "inner",
            ),
            texts_df,
            similarity.match_texts,
            block_bytes,
        )

        near_duplicates_df = _map_duplicates_to_canonical(
            verified_df.withColumnRenamed("node", "doc_id"), "component"
        )
        clusters_df = sketches_df.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        for mapping_df in (exact_duplicates_df, scratch.keep(near_duplicates_df)):
            joined_df = join_with_auto_broadcast(
                clusters_df, mapping_df.toDF("component_id", "first"), "component_id"
            )
            clusters_df = joined_df.select(
                "doc_id",
                "n_shingles",
                F.coalesce("first", "component_id").alias("component_id"),
            )
        return materialize(
            clusters_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _map_duplicates_to_canonical(df: DataFrame, group_col: str) -> DataFrame:
    """Map each non-canonical ``doc_id`` to the smallest id in its group, returned as ``first``."""
    canonical_df = df.groupBy(group_col).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    members_df = lookup(
        df, canonical_df.filter(F.col("size") > 1), [group_col], "inner"
    )
    return members_df.filter(F.col("doc_id") != F.col("first")).select(
        "doc_id", "first"
    )


def _assign_lsh_buckets(sketches_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each document to its non-singleton LSH buckets, skipping the few largest.

    All documents sort buckets in the same order. If two share n buckets, the first is followed by
    at least n - 1 others in both lists, so they still collide when each skips its last n - 1.
    """
    width = similarity.band_width
    band_slices = [
        F.substring(byte_col, F.col("band") * width + 1, width)
        for byte_col in ("low", "high")
    ]
    assignments_df = sketches_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).select("doc_id", F.xxhash64("band", *band_slices).alias("group"))
    shared_buckets_df = (
        assignments_df.groupBy("group").count().filter(F.col("count") > 1)
    )
    skip_count = similarity.least_shared_bands - 1
    retained_buckets = F.slice("ranked.group", 1, F.size("ranked") - skip_count)
    return (
        lookup(assignments_df, shared_buckets_df, ["group"], "inner")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "group"))).alias("ranked"))
        .filter(F.size("ranked") > skip_count)
        .select(
            F.explode(retained_buckets).alias("group"),
            "doc_id",
            F.lit(1).alias("weight"),
        )
    )


def _binomial_lower_bound(trials: int, success_prob: float, miss_rate: float) -> int:
    """Return the largest n such that P(X < n) <= ``miss_rate`` for a binomial variable X."""
    p = Fraction(success_prob).limit_denominator(10**6)
    pmf = (
        math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials + 1)
    )
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > miss_rate)
