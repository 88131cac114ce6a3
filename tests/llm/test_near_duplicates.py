"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from runlens.llm.frames import BROADCAST_THRESHOLD_KEY
from runlens.llm.linking import find_spanning_edges
from runlens.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    fast_sketch,
    cluster_near_duplicates,
)
from runlens.session import settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_ids,
    words_of,
)


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(labels[:], 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_adversarial_texts() -> list[str | None]:
    """Generate copies around the Jaccard threshold, a transitive chain and shared-prefix texts."""
    rng = random.Random(3)
    base_words = generate_prose(1, 120).split()
    edited = []
    for copy_index in range(70):
        words = base_words[:]
        for pos in rng.sample(range(len(words)), rng.choice([1, 1, 2, 3, 5, 6, 7, 9])):
            words[pos] = f"edit{copy_index}x{pos}"
        edited.append(" ".join(words))
    vocabulary = [f"w{i}" for i in range(400)]
    chain = [" ".join(vocabulary[start : start + 100]) for start in range(0, 300, 9)]
    shared_prefix_texts = [
        f"{generate_prose(2, 100)} {generate_prose(100 + seed, rng.randint(3, 60))}"
        for seed in range(60)
    ]
    at_threshold = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "ONE",
        "two words",
    ]
    long_text = generate_prose(4, 40_000)
    texts = [
        *edited,
        *chain,
        *shared_prefix_texts,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text} more",
    ]
    rng.shuffle(texts)
    return [*texts, *[generate_prose(5, 30)] * 40]


def test_clusters_match_brute_force(spark):
    texts = generate_adversarial_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, with_edge_case_ids(texts)), Similarity(2)
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_near_duplicates(
        texts, 2
    )


def test_deduplication_with_small_blocks_matches_brute_force(spark):
    texts = generate_adversarial_texts()
    docs_df = documents(spark, with_edge_case_ids(texts))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "0"}):
        deduped_df = drop_near_duplicates(docs_df, block_members=6)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (doc_id, texts[doc_id])
        for doc_id, *_, is_kept in brute_force_near_duplicates(texts, 5)
        if is_kept
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("union", [10, 200, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(union):
    rng, estimates = np.random.default_rng(union), []
    for _ in range(200):
        elements = rng.integers(0, 2**64, union, np.uint64)
        sets = elements[union // 10 :], elements[: -union // 10]
        sketch_a, sketch_b = (fast_sketch(members, 256) for members in sets)
        assert (sketch_a >> 32).max() < 2 * 256
        estimates.append((sketch_a == sketch_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.1 * np.sqrt(0.8 * 0.2 / 256)


def test_single_element_sketch_is_filled_by_fixed_bin_rounds():
    rounds = fast_sketch(np.array([7], np.uint64), 64) >> 32
    assert 64 <= rounds.max() < 128


def test_links_fully_connected_group_in_one_pass():
    candidate_counts = []

    def match_all(member: int, candidates: list[int]) -> list[int]:
        candidate_counts.append(len(candidates))
        return candidates

    assert len(list(find_spanning_edges(range(1000), match_all))) == 999
    assert candidate_counts == [999]


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="miss"):
        Similarity(bands=8, band_width=16)
