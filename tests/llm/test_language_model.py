"""Test Stupid Backoff scores against a recursive reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from runlens.llm.language_model import score_documents
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_edge_case_ids, words_of


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def reference_score(text: str | None, counts: Counter, order: int) -> tuple:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = sum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    num_oov = sum(not counts[word,] for word in words)
    num_backoffs = sum(not counts[ngram] for ngram in ngrams)
    return (
        len(words),
        num_oov,
        num_backoffs,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def generate_skewed_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    sizes = [*rng.choices(range(60), k=80), 20_000]
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(size))
        for size in sizes
    ]
    return [*EDGE_CASE_TEXTS, *texts, texts[0], "w1 " * 500]


def test_leave_one_out_scores_match_reference_when_sharded(spark):
    texts = generate_skewed_texts(1)
    docs_df = documents(spark, with_edge_case_ids(texts))
    actual = sorted(
        score_documents(docs_df, block_bytes=700, shard_ngrams=3000, passes=2).collect()
    )
    corpus_counts = count_ngrams(texts, 3)
    for row, text in zip(actual, texts, strict=True):
        assert row[1:] == pytest.approx(
            reference_score(text, corpus_counts - count_ngrams([text], 3), 3)
        )


def test_scores_with_ngram_counts_from_separate_corpus(spark):
    texts = generate_skewed_texts(1)
    corpus = generate_skewed_texts(2)
    dfs = (documents(spark, enumerate(dataset)) for dataset in (texts, corpus))
    actual = sorted(score_documents(*dfs, order=4).collect())
    counts = count_ngrams(corpus, 4)
    for row, text in zip(actual, texts, strict=True):
        assert row[1:] == pytest.approx(reference_score(text, counts, 4))


def test_handles_empty_input_and_blocks_without_words(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(-1, "a b"), (2, None)])
    assert score_documents(empty_df).count() == 0
    first, second = sorted(score_documents(docs_df, empty_df, block_bytes=1).collect())
    assert first[1:] == pytest.approx(reference_score("a b", Counter(), 3))
    assert second == (2, 0, 0, 0, 0.0, None)
