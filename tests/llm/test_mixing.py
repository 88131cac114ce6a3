"""Test the domain classifier on held-out texts, and fitted sampling rates against their targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from runlens.llm.domains import fit_domain_classifier
from runlens.llm.mixing import fit_rates, mix_documents, compute_mixing_rates
from tests.llm.samples import EDGE_CASE_TEXTS, documents, table, with_edge_case_ids

WEIGHTS = {"code": 1, "law": 1, "news": 2, "absent": 5}


def generate_corpus() -> tuple[list[str], list[str]]:
    rng = random.Random(1)
    domains = rng.choices(["code", "law", "news"], [6, 2, 3], k=900)
    return domains, [
        " ".join(
            f"{rng.choice([domain, 'any'])}{rng.randrange(40)}" for _ in range(size)
        )
        for domain, size in zip(domains, rng.choices(range(20, 120), k=900))
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    domains, texts = generate_corpus()
    labels = [
        *list(enumerate(domains))[:300],
        (0, domains[0]),
        (1, None),
        (None, "x"),
        (-1, "y"),
    ]
    labels_df = table(spark, labels, "doc_id long, domain string")
    return fit_domain_classifier(
        documents(spark, enumerate(texts)), labels_df, max_examples=200
    )


def test_mixing_meets_target_proportions_and_applies_copy_counts(spark, classifier):
    domains, texts = generate_corpus()
    texts += [*EDGE_CASE_TEXTS, "law1 " * 2000]
    docs_df = documents(spark, with_edge_case_ids(texts))
    rows = sorted(compute_mixing_rates(docs_df, classifier, WEIGHTS).collect())
    assert classifier.domains == ("code", "law", "news")
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    assert np.mean([row.domain == domains[row.doc_id] for row in rows[300:900]]) > 0.99
    assert [(row.domain, row.rate, row.copies) for row in rows[900:903]] == [
        (None, 0, 0)
    ] * 3

    domain_tokens = np.array(
        [np.multiply(row.posteriors, row.n_tokens) for row in rows]
    )
    for column, tolerance in (("rate", 0.001), ("copies", 0.05)):
        totals = np.array([row[column] for row in rows]) @ domain_tokens
        assert totals / domain_tokens.sum() == pytest.approx(
            [0.25, 0.25, 0.5], abs=tolerance
        )

    mixed_df = mix_documents(docs_df, classifier, WEIGHTS)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_infeasible_targets_yield_constrained_optimum(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 100, 40)
    posteriors = rng.dirichlet([0.2] * 3, 40)
    domain_tokens = posteriors * token_counts[:, None]
    targets = token_counts.sum() * np.array([0.9, 0.1, 0.0])
    scale = domain_tokens.sum(axis=0)

    def compute_loss(rates: np.ndarray) -> float:
        return ((rates @ domain_tokens - targets) ** 2 / scale).sum()

    optimal_rates = np.ones(40)
    for i in list(range(40)) * 300:
        gradient = (
            domain_tokens[i] * (optimal_rates @ domain_tokens - targets) / scale
        ).sum()
        optimal_rates[i] = np.clip(
            optimal_rates[i] - gradient / (domain_tokens[i] ** 2 / scale).sum(), 0, 1.5
        )

    rows = zip(range(40), token_counts.tolist(), posteriors.tolist())
    posteriors_df = table(
        spark, rows, "id long, n_tokens long, posteriors array<double>"
    )
    fitted_df = fit_rates(posteriors_df, targets, max_rate=1.5, tolerance=1e-3)
    rates = np.array([row.rate for row in sorted(fitted_df.collect())])
    assert rates.min() == 0 and rates.max() == 1.5
    assert compute_loss(rates) <= 1.02 * compute_loss(optimal_rates)


def test_handles_untrained_classifier_and_empty_input(spark, classifier):
    docs_df = documents(spark, [(1, "a b"), (2, None), (3, "word " * 100_000)])
    untrained_classifier = fit_domain_classifier(
        docs_df, table(spark, [], "doc_id long, domain string")
    )
    rates_df = compute_mixing_rates(docs_df, untrained_classifier, WEIGHTS).select(
        "doc_id", "n_tokens", "domain", "copies"
    )
    assert sorted(rates_df.collect()) == [
        (1, 2, None, 1),
        (2, 0, None, 0),
        (3, 100_000, None, 1),
    ]
    assert mix_documents(documents(spark, []), classifier, WEIGHTS).count() == 0
