"""A text classifier that predicts per-domain probabilities for each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import encode_utf8
from runlens.llm.hashing import hash_words
from runlens.llm.tasks import map_rows

_TRAINING_STEPS = 200
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed word frequencies. ``weights`` has a column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and the ``posteriors`` in the order of ``domains``.

        Text is split into tokens on ASCII whitespace. Null text has no tokens.
        """

        def classify(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
            for doc_id, text in rows:
                tokens = text.split()
                logits = (
                    _hash_features(tokens, len(self.weights)) @ self.weights + self.bias
                )
                yield doc_id, len(tokens), _softmax(logits.astype(np.float64))

        texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text"))
        return map_rows(
            texts, classify, "doc_id long, n_tokens long, posteriors array<double>"
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    num_features: int = 1024,
) -> DomainClassifier:
    """Fit a classifier that predicts ``labels.domain`` from ``docs.text``, joined on ``doc_id``.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash, so the driver
    collects at most ``max_examples * num_features`` feature values. Labels that contain a null or
    have no matching document are ignored. If an id has multiple labels or texts, the minimum is
    used. With no training examples, the classifier has no domains.
    """
    sampled_labels = (
        labels.filter(F.col("domain").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.col("domain").cast("string")).alias("domain"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", encode_utf8("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "domain")
        .agg(F.min("text"))
    )

    def extract_features(rows: Iterator[tuple[int, str, bytes]]) -> Iterator[tuple]:
        for doc_id, domain, text in rows:
            yield doc_id, domain, _hash_features(text.split(), num_features).tobytes()

    features_df = map_rows(
        examples, extract_features, "doc_id long, domain string, features binary"
    )
    rows = sorted(features_df.collect())
    if not rows:
        return DomainClassifier((), np.zeros((num_features, 0)), np.zeros(0))
    domains = tuple(sorted({row.domain for row in rows}))
    inputs = np.stack([np.frombuffer(row.features, np.float32) for row in rows])
    targets = np.eye(len(domains), dtype=np.float32)[
        [domains.index(row.domain) for row in rows]
    ]
    return DomainClassifier(domains, *_fit_softmax(inputs, targets))


def _hash_features(tokens: list[bytes], num_features: int) -> np.ndarray:
    """Return the square roots of the hashed token frequencies, a vector with unit L2 norm."""
    counts = np.bincount(
        (hash_words(tokens) % num_features).view(np.int64), minlength=num_features
    )
    return np.sqrt(counts.astype(np.float32) / max(len(tokens), 1))


def _fit_softmax(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with Nesterov momentum, bounding the step size to avoid divergence."""
    feature_means = inputs.mean(axis=0)
    inputs = inputs - feature_means
    curvature = float(np.linalg.norm(inputs.T @ inputs)) / len(inputs) + _L2_PENALTY
    # Model the bias as a constant feature, scaled so it can use the same step size as the weights.
    bias_column = np.full((len(inputs), 1), np.sqrt(curvature), np.float32)
    inputs = np.hstack([inputs, bias_column])
    weights = lookahead = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        errors = _softmax(inputs @ lookahead) - targets
        gradient = (errors.T @ inputs).T / len(inputs) + _L2_PENALTY * lookahead
        prev_weights = weights
        weights = lookahead - gradient / (curvature / 2 + _L2_PENALTY)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], weights[-1] * bias_column[0] - feature_means @ weights[:-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
