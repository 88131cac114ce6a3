"""Resample a corpus to target domain weights using soft domain membership.

Document i has n(i) tokens and a posterior p(i, d) for domain d. At sampling rate r(i), the expected
token count of domain d is the sum of r(i) n(i) p(i, d). Projected gradient descent finds the rates
that minimize the squared error between these totals and the targets. Each step is one aggregation
over a DataFrame without the text column, and only the totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.domains import DomainClassifier
from runlens.llm.frames import join_with_auto_broadcast, deduplicate_by_key
from runlens.scratch import ScratchDir, materialize

# Checkpoint interval for the rates. In between, they are recomputed from the last checkpoint.
_STEPS_PER_CHECKPOINT = 8


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's sampling rate for a mix of ``total_tokens``, which defaults to
    the token count of the corpus.

    Returns ``doc_id``, ``n_tokens``, the most likely ``domain`` (ties go to the first by name), the
    ``posteriors``, the fitted ``rate`` from 0 to ``max_rate``, and ``copies``: the rate rounded up
    or down using a hash of the id and ``seed``, so rounding is unbiased and deterministic.
    ``weights`` are normalized over the classifier's domains, and a domain missing from ``weights``
    gets weight 0. Infeasible targets are approximated as closely as the bounds allow.

    A null or blank text has no tokens, a null domain and rate 0. If no known domain has a positive
    weight, there is no target to fit and the rate is 1. Texts are never truncated. Rows with a null
    id are dropped and the rest are deduplicated by id (see :func:`deduplicate_by_key`). Other
    columns are ignored, and empty input returns no rows.
    """
    deduped_df = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id")
    return _compute_rates(deduped_df, classifier, weights, total_tokens, max_rate, seed)


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row ``copies`` times (see :func:`compute_mixing_rates`), keeping all columns."""
    deduped_df = deduplicate_by_key(docs, "doc_id")
    rates_df = _compute_rates(
        deduped_df, classifier, weights, total_tokens, max_rate, seed
    )
    sampled_df = rates_df.filter(F.col("copies") > 0).select("doc_id", "copies")
    joined_df = join_with_auto_broadcast(
        deduped_df.select("doc_id", F.struct("*").alias("row")),
        sampled_df,
        "doc_id",
        "inner",
    )
    return joined_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def fit_rates(
    posteriors_df: DataFrame,
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a ``rate`` to rows of ``n_tokens`` and ``posteriors``, fitted to domain token targets.

    Each domain's squared error is divided by its available tokens, and each document's rate change
    is weighted by its token count. This bounds the curvature by 1, so a unit step is always stable
    and converges in one iteration for hard memberships. Descent starts from uniform rates and stops
    when no domain total changes by more than ``tolerance`` times the sum of the targets.
    """
    targets = np.asarray(targets, np.float64)
    available = _expected_domain_tokens(posteriors_df, F.lit(1.0), len(targets))
    if not (available.sum() > 0 and targets.sum() > 0):
        return materialize(posteriors_df.withColumn("rate", F.lit(min(1.0, max_rate))))

    initial_rate = min(targets.sum() / available.sum(), max_rate)
    rates_df = posteriors_df.withColumn("rate", F.lit(float(initial_rate)))
    totals = initial_rate * available
    steps = []
    with ScratchDir(posteriors_df.sparkSession) as scratch:
        for _ in range(max_steps):
            if len(steps) == _STEPS_PER_CHECKPOINT:
                rates_df, steps = (
                    scratch.keep(rates_df.withColumn("rate", _after(steps, max_rate))),
                    [],
                )
            residuals = np.divide(
                totals - targets,
                available,
                np.zeros_like(available),
                where=available > 0,
            )
            steps.append(residuals.tolist())
            prev_totals, totals = totals, _expected_domain_tokens(
                rates_df, _after(steps, max_rate), len(targets)
            )
            if np.abs(totals - prev_totals).max() <= tolerance * targets.sum():
                break
        return materialize(rates_df.withColumn("rate", _after(steps, max_rate)))


def _compute_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
    seed: int,
) -> DataFrame:
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight cannot be negative")
    if not 0 < max_rate < np.inf or (total_tokens is not None and total_tokens <= 0):
        raise ValueError(
            "the greatest rate and the size of the mix must be positive and finite"
        )
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], np.float64
    )
    with ScratchDir(docs.sparkSession) as scratch:
        posteriors_df = scratch.keep(classifier.predict(docs))
        total_tokens = (
            total_tokens or posteriors_df.agg(F.sum("n_tokens")).first()[0] or 0
        )
        rates_df = fit_rates(
            posteriors_df,
            total_tokens * domain_weights / (domain_weights.sum() or 1),
            max_rate,
        )

    has_tokens = F.col("n_tokens") > 0
    rate = F.when(has_tokens, F.col("rate")).otherwise(0.0)
    top_domain_idx = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    domain = F.get(
        F.lit(list(classifier.domains)).cast("array<string>"), top_domain_idx
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(
        1 << 53
    )
    return rates_df.select(
        "doc_id",
        "n_tokens",
        F.when(has_tokens, domain).alias("domain"),
        "posteriors",
        rate.alias("rate"),
        F.floor(rate + uniform_draw).alias("copies"),
    )


def _after(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Apply gradient steps, each given as per-domain residuals, to the checkpointed ``rate``."""
    rate_sql = "rate"
    for residuals in steps:
        gradient = " + ".join(
            f"posteriors[{d}] * {value}D" for d, value in enumerate(residuals)
        )
        rate_sql = f"least(greatest({rate_sql} - ({gradient}), 0D), {max_rate}D)"
    return F.expr(rate_sql)


def _expected_domain_tokens(
    posteriors_df: DataFrame, rate: Column, domain_count: int
) -> np.ndarray:
    """Return the expected token count of each domain."""
    sums = (
        F.sum(F.col("tokens") * F.col("posteriors")[domain])
        for domain in range(domain_count)
    )
    expected_df = posteriors_df.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posteriors"
    )
    return np.array(
        [total or 0.0 for total in expected_df.agg(F.count("*"), *sums).first()[1:]]
    )
