"""Tests comparing quality signals to a Python reference and the label model to known accuracies."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runlens.llm import plans
from runlens.llm.quality import (
    filter_quality,
    fit_label_model,
    score_quality,
    compute_text_signals,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    uses_python,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def base_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_base_counts_match_python_reference_on_edge_cases(spark):
    repeats = ["a a a", "a a a a", "a b c x a b c y A b c", "#1 <b>*</b> 5% & $2 | x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *repeats,
        generate_prose(1, 49),
        generate_prose(2, 50),
        generate_prose(3, 60_000),
        "go on " * 30_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    scored_rows = score_quality(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in BASE_COUNT_COLUMNS)) for row in scored_rows
    ) == Counter((doc_id, *base_counts(text)) for doc_id, text in rows)
    for row in scored_rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert 0 <= row.p_good <= 1 and not (row.kept and row.base_failed)


def test_filter_tolerates_one_failed_rule_and_drops_low_quality_documents(spark):
    good_texts = [generate_prose(seed, 150) for seed in range(40)]
    good_texts.append(
        generate_prose(50, 200) + "\nRead on.\nRead on again.\nMore." + "\nMore." * 5
    )
    # Synthetic low-quality text: words with trailing symbols, and navigation menus.
    bad_texts = [
        generate_prose(seed, 90).replace(" ", "### ") + "###" for seed in range(60, 65)
    ]
    bad_texts += [
        " | ".join(re.findall(r"\w{4,}", generate_prose(seed, 90)))
        for seed in range(70, 75)
    ]
    docs_df = documents(spark, enumerate(good_texts + bad_texts))
    filtered_df = filter_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter(F.col("doc_id") < len(good_texts)).collect()
    )
    assert -1 in score_quality(docs_df).filter("doc_id = 40").first().votes


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)
    rows = []
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        rows.append(([vote * (rng.random() < 0.7) for vote in votes],))
    model = fit_label_model(
        table(spark, rows, "v array<int>").select(F.col("v").alias("votes")), 5
    )
    assert (model.prior, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions_df = (
        plans.quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in predictions_df.collect()
    )
    assert confusion_matrix[1, False] == 0 and confusion_matrix[1, True] > 200
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows_and_signals_use_no_python_udfs(spark):
    assert filter_quality(documents(spark, [])).count() == 0
    assert not uses_python(spark.range(1).select(compute_text_signals(F.col("id"))))
