"""Tests for parity between plans and their reference SQL, and for each corpus pipeline stage."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from runlens.llm import plans, plans_sql
from runlens.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from tests.compare import assert_same_table, run_sql
from tests.llm.test_near_duplicates import brute_force_near_duplicates

SQL_BY_PLAN = {
    plans.near_duplicates: plans_sql.NEAR_DUPLICATES_SQL,
    plans.archived_pages: plans_sql.ARCHIVED_PAGES_SQL,
    plans.backoff_scores: plans_sql.BACKOFF_SCORES_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, data_root, plan):
    data_dir = str(data_root / "sf0.001")
    assert_same_table(plan(spark, data_dir), run_sql(SQL_BY_PLAN[plan], data_dir))


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, data_dir):
            assert (
                docs_df.dtypes
                == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
            )
            stage_inputs.append(sorted(docs_df.collect()))
            return stage(session, docs_df, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = sorted(corpus_pipeline.run(spark, sample_dir).collect())
    raw, filtered, deduplicated, mixed = stage_inputs
    assert {*mixed} < {*deduplicated} < {*filtered} < {*raw}

    cluster_assignments = brute_force_near_duplicates([doc.text for doc in filtered], 5)
    assert deduplicated == [
        doc for doc, (*_, is_kept) in zip(filtered, cluster_assignments) if is_kept
    ]

    def compute_english_fraction(docs) -> float:
        english_chars = sum(doc.n_chars for doc in docs if doc.lang == "en")
        return english_chars / sum(doc.n_chars for doc in docs)

    assert compute_english_fraction(deduplicated) > 0.55
    assert compute_english_fraction(mixed) == pytest.approx(0.4, abs=0.05)

    reference = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    assert [(row.doc_id, row.token_ids, row.round_trip) for row in encoded] == [
        (doc.doc_id, reference.encode(doc.text), True) for doc in mixed
    ]
