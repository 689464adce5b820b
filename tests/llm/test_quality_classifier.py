"""Test that the label model recovers known accuracies and the scorer generalizes to unseen text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import collect_normalized_rows
from watchlake.llm.quality_classifier import (
    filter_by_quality,
    score_documents,
    train_quality_model,
)
from watchlake.llm.queries import document_quality
from watchlake.llm.tables import read_table
from watchlake.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.6, 0.97])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.55, 0.8])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert np.mean(model_predictions == is_good[:, 0]) > np.mean(
        majority_predictions == is_good[:, 0]
    )


def test_predictions_match_held_out_manual_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs.join(labels, "doc_id", "left_anti"), sample_texts=400
    )
    predictions = (
        score_documents(docs, model)
        .join(labels, "doc_id")
        .selectExpr("quality", "int(kept) k")
    )
    keep_rate = dict(predictions.groupBy("quality").avg("k").collect())
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.05


def test_keeps_all_clean_documents_despite_heavily_duplicated_spam(spark, tmp_path):
    clean = [prose(n, 1 + 3 * n) for n in range(100)]
    docs = documents(spark, clean + ["BUY!! NOW!! ### " * 30] * 300)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    accepted_docs = document_quality(spark, str(tmp_path)).filter("kept")
    assert {row.doc_id for row in accepted_docs.collect()} == set(range(100))


def test_edge_case_classification_is_independent_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    model = train_quality_model(docs)
    repartitioned_model = train_quality_model(docs.repartition(5))
    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert collect_normalized_rows(
        filter_by_quality(docs, model)
    ) == collect_normalized_rows(docs.filter("text != ''"))


def test_model_trained_on_empty_corpus_accepts_nonblank_text(spark):
    model = train_quality_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    assert model.scores(pa.array(["word", " ", None])) == pytest.approx([0.8, 0, 0])
