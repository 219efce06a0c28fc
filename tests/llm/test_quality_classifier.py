"""Tests for the factorisation machine's logits, gradients and held-out accuracy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from pitchside.llm import factorisation_machine as machine
from pitchside.llm.quality_classifier import (
    fit_classifier,
    filter_by_quality,
    score_documents,
)
from pitchside.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    data_dir,
    documents,
    read_sample_rows,
)


def to_sparse_features(dense: np.ndarray) -> machine.SparseFeatures:
    return machine.SparseFeatures(len(dense), *dense.nonzero(), dense[dense.nonzero()])


def generate_weights_and_features() -> tuple[dict, np.ndarray]:
    rng = np.random.default_rng(1)
    shapes = {"bias": 1, "linear": 6, "factors": (3, 6)}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    return weights, rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.7)


def test_linear_time_logits_match_pairwise_sum():
    weights, dense = generate_weights_and_features()
    dot_products = weights["factors"].T @ weights["factors"]
    interactions = sum(
        dot_products[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(6), 2)
    )
    expected = weights["bias"] + dense @ weights["linear"] + interactions
    assert machine.logits(weights, to_sparse_features(dense)) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    weights, dense = generate_weights_and_features()
    features = to_sparse_features(dense)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = machine.logits({**weights, name: weights[name] + delta}, features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in machine.compute_gradient(weights, features, labels).items():
        step = np.random.default_rng(2).normal(0, 1e-6, gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), 1e-4
        )


def test_learns_interactions_between_words_and_metadata(spark):
    cases = [
        ("tea", "en", 1),
        ("tea", "de", 0),
        ("tee", "en", 0),
        ("tee", "de", 1),
    ] * 20
    schema = "doc_id long, text string, lang string, quality int"
    docs = spark.createDataFrame([(n, *case) for n, case in enumerate(cases)], schema)
    scored = score_documents(
        docs, fit_classifier(docs, docs, metadata=["lang"])
    ).collect()
    assert all(abs(row.score - row.quality) < 0.2 for row in scored)


def test_classifies_held_out_documents_accurately(spark):
    predicted = index_by_doc_id(
        quality_scores(spark, data_dir("sf0.1")).where("held_out"), "predicted"
    )
    labelled = [
        row for row in read_sample_rows("sf0.1", "labels") if row["doc_id"] in predicted
    ]
    high_quality, low_quality = (
        [predicted[r["doc_id"]] for r in labelled if r["quality"] == q] for q in (1, 0)
    )
    assert np.mean(high_quality) > 0.98 and np.mean(low_quality) < 0.25


def test_keeps_all_documents_without_valid_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels = spark.createDataFrame(
        [(0, None), (None, 0), (999, 0)], "doc_id long, quality int"
    )
    model = fit_classifier(docs, labels)
    assert set(index_by_doc_id(score_documents(docs, model), "score").values()) == {0.5}
    assert filter_by_quality(docs, model).count() == len(EDGE_CASE_TEXTS)
