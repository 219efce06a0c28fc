"""Tests for secret detection by regex rules and neural network. All credentials here are fake."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from pitchside.llm import secret_network
from pitchside.llm.learning import sigmoid
from pitchside.llm.secret_examples import generate_synthetic_findings
from pitchside.llm.secret_network import Candidate
from pitchside.llm.secret_scan import (
    calibrate,
    fit_secret_model,
    find_recall_threshold,
    scan_secrets,
)
from pitchside.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, data_dir, documents

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = [
    (
        "assign",
        rf"""(?ai)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


@pytest.fixture(scope="module")
def sample(spark):
    return read_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(sample):
    return fit_secret_model(generate_synthetic_findings(sample))


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, (kind, *match.span()))
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_rule_spans_match_reference_patterns(spark, model):
    rng = Random(1)
    fragments = [
        "Token",
        "api_key",
        "toKen",
        " ",
        "=",
        ":",
        '"',
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        "😀",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=200)) for _ in range(200)
    ]
    actual = index_by_doc_id(scan_secrets(documents(spark, texts), model), "secrets")
    for doc_id, text in enumerate(texts):
        rule_spans = [span[:3] for span in actual[doc_id] if span.kind != "model"]
        assert rule_spans == reference_spans(text or "")


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, model):
    texts = ['😀 "API_key" : "0123456789abcdef"', "password = elevenchars"]
    actual = index_by_doc_id(scan_secrets(documents(spark, texts), model), "secrets")
    rule_spans = [
        [span[:3] for span in actual[n] if span.kind != "model"] for n in (0, 1)
    ]
    assert rule_spans == [[("assign", 3, 31), ("hex", 15, 31)], []]


def test_model_detects_secrets_missed_by_rules_without_false_positives(spark, model):
    secrets = ["ghp_Zk3Lq9XvB2mN8rT4wY7cD1fH6jP0sA5uE3gK", "tR7#kq2Lx9", "h4Gt9!xQ2mVw"]
    texts = [
        f"é use {secrets[0]} to log in",
        f'db_pwd = "{secrets[1]}"',
        f"connect to postgres://admin:{secrets[2]}@db.example.com today",
        "see /docs/guide/v12.html or 192.168.100.200 and getAccountManager2",
        "request_id: 3f2b8c1e-9d4a-4e6b-8a7c-5b1d2e3f4a5b and pwd = ********",
    ]
    actual = index_by_doc_id(scan_secrets(documents(spark, texts), model), "secrets")
    detected = [
        [text[span.start : span.end] for span in actual[n]]
        for n, text in enumerate(texts)
    ]
    assert detected == [*([secret] for secret in secrets), [], []]


def test_recall_and_calibration_hold_on_held_out_findings(sample, model):
    held_out = generate_synthetic_findings(sample, 3_000, seed=7).collect()
    probabilities = model.chances([Candidate(*row[:3]) for row in held_out])
    labels = np.array([row.is_secret for row in held_out])
    predicted = probabilities >= model.threshold
    assert predicted[labels].mean() >= 0.98 and labels[predicted].mean() >= 0.9
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_higher_target_recall_lowers_threshold():
    probabilities = np.linspace(0, 1, 1001)
    assert find_recall_threshold(probabilities, 1.0) == 0
    assert (
        find_recall_threshold(probabilities, 0.99)
        < 0.01
        < find_recall_threshold(probabilities, 0.9)
        < 0.1
    )


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(2)
    scores = rng.normal(0, 6, 20_000)
    labels = (rng.random(20_000) < sigmoid(0.5 * scores - 1)).astype(int)
    assert calibrate(scores, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = {k: v.astype(float) for k, v in secret_network.init_weights(rng).items()}
    codes, _ = secret_network.encode_views(
        [Candidate("key=", "aB3" * 20, " é"), Candidate("", "x1", "")]
    )
    labels = np.array([1, 1, 0])
    for name, gradient in secret_network.compute_gradient(
        weights, codes, labels
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        losses = []
        for perturbed in (weights[name] + step, weights[name] - step):
            logits = secret_network.forward({**weights, name: perturbed}, codes).logits
            losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
        assert losses[0] - losses[1] == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-3
        )


def test_rejects_single_class_training_data(sample):
    with pytest.raises(ValueError, match="too few"):
        fit_secret_model(generate_synthetic_findings(sample, 100).where("is_secret"))
