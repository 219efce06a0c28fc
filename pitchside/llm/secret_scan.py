"""Credential detection using fixed rules, plus a neural classifier for all other candidates.

The network's output is calibrated to a probability on held-out findings. The same findings are
used to lower the decision threshold until it meets a target recall, since a false negative costs
more than a false positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchside.llm.arrays import in_slices
from pitchside.llm.columns import text_or_empty
from pitchside.llm.frames import hash_sample
from pitchside.llm.learning import Weights, sigmoid
from pitchside.llm.secret_candidates import BASE_RULES, CANDIDATE_RULES
from pitchside.llm.secret_network import Candidate, logits, train

MODEL_KIND = "model"
KINDS = (*BASE_RULES, MODEL_KIND)
_SECRETS_SCHEMA = "array<struct<kind:string,start:int,end:int,chance:double>>"
# Z-score for a one-sided 95% confidence bound.
_CONFIDENCE_Z_SCORE = 1.645


class SecretModel(NamedTuple):
    """Trained network weights, Platt scaling parameters and the decision threshold."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def chances(self, candidates: list[Candidate]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(self.slope * logits(self.weights, candidates) + self.intercept)


def fit_secret_model(
    findings_df: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    epochs: int = 6,
    seed: int = 0,
) -> SecretModel:
    """Train on at most ``max_findings`` rows of ``before``, ``value``, ``after``, ``is_secret``.

    A quarter of the values are held out for calibration. The threshold is 0.5, or lower if needed
    to meet ``min_recall`` with 95% confidence. Unlabeled findings are ignored. Raises `ValueError`
    if either split lacks positive or negative examples.
    """
    text_cols = [text_or_empty(name).alias(name) for name in Candidate._fields]
    labeled_df = findings_df.select(
        *text_cols, col("is_secret").cast("int").alias("label")
    ).dropna()
    rows = hash_sample(labeled_df, "value", max_findings, seed).collect()

    def get_split(held_out: bool) -> tuple[list[Candidate], np.ndarray]:
        split_rows = [row for row in rows if (row.draw % 4 == 0) == held_out]
        if {row.label for row in split_rows} != {0, 1}:
            raise ValueError(
                "too few labelled findings: both secrets and harmless ones are needed"
            )
        return [Candidate(*row[:3]) for row in split_rows], np.array(
            [row.label for row in split_rows]
        )

    (candidates, labels), train_split = get_split(held_out=True), get_split(
        held_out=False
    )
    weights = train(*train_split, epochs, seed)
    scores = logits(weights, candidates)
    slope, intercept = calibrate(scores, labels)
    threshold = find_recall_threshold(
        sigmoid(slope * scores + intercept)[labels == 1], min_recall
    )
    return SecretModel(weights, slope, intercept, min(threshold, 0.5))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets``, an array of spans with ``kind``, ``start``, ``end`` and ``chance``.

    Spans are sorted by start and kind. Offsets are in code points, with ``end`` exclusive. Matches
    of the fixed rules are always reported, with probability 1. Model detections not covered by a
    rule match are added, with overlapping spans merged. A null or empty text has no spans, and
    identical texts get identical spans.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        span_fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "chance": pa.float64(),
        }
        return pa.array(_find_secrets(texts, model), pa.list_(pa.struct(span_fields)))

    return docs.withColumn(
        "secrets", in_slices(scan_batch, _SECRETS_SCHEMA, text_or_empty())
    )


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return its slope and intercept.

    Platt's label smoothing keeps the slope finite even when the classes are perfectly separable.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(features @ coefs)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def find_recall_threshold(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold that meets ``min_recall`` with 95% confidence."""
    expected_misses = len(positive_probs) * (1 - min_recall)
    max_misses = math.floor(
        expected_misses
        - _CONFIDENCE_Z_SCORE * math.sqrt(expected_misses * min_recall)
        - 0.5
    )
    return float(np.sort(positive_probs)[max(max_misses, 0)])


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    chance: float


def _find_secrets(texts: pa.Array, model: SecretModel) -> list[list[_Span]]:
    spans_by_row: list[list[_Span]] = [[] for _ in range(len(texts))]
    for kind, rule in BASE_RULES.items():
        for row, _, start, end in rule.search(texts):
            spans_by_row[row].append(_Span(kind, start, end, 1.0))
    candidates = {
        (row, start, end): Candidate.at(text, start, end)
        for rule in CANDIDATE_RULES
        for row, text, start, end in rule.search(texts)
    }
    for (row, start, end), prob in zip(
        candidates, model.chances(list(candidates.values()))
    ):
        if prob >= model.threshold:
            spans_by_row[row].append(
                _Span(MODEL_KIND, start, end, round(float(prob), 4))
            )
    return [
        sorted(
            _resolve_overlaps(spans),
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )
        for spans in spans_by_row
    ]


def _resolve_overlaps(spans: list[_Span]) -> Iterator[_Span]:
    """Yield all rule spans, then the model spans not contained in one, with overlaps merged."""
    max_rule_end, model_spans = 0, []
    for span in sorted(spans, key=lambda s: (s.start, s.kind == MODEL_KIND)):
        if span.kind != MODEL_KIND:
            max_rule_end = max(max_rule_end, span.end)
            yield span
        elif span.end <= max_rule_end:
            continue
        elif model_spans and span.start < (last := model_spans[-1]).end:
            end = max(last.end, span.end)
            prob = max(last.chance, span.chance)
            model_spans[-1] = last._replace(end=end, chance=prob)
        else:
            model_spans.append(span)
    yield from model_spans
