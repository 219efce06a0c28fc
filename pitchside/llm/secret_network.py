"""A character-level CNN that classifies a candidate secret in its context.

Each input, called a view, consists of three segments: the left context, a window of the candidate
and the right context. Its characters are embedded and convolved, then max-pooled per segment and
fed to a small dense layer. A long candidate is split across multiple views and gets the maximum
score among them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchside.llm.learning import Weights, optimize_adam, sigmoid

BEFORE, INSIDE, AFTER = 28, 44, 8
_WIDTH = 5
_EMBEDDING = 12
_FILTERS = 32
_HIDDEN = 24
_VIEW_SEGMENTS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + INSIDE),
    slice(BEFORE + INSIDE, None),
)
_PADDING = "\0" * (_WIDTH // 2)
_BATCH_ROWS, _SCORED_AT_ONCE = 64, 1024


class Candidate(NamedTuple):
    """A potential secret with its left and right context."""

    before: str
    value: str
    after: str

    @classmethod
    def at(cls, text: str, start: int, end: int) -> Candidate:
        """Create a candidate from a text span, with as much context as the network uses."""
        return cls(
            text[max(0, start - BEFORE) : start],
            text[start:end],
            text[end : end + AFTER],
        )


def encode_views(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character codes of all views and the candidate index of each view."""
    views, candidate_ids = [], []
    for candidate_id, (before, value, after) in enumerate(candidates):
        left = before[-BEFORE:].rjust(BEFORE, "\0")
        right = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(0, len(value) - INSIDE)
        for start in [*range(0, last_start, INSIDE), last_start]:
            window = value[start : start + INSIDE].ljust(INSIDE, "\0")
            views.append(_PADDING + left + window + right + _PADDING)
            candidate_ids.append(candidate_id)
    codes = np.frombuffer("".join(views).encode("utf-32-le", "replace"), np.uint32)
    view_length = BEFORE + INSIDE + AFTER + 2 * len(_PADDING)
    return np.minimum(codes, 127).astype(np.uint8).reshape(-1, view_length), np.array(
        candidate_ids, np.int64
    )


def logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    """Return the predicted log-odds that each candidate is a secret."""
    codes, candidate_ids = encode_views(candidates)
    max_logits = np.full(len(candidates), -np.inf)
    for start in range(0, len(codes), _SCORED_AT_ONCE):
        batch = slice(start, start + _SCORED_AT_ONCE)
        np.maximum.at(
            max_logits, candidate_ids[batch], forward(weights, codes[batch]).logits
        )
    return max_logits


def train(
    candidates: Sequence[Candidate], labels: np.ndarray, epochs: int, seed: int
) -> Weights:
    """Train the network by minimizing the log loss."""
    rng = np.random.default_rng(seed)
    codes, candidate_ids = encode_views(candidates)
    order = np.concatenate([rng.permutation(len(codes)) for _ in range(epochs)])
    batches = (
        order[start : start + _BATCH_ROWS]
        for start in range(0, len(order), _BATCH_ROWS)
    )
    return optimize_adam(
        init_weights(rng),
        lambda weights, batch: compute_gradient(
            weights, codes[batch], labels[candidate_ids[batch]]
        ),
        batches,
        rate=0.008,
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights, with similar embeddings within lowercase, uppercase and digits."""
    shapes = {
        "filters": (_EMBEDDING * _WIDTH, _FILTERS),
        "hidden": (len(_VIEW_SEGMENTS) * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    weights = {"embedding": rng.normal(0, 0.3, (128, _EMBEDDING))}
    for dim, char_class in enumerate(
        (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ):
        weights["embedding"][list(char_class.encode()), dim] += 1.5
    for name, (fan_in, fan_out) in shapes.items():
        weights[name] = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
        weights[f"{name}_bias"] = np.zeros(fan_out)
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardCache(NamedTuple):
    """Intermediate results of the forward pass, cached for backpropagation."""

    patches: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def forward(weights: Weights, codes: np.ndarray) -> ForwardCache:
    """Run the forward pass on a batch of views."""
    windows = sliding_window_view(codes, _WIDTH, axis=1)
    patches = (
        weights["embedding"].take(windows, axis=0).reshape(-1, _WIDTH * _EMBEDDING)
    )
    conv = (patches @ weights["filters"]).reshape(len(codes), -1, _FILTERS)
    peaks = np.stack(
        [segment.start + conv[:, segment].argmax(axis=1) for segment in _VIEW_SEGMENTS],
        axis=1,
    )
    peak_values = np.take_along_axis(conv, peaks, axis=1) + weights["filters_bias"]
    pooled = np.maximum(peak_values, 0).reshape(len(codes), -1)
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    output = hidden @ weights["output"] + weights["output_bias"]
    return ForwardCache(patches, peaks, pooled, hidden, output[:, 0])


def compute_gradient(
    weights: Weights, codes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss on a batch of views."""
    cache = forward(weights, codes)
    d_output = ((sigmoid(cache.logits) - labels) / len(codes)).astype(
        cache.logits.dtype
    )[:, None]
    d_hidden = d_output @ weights["output"].T * (cache.hidden > 0)
    d_peaks = (d_hidden @ weights["hidden"].T * (cache.pooled > 0)).reshape(
        cache.peaks.shape
    )
    d_conv = np.zeros((len(codes), BEFORE + INSIDE + AFTER, _FILTERS), d_peaks.dtype)
    np.put_along_axis(d_conv, cache.peaks, d_peaks, axis=1)
    d_conv = d_conv.reshape(-1, _FILTERS)

    d_patches = (d_conv @ weights["filters"].T).reshape(
        len(codes), -1, _WIDTH, _EMBEDDING
    )
    d_embedded = np.zeros((*codes.shape, _EMBEDDING), d_patches.dtype)
    for offset in range(_WIDTH):
        d_embedded[:, offset : offset + d_patches.shape[1]] += d_patches[:, :, offset]
    grads_by_dim = d_embedded.reshape(-1, _EMBEDDING).T
    return {
        "embedding": np.column_stack(
            [np.bincount(codes.ravel(), grad, 128) for grad in grads_by_dim]
        ),
        "filters": cache.patches.T @ d_conv,
        "filters_bias": d_peaks.sum(axis=(0, 1)),
        "hidden": cache.pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": cache.hidden.T @ d_output,
        "output_bias": d_output.sum(axis=0),
    }
