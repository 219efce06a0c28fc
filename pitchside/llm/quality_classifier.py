"""Score document quality with a factorization machine.

The features are hashed words, structural text statistics and hashed metadata. Low-rank interactions
let the model learn, for example, that a high symbol ratio is fine alongside certain words. It is
fitted on a bounded sample of labeled rows and then broadcast to score every text on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pitchside.llm.arrays import (
    RaggedArray,
    to_struct_array,
    hash_strings,
    in_slices,
    dictionary_encode_words,
)
from pitchside.llm.columns import text_or_empty
from pitchside.llm.factorisation_machine import SparseFeatures, fit, logits
from pitchside.llm.frames import hash_sample, stored, unique_column_name
from pitchside.llm.learning import Weights, sigmoid
from pitchside.llm.text_statistics import text_statistics

MIN_SCORE = 0.3
WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
STRUCTURE_FEATURES = 13
_FIRST_STRUCTURE_FEATURE = WORD_BUCKETS + METADATA_BUCKETS
_BATCH_ROWS, _STEPS = 128, 400


class QualityModel(NamedTuple):
    """A fitted model, with the means and standard deviations that scale its structure features."""

    weights: Weights
    means: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 6,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of ``labels.quality`` (0 or 1) on at most ``max_rows`` hash-sampled documents.

    ``metadata`` lists SQL expressions over the documents, which are used as categorical features.
    Null labels and labels with no matching document are ignored, and conflicting labels are
    averaged. If there are no labeled documents, the model scores every text as 0.5.
    """
    valid_labels = labels.where(col("quality").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = stored(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    )
    sampled_labels = hash_sample(doc_labels, "doc_id", max_rows, seed)
    row = struct(text_or_empty().alias("text"), _hash_metadata(metadata).alias("meta"))
    features = in_slices(
        _extract_training_features,
        "columns binary, values binary, structure binary",
        *(col("text"), col("meta")),
    )
    sample = (
        docs.select("doc_id", row.alias("row"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("row").alias("row"))
        .select("draw", "label", "row.*")
        .select("draw", "label", features.alias("described"))
        .toArrow()
        .sort_by("draw")
        .flatten()
    )
    return _fit_sample(sample, tuple(metadata), rank, seed)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of good quality. Null text is scored as empty text.

    The score depends only on the row's text and the model's metadata expressions, so duplicate rows
    get identical scores.
    """
    return docs.withColumn("score", _predict_score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, _predict_score(docs, model))
        .where(col(score_col) >= min_score)
        .drop(score_col)
    )


class _TextFeatures(NamedTuple):
    """Hashed feature indices, their values and unscaled structure features for a batch of texts."""

    columns: RaggedArray
    values: np.ndarray
    structure: np.ndarray

    def features(self, means: np.ndarray, stds: np.ndarray) -> SparseFeatures:
        rows, columns = np.divmod(np.arange(self.structure.size), STRUCTURE_FEATURES)
        return SparseFeatures(
            len(self.structure),
            np.concatenate([self.columns.owners, rows]),
            np.concatenate([self.columns.values, _FIRST_STRUCTURE_FEATURE + columns]),
            np.concatenate(
                [self.values, np.arcsinh((self.structure - means) / stds).ravel()]
            ),
        )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    buckets = (
        pmod(xxhash64(lit(i), expr(sql_expr).cast("string")), METADATA_BUCKETS)
        for i, sql_expr in enumerate(metadata)
    )
    return array_distinct(array(*buckets).cast("array<int>"))


def _extract_features(texts: pa.Array, categories: pa.Array) -> _TextFeatures:
    words, vocabulary = dictionary_encode_words(texts)
    word_buckets = (
        hash_strings(pc.ascii_lower(vocabulary)) % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    metadata_buckets = RaggedArray.of_lists(categories)
    flat_indices = (
        np.concatenate([words.owners, metadata_buckets.owners])
        * _FIRST_STRUCTURE_FEATURE
    )
    flat_indices += np.concatenate(
        [word_buckets[words.values], WORD_BUCKETS + metadata_buckets.values]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, _FIRST_STRUCTURE_FEATURE)

    is_word = columns < WORD_BUCKETS
    term_freqs = np.where(is_word, counts / np.maximum(words.lengths, 1)[rows], 0)
    n_distinct, simpson_index = (
        np.bincount(rows, weights, len(texts)) for weights in (is_word, term_freqs**2)
    )
    return _TextFeatures(
        RaggedArray.of_lengths(columns, np.bincount(rows, minlength=len(texts))),
        np.where(is_word, np.sqrt(term_freqs), 1.0),
        _compute_structure_features(
            text_statistics(texts, words), n_distinct, simpson_index
        ),
    )


def _compute_structure_features(
    counts: dict[str, np.ndarray], n_distinct: np.ndarray, simpson_index: np.ndarray
) -> np.ndarray:
    n_words, n_chars, n_lines = (
        np.maximum(counts[key], 1) for key in ("n_words", "word_chars", "n_lines")
    )
    ratios = [
        counts["n_symbols"] / n_chars,
        counts["n_capitals"] / n_chars,
        counts["n_digits"] / n_chars,
        counts["n_stops"] / n_chars,
        counts["n_exclamations"] / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        n_distinct / n_words,
        simpson_index,
        1 / n_words,
    ]
    lengths = [n_words, n_words / n_lines, n_chars / n_words]
    return np.column_stack([*np.sqrt(ratios), *np.log(lengths)])


def _extract_training_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
    columns, values, structure = _extract_features(texts, categories)
    row_lengths = np.full(len(texts), STRUCTURE_FEATURES)
    return to_struct_array(
        columns=RaggedArray(
            columns.values.astype(np.int16), columns.offsets
        ).to_bytes(),
        values=RaggedArray(values.astype(np.float16), columns.offsets).to_bytes(),
        structure=RaggedArray.of_lengths(structure.ravel(), row_lengths).to_bytes(),
    )


def _fit_sample(
    sample: pa.Table, metadata: tuple[str, ...], rank: int, seed: int
) -> QualityModel:
    columns = RaggedArray.of_bytes(sample["described.columns"], np.int16)
    values = RaggedArray.of_bytes(sample["described.values"], np.float16)
    structure = RaggedArray.of_bytes(sample["described.structure"], np.float64).values
    structure, labels = (
        structure.reshape(-1, STRUCTURE_FEATURES),
        sample["label"].to_numpy(),
    )
    means, stds = np.zeros(STRUCTURE_FEATURES), np.ones(STRUCTURE_FEATURES)
    if len(labels):
        means, stds = structure.mean(axis=0), structure.std(axis=0) + 0.02

    def build_batch(rows: np.ndarray) -> tuple[SparseFeatures, np.ndarray]:
        text_features = _TextFeatures(
            columns.take(rows), values.take(rows).values, structure[rows]
        )
        return text_features.features(means, stds), labels[rows]

    n_batches = -(-len(labels) // _BATCH_ROWS)
    batches = [
        build_batch(np.arange(start, len(labels), n_batches))
        for start in range(n_batches)
    ]
    n_features = _FIRST_STRUCTURE_FEATURE + STRUCTURE_FEATURES
    n_steps = max(_STEPS, 3 * n_batches)
    return QualityModel(
        fit(batches, n_features, rank, n_steps, seed), means, stds, metadata
    )


def _predict_score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.means, model.spreads)
    )

    def predict_proba(texts: pa.Array, categories: pa.Array) -> pa.Array:
        weights, means, stds = broadcast_model.value
        features = _extract_features(texts, categories).features(means, stds)
        return pa.array(sigmoid(logits(weights, features)))

    return in_slices(
        predict_proba, "double", text_or_empty(), _hash_metadata(model.metadata)
    )
