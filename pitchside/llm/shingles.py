"""Word shingle sets, pruned for a prefix-filtered similarity join.

Document frequencies are computed for all shingles. A shingle unique to one text only contributes to
its set size, and a text with too many unique shingles cannot be similar to any other. Each remaining
text gets a prefix of its rarest shingles, long enough that two similar sets must share one of them.

Counts are pre-aggregated per batch of texts. A batch emits each distinct shingle once, in packed
rows. This limits skew: even a shingle found in every text sends its reducer one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length

from pitchside.llm.arrays import (
    RaggedArray,
    hash_strings,
    dictionary_encode_words,
    slice_bounds,
)
from pitchside.llm.frames import get_shuffle_partitions

_BATCH_BYTES, _MAX_BATCH_TEXTS = 2 << 20, 8192
# Bytes of text per bucket, which amounts to about a million shingles aggregated at once.
_BUCKET_BYTES = 6 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "batch long, bucket long, marks binary, counts binary"
_PROFILE_SCHEMA = "size long, shingles binary, prefix array<long>"


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    words, vocabulary = dictionary_encode_words(pc.ascii_lower(texts))
    padded_lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    padded = RaggedArray.of_lengths(
        np.zeros(padded_lengths.sum(), np.uint64), padded_lengths
    )
    word_positions = padded.offsets[words.owners] + words.places
    padded.values[word_positions] = hash_strings(vocabulary)[words.values]

    hashes = padded.values.copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes[:-offset] += padded.values[offset:]
    in_bounds = padded.places <= np.repeat(padded_lengths - width, padded_lengths)
    sets = RaggedArray(hashes, padded.offsets).where(in_bounds)

    for start, stop in zip(sets.offsets, sets.offsets[1:]):
        sets.values[start:stop].sort()
    return sets.where((sets.places == 0) | (sets.values != np.roll(sets.values, 1)))


def profile_texts(texts_df: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, shared ``shingles`` and ``prefix``.

    The last two are empty for a text that cannot reach ``min_percent`` similarity with any other.
    The input must be deduplicated and materialized, with unique, mostly consecutive ``node`` IDs.
    """
    n_texts, n_bytes = texts_df.agg(count("*"), F.sum(octet_length("text") + 1)).first()
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_batches = max(n_partitions, (n_bytes or 0) // _BATCH_BYTES)
    buckets = max(n_partitions, (n_bytes or 0) // _BUCKET_BYTES)
    batch_size = min(n_texts // n_batches + 1, _MAX_BATCH_TEXTS)
    batched_df = texts_df.withColumn("batch", expr(f"node DIV {batch_size}"))

    counts_df = batched_df.select("batch", "text").mapInArrow(
        partial(_count_shingles, width, buckets), _COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("bucket").applyInArrow(
        _merge_shingle_counts, _COUNTS_SCHEMA
    )

    def profile_group(batch: pa.Table, totals: pa.Table) -> pa.Table:
        return _profile_batch(batch, totals, width, buckets, min_percent)

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts_df.drop("text").dtypes
    )
    cogrouped = batched_df.groupBy("batch").cogroup(totals_df.groupBy("batch"))
    return cogrouped.applyInArrow(
        profile_group, f"{passthrough_schema}, {_PROFILE_SCHEMA}"
    )


def _compute_counter_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket in the high 32 bits, a fingerprint in the low.

    Rare key collisions only overestimate a shingle's frequency, and do so equally for all texts.
    """
    bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return ((bucket << np.uint64(32)) | shingles.astype(np.uint32)).view(np.int64)


def _count_shingles(
    width: int, buckets: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprints (``marks``) and their document frequencies per batch and bucket."""
    for record_batch in rows:
        batch_ids = record_batch["batch"].to_numpy()
        starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch_ids)]):
            texts = record_batch["text"][start:stop]
            slices = slice_bounds(pc.binary_length(texts).to_numpy())
            shingles = np.concatenate(
                [compute_shingle_sets(texts[bounds], width).values for bounds in slices]
            )
            counter_keys, counts = np.unique(
                _compute_counter_keys(shingles, buckets), return_counts=True
            )
            bucket_ids, lengths = np.unique(counter_keys >> 32, return_counts=True)
            yield pa.record_batch(
                {
                    "batch": np.full(len(bucket_ids), batch_ids[start]),
                    "bucket": bucket_ids,
                    "marks": RaggedArray.of_lengths(
                        counter_keys.astype(np.uint32), lengths
                    ).to_bytes(),
                    "counts": RaggedArray.of_lengths(
                        counts.astype(np.uint16), lengths
                    ).to_bytes(),
                }
            )


def _merge_shingle_counts(tallies: pa.Table) -> pa.Table:
    """Replace one bucket's partial counts with totals, keeping fingerprints seen in multiple texts."""
    fingerprints = RaggedArray.of_bytes(tallies["marks"], np.uint32)
    _, inverse = np.unique(fingerprints.values, return_inverse=True)
    totals = np.bincount(
        inverse, RaggedArray.of_bytes(tallies["counts"], np.uint16).values
    )[inverse]
    shared = fingerprints.where(totals > 1)
    counts = RaggedArray(totals[totals > 1].astype(np.float32), shared.offsets)
    result = tallies.select(["batch", "bucket"]).append_column(
        "marks", shared.to_bytes()
    )
    return result.append_column("counts", counts.to_bytes()).filter(shared.lengths > 0)


def _profile_batch(
    batch: pa.Table, totals: pa.Table, width: int, buckets: int, min_percent: int
) -> pa.Table:
    fingerprints = RaggedArray.of_bytes(totals["marks"], np.uint32)
    shared_keys = pa.array(
        (totals["bucket"].to_numpy()[fingerprints.owners] << 32) | fingerprints.values
    )
    counts = np.append(RaggedArray.of_bytes(totals["counts"], np.float32).values, 1)

    def build_profiles(texts: pa.Array) -> pa.RecordBatch:
        sets = compute_shingle_sets(texts, width)
        frequency = counts[
            pc.index_in(
                _compute_counter_keys(sets.values, buckets), shared_keys
            ).fill_null(-1)
        ]
        min_overlap = -(-min_percent * sets.lengths // 100)
        prefix_length = sets.count_where(frequency > 1) - min_overlap + 1
        keep_mask = (frequency > 1) & (prefix_length > 0)[sets.owners]
        shared = sets.where(keep_mask)
        # The sort is stable, so shingles with equal frequency stay in hash order.
        order = np.lexsort((frequency[keep_mask], shared.owners))
        rarest_first = RaggedArray(shared.values[order].view(np.int64), shared.offsets)
        prefix = rarest_first.where(shared.places < prefix_length[shared.owners])
        return pa.record_batch(
            {
                "size": sets.lengths,
                "shingles": shared.to_bytes(),
                "prefix": prefix.to_lists(),
            }
        )

    texts = batch["text"].combine_chunks()
    slices = slice_bounds(pc.binary_length(texts).to_numpy())
    profiles = pa.Table.from_batches(
        [build_profiles(texts[bounds]) for bounds in slices]
    )
    passthrough = batch.drop_columns(["text", "batch"])
    return pa.table(
        passthrough.columns + profiles.columns,
        passthrough.column_names + profiles.column_names,
    )
