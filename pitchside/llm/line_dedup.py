"""Remove blocks of lines that duplicate part of an earlier document.

A window is the shortest run of lines that reaches the minimum block size, extending forward or
backward from a non-blank line. Each document is aligned by patience diff with the earliest document
containing each of its windows, and the common blocks are removed.

Every non-blank line of a duplicate block is covered by a window within that block, so none is
missed, no matter how many documents contain the block or its individual lines. Each line yields at
most two windows and each window at most one candidate pair, so the number of pairs stays linear.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchside.llm.arrays import RaggedArray, to_struct_array, in_slices
from pitchside.llm.columns import digest, bind_once, text_or_empty
from pitchside.llm.frames import aggregate_for_skew_join, stored, with_lookup_columns
from pitchside.llm.patience import Block, expand_seed_blocks, find_common_blocks
from pitchside.sources.scratch import create_temp_folder, workspace

_WHITE_SPACE = " \t\x0b\x0c\r"
_WINDOWS_SCHEMA = "array<struct<hash:bigint,start:int,length:int>>"
_ALIGNED_BLOCKS_SCHEMA = "array<struct<start:int,earlier_start:int,length:int>>"


def dedupe_lines(docs: DataFrame, min_block_words: int = 8) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add ``removed_blocks`` and ``n_removed_lines``.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blocks with
    fewer than ``min_block_words`` words are kept, since they may match by chance. Each removed
    block records its ``start`` and ``length`` in lines of the original text, and the ``earlier_id``
    and ``earlier_start`` of its source.

    Documents are ordered by ascending ``doc_id``, nulls last, with a text digest as the tiebreaker.
    Rows with the same ID and text count as one document and get identical results. Null text stays
    null, and a text whose lines are all removed becomes empty. Duplicates within a single document
    are not removed.
    """
    spark = docs.sparkSession
    edits_folder = create_temp_folder(spark)
    with workspace(spark):
        signatures = docs.select(
            _document_sort_key().alias("doc"), _line_signatures().alias("lines")
        )
        signatures = stored(
            signatures.distinct().withColumn(
                "windows", _hash_line_windows(min_block_words)
            )
        )
        pairs = stored(_find_candidate_pairs(signatures))
        edits = stored(
            _find_duplicate_blocks(pairs, signatures, min_block_words), edits_folder
        )
    empty_blocks = F.array().cast(edits.schema["blocks"].dataType)

    def apply_edit(edit: Column) -> dict[str, Column]:
        lines = split("text", "\n")
        kept_lines = bind_once(
            lines, lambda bound_lines: transform(edit.kept, lambda i: bound_lines[i])
        )
        return {
            "text": when(edit.isNull(), col("text")).otherwise(
                array_join(kept_lines, "\n")
            ),
            "removed_blocks": coalesce(edit.blocks, empty_blocks),
            "n_removed_lines": coalesce(edit.n_lines - size(edit.kept), lit(0)).cast(
                "long"
            ),
        }

    # The edits table grows with the corpus. A shuffle hash join avoids sorting the texts.
    return with_lookup_columns(
        docs, _document_sort_key(), edits.hint("shuffle_hash"), apply_edit
    )


def _document_sort_key() -> Column:
    """Return a key that identifies a document and sorts earlier documents first."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("id"),
        digest(text_or_empty()).alias("text_key"),
    )


def _line_signatures() -> Column:
    """Return the hash and word count of each line."""
    return transform(
        split(text_or_empty(), "\n"),
        lambda line: struct(
            xxhash64(btrim(line, lit(_WHITE_SPACE))).alias("hash"),
            regexp_count(line, lit(r"\S+")).alias("words"),
        ),
    )


def _hash_line_windows(min_words: int) -> Column:
    """Return the ``hash``, ``start`` and ``length`` of each window over the ``lines`` column."""
    window_words = max(min_words, 1)

    def find_windows(hashes: pa.Array, word_counts: pa.Array) -> pa.Array:
        lines = RaggedArray.of_lists(hashes)
        counts = word_counts.flatten().to_numpy()
        prefix_sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        non_blank = np.flatnonzero(counts)
        forward_stops = np.searchsorted(
            prefix_sums, prefix_sums[non_blank] + window_words
        )
        backward_starts = (
            np.searchsorted(
                prefix_sums, prefix_sums[non_blank + 1] - window_words, "right"
            )
            - 1
        )
        starts, stops = np.concatenate([non_blank, backward_starts]), np.concatenate(
            [forward_stops, non_blank + 1]
        )
        doc_indices = np.tile(lines.owners[non_blank], 2)
        in_bounds = (starts >= lines.offsets[doc_indices]) & (
            stops <= lines.offsets[doc_indices + 1]
        )
        starts, stops = np.divmod(
            np.unique((starts * len(prefix_sums) + stops)[in_bounds]), len(prefix_sums)
        )
        window_bytes = (
            lines.values[start:stop].tobytes() for start, stop in zip(starts, stops)
        )
        windows = to_struct_array(
            hash=np.fromiter(
                map(xxhash.xxh3_64_intdigest, window_bytes), np.uint64
            ).view(np.int64),
            start=lines.places[starts].astype(np.int32),
            length=(stops - starts).astype(np.int32),
        )
        offsets = pa.array(np.searchsorted(starts, lines.offsets), pa.int32())
        return pa.ListArray.from_arrays(offsets, windows)

    return in_slices(
        find_windows, _WINDOWS_SCHEMA, col("lines.hash"), col("lines.words")
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return the (``doc``, ``earlier``) pairs to align, along with their ``shared`` windows."""
    windows = signatures.select("doc", inline("windows"))
    first_occurrences = aggregate_for_skew_join(
        windows,
        "hash",
        F.min(struct("doc", "start")).alias("origin"),
        count("*").alias("uses"),
    ).where("uses > 1")
    window = struct("start", col("origin.start").alias("earlier_start"), "length")
    return (
        windows.join(first_occurrences, "hash")
        .where("doc != origin.doc")
        .groupBy("doc", col("origin.doc").alias("earlier"))
        .agg(
            collect_list(window).alias("shared"),
            _min_max("start").alias("here"),
            _min_max("origin.start").alias("there"),
        )
    )


def _min_max(col_name: str) -> Column:
    return struct(F.min(col_name).alias("first"), F.max(col_name).alias("last"))


def _find_duplicate_blocks(
    pairs: DataFrame, signatures: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``blocks`` to remove and the ``kept`` line numbers for each changed document.

    A block cannot be longer than the shorter text, so the longer text is sliced to that margin
    around the shared lines. This avoids aligning a whole book with every document that quotes it.

    The alignment may split a shared window across blocks that are each too short. In that case, the
    window itself is used as a seed and expanded into a block.
    """

    def align_pairs(
        later: pa.Array,
        word_counts: pa.Array,
        earlier: pa.Array,
        shared_windows: pa.Array,
    ) -> pa.Array:
        blocks_per_pair = []
        for *arrays, windows in zip(later, word_counts, earlier, shared_windows):
            later_hashes, counts, earlier_hashes = (
                array.values.to_numpy().tolist() for array in arrays
            )
            prefix_sums = [0, *accumulate(counts)]
            blocks = find_common_blocks(later_hashes, earlier_hashes)
            long_blocks = [
                b
                for b in blocks
                if prefix_sums[b.start + b.length] - prefix_sums[b.start] >= min_words
            ]
            seeds = [Block(**window) for window in windows.as_py()]
            blocks_per_pair.append(
                [
                    *long_blocks,
                    *expand_seed_blocks(
                        later_hashes, earlier_hashes, seeds, long_blocks
                    ),
                ]
            )
        block_type = pa.struct(
            dict.fromkeys(["start", "earlier_start", "length"], pa.int32())
        )
        return pa.array(blocks_per_pair, pa.list_(block_type))

    margin = least(size("hashes"), size("source"))

    def slice_offset(range_col: str) -> Column:
        return greatest(col(range_col).first - margin, lit(0))

    def slice_lines(lines_col: str, range_col: str) -> Column:
        return F.slice(
            lines_col,
            slice_offset(range_col) + 1,
            col(range_col).last + margin + 1 - slice_offset(range_col),
        )

    def rebase_window(window: Column) -> Column:
        start = window.start - slice_offset("here")
        earlier_start = window.earlier_start - slice_offset("there")
        return window.withField("start", start).withField(
            "earlier_start", earlier_start
        )

    line_slices = (
        slice_lines("hashes", "here"),
        slice_lines("words", "here"),
        slice_lines("source", "there"),
    )
    block = struct(
        (col("start") + col("skipped_here")).alias("start"),
        "length",
        col("earlier.id").alias("earlier_id"),
        (col("earlier_start") + col("skipped_there")).alias("earlier_start"),
    )
    removed_lines = transform(
        "blocks", lambda b: sequence(b.start, b.start + b.length - 1)
    )
    return (
        pairs.join(
            signatures.selectExpr("doc", "lines.hash AS hashes", "lines.words"), "doc"
        )
        .join(
            signatures.select("doc", "lines.hash").toDF("earlier", "source"), "earlier"
        )
        .select(
            *("doc", "earlier", size("hashes").alias("n_lines")),
            *(
                slice_offset(range_col).alias(f"skipped_{range_col}")
                for range_col in ("here", "there")
            ),
            in_slices(
                align_pairs,
                _ALIGNED_BLOCKS_SCHEMA,
                *line_slices,
                transform("shared", rebase_window),
            ).alias("found"),
        )
        .select("*", inline("found"))
        .groupBy("doc", "n_lines")
        .agg(sort_array(collect_set(block)).alias("blocks"))
        .withColumn(
            "kept",
            array_except(expr("sequence(0, n_lines - 1)"), flatten(removed_lines)),
        )
    )
