"""Byte-level BPE encoding and decoding with a given vocabulary.

Long texts are split into overlapping chunks, which are pre-tokenised in separate tasks. A chunk
may start in the middle of a pre-token, but its splits match the previous chunk's from their first
common boundary onwards. Chunks are stitched at those boundaries and the resulting pieces are
encoded in parallel. A text that fits in one chunk is encoded as a single piece without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    every,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import BinaryType

from pitchside.llm.arrays import RaggedArray, to_struct_array, in_slices
from pitchside.llm.bpe_merges import MergeTable, Ranks, tokens_by_id
from pitchside.llm.columns import digest, text_or_empty
from pitchside.llm.frames import aggregate_for_skew_join, with_lookup_columns

# Matches pre-tokens: contractions, runs of letters, digits or other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRE_TOKEN_REGEX = regex.compile(SPLIT_PATTERN)
# Maximum lookahead of the pattern. Only boundaries this close to a chunk's end are unreliable.
_LOOKAHEAD = 3
# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_END_BYTES = [
    *range(0x09, 0x0E),
    0x20,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]
ID_BYTES = 4


def load_ranks(path: str | Path) -> Ranks:
    """Load a vocabulary file with one base64 token and its rank per line. Ranks are token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    packed: bool = False,
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """Add ``token_ids`` as an array or, if ``packed``, as binary little-endian 32-bit integers.

    Special tokens are not supported. Null or empty texts produce no ids, and duplicate rows are
    preserved. Invalid UTF-8 is replaced with U+FFFD. Chunk size and overlap do not affect the ids.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(MergeTable.of(ranks)))

    def encode_column(piece: Column) -> Column:
        return_type = "binary" if packed else "array<int>"
        return in_slices(
            partial(_encode_pieces, vocabulary, packed), return_type, piece
        )

    text = make_valid_utf8(text_or_empty())
    is_long = length(text) > chunk_chars
    chunks = _split_into_chunks(
        docs.where(is_long).select(digest(text), text), chunk_chars, overlap_chars
    )
    pieces = _stitch_chunks(chunks, chunk_chars, overlap_chars).repartition(
        "text_key", "number"
    )
    piece_ids = pieces.select(
        "text_key", "number", encode_column(col("piece")).alias("ids")
    )
    ids_by_text = aggregate_for_skew_join(
        piece_ids, "text_key", _concat_in_order("ids", packed).alias("ids")
    )
    long_docs = with_lookup_columns(
        docs.where(is_long),
        digest(text),
        ids_by_text,
        lambda entry: {"token_ids": entry.ids},
    )
    return (
        docs.where(~is_long)
        .withColumn("token_ids", encode_column(text))
        .union(long_docs)
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens in ``token_ids`` (packed or array).

    The result may be invalid UTF-8 if the ids were truncated. Null ids decode to empty bytes,
    and an out-of-vocabulary id raises an error.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(tokens_by_id(ranks))
    is_packed = isinstance(df.select("token_ids").schema[0].dataType, BinaryType)
    ids = coalesce("token_ids", lit(b"") if is_packed else array())
    return df.withColumn(
        "decoded", in_slices(partial(_decode_ids, broadcast_tokens), "binary", ids)
    )


def _split_into_chunks(keyed_texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks, deduplicated and distributed across the cluster."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns):
                text = text.as_py()
                chunks = [
                    text[start : start + size + overlap]
                    for start in range(0, len(text), size)
                ]
                yield pa.record_batch(
                    [[key.as_py()] * len(chunks), np.arange(len(chunks)), chunks],
                    ["text_key", "number", "chunk"],
                )

    return keyed_texts.mapInArrow(
        chunk_batches, "text_key binary, number long, chunk string"
    ).distinct()


def _find_overlap_boundaries(size: int, overlap: int, chunks: pa.Array) -> pa.Array:
    """Return the pre-token start offsets in each chunk's overlap with the previous and next chunk.

    A piece must not end in whitespace, because how whitespace splits depends on what follows it.
    """
    heads, tails = [], []
    for chunk in chunks.to_pylist():
        starts = np.cumsum([0, *map(len, _PRE_TOKEN_REGEX.findall(chunk))])
        safe_starts = starts[starts < len(chunk) - _LOOKAHEAD]
        heads.append(safe_starts[safe_starts < overlap])
        tails.append(
            [
                pos - size
                for pos in safe_starts[safe_starts >= size]
                if not chunk[pos - 1].isspace()
            ]
        )
    offsets_type = pa.list_(pa.int64())
    return to_struct_array(
        head=pa.array(heads, offsets_type), tail=pa.array(tails, offsets_type)
    )


def _stitch_chunks(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Convert chunks into pieces that start and end on verified pre-token boundaries.

    If adjacent chunks have no common boundary, e.g. when a pre-token is longer than the overlap,
    later boundaries cannot be verified and the rest of the text becomes a single piece.
    """
    chunk_window = Window.partitionBy("text_key").orderBy("number")
    boundaries = in_slices(
        partial(_find_overlap_boundaries, size, overlap),
        "head array<long>, tail array<long>",
        col("chunk"),
    )
    common_boundaries = array_intersect(
        lag("boundaries.tail").over(chunk_window), "boundaries.head"
    )
    end = size + lead("begin", default=0).over(chunk_window)
    parts = (
        chunks.withColumn("boundaries", boundaries)
        .withColumn(
            "seam", when(col("number") == 0, 0).otherwise(array_min(common_boundaries))
        )
        .withColumn("in_step", every(col("seam").isNotNull()).over(chunk_window))
        .withColumn("begin", when(col("in_step"), col("seam")).otherwise(0).cast("int"))
        .select(
            "text_key",
            "number",
            F.max(when(col("in_step"), col("number")))
            .over(chunk_window)
            .alias("first_chunk"),
            substring("chunk", col("begin") + 1, end - col("begin")).alias("part"),
        )
    )
    pieces = parts.groupBy("text_key", "first_chunk").agg(
        _concat_in_order("part").alias("piece")
    )
    return pieces.withColumnRenamed("first_chunk", "number")


def _concat_in_order(col_name: str, is_scalar: bool = True) -> Column:
    """Concatenate a group's strings or bytes (arrays if not ``is_scalar``) in ``number`` order."""
    if is_scalar:
        return expr(f"listagg({col_name}) WITHIN GROUP (ORDER BY number)")
    return flatten(sort_array(collect_list(struct("number", col_name)))[col_name])


def _encode_pieces(vocabulary: Broadcast, packed: bool, pieces: pa.Array) -> pa.Array:
    """Encode pieces by splitting them into words and then pre-tokens, deduplicating each level."""

    def encode_words(words: pa.Array) -> pa.Array:
        pre_tokens = map(
            _PRE_TOKEN_REGEX.findall,
            words.cast(pa.string()).to_numpy(zero_copy_only=False),
        )
        return _encode_distinct_parts(
            pa.array(list(pre_tokens), pa.list_(pa.string())), merge_table.encode
        )

    merge_table = MergeTable(*vocabulary.value)
    ids = _encode_distinct_parts(_split_words(pieces), encode_words)
    return ids if packed else RaggedArray.of_bytes(ids, "<i4").to_lists()


def _split_words(pieces: pa.Array) -> pa.Array:
    """Split before each space that follows non-whitespace, which is always a pre-token boundary."""
    piece_bytes = RaggedArray.of_bytes(pieces, np.uint8)
    spaces = np.flatnonzero(piece_bytes.values == ord(" "))
    is_boundary = np.zeros(len(piece_bytes.values) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        piece_bytes.values[spaces - 1], _WHITESPACE_END_BYTES, kind="table"
    )
    is_boundary[piece_bytes.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(piece_bytes.values, word_offsets).to_bytes()
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, piece_bytes.offsets), words
    )


def _encode_distinct_parts(
    parts: pa.Array, encode_parts: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once and return the concatenated packed ids for each list."""
    dict_array = parts.flatten().dictionary_encode()
    ids = RaggedArray.of_bytes(
        encode_parts(dict_array.dictionary).take(dict_array.indices), "<i4"
    )
    return RaggedArray(ids.values, ids.offsets[parts.offsets]).to_bytes()


def _decode_ids(tokens: Broadcast, column: pa.Array) -> pa.Array:
    is_packed = not pa.types.is_list(column.type)
    ids = (
        RaggedArray.of_bytes(column, "<u4")
        if is_packed
        else RaggedArray.of_lists(column)
    )
    decoded_tokens = tokens.value.take(ids.values)
    if decoded_tokens.null_count:
        raise IndexError("a token id is not in the vocabulary")
    token_bytes = RaggedArray.of_bytes(decoded_tokens, np.uint8)
    return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets]).to_bytes()
