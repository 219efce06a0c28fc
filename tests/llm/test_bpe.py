"""Test that BPE token ids match the tiktoken reference regardless of how the text is chunked."""

from __future__ import annotations

import struct
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm import bpe
from pitchside.llm.bpe_merges import MergeTable, merge_bytes
from pitchside.llm.queries import load_default_ranks
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, documents

RANKS = load_default_ranks()
MERGER = MergeTable.of(RANKS)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "12",
    "é",
    "漢",
    "😀",
    "!?",
    "the",
]


def generate_edge_case_texts() -> list[str | None]:
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 300))) for _ in range(60)
    ]
    long_run_texts = [
        "go " * 40 + "a" * 500 + " on" * 40,
        " " * 300 + "x",
        "<|endoftext|>" * 20,
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, *long_run_texts, random_texts[0]]


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(32_768, 512), (40, 24), (7, 7), (5, 1)]
)
def test_token_ids_are_independent_of_chunking(spark, chunk, overlap):
    texts = generate_edge_case_texts()
    encoded = bpe.encode(
        documents(spark, texts), RANKS, chunk_chars=chunk, overlap_chars=overlap
    )
    expected = {
        n: REFERENCE_ENCODING.encode_ordinary(text or "")
        for n, text in enumerate(texts)
    }
    assert index_by_doc_id(encoded, "token_ids") == expected


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, packed):
    texts = generate_edge_case_texts()
    encoded = bpe.encode(
        documents(spark, texts), RANKS, packed, chunk_chars=64, overlap_chars=32
    )
    decoded = index_by_doc_id(bpe.decode(encoded, RANKS), "decoded")
    assert decoded == {n: (text or "").encode() for n, text in enumerate(texts)}


def test_packed_ids_are_little_endian_uint32(spark):
    ids = REFERENCE_ENCODING.encode_ordinary("Packed for a loader")
    encoded = bpe.encode(documents(spark, ["Packed for a loader"]), RANKS, packed=True)
    assert encoded.first().token_ids == struct.pack(f"<{len(ids)}I", *ids)


def test_invalid_utf8_becomes_replacement_character(spark):
    # The trailing 0xFF byte is deliberately invalid UTF-8.
    encoded = bpe.encode(spark.sql("SELECT string(X'6F6BFF') AS text"), RANKS)
    assert encoded.first().token_ids == REFERENCE_ENCODING.encode_ordinary(
        "ok\N{REPLACEMENT CHARACTER}"
    )


def test_truncated_multibyte_character_decodes_to_raw_bytes(spark):
    first_id, *_ = REFERENCE_ENCODING.encode_ordinary("漢")
    df = spark.createDataFrame(
        [(0, [first_id]), (1, None)], "doc_id long, token_ids array<int>"
    )
    assert index_by_doc_id(bpe.decode(df, RANKS), "decoded") == {
        0: REFERENCE_ENCODING.decode_bytes([first_id]),
        1: b"",
    }


@given(
    st.text("abest ", min_size=1, max_size=60).map(lambda text: text.replace(" ", "th"))
)
@settings(deadline=None)
def test_merge_bytes_and_merge_table_match_reference(word):
    ids = REFERENCE_ENCODING.encode_ordinary(word)
    assert merge_bytes(word.encode(), RANKS) == ids
    assert MERGER.encode(pa.array([word, word]))[1].as_py() == struct.pack(
        f"<{len(ids)}I", *ids
    )


def test_unicode_whitespace_splitting_matches_reference(spark):
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = [
        f"a{space} {space}  b {space}{space} \n{space} 'll{space} " for space in spaces
    ]
    encoded = index_by_doc_id(bpe.encode(documents(spark, texts), RANKS), "token_ids")
    assert encoded == dict(enumerate(map(REFERENCE_ENCODING.encode_ordinary, texts)))


def test_long_pre_token_is_merged_without_splitting():
    assert merge_bytes(b"a" * 400_000, RANKS) == [RANKS[b"aaaa"]] * 100_000
