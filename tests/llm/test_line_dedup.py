"""Tests that line deduplication removes only blocks that appear in an earlier document."""

from __future__ import annotations

from itertools import combinations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm.line_dedup import dedupe_lines
from pitchside.llm.patience import align, find_common_blocks
from pitchside.llm.queries import deduplicated_lines
from tests.llm.support import (
    index_by_doc_id,
    data_dir,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)

LINES_STRATEGY = st.lists(st.integers(0, 12), max_size=30)


def lines(seed: int, count: int, words: int = 10) -> list[str]:
    rng = Random(seed)
    return [generate_text(rng, words) for _ in range(count)]


def run_line_dedup(spark, texts: list[list[str]], **kwargs) -> list[list[str]]:
    deduped = index_by_doc_id(
        dedupe_lines(documents(spark, map("\n".join, texts)), **kwargs), "text"
    )
    return [deduped[doc_id].split("\n") for doc_id in range(len(texts))]


def test_removes_shared_blocks_from_later_document_at_any_position(spark):
    a, b, c, d, x, y = lines(1, 6)
    texts = [
        [a, "", "Yes.", b, c, d],
        [x, a, "", "Yes.", f"  {b}\r", y],
        [d, "new", c, "Yes.", "newer", a, a],
        [a, "", "Yes.", b, c, d],
        ["Yes.", "Yes."],
    ]
    expected = [texts[0], [x, y], ["new", "Yes.", "newer"], [""], texts[4]]
    assert run_line_dedup(spark, texts) == expected


def test_keeps_common_lines_and_passages_only_in_first_document(spark):
    boilerplate = lines(2, 1)
    passage = lines(3, 12, words=5)
    unique_lines = lines(4, 30)
    texts = [[*boilerplate, line] for line in unique_lines[:15]] + [
        [line, *passage] for line in unique_lines[15:]
    ]
    expected = [
        texts[n] if n in (0, 15) else [line] for n, line in enumerate(unique_lines)
    ]
    assert run_line_dedup(spark, texts) == expected


def test_removes_block_regardless_of_document_frequency(spark):
    long_line = lines(10, 1, words=8)
    block = lines(11, 2, words=4)
    short_line = lines(12, 1, words=7)
    unique_lines = [lines(100 + n, 2) for n in range(40)]
    texts = [[*long_line, x, *block, y, *short_line] for x, y in unique_lines]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *([x, y, *short_line] for x, y in unique_lines[1:]),
    ]


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    passage = lines(13, 12, words=5)
    texts = [*([line] for line in passage), passage, passage, ["own", *passage]]
    assert run_line_dedup(spark, texts) == [*texts[:13], [""], ["own"]]


def test_removes_short_trailing_lines_and_blocks_split_by_alignment(spark):
    (long_line,), (a, b) = lines(14, 1), lines(15, 2, words=5)
    texts = [
        [long_line],
        ["Yes."],
        [long_line, "Yes."],
        [long_line, "Yes."],
        [a, "x", a, b, "y", b],
        [a, b],
    ]
    assert run_line_dedup(spark, texts) == [
        [long_line],
        ["Yes."],
        ["Yes."],
        [""],
        texts[4],
        [""],
    ]


def test_remaining_lines_match_brute_force(spark):
    rng = Random(16)
    pool = [generate_text(rng, words) for words in (0, 1, 1, 2, 3, 3, 4, 5, 7, 8, 12)]
    texts = [rng.choices(pool, k=rng.randint(1, 25)) for _ in range(300)]
    seen: set[tuple[str, ...]] = set()
    for text, actual in zip(texts, run_line_dedup(spark, texts)):
        spans = combinations(range(len(text) + 1), 2)
        blocks = {(a, b): tuple(text[a:b]) for a, b in spans}
        duplicate_spans = [span for span, block in blocks.items() if block in seen]
        removed_indices = {i for span in duplicate_spans for i in range(*span)}
        expected = [
            line for i, line in enumerate(text) if line and i not in removed_indices
        ]
        assert [line for line in actual if line] == expected
        seen.update(
            block for block in blocks.values() if len(" ".join(block).split()) >= 8
        )


def test_removed_blocks_reference_source_document(spark):
    a, b, x = lines(5, 3)
    docs = documents(spark, [f"{a}\n{b}", f"{x}\n{x}\n{a}\n{b}"], ids=[7, 8])
    actual = index_by_doc_id(
        dedupe_lines(docs), "text", "n_removed_lines", "removed_blocks"
    )
    assert actual == {7: (f"{a}\n{b}", 0, []), 8: (f"{x}\n{x}", 2, [(2, 2, 7, 0)])}


def test_finds_shared_blocks_inside_long_earlier_or_later_documents(spark):
    long_doc = lines(7, 500)
    quote = lines(8, 2)
    filler = lines(9, 400)
    texts = [
        long_doc,
        quote,
        ["own", *long_doc[300:303]],
        [*filler[:250], *quote, *filler[250:]],
    ]
    actual = index_by_doc_id(
        dedupe_lines(documents(spark, map("\n".join, texts))), "text", "removed_blocks"
    )
    assert actual[2] == ("own", [(1, 3, 0, 300)])
    assert actual[3] == ("\n".join(filler), [(250, 2, 1, 0)])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    (text,) = lines(6, 1)
    deduped_df = dedupe_lines(
        documents(spark, [text, text, text, None], ids=[None, 5, 5, 1])
    )
    expected = [(None, ""), (5, text), (5, text), (1, None)]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_keeps_first_occurrences_and_removes_long_duplicates_in_sample_data(spark):
    actual = index_by_doc_id(deduplicated_lines(spark, data_dir("sf0.01")), "text")
    seen: set[str] = set()
    for row in sorted(
        read_sample_rows("sf0.01", "documents"), key=lambda row: row["doc_id"]
    ):
        before, after = (
            [line.strip() for line in text.split("\n") if line.strip()]
            for text in (row["text"], actual[row["doc_id"]])
        )
        assert [line for line in after if line not in seen] == [
            x for x in before if x not in seen
        ]
        assert not any(line in seen and len(line.split()) >= 50 for line in after)
        seen.update(before)


def test_alignment_anchors_on_unique_lines():
    assert align([0, 0, 1, 0, 2, 9], [8, 1, 0, 2, 0, 0]) == [(2, 1), (3, 2), (4, 3)]


@given(LINES_STRATEGY, LINES_STRATEGY)
@settings(deadline=None)
def test_alignment_pairs_equal_lines_in_order(later, earlier):
    matches = align(later, earlier)
    assert all(
        later[later_idx] == earlier[earlier_idx] for later_idx, earlier_idx in matches
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))


@given(LINES_STRATEGY, LINES_STRATEGY)
@settings(deadline=None)
def test_common_blocks_match_and_cover_all_shared_lines(later, earlier):
    covered = set()
    for later_start, earlier_start, length in find_common_blocks(later, earlier):
        assert (
            later[later_start : later_start + length]
            == earlier[earlier_start : earlier_start + length]
        )
        covered.update(range(later_start, later_start + length))
    assert covered == {i for i, line in enumerate(later) if line in earlier}


def test_alignment_scales_to_long_reversed_and_repetitive_inputs():
    line_ids = list(range(100_000))
    assert len(find_common_blocks(line_ids, line_ids[::-1])) == len(line_ids)
    assert (
        len(align([n % 2 * n for n in line_ids], [-(n % 2) * n for n in line_ids]))
        == len(line_ids) // 2
    )
