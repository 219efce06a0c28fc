"""Tests that winnowing finds the same n-gram matches as a brute-force scan."""

from __future__ import annotations

import re
from random import Random

import pytest

from pitchside.llm import decontamination
from pitchside.llm.decontamination import drop_contaminated, find_contamination
from pitchside.llm.frames import stored
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (raw_id, tokenize(item_text)) for raw_id, item_text in items
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_ROWS, 0])
def test_matches_brute_force_across_item_lengths_with_hash_ties(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = Random(1)
    items = [(n, generate_text(rng, n, vocabulary=2)) for n in range(3, 30)]
    items += [(1, "ONE!"), (2, "École Kelvin"), (40, "la " * 20), (None, "no id")]
    items += [(41, None), (42, "?!"), items[-1], (43, items[-1][1])]
    texts = [
        generate_text(rng, rng.randint(1, 150), rng.choice([2, 3, 9]))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 12,
        "La-" * 13,
        "x no_id",
        *(text for _, text in items),
    ]
    actual = index_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark, items)),
        *RESULT_COLUMNS,
    )
    assert actual == {
        n: brute_force_contamination(text, items) for n, text in enumerate(texts)
    }


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = Random(2)
    item_words = generate_text(rng, 30).split()
    quote = " ".join(item_words[5:18])
    texts = [
        f"{generate_text(rng, 247)} {quote}",
        f"{quote} {generate_text(rng, 248)}",
        " ".join(item_words[:12]),
    ]
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, [(3, " ".join(item_words))])
    assert index_by_doc_id(
        find_contamination(docs, benchmark_df), "hit_spans", "contaminated"
    ) == {
        0: ([(247, 260)], True),
        1: ([(0, 13)], False),
        2: ([], False),
    }
    assert sorted(index_by_doc_id(drop_contaminated(docs, benchmark_df), "text")) == [
        1,
        2,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    )
    assert index_by_doc_id(result_df, *RESULT_COLUMNS) == {0: (2, 0, [], False)}


def test_finds_all_matches_in_long_duplicate_documents(spark):
    item_text = generate_text(Random(3), 19)
    docs = documents(spark, [f"{item_text} and " * 10_000] * 2)
    actual = index_by_doc_id(
        find_contamination(docs, benchmark(spark, [(1, item_text)])), *RESULT_COLUMNS
    )
    assert actual == dict.fromkeys([0, 1], (200_000, 190_000, [1], True))


def test_small_benchmark_is_matched_in_one_pass_without_shuffling_text(
    spark, monkeypatch, capsys
):
    def explain_and_store(df):
        df.explain("formatted")
        return stored(df)

    monkeypatch.setattr(decontamination, "stored", explain_and_store)
    drop_contaminated(
        stored(documents(spark, ["some words"])), benchmark(spark, [(1, "words")])
    )
    plans = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plans)
    assert shuffle_inputs and not any(
        re.search(r"\b(text|words)#", columns) for columns in shuffle_inputs
    )
    assert (
        len(re.findall(r"regexp_extract_all.* AS words#", plans)) == 2
    )  # Once each for items and documents
