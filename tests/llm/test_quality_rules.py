"""Tests for document statistics, mergeable quantile sketches and per-group thresholds."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pitchside.llm import quantile_sketch
from pitchside.llm.quality_rules import filter_documents, evaluate_documents, measure
from pitchside.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    data_dir,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a", "b", "é#", "<c>", " ", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "x x x",
        "x x x x",
        generate_text(rng, 300_000, 90),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = index_by_doc_id(measure(documents(spark, texts)), *columns)
    assert actual == {
        n: reference_statistics(text or "") for n, text in enumerate(texts)
    }


def test_merged_sketches_estimate_overall_quantiles(spark):
    values = [0.0] * 300 + np.random.default_rng(2).lognormal(0, 2, 1700).tolist()
    rows = [("k", i % 7, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, ["key", "part", "v"])
    merged_sketch = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["key", "part"], "v"), ["key"]
    )
    full_sketch = quantile_sketch.build_sketch(df, ["key"], "v")
    assert sort_rows(merged_sketch.collect()) == sort_rows(full_sketch.collect())
    estimates = quantile_sketch.estimate_quantiles(
        merged_sketch, ["key"], {"a": 0.1, "b": 0.5, "c": 0.99}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates[2:] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_outlier_thresholds_vary_by_source(spark):
    rng = Random(3)

    def generate_code_text() -> str:
        return generate_text(rng, 80).replace(" ", "* ")

    rows = [(n, generate_text(rng, 80), "en", "news") for n in range(400)]
    rows += [(n, generate_code_text(), "en", "code") for n in range(400, 510)]
    rows += [
        (510, generate_code_text(), "en", "news"),
        (511, generate_code_text(), "en", "tiny"),
        (512, generate_code_text(), None, None),
    ]
    rows += [
        (513, generate_text(rng, 80), None, None),
        (514, generate_text(rng, 49), "en", "news"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    rejected = index_by_doc_id(evaluate_documents(docs).where(~col("kept")), "outliers")
    assert rejected == {510: ["symbols"], 511: ["symbols"], 512: ["symbols"], 514: []}
    assert set(index_by_doc_id(filter_documents(docs), "text")) == set(
        range(515)
    ) - set(rejected)


def test_keeps_high_quality_and_drops_most_low_quality_sample_documents(spark):
    is_kept = index_by_doc_id(
        quality_verdicts(spark, data_dir("sf0.1")).where("NOT base_failed"), "kept"
    )
    labelled = [
        row for row in read_sample_rows("sf0.1", "labels") if row["doc_id"] in is_kept
    ]
    high_quality, low_quality = (
        [is_kept[r["doc_id"]] for r in labelled if r["quality"] == q] for q in (1, 0)
    )
    assert np.mean(high_quality) > 0.98 and np.mean(low_quality) < 0.3
