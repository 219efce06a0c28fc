"""Quality rules with adaptive thresholds per language and source.

Signal distributions vary by group: German words are long, and code is full of symbols. Signals are
therefore aggregated into quantile sketches per language and source, and a document is rejected if
any signal is an outlier by its own group's interquartile range (IQR). Unlike fixed percentile
cutoffs, this drops nothing from a clean source. Small groups fall back to the merged sketch of
their language, then to that of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from pitchside.llm import quantile_sketch
from pitchside.llm.arrays import to_struct_array, in_slices, dictionary_encode_words
from pitchside.llm.columns import text_or_empty
from pitchside.llm.frames import (
    aggregate_for_skew_join,
    stored,
    with_derived_columns,
    with_lookup_columns,
)
from pitchside.llm.text_statistics import STATISTICS, text_statistics

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of two text statistics.

    ``least_spread`` is a lower bound on the IQR, so that a group with near-zero variance does not
    reject documents for tiny deviations.
    """

    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, can_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.12),
}


def measure(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and ``base_failed``, which flags short or repetitive texts.

    Words are split on ASCII whitespace. All counts are 0 for a null or empty text.
    """
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    stats_df = with_derived_columns(
        docs,
        in_slices(_compute_statistics, stats_schema, text_or_empty()),
        lambda stats: {name: stats[name] for name in STATISTICS},
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(
    stats_df: DataFrame, groups: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Build a quantile sketch per group and signal from the documents that pass the base rules.

    Sketches from separate batches can be unioned to get the sketch of the combined data.
    """
    signals_df = stats_df.where(~col("base_failed")).select(
        _group(groups), inline(_build_signal_array())
    )
    return quantile_sketch.build_sketch(signals_df, ["group", "signal"], "value")


def fit_thresholds(
    sketches_df: DataFrame, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Compute each group's ``fences``: per-signal bounds ``reach`` IQRs beyond the quartiles.

    A group with fewer than ``min_docs`` documents is rolled up by dropping grouping columns from
    the right, until it is large enough or covers the whole corpus.
    """
    depths = sequence(lit(0), size("group"))
    scopes = explode(transform(depths, lambda depth: F.slice("group", 1, depth)))
    keys = ["scope", "signal"]
    merged_df = quantile_sketch.merge(sketches_df.withColumn("scope", scopes), keys)
    quartiles_df = quantile_sketch.estimate_quantiles(
        merged_df, keys, {"lower": 0.25, "upper": 0.75}
    )

    def get_setting(name: str) -> Column:
        values = [getattr(signal, name) for signal in SIGNALS.values()]
        return map_from_arrays(lit(list(SIGNALS)), lit(values))[col("signal")]

    margin = reach * greatest(col("upper") - col("lower"), get_setting("least_spread"))
    fence = struct(
        when(get_setting("can_be_too_low"), col("lower") - margin)
        .otherwise(0.0)
        .alias("low"),
        (col("upper") + margin).alias("high"),
    )
    fences_df = aggregate_for_skew_join(
        quartiles_df.where((col("count") >= min_docs) | (size("scope") == 0)),
        "scope",
        map_from_entries(collect_list(struct("signal", fence))).alias("fences"),
    )
    candidates_df = (
        sketches_df.select("group")
        .distinct()
        .withColumn("scope", scopes)
        .join(fences_df, "scope")
    )
    return stored(
        candidates_df.groupBy("group").agg(
            max_by("fences", size("scope")).alias("fences")
        )
    )


def apply_thresholds(
    stats_df: DataFrame, thresholds_df: DataFrame, groups: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Add ``outliers``, the signals outside the group's fences, and the ``kept`` flag.

    Groups without thresholds are checked against the base rules only.
    """

    def build_result_columns(thresholds: Column) -> dict[str, Column]:
        def is_outlier(item: Column) -> Column:
            fence = thresholds.fences[item.signal]
            return ~item.value.between(fence.low, fence.high)

        outliers = F.filter(_build_signal_array(), is_outlier).signal
        return {
            "outliers": outliers,
            "kept": ~col("base_failed") & (size(outliers) == 0),
        }

    return with_lookup_columns(
        stats_df, _group(groups), thresholds_df, build_result_columns
    )


def evaluate_documents(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    reach: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Fit thresholds on the corpus and return each row's statistics and result, without its text.

    Texts are scanned once. A null language or source forms its own group. Duplicate rows each
    count toward the sketches and get the same result.
    """
    stats_df = stored(measure(docs.select("doc_id", "text", *groups)).drop("text"))
    thresholds_df = fit_thresholds(
        stored(sketch_signals(stats_df, groups)), reach, min_docs
    )
    return apply_thresholds(stats_df, thresholds_df, groups)


def filter_documents(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    reach: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return the documents that pass `evaluate_documents`, unchanged.

    Texts are scanned twice instead of being materialized.
    """
    stats_df = measure(docs.select(struct("*").alias("doc"), "text", *groups))
    thresholds_df = fit_thresholds(
        stored(sketch_signals(stats_df, groups)), reach, min_docs
    )
    return (
        apply_thresholds(stats_df, thresholds_df, groups).where("kept").select("doc.*")
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    return to_struct_array(**text_statistics(texts, dictionary_encode_words(texts)[0]))


def _group(groups: Sequence[str]) -> Column:
    group_key = array(*(col(name).cast("string") for name in groups))
    return group_key.cast("array<string>").alias("group")


def _build_signal_array() -> Column:
    return array(
        *(
            struct(
                lit(name).alias("signal"),
                try_divide(signal.count, signal.per).alias("value"),
            )
            for name, signal in SIGNALS.items()
        )
    )
