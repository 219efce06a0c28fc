"""Detect benchmark contamination in training documents with winnowing, in pure Spark SQL.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and keeps the minimum of
every w consecutive hashes. Texts that share k + w - 1 consecutive words are guaranteed to share a
fingerprint, although only about 2 / (w + 1) of the hashes are kept. Document fingerprints are
joined with benchmark fingerprints. Each match is expanded into candidate windows, which are
verified word for word, and overlapping windows are merged into spans.

If the benchmark fingerprints are small enough to broadcast, matches are expanded in the task that
reads the document and no text is shuffled. Larger benchmarks use shuffle joins, with the same
results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchside.llm.columns import (
    digest,
    bind_once,
    count_words,
    tokenize_words,
    map_sliding_windows,
    text_or_empty,
)
from pitchside.llm.frames import (
    broadcast_if_small,
    aggregate_for_skew_join,
    stored,
    with_lookup_columns,
)

# Each fingerprint or text key takes about 100 bytes. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000
_POSITION_MASK = (1 << 32) - 1
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters that detect any run of ``span`` words shared by two texts."""

    span: int

    @property
    def gram(self) -> int:
        """The k-gram size: half the span, but large enough to keep false positives rare."""
        return max(min(self.span, 4), (self.span + 1) // 2)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document word is a hit if it falls within an occurrence of a window. The added columns are
    ``n_words``, ``n_hit``, ``hit_spans`` (0-based word positions, end exclusive), ``item_ids``
    (sorted ids of items with a matching window) and ``contaminated`` (true if there is at least
    one hit and at least ``min_hit_percent`` percent of the words are hits).

    Texts without words never match. Duplicate documents get identical results and duplicate items
    count once. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    empty_item_ids = array().cast(f"array<{dict(benchmark.dtypes)['item_id']}>")
    overlaps = _compute_overlaps(docs, benchmark, window_words)
    return with_lookup_columns(
        docs.withColumn("n_words", count_words(text_or_empty())),
        digest(text_or_empty()),
        overlaps,
        lambda overlap: {
            "n_hit": coalesce(overlap.n_hit, lit(0)),
            "hit_spans": coalesce(overlap.spans, array().cast(_SPANS_SCHEMA)),
            "item_ids": coalesce(overlap.item_ids, empty_item_ids),
            "contaminated": coalesce(
                _is_contaminated(overlap, min_hit_percent), lit(False)
            ),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags and return the rest unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, window_words)
    contaminated = overlaps.where(
        _is_contaminated(struct("n_hit", "n_words"), min_hit_percent)
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"), digest(text_or_empty()).alias("text_key")
    )
    contaminated_keys = broadcast_if_small(
        contaminated.select("text_key"), MAX_BROADCAST_ROWS
    )
    return keyed_docs.join(contaminated_keys, "text_key", "left_anti").select("doc.*")


def _is_contaminated(overlap: Column, min_hit_percent: int) -> Column:
    return 100 * overlap.n_hit >= min_hit_percent * overlap.n_words


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return one row of overlap statistics per distinct text with at least one hit."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        digest(text_or_empty()).alias("text_key"), text_or_empty().alias("text")
    )
    windows = stored(_build_benchmark_windows(benchmark, window_words))
    occurrences = stored(
        _verify_candidates(
            _find_candidate_positions(texts, windows, window_words), windows
        )
    )
    matched_items = (
        occurrences.select("text_key", explode("item_ids").alias("item_id"))
        .groupBy("text_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return stored(_merge_spans(occurrences).join(matched_items, "text_key", "left"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows with their item ids and winnowing scheme span.

    Spans of short items are rounded down to a power of two, so documents need only a few schemes.
    """
    words = col("words")
    items = benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
    phrases = when(size(words) < window_words, array(array_join(words, " "))).otherwise(
        map_sliding_windows(
            words, window_words, lambda *window: concat_ws(" ", *window)
        )
    )
    windows = items.select("item_id", explode(phrases).alias("phrase")).where(
        "phrase != ''"
    )
    length = size(split("phrase", " "))
    power_of_two = F.pow(lit(2), F.length(F.bin(length)) - 1).cast("int")
    return aggregate_for_skew_join(
        windows, "phrase", collect_set("item_id").alias("item_ids")
    ).withColumns(
        {
            "length": length,
            "span": when(length == window_words, length).otherwise(power_of_two),
        }
    )


def _winnow(words: Column, scheme: _WinnowingScheme) -> Column:
    """Return a text's fingerprints, each with the position of its first word.

    The upper 32 bits of each hash are packed with its position into a single sort key, so ties
    resolve to the leftmost position in both documents and benchmark items.
    """
    width = scheme.span - scheme.gram + 1

    def select_fingerprints(hashes: Column) -> Column:
        def to_fingerprint(sort_key: Column) -> Column:
            position = sort_key.bitwiseAND(_POSITION_MASK).cast("int")
            return struct(
                hashes[position].alias("fingerprint"), position.alias("position")
            )

        sort_keys = transform(
            hashes, lambda h, i: h.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        )
        min_keys = (
            array_distinct(map_sliding_windows(sort_keys, width, least))
            if width > 1
            else sort_keys
        )
        return transform(min_keys, to_fingerprint)

    return bind_once(
        map_sliding_windows(words, scheme.gram, xxhash64), select_fingerprints
    )


def _build_fingerprint_index(
    windows: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Map each window's first fingerprint to its offset (``before``) and the window ``length``."""
    first_fingerprints = (
        when(col("span") == scheme.span, _winnow(split("phrase", " "), scheme)[0])
        for scheme in schemes
    )
    fingerprints = windows.select("length", coalesce(*first_fingerprints).alias("pick"))
    window_shape = struct(col("pick.position").alias("before"), "length")
    return fingerprints.groupBy("pick.fingerprint").agg(
        collect_set(window_shape).alias("shapes")
    )


def _find_candidate_positions(
    texts: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return each candidate window (``place``) found by fingerprint, with the text's ``words``.

    Spark's generated code passes the words array by reference. A shuffle or lambda would copy it
    for every row, so do not add either between fingerprinting and `_verify_candidates`.
    """
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    schemes = [_WinnowingScheme(span) for span in spans or [window_words]]
    index = stored(_build_fingerprint_index(windows, schemes))
    words = tokenize_words(col("text")).alias("words")
    fingerprints = concat(*(_winnow(col("words"), scheme) for scheme in schemes))
    candidate_window = struct(
        (col("position") - col("before")).alias("start"), "length"
    )

    def match_fingerprints(join_hint: str) -> DataFrame:
        return (
            texts.select("text_key", words)
            .withColumn("fingerprints", fingerprints)
            # inline_outer stops the optimizer from recomputing fingerprints in a non-empty filter.
            .select("text_key", "words", inline_outer("fingerprints"))
            .join(index.hint(join_hint), "fingerprint")
            .select("text_key", "words", "position", inline("shapes"))
            .select("text_key", "words", candidate_window.alias("place"))
        )

    if index.count() <= MAX_BROADCAST_ROWS:
        return match_fingerprints("broadcast")
    # Candidates grow with the corpus, so never broadcast them. Duplicates merge before the shuffle.
    candidates = (
        match_fingerprints("shuffle_hash")
        .groupBy("text_key")
        .agg(collect_set("place").alias("places"))
    )
    return (
        texts.dropDuplicates(["text_key"])
        .join(candidates.hint("merge"), "text_key")
        .select("text_key", words, "places")
        .select("text_key", "words", explode("places").alias("place"))
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep candidates that exactly match a benchmark window, deduplicating identical texts."""
    start = col("place.start")
    length = col("place.length")
    n_words = size("words")
    phrases = candidates.where(start.between(0, n_words - length)).select(
        "text_key",
        array_join(F.slice("words", start + 1, length), " ").alias("phrase"),
        start.alias("start"),
        (start + length).alias("end"),
        n_words.cast("long").alias("n_words"),
    )
    return (
        phrases.distinct()
        .join(windows.select("phrase", "item_ids"), "phrase")
        .drop("phrase")
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    text_window = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("span", count_if("opens").over(text_window))
        .groupBy("text_key", "n_words", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_key", "n_words")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
