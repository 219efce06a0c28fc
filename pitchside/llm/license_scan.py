"""Detect license notices with a positional inverted index of their rarest words, in pure Spark SQL.

The first pass computes the document frequency of each template word. The words with the highest
inverse document frequency (IDF) become a template's postings, each with its offset. The second pass
looks up these words in every document. Hits belong to the same notice if they agree on position
minus offset, and a notice matches only if its mandatory phrases are verified word for word.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pitchside.llm.columns import (
    digest,
    bind_once,
    count_words,
    tokenize_words,
    text_or_empty,
)
from pitchside.llm.frames import aggregate_for_skew_join, with_lookup_columns
from pitchside.llm.license_templates import TEMPLATES, Template

POSTINGS_PER_TEMPLATE = 10
# Words below this fraction of a template's highest IDF are too common to index.
_MIN_IDF_SHARE = 0.5
_TEMPLATE_WORD_REGEX = re.compile(rb"[0-9a-z\x80-\xff]+")
_POSTINGS_SCHEMA = (
    "array<struct<word:string,template:string,label:string,offset:int,weight:double,"
    "phrases:int,phrase_number:int,phrase:array<string>,place_in_phrase:int>>"
)
_MATCHES_SCHEMA = (
    "array<struct<start:bigint,template:string,label:string,score:double>>"
)


class _Posting(NamedTuple):
    """An indexed template word. The rarest word of each mandatory phrase also stores the phrase."""

    word: str
    template: str
    label: str
    offset: int
    weight: float
    phrases: int
    phrase_number: int | None = None
    phrase: list[str] | None = None
    place_in_phrase: int | None = None


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    max_shift: int = 5,
) -> DataFrame:
    """Add ``n_words``, the sorted distinct ``licenses`` and the underlying ``license_matches``.

    Each match has a template, a label, a ``start`` (the zero-based word position of its first
    mandatory phrase) and a ``score`` (the fraction of the template's IDF weight that matched).
    Words may be shifted by up to ``max_shift`` positions, to allow for inserted names and years.

    Null or empty text has no words and no matches. Duplicate rows get identical results. A template
    consisting of a single mandatory phrase matches every occurrence, regardless of the word
    frequencies in the corpus.
    """
    if not templates or len({template.name for template in templates}) < len(templates):
        raise ValueError("there must be templates, each with a name of its own")
    texts = docs.select(
        digest(text_or_empty()).alias("text_key"), text_or_empty().alias("text")
    )
    idf = _compute_idf(
        texts, {word for template in templates for word in _parse_template(template)[0]}
    )
    postings = [
        posting for template in templates for posting in _build_postings(template, idf)
    ]
    matches = _verify_phrases(_match_postings(texts, postings), max_shift).where(
        col("score") >= min_score
    )
    match = struct("start", "template", "label", "score")
    matches_by_text = aggregate_for_skew_join(
        matches, "text_key", sort_array(collect_list(match)).alias("matches")
    )

    def build_license_columns(entry: Column) -> dict[str, Column]:
        license_matches = coalesce(entry.matches, array().cast(_MATCHES_SCHEMA))
        return {
            "licenses": sort_array(array_distinct(license_matches.label)),
            "license_matches": license_matches,
        }

    docs_with_counts = docs.withColumn("n_words", count_words(text_or_empty()))
    return with_lookup_columns(
        docs_with_counts,
        digest(text_or_empty()),
        matches_by_text,
        build_license_columns,
    )


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's words and the offset range of each mandatory phrase."""
    words: list[str] = []
    phrases = []
    for part_index, part in enumerate(re.split(r"[\[\]]", template.wording)):
        part_words = [
            word.decode()
            for word in _TEMPLATE_WORD_REGEX.findall(part.encode().lower())
        ]
        if part_index % 2 and part_words:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases:
        raise ValueError(f"template {template.name} has no mandatory phrase")
    return words, phrases


def _compute_idf(texts: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents in one aggregation."""
    vocab_words = F.filter(
        tokenize_words(col("text")), lambda word: word.isin(sorted(vocabulary))
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    words = texts.select(
        explode(array_append(array_distinct(vocab_words), "")).alias("word")
    )
    doc_freqs = dict(words.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(template: Template, idf: Mapping[str, float]) -> Iterator[_Posting]:
    words, phrases = _parse_template(template)

    def rarity_key(offset: int) -> tuple[float, int]:
        return idf[words[offset]], len(words[offset])

    rarest_offsets = sorted(range(len(words)), key=rarity_key, reverse=True)[
        :POSTINGS_PER_TEMPLATE
    ]
    min_idf = _MIN_IDF_SHARE * idf[words[rarest_offsets[0]]]
    phrase_fields = {}
    for phrase_number, phrase in enumerate(phrases):
        anchor = max(phrase, key=rarity_key)
        phrase_fields[anchor] = (
            phrase_number,
            words[phrase.start : phrase.stop],
            anchor - phrase.start,
        )
    indexed_offsets = sorted(
        {offset for offset in rarest_offsets if idf[words[offset]] >= min_idf}
        | set(phrase_fields)
    )
    total_idf = sum(idf[words[offset]] for offset in indexed_offsets)
    for offset in indexed_offsets:
        word = words[offset]
        base_fields = (
            word,
            template.name,
            template.label,
            offset,
            idf[word] / total_idf,
            len(phrases),
        )
        yield _Posting(*base_fields, *phrase_fields.get(offset, ()))


def _build_inverted_index(
    spark: SparkSession, postings: Sequence[_Posting]
) -> DataFrame:
    """Return the postings as a broadcast table, whose size depends on templates, not the corpus."""
    postings_json = json.dumps([posting._asdict() for posting in postings])
    return broadcast(
        spark.range(1).select(inline(from_json(lit(postings_json), _POSTINGS_SCHEMA)))
    )


def _match_postings(texts: DataFrame, postings: Sequence[_Posting]) -> DataFrame:
    """Join each text's words to the postings and return distinct hits with any verified phrase."""
    indexed_words = sorted({posting.word for posting in postings})
    context_radius = max(len(posting.phrase or ()) for posting in postings) - 1

    def extract_indexed_words(words: Column) -> Column:
        def with_context(position: Column) -> Column:
            context_positions = sequence(
                position - context_radius, position + context_radius
            )
            return struct(
                words[position].alias("word"),
                position.cast("long").alias("position"),
                transform(context_positions, lambda i: get(words, i)).alias("context"),
            )

        hit_positions = transform(
            words, lambda word, i: when(word.isin(indexed_words), i)
        )
        return transform(array_compact(hit_positions), with_context)

    phrase_offset = col("place_in_phrase")
    is_phrase_match = F.slice(
        "context", context_radius + 1 - phrase_offset, size("phrase")
    ) == col("phrase")
    return (
        texts.select(
            "text_key",
            inline(bind_once(tokenize_words(col("text")), extract_indexed_words)),
        )
        .join(_build_inverted_index(texts.sparkSession, postings), "word")
        .select(
            *("text_key", "template", "label", "offset", "weight", "phrases"),
            (col("position") - col("offset")).alias("origin"),
            (col("position") - phrase_offset).alias("start"),
            when(is_phrase_match, col("phrase_number")).alias("verified"),
        )
        .distinct()
    )


def _verify_phrases(hits: DataFrame, max_shift: int) -> DataFrame:
    """Return one scored row per first-phrase hit whose other mandatory phrases align with it."""
    template_window = Window.partitionBy("text_key", "template").orderBy("origin")
    shift_window = template_window.rangeBetween(-max_shift, max_shift)
    weights = sort_array("postings").weight
    return (
        hits.withColumns(
            {
                "postings": collect_set(struct("offset", "weight")).over(shift_window),
                "phrases_found": size(collect_set("verified").over(shift_window)),
            }
        )
        .where("verified = 0 AND phrases_found = phrases")
        .withColumn(
            "score", F.round(aggregate(weights, lit(0.0), lambda acc, x: acc + x), 6)
        )
    )
