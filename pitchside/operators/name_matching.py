"""Fuzzy matching of club names from another source to the provider's team ids.

Names are compared by the Jaccard similarity of their character trigram sets. The search finds
the exact best match within the club's league without comparing all pairs:

1. Names are deduplicated by n-gram set (a "spelling"), and exact matches use an equi-join.
2. The rest use prefix and positional filtering, with n-grams sorted by ascending frequency. The
   position of the first shared n-gram bounds the similarity (Xiao, Wang, Lin and Yu, 2008).
   Teams are blocked by that position, so whole blocks below the threshold can be pruned.
3. A first pass probes a club's rarest n-grams. Its best match raises the threshold for the
   second pass, which prunes common n-grams such as those of "United".
4. A 64-bit bitmap filter gives another upper bound (Sandes, Teodoro and Melo, 2020), so few of
   the remaining candidates need a full n-gram comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from pitchside.functions import in_task
from pitchside.operators.skew import materialize_if_large
from pitchside.sources.scratch import materialize

MIN_SIMILARITY = 0.5
NGRAM_LENGTH = 3
# Each block of teams is salted into parts of about this size to avoid hot join keys.
BLOCK_PART_SIZE = 1000

_FIRST_PASS_NGRAMS = 2
_SPELLING_KEY = ["league_id", "grams"]
_NGRAM_KEY = ["league_id", "gram"]
_BLOCKING_KEY = [*_NGRAM_KEY, "team_size", "team_rest"]


def match_club_names(
    clubs: DataFrame, team_names: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Match each club to the most similar team in its league, breaking ties by lowest team id.

    ``team_id`` and ``similarity`` are null if no name reaches ``min_similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1: {min_similarity}"
        )
    names = clubs.selectExpr("league_id", "club_id", "club_name AS name").unionByName(
        team_names.selectExpr("league_id", "team_id", "team_name AS name"),
        allowMissingColumns=True,
    )
    normalized = _normalize_unicode(materialize(names))
    tokenized = materialize(
        normalized.withColumn("grams", _extract_ngrams()).drop("name")
    )
    spellings = (
        tokenized.where("size(grams) > 0")
        .groupBy(_SPELLING_KEY)
        .agg(F.min("team_id").alias("team_id"))
    )
    exact = spellings.where("team_id IS NOT NULL").withColumn("similarity", lit(1.0))
    matched = materialize_if_large(
        exact.unionByName(_find_most_similar_teams(spellings, min_similarity))
    )
    return (
        tokenized.where("club_id IS NOT NULL")
        .drop("team_id")
        .join(matched, _SPELLING_KEY, "left")
        .select("club_id", "league_id", "team_id", "similarity")
    )


def _normalize_unicode(names: DataFrame) -> DataFrame:
    """Apply Unicode decomposition. Only distinct non-ASCII names are sent to the Python UDF."""
    decompose_udf = arrow_udf(in_task.decomposed, "string")
    non_ascii = (
        names.select("name").where("octet_length(name) > length(name)").distinct()
    )
    decomposed = materialize(non_ascii.withColumn("form", decompose_udf("name")))
    joined = names.join(decomposed, "name", "left")
    return joined.withColumn("name", coalesce("form", "name")).drop("form")


def _extract_ngrams() -> Column:
    """Return a decomposed name's sorted, distinct within-word trigrams, ignoring accents and case."""
    normalized = lower(regexp_replace(coalesce("name", lit("")), r"\p{M}", ""))
    words = regexp_extract_all(
        normalized, lit(rf"[\p{{L}}\p{{Nd}}]{{{NGRAM_LENGTH},}}"), 0
    )

    def split_into_ngrams(word: Column) -> Column:
        starts = sequence(lit(1), length(word) - (NGRAM_LENGTH - 1))
        return transform(starts, lambda start: substring(word, start, NGRAM_LENGTH))

    return sort_array(array_distinct(flatten(transform(words, split_into_ngrams))))


def _find_most_similar_teams(spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Find the most similar team for each spelling that has no exact match."""
    prefix_ngrams = materialize(_explode_prefix_ngrams(spellings, min_similarity))
    probes = prefix_ngrams.where("team_id IS NULL").drop("team_id")
    index = _TeamNgramIndex(prefix_ngrams.where("team_id IS NOT NULL"))

    is_first_pass = col("try_no") <= _FIRST_PASS_NGRAMS
    first_pass = materialize(
        _select_best_match(
            index.matches(probes.where(is_first_pass), lit(min_similarity))
        )
    )
    best_scores = first_pass.selectExpr(*_SPELLING_KEY, "similarity AS best_so_far")
    remaining_probes = probes.where(~is_first_pass).join(
        best_scores, _SPELLING_KEY, "left"
    )
    threshold = coalesce("best_so_far", lit(min_similarity))
    return _select_best_match(
        first_pass.unionByName(index.matches(remaining_probes, threshold))
    )


def _explode_prefix_ngrams(spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Return a row per n-gram that could be the first one shared by a pair meeting the threshold.

    ``rest`` is the suffix length, including the current n-gram. ``try_no`` is the probe order
    among the spelling's n-grams that occur in at least one team name.
    """
    bitmap_sql = "aggregate(grams, 0L, (bits, gram) -> bits | shiftleft(1L, hash(gram))) AS digest"
    exploded = spellings.selectExpr("*", bitmap_sql).withColumn(
        "gram", explode("grams")
    )
    frequencies = exploded.groupBy(_NGRAM_KEY).agg(count("team_id").alias("teams"))
    frequency_window = Window.partitionBy(*_SPELLING_KEY).orderBy("teams", "gram")
    return (
        exploded.join(materialize_if_large(frequencies), _NGRAM_KEY)
        .withColumns(
            {
                "rest": size("grams") + 1 - row_number().over(frequency_window),
                "try_no": count_if(col("teams") > 0).over(frequency_window),
            }
        )
        .where((col("teams") > 0) & (expr("rest / size(grams)") >= min_similarity))
        .drop("teams")
    )


class _TeamNgramIndex:
    """Inverted index of team n-grams, in blocks whose members share a similarity upper bound."""

    def __init__(self, team_ngrams: DataFrame) -> None:
        members = team_ngrams.selectExpr(
            *_NGRAM_KEY,
            "size(grams) AS team_size",
            "rest AS team_rest",
            "grams AS team_grams",
            "digest AS team_digest",
            "team_id",
        )
        num_salt_buckets = ceil(count("*") / BLOCK_PART_SIZE).alias("parts")
        self._blocks = materialize_if_large(
            members.groupBy(_BLOCKING_KEY).agg(num_salt_buckets)
        )
        self._members = (
            members.join(self._blocks, _BLOCKING_KEY)
            .withColumn("part", expr("pmod(xxhash64(team_grams), parts)"))
            .drop("parts")
        )

    def matches(self, probes: DataFrame, threshold: Column) -> DataFrame:
        """Return the teams that share a probe's n-gram and meet the similarity ``threshold``."""
        hamming_sql = "bit_count(digest ^ team_digest)"
        return (
            probes.where(expr("rest / size(grams)") >= threshold)
            .join(self._blocks, _NGRAM_KEY)
            .where(_jaccard_similarity("least(rest, team_rest)") >= threshold)
            .withColumn("part", expr("explode(sequence(0L, parts - 1))"))
            .join(self._members, [*_BLOCKING_KEY, "part"])
            .where(
                _jaccard_similarity(
                    f"((size(grams) + team_size - {hamming_sql}) DIV 2)"
                )
                >= threshold
            )
            .withColumn(
                "similarity",
                _jaccard_similarity("size(array_intersect(grams, team_grams))"),
            )
            .where(col("similarity") >= threshold)
            .select(*_SPELLING_KEY, "team_id", "similarity")
        )


def _jaccard_similarity(overlap_sql: str) -> Column:
    return expr(f"{overlap_sql} / (size(grams) + team_size - {overlap_sql})")


def _select_best_match(candidates: DataFrame) -> DataFrame:
    sort_key = struct(-col("similarity"), "team_id")
    return candidates.groupBy(_SPELLING_KEY).agg(
        F.min(sort_key)["team_id"].alias("team_id"),
        F.max("similarity").alias("similarity"),
    )
