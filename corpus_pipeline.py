"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns,
including extra ones. Null texts are treated as empty, so only the classifier can reject them.
Duplicate rows that contain words are reduced to one row by the end of the third stage. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, struct, when

from pitchside.llm import (
    bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_classifier,
)
from pitchside.llm.frames import stored
from pitchside.llm.queries import load_default_ranks, fit_quality_model
from pitchside.llm.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all rows if there are no labels."""
    return quality_classifier.filter_by_quality(
        docs, fit_quality_model(spark, docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text blocks seen in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts.
    """
    other_columns = struct("*").dropFields("text").alias("others")
    deduped_df = line_dedup.dedupe_lines(docs.select("doc_id", "text", other_columns))
    is_edited = col("n_removed_lines") > 0
    overrides = {
        "text": col("text"),
        "n_chars": when(is_edited, length("text")).otherwise(col("others.n_chars")),
    }
    columns = (
        overrides.get(name, col("others")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.where(~is_edited | col("text").rlike(r"\S")).select(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose content overlaps with benchmark items by 5% or more."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode to the original text."""
    ranks = load_default_ranks()
    text = coalesce("text", lit(""))
    input_df = docs.select(
        "doc_id", "lang", "source", "text", sha2(text, 256).alias("text_sha256")
    )
    return bpe.decode(bpe.encode(input_df, ranks).drop("text"), ranks).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
