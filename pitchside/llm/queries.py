"""Predefined corpus queries. Each applies one operator to a full table in a data directory.

Results are reported per row, with large values replaced by digests so runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from pitchside.llm import (
    bpe,
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    warc,
)
from pitchside.llm.columns import text_or_empty
from pitchside.llm.license_templates import BASE_TEMPLATES
from pitchside.llm.secret_examples import generate_synthetic_findings
from pitchside.llm.tables import read_table
from pitchside.sources.scratch import create_temp_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 8
NUM_FOLDS = 5
# The classifier's only metadata feature is the document's declared size, bucketed by log2. Language
# and source are excluded so that the model scores the text rather than its provenance.
QUALITY_METADATA = ("floor(log2(coalesce(n_chars, length(text), 0) + 1.0))",)


def load_default_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the default BPE vocabulary from ``tokenizer_dir``, or else from ``$TOKENIZER_DIR``."""
    return bpe.load_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels_df = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return quality_classifier.fit_classifier(docs, labels_df, QUALITY_METADATA)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    ranks = load_default_ranks(tokenizer_dir)
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), ranks, packed=True
    )
    return bpe.decode(encoded_df.select("doc_id", "token_ids"), ranks).select(
        "doc_id",
        (length("token_ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    clusters_df = jaccard_join.similarity_classes(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language and source's rules."""
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            _format_distinct_values(col("outliers")).alias("outliers"),
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item IDs."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_df).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_format_distinct_values(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality_classifier.score_documents(
        docs, fit_quality_model(spark, docs, data_dir)
    )
    predicted = (col("score") >= quality_classifier.MIN_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return a summary of each page's record."""
    temp_dir = create_temp_folder(spark)
    warc.write_pages(read_table(spark, data_dir, "pages"), temp_dir)
    return warc.read_pages(spark, temp_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(col("payload")).alias("payload_digest"),
        *("record_type", "refers_to"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names explicitly and those inferred from its notices."""
    base_names = [template.name for template in BASE_TEMPLATES]
    base_matches = F.filter(
        "license_matches", lambda match: match.template.isin(base_names)
    )
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_words"),
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        _format_distinct_values(base_matches.label).alias("base_labels"),
        _format_distinct_values(col("licenses")).alias("labels"),
        coalesce(array_max("license_matches.score"), lit(0.0)).alias("score"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of equal row count, stratified by source."""
    sized_df = read_table(spark, data_dir, "documents").select(
        *("doc_id", "source"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(
        sized_df, NUM_SHARDS, key=("doc_id", "text_crc32")
    ).select(
        *("doc_id", "size", "text_crc32", lit("rows").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line blocks that appear in an earlier document."""
    return line_dedup.dedupe_lines(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "text", "n_removed_lines"),
        _format_distinct_values(col("removed_blocks.earlier_id")).alias("earlier_ids"),
    )


def _is_held_out() -> Column:
    """Return whether a document is in the held-out fold. A null ``doc_id`` is always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def _format_distinct_values(values: Column) -> Column:
    """Return the distinct values, sorted as strings and joined with commas."""
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")
