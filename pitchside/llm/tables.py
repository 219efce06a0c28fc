"""Corpus table schemas. Each table is a ``<name>.parquet`` file or folder in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources import files

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )
