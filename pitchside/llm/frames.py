"""Helpers to materialise and join DataFrames, handling key skew and column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

from pitchside.sources.scratch import create_temp_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame by writing it to shared storage as Parquet and reading it back.

    The output survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = folder or create_temp_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder, mode="append", compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a materialised DataFrame for a broadcast join, or shuffle hash above ``max_rows``."""
    return df.hint("broadcast" if df.count() <= max_rows else "shuffle_hash")


def hash_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct rows with the smallest key hash, which is added as ``draw``.

    A pre-filter keeps only about twice that many rows, so tasks do not each send ``size`` rows.
    """
    fraction = 2 * (size + 50) / max(df.count(), 1)
    hashed = df.withColumn("draw", xxhash64(lit(seed), key))
    candidates = hashed.where(col("draw") / 2.0**64 + 0.5 <= fraction).distinct()
    return candidates.orderBy("draw", *df.columns).limit(size)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` in preparation for a join that may be skewed on that key.

    Spark only splits a skewed join when both sides come directly from a shuffle. Wrapping the key
    in a no-op expression hides the aggregate's partitioning, forcing a shuffle of its small output.
    """
    return df.groupBy(key).agg(*aggregates).withColumn(key, greatest(key, key))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive`` builds from a single expensive expression."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value).withColumns(derive(col(temp_col))).drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table and add the columns that ``derive`` builds from the matched entry.

    The entry is null for unmatched rows. The lookup table's first column is its join key and must
    be unique.
    """
    key_col = unique_column_name(df, "lookup_key")
    entry_col = unique_column_name(df, "entry")
    lookup_key, *value_cols = lookup_df.columns
    entries = lookup_df.select(
        col(lookup_key).alias(key_col), struct(*value_cols).alias(entry_col)
    )
    joined = df.withColumn(key_col, key).join(entries, key_col, "left")
    return joined.withColumns(derive(col(entry_col))).drop(key_col, entry_col)
