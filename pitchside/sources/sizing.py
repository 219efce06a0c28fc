"""Input size estimates from query plan statistics, and partition counts derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.pitchside.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Compressed input of this size is enough work for a task that formats or parses text.
_MIN_BYTES_PER_TASK = 256 * 1024
# Up to this size, a Parquet file often has just one or two row groups.
_SMALL_INPUT_MAX_BYTES = 16 * 1024 * 1024
# Joining or counting this many bytes of Parquet uses about as much memory as ranking one row.
_BYTES_PER_TASK_ROW = 64
# Even an id-only table rarely compresses to fewer bytes per row.
_MIN_BYTES_PER_ROW = 4
# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources; at least `_UNKNOWN_SIZE` if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def get_target_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def partitions_for_row_count(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for about `TASK_ROWS_SETTING` rows each, at least one per core."""
    return max(
        math.ceil(row_count / get_target_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def estimate_partitions_for_input(df: DataFrame) -> int | None:
    """Estimate a partition count from the input size; return None if it is small or unknown."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_partitions = partitions_for_row_count(spark, input_bytes / _BYTES_PER_TASK_ROW)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        and input_bytes < _UNKNOWN_SIZE
        else None
    )


def may_saturate_cores(df: DataFrame) -> bool:
    """Return whether the input size is known and could fill a task on every core."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_partitions = partitions_for_row_count(spark, input_bytes / _MIN_BYTES_PER_ROW)
    return (
        num_partitions > spark.sparkContext.defaultParallelism
        and input_bytes < _UNKNOWN_SIZE
    )


def repartition_by_key(
    df: DataFrame, key_columns: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by key into ``num_partitions``, or let Spark choose the count if it is None.

    Spark sizes partitions by compressed shuffle size, which is a poor estimate of the memory
    that downstream sorts and aggregations need.
    """
    return (
        df.repartition(num_partitions, *key_columns)
        if num_partitions
        else df.repartition(*key_columns)
    )


def repartition_if_small(df: DataFrame, key_column: str) -> DataFrame:
    """Repartition small input that few tasks would read; larger input is left unshuffled."""
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        input_bytes // _MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions, key_column)
        if num_partitions > 1 and input_bytes <= _SMALL_INPUT_MAX_BYTES
        else df
    )
