"""Stratified sharding: shards with equal row counts that preserve the corpus's source mix.

Rows are shuffled by a seeded hash and ranked within their source. Sorting all rows by rank as a
fraction of the source's size interleaves the sources proportionally, so any contiguous range of
that order, including each shard and any part of a shard, has the same source mix.

Neither ranking step sends a whole source or shard to a single task. Both split a uniformly
distributed sort key into ranges, number the rows within each range and offset them by the
cumulative count of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pitchside.llm.frames import get_shuffle_partitions, stored

_RANGES_PER_PARTITION = 8
_FRACTION_BITS = 52


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    strata: Sequence[str] = ("source",),
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive position in its shard, both zero-based.

    Shard row counts differ by at most one. The order depends only on ``seed`` and the ``key``
    columns. Null is a valid stratum or key. Rows with duplicate keys get adjacent ranks within
    their stratum, so each duplicate has its own slot. If there are fewer rows than shards, some
    shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough_cols = df.drop("shard", "slot").columns
    shuffled_df = df.select(
        struct("*").alias("row"),
        struct(*strata).alias("stratum"),
        _hash_to_unit_interval(lit(seed), struct(*key)).alias("fraction"),
    )
    # A per-stratum offset keeps rows from many tiny strata from clustering at the same fractions.
    stratum_offset = _hash_to_unit_interval(lit(seed), col("stratum"))
    interleaved_df = _ranked(shuffled_df, col("stratum")).select(
        "row",
        "stratum",
        ((col("rank") + stratum_offset) / col("total")).alias("fraction"),
    )
    sharded_df = _ranked(stored(interleaved_df), lit(0)).withColumn(
        "shard", expr(f"rank * {num_shards:d} DIV total")
    )
    first_rank = expr(f"(shard * total + {num_shards - 1:d}) DIV {num_shards:d}")
    return sharded_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        col("shard").cast("int"),
        (col("rank") - first_rank).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in name order yields rows by slot.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(*cols: Column) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(*cols), 64 - _FRACTION_BITS)
    return bits / float(1 << _FRACTION_BITS)


def _ranked(df: DataFrame, group: Column) -> DataFrame:
    """Add each row's ``rank`` by ``fraction`` within its group, and the group's ``total`` count."""
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    range_key = struct(
        group.alias("group"), floor(col("fraction") * num_ranges).alias("range")
    )
    keyed_df = df.withColumn("cell", range_key)
    group_window = Window.partitionBy("cell.group")
    offsets_df = (
        keyed_df.groupBy("cell")
        .count()
        .select(
            "cell",
            (
                F.sum("count").over(group_window.orderBy("cell.range")) - col("count")
            ).alias("before"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    local_rank = row_number().over(
        Window.partitionBy("cell").orderBy("fraction", "stratum")
    )
    return keyed_df.join(offsets_df, "cell").withColumn(
        "rank", col("before") + local_rank - 1
    )
