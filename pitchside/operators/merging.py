"""Helpers for incremental loads: deduplication, upsert selection and surrogate key assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pitchside.operators.selection import validate_choice
from pitchside.sources.scratch import materialize
from pitchside.sources.sizing import estimate_input_bytes

FIRST, LAST = "first", "last"

_PREFILTER_SIZE_RATIO = 20
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def deduplicate_versions(
    versions: DataFrame, key: Sequence[str], keep: str
) -> DataFrame:
    """Keep one row per key, from either the `FIRST` or the `LAST` pull.

    Rows with the same key and ``pulled_at`` must be exact duplicates. This is an aggregation,
    so the versions of a key are combined map-side before the shuffle.
    """
    agg_func = (
        "min_by" if validate_choice("keep", keep, (FIRST, LAST)) == FIRST else "max_by"
    )
    agg_exprs = [
        expr(f"{agg_func}({c}, pulled_at) AS {c}")
        for c in versions.columns
        if c not in key
    ]
    return versions.groupBy(*key).agg(*agg_exprs).selectExpr(*versions.columns)


def get_rows_to_upsert(
    target: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    keep: str,
    ties_win: bool = False,
) -> DataFrame:
    """Return the deduplicated versions that have a new key or supersede the target row.

    Precedence follows `deduplicate_versions`. A target row without ``pulled_at`` comes from the
    historical load, which precedes every pull. A version from the same pull as the target row
    only counts as an update with ``ties_win``.
    """
    incoming = deduplicate_versions(versions, key, keep).alias("offered")
    comparison_op = ("<" if keep == FIRST else ">") + ("" if ties_win else "=")
    keep_existing = coalesce(
        expr(f"stored.pulled_at {comparison_op} offered.pulled_at"), lit(keep == FIRST)
    )
    key_conditions = [col(f"stored.{name}") == col(f"offered.{name}") for name in key]
    existing = prefilter_by_batch_keys(target, versions, key).alias("stored")
    return incoming.join(existing, [*key_conditions, keep_existing], "left_anti")


def prefilter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter the target to the batch's keys if it is much larger, or else return it unchanged.

    An anti or outer join would shuffle the whole table even for a tiny batch. A semi-join
    avoids that, because Spark can broadcast the batch's keys.
    """
    if estimate_input_bytes(target) <= _PREFILTER_SIZE_RATIO * estimate_input_bytes(
        batch
    ):
        return target
    return target.join(batch.select(*key), list(key), "left_semi")


def get_new_rows(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the target yet."""
    return batch.join(target.select(*key), list(key), "left_anti")


def with_sequential_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Add consecutive ids starting at ``last_id + 1``, in no particular order.

    Rows are indexed within each partition and materialized with their index, so the ids are
    stable if a downstream task is retried. The global window only sees one count per partition.
    """
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    indexed = materialize(
        df.withColumns({"_task": spark_partition_id(), "_row": row_index})
    )
    first_id = (
        F.sum("count").over(Window.orderBy("_task")) - col("count") + (last_id + 1)
    )
    partition_offsets = (
        indexed.groupBy("_task").count().select("_task", first_id.alias("_first"))
    )
    with_offsets = indexed.join(materialize(partition_offsets), "_task")
    return with_offsets.selectExpr(*df.columns, "_first + _row AS id")
