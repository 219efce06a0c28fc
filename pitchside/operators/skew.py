"""Exact, skew-tolerant ordered calculations over groups of any size.

A window function processes a whole group in one task. That suits a league of twenty teams, but
not an amateur league whose thousands of regional groups share one id, nor a placeholder team
that appears in millions of fixtures. These helpers detect such groups, range-partition them
into ordered slices and carry running aggregates across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from pitchside.sources.scratch import materialize
from pitchside.sources.sizing import (
    estimate_input_bytes,
    may_saturate_cores,
    get_target_rows_per_task,
    partitions_for_row_count,
)

MAX_GROUP_ROWS_SETTING = "spark.pitchside.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Input of at most this many bytes per allowed row fits in a single task (by default, an
# eighth of a Spark input split), so its group sizes do not need to be counted.
_BYTES_PER_ROW = 16
# Sample size needed to estimate a group near the limit to within about 3 percent.
_SAMPLED_ROWS_AT_LIMIT = 2000
# A shuffle by group is balanced if each core gets at least this multiple of the largest group.
# It is also balanced if there are more full tasks than cores and every group fits in one task.
_GROUPS_PER_CORE = 3

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1

Transform = Callable[[DataFrame], DataFrame]


class GroupSizeSplit(NamedTuple):
    """Rows split by group size. Every row is in exactly one of the two DataFrames."""

    ordinary: DataFrame
    oversized: DataFrame | None
    #: Whether there are known to be enough ordinary groups for a balanced shuffle by group.
    is_even: bool
    #: Number of tasks needed for all rows; None if the input is too small to be counted.
    tasks: int | None = None
    #: Number of those tasks needed for the oversized groups alone.
    oversized_tasks: int | None = None
    #: Estimated row count of the largest ordinary group; 0 if groups were not counted.
    largest: float = 0

    def apply(
        self, ordinary_transform: Transform, oversized_transform: Transform
    ) -> DataFrame:
        """Apply the matching transform to each DataFrame and union the results."""
        result = ordinary_transform(self.ordinary)
        return (
            result
            if self.oversized is None
            else result.unionByName(oversized_transform(self.oversized))
        )


def split_by_group_size(
    df: DataFrame, group: Sequence[str], at_most: int | None = None
) -> GroupSizeSplit:
    """Separate groups that fit in one task from oversized groups, if any.

    The input may be materialized, so pass only the required columns. The group columns must
    not be null. ``at_most`` lowers the row limit above which a group is oversized.
    """
    limit, group = _get_max_group_rows(df), list(group)
    if is_small_input(df):
        return GroupSizeSplit(df, None, is_even=False)
    limit = min(limit, at_most or limit)
    can_sample = "fixture_id" in df.columns
    df = df if can_sample else materialize(df)
    within_limit = col("size") <= limit
    ordinary_size = when(within_limit, col("size")).otherwise(0)
    oversized_group_count, max_ordinary_size, ordinary_row_count, row_count = (
        _estimate_group_sizes(df, group, limit)
        .agg(
            count_if(~within_limit),
            F.max(ordinary_size),
            F.sum(ordinary_size),
            F.sum("size"),
        )
        .first()
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = partitions_for_row_count(df.sparkSession, row_count or 0)
    fills_tasks_evenly = (
        tasks > cores and max_ordinary_size <= get_target_rows_per_task(df.sparkSession)
    )
    is_even = bool(ordinary_row_count) and (
        fills_tasks_evenly
        or max_ordinary_size * _GROUPS_PER_CORE * cores <= ordinary_row_count
    )
    if not oversized_group_count:
        return GroupSizeSplit(df, None, is_even, tasks, largest=max_ordinary_size or 0)
    df = materialize(df) if can_sample else df
    oversized_keys_df = materialize(
        _estimate_group_sizes(df, group, limit).where(~within_limit).select(group)
    )
    ordinary_df, oversized_df = (
        df.join(oversized_keys_df, group, how) for how in ("left_anti", "left_semi")
    )
    oversized_tasks = partitions_for_row_count(
        df.sparkSession, row_count - ordinary_row_count
    )
    return GroupSizeSplit(
        ordinary_df, oversized_df, is_even, tasks, oversized_tasks, max_ordinary_size
    )


def range_partition_groups(
    df: DataFrame, group: Sequence[str], tasks: int | None
) -> DataFrame:
    """Range-partition by group into ``tasks`` partitions, or hash-partition if no count is given.

    Unlike hashing, range partitioning does not pile up large groups in one task. It also
    co-locates adjacent keys, such as the pulls of a season, so later aggregations shuffle less.
    """
    return df.repartitionByRange(tasks, *group) if tasks else df.repartition(*group)


def estimate_partitions_by_key(df: DataFrame, key_cols: Sequence[str]) -> int | None:
    """Estimate the partition count for a shuffle by key from a sample of the rows.

    Returns None for small input, or if a key is oversized, since its rows must be reduced
    before the shuffle. Sampling costs a scan, so ``df`` should be read directly from files.
    """
    if is_small_input(df) or not may_saturate_cores(df):
        return None
    limit = _get_max_group_rows(df)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    key_counts_df = (
        df.select(*key_cols)
        .sample(fraction=fraction, seed=0)
        .groupBy(*key_cols)
        .count()
    )
    max_count, total_count = (
        size or 0 for size in key_counts_df.agg(F.max("count"), F.sum("count")).first()
    )
    return (
        partitions_for_row_count(df.sparkSession, total_count / fraction)
        if max_count <= limit * fraction
        else None
    )


def copartition(key_cols: Sequence[str], *dfs: DataFrame) -> list[DataFrame]:
    """Co-partition DataFrames by key, sized by `estimate_partitions_by_key` over their union.

    Without an estimate they are returned unchanged. Ids compress so well that Spark would
    otherwise assign millions of them to each join task.
    """
    tasks = estimate_partitions_by_key(
        reduce(DataFrame.union, (df.select(*key_cols) for df in dfs)), key_cols
    )
    return [df.repartition(tasks, *key_cols) if tasks else df for df in dfs]


def with_sliced_row_number(
    materialized_df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    tasks: int,
) -> DataFrame:
    """Add a 1-based row number within each oversized group, shuffling the rows only once.

    Each of the ``tasks`` sorts one slice and materializes it with consecutive ids. One offset
    per group and slice then converts those ids into row numbers.
    """
    sorted_df = materialized_df.repartitionByRange(
        tasks, *group, *order_by
    ).sortWithinPartitions(*group, *order_by)
    id_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    slice_keys = [*group, _SLICE_COLUMN]
    slice_stats_df = indexed_df.groupBy(slice_keys).agg(
        F.min(output_col).alias("_first"), count("*").alias("_rows")
    )
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_rows_window(group, [_SLICE_COLUMN])), lit(0)
    )
    offsets_df = materialize(
        slice_stats_df.select(
            *slice_keys, (preceding_count + 1 - col("_first")).alias("_shift")
        )
    )
    numbered_df = indexed_df.join(offsets_df, slice_keys).withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return numbered_df.select(*materialized_df.columns, output_col)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key and version, assuming rows that share both are duplicates.

    When duplicates are rare, map-side deduplication only wastes memory, so large input is first
    repartitioned according to its row count. Heavily duplicated input is still reduced map-side.

    All versions of a key go to the same partition. Co-located, they compress well in files and
    shuffles, and a later choice among them can be made map-side.
    """
    (df,) = copartition(key_cols, df)
    return df.dropDuplicates([*key_cols, *version_cols])


def is_small_input(df: DataFrame) -> bool:
    """Return whether all of the DataFrame's source data fits in a single task."""
    return estimate_input_bytes(df) <= _get_max_group_rows(df) * _BYTES_PER_ROW


def materialize_if_large(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate that is reused or joined back, unless its input is small.

    Spark cannot split a skewed join while one side is an aggregation on the join key. Once
    that side is materialized, Spark broadcasts it if small enough and otherwise splits the join.
    """
    return agg_df if is_small_input(agg_df) else materialize(agg_df)


def broadcast_or_materialize(agg_df: DataFrame) -> DataFrame:
    """Like `materialize_if_large`, but broadcast the aggregate if its input is small."""
    return broadcast(agg_df) if is_small_input(agg_df) else materialize(agg_df)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a sort order that has no ties within a group."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[Column | str]
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Create ordered groups, slicing only the oversized ones."""
        ordinary_df, oversized_df, _, tasks, oversized_tasks, _ = split_by_group_size(
            df, group
        )
        if oversized_df is None:
            return cls(
                (
                    range_partition_groups(ordinary_df, group, tasks)
                    if tasks
                    else ordinary_df
                ),
                group,
                order_by,
                False,
            )
        sliced_groups = cls.sliced(oversized_df, group, order_by, oversized_tasks)
        unsliced_df = ordinary_df.withColumn(_SLICE_COLUMN, lit(_UNSLICED_ID))
        combined_df = sliced_groups._rows.unionByName(unsliced_df)
        tasks = max(tasks, _get_slice_count(df))
        return replace(
            sliced_groups, _rows=combined_df.repartition(tasks, *group, _SLICE_COLUMN)
        )

    @classmethod
    def sliced(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order_by: Sequence[Column | str],
        tasks: int = 0,
    ) -> OrderedGroups:
        """Range-partition groups that are known to be oversized into evenly sized slices.

        Spark samples the range boundaries, so the slices are materialized to keep them stable.
        The slice count is the greater of the shuffle partition count and ``tasks``.
        """
        partitioned_df = df.repartitionByRange(
            max(tasks, _get_slice_count(df)), *group, *order_by
        )
        materialized_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        if tasks > _get_slice_count(df):
            materialized_df = materialized_df.repartition(tasks, *group, _SLICE_COLUMN)
        return cls(materialized_df, group, order_by, True)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(_SLICE_COLUMN) if self._is_sliced else self._rows

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        counted = self.sums_before(**{output_col: lit(1)})
        return replace(
            counted, _rows=counted._rows.withColumn(output_col, col(output_col) + 1)
        )

    def sums_before(self, **values: Column) -> OrderedGroups:
        """Add each value's sum over the group's preceding rows, or 0 if there are none."""
        return self._before(
            values, F.sum, lambda slice_sum, carried_sum: slice_sum + carried_sum
        )

    def maxima_before(self, **values: Column) -> OrderedGroups:
        """Add each non-negative value's maximum over the group's preceding rows, or 0 if none."""
        return self._before(values, F.max, greatest)

    def _before(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        zero = lit(0)
        keys = [*self._group, _SLICE_COLUMN] if self._is_sliced else list(self._group)
        row_window = _preceding_rows_window(keys, self._order)
        local_aggs = {
            name: coalesce(aggregate(value).over(row_window), zero)
            for name, value in values.items()
        }
        if not self._is_sliced:
            return replace(self, _rows=self._rows.withColumns(local_aggs))

        carry_cols = {name: f"_carried_{name}" for name in values}
        slice_window = _preceding_rows_window(self._group, [_SLICE_COLUMN])
        carry_df = (
            self._rows.where(col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(keys)
            .agg(
                *[
                    aggregate(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {c: aggregate(c).over(slice_window) for c in carry_cols.values()}
            )
        )
        result_df = self._rows.join(carry_df, keys, "left").withColumns(
            {
                name: combine(local_aggs[name], coalesce(carry_cols[name], zero))
                for name in values
            }
        )
        return replace(self, _rows=result_df.drop(*carry_cols.values()))


def rank_descending(
    df: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank in its group by descending ``value_col``, which must not be null.

    The rank is 1 plus the number of rows in the group with a greater value.
    """

    def rank_ordinary(ordinary_df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*group).orderBy(desc(value_col))
        return ordinary_df.withColumn(
            output_col, rank().over(rank_window).cast("bigint")
        )

    def rank_oversized(oversized_df: DataFrame) -> DataFrame:
        value_counts_df = oversized_df.groupBy(*group, value_col).count()
        cumulative_counts = OrderedGroups.sliced(
            value_counts_df, group, [desc(value_col)]
        ).sums_before(ahead=col("count"))
        ranks_df = cumulative_counts.rows.select(
            *group, value_col, (col("ahead") + 1).alias(output_col)
        )
        return oversized_df.join(ranks_df, [*group, value_col])

    return split_by_group_size(df, group).apply(rank_ordinary, rank_oversized)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _get_slice_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _estimate_group_sizes(df: DataFrame, group: list[str], limit: int) -> DataFrame:
    """Return each group's ``size``, estimated from a sample if the rows have a fixture id.

    The estimate only affects the choice of plan. Unlike `DataFrame.sample`, a filter on the
    fixture id's hash is pushed down to the scan, so unsampled rows are never parsed or shuffled.
    """
    fraction = 1.0
    if "fixture_id" in df.columns:
        fraction = min(fraction, _SAMPLED_ROWS_AT_LIMIT / limit)
        df = df.where(xxhash64("fixture_id") / 2.0**64 + 0.5 <= fraction)
    return df.groupBy(group).agg((count("*") / fraction).alias("size"))
