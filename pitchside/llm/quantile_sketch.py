"""Mergeable quantile sketches, represented as rows so they can be persisted and merged later.

A sketch counts values in logarithmic bins, as in DDSketch (Masson, Rim and Lee, 2019). Its size
depends on the value range rather than the row count, and every quantile is accurate to within
`RELATIVE_ERROR`. Merging sums the bin counts, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, exp, lit, log, when

RELATIVE_ERROR = 0.005
_BIN_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-negative values per key and ``bin``. Zeros go in the null bin."""
    bin_index = F.round(log(value_col) / _BIN_WIDTH).cast("int")
    return df.where(col(value_col) >= 0).groupBy(*keys, bin_index.alias("bin")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys by summing their bin counts."""
    return sketches_df.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch, with its ``count`` and a column for each named quantile."""
    sketch_window = Window.partitionBy(*keys)
    bins_df = sketches_df.withColumns(
        {
            "value": coalesce(exp(col("bin") * _BIN_WIDTH), lit(0.0)),
            "reached": F.sum("count").over(
                sketch_window.orderBy(asc_nulls_first("bin"))
            ),
            "total": F.sum("count").over(sketch_window),
        }
    )
    estimates = (
        F.min(when(col("reached") >= quantile * col("total"), col("value"))).alias(name)
        for name, quantile in quantiles.items()
    )
    return bins_df.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
