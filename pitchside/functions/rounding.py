"""Integer ratios rounded to two decimals without floating-point rounding errors.

The numerator is scaled before a single division. The quotient then ends in exactly .5 if and
only if the ratio lies halfway between two hundredths, as long as the scaled numerator stays
below 2**52. A zero or null denominator returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, rint, try_divide


def _scaled_ratio(
    numerator: Column | str, denominator: Column | str, factor: float
) -> Column:
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator * factor, denominator)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded half to even, as reported by the analyses."""
    return rint(_scaled_ratio(numerator, denominator, 100.0)) / 100


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, rounded half to even."""
    return rint(_scaled_ratio(numerator, denominator, 10000.0)) / 100


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build the SQL equivalent of `percentage` for two SQL expressions."""
    return f"rint(try_divide(({numerator}) * 10000D, {denominator})) / 100"


def ratio_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio from 0 to 1 rounded half up, as reported by the warehouse views."""
    return floor(_scaled_ratio(numerator, denominator, 100.0) + 0.5) / 100


def mean_of_rounded(value: Column) -> Column:
    """Aggregate two-decimal values to their exact mean, rounded half to even. Ignores nulls."""
    return rint(try_divide(F.sum(rint(value * 100)), count(value))) / 100
