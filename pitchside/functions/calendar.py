"""Calendar expressions for dates and timezone-naive UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, date_sub, lit, weekday, year


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    day = col(timestamp_col).cast("date")
    return date_sub(day, weekday(day))


def format_date(timestamp_col: str) -> Column:
    """Format the timestamp's date as ``YYYY-MM-DD``."""
    return col(timestamp_col).cast("date").cast("string")


def format_season_label(start_date: str, end_date: str) -> Column:
    """Format a season's start and end years as a label like ``2020/2021``."""
    return concat(
        year(start_date).cast("string"), lit("/"), year(end_date).cast("string")
    )
