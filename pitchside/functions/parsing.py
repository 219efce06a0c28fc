"""Strict parsers for provider strings. Each returns null for malformed input.

None of them depends on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, when

MAX_ROUND = 99

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_KICKOFF_PATTERN = (
    rf"{_DATE_PATTERN}T{_HOURS_MINUTES_PATTERN}:[0-5][0-9][+-]{_HOURS_MINUTES_PATTERN}"
)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it in later filters."""
    return explode(array(value))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a string of ASCII digits whose value fits the given integer type."""
    return null_unless_matches(text, "[0-9]+").try_cast(data_type)


def build_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a CSV field. Integers may end in ``.0``, as pandas writes them."""
    cast_sql = f"try_cast({column} AS {data_type})"
    if data_type not in ("int", "bigint"):
        return cast_sql
    stripped_cast_sql = f"try_cast(left({column}, length({column}) - 2) AS {data_type})"
    return f"if(endswith({column}, '.0'), {stripped_cast_sql}, {cast_sql})"


def parse_round_number(label: str) -> Column:
    """The number, 1 to 99, in the last two characters of a label like ``Regular Season - 7``."""
    suffix = f"trim(substring({label}, -2, 2))"
    return expr(
        rf"if({suffix} RLIKE r'\A(?:0?[1-9]|[1-9][0-9])\z', int({suffix}), NULL)"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    return null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_kickoff_utc(column: str) -> Column:
    """A real time written exactly like ``2021-03-06T18:30:00+02:00``, moved to UTC."""
    local_time = f"try_cast(substring({column}, 1, 19) AS timestamp_ntz)"
    hours = f"try_cast(substring({column}, 21, 2) AS int)"
    minutes = f"try_cast(substring({column}, 24, 2) AS int)"
    offset = f"if(contains({column}, '+'), 1, -1) * (60 * {hours} + {minutes})"
    utc_time = f"{local_time} - CAST({offset} AS INTERVAL MINUTE)"
    return expr(rf"if({column} RLIKE r'\A{_KICKOFF_PATTERN}\z', {utc_time}, NULL)")
