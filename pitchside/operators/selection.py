"""Validation and filters for ``seasons`` and ``teams`` arguments: a value, a list, or ``"all"``.

A wrong type raises `TypeError` and a value not found in the data raises `ValueError`. ``"all"``
needs no lookup; other values are checked with one small Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitchside.operators.sides import explode_team_sides
from pitchside.operators.skew import broadcast_or_materialize
from pitchside.schemas import TEAM_KEY

ALL = "all"

Seasons = int | Sequence[int] | str
Leagues = int | Sequence[int] | str
Teams = str | Sequence[str]
Choice = TypeVar("Choice")


class FixedSeasons(tuple):
    """Seasons that a report includes even if they have no matches, to keep its schema stable."""


def validate_choice(arg_name: str, value: Choice, choices: Sequence[Choice]) -> Choice:
    """Validate and return ``value`` as one of ``choices``, which must all have the same type."""
    if type(value) is not type(choices[0]):
        raise TypeError(
            f"{arg_name} takes a value of type {type(choices[0]).__name__}: {value!r}"
        )
    if value not in choices:
        raise ValueError(f"{arg_name} takes one of {list(choices)}: {value!r}")
    return value


def normalize_selection(arg_name: str, value: object, item_type: type) -> list | None:
    """Normalize an argument to a deduplicated list of values, or None for ``"all"``."""
    if isinstance(value, str) and value == ALL:
        return None
    if isinstance(value, str) and item_type is not str:
        raise ValueError(f"the only text that {arg_name} takes is {ALL!r}: {value!r}")
    items = list(value) if isinstance(value, (list, tuple)) else [value]
    if any(type(item) is not item_type for item in items):
        raise TypeError(
            f"{arg_name} takes one or a list of {item_type.__name__}: {value!r}"
        )
    return list(dict.fromkeys(items))


def _require_values_exist(
    arg_name: str, requested: list, df: DataFrame, column: str
) -> list:
    found = df.select(column).where(col(column).isin(requested)).distinct().collect()
    unknown = sorted(set(requested) - {row[0] for row in found})
    if unknown:
        raise ValueError(f"unknown {arg_name}: {unknown}")
    return requested


def validate_seasons(matches: DataFrame, seasons: Seasons) -> list[int] | None:
    """Return the requested seasons, or None for ``"all"``. Each must occur in ``matches``."""
    requested = normalize_selection("seasons", seasons, int)
    return requested and _require_values_exist(
        "seasons", requested, matches, "league_season"
    )


def validate_teams(matches: DataFrame, teams: Teams) -> list[str] | None:
    """Return the requested team names, or None for ``"all"``. Each must occur in ``matches``."""
    requested = normalize_selection("teams", teams, str)
    return requested and _require_values_exist(
        "teams", requested, explode_team_sides(matches), "team_name"
    )


def resolve_report_seasons(matches: DataFrame, seasons: Seasons) -> list[int]:
    """Return the seasons to include in a pivoted report.

    `FixedSeasons` skip validation, and ``"all"`` resolves to every season in ``matches``.
    """
    requested = (
        list(seasons)
        if isinstance(seasons, FixedSeasons)
        else validate_seasons(matches, seasons)
    )
    if requested is not None:
        return requested
    return sorted(
        row[0] for row in matches.select("league_season").distinct().collect()
    )


def filter_teams_if_single_season(
    report: DataFrame, per_season: DataFrame, seasons: Seasons
) -> DataFrame:
    """If ``seasons`` is a single int rather than a list, keep only teams with a row in that season."""
    if type(seasons) is not int:
        return report
    season_rows = per_season.where(col("season") == seasons)
    return report.join(season_rows, list(TEAM_KEY), "left_semi").select(report.columns)


def filter_seasons(matches: DataFrame, seasons: Seasons) -> DataFrame:
    """Filter matches to exactly the requested seasons."""
    requested = validate_seasons(matches, seasons)
    return (
        matches
        if requested is None
        else matches.where(col("league_season").isin(requested))
    )


def filter_load_scope(
    raw: DataFrame, leagues: Leagues = ALL, seasons: Seasons = ALL
) -> DataFrame:
    """Filter provider rows to the leagues and seasons to load. An empty result is not an error."""
    for column, requested in (
        ("league_id", normalize_selection("leagues", leagues, int)),
        ("league_season", normalize_selection("seasons", seasons, int)),
    ):
        if requested is not None:
            raw = raw.where(col(column).isin(requested))
    return raw


def flag_multi_season_leagues(
    df: DataFrame, season_column: str = "league_season"
) -> DataFrame:
    """Return one row per league, with ``several_seasons`` true if it has more than one season."""
    is_multi_season = F.min(season_column) < F.max(season_column)
    return broadcast_or_materialize(
        df.groupBy("league_id").agg(is_multi_season.alias("several_seasons"))
    )


def select_matches(
    matches: DataFrame, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Return the matches in the requested seasons that involve a requested team, home or away.

    The ``seasons`` filter is not applied to leagues that have only one season.
    """
    season_list = validate_seasons(matches, seasons)
    team_names = validate_teams(matches, teams)
    filtered = matches
    if team_names is not None:
        home_name = col("teams_home_name")
        away_name = col("teams_away_name")
        filtered = filtered.where(
            home_name.isin(team_names) | away_name.isin(team_names)
        )
    if season_list is not None:
        filtered = (
            filtered.join(flag_multi_season_leagues(matches), "league_id")
            .where(col("league_season").isin(season_list) | ~col("several_seasons"))
            .select(matches.columns)
        )
    return filtered


def filter_report(
    report: DataFrame, matches: DataFrame, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Filter a computed report to the requested seasons and teams without changing any values.

    A team name selects every team that has ever played under that name in the league.
    """
    season_list = validate_seasons(matches, seasons)
    team_names = validate_teams(matches, teams)
    if season_list is not None:
        report = report.where(col("season").isin(season_list))
    if team_names is not None:
        team_keys = (
            explode_team_sides(matches)
            .where(col("team_name").isin(team_names))
            .select(*TEAM_KEY)
            .distinct()
        )
        report = report.join(team_keys, list(TEAM_KEY), "left_semi").select(
            report.columns
        )
    return report
