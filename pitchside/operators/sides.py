"""A fixture as seen by each of its two teams: the base of tables, streaks and team reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

KICKOFF_ORDER = ("fixture_date", "fixture_id")
# Each side, and the SQL condition that picks its rows from `team_sides`.
SIDE_CONDITIONS = {"home": "is_home", "away": "NOT is_home"}


def explode_team_sides(fixtures: DataFrame, *also: str) -> DataFrame:
    """Two rows per fixture, with goals for and against; ``also`` names further columns to keep."""
    # Only the flag is exploded, so that columns which a caller does not use are never read.
    return fixtures.selectExpr(
        "*", "explode(array(true, false)) AS is_home"
    ).selectExpr(
        "league_id",
        "league_season AS season",
        "league_round AS round",
        "fixture_id",
        "fixture_date",
        "if(is_home, teams_home_id, teams_away_id) AS team_id",
        "if(is_home, teams_home_name, teams_away_name) AS team_name",
        "if(is_home, teams_away_id, teams_home_id) AS opponent_id",
        "is_home",
        "if(is_home, goals_home, goals_away) AS gf",
        "if(is_home, goals_away, goals_home) AS ga",
        "match_result",
        *also,
    )


def side_value_sql(side: str, value: str) -> str:
    """SQL aggregate over a fixture's two rows: the value of its ``home`` or its ``away`` side."""
    return f"max(if({SIDE_CONDITIONS[side]}, {value}, NULL))"
