"""Match result codes and score formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, expr, get, lit

# Values of `match_result`, and their report labels in the same order.
DRAW, HOME_WIN, AWAY_WIN = 0, 1, 2
RESULT_NAMES = ("draw", "home_win", "away_win")

POINTS_FOR_WIN = 3

GOAL_COLUMNS = ("goals_home", "goals_away")
HALFTIME_GOAL_COLUMNS = ("score_halftime_home", "score_halftime_away")


def match_result(goals_home: str, goals_away: str) -> Column:
    """Return the result code for a score, or null if either goal count is null."""
    return expr(f"""CASE WHEN {goals_home} > {goals_away} THEN {HOME_WIN}
                 WHEN {goals_home} < {goals_away} THEN {AWAY_WIN}
                 WHEN {goals_home} = {goals_away} THEN {DRAW} END""")


def result_name(code: str) -> Column:
    """Map a result code to ``draw``, ``home_win`` or ``away_win``."""
    return get(lit(list(RESULT_NAMES)), col(code))


def count_results(code: int) -> Column:
    """Return an aggregate that counts rows whose ``match_result`` equals the code."""
    return expr(f"count_if(match_result = {code})")


def result_counts() -> list[Column]:
    """Return count aggregates for ``matches``, ``home_wins``, ``draws`` and ``away_wins``."""
    return [
        count("match_result").alias("matches"),
        count_results(HOME_WIN).alias("home_wins"),
        count_results(DRAW).alias("draws"),
        count_results(AWAY_WIN).alias("away_wins"),
    ]


def format_score(goals_home: str, goals_away: str) -> Column:
    """Format a score like ``2:1``, or return null if either goal count is null."""
    return expr(f"concat(string({goals_home}), ':', string({goals_away}))")


def goal_total(goals_home: str, goals_away: str) -> Column:
    """Return the sum of home and away goals as a bigint."""
    return expr(f"bigint({goals_home}) + {goals_away}")
