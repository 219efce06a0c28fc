"""Each team's draw and no-draw streaks going into each fixture.

Streaks start at 0 each season and follow kick-off order. A fixture without a result resets
both, so pass the full schedule to let unplayed fixtures break streaks, or only the played
matches to skip them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitchside import schemas
from pitchside.functions.scores import (
    DRAW,
    GOAL_COLUMNS,
    HALFTIME_GOAL_COLUMNS,
    goal_total,
)
from pitchside.operators.sides import (
    KICKOFF_ORDER,
    SIDE_CONDITIONS,
    side_value_sql,
    explode_team_sides,
)
from pitchside.operators.skew import OrderedGroups
from pitchside.schemas import PULL_KEY, SEASON_KEY, TEAM_SEASON_KEY

_IS_DRAW = f"match_result = {DRAW}"
_IS_DECIDED = f"match_result <> {DRAW}"


def compute_pre_match_streaks(fixtures: DataFrame) -> DataFrame:
    """Return each team's pre-match ``no_draw_series`` and ``draw_series``, two rows per fixture."""
    return _compute_streaks(explode_team_sides(fixtures), SEASON_KEY).select(
        *SEASON_KEY,
        "fixture_id",
        "team_id",
        "is_home",
        "match_result",
        "no_draw_series",
        "draw_series",
    )


def draw_series(fixtures: DataFrame, per_pull: bool = False) -> DataFrame:
    """Return both teams' streaks in one row per fixture, and per pull if ``per_pull``."""
    pull_cols = ["pulled_at"] if per_pull else []
    streaks_df = _compute_streaks(
        explode_team_sides(fixtures, *pull_cols), PULL_KEY if per_pull else SEASON_KEY
    )
    return streaks_df.groupBy("fixture_id", *pull_cols).agg(*_home_away_streak_aggs())


def build_match_facts(fixtures: DataFrame) -> DataFrame:
    """Return the teams, score and both teams' streaks for each played fixture.

    The home-side row carries the match-level columns through the streak windows, which avoids
    a join back to the fixtures.
    """
    home_side_aliases = {
        "team_id": "team_home_id",
        "opponent_id": "team_away_id",
        "gf": "goals_home",
        "ga": "goals_away",
    }
    sides_df = explode_team_sides(fixtures, *HALFTIME_GOAL_COLUMNS)
    streaks_df = _compute_streaks(
        sides_df, SEASON_KEY, "round", "opponent_id", "gf", "ga", *HALFTIME_GOAL_COLUMNS
    )
    return (
        streaks_df.where("match_result IS NOT NULL")
        .groupBy(*SEASON_KEY, "fixture_id")
        .agg(
            *[
                expr(side_value_sql("home", c)).alias(name)
                for c, name in home_side_aliases.items()
            ],
            *[
                expr(f"max({c}) AS {c}")
                for c in ("round", "match_result", *HALFTIME_GOAL_COLUMNS)
            ],
            *_home_away_streak_aggs(),
        )
        .withColumns(
            {
                "halftime_goals_total": goal_total(*HALFTIME_GOAL_COLUMNS),
                "fulltime_goals_total": goal_total(*GOAL_COLUMNS),
            }
        )
        .selectExpr(*schemas.FACT_RESULTS)
    )


def compute_current_streaks(sides_df: DataFrame) -> DataFrame:
    """Return each team's streaks after its latest match of each season, given team-side rows."""
    timeline_df = _build_team_timeline(sides_df, SEASON_KEY).rows
    return timeline_df.groupBy(*TEAM_SEASON_KEY).agg(
        count("*").alias("matches"),
        F.max("fixture_date").alias("last_match_date"),
        expr(f"count(*) - max(if({_IS_DECIDED}, 0, match_no)) AS no_draw_series"),
        expr(f"count(*) - max(if({_IS_DRAW}, 0, match_no)) AS draw_series"),
    )


def _build_team_timeline(
    sides_df: DataFrame, scope: Sequence[str], *extra_cols: str
) -> OrderedGroups:
    team_key = [*scope, "team_id"]
    projected_df = sides_df.selectExpr(
        *team_key, *KICKOFF_ORDER, "is_home", "match_result", *extra_cols
    )
    return OrderedGroups.of(projected_df, team_key, KICKOFF_ORDER).numbered("match_no")


def _compute_streaks(
    sides_df: DataFrame, scope: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Compute each streak as the number of fixtures since the last one that reset it."""
    timeline = _build_team_timeline(sides_df, scope, *extra_cols).maxima_before(
        no_draw_break=expr(f"if({_IS_DECIDED}, 0, match_no)"),
        draw_break=expr(f"if({_IS_DRAW}, 0, match_no)"),
    )
    return timeline.rows.selectExpr(
        "*",
        "match_no - 1 - no_draw_break AS no_draw_series",
        "match_no - 1 - draw_break AS draw_series",
    )


def _home_away_streak_aggs() -> list[Column]:
    return [
        expr(side_value_sql(side, f"{streak}_series")).alias(f"{streak}_{side}")
        for side in SIDE_CONDITIONS
        for streak in ("no_draw", "draw")
    ]
