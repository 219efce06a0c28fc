"""Team ratings: per-round Elo and opponent-adjusted strength.

In both, a team's rating depends on its opponents' ratings, so window functions cannot be used.
Each picks the cheapest of three exact strategies: one task per league (per league season for
strength); otherwise one task per connected component of a season; otherwise, for an oversized
component, iterative joins that are materialized at each step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from pitchside.functions import in_task
from pitchside.functions.in_task import (
    ELO_SCALE,
    ELO_START,
    ELO_STEP,
    MEAN_STRENGTH,
    STRENGTH_PER_WIN,
    STRENGTH_TOLERANCE,
)
from pitchside.operators.groups import GROUP_KEY, with_group_ids
from pitchside.operators.skew import split_by_group_size
from pitchside.schemas import (
    LEAGUE_SEASON,
    SEASON_KEY,
    TEAM_KEY,
    TEAM_SEASON_KEY,
    to_ddl,
)
from pitchside.sources.scratch import materialize
from pitchside.sources.tables import create_empty_table

_ELO_RATINGS_SCHEMA = LEAGUE_SEASON | {
    "round": "int",
    "team_id": "bigint",
    "rating_before": "double",
    "rating_after": "double",
}
_STRENGTHS_SCHEMA = LEAGUE_SEASON | dict.fromkeys(("team_id", "mp", "w", "l"), "bigint")
_STRENGTHS_SCHEMA["above_mean"] = "double"


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after every round in which it played.

    Leagues are rated independently, ratings carry over between seasons, and all matches in a
    round use the ratings from the start of that round.
    """

    def compute_per_league(games: DataFrame) -> DataFrame:
        initialized = games.withColumns(
            dict.fromkeys(("home_start", "away_start"), lit(ELO_START))
        )
        return _compute_elo_per_group(initialized, ["league_id"])

    return split_by_group_size(_select_games(matches), ["league_id"]).apply(
        compute_per_league, _compute_elo_by_season
    )


def compute_opponent_adjusted_strength(matches: DataFrame) -> DataFrame:
    """Compute each team's strength per season (mean 100) and the mean strength of its opponents.

    The ratings solve ``(2 + mp) * rating = 200 + 50 * (w - l) + sum of opponents' ratings``.
    """

    def solve_by_component(games: DataFrame) -> DataFrame:
        solve_per_group = partial(_solve_strengths_per_group, group=GROUP_KEY)
        return split_by_group_size(with_group_ids(games), GROUP_KEY).apply(
            solve_per_group, _solve_strengths_distributed
        )

    solve_per_season = partial(_solve_strengths_per_group, group=SEASON_KEY)
    strengths = split_by_group_size(_select_games(matches), SEASON_KEY).apply(
        solve_per_season, solve_by_component
    )
    opponents_above_mean = expr(
        f"(2 + mp) * above_mean - {STRENGTH_PER_WIN}D * (w - l)"
    )
    return strengths.withColumns(
        {
            "rating": MEAN_STRENGTH + col("above_mean"),
            "schedule_strength": MEAN_STRENGTH + opponents_above_mean / col("mp"),
        }
    ).drop("above_mean")


def _select_games(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "fixture_id",
        "league_id",
        "league_season AS season",
        "league_round AS round",
        "teams_home_id AS home",
        "teams_away_id AS away",
        "int(goals_home > goals_away) - int(goals_home < goals_away) AS home_margin",
    )


def _explode_sides(games: DataFrame) -> DataFrame:
    stack_sql = "stack(2, home, away, home_margin, away, home, -home_margin)"
    return games.selectExpr("*", f"{stack_sql} AS (team_id, opponent_id, margin)")


def _collect_sorted_periods(games: DataFrame, period_column: str) -> list[int]:
    """Return the distinct seasons or rounds, sorted. Both are few enough to collect to the driver."""
    return sorted(row[0] for row in games.select(period_column).distinct().collect())


def _compute_elo_per_group(games: DataFrame, group: Sequence[str]) -> DataFrame:
    return games.groupBy(*group).applyInArrow(
        in_task.elo_ratings, to_ddl(_ELO_RATINGS_SCHEMA)
    )


def _compute_elo_by_season(games: DataFrame) -> DataFrame:
    """Compute Elo one season at a time.

    Connected components differ between seasons, so ratings are carried forward with a join.
    """
    games = materialize(with_group_ids(games).sortWithinPartitions("season"))
    latest_ratings = create_empty_table(games.sparkSession, _ELO_RATINGS_SCHEMA)
    season_ratings = []
    for season in _collect_sorted_periods(games, "season"):
        if season_ratings:
            latest_record = F.max(
                struct("season", "round", "rating_before", "rating_after")
            )
            per_team = (
                latest_ratings.unionByName(season_ratings[-1])
                .groupBy(*TEAM_KEY)
                .agg(latest_record.alias("newest"))
            )
            latest_ratings = materialize(per_team.select(*TEAM_KEY, "newest.*"))
        season_games = games.where(col("season") == season)
        for side in ("home", "away"):
            start_ratings = latest_ratings.selectExpr(
                "league_id", f"team_id AS {side}", f"rating_after AS {side}_start"
            )
            season_games = season_games.join(start_ratings, ["league_id", side], "left")
        season_games = season_games.fillna(ELO_START, ["home_start", "away_start"])
        compute_per_group = partial(_compute_elo_per_group, group=GROUP_KEY)
        season_ratings.append(
            materialize(
                split_by_group_size(season_games, GROUP_KEY).apply(
                    compute_per_group, _compute_elo_by_round
                )
            )
        )
    return reduce(DataFrame.unionByName, season_ratings)


def _compute_elo_by_round(games: DataFrame) -> DataFrame:
    sides = materialize(_explode_sides(games).sortWithinPartitions("round"))
    start_rating = expr(
        "max(if(team_id = home, home_start, away_start)) AS rating_after"
    )
    ratings = materialize(sides.groupBy(*TEAM_SEASON_KEY).agg(start_rating))
    round_ratings = []
    expected_score = 1 / (
        1 + F.pow(10.0, expr("opponent_rating - rating_before") / ELO_SCALE)
    )
    rating_change = F.sum(ELO_STEP * ((col("margin") + 1) / 2 - expected_score))
    for round_number in _collect_sorted_periods(sides, "round"):
        team_ratings = ratings.selectExpr(
            *TEAM_SEASON_KEY, "rating_after AS rating_before"
        )
        opponent_ratings = team_ratings.toDF(
            *SEASON_KEY, "opponent_id", "opponent_rating"
        )
        round_sides = sides.where(col("round") == round_number).join(
            opponent_ratings, [*SEASON_KEY, "opponent_id"]
        )
        ratings = materialize(
            team_ratings.join(round_sides, list(TEAM_SEASON_KEY))
            .groupBy(*TEAM_SEASON_KEY, "round")
            .agg(rating_change.alias("change"))
            .join(team_ratings, list(TEAM_SEASON_KEY), "right")
            .withColumn("rating_after", expr("rating_before + coalesce(change, 0)"))
        )
        round_ratings.append(
            ratings.where("round IS NOT NULL").select(*_ELO_RATINGS_SCHEMA)
        )
    return reduce(DataFrame.unionByName, round_ratings)


def _solve_strengths_per_group(games: DataFrame, group: Sequence[str]) -> DataFrame:
    return games.groupBy(*group).applyInArrow(
        in_task.strengths, to_ddl(_STRENGTHS_SCHEMA)
    )


def _solve_strengths_distributed(games: DataFrame) -> DataFrame:
    """Solve for strengths with the preconditioned conjugate gradient method, one row per team.

    Only a few scalar aggregates are collected to the driver per iteration.
    """
    pairings = materialize(
        _explode_sides(games).groupBy(*TEAM_SEASON_KEY, "opponent_id").count()
    )
    teams = materialize(
        _explode_sides(games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("count(*) AS mp"),
            expr("count_if(margin > 0) AS w"),
            expr("count_if(margin < 0) AS l"),
            (F.sum("margin") * STRENGTH_PER_WIN).alias("residual"),
        )
        .withColumns(dict.fromkeys(("above_mean", "direction"), lit(0.0)))
    )
    residual = col("residual")
    direction = col("direction")
    matvec = col("effect")
    scaled_residual = residual / (2 + col("mp"))
    squared_norm = math.inf
    while True:
        previous_squared_norm = squared_norm
        max_residual, squared_norm = teams.agg(
            F.max(F.abs(residual)), F.sum(residual * scaled_residual)
        ).first()
        if max_residual <= STRENGTH_TOLERANCE:
            return teams.select(*_STRENGTHS_SCHEMA)
        teams = teams.withColumn(
            "direction",
            scaled_residual + squared_norm / previous_squared_norm * direction,
        )
        opponent_directions = teams.selectExpr(
            *SEASON_KEY, "team_id AS opponent_id", "direction"
        )
        opponent_sums = (
            pairings.join(opponent_directions, [*SEASON_KEY, "opponent_id"])
            .groupBy(*TEAM_SEASON_KEY)
            .agg(F.sum(col("count") * direction).alias("pull"))
        )
        teams = materialize(
            teams.join(opponent_sums, list(TEAM_SEASON_KEY))
            .withColumn("effect", expr("(2 + mp) * direction - pull"))
            .drop("pull")
        )
        step_size = squared_norm / teams.agg(F.sum(direction * matvec)).first()[0]
        teams = teams.withColumns(
            {
                "above_mean": col("above_mean") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
