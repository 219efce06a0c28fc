"""Reports on league table positions: draws, position history and market value versus rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, count, expr

from pitchside.functions.scores import AWAY_WIN, DRAW, HOME_WIN, count_results
from pitchside.operators import selection, standings
from pitchside.operators.sides import (
    SIDE_CONDITIONS,
    side_value_sql,
    explode_team_sides,
)
from pitchside.operators.skew import OrderedGroups, rank_descending
from pitchside.schemas import SEASON_KEY, TEAM_SEASON_KEY


def draws_by_position(
    matches: DataFrame, seasons: selection.Seasons = selection.ALL
) -> DataFrame:
    """Return the draw count of the team in each table position, pivoted by season."""
    report_seasons = selection.resolve_report_seasons(matches, seasons)
    table = standings.league_table(
        matches.where(col("league_season").isin(report_seasons))
    )
    pivoted = (
        table.groupBy("league_id", "team_position")
        .pivot("season", report_seasons)
        .max("d")
    )
    return pivoted.withColumnsRenamed(
        {str(season): f"draws_{season}" for season in report_seasons}
    )


def position_history(round_standings: DataFrame) -> DataFrame:
    """Return each team's best, worst and last position per season, and its biggest climb and drop.

    A team has only one row per round, so its positions are collected into a small array before
    the shuffle.
    """
    gains_sql = (
        "transform(positions, (place, i) -> coalesce(get(positions, i - 1) - place, 0))"
    )
    return (
        round_standings.groupBy(*TEAM_SEASON_KEY)
        .agg(
            expr("count(*) AS rounds_listed"),
            expr("min(team_position) AS best_position"),
            expr("max(team_position) AS worst_position"),
            expr("max_by(team_position, round) AS last_position"),
            expr("count_if(team_position = 1) AS rounds_on_top"),
            expr("sort_array(collect_list(struct(round, team_position))) AS positions"),
        )
        .withColumn("positions", col("positions.team_position"))
        .withColumn("biggest_climb", array_max(expr(gains_sql)))
        .withColumn("biggest_drop", -array_min(expr(gains_sql)))
        .drop("positions")
    )


def compute_draw_rate_by_table_gap(matches: DataFrame) -> DataFrame:
    """Compute the draw rate by the gap between the teams' positions after the previous round."""
    previous_positions = standings.standings_by_round(matches).selectExpr(
        *TEAM_SEASON_KEY, "round + 1 AS round", "team_position"
    )
    home_position, away_position = (
        expr(side_value_sql(side, "team_position")) for side in SIDE_CONDITIONS
    )
    match_gaps = (
        explode_team_sides(matches)
        .join(previous_positions, [*TEAM_SEASON_KEY, "round"])
        .groupBy("league_id", "fixture_id", "match_result")
        .agg((home_position - away_position).alias("home_behind_by"))
        .where("home_behind_by IS NOT NULL")
    )
    favourite_win_sql = f"if(home_behind_by < 0, {HOME_WIN}, {AWAY_WIN})"
    return (
        match_gaps.groupBy("league_id", F.abs("home_behind_by").alias("table_gap"))
        .agg(
            count("*").alias("matches"),
            count_results(DRAW).alias("draws"),
            expr(f"count_if(match_result = {favourite_win_sql}) AS favourite_wins"),
        )
        .withColumn("draw_share", expr("draws / matches"))
    )


def compare_market_value_to_standings(
    league_table: DataFrame, squad_values: DataFrame
) -> DataFrame:
    """Compare market value rank with league table rank, among teams that have a squad value."""
    valued_teams = league_table.join(squad_values, ["team_id", "season"]).select(
        *TEAM_SEASON_KEY, "team_position", "pts", "total_market_value"
    )
    table_ranked = OrderedGroups.of(
        valued_teams, SEASON_KEY, ["team_position"]
    ).numbered("table_rank")
    ranked = rank_descending(
        table_ranked.rows, SEASON_KEY, "total_market_value", "value_rank"
    )
    return ranked.selectExpr(
        *valued_teams.columns,
        "value_rank",
        "table_rank",
        "value_rank - table_rank AS places_gained",
        "try_divide(total_market_value, pts) AS value_per_point",
    )
