"""League standings and analyses of table positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import groups, moves, positions, standings, team_stats
from pitchside.operators.selection import ALL, Seasons
from pitchside.plans import inputs
from pitchside.sources.tables import read_table


def league_table(
    spark: SparkSession, data_dir: str, seasons: Seasons = ALL
) -> DataFrame:
    """Build each season's league table, breaking ties on points by head-to-head results."""
    return standings.league_table(inputs.matches(spark, data_dir), seasons)


def home_away_tables(
    spark: SparkSession, data_dir: str, seasons: Seasons = ALL, spot: str | None = None
) -> DataFrame:
    """Build the home-only and away-only standings for each season."""
    return standings.home_away_tables(inputs.matches(spark, data_dir), seasons, spot)


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overall standings after every round of each season."""
    return standings.standings_by_round(inputs.matches(spark, data_dir))


def home_away_standings_by_round(
    spark: SparkSession, data_dir: str, spot: str | None = None
) -> DataFrame:
    """Build the home-only and away-only standings after every round of each season."""
    return standings.home_away_standings_by_round(inputs.matches(spark, data_dir), spot)


def draws_by_position(
    spark: SparkSession, data_dir: str, seasons: Seasons = inputs.REPORT_SEASONS
) -> DataFrame:
    """Return the draw count for each table position, pivoted by season."""
    return positions.draws_by_position(inputs.matches(spark, data_dir), seasons)


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of teams that met in a league."""
    return team_stats.compute_head_to_head_records(inputs.matches(spark, data_dir))


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's positions per season: best, worst, latest and largest changes."""
    return positions.position_history(standings_by_round(spark, data_dir))


def draw_rate_by_table_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the draw rate by the gap between the two teams in the standings."""
    return positions.compute_draw_rate_by_table_gap(inputs.matches(spark, data_dir))


def market_value_vs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's table position with its squad value rank."""
    squad_values = inputs.squad_values(spark, data_dir)
    return positions.compare_market_value_to_standings(
        league_table(spark, data_dir), squad_values
    )


def league_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the separate groups that share a league ID, and rank teams within each group."""
    return groups.compute_league_groups(inputs.fixtures(spark, data_dir))


def league_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promoted and relegated teams, with their position and draw share before and after."""
    leagues = read_table(spark, data_dir, "leagues")
    return moves.find_league_moves(inputs.fixtures(spark, data_dir), leagues)
