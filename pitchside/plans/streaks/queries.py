"""Queries for draw and no-draw streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import league_stats, streaks
from pitchside.operators.selection import ALL, Seasons, Teams
from pitchside.plans import inputs


def team_pre_match_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's draw or no-draw streak before every scheduled fixture."""
    return streaks.compute_pre_match_streaks(inputs.fixtures(spark, data_dir))


def scheduled_draw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' streaks before every scheduled fixture; unplayed fixtures reset them."""
    return streaks.draw_series(inputs.fixtures(spark, data_dir))


def restored_draw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' streaks before every played match, skipping unplayed fixtures."""
    return streaks.draw_series(inputs.matches(spark, data_dir))


def draw_rate_by_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the draw rate by the length of a team's pre-match no-draw streak."""
    return league_stats.compute_draw_rate_by_streak(inputs.matches(spark, data_dir))
