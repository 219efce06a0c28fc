"""Competitions, seasons, team names and squad values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import catalog, name_matching, team_stats
from pitchside.operators.sides import explode_team_sides
from pitchside.plans import inputs
from pitchside.session import run_concurrently
from pitchside.sources import files
from pitchside.sources.tables import read_table
from pitchside.sources.versions import publish_table


def country_leagues(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """List each country's competitions in the provider's catalog, to find the league ids to load."""
    return catalog.country_leagues(
        read_table(spark, data_dir, "league_catalog"), country
    )


def league_season_details(
    spark: SparkSession, data_dir: str, league_id: int | None = None
) -> DataFrame:
    """List the seasons the provider offers for each competition, with start and end dates."""
    return catalog.get_season_details(
        read_table(spark, data_dir, "league_catalog"), league_id
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which league seasons are available, listed, loaded and complete, to plan backfills."""
    return catalog.compute_season_coverage(
        inputs.fixtures(spark, data_dir),
        read_table(spark, data_dir, "seasons"),
        read_table(spark, data_dir, "league_catalog"),
    )


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league's team names and ids, showing renamed teams and shared names."""
    return team_stats.build_team_directory(inputs.matches(spark, data_dir))


def match_club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the valuation site's club names to the provider's team ids by name similarity."""
    sides_df = explode_team_sides(inputs.load_matches_with_duplicates(spark, data_dir))
    team_names_df = sides_df.select("league_id", "team_id", "team_name").distinct()
    return name_matching.match_club_names(
        read_table(spark, data_dir, "scraped_clubs"), team_names_df
    )
