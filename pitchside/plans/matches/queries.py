"""Queries that parse and clean match data from provider responses and extracts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pitchside.operators import cleaning, selection
from pitchside.operators.sides import explode_team_sides
from pitchside.plans import inputs
from pitchside.session import run_concurrently
from pitchside.sources import csv_files, files, responses
from pitchside.sources.scratch import materialize
from pitchside.sources.sizing import repartition_if_small
from pitchside.sources.tables import read_table
from pitchside.sources.versions import publish_table

# Extraction date of the provider's historical data.
HISTORY_DATE = datetime.date(2022, 11, 1)


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API responses that yield no fixtures and must be retried, with the reason."""
    raw_responses = repartition_if_small(
        read_table(spark, data_dir, "api_responses"), "response_id"
    )
    return responses.filter_unusable_or_empty_responses(
        responses.parse_responses(raw_responses)
    )


def clean_matches(
    spark: SparkSession, data_dir: str, keep_unplayed: bool = False
) -> DataFrame:
    """Return played regular-season matches with result, goal totals and score strings.

    This is the base dataset for analyses.
    """
    return cleaning.clean_matches(
        read_table(spark, data_dir, "raw_fixtures"), keep_unplayed
    )


def fixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season schedule, including unplayed fixtures."""
    return cleaning.build_fixture_schedule(read_table(spark, data_dir, "raw_fixtures"))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results in the staging schema: winner flags, goals, totals and result code."""
    return cleaning.match_results(read_table(spark, data_dir, "raw_fixtures"))


def rejected_fixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw fixtures rejected during cleaning, and return them with the reason."""
    rejected = cleaning.get_rejected_rows(read_table(spark, data_dir, "raw_fixtures"))
    return publish_table(
        rejected, inputs.resolve_output_folder(spark, output_dir)
    ).select(
        "fixture_id",
        "league_id",
        "league_season",
        "league_round",
        "fixture_date",
        "reason",
        "copies",
    )


def dated_csv_backup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: datetime.date | None = HISTORY_DATE,
) -> DataFrame:
    """Write the cleaned matches to a date-stamped CSV backup, and read it back."""
    folder = inputs.resolve_output_folder(spark, output_dir)
    matches = inputs.matches(spark, data_dir)
    backup_name = csv_files.write_backup(matches, folder, "matches", "full", run_date)
    restored = csv_files.read_csv(
        spark, files.join(folder, backup_name), dict(matches.dtypes)
    )
    return restored.select(lit(backup_name).alias("backup_name"), "*")


def select_matches(
    spark: SparkSession, data_dir: str, season_count: int = 2, team_count: int = 3
) -> DataFrame:
    """Filter matches to the latest seasons and the most frequent team names."""
    matches = materialize(inputs.matches(spark, data_dir))
    seasons_desc = (
        matches.select("league_season").distinct().orderBy(desc("league_season"))
    )
    name_counts = (
        explode_team_sides(matches)
        .where("team_name IS NOT NULL")
        .groupBy("team_name")
        .count()
    )
    seasons, teams = run_concurrently(
        spark,
        lambda: [row[0] for row in seasons_desc.take(season_count)],
        lambda: [
            row[0]
            for row in name_counts.orderBy(desc("count"), "team_name").take(team_count)
        ],
    )
    return selection.select_matches(matches, seasons, teams)


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per match, the input for standings and streaks."""
    return explode_team_sides(inputs.matches(spark, data_dir))
