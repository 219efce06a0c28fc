"""Read and write the league draw report and the single-season report, each a set of tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pitchside.operators import cleaning, league_stats, positions, selection, team_stats
from pitchside.session import run_concurrently
from pitchside.sources import files, scratch
from pitchside.sources.versions import resolve_current_folder, new_version

REPORT_TABLES = {
    "summary": league_stats.league_summary,
    "results_by_season": league_stats.results_by_season,
    "results_by_month": league_stats.results_by_month,
    "correct_scores": league_stats.correct_scores,
}
SEASON_TABLES = {
    "draw_performance_wide": team_stats.draw_performance_wide,
    "team_goals_performance": team_stats.team_goals_performance,
    "team_draw_summary": team_stats.team_draw_summary,
    "results_by_season": league_stats.results_by_season,
    "draws_by_position": positions.draws_by_position,
}


def write_league_report(
    raw_df: DataFrame, path: str, seasons: selection.Seasons = selection.ALL
) -> None:
    """Atomically overwrite the `REPORT_TABLES` under the path using the selected seasons."""
    spark = raw_df.sparkSession
    selected_df = selection.select_matches(cleaning.clean_matches(raw_df), seasons)
    with scratch.workspace(spark), new_version(spark, path) as version:
        matches_df = scratch.materialize(selected_df)

        def write_table(name: str) -> None:
            REPORT_TABLES[name](matches_df).write.parquet(
                files.join(version.folder, name)
            )

        run_concurrently(spark, *(partial(write_table, name) for name in REPORT_TABLES))


def read_league_report(
    spark: SparkSession, path: str, table: str = "summary"
) -> DataFrame:
    """Read one table from the latest league report under the path."""
    name = selection.validate_choice("table", table, list(REPORT_TABLES))
    return spark.read.parquet(files.join(resolve_current_folder(spark, path), name))


def write_season_report(matches_df: DataFrame, path: str, season: int) -> None:
    """Atomically overwrite the `SEASON_TABLES` under the path using one existing season.

    Only leagues and teams that played that season are included, except that a league with a single
    season falls back to that one. A ``season`` column therefore replaces the year suffix in the
    column names.
    """
    if type(season) is not int:
        raise TypeError(f"season takes a value of type int: {season!r}")
    spark = matches_df.sparkSession
    selection.validate_seasons(matches_df, season)
    reported_season = expr(
        f"""CASE WHEN min(league_season) = max(league_season) THEN min(league_season)
                 WHEN bool_or(league_season = {season}) THEN {season} END AS reported"""
    )
    with scratch.workspace(spark), new_version(spark, path) as version:
        leagues_df = scratch.materialize(
            matches_df.groupBy("league_id").agg(reported_season).dropna()
        )
        aligned_season = expr(f"if(league_season = reported, {season}, league_season)")
        aligned_df = scratch.materialize(
            matches_df.join(leagues_df, "league_id").withColumn(
                "league_season", aligned_season
            )
        )

        def write_table(name: str) -> None:
            report_df = leagues_df.toDF("league_id", "season").join(
                SEASON_TABLES[name](aligned_df, season), "league_id"
            )
            renamed_df = report_df.toDF(
                *(column.removesuffix(f"_{season}") for column in report_df.columns)
            )
            renamed_df.write.parquet(files.join(version.folder, name))

        run_concurrently(spark, *(partial(write_table, name) for name in SEASON_TABLES))


def read_season_report(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table from the latest season report under the path."""
    name = selection.validate_choice("table", table, list(SEASON_TABLES))
    return spark.read.parquet(files.join(resolve_current_folder(spark, path), name))
