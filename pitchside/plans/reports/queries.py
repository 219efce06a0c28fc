"""Draw, result and score reports for leagues and teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchside.jobs import reports
from pitchside.operators import league_stats, team_stats
from pitchside.operators.selection import ALL, Seasons, Teams, resolve_report_seasons
from pitchside.plans import inputs
from pitchside.plans.inputs import REPORT_SEASONS
from pitchside.schemas import TEAM_KEY, TEAM_SEASON_KEY
from pitchside.sources.tables import read_table


def league_draw_report(
    spark: SparkSession,
    data_dir: str,
    seasons: Seasons = ALL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the league draw report, and return each league's description and draw score."""
    path = inputs.resolve_output_folder(spark, output_dir)
    reports.write_league_report(
        read_table(spark, data_dir, "raw_fixtures"), path, seasons
    )
    return reports.read_league_report(spark, path)


def results_by_season(
    spark: SparkSession, data_dir: str, seasons: Seasons = REPORT_SEASONS
) -> DataFrame:
    """Return counts and percentages of draws, home wins and away wins, pivoted by season."""
    return league_stats.results_by_season(inputs.matches(spark, data_dir), seasons)


def results_by_month(
    spark: SparkSession, data_dir: str, seasons: Seasons = ALL
) -> DataFrame:
    """Return counts and percentages of each result, pivoted by calendar month."""
    return league_stats.results_by_month(inputs.matches(spark, data_dir), seasons)


def monthly_share_means(
    spark: SparkSession, data_dir: str, seasons: Seasons = ALL
) -> DataFrame:
    """Return each league's average monthly percentage of draws, home wins and away wins."""
    return league_stats.compute_monthly_share_means(
        inputs.matches(spark, data_dir), seasons
    )


def correct_scores(
    spark: SparkSession, data_dir: str, scores_type: str | None = None
) -> DataFrame:
    """Return exact score frequencies per season: at full time, at half time and among draws."""
    return league_stats.correct_scores(inputs.matches(spark, data_dir), scores_type)


def correct_scores_total(
    spark: SparkSession,
    data_dir: str,
    seasons: Seasons = ALL,
    scores_type: str | None = None,
) -> DataFrame:
    """Rank each league's exact scores by total frequency across the selected seasons."""
    return league_stats.compute_correct_score_totals(
        inputs.matches(spark, data_dir), seasons, scores_type
    )


def halftime_to_fulltime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of full-time outcomes for each half-time score."""
    return league_stats.compute_halftime_to_fulltime(
        read_table(spark, data_dir, "raw_fixtures")
    )


def team_draw_summary(
    spark: SparkSession, data_dir: str, seasons: Seasons = REPORT_SEASONS
) -> DataFrame:
    """Return each team's draws, matches and draw percentage, pivoted by season, with a total."""
    return team_stats.team_draw_summary(inputs.matches(spark, data_dir), seasons)


def top_draw_teams(
    spark: SparkSession,
    data_dir: str,
    top: int = team_stats.DEFAULT_LIST_LENGTH,
    season: int | str = "total",
) -> DataFrame:
    """Return each league's top and bottom teams by draw count and by draw percentage."""
    return team_stats.top_draw_teams(inputs.matches(spark, data_dir), top, season)


def team_correct_scores(
    spark: SparkSession, data_dir: str, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Return exact score frequencies in each team's home and away matches, per season."""
    return team_stats.compute_team_correct_scores(
        inputs.matches(spark, data_dir), seasons, teams
    )


def team_goals_performance(
    spark: SparkSession,
    data_dir: str,
    seasons: Seasons = REPORT_SEASONS,
    teams: Teams = ALL,
) -> DataFrame:
    """Return each team's goals per match and goal difference, pivoted by season."""
    return team_stats.team_goals_performance(
        inputs.matches(spark, data_dir), seasons, teams
    )


def team_draw_performance(
    spark: SparkSession, data_dir: str, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Build the team draw report: position, draw share, streak lengths and goals per season."""
    return team_stats.draw_performance(inputs.matches(spark, data_dir), seasons, teams)


def draw_performance_wide(
    spark: SparkSession,
    data_dir: str,
    seasons: Seasons = REPORT_SEASONS,
    teams: Teams = ALL,
) -> DataFrame:
    """Build the team draw report pivoted by season, with totals across all seasons."""
    return team_stats.draw_performance_wide(
        inputs.matches(spark, data_dir), seasons, teams
    )


def one_season_report(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write five reports for one season (default: second latest), and return its team metrics."""
    matches = inputs.matches(spark, data_dir)
    count_columns = ("match_num", "draws")
    output_columns = (*TEAM_SEASON_KEY, *count_columns, *team_stats.PERFORMANCE_METRICS)
    if season is None:
        season = min(resolve_report_seasons(matches, ALL)[-2:], default=None)
    if season is None:
        zero_counts = dict.fromkeys(count_columns, lit(0).cast("bigint"))
        return (
            team_stats.draw_performance(matches)
            .withColumns(zero_counts)
            .select(*output_columns)
        )
    path = inputs.resolve_output_folder(spark, output_dir)
    reports.write_season_report(matches, path, season)
    summary = reports.read_season_report(spark, path, "team_draw_summary").select(
        *TEAM_KEY, *count_columns
    )
    performance = reports.read_season_report(spark, path, "draw_performance_wide")
    return performance.join(summary, list(TEAM_KEY)).select(*output_columns)
