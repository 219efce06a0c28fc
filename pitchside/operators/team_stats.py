"""Team-level reports: draws, goals, exact scores, head-to-head records and draw performance.

Given a list of seasons, reports pivoted by season include every team, with zeros for seasons it
did not play. Given a single season, they include only that season's teams.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, when

from pitchside.functions.rounding import percentage, ratio
from pitchside.functions.scores import DRAW, count_results, format_score
from pitchside.operators import runs, selection, standings
from pitchside.operators.selection import ALL, Seasons, Teams
from pitchside.operators.sides import explode_team_sides
from pitchside.operators.skew import materialize_if_large
from pitchside.schemas import TEAM_KEY, TEAM_SEASON_KEY

DEFAULT_LIST_LENGTH = 15
PERFORMANCE_METRICS = (
    "table_pos",
    "draws_pcts",
    "no_draw_max",
    "no_draw_mean",
    "draw_max",
    "draw_mean",
    "goals_mean",
    "goals_diff",
)


def summarize_team_names(matches: DataFrame) -> DataFrame:
    """Return each name a team used in a league, with its match count and first and last season."""
    return (
        explode_team_sides(matches)
        .where("team_name IS NOT NULL")
        .groupBy(*TEAM_KEY, "team_name")
        .agg(
            count("*").alias("matches"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )


def build_team_directory(matches: DataFrame) -> DataFrame:
    """Extend `summarize_team_names` with ``ids_for_name`` and ``names_for_id``.

    Both counts are 1 when a name and an id map one-to-one.
    """
    names_df = materialize_if_large(summarize_team_names(matches))
    ids_per_name_df = names_df.groupBy("league_id", "team_name").agg(
        count("*").alias("ids_for_name")
    )
    names_per_id_df = names_df.groupBy(*TEAM_KEY).agg(count("*").alias("names_for_id"))
    return (
        names_df.join(materialize_if_large(ids_per_name_df), ["league_id", "team_name"])
        .join(materialize_if_large(names_per_id_df), list(TEAM_KEY))
        .select(*names_df.columns, "ids_for_name", "names_for_id")
    )


def compute_head_to_head_records(matches: DataFrame) -> DataFrame:
    """Return the record of each pair of teams that met in a league; ``team_a`` has the smaller id."""
    team_a_sides_df = explode_team_sides(matches).where("team_id < opponent_id")
    pair_cols = [col("team_id").alias("team_a"), col("opponent_id").alias("team_b")]
    return team_a_sides_df.groupBy("league_id", *pair_cols).agg(
        expr("count(*) AS matches"),
        expr("count_if(gf > ga) AS wins_a"),
        expr("count_if(gf = ga) AS draws"),
        expr("count_if(gf < ga) AS wins_b"),
        expr("sum(gf) AS goals_a"),
        expr("sum(ga) AS goals_b"),
        expr("max(fixture_date) AS last_match_date"),
        expr("max(if(gf = ga, fixture_date, NULL)) AS last_draw_date"),
    )


def team_draw_summary(matches: DataFrame, seasons: Seasons = ALL) -> DataFrame:
    """Return each team's draws, matches and draw percentage, pivoted by the selected ``seasons``.

    The totals cover all seasons, and are null for a league with only one season.
    """
    draws = F.sum("draws")
    match_count = F.sum("match_num")
    total_aggs = {
        "draws_total": draws,
        "match_num_total": match_count,
        "draws_pcts_total": percentage(draws, match_count),
    }
    report_seasons = selection.resolve_report_seasons(matches, seasons)
    per_season_df = materialize_if_large(_count_draws(matches, TEAM_SEASON_KEY))
    pivot_aggs = _season_pivot_aggs(
        ("draws", "match_num", "draws_pcts"), report_seasons
    )
    wide_df = per_season_df.groupBy(*TEAM_KEY).agg(
        *pivot_aggs, *_alias_columns(total_aggs)
    )
    report_df = _mask_single_season_totals(wide_df, total_aggs, per_season_df)
    return selection.filter_teams_if_single_season(report_df, per_season_df, seasons)


def top_draw_teams(
    matches: DataFrame, top: int = DEFAULT_LIST_LENGTH, season: int | str = "total"
) -> DataFrame:
    """Return each league's ``top`` teams with the most and fewest draws, by count and percentage."""
    if type(top) is not int:
        raise TypeError(f"top takes a value of type int: {top!r}")
    if top < 1:
        raise ValueError(f"top must be at least 1: {top}")
    if type(season) is not int:
        selection.validate_choice("season", season, ("total",))

    filtered_df = selection.filter_seasons(
        matches, ALL if season == "total" else season
    )
    team_draws_df = materialize_if_large(_count_draws(filtered_df, TEAM_KEY))
    # Compute the bottom N as the top N in reverse order. Spark limits each ranking to `top`
    # rows per partition before the shuffle, so no league is ever fully sorted.
    rankings_df = team_draws_df.selectExpr(
        "*",
        """stack(4, 'count', 'top', -double(draws), team_id,
                    'count', 'bottom', double(draws), ~team_id,
                    'pcts', 'top', -draws_pcts, team_id,
                    'pcts', 'bottom', draws_pcts, ~team_id) AS (measure, list_end, value, tie)""",
    )
    rank_window = Window.partitionBy("league_id", "measure", "list_end").orderBy(
        "value", "tie"
    )
    return (
        rankings_df.withColumn("from_end", row_number().over(rank_window))
        .where(col("from_end") <= top)
        .join(
            team_draws_df.groupBy("league_id").agg(count("*").alias("teams")),
            "league_id",
        )
        .selectExpr(
            "league_id",
            "measure",
            "list_end",
            "if(list_end = 'top', from_end, teams + 1 - from_end) AS place",
            "team_id",
            "draws",
            "match_num",
            "match_num - draws AS non_draws",
            "draws_pcts",
        )
    )


def compute_team_correct_scores(
    matches: DataFrame, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Count each exact score (home goals first) in each team's home and away matches.

    A list of teams also returns their opponents in those matches; a single name returns only
    that team.
    """
    filtered_df = selection.select_matches(matches, seasons, teams)
    report_df = (
        explode_team_sides(filtered_df, "goals_home", "goals_away")
        .groupBy(*TEAM_SEASON_KEY, "goals_home", "goals_away")
        .agg(
            format_score("goals_home", "goals_away").alias("score"),
            expr("count_if(is_home) AS home_scores"),
            expr("count_if(NOT is_home) AS away_scores"),
        )
        .drop("goals_home", "goals_away")
    )
    return selection.filter_report(
        report_df, matches, teams=teams if isinstance(teams, str) else ALL
    )


def team_goals_performance(
    matches: DataFrame, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Return each team's goals per match and goal difference, pivoted by the selected ``seasons``."""
    scored, conceded = F.sum("gf"), F.sum("ga")
    per_season_df = (
        explode_team_sides(matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            ratio(scored + conceded, count("*")).alias("goals_mean"),
            (scored - conceded).alias("goals_diff"),
        )
    )
    pivot_aggs = _season_pivot_aggs(
        ("goals_mean", "goals_diff"), selection.resolve_report_seasons(matches, seasons)
    )
    wide_df = (
        per_season_df.groupBy(*TEAM_KEY)
        .agg(count("*").alias("seasons"), *pivot_aggs)
        .drop("seasons")
    )
    report_df = selection.filter_teams_if_single_season(wide_df, per_season_df, seasons)
    return selection.filter_report(report_df, matches, teams=teams)


def draw_performance(
    matches: DataFrame, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Return the `PERFORMANCE_METRICS` per team and season: position, draws, runs and goals.

    Filtering by season or team removes rows but never changes a metric.
    """
    standings_df = standings.league_table(matches).select(
        *TEAM_SEASON_KEY, "team_name", *_alias_columns(_standings_metrics())
    )
    run_metrics = runs.run_figures()
    per_season_df = (
        runs.result_runs(matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*_alias_columns(run_metrics))
    )
    report_df = (
        standings_df.join(per_season_df, list(TEAM_SEASON_KEY), "left")
        .fillna(0, list(run_metrics))
        .select(*TEAM_SEASON_KEY, "team_name", *PERFORMANCE_METRICS)
    )
    return selection.filter_report(report_df, matches, seasons, teams)


def draw_performance_wide(
    matches: DataFrame, seasons: Seasons = ALL, teams: Teams = ALL
) -> DataFrame:
    """Return `draw_performance` pivoted by the selected ``seasons``.

    The totals cover all seasons, and are null for a league with only one season.
    """
    standings_df = materialize_if_large(standings.league_table(matches)).select(
        *TEAM_SEASON_KEY, "d", "mp", *_alias_columns(_standings_metrics())
    )
    run_metrics = runs.run_figures()
    per_season_and_overall_df = (
        runs.result_runs(matches)
        .groupingSets([TEAM_SEASON_KEY, TEAM_KEY], *TEAM_SEASON_KEY)
        .agg(*_alias_columns(run_metrics))
    )
    total_aggs = {
        "draws_pcts_total": percentage(F.sum("d"), F.sum("mp")),
        **{
            f"{name}_total": expr(f"max(if(season IS NULL, {name}, NULL))")
            for name in run_metrics
        },
    }
    report_seasons = selection.resolve_report_seasons(matches, seasons)
    wide_df = (
        standings_df.unionByName(per_season_and_overall_df, allowMissingColumns=True)
        .groupBy(*TEAM_KEY)
        .agg(
            *_season_pivot_aggs(PERFORMANCE_METRICS, report_seasons),
            *_alias_columns(total_aggs),
        )
    )
    report_df = _mask_single_season_totals(wide_df, total_aggs, standings_df)
    report_df = selection.filter_teams_if_single_season(
        report_df, standings_df, seasons
    )
    return selection.filter_report(report_df, matches, teams=teams)


def _standings_metrics() -> dict[str, Column]:
    return {
        "table_pos": col("team_position"),
        "draws_pcts": percentage("d", "mp"),
        "goals_mean": ratio(col("gf") + col("ga"), "mp"),
        "goals_diff": col("gd"),
    }


def _count_draws(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    draws = count_results(DRAW)
    match_count = count("*")
    draw_aggs = {
        "draws": draws,
        "match_num": match_count,
        "draws_pcts": percentage(draws, match_count),
    }
    return explode_team_sides(matches).groupBy(*keys).agg(*_alias_columns(draw_aggs))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _season_pivot_aggs(metrics: Sequence[str], seasons: Sequence[int]) -> list[Column]:
    """Return aggregates that pivot each metric into one column per season, 0 for a missing season."""
    return [
        expr(
            f"coalesce(max(if(season = {season}, {name}, NULL)), 0) AS `{name}_{season}`"
        )
        for season in seasons
        for name in metrics
    ]


def _mask_single_season_totals(
    report_df: DataFrame, total_cols: Iterable[str], per_season_df: DataFrame
) -> DataFrame:
    return (
        report_df.join(
            selection.flag_multi_season_leagues(per_season_df, "season"), "league_id"
        )
        .withColumns(
            {name: when(col("several_seasons"), col(name)) for name in total_cols}
        )
        .drop("several_seasons")
    )
