"""League statistics: result shares by season and month, exact scores and draw rates.

Everything here is partially aggregated before the shuffle, so a large league costs no more per
task than a small one. Windows only run over a league's distinct scores or streak lengths.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    nullif,
    rank,
    sort_array,
    struct,
    try_divide,
)

from pitchside.functions.rounding import mean_of_rounded, percentage, percentage_sql
from pitchside.functions.scores import (
    DRAW,
    HALFTIME_GOAL_COLUMNS,
    RESULT_NAMES,
    count_results,
    result_counts,
    format_score,
)
from pitchside.operators import selection, streaks
from pitchside.operators.cleaning import clean_matches
from pitchside.operators.sides import KICKOFF_ORDER, explode_team_sides
from pitchside.schemas import SEASON_KEY, TEAM_KEY

SCORE_TYPES = ("fulltime", "halftime", "draw")
MONTHS = range(1, 13)


def league_summary(matches: DataFrame) -> DataFrame:
    """Return each league's name, country, seasons, team count and share of draws.

    Name and country are taken from the league's earliest match.
    """
    league_columns = ("league_name", "league_country")
    per_team_season = (
        explode_team_sides(matches, *league_columns)
        .groupBy(*TEAM_KEY, "season")
        .agg(
            F.min(struct(*KICKOFF_ORDER, *league_columns)).alias("opening"),
            count_if("is_home").alias("matches"),
            expr(f"count_if(is_home AND match_result = {DRAW}) AS draws"),
        )
    )
    seasons = sort_array(collect_set("season")).cast("array<string>")
    per_league = per_team_season.groupBy("league_id").agg(
        *[F.min("opening")[name].alias(name) for name in league_columns],
        array_join(seasons, ", ").alias("seasons"),
        count_distinct("team_id").alias("team_count"),
        F.sum("matches").alias("matches"),
        F.sum("draws").alias("draws"),
    )
    return per_league.withColumn("draw_score", expr("draws / matches"))


def results_by_season(
    matches: DataFrame, seasons: selection.Seasons = selection.ALL
) -> DataFrame:
    """Pivot result counts and percentages by the selected ``seasons``, with an all-time total."""
    report_seasons = selection.resolve_report_seasons(matches, seasons)
    periods = {str(season): f"league_season = {season}" for season in report_seasons}
    return _pivot_results_by_period(matches, periods | {"total": "true"})


def results_by_month(
    matches: DataFrame, seasons: selection.Seasons = selection.ALL
) -> DataFrame:
    """Pivot result counts and percentages by calendar month, for the selected seasons."""
    selected = selection.select_matches(matches, seasons).withColumn(
        "month", F.month("fixture_date")
    )
    return _pivot_results_by_period(
        selected, {str(month): f"month = {month}" for month in MONTHS}
    )


def compute_monthly_share_means(
    matches: DataFrame, seasons: selection.Seasons = selection.ALL
) -> DataFrame:
    """Average each result's rounded monthly percentages over the months in which it occurred."""
    per_month = (
        selection.select_matches(matches, seasons)
        .groupBy("league_id", F.month("fixture_date"))
        .agg(
            *[
                percentage(nullif(count_results(code), lit(0)), F.count("*")).alias(
                    name
                )
                for code, name in enumerate(RESULT_NAMES)
            ]
        )
    )
    return per_month.groupBy("league_id").agg(
        F.count("*").alias("month_count"),
        *[mean_of_rounded(col(name)).alias(f"{name}_mean") for name in RESULT_NAMES],
    )


def correct_scores(matches: DataFrame, scores_type: str | None = None) -> DataFrame:
    """Count each exact score per league season, for one or all `SCORE_TYPES`."""
    renamed = matches.withColumnRenamed("league_season", "season")
    return _count_scores(renamed, list(SEASON_KEY), scores_type)


def compute_correct_score_totals(
    matches: DataFrame,
    seasons: selection.Seasons = selection.ALL,
    scores_type: str | None = None,
) -> DataFrame:
    """Count each league's exact scores across the selected seasons and rank them by frequency."""
    counts = _count_scores(
        selection.select_matches(matches, seasons), ["league_id"], scores_type
    )
    rank_window = Window.partitionBy("league_id", "scores_type").orderBy(
        desc("score_count")
    )
    return counts.withColumn("score_rank", rank().over(rank_window).cast("bigint"))


def compute_halftime_to_fulltime(raw: DataFrame) -> DataFrame:
    """Count full-time results per league and half-time score.

    This takes raw rows, because cleaning fills a missing half-time score with zeros.
    """
    with_halftime = raw.where(
        " AND ".join(f"{name} IS NOT NULL" for name in HALFTIME_GOAL_COLUMNS)
    )
    return (
        clean_matches(with_halftime)
        .groupBy("league_id", *HALFTIME_GOAL_COLUMNS)
        .agg(
            format_score(*HALFTIME_GOAL_COLUMNS).alias("halftime_score"),
            *result_counts(),
        )
        .drop(*HALFTIME_GOAL_COLUMNS)
        .withColumn("draw_share", expr("draws / matches"))
    )


def compute_draw_rate_by_streak(matches: DataFrame) -> DataFrame:
    """Compute the draw rate by pre-match no-draw streak length, and its lift over the league's."""
    per_length = (
        streaks.compute_pre_match_streaks(matches)
        .groupBy("league_id", "no_draw_series")
        .agg(F.count("*").alias("cases"), count_results(DRAW).alias("draws"))
    )
    league_window = Window.partitionBy("league_id")
    share = col("draws") / col("cases")
    league_share = F.sum("draws").over(league_window) / F.sum("cases").over(
        league_window
    )
    return per_length.withColumns(
        {"draw_share": share, "lift": try_divide(share, league_share)}
    )


def _pivot_results_by_period(
    matches: DataFrame, periods: Mapping[str, str]
) -> DataFrame:
    """Return one row per league and result, with count and percentage columns for each period.

    ``periods`` maps a column label to a SQL predicate.
    """
    counts = matches.groupBy("league_id").agg(
        *[
            expr(f"count_if({predicate} AND match_result = {code}) AS `{name}_{label}`")
            for label, predicate in periods.items()
            for code, name in enumerate(RESULT_NAMES)
        ]
    )

    def build_result_struct(result: str) -> Column:
        fields = [f"'{result}' AS match_result"]
        for label in periods:
            count = f"`{result}_{label}`"
            total = " + ".join(f"`{name}_{label}`" for name in RESULT_NAMES)
            fields.append(f"{count} AS `count_{label}`")
            fields.append(f"{percentage_sql(count, total)} AS `pcts_{label}`")
        return expr(f"struct({', '.join(fields)})")

    return counts.select(
        "league_id", inline(array(*map(build_result_struct, RESULT_NAMES)))
    )


def _count_scores(
    matches: DataFrame, keys: list[str], scores_type: str | None
) -> DataFrame:
    scores = matches.selectExpr(
        *keys,
        """stack(3, 'fulltime', goals_home, goals_away,
                    'halftime', score_halftime_home, score_halftime_away,
                    'draw', goals_home, goals_away) AS (scores_type, home, away)""",
    ).where("scores_type <> 'draw' OR home = away")
    if scores_type is not None:
        selected_type = selection.validate_choice(
            "scores_type", scores_type, SCORE_TYPES
        )
        scores = scores.where(col("scores_type") == selected_type)
    counts = scores.groupBy(*keys, "scores_type", "home", "away").count()
    total_count = F.sum("count").over(Window.partitionBy(*keys, "scores_type"))
    return counts.select(
        *keys,
        "scores_type",
        format_score("home", "away").alias("score"),
        col("count").alias("score_count"),
        percentage("count", total_count).alias("pcts"),
    )
