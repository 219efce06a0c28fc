"""Warehouse dimension tables and the reporting views built on facts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from pitchside import schemas
from pitchside.functions.calendar import format_season_label
from pitchside.functions.rounding import ratio_half_up
from pitchside.functions.scores import result_counts, result_name, format_score
from pitchside.operators import selection, standings
from pitchside.operators.pulls import UNKNOWN_COUNTRY
from pitchside.operators.sides import SIDE_CONDITIONS
from pitchside.operators.skew import broadcast_or_materialize
from pitchside.schemas import SEASON_KEY
from pitchside.sources.scratch import materialize
from pitchside.sources.sizing import repartition_by_key, estimate_partitions_for_input

NO_SCORE = ":"
MATCH_LIST_COLUMNS = (
    "fixture_id",
    "league_id",
    "fixture_date_utc",
    "team_home_name",
    "team_away_name",
    "season",
    "round",
    "match_result",
)

_ROUND_KEY = [*SEASON_KEY, "round"]
# Maps schedule column names to warehouse column names.
_WAREHOUSE_COLUMN_MAPPING = {
    "fixture_date": "fixture_date_utc",
    "league_season": "season",
    "league_round": "round",
    "teams_home_id": "team_home_id",
    "teams_away_id": "team_away_id",
}


def with_warehouse_names(fixtures: DataFrame) -> DataFrame:
    """Rename the columns of scheduled fixtures or clean matches to match the warehouse schema."""
    return fixtures.withColumnsRenamed(_WAREHOUSE_COLUMN_MAPPING)


def dim_league_season(seasons: DataFrame, leagues: DataFrame) -> DataFrame:
    """Build the season dimension, with league details if known and a label like ``2020/2021``."""
    labelled = seasons.withColumn(
        "season_info", format_season_label("start_date", "end_date")
    )
    return labelled.join(leagues, "league_id", "left").select(
        *schemas.DIM_LEAGUE_SEASON
    )


def dim_fixtures(schedule: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the fixture dimension with kick-off times, passing ``extra_columns`` through."""
    return with_warehouse_names(schedule).select(*schemas.DIM_FIXTURES, *extra_columns)


def dim_standings_type(spark: SparkSession) -> DataFrame:
    """Build the dimension with the id and name of each of the three standings types."""
    values = ", ".join(
        f"({id_}, '{name}')" for name, id_ in standings.STANDINGS_TYPES.items()
    )
    return spark.sql(
        f"VALUES {values} AS types({', '.join(schemas.DIM_STANDINGS_TYPE)})"
    )


def build_facts_from_staging(
    schedule: DataFrame, results: DataFrame, draw_series: DataFrame
) -> DataFrame:
    """Join the staged schedule, results and draw series into the match fact table."""
    return (
        with_warehouse_names(schedule)
        .join(results.select(*schemas.RESULTS), "fixture_id")
        .join(draw_series.select(*schemas.DRAW_SERIES), "fixture_id")
        .select(*schemas.FACT_RESULTS)
    )


def get_current_rounds(facts: DataFrame) -> DataFrame:
    """Return each league's latest ``season`` with a match, and that season's highest ``round``."""
    # Taking the max of a struct needs a sort, so first reduce to one row per league season.
    rounds = facts.groupBy(*SEASON_KEY).agg(F.max("round").alias("round"))
    latest = rounds.groupBy("league_id").agg(
        F.max(struct("season", "round")).alias("latest")
    )
    return latest.select("league_id", "latest.*")


def get_round_status(facts: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return each league's current season and round, and its next round, capped at the last."""
    return (
        get_current_rounds(facts)
        .join(seasons.select(*SEASON_KEY, "rounds"), list(SEASON_KEY), "left")
        .selectExpr(
            "league_id",
            "season AS current_season",
            "round AS current_round",
            "least(round + 1, rounds) AS next_round",
        )
    )


def current_standings(
    fact_standings: DataFrame, rounds: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the stored standings for `get_current_rounds`, inner-joined to the team names."""
    current = fact_standings.join(rounds, _ROUND_KEY, "left_semi")
    return current.join(teams, "team_id").select(*schemas.CURRENT_STANDINGS)


def compute_current_standings_from_matches(
    matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute `current_standings` directly from clean matches, without per-round standings."""
    per_season = (
        with_warehouse_names(matches)
        .groupBy(*SEASON_KEY)
        .agg(
            F.max("round").alias("round"),
            standings.first_empty_round("round").alias("end"),
        )
    )
    latest_aggs = [
        max_by(name, "season").alias(name) for name in ("season", "round", "end")
    ]
    current_rounds = materialize(
        per_season.groupBy("league_id").agg(*latest_aggs).where("round < end")
    )
    current_season_matches = matches.join(
        current_rounds.withColumnRenamed("season", "league_season"),
        list(schemas.PROVIDER_SEASON_KEY),
        "left_semi",
    )
    return (
        standings.compute_season_standings(current_season_matches)
        .drop("team_name")
        .join(current_rounds, list(SEASON_KEY))
        .join(teams, "team_id")
        .select(*schemas.CURRENT_STANDINGS)
    )


def get_league_standings(
    standings_df: DataFrame, league_id: int, kind: str = "overall"
) -> DataFrame:
    """Return one league's current overall, home or away standings, ordered by position."""
    types = standings.STANDINGS_TYPES
    type_id = types[selection.validate_choice("kind", kind, list(types))]
    return (
        standings_df.where(
            (col("league_id") == league_id) & (col("standings_type_id") == type_id)
        )
        .select("team_position", "team_name", *schemas.STANDINGS_METRICS)
        .orderBy("team_position")
    )


def match_results_view(
    facts: DataFrame, fixture_dates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return every fixture, with team names and score if it was played between two known teams."""
    return _select_match_list(
        fixture_dates.join(
            _join_team_names(facts, teams, "inner"), "fixture_id", "left"
        )
    )


def build_fixture_list(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute `match_results_view` in a single pass over the schedule with results."""
    name_structs = teams.select("team_id", struct("team_name").alias("team_name"))
    joined = _join_team_names(with_warehouse_names(fixtures), name_structs, "left")
    name_columns = [f"team_{side}_name" for side in SIDE_CONDITIONS]
    has_details = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("match_result", *name_columns))
    )
    detail_columns = {name: col(name).team_name for name in name_columns}
    detail_columns |= {
        name: col(name) for name in ("league_id", "season", "round", "goals_home")
    }
    return _select_match_list(
        joined.withColumns({n: when(has_details, c) for n, c in detail_columns.items()})
    )


def last_results(dated_facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each league's current-round matches. The facts must include ``fixture_date_utc``."""
    latest = dated_facts.join(
        broadcast_or_materialize(get_current_rounds(dated_facts)),
        _ROUND_KEY,
        "left_semi",
    )
    return _select_match_list(_join_team_names(latest, teams, "inner"))


def next_fixtures(
    fixtures: DataFrame, teams: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return the fixtures of each league's next round, from the schedule with results.

    The fact table cannot be used here, because it only has the round of played matches.
    """
    schedule = with_warehouse_names(fixtures)
    next_rounds = get_round_status(
        schedule.where("match_result IS NOT NULL"), seasons
    ).selectExpr("league_id", "current_season AS season", "next_round AS round")
    next_round_fixtures = schedule.join(
        broadcast_or_materialize(next_rounds), _ROUND_KEY, "left_semi"
    )
    return _select_match_list(_join_team_names(next_round_fixtures, teams, "left"))


def build_performance_view(facts: DataFrame, fact_standings: DataFrame) -> DataFrame:
    """Return every match with its streaks and both teams' overall standings after its round."""
    metrics = {
        "table_pos": "team_position",
        "draws": "d",
        "goals_diff": "gd",
        "pts": "pts",
    }
    overall = fact_standings.where(
        col("standings_type_id") == standings.OVERALL
    ).select(
        *_ROUND_KEY,
        "team_id",
        *metrics.values(),
        ratio_half_up("d", "mp").alias("draw_share"),
    )
    excluded_columns = ("league_id", "halftime_goals_total", "fulltime_goals_total")
    match_columns = [
        "league_id",
        *[name for name in schemas.FACT_RESULTS if name not in excluded_columns],
    ]
    num_partitions = estimate_partitions_for_input(facts)
    standings_key = [*_ROUND_KEY, "team_id"]
    # Stored keys may not be unique. Deduplicate both inputs, reusing the first join's shuffles.
    max_aggs = [F.max(name).alias(name) for name in (*metrics.values(), "draw_share")]
    team_standings = (
        repartition_by_key(overall, standings_key, num_partitions)
        .groupBy(standings_key)
        .agg(*max_aggs)
    )
    matches = facts.select(match_columns)
    for side in SIDE_CONDITIONS:
        join_key = [*_ROUND_KEY, f"team_{side}_id"]
        side_columns = [
            *(f"team_{side}_{name}" for name in metrics),
            f"draw_{side}_pcts",
        ]
        repartitioned = repartition_by_key(matches, join_key, num_partitions)
        deduplicated = repartitioned.distinct() if side == "home" else repartitioned
        matches = deduplicated.join(
            team_standings.toDF(*join_key, *side_columns), join_key, "left"
        )
    return matches.selectExpr(
        *match_columns,
        *[f"team_{side}_{name}" for side in SIDE_CONDITIONS for name in metrics],
        "abs(team_home_table_pos - team_away_table_pos) AS table_pos_diff",
        *[f"draw_{side}_pcts" for side in SIDE_CONDITIONS],
    )


def build_result_shares_view(facts: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Compute each result's share per league season, for the leagues in the dimension."""
    season_total = F.sum("count").over(Window.partitionBy(*SEASON_KEY))
    counts = facts.groupBy(*SEASON_KEY, "match_result").count()
    leagues = league_seasons.select(
        "league_id", "league_name", "league_country"
    ).distinct()
    return (
        counts.withColumn("results_pcts", ratio_half_up("count", season_total))
        .withColumn("match_result", result_name("match_result"))
        .join(leagues, "league_id")
        .select(*leagues.columns, "season", "match_result", "results_pcts")
    )


def build_dashboard_rollup(facts: DataFrame, leagues: DataFrame) -> DataFrame:
    """Roll up results, goals and distinct teams by league season, league, country and overall.

    Matches are pre-aggregated by home team, so the rollup and its exact distinct count run on
    one row per team and season.
    """
    per_team = (
        facts.selectExpr(
            *SEASON_KEY,
            """stack(2, team_home_id, match_result, fulltime_goals_total, team_away_id, NULL, 0L)
               AS (team_id, match_result, goals)""",
        )
        .groupBy(*SEASON_KEY, "team_id")
        .agg(*result_counts(), F.sum("goals").alias("goals"))
    )
    grain = expr("""CASE WHEN grouping(country) = 1 THEN 'all'
                WHEN grouping(league_id) = 1 THEN 'country'
                WHEN grouping(season) = 1 THEN 'league'
                ELSE 'season' END AS grain""")
    measures = ("matches", "home_wins", "draws", "away_wins", "goals")
    # Spark's rollup returns no rows for empty input, so add a zero row to keep the grand total.
    zero_row = facts.sparkSession.range(1, numPartitions=1).selectExpr(
        *[f"0L AS {name}" for name in measures]
    )
    return (
        per_team.join(
            leagues.select("league_id", "league_country"), "league_id", "left"
        )
        .withColumn("country", coalesce("league_country", lit(UNKNOWN_COUNTRY)))
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup("country", *SEASON_KEY)
        .agg(
            grain,
            *[F.sum(name).alias(name) for name in measures],
            count_distinct("team_id").alias("team_count"),
        )
        .where("matches > 0 OR grain = 'all'")
        .select("grain", "country", *SEASON_KEY, *measures, "team_count")
        .withColumn("draw_share", try_divide("draws", "matches"))
    )


def _join_team_names(fixtures: DataFrame, teams: DataFrame, how: str) -> DataFrame:
    for side in SIDE_CONDITIONS:
        team_names = teams.selectExpr(
            f"team_id AS team_{side}_id", f"team_name AS team_{side}_name"
        )
        fixtures = fixtures.join(team_names, f"team_{side}_id", how)
    return fixtures


def _select_match_list(fixtures: DataFrame) -> DataFrame:
    score = coalesce(format_score("goals_home", "goals_away"), lit(NO_SCORE))
    return fixtures.withColumn("match_result", score).select(*MATCH_LIST_COLUMNS)
