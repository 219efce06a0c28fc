"""Warehouse dimensions, facts and views, built directly from the source tables.

For the same views over a loaded store, see `pitchside.warehouse.views`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside import schemas
from pitchside.operators import marts, standings, streaks
from pitchside.plans import inputs
from pitchside.sources.scratch import materialize
from pitchside.sources.tables import read_table
from pitchside.sources.versions import publish_table
from pitchside.warehouse import facts, staging, tables


def dim_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league season dimension, with league attributes and a year label."""
    seasons, leagues = (
        read_table(spark, data_dir, name) for name in ("seasons", "leagues")
    )
    return marts.dim_league_season(seasons, leagues)


def dim_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fixture dimension, with the kickoff time of each scheduled fixture."""
    return marts.dim_fixtures(inputs.fixtures(spark, data_dir))


def fact_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the results fact table: teams, score and pre-match streaks per played fixture."""
    store = inputs.open_output_store(spark, output_dir)
    with store.transaction() as transaction:
        transaction.clear(tables.FACT_RESULTS)
        facts.append_results(
            transaction, streaks.build_match_facts(inputs.matches(spark, data_dir))
        )
    return store.read(tables.FACT_RESULTS).select(*schemas.FACT_RESULTS)


def fact_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standings fact table: overall, home and away standings for every round."""
    store = inputs.open_output_store(spark, output_dir)
    with store.transaction() as transaction:
        round_standings = standings.compute_round_standings(
            inputs.matches(spark, data_dir)
        )
        facts.overwrite_standings(transaction, staging.mark_as_history(round_standings))
    return store.read(tables.FACT_STANDINGS).select(*schemas.FACT_STANDINGS)


def current_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each league's current overall, home and away standings, with team names."""
    matches = inputs.matches(spark, data_dir)
    teams = read_table(spark, data_dir, "teams")
    store = inputs.open_output_store(spark, output_dir)
    with store.transaction() as transaction:
        latest_standings = marts.compute_current_standings_from_matches(matches, teams)
        transaction.overwrite(tables.CURRENT_STANDINGS, latest_standings)
    return store.read(tables.CURRENT_STANDINGS)


def match_results_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fixtures with team names, and scores for played fixtures."""
    fixtures = inputs.fixtures(spark, data_dir)
    teams = read_table(spark, data_dir, "teams")
    return marts.build_fixture_list(fixtures, teams)


def match_performance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with its streaks and both teams' standings after that round."""
    matches = materialize(inputs.matches(spark, data_dir))
    overall_standings = standings.compute_round_standings(matches, [standings.OVERALL])
    return marts.build_performance_view(
        streaks.build_match_facts(matches), overall_standings
    )


def result_shares_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's share per league and season, with league names."""
    return marts.build_result_shares_view(
        _load_played_matches(spark, data_dir), dim_league_season(spark, data_dir)
    )


def league_round_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current season, current round and next round."""
    played_matches = marts.with_warehouse_names(
        inputs.load_matches_with_duplicates(spark, data_dir)
    )
    return marts.get_round_status(
        played_matches, read_table(spark, data_dir, "seasons")
    )


def last_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of each league's current round."""
    return marts.last_results(
        _load_played_matches(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def next_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures in each league's next round, including any already played."""
    teams, seasons = (
        read_table(spark, data_dir, name) for name in ("teams", "seasons")
    )
    return marts.next_fixtures(inputs.fixtures(spark, data_dir), teams, seasons)


def dashboard_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish dashboard result and goal totals, rolled up from league season to grand total."""
    leagues = read_table(spark, data_dir, "leagues")
    summary = marts.build_dashboard_rollup(
        _load_played_matches(spark, data_dir), leagues
    )
    return publish_table(summary, inputs.resolve_output_folder(spark, output_dir))


def _load_played_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match facts without the streak columns, which most views do not need."""
    return marts.with_warehouse_names(inputs.matches(spark, data_dir))
