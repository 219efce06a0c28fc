"""Backfill league seasons into a populated store from the provider's landed API responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from pitchside import schemas
from pitchside.operators import marts, merging
from pitchside.operators.selection import ALL, Leagues, Seasons, filter_load_scope
from pitchside.operators.skew import copartition, materialize_if_large
from pitchside.schemas import PROVIDER_SEASON_KEY
from pitchside.session import run_concurrently
from pitchside.sources import responses, scratch
from pitchside.sources.sizing import repartition_if_small, estimate_partitions_for_input
from pitchside.sources.store import Snapshot, Store, Table, Transaction
from pitchside.warehouse import facts, staging, tables
from pitchside.warehouse.batches import LeagueSeasons
from pitchside.warehouse.views import warehouse_change

_FIXTURE = ["fixture_id"]
_RESPONSE = "response_id"


def backfill(
    store: Store,
    responses_df: DataFrame,
    history_df: DataFrame,
    leagues: Leagues = ALL,
    seasons: Seasons = ALL,
) -> None:
    """Atomically add the selected league seasons from API responses to staging and the warehouse.

    Fixtures and league seasons already in the raw ``history_df`` or the store are skipped, so
    existing data is never modified and the job is idempotent.
    """
    snapshot = store.snapshot()
    with scratch.workspace(store.spark):
        incoming_df = scratch.materialize(
            filter_load_scope(get_latest_fixtures(responses_df), leagues, seasons)
        )
        new_df = scratch.materialize(
            _find_missing_league_seasons(snapshot, history_df, incoming_df)
        )
        if not new_df.isEmpty():
            new_seasons_df = scratch.materialize(
                new_df.select(*PROVIDER_SEASON_KEY).distinct()
            )
            with warehouse_change(store) as transaction:
                staging.append_history(transaction, new_df)
                _add_to_warehouse(
                    transaction, LeagueSeasons.of(new_seasons_df, "league_season")
                )


def get_latest_fixtures(responses_df: DataFrame) -> DataFrame:
    """Return the latest raw record for each fixture, by request time, response id and position."""
    # Response bodies compress so well that one input split may contain millions of fixtures.
    num_partitions = estimate_partitions_for_input(responses_df)
    bodies_df = (
        responses_df.repartition(num_partitions, _RESPONSE)
        if num_partitions
        else repartition_if_small(responses_df, _RESPONSE)
    )
    fixtures_df = responses.flatten_response_fixtures(
        responses.parse_responses(bodies_df), "requested_at"
    )
    latest_record = max_by(
        struct(*schemas.RAW_FIXTURES),
        struct("requested_at", "response_id", "element_no"),
    )
    valid_df = fixtures_df.dropna(subset=["fixture_id", *PROVIDER_SEASON_KEY])
    return (
        valid_df.groupBy("fixture_id").agg(latest_record.alias("row")).select("row.*")
    )


def _find_missing_league_seasons(
    snapshot: Snapshot, history_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    def get_existing_keys(table: Table, key: Sequence[str]) -> DataFrame:
        return history_df.select(*key).union(
            snapshot.read(table, near=incoming_df).select(*key)
        )

    existing_ids_df, fixtures_df = copartition(
        _FIXTURE, get_existing_keys(tables.DIM_FIXTURES, _FIXTURE), incoming_df
    )
    new_fixtures_df = merging.get_new_rows(
        existing_ids_df.distinct(), fixtures_df, _FIXTURE
    )
    existing_seasons_df = materialize_if_large(
        get_existing_keys(tables.FIXTURES, PROVIDER_SEASON_KEY).distinct()
    )
    return merging.get_new_rows(
        existing_seasons_df, new_fixtures_df, PROVIDER_SEASON_KEY
    )


def _add_to_warehouse(transaction: Transaction, scope: LeagueSeasons) -> None:
    schedule_df = scope.read(transaction, tables.FIXTURES)
    results_df, series_df = (
        transaction.read(t, schedule_df) for t in (tables.RESULTS, tables.DRAW_SERIES)
    )
    matches_df = marts.build_facts_from_staging(schedule_df, results_df, series_df)
    standings_df = staging.staged_standings(partial(scope.read, transaction))
    run_concurrently(
        transaction.spark,
        lambda: facts.append_results(transaction, matches_df),
        lambda: facts.append_standings(transaction, standings_df),
        lambda: transaction.append(
            tables.DIM_FIXTURES, marts.dim_fixtures(schedule_df, "pulled_at")
        ),
    )
    facts.refresh_current_standings(transaction, scope)
