"""Load steps for both fact tables, the fixture dimension and the materialized view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.operators import marts, merging, pulls, quality, standings, streaks
from pitchside.operators.skew import is_small_input
from pitchside.schemas import STANDINGS_KEY
from pitchside.sources.scratch import materialize
from pitchside.sources.store import Transaction
from pitchside.warehouse import staging, tables
from pitchside.warehouse.batches import LeagueSeasons
from pitchside.warehouse.tables import FACT_RESULTS, FACT_STANDINGS


def append_results(
    transaction: Transaction, facts: DataFrame, gapless: bool = False
) -> DataFrame:
    """Append match facts with surrogate ids above the current maximum; return the written rows.

    ``gapless`` assigns consecutive ids, which costs an extra pass over the facts.
    """
    if gapless:
        facts = merging.with_sequential_ids(
            facts, transaction.greatest_id(FACT_RESULTS)
        )
    return transaction.append(FACT_RESULTS, facts)


def restate_results(transaction: Transaction, scope: LeagueSeasons) -> None:
    """Recompute the match facts of the league seasons in scope from staged fixtures and results."""
    schedule = scope.read(transaction, tables.FIXTURES)
    fixtures = pulls.with_known_results(
        schedule, transaction.read(tables.RESULTS, near=schedule)
    )
    transaction.replace(
        FACT_RESULTS, streaks.build_match_facts(fixtures), keys=scope.keys
    )


def append_standings(transaction: Transaction, standings_df: DataFrame) -> DataFrame:
    """Append standings with new surrogate ids; return the written rows."""
    return transaction.append(FACT_STANDINGS, standings_df)


def copy_staged_standings(transaction: Transaction, staged_df: DataFrame) -> None:
    """Append standings read directly from staging, which is partitioned like the fact table."""
    transaction.append(
        FACT_STANDINGS, staged_df, arranged=not is_small_input(staged_df)
    )


def rebuild_standings(transaction: Transaction, matches: DataFrame) -> None:
    """Overwrite the fact table with per-round standings computed from historical matches."""
    transaction.clear(FACT_STANDINGS)
    standings_df = standings.compute_round_standings(
        matches, arranged_by=transaction.partition_of(FACT_STANDINGS)
    )
    transaction.append(
        FACT_STANDINGS,
        staging.mark_as_history(standings_df),
        arranged=not is_small_input(matches),
    )


def overwrite_standings(transaction: Transaction, standings_df: DataFrame) -> None:
    """Overwrite the fact table with the given standings; fail on duplicate keys."""
    transaction.clear(FACT_STANDINGS)
    written_df = append_standings(transaction, standings_df)
    quality.require_unique(
        quality.stored_key(FACT_STANDINGS.name, written_df, STANDINGS_KEY)
    )


def append_missing_standings(
    transaction: Transaction, standings_df: DataFrame, scope: LeagueSeasons
) -> None:
    """Insert missing standings for the league seasons in scope, leaving existing rows unchanged."""
    existing_df = scope.read(transaction, FACT_STANDINGS)
    append_standings(
        transaction, merging.get_new_rows(existing_df, standings_df, STANDINGS_KEY)
    )


def restate_standings(
    transaction: Transaction, standings_df: DataFrame, scope: LeagueSeasons
) -> None:
    """Replace all standings of the league seasons in scope, even if ``standings_df`` is empty."""
    transaction.replace(FACT_STANDINGS, standings_df, keys=scope.keys)


def upsert_dim_fixtures(transaction: Transaction, pulled_dates: DataFrame) -> None:
    """Upsert each fixture's kick-off time from its latest pull; fixtures are never deleted."""
    existing_df = transaction.read(tables.DIM_FIXTURES, near=pulled_dates)
    upserts_df = merging.get_rows_to_upsert(
        existing_df, pulled_dates, ["fixture_id"], merging.LAST
    )
    transaction.replace(tables.DIM_FIXTURES, upserts_df)


def refresh_current_standings(
    transaction: Transaction, scope: LeagueSeasons | None = None
) -> None:
    """Refresh the materialized current standings for the leagues in scope (all by default)."""
    if scope is None:
        transaction.clear(tables.CURRENT_STANDINGS)
        leagues = None
        facts = transaction.read(FACT_RESULTS)
    else:
        leagues = scope.keys.select("league_id")
        facts = transaction.read(FACT_RESULTS, near=leagues).join(
            leagues, "league_id", "left_semi"
        )
    current_rounds = materialize(marts.get_current_rounds(facts))
    standings_df = transaction.read(FACT_STANDINGS, near=current_rounds)
    current_df = marts.current_standings(
        standings_df, current_rounds, transaction.read(tables.DIM_TEAM)
    )
    transaction.replace(tables.CURRENT_STANDINGS, current_df, keys=leagues)
