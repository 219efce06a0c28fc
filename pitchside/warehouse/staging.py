"""Load steps for staging: full loads from history and incremental loads from batches of pulls.

The incremental steps order row versions by ``pulled_at`` rather than by arrival. They process
all pulls of a batch in a single pass and are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from pitchside import schemas
from pitchside.operators import cleaning, merging, pulls, standings, streaks
from pitchside.operators.merging import FIRST, LAST
from pitchside.operators.skew import (
    copartition,
    broadcast_or_materialize,
    is_small_input,
    deduplicate_by_key,
)
from pitchside.schemas import PROVIDER_PULL_KEY, PROVIDER_SEASON_KEY
from pitchside.session import run_concurrently
from pitchside.sources.scratch import materialize
from pitchside.sources.store import Snapshot, Table, Transaction
from pitchside.sources.tables import create_empty_table
from pitchside.warehouse import tables
from pitchside.warehouse.batches import PullBatch

_FIXTURE_KEY = ["fixture_id"]


def derive_history_tables(
    raw_df: DataFrame, standings_partition_expr: Column | None = None
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Clean a raw extract once and return its fixture-level datasets and per-round standings."""
    fixtures = materialize(cleaning.build_schedule_with_results(raw_df))
    matches = cleaning.played(fixtures)
    fixture_dfs = {
        tables.FIXTURES: fixtures.select(*schemas.SCHEDULE),
        tables.RESULTS: matches.select(*schemas.RESULTS),
        tables.DRAW_SERIES: streaks.draw_series(matches),
    }
    return fixture_dfs, standings.compute_round_standings(
        matches, arranged_by=standings_partition_expr
    )


def stage_history(transaction: Transaction, raw_df: DataFrame) -> None:
    """Rebuild the six `tables.DERIVED_TABLES` from a raw extract and clear all pull state."""
    for table in (*tables.DERIVED_TABLES, *tables.PULL_STATE_TABLES):
        transaction.clear(table)
    append_history(transaction, raw_df)


def append_history(transaction: Transaction, raw_df: DataFrame) -> None:
    """Append a raw extract to `tables.DERIVED_TABLES`, which must not yet contain its fixtures."""
    partition_expr = transaction.partition_of(tables.ROUND_TABLES[standings.OVERALL])
    fixture_dfs, lines = derive_history_tables(raw_df, partition_expr)
    fixture_tasks = (
        partial(transaction.append, t, mark_as_history(df))
        for t, df in fixture_dfs.items()
    )
    arranged = not is_small_input(fixture_dfs[tables.FIXTURES])
    standings_task = partial(
        _append_standings, transaction, mark_as_history(lines), arranged
    )
    run_concurrently(transaction.spark, standings_task, *fixture_tasks)


def overwrite_with_history(
    transaction: Transaction, table: Table, df: DataFrame
) -> DataFrame:
    """Overwrite a table with historical rows, i.e. rows that did not come from a pull."""
    return transaction.overwrite(table, mark_as_history(df))


def mark_as_history(df: DataFrame) -> DataFrame:
    """Set ``pulled_at`` to null, which marks rows as older than any pull."""
    return df.withColumn("pulled_at", lit(None).cast(schemas.PULLED_AT["pulled_at"]))


def merge_latest_pulls(
    transaction: Transaction, table: Table, batch: PullBatch
) -> None:
    """Replace a league season's fixtures if the batch has its latest pull, and log the pulls.

    Existing rows from that same pull are kept, so a pull may span several batches.
    """
    pull_key = list(PROVIDER_PULL_KEY)
    logged_pulls = transaction.read(tables.LOADED_PULLS, near=batch.pulls)
    new_pulls = merging.get_new_rows(logged_pulls, batch.pulls, pull_key)
    latest_pulls = pulls.newest_pulls(logged_pulls.unionByName(batch.pulls))
    latest_in_batch = broadcast_or_materialize(
        latest_pulls.join(batch.pulls, pull_key, "left_semi")
    )
    fixtures = (
        transaction.read(table, near=batch.pulls)
        .unionByName(batch.fixtures.select(*table.columns))
        .join(latest_in_batch, pull_key, "left_semi")
    )
    # The batch is already deduplicated, so duplicates can only come from existing rows.
    if not transaction.is_empty(table):
        fixtures = deduplicate_by_key(
            fixtures, _FIXTURE_KEY, fixtures.drop(*_FIXTURE_KEY).columns
        )
    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(table, fixtures, keys=latest_in_batch),
        lambda: transaction.append(tables.LOADED_PULLS, new_pulls),
    )


def merge_results(
    transaction: Transaction, pulled_matches: DataFrame, keep: str = FIRST
) -> DataFrame:
    """Upsert one result per fixture, keeping the earliest by default; return the written rows."""
    incoming_df = pulled_matches.select(*tables.RESULTS.columns)
    existing_df = transaction.read(tables.RESULTS, near=incoming_df)
    upserts_df = merging.get_rows_to_upsert(
        existing_df, incoming_df, _FIXTURE_KEY, keep
    )
    return transaction.replace(tables.RESULTS, upserts_df)


def record_fixture_seasons(transaction: Transaction, batch: PullBatch) -> None:
    """Record the batch's fixture-to-league-season mappings for `find_stale_schedules`."""
    table = tables.FIXTURE_SEASONS
    key_columns = list(table.columns)
    stored_df = transaction.read(table, near=batch.fixtures)
    existing_df, incoming_df = copartition(
        key_columns, stored_df, batch.fixtures.select(key_columns)
    )
    transaction.append(
        table, merging.get_new_rows(existing_df, incoming_df.distinct(), key_columns)
    )


def find_stale_schedules(
    previous_snapshot: Snapshot, new_results: DataFrame
) -> DataFrame:
    """Return stored schedules whose streaks are affected by late-arriving results of older pulls.

    A fixture may have moved to another league season, so the schedules are looked up through
    `tables.FIXTURE_SEASONS`.
    """
    if previous_snapshot.is_empty(tables.FIXTURE_SEASONS):
        return create_empty_table(previous_snapshot.spark, tables.FIXTURES.columns)
    fixture_seasons = previous_snapshot.read(tables.FIXTURE_SEASONS, near=new_results)
    schedule = previous_snapshot.read(
        tables.FIXTURES,
        near=fixture_seasons.join(new_results, _FIXTURE_KEY, "left_semi"),
    )
    result_times = new_results.selectExpr(
        "fixture_id AS result_of", "pulled_at AS known_at"
    )
    is_late = expr("fixture_id = result_of AND known_at <= pulled_at")
    affected_fixtures = schedule.join(result_times, is_late, "left_semi")
    affected_seasons = broadcast_or_materialize(
        affected_fixtures.select(*PROVIDER_SEASON_KEY).distinct()
    )
    pulled_schedule = schedule.where("pulled_at IS NOT NULL")
    return materialize(
        pulled_schedule.join(affected_seasons, affected_seasons.columns, "left_semi")
    )


def merge_draw_series(transaction: Transaction, schedules: DataFrame) -> None:
    """Compute each pull's streaks from the stored results and upsert the latest per fixture."""
    fixtures = pulls.with_known_results(
        schedules, transaction.read(tables.RESULTS, near=schedules)
    )
    incoming_df = streaks.draw_series(fixtures, per_pull=True)
    existing_df = transaction.read(tables.DRAW_SERIES, near=schedules)
    upserts_df = merging.get_rows_to_upsert(
        existing_df, incoming_df, _FIXTURE_KEY, LAST, ties_win=True
    )
    transaction.replace(tables.DRAW_SERIES, upserts_df)


def append_round_standings(transaction: Transaction, batch: PullBatch) -> None:
    """Insert the rows that are missing from the three per-round standings tables."""
    existing_df = staged_standings(partial(batch.scope.read, transaction))
    incoming_df = pulls.get_first_seen_standings(batch.matches)
    _append_standings(
        transaction,
        merging.get_new_rows(existing_df, incoming_df, schemas.STANDINGS_KEY),
    )


def staged_standings(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the three per-round standings tables, tagging each with its ``standings_type_id``."""
    standings_dfs = (
        read_table(table).withColumn("standings_type_id", lit(type_id))
        for type_id, table in tables.ROUND_TABLES.items()
    )
    return reduce(DataFrame.unionByName, standings_dfs)


def _append_standings(
    transaction: Transaction, lines: DataFrame, arranged: bool = False
) -> None:
    transaction.append_split("standings_type_id", tables.ROUND_TABLES, lines, arranged)
