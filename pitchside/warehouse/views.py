"""Expose the warehouse tables and views to Spark SQL as temporary views."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context

from pyspark.sql import DataFrame

from pitchside import schemas
from pitchside.operators import marts
from pitchside.sources.store import Snapshot, Store, Transaction
from pitchside.warehouse import tables

_STORE_PATH_CONF_KEY = "spark.pitchside.servedStore"


def warehouse_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Build the warehouse views over a snapshot, keyed by view name."""
    facts = snapshot.read(tables.FACT_RESULTS)
    teams = snapshot.read(tables.DIM_TEAM)
    fixture_dates = snapshot.read(tables.DIM_FIXTURES)
    league_seasons = snapshot.read(tables.DIM_LEAGUE_SEASON)
    results = snapshot.read(tables.RESULTS).select(*schemas.RESULTS)
    schedule = snapshot.read(tables.FIXTURES).join(results, "fixture_id", "left")
    return {
        "match_results": marts.match_results_view(facts, fixture_dates, teams),
        "performance": marts.build_performance_view(
            facts, snapshot.read(tables.FACT_STANDINGS)
        ),
        "result_shares": marts.build_result_shares_view(facts, league_seasons),
        "current_standings": snapshot.read(tables.CURRENT_STANDINGS),
        "league_round_status": marts.get_round_status(facts, league_seasons),
        "last_results": marts.last_results(
            facts.join(fixture_dates, "fixture_id", "left"), teams
        ),
        "next_fixtures": marts.next_fixtures(schedule, teams, league_seasons),
    }


def register_views(store: Store) -> None:
    """Register the warehouse tables and views as temporary views in the store's session.

    They are refreshed after every load that this session commits. Call again to pick up loads
    from other sessions.
    """
    snapshot = store.snapshot()
    table_dfs = {table.name: snapshot.read(table) for table in tables.WAREHOUSE_TABLES}
    for name, df in (table_dfs | warehouse_views(snapshot)).items():
        df.createOrReplaceTempView(name)
    store.spark.conf.set(_STORE_PATH_CONF_KEY, store.path)


@contextmanager
def warehouse_change(store: Store) -> Iterator[Transaction]:
    """Open a warehouse transaction and refresh the store's registered views after it commits."""
    with store.transaction() as transaction:
        yield transaction
    if store.spark.conf.get(_STORE_PATH_CONF_KEY, None) == store.path:
        # Use a fresh context: data materialized by the views must outlive the load's workspace.
        Context().run(register_views, store)
