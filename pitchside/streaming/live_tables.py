"""Streams that incrementally update stored tables as pulled rows arrive.

A pull may arrive in parts, twice or out of order, and a result may be months late. These streams
therefore use no watermark and do not rely on arrival order: each keeps one deduplicated version
of every fixture in its store and recomputes only what a batch has changed. Give each stream
its own store. See `pitchside.streaming.triggers` for ``checkpoint`` and ``every``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pitchside import schemas
from pitchside.functions.calendar import week_start
from pitchside.functions.scores import DRAW, GOAL_COLUMNS
from pitchside.operators import cleaning, marts, merging, streaks
from pitchside.operators.sides import explode_team_sides
from pitchside.operators.skew import materialize_if_large
from pitchside.schemas import PROVIDER_SEASON_KEY, TEAM_SEASON_KEY
from pitchside.session import run_concurrently
from pitchside.sources.scratch import materialize
from pitchside.sources.store import Store, Table, Transaction
from pitchside.streaming.triggers import start_update_stream
from pitchside.warehouse import facts, staging, tables
from pitchside.warehouse.batches import LeagueSeasons, PullBatch

_WEEK_KEY = ("league_id", "week_start")
_WEEKLY_COUNT_COLUMNS = ("matches", "draws", "goals")

# Each stream stores only the match columns needed to compute its output table.
_MATCH_SCHEMA = schemas.SCHEDULE | schemas.SCORE | schemas.PULLED_AT
_VERSION_COLUMNS = (
    "league_id",
    "fixture_id",
    "pulled_at",
    "fixture_date",
    "match_result",
)
_TEAM_COLUMNS = ("teams_home_id", "teams_home_name", "teams_away_id", "teams_away_name")
_TEAM_INPUT_SCHEMA = schemas.pick(
    _MATCH_SCHEMA,
    [*_VERSION_COLUMNS, "league_season", "league_round", *_TEAM_COLUMNS, *GOAL_COLUMNS],
)
_WEEKLY_INPUT_SCHEMA = schemas.pick(
    _MATCH_SCHEMA, [*_VERSION_COLUMNS, "fulltime_goals_total"]
)

_LEAGUE_KEY = ("league_id",)
_LATEST_PULLS = Table(
    "live", "newest_pulls", _TEAM_INPUT_SCHEMA, PROVIDER_SEASON_KEY, PROVIDER_SEASON_KEY
)
_FIRST_VERSIONS = Table(
    "live",
    "first_versions",
    _TEAM_INPUT_SCHEMA,
    (*PROVIDER_SEASON_KEY, "fixture_id"),
    PROVIDER_SEASON_KEY,
)
_LAST_VERSIONS = Table(
    "live",
    "last_versions",
    _WEEKLY_INPUT_SCHEMA,
    (*_LEAGUE_KEY, "fixture_id"),
    _LEAGUE_KEY,
)

CURRENT_STANDINGS = Table(
    "live", "current_standings", schemas.CURRENT_STANDINGS, _LEAGUE_KEY, _LEAGUE_KEY
)
TEAM_STREAKS = Table(
    "live", "team_streaks", schemas.TEAM_STREAKS, TEAM_SEASON_KEY, schemas.SEASON_KEY
)
WEEKLY_DRAW_RATES = Table(
    "live", "weekly_draw_rates", schemas.WEEKLY_DRAW_RATES, _WEEK_KEY, _LEAGUE_KEY
)


def keep_facts_current(
    pulled_rows: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the staged schedule, staged results and match facts as the weekly load would."""
    return start_update_stream(pulled_rows, store, update_facts, checkpoint, every)


def start_standings_stream(
    pulled_rows: DataFrame,
    teams: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `CURRENT_STANDINGS` from each league's latest pull, including amended results."""
    update_fn = partial(update_standings, teams=teams)
    return start_update_stream(pulled_rows, store, update_fn, checkpoint, every)


def keep_streaks_current(
    pulled_rows: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `TEAM_STREAKS`: each team's current streak, using each match's first version."""
    return start_update_stream(pulled_rows, store, update_streaks, checkpoint, every)


def keep_draw_rates_current(
    pulled_rows: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `WEEKLY_DRAW_RATES`: totals per kick-off week, using each match's latest version."""
    return start_update_stream(pulled_rows, store, update_draw_rates, checkpoint, every)


def update_facts(transaction: Transaction, pulled_rows: DataFrame) -> None:
    """Merge a batch into staging and recompute the facts for the affected league seasons."""
    batch = PullBatch.of(pulled_rows)
    pre_merge_snapshot = transaction.before_next_write()
    new_results_df, *_ = run_concurrently(
        transaction.spark,
        lambda: staging.merge_results(transaction, batch.matches),
        lambda: staging.merge_latest_pulls(transaction, tables.FIXTURES, batch),
        lambda: staging.record_fixture_seasons(transaction, batch),
    )
    stale_df = staging.find_stale_schedules(pre_merge_snapshot, new_results_df)
    affected_df = batch.pulls.select(*PROVIDER_SEASON_KEY).union(
        stale_df.select(*PROVIDER_SEASON_KEY)
    )
    scope = LeagueSeasons.of(materialize(affected_df.distinct()), "league_season")
    facts.restate_results(transaction, scope)


def update_standings(
    transaction: Transaction, pulled_rows: DataFrame, teams: DataFrame
) -> None:
    """Merge a batch and recompute the current standings for its leagues."""
    batch = PullBatch.of(pulled_rows)
    staging.merge_latest_pulls(
        transaction, _LATEST_PULLS, replace(batch, fixtures=batch.matches)
    )
    leagues_df = batch.pulls.select("league_id")
    matches_df = transaction.read(_LATEST_PULLS, near=leagues_df).join(
        leagues_df, "league_id", "left_semi"
    )
    standings_df = marts.compute_current_standings_from_matches(matches_df, teams)
    transaction.replace(CURRENT_STANDINGS, standings_df, keys=leagues_df)


def update_streaks(transaction: Transaction, pulled_rows: DataFrame) -> None:
    """Merge a batch and recompute the streaks of the teams whose matches changed."""
    upserted_df, superseded_df = _merge_versions(
        transaction, _FIRST_VERSIONS, pulled_rows, merging.FIRST
    )
    teams = materialize_if_large(
        explode_team_sides(upserted_df.unionByName(superseded_df))
        .select(*TEAM_SEASON_KEY)
        .distinct()
    )
    candidate_sides_df = explode_team_sides(
        transaction.read(_FIRST_VERSIONS, near=upserted_df)
    )
    sides_df = candidate_sides_df.join(teams, teams.columns, "left_semi")
    transaction.replace(
        TEAM_STREAKS, streaks.compute_current_streaks(sides_df), keys=teams
    )


def update_draw_rates(transaction: Transaction, pulled_rows: DataFrame) -> None:
    """Merge a batch into the weekly totals, adding new versions and retracting superseded ones."""

    def to_weekly_deltas(matches_df: DataFrame, sign: int) -> DataFrame:
        return matches_df.withColumn(
            "week_start", week_start("fixture_date")
        ).selectExpr(
            *_WEEK_KEY,
            f"{sign} AS matches",
            f"{sign} * int(match_result = {DRAW}) AS draws",
            f"{sign} * fulltime_goals_total AS goals",
        )

    upserted_df, superseded_df = _merge_versions(
        transaction, _LAST_VERSIONS, pulled_rows, merging.LAST
    )
    deltas_df = to_weekly_deltas(upserted_df, 1).unionByName(
        to_weekly_deltas(superseded_df, -1)
    )
    weeks_df = deltas_df.select(*_WEEK_KEY).distinct()
    existing_df = transaction.read(WEEKLY_DRAW_RATES, near=weeks_df).join(
        weeks_df, weeks_df.columns, "left_semi"
    )
    totals_df = (
        deltas_df.unionByName(existing_df.drop("draw_share"))
        .groupBy(*_WEEK_KEY)
        .agg(*[F.sum(name).alias(name) for name in _WEEKLY_COUNT_COLUMNS])
        .where("matches > 0")
        .withColumn("draw_share", expr("draws / matches"))
    )
    transaction.replace(WEEKLY_DRAW_RATES, totals_df, keys=weeks_df)


def _merge_versions(
    transaction: Transaction, table: Table, pulled_rows: DataFrame, keep: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert the first or last version of each match; return the upserted and superseded rows."""
    versions_df = cleaning.parse_match_versions(pulled_rows).select(*table.columns)
    key_columns = list(table.replaced_by)
    existing_df = transaction.read(table, near=pulled_rows)
    upserted_df = transaction.replace(
        table, merging.get_rows_to_upsert(existing_df, versions_df, key_columns, keep)
    )
    return upserted_df, existing_df.join(upserted_df, key_columns, "left_semi")
