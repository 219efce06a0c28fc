"""Full and weekly loads, and their individual steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pitchside import schemas
from pitchside.jobs import (
    backfill,
)
from pitchside.operators import cleaning, marts, merging, pulls, standings, streaks
from pitchside.operators.selection import ALL, Leagues, Seasons
from pitchside.plans import inputs
from pitchside.session import run_concurrently
from pitchside.sources import files
from pitchside.sources.scratch import materialize, workspace
from pitchside.sources.store import Store
from pitchside.sources.tables import create_empty_table, read_table
from pitchside.warehouse import checks, facts, staging, tables

# The first season that is incomplete in the historical data.
OPEN_SEASON = 2022


def upsert_dim_fixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the historical fixture dimension, then upsert fixtures from the weekly pulls."""
    store = inputs.open_output_store(spark, output_dir)
    weekly_pulls = read_table(spark, data_dir, "weekly_pulls")
    with store.transaction() as transaction:
        fixture_dim = marts.dim_fixtures(inputs.fixtures(spark, data_dir))
        staging.overwrite_with_history(transaction, tables.DIM_FIXTURES, fixture_dim)
    with store.transaction() as transaction:
        schedules = cleaning.build_fixture_schedule(weekly_pulls, per_pull=True)
        facts.upsert_dim_fixtures(
            transaction, marts.dim_fixtures(schedules, "pulled_at")
        )
    return store.read(tables.DIM_FIXTURES)


def results_keep_first(
    spark: SparkSession,
    data_dir: str,
    keep: str = merging.FIRST,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the earliest or latest pulled result per fixture, and count its versions."""
    store = inputs.open_output_store(spark, output_dir)
    versions = inputs.load_pulled_matches(spark, data_dir)
    with store.transaction() as transaction:
        staging.merge_results(transaction, versions, keep)
    join_key, *result_columns = schemas.RESULTS
    stored_results = store.read(tables.RESULTS).select(
        join_key, "pulled_at", *result_columns
    )
    return stored_results.join(pulls.summarize_result_history(versions), join_key)


def draw_series_keep_last(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pre-match streaks for every pull, and store the latest for each fixture."""
    store = inputs.open_output_store(spark, output_dir)
    weekly_pulls = read_table(spark, data_dir, "weekly_pulls")
    with store.transaction() as transaction:
        staging.merge_results(transaction, cleaning.parse_match_versions(weekly_pulls))
        staging.merge_draw_series(
            transaction, cleaning.build_fixture_schedule(weekly_pulls, per_pull=True)
        )
    return store.read(tables.DRAW_SERIES).select(
        "fixture_id", "pulled_at", *schemas.STREAKS
    )


def continue_fact_ids(
    spark: SparkSession,
    data_dir: str,
    open_season: int = OPEN_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the facts for completed seasons, then append the rest, continuing the ID sequence."""
    store = inputs.open_output_store(spark, output_dir)
    load_no = when(col("season") < open_season, 1).otherwise(2)
    with workspace(spark):
        match_facts = materialize(
            streaks.build_match_facts(inputs.matches(spark, data_dir))
        )
        with store.transaction() as transaction:
            transaction.clear(tables.FACT_RESULTS)
            facts.append_results(
                transaction, match_facts.where(load_no == 1), gapless=True
            )
        with store.transaction() as transaction:
            facts.append_results(
                transaction, match_facts.where(load_no == 2), gapless=True
            )
    stored_facts = store.read(tables.FACT_RESULTS)
    return stored_facts.select(
        "fixture_id", *schemas.SEASON_KEY, load_no.alias("load_no"), "id"
    )
