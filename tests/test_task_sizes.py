"""Test that partitions are sized by row count, regardless of how well the data compresses."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, format_string, lit, spark_partition_id

from pitchside.jobs import backfill
from pitchside.operators import cleaning, marts, positions, pulls, standings, streaks
from pitchside.operators.skew import MAX_GROUP_ROWS_SETTING, OrderedGroups
from pitchside.plans.registry import discover_queries
from pitchside.schemas import WEEKLY_PULLS
from pitchside.sources.scratch import materialize
from pitchside.sources.sizing import (
    TASK_ROWS_SETTING,
    estimate_input_bytes,
    estimate_partitions_for_input,
)
from pitchside.sources.store import Store
from pitchside.sources.tables import read_table
from pitchside.streaming import live_tables
from pitchside.warehouse import staging
from pitchside.warehouse.tables import (
    FACT_RESULTS,
    FACT_STANDINGS,
    FIXTURE_SEASONS,
    FIXTURES,
)
from tests.support import (
    fixture,
    create_df,
    get_physical_plan,
    pull,
    values,
    write_sources,
)

QUERIES = discover_queries()
# 500 leagues of two teams that meet twice in each of two rounds.
RAW_FIXTURES = [
    fixture(n, 1 + n % 2, 1, 2, f"{n % 3}:1", league_id=n // 4) for n in range(2_000)
]
LARGE_LEAGUE_ID = -1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    sources = {
        "raw_fixtures": RAW_FIXTURES,
        "weekly_pulls": pull(1, *RAW_FIXTURES[::2]) + pull(2, *RAW_FIXTURES),
    }
    return write_sources(tmp_path_factory.mktemp("many_leagues"), sources)


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write skewed input: many small leagues plus `LARGE_LEAGUE_ID`.

    The large league is a small fraction of the input, but too large for a single task.
    """
    small_league_fixtures = [
        fixture(n, 1 + n % 2, 1, 2, f"{n % 3}:1", league_id=n // 4)
        for n in range(max(2_000, 500 * spark.sparkContext.defaultParallelism))
    ]
    large_league_fixtures = [
        fixture(
            -n, 1 + n % 10, n % 23, 23 + n % 7, f"{n % 3}:1", league_id=LARGE_LEAGUE_ID
        )
        for n in range(1, 151)
    ]
    return write_sources(
        tmp_path_factory.mktemp("lopsided"),
        {"raw_fixtures": small_league_fixtures + large_league_fixtures},
    )


@pytest.fixture(scope="module")
def one_league(tmp_path_factory) -> str:
    """Write a single oversized league season of 200 teams, in regional groups of four."""
    raw_fixtures = [
        fixture(
            n, 1 + n % 7, n % 200, n % 200 ^ (1 + n % 3), f"{n % 11 % 4}:{n % 13 % 3}"
        )
        for n in range(2_000)
    ]
    return write_sources(
        tmp_path_factory.mktemp("one_league"), {"raw_fixtures": raw_fixtures}
    )


@pytest.fixture
def session(spark):
    """Return a session with low row thresholds, so the test input is treated as large."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, 500)
    session.conf.set(TASK_ROWS_SETTING, 200)
    return session


def max_partition_fraction(df: DataFrame, partition_id_fn=spark_partition_id) -> float:
    """Return the fraction of rows in the largest partition."""
    return (
        df.withColumn("part", partition_id_fn())
        .toArrow()["part"]
        .to_pandas()
        .value_counts(True)
        .max()
    )


@pytest.fixture
def assert_shared_out(spark, session, folder):
    """Assert that a query's output is spread across partitions and matches the small-input plan."""

    def check(query) -> None:
        result_df = query(session, folder)
        assert max_partition_fraction(result_df) < 0.15
        assert values(result_df) == values(query(spark, folder))

    return check


@pytest.fixture
def assert_large_league_shared_out(spark, session, lopsided):
    """Like `assert_shared_out`, but check the distribution of `LARGE_LEAGUE_ID` in skewed input."""

    def check(query) -> None:
        result_df = query(session, lopsided)
        with_partition_id_df = result_df.withColumn("task", spark_partition_id())
        large_league_df = with_partition_id_df.where(f"league_id = {LARGE_LEAGUE_ID}")
        assert max_partition_fraction(large_league_df, lambda: col("task")) < 0.75
        assert values(result_df) == values(query(spark, lopsided))

    return check


@pytest.fixture
def first_writes(monkeypatch) -> dict[str, DataFrame]:
    """Capture the first DataFrame written to each stored table, keyed by full table name."""
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        written_dfs.setdefault(path.rpartition("/")[2].partition("-")[0], writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture
def all_writes(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet, including intermediate results."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def test_streaks_are_distributed(assert_shared_out):
    assert_shared_out(QUERIES["team_pre_match_streaks"])


def test_partition_estimate_is_none_for_unknown_input_size(session):
    df = session.createDataFrame(session.sparkContext.parallelize([(1,)]), "id long")
    assert estimate_partitions_for_input(df) is None


def test_standings_are_distributed_with_one_skewed_league(assert_shared_out):
    def compute_skewed_standings(spark, folder):
        raw_df = read_table(spark, folder, "raw_fixtures")
        skewed_df = raw_df.withColumn("league_id", expr("greatest(league_id, 30)"))
        return standings.compute_round_standings(cleaning.clean_matches(skewed_df))

    assert_shared_out(compute_skewed_standings)


def test_latest_standings_are_distributed(assert_shared_out):
    assert_shared_out(
        lambda *args: pulls.get_latest_standings(read_table(*args, "weekly_pulls"))
    )


def test_home_away_standings_are_distributed(assert_shared_out):
    assert_shared_out(QUERIES["home_away_standings_by_round"])


def test_staged_history_standings_are_distributed(assert_shared_out):
    def derive_history_standings(spark, folder):
        return staging.derive_history_tables(read_table(spark, folder, "raw_fixtures"))[
            1
        ]

    assert_shared_out(derive_history_standings)


def test_home_and_away_streaks_are_colocated_for_most_fixtures(session, folder):
    matches_df = cleaning.clean_matches(read_table(session, folder, "raw_fixtures"))
    streaks_df = streaks.compute_pre_match_streaks(matches_df).withColumn(
        "task", spark_partition_id()
    )
    assert len(
        {(row.fixture_id, row.task) for row in streaks_df.collect()}
    ) < 1.25 * len(RAW_FIXTURES)


def test_overall_standings_are_distributed(assert_shared_out):
    assert_shared_out(QUERIES["standings_by_round"])


def test_position_histories_are_distributed(assert_shared_out):
    assert_shared_out(QUERIES["position_history"])


def test_performance_view_join_is_distributed_and_deduplicated(spark, session, folder):
    matches_df = cleaning.clean_matches(read_table(session, folder, "raw_fixtures"))
    match_facts_df = materialize(streaks.build_match_facts(matches_df))
    standings_df = materialize(standings.compute_round_standings(matches_df))
    session.conf.set(TASK_ROWS_SETTING, estimate_input_bytes(match_facts_df) // 3_000)
    view_df = marts.build_performance_view(
        match_facts_df.union(match_facts_df), standings_df.union(standings_df)
    )
    assert max_partition_fraction(view_df) < 0.15
    assert values(view_df) == values(QUERIES["match_performance_view"](spark, folder))


def test_large_league_home_away_standings_are_distributed(
    assert_large_league_shared_out,
):
    assert_large_league_shared_out(QUERIES["home_away_standings_by_round"])


def test_per_pull_standings_skip_shuffle_when_pulls_fit_in_one_task(spark, session):
    parallelism = spark.sparkContext.defaultParallelism
    raw_fixtures = [
        fixture(n, 1 + n % 2, 1, 2, f"{n % 3}:1", league_id=max(n // 4, 21))
        for n in range(60 * parallelism + 60)
    ]

    def compute_per_pull_standings(spark_session) -> DataFrame:
        pulls_df = create_df(
            spark_session, WEEKLY_PULLS, pull(1, *raw_fixtures) + pull(2, *raw_fixtures)
        )
        matches_df = cleaning.clean_matches(materialize(pulls_df), per_pull=True)
        return standings.compute_round_standings(matches_df, per_pull=True)

    standings_df = compute_per_pull_standings(session)
    assert not re.search(
        r"hashpartitioning\(.*standings_type_id", get_physical_plan(standings_df)
    )
    assert values(standings_df) == values(compute_per_pull_standings(spark))


def test_large_league_overall_standings_are_distributed(assert_large_league_shared_out):
    assert_large_league_shared_out(QUERIES["standings_by_round"])


def test_oversized_group_slice_count_matches_task_count(session):
    df = session.range(20_000).selectExpr("id", "int(id < 0) AS league_id")
    numbered_df = (
        OrderedGroups.sliced(df, ["league_id"], ["id"], tasks=64).numbered("place").rows
    )
    assert max_partition_fraction(numbered_df) < 0.12
    assert numbered_df.where("place <> id + 1").isEmpty()


def test_positions_are_aggregated_per_team_before_shuffle(spark):
    position_rows = [(1, 3, 1), (1, 1, 2), (1, 4, 3), (1, 2, 5), (2, 4, 7)]
    standings_df = spark.createDataFrame(
        position_rows, "team_id long, round int, team_position long"
    )
    history_df = positions.position_history(
        standings_df.selectExpr("1 AS league_id", "2022 AS season", "*")
    )
    assert "Window" not in get_physical_plan(history_df)
    assert values(history_df) == [
        (1, 2022, 1, 4, 1, 5, 3, 1, 4, 3),
        (1, 2022, 2, 1, 7, 7, 7, 0, 0, 0),
    ]


def test_fixture_deduplication_is_distributed(session, folder):
    raw_df = read_table(session, folder, "raw_fixtures")
    session.conf.set(TASK_ROWS_SETTING, estimate_input_bytes(raw_df) // 3_000)
    matches_df = cleaning.clean_matches(raw_df.union(raw_df))
    assert max_partition_fraction(matches_df) < 0.15
    assert values(matches_df, "fixture_id") == [(n,) for n in range(len(RAW_FIXTURES))]


def test_hot_key_is_partially_deduplicated_before_shuffle(session, tmp_path):
    skewed_folder = write_sources(
        tmp_path, {"raw_fixtures": RAW_FIXTURES + RAW_FIXTURES[:1] * 1_000}
    )
    raw_df = read_table(session, skewed_folder, "raw_fixtures")
    session.conf.set(TASK_ROWS_SETTING, estimate_input_bytes(raw_df) // 6_000)
    matches_df = cleaning.clean_matches(raw_df)
    assert estimate_partitions_for_input(
        raw_df
    ) and "REPARTITION_BY_NUM" not in get_physical_plan(matches_df)
    assert matches_df.count() == len(RAW_FIXTURES)


def test_oversized_league_is_aggregated_and_ranked_with_explicit_partitioning(
    spark, session, one_league, all_writes
):
    query = QUERIES["home_away_standings_by_round"]
    standings_df = query(session, one_league)
    plans = [
        get_physical_plan(df)
        for df in (*all_writes, standings_df)
        if "pts" in df.columns
    ]
    assert len(plans) > 1 and "ENSURE_REQUIREMENTS" not in "".join(plans)
    assert values(standings_df) == values(query(spark, one_league))


@pytest.mark.parametrize("name", ["standings_by_round", "league_table"])
def test_head_to_head_tiebreak_applies_in_oversized_league(
    spark, session, one_league, name
):
    assert values(QUERIES[name](session, one_league)) == values(
        QUERIES[name](spark, one_league)
    )


def test_large_response_batch_is_repartitioned_before_parsing(session):
    # Synthetic responses that repeat each of 100 fixtures several times.
    body_template = (
        '{"response": [{"fixture": {"id": %d}, "league": {"id": %d, "season": 2016}}]}'
    )
    responses_df = session.range(0, 400, 1, 1).select(
        col("id").alias("response_id"),
        expr("TIMESTAMP_NTZ '2022-11-01' AS requested_at"),
        lit(200).alias("status_code"),
        format_string(body_template, col("id") % 100, "id").alias("body"),
    )
    session.conf.set(TASK_ROWS_SETTING, 1)
    latest_df = backfill.get_latest_fixtures(materialize(responses_df))
    assert "hashpartitioning(response_id" in get_physical_plan(latest_df)
    assert values(latest_df, "fixture_id", "league_id") == [
        (n, 300 + n) for n in range(100)
    ]


def test_deduplication_partitions_are_sized_by_row_count_not_bytes(session, folder):
    session.conf.set(TASK_ROWS_SETTING, 100)
    matches_df = cleaning.clean_matches(read_table(session, folder, "raw_fixtures"))
    assert max_partition_fraction(matches_df) < 0.08
    assert values(matches_df, "fixture_id") == [(n,) for n in range(len(RAW_FIXTURES))]


def test_oversized_team_slices_are_sized_by_row_count(session):
    df = session.range(10_000).selectExpr("id AS fixture_id", "int(id < 0) AS team_id")
    numbered_df = (
        OrderedGroups.of(df, ["team_id"], ["fixture_id"]).numbered("place").rows
    )
    assert max_partition_fraction(numbered_df) < 0.11
    assert numbered_df.where("place <> fixture_id + 1").isEmpty()


def test_micro_batch_merges_into_stored_fixtures_with_explicit_partitioning(
    session, folder, tmp_path, first_writes
):
    store = Store(session, str(tmp_path))
    pulls_df = read_table(session, folder, "weekly_pulls")
    for batch_df in (pulls_df.where("fixture_id < 1000"), pulls_df):
        first_writes.clear()
        with store.transaction() as transaction:
            live_tables.update_facts(transaction, batch_df)
    for table in (FIXTURES, FIXTURE_SEASONS):
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            first_writes[table.full_name]
        )
        assert values(store.read(table), "fixture_id") == [
            (n,) for n in range(len(RAW_FIXTURES))
        ]
