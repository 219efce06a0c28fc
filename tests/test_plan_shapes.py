"""Tests for physical plan properties that affect scalability: shuffles, scans and skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from pitchside.operators import merging, pulls, standings
from pitchside.operators.skew import (
    MAX_GROUP_ROWS_SETTING,
    OrderedGroups,
    split_by_group_size,
)
from pitchside.plans import inputs
from pitchside.plans.registry import discover_queries
from tests.support import fixture, get_physical_plan, values, write_sources

QUERIES = discover_queries()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("clean_matches", 1),
        ("results_by_month", 2),
        ("team_pre_match_streaks", 2),
        ("league_table", 3),
        ("pull_changes", 3),
        ("standings_by_round", 5),
    ],
)
def test_plans_limit_shuffles_and_avoid_expensive_operators(
    spark, folders, name, most_shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, folders["sample"]))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, folders):
    plan = get_physical_plan(QUERIES["top_draw_teams"](spark, folders["sample"]))
    assert "row_number(), 15, Partial" in plan


@pytest.mark.parametrize("name", ["match_results_view", "match_performance_view"])
def test_match_views_scan_raw_fixtures_once(spark, folders, name, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(QUERIES[name](spark, folders["sample"])))
    assert len(re.findall(r"Location.*raw_fixtures", "".join(plans))) == 1


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [("team_pre_match_streaks", 2), ("league_table", 3), ("standings_by_round", 2)],
)
def test_plans_limit_shuffles_for_large_unskewed_input(
    spark, tmp_path, name, most_shuffles
):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, 100)
    raw_rows = [
        fixture(n, 1 + n % 2, 1, 2, "1:0", league_id=n // 2) for n in range(2_000)
    ]
    plan = get_physical_plan(
        QUERIES[name](session, write_sources(tmp_path, {"raw_fixtures": raw_rows}))
    )
    assert count_shuffles(plan) <= most_shuffles


def test_first_seen_standings_add_no_extra_shuffle(spark, folders):
    matches_df = inputs.load_pulled_matches(spark, folders["sample"])
    per_pull_df = standings.compute_round_standings(matches_df, per_pull=True)
    assert count_shuffles(
        get_physical_plan(pulls.get_first_seen_standings(matches_df))
    ) == count_shuffles(get_physical_plan(per_pull_df))


def test_small_batch_upsert_uses_broadcast_semi_join(spark):
    def create_versions_df(ids_df, pulled_at: str):
        return ids_df.selectExpr(
            "id AS fixture_id", f"TIMESTAMP_NTZ '{pulled_at}' AS pulled_at"
        )

    stored_df = create_versions_df(spark.range(3_000_000), "2022-11-08")
    batch_df = create_versions_df(spark.range(-1, 2), "2022-11-15")

    upserts_df = merging.get_rows_to_upsert(
        stored_df, batch_df, ["fixture_id"], merging.FIRST
    )

    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(upserts_df)
    assert values(upserts_df, "fixture_id") == [(-1,)]


def test_aggregates_too_large_to_broadcast_use_skew_join(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id AS fixture_id",
        "if(id % 100 = 0, id, -1) AS league_id",
        "2022 + int(id < 0) AS league_season",
        "int(id = 0) AS pulled_at",
    )

    latest_df = pulls.filter_latest_pulls(skewed_df)

    assert latest_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(latest_df)


def test_hot_key_is_detected_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, 20_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(300_000).selectExpr(
        "id AS fixture_id", "if(id % 3 = 0, -1, id % 997) AS team"
    )

    split = split_by_group_size(skewed_df, ["team"])
    numbered_df = (
        OrderedGroups.of(skewed_df, ["team"], ["fixture_id"]).numbered("place").rows
    )
    with_partition_id_df = numbered_df.withColumn("task", spark_partition_id())
    partition_counts_df = (
        with_partition_id_df.where("team = -1").groupBy("task").count()
    )

    assert (split.ordinary.count(), split.oversized.count()) == (200_000, 100_000)
    assert numbered_df.where("team = -1 AND place <> fixture_id / 3 + 1").isEmpty()
    assert max(values(partition_counts_df, "count")) < (55_000,)
