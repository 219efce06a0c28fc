"""Tests for the table store, versioned outputs and scratch space."""

from __future__ import annotations

import dataclasses
import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest

from pitchside.schemas import LEAGUE_SEASON, SEASON_KEY
from pitchside.sources import scratch, versions
from pitchside.sources.store import Table
from tests.support import create_df, get_physical_plan, values

GOALS = Table("test", "goals", LEAGUE_SEASON | {"goals": "int"}, SEASON_KEY, SEASON_KEY)


def goals(spark, *rows: tuple):
    return create_df(
        spark, GOALS.columns, [dict(zip(GOALS.columns, row)) for row in rows]
    )


def test_replace_leaves_other_league_seasons_untouched(spark, store):
    with store.transaction() as transaction:
        transaction.append(
            GOALS, goals(spark, (1, 2021, 5), (1, 2022, 6), (2, 2022, 7), (3, 2022, 8))
        )
    original_files = set(
        store.snapshot().read(GOALS, near=goals(spark, (1, 2021))).inputFiles()
    )

    with store.transaction() as transaction:
        transaction.replace(
            GOALS, goals(spark, (1, 2022, 9)), keys=goals(spark, (1, 2022), (3, 2022))
        )

    assert values(store.read(GOALS)) == [(1, 2021, 5), (1, 2022, 9), (2, 2022, 7)]
    assert original_files and original_files < set(store.read(GOALS).inputFiles())


def test_failed_transaction_rolls_back_and_removes_its_files(spark, store):
    with store.transaction() as transaction:
        transaction.append(GOALS, goals(spark, (1, 2022, 1)))
    paths_before = sorted(Path(store.path).rglob("*"))

    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.overwrite(GOALS, goals(spark, (2, 2022, 2)))
        assert values(transaction.read(GOALS)) == [(2, 2022, 2)]
        assert values(store.read(GOALS)) == [(1, 2022, 1)]
        raise ZeroDivisionError

    assert values(store.read(GOALS)) == [(1, 2022, 1)]
    assert sorted(Path(store.path).rglob("*")) == paths_before


def test_snapshot_is_isolated_from_later_commits(spark, store):
    with store.transaction() as transaction:
        transaction.append(GOALS, goals(spark, (1, 2022, 1)))
    snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.drop_all()

    assert values(snapshot.read(GOALS)) == [(1, 2022, 1)]
    assert store.snapshot().table_names() == []


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as outer_transaction:
        outer_transaction.append(GOALS, goals(spark, (1, 2022, 1)))
        with store.transaction() as inner_transaction:
            inner_transaction.append(GOALS, goals(spark, (2, 2022, 2)))

    assert values(store.read(GOALS)) == [(2, 2022, 2)]


def test_each_incremental_load_rewrites_only_its_partition(spark, store):
    def get_partition_names(paths: set[str]) -> set[str]:
        return {Path(path).parent.name for path in paths}

    with store.transaction() as transaction:
        transaction.append(
            GOALS, goals(spark, *itertools.product(range(20), (2021, 2022), [0]))
        )
    for league_id in range(20):
        batch_df = goals(spark, (league_id, 2022, 1))
        files_before = set(store.read(GOALS).inputFiles())
        target_partitions = get_partition_names(
            store.snapshot().read(GOALS, near=batch_df).inputFiles()
        )
        with store.transaction() as transaction:
            transaction.replace(GOALS, batch_df)
        assert (
            len(target_partitions) == 1
            and get_partition_names(files_before ^ set(store.read(GOALS).inputFiles()))
            == target_partitions
        )

    stored_df = store.read(GOALS)
    superseded_folders = versions.list_superseded_folders(spark, store.path)
    assert values(stored_df) == [
        (n, year, year - 2021) for n in range(20) for year in (2021, 2022)
    ]
    assert "Join" not in get_physical_plan(
        stored_df
    ) and "Union" not in get_physical_plan(stored_df)
    assert superseded_folders and not any(
        folder in path
        for folder in superseded_folders
        for path in stored_df.inputFiles()
    )


def test_pruning_by_league_returns_all_seasons_with_custom_bucket_count(spark, store):
    with store.transaction() as transaction:
        transaction.drop_all(buckets=1000)
        transaction.append(
            GOALS, goals(spark, (1, 2021, 5), (1, None, 6), (2, 2021, 7))
        )
    pruned_df = store.snapshot().read(GOALS, near=spark.range(1, 2).toDF("league_id"))
    assert values(pruned_df) == [(1, None, 6), (1, 2021, 5)]


def test_read_raises_on_schema_mismatch(store):
    with store.transaction() as transaction:
        transaction.clear(GOALS)
    with pytest.raises(ValueError, match="other columns"):
        store.read(dataclasses.replace(GOALS, columns=LEAGUE_SEASON))


def test_snapshot_raises_when_store_is_missing(store):
    with pytest.raises(FileNotFoundError):
        store.snapshot()


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    with versions.new_version(spark, str(tmp_path)) as version:
        spark.range(1).write.parquet(version.folder, mode="append")
        with pytest.raises(FileNotFoundError):
            versions.read_published(spark, str(tmp_path))
    versions.publish_table(spark.range(5, 6), str(tmp_path))

    assert values(versions.read_published(spark, str(tmp_path))) == [(5,)]


def test_workspace_uses_checkpoint_folder_and_deletes_only_its_own_files(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outside_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.workspace(spark):
        workspace_file = get_first_input_file(scratch.materialize(spark.range(1)))
        assert workspace_file.is_relative_to(
            scratch.get_checkpoint_folder(spark).removeprefix("file:")
        )
        assert workspace_file.exists()

    assert outside_file.exists() and not workspace_file.exists()


def test_cluster_requires_explicit_checkpoint_folder():
    def create_mock_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    configured_session = create_mock_cluster_session(
        {scratch.CHECKPOINT_DIR_SETTING: "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_folder(create_mock_cluster_session({}))
