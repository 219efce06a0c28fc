"""Tests that shards are balanced, contiguously numbered, deterministic and stratified by source."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchside.llm.sharding import assign_shards, write_shards
from tests.llm.support import index_by_doc_id

SOURCE_DOC_COUNTS = {"hot": 700, "warm": 250, "cool": 41, "single": 1, None: 11}


@pytest.fixture(scope="module")
def rows(spark):
    sources = [
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    ]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def test_shards_and_shard_prefixes_match_source_distribution(rows):
    assignments = sorted(assign_shards(rows, 8).collect(), key=lambda row: row.slot)
    shards = [
        [row for row in assignments if row.shard == shard_id] for shard_id in range(8)
    ]
    assert {len(shard) for shard in shards} == {125, 126}
    for shard in shards:
        assert [row.slot for row in shard] == list(range(len(shard)))
        for prefix in (shard, shard[:30]):
            counts = Counter(row.source for row in prefix)
            assert all(
                abs(counts[s] - n * len(prefix) / len(assignments)) < 3
                for s, n in SOURCE_DOC_COUNTS.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(rows):
    assignments = index_by_doc_id(assign_shards(rows, 8, seed=1), "shard", "slot")
    assert (
        index_by_doc_id(assign_shards(rows.repartition(5), 8, seed=1), "shard", "slot")
        == assignments
    )
    assert (
        index_by_doc_id(assign_shards(rows, 8, seed=2), "shard", "slot") != assignments
    )


def test_duplicate_rows_get_distinct_assignments(spark):
    df = spark.createDataFrame(
        [(None, None)] * 3 + [(1, "a")] * 2, "doc_id long, source string"
    )
    assignments = assign_shards(df, 8).collect()
    assert len({row.shard for row in assignments}) == 5 and {
        row.slot for row in assignments
    } == {0}


def test_shard_files_are_sorted_by_slot(rows, tmp_path):
    write_shards(assign_shards(rows, 2), str(tmp_path / "shards"))
    part_files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    slots = [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ]
    assert slots == list(range(501))
