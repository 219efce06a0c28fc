"""Tests for the full load jobs, run as a scheduler would, and the tables they write."""

from __future__ import annotations

import pytest

from pitchside import schemas
from pitchside.cli import main
from pitchside.plans.loads.queries import continue_fact_ids, results_keep_first
from pitchside.plans.sql_definitions import load_definitions
from pitchside.sources.tables import read_table
from pitchside.warehouse import facts, tables, views
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    fixture,
    create_df,
    pull,
    values,
    write_sources,
)

DEFINITIONS = load_definitions()


def test_orphan_facts_are_loaded_and_reported_as_violations(store, tmp_path):
    sources = {"raw_fixtures": [fixture(1, 1, 1, 2, "1:0")], "teams": [{"team_id": 1}]}

    main(["load", "full", store.path, write_sources(tmp_path, sources)])

    assert store.read(tables.FACT_RESULTS).count() == 1
    assert values(store.read(tables.VIOLATIONS)) == [
        ("results_league_season", '{"league_id":1,"season":2022}', 1),
        ("results_team_away", '{"team_away_id":2}', 1),
        ("standings_league_season", '{"league_id":1,"season":2022}', 4),
        ("standings_team", '{"team_id":2}', 2),
    ]


@pytest.mark.parametrize("sources", ["sample", "awkward", "empty"])
def test_surrogate_keys_continue_from_max_stored_id(spark, folders, sources):
    facts_df = continue_fact_ids(spark, folders[sources])
    rows_by_id = values(facts_df, "id", "load_no")

    assert [row[0] for row in rows_by_id] == list(range(1, len(rows_by_id) + 1))
    assert rows_by_id == sorted(rows_by_id, key=lambda row: row[1])
    assert_same_rows(
        facts_df.drop("id").toArrow(),
        connect_duckdb(folders[sources]),
        f"""SELECT fixture_id, league_id, season, if(season < 2022, 1, 2) AS load_no
            FROM ({DEFINITIONS["fact_results"]})""",
    )


def test_keep_last_retains_latest_result_version(spark, tmp_path):
    versions = pull(1, fixture(1, 1, 1, 2, "1:0")) + pull(2, fixture(1, 1, 1, 2, "0:3"))
    latest_df = results_keep_first(
        spark, write_sources(tmp_path, {"weekly_pulls": versions}), "last"
    )
    assert values(latest_df, "goals_away", "versions", "was_amended") == [(3, 2, True)]


def test_overwrite_standings_rejects_duplicate_keys(spark, store):
    row = dict.fromkeys(schemas.FACT_STANDINGS, 1)
    standings_df = create_df(
        spark, schemas.FACT_STANDINGS | schemas.PULLED_AT, [row, row]
    )
    with pytest.raises(ValueError, match="repeats"), store.transaction() as transaction:
        facts.overwrite_standings(transaction, standings_df)
