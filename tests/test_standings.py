"""Test all three standings execution plans against hand-calculated league tables."""

from __future__ import annotations

import pytest

from pitchside import schemas
from pitchside.operators import cleaning, marts, standings
from pitchside.operators.sides import explode_team_sides
from pitchside.operators.skew import MAX_GROUP_ROWS_SETTING, split_by_group_size
from tests.support import fixture, create_df, values

# Each case is a separate league: its matches as (round, home, away, score), followed by the
# expected team order for each round.
CASES = {
    "the winner of the direct match passes a better goal difference": (
        [(1, 1, 3, "5:0"), (2, 2, 1, "1:0")],
        [[1, 3], [2, 1, 3]],
    ),
    "one win each changes nothing": (
        [(1, 2, 1, "1:0"), (2, 1, 2, "3:0")],
        [[2, 1], [1, 2]],
    ),
    "only the first match on a ground is direct": (
        [(1, 2, 1, "1:0"), (2, 2, 1, "0:4")],
        [[2, 1], [2, 1]],
    ),
    "a team does not pass one that rises itself": (
        [(1, 1, 3, "9:0"), (1, 2, 1, "1:0"), (1, 3, 2, "1:0")],
        [[2, 1, 3]],
    ),
    "tables stop before a round without a match": (
        [(1, 1, 2, "0:1"), (3, 1, 2, "7:0")],
        [[2, 1]],
    ),
    "without a first round there is no table": ([(2, 1, 2, "1:0")], []),
    "names break a tie before ids do": ([(1, 9, 10, "2:2")], [[10, 9]]),
}


def create_matches_df(spark, copies: int = 1):
    matches = [
        (league_id, *match)
        for league_id, (case_matches, _) in enumerate([*CASES.values()] * copies)
        for match in case_matches
    ]
    raw_fixtures = [
        fixture(fixture_id, *match, league_id=league_id)
        for fixture_id, (league_id, *match) in enumerate(matches)
    ]
    return cleaning.clean_matches(create_df(spark, schemas.RAW_FIXTURES, raw_fixtures))


@pytest.fixture(scope="module", params=["by_team", "by_league_season", "in_slices"])
def planned_matches(request, spark):
    """Return replicated test cases in a session configured to use the requested plan."""
    session = spark.newSession()
    max_group_rows = {"by_team": 10**6, "by_league_season": 6, "in_slices": 1}[
        request.param
    ]
    session.conf.set(MAX_GROUP_ROWS_SETTING, max_group_rows)
    matches_df = create_matches_df(
        session, copies=session.sparkContext.defaultParallelism
    )

    split = split_by_group_size(explode_team_sides(matches_df), schemas.SEASON_KEY)
    assert split.is_even == (request.param == "by_league_season")
    assert (split.oversized is not None) == (request.param == "in_slices")
    return matches_df


@pytest.fixture(scope="module")
def positions(planned_matches):
    standings_df = standings.standings_by_round(planned_matches)
    return values(standings_df, "league_id", "round", "team_position", "team_id")


def test_season_standings_match_across_plans(spark, planned_matches):
    actual_df = standings.compute_season_standings(planned_matches).where(
        f"league_id < {len(CASES)}"
    )
    assert values(actual_df) == values(
        standings.compute_season_standings(create_matches_df(spark))
    )


@pytest.mark.parametrize("case", CASES)
def test_standings_order(positions, case):
    expected = [
        (round_number, position, team_id)
        for round_number, team_order in enumerate(CASES[case][1], 1)
        for position, team_id in enumerate(team_order, 1)
    ]
    league_id = list(CASES).index(case)
    assert [row[1:] for row in positions if row[0] == league_id] == expected


def test_home_standings_ignore_head_to_head_results(spark):
    home_standings_df = standings.home_away_tables(
        create_matches_df(spark).where("league_id = 0"), spot="home"
    )
    assert values(home_standings_df, "spot", "team_position", "team_id") == [
        ("home", 1, 1),
        ("home", 2, 2),
    ]


def test_current_league_standings_are_sorted_by_position(spark):
    teams_df = create_df(
        spark,
        schemas.TEAMS,
        [{"team_id": n, "team_name": f"No. {n}"} for n in (1, 2, 3)],
    )
    current_standings_df = marts.compute_current_standings_from_matches(
        create_matches_df(spark), teams_df
    )

    rows = (
        marts.get_league_standings(current_standings_df, league_id=0)
        .select("team_name", "pts")
        .collect()
    )

    assert rows == [("No. 2", 3), ("No. 1", 3), ("No. 3", 0)]
