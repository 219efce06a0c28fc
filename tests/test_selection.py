"""Tests for argument validation and season and team filters in the analysis functions."""

from __future__ import annotations

import pytest

from pitchside import schemas
from pitchside.operators import (
    cleaning,
    league_stats,
    positions,
    selection,
    standings,
    team_stats,
)
from tests.support import fixture, create_df, values


@pytest.fixture(scope="module")
def matches(spark):
    previous_season = {
        "league_season": 2021,
        "fixture_date": "2021-09-01T15:00:00+00:00",
    }
    raw_rows = [
        fixture(1, 1, 1, 2, "1:0", **previous_season),
        fixture(2, 1, 2, 1, "2:0"),
        fixture(3, 2, 2, 3, "0:0"),
        fixture(4, 1, 4, 5, "1:1", league_id=2, league_season=2019),
    ]
    return cleaning.clean_matches(create_df(spark, schemas.RAW_FIXTURES, raw_rows))


@pytest.mark.parametrize(
    ("seasons", "teams", "kept"),
    [
        ("all", "all", [1, 2, 3, 4]),
        (2021, "all", [1, 4]),
        ([2022], "Team 1", [2]),
        ("all", ["Team 2", "Team 3"], [1, 2, 3]),
        ("all", [], []),
    ],
)
def test_select_matches_exempts_single_season_leagues_from_season_filter(
    matches, seasons, teams, kept
):
    selected_df = selection.select_matches(matches, seasons, teams)
    assert values(selected_df, "fixture_id") == [(fixture_id,) for fixture_id in kept]


@pytest.mark.parametrize(
    ("analysis", "arguments", "error"),
    [
        (selection.select_matches, {"seasons": 1999}, ValueError),
        (selection.select_matches, {"seasons": [2022, 1999]}, ValueError),
        (selection.select_matches, {"seasons": "2022"}, ValueError),
        (selection.select_matches, {"seasons": 2022.0}, TypeError),
        (selection.select_matches, {"seasons": True}, TypeError),
        (selection.select_matches, {"teams": "team 1"}, ValueError),
        (selection.select_matches, {"teams": [1]}, TypeError),
        (standings.home_away_tables, {"spot": "neutral"}, ValueError),
        (league_stats.results_by_month, {"seasons": 1999}, ValueError),
        (league_stats.correct_scores, {"scores_type": "penalties"}, ValueError),
        (team_stats.top_draw_teams, {"top": 0}, ValueError),
        (team_stats.top_draw_teams, {"top": "3"}, TypeError),
        (team_stats.top_draw_teams, {"season": "all"}, ValueError),
        (team_stats.top_draw_teams, {"season": [2022]}, TypeError),
        (team_stats.draw_performance, {"teams": "Nobody"}, ValueError),
    ],
)
def test_invalid_arguments_are_rejected(matches, analysis, arguments, error):
    with pytest.raises(error):
        analysis(matches, **arguments)


def test_filtering_draw_report_does_not_change_metrics(matches):
    expected_df = team_stats.draw_performance(matches).where(
        "season = 2022 AND team_id = 1"
    )
    filtered_df = team_stats.draw_performance(matches, 2022, "Team 1")

    assert values(filtered_df) == values(expected_df)
    assert values(filtered_df, "table_pos", "no_draw_max") == [(3, 2)]


def test_correct_scores_exclude_opponents_for_single_team_but_not_for_list(matches):
    single_team_df = team_stats.compute_team_correct_scores(matches, teams="Team 3")
    team_list_df = team_stats.compute_team_correct_scores(matches, teams=["Team 3"])

    assert values(single_team_df, "team_id", "score", "home_scores", "away_scores") == [
        (3, "0:0", 0, 1)
    ]
    assert values(team_list_df, "team_id", "score") == [(2, "0:0"), (3, "0:0")]


def test_top_draw_teams_applies_limit_and_season_filter(matches):
    rankings_df = team_stats.top_draw_teams(matches, top=1, season=2022)
    assert values(rankings_df, "measure", "list_end", "place", "team_id") == [
        ("count", "bottom", 3, 1),
        ("count", "top", 1, 2),
        ("pcts", "bottom", 3, 1),
        ("pcts", "top", 1, 3),
    ]


def test_wide_report_includes_all_played_seasons_by_default(matches):
    count_cols = [
        name
        for name in league_stats.results_by_season(matches).columns
        if "count" in name
    ]
    assert count_cols == ["count_2019", "count_2021", "count_2022", "count_total"]


TEAM_REPORTS = [
    team_stats.team_draw_summary,
    team_stats.team_goals_performance,
    team_stats.draw_performance_wide,
]


@pytest.mark.parametrize(
    "report",
    [*TEAM_REPORTS, league_stats.results_by_season, positions.draws_by_position],
)
def test_wide_report_rejects_unknown_season(matches, report):
    for seasons in (1999, [2022, 1999]):
        with pytest.raises(ValueError, match="unknown seasons"):
            report(matches, seasons)


@pytest.mark.parametrize("report", TEAM_REPORTS)
def test_single_season_filters_teams_but_season_list_keeps_all(matches, report):
    assert values(report(matches, 2021), "team_id") == [(1,), (2,)]
    assert report(matches, [2021]).count() == 5


def test_keep_unplayed_retains_fixtures_with_null_result(spark):
    raw_rows = [
        fixture(1, 1, 1, 2, "0:0"),
        fixture(2, 2, 1, 2),
        fixture(3, 3, 1, 2, goals_home=1),
    ]
    cleaned_df = cleaning.clean_matches(
        create_df(spark, schemas.RAW_FIXTURES, raw_rows), keep_unplayed=True
    )
    assert values(cleaned_df, "fixture_id", "match_result") == [
        (1, 0),
        (2, None),
        (3, None),
    ]
