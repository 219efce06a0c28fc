"""Test one team's streaks, runs and pre-match features against hand-calculated values."""

from __future__ import annotations

import pytest

from pitchside import schemas
from pitchside.operators import cleaning, features, streaks
from tests.support import fixture, create_df, values

LAST_SEASON = {"league_season": 2021, "fixture_date": "2022-05-01T15:00:00+00:00"}
RAW_FIXTURES = [
    fixture(0, 30, 1, 9, "1:0", **LAST_SEASON),
    fixture(1, 1, 1, 2, "2:0"),
    fixture(2, 2, 3, 1, "2:1"),
    fixture(3, 3, 1, 4),
    fixture(4, 4, 5, 1, "0:0"),
    fixture(5, 5, 1, 6, "1:1"),
    fixture(6, 6, 1, 7, "0:1"),
    fixture(7, 7, 8, 1),
]


@pytest.fixture(params=["spark", "slicing_spark"])
def fixtures(request):
    session = request.getfixturevalue(request.param)
    other_league_fixtures = [
        fixture(-n, 1, 1, 9, "1:1", league_id=2) for n in range(1, 20)
    ]
    return cleaning.build_schedule_with_results(
        create_df(session, schemas.RAW_FIXTURES, RAW_FIXTURES + other_league_fixtures)
    )


def collect_team_one_values(df, *columns: str) -> list[tuple]:
    return values(df.where("league_id = 1 AND team_id = 1"), *columns)


def test_unplayed_fixture_resets_streaks_unless_filtered_out(fixtures):
    columns = ("fixture_id", "no_draw_series", "draw_series")
    all_fixture_streaks = collect_team_one_values(
        streaks.compute_pre_match_streaks(fixtures), *columns
    )
    played_only_streaks = collect_team_one_values(
        streaks.compute_pre_match_streaks(cleaning.played(fixtures)), *columns
    )

    common_prefix = [(0, 0, 0), (1, 0, 0), (2, 1, 0)]
    assert all_fixture_streaks == [
        *common_prefix,
        (3, 2, 0),
        (4, 0, 0),
        (5, 0, 1),
        (6, 0, 2),
        (7, 1, 0),
    ]
    assert played_only_streaks == [*common_prefix, (4, 2, 0), (5, 0, 1), (6, 0, 2)]


def test_features_exclude_matches_with_same_kickoff(spark):
    raw_fixtures = [
        fixture(1, 1, 1, 2, "3:1"),
        fixture(2, 2, 1, 3, "0:0"),
        fixture(3, 2, 1, 4, "1:0"),
    ]
    raw_fixtures.append(fixture(4, 3, 1, 5))
    fixtures_df = cleaning.build_schedule_with_results(
        create_df(spark, schemas.RAW_FIXTURES, raw_fixtures)
    )
    squad_values_df = spark.sql(
        "SELECT 1L AS team_id, 2022 AS season, 70L AS total_market_value"
    )

    features_df = features.build_pre_match_features(fixtures_df, squad_values_df)

    assert values(
        features_df, "fixture_id", *[f"home_{name}" for name in features.TEAM_FEATURES]
    ) == [
        (1, 0, 0, 0, 0, 0, 0, 70),
        (2, 1, 0, 3, 3, 1, 1, 70),
        (3, 1, 0, 3, 3, 1, 1, 70),
        (4, 3, 1, 7, 4, 1, 1, 70),
    ]
