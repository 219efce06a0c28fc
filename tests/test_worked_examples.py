"""Test queries against hand-calculated results for a four-team league.

round 1 (August)     1-2 2:0   3-4 1:1     table: 1 3 4 2
round 2 (August)     2-3 3:0   4-1 0:0     table: 1 2 4 3
round 3 (September)  1-3 0:1   2-4 2:1     table: 2 3 1 4 (3 ranks above 1 on head-to-head)
round 4              1-4 and 2-1, unplayed and with the same kickoff time
"""

from __future__ import annotations

import datetime

import pytest

from pitchside.plans.registry import discover_queries
from tests.support import SEASON_START, fixture, pull, values, write_sources

AUGUST_6, AUGUST_13, AUGUST_27 = (
    SEASON_START + datetime.timedelta(weeks=n) for n in (0, 1, 3)
)
SEPTEMBER_3 = datetime.datetime(2022, 9, 3, 15)
LATE_FIXTURE_FIELDS = {"fixture_date": "2022-09-03T15:00:00+00:00"}
SEASON_DATES = {
    "start_date": datetime.date(2022, 8, 1),
    "end_date": datetime.date(2023, 6, 1),
}
SOURCE_TABLES = {
    "raw_fixtures": [
        *(fixture(1, 1, 1, 2, "2:0"), fixture(2, 1, 3, 4, "1:1")),
        *(fixture(3, 2, 2, 3, "3:0"), fixture(4, 2, 4, 1, "0:0")),
        *(
            fixture(5, 3, 1, 3, "0:1", **LATE_FIXTURE_FIELDS),
            fixture(6, 3, 2, 4, "2:1", **LATE_FIXTURE_FIELDS),
        ),
        *(fixture(7, 4, 1, 4), fixture(8, 4, 2, 1), fixture(1, 1, 1, 2, "2:0")),
    ],
    "weekly_pulls": [
        *pull(1, fixture(1, 1, 1, 2, "1:0"), fixture(2, 1, 3, 4, "2:0")),
        *pull(1, fixture(3, 2, 2, 3, "1:1"), fixture(4, 4, 4, 1), fixture(5, 4, 3, 2)),
        *pull(
            2,
            fixture(1, 1, 1, 2, "3:0"),
            fixture(2, 1, 3, 4, "2:0"),
            fixture(3, 2, 2, 3),
        ),
        *pull(
            2, fixture(4, 4, 4, 1, "0:1", **LATE_FIXTURE_FIELDS), fixture(6, 4, 3, 2)
        ),
    ],
    "team_market_values": [
        {
            "line_id": line_id,
            "team_id": team_id,
            "season": "2022",
            "total_market_value": market_value,
        }
        for line_id, (team_id, market_value) in enumerate(
            [(1, "5"), (1, "100"), (2, "30"), (4, "30")]
        )
    ],
    "leagues": [{"league_id": 1, "league_country": "Aland"}],
    "seasons": [
        {"league_id": 1, "season": year} | SEASON_DATES for year in (2020, 2022)
    ],
    "league_catalog": [
        {"league_id": 1, "league_type": "League", "seasons": [{"season_year": 2021}]},
        {"league_id": 2, "league_type": "Cup", "seasons": [{"season_year": 2021}]},
    ],
}
ROUND_4_DATE = "2022-08-27T15:00:00+00:00"
EXPECTED_TOTALS = (6, 3, 2, 1, 11, 4, 2 / 6)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("worked"), SOURCE_TABLES)


def test_audit_flags_stale_standings_after_scores_are_updated_or_nulled(spark, folder):
    audit_df = discover_queries()["stale_standings_audit"](spark, folder).where(
        "standings_type_id = 1"
    )
    assert values(audit_df.drop("league_id", "season", "standings_type_id")) == [
        (1, 1, "totals", 2, 3, 1, 3),
        (1, 2, "totals", 3, 0, 4, 0),
        (1, 3, "position", 1, 3, 2, 3),
        (1, 4, "position", 4, 0, 3, 0),
        (2, 1, "stored_only", 2, 3, None, None),
        (2, 2, "stored_only", 3, 1, None, None),
        (2, 3, "stored_only", 1, 4, None, None),
        (2, 4, "stored_only", 4, 0, None, None),
    ]
