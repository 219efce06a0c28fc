"""Generate small synthetic source tables covering the edge cases that their schemas allow.

Pairings are random and scores are low, so teams often tie, repeat a home fixture, play twice in
a round or have two simultaneous kick-offs. All names and data corruptions are synthetic.
"""

from __future__ import annotations

import datetime
import itertools
import json
import random

from pitchside import schemas
from tests.support import fixture, week_timestamp

LARGE_ID = 2**40
TEAM_NAMES = [
    "Alpha United",
    "ALPHA UNITED",
    " Álpha  Town ",
    'SK "Beta", 1\\2',
    "Gamma\nRovers",
    "Delta\r\nCity",
    "ФК Эпсилон",
    "\U0001f981 Lions",
    "Ｚeta",
    "Eta " * 30,
    "",
    None,
]
# League id -> (seasons, team groups). Teams only play others in the same group.
LEAGUES = {
    1: ((2017, 2020, 2021, 2022), [range(1, 6), range(6, 10)]),
    2: ((2022,), [range(8, 14)]),
    LARGE_ID: ((2019, 2022, 2023), [[-LARGE_ID, -1, 0, LARGE_ID, 2**63 - 1]]),
    4: ((2019,), [range(20, 24)]),
}
ROUNDS = range(1, 8)
MISSING_ROUND = {(1, 2020): 1, (1, 2021): 4, (4, 2019): 6}
UNPLAYED_FROM = {(1, 2022): 5, (2, 2022): 4, (LARGE_ID, 2022): 6, (LARGE_ID, 2023): 1}
FIELD_CORRUPTIONS = [
    {"league_round": None},
    {"league_round": "regular season - 2"},
    {"league_round": "Regular Stage - 2"},
    {"league_round": "Regular Season"},
    {"league_round": "Regular Season - 100"},
    {"league_round": "Regular Season - 12 "},
    {"league_round": "Regular Season - 03"},
    {"fixture_date": None},
    {"fixture_date": "2021-02-30T10:00:00+00:00"},
    {"fixture_date": "2021-03-01T00:30:00+05:45"},
    {"fixture_date": "2022-08-31T23:30:00-00:45"},
    {"teams_home_id": None},
    {"teams_home_id": 3, "teams_away_id": 3},
    {"goals_away": None},
    {"goals_home": 2**31 - 1, "goals_away": 2**31 - 1},
    {"goals_home": -1, "goals_away": 0},
    {"score_halftime_home": None},
    {"league_name": None, "league_country": None},
]
SCRAPED_VALUES = [
    *(None, "", "  ", " 7 ", "007", "-", "-3", "+3", "1,5", "2m", "1e2", "7\n", "٣"),
    *(
        "32767",
        "32768",
        "99.94",
        "99.95",
        "25.45",
        "25.",
        ".5",
        str(2**63 - 1),
        str(2**63),
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    fixture_ids = itertools.count(LARGE_ID)
    fixtures_by_season = {
        (league, season): _generate_season_fixtures(
            rng, fixture_ids, league, season, groups
        )
        for league, (years, groups) in LEAGUES.items()
        for season in years
    }
    history = [
        _maybe_corrupt(rng, row) for rows in fixtures_by_season.values() for row in rows
    ]
    team_ids = sorted(
        {team for _, groups in LEAGUES.values() for group in groups for team in group}
    )
    return {
        "raw_fixtures": _add_duplicates(rng, history),
        "weekly_pulls": _add_duplicates(rng, _generate_pulls(rng, fixtures_by_season)),
        "api_responses": _generate_api_responses(history),
        "league_catalog": _build_league_catalog(),
        "leagues": [
            {
                "league_id": 1,
                "league_level": 2,
                "league_name": "One",
                "league_country": "Aland",
            },
            {"league_id": 2, "league_name": "x" * 101, "league_country": "Aland"},
            {"league_id": 4, "league_level": 1},
        ],
        "seasons": [
            {
                "league_id": league,
                "season": season,
                "start_date": datetime.date(season, 8, 1),
                "end_date": datetime.date(season + league % 2, 12, 1),
                "rounds": rng.choice([None, 2, 7]),
            }
            for league, season in list(fixtures_by_season)[1:-1]
        ],
        "teams": [
            {"team_id": team, "team_name": rng.choice(TEAM_NAMES)}
            for team in team_ids
            if team != 2
        ],
        "team_market_values": _generate_market_values(rng, team_ids),
        "scraped_clubs": [
            {"club_id": club_id, "league_id": league, "club_name": name}
            for club_id, (league, name) in enumerate(
                itertools.product(
                    [1, 2, 99],
                    [*TEAM_NAMES, "united alpha", "Alpha Unitd", "Gamma", "-"],
                )
            )
        ],
    }


def _random_score(rng: random.Random) -> dict:
    return {
        column: rng.choice([0, 0, 1, 1, 2]) for column in ("goals_home", "goals_away")
    }


def _generate_season_fixtures(
    rng: random.Random, fixture_ids, league: int, season: int, groups
) -> list[dict]:
    rows = []
    for round_number, group, _ in itertools.product(ROUNDS, groups, range(3)):
        if round_number == MISSING_ROUND.get((league, season)):
            continue
        home, away = rng.sample(list(group), 2)
        match_week = round_number + rng.choice([0, 0, -2, 3])
        match_date = datetime.date(season, 8, 1) + datetime.timedelta(weeks=match_week)
        row = fixture(
            next(fixture_ids),
            round_number,
            home,
            away,
            league_id=league,
            league_season=season,
        ) | {
            "fixture_date": f"{match_date}T15:00:00+00:00",
            "fixture_timestamp": rng.choice([None, 1600000000]),
            "fixture_referee": rng.choice(TEAM_NAMES),
            "league_name": f"League {league} in {season}",
            "league_country": "Aland",
            "teams_home_name": TEAM_NAMES[home % len(TEAM_NAMES)],
            "teams_away_name": TEAM_NAMES[away % len(TEAM_NAMES)],
            "teams_home_winner": rng.choice([None, True, False]),
            "score_halftime_home": rng.randrange(2),
            "score_halftime_away": rng.randrange(2),
        }
        is_played = (
            round_number < UNPLAYED_FROM.get((league, season), 100)
            and rng.random() < 0.95
        )
        rows.append(row | _random_score(rng) if is_played else row)
    return rows


def _maybe_corrupt(rng: random.Random, row: dict) -> dict:
    if rng.random() < 0.05:
        row = row | {"teams_away_name": rng.choice(TEAM_NAMES)}
    return row | rng.choice(FIELD_CORRUPTIONS) if rng.random() < 0.2 else row


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 50
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_pulls(rng: random.Random, fixtures_by_season: dict) -> list[dict]:
    """Generate weekly pulls in which scores are added, updated and removed.

    Some fixtures move between league seasons, and one pull contains only invalid rows.
    """
    pulled_rows = []
    for week in range(1, 5):
        for offset, (league, season) in enumerate([*UNPLAYED_FROM, (4, 2019)]):
            if (week + offset) % 5 == 0:
                continue
            moved_fixtures = (
                rng.sample(fixtures_by_season[1, 2022], 4) if league == 2 else []
            )
            for row in fixtures_by_season[league, season] + moved_fixtures:
                score_updates = [{}, _random_score(rng), {"goals_home": None}]
                score_update = rng.choices(score_updates, weights=[6, week * 2, 1])[0]
                pulled_row = _maybe_corrupt(rng, row | score_update) | {
                    "league_id": league,
                    "league_season": season,
                    "pulled_at": week_timestamp(week)
                    + datetime.timedelta(minutes=offset),
                }
                if (league, week) == (4, 4):
                    pulled_row["fixture_date"] = "TBD"
                if rng.random() < 0.95:
                    pulled_rows.append(pulled_row)
    return pulled_rows


def _generate_api_responses(rows: list[dict]) -> list[dict]:
    def unflatten(row: dict) -> dict:
        root: dict = {}
        for name, value in row.items():
            *parents, leaf = name.split("_")
            node = root
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = value
        return root

    valid_body = json.dumps(
        {"errors": [], "response": [unflatten(row) for row in rows[:40]]}
    )
    indented_body = json.dumps(
        {"response": [unflatten(row) for row in rows[30:60]]},
        indent=2,
        ensure_ascii=False,
    )
    responses = [
        (200, valid_body),
        (200, valid_body),
        (200, indented_body),
        (200, valid_body[:-2]),
        (500, valid_body),
        (200, None),
    ]
    return [
        {
            "response_id": response_id,
            "requested_at": week_timestamp(0),
            "status_code": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]


def _build_league_catalog() -> list[dict]:
    def make_season(year: int | None, start: str | None = "2020-08-01") -> dict:
        return {"season_year": year, "start_date": start, "end_date": "2021-02-29"}

    seasons = [
        make_season(2020),
        None,
        make_season(None),
        make_season(2020, "2020-09-09"),
        make_season(2016, "2016-8-1"),
    ]
    rows = [
        (1, "One", "League", "Aland", seasons),
        (1, "One", "League", "Aland", seasons),
        (2, None, "Cup", "Aland", [make_season(2021, None)]),
        (5, "Five", "League", "aland", []),
        (6, "Six", None, "Aland", None),
        (7, "Seven", "League", None, [make_season(2022)]),
    ]
    return [dict(zip(schemas.LEAGUE_CATALOG, row)) for row in rows]


def _generate_market_values(rng: random.Random, team_ids: list[int]) -> list[dict]:
    def make_row(**overrides: str | None) -> dict:
        return {
            "team_id": rng.choice([None, *team_ids]),
            "season": str(rng.randrange(2019, 2023)),
            "squad": "25",
            "age": "24.3",
            "foreigners": "3",
            "market_value": "40",
            "total_market_value": rng.choice(["0", "1000", "1000", "2500", None]),
        } | overrides

    scraped_fields = list(schemas.SCRAPED_MARKET_VALUES)[2:]
    rows = [
        make_row(**{field: text}) for field in scraped_fields for text in SCRAPED_VALUES
    ]
    rows += [make_row() for _ in range(80)]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]
