"""Tests for ratings and connected components against sequential references, across group sizes."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchside import schemas
from pitchside.operators import cleaning, groups, ratings
from pitchside.plans import inputs
from pitchside.plans.prediction import queries
from tests.support import assert_close, fixture, create_df, values

GAME_COLUMNS = (
    "league_id",
    "league_season",
    "league_round",
    "teams_home_id",
    "teams_away_id",
    "match_result",
)
HOME_SCORE_BY_RESULT = {0: 0.5, 1: 1.0, 2: 0.0}


def reference_elo(games: list[tuple]) -> list[tuple]:
    current_ratings = defaultdict(lambda: 1500.0)
    rows = []
    for (league, *period), period_games in itertools.groupby(
        games, key=lambda game: game[:3]
    ):
        deltas = Counter()
        for *_, home, away, result in period_games:
            expected_score = 1 / (
                1
                + 10
                ** (
                    (current_ratings[league, away] - current_ratings[league, home])
                    / 400
                )
            )
            deltas[home] += 20 * (HOME_SCORE_BY_RESULT[result] - expected_score)
            deltas[away] -= 20 * (HOME_SCORE_BY_RESULT[result] - expected_score)
        for team, delta in deltas.items():
            rows.append(
                (
                    league,
                    *period,
                    team,
                    current_ratings[league, team],
                    current_ratings[league, team] + delta,
                )
            )
            current_ratings[league, team] += delta
    return rows


def reference_strengths(games: list[tuple]) -> list[tuple]:
    rows = []
    for season_key, season_games in itertools.groupby(games, key=lambda game: game[:2]):
        results = [game[3:] for game in season_games]
        teams = sorted({team for game in results for team in game[:2]})
        match_counts, win_counts = np.zeros((2, len(teams), len(teams)))
        for home, away, result in results:
            home_idx = teams.index(home)
            away_idx = teams.index(away)
            match_counts[home_idx, away_idx] += 1
            match_counts[away_idx, home_idx] += 1
            win_counts[home_idx, away_idx] += result == 1
            win_counts[away_idx, home_idx] += result == 2
        mp, wins, losses = (
            match_counts.sum(axis=1),
            win_counts.sum(axis=1),
            win_counts.sum(axis=0),
        )
        strengths = np.linalg.solve(
            np.diag(2 + mp) - match_counts, 200 + 50 * (wins - losses)
        )
        rows += [
            (*season_key, *row)
            for row in zip(
                teams, mp, wins, losses, strengths, match_counts @ strengths / mp
            )
        ]
    return rows


@pytest.fixture(scope="module")
def matches_of_all_sizes(slicing_spark):
    """Return matches for a small league and a large one.

    The large league has a small and a large connected component, whose teams vary by season.
    """
    rng, raw_rows = random.Random(3), []
    for league, season, teams, num_rounds in [
        (1, 2021, [1, 2, 3, 4], 1),
        (2, 2021, [1, 2], 1),
        (2, 2021, [3, 4, 5, 6], 3),
        (2, 2022, [1, 2], 1),
        (2, 2023, [1, 3, 4, 7], 3),
        (2, 2023, [2, 6], 2),
    ]:
        for round_number, _ in itertools.product(range(1, num_rounds + 1), range(3)):
            score = rng.choice(["1:0", "0:0", "0:2"])
            row = fixture(len(raw_rows), round_number, *rng.sample(teams, 2), score)
            raw_rows.append(row | {"league_id": league, "league_season": season})
    return cleaning.clean_matches(
        create_df(slicing_spark, schemas.RAW_FIXTURES, raw_rows)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_ratings_match_reference_for_normal_sized_leagues(spark, folders, tables):
    source_dir = folders[tables]
    games = values(inputs.matches(spark, source_dir), *GAME_COLUMNS)
    assert_close(
        values(queries.team_ratings_by_round(spark, source_dir)), reference_elo(games)
    )
    assert_close(
        values(queries.opponent_adjusted_strength(spark, source_dir)),
        reference_strengths(games),
    )


def test_elo_matches_reference_for_oversized_leagues_and_groups(matches_of_all_sizes):
    expected = reference_elo(values(matches_of_all_sizes, *GAME_COLUMNS))
    assert_close(values(ratings.compute_elo_ratings(matches_of_all_sizes)), expected)


def test_strengths_match_reference_for_oversized_leagues_and_groups(
    matches_of_all_sizes,
):
    expected = reference_strengths(values(matches_of_all_sizes, *GAME_COLUMNS))
    assert_close(
        values(ratings.compute_opponent_adjusted_strength(matches_of_all_sizes)),
        expected,
    )


@pytest.mark.parametrize(
    ("session", "length"), [("spark", 5000), ("slicing_spark", 30)]
)
def test_chain_of_any_length_is_one_connected_component(request, session, length):
    teams = random.Random(5).sample(range(-length, length), length)
    chains = [teams[: length // 3], teams[length // 3 :]]
    edges = [
        {"league_id": 1, "season": 2022, "home": home, "away": away}
        for chain in chains
        for home, away in itertools.pairwise(chain)
    ]
    schema = schemas.LEAGUE_SEASON | {"home": "bigint", "away": "bigint"}

    components_df = groups.find_connected_components(
        create_df(request.getfixturevalue(session), schema, edges)
    )

    expected = sorted(
        (team, min(chain), len(chain)) for chain in chains for team in chain
    )
    assert values(components_df, "team_id", "group_id", "group_size") == expected
