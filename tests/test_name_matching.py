"""Tests for fuzzy club name matching against a brute-force search, on synthetic names and typos."""

from __future__ import annotations

import random

import pytest

from pitchside import schemas
from pitchside.operators import name_matching
from tests.support import create_df, values

TEAM_NAMES_SCHEMA = {"league_id": "bigint"} | schemas.TEAMS


def run_name_matching(
    spark, clubs: list[str | None], teams: list[str], **options
) -> list[tuple]:
    club_rows = [
        {"club_id": n, "league_id": 1, "club_name": name}
        for n, name in enumerate(clubs)
    ]
    team_rows = [
        {"team_id": n, "league_id": 1, "team_name": name}
        for n, name in enumerate(teams)
    ]
    matched_df = name_matching.match_club_names(
        create_df(spark, schemas.SCRAPED_CLUBS, club_rows),
        create_df(spark, TEAM_NAMES_SCHEMA, team_rows),
        **options,
    )
    return [row[1:] for row in values(matched_df, "club_id", "team_id", "similarity")]


def brute_force_best_match(club: str, teams: list[str], min_similarity: float) -> tuple:
    def trigrams(name: str) -> set[str]:
        return {word[i : i + 3] for word in name.split() for i in range(len(word) - 2)}

    scores = [
        len(trigrams(club) & trigrams(team)) / len(trigrams(club) | trigrams(team))
        for team in teams
    ]
    return (
        (scores.index(max(scores)), max(scores))
        if max(scores) >= min_similarity
        else (None, None)
    )


def test_matching_ignores_case_accents_whitespace_and_word_order(spark):
    clubs = ["  malaga ATLETICO ", "Atlético-Málaga", "фк зенит", "FC", "", None]
    matched = run_name_matching(
        spark, clubs, ["FC", "Atlético Málaga", "Зенит", "Málaga Atlético"]
    )
    assert matched == [(1, 1.0), (1, 1.0), (2, 1.0), *[(None, None)] * 3]


@pytest.mark.parametrize("least", [0.3, 0.5])
def test_blocking_never_misses_best_match(spark, monkeypatch, least):
    monkeypatch.setattr(name_matching, "BLOCK_PART_SIZE", 3)
    rng = random.Random(11)

    def generate_name() -> str:
        town = "".join(
            rng.choices(["ka", "lo", "mir", "dorn", "vik", "a"], k=rng.randint(3, 5))
        )
        return f"{town} {rng.choice(['united', 'united', 'wanderers', 'fc'])}"

    teams, clubs = [generate_name() for _ in range(250)], [
        generate_name() for _ in range(250)
    ]
    clubs += [team[:2] + "x" + team[3:] for team in teams[:50]]

    expected = [brute_force_best_match(club, teams, least) for club in clubs]
    assert run_name_matching(spark, clubs, teams, min_similarity=least) == expected
