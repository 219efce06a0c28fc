"""Tests for in-progress season forecasts: title probabilities and the weekly forecast log."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from pitchside.jobs import forecast_log
from pitchside.models import title_race
from pitchside.plans import inputs
from pitchside.plans.prediction import queries
from pitchside.plans.sql_definitions import load_definitions
from pitchside.sources.store import Store
from pitchside.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    fixture,
    values,
    write_sources,
)

NOT_STARTED = {"fixture_status_short": "NS"}


def compute_exact_probabilities(
    points: dict, ratings: dict, games: list, p_draw: float
) -> tuple:
    def get_outcomes(home: int, away: int) -> list[tuple[float, dict]]:
        expected_score = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        win_outcomes = [
            ((1 - p_draw) * expected_score, {home: 3}),
            ((1 - p_draw) * (1 - expected_score), {away: 3}),
        ]
        return [(p_draw, {home: 1, away: 1}), *win_outcomes]

    p_first, p_last = Counter(), Counter()
    for scenario in itertools.product(*(get_outcomes(*game) for game in games)):
        final_points = {
            t: pts + sum(awarded.get(t, 0) for _, awarded in scenario)
            for t, pts in points.items()
        }
        for probabilities, agg_func in ((p_first, max), (p_last, min)):
            tied_teams = [
                team
                for team in final_points
                if final_points[team] == agg_func(final_points.values())
            ]
            probabilities.update(
                dict.fromkeys(
                    tied_teams, math.prod(p for p, _ in scenario) / len(tied_teams)
                )
            )
    return p_first, p_last


@pytest.mark.parametrize("teams_per_slice", [200, 1])
def test_simulated_title_probabilities_match_exact_enumeration(
    spark, tmp_path, monkeypatch, teams_per_slice
):
    monkeypatch.setattr(title_race, "TEAMS_PER_SLICE", teams_per_slice)
    remaining_games = [(1, 3), (4, 1), (3, 4)]
    raw_rows = [
        fixture(1, 1, 1, 2, "1:0"),
        fixture(2, 1, 3, 4, "0:0"),
        fixture(3, 1, 8, 9, "2:0"),
    ]
    raw_rows += [
        fixture(10 + n, 2 + n, *game, **NOT_STARTED)
        for n, game in enumerate(remaining_games)
    ]
    raw_rows += [fixture(20, 5, 2, 1, fixture_status_short="CANC")]
    points = {1: 3, 2: 0, 3: 1, 4: 1}
    ratings = {1: 1510, 2: 1490, 3: 1500, 4: 1500}
    expected_first, expected_last = compute_exact_probabilities(
        points, ratings, remaining_games, p_draw=1 / 3
    )

    probabilities_df = queries.title_chances(
        spark, write_sources(tmp_path, {"raw_fixtures": raw_rows})
    )

    teams, p_first, p_last = zip(
        *values(probabilities_df, "team_id", "p_first", "p_last")
    )
    assert teams == (1, 2, 3, 4) and p_first[1] == 0 and p_last[0] == 0
    assert (sum(p_first), sum(p_last)) == pytest.approx((1, 1))
    assert p_first == pytest.approx([expected_first[team] for team in teams], abs=0.02)
    assert p_last == pytest.approx([expected_last[team] for team in teams], abs=0.02)


def test_forecast_log_pairs_upcoming_fixtures_with_first_subsequent_result(
    spark, folders, tmp_path
):
    source_dir = folders["sample"]
    log_df = queries.weekly_forecast_log(spark, source_dir, output_dir=str(tmp_path))

    assert_same_rows(
        log_df.select("fixture_id", "pulled_at", "home_pts", "match_result").toArrow(),
        connect_duckdb(source_dir),
        f"""WITH pulled AS ({load_definitions()["parsed_fixtures"]})
            SELECT fixture_id, pulled_at,
                (SELECT coalesce(sum(CASE WHEN m.result = 0 THEN 1
                    WHEN (m.result = 1) = (m.teams_home_id = f.teams_home_id) THEN 3 END), 0)
                 FROM pulled m
                 WHERE m.is_match AND m.league_id = f.league_id AND m.season = f.season
                    AND m.pulled_at = f.pulled_at AND m.kickoff < f.kickoff
                    AND f.teams_home_id IN (m.teams_home_id, m.teams_away_id))::BIGINT AS home_pts,
                (SELECT arg_min(m.result, m.pulled_at) FROM pulled m
                 WHERE m.is_match AND m.fixture_id = f.fixture_id AND m.pulled_at > f.pulled_at)
                    AS match_result
            FROM pulled f
            WHERE is_scheduled AND NOT is_match AND NOT is_history
                AND kickoff > pulled_at AND kickoff <= pulled_at + INTERVAL 7 DAYS""",
    )
    rows_before_rerun = values(log_df)
    assert (
        rows_before_rerun
        and log_df.where("abs(p_draw + p_home + p_away - 1) > 1e-9").isEmpty()
    )

    store = Store(spark, str(tmp_path / "store"))
    model_dir = str(tmp_path / "model")
    pulls_df = read_table(spark, source_dir, "weekly_pulls")
    forecast_log.log_forecasts(
        store, pulls_df, inputs.squad_values(spark, source_dir), model_dir
    )
    assert (
        values(store.read(forecast_log.FORECAST_LOG).drop("settled_at"))
        == rows_before_rerun
    )
    assert forecast_log.evaluate_log(store, model_dir).held_out_rows > 0
