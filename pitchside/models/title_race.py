"""Estimate each team's probability of finishing an ongoing season first or last in its group.

Teams are ranked on points in a Monte Carlo simulation of the open fixtures. Sampling is seeded by
fixture id, so both teams see the same outcomes even in different tasks. This lets a large group be
split into slices of teams: each slice computes its maximum and minimum points per trial, and these
are merged across the group and replicated back to every slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from pitchside.functions import in_task, season_trials
from pitchside.functions.scores import DRAW, POINTS_FOR_WIN
from pitchside.operators import groups, ratings
from pitchside.operators.cleaning import played
from pitchside.operators.groups import GROUP_KEY
from pitchside.operators.sides import SIDE_CONDITIONS, explode_team_sides
from pitchside.operators.skew import materialize_if_large
from pitchside.schemas import TEAM_KEY, TEAM_SEASON_KEY
from pitchside.sources.scratch import materialize

TEAMS_PER_SLICE = 200

_GROUP_KEYS_SCHEMA = "league_id bigint, season int, group_id bigint"
_EXTREMES_SCHEMA = f"{_GROUP_KEYS_SCHEMA}, slices bigint, extremes binary"


def simulate_title_probabilities(
    fixtures: DataFrame, open_fixture_ids: DataFrame
) -> DataFrame:
    """Estimate ``p_first`` and ``p_last`` for the teams in every group with an open fixture.

    Teams tied on points share the position equally.
    """
    fixtures = materialize(fixtures)
    matches = played(fixtures)
    open_fixtures = fixtures.where("match_result IS NULL").join(
        open_fixture_ids, "fixture_id", "semi"
    )
    open_team_fixtures = explode_team_sides(
        _with_outcome_probabilities(open_fixtures, matches), "p_draw", "p_home"
    ).select(*TEAM_SEASON_KEY, "fixture_id", "is_home", "p_draw", "p_home")
    points = expr(f"sum(if(gf > ga, {POINTS_FOR_WIN}, int(gf = ga))) AS pts")
    teams = materialize(
        groups.find_connected_components(groups.build_fixture_edges(fixtures))
    )
    simulation_input = materialize(
        teams.join(
            explode_team_sides(matches).groupBy(*TEAM_SEASON_KEY).agg(points),
            list(TEAM_SEASON_KEY),
            "left",
        )
        .join(open_team_fixtures, list(TEAM_SEASON_KEY), "left")
        .withColumn("slices", ceil(col("group_size") / TEAMS_PER_SLICE))
        .withColumn("slice", pmod(xxhash64("team_id"), "slices"))
        .fillna({"pts": 0})
    )
    active_groups = materialize_if_large(
        simulation_input.where("fixture_id IS NOT NULL").select(*GROUP_KEY).distinct()
    )
    by_slice = simulation_input.join(
        active_groups, list(GROUP_KEY), "left_semi"
    ).groupBy(*GROUP_KEY, "slice")

    slice_extremes = by_slice.applyInArrow(
        season_trials.slice_extremes, _EXTREMES_SCHEMA
    )
    group_extremes = materialize(
        slice_extremes.groupBy(*GROUP_KEY).applyInArrow(
            season_trials.merged, _EXTREMES_SCHEMA
        )
    )
    replicated_extremes = group_extremes.withColumn(
        "slice", expr("explode(sequence(0L, slices - 1))")
    )
    return by_slice.cogroup(
        replicated_extremes.groupBy(*GROUP_KEY, "slice")
    ).applyInArrow(
        season_trials.place_chances,
        f"{_GROUP_KEYS_SCHEMA}, team_id bigint, p_first double, p_last double",
    )


def _with_outcome_probabilities(
    open_fixtures: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add ``p_draw`` (the league draw rate) and ``p_home`` (the remainder split by latest Elo)."""
    latest_rating = max_by("rating_after", struct("season", "round"))
    elo_ratings = materialize_if_large(
        ratings.compute_elo_ratings(matches).groupBy(*TEAM_KEY).agg(latest_rating)
    )
    for side in SIDE_CONDITIONS:
        side_ratings = elo_ratings.toDF(
            "league_id", f"teams_{side}_id", f"{side}_rating"
        )
        open_fixtures = open_fixtures.join(
            side_ratings, side_ratings.columns[:2], "left"
        )
    home_rating, away_rating = (
        coalesce(f"{side}_rating", lit(in_task.ELO_START)) for side in SIDE_CONDITIONS
    )
    expected_score = 1 / (1 + 10 ** ((away_rating - home_rating) / in_task.ELO_SCALE))
    draw_rates = matches.groupBy("league_id").agg(
        expr(f"avg(int(match_result = {DRAW})) AS p_draw")
    )
    return (
        open_fixtures.join(materialize_if_large(draw_rates), "league_id", "left")
        .fillna({"p_draw": 1 / 3})
        .withColumn("p_home", (1 - col("p_draw")) * expected_score)
    )
