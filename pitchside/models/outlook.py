"""Outputs derived from forecasts: most likely scores, projected standings and calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit

from pitchside.functions.scores import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    POINTS_FOR_WIN,
    format_score,
)
from pitchside.schemas import SEASON_KEY, TEAM_SEASON_KEY

CALIBRATION_BINS = 50


def predict_most_likely_scores(expected_goals: DataFrame) -> DataFrame:
    """Return each fixture's most likely score and its probability under a Poisson goal model."""

    def poisson_pmf(side: str) -> Column:
        rate = f"expected_{side}"
        goals = f"likeliest_{side}"
        log_factorial = (
            f"aggregate(sequence(1, greatest({goals}, 1)), 0D, (sum, n) -> sum + ln(n))"
        )
        return expr(f"exp({goals} * ln({rate}) - {rate} - {log_factorial})")

    modes = {
        f"likeliest_{side}": floor(f"expected_{side}") for side in ("home", "away")
    }
    return expected_goals.withColumns(modes).select(
        "fixture_id",
        *SEASON_KEY,
        format_score(*modes).alias("likeliest_score"),
        (poisson_pmf("home") * poisson_pmf("away")).alias("p_score"),
        format_score("goals_home", "goals_away").alias("actual_score"),
    )


def project_points(outcomes: DataFrame, open_fixture_ids: DataFrame) -> DataFrame:
    """Compute each team's current points and its expected total after its open fixtures.

    ``unplayed`` counts the open fixtures. Fixtures that will never have a result, such as
    cancelled ones, are counted as ``void`` and earn no points.
    """
    open_fixtures = open_fixture_ids.withColumn("is_open", lit(True))
    team_fixtures = outcomes.join(open_fixtures, "fixture_id", "left").selectExpr(
        "*",
        f"""stack(2, team_home_id, {HOME_WIN}, p_home, team_away_id, {AWAY_WIN}, p_away)
            AS (team_id, win, p_win)""",
    )
    earned_points = (
        f"if(match_result = win, {POINTS_FOR_WIN}, int(match_result = {DRAW}))"
    )
    expected_points = f"if(is_open, {POINTS_FOR_WIN} * p_win + p_draw, 0)"
    return team_fixtures.groupBy(*TEAM_SEASON_KEY).agg(
        expr("count(match_result) AS mp"),
        expr("count_if(match_result IS NULL AND is_open) AS unplayed"),
        expr("count_if(match_result IS NULL AND is_open IS NULL) AS void"),
        expr(f"coalesce(sum({earned_points}), 0) AS pts"),
        expr(f"sum(coalesce({earned_points}, {expected_points})) AS projected_pts"),
    )


def compute_draw_calibration(draw_predictions: DataFrame) -> DataFrame:
    """Group played fixtures into equal-width ``p_draw`` bins and compute the observed draw rate."""
    bin_start = floor(col("p_draw") * CALIBRATION_BINS) / CALIBRATION_BINS
    return (
        draw_predictions.where("is_draw IS NOT NULL")
        .groupBy(bin_start.alias("band_start"))
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(is_draw) AS draws"),
            expr("avg(p_draw) AS mean_p_draw"),
            expr("count_if(is_draw) / count(*) AS draw_share"),
        )
    )
