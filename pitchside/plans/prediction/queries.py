"""Pre-match features, team ratings, forecasts and playing profiles."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchside.functions.scores import GOAL_COLUMNS
from pitchside.jobs import forecast_log
from pitchside.models import outlook, profiles, title_race, training
from pitchside.models.forecasts import (
    DrawForecast,
    Forecast,
    GoalsForecast,
    OutcomeForecast,
)
from pitchside.operators import cleaning, features, pulls, ratings, team_stats
from pitchside.plans import inputs
from pitchside.sources import files
from pitchside.sources.store import Store
from pitchside.sources.tables import read_table
from pitchside.sources.versions import new_version, publish_table

# Models are trained on earlier seasons and predict this season onwards.
FIRST_FORECAST_SEASON = 2021

_log = logging.getLogger(__name__)


def pre_match_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both teams' pre-match features for each fixture, with the result as the label."""
    feature_table = _publish_features(
        spark, data_dir, inputs.resolve_output_folder(spark, output_dir)
    )
    return feature_table.drop(*GOAL_COLUMNS)


def team_ratings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating before and after every round it played in."""
    return ratings.compute_elo_ratings(inputs.matches(spark, data_dir))


def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by their results, adjusted for strength of schedule."""
    return ratings.compute_opponent_adjusted_strength(inputs.matches(spark, data_dir))


def draw_probability_model(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a draw probability model on streaks, form and squad values; score later fixtures."""
    return _run_forecast(spark, data_dir, DrawForecast(), first_season, output_dir)


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model of home win, draw and away win probabilities; score later fixtures."""
    return _run_forecast(spark, data_dir, OutcomeForecast(), first_season, output_dir)


def expected_goals_model(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model of home and away expected goals; score later fixtures."""
    return _run_forecast(spark, data_dir, GoalsForecast(), first_season, output_dir)


def exact_score_forecast(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each forecast fixture's most likely score, its probability and the actual score."""
    return outlook.predict_most_likely_scores(
        expected_goals_model(spark, data_dir, first_season, output_dir)
    )


def season_projection(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Project each team's final points for seasons with remaining fixtures."""
    team_columns = ("team_home_id", "team_away_id")
    predictions = _run_forecast(
        spark, data_dir, OutcomeForecast(), first_season, output_dir, *team_columns
    )
    open_fixture_ids = cleaning.get_open_fixture_ids(
        read_table(spark, data_dir, "raw_fixtures")
    )
    return outlook.project_points(predictions, open_fixture_ids)


def draw_forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare predicted draw probabilities with observed draw rates per probability bucket."""
    predictions = draw_probability_model(spark, data_dir, first_season, output_dir)
    return outlook.compute_draw_calibration(predictions)


def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing with the most or fewest points in its group.

    Only seasons in progress are simulated.
    """
    open_fixture_ids = cleaning.get_open_fixture_ids(
        read_table(spark, data_dir, "raw_fixtures")
    )
    return title_race.simulate_title_probabilities(
        inputs.fixtures(spark, data_dir), open_fixture_ids
    )


def weekly_forecast_log(
    spark: SparkSession,
    data_dir: str,
    first_season: int = FIRST_FORECAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Log forecasts for the week after each pull, and settle them with results from later pulls.

    Pulls are processed in two batches: the earlier pulls, then those from the last week.
    """
    folder = inputs.resolve_output_folder(spark, output_dir)
    store = Store(spark, files.join(folder, "store"))
    model_path = files.join(folder, "model")
    feature_table = _publish_features(spark, data_dir, folder)
    training.train(OutcomeForecast(), feature_table, first_season, model_path)
    for batch in pulls.split_last_week_pulls(
        read_table(spark, data_dir, "weekly_pulls")
    ):
        forecast_log.log_forecasts(
            store, batch, inputs.squad_values(spark, data_dir), model_path
        )
    evaluation = forecast_log.evaluate_log(store, model_path)
    with new_version(spark, files.join(folder, "evaluation")) as report:
        report.details.update(asdict(evaluation))
    _log.info("settled forecasts: %s", evaluation)
    return store.read(forecast_log.FORECAST_LOG).drop("settled_at")


def team_draw_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster team seasons into five playing profiles by draws, no-draw streaks and goals."""
    performance = team_stats.draw_performance(inputs.matches(spark, data_dir))
    return profiles.cluster_teams(
        performance, inputs.resolve_output_folder(spark, output_dir)
    )


def _publish_features(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    fixtures = inputs.fixtures(spark, data_dir)
    squad_values = inputs.squad_values(spark, data_dir)
    feature_table = features.build_pre_match_features(fixtures, squad_values)
    return publish_table(feature_table, files.join(folder, "features"))


def _run_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast: Forecast,
    first_season: int,
    output_dir: str | None,
    *extra_columns: str,
) -> DataFrame:
    folder = inputs.resolve_output_folder(spark, output_dir)
    feature_table = _publish_features(spark, data_dir, folder)
    model_path = files.join(folder, f"{forecast.name}_model")
    training.train(forecast, feature_table, first_season, model_path)
    scoring_features = feature_table.where(col("season") >= first_season)
    return training.predict(forecast, scoring_features, model_path, *extra_columns)
