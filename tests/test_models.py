"""Tests for forecast error on held-out data and for team profile clustering."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitchside import schemas
from pitchside.models import outlook, profiles, training
from pitchside.models.forecasts import DrawForecast, GoalsForecast, OutcomeForecast
from pitchside.operators import cleaning, standings
from pitchside.plans import inputs
from pitchside.plans.prediction import queries
from pitchside.sources.versions import read_published
from tests.support import assert_close, data_dir, create_df, values

FIGURES = list(profiles.PROFILE_FEATURES)


def load_training_matches(spark, scale: str):
    matches_df = inputs.matches(spark, data_dir(scale))
    train_df = matches_df.where(col("league_season") < queries.FIRST_FORECAST_SEASON)
    return train_df.select("match_result", "goals_home", "goals_away").toPandas()


@pytest.mark.parametrize(
    ("scale", "most_loss", "least_area"),
    [("sf0.001", 1.05, 0), ("sf0.01", 1.005, 0.51), ("sf0.1", 1, 0.53)],
)
def test_draw_forecast_log_loss_and_auc_against_baseline(
    spark, tmp_path, scale, most_loss, least_area
):
    forecast_df = queries.draw_probability_model(
        spark, data_dir(scale), output_dir=str(tmp_path)
    )
    predictions = forecast_df.toPandas()
    draw_rate = (load_training_matches(spark, scale).match_result == 0).mean()
    played = predictions.dropna()
    is_draw = played.is_draw.astype(bool)

    log_loss = -np.log(np.where(is_draw, played.p_draw, 1 - played.p_draw)).mean()
    baseline_loss = -np.log(np.where(is_draw, draw_rate, 1 - draw_rate)).mean()
    auc = (played.p_draw.rank()[is_draw].mean() - (is_draw.sum() + 1) / 2) / (
        ~is_draw
    ).sum()
    evaluation = training.load_evaluation(spark, str(tmp_path / "draw_model"))

    assert (
        len(played) < len(predictions)
        and predictions.p_draw.between(0, 1, "neither").all()
    )
    assert log_loss < most_loss * baseline_loss and auc >= least_area
    assert (evaluation.model_error, evaluation.baseline_error) == pytest.approx(
        (log_loss, baseline_loss)
    )


@pytest.mark.parametrize(("scale", "most_loss"), [("sf0.001", 1.05), ("sf0.01", 0.99)])
def test_outcome_forecast_log_loss_against_class_prior_baseline(
    spark, scale, most_loss
):
    predictions = queries.match_outcome_model(spark, data_dir(scale)).toPandas()
    class_priors = load_training_matches(spark, scale).match_result.value_counts(
        normalize=True
    )
    probabilities = predictions[["p_draw", "p_home", "p_away"]].to_numpy()
    labels = predictions.match_result.dropna().astype(int)

    log_loss = -np.log(probabilities[labels.index, labels]).mean()
    baseline_loss = -np.log(class_priors[labels]).mean()

    assert (probabilities > 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-9
    )
    assert (predictions.predicted_result == probabilities.argmax(axis=1)).all()
    assert log_loss <= most_loss * baseline_loss


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.001", 1.05), ("sf0.01", 0.98)])
def test_goals_forecast_mse_against_training_mean_baseline(spark, scale, most_error):
    predictions = queries.expected_goals_model(spark, data_dir(scale)).toPandas()
    label_cols = ["goals_home", "goals_away"]
    prediction_cols = ["expected_home", "expected_away"]
    played = predictions.dropna()
    train_means = load_training_matches(spark, scale)[label_cols].mean()

    mse = np.square(
        played[label_cols].to_numpy() - played[prediction_cols].to_numpy()
    ).mean()
    baseline_mse = np.square(played[label_cols] - train_means).to_numpy().mean()

    assert np.isfinite(predictions[prediction_cols]).all(axis=None) and (
        predictions[prediction_cols] > 0
    ).all(axis=None)
    assert mse <= most_error * baseline_mse


@pytest.mark.parametrize(
    ("query", "forecast", "below"),
    [
        (queries.draw_probability_model, ["p_draw"], 1),
        (queries.match_outcome_model, ["p_draw", "p_home", "p_away"], 1),
        (queries.expected_goals_model, ["expected_home", "expected_away"], 100),
        (queries.exact_score_forecast, ["p_score"], 1),
    ],
)
def test_forecasts_stay_in_range_with_outliers_and_nulls(
    spark, folders, query, forecast, below
):
    holdout_df = inputs.fixtures(spark, folders["awkward"]).where(
        "league_season >= 2021"
    )
    predictions_df = query(spark, folders["awkward"])

    assert values(predictions_df, "fixture_id") == values(holdout_df, "fixture_id")
    assert all(
        0 < value < below for row in values(predictions_df, *forecast) for value in row
    )


def test_predicted_score_maximizes_poisson_probability(spark):
    rates = [0.2, 0.99, 1.5, 3.7, 24.1]
    schema = schemas.FACT_RESULTS | {
        "expected_home": "double",
        "expected_away": "double",
    }
    rows = [
        {"fixture_id": fixture_id, "expected_home": home, "expected_away": away}
        for fixture_id, (home, away) in enumerate(itertools.product(rates, repeat=2))
    ]

    def poisson_pmf(rate: float, goals: int) -> float:
        return rate**goals * math.exp(-rate) / math.factorial(goals)

    def find_most_likely_score(row: dict) -> tuple:
        return max(
            (
                poisson_pmf(row["expected_home"], h)
                * poisson_pmf(row["expected_away"], a),
                f"{h}:{a}",
            )
            for h, a in itertools.product(range(40), repeat=2)
        )

    forecast_df = outlook.predict_most_likely_scores(create_df(spark, schema, rows))
    expected = [(row["fixture_id"], *find_most_likely_score(row)) for row in rows]
    assert_close(
        values(forecast_df, "fixture_id", "p_score", "likeliest_score"), expected
    )


def test_forecast_probabilities_are_calibrated(spark):
    scores = queries.exact_score_forecast(spark, data_dir("sf0.01")).toPandas().dropna()
    bins = queries.draw_forecast_calibration(spark, data_dir("sf0.01")).toPandas()

    hit_rate = (scores.likeliest_score == scores.actual_score).mean()
    assert hit_rate == pytest.approx(scores.p_score.mean(), abs=0.02)
    assert bins.matches.sum() == len(scores)
    assert (
        np.average((bins.draw_share - bins.mean_p_draw).abs(), weights=bins.matches)
        < 0.03
    )


def test_season_projection_starts_from_league_table(spark, folders):
    columns = (*schemas.TEAM_SEASON_KEY, "mp", "pts")
    league_table_df = standings.league_table(
        inputs.matches(spark, folders["sample"])
    ).where("season >= 2021")

    projection_df = queries.season_projection(spark, folders["sample"])

    teams = projection_df.toPandas()
    assert values(projection_df.where("mp > 0"), *columns) == values(
        league_table_df, *columns
    )
    assert teams.unplayed.any()
    assert (
        (teams.projected_pts - teams.pts)
        .between(0.2 * teams.unplayed, 3 * teams.unplayed)
        .all()
    )


def test_only_open_fixtures_add_expected_points(spark):
    statuses = {1: "FT", 2: "CANC", 3: "FT", 4: "NS"}
    raw_rows = [
        {"fixture_id": n, "fixture_status_short": status}
        for n, status in statuses.items()
    ]
    probabilities = {"p_draw": 0.25, "p_home": 0.5, "p_away": 0.25}
    common_fields = {
        "league_id": 1,
        "team_home_id": 1,
        "team_away_id": 2,
    } | probabilities
    outcomes = [
        {"fixture_id": n, "season": season, "match_result": result} | common_fields
        for n, season, result in [
            (1, 2021, 1),
            (2, 2021, None),
            (3, 2021, None),
            (4, 2022, None),
        ]
    ]
    projection_df = outlook.project_points(
        create_df(
            spark,
            schemas.FACT_RESULTS | dict.fromkeys(probabilities, "double"),
            outcomes,
        ),
        cleaning.get_open_fixture_ids(
            create_df(spark, schemas.RAW_FIXTURES, raw_rows * 2)
        ),
    )
    assert values(projection_df.drop("league_id")) == [
        (2021, 1, 1, 0, 2, 3, 3.0),
        (2021, 2, 1, 0, 2, 0, 0.0),
        (2022, 1, 0, 1, 0, 0, 1.75),
        (2022, 2, 0, 1, 0, 0, 1.0),
    ]


@pytest.fixture(scope="module")
def features(spark, folders, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    queries.pre_match_features(spark, folders["sample"], str(output_dir))
    return read_published(spark, str(output_dir / "features"))


def test_class_missing_from_training_gets_nonzero_probability(features, tmp_path):
    training.train(
        OutcomeForecast(), features.where("match_result < 2"), 2021, str(tmp_path)
    )
    predictions_df = training.predict(OutcomeForecast(), features, str(tmp_path))
    assert 0 < predictions_df.agg(F.min("p_away")).first()[0] < 0.001


def test_predictions_have_no_label_leakage(features, tmp_path):
    training.train(GoalsForecast(), features, 2021, str(tmp_path))
    unlabeled_df = features.withColumns(
        dict.fromkeys(
            ["goals_home", "goals_away", "match_result"], lit(None).cast("int")
        )
    )
    with_labels, without_labels = (
        values(
            training.predict(GoalsForecast(), df, str(tmp_path)),
            "fixture_id",
            "expected_home",
        )
        for df in (features, unlabeled_df)
    )

    assert with_labels == without_labels
    with pytest.raises(ValueError, match="holds no draw model"):
        training.predict(DrawForecast(), features, str(tmp_path))


def test_train_rejects_empty_training_set(features, tmp_path):
    with pytest.raises(ValueError, match="no played match before"):
        training.train(DrawForecast(), features, 1900, str(tmp_path))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_are_compact_and_distances_are_from_centroids(
    spark, folders, tmp_path, tables
):
    teams = queries.team_draw_clusters(spark, folders[tables], str(tmp_path)).toPandas()
    standardized = (teams[FIGURES] - teams[FIGURES].mean()) / teams[FIGURES].std(ddof=0)
    by_cluster = standardized.groupby(teams.cluster_id)
    saved_profiles = profiles.load_profiles(spark, str(tmp_path))

    assert set(teams.cluster_id) == set(range(5))
    assert np.allclose(
        teams.distance,
        np.linalg.norm(standardized - by_cluster.transform("mean"), axis=1),
    )
    assert (
        np.square(teams.distance).sum()
        <= 0.6 * np.square(standardized).to_numpy().sum()
    )
    assert np.allclose(list(saved_profiles["centres"].values()), by_cluster.mean())
    assert saved_profiles["scaling"]["goals_mean"]["mean"] == pytest.approx(
        teams.goals_mean.mean()
    )


@pytest.mark.parametrize(
    ("differences", "clusters"),
    [([], 0), ([3, 3], 1), ([0, 1, 1], 2), ([0] * 300 + [1, 2, 3, 10**6], 5)],
)
def test_cluster_count_matches_distinct_point_count(
    spark, tmp_path, differences, clusters
):
    schema = schemas.LEAGUE_SEASON | dict.fromkeys(["team_id", *FIGURES], "bigint")
    rows = [
        dict.fromkeys(schema, 1) | {"goals_diff": difference}
        for difference in differences
    ]

    clustered_df = profiles.cluster_teams(create_df(spark, schema, rows), str(tmp_path))

    assignments = values(clustered_df.select("cluster_id", "goals_diff").distinct())
    assert len(assignments) == len(dict(assignments)) == clusters
    assert clustered_df.where("distance > 1e-9").isEmpty()
