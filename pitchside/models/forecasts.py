"""Forecast draw probability, outcome probabilities and expected goals from pre-match features.

The models are linear in a few features and are fitted with Spark ML, which only collects
aggregates sized by the feature count. Team rates are shrunk towards a prior so that early-season
matches do not produce extreme values. Scores are never modified: outliers have little effect
because the features saturate smoothly and the goals model downweights them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pitchside.functions.scores import AWAY_WIN, DRAW, HOME_WIN

# Smoothing prior: every team gets this many pseudo-matches at the typical rates.
PRIOR_MATCHES = 10
TYPICAL_GOALS = 1.3
TYPICAL_POINTS = 1.4
TYPICAL_DRAWS = 0.25
# L2 penalty, divided by the training row count: stabilizes small leagues, negligible on large ones.
REGULARIZATION_ROWS = 40.0
TOLERANCE = 1e-4
MIN_PROBABILITY = 1e-6
# Goal count at which the sample weight drops to 0.5; the weight decays towards zero above it.
HALF_WEIGHT_GOALS = 20

_OPPOSITE_SIDE = {"home": "away", "away": "home"}


def _form_sql(side: str, stat: str, prior_rate: float) -> str:
    """Return SQL for a team's smoothed per-match rate, bounded and log-like near the prior."""
    rate = f"(({side}_{stat} + {PRIOR_MATCHES * prior_rate}D) / ({side}_mp + {PRIOR_MATCHES}))"
    return f"(2 * ({rate} - {prior_rate}D) / (abs({rate}) + {prior_rate}D))"


def _goal_rate_sql(side: str, stat: str) -> str:
    return _form_sql(side, stat, TYPICAL_GOALS)


def _market_value_gap_sql(side: str) -> str:
    return f"coalesce(log1p({side}_market_value) - log1p({_OPPOSITE_SIDE[side]}_market_value), 0)"


def _scoring_rate_sql(side: str) -> str:
    return (
        f"({_goal_rate_sql(side, 'gf')} + {_goal_rate_sql(_OPPOSITE_SIDE[side], 'ga')})"
    )


def _build_match_features() -> Column:
    form_gap = f"({_scoring_rate_sql('home')} - {_scoring_rate_sql('away')})"
    value_gap = _market_value_gap_sql("home")
    return _assemble_vector(
        form_gap,
        value_gap,
        f"pow({form_gap} + {value_gap} / 2, 2)",
        f"{_scoring_rate_sql('home')} + {_scoring_rate_sql('away')}",
        f"{_form_sql('home', 'pts', TYPICAL_POINTS)} - {_form_sql('away', 'pts', TYPICAL_POINTS)}",
        f"{_form_sql('home', 'draws', TYPICAL_DRAWS)} + {_form_sql('away', 'draws', TYPICAL_DRAWS)}",
        "log1p(home_no_draw_series) + log1p(away_no_draw_series)",
    )


def _build_side_features(side: str) -> Column:
    opponent = _OPPOSITE_SIDE[side]
    rates = [
        _goal_rate_sql(team, stat) for team in (side, opponent) for stat in ("gf", "ga")
    ]
    return _assemble_vector(
        "1" if side == "home" else "0", _market_value_gap_sql(side), *rates
    )


def _assemble_vector(*feature_exprs: str) -> Column:
    return array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("features")


def _predict_class_probabilities(
    model: Model, features: DataFrame, classes: dict[str, int]
) -> DataFrame:
    """Add a probability column per class, smoothed so even classes unseen in training are not 0."""
    scored = model.transform(features.withColumn("features", _build_match_features()))
    scale = 1 - len(classes) * MIN_PROBABILITY
    return scored.withColumn("chances", vector_to_array("probability")).selectExpr(
        *features.columns,
        *[
            f"{MIN_PROBABILITY}D + {scale}D * coalesce(get(chances, {label}), 0) AS {name}"
            for name, label in classes.items()
        ],
    )


class Forecast(ABC):
    """Base class defining a forecast's training data, estimator, predictions and error metric."""

    name: str
    model_type: type[MLReadable]
    error_name: str
    #: Maps each prediction column to the SQL for its actual value, whose mean is the baseline.
    targets: dict[str, str]
    #: SQL expressions for the forecast's per-fixture output columns.
    shown: tuple[str, ...]

    def fit(self, played_fixtures: DataFrame, num_rows: int) -> Model:
        """Fit the model on played fixtures, scaling regularization by their row count."""
        return self.estimator(REGULARIZATION_ROWS / num_rows).fit(
            self.examples(played_fixtures)
        )

    @abstractmethod
    def examples(self, played_fixtures: DataFrame) -> DataFrame:
        """Build training rows with ``features`` and ``label`` columns."""

    @abstractmethod
    def estimator(self, reg_param: float) -> Estimator:
        """Create the unfitted estimator."""

    @abstractmethod
    def predict(self, model: Model, features: DataFrame) -> DataFrame:
        """Add the prediction columns listed in `targets`."""

    @abstractmethod
    def error(self) -> Column:
        """Return the per-row error for played fixtures, computed from the `targets` columns."""


class DrawForecast(Forecast):
    """Predicts draw probability with binomial logistic regression."""

    name = "draw"
    model_type = LogisticRegressionModel
    error_name = "log_loss"
    targets = {"p_draw": f"double(match_result = {DRAW})"}
    shown = (f"match_result = {DRAW} AS is_draw", "p_draw")

    def examples(self, played_fixtures: DataFrame) -> DataFrame:
        return played_fixtures.select(
            _build_match_features(), expr(self.targets["p_draw"]).alias("label")
        )

    def estimator(self, reg_param: float) -> Estimator:
        return LogisticRegression(family="binomial", regParam=reg_param, tol=TOLERANCE)

    def predict(self, model: Model, features: DataFrame) -> DataFrame:
        return _predict_class_probabilities(model, features, {"p_draw": 1})

    def error(self) -> Column:
        return expr(f"-ln(if(match_result = {DRAW}, p_draw, 1 - p_draw))")


class OutcomeForecast(Forecast):
    """Predicts draw, home win and away win probabilities with multinomial logistic regression."""

    _CLASSES = {"p_draw": DRAW, "p_home": HOME_WIN, "p_away": AWAY_WIN}
    _CHANCES = f"array({', '.join(_CLASSES)})"

    name = "outcome"
    model_type = LogisticRegressionModel
    error_name = "log_loss"
    targets = {
        name: f"double(match_result = {code})" for name, code in _CLASSES.items()
    }
    shown = (
        "match_result",
        *_CLASSES,
        f"int(array_position({_CHANCES}, array_max({_CHANCES})) - 1) AS predicted_result",
    )

    def examples(self, played_fixtures: DataFrame) -> DataFrame:
        return played_fixtures.select(
            _build_match_features(), col("match_result").alias("label")
        )

    def estimator(self, reg_param: float) -> Estimator:
        return LogisticRegression(
            family="multinomial", regParam=reg_param, tol=TOLERANCE
        )

    def predict(self, model: Model, features: DataFrame) -> DataFrame:
        return _predict_class_probabilities(model, features, self._CLASSES)

    def error(self) -> Column:
        return expr(f"-ln({self._CHANCES}[match_result])")


class GoalsForecast(Forecast):
    """Predicts each side's expected goals with a single Poisson regression fitted on both sides."""

    name = "goals"
    model_type = GeneralizedLinearRegressionModel
    error_name = "squared_error"
    targets = {f"expected_{side}": f"goals_{side}" for side in _OPPOSITE_SIDE}
    shown = (*targets.values(), *targets)

    def examples(self, played_fixtures: DataFrame) -> DataFrame:
        home, away = (
            played_fixtures.select(
                _build_side_features(side), col(f"goals_{side}").alias("label")
            )
            for side in _OPPOSITE_SIDE
        )
        weight = 1 / (1 + (col("label") / HALF_WEIGHT_GOALS) ** 4)
        # Drop negative labels, which are not valid counts for Poisson regression.
        return home.unionByName(away).where("label >= 0").withColumn("weight", weight)

    def estimator(self, reg_param: float) -> Estimator:
        return GeneralizedLinearRegression(
            family="poisson", regParam=reg_param, tol=TOLERANCE, weightCol="weight"
        )

    def predict(self, model: Model, features: DataFrame) -> DataFrame:
        for side in _OPPOSITE_SIDE:
            scored = model.transform(
                features.withColumn("features", _build_side_features(side))
            )
            features = scored.drop("features").withColumnRenamed(
                "prediction", f"expected_{side}"
            )
        return features

    def error(self) -> Column:
        home_error, away_error = (
            col(predicted) - col(actual) for predicted, actual in self.targets.items()
        )
        return (home_error**2 + away_error**2) / 2
