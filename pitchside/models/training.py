"""Train a forecast on earlier seasons, save it with its metrics, and run batch predictions."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from pitchside.models.forecasts import Forecast
from pitchside.schemas import SEASON_KEY
from pitchside.session import run_concurrently
from pitchside.sources import files
from pitchside.sources.versions import Version, get_latest_version, new_version

_MODEL_FOLDER = "model"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Mean errors of a model and its training-mean baseline on played holdout fixtures.

    Both errors are None if no holdout fixture has been played.
    """

    forecast: str
    error_name: str
    training_rows: int
    held_out_rows: int
    model_error: float | None
    baseline_error: float | None
    baseline: dict[str, float]


def train(
    forecast: Forecast, features: DataFrame, holdout_start: int, path: str
) -> Evaluation:
    """Train on the seasons before ``holdout_start`` and replace the model saved at ``path``.

    ``features`` is scanned several times, so pass a materialized table.
    """
    spark = features.sparkSession
    played = features.where("match_result IS NOT NULL")
    is_holdout = col("season") >= holdout_start
    train_df = played.where(~is_holdout)
    holdout_df = played.where(is_holdout)
    mean_exprs = [f"avg({label}) AS {name}" for name, label in forecast.targets.items()]
    baseline = train_df.selectExpr("count(*) AS rows", *mean_exprs).first().asDict()
    row_count = baseline.pop("rows")
    if not row_count:
        raise ValueError(
            f"there is no played match before season {holdout_start} to learn from"
        )

    with new_version(spark, path) as version:
        model_path = files.join(version.folder, _MODEL_FOLDER)
        forecast.fit(train_df, row_count).save(model_path)
        predictions = forecast.predict(forecast.model_type.load(model_path), holdout_df)
        evaluation = evaluate(forecast, predictions, row_count, baseline)
        version.details.update(asdict(evaluation))
    _log.info("saved a model at %s: %s", path, evaluation)
    return evaluation


def evaluate(
    forecast: Forecast,
    predictions: DataFrame,
    training_rows: int,
    baseline: dict[str, float],
) -> Evaluation:
    """Compute the mean error of the predictions and of a constant baseline on played fixtures."""
    baseline_df = predictions.withColumns(
        {name: lit(mean) for name, mean in baseline.items()}
    )
    (row_count, model_error), (_, baseline_error) = run_concurrently(
        predictions.sparkSession,
        lambda: _compute_mean_error(forecast, predictions),
        lambda: _compute_mean_error(forecast, baseline_df),
    )
    errors = (model_error, baseline_error)
    return Evaluation(
        forecast.name, forecast.error_name, training_rows, row_count, *errors, baseline
    )


def predict(
    forecast: Forecast, features: DataFrame, path: str, *extra_columns: str
) -> DataFrame:
    """Score fixtures with the model saved at ``path``, passing ``extra_columns`` through."""
    predictions = forecast.predict(
        _load(features.sparkSession, forecast, path), features
    )
    return predictions.selectExpr(
        "fixture_id", *SEASON_KEY, *forecast.shown, *extra_columns
    )


def load_evaluation(spark: SparkSession, path: str) -> Evaluation:
    """Load the evaluation metrics of the model saved at ``path``."""
    return Evaluation(**_get_saved_version(spark, path).details)


def _compute_mean_error(
    forecast: Forecast, predictions: DataFrame
) -> tuple[int, float | None]:
    return predictions.agg(count("*"), avg(forecast.error())).first()


def _get_saved_version(spark: SparkSession, path: str) -> Version:
    version = get_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model at {path}")
    return version


def _load(spark: SparkSession, forecast: Forecast, path: str) -> Model:
    version = _get_saved_version(spark, path)
    if version.details.get("forecast") != forecast.name:
        raise ValueError(f"{path} holds no {forecast.name} model")
    return forecast.model_type.load(files.join(version.folder, _MODEL_FOLDER))
