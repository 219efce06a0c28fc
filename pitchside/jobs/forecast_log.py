"""Point-in-time log of the forecasts made for each weekly pull, settled once results arrive.

Unlike a backtest, the log is free of look-ahead bias: each forecast uses a single pull, and its
probabilities are never updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from pitchside import schemas
from pitchside.models import training
from pitchside.models.forecasts import OutcomeForecast
from pitchside.operators import cleaning, features, merging
from pitchside.sources.scratch import materialize
from pitchside.sources.store import Store, Table, Transaction

HORIZON_HOURS = 168

_KEY_COLUMNS = ("fixture_id", "pulled_at")
_FEATURE_SCHEMA = dict.fromkeys(
    (
        *("team_home_id", "team_away_id"),
        *("home_pts", "home_no_draw_series", "away_pts", "away_no_draw_series"),
    ),
    "bigint",
)
FORECAST_LOG = Table(
    "log",
    "forecasts",
    schemas.LEAGUE_SEASON
    | schemas.PULLED_AT
    | {"fixture_id": "bigint", "fixture_date": "timestamp_ntz"}
    | _FEATURE_SCHEMA
    | dict.fromkeys(OutcomeForecast.targets, "double")
    | {"match_result": "int", "settled_at": "timestamp_ntz"},
    replaced_by=_KEY_COLUMNS,
    partitioned_by=("fixture_id",),
)


def log_forecasts(
    store: Store, pulls_df: DataFrame, squad_values_df: DataFrame, model_path: str
) -> None:
    """Forecast the week after each pull with a saved model, and settle forecasts with results.

    A forecast is settled by the earliest later pull that has a result. Reruns are idempotent.
    """
    with store.transaction() as transaction:
        fixtures_df = materialize(
            cleaning.build_schedule_with_results(pulls_df, per_pull=True)
        )
        upcoming_df = features.build_pre_match_features(
            fixtures_df, squad_values_df, per_pull=True
        ).where(
            f"""match_result IS NULL AND fixture_date > pulled_at
                AND fixture_date <= pulled_at + INTERVAL {HORIZON_HOURS} HOURS"""
        )
        new_df = merging.get_new_rows(
            transaction.read(FORECAST_LOG, near=fixtures_df), upcoming_df, _KEY_COLUMNS
        )
        extra_columns = (
            "pulled_at",
            "fixture_date",
            *_FEATURE_SCHEMA,
            "NULL AS settled_at",
        )
        forecasts_df = training.predict(
            OutcomeForecast(), new_df, model_path, *extra_columns
        )
        transaction.append(FORECAST_LOG, forecasts_df)
        _settle_forecasts(transaction, cleaning.played(fixtures_df))


def evaluate_log(store: Store, model_path: str) -> training.Evaluation:
    """Compare the error of the settled forecasts with that of the model's baseline."""
    settled_df = store.read(FORECAST_LOG).where("match_result IS NOT NULL")
    saved_eval = training.load_evaluation(store.spark, model_path)
    return training.evaluate(
        OutcomeForecast(), settled_df, saved_eval.training_rows, saved_eval.baseline
    )


def _settle_forecasts(transaction: Transaction, matches_df: DataFrame) -> None:
    log_df = transaction.read(FORECAST_LOG, near=matches_df)
    results_df = matches_df.selectExpr(
        "fixture_id", "pulled_at AS shown_at", "match_result AS shown"
    )
    settled_df = (
        log_df.join(results_df, "fixture_id")
        .where("shown_at > pulled_at AND coalesce(shown_at < settled_at, true)")
        .groupBy(log_df.drop("match_result", "settled_at").columns)
        .agg(
            min_by("shown", "shown_at").alias("match_result"),
            F.min("shown_at").alias("settled_at"),
        )
    )
    transaction.replace(FORECAST_LOG, settled_df)
