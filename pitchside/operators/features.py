"""Point-in-time features for match prediction, computed for both teams as of each kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.scores import POINTS_FOR_WIN
from pitchside.operators.sides import (
    SIDE_CONDITIONS,
    side_value_sql,
    explode_team_sides,
)
from pitchside.operators.skew import OrderedGroups, materialize_if_large
from pitchside.schemas import SEASON_KEY, TEAM_SEASON_KEY

TEAM_FEATURES = ("mp", "draws", "pts", "gf", "ga", "no_draw_series", "market_value")

_SEASON_TO_DATE_EXPRS = {
    "mp": "1",
    "draws": "int(scored = conceded)",
    "pts": f"if(scored > conceded, {POINTS_FOR_WIN}, int(scored = conceded))",
    "gf": "scored",
    "ga": "conceded",
}


def build_pre_match_features(
    fixtures: DataFrame, squad_values: DataFrame, per_pull: bool = False
) -> DataFrame:
    """Return each fixture with both teams' `TEAM_FEATURES`, then its result and goals as labels.

    To avoid leakage, features only use the season's matches with a strictly earlier kick-off.
    A played fixture emits two events per team: a kick-off event, which reads the running
    totals, and a result event, which updates them after all kick-offs with the same timestamp.
    With ``per_pull``, each pull is processed independently.
    """
    pull_key = ["pulled_at"] if per_pull else []
    team_key = [*TEAM_SEASON_KEY, *pull_key]
    events = explode_team_sides(fixtures, *pull_key).selectExpr(
        *team_key,
        "round",
        "fixture_date",
        "fixture_id",
        "is_home",
        "match_result",
        "gf AS scored",
        "ga AS conceded",
        "explode(if(match_result IS NULL, array(false), array(false, true))) AS is_result",
    )
    increments = {
        name: F.expr(f"if(is_result, {expr}, 0)")
        for name, expr in _SEASON_TO_DATE_EXPRS.items()
    }
    timeline = (
        OrderedGroups.of(events, team_key, ["fixture_date", "is_result", "fixture_id"])
        .sums_before(**increments)
        .maxima_before(
            last_draw=F.expr("if(is_result AND scored = conceded, mp + 1, 0)")
        )
    )
    market_values = materialize_if_large(squad_values).withColumnRenamed(
        "total_market_value", "market_value"
    )
    kickoffs = (
        timeline.rows.where("NOT is_result")
        .withColumn("no_draw_series", F.expr("mp - last_draw"))
        .join(market_values, ["team_id", "season"], "left")
    )
    agg_exprs = [
        *[
            f"{side_value_sql(side, 'team_id')} AS team_{side}_id"
            for side in SIDE_CONDITIONS
        ],
        *[
            f"{side_value_sql(side, name)} AS {side}_{name}"
            for side in SIDE_CONDITIONS
            for name in TEAM_FEATURES
        ],
        "max(match_result) AS match_result",
        *[
            f"{side_value_sql(side, 'scored')} AS goals_{side}"
            for side in SIDE_CONDITIONS
        ],
    ]
    per_fixture = kickoffs.groupBy(
        "fixture_id", *SEASON_KEY, *pull_key, "round", "fixture_date"
    )
    return per_fixture.agg(*map(F.expr, agg_exprs))
