"""Query the provider's competition catalog for available seasons and their load status."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from pitchside.functions.parsing import parse_iso_date
from pitchside.operators.skew import broadcast_or_materialize
from pitchside.operators.standings import first_empty_round
from pitchside.schemas import SEASON_KEY


def country_leagues(catalog: DataFrame, country: str | None = None) -> DataFrame:
    """Return competitions with their season counts, optionally filtered by country."""
    country_col = col("country_name")
    leagues = (
        catalog.where(
            country_col.isNotNull() if country is None else country_col == country
        )
        .selectExpr(
            "country_name",
            "league_id",
            "league_name",
            "league_type",
            """bigint(coalesce(array_size(array_distinct(array_compact(seasons.season_year))), 0))
               AS season_count""",
        )
        .distinct()
    )
    league_counts = leagues.groupBy("country_name").agg(
        count("*").alias("leagues_in_country")
    )
    return leagues.join(broadcast_or_materialize(league_counts), "country_name")


def get_season_details(catalog: DataFrame, league_id: int | None = None) -> DataFrame:
    """Return the available seasons of one or all competitions, keeping each year's first entry."""
    if league_id is not None:
        catalog = catalog.where(col("league_id") == league_id)
    return (
        catalog.selectExpr("*", "posexplode(seasons) AS (place, entry)")
        .where("array_position(seasons.season_year, entry.season_year) = place + 1")
        .select(
            "league_id",
            col("entry.season_year").alias("season"),
            "league_name",
            "league_type",
            "country_name",
            parse_iso_date(col("entry.start_date")).alias("start_date"),
            parse_iso_date(col("entry.end_date")).alias("end_date"),
        )
        .distinct()
    )


def compute_season_coverage(
    fixtures: DataFrame, seasons: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report whether each league season is offered, listed, loaded and complete, for backfills."""
    available_seasons = get_season_details(catalog).where("league_type = 'League'")
    source_dfs = [
        available_seasons.selectExpr(*SEASON_KEY, "true AS offered"),
        seasons.selectExpr(*SEASON_KEY, "true AS listed"),
        fixtures.selectExpr(
            "league_id",
            "league_season AS season",
            "fixture_id",
            "if(match_result IS NULL, NULL, league_round) AS played_round",
        ),
    ]
    load_state = (
        when(col("scheduled") == 0, "missing")
        .when(col("played") == col("scheduled"), "complete")
        .otherwise("open")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy(*SEASON_KEY)
        .agg(
            expr("count(offered) > 0 AS offered"),
            expr("count(listed) > 0 AS listed"),
            count("fixture_id").alias("scheduled"),
            count("played_round").alias("played"),
            first_empty_round("played_round").alias("first_empty_round"),
        )
        .withColumn("load_state", load_state)
    )
