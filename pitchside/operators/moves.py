"""Detect teams that change league between consecutive seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, min_by, struct

from pitchside.functions.rounding import percentage
from pitchside.operators import standings
from pitchside.operators.cleaning import played
from pitchside.operators.sides import explode_team_sides
from pitchside.schemas import TEAM_SEASON_KEY


def find_league_moves(fixtures: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return each team's league changes, with its position and draw share before and after.

    A team's league in a season is the one where it has the most fixtures, with ties broken by
    the lowest league id.
    """
    main_league = min_by("league_id", struct(-col("count"), "league_id")).alias(
        "league_id"
    )
    team_stats = standings.league_table(played(fixtures)).select(
        *TEAM_SEASON_KEY, "team_position", percentage("d", "mp").alias("draws_pcts")
    )
    season_struct = struct(
        "season", "league_id", "league_level", "team_position", "draws_pcts"
    )
    return (
        explode_team_sides(fixtures)
        .groupBy(*TEAM_SEASON_KEY)
        .count()
        .groupBy("team_id", "season")
        .agg(main_league)
        .join(team_stats, list(TEAM_SEASON_KEY), "left")
        .join(leagues.select("league_id", "league_level"), "league_id", "left")
        .withColumn(
            "last",
            lag(season_struct).over(Window.partitionBy("team_id").orderBy("season")),
        )
        .where("last.season + 1L = season AND last.league_id <> league_id")
        .selectExpr(
            *(
                "team_id",
                "season",
                "last.league_id AS from_league_id",
                "league_id AS to_league_id",
            ),
            """CASE WHEN league_level < last.league_level THEN 'promoted'
                    WHEN league_level > last.league_level THEN 'relegated'
                    WHEN league_level = last.league_level THEN 'same_level'
                    ELSE 'unknown' END AS move""",
            *(
                "last.team_position AS from_position",
                "last.draws_pcts AS from_draws_pcts",
            ),
            *("team_position AS to_position", "draws_pcts AS to_draws_pcts"),
        )
    )
