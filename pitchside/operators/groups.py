"""Find the separate groups within a league id as connected components of the fixture graph.

A normal-sized league season is processed in a single task. An oversized one first goes through
distributed graph contraction (Łącki, Mirrokni and Włodarczyk, 2018): each team is merged into the
vertex with the lowest hash among itself and its opponents. This collapses a round robin in one
step and roughly halves a path, so the graph fits in a task after a few levels.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from pitchside.functions import in_task
from pitchside.operators import standings
from pitchside.operators.cleaning import played
from pitchside.operators.skew import (
    OrderedGroups,
    materialize_if_large,
    split_by_group_size,
)
from pitchside.schemas import SEASON_KEY, TEAM_SEASON_KEY
from pitchside.sources.scratch import materialize

GROUP_KEY = (*SEASON_KEY, "group_id")

_EDGE_COLUMNS = (*SEASON_KEY, "home", "away")
_TEAM_GROUPS_SCHEMA = (
    "league_id bigint, season int, team_id bigint, group_id bigint, group_size bigint"
)


def compute_league_groups(fixtures: DataFrame) -> DataFrame:
    """Return each scheduled team's group and group position, which is null until it has played."""
    positions = standings.league_table(played(fixtures)).select(
        *TEAM_SEASON_KEY, "team_position"
    )
    teams = find_connected_components(build_fixture_edges(fixtures)).join(
        positions, list(TEAM_SEASON_KEY), "left"
    )
    ordered_teams = OrderedGroups.of(
        teams, GROUP_KEY, [asc_nulls_last("team_position"), "team_id"]
    )
    return ordered_teams.numbered("place").rows.selectExpr(
        *TEAM_SEASON_KEY,
        "group_id",
        "group_size",
        "if(team_position IS NULL, NULL, place) AS group_position",
    )


def build_fixture_edges(fixtures: DataFrame) -> DataFrame:
    """Convert scheduled fixtures to the edge list that `find_connected_components` expects."""
    return fixtures.selectExpr(
        "fixture_id",
        "league_id",
        "league_season AS season",
        "teams_home_id AS home",
        "teams_away_id AS away",
    )


def find_connected_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Set each team's ``group_id`` to the minimum id in its ``home``/``away`` graph component."""
    return split_by_group_size(links, SEASON_KEY).apply(
        lambda small_df: small_df.groupBy(*SEASON_KEY).applyInArrow(
            in_task.linked_groups, _TEAM_GROUPS_SCHEMA
        ),
        partial(_connected_components_by_contraction, level=level),
    )


def with_group_ids(links: DataFrame) -> DataFrame:
    """Add to each edge the ``group_id`` that its two teams share."""
    groups = find_connected_components(links).selectExpr(*GROUP_KEY, "team_id AS home")
    return links.join(groups, [*SEASON_KEY, "home"])


def _connected_components_by_contraction(links: DataFrame, level: int) -> DataFrame:
    def hash_priority(team_col: str) -> Column:
        return struct(
            xxhash64(team_col, lit(level)).alias("lot"), col(team_col).alias("team_id")
        )

    leaders = materialize(
        links.withColumn("team_id", explode(array("home", "away")))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.min(least(hash_priority("home"), hash_priority("away")))["team_id"].alias(
                "leader"
            )
        )
    )
    for side in ("home", "away"):
        side_leaders = leaders.withColumnRenamed("team_id", side)
        links = (
            links.join(side_leaders, [*SEASON_KEY, side])
            .drop(side)
            .withColumnRenamed("leader", side)
        )
    contracted_edges = materialize(
        links.where("home <> away").select(*_EDGE_COLUMNS).distinct()
    )
    leader_groups = find_connected_components(contracted_edges, level + 1).selectExpr(
        *GROUP_KEY, "team_id AS leader"
    )

    labelled = materialize(
        leaders.join(leader_groups, [*SEASON_KEY, "leader"], "left").selectExpr(
            *TEAM_SEASON_KEY, "coalesce(group_id, leader) AS label"
        )
    )
    groups = labelled.groupBy(*SEASON_KEY, "label").agg(
        F.min("team_id").alias("group_id"), count("*").alias("group_size")
    )
    return labelled.join(materialize_if_large(groups), [*SEASON_KEY, "label"]).drop(
        "label"
    )
