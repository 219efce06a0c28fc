"""Ranking and tiebreak rules for league tables.

Teams are first sorted by points, goal difference, name and id. In the overall table, a team
wins the head-to-head tiebreak (``rises``) if the team directly above has the same points and
won fewer of their head-to-head matches. The two then swap positions, unless the team above
also wins its own tiebreak.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from pitchside.functions.parsing import MAX_ROUND
from pitchside.operators.sides import SIDE_CONDITIONS
from pitchside.operators.skew import with_sliced_row_number
from pitchside.sources.scratch import materialize
from pitchside.sources.sizing import repartition_by_key, partitions_for_row_count

# SQL struct holding a team's match outcome, sortable by kick-off.
MEETING_STRUCT = (
    "struct(fixture_date, fixture_id, int(gf > ga) - int(gf < ga) AS outcome)"
)
# SQL for whether a `lead` is active in a `round`, and a typed null for rows without a lead.
LEAD_ACTIVE_CONDITION = "lead.since <= round AND round < lead.until"
NULL_LEAD = "CAST(NULL AS struct<opponent_id: bigint, since: int, until: int>)"


def with_head_to_head_lead(
    meetings_df: DataFrame, pair_key: Sequence[str]
) -> DataFrame:
    """Add ``lead`` where the team is ahead head-to-head, valid from this round to the next meeting.

    Only the earliest ``meeting`` at each venue counts, among the rounds so far.
    """
    round_window = f"PARTITION BY {', '.join(pair_key)} ORDER BY round"
    home_outcome, away_outcome = (
        f"(min(if({venue_condition}, meeting, NULL)) OVER ({round_window} ROWS UNBOUNDED PRECEDING)).outcome"
        for venue_condition in SIDE_CONDITIONS.values()
    )
    is_ahead = expr(f"coalesce({home_outcome}, 0) + coalesce({away_outcome}, 0) > 0")
    next_meeting_round = f"lead(round, 1, {MAX_ROUND + 1}) OVER ({round_window})"
    lead = expr(f"struct(opponent_id, round AS since, {next_meeting_round} AS until)")
    return meetings_df.withColumn("lead", when(is_ahead, lead))


def rank_with_window(
    standings_df: DataFrame, table_key: Sequence[str], head_to_head: bool
) -> DataFrame:
    """Add ``team_position`` with a window per table, using ``ahead_of`` for head-to-head tiebreaks."""
    table_window = Window.partitionBy(*table_key).orderBy(*_base_sort_order())
    position = row_number().over(table_window).cast("bigint")
    if head_to_head:
        is_tied = lag("pts").over(table_window) == col("pts")
        leads_team_above = array_contains("ahead_of", lag("team_id").over(table_window))
        standings_df = standings_df.withColumn(
            "rises", coalesce(is_tied & leads_team_above, lit(False))
        )
        wins_tiebreak = col("rises")
        moves_up = wins_tiebreak & ~lag(wins_tiebreak, 1, False).over(table_window)
        moves_down = ~wins_tiebreak & F.lead(wins_tiebreak, 1, False).over(table_window)
        position = position - moves_up.cast("int") + moves_down.cast("int")
    return standings_df.withColumn("team_position", position).drop("ahead_of", "rises")


def rank_with_slices(
    standings_df: DataFrame,
    table_key: Sequence[str],
    leads_df: DataFrame | None,
    tiebreak_condition: Column,
) -> DataFrame:
    """Add ``team_position`` to tables of any size, joining tied adjacent teams to any ``leads_df``."""
    materialized_df = materialize(standings_df.drop("ahead_of"))
    tasks = partitions_for_row_count(
        materialized_df.sparkSession, materialized_df.count()
    )
    ranked_df = with_sliced_row_number(
        materialized_df, table_key, _base_sort_order(), "place", tasks
    )
    if leads_df is None:
        return ranked_df.withColumnRenamed("place", "team_position")
    position_key = [*table_key, "place"]
    pair_key = leads_df.drop("lead").columns
    eligible_df = ranked_df.where(tiebreak_condition)
    team_above_df = eligible_df.selectExpr(
        *table_key, "place + 1 AS place", "pts", "team_id AS opponent_id"
    )
    tie_key = [*position_key, "pts"]
    tied_pairs_df = repartition_by_key(eligible_df, tie_key, tasks).join(
        repartition_by_key(team_above_df, tie_key, tasks), tie_key
    )
    pair_leads_df = repartition_by_key(tied_pairs_df, pair_key, tasks).join(
        repartition_by_key(leads_df, pair_key, tasks), pair_key
    )
    winners_df = materialize(
        pair_leads_df.where(LEAD_ACTIVE_CONDITION).select(position_key)
    )
    below_winners_df = winners_df.withColumn("place", col("place") + 1)
    swaps_df = winners_df.join(below_winners_df, position_key, "left_anti").selectExpr(
        *table_key, "stack(2, place, -1, place - 1, 1) AS (place, move)"
    )
    return (
        ranked_df.join(swaps_df, position_key, "left")
        .withColumn("team_position", expr("place + coalesce(move, 0)"))
        .drop("place", "move")
    )


def _base_sort_order() -> list[Column]:
    return [desc("pts"), desc("gd"), asc_nulls_last("team_name"), asc("team_id")]
