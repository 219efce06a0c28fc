"""League tables: overall, home and away, for a whole season or after every round.

See `pitchside.operators.table_order` for the ranking rules.

With many small league seasons, one shuffle by league season serves every step. If their sizes
are skewed, the data is shuffled first by team and then by individual table. In both cases each
standings row lists the opponents it leads head-to-head, and window functions do the ranking.
A league season too large even for that is ranked in slices, and adjacent teams are joined to
their head-to-head results. If it has an oversized team, it is also aggregated before the shuffle.

A match expands to up to six rows that are sorted several times, so the task count is based on
the number of matches rather than the shuffle size. For the same reason, a league season with more
rows than the per-task target is always shuffled by team, however many others there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, when

from pitchside import schemas
from pitchside.functions.parsing import MAX_ROUND
from pitchside.functions.scores import POINTS_FOR_WIN
from pitchside.operators import selection, table_order
from pitchside.operators.sides import SIDE_CONDITIONS, explode_team_sides
from pitchside.operators.skew import (
    broadcast_or_materialize,
    range_partition_groups,
    is_small_input,
    split_by_group_size,
    estimate_partitions_by_key,
)
from pitchside.operators.table_order import (
    LEAD_ACTIVE_CONDITION,
    MEETING_STRUCT,
    NULL_LEAD,
)
from pitchside.schemas import SEASON_KEY, STANDINGS_METRICS
from pitchside.sources.sizing import repartition_by_key, get_target_rows_per_task

# Values of `standings_type_id`, and their names.
OVERALL, HOME, AWAY = 1, 2, 3
STANDINGS_TYPES = {"overall": OVERALL, "home": HOME, "away": AWAY}
ALL_TYPES = (OVERALL, HOME, AWAY)

_VENUES_BY_TYPE = {OVERALL: ("home", "away"), HOME: ("home",), AWAY: ("away",)}
_STAT_EXPRS = {
    "w": "int(gf > ga)",
    "d": "int(gf = ga)",
    "l": "int(gf < ga)",
    "gf": "gf",
    "ga": "ga",
}
_VENUE_STAT_EXPRS = {
    f"{stat}_{venue}": f"if({venue_condition}, {stat_expr}, 0)"
    for venue, venue_condition in SIDE_CONDITIONS.items()
    for stat, stat_expr in _STAT_EXPRS.items()
}
# Played rounds are tracked in two 64-bit bitmasks.
_ROUNDS_PER_BITMASK = MAX_ROUND // 2 + 1


def league_table(
    matches: DataFrame, seasons: selection.Seasons = selection.ALL
) -> DataFrame:
    """Return the overall table of each league season after all of its matches."""
    standings_df = compute_season_standings(
        selection.filter_seasons(matches, seasons), [OVERALL]
    )
    return standings_df.drop("standings_type_id")


def home_away_tables(
    matches: DataFrame,
    seasons: selection.Seasons = selection.ALL,
    spot: str | None = None,
) -> DataFrame:
    """Return the home-only and away-only tables; ``spot`` selects one of the two."""
    return _with_spot(
        compute_season_standings(
            selection.filter_seasons(matches, seasons), _resolve_spot_types(spot)
        )
    )


def standings_by_round(matches: DataFrame) -> DataFrame:
    """Return the overall table after each round."""
    return compute_round_standings(matches, [OVERALL]).drop("standings_type_id")


def home_away_standings_by_round(
    matches: DataFrame, spot: str | None = None
) -> DataFrame:
    """Return the home and away tables after each round; ``spot`` selects one of the two."""
    return _with_spot(compute_round_standings(matches, _resolve_spot_types(spot)))


def compute_season_standings(
    matches: DataFrame, type_ids: Sequence[int] = ALL_TYPES
) -> DataFrame:
    """Compute one table per league season and standings type from all of the season's matches."""
    single_round_df = explode_team_sides(matches).withColumn("round", lit(1))
    standings_df = _StandingsBuilder(SEASON_KEY, type_ids, by_round=False).of(
        single_round_df
    )
    return standings_df.selectExpr(
        *SEASON_KEY,
        "standings_type_id",
        "team_id",
        "team_name",
        "team_position",
        *STANDINGS_METRICS,
    )


def compute_round_standings(
    matches: DataFrame,
    type_ids: Sequence[int] = ALL_TYPES,
    per_pull: bool = False,
    arranged_by: Column | None = None,
) -> DataFrame:
    """Compute one table per league season, standings type and round, and per pull if ``per_pull``.

    A match counts toward its round number, however late it was played. A season's tables stop
    before its first round without a match, and a team with a bye carries its stats forward.

    ``arranged_by`` is a non-null expression derived from ``league_id`` and ``season``. For large
    input, league seasons that share its value are processed in the same or adjacent partitions.
    """
    pull_cols = ["pulled_at"] if per_pull else []
    scope = [*SEASON_KEY, *pull_cols]
    sides_df = explode_team_sides(matches, *pull_cols)
    if arranged_by is not None and not is_small_input(matches):
        scope = ["section", *scope]
        sides_df = sides_df.withColumn("section", arranged_by)
    standings_df = _StandingsBuilder(scope, type_ids, by_round=True).of(sides_df)
    return standings_df.selectExpr(*schemas.FACT_STANDINGS, *pull_cols)


def first_empty_round(round_col: str, over: Sequence[str] = ()) -> Column:
    """Return the first missing round, from 1, as an aggregate or a window ``over`` the given keys."""
    window = f"OVER (PARTITION BY {', '.join(over)})" if over else ""

    def count_consecutive_rounds(start_round: int) -> str:
        bit_index = f"{round_col} - {start_round}"
        bitmask = f"bit_or(if({bit_index} >= 0 AND {bit_index} < {_ROUNDS_PER_BITMASK}, 1L << {bit_index}, 0L)) {window}"
        return f"bit_count({bitmask} & ~({bitmask} + 1))"

    low_count = count_consecutive_rounds(1)
    high_count = count_consecutive_rounds(1 + _ROUNDS_PER_BITMASK)
    return expr(
        f"1 + {low_count} + if({low_count} = {_ROUNDS_PER_BITMASK}, {high_count}, 0)"
    )


def _resolve_spot_types(spot: str | None) -> list[int]:
    if spot is None:
        return [HOME, AWAY]
    return [STANDINGS_TYPES[selection.validate_choice("spot", spot, ("home", "away"))]]


def _with_spot(standings_df: DataFrame) -> DataFrame:
    spot = when(col("standings_type_id") == HOME, "home").otherwise("away")
    labeled_df = standings_df.withColumn("standings_type_id", spot)
    return labeled_df.withColumnRenamed("standings_type_id", "spot")


@dataclass(frozen=True)
class _StandingsBuilder:
    """Builds standings of the given ``types``; the ``scope`` columns identify a league season."""

    scope: Sequence[str]
    types: Sequence[int]
    by_round: bool
    tasks: int | None = None

    @property
    def _team(self) -> list[str]:
        return [*self.scope, "team_id"]

    @property
    def _pair(self) -> list[str]:
        return [*self._team, "opponent_id"]

    @property
    def _table(self) -> list[str]:
        return [*self.scope, "standings_type_id", "round"]

    def of(self, sides_df: DataFrame) -> DataFrame:
        """Return ranked standings rows, choosing a plan for each league season by its size."""
        season_split = split_by_group_size(sides_df, self.scope)
        builder = replace(self, tasks=season_split.tasks)
        ordinary_transform = (
            builder._by_league_season if season_split.is_even else builder._by_team
        )
        if season_split.largest > get_target_rows_per_task(sides_df.sparkSession):
            ordinary_transform = builder._large_seasons_by_team
        return season_split.apply(ordinary_transform, builder._in_slices)

    def _large_seasons_by_team(self, sides_df: DataFrame) -> DataFrame:
        season_split = split_by_group_size(
            sides_df,
            self.scope,
            at_most=get_target_rows_per_task(sides_df.sparkSession),
        )
        large_season_builder = replace(self, tasks=season_split.oversized_tasks)
        return season_split.apply(self._by_league_season, large_season_builder._by_team)

    def _by_league_season(self, sides_df: DataFrame) -> DataFrame:
        end_round = first_empty_round("round", over=self.scope)
        partitioned_df = range_partition_groups(
            sides_df, self.scope, self.tasks
        ).withColumn("end", end_round)
        return self._ranked(self._lines_by_windows(partitioned_df))

    def _by_team(self, sides_df: DataFrame) -> DataFrame:
        sides_df = self._with_end(sides_df, sides_df) if self.by_round else sides_df
        standings_df = self._lines_by_windows(
            repartition_by_key(sides_df, self._team, self.tasks)
        )
        # Co-locate all pulls of a table so that choosing among them needs no further shuffle.
        table_key = [
            *SEASON_KEY,
            "standings_type_id",
            *(["round"] if self.by_round else []),
        ]
        return self._ranked(repartition_by_key(standings_df, table_key, self.tasks))

    def _lines_by_windows(self, sides_df: DataFrame) -> DataFrame:
        with_lead_df = table_order.with_head_to_head_lead(
            sides_df.withColumn("meeting", expr(MEETING_STRUCT)), self._pair
        )
        aggregate_totals = (
            self._running_totals if self.by_round else self._totals_per_round
        )
        return self._lines(aggregate_totals(_with_venue_stats(with_lead_df)))

    def _ranked(self, standings_df: DataFrame) -> DataFrame:
        return table_order.rank_with_window(
            standings_df, self._table, head_to_head=OVERALL in self.types
        )

    def _in_slices(self, sides_df: DataFrame) -> DataFrame:
        tasks = estimate_partitions_by_key(sides_df, self._team)
        partitioned_df = (
            repartition_by_key(sides_df, self._team, tasks) if tasks else sides_df
        )
        totals_df = self._totals_per_round(
            _with_venue_stats(partitioned_df).withColumn("lead", expr(NULL_LEAD))
        )
        if self.by_round:
            totals_df = self._with_end(totals_df, sides_df).withColumn(
                "lead", expr(NULL_LEAD)
            )
            totals_df = (
                totals_df
                if tasks
                else repartition_by_key(totals_df, self._team, self.tasks)
            )
            totals_df = self._running_totals(totals_df)
        leads_df = self._leads(partitioned_df) if OVERALL in self.types else None
        is_overall = col("standings_type_id") == OVERALL
        return table_order.rank_with_slices(
            self._lines(totals_df), self._table, leads_df, is_overall
        )

    def _leads(self, sides_df: DataFrame) -> DataFrame:
        first_meetings_df = sides_df.groupBy(*self._pair, "round", "is_home").agg(
            expr(f"min({MEETING_STRUCT}) AS meeting")
        )
        return table_order.with_head_to_head_lead(first_meetings_df, self._pair).select(
            *self._pair, "lead"
        )

    def _with_end(self, df: DataFrame, sides_df: DataFrame) -> DataFrame:
        end_rounds_df = sides_df.groupBy(*self.scope).agg(
            first_empty_round("round").alias("end")
        )
        return df.join(broadcast_or_materialize(end_rounds_df), list(self.scope))

    def _totals_per_round(self, stats_df: DataFrame) -> DataFrame:
        sum_aggs = [expr(f"sum({name}) AS {name}") for name in _VENUE_STAT_EXPRS]
        return stats_df.groupBy(*self._team, "round").agg(
            *_name_and_leads_aggs(), *sum_aggs
        )

    def _running_totals(self, stats_df: DataFrame) -> DataFrame:
        """Return each team's cumulative stats for every round from its first match until ``end``."""
        round_window = f"PARTITION BY {', '.join(self._team)} ORDER BY round"
        cumulative_window = f"{round_window} ROWS UNBOUNDED PRECEDING"
        cumulative_df = stats_df.selectExpr(
            *self._team,
            "team_name",
            "lead",
            "round",
            f"least(lead(round) OVER ({round_window}), end) AS next_change",
            *[
                f"sum({name}) OVER ({cumulative_window}) AS {name}"
                for name in _VENUE_STAT_EXPRS
            ],
        )
        # Only the last row of each round emits a step, so a team has at most `MAX_ROUND` steps.
        stat_cols_sql = ", ".join(_VENUE_STAT_EXPRS)
        step_expr = f"if(round < next_change, struct(round, next_change, {stat_cols_sql}), NULL)"
        return (
            cumulative_df.groupBy(*self._team)
            .agg(*_name_and_leads_aggs(), expr(f"collect_list({step_expr}) AS steps"))
            .selectExpr(*self._team, "team_name", "leads", "inline(steps)")
            .withColumn("round", expr("explode(sequence(round, next_change - 1))"))
        )

    def _lines(self, totals_df: DataFrame) -> DataFrame:
        """Unpivot to one row per standings type the team played in, with its head-to-head leads."""

        def build_stack_row(type_id: int) -> str:
            venues = _VENUES_BY_TYPE[type_id]
            stat_exprs = [
                " + ".join(f"{stat}_{venue}" for venue in venues)
                for stat in _STAT_EXPRS
            ]
            return ", ".join([str(type_id), *stat_exprs])

        stack_expr = (
            f"stack({len(self.types)}, {', '.join(map(build_stack_row, self.types))})"
        )
        return (
            totals_df.withColumn(
                "led",
                expr(f"filter(leads, lead -> {LEAD_ACTIVE_CONDITION}).opponent_id"),
            )
            .selectExpr(
                "*", f"{stack_expr} AS (standings_type_id, {', '.join(_STAT_EXPRS)})"
            )
            .selectExpr(
                *self._table,
                "team_id",
                "team_name",
                f"if(standings_type_id = {OVERALL}, led, NULL) AS ahead_of",
                *_STAT_EXPRS,
                "w + d + l AS mp",
                "gf - ga AS gd",
                f"{POINTS_FOR_WIN} * w + d AS pts",
            )
            .where("mp > 0")
        )


def _with_venue_stats(sides_df: DataFrame) -> DataFrame:
    return sides_df.selectExpr(
        "*",
        *[f"{stat_expr} AS {name}" for name, stat_expr in _VENUE_STAT_EXPRS.items()],
    )


def _name_and_leads_aggs() -> list[Column]:
    """Return per-team aggregates. Oversized league seasons pass no leads, so the list is bounded."""
    return [F.min("team_name").alias("team_name"), collect_list("lead").alias("leads")]
