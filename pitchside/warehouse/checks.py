"""Data quality constraints and control totals for the staging and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.operators import marts, quality
from pitchside.operators.quality import ColumnRules, ForeignKey, PrimaryKey
from pitchside.schemas import SEASON_KEY, STANDINGS_KEY
from pitchside.sources.store import Snapshot, Table
from pitchside.warehouse import tables

SOURCE_KEYS = {
    "raw_fixtures": ("fixture_id",),
    "weekly_pulls": ("fixture_id", "pulled_at"),
    "teams": ("team_id",),
    "leagues": ("league_id",),
    "seasons": SEASON_KEY,
    "team_market_values": ("team_id", "season"),
}
WAREHOUSE_KEYS = (
    (tables.FACT_RESULTS, (*SEASON_KEY, "fixture_id")),
    (tables.FACT_STANDINGS, STANDINGS_KEY),
    (tables.DIM_LEAGUE_SEASON, SEASON_KEY),
    (tables.DIM_TEAM, ("team_id",)),
    (tables.DIM_FIXTURES, ("fixture_id",)),
)

_STREAK_SUM_EXPR = " + ".join(schemas.STREAKS)
_WEIGHTED_POINTS = "team_position * pts"
# SQL expression summed for each table to reconcile two loads of that table.
CONTROL_SUM_EXPRS = {
    "fixtures": "league_round",
    "results": "fulltime_goals_total",
    "league_table": _WEIGHTED_POINTS,
    "league_table_home": _WEIGHTED_POINTS,
    "league_table_away": _WEIGHTED_POINTS,
    "draw_series": _STREAK_SUM_EXPR,
    "team": "length(team_name)",
    "season": "rounds",
    "league": "league_level",
    "team_market_value": "squad",
    "fact_results": f"fulltime_goals_total + {_STREAK_SUM_EXPR}",
    "fact_standings": _WEIGHTED_POINTS,
    "current_standings": _WEIGHTED_POINTS,
    "dim_league_season": "rounds",
    "dim_team": "length(team_name)",
    "dim_fixtures": "day(fixture_date_utc)",
    "dim_standings_type": "standings_type_id",
}
_VIEW_CONTROL_SUM_EXPRS = {
    "match_results": "round",
    "performance": "table_pos_diff",
    "result_shares": "if(match_result = 'draw', bigint(round(100 * results_pcts)), NULL)",
    "current_standings": _WEIGHTED_POINTS,
}


def compute_control_totals(snapshot: Snapshot, *target_tables: Table) -> DataFrame:
    """Return each table's ``row_count`` and ``control_sum`` (see `CONTROL_SUM_EXPRS`)."""
    totals = (
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({CONTROL_SUM_EXPRS[table.name]}), 0) AS control_sum",
        )
        for table in target_tables
    )
    return reduce(DataFrame.unionByName, totals)


def compute_season_totals(snapshot: Snapshot) -> DataFrame:
    """Return row counts and control sums of both fact tables for each league season with facts."""
    results_df, standings_df = (
        snapshot.read(table).selectExpr(
            *SEASON_KEY, f"{CONTROL_SUM_EXPRS[table.name]} AS {name}"
        )
        for table, name in (
            (tables.FACT_RESULTS, "fact"),
            (tables.FACT_STANDINGS, "standings"),
        )
    )
    agg_exprs = (
        F.expr(expr)
        for name in ("fact", "standings")
        for expr in (
            f"count({name}) AS {name}_rows",
            f"coalesce(sum({name}), 0) AS {name}_sum",
        )
    )
    return (
        results_df.unionByName(standings_df, allowMissingColumns=True)
        .groupBy(*SEASON_KEY)
        .agg(*agg_exprs)
    )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Return row counts and control sums of the four main views registered in the session."""
    queries = (
        f"""SELECT '{name}' AS view_name, count(*) AS row_count,
            coalesce(sum({control_expr}), 0) AS control_sum FROM {name}"""
        for name, control_expr in _VIEW_CONTROL_SUM_EXPRS.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def get_source_keys(sources: Mapping[str, DataFrame]) -> list[PrimaryKey]:
    """Return the primary key constraints of the given source tables."""
    return [PrimaryKey(name, df, SOURCE_KEYS[name]) for name, df in sources.items()]


def build_foreign_keys(
    results: DataFrame,
    standings: DataFrame,
    teams: DataFrame,
    seasons: DataFrame,
    fixtures: DataFrame,
) -> list[ForeignKey]:
    """Build the seven foreign key constraints from the two fact tables to the dimensions."""
    team_ids = teams.select("team_id")
    season_keys = seasons.select(*SEASON_KEY)
    fixture_ids = fixtures.select("fixture_id")
    type_ids = marts.dim_standings_type(results.sparkSession).select(
        "standings_type_id"
    )
    return [
        ForeignKey("results_team_home", results, ["team_home_id"], team_ids),
        ForeignKey("results_team_away", results, ["team_away_id"], team_ids),
        ForeignKey("results_league_season", results, SEASON_KEY, season_keys),
        ForeignKey(
            "results_fixtures", results, ["fixture_id"], fixture_ids, one_to_one=True
        ),
        ForeignKey("standings_team", standings, ["team_id"], team_ids),
        ForeignKey("standings_league_season", standings, SEASON_KEY, season_keys),
        ForeignKey("standings_type", standings, ["standings_type_id"], type_ids),
    ]


def build_column_rules(
    schedule: DataFrame, teams: DataFrame, league_seasons: DataFrame
) -> list[ColumnRules]:
    """Build the not-null and maximum string length rules that downstream consumers can rely on."""
    league_max_lengths = {"league_name": 100, "league_country": 100}
    fixture_max_lengths = {
        "fixture_timestamp": 50,
        **league_max_lengths,
        "teams_home_name": 50,
        "teams_away_name": 50,
    }
    return [
        ColumnRules(
            tables.FIXTURES.name, schedule, ["fixture_id"], fixture_max_lengths
        ),
        ColumnRules(tables.DIM_TEAM.name, teams, ["team_id"], {"team_name": 50}),
        ColumnRules(
            tables.DIM_LEAGUE_SEASON.name,
            league_seasons,
            ["league_level", "start_date", "end_date"],
            league_max_lengths | {"season_info": 9},
        ),
    ]


def find_warehouse_violations(snapshot: Snapshot) -> DataFrame:
    """Return all duplicate primary keys and orphaned foreign keys in the warehouse."""
    read = snapshot.read
    primary_keys = [
        quality.stored_key(f"{t.name}_key", read(t), key) for t, key in WAREHOUSE_KEYS
    ]
    foreign_keys = build_foreign_keys(
        read(tables.FACT_RESULTS),
        read(tables.FACT_STANDINGS),
        read(tables.DIM_TEAM),
        read(tables.DIM_LEAGUE_SEASON),
        read(tables.DIM_FIXTURES),
    )
    return quality.repeated_keys(primary_keys).unionByName(
        quality.missing_keys(foreign_keys)
    )
