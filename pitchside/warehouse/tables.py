"""Table definitions for the football data store.

Staging holds provider data (``api``), data calculated from it (``cal``) and scraped market
values (``val``). The ``warehouse`` has two fact tables that share four dimensions.
``pulled_at`` identifies the pull that a row came from, and is null for backfilled history.

Tables keyed by league season are partitioned by league bucket and season. Tables keyed by fixture
are partitioned by fixture id, so lookups still work after a fixture moves to another league season.
"""

from __future__ import annotations

from pitchside import schemas
from pitchside.operators.standings import AWAY, HOME, OVERALL
from pitchside.schemas import PULLED_AT
from pitchside.sources.store import Table

_BY_FIXTURE, _BY_LEAGUE, _BY_SEASON, _BY_PROVIDER_SEASON = (
    {"replaced_by": key, "partitioned_by": key}
    for key in (
        ("fixture_id",),
        ("league_id",),
        schemas.SEASON_KEY,
        schemas.PROVIDER_SEASON_KEY,
    )
)
_ID_COLUMN = {"id": "bigint"}
# Standings rows take only a few bytes each. Spark reads a limited number of files per task, so
# capping rows per file bounds the rows that a task holds when copying them to the warehouse.
_SMALL_FILE_OPTIONS = {"rows_per_file": 125_000}

FIXTURES = Table("api", "fixtures", schemas.SCHEDULE | PULLED_AT, **_BY_PROVIDER_SEASON)
RESULTS = Table("api", "results", schemas.RESULTS | PULLED_AT, **_BY_FIXTURE)
SEASON = Table("api", "season", schemas.SEASONS)
TEAM = Table("api", "team", schemas.TEAMS)
LEAGUE = Table("api", "league", schemas.LEAGUES)
ROUND_TABLES = {
    type_id: Table(
        "cal",
        name,
        schemas.ROUND_TABLE | PULLED_AT,
        **_BY_SEASON,
        **_SMALL_FILE_OPTIONS,
    )
    for type_id, name in (
        (OVERALL, "league_table"),
        (HOME, "league_table_home"),
        (AWAY, "league_table_away"),
    )
}
DRAW_SERIES = Table(
    "cal", "draw_series", schemas.DRAW_SERIES | PULLED_AT, **_BY_FIXTURE
)
MARKET_VALUE = Table("val", "team_market_value", schemas.MARKET_VALUES)

DERIVED_TABLES = (FIXTURES, RESULTS, *ROUND_TABLES.values(), DRAW_SERIES)
STAGING_TABLES = (*DERIVED_TABLES, TEAM, SEASON, LEAGUE, MARKET_VALUE)

FACT_RESULTS = Table(
    "warehouse", "fact_results", _ID_COLUMN | schemas.FACT_RESULTS, **_BY_SEASON
)
FACT_STANDINGS = Table(
    "warehouse",
    "fact_standings",
    _ID_COLUMN | schemas.FACT_STANDINGS | PULLED_AT,
    **_BY_SEASON,
)
DIM_LEAGUE_SEASON = Table("warehouse", "dim_league_season", schemas.DIM_LEAGUE_SEASON)
DIM_TEAM = Table("warehouse", "dim_team", schemas.TEAMS)
DIM_FIXTURES = Table(
    "warehouse", "dim_fixtures", schemas.DIM_FIXTURES | PULLED_AT, **_BY_FIXTURE
)
DIM_STANDINGS_TYPE = Table(
    "warehouse", "dim_standings_type", schemas.DIM_STANDINGS_TYPE
)

WAREHOUSE_TABLES = (
    FACT_RESULTS,
    FACT_STANDINGS,
    DIM_LEAGUE_SEASON,
    DIM_TEAM,
    DIM_FIXTURES,
    DIM_STANDINGS_TYPE,
)

# Materialized view. A league's rows are refreshed in the same step that changes its facts.
CURRENT_STANDINGS = Table(
    "view", "current_standings", schemas.CURRENT_STANDINGS, **_BY_LEAGUE
)

# Incremental load state: the pulls loaded into staging, the league seasons in which each fixture
# appeared, and the staged changes not yet loaded into the warehouse.
_PULL_KEY_SCHEMA = schemas.pick(schemas.WEEKLY_PULLS, schemas.PROVIDER_PULL_KEY)
_FIXTURE_SEASON_SCHEMA = schemas.pick(
    schemas.WEEKLY_PULLS, ["fixture_id", *schemas.PROVIDER_SEASON_KEY]
)
LOADED_PULLS = Table("log", "loaded_pulls", _PULL_KEY_SCHEMA, **_BY_PROVIDER_SEASON)
FIXTURE_SEASONS = Table("log", "fixture_seasons", _FIXTURE_SEASON_SCHEMA, **_BY_FIXTURE)
PENDING_SEASONS = Table("log", "pending_seasons", schemas.LEAGUE_SEASON)
PENDING_FIXTURES = Table("log", "pending_fixtures", DIM_FIXTURES.columns)
PULL_STATE_TABLES = (LOADED_PULLS, FIXTURE_SEASONS, PENDING_SEASONS, PENDING_FIXTURES)

BULK_LOAD_RUNS = Table(
    "log",
    "bulk_load_runs",
    {"loaded_at": "timestamp", "table_name": "string", "outcome": "string"}
    | dict.fromkeys(
        ("rows_read", "rows_loaded", "rows_rejected", "control_sum"), "bigint"
    ),
)
QUARANTINE = Table(
    "log",
    "quarantine",
    dict.fromkeys(("table_name", "failing_column", "record"), "string"),
)
VIOLATIONS = Table(
    "log",
    "violations",
    {"check_name": "string", "key": "string", "row_count": "bigint"},
)
