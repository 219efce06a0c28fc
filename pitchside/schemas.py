"""Explicit schemas for the source, staging and warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def pick(schema: Schema, names: Iterable[str]) -> Schema:
    """Return the subset of a schema containing the named columns."""
    return {name: schema[name] for name in names}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


# Key columns. The season column is `league_season` in provider data and `season` in derived data.
SEASON_KEY = ("league_id", "season")
PULL_KEY = (*SEASON_KEY, "pulled_at")
PROVIDER_SEASON_KEY = ("league_id", "league_season")
PROVIDER_PULL_KEY = (*PROVIDER_SEASON_KEY, "pulled_at")
TEAM_KEY = ("league_id", "team_id")
TEAM_SEASON_KEY = (*SEASON_KEY, "team_id")
STANDINGS_KEY = (*SEASON_KEY, "standings_type_id", "round", "team_id")
POSITION_KEY = (*SEASON_KEY, "standings_type_id", "round", "team_position")

# Flattened provider fixture fields. Underscores replace the dots in each JSON path.
RAW_FIXTURES = {
    "fixture_id": "bigint",
    "fixture_referee": "string",
    "fixture_timezone": "string",
    "fixture_date": "string",
    "fixture_timestamp": "bigint",
    "fixture_periods_first": "bigint",
    "fixture_periods_second": "bigint",
    "fixture_venue_id": "bigint",
    "fixture_venue_name": "string",
    "fixture_venue_city": "string",
    "fixture_status_long": "string",
    "fixture_status_short": "string",
    "fixture_status_elapsed": "int",
    "league_id": "bigint",
    "league_name": "string",
    "league_country": "string",
    "league_logo": "string",
    "league_flag": "string",
    "league_season": "int",
    "league_round": "string",
    "teams_home_id": "bigint",
    "teams_home_name": "string",
    "teams_home_logo": "string",
    "teams_home_winner": "boolean",
    "teams_away_id": "bigint",
    "teams_away_name": "string",
    "teams_away_logo": "string",
    "teams_away_winner": "boolean",
    "goals_home": "int",
    "goals_away": "int",
    "score_halftime_home": "int",
    "score_halftime_away": "int",
    "score_fulltime_home": "int",
    "score_fulltime_away": "int",
    "score_extratime_home": "int",
    "score_extratime_away": "int",
    "score_penalty_home": "int",
    "score_penalty_away": "int",
}
# Column in which text readers store malformed lines whose fields do not match the header.
CORRUPT_RECORD_COLUMN = "ragged_line"

PULLED_AT = {"pulled_at": "timestamp_ntz"}
WEEKLY_PULLS = RAW_FIXTURES | PULLED_AT
API_RESPONSES = {
    "response_id": "bigint",
    "requested_at": "timestamp_ntz",
    "status_code": "int",
    "body": "string",
}
LEAGUE_CATALOG = {
    "league_id": "bigint",
    "league_name": "string",
    "league_type": "string",
    "country_name": "string",
    "seasons": (
        "array<struct<season_year:int,start_date:string,end_date:string,is_current:boolean>>"
    ),
}
LEAGUES = {
    "league_id": "bigint",
    "league_level": "int",
    "league_name": "string",
    "league_country": "string",
}
SEASONS = {
    "league_id": "bigint",
    "season": "int",
    "start_date": "date",
    "end_date": "date",
    "rounds": "int",
}
TEAMS = {"team_id": "bigint", "team_name": "string"}
SCRAPED_MARKET_VALUES = {
    "line_id": "bigint",
    "team_id": "bigint",
    "season": "string",
    "squad": "string",
    "age": "string",
    "foreigners": "string",
    "market_value": "string",
    "total_market_value": "string",
}
SCRAPED_CLUBS = {"club_id": "bigint", "league_id": "bigint", "club_name": "string"}

SCHEDULE = {
    "fixture_id": "bigint",
    "fixture_date": "timestamp_ntz",
    "fixture_timestamp": "string",
    "league_id": "bigint",
    "league_name": "string",
    "league_country": "string",
    "league_season": "int",
    "league_round": "int",
    "teams_home_id": "bigint",
    "teams_home_name": "string",
    "teams_away_id": "bigint",
    "teams_away_name": "string",
}
SCORE = {
    "goals_home": "int",
    "goals_away": "int",
    "score_halftime_home": "int",
    "score_halftime_away": "int",
    "halftime_goals_total": "bigint",
    "fulltime_goals_total": "bigint",
    "match_result": "int",
}
RESULTS = {
    "fixture_id": "bigint",
    "teams_home_winner": "boolean",
    "teams_away_winner": "boolean",
} | SCORE
STREAKS = {
    "no_draw_home": "bigint",
    "draw_home": "bigint",
    "no_draw_away": "bigint",
    "draw_away": "bigint",
}
DRAW_SERIES = {"fixture_id": "bigint"} | STREAKS
STANDINGS_METRICS = dict.fromkeys(
    ("mp", "w", "d", "l", "gf", "ga", "gd", "pts"), "bigint"
)
FACT_STANDINGS = {
    "league_id": "bigint",
    "season": "int",
    "standings_type_id": "int",
    "round": "int",
    "team_id": "bigint",
    "team_position": "bigint",
} | STANDINGS_METRICS
ROUND_TABLE = {
    name: dtype for name, dtype in FACT_STANDINGS.items() if name != "standings_type_id"
}
MARKET_VALUES = {
    "line_id": "bigint",
    "team_id": "bigint",
    "season": "int",
    "squad": "int",
    "age": "decimal(3,1)",
    "foreigners": "int",
    "market_value": "bigint",
    "total_market_value": "bigint",
}
FACT_RESULTS = {
    "fixture_id": "bigint",
    "league_id": "bigint",
    "season": "int",
    "round": "int",
    "team_home_id": "bigint",
    "team_away_id": "bigint",
    **STREAKS,
    **SCORE,
}
DIM_LEAGUE_SEASON = {
    "league_id": "bigint",
    "season": "int",
    "league_level": "int",
    "league_name": "string",
    "league_country": "string",
    "start_date": "date",
    "end_date": "date",
    "season_info": "string",
    "rounds": "int",
}
DIM_FIXTURES = {
    "fixture_id": "bigint",
    "fixture_date_utc": "timestamp_ntz",
    "fixture_timestamp": "string",
}
DIM_STANDINGS_TYPE = {"standings_type_id": "int", "type_name": "string"}
CURRENT_STANDINGS = {
    "league_id": "bigint",
    "season": "int",
    "round": "int",
    "standings_type_id": "int",
    "team_position": "bigint",
    "team_id": "bigint",
    "team_name": "string",
} | STANDINGS_METRICS
LEAGUE_SEASON = {"league_id": "bigint", "season": "int"}
TEAM_STREAKS = LEAGUE_SEASON | {
    "team_id": "bigint",
    "matches": "bigint",
    "last_match_date": "timestamp_ntz",
    "no_draw_series": "bigint",
    "draw_series": "bigint",
}
WEEKLY_DRAW_RATES = {
    "league_id": "bigint",
    "week_start": "date",
    "matches": "bigint",
    "draws": "bigint",
    "goals": "bigint",
    "draw_share": "double",
}
