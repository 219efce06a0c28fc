"""Clean the provider's raw rows into the regular-season schedule and its played matches.

Raw rows that share a fixture id are duplicates. Weekly pulls contain each fixture once per pull,
so they are cleaned with ``per_pull=True``, which adds ``pulled_at`` to the deduplication key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from pitchside import schemas
from pitchside.functions.parsing import parse_kickoff_utc, parse_round_number
from pitchside.functions.scores import (
    GOAL_COLUMNS,
    HALFTIME_GOAL_COLUMNS,
    goal_total,
    match_result,
    format_score,
)
from pitchside.operators.skew import deduplicate_by_key

# Substrings of the provider's stage label. Results are limited to the regular season, while the
# schedule also includes other regular stages.
RESULT_STAGE = "Regular Season"
SCHEDULE_STAGE = "Regular"
# Provider status codes for fixtures that are not started, postponed or suspended.
OPEN_STATUSES = ("NS", "PST", "SUSP")

_USED_COLUMNS = (
    "fixture_id",
    "fixture_date",
    "fixture_timestamp",
    "league_id",
    "league_name",
    "league_country",
    "league_season",
    "league_round",
    "teams_home_id",
    "teams_home_name",
    "teams_home_winner",
    "teams_away_id",
    "teams_away_name",
    "teams_away_winner",
    "goals_home",
    "goals_away",
    "score_halftime_home",
    "score_halftime_away",
)

# Validation rules, as SQL predicates on a raw row.
HAS_SCORE = "goals_home IS NOT NULL AND goals_away IS NOT NULL"
_HAS_DISTINCT_TEAMS = "teams_home_id <> teams_away_id"
_IN_RESULT_STAGE = f"contains(league_round, '{RESULT_STAGE}')"
_IN_SCHEDULE_STAGE = f"contains(league_round, '{SCHEDULE_STAGE}')"


def clean_matches(
    raw: DataFrame, keep_unplayed: bool = False, per_pull: bool = False
) -> DataFrame:
    """Return played regular-season matches with result code, goal totals and formatted scores.

    Kick-offs are in UTC and missing half-time goals default to 0. With ``keep_unplayed``,
    fixtures without a complete score are kept, with a null ``match_result``.
    """
    rules = [_IN_RESULT_STAGE, _HAS_DISTINCT_TEAMS] + (
        [] if keep_unplayed else [HAS_SCORE]
    )
    return _with_result_columns(
        filter_valid_fixtures(
            _parse_and_deduplicate(raw.where(" AND ".join(rules)), per_pull)
        )
    )


def parse_match_versions(raw: DataFrame) -> DataFrame:
    """Apply `clean_matches` without deduplication. This is stateless, so it supports streaming."""
    filtered = raw.where(
        f"{_IN_RESULT_STAGE} AND {_HAS_DISTINCT_TEAMS} AND {HAS_SCORE}"
    )
    return _with_result_columns(
        filter_valid_fixtures(_parse_round_and_kickoff(filtered))
    )


def match_results(raw: DataFrame) -> DataFrame:
    """Build the results dataset: winner flags, goals, totals and result code of every match."""
    return clean_matches(raw).selectExpr(*schemas.RESULTS)


def build_fixture_schedule(raw: DataFrame, per_pull: bool = False) -> DataFrame:
    """Build the schedule dataset: teams and kick-off time of every fixture, played or not."""
    return build_schedule_with_results(raw, per_pull).selectExpr(
        *schemas.SCHEDULE, *_pull_key_columns(per_pull)
    )


def build_schedule_with_results(raw: DataFrame, per_pull: bool = False) -> DataFrame:
    """Return all scheduled fixtures; goals and ``match_result`` are set only for clean matches."""
    return filter_valid_fixtures(
        parse_all_fixtures(raw.where(_IN_SCHEDULE_STAGE), per_pull)
    )


def parse_all_fixtures(raw: DataFrame, per_pull: bool = False) -> DataFrame:
    """Parse fixtures like `build_schedule_with_results`, but keep the invalid ones.

    Use `filter_valid_fixtures` to drop them.
    """
    column_rules = {
        "league_round": f"{_IN_SCHEDULE_STAGE} AND {_HAS_DISTINCT_TEAMS}",
        **dict.fromkeys(GOAL_COLUMNS, f"{_IN_RESULT_STAGE} AND {HAS_SCORE}"),
    }
    masked = raw.withColumns(
        {c: F.expr(f"if({rule}, {c}, NULL)") for c, rule in column_rules.items()}
    )
    fixtures = _with_result_columns(_parse_and_deduplicate(masked, per_pull))
    formatted = fixtures.withColumn(
        "fixture_timestamp", F.expr("string(fixture_timestamp)")
    )
    return formatted.selectExpr(
        *schemas.SCHEDULE | schemas.RESULTS, *_pull_key_columns(per_pull)
    )


def filter_valid_fixtures(fixtures: DataFrame) -> DataFrame:
    """Keep the parsed fixtures that have a round number and a kick-off time."""
    return fixtures.where("league_round IS NOT NULL AND fixture_date IS NOT NULL")


def played(fixtures: DataFrame) -> DataFrame:
    """Filter the output of `build_schedule_with_results` to played matches."""
    return fixtures.where("match_result IS NOT NULL")


def get_open_fixture_ids(raw: DataFrame) -> DataFrame:
    """Return the distinct ``fixture_id`` of fixtures whose status is in `OPEN_STATUSES`."""
    is_open = col("fixture_status_short").isin(*OPEN_STATUSES)
    return raw.where(is_open).select("fixture_id").distinct()


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return distinct rejected raw rows with their first rejection reason and occurrence count."""

    def violates(rule: str) -> Column:
        return F.expr(f"({rule}) IS NOT TRUE")

    reason = (
        when(violates(_IN_RESULT_STAGE), "other_stage")
        .when(parse_round_number("league_round").isNull(), "bad_round")
        .when(parse_kickoff_utc("fixture_date").isNull(), "bad_date")
        .when(violates(_HAS_DISTINCT_TEAMS), "bad_teams")
        .when(coalesce(*GOAL_COLUMNS).isNull(), "unplayed")
        .when(violates(HAS_SCORE), "half_score")
    )
    rejected = raw.withColumn("reason", reason).where("reason IS NOT NULL")
    return rejected.groupBy(rejected.columns).agg(count("*").alias("copies"))


def select_required_columns(raw: DataFrame, per_pull: bool = False) -> DataFrame:
    """Select only the provider columns that are used downstream."""
    return raw.selectExpr(*_USED_COLUMNS, *_pull_key_columns(per_pull))


def _pull_key_columns(per_pull: bool) -> list[str]:
    return ["pulled_at"] if per_pull else []


def _parse_round_and_kickoff(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "league_round": parse_round_number("league_round"),
            "fixture_date": parse_kickoff_utc("fixture_date"),
        }
    )


def _parse_and_deduplicate(raw: DataFrame, per_pull: bool) -> DataFrame:
    # League and season are in the key so that filters on them are still pushed down to the scan.
    # The few unparseable rows are dropped later, which keeps Spark from parsing every row twice.
    key = ["fixture_id", *schemas.PROVIDER_SEASON_KEY]
    return deduplicate_by_key(
        _parse_round_and_kickoff(select_required_columns(raw, per_pull)),
        key,
        _pull_key_columns(per_pull),
    )


def _with_result_columns(fixtures: DataFrame) -> DataFrame:
    halftime_exprs = {name: f"coalesce({name}, 0)" for name in HALFTIME_GOAL_COLUMNS}
    return fixtures.withColumns(
        {
            **{name: F.expr(expr) for name, expr in halftime_exprs.items()},
            "halftime_goals_total": goal_total(*halftime_exprs.values()),
            "fulltime_goals_total": goal_total(*GOAL_COLUMNS),
            "match_result": match_result(*GOAL_COLUMNS),
            "halftime_match_result": format_score(*halftime_exprs.values()),
            "fulltime_match_result": format_score(*GOAL_COLUMNS),
        }
    )
