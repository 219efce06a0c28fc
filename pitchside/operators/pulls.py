"""Operators on weekly pulls. A pull is a full snapshot of one league season as of ``pulled_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
)

from pitchside import schemas
from pitchside.functions.calendar import week_start
from pitchside.functions.scores import format_score
from pitchside.operators import cleaning, merging, standings
from pitchside.operators.skew import broadcast_or_materialize
from pitchside.schemas import PROVIDER_PULL_KEY, PROVIDER_SEASON_KEY, STANDINGS_KEY

# 2**14 registers give distinct counts with a standard error below 1 percent.
HLL_LG_CONFIG_K = 14
UNKNOWN_COUNTRY = "unknown"


def newest_pulls(pulls: DataFrame) -> DataFrame:
    """Return the latest ``pulled_at`` for each league season."""
    return pulls.groupBy(*PROVIDER_SEASON_KEY).agg(
        F.max("pulled_at").alias("pulled_at")
    )


def filter_latest_pulls(pulls: DataFrame) -> DataFrame:
    """Keep only the rows from each league season's latest pull."""
    return pulls.join(
        broadcast_or_materialize(newest_pulls(pulls)),
        list(PROVIDER_PULL_KEY),
        "left_semi",
    )


def split_last_week_pulls(pulls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (earlier, recent), where recent is within six days of the latest pull overall."""
    max_pulled_at = pulls.agg(F.max("pulled_at").cast("string")).first()[0]
    cutoff = lit(max_pulled_at).cast("timestamp_ntz") - expr("INTERVAL 6 DAYS")
    is_recent = col("pulled_at") >= cutoff
    return pulls.where(~is_recent), pulls.where(is_recent)


def get_first_seen_standings(pulled_matches: DataFrame) -> DataFrame:
    """Return each round standings row from the earliest pull that contains it."""
    standings_per_pull = standings.compute_round_standings(
        pulled_matches, per_pull=True
    )
    return merging.deduplicate_versions(
        standings_per_pull, STANDINGS_KEY, merging.FIRST
    )


def get_latest_standings(pulls: DataFrame) -> DataFrame:
    """Return the round standings computed from each league season's latest pull."""
    matches = cleaning.clean_matches(filter_latest_pulls(pulls), per_pull=True)
    return standings.compute_round_standings(matches, per_pull=True)


def with_known_results(schedule: DataFrame, results: DataFrame) -> DataFrame:
    """Join each pulled fixture to its stored result, if that was known as of the pull."""
    known_results = merging.prefilter_by_batch_keys(
        results, schedule, ["fixture_id"]
    ).selectExpr("fixture_id AS result_of", "pulled_at AS known_at", *schemas.SCORE)
    join_condition = expr(
        "fixture_id = result_of AND (known_at IS NULL OR known_at <= pulled_at)"
    )
    fixtures = schedule.selectExpr(*schemas.SCHEDULE, "pulled_at")
    return fixtures.join(known_results, join_condition, "left").drop(
        "result_of", "known_at"
    )


def summarize_result_history(pulled_results: DataFrame) -> DataFrame:
    """Count the pulled versions of each fixture's result and flag whether the score changed."""
    return pulled_results.groupBy("fixture_id").agg(
        count("*").alias("versions"),
        expr(
            "min(goals_home) < max(goals_home) OR min(goals_away) < max(goals_away)"
        ).alias("was_amended"),
    )


def find_stale_standings(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Find stored standings that are missing from ``fresh`` or differ in totals or position."""

    def select_comparison_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *STANDINGS_KEY,
            f"team_position AS {prefix}_position",
            f"pts AS {prefix}_pts",
            f"struct(w, d, l, gf, ga) AS {prefix}_totals",
        )

    finding_sql = """CASE WHEN fresh_position IS NULL THEN 'stored_only'
                      WHEN stored_totals <> fresh_totals THEN 'totals'
                      WHEN stored_position <> fresh_position THEN 'position' END AS finding"""
    value_columns = ("stored_position", "stored_pts", "fresh_position", "fresh_pts")
    return (
        select_comparison_columns(stored, "stored")
        .join(select_comparison_columns(fresh, "fresh"), list(STANDINGS_KEY), "left")
        .selectExpr(*STANDINGS_KEY, finding_sql, *value_columns)
        .where("finding IS NOT NULL")
    )


def pull_changes(pulls: DataFrame) -> DataFrame:
    """Return the fixture, date and score changes between consecutive pulls of a league season.

    Each row is emitted as the new state for its own pull and as the old state for the next
    pull, so a single aggregation both pairs the states and removes duplicates.
    """
    pull_window = Window.partitionBy(*PROVIDER_SEASON_KEY).orderBy("pulled_at")
    pull_sequence = (
        pulls.select(*PROVIDER_PULL_KEY)
        .distinct()
        .withColumns(
            {
                "previous_pull": lag("pulled_at").over(pull_window),
                "next_pull": lead("pulled_at").over(pull_window),
            }
        )
    )
    states = (
        pulls.withColumn("score", format_score("goals_home", "goals_away"))
        .join(broadcast_or_materialize(pull_sequence), list(PROVIDER_PULL_KEY))
        .selectExpr(
            "league_id",
            "league_season AS season",
            "fixture_id",
            "fixture_date",
            "score",
            """stack(2, if(previous_pull IS NULL, NULL, pulled_at), true, next_pull, false)
               AS (compared_at, is_new)""",
        )
        .where("compared_at IS NOT NULL")
    )
    key_columns = ["league_id", "season", "pulled_at", "fixture_id"]
    paired_states = (
        states.withColumnRenamed("compared_at", "pulled_at")
        .groupBy(key_columns)
        .agg(
            expr("bool_or(NOT is_new) AS was_there"),
            expr("bool_or(is_new) AS is_there"),
            expr("max(if(is_new, NULL, fixture_date)) AS old_date"),
            expr("max(if(is_new, fixture_date, NULL)) AS new_date"),
            expr("max(if(is_new, NULL, score)) AS old_score"),
            expr("max(if(is_new, score, NULL)) AS new_score"),
        )
    )
    changes_sql = """stack(
        2,
        CASE WHEN NOT was_there THEN 'added'
             WHEN NOT is_there THEN 'removed'
             WHEN NOT old_date <=> new_date THEN 'rescheduled' END, old_date, new_date,
        CASE WHEN NOT (was_there AND is_there) OR old_score <=> new_score THEN NULL
             WHEN old_score IS NULL THEN 'scored'
             WHEN new_score IS NULL THEN 'blanked'
             ELSE 'amended' END, old_score, new_score
    ) AS (change_kind, old_value, new_value)"""
    return paired_states.selectExpr(*key_columns, changes_sql).where(
        "change_kind IS NOT NULL"
    )


def summarize_pulls(pulls: DataFrame) -> DataFrame:
    """Count each pull's rows, distinct fixtures, and distinct fixtures with a score."""
    per_fixture = pulls.groupBy(*PROVIDER_PULL_KEY, "fixture_id").agg(
        count("*").alias("copies"), expr(f"bool_or({cleaning.HAS_SCORE}) AS has_score")
    )
    return per_fixture.groupBy(*PROVIDER_PULL_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("fixtures"),
        count_if("has_score").alias("with_score"),
    )


def estimate_pull_coverage(pulls: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct fixture and team counts per country and week.

    The weekly HyperLogLog sketches are merged for the cumulative ``fixtures_so_far``, so the
    pulls are scanned only once.
    """

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(column, HLL_LG_CONFIG_K)

    country = coalesce("league_country", lit(UNKNOWN_COUNTRY)).alias("country")
    weekly = pulls.groupBy(country, week_start("pulled_at").alias("week_start")).agg(
        count("*").alias("row_count"),
        build_sketch("fixture_id").alias("fixtures"),
        hll_union(build_sketch("teams_home_id"), build_sketch("teams_away_id")).alias(
            "teams"
        ),
    )
    cumulative_sketch = hll_union_agg("fixtures").over(
        Window.partitionBy("country").orderBy("week_start")
    )
    return weekly.select(
        "country",
        "week_start",
        "row_count",
        hll_sketch_estimate("fixtures").alias("fixture_count"),
        hll_sketch_estimate("teams").alias("team_count"),
        hll_sketch_estimate(cumulative_sketch).alias("fixtures_so_far"),
    )
