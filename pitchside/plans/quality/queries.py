"""Data quality checks on keys and columns, and audits of the weekly pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import doubts, marts, pulls, standings
from pitchside.plans import inputs
from pitchside.plans.warehouse.queries import dim_league_season
from pitchside.schemas import POSITION_KEY, SEASON_KEY, STANDINGS_KEY
from pitchside.session import run_concurrently
from pitchside.sources.scratch import materialize
from pitchside.sources.tables import read_table
from pitchside.sources.versions import publish_table
from pitchside.warehouse import checks


def pull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fixture, date and score changes between consecutive pulls of a season."""
    return pulls.pull_changes(read_table(spark, data_dir, "weekly_pulls"))


def stale_standings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standings stored by weekly loads that differ from a rebuild using the latest pull."""
    stored_standings = pulls.get_first_seen_standings(
        inputs.load_pulled_matches(spark, data_dir)
    )
    latest_standings = pulls.get_latest_standings(
        read_table(spark, data_dir, "weekly_pulls")
    )
    return pulls.find_stale_standings(stored_standings, latest_standings)


def approx_pull_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of pulled fixtures and teams with sketches."""
    return pulls.estimate_pull_coverage(read_table(spark, data_dir, "weekly_pulls"))


def doubtful_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted matches whose status, winner flags or period scores contradict the result."""
    return doubts.find_suspect_results(read_table(spark, data_dir, "raw_fixtures"))
