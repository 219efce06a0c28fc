"""Shared input datasets and output locations for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import cleaning, market_values
from pitchside.operators.selection import FixedSeasons
from pitchside.sources import scratch
from pitchside.sources.store import Store
from pitchside.sources.tables import read_table

# Default seasons that wide reports pivot into columns.
REPORT_SEASONS = FixedSeasons([2018, 2019, 2020, 2021, 2022])


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the played regular-season matches from the historical data."""
    return cleaning.clean_matches(read_table(spark, data_dir, "raw_fixtures"))


def load_matches_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `matches` without the deduplication shuffle, for queries unaffected by duplicates."""
    return cleaning.parse_match_versions(read_table(spark, data_dir, "raw_fixtures"))


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical schedule, with results for played fixtures."""
    return cleaning.build_schedule_with_results(
        read_table(spark, data_dir, "raw_fixtures")
    )


def load_pulled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the played regular-season matches from every weekly pull."""
    return cleaning.clean_matches(
        read_table(spark, data_dir, "weekly_pulls"), per_pull=True
    )


def squad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each team's total market value per season."""
    raw_values = read_table(spark, data_dir, "team_market_values")
    return market_values.squad_values(
        market_values.convert_market_values(raw_values).accepted
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new temporary folder if it is not set."""
    return output_dir or scratch.create_temp_folder(spark)


def open_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in ``output_dir``, or in a temporary folder if it is not set."""
    return Store(spark, resolve_output_folder(spark, output_dir))
