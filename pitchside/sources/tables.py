"""The source tables, each stored as a ``<name>.parquet`` file or folder in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside import schemas
from pitchside.sources import files

SOURCE_TABLES = {
    "raw_fixtures": schemas.RAW_FIXTURES,
    "weekly_pulls": schemas.WEEKLY_PULLS,
    "api_responses": schemas.API_RESPONSES,
    "league_catalog": schemas.LEAGUE_CATALOG,
    "leagues": schemas.LEAGUES,
    "seasons": schemas.SEASONS,
    "teams": schemas.TEAMS,
    "team_market_values": schemas.SCRAPED_MARKET_VALUES,
    "scraped_clubs": schemas.SCRAPED_CLUBS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(SOURCE_TABLES[name])).parquet(
        _table_path(data_dir, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the source table exists in the data directory."""
    return files.exists(spark, _table_path(data_dir, name))


def create_empty_table(spark: SparkSession, schema: schemas.Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {schemas.quoted(name)}"
        for name, dtype in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")
