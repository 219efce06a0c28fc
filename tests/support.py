"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchside import schemas
from pitchside.sources.store import Store, Table
from pitchside.sources.tables import SOURCE_TABLES

SEASON_START = datetime.datetime(2022, 8, 6, 15)


def data_dir(scale: str) -> str:
    """Return the source table directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def week_timestamp(week: int) -> datetime.datetime:
    """Return the timestamp of the given week's data pull."""
    return datetime.datetime(2022, 11, 1, 6, 0, 0, 123456) + datetime.timedelta(
        weeks=week
    )


def fixture(
    fixture_id: int,
    round_number: int,
    home: int,
    away: int,
    score: str | None = None,
    **overrides,
) -> dict:
    """Build a raw fixture row for league 1, season 2022, with kickoff in the week of its round."""
    kickoff = SEASON_START + datetime.timedelta(weeks=round_number - 1)
    goals_home, goals_away = map(int, score.split(":")) if score else (None, None)
    return {
        "fixture_id": fixture_id,
        "fixture_date": kickoff.isoformat() + "+00:00",
        "league_id": 1,
        "league_season": 2022,
        "league_round": f"Regular Season - {round_number}",
        "teams_home_id": home,
        "teams_home_name": f"Team {home}",
        "teams_away_id": away,
        "teams_away_name": f"Team {away}",
        "goals_home": goals_home,
        "goals_away": goals_away,
    } | overrides


def pull(week: int, *fixtures: dict) -> list[dict]:
    """Return the fixture rows with `pulled_at` set to the given week's timestamp."""
    return [row | {"pulled_at": week_timestamp(week)} for row in fixtures]


def create_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_sources(source_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all source tables as Parquet files; tables not provided are written empty."""
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def collect_tables(store: Store, tables: Iterable[Table]) -> dict[str, list[tuple]]:
    """Collect the rows of each stored table, dropping `id` because it depends on load order."""
    snapshot = store.snapshot()
    return {
        table.full_name: values(snapshot.read(table).drop("id")) for table in tables
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in the directory."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return connection


def assert_same_rows(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `actual` matches the SQL result's columns, types and rows, ignoring row order."""
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_close(*(zip(*table.to_pydict().values()) for table in (actual, expected)))


def assert_close(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    return pa.Table.from_pylist(list(rows), arrow_schema)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
