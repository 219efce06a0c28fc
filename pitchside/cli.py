"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchside.jobs import (
    backfill,
    build,
    bulk_load,
    extract,
    history_files,
    loading,
    rebuild,
    reports,
    weekly,
)
from pitchside.operators.selection import ALL
from pitchside.plans.registry import discover_queries
from pitchside.session import build_session
from pitchside.sources import csv_files, versions
from pitchside.sources.store import Store
from pitchside.sources.tables import read_table
from pitchside.streaming import landing, live_tables
from pitchside.warehouse.views import register_views

Command = Callable[..., DataFrame | None]

_FILE_SINK_STREAMS = {
    "landing": landing.ingest_pulls,
    "results": landing.announce_results,
}
_STORE_SINK_STREAMS = {
    "facts": live_tables.keep_facts_current,
    "streaks": live_tables.keep_streaks_current,
    "draw-rates": live_tables.keep_draw_rates_current,
}
# argparse settings by command parameter name. Parameters with a default become optional flags.
_ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "buckets": {
        "type": int,
        "help": "partitions that each season's leagues are spread over",
    },
    "data_dir": {"help": "folder of the source tables"},
    "history_dir": {"help": "folder of the history's CSV datasets"},
    "extracts": {"nargs": "+", "help": "raw CSV extracts, such as one per season"},
    "extract_path": {"help": "path of the CSV extract"},
    "inbox": {"help": "folder in which CSV extracts of pulls land"},
    "output": {"help": "where to write the result"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "every": {"help": "keep running at this interval, like '10 minutes'"},
    "kind": {"choices": [*_FILE_SINK_STREAMS, *_STORE_SINK_STREAMS]},
    "mode": {"choices": loading.MODES},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the command list",
    },
    "statement": {"help": "a Spark SQL query"},
    "leagues": {"type": int, "nargs": "+", "help": "league ids (default: all)"},
    "seasons": {"type": int, "nargs": "+", "help": "starting years (default: all)"},
}


def _build(spark: SparkSession, store: str, buckets=None) -> None:
    """Create empty staging and warehouse tables, dropping any existing data."""
    build.build_store(Store(spark, store), buckets)


def _extract(
    spark: SparkSession, data_dir: str, extract_path: str, output: str
) -> None:
    """Flatten the landed JSON responses into a CSV extract; list invalid ones in the output."""
    extract.extract_fixtures(
        read_table(spark, data_dir, "api_responses"), extract_path, output
    )


def _restore_files(
    spark: SparkSession, history_dir: str, extracts: list[str], leagues=ALL, seasons=ALL
) -> None:
    """Derive historical CSV datasets from raw extracts, alongside the four maintained manually."""
    raw_df = csv_files.read_extracts(spark, extracts)
    history_files.restore_history_files(raw_df, history_dir, leagues, seasons)


def _bulk_load(spark: SparkSession, store: str, history_dir: str) -> DataFrame:
    """Overwrite all staging tables with the historical CSV datasets."""
    return bulk_load.bulk_load(Store(spark, store), history_dir)


def _rebuild(spark: SparkSession, store: str) -> None:
    """Truncate the warehouse and reload it from staging."""
    rebuild.rebuild_warehouse(Store(spark, store))


def _load(
    spark: SparkSession, mode: str, store: str, data_dir: str, leagues=ALL, seasons=ALL
) -> None:
    """Load the store directly from the source tables: full history or new pulls only."""
    loading.load(Store(spark, store), data_dir, mode, leagues, seasons)


def _weekly(
    spark: SparkSession, store: str, extract_path: str, leagues=ALL, seasons=ALL
) -> None:
    """Load new pulls from a landed CSV extract, or resume an interrupted load."""
    weekly.weekly_load(Store(spark, store), extract_path, leagues, seasons)


def _backfill(
    spark: SparkSession, store: str, data_dir: str, leagues=ALL, seasons=ALL
) -> None:
    """Backfill league seasons missing from the store using the landed responses."""
    responses_df, history_df = (
        read_table(spark, data_dir, n) for n in ("api_responses", "raw_fixtures")
    )
    backfill.backfill(Store(spark, store), responses_df, history_df, leagues, seasons)


def _report(spark: SparkSession, data_dir: str, output: str, seasons=ALL) -> DataFrame:
    """Write the league draw report."""
    reports.write_league_report(
        read_table(spark, data_dir, "raw_fixtures"), output, seasons
    )
    return reports.read_league_report(spark, output)


def _run_stream(
    spark: SparkSession, kind: str, inbox: str, output: str, checkpoint: str, every=None
) -> None:
    """Stream pulls from a landing directory into a table."""
    pulls_df = landing.read_pull_stream(spark, inbox)
    if kind in _FILE_SINK_STREAMS:
        query = _FILE_SINK_STREAMS[kind](pulls_df, output, checkpoint, every)
    else:
        query = _STORE_SINK_STREAMS[kind](
            pulls_df, Store(spark, output), checkpoint, every
        )
    query.awaitTermination()


def _stream_standings(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    store: str,
    checkpoint: str,
    every=None,
) -> None:
    """Stream pulls from a landing directory to update the standings of the listed teams."""
    pulls_df = landing.read_pull_stream(spark, inbox)
    teams_df = read_table(spark, data_dir, "teams")
    target_store = Store(spark, store)
    query = live_tables.start_standings_stream(
        pulls_df, teams_df, target_store, checkpoint, every
    )
    query.awaitTermination()


def _list_queries(spark: SparkSession) -> None:
    """Print the name and description of every predefined query."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, name: str, data_dir: str, output=None) -> DataFrame:
    """Run a predefined query over the source tables."""
    result_df = discover_queries()[name](spark, data_dir)
    return versions.publish_table(result_df, output) if output else result_df


def _run_sql(spark: SparkSession, store: str, statement: str, output=None) -> DataFrame:
    """Run SQL over the warehouse's tables and views."""
    register_views(Store(spark, store))
    result_df = spark.sql(statement)
    return versions.publish_table(result_df, output) if output else result_df


def _superseded(spark: SparkSession, output: str) -> None:
    """Print the folders of a store or other output that its current version no longer needs."""
    for folder in versions.list_superseded_folders(spark, output):
        print(folder)


_COMMANDS: dict[str, Command] = {
    "build": _build,
    "extract": _extract,
    "restore-files": _restore_files,
    "bulk-load": _bulk_load,
    "rebuild": _rebuild,
    "load": _load,
    "weekly": _weekly,
    "backfill": _backfill,
    "report": _report,
    "stream": _run_stream,
    "stream-standings": _stream_standings,
    "list": _list_queries,
    "query": _run_query,
    "sql": _run_sql,
    "superseded": _superseded,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchside").setLevel(logging.INFO)
    result_df = _COMMANDS[args.pop("command")](build_session(), **args)
    if result_df is not None:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pitchside", description="Football league analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            options = _ARGUMENTS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=argparse.SUPPRESS, **options
                )
    return parser
