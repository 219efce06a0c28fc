"""Append-only streams: the landing table and the feed of new results.

Both use Spark's file sink, whose metadata log gives exactly-once output for every input file,
even across restarts. Read their folders with ``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchside import schemas
from pitchside.functions.in_task import without_copies
from pitchside.operators import cleaning
from pitchside.sources import csv_files
from pitchside.streaming.triggers import start

RESULT_FEED_SCHEMA = schemas.pick(
    schemas.FACT_RESULTS,
    [*schemas.SEASON_KEY, "fixture_id", "goals_home", "goals_away", "match_result"],
)


def read_pull_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the CSV extracts that land in a folder as a typed stream.

    The stream fails on a file whose header does not match `schemas.WEEKLY_PULLS`, in order.
    """
    file_schema = {
        csv_files.to_dotted_name(name): dtype
        for name, dtype in schemas.WEEKLY_PULLS.items()
    }
    reader = spark.readStream.schema(schemas.to_ddl(file_schema)).options(
        **csv_files.READ_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(str(folder)).toDF(*schemas.WEEKLY_PULLS)


def ingest_pulls(
    pulled_rows: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append every raw row of the stream to a Parquet landing table."""
    return start(_parquet_sink(pulled_rows, table_path), checkpoint, every)


def announce_results(
    pulled_rows: DataFrame, feed_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct score of each fixture to a feed the first time it appears in a pull.

    Duplicates can arrive any number of weeks later, so there is no watermark. The state store
    holds one small key per emitted score, distributed across all shuffle partitions.
    """
    matches_df = cleaning.parse_match_versions(pulled_rows).withColumnRenamed(
        "league_season", "season"
    )
    # Pre-deduplicate within tasks to avoid skew: streaming deduplication only runs after the shuffle.
    pre_deduped_df = matches_df.select(*RESULT_FEED_SCHEMA).mapInArrow(
        without_copies, schemas.to_ddl(RESULT_FEED_SCHEMA)
    )
    return start(
        _parquet_sink(pre_deduped_df.dropDuplicates(), feed_path), checkpoint, every
    )


def _parquet_sink(stream_df: DataFrame, path: str) -> DataStreamWriter:
    return stream_df.writeStream.format("parquet").option("path", str(path))
