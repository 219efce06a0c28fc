"""CSV datasets that round-trip losslessly, except that empty strings become null.

Fields are matched to declared types by their header name. Provider extracts use dotted headers
(``teams.home.id``); in DataFrames the dots become underscores.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pitchside import schemas
from pitchside.session import run_concurrently
from pitchside.sources import files
from pitchside.sources.versions import (
    resolve_current_folder,
    get_latest_version,
    new_version,
)

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain line breaks, and a file whose header differs from the others is rejected.
READ_OPTIONS = _CSV_DIALECT | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# Spark reads any field equal to nullValue as null, so use a sentinel to preserve empty strings.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0missing\0"}
# Multiline CSV files are not splittable, so cap each file at about one input split.
MAX_ROWS_PER_FILE = 250_000
SUPERSEDED_BACKUPS_FOLDER = "_superseded"


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str = "gzip",
) -> None:
    """Append rows to a folder as CSV files with headers; ``"none"`` disables compression."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {name: df[schemas.quoted(name)].cast("string") for name in timestamp_columns}
    )
    writer = output_df.write.options(
        **_CSV_DIALECT, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.save(str(folder), "csv", "append", partition_by, compression=compression)


def publish_csv(df: DataFrame, path: str, keep_empty_text: bool = False) -> None:
    """Publish the DataFrame as a new version of a CSV dataset, replacing its contents.

    With ``keep_empty_text``, `read_csv` distinguishes a quoted empty string from null.
    """
    with new_version(df.sparkSession, path) as version:
        write_csv(df, version.folder)
        version.details["keep_empty_text"] = keep_empty_text


def with_dotted_names(df: DataFrame) -> DataFrame:
    """Rename the provider's columns to their dotted JSON paths, as used in extracts."""
    return df.toDF(*[to_dotted_name(name) for name in df.columns])


def to_dotted_name(column: str) -> str:
    """Return the header name that extracts use for a column."""
    return column.replace("_", ".") if column in schemas.RAW_FIXTURES else column


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV dataset with all columns as strings; raise `FileNotFoundError` if it is missing.

    A line with more or fewer fields than the header is kept in `schemas.CORRUPT_RECORD_COLUMN`.
    """
    folder = resolve_current_folder(spark, path)
    corrupt_column = schemas.CORRUPT_RECORD_COLUMN
    headers = spark.read.options(**READ_OPTIONS).csv(folder).columns
    permissive_options = READ_OPTIONS | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt_column,
    }
    string_schema = schemas.to_ddl(dict.fromkeys([*headers, corrupt_column], "string"))
    # Reference every column: Spark only checks a line's field count when none are pruned.
    all_columns_sql = ", ".join([corrupt_column, *map(schemas.quoted, headers)])
    return (
        spark.read.options(**permissive_options)
        .csv(folder, string_schema)
        .withColumn(
            corrupt_column,
            expr(f"if({corrupt_column} IS NULL, NULL, coalesce({all_columns_sql}))"),
        )
        .toDF(*map(_to_column_name, headers), corrupt_column)
    )


def read_csv(
    spark: SparkSession, path: str, schema: schemas.Schema, optional: Iterable[str] = ()
) -> DataFrame:
    """Read a CSV dataset with the given schema; a value of the wrong type fails the job.

    Undeclared columns are dropped. Only ``optional`` columns may be missing, and are read as null.
    """
    folder = resolve_current_folder(spark, path)
    headers = spark.read.options(**READ_OPTIONS).csv(folder).columns
    header_by_column = {
        _to_column_name(header): schemas.quoted(header) for header in headers
    }
    missing = set(schema) - set(header_by_column) - set(optional)
    if missing:
        raise ValueError(f"the header of {path} lacks {sorted(missing)}")
    file_schema = {
        header: schema.get(_to_column_name(header), "string") for header in headers
    }
    version = get_latest_version(spark, path)
    null_options = (
        _KEEP_EMPTY_STRING_OPTIONS
        if version and version.details.get("keep_empty_text")
        else {}
    )
    df = spark.read.options(**READ_OPTIONS, **null_options).csv(
        folder, schemas.to_ddl(file_schema)
    )
    return df.selectExpr(
        *[
            f"CAST({header_by_column.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        ]
    )


def read_extracts(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read provider extracts, such as one per season, and union them as raw fixtures.

    Each path is a file or a folder of files with the same header. Column order may differ
    between paths, and only the fixture id, league and season columns are required.
    """
    optional = set(schemas.RAW_FIXTURES) - {"fixture_id", *schemas.PROVIDER_SEASON_KEY}
    readers = [
        partial(read_csv, spark, path, schemas.RAW_FIXTURES, optional) for path in paths
    ]
    if not readers:
        raise ValueError("name at least one extract")
    return reduce(DataFrame.unionByName, run_concurrently(spark, *readers))


def write_backup(
    df: DataFrame,
    folder: str,
    name: str,
    suffix: str = "",
    run_date: datetime.date | None = None,
) -> str:
    """Write the DataFrame to ``name_YYYY_MM_DD[_suffix].csv`` in the folder and return that name.

    The date defaults to today. A backup is a plain folder of CSV files that any tool can read. An
    existing backup of the same name is moved to `SUPERSEDED_BACKUPS_FOLDER`; others are untouched.
    """
    date_str = (run_date or datetime.date.today()).strftime("%Y_%m_%d")
    backup_name = "_".join(filter(None, [name, date_str, suffix])) + ".csv"
    if "/" in backup_name:
        raise ValueError(f"a backup's name cannot hold a slash: {backup_name!r}")
    temp_folder = files.ManagedFolder(df.sparkSession, folder, "_draft")
    try:
        write_csv(df, temp_folder.path, compression="none")
    except BaseException:
        temp_folder.remove()
        raise
    archive_path = files.join(
        folder, SUPERSEDED_BACKUPS_FOLDER, f"{backup_name}-{uuid.uuid4().hex}"
    )
    temp_folder.publish_as(files.join(folder, backup_name), archive_path)
    return backup_name


def _to_column_name(header: str) -> str:
    return header.replace(".", "_")
