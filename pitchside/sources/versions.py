"""Versioned outputs that are replaced atomically, without deleting previous versions.

A run writes to a new folder under the output path and then publishes a numbered marker file
that points to it. Readers follow the highest marker, so they never see a partial write and
are isolated from the next run::

    matches.csv/_version-000001.json    matches.csv/v000001-<id>/part-*.csv
    matches.csv/_version-000002.json    matches.csv/v000002-<id>/part-*.csv
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources import files

_MARKER_PATTERN = re.compile(r"_version-(\d+)\.json")
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class Version:
    """One version of an output: its folder and the metadata (``details``) saved in its marker."""

    path: str
    number: int
    name: str
    details: dict

    @property
    def folder(self) -> str:
        """The path of the folder containing this version's files."""
        return files.join(self.path, self.name)


def get_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest published version of an output, or None if there is none."""
    marker_matches = filter(
        None, map(_MARKER_PATTERN.fullmatch, files.list_names(spark, path))
    )
    number = max((int(match[1]) for match in marker_matches), default=None)
    if number is None:
        return None
    marker = json.loads(files.read_text(spark, files.join(path, _marker_name(number))))
    return Version(path, number, marker["folder"], marker["details"])


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest version's folder, or the path itself if it contains unversioned files."""
    version = get_latest_version(spark, path)
    if version:
        return version.folder
    visible_names = (
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("_", "."))
    )
    if all(_VERSION_FOLDER_PATTERN.fullmatch(name) for name in visible_names):
        raise FileNotFoundError(f"no dataset at {path}")
    return str(path)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the next version, which inherits the previous ``details``; publish it on success.

    If the block fails, its files are deleted and the previous version stays current.
    """
    previous = get_latest_version(spark, path)
    number, details = (previous.number + 1, previous.details) if previous else (1, {})
    folder = files.ManagedFolder(spark, path, f"v{number:06d}")
    try:
        yield Version(path, number, folder.name, details)
    except BaseException:
        folder.remove()
        raise
    marker_json = json.dumps({"folder": folder.name, "details": details}, indent=1)
    files.publish_text(spark, path, _marker_name(number), marker_json)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish the DataFrame as a new version of a Parquet output and read it back."""
    spark = df.sparkSession
    with new_version(spark, path) as version:
        df.write.parquet(version.folder, mode="append")
    return spark.read.schema(df.schema).parquet(version.folder)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of an output written by `publish_table`."""
    return spark.read.parquet(resolve_current_folder(spark, path))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List old version folders that the latest marker does not reference, for a retention job."""
    version = get_latest_version(spark, path)
    if version is None:
        return []
    references_json = json.dumps([version.name, version.details])
    folder_matches = filter(
        None, map(_VERSION_FOLDER_PATTERN.fullmatch, files.list_names(spark, path))
    )
    return [
        files.join(path, match[0])
        for match in folder_matches
        if int(match[1]) <= version.number and match[0] not in references_json
    ]


def _marker_name(number: int) -> str:
    return f"_version-{number:06d}.json"
