"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's sorted entry names, a file's own name, or nothing if the path is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file; raise `FileExistsError` if it already exists."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, join(folder, f".draft-{uuid.uuid4().hex}")
    )
    with closing(file_system.create(temp_path, False)) as output_stream:
        output_stream.write(bytearray(text.encode()))
    _, target = _resolve_hadoop_path(spark, join(folder, name))
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{join(folder, name)} was written by another run")


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._file_system, self._made = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._made, True)

    def publish_as(self, path: str, archive_path: str) -> None:
        """Rename the folder to ``path``, first moving anything there to ``archive_path``."""
        (_, target), (_, archive) = _resolve_hadoop_path(
            self._spark, path
        ), _resolve_hadoop_path(self._spark, archive_path)
        if self._file_system.exists(target):
            self._file_system.mkdirs(archive.getParent())
            self._file_system.rename(target, archive)
        if self._file_system.exists(target) or not self._file_system.rename(
            self._made, target
        ):
            raise FileExistsError(f"{path} could not be replaced")

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._made)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
