"""A Python data source for WARC archives on any file system supported by pyarrow.

Files are bin-packed into partitions by size. Predicates on the record type and other header
columns are pushed down to the scan, which parses headers first and skips non-matching payloads.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds

from pitchside.llm.warc_records import (
    Headers,
    Record,
    format_record,
    gzip_member,
    scan_records,
)

# Columns that support predicate pushdown, mapped to their WARC headers.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
    "content_length": "content-length",
}
_COLUMNS = {
    "file": ("string", pa.string()),
    "offset": ("long", pa.int64()),
    **dict.fromkeys(HEADER_COLUMNS, ("string", pa.string())),
    "content_length": ("long", pa.int64()),
    "headers": ("map<string,string>", pa.map_(pa.string(), pa.string())),
    "http_headers": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_DEFAULT_PARTITION_BYTES = _DEFAULT_FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 18
_HTTP_HEADER_END_REGEX = re.compile(rb"\r?\n\r?\n")


class WarcSource(ds.DataSource):
    """Data source for the ``warc`` format.

    Reads a single file or a directory of ``.warc`` and ``.warc.gz`` files. The read options are
    ``payloads`` (false for headers only), ``maxPartitionBytes`` and ``minPartitions``. Writes take
    rows with a ``headers`` map and a ``block`` and append new files of about ``maxFileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, (spark_type, _) in _COLUMNS.items()
        )

    def reader(self, schema) -> WarcReader:
        if schema.fieldNames() != list(_COLUMNS):
            raise ValueError("the warc format has a fixed schema")
        return WarcReader(
            self.options["path"],
            self.options.get("payloads", "true").lower() == "true",
            int(self.options.get("maxPartitionBytes", _DEFAULT_PARTITION_BYTES)),
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write in append mode")
        max_file_bytes = int(self.options.get("maxFileBytes", _DEFAULT_FILE_BYTES))
        return WarcWriter(self.options["path"], max_file_bytes)


class WarcReader(ds.DataSourceReader):
    """Reads files without splitting them, since only offset 0 is a guaranteed record boundary."""

    def __init__(
        self, path: str, payloads: bool, max_bytes: int, min_partitions: int
    ) -> None:
        self.path, self.payloads = path, payloads
        self.max_bytes = max_bytes
        self.min_partitions = min_partitions
        self.tests: list[Callable[[Headers], bool | None]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down the filters that can be evaluated on headers and return the rest to Spark."""
        matchers = [_compile_header_filter(predicate) for predicate in filters]
        self.tests = [matcher for matcher in matchers if matcher]
        return [
            predicate for predicate, matcher in zip(filters, matchers) if not matcher
        ]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack the files, largest first, into partitions of roughly equal size."""
        archives = sorted(
            _list_archives(self.path), key=lambda info: (-info.size, info.path)
        )
        target_bytes = min(
            self.max_bytes, sum(info.size for info in archives) / self.min_partitions
        )
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for info in archives:
            if file_groups[-1] and group_bytes + info.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(info.path)
            group_bytes += info.size
        return [ds.InputPartition(group) for group in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in Arrow batches of bounded size."""
        schema = pa.schema(
            {name: arrow_type for name, (_, arrow_type) in _COLUMNS.items()}
        )
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row[-1] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def _rows(self, path: str) -> Iterator[tuple]:
        def matches_filters(headers: Headers) -> bool:
            return all(matcher(headers) for matcher in self.tests)

        file_system, _ = _resolve_path(self.path)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for record in scan_records(file, matches_filters, self.payloads):
                    header_values = (
                        _get_header_value(record.headers, column)
                        for column in HEADER_COLUMNS
                    )
                    yield path, record.offset, *header_values, record.headers, *_split_block(
                        record
                    )
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


@dataclass
class _StagedFiles(ds.WriterCommitMessage):
    """Commit message listing the final names of the files staged by one task attempt."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and commits only those from task attempts that Spark accepts."""

    def __init__(self, path: str, max_file_bytes: int) -> None:
        self.path = path
        self.max_file_bytes = max_file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        file_system, output_dir = _resolve_path(self.path)
        file_system.create_dir(output_dir)
        members = (
            gzip_member(format_record(headers or (), block or b""))
            for batch in iterator
            for headers, block in zip(
                batch["headers"].to_pylist(), _iter_values(batch["block"])
            )
        )
        names = []
        for first_member in members:
            names.append(
                f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
            )
            staging_path = f"{output_dir}/.{names[-1]}"
            with file_system.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as output:
                for member in chain([first_member], members):
                    output.write(member)
                    if output.tell() >= self.max_file_bytes:
                        break
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        file_system, output_dir = _resolve_path(self.path)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, output_dir = _resolve_path(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(f"{output_dir}/.{name}")


def _iter_values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, where local paths are not URL-encoded and S3 uses ``s3a``."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path, re.DOTALL)
    if local_match:
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_path(path)
    if (info := file_system.get_file_info(root)).is_file:
        return [info]
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    return [
        info
        for info in entries
        if info.is_file
        and info.base_name.endswith((".warc", ".warc.gz"))
        and not info.base_name.startswith((".", "_"))
    ]


def _get_header_value(headers: Headers, column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column])
    return int(value) if column == "content_length" else value


def _compile_header_filter(
    predicate: ds.Filter,
) -> Callable[[Headers], bool | None] | None:
    """Compile a filter into a header matcher with SQL null semantics, or None if unsupported."""
    if isinstance(predicate, ds.Not):
        child_matcher = _compile_header_filter(predicate.child)
        return child_matcher and (
            lambda headers: {True: False, False: True}.get(child_matcher(headers))
        )
    column, *nested_fields = predicate.attribute
    if nested_fields or column not in HEADER_COLUMNS:
        return None
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        expect_null = isinstance(predicate, ds.IsNull)
        return (
            lambda headers: (_get_header_value(headers, column) is None) == expect_null
        )
    compare = _COMPARISONS.get(type(predicate))

    def evaluate(headers: Headers) -> bool | None:
        value = _get_header_value(headers, column)
        return None if value is None else compare(value, predicate.value)

    return compare and evaluate


def _split_block(record: Record) -> tuple[str | None, bytes | None]:
    """Split a record's block into HTTP headers (None for non-HTTP blocks) and payload."""
    is_http = record.headers.get("content-type", "").startswith("application/http")
    if record.block is None or not is_http:
        return None, record.block
    http_headers, *body = _HTTP_HEADER_END_REGEX.split(record.block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(body)
