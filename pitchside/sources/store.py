"""A set of Parquet tables with atomic multi-table commits.

The store is one versioned output (see `pitchside.sources.versions`) whose marker maps each
partition of each table to plain Parquet folders. A load reads the partitions that contain its
keys, rewrites them and points the marker at the new folders. Other partitions are untouched.

A store supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, monotonically_increasing_id

from pitchside import schemas
from pitchside.session import run_concurrently
from pitchside.sources import files, scratch
from pitchside.sources.tables import create_empty_table
from pitchside.sources.versions import Version, get_latest_version, new_version

DEFAULT_BUCKETS = 8

# Bucketing expression per partition column; other columns partition by value. The provider numbers
# a season's fixtures consecutively, so bucketing by id range keeps a pull within a few partitions.
_BUCKET_EXPRS = {
    "league_id": "pmod(hash(bigint(league_id)), {buckets})",
    "fixture_id": "pmod(shiftright(bigint(fixture_id), 10), 4 * {buckets})",
}
_PARTITION, _WHOLE_TABLE = "part", "all"

#: Maps each partition name to its folders, relative to the store.
_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table.

    ``replaced_by`` is the upsert key, and ``partitioned_by`` is the subset of it that determines
    a row's partition. Rows written without the table's ``id`` column get unique ids above its
    high-water mark. ``rows_per_file`` caps the rows per output file; 0 means no limit.
    """

    layer: str
    name: str
    columns: schemas.Schema
    replaced_by: Sequence[str] = ()
    partitioned_by: Sequence[str] = ()
    rows_per_file: int = 0

    @property
    def full_name(self) -> str:
        """The layer-qualified name, such as ``api.fixtures``."""
        return f"{self.layer}.{self.name}"


class Snapshot:
    """A read-only view of the tables at one version of the store."""

    def __init__(self, spark: SparkSession, version: Version) -> None:
        self.spark = spark
        self._version = version
        self._tables = version.details.setdefault("tables", {})
        self._looked_up: dict[tuple, tuple[DataFrame, set[str]]] = {}

    def table_names(self) -> list[str]:
        """Return the full names of the tables that have been created or written."""
        return sorted(self._tables)

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has had no writes since it was truncated; reads no data."""
        return not self._folders(table)

    def greatest_id(self, table: Table) -> int:
        """Return the table's ``id`` high-water mark since it was last truncated, or 0."""
        return self._entry(table)["greatest_id"]

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table; the result is empty if it was never written.

        With ``near``, prune the scan to the partitions that its rows map to. It may have only
        some of the partition columns: league ids alone select all seasons of those leagues.
        """
        folders = self._folders(table)
        partition_names = (
            folders if near is None else self._partitions_near(table, near)
        )
        return self._scan(table, {name: folders[name] for name in partition_names})

    def partition_of(self, table: Table) -> Column:
        """Return an expression for each row's partition name in the table."""
        return self._partition_name(table.partitioned_by)

    def _entry(self, table: Table) -> dict:
        entry = self._tables.get(table.full_name) or _empty_manifest_entry(table)
        if entry["columns"] != table.columns:
            raise ValueError(
                f"{table.full_name} is stored with other columns: {entry['columns']}"
            )
        return entry

    def _folders(self, table: Table) -> _PartitionFolders:
        return self._entry(table)["partitions"]

    def _partition_name(self, columns: Sequence[str]) -> Column:
        buckets = self._version.details["buckets"]
        partition_exprs = (
            _BUCKET_EXPRS.get(name, name).format(buckets=buckets) for name in columns
        )
        return concat_ws(
            "_",
            *(F.expr(f"coalesce(string({expr}), 'null')") for expr in partition_exprs),
        )

    def _partitions_near(self, table: Table, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows map to, collecting only distinct names."""
        existing_partitions = self._folders(table)
        filter_columns = tuple(
            name for name in table.partitioned_by if name in df.columns
        )
        if not existing_partitions or not filter_columns:
            return list(existing_partitions)
        if (id(df), filter_columns) not in self._looked_up:
            partition_rows = (
                df.select(self._partition_name(filter_columns)).distinct().collect()
            )
            self._looked_up[id(df), filter_columns] = df, {
                row[0] for row in partition_rows
            }
        _, target_names = self._looked_up[id(df), filter_columns]

        def project_partition_name(name: str) -> str:
            partition_values = dict(zip(table.partitioned_by, name.split("_")))
            return "_".join(partition_values[column] for column in filter_columns)

        return [
            name
            for name in existing_partitions
            if project_partition_name(name) in target_names
        ]

    def _scan(self, table: Table, partitions: _PartitionFolders) -> DataFrame:
        paths = [
            files.join(self._version.path, folder)
            for folders in partitions.values()
            for folder in folders
        ]
        if not paths:
            return create_empty_table(self.spark, table.columns)
        reader = self.spark.read.schema(schemas.to_ddl(table.columns))
        return reader.parquet(*paths, recursiveFileLookup=True)


class Transaction(Snapshot):
    """The store's next version. It reads its own writes; threads may write different tables."""

    def before_next_write(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from this transaction's later writes."""
        details = {**self._version.details, "tables": dict(self._tables)}
        return Snapshot(self.spark, replace(self._version, details=details))

    def drop_all(self, buckets: int | None = None) -> None:
        """Drop every table. This is the only time the number of ``buckets`` can change."""
        if buckets is not None and buckets < 1:
            raise ValueError(f"a store needs at least one bucket: {buckets}")
        self._tables.clear()
        self._looked_up.clear()
        self._version.details["buckets"] = buckets or self._version.details["buckets"]

    def clear(self, table: Table) -> None:
        """Create the table, or truncate it if it exists."""
        self._tables[table.full_name] = _empty_manifest_entry(table)

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows."""
        self.clear(table)
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Append to the table and return the written rows.

        Set ``arranged`` to skip the shuffle when each task already holds few table partitions.
        """
        return self._add(table, self._write(table, df, arranged))

    def append_split(
        self,
        column: str,
        tables: Mapping[int, Table],
        df: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Route rows to tables by ``column`` in one pass; the tables must have the same layout."""
        folder = self._write_files(
            next(iter(tables.values())), df, column, arranged=arranged
        )
        for value, table in tables.items():
            self._add(
                table, self._written(table, files.join(folder, f"{column}={value}"))
            )

    def replace(
        self, table: Table, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the rows, replacing all existing rows with the same key; return the written rows.

        Pass ``keys``, which must include every key in ``df``, to also delete the existing rows of
        keys that have no new rows.
        """
        if keys is None:
            new_partitions = self._write(table, df)
            self._drop_keys(
                table,
                self._scan(table, new_partitions),
                new_partitions.keys() & self._folders(table).keys(),
            )
        else:
            new_partitions, _ = run_concurrently(
                self.spark,
                lambda: self._write(table, df),
                lambda: self._drop_keys(
                    table, keys, self._partitions_near(table, keys)
                ),
            )
        return self._add(table, new_partitions)

    def _drop_keys(
        self, table: Table, keys: DataFrame, partition_names: Iterable[str]
    ) -> None:
        """Rewrite the given partitions without the rows that match ``keys``."""
        unaffected_partitions = dict(self._folders(table))
        affected_partitions = {
            name: unaffected_partitions.pop(name) for name in partition_names
        }
        if affected_partitions:
            key_columns = list(table.replaced_by)
            retained_df = self._scan(table, affected_partitions).join(
                keys.select(key_columns), key_columns, "left_anti"
            )
            self._update(
                table,
                partitions=unaffected_partitions | self._write(table, retained_df),
            )

    def _add(self, table: Table, new_partitions: _PartitionFolders) -> DataFrame:
        existing_partitions = self._folders(table)
        written_df = self._scan(table, new_partitions)
        merged_partitions = {
            name: existing_partitions.get(name, []) + folders
            for name, folders in new_partitions.items()
        }
        self._update(table, partitions=existing_partitions | merged_partitions)
        if new_partitions and "id" in table.columns:
            max_id = written_df.agg(F.max("id")).first()[0] or 0
            self._update(table, greatest_id=max(max_id, self.greatest_id(table)))
        return written_df

    def _update(self, table: Table, **changes: object) -> None:
        self._tables[table.full_name] = self._entry(table) | changes

    def _write(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> _PartitionFolders:
        return self._written(table, self._write_files(table, df, arranged=arranged))

    def _write_files(
        self, table: Table, df: DataFrame, *split_by: str, arranged: bool = False
    ) -> str:
        partition_columns = list(split_by)
        if table.partitioned_by:
            partition_columns.append(_PARTITION)
            df = df.withColumn(_PARTITION, self.partition_of(table))
            if not arranged:
                # One task per partition, unless it is large enough for Spark to split it.
                df = df.hint("rebalance", _PARTITION)
            df = df.sortWithinPartitions(*partition_columns, *table.partitioned_by)
        if "id" in table.columns and "id" not in df.columns:
            first_id = self.greatest_id(table) + 1
            df = df.withColumn("id", monotonically_increasing_id() + first_id)
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        folder = files.join(
            self._version.name, f"{table.full_name}-{uuid.uuid4().hex[:8]}"
        )
        writer = df.selectExpr(*cast_exprs, *partition_columns).write.partitionBy(
            partition_columns
        )
        if table.rows_per_file:
            writer = writer.option("maxRecordsPerFile", table.rows_per_file)
        writer.parquet(files.join(self._version.path, folder))
        return folder

    def _written(self, table: Table, folder: str) -> _PartitionFolders:
        if not table.partitioned_by:
            return {_WHOLE_TABLE: [folder]}
        prefix = f"{_PARTITION}="
        return {
            name.removeprefix(prefix): [files.join(folder, name)]
            for name in files.list_names(
                self.spark, files.join(self._version.path, folder)
            )
            if name.startswith(prefix)
        }


@dataclass(frozen=True)
class Store:
    """The tables stored under one path.

    Leagues are hashed into `DEFAULT_BUCKETS` buckets unless the store was built with a different
    count (`pitchside.jobs.build`). The cost of a load scales with the size of the buckets it
    touches, so a large store should use many.
    """

    spark: SparkSession
    path: str

    def create_if_missing(self) -> None:
        """Publish an empty initial version if the store does not exist."""
        if get_latest_version(self.spark, self.path) is None:
            with self.transaction():
                pass

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published version, isolated from later loads."""
        version = get_latest_version(self.spark, self.path)
        if version is None:
            raise FileNotFoundError(f"no store at {self.path}")
        return Snapshot(self.spark, version)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest published version."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit, or roll them back if it fails."""
        with scratch.workspace(self.spark), new_version(
            self.spark, self.path
        ) as version:
            version.details.setdefault("buckets", DEFAULT_BUCKETS)
            yield Transaction(self.spark, version)


def _empty_manifest_entry(table: Table) -> dict:
    return {"columns": dict(table.columns), "partitions": {}, "greatest_id": 0}
