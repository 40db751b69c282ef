"""Named Parquet tables with atomic multi-table commits.

Jobs only ever write new folders. A versioned manifest lists the folders of every table, and
publishing the next manifest atomically makes a job's writes visible. Reading a table is a plain
scan of its folders.

Tables that are updated by key are partitioned, and an update rewrites only the affected partitions.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from typing import Any, TypedDict
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagecurve.sources.folders import Folder
from wagecurve.sources.parquet_table import ParquetTable

_writer_locks: WeakValueDictionary[str, threading.RLock] = WeakValueDictionary()


class _Manifest(TypedDict):
    version: int
    tables: dict[str, ParquetTable]
    marks: dict[str, Any]


class ConcurrentChangeError(RuntimeError):
    """Raised when another job committed first. No changes were applied; retry the job."""


class Snapshot:
    """A read-only view of all tables as of one commit."""

    def __init__(self, spark: SparkSession, manifest: _Manifest):
        self.spark = spark
        self.version = manifest["version"]
        self._tables = manifest["tables"]
        self._marks = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name).schema)

    def table(self, name: str) -> DataFrame:
        return self._entry(name).read(self.spark)

    def around(self, name: str, keys_df: DataFrame, partition_by: str) -> DataFrame:
        """Read only the partitions that may contain the keys in ``keys_df``.

        Reads the whole table unless it is partitioned by the SQL expressions ``partition_by``.
        """
        entry = self._entry(name)
        return entry.read(self.spark, entry.partitions_of(keys_df, partition_by))

    def sql(self, query: str) -> DataFrame:
        """Run SQL after registering every table as a temporary view of the same name."""
        for name in self._tables:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a job's last batch ID."""
        return self._marks.get(name, default)

    def origin(self, name: str) -> str | None:
        """Return an ID that is stable across updates and changes when the table is replaced."""
        return self.mark(f"origin:{name}")

    def revisions(self, *names: str) -> list[str | None]:
        """Return each table's revision ID, which changes on every write to that table."""
        return [self.mark(f"revision:{name}") for name in names]

    def is_current(self, result_name: str, input_tables: Iterable[str]) -> bool:
        """Return whether a result and its input tables are unmodified since ``mark_current``."""
        return self.mark(f"current:{result_name}") == self.revisions(
            result_name, *input_tables
        )

    def folders(self) -> set[str]:
        """Return all folders this snapshot references. Only older snapshots need the others."""
        return {folder for table in self._tables.values() for folder in table.folders}

    def _entry(self, name: str) -> ParquetTable:
        if name not in self:
            raise KeyError(f"No table {name!r}; the warehouse has {self.names()}")
        return self._tables[name]


class Transaction(Snapshot):
    """A writable snapshot whose reads include its own uncommitted writes."""

    def __init__(self, spark: SparkSession, manifest: _Manifest, root: str):
        super().__init__(spark, manifest)
        self._root = root

    def set_mark(self, name: str, value: Any) -> None:
        self._marks[name] = value

    def mark_current(self, result_name: str, input_tables: Iterable[str]) -> None:
        """Record that a table or other derived result is up to date with its input tables."""
        self.set_mark(
            f"current:{result_name}", self.revisions(result_name, *input_tables)
        )

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        expected_rows: int = 0,
    ) -> None:
        """Create an empty, optionally partitioned table, replacing any table of the same name."""
        self._start(name, ParquetTable.empty(schema, partition_by, expected_rows))

    def create_if_absent(self, name: str, schema: StructType) -> None:
        if name not in self:
            self.create(name, schema)

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table. The source files are never modified."""
        folders = [Folder(self.spark, path).path]
        self._start(name, replace(ParquetTable.empty(schema), folders=folders))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's rows and schema, creating it if absent."""
        self._start(
            name, ParquetTable.empty(df.schema).append(df, self._new_folder(name))
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Columns missing on either side read as null."""
        self.create_if_absent(name, df.schema)
        self._revise(name, self._entry(name).append(df, self._new_folder(name)))

    def rewrite(
        self,
        name: str,
        keys_df: DataFrame,
        partition_by: str,
        transform: Callable[[DataFrame], DataFrame],
        key_columns: Sequence[str] = (),
    ) -> None:
        """Rewrite the partitions that may contain the keys by applying ``transform`` to them.

        The first rewrite partitions the whole table; later ones touch only affected partitions.
        If ``transform`` only affects rows that match ``keys_df`` on certain columns, pass those as
        ``key_columns`` so that the remaining rows are copied without a shuffle.
        """
        self._revise(
            name,
            self._entry(name).rewrite(
                keys_df, partition_by, transform, self._new_folder(name), key_columns
            ),
        )

    def compact(self, name: str) -> None:
        """Compact a table to one folder per partition, scaling the partition count to its size."""
        self._tables[name] = self._entry(name).compact(
            self.spark, self._new_folder(name)
        )

    def _start(self, name: str, table: ParquetTable) -> None:
        self._revise(_validate_name(name), table)
        self.set_mark(f"origin:{name}", uuid.uuid4().hex)

    def _revise(self, name: str, table: ParquetTable) -> None:
        self._tables[name] = table
        self.set_mark(f"revision:{name}", uuid.uuid4().hex)

    def _new_folder(self, name: str) -> str:
        return f"{self._root}/{_validate_name(name)}/{self.version + 1:010d}-{uuid.uuid4().hex}"


class TableStore:
    """A transactional store for the tables under one root folder on shared storage.

    Writers within an application are serialized by a lock. Across applications, the second of two
    concurrent commits fails, provided the file system's rename does not overwrite, as on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._manifests = Folder(spark, f"{root}/_manifests")
        self.root = self._manifests.path.removesuffix("/_manifests")
        self._turn = _writer_locks.setdefault(self.root, threading.RLock())
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._newest())

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and return it as stored."""
        with self.transaction() as txn:
            txn.replace(name, df)
        return txn.table(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes if the block exits without an exception."""
        with self._turn:
            manifest = self._newest()
            original_json = _serialize_manifest(manifest)
            yield Transaction(self.spark, manifest, self.root)
            if _serialize_manifest(manifest) != original_json:
                self._publish(manifest | {"version": manifest["version"] + 1})

    def _publish(self, manifest: _Manifest) -> None:
        try:
            self._manifests.publish_text(
                _format_manifest_name(manifest["version"]),
                _serialize_manifest(manifest),
            )
        except FileExistsError as conflict:
            raise ConcurrentChangeError(self.root) from conflict

    def _newest(self) -> _Manifest:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search finds it without listing the folder.
        """
        version, step = self._known_version, 1
        while step:
            if self._manifests.holds(_format_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        if version == 0:
            return _Manifest(version=0, tables={}, marks={})
        manifest = json.loads(self._manifests.read_text(_format_manifest_name(version)))
        tables = {
            name: _parse_table_entry(entry)
            for name, entry in manifest["tables"].items()
        }
        return manifest | {"tables": tables}


def _validate_name(name: str) -> str:
    if not name.isidentifier() or name.startswith("_"):
        raise ValueError(
            f"A table name must be an identifier starting with a letter: {name!r}"
        )
    return name


def _parse_table_entry(entry: dict) -> ParquetTable:
    """Parse a table entry, flattening the per-partition folder lists of older manifests."""
    if isinstance(folders := entry["folders"], dict):
        folders = [
            folder
            for partition_folders in folders.values()
            for folder in partition_folders
        ]
    return ParquetTable(**entry | {"folders": folders})


def _serialize_manifest(manifest: _Manifest) -> str:
    return json.dumps(manifest, default=asdict)


def _format_manifest_name(version: int) -> str:
    return f"{version:010d}.json"
