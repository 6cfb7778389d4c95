"""Parquet tables under a common root, updated with the write-audit-publish pattern.

Overwriting a Parquet folder in place exposes partial data to readers and loses the table if the job
fails. Instead, every write goes to a new folder, ``<namespace>/<table>/write_id=<id>``, where it is
validated. It becomes visible once a small versioned manifest references it. One manifest can update
several tables and record a job's progress atomically, which gives exactly-once results on restart.

A root supports one writing application at a time. This module never deletes anything under it;
``Store.unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.operators.constraints import (
    conform_to_schema,
    enforce_constraints,
    get_contiguous_key_range,
)
from starmart.schema import Field, Table, to_ddl
from starmart.session import run_concurrently, create_literal_df
from starmart.storage.catalog import refresh_views
from starmart.storage.files import Folder
from starmart.storage.layout import write_clustered
from starmart.storage.scratch import new_scratch_path, scratch_scope

WRITE_ID = "write_id"
PUBLISHED = "_published"


class TableNotFoundError(LookupError):
    """The table has not been published under this root."""


class ConcurrentModificationError(RuntimeError):
    """Another writer modified a table while a transaction was staging changes to it."""


@dataclass
class Manifest:
    """The live folders of each table, and the key-value markers that jobs use to track progress."""

    tables: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


class Store:
    """The tables under ``root``. Without a root, they are kept in scratch storage until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self.root = self.folder.path
        self.is_scratch = not root
        self._log = PUBLISHED
        self._pinned: Manifest | None = None
        self._lock = Lock()
        self._last_read: dict[str, tuple[int, str]] = {}
        self._scans: dict[str, tuple[list[str], DataFrame]] = {}
        self._key_ranges: dict[str, tuple[list[str], range | None]] = {}

    def draft(self, name: str) -> Store:
        """Return a store on the same root with its own manifest log: durable, but hidden from this store's readers."""
        draft = copy.copy(self)
        draft._log = f"_drafts/{name}"
        return draft

    def snapshot(self) -> Store:
        """Return a store pinned to the latest commit, for consistent reads across tables."""
        snapshot = copy.copy(self)
        snapshot._pinned = self._newest()[1]
        return snapshot

    def manifest(self) -> Manifest:
        return self._pinned or self._newest()[1]

    def has(self, table: Table) -> bool:
        return table.path in self.manifest().tables

    def mark(self, name: str) -> str | None:
        """Return the last committed value of the marker ``name``, if any."""
        return self.manifest().marks.get(name)

    def folders(self, table: Table) -> list[str]:
        """Return the live folders of ``table``, relative to the table path."""
        folders = self.manifest().tables.get(table.path)
        if folders is None:
            raise TableNotFoundError(f"{table.path} is not published under {self.root}")
        return folders

    def partitions(self, table: Table) -> dict[int, list[str]]:
        """Return the live folders of an integer-partitioned table, grouped by partition value."""
        partitions: dict[int, list[str]] = {}
        for folder in self.folders(table):
            partitions.setdefault(int(folder.rpartition("=")[2]), []).append(folder)
        return partitions

    def read(self, table: Table, *extra_cols: str) -> DataFrame:
        """Read the declared columns of ``table``, plus ``write_id`` or its partition column if requested.

        The result is a snapshot: later commits don't change it.
        """
        return self.scan(table, self.folders(table)).select(*table.columns, *extra_cols)

    def read_or_empty(self, table: Table, *extra_cols: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table hasn't been published yet."""
        return self.scan(table, self.manifest().tables.get(table.path, [])).select(
            *table.columns, *extra_cols
        )

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read ``folders`` of ``table`` in a single scan. Folders are immutable, so the last file listing is cached."""
        cached_folders, df = self._scans.get(table.path, (None, None))
        if cached_folders == folders:
            return df
        fields = (*table.fields, Field(WRITE_ID))
        if table.partition and table.partition.name not in table.columns:
            fields += (Field(table.partition.name, table.partition.type),)
        if folders:
            df = self._parquet(self.spark.read.schema(to_ddl(fields)), table, folders)
        else:
            df = create_literal_df(self.spark, [], to_ddl(fields))
        self._scans[table.path] = (folders, df)
        return df

    def key_range(self, table: Table, folders: list[str]) -> range | None:
        """Return ``get_contiguous_key_range`` for ``folders`` of ``table``, cached to avoid a scan per micro-batch."""
        if self._key_ranges.get(table.path, (None, None))[0] != folders:
            self._key_ranges[table.path] = (
                folders,
                get_contiguous_key_range(self.scan(table, folders), table),
            )
        return self._key_ranges[table.path][1]

    def stored_columns(self, table: Table) -> list[str]:
        """Return the declared columns present in the table's files, or all of them if it has no files."""
        folders = self.folders(table)
        file_columns = (
            self._parquet(self.spark.read, table, folders[:1]).columns
            if folders
            else table.columns
        )
        return [column for column in table.columns if column in file_columns]

    def unused_folders(self, table: Table) -> list[str]:
        """Return the paths of superseded or abandoned writes, and of replaced partitions within live writes.

        Only delete them when no job is running or waiting to restart.
        """
        live_folders = set(self.folders(table))
        live_writes = {folder.partition("/")[0] for folder in live_folders}
        folders = []
        for write_folder in (
            self.folder.matches(table.path, f"{WRITE_ID}=")
            if self.folder.exists(table.path)
            else []
        ):
            folders += (
                self.folders_of(table, write_folder)
                if write_folder in live_writes
                else [write_folder]
            )
        return [
            f"{self.root}/{table.path}/{folder}"
            for folder in folders
            if folder not in live_folders
        ]

    def folders_of(self, table: Table, write_folder: str) -> list[str]:
        """Return a write's partition folders, or the write folder itself if the table is unpartitioned."""
        if not table.partition:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self.folder.matches(
                f"{table.path}/{write_folder}", f"{table.partition.name}="
            )
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically publish everything written in the block, or nothing if the block raises.

        Scratch tables created in the block are deleted when it exits.
        """
        transaction = Transaction(self)
        with scratch_scope(self.spark):
            yield transaction
        self.commit(transaction.changes, transaction.base)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the stored table."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` and return the full stored table."""
        with self.transaction() as transaction:
            transaction.append(table, df)
        return self.read(table)

    def commit(self, changes: Manifest, base: Manifest | None = None) -> None:
        """Publish ``changes``, provided the affected tables are unchanged since ``base``.

        Also refreshes the views published from this root.
        """
        with self._lock:
            version, current = self._newest()
            for path in changes.tables:
                if base is not None and current.tables.get(path) != base.tables.get(
                    path
                ):
                    raise ConcurrentModificationError(
                        f"{path} under {self.root} was changed by another writer"
                    )
            self._write(
                version + 1,
                Manifest(
                    current.tables | changes.tables, current.marks | changes.marks
                ),
            )
            refresh_views(self.snapshot())

    def start_over(self, manifest: Manifest) -> None:
        """Publish ``manifest``, replacing all previously committed state."""
        with self._lock:
            self._write(self._newest()[0] + 1, manifest)

    def _newest(self) -> tuple[int, Manifest]:
        """Return the latest version and its manifest. Streams add one per batch, so the log is listed only once."""
        cached_version, manifest_json = self._last_read.get(self._log, (0, "{}"))
        version = cached_version or self.folder.count(self._log)
        while self.folder.exists(self._manifest_file(version + 1)):
            version += 1
        if version != cached_version:
            manifest_json = self.folder.read_text(self._manifest_file(version))
            self._last_read[self._log] = (version, manifest_json)
        return version, Manifest(**json.loads(manifest_json))

    def _manifest_file(self, version: int) -> str:
        return f"{self._log}/{version:010}.json"

    def _write(self, version: int, manifest: Manifest) -> None:
        self.folder.publish_text(
            self._manifest_file(version), json.dumps(asdict(manifest), indent=1)
        )

    def _parquet(self, reader, table: Table, folders: list[str]) -> DataFrame:
        base_path = f"{self.root}/{table.path}"
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        )


class Transaction:
    """A set of writes published atomically. Each table can be written once, parent tables before their children."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.write_id = uuid4().hex
        self.base = store.manifest()
        self.changes = Manifest()

    def read(self, table: Table) -> DataFrame:
        """Read ``table``, including this transaction's uncommitted changes."""
        return self.store.scan(table, self._folders(table)).select(*table.columns)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        in_order: bool = False,
        is_new: Column | None = None,
    ) -> None:
        """Overwrite ``table`` with ``df``. Set ``in_order`` to skip the shuffle if ``df`` already matches the layout.

        By passing ``is_new``, the caller guarantees that all other rows keep the unique keys they were
        stored with. Those rows aren't checked against each other for duplicates again.
        """
        self._stage(table, df, [], in_order, is_new)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` without rewriting existing files."""
        self._stage(table, df, self._folders(table))

    def replace_partitions(
        self,
        table: Table,
        partition_values: Iterable[int],
        df: DataFrame,
        *,
        in_order: bool = False,
    ) -> None:
        """Overwrite the partitions in ``partition_values`` with ``df``, leaving other partitions untouched."""
        replaced_partitions = {
            f"{table.partition.name}={value}" for value in partition_values
        }
        retained_folders = [
            folder
            for folder in self._folders(table)
            if folder.partition("/")[2] not in replaced_partitions
        ]
        self._stage(table, df, retained_folders, in_order)

    def replace_folders(
        self, table: Table, folders: Iterable[str], df: DataFrame
    ) -> None:
        """Replace the given live ``folders`` with ``df``."""
        replaced_folders = set(folders)
        self._stage(
            table,
            df,
            [
                folder
                for folder in self._folders(table)
                if folder not in replaced_folders
            ],
        )

    def clear(self, table: Table) -> None:
        """Truncate ``table``."""
        self.changes.tables[table.path] = []

    def mark(self, name: str, value: str) -> None:
        """Set a progress marker, which is committed atomically with the writes."""
        self.changes.marks[name] = value

    def _folders(self, table: Table) -> list[str]:
        return self.changes.tables.get(table.path, self.base.tables.get(table.path, []))

    def _stage(
        self,
        table: Table,
        df: DataFrame,
        retained_folders: list[str],
        in_order: bool = False,
        is_new: Column | None = None,
    ) -> None:
        write_folder = f"{WRITE_ID}={self.write_id}"
        write_clustered(
            conform_to_schema(df, table),
            table,
            f"{self.store.root}/{table.path}/{write_folder}",
            in_order=in_order,
        )
        new_folders = self.store.folders_of(table, write_folder)
        if table.has_constraints:
            existing_df = (
                self.store.scan(table, retained_folders)
                if retained_folders and table.unique_keys
                else None
            )
            key_range_tasks = (
                partial(self.store.key_range, parent, self._folders(parent))
                for parent in table.parents
            )
            parent_key_ranges = dict(
                zip(table.parents, run_concurrently(self.store.spark, *key_range_tasks))
            )
            enforce_constraints(
                self.store.scan(table, new_folders),
                table,
                self.read,
                existing_df,
                parent_key_ranges,
                is_new,
            )
        self.changes.tables[table.path] = retained_folders + new_folders
