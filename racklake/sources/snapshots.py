"""Versioned Parquet tables with atomic commits.

Plain Parquet directories cannot be updated safely: a failed overwrite loses rows, and a retried
append duplicates them. Here Spark writes every change to a new directory, and a small manifest then
lists the directories that make up each table. A version is committed once its manifest exists.

Directories are never deleted, so earlier versions stay readable. Concurrent writers are unsupported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.text import zero_pad
from racklake.schemas import Schema, to_ddl
from racklake.sources.files import Storage, join_path
from racklake.sources.workspace import held

# Streams add one small write per micro-batch. Compact this many into one, recursively until they
# are no longer small, so manifest size and file count scale with data volume, not batch count.
WRITES_PER_MERGE = 100
SMALL_PARTITION_BYTES = 32 << 20

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A table definition in a snapshot store. Reads and rewrites work at partition granularity.

    ``digits`` maps numeric partition columns to their zero-padded width in directory names.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    digits: Mapping[str, int] = field(default_factory=dict)

    def as_in_folders(self, rows: DataFrame) -> DataFrame:
        """Zero-pad the partition columns to match the directory names."""
        return rows.withColumns(
            {name: zero_pad(name, n) for name, n in self.digits.items()}
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values as strings, one small tuple per partition."""
        cols = (F.col(name).cast("string") for name in self.partition_by)
        return {
            tuple(row)
            for row in self.as_in_folders(rows).select(*cols).distinct().collect()
        }


def folder_of_file(uri: Column) -> Column:
    """Extract a data file's directory from its URI, in the format of :meth:`Snapshot.folders`."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"(?s).*/(write=w.*)/", 1)


def _parse_partition(folder: str) -> Partition:
    values = (
        unquote(segment.partition("=")[2]) for segment in folder.split("/") if segment
    )
    return tuple("" if value == _NULL_PARTITION_VALUE else value for value in values)


def _matches_partitions(folder: str, partitions: Collection[Partition] | None) -> bool:
    return partitions is None or _parse_partition(folder) in partitions


@dataclass
class _Write:
    """A manifest entry for one Spark job's output, tracking which partitions are still live."""

    folder: str
    partition_count: int
    live: list[str]
    awaits_merge: bool
    times_merged: int = 0

    def folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        selected = [name for name in self.live if _matches_partitions(name, partitions)]
        if len(selected) == self.partition_count:
            return [self.folder]
        return [join_path(self.folder, name) for name in selected]


@dataclass
class Snapshot:
    """The state of a store's tables at one version. Version 0 is the empty store.

    ``label`` is this version's commit label, and ``applied`` maps each label to its last committed
    sequence number.
    """

    store: "SnapshotStore"
    version: int = 0
    label: str | None = None
    applied: dict[str, int] = field(default_factory=dict)
    writes: dict[str, list[_Write]] = field(default_factory=dict)

    def has_applied(self, label: str, sequence: int = 0) -> bool:
        """Return whether this version includes a commit for ``label`` at or after ``sequence``."""
        return self.applied.get(label, -1) >= sequence

    def folders(self, table: Table) -> list[str]:
        """List the leaf directories as ``<write>/<partition>``, relative to the table root."""
        return [
            join_path(write.folder, name).rstrip("/")
            for write in self._writes_of(table)
            for name in write.live
        ]

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. Pruned directories are never listed."""
        return self._read(table, self._writes_of(table), partitions)

    def _writes_of(self, table: Table) -> list[_Write]:
        return self.writes.get(table.name, [])

    def _read(
        self,
        table: Table,
        writes: Iterable[_Write],
        partitions: Collection[Partition] | None,
    ) -> DataFrame:
        folders = [
            folder for write in writes for folder in write.folders_of(partitions)
        ]
        return self.store.read_folders(table, folders)


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to others until commit."""

    def append(self, table: Table, rows: DataFrame) -> str:
        """Append rows and return their output directory. Existing files are not modified."""
        write = self._write(table, rows)
        self._keep(table, [*self._writes_of(table), write])
        self._merge_small_writes(table)
        return write.folder

    def drop(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> None:
        """Drop the given partitions, or the whole table, from the next version."""
        for write in self._writes_of(table):
            write.live = [
                name for name in write.live if not _matches_partitions(name, partitions)
            ]
        self._keep(table, self._writes_of(table))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._keep(table, [self._write(table, rows)])

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        write = self._write(table, rows)
        self.drop(table, {_parse_partition(folder) for folder in write.live})
        self._keep(table, [*self._writes_of(table), write])

    @contextmanager
    def read_touched(
        self, table: Table, updates: DataFrame
    ) -> Iterator[tuple[DataFrame, ...]]:
        """Yield the existing rows in the affected partitions, and ``updates`` (computed once)."""
        if table.partition_by and self._writes_of(table):
            with held(updates):
                yield self.read(table, table.partitions_of(updates)), updates
        else:
            yield self.read(table), updates

    def upsert(
        self,
        table: Table,
        updates: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite only the affected partitions with ``merge(existing, updates)``."""
        with self.read_touched(table, updates) as (existing, updates):
            self.replace_partitions(table, merge(existing, updates))

    def commit(self, label: str, sequence: int = 0) -> Snapshot:
        """Atomically commit all changes as the next version, recording the label and sequence."""
        manifest = {
            "label": label,
            "applied": {**self.applied, label: sequence},
            "writes": {
                name: list(map(asdict, writes)) for name, writes in self.writes.items()
            },
        }
        return self.store.publish(self.version + 1, manifest)

    def _write(self, table: Table, rows: DataFrame) -> _Write:
        folder = f"write=w{uuid4().hex}"
        path = join_path(self.store.root, table.name, folder)
        rows = table.as_in_folders(rows.select(*table.schema))
        rebalanced = rows.hint("rebalance", *table.partition_by)
        rebalanced.write.parquet(
            path, partitionBy=list(table.partition_by), compression="snappy"
        )
        partitions = self.store.storage.partition_folders(path, table.partition_by)
        is_small = (
            self.store.storage.size(path) < len(partitions) * SMALL_PARTITION_BYTES
        )
        return _Write(folder, len(partitions), partitions, awaits_merge=is_small)

    def _keep(self, table: Table, writes: Iterable[_Write]) -> None:
        self.writes[table.name] = [write for write in writes if write.live]

    def _merge_small_writes(self, table: Table, compaction_level: int = 0) -> None:
        writes = self._writes_of(table)
        candidates = [
            w for w in writes if w.awaits_merge and w.times_merged == compaction_level
        ]
        if len(candidates) >= WRITES_PER_MERGE:
            compacted = self._write(table, self._read(table, candidates, None))
            compacted.times_merged = compaction_level + 1
            self._keep(table, [*(w for w in writes if w not in candidates), compacted])
            self._merge_small_writes(table, compacted.times_merged)


class SnapshotStore:
    """A set of tables under one root directory that are versioned together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.storage = Storage(spark, root)

    def latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self.storage.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version``, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(self.storage.read_text(self._manifest_path(version)))
        writes = {
            name: [_Write(**w) for w in entries]
            for name, entries in manifest["writes"].items()
        }
        return Snapshot(self, version, manifest["label"], manifest["applied"], writes)

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given directories of a table, regardless of which versions reference them."""
        reader = self.spark.read.schema(to_ddl(table.schema))
        if not folders:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return reader.parquet().limit(0)
        root = join_path(self.root, table.name)
        df = reader.option("basePath", root).parquet(
            *(join_path(root, name) for name in folders)
        )
        # Partition paths encode empty strings and nulls alike, and partition values are never null.
        return df.select(*table.schema).fillna("", list(table.partition_by))

    def expired_folders(self, table: Table, oldest_needed: int) -> list[str]:
        """List paths referenced only by versions before ``oldest_needed``, for manual cleanup."""
        snapshots = (self.snapshot(version) for version in range(1, oldest_needed))
        referenced = {
            folder for snapshot in snapshots for folder in snapshot.folders(table)
        }
        expired = referenced.difference(self.snapshot(oldest_needed).folders(table))
        return [join_path(self.root, table.name, folder) for folder in sorted(expired)]

    def draft(self) -> Draft:
        """Start a transaction from the latest version."""
        return Draft(**vars(self.snapshot()))

    def apply_once(
        self, apply_changes: Callable[[Draft], None], label: str, sequence: int = 0
    ) -> Snapshot:
        """Apply and commit changes idempotently, skipping an already applied label and sequence."""
        draft = self.draft()
        if draft.has_applied(label, sequence):
            return self.snapshot(draft.version)
        apply_changes(draft)
        return draft.commit(label, sequence)

    def publish(self, version: int, manifest: dict) -> Snapshot:
        """Write a version's manifest. Fails if another writer already committed that version."""
        staging_path = join_path(self.root, "_versions", f"pending-{uuid4().hex}")
        self.storage.write_text(staging_path, json.dumps(manifest))
        self.storage.publish(staging_path, self._manifest_path(version))
        return self.snapshot(version)

    def _manifest_path(self, version: int) -> str:
        return join_path(self.root, "_versions", f"{version:012d}.json")
