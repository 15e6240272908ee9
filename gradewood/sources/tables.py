"""Job output tables with atomic commits.

Each write goes to a new directory. A small versioned commit file then lists the directories that
make up the table, and readers use the latest commit. An interrupted run therefore leaves the table
unchanged, a rerun adds no duplicates, and nothing is overwritten or deleted::

    <location>/_commits/0000000002.json
    <location>/0000000001-5f0c2a9e/part-*.parquet
    <location>/0000000002-b71d03c4/part-*.parquet

A table supports one writer at a time, and all of its commit files must be retained.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradewood.errors import CommitConflictError, GradewoodError, InputNotFoundError
from gradewood.session import create_local_df, run_together
from gradewood.sources.filesystem import Location, escape_glob

log = logging.getLogger(__name__)

Tables = dict[str, DataFrame]

# Appended directories below this size are compacted once at least MIN_MERGED_FOLDERS are eligible.
SMALL_FOLDER_BYTES = 256 * 1024**2
MIN_MERGED_FOLDERS = 8
# Filters on a sorted table skip entire Parquet pages, so small pages reduce the I/O per lookup.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Version 0 means that the table does not exist.

    `folders` maps directory names to their sizes in bytes, oldest first.
    """

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    needs_merge: bool = False
    last_batch: int | None = None
    properties: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table that supports full overwrites and micro-batch appends.

    If `ddl` is given, reading a missing table returns an empty DataFrame instead of raising.
    """

    def __init__(
        self, spark: SparkSession, location: str, ddl: str | None = None
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._ddl = ddl
        self._commits = Location(spark, f"{self.location}/_commits")
        self._known_version = 0

    def head(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing all commit files."""
        version, step = self._known_version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return self.at(version) if version else Commit()

    def at(self, version: int) -> Commit:
        """Return the commit for `version`. Its data remains available unless deleted externally."""
        return Commit(**json.loads(self._commit_file(version).read_text()))

    def folders(self, commit: Commit | None = None) -> list[str]:
        """Return the data directories of `commit`, which defaults to the latest.

        Data directories that the latest commit does not reference can be cleaned up.
        """
        return [f"{self.location}/{name}" for name in (commit or self.head()).folders]

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at `commit` (default: latest). Later commits do not affect it."""
        commit = commit or self.head()
        if commit.version == 0:
            if self._ddl is None:
                raise InputNotFoundError(f"there is no table at {self.location}")
            return create_local_df(self.spark, [], self._ddl)
        df = self._scan(commit)
        return self._merge(df) if commit.needs_merge else df

    def replace(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        head = self.head()
        properties = dict(properties or {})
        empty_commit = Commit(
            head.version, last_batch=head.last_batch, properties=properties
        )
        return self.read(self._add(empty_commit, rows))

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append a micro-batch, skipping it if it has already been committed.

        Small directories are periodically compacted into the new write to limit their number.
        """
        head = self.head()
        if self._is_replay(head, batch_id):
            return
        small_dirs = {
            name: size
            for name, size in head.folders.items()
            if size < SMALL_FOLDER_BYTES
        }
        retained, (_, to_compact) = head.folders, _split_for_compaction(small_dirs)
        if len(to_compact) >= MIN_MERGED_FOLDERS:
            rows = rows.unionByName(self._scan(replace(head, folders=to_compact))).hint(
                "rebalance"
            )
            retained = {
                name: size for name, size in retained.items() if name not in to_compact
            }
        base = replace(
            head,
            folders=retained,
            last_batch=batch_id,
            properties=dict(properties or {}),
        )
        self._add(base, rows)

    def compact(self) -> None:
        """Compact the table into one directory, preserving all rows. Call between writer runs."""
        head = self.head()
        if len(head.folders) > 1:
            self._add(replace(head, folders={}, needs_merge=False), self.read(head))

    def _merge(self, rows: DataFrame) -> DataFrame:
        raise GradewoodError(
            f"{self.location} holds upserts; read it through the job that owns it"
        )

    def _is_replay(self, head: Commit, batch_id: int | None) -> bool:
        if batch_id is None or head.last_batch is None:
            return False
        if batch_id < head.last_batch:
            raise CommitConflictError(
                f"{self.location} already holds batch {head.last_batch}, but the stream is at "
                f"batch {batch_id}: it does not run on the checkpoint that filled the table"
            )
        return batch_id == head.last_batch

    def _scan(self, commit: Commit) -> DataFrame:
        return self.spark.read.load(
            [escape_glob(folder) for folder in self.folders(commit)],
            format=commit.file_format,
            schema=StructType.fromJson(commit.schema),
            **commit.options,
        )

    def _add(self, base: Commit, rows: DataFrame) -> Commit:
        """Write `rows` to a new directory and commit it along with the directories of `base`."""
        version = base.version + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        folder = Location(self.spark, f"{self.location}/{name}")
        rows.write.save(folder.uri, format=base.file_format, **base.options)
        folders = {**base.folders, name: folder.size()}
        commit = replace(
            base, version=version, folders=folders, schema=rows.schema.jsonValue()
        )
        if not self._commit_file(version).publish_text(json.dumps(asdict(commit))):
            raise CommitConflictError(f"another writer has changed {self.location}")
        log.info(
            "%s is at version %d after %d more bytes",
            self.location,
            version,
            folders[name],
        )
        return commit

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    `merge_fn` reduces any mix of existing and incoming rows to the final records, such as the
    latest per key. It must be associative and commutative. Upserts are merged on read until their
    total size reaches that of the existing data, at which point they are compacted into it.
    Files are sorted by the `order` columns to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ddl: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location, ddl)
        self._merge = merge_fn
        self._order = order

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `rows`, which must have one record per key. A replayed batch is a no-op."""
        head = self.head()
        if self._is_replay(head, batch_id):
            return
        retained, to_compact = _split_for_compaction(head.folders)
        if to_compact:
            rows = self._merge(
                rows.unionByName(self._scan(replace(head, folders=to_compact)))
            )
        last_batch = head.last_batch if batch_id is None else batch_id
        base = replace(
            head, folders=retained, needs_merge=bool(retained), last_batch=last_batch
        )
        if self._order:
            rows = rows.sortWithinPartitions(*self._order)
            base = replace(base, options=_SMALL_PAGE_OPTIONS)
        self._add(base, rows)


def _split_for_compaction(
    dir_sizes: dict[str, int],
) -> tuple[dict[str, int], dict[str, int]]:
    """Split directories into those to retain and those to compact.

    Compaction starts at the first directory that is no larger than all later ones combined.
    Retained directories shrink geometrically, which keeps both their number and the write
    amplification logarithmic in the table size.
    """
    entries = list(dir_sizes.items())
    remaining_bytes = sum(dir_sizes.values())
    for index, (_, size) in enumerate(entries):
        remaining_bytes -= size
        if size <= remaining_bytes:
            return dict(entries[:index]), dict(entries[index:])
    return dir_sizes, {}


def write_tables(
    spark: SparkSession,
    output: str,
    properties: Mapping[str, Any] | None = None,
    **frames: DataFrame | Callable[[], DataFrame],
) -> Tables:
    """Overwrite the named tables under `output` concurrently and return their new snapshots.

    If building a DataFrame triggers Spark jobs, pass a callable so those also run concurrently.
    """

    def write_table(name: str) -> DataFrame:
        df = frames[name]() if callable(frames[name]) else frames[name]
        return Table(spark, f"{output}/{name}").replace(df, properties)

    actions = [partial(write_table, name) for name in frames]
    return dict(zip(frames, run_together(spark, actions, parallelism=len(actions))))
