"""Versioned tables with atomic writes.

Spark's built-in overwrite deletes the old files first, so an interrupted job leaves a partial table, and a
merge can't read the data it replaces. Here every write goes to a new folder under `data`, and a small JSON
manifest under `commits`, written last, lists the folders of the new version. A write fails if another was
committed concurrently. Nothing is ever deleted; `stale_folders` lists unreferenced folders for a retention job.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourcast.errors import ConflictError, MissingInputError
from hourcast.runtime import get_default_parallelism, tuned
from hourcast.sources import files

# Appends compact this many similarly sized folders into one, so the live folder count grows only logarithmically.
FOLDERS_PER_TIER = 16

_PART = "part"
_UNPARTITIONED = ""

Partition = int | str
CommitMarker = int | str | None
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """The manifest of one table version.

    Attributes:
        folders: The data folders of each partition, relative to the table path.
        mark: Idempotency marker that identifies this write after a restart, such as a streaming batch ID.
    """

    version: int
    file_format: str
    schema: str
    folders: dict[str, list[str]]
    mark: CommitMarker


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A versioned table stored at `path`.

    Attributes:
        partition_by: Integer or simple string partition key; each partition can be read and replaced independently.
        sort_by: The sort order within each file, which lets readers skip row groups.
        rebalance: Whether to shuffle by partition before writing. This coalesces a small partition into one file
            and splits a large one across many tasks, but isn't worth it for wide rows in few partitions.
    """

    spark: SparkSession
    path: str
    partition_by: Column | None = None
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    rebalance: bool = True

    def last_commit(self) -> Commit | None:
        """Return the latest commit, if any. Versions are contiguous, so a binary search avoids listing them all."""
        upper_bound = 1
        while files.exists(self._commit_file(upper_bound)):
            upper_bound *= 2
        n_commits = bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not files.exists(self._commit_file(version)),
        )
        return (
            Commit(**json.loads(files.read_bytes(self._commit_file(n_commits - 1))))
            if n_commits
            else None
        )

    def exists(self) -> bool:
        return files.exists(self._commit_file(0))

    def has_mark(self, mark: CommitMarker) -> bool:
        """Return whether the latest commit has the marker `mark`; always False for None."""
        return mark is not None and self.exists() and self.last_commit().mark == mark

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the whole table or the given partitions. Later writes don't change the result."""
        commit = self.last_commit()
        if commit is None:
            raise MissingInputError(f"No table is stored at {self.path}")
        selected_partitions = (
            commit.folders if partitions is None else map(str, partitions)
        )
        return self._load(
            commit,
            [
                folder
                for partition in selected_partitions
                for folder in commit.folders.get(partition, [])
            ],
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values of the rows in `df`."""
        if self.partition_by is None:
            return [_UNPARTITIONED]
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def replace(self, df: DataFrame, mark: CommitMarker = None) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored rows."""
        self._commit(self.last_commit(), df, self._write(df), mark)
        return self.read()

    def replace_partitions(
        self,
        partitions: Iterable[Partition],
        replacement: DataFrame | Transform,
        mark: CommitMarker = None,
    ) -> None:
        """Overwrite only the given partitions, with either a DataFrame or a transform of their existing rows."""
        base = self.last_commit()
        target_partitions = set(map(str, partitions))
        replacement = (
            replacement
            if isinstance(replacement, DataFrame)
            else replacement(self.read(target_partitions))
        )
        retained_folders = (
            {
                partition: folders
                for partition, folders in base.folders.items()
                if partition not in target_partitions
            }
            if base
            else {}
        )
        self._commit(
            base, replacement, retained_folders | self._write(replacement), mark
        )

    def append(self, df: DataFrame, mark: CommitMarker = None) -> None:
        """Write `df`, then append it to the version current at that point. No-op if the latest commit has `mark`."""
        if self.has_mark(mark):
            return
        written_folders = self._write(df)
        base = self.last_commit()
        folders = dict(base.folders) if base else {}
        for partition, new_folders in written_folders.items():
            folders[partition] = partition_folders = (
                folders.get(partition, []) + new_folders
            )
            while len(partition_folders) >= FOLDERS_PER_TIER and _get_compaction_level(
                partition_folders[-FOLDERS_PER_TIER]
            ) == _get_compaction_level(partition_folders[-1]):
                partition_folders[-FOLDERS_PER_TIER:] = self._gather(
                    base, partition_folders[-FOLDERS_PER_TIER:]
                )
        self._commit(base, df, folders, mark)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        mark: CommitMarker = None,
    ) -> None:
        """Overwrite the partitions affected by `df` with `combine(existing_df, df)`.

        If the table doesn't exist, it is created from `df`. No-op if the latest commit already has `mark`.
        """
        if not self.exists():
            self.append(df, mark)
        elif not self.has_mark(mark):
            self.replace_partitions(
                self.partitions_of(df),
                lambda existing_df: combine(existing_df, df),
                mark,
            )

    def upsert(self, df: DataFrame, keys: list[str], mark: CommitMarker = None) -> None:
        """Insert the rows of `df`, replacing existing rows that match on `keys`."""
        self.merge(
            df,
            lambda existing_df, updates_df: updates_df.unionByName(
                existing_df.join(updates_df, keys, "left_anti")
            ),
            mark,
        )

    def stale_folders(self) -> list[str]:
        """List data folders that the latest commit doesn't reference, left by older versions and interrupted writes."""
        live_folders = {
            folder.split("/")[1]
            for folders in self.last_commit().folders.values()
            for folder in folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in files.list_names(f"{self.path}/data")
            if name not in live_folders
        ]

    def _load(self, commit: Commit, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(json.loads(commit.schema))
        ).format(commit.file_format)
        with tuned(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_default_parallelism(
                    self.spark
                )
            },
        ):
            return reader.load([f"{self.path}/{folder}" for folder in folders])

    def _gather(self, commit: Commit, folders: list[str]) -> list[str]:
        compacted_folder = _new_data_folder(_get_compaction_level(folders[0]) + 1)
        self._load(commit, folders).write.format(commit.file_format).save(
            f"{self.path}/{compacted_folder}"
        )
        return [compacted_folder]

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        output_path = f"{self.path}/{(folder := _new_data_folder(0))}"
        if self.partition_by is None:
            sorted_df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            sorted_df.write.format(self.file_format).save(output_path)
            return {_UNPARTITIONED: [folder]}
        keyed_df = df.withColumn(_PART, self.partition_by)
        clustered_df = keyed_df.hint("rebalance", _PART) if self.rebalance else keyed_df
        sorted_df = clustered_df.sortWithinPartitions(_PART, *self.sort_by)
        sorted_df.write.partitionBy(_PART).format(self.file_format).save(output_path)
        partition_folders = [
            name
            for name in files.list_names(output_path)
            if name.startswith(f"{_PART}=")
        ]
        return {
            name.removeprefix(f"{_PART}="): [f"{folder}/{name}"]
            for name in partition_folders
        }

    def _commit(
        self,
        base: Commit | None,
        df: DataFrame,
        folders: dict[str, list[str]],
        mark: CommitMarker,
    ) -> None:
        commit = Commit(
            base.version + 1 if base else 0,
            self.file_format,
            df.schema.json(),
            folders,
            mark,
        )
        if files.exists(path := self._commit_file(commit.version)):
            raise ConflictError(
                f"Another job has changed the table at {self.path} meanwhile; run this one again"
            )
        files.write_text(path, json.dumps(asdict(commit)))

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"


def _new_data_folder(compaction_level: int) -> str:
    return f"data/{uuid.uuid4().hex}-{compaction_level}"


def _get_compaction_level(folder: str) -> int:
    """Return the number of times the folder's rows have been compacted."""
    return int(folder.split("/")[1].partition("-")[2] or 0)
