"""Directory layout of the data folder."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from hourcast.runtime import qualify_path, new_scratch_path
from hourcast.settings import Settings
from hourcast.sources import files
from hourcast.sources.versioned import VersionedTable

# Up to this bucket count, each task writes its own file per bucket, which avoids a full-table shuffle.
SMALL_BUCKET_COUNT = 32


@dataclass(frozen=True)
class Workspace:
    """Storage locations where a job reads upstream outputs and writes its own."""

    spark: SparkSession
    settings: Settings
    root: str

    @classmethod
    def open(cls, spark: SparkSession, settings: Settings) -> Workspace:
        """Open the workspace at `settings.data_dir`, or a new one in the cluster's shared directory if unset."""
        root = (
            qualify_path(spark, settings.data_dir)
            if settings.data_dir
            else new_scratch_path(spark)
        )
        return cls(spark, settings, root)

    @property
    def pinned_settings(self) -> Settings:
        """Settings that point downstream jobs at this workspace, even if it was newly created."""
        return replace(self.settings, data_dir=self.root)

    @property
    def raw(self) -> str:
        """The archive staging directory: the one named in `raw.txt` if that file exists, otherwise `raw`."""
        pointer_path = f"{self.root}/raw.txt"
        return f"{self.root}/{files.read_bytes(pointer_path).decode() if files.exists(pointer_path) else 'raw'}"

    def use_as_raw(self, folder: str) -> None:
        """Switch the raw directory to `folder`, a populated directory directly under the root."""
        files.write_text(f"{self.root}/raw.txt", folder.removeprefix(f"{self.root}/"))

    @property
    def downloads(self) -> str:
        """The source directory monitored by the archive stream."""
        return f"{self.root}/downloads"

    @property
    def drafts(self) -> str:
        return f"{self.root}/drafts"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def models(self) -> str:
        models_dir = self.settings.models_dir
        return (
            qualify_path(self.spark, models_dir)
            if models_dir
            else f"{self.root}/models"
        )

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def table(
        self, name: str, partition_by: Column | None = None, **table_options
    ) -> VersionedTable:
        """Return the named table, forwarding `table_options` to `VersionedTable`."""
        return VersionedTable(
            self.spark, f"{self.root}/tables/{name}", partition_by, **table_options
        )

    def stored_tables(self) -> dict[str, VersionedTable]:
        """Return all tables that have been written, keyed by name."""
        table_names = [
            entry.base_name
            for entry in files.list_folder(f"{self.root}/tables")
            if not entry.is_file
        ]
        return {
            name: self.table(name) for name in table_names if self.table(name).exists()
        }

    def series_table(self, name: str, sort_by: tuple[str, ...] = ()) -> VersionedTable:
        """Return a table partitioned into hash buckets of `unique_id`."""
        rebalance = self.layout_setting("buckets") > SMALL_BUCKET_COUNT
        return self.table(
            name, self.bucket_of("unique_id"), sort_by=sort_by, rebalance=rebalance
        )

    def bucket_of(self, key: str) -> Column:
        # Shuffles use the same hash function, so after partitioning by series a task tends to hold a single bucket.
        return expr(f"pmod(hash({key}), {self.layout_setting('buckets')})")

    def layout_setting(self, name: str) -> int:
        """Return a setting as persisted on first use, since changing it would break lookups of existing rows."""
        path = f"{self.root}/tables/{name}.txt"
        if not files.exists(path):
            files.write_text(path, str(getattr(self.settings, name)))
        return int(files.read_bytes(path))
