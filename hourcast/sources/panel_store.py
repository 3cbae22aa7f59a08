"""Partitioned storage for the hourly panel."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr

from hourcast.errors import MissingInputError
from hourcast.operators import refresh
from hourcast.operators.observations import filter_stations, to_series_ids
from hourcast.runtime import checkpoint, create_literal_df, tuned
from hourcast.sources.workspace import SMALL_BUCKET_COUNT, Workspace

# Maximum number of stations to look up with an IN filter, which lets the scan skip other Parquet pages.
_MAX_FILTER_STATIONS = 1_000

# Keep splits small: each task sorts the rows it copies, which take about twenty times their Parquet size in memory.
_SMALL_SPLIT_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
}


class PanelStore:
    """The panel as Parquet files, partitioned by series hash bucket and time block, and sorted by series and hour.

    Reading one station scans only its pages in one bucket, and avoids the millions of small files that
    partitioning by station would create. If the settings specify stations, only those are read and written,
    and the rows of all other stations are preserved.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.stations = workspace.settings.stations
        self._bucket = workspace.bucket_of("unique_id")
        self._days = workspace.layout_setting("panel_partition_days")
        partition_key = concat_ws("_", self._bucket, self._block("ds"))
        rebalance = workspace.layout_setting("buckets") > SMALL_BUCKET_COUNT
        self.table = workspace.table(
            "panel", partition_key, sort_by=("unique_id", "ds"), rebalance=rebalance
        )

    def rebuild(self, deduplicated_df: DataFrame, mark: str | None = None) -> DataFrame:
        """Rebuild and return the panel from observations deduplicated by station and hour."""
        panel_df = refresh.build_panel_with_provenance(
            filter_stations(deduplicated_df, self.stations)
        )
        if self.stations and self.table.exists():
            partitions = self._chosen_partitions()
            is_unselected = ~self._chosen()
            self.table.replace_partitions(
                partitions,
                lambda existing_df: panel_df.union(existing_df.filter(is_unselected)),
                mark,
            )
        else:
            self.table.replace(panel_df, mark)
        return self.read()

    def merge(self, arrived: DataFrame) -> None:
        """Merge new, late and redelivered observations, rewriting only affected buckets from the first change onward.

        The merge is idempotent, so it can safely be rerun after an interruption.
        """
        self._require_panel()
        arrived = filter_stations(arrived, self.stations)
        anchors_df = self._anchors(
            checkpoint(refresh.summarize_new_observations(arrived))
        )
        if first_blocks := self._first_blocks(
            anchors_df, "coalesce(anchor, least(first_stored, first_new))"
        ):
            apply_refresh = partial(
                refresh.refreshed_panel, arrived=arrived, anchors=anchors_df
            )
            with tuned(self.table.spark, _SMALL_SPLIT_OPTIONS):
                self.table.replace_partitions(
                    self._partitions(first_blocks), apply_refresh
                )

    def read(self) -> DataFrame:
        self._require_panel()
        panel_df = (
            self.table.read(self._chosen_partitions()).filter(self._chosen())
            if self.stations
            else self.table.read()
        )
        return panel_df.filter("y IS NOT NULL").drop(*refresh.PROVENANCE_COLUMNS)

    def _anchors(self, stations_df: DataFrame) -> DataFrame:
        """Find anchors starting a week before the new rows, scanning the full history only for stations without one."""
        recent_partitions = self._partitions(
            self._first_blocks(stations_df, "first_new - INTERVAL 7 DAYS")
        )
        recent_anchors_df = checkpoint(
            refresh.with_anchors(stations_df, self.table.read(recent_partitions))
        )
        unmatched_df = recent_anchors_df.filter("anchor IS NULL").select(
            *stations_df.columns
        )
        unmatched_ids = [
            row.unique_id for row in unmatched_df.head(_MAX_FILTER_STATIONS + 1)
        ]
        if not unmatched_ids:
            return recent_anchors_df
        history_df = self.table.read(
            self._whole_buckets(self._first_blocks(unmatched_df, "first_new"))
        )
        if len(unmatched_ids) <= _MAX_FILTER_STATIONS:
            history_df = history_df.filter(col("unique_id").isin(unmatched_ids))
        return checkpoint(
            recent_anchors_df.filter("anchor IS NOT NULL").union(
                refresh.with_anchors(unmatched_df, history_df)
            )
        )

    def _block(self, timestamp_expr: str) -> Column:
        return expr(f"unix_date(date({timestamp_expr})) DIV {self._days}")

    def _first_blocks(
        self, stations_df: DataFrame, timestamp_expr: str
    ) -> dict[int, int]:
        """Map each bucket containing any of the stations to the time block of their earliest `timestamp_expr`."""
        return dict(
            stations_df.groupBy(self._bucket)
            .agg(F.min(self._block(timestamp_expr)))
            .collect()
        )

    def _partitions(self, first_blocks: Mapping[int, int]) -> list[str]:
        """Return the existing partitions of each given bucket, from its given time block onward."""
        existing_partitions = {
            name: tuple(map(int, name.split("_")))
            for name in self.table.last_commit().folders
        }
        return [
            name
            for name, (bucket, block) in existing_partitions.items()
            if block >= first_blocks.get(bucket, block + 1)
        ]

    def _whole_buckets(self, buckets: Iterable[int]) -> list[str]:
        return self._partitions(dict.fromkeys(buckets, 0))

    def _chosen_partitions(self) -> list[str]:
        series_ids_df = create_literal_df(
            self.table.spark, zip(to_series_ids(self.stations)), "unique_id string"
        )
        return self._whole_buckets(
            row[0] for row in series_ids_df.select(self._bucket).collect()
        )

    def _chosen(self) -> Column:
        return col("unique_id").isin(to_series_ids(self.stations))

    def _require_panel(self) -> None:
        if not self.table.exists():
            raise MissingInputError(
                f"No panel is stored at {self.table.path}; run `preprocess` first"
            )
