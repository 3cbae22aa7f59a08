"""Streaming jobs for station readings from downloaded archives and the live observation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit

from hourcast.functions.clock import add_hours
from hourcast.operators import archives
from hourcast.operators.observations import (
    to_series,
    deduplicate_observations,
    merge_deliveries,
    filter_stations,
    filter_rejected_rows,
    filter_valid_rows,
)
from hourcast.plans import ingestion
from hourcast.runtime import cached
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources import folders
from hourcast.sources.workspace import Workspace
from hourcast.streaming import runner


def stream_ingest_archives(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write archives to the download directory, ingest the new ones, and return reading totals per station."""
    workspace = Workspace.open(spark, settings)
    folders.write_files(
        ingestion.archive_files(spark, tables),
        workspace.downloads,
        workspace.drafts,
        flat=True,
    )
    return archives.station_totals(watch_downloads(workspace))


def watch_downloads(workspace: Workspace) -> DataFrame:
    """Append each new archive's readings to a table exactly once, quarantining unreadable input."""
    spark = workspace.spark
    settings = workspace.settings
    patterns = archives.archive_patterns(settings.stations)
    lines_table = ingestion.lines_table(workspace, "streamed_archive_lines")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_table.append(
            archives.lines_to_store(archives.open_archives(batch_df)), mark=batch_id
        )

    with folders.small_file_read_options(spark):
        archive_stream = folders.stream_files(
            spark, workspace.downloads, patterns, settings.files_per_batch
        )
        runner.run(workspace, archive_stream, ingest_batch, lines_table)
    return ingestion.stored_readings(lines_table)


def stream_observation_upsert(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert one row per station and hour, handling late and redelivered records and quarantining invalid rows.

    The table is partitioned by station bucket and date range. Each micro-batch aggregates only its own hours, copies
    the remaining rows of the affected partitions without a shuffle, and leaves other partitions unchanged.
    """
    workspace = Workspace.open(spark, settings)
    date_bucket = expr(
        f"unix_date(date(ds)) DIV {workspace.layout_setting('days_per_partition')}"
    )
    partition_key = concat_ws("_", workspace.bucket_of("stn"), date_bucket)
    hourly_table = workspace.table("station_hours", partition_key, rebalance=False)
    quarantine_table = workspace.table("streamed_rejected_observations")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(filter_rejected_rows(batch_df), mark=batch_id)
        deduplicated_df = deduplicate_observations(
            filter_valid_rows(batch_df), batch_df.count()
        )
        rebalanced_df = deduplicated_df.withColumn("part", partition_key).hint(
            "rebalance", "part"
        )
        with cached(rebalanced_df.drop("part")) as updates_df:
            hourly_table.merge(updates_df, merge_deliveries, mark=batch_id)

    return runner.run(
        workspace, _stream_feed(workspace, tables), upsert_batch, hourly_table
    )


def stream_naive_forecast(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each station's last-value forecast and publish it whenever it changes.

    State is one row per station and holds only max aggregates, so the result is independent of arrival order.
    """
    workspace = Workspace.open(spark, settings)
    forecast_table = workspace.series_table("live_forecasts")
    changelog_table = workspace.table("live_forecast_changes")
    series_stream = to_series(
        filter_valid_rows(_stream_feed(workspace, tables)), keep=["obs_id"]
    )
    latest_per_station = series_stream.groupBy("unique_id").agg(
        expr("max(ds) AS last_ds"),
        expr("max(nvl2(y, struct(ds, ~obs_id AS precedence, y), NULL)) AS known"),
    )
    forecast_stream = latest_per_station.select(
        "unique_id",
        expr("known.ds AS value_ds"),
        add_hours("last_ds", 1).alias("forecast_start"),
        add_hours("last_ds", settings.horizon_hours).alias("forecast_end"),
        expr("coalesce(known.y, 0) AS yhat"),
    )

    def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = (
            batch_df.subtract(
                forecast_table.read(forecast_table.partitions_of(batch_df))
            )
            if forecast_table.exists()
            else batch_df
        )
        changelog_table.append(
            changed_df.withColumn("batch", lit(batch_id).cast("bigint")), mark=batch_id
        )
        forecast_table.upsert(changed_df, ["unique_id"], mark=batch_id)

    return runner.run(
        workspace, forecast_stream, publish_changes, forecast_table, stateful=True
    )


def _stream_feed(workspace: Workspace, tables: str) -> DataFrame:
    return filter_stations(
        runner.source(workspace, tables, "observations"), workspace.settings.stations
    )


JOBS = (stream_ingest_archives, stream_observation_upsert, stream_naive_forecast)
