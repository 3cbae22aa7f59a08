"""Jobs that build hourly panels from the raw observation feed and report on its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hourcast.operators import filling, quality, refresh
from hourcast.operators.observations import (
    PERIOD_HOURS,
    to_series,
    deduplicate_observations,
    deduplicate_and_partition_by_series,
    filter_rejected_rows,
    filter_valid_rows,
)
from hourcast.operators.panel import deduplicate_hourly
from hourcast.plans.inputs import read_feed
from hourcast.runtime import repartition_by_row_count
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.panel_store import PanelStore
from hourcast.sources.tables import read_table
from hourcast.sources.workspace import Workspace


def prepare_panel(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and store the gap-free hourly panel from the observation feed."""
    return PanelStore(Workspace.open(spark, settings)).rebuild(
        _read_deduplicated_by_series(spark, tables, settings)
    )


def prepare_panel_causal(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an hourly panel using forward fill only, so that future values cannot leak across a split."""
    return filling.forward_fill(
        to_series(_read_deduplicated_by_series(spark, tables, settings)), PERIOD_HOURS
    )


def prepare_daily_panel(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a gap-free panel of daily mean temperatures per station."""
    return filling.resample_target_daily(
        to_series(_read_deduplicated_by_series(spark, tables, settings)), PERIOD_HOURS
    )


def regularize_hourly(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reindex each station to a complete hourly index, leaving gaps as nulls."""
    return filling.insert_missing_hours(
        to_series(
            _read_deduplicated_by_series(spark, tables, settings), keep=["obs_id"]
        ),
        PERIOD_HOURS,
    )


def repair_panel(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate and gap-fill an imported panel in the same way as the feed, add calendar features, and store it.

    Timestamps are truncated to the hour, and the duplicate with the lowest `row_id` is kept. Non-finite values are
    treated as missing. Rows without a series ID or timestamp, and series with no target values, are dropped.
    """
    repaired_df = filling.build_panel(
        deduplicate_hourly(read_table(spark, tables, "imported_panel"), order="row_id")
    )
    table = Workspace.open(spark, settings).series_table(
        "repaired_panel", sort_by=("unique_id", "ds")
    )
    return table.replace(repaired_df.filter("y IS NOT NULL"))


def refresh_panel(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge observations received at or after `settings.received_since` into the stored panel.

    If the workspace has no panel, one is first built from the earlier observations. For each hour, the result
    contains the post-merge target in `y` and the pre-merge target in `stored_y`.
    """
    store = PanelStore(Workspace.open(spark, settings))
    feed_df = read_feed(spark, tables, settings)
    is_new = expr(f"received_at >= TIMESTAMP_NTZ '{settings.received_since}'")
    historical_df = feed_df.filter(~is_new)
    previous_panel = (
        store.read()
        if store.table.exists()
        else store.rebuild(
            deduplicate_and_partition_by_series(
                filter_valid_rows(historical_df), historical_df.count()
            )
        )
    )
    store.merge(filter_valid_rows(feed_df.filter(is_new)))
    return refresh.align_with_stored_target(store.read(), previous_panel)


def validate_observations(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store valid observations in whole units, quarantine invalid ones, and return the quarantined rows."""
    workspace = Workspace.open(spark, settings)
    feed_df = read_feed(spark, tables, settings)
    workspace.table("accepted_observations").replace(
        to_series(filter_valid_rows(feed_df), keep=["obs_id"])
    )
    rejected_df = workspace.table("rejected_observations").replace(
        filter_rejected_rows(feed_df)
    )
    return rejected_df.select("obs_id", "stn", "yyyymmdd", "hh", "reason")


def repeated_hours(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List station hours with duplicate observations, and whether the duplicates conflict."""
    feed_df = read_feed(spark, tables, settings)
    return quality.summarize_duplicates(filter_valid_rows(feed_df), feed_df.count())


def station_coverage(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each station's time range, duplicates and missing hours."""
    return quality.compute_station_coverage(
        _read_deduplicated_by_station(spark, tables, settings)
    )


def target_gaps(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every range of consecutive hours for which the temperature must be imputed."""
    return quality.find_temperature_gaps(
        _read_deduplicated_by_station(spark, tables, settings)
    )


def fill_provenance(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count observed hours and hours imputed by each fill method, per station and variable."""
    return quality.summarize_fill_provenance(
        _read_deduplicated_by_station(spark, tables, settings)
    )


def _read_deduplicated_by_station(
    spark: SparkSession, tables: str, settings: Settings
) -> DataFrame:
    feed_df = read_feed(spark, tables, settings)
    n_rows = feed_df.count()
    return repartition_by_row_count(
        deduplicate_observations(filter_valid_rows(feed_df), n_rows), n_rows, "stn"
    )


def _read_deduplicated_by_series(
    spark: SparkSession, tables: str, settings: Settings
) -> DataFrame:
    feed_df = read_feed(spark, tables, settings)
    return deduplicate_and_partition_by_series(
        filter_valid_rows(feed_df), feed_df.count()
    )


JOBS = (
    prepare_panel,
    prepare_panel_causal,
    prepare_daily_panel,
    regularize_hourly,
    repair_panel,
    refresh_panel,
    validate_observations,
    repeated_hours,
    station_coverage,
    target_gaps,
    fill_provenance,
)
