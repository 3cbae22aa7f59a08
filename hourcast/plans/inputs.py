"""Readers for job inputs: the input tables, or an upstream job's stored output when `tables` is None."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourcast.errors import MissingInputError
from hourcast.operators.observations import filter_stations, to_series_ids
from hourcast.operators.panel import to_panel
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.panel_store import PanelStore
from hourcast.sources.run_log import RunLog
from hourcast.sources.tables import read_table
from hourcast.sources.workspace import Workspace


def read_feed(spark: SparkSession, tables: str, settings: Settings) -> DataFrame:
    """Read the raw observations, filtered to `settings.stations` if set."""
    return filter_stations(read_table(spark, tables, "observations"), settings.stations)


def read_panel(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the `panel_hours` table, or the workspace's prepared panel if `tables` is None."""
    if tables is None:
        return PanelStore(Workspace.open(spark, settings)).read()
    return _filter_configured_series(
        to_panel(read_table(spark, tables, "panel_hours")), settings
    )


def read_windows(
    spark: SparkSession, tables: str | None, settings: Settings
) -> DataFrame:
    """Read the `backtest_windows` table, or the workspace's stored predictions if `tables` is None."""
    if tables is not None:
        windows_df = read_table(spark, tables, "backtest_windows")
    elif (
        stored_table := Workspace.open(spark, settings).table("backtest_windows")
    ).exists():
        windows_df = stored_table.read()
    else:
        raise MissingInputError(
            f"No predictions are stored at {stored_table.path}; run `predict` first"
        )
    return _filter_configured_series(windows_df, settings).select(
        "window_id", "model", "unique_id", "cutoff", "y", "yhat"
    )


def read_runs(
    spark: SparkSession, tables: str | None, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Read the `tracking_runs` and `experiments` tables, or the workspace's run log if `tables` is None."""
    if tables is None:
        run_log = RunLog(Workspace.open(spark, settings))
        return run_log.table(), run_log.experiments.read()
    return read_table(spark, tables, "tracking_runs"), read_table(
        spark, tables, "experiments"
    )


def _filter_configured_series(df: DataFrame, settings: Settings) -> DataFrame:
    return (
        df.filter(col("unique_id").isin(to_series_ids(settings.stations)))
        if settings.stations
        else df
    )
