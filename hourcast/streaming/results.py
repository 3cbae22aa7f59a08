"""Streaming jobs for training results: scored backtest windows and tracked runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hourcast.operators import runs, scoring
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.tables import read_table
from hourcast.sources.workspace import Workspace
from hourcast.streaming import runner


def stream_forecast_errors(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update MAE and RMSE per model and forecast day as scored windows arrive, with no limit on lateness.

    State is three sums per model and day, small enough to retain without a watermark.
    """
    workspace = Workspace.open(spark, settings)
    table = workspace.table("daily_errors")
    error_stream = (
        scoring.filter_valid_pairs(runner.source(workspace, tables, "backtest_windows"))
        .groupBy("model", expr("date(ds) AS day"))
        .agg(expr("count(*) AS n_pairs"), scoring.mae(), scoring.rmse())
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, ["model", "day"], mark=batch_id)

    return runner.run(workspace, error_stream, upsert_batch, table, stateful=True)


def stream_model_comparison(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest finished run per experiment and model so that comparisons avoid a full scan."""
    workspace = Workspace.open(spark, settings)
    table = workspace.table("latest_runs")
    runs_stream = (
        runs.finished(runner.source(workspace, tables, "tracking_runs"))
        .filter(col("model").isin(*settings.models or runs.COMPARED_MODELS))
        .join(
            runs.select_experiment_names(read_table(spark, tables, "experiments")),
            "experiment_id",
        )
        .select("experiment", "model", "run_id", "start_time", *runs.METRICS)
    )

    def get_latest_runs(runs_df: DataFrame) -> DataFrame:
        return runs.latest(runs_df, ["experiment", "model"]).drop("n_runs")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            get_latest_runs(batch_df),
            lambda existing_df, updates_df: get_latest_runs(
                existing_df.unionByName(updates_df)
            ),
            mark=batch_id,
        )

    return runner.run(workspace, runs_stream, merge_batch, table)


JOBS = (stream_forecast_errors, stream_model_comparison)
