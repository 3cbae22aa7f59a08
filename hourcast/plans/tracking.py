"""Experiment tracking jobs: model comparisons from the run log, and reports on each run's metrics files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string
from pyspark.sql.types import StructType

from hourcast.functions.text import file_stem
from hourcast.operators import epochs, runs
from hourcast.operators.runs import COMPARED_MODELS
from hourcast.plans.inputs import read_runs
from hourcast.runtime import checkpoint, repartition_if_small
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources import folders, reports
from hourcast.sources.run_log import RunLog, filter_runs_by_experiment
from hourcast.sources.tables import read_table
from hourcast.sources.workspace import Workspace

RECENT_RUNS_LIMIT = 200


def compare_models(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's latest finished run in the experiment, and write the CSV and Markdown reports."""
    runs_df = filter_runs_by_experiment(
        *read_runs(spark, tables, settings), settings.experiment
    )
    return reports.write_comparison(
        runs_df, _get_compared_models(settings), Workspace.open(spark, settings).reports
    )


def compare_recent_runs(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare models within each experiment's most recent finished runs, so stale models are reported as missing."""
    return runs.recent_comparison(
        *read_runs(spark, tables, settings),
        _get_compared_models(settings),
        RECENT_RUNS_LIMIT,
    )


def latest_runs_per_station(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the models' latest finished runs within each experiment and station."""
    return runs.rank_models_by_station(
        read_runs(spark, tables, settings)[0], _get_compared_models(settings)
    )


def run_metrics_table(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the run log's parameter and metric maps into one typed table."""
    return runs.flatten_runs(*read_runs(spark, tables, settings))


def station_markdown_reports(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one Markdown model comparison report per station in the experiment."""
    workspace = Workspace.open(spark, settings)
    runs_df = runs.finished(
        filter_runs_by_experiment(
            *read_runs(spark, tables, settings), settings.experiment
        )
    )
    comparison_df = runs.lineup(
        runs_df.filter("station_id IS NOT NULL"),
        ["station_id"],
        _get_compared_models(settings),
    )
    reports_df = checkpoint(
        comparison_df.select(
            "station_id", reports.render_markdown_report().alias("report")
        )
    )
    file_name = format_string("station_%s.md", file_stem(col("station_id")))
    files_df = reports_df.select(
        file_name.alias("name"), col("report").alias("content")
    )
    folders.write_files(files_df, f"{workspace.reports}/stations", workspace.drafts)
    return reports_df


def register_models(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the model registry, versioning finished runs per station and model and flagging the served version."""
    runs_df = filter_runs_by_experiment(
        *read_runs(spark, tables, settings), settings.experiment
    )
    return (
        Workspace.open(spark, settings)
        .table("model_registry")
        .replace(runs.versions(runs_df, _get_compared_models(settings)))
    )


def log_backtest_runs(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the backtests and idempotently upsert them as finished runs.

    If the workspace has no run log, it is initialized from the input tables.
    """
    run_log = RunLog(Workspace.open(spark, settings))
    for table, source_df in zip(
        (run_log.runs, run_log.experiments),
        read_runs(spark, tables, settings),
        strict=True,
    ):
        if not table.exists():
            table.replace(source_df)
    windows_df = read_table(spark, tables, "backtest_windows")
    run_log.runs.upsert(
        runs.build_backtest_runs(
            windows_df, run_log.open_experiment(settings.experiment)
        ),
        ["run_id"],
    )
    return run_log.runs.read().select(
        "run_id",
        "experiment_id",
        "status",
        "start_time",
        expr("params['model'] AS model"),
        runs.metric("test_mae"),
        runs.metric("test_rmse"),
    )


def read_training_logs(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restore the archived metrics files to the logs folder, then parse all files there and store their lines."""
    workspace = Workspace.open(spark, settings)
    folder = f"{workspace.root}/logs"
    folders.write_files(
        _logs(spark, tables).selectExpr("log_path AS name", "content"),
        folder,
        workspace.drafts,
    )
    with folders.small_file_read_options(spark):
        return workspace.table("training_log_lines").replace(
            read_log_folder(spark, folder, "*")
        )


def read_log_folder(
    spark: SparkSession, folder: str, pattern: str = "metrics.csv"
) -> DataFrame:
    """Recursively read and parse the metrics files under `folder`, such as a data folder populated by `train`."""
    logs_df = folders.read_files(spark, folder, [pattern]).selectExpr(
        "name AS log_path", "string(content) content"
    )
    return epochs.parse_logs(logs_df).to(StructType.fromDDL(epochs.LINE_SCHEMA))


def epoch_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each epoch's sparse step, validation and training log lines into one row."""
    return epochs.summarize_epochs(_read_log_lines(spark, tables))


def best_and_last_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's best epoch (used for the checkpoint) and last epoch (used for the reported loss)."""
    log_paths_df = read_table(spark, tables, "training_logs").select("log_path")
    return epochs.get_best_and_last_validations(
        _read_log_lines(spark, tables), log_paths_df
    )


def early_stop_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Replay early stopping on each run's log and report the stopping epoch, the reason, and what it saves."""
    return epochs.replay_early_stopping(_read_log_lines(spark, tables))


def _get_compared_models(settings: Settings) -> tuple[str, ...]:
    return settings.models or COMPARED_MODELS


def _logs(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables, "training_logs"), "log_path")


def _read_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return epochs.parse_logs(_logs(spark, tables))


JOBS = (
    compare_models,
    compare_recent_runs,
    latest_runs_per_station,
    run_metrics_table,
    station_markdown_reports,
    register_models,
    log_backtest_runs,
    read_training_logs,
    epoch_summary,
    best_and_last_epoch,
    early_stop_epoch,
)
