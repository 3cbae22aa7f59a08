"""Command-line interface: `hourcast <command>`, or `spark-submit hourcast/__main__.py <command>` on a cluster.

Every setting can be passed as an option or through an environment variable, such as `HOURCAST_DATA_DIR`.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourcast import jobs
from hourcast.errors import HourcastError, MissingInputError, SettingsError
from hourcast.functions.text import split_list
from hourcast.plans import evaluation, ingestion, training
from hourcast.runtime import create_literal_df, session_builder
from hourcast.settings import Settings
from hourcast.sources.panel_store import PanelStore
from hourcast.sources.run_log import RunLog
from hourcast.sources.workspace import Workspace

ENVIRONMENT_PREFIX = "HOURCAST_"


def names(text: str) -> tuple[str, ...]:
    return tuple(split_list(text))


def numbers(text: str) -> tuple[int, ...]:
    return tuple(map(int, split_list(text)))


_OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "data_dir": (str, "folder for the raw archives, stored tables and reports"),
    "models_dir": (
        str,
        "folder for models and their logs, if not under the data folder",
    ),
    "stations": (
        numbers,
        "comma list of the stations whose archives and panel are worked on",
    ),
    "received_since": (
        datetime.fromisoformat,
        "observations received from this time on are new to a refresh",
    ),
    "models": (names, "comma list of forecasters"),
    "model_file": (str, "a model trained elsewhere (.onnx or .npz)"),
    "encoder_hours": (int, "hours of history per window"),
    "horizon_hours": (int, "hours to forecast"),
    "n_windows": (int, "horizons held out for validation, and again for the test"),
    "epochs": (int, "most passes over the training windows"),
    "served_models": (
        names,
        "comma list of name=model: the saved model behind each name in a request",
    ),
    "default_model": (str, "model for the requests that name none"),
    "experiment": (str, "experiment under which runs are logged and compared"),
    "buckets": (int, "hash partitions of the tables keyed by series"),
    "panel_partition_days": (int, "days in a partition of the stored panel"),
    "days_per_partition": (int, "days in a partition of the streamed station hours"),
    "files_per_batch": (int, "most new files in one batch of a stream"),
    "trigger_seconds": (int, "keep a stream running, looking for new files this often"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Returns the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        print(
            "\n".join(
                f"{name:28}{jobs.get_job_summary(job)}"
                for name, job in jobs.all_jobs().items()
            )
        )
        return 0
    try:
        settings = Settings(**{name: getattr(arguments, name) for name in _OPTIONS})
        if arguments.command != "job" and not settings.data_dir:
            raise SettingsError(
                f"Give the data folder with --data-dir or {ENVIRONMENT_PREFIX}DATA_DIR"
            )
        spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
        result = arguments.run(spark, settings, arguments)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=160)
    except HourcastError as error:
        print(f"hourcast: {error}", file=sys.stderr)
        return 1
    return 0


def _run_stage(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Copy the configured stations' archives into the raw folder, and list those that are missing."""
    return ingestion.stage_archives(spark, arguments.tables, settings).filter(
        "NOT present"
    )


def _run_preprocess(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Build the stored hourly panel from the archives in the raw folder."""
    return ingestion.preprocess(Workspace.open(spark, settings))


def _run_train(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Fit, save and test forecasters on the stored panel, and log their runs."""
    return training.train_models(spark, None, settings)


def _run_predict(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Predict the stored panel's test windows with the saved models, and store the predictions."""
    return training.predict_with_saved_models(spark, None, settings)


def _run_score(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Score the stored predictions by model and station, and store the scores."""
    return evaluation.score_predictions(spark, None, settings)


def _run_evaluate(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Compare the models' latest finished runs, and write the CSV and Markdown reports."""
    return training.evaluate(Workspace.open(spark, settings))


def _run_all(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Stage (if --tables is set), preprocess, train and evaluate, skipping outputs that already exist."""
    if arguments.tables:
        ingestion.stage_archives(spark, arguments.tables, settings)
    return training.run_stages(Workspace.open(spark, settings))


def _run_named_job(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Run a job by name on the input tables or, if omitted, on the stored panel, predictions and run log."""
    return jobs.run_job(arguments.name, spark, arguments.tables, settings)


def _show_table(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Show a stored table, or export it as plain Parquet with --output."""
    workspace = Workspace.open(spark, settings)
    tables = workspace.stored_tables()
    if arguments.table not in tables:
        raise MissingInputError(
            f"No table {arguments.table!r} is stored; there are: {', '.join(tables) or 'none'}"
        )
    readers = {
        "panel": lambda: PanelStore(workspace).read(),
        "tracking_runs": RunLog(workspace).table,
    }
    return readers.get(arguments.table, tables[arguments.table].read)()


def _list_stale_folders(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """List folders no longer referenced by the stored tables, for a retention job to delete."""
    tables = Workspace.open(spark, settings).stored_tables().values()
    return create_literal_df(
        spark,
        [(folder,) for table in tables for folder in table.stale_folders()],
        "folder string",
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of showing it",
    )
    for field in fields(Settings):
        converter, description = _OPTIONS[field.name]
        default = os.environ.get(ENVIRONMENT_PREFIX + field.name.upper(), field.default)
        description += " (default: %(default)s)" if default else ""
        common.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=converter,
            default=default,
            help=description,
        )
    parser = argparse.ArgumentParser(
        prog="hourcast", description="Forecast hourly time series on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    tables_help = "folder of the input tables"
    add_command("stage", _run_stage).add_argument(
        "--tables", required=True, help=tables_help
    )
    add_command("preprocess", _run_preprocess)
    add_command("train", _run_train)
    add_command("predict", _run_predict)
    add_command("score", _run_score)
    add_command("evaluate", _run_evaluate)
    add_command("run-all", _run_all).add_argument("--tables", help=tables_help)
    job_parser = add_command("job", _run_named_job)
    job_parser.add_argument("name", help="one of the names that `hourcast jobs` lists")
    job_parser.add_argument("--tables", help=tables_help)
    add_command("show", _show_table).add_argument(
        "table", help="the table's name, such as panel"
    )
    add_command("tidy", _list_stale_folders)
    subparsers.add_parser("jobs", help="List all jobs.")
    return parser
