"""Training jobs and end-to-end pipelines from raw data to model comparison and scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from hourcast.errors import SettingsError
from hourcast.models import catalog, linear, trainer
from hourcast.models.experiment import (
    build_run_params,
    saved_models,
    get_test_cutoffs,
    train,
)
from hourcast.models.forecaster import ModelRegistry, build_model_segments
from hourcast.models.passes import forecast_with_models
from hourcast.models.training_data import TrainingData
from hourcast.operators import runs
from hourcast.plans import evaluation, ingestion, preparation
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.plans.inputs import read_panel
from hourcast.runtime import create_literal_df
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.reports import write_comparison
from hourcast.sources.run_log import Run, RunLog
from hourcast.sources.tables import SCHEMAS
from hourcast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_SUMMARY_METRICS = ("naive_mae", *runs.METRICS)
_EPOCH_SCHEMA = (
    "epoch int, n_train bigint, n_validation bigint, "
    "naive_loss double, train_loss double, val_loss double, is_best boolean"
)

# The third name is intentionally invalid, to demonstrate how an unknown model is logged.
TRACKED_MODELS = ("covariate", "basis", "nonesuch", "recurrent")


def train_models(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit, save and evaluate the selected forecasters on the hourly panel, and log one run per model."""
    families = catalog.select_families(settings.models or catalog.DEFAULT_MODELS)
    return _summarize_runs(
        spark,
        train(
            Workspace.open(spark, settings),
            read_panel(spark, tables, settings),
            families,
        ),
    )


def track_training_runs(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the listed models up to the first unknown name, and return the status history of their runs.

    Unlike `train_models`, which rejects the whole list, this logs and returns a failed run for the unknown name.
    """
    workspace = Workspace.open(spark, settings)
    model_names = settings.models or TRACKED_MODELS
    run_log = RunLog(workspace)
    known_names = list(takewhile(catalog.FAMILIES.__contains__, model_names))
    logged_runs = train(
        workspace,
        read_panel(spark, tables, settings),
        catalog.select_families(known_names),
    )
    for unknown_name in model_names[len(known_names) :][:1]:
        logged_runs += run_log.start(
            settings.experiment, [build_run_params(settings) | {"model": unknown_name}]
        )
        try:
            catalog.select_families([unknown_name])
        except SettingsError as error:
            logger.error("Training stopped: %s", error)
            run_log.add([logged_runs[-1].failed(str(error))])

    param_names = ("horizon_hours", "encoder_hours", "n_windows", "epochs")
    metric_types = {
        "n_points": "bigint",
        "naive_mae": "double",
        "test_mae": "double",
        "n_charts": "bigint",
    }
    run_history_df = run_log.history(settings.experiment).filter(
        col("run_id").isin([run.run_id for run in logged_runs])
    )
    return run_history_df.selectExpr(
        "params['model'] AS model",
        "status",
        "run_id",
        *(f"int(params['{name}']) AS {name}" for name in param_names),
        *(
            f"{data_type}(metrics['{name}']) AS {name}"
            for name, data_type in metric_types.items()
        ),
    )


def early_stopped_training(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the univariate forecaster with early stopping, and return its losses per epoch."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    family = catalog.UNIVARIATE
    models_dir = Workspace.open(spark, settings).models
    training_data = TrainingData.of(
        panel, timeline, timeline.val_cut, [family], models_dir
    )
    with training_data.segments.cached():
        training = trainer.Training.open(
            family, trainer.fingerprint(training_data), models_dir, settings.epochs
        )
        equations = linear.normal_equations(
            training_data, {} if training.last else {family: training_data.cutoffs}
        )
        trainer.train([training], training_data, equations, settings.epochs)
    training.require_success()
    rows = [
        (
            epoch,
            e.n_train,
            e.n_validation,
            e.naive_loss,
            e.train_loss,
            e.val_loss,
            epoch == training.best_epoch,
        )
        for epoch, e in enumerate(training.epochs)
    ]
    return create_literal_df(spark, rows, _EPOCH_SCHEMA)


def predict_with_saved_models(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each saved model's test windows, and store them as backtest windows for the scoring jobs.

    If `tables` is given, models that have not been saved yet are first trained on the input panel. When using the
    stored panel, a missing model raises an error.
    """
    workspace = Workspace.open(spark, settings)
    model_names = settings.models or catalog.DEFAULT_MODELS
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    registry = ModelRegistry(workspace.models)
    models = (
        saved_models(workspace, panel, model_names)
        if tables
        else {name: registry.load(name) for name in model_names}
    )
    forecast_specs = {
        name: (get_test_cutoffs(model, timeline), model.predict)
        for name, model in models.items()
    }
    windows_df = forecast_with_models(
        build_model_segments(models.values(), panel, timeline, timeline.test_cut),
        forecast_specs,
    )
    windows_with_id_df = windows_df.withColumn(
        "window_id", monotonically_increasing_id()
    )
    return workspace.table("backtest_windows").replace(
        windows_with_id_df.to(StructType.fromDDL(SCHEMAS["backtest_windows"]))
    )


def score_stored_predictions(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the prepare, train, predict and score stages in one data folder, from raw feed to per-station scores."""
    settings = Workspace.open(spark, settings).pinned_settings
    preparation.prepare_panel(spark, tables, settings)
    train_models(spark, None, settings)
    predict_with_saved_models(spark, None, settings)
    return evaluation.score_predictions(spark, None, settings)


def run_all(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the downloaded files to the raw folder, then preprocess the data, train the models and compare them."""
    return run_stages(ingestion.fill_raw_folder(spark, tables, settings))


def run_stages(workspace: Workspace) -> DataFrame:
    """Run the pipeline from the raw folder to the comparison reports; each stage reads the previous one's output.

    The stored panel is reused if it was built from the same files. Training is skipped for models that already
    have a finished run on that panel with the same settings.
    """
    families = catalog.select_families(
        workspace.settings.models or catalog.DEFAULT_MODELS
    )
    train(
        workspace,
        ingestion.preprocess(workspace, unless_current=True),
        families,
        skip_finished=True,
    )
    count_columns = ("panel_rows", "n_series", "n_points")
    comparison_df = evaluate(workspace, (*count_columns, "naive_mae"))
    return comparison_df.withColumns(
        {name: col(name).cast("bigint") for name in count_columns}
    )


def evaluate(workspace: Workspace, extra_metrics: Sequence[str] = ()) -> DataFrame:
    """Compare the latest finished runs in the workspace's run log, and write the reports."""
    settings = workspace.settings
    runs_df = RunLog(workspace).history(settings.experiment)
    return write_comparison(
        runs_df,
        settings.models or catalog.DEFAULT_MODELS,
        workspace.reports,
        extra_metrics,
    )


def _summarize_runs(spark: SparkSession, logged: Sequence[Run]) -> DataFrame:
    """Return one row per finished run with its model, test point count, error metrics and last-value baseline MAE."""
    rows = [
        (
            run.params["model"],
            int(run.metrics["n_points"]),
            *map(run.metrics.get, _SUMMARY_METRICS),
        )
        for run in logged
    ]
    schema = ", ".join(
        [
            "model string",
            "n_points bigint",
            *(f"{name} double" for name in _SUMMARY_METRICS),
        ]
    )
    return create_literal_df(spark, rows, schema)


JOBS = (
    train_models,
    track_training_runs,
    early_stopped_training,
    predict_with_saved_models,
    score_stored_predictions,
    run_all,
)
