"""Train and evaluate several forecasters on one panel, recording each attempt in the run log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, format_string, lit, struct

from hourcast.errors import TrainingError
from hourcast.functions.text import file_stem
from hourcast.models import catalog, linear, trainer
from hourcast.models.catalog import COVARIATE, COVARIATE_CV, ModelFamily
from hourcast.models.forecaster import Forecaster, ModelRegistry, with_model_scales
from hourcast.models.passes import aggregate_errors_by_series, explode_steps
from hourcast.models.trainer import Training
from hourcast.models.training_data import TrainingData
from hourcast.operators import runs
from hourcast.operators.panel import to_panel
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline
from hourcast.runtime import checkpoint
from hourcast.settings import Settings
from hourcast.sources import folders, plots
from hourcast.sources.run_log import Run, RunLog
from hourcast.sources.workspace import Workspace


def train(
    workspace: Workspace,
    panel: DataFrame,
    families: Sequence[ModelFamily],
    skip_finished: bool = False,
) -> list[Run]:
    """Train and evaluate the model families in shared passes over one cached copy of the panel's segments.

    Each family's run is logged as running before fitting starts and again when it ends, so a killed job is still
    recorded. A failed model doesn't stop the others; its error is raised after all runs have ended. With
    `skip_finished`, models whose latest finished run used the same data and settings are skipped.
    """
    settings = workspace.settings
    run_log = RunLog(workspace)
    panel = to_panel(panel)
    timeline = Timeline.with_windows(panel, settings.shape)
    data = TrainingData.of(
        panel, timeline, timeline.val_cut, families, workspace.models
    )
    with data.segments.cached():
        params = build_run_params(settings) | {"inputs": trainer.fingerprint(data)}
        skipped_models = (
            _finished_models(run_log, settings.experiment, params)
            if skip_finished
            else set()
        )
        families = [family for family in families if family.name not in skipped_models]
        if not families:
            return []
        active_runs = run_log.start(
            settings.experiment,
            [params | {"model": family.name} for family in families],
        )
        try:
            results = _fit_and_test(
                workspace, data, dict(zip(families, active_runs, strict=True))
            )
        except Exception as error:
            run_log.add([run.failed(str(error)) for run in active_runs])
            raise
    run_log.add(results)
    if failures := [
        f"{run.params['model']}: {run.params['error']}"
        for run in results
        if run.status == runs.FAILED
    ]:
        raise TrainingError(f"Training failed for {'; '.join(failures)}")
    return results


def saved_models(
    workspace: Workspace, panel: DataFrame, names: Sequence[str]
) -> dict[str, Forecaster]:
    """Load the current version of each named model. Models with no saved version are first trained on `panel`."""
    registry = ModelRegistry(workspace.models)
    if untrained := [name for name in names if not registry.versions(name)]:
        train(workspace, panel, catalog.select_families(untrained))
    return {name: registry.load(name) for name in names}


def get_test_cutoffs(model: Forecaster, timeline: Timeline) -> range:
    """Return hourly cutoffs over the test period, or cutoffs one horizon apart for the cross-validated model."""
    return timeline.test[
        :: timeline.shape.horizon if model.family == COVARIATE_CV else 1
    ]


def build_run_params(settings: Settings) -> dict[str, str]:
    names = ("horizon_hours", "encoder_hours", "n_windows", "epochs")
    stations = ",".join(map(str, settings.stations)) or "all"
    return {"station_id": stations} | {
        name: str(getattr(settings, name)) for name in names
    }


def _fit_and_test(
    workspace: Workspace, data: TrainingData, active_runs: Mapping[ModelFamily, Run]
) -> list[Run]:
    """Fit and save the models, evaluate the saved copies, write example forecasts, and return the ended runs."""
    registry = ModelRegistry(workspace.models)
    max_epochs = workspace.settings.epochs
    trainings = {
        family: Training.open(
            family, run.params["inputs"], workspace.models, max_epochs
        )
        for family, run in active_runs.items()
        if family != COVARIATE_CV
    }
    fitted_models = _fit_models(
        data, list(trainings.values()), COVARIATE_CV in active_runs, max_epochs
    )
    versions = {
        model.family.name: registry.save(model.family.name, model)
        for model in fitted_models
    }
    saved_models = {
        name: registry.load(name, version) for name, version in versions.items()
    }
    eval_df = checkpoint(_evaluate_per_series(saved_models, data.segments))
    chart_dirs = _store_examples(workspace, eval_df, versions)
    scores = _aggregate_test_scores(eval_df, data.timeline.shape.horizon)

    def end_run(family: ModelFamily, run: Run) -> Run:
        name = family.name
        training = trainings.get(family)
        if training and training.error:
            return run.failed(training.error)
        metrics = {
            "panel_rows": data.timeline.n_rows,
            "model_version": versions[name],
            "n_points": 0,
        }
        metrics |= scores.get(name, {}) | (
            {"val_loss": training.epochs[-1].val_loss} if training else {}
        )
        artifact_paths = {
            "model_path": registry.path(name, versions[name]),
            "charts_path": chart_dirs[name],
        }
        return replace(run, params=run.params | artifact_paths).finished(metrics)

    return [end_run(family, run) for family, run in active_runs.items()]


def _fit_models(
    data: TrainingData,
    trainings: Sequence[Training],
    cross_validate: bool,
    max_epochs: int,
) -> list[Forecaster]:
    """Fit the models and return the best one from each successful training.

    With `cross_validate`, also fit `COVARIATE_CV` on the combined training and validation periods.
    """
    cutoffs = {
        training.family: data.cutoffs for training in trainings if training.last is None
    }
    if cross_validate:
        # COVARIATE_CV has the same features as COVARIATE, so reuse those normal equations and add the later windows.
        extra_cutoffs = data.timeline.ending_by(data.timeline.test_cut)[
            len(data.cutoffs) :
        ]
        cutoffs |= {COVARIATE: data.cutoffs, COVARIATE_CV: extra_cutoffs}
    equations = linear.normal_equations(data, cutoffs)
    trainer.train(trainings, data, equations, max_epochs)
    models = [training.best_model() for training in trainings if training.error is None]
    if cross_validate:
        weights = linear.fit_least_squares(
            data, equations[COVARIATE], equations[COVARIATE_CV]
        )
        models.append(Forecaster.of(COVARIATE_CV, data, weights))
    return models


def _evaluate_per_series(
    models: Mapping[str, Forecaster], segments: Segments
) -> DataFrame:
    """Return test results per model and series: `n_windows`, error sums, and the `last_window` with its forecast."""
    test_segments = with_model_scales(
        models.values(), segments.since(segments.timeline.test_cut)
    )
    predictors = {
        name: (get_test_cutoffs(model, segments.timeline), model.predict)
        for name, model in models.items()
    }
    return aggregate_errors_by_series(test_segments, predictors)


def _aggregate_test_scores(
    eval_df: DataFrame, horizon: int
) -> dict[str, dict[str, float]]:
    scores = struct(
        expr("count(*) AS n_series"),
        expr("count(last_window) AS n_charts"),
        expr(f"sum(n_windows) * {horizon} AS n_points"),
        expr("sum(naive_mae) / sum(n_windows) AS naive_mae"),
        expr("sum(mae) / sum(n_windows) AS test_mae"),
        expr("sqrt(sum(mse) / sum(n_windows)) AS test_rmse"),
    )
    return {
        model: metrics.asDict()
        for model, metrics in eval_df.groupBy("model").agg(scores).collect()
    }


def _store_examples(
    workspace: Workspace, eval_df: DataFrame, versions: Mapping[str, int]
) -> dict[str, str]:
    """Write the last window per model and series as table rows and a chart. Return each model's chart directory."""
    version_map = create_map(
        *(lit(value) for pair in versions.items() for value in pair)
    ).cast("map<string,int>")
    examples = eval_df.select(
        "model",
        version_map[col("model")].alias("version"),
        "unique_id",
        "last_window.*",
    )
    workspace.table("examples", col("model"), rebalance=False).replace_partitions(
        versions, explode_steps(examples)
    )

    charts = plots.with_chart(
        examples, title=format_string("%s on %s", "model", "unique_id")
    )
    path = format_string(
        "%s/version_%d/%s.svg", "model", "version", file_stem(col("unique_id"))
    )
    charts_dir = f"{workspace.reports}/charts"
    folders.write_files(
        charts.select(path.alias("name"), col("svg").alias("content")),
        charts_dir,
        workspace.drafts,
    )
    return {
        model: f"{charts_dir}/{model}/version_{version}"
        for model, version in versions.items()
    }


def _finished_models(
    run_log: RunLog, experiment: str, params: dict[str, str]
) -> set[str]:
    """Return the names of models whose latest finished run matches all of `params`."""
    if not run_log.has_runs(experiment):
        return set()
    runs_df = (
        run_log.history(experiment)
        .filter(col("status") == runs.FINISHED)
        .selectExpr("*", "params['model'] AS model")
    )
    latest_df = runs.latest(
        runs_df.filter(col("model").isin(*catalog.FAMILIES)), ["model"]
    )
    return {
        run.model for run in latest_df.collect() if params.items() <= run.params.items()
    }
