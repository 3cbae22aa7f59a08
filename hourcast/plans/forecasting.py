"""Forecasting jobs that use global models, and analyses of the features those models depend on."""

from __future__ import annotations

import logging
import traceback
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourcast.functions.clock import hour_as_datetime
from hourcast.models import catalog, explain, linear
from hourcast.models.baselines import same_hour_yesterday
from hourcast.models.batches import Arrays, Inputs, WindowBatch
from hourcast.models.catalog import ModelFamily
from hourcast.models.forecaster import Forecaster, ModelRegistry, build_model_segments
from hourcast.models.passes import (
    map_windows,
    explode_steps,
    sum_over_windows,
    compute_window_errors,
)
from hourcast.models.training_data import TrainingData, with_series_scales
from hourcast.operators.segments import Segments
from hourcast.operators.splits import Timeline
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.plans.preparation import repair_panel
from hourcast.runtime import create_literal_df
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources import files
from hourcast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_RETRAINING_SCHEMA = "cutoff timestamp_ntz, n_train bigint, n_series bigint, naive_mae double, mae double, rmse double"


def covariate_model_forecast(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a global model on history and known-future covariates, save it, and predict all test windows."""
    return _fit_save_and_predict(spark, tables, settings, catalog.COVARIATE)


def univariate_model_forecast(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a global model on the target history only, save it, and predict all test windows."""
    return _fit_save_and_predict(spark, tables, settings, catalog.UNIVARIATE)


def mixed_unit_forecast(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repair the imported panel, fit a global model on its mixed-unit series, and forecast in the original units.

    Each row includes the centre and scale used to normalize its series.
    """
    workspace = Workspace.open(spark, settings)
    panel = repair_panel(spark, tables, workspace.pinned_settings)
    timeline = replace(Timeline.of(panel, settings.shape), gap_free=True)
    model = _fit_save_and_load(
        workspace, panel, timeline, catalog.COVARIATE, "mixed_units"
    )

    def predict_batch(batch: WindowBatch) -> Arrays:
        center, scale = Inputs(batch, model.scales).target_scale()
        return {
            "y_center": center[:, 0],
            "y_scale": scale[:, 0],
            "y": batch.future(),
            "yhat": model.predict(batch),
        }

    segments = build_model_segments([model], panel, timeline, timeline.test_cut)
    return explode_steps(
        map_windows(
            segments,
            timeline.test,
            predict_batch,
            ["y_center", "y_scale"],
            ["y", "yhat"],
        )
    ).drop("ds")


def covariate_model_backtest(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a covariate model once and forecast the consecutive backtest windows without refitting.

    Saving the model is best-effort: on failure, the traceback is written to the reports folder and the forecasts
    are still returned. The series scales are therefore stored in the data folder instead of the models folder.
    """
    workspace = Workspace.open(spark, settings)
    family = catalog.COVARIATE_CV
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    training_data = TrainingData.of(
        panel, timeline, timeline.backtest.start, [family], workspace.root
    )
    [model] = Forecaster.fit(training_data, family)
    try:
        ModelRegistry(workspace.models).save(family.name, model)
    except (OSError, ValueError):
        logger.exception("The model %s could not be saved", family.name)
        files.write_text(
            f"{workspace.reports}/{family.name}_save_error.txt", traceback.format_exc()
        )
    return explode_steps(model.forecast(panel, timeline, timeline.backtest))


def full_history_forecast(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on the full history and store each series' out-of-sample forecast, using only inputs known in advance."""
    workspace = Workspace.open(spark, settings)
    family = catalog.CALENDAR_ONLY
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    training_data = TrainingData.of(
        panel, timeline, timeline.last_hour, [family], workspace.models
    )
    with training_data.segments.cached() as segments:
        [model] = Forecaster.fit(training_data, family)
        ModelRegistry(workspace.models).save("full_history", model)

        def predict_batch(batch: WindowBatch) -> Arrays:
            history = batch.past()
            seasonal_naive = same_hour_yesterday(history, batch.shape.horizon)
            return {
                "last_y": history[:, -1],
                "day_before_y": seasonal_naive,
                "yhat": model.predict(batch),
            }

        all_cutoffs = range(timeline.first_hour, timeline.last_hour + 1)
        latest_segments = with_series_scales(segments.latest(), model.scales)
        windows_df = map_windows(
            latest_segments,
            all_cutoffs,
            predict_batch,
            ["last_y"],
            ["day_before_y", "yhat"],
        )
        forecasts_df = explode_steps(windows_df).select(
            "unique_id", "step", "ds", "day_before_y", "last_y", "yhat"
        )
        return workspace.table("forecasts").replace(forecasts_df)


def oracle_weather_gap(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the per-step accuracy gain from observed future weather, which is unavailable at forecast time."""
    variants = {"all": catalog.COVARIATE, "calendar": catalog.CALENDAR_ONLY}
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    training_data = TrainingData.of(
        panel,
        timeline,
        timeline.val_cut,
        variants.values(),
        Workspace.open(spark, settings).models,
    )
    with training_data.segments.cached() as segments:
        models = dict(
            zip(
                variants, Forecaster.fit(training_data, *variants.values()), strict=True
            )
        )

        def sum_errors_per_step(batch: WindowBatch) -> Arrays:
            forecasts = {"naive": batch.last()} | {
                variant: model.predict(batch) for variant, model in models.items()
            }
            actual = batch.future().astype(np.float64)
            errors = {
                name: np.abs(actual - forecast).sum(axis=0)
                for name, forecast in forecasts.items()
            }
            return errors | {"n_windows": np.array(len(batch))}

        sums = sum_over_windows(
            segments.since(timeline.test_cut), timeline.test, sum_errors_per_step
        )
    n_windows = int(sums.get("n_windows", 0))
    rows = [
        (
            variant,
            step_index + 1,
            n_windows,
            naive_error / n_windows,
            sums[variant][step_index] / n_windows,
        )
        for variant in variants
        for step_index, naive_error in enumerate(sums.get("naive", ()))
    ]
    return create_literal_df(
        spark,
        rows,
        "variant string, step int, n_windows bigint, naive_mae double, mae double",
    )


def daily_retraining(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit on an expanding window at each backtest cutoff, forecast one horizon, and log the error metrics.

    Only the first fit scans the full history. Later fits incrementally add the newly completed windows to the
    previous normal equations, using the same scales, which is equivalent to refitting from scratch. Cutoffs with
    stored metrics are skipped, so the job can be restarted or run on a schedule as the panel grows.
    """
    workspace = Workspace.open(spark, settings)
    family = catalog.CALENDAR_ONLY
    registry = ModelRegistry(workspace.models)
    metrics_table = workspace.table("retraining_errors")
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    last_commit = metrics_table.last_commit()
    trainable_cutoffs = [
        cutoff for cutoff in timeline.backtest if timeline.ending_by(cutoff)
    ]
    if not trainable_cutoffs:
        raise timeline.empty_split_error("train")
    pending_cutoffs = [
        cutoff
        for cutoff in trainable_cutoffs
        if last_commit is None or cutoff > last_commit.mark
    ]
    if not pending_cutoffs:
        return metrics_table.read()
    training_data = TrainingData.of(
        panel, timeline, trainable_cutoffs[0], [family], workspace.models
    )
    [model] = Forecaster.fit(
        replace(training_data, cutoffs=timeline.ending_by(pending_cutoffs[0])), family
    )
    horizon = timeline.shape.horizon
    with build_model_segments(
        [model], panel, timeline, pending_cutoffs[0] - horizon
    ).cached() as recent_segments:
        for cutoff in pending_cutoffs:
            if cutoff > pending_cutoffs[0]:
                new_cutoffs = {family: timeline.ending_by(cutoff)[-horizon:]}
                new_equations = linear.normal_equations(
                    replace(training_data, segments=recent_segments), new_cutoffs
                )[family]
                model = replace(
                    model,
                    weights=linear.fit_least_squares(
                        training_data, model.weights, new_equations
                    ),
                )
            registry.save(
                "daily", model, version=int(f"{hour_as_datetime(cutoff):%Y%m%d%H}")
            )
            metrics_table.append(
                _evaluate_at_cutoff(recent_segments, cutoff, model), mark=cutoff
            )
    return metrics_table.read()


def explain_forecasts(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the covariate model's backtest predictions into history, weather and calendar contributions.

    Global feature importance is written to the `input_importance` table.
    """
    workspace = Workspace.open(spark, settings)
    family = catalog.COVARIATE
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    training_data = TrainingData.of(
        panel, timeline, timeline.backtest.start, [family], workspace.models
    )
    [model] = Forecaster.fit(training_data, family)
    segments = build_model_segments([model], panel, timeline, timeline.backtest.start)
    importance_df = explain.input_importance(model, segments, timeline.backtest)
    workspace.table("input_importance").replace(importance_df.coalesce(1))
    return explain.decompose_forecast(model, segments, timeline.backtest)


def _fit_save_and_predict(
    spark: SparkSession, tables: str | None, settings: Settings, family: ModelFamily
) -> DataFrame:
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    model = _fit_save_and_load(
        Workspace.open(spark, settings), panel, timeline, family, family.name
    )
    return explode_steps(model.forecast(panel, timeline, timeline.test))


def _fit_save_and_load(
    workspace: Workspace,
    panel: DataFrame,
    timeline: Timeline,
    family: ModelFamily,
    name: str,
) -> Forecaster:
    [model] = Forecaster.fit(
        TrainingData.of(panel, timeline, timeline.val_cut, [family], workspace.models),
        family,
    )
    registry = ModelRegistry(workspace.models)
    return registry.load(name, registry.save(name, model))


def _evaluate_at_cutoff(
    segments: Segments, cutoff: int, model: Forecaster
) -> DataFrame:
    """Return one row of error metrics across all series at `cutoff`, or no rows if no series has a window there."""

    def sum_batch_errors(batch: WindowBatch) -> Arrays:
        sums = {
            name: errors.sum()
            for name, errors in compute_window_errors(
                batch, model.predict(batch)
            ).items()
        }
        return sums | {"n_series": np.array(len(batch))}

    rows = []
    if sums := sum_over_windows(segments, range(cutoff, cutoff + 1), sum_batch_errors):
        means = {name: float(total / sums["n_series"]) for name, total in sums.items()}
        counts = (int(model.weights["n_train"]), int(sums["n_series"]))
        rows.append(
            (
                hour_as_datetime(cutoff),
                *counts,
                means["naive_mae"],
                means["mae"],
                means["mse"] ** 0.5,
            )
        )
    return create_literal_df(segments.frame.sparkSession, rows, _RETRAINING_SCHEMA)


JOBS = (
    covariate_model_forecast,
    univariate_model_forecast,
    mixed_unit_forecast,
    covariate_model_backtest,
    full_history_forecast,
    oracle_weather_gap,
    daily_retraining,
    explain_forecasts,
)
