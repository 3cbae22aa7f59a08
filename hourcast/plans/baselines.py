"""Baseline forecasters and their backtests, used as benchmarks for trained models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hourcast.functions.calendar import calendar_sql_expressions
from hourcast.functions.clock import HOURS_PER_DAY, epoch_hour, hour_start
from hourcast.models import baselines, regression
from hourcast.models.batches import Arrays, WindowBatch
from hourcast.models.passes import map_windows, explode_steps
from hourcast.operators import naive
from hourcast.operators.neighbours import with_lags
from hourcast.operators.observations import (
    to_series,
    deduplicate_observations,
    filter_valid_rows,
)
from hourcast.operators.scoring import mae, rmse
from hourcast.operators.segments import Segments
from hourcast.operators.splits import filter_through_hour, window_split_column
from hourcast.plans.datasets import read_panel_and_timeline
from hourcast.plans.inputs import read_feed
from hourcast.runtime import cached, create_literal_df
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources.workspace import Workspace

BACKTESTED_MODELS = ("naive", "seasonal", "level")

# Candidate smoothing weights in ascending order, and the tolerance within which two errors count as a tie.
SMOOTHING_WEIGHTS = (0.02, 0.05, 0.1, 0.3, 0.6, 1.0)
TIE_TOLERANCE = 1e-9


def naive_forecast(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each station by repeating its last known temperature, read directly from the raw feed."""
    feed = read_feed(spark, tables, settings)
    series = to_series(deduplicate_observations(filter_valid_rows(feed), feed.count()))
    return naive.forecast_last_value(series, settings.horizon_hours)


def pooled_profile_forecast(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast all series, including unseen ones, from a pooled daily profile rescaled to each series."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    return naive.forecast_hourly_profile(
        panel, filter_through_hour(panel, timeline.val_cut), settings.horizon_hours
    )


def naive_backtest(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the last-value forecast on consecutive, non-overlapping horizons at the end of the panel."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    cutoffs = timeline.backtest
    segments = Segments.of(panel, timeline, since=cutoffs.start)
    return segments.steps(cutoffs).select(
        "unique_id",
        expr(f"int((cutoff_hour - {cutoffs.start}) DIV {cutoffs.step} + 1) AS fold"),
        "cutoff",
        "step",
        "ds",
        segments.at_step("y").alias("y"),
        segments.at_step("y", 0).alias("yhat"),
    )


def basis_forecast(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each test window from the trend and daily seasonality of its history, returning both components."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)

    def forecast_components(batch: WindowBatch) -> Arrays:
        trend, seasonality = baselines.trend_and_seasonality(
            batch.past(), np.arange(batch.shape.horizon) + 1
        )
        return {"y": batch.future(), "trend": trend, "seasonality": seasonality}

    segments = Segments.of(panel, timeline, since=timeline.test_cut)
    windows = map_windows(
        segments,
        timeline.test,
        forecast_components,
        vectors=["y", "trend", "seasonality"],
    )
    return explode_steps(windows).selectExpr("*", "trend + seasonality AS yhat")


def level_forecast(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each test window with simple exponential smoothing and compute its MAE and RMSE."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)

    def forecast_and_score(batch: WindowBatch) -> Arrays:
        level = baselines.smoothed_levels(batch.past(), [baselines.LEVEL_WEIGHT])
        errors = batch.future() - level
        return {
            "yhat": level[:, 0],
            "mae": np.abs(errors).mean(1),
            "rmse": np.sqrt((errors**2).mean(1)),
        }

    segments = Segments.of(panel, timeline, since=timeline.test_cut)
    return map_windows(
        segments, timeline.test, forecast_and_score, scalars=["yhat", "mae", "rmse"]
    )


def tune_level_smoothing(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the smoothing weight with the lowest validation MAE for each series and report its test MAE."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)

    def score_weights(batch: WindowBatch) -> Arrays:
        levels = baselines.smoothed_levels(batch.past(), SMOOTHING_WEIGHTS)
        return {
            "maes": np.abs(batch.future()[:, None, :] - levels[:, :, None]).mean(axis=2)
        }

    def build_mae_array_sql(split: str) -> str:
        avg_exprs = (
            f"avg(IF(split = '{split}', maes[{i}], NULL))"
            for i in range(len(SMOOTHING_WEIGHTS))
        )
        return f"array({', '.join(avg_exprs)}) AS {split}"

    holdout_cutoffs = range(
        min(timeline.val_cut, timeline.test_cut), timeline.test.stop
    )
    return (
        map_windows(
            Segments.of(panel, timeline, since=holdout_cutoffs.start),
            holdout_cutoffs,
            score_weights,
            vectors=["maes"],
        )
        .withColumn("cutoff_hour", epoch_hour("cutoff"))
        .withColumn("split", window_split_column(timeline))
        .groupBy("unique_id")
        .agg(expr(build_mae_array_sql("validation")), expr(build_mae_array_sql("test")))
        .filter("validation[0] IS NOT NULL")
        .selectExpr(
            "*",
            f"transform(validation, mae -> mae <= array_min(validation) + {TIE_TOLERANCE}) AS best",
        )
        .selectExpr("*", "int(array_position(best, true)) - 1 AS choice")
        .withColumn("alpha", lit(list(SMOOTHING_WEIGHTS))[col("choice")])
        .selectExpr(
            "unique_id",
            "alpha",
            "validation[choice] AS val_mae",
            "test[choice] AS test_mae",
        )
    )


def backtest_model_list(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the configured baselines on the same windows, write their predictions and score each cutoff."""
    models = baselines.select_baselines(settings.models or BACKTESTED_MODELS)
    panel, timeline = read_panel_and_timeline(spark, tables, settings)

    def forecast_batch(batch: WindowBatch) -> Arrays:
        history = batch.past()
        return {"y": batch.future()} | {
            name: model(history, batch.shape.horizon) for name, model in models.items()
        }

    segments = Segments.of(panel, timeline, since=timeline.backtest.start)
    steps = explode_steps(
        map_windows(segments, timeline.backtest, forecast_batch, vectors=["y", *models])
    )
    id_cols = ["unique_id", "cutoff", "ds", "step", "y"]
    predictions = steps.unpivot(id_cols, list(models), "model", "yhat").select(
        "model", *id_cols, "yhat"
    )
    saved_predictions = (
        Workspace.open(spark, settings)
        .table("baseline_predictions")
        .replace(predictions)
    )
    return saved_predictions.groupBy("model", "cutoff").agg(
        expr("count_if(step = 1) AS n_series"), mae(), rmse()
    )


def station_regression(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a separate day-ahead ridge regression for each series and evaluate it on the test period."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    calendar_exprs = calendar_sql_expressions("ds")
    features = {
        "b0": "1",
        "b_lag": "y_24",
        "b_u": "double(u) - u_24",
        "b_fh": "double(fh) - fh_24",
        "b_sin": calendar_exprs["hour_sin"],
        "b_cos": calendar_exprs["hour_cos"],
    }
    lags = {"y_24": ("y", 24), "u_24": ("u", 24), "fh_24": ("fh", 24)}
    train_df = _build_lagged_examples(
        filter_through_hour(panel, timeline.val_cut), lags
    )
    models = regression.fit_ridge_per_group(train_df, "unique_id", features, "y")
    # Include a one-day lookback for the lags. The lookback rows have null lags and are dropped, leaving only test rows.
    test_df = _build_lagged_examples(
        panel.filter(col("ds") > hour_start(timeline.test_cut - HOURS_PER_DAY)), lags
    )
    return (
        models.join(test_df, "unique_id", "left")
        .withColumn("yhat", regression.predict_linear(features))
        .groupBy(*models.columns)
        .agg(expr("count(ds) AS n_test"), mae("test_mae"))
    )


def fit_absolute_error_model(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit one day-ahead linear model across all series, minimizing absolute error (L1 loss) until convergence."""
    panel, timeline = read_panel_and_timeline(spark, tables, settings)
    features = {"b0": "1", "b_24": "y_24", "b_48": "y_48", "b_u": "double(u) - u_24"}
    lags = {"y_24": ("y", 24), "y_48": ("y", 48), "u_24": ("u", 24)}
    examples = _build_lagged_examples(
        filter_through_hour(panel, timeline.val_cut), lags
    )
    with cached(examples.select("y", "u", *lags)) as train_df:
        fit = regression.fit_absolute_error(train_df, features, "y")
        lag_mae = train_df.select(mae(forecast="y_24")).first()[0]
    schema = ", ".join(
        [
            "n_train bigint",
            *(f"{name} double" for name in (*features, "train_mae", "lag_mae")),
        ]
    )
    return create_literal_df(
        spark, [(fit.n_train, *fit.coefficients.values(), fit.mae, lag_mae)], schema
    )


def _build_lagged_examples(
    panel: DataFrame, lags: dict[str, tuple[str, int]]
) -> DataFrame:
    """Add the lag features in `lags` and drop rows where any is null. Gaps are not filled."""
    return with_lags(
        panel.withColumn("at", epoch_hour("ds")), "unique_id", "at", lags
    ).dropna(subset=list(lags))


JOBS = (
    naive_forecast,
    pooled_profile_forecast,
    naive_backtest,
    basis_forecast,
    level_forecast,
    tune_level_smoothing,
    backtest_model_list,
    station_regression,
    fit_absolute_error_model,
)
