"""Scores, rankings and prediction intervals from the models' backtest windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit

from hourcast.functions.clock import add_hours
from hourcast.functions.quantiles import approximate_percentiles
from hourcast.functions.text import file_stem
from hourcast.operators import intervals, scoring
from hourcast.operators.runs import COMPARED_MODELS
from hourcast.plans.inputs import read_panel, read_windows
from hourcast.runtime import checkpoint, repartition_if_small
from hourcast.settings import DEFAULTS, Settings
from hourcast.sources import folders, plots
from hourcast.sources.workspace import Workspace

# Interval coverage is evaluated on cutoffs within this many horizons of the latest cutoff.
EVALUATION_HORIZONS = 3


def flatten_predictions(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the nested predictions to one row per window and forecast hour and write the result."""
    predictions = scoring.flatten(
        repartition_if_small(read_windows(spark, tables, settings), "window_id")
    )
    return Workspace.open(spark, settings).table("predictions").replace(predictions)


def score_forecasts(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and SMAPE for each model and series."""
    return scoring.compute_scores(
        read_windows(spark, tables, settings), ["model", "unique_id"]
    )


def score_predictions(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the `score_forecasts` metrics with the error of a naive baseline that repeats the value at each cutoff."""
    scores = scoring.compute_scores_with_baseline(
        read_windows(spark, tables, settings), read_panel(spark, tables, settings)
    )
    return Workspace.open(spark, settings).table("scores").replace(scores)


def score_mase(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MASE for each model and series, scaled by the one-step naive error over each window's history."""
    windows = read_windows(spark, tables, settings)
    panel = read_panel(spark, tables, settings)
    return scoring.compute_mase(windows, panel, settings.encoder_hours)


def error_by_step(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's bias and error by forecast step."""
    return scoring.compute_errors_by_step(read_windows(spark, tables, settings))


def error_quantiles_approx(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error for each model and step, avoiding a full sort."""
    grouped = scoring.filter_valid_pairs(read_windows(spark, tables, settings)).groupBy(
        "model", "step"
    )
    return grouped.agg(
        expr("count(*) AS n_pairs"),
        *approximate_percentiles("abs(residual)", 50, 90, 99),
    )


def compare_on_common_windows(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the models using only the points that all of them predicted, so their scores are comparable."""
    return scoring.score_common_points(
        read_windows(spark, tables, settings), settings.models or COMPARED_MODELS
    )


def best_model_per_series(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the model with the lowest backtest error for each series, along with the runner-up."""
    return scoring.select_best_models(read_windows(spark, tables, settings))


def example_window(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual and predicted values from the latest test window of each model and series, for plotting."""
    return scoring.flatten(
        scoring.get_latest_windows(read_windows(spark, tables, settings))
    ).drop("cutoff")


def example_plots(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plot the latest test window of each model and series and write the SVG files to the reports directory."""
    workspace = Workspace.open(spark, settings)
    latest_windows = scoring.get_latest_windows(read_windows(spark, tables, settings))
    charts = plots.with_chart(
        latest_windows, title=format_string("%s on %s", "model", "unique_id")
    )
    file_name = format_string(
        "%s/%s.svg", file_stem(col("model")), file_stem(col("unique_id"))
    )
    files_df = checkpoint(
        charts.select("model", "unique_id", "window_id", file_name.alias("name"), "svg")
    )
    folders.write_files(
        files_df.withColumnRenamed("svg", "content"),
        f"{workspace.reports}/plots",
        workspace.drafts,
    )
    return files_df


def prediction_intervals(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add 90% prediction intervals to the latest forecasts, calibrated on windows fully observed by that cutoff."""
    windows = read_windows(spark, tables, settings)
    latest_cutoff = _get_latest_cutoff(windows)
    calibration_windows = windows.filter(
        col("cutoff") <= add_hours(latest_cutoff, -settings.horizon_hours)
    )
    return intervals.with_intervals(
        windows.filter(col("cutoff") == latest_cutoff), calibration_windows
    )


def interval_coverage(
    spark: SparkSession, tables: str | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate 90% prediction intervals on earlier windows and measure their empirical coverage on later ones."""
    windows = read_windows(spark, tables, settings)
    first_eval_cutoff = add_hours(
        _get_latest_cutoff(windows), -EVALUATION_HORIZONS * settings.horizon_hours
    )
    calibration_windows = windows.filter(
        col("cutoff") <= add_hours(first_eval_cutoff, -settings.horizon_hours)
    )
    return intervals.compute_interval_coverage(
        windows.filter(col("cutoff") >= first_eval_cutoff), calibration_windows
    )


def _get_latest_cutoff(windows: DataFrame) -> Column:
    """Return the latest cutoff as a literal so that filters on it can be pushed down to the scan."""
    return lit(windows.selectExpr("string(max(cutoff))").first()[0]).cast(
        "timestamp_ntz"
    )


JOBS = (
    flatten_predictions,
    score_forecasts,
    score_mase,
    error_by_step,
    error_quantiles_approx,
    compare_on_common_windows,
    best_model_per_series,
    example_window,
    example_plots,
    prediction_intervals,
    interval_coverage,
)
