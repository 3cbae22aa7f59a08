"""Queries over the run log, which stores each training run's `params` and `metrics` as map columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from hourcast.functions.clock import MICROS_PER_SECOND, epoch_micros
from hourcast.functions.numbers import finite_or_null, nan_to_null, parse_number
from hourcast.operators.scoring import flatten, mae, rmse

# Models and metrics to compare, in report order.
COMPARED_MODELS = ("tft", "nbeats", "timexer", "xlstmtime")
METRICS = ("test_mae", "test_rmse", "val_loss")

INTEGER_PARAMS = ("horizon_hours", "encoder_hours", "n_windows", "epochs", "batch_size")

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"


def metric(name: str) -> Column:
    """Extract a run metric, returning null if it is missing or NaN."""
    return nan_to_null(expr(f"metrics['{name}']")).alias(name)


def get_latest_run_states(run_log: DataFrame) -> DataFrame:
    """Return one row per run: its terminal state if it has ended, otherwise its running state."""
    ended = run_log.filter(col("status") != RUNNING)
    return ended.unionByName(
        run_log.filter(col("status") == RUNNING).join(
            ended.select("run_id"), "run_id", "left_anti"
        )
    )


def finished(runs: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return finished runs with their station, model and metrics as columns."""
    return runs.filter(f"status = '{FINISHED}'").select(
        "experiment_id",
        expr("params['station_id'] AS station_id"),
        expr("params['model'] AS model"),
        "run_id",
        "start_time",
        *map(metric, metrics),
    )


def latest(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_runs` and the most recently started run per group, breaking ties by smallest `run_id`."""
    latest_run = min_by(struct(*runs.drop(*keys).columns), _newest_first_sort_key())
    grouped = runs.groupBy(*keys).agg(
        expr("count(*) AS n_runs"), latest_run.alias("chosen")
    )
    return grouped.select(*keys, "n_runs", "chosen.*")


def lineup(runs: DataFrame, keys: Sequence[str], models: Sequence[str]) -> DataFrame:
    """Build a `lineup` array per group with each model's `position` and latest run, in `models` order.

    Run fields are null for models with no run. With no keys, the result is always one row, even for empty input.
    """
    run = struct(*runs.drop(*keys, "model").columns)
    sort_key = _newest_first_sort_key()
    latest_runs = runs.groupBy(*keys).agg(
        *(
            min_by(run, when(col("model") == model, sort_key)).alias(f"_{i}")
            for i, model in enumerate(models)
        )
    )
    entries = (
        struct(lit(i + 1).alias("position"), lit(model).alias("model"), f"_{i}.*")
        for i, model in enumerate(models)
    )
    return latest_runs.select(*keys, array(*entries).alias("lineup"))


def recent_comparison(
    runs: DataFrame, experiments: DataFrame, models: Sequence[str], limit: int
) -> DataFrame:
    """Compare models within each experiment's latest `limit` finished runs. `place` is the run's recency rank."""
    # Spark also applies a row_number limit before the shuffle, so each task sends at most `limit` runs per experiment.
    newest_first = Window.partitionBy("experiment_id").orderBy(
        desc("start_time"), "run_id"
    )
    recent = (
        finished(runs)
        .withColumn("place", row_number().over(newest_first))
        .filter(f"place <= {limit}")
    )
    experiment_runs = select_experiment_names(experiments).join(
        recent, "experiment_id", "left"
    )
    comparison = lineup(experiment_runs, ["experiment"], models).selectExpr(
        "experiment", "inline(lineup)"
    )
    return comparison.select(
        "experiment", "position", "model", "place", "run_id", *METRICS
    )


def rank_models_by_station(runs: DataFrame, models: Sequence[str]) -> DataFrame:
    """Rank each model's latest finished run by `test_mae` within each experiment and station."""
    eligible = finished(runs).filter(
        col("station_id").isNotNull() & col("model").isin(*models)
    )
    rank = "rank() OVER (PARTITION BY experiment_id, station_id ORDER BY test_mae NULLS LAST)"
    nullable_rank = f"IF(test_mae IS NULL, NULL, {rank}) AS rank"
    return latest(eligible, ["experiment_id", "station_id", "model"]).selectExpr(
        "*", nullable_rank
    )


def versions(runs: DataFrame, models: Sequence[str]) -> DataFrame:
    """Assign version numbers to finished runs per station and model by start time, and flag `promoted` runs.

    A run is promoted if its `test_mae` is lower than all earlier ones; the latest promoted run is `serving`. Runs are
    sorted within each day and joined to aggregates of prior days, so no station has to be sorted in a single task.
    """
    keys = ["station_id", "model"]
    eligible = finished(runs).filter(
        col("station_id").isNotNull() & col("model").isin(*models)
    )
    dated = eligible.withColumns(
        {"test_mae": finite_or_null(col("test_mae")), "day": expr("date(start_time)")}
    )

    def preceding_window(*partition_by: str, order: Sequence[str]) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    daily_stats = dated.groupBy(*keys, "day").agg(
        expr("count(*) AS n_runs"), expr("min(test_mae) AS best")
    )
    prior_days = preceding_window(*keys, order=["day"])
    prior_runs = preceding_window(*keys, "day", order=["start_time", "run_id"])
    cumulative_stats = daily_stats.select(
        *keys,
        "day",
        coalesce(F.sum("n_runs").over(prior_days), lit(0)).alias("runs_before"),
        F.min("best").over(prior_days).alias("best_before"),
        F.min("best").over(Window.partitionBy(*keys)).alias("best_ever"),
    )
    best_prior_mae = least(
        "best_before", F.min("test_mae").over(prior_runs), lit(float("inf"))
    )
    versioned = dated.join(cumulative_stats, [*keys, "day"]).withColumns(
        {
            "version": (col("runs_before") + count("*").over(prior_runs) + 1).cast(
                "int"
            ),
            "promoted": coalesce(col("test_mae") < best_prior_mae, lit(False)),
        }
    )
    serving = "promoted AND test_mae = best_ever AS serving"
    return versioned.selectExpr(
        *keys, "version", "run_id", "start_time", "test_mae", "promoted", serving
    )


def flatten_runs(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each run with its experiment name and its known params and metrics as typed columns."""
    int_params = (
        parse_number(expr(f"params['{name}']"), "[0-9]{1,9}", "int").alias(name)
        for name in INTEGER_PARAMS
    )
    return runs.join(
        select_experiment_names(experiments), "experiment_id", "left"
    ).select(
        "run_id",
        "experiment",
        "status",
        expr("params['model'] AS model"),
        expr("params['station_id'] AS station_id"),
        *int_params,
        *map(metric, METRICS),
        (
            (epoch_micros("end_time") - epoch_micros("start_time")) / MICROS_PER_SECOND
        ).alias("seconds"),
    )


def build_backtest_runs(windows: DataFrame, experiment_id: int) -> DataFrame:
    """Build one finished run per model and series, with a deterministic `run_id`."""
    scores = (
        flatten(windows, keep_empty=True)
        .groupBy("model", "unique_id")
        .agg(expr("max(cutoff) AS start_time"), mae(), rmse())
    )
    return scores.selectExpr(
        "concat_ws('/', 'backtest', model, unique_id) AS run_id",
        f"bigint({experiment_id}) AS experiment_id",
        f"'{FINISHED}' AS status",
        "start_time",
        "CAST(NULL AS TIMESTAMP_NTZ) AS end_time",
        "map('model', model) AS params",
        "map_filter(map('test_mae', mae, 'test_rmse', rmse), (name, value) -> value IS NOT NULL) AS metrics",
    )


def select_experiment_names(experiments: DataFrame) -> DataFrame:
    return experiments.selectExpr("experiment_id", "name AS experiment")


def _newest_first_sort_key() -> Column:
    return struct((-epoch_micros("start_time")).alias("age"), "run_id")
