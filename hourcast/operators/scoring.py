"""Error metrics for forecast windows with array columns `y` and `yhat`.

A valid pair is an actual and a predicted value at the same window position, both non-null and finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)

from hourcast.functions.clock import epoch_hour, hour_start, add_hours
from hourcast.functions.numbers import finite_or_null
from hourcast.operators.neighbours import with_lags


def mae(alias: str = "mae", forecast: str = "yhat") -> Column:
    """Return the mean absolute error over flattened rows, ignoring rows with a null value."""
    return expr(f"avg(abs(double(y) - {forecast})) AS {alias}")


def rmse(alias: str = "rmse") -> Column:
    return expr(f"sqrt(avg((double(y) - yhat) * (double(y) - yhat))) AS {alias}")


def mape() -> Column:
    """Return the mean absolute percentage error as a fraction, ignoring rows where the actual value is 0."""
    return expr("avg(abs(double(y) - yhat) / nullif(abs(y), 0)) AS mape")


def smape() -> Column:
    """Return the symmetric MAPE as a fraction. Rows where both values are 0 count as zero error."""
    return expr(
        "avg(IF(y = yhat, 0, 2 * abs(double(y) - yhat) / (abs(double(y)) + abs(yhat)))) AS smape"
    )


def flatten(windows: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per `yhat` element, with its `step` and `ds`. Missing or non-finite values become null.

    With `keep_empty`, a window without predictions yields one row of nulls, so its group still appears in aggregates.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    exploded = windows.selectExpr(
        "*", f"{explode_fn}(yhat) AS (_index, _entry)", "_index + 1 AS step"
    )
    return exploded.select(
        *windows.drop("y", "yhat").columns,
        "step",
        add_hours("cutoff", "step").alias("ds"),
        finite_or_null(expr("get(y, _index)")).alias("y"),
        finite_or_null(col("_entry")).alias("yhat"),
    )


def filter_valid_pairs(windows: DataFrame) -> DataFrame:
    """Flatten the windows and return the valid pairs with their `residual` (actual minus predicted)."""
    return (
        flatten(windows)
        .selectExpr("*", "double(y) - yhat AS residual")
        .filter("residual IS NOT NULL")
    )


def compute_scores(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE, MAPE and SMAPE per group, including groups with no valid pairs."""
    grouped = flatten(windows, keep_empty=True).groupBy(*keys)
    return grouped.agg(
        expr("count(y, yhat) AS n_pairs"), mae(), rmse(), mape(), smape()
    )


def compute_scores_with_baseline(windows: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the window count, last cutoff, `compute_scores` metrics and `naive_mae` per model and series.

    The naive baseline predicts the panel's `y` at the cutoff for every step.
    """
    first_cutoff = windows.select(coalesce(epoch_hour("min(cutoff)"), lit(0))).first()[
        0
    ]
    last_values = panel.filter(col("ds") >= hour_start(first_cutoff)).selectExpr(
        "unique_id", "ds cutoff", "y last_y"
    )
    return (
        flatten(
            windows.join(last_values, ["unique_id", "cutoff"], "left"), keep_empty=True
        )
        .groupBy("model", "unique_id")
        .agg(
            expr("count_if(coalesce(step, 1) = 1) AS n_windows"),
            expr("max(cutoff) AS last_cutoff"),
            expr("count(y, yhat) AS n_pairs"),
            mae("naive_mae", forecast="nvl2(yhat, last_y, NULL)"),
            mae(),
            rmse(),
            mape(),
            smape(),
        )
    )


def compute_errors_by_step(windows: DataFrame) -> DataFrame:
    """Compute `bias` (predicted minus actual), MAE and RMSE per model and forecast step."""
    grouped = filter_valid_pairs(windows).groupBy("model", "step")
    return grouped.agg(
        expr("count(*) AS n_pairs"), expr("avg(-residual) AS bias"), mae(), rmse()
    )


def compute_mase(windows: DataFrame, panel: DataFrame, history_hours: int) -> DataFrame:
    """Compute MASE per model and series, scaling errors by the mean absolute hourly change in each window's history.

    Windows with a missing or zero scale are excluded and counted in `n_skipped`.
    """
    errors_by_cutoff = (
        flatten(windows, keep_empty=True)
        .groupBy("model", "unique_id", epoch_hour("cutoff").alias("cutoff_hour"))
        .agg(
            expr("count_if(coalesce(step, 1) = 1) AS n_windows"),
            expr("count(y, yhat) AS n_pairs"),
            expr("sum(abs(double(y) - yhat)) AS error"),
        )
    )
    cutoffs = windows.select("unique_id", epoch_hour("cutoff").alias("cutoff_hour"))
    scales = _compute_mase_scales(cutoffs, panel, history_hours).filter("scale > 0")
    n_scaled_pairs = "sum(nvl2(scale, n_pairs, 0))"
    return (
        errors_by_cutoff.join(scales, ["unique_id", "cutoff_hour"], "left")
        .groupBy("model", "unique_id")
        .agg(
            expr("sum(nvl2(scale, 0, n_windows)) AS n_skipped"),
            expr(f"{n_scaled_pairs} AS n_pairs"),
            expr(f"try_divide(sum(error / scale), {n_scaled_pairs}) AS mase"),
        )
    )


def _compute_mase_scales(cutoffs: DataFrame, panel: DataFrame, hours: int) -> DataFrame:
    """Compute the mean absolute change between rows one hour apart over the trailing `hours`, per series and cutoff.

    The range join is an equi-join on blocks of `hours`: each history spans at most two blocks of up to `hours` rows.
    """
    first, last = cutoffs.selectExpr(
        "coalesce(min(cutoff_hour), 0)", "coalesce(max(cutoff_hour), 0)"
    ).first()
    history = panel.filter(
        col("ds").between(hour_start(first - hours + 1), hour_start(last))
    )
    lagged = with_lags(
        history.withColumn("at", epoch_hour("ds")),
        "unique_id",
        "at",
        {"before": ("y", 1)},
    )
    diffs = lagged.selectExpr(
        "unique_id",
        "at",
        f"floor(at / {hours}) AS block",
        "abs(double(y) - before) AS move",
    )
    blocks = f"sequence(floor((cutoff_hour - {hours - 1}) / {hours}), floor(cutoff_hour / {hours}))"
    return (
        cutoffs.distinct()
        .selectExpr("*", f"explode({blocks}) AS block")
        .join(diffs, ["unique_id", "block"])
        .filter(f"at BETWEEN cutoff_hour - {hours} + 2 AND cutoff_hour")
        .groupBy("unique_id", "cutoff_hour")
        .agg(expr("avg(move) AS scale"))
    )


def score_common_points(windows: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's error on its own valid pairs, and its error and rank on the points common to all models.

    Rescored windows are deduplicated to the latest version. Windows are aligned across models as arrays in a
    single shuffle and only then exploded.
    """
    model_indices = range(len(models))
    errors = zip_with(
        "y", "yhat", lambda y, yhat: finite_or_null(F.abs(y.cast("double") - yhat))
    )
    model_window_ids = [
        when(col("model") == model, col("window_id")) for model in models
    ]
    points = (
        windows.filter(col("model").isin(*models))
        .withColumn("errors", errors)
        .groupBy("unique_id", "cutoff")
        .agg(
            *(
                max_by("errors", model_window_ids[i]).alias(f"e{i}")
                for i in model_indices
            )
        )
        .selectExpr(*(f"coalesce(e{i}, array()) AS e{i}" for i in model_indices))
        .selectExpr("inline(arrays_zip(*))")
        .selectExpr(
            "*", " AND ".join(f"e{i} IS NOT NULL" for i in model_indices) + " AS common"
        )
    )
    model_scores = [
        struct(
            lit(model).alias("model"),
            expr(f"count(e{i}) AS n_own"),
            expr(f"avg(e{i}) AS own_mae"),
            expr("count_if(common) AS n_common"),
            expr(f"avg(IF(common, e{i}, NULL)) AS mae"),
            expr(f"sqrt(avg(IF(common, e{i} * e{i}, NULL))) AS rmse"),
        )
        for i, model in enumerate(models)
    ]
    return (
        points.select(array(*model_scores).alias("results"))
        .selectExpr("results", "inline(results)")
        .selectExpr(
            "*",
            "nvl2(mae, 1 + size(filter(results, other -> other.mae < mae)), NULL) AS rank",
        )
        .drop("results")
    )


def select_best_models(windows: DataFrame) -> DataFrame:
    """Return the best and second-best model by MAE for each series, breaking ties by model name."""
    errors = filter_valid_pairs(windows).groupBy("unique_id", "model").agg(mae())
    over_clause = "OVER (PARTITION BY unique_id ORDER BY mae, model)"
    return (
        errors.selectExpr(
            "unique_id",
            "int(count(*) OVER (PARTITION BY unique_id)) AS n_models",
            "model AS best_model",
            "mae AS best_mae",
            f"lead(model) {over_clause} AS second_model",
            f"lead(mae) {over_clause} AS second_mae",
            f"row_number() {over_clause} AS place",
        )
        .filter("place = 1")
        .drop("place")
    )


def get_latest_windows(windows: DataFrame) -> DataFrame:
    """Return the latest window with predictions per model and series, using the newest version if it was rescored."""
    latest_window = expr(
        "max_by(struct(window_id, cutoff, y, yhat), struct(cutoff, window_id)) AS last"
    )
    grouped = windows.filter("size(yhat) > 0").groupBy("model", "unique_id")
    return grouped.agg(latest_window).select("model", "unique_id", "last.*")
