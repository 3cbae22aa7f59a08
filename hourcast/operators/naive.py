"""Naive baseline forecasts: the last known value, and an hour-of-day profile pooled over all series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from hourcast.functions.clock import HOURS_PER_DAY, add_hours
from hourcast.operators import scaling
from hourcast.operators.ranges import explode_range
from hourcast.runtime import checkpoint


def explode_horizon(df: DataFrame, last_ds: str, horizon: int | str) -> DataFrame:
    """Explode each row over `step` 1 to `horizon` (an int or column name), with `ds` at `last_ds` + `step` hours."""
    if isinstance(horizon, str):
        steps = explode_range(df, lit(1), col(horizon), "step")
    else:
        steps = df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumns(
        {"step": col("step").cast("int"), "ds": add_hours(last_ds, "step")}
    )


def forecast_last_value(series: DataFrame, horizon: int) -> DataFrame:
    """Forecast each series' last non-null `y`, or 0, starting after its last hour even if `y` is null there."""
    latest = series.groupBy("unique_id").agg(
        expr("max(ds) AS last_ds"),
        expr("coalesce(max_by(y, nvl2(y, ds, NULL)), 0) AS yhat"),
    )
    return explode_horizon(latest, "last_ds", horizon).select(
        "unique_id", "step", "ds", "yhat"
    )


def forecast_hourly_profile(
    panel: DataFrame, training: DataFrame, horizon: int
) -> DataFrame:
    """Forecast past the end of each series using the mean normalized training target for each hour of day."""
    scales = checkpoint(scaling.fit_target_scales(training))
    # Normalization is linear, so apply it to each series' 24 hourly means instead of to every row.
    hourly_means = training.groupBy("unique_id", expr("hour(ds) AS hour")).agg(
        expr("avg(y) AS y"), expr("count(*) AS weight")
    )
    pooled = scaling.normalize(hourly_means.join(scales, "unique_id")).groupBy("hour")
    mean_by_hour = dict(
        pooled.agg(expr("sum(weight * y_norm) / sum(weight)")).collect()
    )
    profile = lit([mean_by_hour.get(hour, 0.0) for hour in range(HOURS_PER_DAY)])
    origins = scaling.with_target_scales(
        panel.groupBy("unique_id").agg(expr("max(ds) AS last_ds")), scales
    )
    steps = explode_horizon(origins, "last_ds", horizon).withColumn(
        "yhat_norm", profile[F.hour("ds")]
    )
    return scaling.denormalize(steps, "yhat").select(
        "unique_id", "step", "ds", "yhat_norm", "yhat"
    )
