"""Serve forecast requests with fitted models.

Requests rarely include every input a model was trained on. Gaps in the history are interpolated, and earlier days
are backfilled by repeating the first day. Missing covariates are imputed with their typical value and listed in
the response. The requested model is always used; missing inputs are reflected in wider prediction intervals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnull,
    lit,
    when,
)

from hourcast.functions.clock import HOURS_PER_DAY, add_hours
from hourcast.models.batches import WINDOWS_PER_BATCH, MaskedInputs, WindowBatch
from hourcast.models.forecaster import Forecaster
from hourcast.models.passes import Predictor
from hourcast.operators.joins import join_lookup
from hourcast.runtime import checkpoint, with_pushdown_barrier, ship_package

UNKNOWN_MODEL = "unknown model"
NO_VALUE = "payload.series has no value"

_NO_WEATHER = " without weather"
_SHORT_HISTORY = " with under a day of history"


def route_requests(
    requests: DataFrame,
    models: Mapping[str, Forecaster],
    aliases: Mapping[str, str],
    default_model: str,
) -> DataFrame:
    """Resolve the `model` and `missing_covariates` of each parsed request, or set its `error`.

    A request selects a model by name or alias, and uses `default_model` if it specifies none. The `cutoff` is the
    latest point with a finite `y`; later points only supply future covariates. A covariate is missing unless its
    values span the cutoff through the end of the horizon.
    """
    enriched_df = (
        with_pushdown_barrier(
            requests, {"known": expr(f"filter(points, p -> {_has_value('y')}).ds")}
        )
        .selectExpr("*", "array_max(known) AS cutoff")
        .selectExpr(
            "*",
            "int((cutoff - array_min(known)) DIV INTERVAL 1 HOUR) + 1 AS history_hours",
        )
        .withColumn("until", add_hours("cutoff", "h"))
        .withColumnRenamed("model", "requested_model")
        .drop("known")
    )
    model_names = {name: name for name in models} | dict(aliases)
    model_lookup = create_map(
        *(lit(name) for pair in model_names.items() for name in pair)
    )
    resolved_model = model_lookup[coalesce("requested_model", lit(default_model))]
    error = coalesce(
        "error",
        when(resolved_model.isNull(), UNKNOWN_MODEL),
        when(isnull("cutoff"), NO_VALUE),
    )
    cols = {
        "model": resolved_model,
        "h": col("h"),
        "history_hours": col("history_hours"),
    }
    routed_df = enriched_df.withColumns(
        {"error": error} | {name: when(error.isNull(), cols[name]) for name in cols}
    )
    missing = (
        when(col("model") == name, _missing_covariates(model))
        for name, model in models.items()
    )
    last_points_df = with_pushdown_barrier(
        routed_df, {"last_points": expr("filter(points, p -> p.ds >= until)")}
    )
    return last_points_df.withColumn("missing_covariates", coalesce(*missing)).drop(
        "until", "last_points"
    )


def build_predictor_variants(models: Mapping[str, Forecaster]) -> dict[str, Predictor]:
    """Build a predictor per model and combination of missing inputs, as each has its own residuals and intervals."""
    return {
        name
        + weather
        + history: partial(
            _predict_with_missing_inputs, model, bool(weather), bool(history)
        )
        for name, model in models.items()
        for weather, history in product(
            ["", _NO_WEATHER] if model.scales.weather else [""], ["", _SHORT_HISTORY]
        )
    }


def predict_requests(
    routed_df: DataFrame, models: Mapping[str, Forecaster]
) -> DataFrame:
    """Replace each routed request's `points` with `yhat`: an array of `h` values, or null if it has an error."""
    template_df = routed_df.drop("points").withColumn(
        "yhat", lit(None).cast("array<double>")
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = batch.filter(batch["model"].is_null())
            yield _with_yhat(rejected, [None] * len(rejected))
            for name, model in models.items():
                model_requests = batch.filter(pc.equal(batch["model"], name))
                for start in range(0, len(model_requests), WINDOWS_PER_BATCH):
                    chunk = model_requests.slice(start, WINDOWS_PER_BATCH)
                    yield _with_yhat(chunk, _forecast_recursively(model, chunk))

    ship_package(routed_df.sparkSession)
    return routed_df.mapInArrow(predict_partition, template_df.schema)


def with_bounds(predictions: DataFrame, bands: DataFrame) -> DataFrame:
    """Replace `yhat` with a `forecast` array whose entries include `lower` and `upper` prediction bounds.

    `bands` holds the `low` and `high` residual for each validated `step`, with the predictor variant in `model`.
    Beyond the last validated step, the band widens with the square root of the step to reflect accumulating error.
    """
    band_agg = expr("sort_array(collect_list(struct(step, low, high))) AS band")
    variant_bands = checkpoint(bands.groupBy(col("model").alias("way")).agg(band_agg))
    suffixes = {
        "size(missing_covariates) > 0": _NO_WEATHER,
        f"history_hours < {HOURS_PER_DAY}": _SHORT_HISTORY,
    }
    variant = concat(
        "model",
        *(when(expr(cond), suffix).otherwise("") for cond, suffix in suffixes.items()),
    )
    bound_sql = "value + band[least(i, size(band) - 1)].{} * sqrt(greatest((i + 1) / size(band), 1))".format
    ds_sql = "string(cutoff + (i + 1) * INTERVAL 1 HOUR)"
    entry_sql = f"struct({ds_sql} AS ds, value AS yhat, {bound_sql('low')} AS lower, {bound_sql('high')} AS upper)"
    return (
        join_lookup(predictions.withColumn("way", variant), variant_bands, ["way"])
        .selectExpr("*", f"transform(yhat, (value, i) -> {entry_sql}) AS forecast")
        .drop("way", "band", "yhat")
    )


def _has_value(column: str) -> str:
    return f"abs(p.`{column}`) < double('inf')"


def _missing_covariates(model: Forecaster) -> Column:
    def name_if_missing(name: str) -> Column:
        # Check the end of the horizon first, since there are few points at or after it to scan.
        covers_end = f"exists(last_points, p -> {_has_value(name)})"
        covers_start = f"exists(points, p -> p.ds <= cutoff AND {_has_value(name)})"
        return when(expr(f"{covers_end} AND {covers_start}"), None).otherwise(name)

    return array_compact(
        array(*map(name_if_missing, model.scales.weather)).cast("array<string>")
    )


def _predict_with_missing_inputs(
    model: Forecaster, no_weather: bool, no_history: bool, batch: WindowBatch
) -> np.ndarray:
    """Predict the windows as if they were requests, optionally with typical weather or only one hour of history."""
    # Requests have no series ID, so use the pooled scale.
    return model.predict_from(
        MaskedInputs(batch, replace(model.scales, series=None), no_weather, no_history)
    )


def _with_yhat(
    requests: pa.RecordBatch, forecasts: list[np.ndarray | None]
) -> pa.RecordBatch:
    return requests.drop_columns("points").append_column(
        "yhat", pa.array(forecasts, pa.list_(pa.float64()))
    )


def _forecast_recursively(
    model: Forecaster, requests: pa.RecordBatch
) -> list[np.ndarray]:
    """Forecast one horizon at a time, feeding predictions back as history until every request has `h` values."""
    shape = model.shape
    horizons = np.maximum(requests["h"].to_numpy(), 0).astype(np.int64)
    cutoffs = requests["cutoff"].to_numpy().astype("datetime64[h]").astype(int)
    interps = _build_interpolators(
        requests,
        {name: model.scales.pooled[name].center for name in model.scales.columns},
    )
    hours = np.arange(1 - shape.encoder, shape.horizon + 1)
    steps = np.arange(shape.horizon)

    target = interps["y"].sample(np.arange(len(requests)), hours)
    ends = np.cumsum(horizons)
    forecasts = np.empty(ends[-1])
    for offset in range(0, horizons.max(), shape.horizon):
        active = np.flatnonzero(horizons > offset)
        weather = {
            name: interps[name].sample(active, hours + offset)
            for name in model.scales.weather
        }
        predicted = model.predict(
            WindowBatch.of(
                shape, cutoffs[active] + offset, {"y": target[active], **weather}
            )
        )
        target[active, shape.encoder :] = predicted
        target[active, : shape.encoder] = target[active, shape.horizon :]
        in_horizon = offset + steps < horizons[active, None]
        forecasts[((ends - horizons)[active, None] + offset + steps)[in_horizon]] = (
            predicted[in_horizon]
        )
    return np.split(forecasts, ends[:-1])


def _build_interpolators(
    requests: pa.RecordBatch, fill_values: Mapping[str, float]
) -> dict[str, _BatchInterpolator]:
    """Build an interpolator per column in `fill_values`, using the fill value for requests missing that column."""
    points = requests["points"].flatten()
    missing = requests["missing_covariates"]
    indices = np.arange(len(requests))
    rows, missing_rows = (
        indices.repeat(lists.value_lengths().to_numpy())
        for lists in (requests["points"], missing)
    )
    offsets = (
        (points.field("ds").to_numpy() - requests["cutoff"].to_numpy()[rows])
        // np.timedelta64(1, "s")
        / 3600
    )

    def build_interpolator(column: str) -> _BatchInterpolator:
        imputed_rows = missing_rows[
            pc.equal(missing.flatten(), column).to_numpy(zero_copy_only=False)
        ]
        values = points.field(column).to_numpy(zero_copy_only=False)
        valid_idx = np.flatnonzero(np.isfinite(values))
        valid_idx = valid_idx[~np.isin(rows[valid_idx], imputed_rows)]
        return _BatchInterpolator.of(
            np.append(rows[valid_idx], imputed_rows),
            np.append(offsets[valid_idx], np.zeros(len(imputed_rows))),
            np.append(
                values[valid_idx], np.full(len(imputed_rows), fill_values[column])
            ),
        )

    return {column: build_interpolator(column) for column in fill_values}


@dataclass(frozen=True)
class _BatchInterpolator:
    """Interpolates one column for many requests in a single call by concatenating them on a shared axis.

    Attributes:
        at: Positions of the known points on the axis, in ascending order.
        values: Values of the known points.
        cutoff: Position of each request's cutoff.
        first: Position of each request's first known point.
        last: Position of each request's last known point.
    """

    at: np.ndarray
    values: np.ndarray
    cutoff: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, offsets: np.ndarray, values: np.ndarray
    ) -> _BatchInterpolator:
        """Build from each point's request index, offset from the cutoff in hours, and value.

        Points with the same request and offset are deduplicated, keeping the last.
        """
        cutoff = np.arange(rows.max() + 1) * np.ceil(2 * np.abs(offsets).max() + 1)
        positions, unique_idx = np.unique(
            (cutoff[rows] + offsets)[::-1], return_index=True
        )
        ends = np.cumsum(np.bincount(rows[::-1][unique_idx]))
        return cls(
            positions,
            values[::-1][unique_idx],
            cutoff,
            positions[np.append(0, ends[:-1])],
            positions[ends - 1],
        )

    def sample(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Interpolate linearly at hour offsets from each cutoff, returning shape (request, offset).

        Hours before the first known point are backfilled by repeating the first day.
        """
        positions = self.cutoff[rows, None] + offsets
        first = self.first[rows, None]
        shift_days = np.ceil(np.maximum(first - positions, 0) / HOURS_PER_DAY)
        return np.interp(
            np.minimum(positions + HOURS_PER_DAY * shift_days, self.last[rows, None]),
            self.at,
            self.values,
        )
