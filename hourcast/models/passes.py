"""Spark passes shared by all models: per-window maps, and sum and quantile aggregations across windows."""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.functions.clock import hour_start, add_hours
from hourcast.models.batches import Arrays, WindowBatch, iter_windows_by_range
from hourcast.operators.intervals import compute_bands_from_arrays
from hourcast.operators.segments import Segments
from hourcast.runtime import ship_package
from hourcast.settings import WindowShape

# Maximum number of partial sums merged at each node of the tree aggregation.
FAN_IN = 64

# Number of forecast batches buffered per task. With a dozen models, residuals per step still far outnumber bins.
_FORECASTS_PER_BATCH = 384

WINDOW_ERRORS = ("mae", "mse", "naive_mae")

Key = TypeVar("Key")
Result = TypeVar("Result")
Predictor = Callable[[WindowBatch], np.ndarray]
BatchFunction = Callable[[WindowBatch], Arrays]

# A range of window cutoffs and the function to apply to those windows.
WindowTask = tuple[range, BatchFunction]


def map_windows(
    segments: Segments,
    cutoffs: range,
    func: BatchFunction,
    scalars: Sequence[str] = (),
    vectors: Sequence[str] = (),
) -> DataFrame:
    """Return one row per window with `unique_id`, `cutoff` and the named scalar and array outputs of `func`."""
    return map_windows_by_model(segments, {"": (cutoffs, func)}, scalars, vectors).drop(
        "model"
    )


def map_windows_by_model(
    segments: Segments,
    work: Mapping[str, WindowTask],
    scalars: Sequence[str] = (),
    vectors: Sequence[str] = (),
) -> DataFrame:
    """Run `map_windows` for multiple models in a single pass, returning one row per `model` and window."""
    shape = segments.timeline.shape

    def map_partition(
        segment_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model, batch, results in _iter_batch_results(segment_batches, shape, work):
            keys = {
                "model": pa.repeat(model, len(batch)),
                "unique_id": batch.unique_id,
                "cutoff": batch.cutoff,
            }
            yield pa.record_batch(
                keys | {name: _to_arrow(results[name]) for name in (*scalars, *vectors)}
            )

    fields = [f"{name} double" for name in scalars] + [
        f"{name} array<double>" for name in vectors
    ]
    ship_package(segments.frame.sparkSession)
    df = segments.frame.mapInArrow(
        map_partition,
        ", ".join(["model string", "unique_id string", "cutoff bigint", *fields]),
    )
    return df.withColumn("cutoff", hour_start("cutoff"))


def forecast_windows(
    segments: Segments, cutoffs: range, predict: Predictor
) -> DataFrame:
    """Return one row per window with the array columns `y` (actuals) and `yhat` (forecast)."""
    return forecast_with_models(segments, {"": (cutoffs, predict)}).drop("model")


def forecast_with_models(
    segments: Segments, models: Mapping[str, tuple[range, Predictor]]
) -> DataFrame:
    """Run `forecast_windows` for each predictor over its own cutoffs, returning one row per `model` and window."""

    def with_actuals(predict: Predictor) -> BatchFunction:
        return lambda batch: {"y": batch.future(), "yhat": predict(batch)}

    work = {
        name: (cutoffs, with_actuals(predict))
        for name, (cutoffs, predict) in models.items()
    }
    return map_windows_by_model(segments, work, vectors=["y", "yhat"])


def compute_window_errors(batch: WindowBatch, forecast: np.ndarray) -> Arrays:
    """Compute `WINDOW_ERRORS` for each window: MAE, MSE and the MAE of the naive last-value forecast."""
    actual = batch.future().astype(np.float64)
    errors = (
        np.abs(actual - forecast),
        (actual - forecast) ** 2,
        np.abs(actual - batch.last()),
    )
    return {
        name: values.mean(axis=1)
        for name, values in zip(WINDOW_ERRORS, errors, strict=True)
    }


def aggregate_errors_by_series(
    segments: Segments, models: Mapping[str, tuple[range, Predictor]]
) -> DataFrame:
    """Return `n_windows`, summed `WINDOW_ERRORS` and the `last_window` forecast for each `model` and series.

    Tasks pre-aggregate each batch by series, so they emit only each series' latest forecast in that batch.
    """
    shape = segments.timeline.shape

    def pre_aggregate(
        segment_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model, batch, forecast in _iter_batch_results(
            segment_batches, shape, models
        ):
            series = batch.unique_id.dictionary_encode(null_encoding="encode")
            codes, cutoffs = series.indices.to_numpy(), batch.cutoff
            counts = np.bincount(codes)
            last = np.lexsort((cutoffs, codes))[np.cumsum(counts) - 1]
            keys = {
                "model": pa.repeat(model, len(counts)),
                "unique_id": series.dictionary,
                "n_windows": counts,
            }
            sums = {
                name: np.bincount(codes, errors)
                for name, errors in compute_window_errors(batch, forecast).items()
            }
            window = {
                "cutoff": cutoffs[last],
                "y": _to_arrow(batch.future()[last]),
                "yhat": _to_arrow(forecast[last]),
            }
            yield pa.record_batch(keys | window | sums)

    fields = "model string, unique_id string, n_windows bigint, cutoff bigint, y array<double>, yhat array<double>"
    ship_package(segments.frame.sparkSession)
    return (
        segments.frame.mapInArrow(
            pre_aggregate,
            ", ".join([fields, *(f"{name} double" for name in WINDOW_ERRORS)]),
        )
        .withColumn("cutoff", hour_start("cutoff"))
        .groupBy("model", "unique_id")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in ("n_windows", *WINDOW_ERRORS)),
            expr("max_by(struct(cutoff, y, yhat), cutoff) AS last_window"),
        )
    )


def compute_forecast_bands(
    segments: Segments, models: Mapping[str, tuple[range, Predictor]]
) -> DataFrame:
    """Compute residual bands, pre-aggregating in the forecasting tasks instead of emitting a row per window.

    Equivalent to `compute_residual_bands` on the output of `forecast_with_models`. The quantiles need two passes.
    Forecasts are many times larger than their segments, so the segments are checkpointed and the forecasts are
    computed twice.
    """
    shape = segments.timeline.shape

    def iter_residuals(
        segment_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
        forecasts = _iter_batch_results(segment_batches, shape, models)
        while True:
            residuals_by_model = defaultdict(list)
            for model, batch, forecast in islice(forecasts, _FORECASTS_PER_BATCH):
                with np.errstate(invalid="ignore"):
                    residuals_by_model[model].append(
                        np.subtract(batch.future(), forecast, dtype=np.float64).T.copy()
                    )
            if not residuals_by_model:
                return
            for model, chunks in residuals_by_model.items():
                for step, values in enumerate(np.hstack(chunks), 1):
                    yield (model, step), values[np.isfinite(values)]

    return compute_bands_from_arrays(segments.checkpointed().frame, iter_residuals)


def explode_steps(windows: DataFrame) -> DataFrame:
    """Explode `map_windows` output into one row per step: `unique_id`, `cutoff`, `step`, `ds` and the values."""
    value_dtypes = windows.drop("unique_id", "cutoff").dtypes
    vectors = [
        name for name, data_type in value_dtypes if data_type.startswith("array")
    ]
    return (
        windows.selectExpr("*", f"posexplode({vectors[0]}) AS (_index, _value)")
        .selectExpr("*", "_index + 1 AS step")
        .withColumn("ds", add_hours("cutoff", "step"))
        .selectExpr(
            "unique_id",
            "cutoff",
            "step",
            "ds",
            *(
                f"{name}[_index] AS {name}" if name in vectors else name
                for name, _ in value_dtypes
            ),
        )
    )


def sum_over_windows(segments: Segments, cutoffs: range, func: BatchFunction) -> Arrays:
    """Sum the output of `func` over all window batches. Return an empty dict if there are no windows."""
    return sum_together(segments, {"": (cutoffs, func)})[""]


def sum_together(
    segments: Segments, work: Mapping[Key, WindowTask]
) -> dict[Key, Arrays]:
    """Run multiple `sum_over_windows` aggregations in a single pass."""
    shape = segments.timeline.shape
    keys = list(work)
    work_by_index = dict(enumerate(work.values()))

    def iter_terms(segment_batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for index, _, results in _iter_batch_results(
            segment_batches, shape, work_by_index
        ):
            yield {f"{index} {name}": values for name, values in results.items()}

    sums: dict[Key, Arrays] = {key: {} for key in keys}
    for composite_key, total in (
        tree_sum_partitions(segments, iter_terms) if work else {}
    ).items():
        index, name = composite_key.split(" ", 1)
        sums[keys[int(index)]][name] = total
    return sums


def tree_sum_partitions(
    segments: Segments,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    fan_in: int = FAN_IN,
) -> Arrays:
    """Sum, by name, the arrays that `partition_fn` yields for each partition of the segments.

    Each task emits one fixed-size partial sum. These are merged by tree aggregation, so no process receives more
    than about `fan_in` of them.
    """

    def make_reducer(
        read_arrays: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    ) -> Callable:
        return lambda batches: iter(
            [
                pa.record_batch(
                    {"sums": [serialize_arrays(_sum_arrays(read_arrays(batches)))]}
                )
            ]
        )

    def read_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        return (
            deserialize_arrays(payload.as_py())
            for batch in batches
            for payload in batch["sums"]
        )

    ship_package(segments.frame.sparkSession)
    sums_df, n_partitions = (
        segments.frame.mapInArrow(make_reducer(partition_fn), "sums binary"),
        segments.n_tasks,
    )
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        sums_df = sums_df.repartition(n_partitions).mapInArrow(
            make_reducer(read_partial_sums), "sums binary"
        )
    return _sum_arrays(deserialize_arrays(row.sums) for row in sums_df.collect())


def serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> Arrays:
    return dict(np.load(io.BytesIO(payload)))


def _iter_batch_results(
    segment_batches: Iterable[pa.RecordBatch],
    shape: WindowShape,
    work: Mapping[Key, tuple[range, Callable[[WindowBatch], Result]]],
) -> Iterator[tuple[Key, WindowBatch, Result]]:
    cutoff_ranges = dict.fromkeys(cutoffs for cutoffs, _ in work.values())
    for cutoffs, batch in iter_windows_by_range(segment_batches, shape, cutoff_ranges):
        yield from (
            (key, batch, func(batch))
            for key, (task_cutoffs, func) in work.items()
            if task_cutoffs == cutoffs
        )


def _sum_arrays(terms: Iterable[Arrays]) -> Arrays:
    total: Arrays = {}
    for term in terms:
        for name, values in term.items():
            total[name] = total.get(name, 0.0) + np.asarray(values, np.float64)
    return total


def _to_arrow(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values, np.float64).ravel())
    if values.ndim == 1:
        return flat
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat
    )
