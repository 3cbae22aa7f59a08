"""Prediction intervals from each model's historical residuals at the same forecast step."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourcast.operators.joins import join_lookup
from hourcast.operators.ranking import (
    ArrayReader,
    compute_order_statistics,
    compute_quantiles_from_arrays,
)
from hourcast.operators.scoring import flatten, filter_valid_pairs
from hourcast.runtime import checkpoint

_BAND_KEYS = ("model", "step")

# Combine enough Arrow batches that each model and step has many more residuals than bins.
_BATCHES_PER_CHUNK = 16


def compute_residual_bands(windows: DataFrame) -> DataFrame:
    """Compute the residual count `n` and the 5% and 95% quantiles `low` and `high` per model and step."""
    valid_windows = windows.filter(
        "model IS NOT NULL AND size(y) > 0 AND size(yhat) > 0"
    ).select("model", "y", "yhat")
    return compute_bands_from_arrays(valid_windows, _iter_residuals)


def compute_bands_from_arrays(df: DataFrame, reader: ArrayReader) -> DataFrame:
    """Like `compute_residual_bands`, but use `reader` to extract residual arrays by model and step from `df`."""
    return compute_quantiles_from_arrays(
        df, "model string, step int", reader, {"low": 0.05, "high": 0.95}
    )


def with_intervals(windows: DataFrame, calibration_windows: DataFrame) -> DataFrame:
    """Return the finite predictions of `windows` with 90% intervals from the residuals of `calibration_windows`."""
    predictions = flatten(windows).filter("yhat IS NOT NULL")
    return join_lookup(
        predictions, checkpoint(compute_residual_bands(calibration_windows)), _BAND_KEYS
    ).selectExpr(
        "window_id",
        "model",
        "unique_id",
        "step",
        "coalesce(n, 0) AS n_residuals",
        "double(yhat) AS yhat",
        "yhat + low AS lower",
        "yhat + high AS upper",
    )


def compute_interval_coverage(
    windows: DataFrame, calibration_windows: DataFrame
) -> DataFrame:
    """Compute the share of residuals within the central 90% of the calibration residuals, per model and series."""
    ranks = {"low": "(n + 19) DIV 20", "high": "(19 * n + 19) DIV 20"}
    bounds = checkpoint(
        compute_order_statistics(
            filter_valid_pairs(calibration_windows), _BAND_KEYS, "residual", ranks
        )
    )
    return (
        join_lookup(filter_valid_pairs(windows), bounds, _BAND_KEYS, "inner")
        .groupBy("model", "unique_id")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("count_if(residual < low) AS n_below"),
            expr("count_if(residual > high) AS n_above"),
        )
        .selectExpr("*", "(n_pairs - n_below - n_above) / n_pairs AS coverage")
    )


def _iter_residuals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """Yield residual arrays by model and step for the pairs that `filter_valid_pairs` would keep."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        models, *columns = (
            column.combine_chunks() for column in pa.Table.from_batches(chunk).columns
        )
        flattened = [
            (column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy())
            for column in columns
        ]
        lengths = np.minimum(*(column.value_lengths().to_numpy() for column in columns))
        windows = pa.table(
            {"model": models, "length": lengths, "row": np.arange(len(models))}
        )
        groups = windows.group_by(["model", "length"], use_threads=False).aggregate(
            [("row", "list")]
        )
        for model, length, row_list in zip(
            groups["model"], groups["length"], groups["row_list"], strict=True
        ):
            indices = row_list.values.to_numpy()
            y, yhat = (
                sliding_window_view(values, length.as_py())[offsets[indices]]
                for values, offsets in flattened
            )
            with np.errstate(invalid="ignore"):
                residuals_by_step = np.subtract(y, yhat, dtype=np.float64).T.copy()
            for step, residuals in enumerate(residuals_by_step, 1):
                yield (model.as_py(), step), residuals[np.isfinite(residuals)]
