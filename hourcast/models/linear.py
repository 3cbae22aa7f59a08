"""Fitting of global linear forecasters, with one set of coefficients per forecast step.

Models are fitted from aggregates over all windows, whose size depends only on the number of features. The first
pass gives the least-squares fit; each subsequent epoch moves it towards the minimum absolute error. Any number
of model families can share a pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np

from hourcast.models.batches import Arrays, Inputs, Scales, WindowBatch
from hourcast.models.catalog import ModelFamily
from hourcast.models.features import DesignMatrix
from hourcast.models.passes import sum_together
from hourcast.models.training_data import TrainingData

# L2 penalty: a fixed term for very small panels, plus a per-window term that keeps the fit
# well-conditioned on very large panels with collinear features.
RIDGE = 1.0
RIDGE_PER_WINDOW = 1e-6

VALIDATION_METRICS = ("val_mae", "val_rmse", "val_mape", "val_smape", "val_mase")

_NORMAL_EQUATION_KEYS = ("n_train", "gram", "moments")


@dataclass(frozen=True)
class EpochResult:
    """Metrics from one training epoch. Losses are mean absolute errors in the units of `y`.

    `val_metrics` maps each name in `VALIDATION_METRICS` to its value.
    """

    n_train: int
    n_validation: int
    naive_loss: float
    train_loss: float
    val_loss: float
    val_metrics: dict[str, float]


def normal_equations(
    data: TrainingData, cutoffs: Mapping[ModelFamily, range]
) -> dict[ModelFamily, Arrays]:
    """Aggregate each family's normal equations over its cutoffs. A family with no windows gets an empty dict."""
    work = {
        family: (hours, partial(_normal_equation_terms, family, data.scales))
        for family, hours in cutoffs.items()
    }
    return sum_together(data.segments, work)


def fit_least_squares(data: TrainingData, *equations: Arrays) -> Arrays:
    """Sum the given normal equations and solve for the weights.

    The weights include the equations, so a fit can be updated incrementally without rereading its windows.
    """
    sums = {
        name: sum(part[name] for part in equations if part)
        for name in _NORMAL_EQUATION_KEYS
    }
    if not sums["n_train"]:
        raise data.timeline.empty_split_error("train")
    return sums | {"coefficients": _solve_ridge(sums, sums["moments"])}


def run_epoch(
    data: TrainingData, weights: Mapping[ModelFamily, Arrays]
) -> dict[ModelFamily, tuple[Arrays, EpochResult]]:
    """Apply each family's pending update, evaluate both splits and compute the next update in a single pass.

    The update is a Newton step on the absolute error. The residual density at zero is estimated from a Laplace
    distribution with the same mean absolute error.
    """
    coefficients = {
        family: state.get("next", state["coefficients"])
        for family, state in weights.items()
    }
    splits = {
        "train": (data.cutoffs, _descent_terms),
        "validation": (data.timeline.validation, _validation_terms),
    }
    work = {
        (family, split): (
            cutoffs,
            partial(batch_fn, family, data.scales, coefficients[family]),
        )
        for family in weights
        for split, (cutoffs, batch_fn) in splits.items()
    }
    sums = sum_together(data.segments, work)
    if empty_splits := {
        split: None for (_, split), split_sums in sums.items() if not split_sums
    }:
        raise data.timeline.empty_split_error(*empty_splits)

    def finalize_epoch(family: ModelFamily) -> tuple[Arrays, EpochResult]:
        train = sums[family, "train"]
        current_coefs = coefficients[family]
        step = (
            _solve_ridge(weights[family], train["descent"])
            * (train["error"] / train["n_train"])[:, None]
        )
        updated_weights = weights[family] | {
            "coefficients": current_coefs,
            "next": current_coefs + step,
        }
        return updated_weights, _build_epoch_result(train, sums[family, "validation"])

    return {family: finalize_epoch(family) for family in weights}


def error_terms(batch: WindowBatch, forecast: np.ndarray) -> Arrays:
    """Return the batch's window count and each metric's sum and count, excluding terms with a zero denominator."""
    actual, mase_scale, naive_loss = batch.shared(
        (_metric_reference_values,), partial(_metric_reference_values, batch)
    )
    abs_errors = np.abs(actual - forecast)
    abs_actual = np.abs(actual)
    return {
        "n_validation": np.array(len(batch)),
        "naive_loss": naive_loss,
        "val_mae": _sum_and_count(abs_errors),
        "val_rmse": _sum_and_count(abs_errors**2),
        "val_mape": _ratio_sum_and_count(abs_errors, abs_actual),
        "val_smape": _ratio_sum_and_count(
            2 * abs_errors, abs_actual + np.abs(forecast)
        ),
        "val_mase": _ratio_sum_and_count(abs_errors, mase_scale),
    }


def _metric_reference_values(
    batch: WindowBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the actuals, MASE scale (mean absolute hourly change) and naive loss, which all models share."""
    actual = batch.future().astype(np.float64)
    diffs = np.diff(batch.past())
    mase_scale = np.abs(diffs, out=diffs).mean(axis=1, keepdims=True)
    return actual, mase_scale, _sum_and_count(np.abs(actual - batch.last()))


def _sum_and_count(values: np.ndarray) -> np.ndarray:
    return np.array([values.sum(), values.size])


def _ratio_sum_and_count(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    if (valid_mask := denominator > 0).all():
        return _sum_and_count(numerator / denominator)
    count = np.count_nonzero(valid_mask) * (numerator.size // denominator.size)
    return np.array(
        [
            np.divide(
                numerator, denominator, np.zeros_like(numerator), where=valid_mask
            ).sum(),
            count,
        ]
    )


def _normal_equation_terms(
    family: ModelFamily, scales: Scales, batch: WindowBatch
) -> Arrays:
    inputs = Inputs(batch, family.sees(scales))
    design = DesignMatrix.of(inputs, family.summarize)
    moments = design.project(inputs.outcome() - design.anchor)
    return {"n_train": np.array(len(batch)), "gram": design.gram(), "moments": moments}


def _descent_terms(
    family: ModelFamily, scales: Scales, coefficients: np.ndarray, batch: WindowBatch
) -> Arrays:
    inputs = Inputs(batch, family.sees(scales))
    design = DesignMatrix.of(inputs, family.summarize)
    residual = inputs.outcome() - design.forecast(coefficients)
    return {
        "n_train": np.array(len(batch)),
        "error": np.abs(residual).sum(axis=0),
        "loss": np.abs(residual).mean(axis=1) @ inputs.target_scale().scale[:, 0],
        "descent": design.project(np.sign(residual)),
    }


def _validation_terms(
    family: ModelFamily, scales: Scales, coefficients: np.ndarray, batch: WindowBatch
) -> Arrays:
    inputs = Inputs(batch, family.sees(scales))
    return error_terms(
        batch,
        inputs.in_units(
            DesignMatrix.of(inputs, family.summarize).forecast(coefficients)
        ),
    )


def _build_epoch_result(train: Arrays, validation: Arrays) -> EpochResult:
    def mean(name: str) -> float:
        total, count = validation[name]
        return float(total / count) if count else float("nan")

    counts = int(train["n_train"]), int(validation["n_validation"])
    metrics = {name: mean(name) for name in VALIDATION_METRICS} | {
        "val_rmse": mean("val_rmse") ** 0.5
    }
    return EpochResult(
        *counts,
        mean("naive_loss"),
        float(train["loss"] / train["n_train"]),
        mean("val_mae"),
        metrics,
    )


def _solve_ridge(equations: Arrays, rhs: np.ndarray) -> np.ndarray:
    penalty = (RIDGE + RIDGE_PER_WINDOW * equations["n_train"]) * np.eye(rhs.shape[1])
    return np.linalg.solve(equations["gram"] + penalty, rhs[:, :, None])[:, :, 0]
