"""Baseline forecasters that need no training. Each maps histories (window, hour) to forecasts (window, step)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

from hourcast.errors import SettingsError
from hourcast.functions.clock import HOURS_PER_DAY

LEVEL_WEIGHT = 0.3
TREND_DEGREE = 2
HARMONICS = 3

Baseline = Callable[[np.ndarray, int], np.ndarray]


def last_value(history: np.ndarray, horizon: int) -> np.ndarray:
    return np.repeat(history[:, -1:], horizon, axis=1)


def same_hour_yesterday(history: np.ndarray, horizon: int) -> np.ndarray:
    """Return a seasonal naive forecast that repeats the last day over the horizon."""
    last_day = history[:, -HOURS_PER_DAY:]
    return last_day[:, np.arange(horizon) % last_day.shape[1]]


def smoothed_levels(
    history: np.ndarray, smoothing_factors: Sequence[float]
) -> np.ndarray:
    """Return the exponentially smoothed level per window and smoothing factor, initialised at the oldest value.

    The recurrence is unrolled into one weighted sum. The sum is centred on the last value so that a
    constant history stays exactly constant.
    """
    alphas = np.asarray(smoothing_factors)
    weights = (1 - alphas) ** np.arange(history.shape[1])[::-1, None]
    weights[1:] *= alphas
    last = history[:, -1:].astype(np.float64)
    return last + (history - last) @ weights


def level(history: np.ndarray, horizon: int) -> np.ndarray:
    return np.repeat(smoothed_levels(history, [LEVEL_WEIGHT]), horizon, axis=1)


def trend_and_seasonality(
    history: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Jointly fit a polynomial trend and daily harmonics to each history by least squares, and evaluate at `steps`."""
    encoder = history.shape[1]
    last = history[:, -1:].astype(np.float64)
    coefficients = (history - last) @ _basis_pseudoinverse(encoder)
    basis = basis_functions(steps, encoder)
    n_trend = TREND_DEGREE + 1
    return (
        last + coefficients[:, :n_trend] @ basis[:n_trend],
        coefficients[:, n_trend:] @ basis[n_trend:],
    )


def basis(history: np.ndarray, horizon: int) -> np.ndarray:
    return np.add(*trend_and_seasonality(history, np.arange(1, horizon + 1)))


def basis_functions(steps: np.ndarray, span: int) -> np.ndarray:
    """Return powers of `steps / span` followed by daily sine and cosine terms, with shape (function, step)."""
    angles = 2 * np.pi * np.outer(np.arange(1, HARMONICS + 1), steps) / HOURS_PER_DAY
    return np.vstack(
        [
            (steps / span) ** np.arange(TREND_DEGREE + 1)[:, None],
            np.sin(angles),
            np.cos(angles),
        ]
    )


@cache
def _basis_pseudoinverse(encoder: int) -> np.ndarray:
    """Return the basis pseudo-inverse, which all windows share because their offsets from the cutoff are the same."""
    return np.linalg.pinv(basis_functions(np.arange(1 - encoder, 1), encoder))


BASELINES: dict[str, Baseline] = {
    "naive": last_value,
    "seasonal": same_hour_yesterday,
    "level": level,
    "basis": basis,
}


def select_baselines(names: Sequence[str]) -> dict[str, Baseline]:
    """Look up baselines by name, raising `SettingsError` for unknown names."""
    unknown = [name for name in names if name not in BASELINES]
    if unknown:
        raise SettingsError(
            f"Unknown model {', '.join(unknown)}; choose from {', '.join(BASELINES)}"
        )
    return {name: BASELINES[name] for name in names}
