"""Feature engineering for the linear forecasters.

A history summarizer returns an anchor (a baseline forecast) and the features the model uses to correct it.
Features are differences within the window, so a single model generalizes to series at any level, including
unseen ones. Each feature has shape (window, step), or (window, 1) if it is constant across steps.
A summarizer must be linear in the history: it is evaluated once on the identity matrix, then applied as a
matrix product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

from hourcast.functions.clock import HOURS_PER_DAY
from hourcast.models.baselines import same_hour_yesterday, trend_and_seasonality
from hourcast.models.batches import Arrays, Inputs

# Lookback lengths, in hours, of the trailing-mean features.
RECENT_HOURS = (1, 2, 6, 24)

# Holt-Winters smoothing factors: one level gain per smoother, and a seasonal gain shared by all of them.
LEVEL_GAINS = (0.02, 0.15, 0.8)
SEASON_GAIN = 0.15

Summary = tuple[np.ndarray, Arrays]
Summarizer = Callable[[np.ndarray, int], Summary]
FeatureKey = tuple[str, str]


@dataclass(frozen=True)
class DesignMatrix:
    """The anchor and features for a batch. Coefficients have shape (step, feature), with shared features first.

    Attributes:
        shared: Features that are constant across steps, with shape (window, feature).
        stepwise: Features that vary by step, with shape (window, feature, step).
        keys: Each feature's source (base, history, weather or calendar) and name.
    """

    anchor: np.ndarray
    shared: np.ndarray
    stepwise: np.ndarray
    keys: list[FeatureKey]

    @classmethod
    def of(cls, inputs: Inputs, summarize: Summarizer) -> DesignMatrix:
        """Return the design matrix, cached per batch for models with the same inputs and summarizer."""
        return inputs.batch.shared(
            (cls, summarize, inputs.key), lambda: cls._build(inputs, summarize)
        )

    @classmethod
    def _build(cls, inputs: Inputs, summarize: Summarizer) -> DesignMatrix:
        history = inputs.history()
        anomalies = inputs.anomalies()
        horizon = inputs.batch.shape.horizon
        anchor, shared, stepwise = _build_summary_matrices(
            summarize, history.shape[1], horizon
        )
        intercept = np.ones((len(history), 1), np.float32)
        weather_now = anomalies[:, : len(inputs.scales.weather), 0]
        anchor_values, shared_values, *stepwise_values = inputs.batch.shared(
            (summarize, inputs.history_key),
            lambda: [
                history @ matrix
                for matrix in (
                    anchor,
                    np.hstack(list(shared.values())),
                    *stepwise.values(),
                )
            ],
        )
        return cls(
            anchor_values,
            np.hstack([intercept, shared_values, weather_now]),
            np.hstack(
                [*(values[:, None] for values in stepwise_values), anomalies[:, :, 1:]]
            ),
            [
                ("base", "intercept"),
                *(("history", name) for name in shared),
                *(("weather", f"{name}_at_cutoff") for name in inputs.scales.weather),
                *(("history", name) for name in stepwise),
                *(("weather", name) for name in inputs.scales.weather),
                *(("calendar", name) for name in inputs.scales.calendar),
            ],
        )

    def forecast(self, coefficients: np.ndarray) -> np.ndarray:
        shared_coefs, stepwise_coefs = np.vsplit(
            coefficients.T.astype(np.float32, order="C"), [self.shared.shape[1]]
        )
        return (
            self.anchor
            + self.shared @ shared_coefs
            + np.einsum("wfs,fs->ws", self.stepwise, stepwise_coefs)
        )

    def terms(self, coefficients: np.ndarray) -> dict[FeatureKey, np.ndarray]:
        """Return the additive contributions to `forecast`, each with shape (window, step)."""
        features = zip(
            self.keys,
            [*self.shared.T[:, :, None], *self.stepwise.swapaxes(0, 1)],
            strict=True,
        )
        contributions = {
            key: values * coefficients[:, index]
            for index, (key, values) in enumerate(features)
        }
        return {("history", "anchor"): self.anchor} | contributions

    def project(self, values: np.ndarray) -> np.ndarray:
        """Compute `X.T @ values` for each step, mapping shape (window, step) to (step, feature)."""
        return np.vstack(
            [self.shared.T @ values, np.einsum("wfs,ws->fs", self.stepwise, values)]
        ).T

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix `X.T @ X` for each step, with shape (step, feature, feature)."""
        by_step = np.ascontiguousarray(self.stepwise.T)
        cross_block = by_step @ self.shared
        shared_block = np.repeat([self.shared.T @ self.shared], len(by_step), axis=0)
        return np.block(
            [[shared_block, cross_block.mT], [cross_block, by_step @ by_step.mT]]
        )


def profile_summary(history: np.ndarray, horizon: int) -> Summary:
    """Summarize the history as its mean daily profile and recent deviations from that profile."""
    daily_profile = mean_daily_profile(history)
    deviations = history[:, -HOURS_PER_DAY:] - daily_profile
    anchor = same_hour_yesterday(daily_profile, horizon)
    return anchor, {
        **_trailing_means(deviations, "departure"),
        "departure_day_before": same_hour_yesterday(deviations, horizon),
        "daily_cycle": anchor - daily_profile.mean(axis=1, keepdims=True),
    }


def basis_summary(history: np.ndarray, horizon: int) -> Summary:
    """Summarize the history as its fitted trend, seasonality and recent residuals."""
    recent = history[:, -HOURS_PER_DAY:]
    n_recent = recent.shape[1]
    trend, seasonality = trend_and_seasonality(
        history, np.arange(1 - n_recent, horizon + 1)
    )
    mean = history.mean(axis=1, keepdims=True)
    return mean + seasonality[:, n_recent:], {
        **_trailing_means(
            recent - trend[:, :n_recent] - seasonality[:, :n_recent], "residual"
        ),
        "trend_at_cutoff": trend[:, n_recent - 1 : n_recent] - mean,
        "trend": trend[:, n_recent:] - mean,
        "seasonality": seasonality[:, n_recent:],
    }


def recurrent_summary(history: np.ndarray, horizon: int) -> Summary:
    """Summarize the history using the final states of slow and fast Holt-Winters smoothers."""
    anchor, *fast_states = (
        _holt_winters_forecast(history, horizon, gain) for gain in LEVEL_GAINS
    )
    features = {
        f"smoother_{gain}": state - anchor
        for gain, state in zip(LEVEL_GAINS[1:], fast_states, strict=True)
    }
    level = anchor.mean(axis=1, keepdims=True)
    return anchor, features | {
        "level": level - history.mean(axis=1, keepdims=True),
        "season": anchor - level,
    }


def mean_daily_profile(history: np.ndarray) -> np.ndarray:
    """Average the history's complete days, aligned to end at the cutoff. The result has shape (window, hour)."""
    period = min(HOURS_PER_DAY, history.shape[1])
    return (
        history[:, history.shape[1] % period :]
        .reshape(len(history), -1, period)
        .mean(axis=1)
    )


def _trailing_means(values: np.ndarray, prefix: str) -> Arrays:
    return {
        f"{prefix}_last_{hours}h": values[:, -hours:].mean(axis=1, keepdims=True)
        for hours in RECENT_HOURS
    }


def _holt_winters_forecast(
    history: np.ndarray, horizon: int, level_gain: float
) -> np.ndarray:
    """Forecast with additive Holt-Winters smoothing, initialized from the mean daily profile."""
    season = mean_daily_profile(history)
    level = season.mean(axis=1)
    season -= level[:, None]
    for hour in range(-history.shape[1], 0):
        season_index = hour % season.shape[1]
        error = history[:, hour] - level - season[:, season_index]
        level += level_gain * error
        season[:, season_index] += SEASON_GAIN * (1 - level_gain) * error
    return same_hour_yesterday(level[:, None] + season, horizon)


@cache
def _build_summary_matrices(
    summarize: Summarizer, encoder: int, horizon: int
) -> tuple[np.ndarray, Arrays, Arrays]:
    """Build the matrices that map a history to its anchor, shared features and stepwise features."""
    anchor, features = summarize(np.eye(encoder), horizon)
    shared = {
        name: matrix.astype(np.float32)
        for name, matrix in features.items()
        if matrix.shape[1] == 1
    }
    stepwise = {
        name: matrix.astype(np.float32)
        for name, matrix in features.items()
        if name not in shared
    }
    return anchor.astype(np.float32), shared, stepwise
